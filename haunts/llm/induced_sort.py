"""Build the suffix array and LCP array of many short strings by external induced sorting (SA-IS).

A suffix is *L-type* if it sorts after the suffix that follows it, and *S-type* otherwise. An S-type
suffix that follows an L-type one is an *LMS* (leftmost S-type) suffix. Once the LMS suffixes are
sorted, they seed an ascending pass that induces the order of all L-type suffixes, and a descending
pass then induces the order of all S-type suffixes. The LMS suffixes are sorted by ranking the
substrings between them and recursively sorting the suffixes of the resulting string of ranks.

The text is read once, sequentially. After that, each suffix is a record in a disk-backed queue:

- ``position``, its start offset
- ``chain``, its first symbol and the preceding symbols, back to the previous LMS position
- ``steps``, how many of those preceding positions the current pass induces
- ``lcp``, the length of its longest common prefix (LCP) with the previous record
- ``run``, the run length of its first symbol
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from haunts.llm import arrays
from haunts.llm.disk_queue import Disk, DiskQueue, Spool

# Number of low bits in a queue key that hold the insertion order. The high bits hold the bucket.
TIME_BITS = 31
RecordBatches = Iterator[pa.RecordBatch]


def sort_suffixes(
    blocks: Iterable[pa.Array], depth: int, store: Disk
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of sorted suffix positions, with each suffix's LCP with the previous one.

    ``blocks`` are arrays of byte strings totaling under 2 GiB. Positions are offsets into the
    concatenated strings, with one sentinel after each. Sentinels sort first and match nothing, so
    no common prefix crosses a string boundary. LCPs are measured in bytes and capped at ``depth``,
    which must be positive.
    """

    def to_symbols(strings: pa.Array) -> np.ndarray:
        data, offsets = arrays.flatten_bytes(strings)
        return np.insert(data.astype(np.int32) + 1, offsets[1:], 0)

    boundary_lcp = _BucketBoundaryLcp()
    for suffixes in _induced_sort(
        (to_symbols(block) for block in blocks if len(block)), 257, depth, store
    ):
        keys, positions, lcps, runs = _columns_to_numpy(
            suffixes, "key", "position", "lcp", "run"
        )
        yield positions, boundary_lcp.mend(keys >> TIME_BITS, lcps, runs)


def _columns_to_numpy(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [batch[name].to_numpy() for name in names]


def _with_columns(batch: pa.RecordBatch, **columns: np.ndarray) -> pa.RecordBatch:
    merged = {**dict(zip(batch.schema.names, batch.columns)), **columns}
    return pa.RecordBatch.from_arrays(list(merged.values()), list(merged))


def _strided_indices(
    starts: np.ndarray, lengths: np.ndarray, step: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated indices of strided ranges, and the offset of each range.

    ``lengths`` must be positive. The ranges are short, so a cumulative sum of the steps is faster
    than repeating the starts.
    """
    offsets = arrays.lengths_to_offsets(lengths)
    indices = np.full(offsets[-1], step)
    indices[:1] = starts[:1]
    indices[offsets[1:-1]] = starts[1:] - starts[:-1] - step * (lengths[:-1] - 1)
    return np.cumsum(indices, out=indices), offsets


def _gather_strings(
    text: np.ndarray, starts: np.ndarray, lengths: np.ndarray, step: int = 1
) -> pa.Array:
    """Gather strided ranges of symbols as byte strings, which Arrow copies faster than lists."""
    indices, offsets = _strided_indices(starts, lengths, step)
    buffers = [
        None,
        pa.py_buffer(offsets * text.itemsize),
        pa.py_buffer(text.take(indices)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)


def _flatten_chains(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated symbols of the ``chain`` column, and the offset of each chain."""
    data, offsets = arrays.flatten_bytes(batch["chain"])
    return data.view(np.int32), offsets >> 2


class _Lag:
    """Lags a stream of values by one position, carrying the last value across batches."""

    def __init__(self, initial: int):
        self.last = initial

    def __call__(self, values: np.ndarray) -> np.ndarray:
        lagged = np.empty_like(values)
        lagged[0], lagged[1:], self.last = self.last, values[:-1], values[-1]
        return lagged


class _QueueKeyGenerator:
    """Generates queue keys that sort by bucket, then by insertion order."""

    def __init__(self):
        self.time = 0

    def __call__(self, buckets: np.ndarray) -> np.ndarray:
        start, self.time = self.time, self.time + len(buckets)
        if self.time >> TIME_BITS:
            raise OverflowError("too many suffixes for one shard")
        return buckets.astype(np.int64) << TIME_BITS | np.arange(start, self.time)


class _BucketBoundaryLcp:
    """Computes ``lcp`` at bucket boundaries. Each symbol has an L-type and an S-type bucket."""

    def __init__(self):
        self.bucket_before = _Lag(-2)
        self.run_before = _Lag(0)

    def mend(
        self, buckets: np.ndarray, lcps: np.ndarray, runs: np.ndarray
    ) -> np.ndarray:
        """Return a copy of ``lcps`` with the first entry of each bucket corrected.

        For an L-type and an S-type suffix with the same first symbol, the LCP is the shorter of
        their leading runs of that symbol.
        """
        prev_buckets = self.bucket_before(buckets)
        corrected = lcps.copy()
        boundaries = np.flatnonzero(prev_buckets != buckets)
        same_symbol = prev_buckets[boundaries] >> 1 == buckets[boundaries] >> 1
        corrected[boundaries] = (
            np.minimum(runs[boundaries], self.run_before(runs)[boundaries])
            * same_symbol
        )
        return corrected


def _induced_sort(
    texts: Iterable[np.ndarray], alphabet_size: int, depth: int, store: Disk
) -> RecordBatches:
    """Sort all suffixes of strings terminated by symbol 0. A ``depth`` of 0 skips computing LCPs."""
    result = DiskQueue(store)
    next_seeds = Spool(store)
    s_type_spool = Spool(store)
    make_keys = _QueueKeyGenerator()
    lms_suffixes = _sort_lms_suffixes(texts, alphabet_size, depth, store)
    for l_type_batch, seed_batch in _InductionPass(alphabet_size, depth, store).induce(
        lms_suffixes
    ):
        result.push(
            _with_columns(
                l_type_batch, key=make_keys(2 * l_type_batch["key"].to_numpy())
            )
        )
        next_seeds.append(seed_batch)
    for suffixes, _ in _InductionPass(alphabet_size, depth, store).induce(
        _read_reversed(next_seeds)
    ):
        s_type_spool.append(suffixes)
    for suffixes in _read_reversed(s_type_spool):
        result.push(
            _with_columns(
                suffixes,
                key=make_keys(2 * (alphabet_size - suffixes["key"].to_numpy()) + 1),
            )
        )
    return result.drain()


def _read_reversed(spool: Spool) -> RecordBatches:
    """Yield the records in reverse order, shifting ``lcp`` to refer to each new predecessor."""
    lag = _Lag(0)
    for page in spool.drain(last_first=True):
        batch = page.take(np.arange(len(page))[::-1])
        yield _with_columns(batch, lcp=lag(batch["lcp"].to_numpy()))


def _scan(
    text: np.ndarray, base_offset: int, alphabet_size: int, depth: int
) -> tuple[pa.RecordBatch, pa.Array]:
    """Return the LMS suffixes of a block of strings, and their LMS substrings as sort keys."""
    is_run_start = arrays.run_start_mask(text)
    run_starts = np.flatnonzero(is_run_start)
    run_ids = np.cumsum(is_run_start) - 1
    run_lengths = np.diff(run_starts, append=len(text))
    is_s_type = np.append(np.diff(text[run_starts]) > 0, True).take(run_ids)
    positions = np.flatnonzero((is_s_type & ~np.roll(is_s_type, 1)) | (text == 0))
    is_sentinel = text[positions] == 0

    chain_lengths = positions + 1 - np.append(0, (positions + is_sentinel)[:-1])
    columns = {
        "position": base_offset + positions,
        "chain": _gather_strings(text, positions, chain_lengths, -1),
        "steps": np.diff(np.cumsum(~is_s_type)[positions], prepend=0).astype(np.int32),
        # Only an upper bound on the LCP until the LMS suffixes are compared.
        "lcp": np.minimum(
            positions[is_sentinel][np.cumsum(is_sentinel) - is_sentinel] - positions,
            depth,
        ).astype(np.int32),
        "run": np.minimum(run_lengths[run_ids[positions]], depth).astype(np.int32),
    }
    if depth:
        width = depth + -depth % 8
        prefixes = sliding_window_view(
            np.pad(text.astype(np.uint8), (0, width)), width
        )[positions]
        columns["prefix"] = pa.Array.from_buffers(
            pa.binary(width), len(positions), [None, pa.py_buffer(prefixes)]
        )

    lengths = np.where(is_sentinel, 1, np.roll(positions, -1) - positions + 1)
    codes = (2 * text + is_s_type).astype(">u2" if alphabet_size <= 1 << 15 else ">u4")
    return pa.record_batch(columns), _gather_strings(codes, positions, lengths)


def _sort_lms_suffixes(
    texts: Iterable[np.ndarray], alphabet_size: int, depth: int, store: Disk
) -> RecordBatches:
    """Sort the LMS suffixes by the ranks of their LMS substrings, recursing if there are ties."""
    lms_suffixes = Spool(store)
    substrings = DiskQueue(store)
    block_sizes = []
    num_symbols = 0
    num_lms = 0
    num_strings = 0
    for text in texts:
        batch, keys = _scan(text, num_symbols, alphabet_size, depth)
        lms_suffixes.append(batch)
        substrings.push(
            pa.record_batch({"key": keys, "seed": num_lms + np.arange(len(keys))})
        )
        block_sizes.append(len(keys))
        num_symbols = num_symbols + len(text)
        num_lms = num_lms + len(keys)
        num_strings += np.count_nonzero(text == 0)

    ranks, num_distinct = _rank_lms_substrings(substrings, store)
    if num_lms - num_strings > max(0, num_distinct - 1):
        reduced_suffixes = _induced_sort(
            _split_ranks_into_blocks(ranks, block_sizes), num_distinct, 0, store
        )
        ranks, num_ranked = DiskQueue(store), 0
        for suffixes in reduced_suffixes:
            rank = np.arange(num_ranked, num_ranked + len(suffixes), dtype=np.int32)
            ranks.push(pa.record_batch({"key": suffixes["position"], "rank": rank}))
            num_ranked += len(suffixes)

    sorted_lms = DiskQueue(store)
    make_keys = _QueueKeyGenerator()
    for batch, rank in zip(
        lms_suffixes.drain(), _split_ranks_into_blocks(ranks, block_sizes), strict=True
    ):
        sorted_lms.push(_with_columns(batch, key=make_keys(rank)))
    return _compute_lms_lcp(sorted_lms.drain(), depth) if depth else sorted_lms.drain()


def _rank_lms_substrings(substrings: DiskQueue, store: Disk) -> tuple[DiskQueue, int]:
    """Return a queue with the dense ``rank`` of each LMS substring, and the distinct count."""
    ranks = DiskQueue(store)
    num_distinct = 0
    last_key = None
    for batch in substrings.drain():
        encoded = batch["key"].dictionary_encode()
        first_rank = num_distinct - (encoded.dictionary[0].as_py() == last_key)
        rank = encoded.indices.to_numpy() + first_rank
        ranks.push(pa.record_batch({"key": batch["seed"], "rank": rank}))
        num_distinct = first_rank + len(encoded.dictionary)
        last_key = encoded.dictionary[-1].as_py()
    return ranks, num_distinct


def _split_ranks_into_blocks(
    ranks: DiskQueue, block_sizes: list[int]
) -> Iterator[np.ndarray]:
    """Yield the ranks in text order, one array per input block."""
    buffered = np.empty(0, np.int32)
    for size in block_sizes:
        while len(buffered) < size:
            buffered = np.append(buffered, ranks.pop()["rank"].to_numpy())
        block, buffered = buffered[:size], buffered[size:]
        yield block


def _compute_lms_lcp(lms_suffixes: RecordBatches, depth: int) -> RecordBatches:
    """Compute ``lcp`` for the sorted LMS suffixes from their ``prefix`` column, then drop it.

    All other LCP values are induced from these.
    """
    last_prefix, lag = None, _Lag(0)
    for batch in lms_suffixes:
        prefixes = batch["prefix"]
        width = batch["prefix"].type.byte_width
        shape = len(prefixes), width // 8
        words = np.ndarray(shape, "<u8", prefixes.buffers()[1], width * prefixes.offset)
        first_lcp = (
            [0]
            if last_prefix is None
            else _common_prefix_lengths(last_prefix, words[:1])
        )
        raw_lcps = np.append(first_lcp, _common_prefix_lengths(words[:-1], words[1:]))
        last_prefix = words[-1:].copy()
        upper_bounds = batch["lcp"].to_numpy()
        lcps = np.minimum(raw_lcps, np.minimum(upper_bounds, lag(upper_bounds))).astype(
            np.int32
        )
        yield _with_columns(batch.drop_columns("prefix"), lcp=lcps)


def _common_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the equal leading bytes in each pair of rows of little-endian 64-bit words."""
    mismatches = left != right
    mismatches[:, -1] = True
    first_mismatch = mismatches.argmax(axis=1)
    indices = first_mismatch + np.arange(0, left.size, left.shape[1])
    diff_bits = left.take(indices) ^ right.take(indices)
    return 8 * first_mismatch + (np.bitwise_count(~diff_bits & diff_bits - 1) >> 3)


def _induced_order(buckets: np.ndarray, is_new: np.ndarray) -> np.ndarray:
    """Rank a batch of suffixes in which each newly induced suffix directly follows its successor.

    Within a bucket, suffixes from the queue come first, followed by new ones in the rank order of
    their successors. Remaining ties are broken by prefix doubling.
    """
    keys = 2 * buckets + is_new
    tied = arrays.stable_argsort(keys)
    keys = keys[tied]
    slots = np.arange(len(tied))
    distance = 1
    is_group_start = arrays.run_start_mask(keys) | ~is_new[tied]
    ranks = np.empty(len(tied), np.int64)
    while len(tied):
        ranks[tied] = group_ranks = np.maximum.accumulate(slots * is_group_start)
        unresolved = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        tied, slots = tied[unresolved], slots[unresolved]
        keys = group_ranks[unresolved] * len(ranks) + ranks[tied - distance]
        order = arrays.stable_argsort(keys)
        tied = tied[order]
        is_group_start = arrays.run_start_mask(keys[order])
        distance = 2 * distance
    return ranks


class _InductionPass:
    """One ascending induction pass. The descending pass runs it with the alphabet reversed."""

    def __init__(self, alphabet_size: int, depth: int, store: Disk):
        self.alphabet, self.depth = alphabet_size, depth
        self.queue = DiskQueue(store)
        self.clock = _QueueKeyGenerator()
        self.seams = _BucketBoundaryLcp()
        # Minimum LCP since each symbol was last induced, and since the last seed for the next pass.
        self.least_since = np.full(alphabet_size + 1 if depth else 0, -1)
        self.least_since_turn = 0

    def induce(
        self, seeds: RecordBatches
    ) -> Iterator[tuple[pa.RecordBatch, pa.RecordBatch]]:
        """Return batch pairs: induced suffixes keyed by first symbol, and the next pass's seeds."""
        for batch in seeds:
            symbols, offsets = _flatten_chains(batch)
            self.queue.push(
                _with_columns(batch, key=self.clock(2 * symbols[offsets[:-1]] + 1))
            )
        return map(self._advance, self.queue.drain())

    def _advance(self, popped: pa.RecordBatch) -> tuple[pa.RecordBatch, pa.RecordBatch]:
        """Induce along the popped chains while they precede all queued records; requeue the rest."""
        keys, head_positions, steps, lcps, runs = _columns_to_numpy(
            popped, "key", "position", "steps", "lcp", "run"
        )
        symbols, offsets = _flatten_chains(popped)
        indices, heads = _strided_indices(offsets[:-1], steps + 1)
        is_new, buckets = np.ones(len(indices), bool), 2 * symbols.take(indices).astype(
            np.int64
        )
        is_new[heads[:-1]], buckets[heads[:-1]] = False, keys >> TIME_BITS
        chain_ids = np.cumsum(~is_new) - 1
        num_ready = len(indices)
        if self.queue:
            is_ready = ~is_new | (buckets < keys[-1] >> TIME_BITS)
            is_reached = is_ready | np.roll(is_ready, 1)
            num_ready = np.count_nonzero(is_ready)
            indices, chain_ids, is_new, buckets = (
                column[is_reached] for column in (indices, chain_ids, is_new, buckets)
            )

        ranks = _induced_order(buckets, is_new)
        order = np.empty_like(ranks)
        order[ranks] = np.arange(len(ranks))
        sorted_runs = sorted_lcps = np.zeros(len(order), np.int32)
        if self.depth:
            sorted_runs = self._runs(symbols[indices], is_new, runs[chain_ids])[order]
            successor_ranks = np.where(is_new, np.roll(ranks, 1), -1)[order]
            sorted_lcps = self._lcps(
                buckets[order],
                successor_ranks,
                lcps[chain_ids[order]],
                sorted_runs,
                num_ready,
            )
        indices, chain_ids, buckets = indices[order], chain_ids[order], buckets[order]
        steps_taken = indices - offsets[chain_ids]
        symbols_left = offsets[chain_ids + 1] - indices
        positions = head_positions[chain_ids] - steps_taken
        steps_left = steps[chain_ids] - steps_taken

        def build_batch(
            rows: np.ndarray | slice, text: np.ndarray, step_counts: np.ndarray
        ) -> pa.RecordBatch:
            return pa.record_batch(
                {
                    "position": positions[rows],
                    "chain": _gather_strings(text, indices[rows], symbols_left[rows]),
                    "steps": step_counts[rows].astype(np.int32),
                    "lcp": sorted_lcps[rows],
                    "run": sorted_runs[rows],
                }
            )

        pending = build_batch(slice(num_ready, None), symbols, steps_left)
        self.queue.push(_with_columns(pending, key=self.clock(buckets[num_ready:])))
        seed_rows = np.flatnonzero(((steps_left == 0) & (symbols_left > 1))[:num_ready])
        next_seeds = build_batch(seed_rows, self.alphabet - symbols, symbols_left - 1)
        # Sentinels are the only seeds emitted here; the other pass induces the rest.
        output_rows = np.flatnonzero(((buckets & 1 == 0) | (buckets == 1))[:num_ready])
        output_columns = {
            "key": buckets >> 1,
            "position": positions,
            "lcp": sorted_lcps,
            "run": sorted_runs,
        }
        return (
            pa.record_batch(
                {
                    name: values.take(output_rows)
                    for name, values in output_columns.items()
                }
            ),
            _with_columns(
                next_seeds, lcp=self._lcps_between(sorted_lcps[:num_ready], seed_rows)
            ),
        )

    def _runs(
        self, symbols: np.ndarray, is_new: np.ndarray, head_runs: np.ndarray
    ) -> np.ndarray:
        index = np.arange(len(symbols))
        start = np.maximum.accumulate(
            index * (arrays.run_start_mask(symbols) | ~is_new)
        )
        runs = index - start + np.where(is_new, 1, head_runs)[start]
        return np.minimum(runs, self.depth).astype(np.int32)

    def _lcps(
        self,
        buckets: np.ndarray,
        successor_ranks: np.ndarray,
        lcps: np.ndarray,
        runs: np.ndarray,
        num_ready: int,
    ) -> np.ndarray:
        """Fill in ``lcps`` for the newly induced suffixes, given the ranks of their successors.

        The LCP of adjacent suffixes in a bucket is one more than the LCP of their successors, which
        is the minimum ``lcp`` over the range between those successors.
        """
        lcps[:num_ready] = self.seams.mend(
            buckets[:num_ready], lcps[:num_ready], runs[:num_ready]
        )
        new_rows = np.flatnonzero(successor_ranks >= 0)
        bucket_starts = new_rows[arrays.run_start_mask(buckets[new_rows])]
        scan_offsets = np.zeros(len(self.least_since), np.int64)
        for start, end in zip(
            bucket_starts, np.searchsorted(buckets, buckets[bucket_starts], "right")
        ):
            symbol = buckets[start] >> 1
            while start < end:
                range_ends = (
                    successor_ranks[
                        start : start
                        + np.searchsorted(successor_ranks[start:end], start)
                    ]
                    + 1
                )
                range_mins = np.minimum.reduceat(
                    lcps[: range_ends[-1]],
                    np.append(scan_offsets[symbol], range_ends[:-1]),
                )
                range_mins[0] = min(range_mins[0], self.least_since[symbol])
                lcps[start : start + len(range_ends)] = np.minimum(
                    range_mins + 1, self.depth
                )
                self.least_since[symbol], scan_offsets[symbol] = (
                    self.depth,
                    range_ends[-1],
                )
                start += len(range_ends)
        tail_mins = np.minimum.accumulate(
            np.append(lcps[:num_ready], self.depth)[::-1]
        )[::-1]
        self.least_since = np.minimum(self.least_since, tail_mins[scan_offsets])
        return lcps

    def _lcps_between(self, lcps: np.ndarray, selected_rows: np.ndarray) -> np.ndarray:
        """Return the LCP of each selected suffix with the previous selected suffix."""
        range_mins = np.minimum.reduceat(
            np.append(lcps, self.depth), np.append(0, selected_rows + 1)
        )
        range_mins[0] = min(range_mins[0], self.least_since_turn)
        self.least_since_turn = range_mins[-1]
        return range_mins[:-1].astype(np.int32)
