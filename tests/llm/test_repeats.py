"""Test repeated-passage detection and the underlying suffix sort against brute force."""

from __future__ import annotations

import hashlib
import itertools
import logging
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from haunts.llm import arrays, repeats
from haunts.llm.disk_queue import MAX_RUNS, Disk, DiskQueue
from haunts.llm.induced_sort import sort_suffixes
from haunts.llm.jobs import audit_repeated_passages, read_table
from haunts.llm.repeats import find_repeats, remove_repeats
from tests.llm.support import TEXTS_SCHEMA, random_text, table
from tests.support import assert_rows, get_sample_dir


def assert_sorted(strings: list[bytes], depth: int, store: Disk) -> None:
    suffixes = [text[i:] for text in strings for i in range(len(text) + 1)]
    expected_positions = sorted(range(len(suffixes)), key=suffixes.__getitem__)
    adjacent_pairs = itertools.pairwise(suffixes[i] for i in expected_positions)
    expected_lcps = [
        0,
        *(min(depth, len(os.path.commonprefix(pair))) for pair in adjacent_pairs),
    ]
    blocks = [pa.array(block, pa.binary()) for block in itertools.batched(strings, 3)]
    positions, lcps = map(np.concatenate, zip(*sort_suffixes(blocks, depth, store)))
    assert positions.tolist() == expected_positions
    assert lcps.tolist() == expected_lcps


def expected_cuts(texts: list[str | None], length: int) -> list[tuple[list, list]]:
    """Return each text's repeated spans and remaining parts by counting every byte window."""
    encoded = [(text or "").encode() for text in texts]
    windows = [
        [raw[i : i + length] for i in range(len(raw) - length + 1)] for raw in encoded
    ]
    counts = Counter(itertools.chain(*windows))
    cuts = []
    for raw, text_windows in zip(encoded, windows):
        spans = []
        for offset in (
            i for i, window in enumerate(text_windows) if counts[window] > 1
        ):
            start = spans.pop()[0] if spans and spans[-1][1] >= offset else offset
            spans.append((start, offset + length))
        boundaries = [0, *itertools.chain(*spans), len(raw)]
        cuts.append(
            (spans, [raw[low:high] for low, high in itertools.batched(boundaries, 2)])
        )
    return cuts


PERIODIC_BYTES = st.builds(
    lambda pattern, count: bytes(pattern) * count,
    st.lists(st.sampled_from(b"\x00ab\xff"), max_size=9),
    st.integers(1, 6),
)


@settings(max_examples=150, deadline=None, derandomize=True)
@given(st.lists(PERIODIC_BYTES, min_size=1, max_size=8), st.sampled_from([1, 4, 200]))
def test_suffix_and_lcp_arrays_match_brute_force(strings, depth):
    store = Disk("unused", 1 << 24)
    assert_sorted(strings, depth, store)
    assert store.pages_written == 0


@pytest.mark.parametrize(
    "low, high", [(0, 1), (0, 2**57), (0, 2**58), (0, 2**63), (-9, 9)]
)
@pytest.mark.parametrize("size", [0, 1, 100])
def test_argsort_is_stable_for_any_key_width(low, high, size):
    rng = np.random.default_rng(size)
    keys = rng.choice([low, high - 1, *rng.integers(low, high, 20)], size)
    assert arrays.stable_argsort(keys).tolist() == sorted(
        range(size), key=keys.__getitem__
    )


def test_sort_spills_to_disk_when_shard_exceeds_memory(tmp_path):
    rng = random.Random(1)
    phrases = [random_text(rng, 6, "south") for _ in range(30)] + ["a" * 25]
    strings = [" ".join(rng.choices(phrases, k=3)).encode() for _ in range(220)]
    store = Disk(str(tmp_path), 20_000)
    assert sum(map(len, strings)) > store.memory_bytes
    assert_sorted(strings, 60, store)
    assert store.pages_written > 1000
    assert not list(tmp_path.iterdir())


def test_disk_queue_merges_runs_and_bounds_batch_size(tmp_path):
    keys = np.random.default_rng(0).permutation(3 * MAX_RUNS * 600)
    queue = DiskQueue(Disk(str(tmp_path), 4000))
    for chunk in keys.reshape(-1, 600):
        queue.push(pa.record_batch({"key": chunk}))
    popped = [batch["key"].to_numpy() for batch in queue.drain()]
    assert np.concatenate(popped).tolist() == sorted(keys)
    assert max(batch.nbytes for batch in popped) <= 2 * 4000


@pytest.mark.parametrize(
    ("length", "options"),
    [
        (40, {"memory_bytes": 40_000}),
        (24, {"anchor_bytes": 150}),
        (1, {}),
        (32, {"anchor_bytes": 400}),
    ],
    ids=["spilling", "crowded anchors", "single bytes", "some crowded anchors"],
)
def test_spans_match_brute_force_window_counts(spark, length, options):
    rng = random.Random(length)
    passages = [random_text(rng, size, "south") for size in (3, 5, 6, 7, 8, 30)]
    texts = [
        random_text(rng, 8) + rng.choice(passages) + random_text(rng, 8)
        for _ in range(60)
    ]
    min_repeat = "".join(rng.choices("XYZW", k=length))
    texts += [
        None,
        "",
        "short",
        "q" * length,
        "z" * (length + 1),
        "vw" * 90,
        f"1{min_repeat}2{min_repeat}3",
    ]
    texts += [
        min_repeat[:-1],
        f"4{min_repeat[: length // 2]}",
        f"{min_repeat[length // 2 :]}5",
    ]
    rows = [
        *enumerate(texts),
        (None, random_text(rng, 20)),
        (0, random_text(rng, 20)),
        (1, texts[1]),
    ]
    cuts = expected_cuts([text for _, text in rows], length)
    repeats_df = find_repeats(table(spark, TEXTS_SCHEMA, rows), length, **options)
    assert_rows(repeats_df, [(*row, *cut) for row, cut in zip(rows, cuts)])


def test_all_spans_come_from_suffix_array_holding_only_two_of_many_copies(
    spark, monkeypatch, caplog
):
    rng = random.Random(4)
    original = random_text(rng, 2_000)
    edited = [
        f"{original[:offset]}#{original[offset + 3 :]}"
        for offset in (0, 2_040, 4_100, 4_150)
    ]
    rows = list(
        enumerate([edited[0], *100 * [original], *edited[1:], random_text(rng, 500)])
    )
    docs = table(spark, TEXTS_SCHEMA, rows)
    cuts = expected_cuts([text for _, text in rows], 200)
    caplog.set_level(logging.INFO, repeats.__name__)
    assert_rows(find_repeats(docs), [(*row, *cut) for row, cut in zip(rows, cuts)])
    logged_sizes = [
        record.args[0] for record in caplog.records if record.name == repeats.__name__
    ]
    assert 2 * len(original) < sum(logged_sizes) < 4 * len(original)

    empty_df = spark.createDataFrame([], repeats.RUNS_SCHEMA)
    monkeypatch.setattr(repeats._Search, "_sort_shards", lambda *_: empty_df)
    assert find_repeats(docs).filter("size(spans) > 0").isEmpty()


def test_spill_dir_has_uri_scheme_and_search_succeeds_when_it_is_unreachable(
    spark, monkeypatch
):
    assert not Disk("wasbs://container@account/queues", 1).is_reachable()
    spill_dirs = []

    def fake_is_reachable(store: Disk) -> bool:
        spill_dirs.append(store.folder)
        store.folder = "unknown://queues"
        return False

    monkeypatch.setattr(Disk, "is_reachable", fake_is_reachable)
    rng = random.Random(3)
    passage = random_text(rng, 9)
    rows = [
        (doc_id, f"{random_text(rng, 9)} {passage} {random_text(rng, 9)}")
        for doc_id in range(20)
    ]
    repeats_df = find_repeats(table(spark, TEXTS_SCHEMA, rows), 30, memory_bytes=100)
    cuts = expected_cuts([text for _, text in rows], 30)
    assert_rows(repeats_df, [(*row, *cut) for row, cut in zip(rows, cuts)])
    assert spill_dirs[0].startswith("file:/")


def test_remove_repeats_preserves_other_columns_and_utf8_boundaries(spark):
    rng = random.Random(2)
    passage = random_text(rng, 60)
    long_text = random_text(rng, 40_000, "east")
    rows = [
        (1, f"aé{passage}éb"),
        (2, f"{long_text}ĩ{passage}èd"),
        (3, passage),
        (4, None),
        (5, ""),
    ]
    schema = f"{TEXTS_SCHEMA}, spans int, row int, bytes int, rest int"
    deduplicated_df = remove_repeats(
        table(spark, schema, [(*row, 1, 2, 3, 4) for row in rows])
    )
    expected = [(1, "ab"), (2, f"{long_text}d"), (4, None), (5, "")]
    assert_rows(deduplicated_df, [(*row, 1, 2, 3, 4) for row in expected])


def test_audit_digests_match_reference_on_sample_corpus(spark):
    data_dir = get_sample_dir("sf0.001")
    docs = read_table(spark, data_dir, "documents").collect()
    expected = []
    for doc, (spans, parts) in zip(
        docs, expected_cuts([doc.text for doc in docs], 200)
    ):
        size = len(doc.text.encode())
        remaining_bytes = b"".join(parts)
        digest = hashlib.sha256(remaining_bytes).hexdigest()
        expected.append(
            (doc.doc_id, size, size - len(remaining_bytes), len(spans), digest)
        )
    assert_rows(audit_repeated_passages(spark, data_dir), expected)
