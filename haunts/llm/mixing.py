"""Mix the sources of a corpus to target weights, in blocks of a fixed number of tokens.

Each source's documents are shuffled, concatenated and split into blocks. Every output shard samples
a block count for each source, a source's draws follow a new permutation of its blocks in every
epoch, and the blocks are joined to the draws by index. All randomness is hash-based, so the mixture
depends only on the seed and the input rows. Every step runs in the JVM.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haunts.llm.frames import exclusive_running_sum
from haunts.session import compute_task_count
from haunts.sources.scratch import materialize

TOKEN_PATTERN = r"[^\x20\x09-\x0D]+"
PERMUTATION_ROUNDS = 48
# Split each source into this many hash ranges per task, so a skewed source spreads over all tasks.
RANGES_PER_TASK = 64


def permute(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through the permutation of ``0 .. size - 1`` selected by ``key``.

    Uses the swap-or-not shuffle, which needs no lookup table and works for any size.
    """

    def swap_or_not(position: Column, round_number: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, round_number), size) - position, size)
        should_swap = F.xxhash64(key, round_number, F.greatest(position, partner)) < 0
        return F.when(should_swap, partner).otherwise(position)

    rounds = F.sequence(F.lit(1), F.lit(PERMUTATION_ROUNDS))
    return F.aggregate(rounds, index.cast("bigint"), swap_or_not)


def _join_by_source(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left join on ``source`` using null-safe equality."""
    renamed = lookup.withColumnRenamed("source", "same_source")
    return df.join(renamed, F.expr("source <=> same_source"), "left").drop(
        "same_source"
    )


def _compute_token_targets(
    sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Allocate the token budget by weight, redistributing any excess over a source's cap.

    This is water-filling: sources saturate in order of cap / weight. Assuming that all earlier
    sources are saturated gives each source a candidate level in tokens per unit of weight, and the
    true level is the largest candidate. The unpartitioned windows hold only one row per source.
    """
    valid_weights = weights.filter("weight > 0 AND weight < double('inf')")
    source_weights = valid_weights.groupBy("source").agg(
        F.expr("sum(double(weight)) AS weight")
    )
    sources = _join_by_source(sizes, source_weights).withColumns(
        {
            "weight": F.zeroifnull("weight"),
            "most": F.col("source_size") * float(max_epochs),
        }
    )
    fill_order = [F.try_divide("most", "weight").asc_nulls_last(), "source"]
    fill_window = Window.orderBy(*fill_order)
    full_window = fill_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    tokens_left = F.sum("source_size").over(
        full_window
    ) * budget - exclusive_running_sum("most", [], fill_order)
    weight_left = F.sum("weight").over(full_window) - exclusive_running_sum(
        "weight", [], fill_order
    )
    level = F.when(F.col("weight") > 0, tokens_left / F.greatest(weight_left, "weight"))
    target = F.least(
        "most", F.col("weight") * F.zeroifnull(F.max("level").over(full_window))
    )
    return sources.withColumn("level", level).select(
        "source",
        "source_size",
        target.alias("target"),
        F.row_number()
        .over(Window.orderBy(F.asc_nulls_last("source")))
        .alias("source_number"),
    )


def _measure_docs(docs: DataFrame, seed: int) -> DataFrame:
    token_count = F.zeroifnull(F.regexp_count("text", F.lit(TOKEN_PATTERN))).cast(
        "bigint"
    )
    shuffle_key = F.xxhash64(F.lit(seed), "doc_id", "text")
    return docs.select(
        "doc_id", "source", "text", shuffle_key.alias("lot"), token_count.alias("size")
    )


def _draw_slots(
    sources: DataFrame, block_tokens: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Return ``(shard, slot, source_number, epoch, block, n_tokens)`` for each sampled block."""
    quotas = sources.filter("round(target) > 0").selectExpr(
        "source_number",
        "source_size",
        "bigint(round(target)) AS wanted",
        f"source_size DIV {block_tokens} AS full_blocks",
        f"(source_size + {block_tokens - 1}) DIV {block_tokens} AS blocks",
        f"wanted DIV source_size * blocks + ceil(wanted % source_size / {block_tokens}) AS quota",
    )
    draw_counts = _count_draws_per_shard(quotas, shard_blocks, seed)
    draws = draw_counts.selectExpr(
        "*", "explode(sequence(first_draw, first_draw + draws - 1)) AS draw"
    ).selectExpr("*", "draw DIV blocks AS epoch", "draw % blocks AS index")
    # A source's partial block comes last in each epoch, so every draw's token offset is known.
    shuffled_index = permute(
        F.col("index"),
        F.col("full_blocks"),
        F.xxhash64(F.lit(seed), "source_number", "epoch"),
    )
    tokens_left_sql = (
        f"least(source_size, wanted - epoch * source_size) - index * {block_tokens}"
    )
    shard_window = Window.partitionBy("shard").orderBy(
        F.xxhash64(F.lit(seed), "draw", "source_number"), "source_number", "draw"
    )
    return draws.select(
        "shard",
        (F.row_number().over(shard_window) - 1).alias("slot"),
        "source_number",
        "epoch",
        F.when(F.expr("index < full_blocks"), shuffled_index)
        .otherwise(F.col("index"))
        .alias("block"),
        F.expr(f"int(least({block_tokens}, {tokens_left_sql})) AS n_tokens"),
    )


def _count_draws_per_shard(
    quotas: DataFrame, shard_blocks: int, seed: int
) -> DataFrame:
    """Expand ``quotas`` by ``shard``, adding each source's ``first_draw`` and count of ``draws``.

    Each slot of a shard samples a source in proportion to the quotas, so the shard's counts are
    multinomial. A source is capped at its quota, and trailing shards cover any sampling shortfall.
    """
    spark = quotas.sparkSession
    num_sources, total_quota, deviation = quotas.selectExpr(
        "count(*)", "zeroifnull(sum(quota))", "zeroifnull(sum(ceil(sqrt(quota))))"
    ).first()
    bin_size = max(1, total_quota // max(1, num_sources))
    # Each source covers a range of ``ticket`` values. Binning makes the range join an equi-join.
    source_ranges = quotas.select(
        "source_number",
        "quota",
        exclusive_running_sum("quota", [], ["source_number"]).alias("low"),
    ).selectExpr(
        "*",
        f"explode(sequence(low DIV {bin_size}, (low + quota - 1) DIV {bin_size})) AS cell",
    )
    samples = spark.range(
        total_quota, numPartitions=compute_task_count(spark, total_quota)
    ).selectExpr(
        f"id DIV {shard_blocks} AS shard",
        f"pmod(xxhash64({seed}, id), {max(1, total_quota)}L) AS ticket",
        f"ticket DIV {bin_size} AS cell",
    )
    sampled_counts = (
        samples.join(source_ranges, "cell")
        .filter("ticket >= low AND ticket < low + quota")
        .groupBy("source_number", "shard")
        .agg(F.expr("count(*) AS draws"))
    )

    first_trailing_shard = math.ceil(total_quota / shard_blocks)
    num_trailing_shards = math.ceil(deviation / shard_blocks)
    shortfalls = quotas.selectExpr(
        "source_number", f"{first_trailing_shard}L AS shard", "quota AS draws"
    )
    return (
        sampled_counts.unionByName(shortfalls)
        .withColumn(
            "start", exclusive_running_sum("draws", ["source_number"], ["shard"])
        )
        .join(quotas, "source_number")
        .selectExpr(
            "*",
            "least(draws, quota - start) AS granted",
            f"IF(shard = {first_trailing_shard}, {num_trailing_shards}, 1) AS ways",
        )
        .selectExpr("*", "explode(sequence(0, ways - 1)) AS way")
        .selectExpr(
            *quotas.columns,
            "shard + way AS shard",
            "start + granted * way DIV ways AS first_draw",
            "granted * (way + 1) DIV ways - granted * way DIV ways AS draws",
        )
        .filter("draws > 0")
        # These few rows explode into one row per draw, so Spark must not coalesce their partitions.
        .repartition(
            compute_task_count(spark, total_quota * PERMUTATION_ROUNDS), "shard"
        )
    )


@dataclass(frozen=True)
class DataMixture:
    """A sampled mixture. ``sources`` has each ``source``, its ``source_size`` and ``target``."""

    sources: DataFrame
    slots: DataFrame
    texts: DataFrame
    sizes: DataFrame
    block_tokens: int

    def blocks(self) -> DataFrame:
        """Return training rows: ``(shard, slot, source, epoch, block, n_tokens, doc_ids, text)``.

        In ``text``, tokens are separated by spaces and documents by newlines. Only a source's last
        block in each epoch can be partial.
        """
        sampled = self._packed("doc_id").filter("n_tokens IS NOT NULL")
        trimmed = sampled.withColumn(
            "parts", F.expr("filter(parts, part -> part.text != '')")
        )
        return trimmed.select(
            *("shard", "slot", "source", "epoch", "block", "n_tokens"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.array_join("parts.text", "\n").alias("text"),
        )

    def usage(self) -> DataFrame:
        """Return ``(doc_id, size, source_size, target, taken, source)`` for every input row.

        ``taken`` counts the document's tokens in the text of the packed blocks, including repeats.
        """
        space_count = F.octet_length("text") - F.octet_length(
            F.replace("text", F.lit(" "))
        )
        doc_usage = (
            self._packed("start", "doc_id", "size")
            .select("source", F.inline("parts"))
            .groupBy("source", "start", "doc_id", "size")
            .agg(F.sum(space_count + (F.col("text") != "").cast("int")).alias("taken"))
            .drop("start")
        )
        empty_docs = self.sizes.filter("size = 0").selectExpr(
            "source", "doc_id", "size", "0L AS taken"
        )
        return _join_by_source(doc_usage.unionByName(empty_docs), self.sources).select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def _packed(self, *doc_columns: str) -> DataFrame:
        """Pack segments into blocks and left join them to the slots that sample them.

        An unsampled block appears once, with null slot columns. ``parts`` lists, in order, each
        document's ``doc_columns`` and its ``text`` truncated to fit the slot, which may be empty.
        """

        def truncate_part(part: Column) -> Column:
            max_tokens = F.greatest(F.col("n_tokens") - part["position"], F.lit(0))
            text = F.call_function(
                "substring_index", part["text"], F.lit(" "), max_tokens
            )
            return F.struct(
                *(part[name].alias(name) for name in doc_columns), text.alias("text")
            )

        parts = F.sort_array(F.collect_list(F.struct("position", *doc_columns, "text")))
        return (
            self._segments()
            .repartition("source_number", "block")
            .groupBy("source_number", "block", "source")
            .agg(parts.alias("parts"))
            .join(self.slots.hint("shuffle_hash"), ["source_number", "block"], "left")
            .withColumn("parts", F.transform("parts", truncate_part))
        )

    def _segments(self) -> DataFrame:
        """Return one row per document and ``block``, with its ``position`` and ``text`` there.

        Documents are ordered by the shuffle key ``lot``, whose leading bits select a hash range
        (``stretch``). A document's token offset is the running sum within its range plus the total
        of all preceding ranges.
        """
        num_tasks = compute_task_count(self.texts.sparkSession, self.sizes.count())
        range_id = F.shiftright("lot", 64 - (RANGES_PER_TASK * num_tasks).bit_length())
        source_numbers = self.sources.select("source", "source_number")

        def with_range_keys(df: DataFrame) -> DataFrame:
            return _join_by_source(df, source_numbers).withColumn("stretch", range_id)

        range_keys = ["source_number", "stretch"]
        range_totals = (
            with_range_keys(self.sizes)
            .groupBy(*range_keys)
            .agg(F.sum("size").alias("total"))
        )
        range_offsets = range_totals.select(
            *range_keys,
            exclusive_running_sum("total", range_keys[:1], range_keys[1:]).alias(
                "base"
            ),
        )
        docs_with_offsets = (
            with_range_keys(self.texts)
            .join(range_offsets.hint("shuffle_hash"), range_keys)
            .withColumn(
                "start",
                F.col("base")
                + exclusive_running_sum("size", range_keys, ["lot", "size", "doc_id"]),
            )
            .filter("size > 0")
            .withColumn("tokens", F.regexp_extract_all("text", F.lit(TOKEN_PATTERN), 0))
        )

        def build_segment(block: Column) -> Column:
            block_start = block * self.block_tokens
            start = F.greatest("start", block_start)
            end = F.least(
                F.col("start") + F.col("size"), block_start + self.block_tokens
            )
            position = (start - block_start).cast("int")
            doc_offset = (start - F.col("start")).cast("int")
            text = F.array_join(
                F.slice("tokens", doc_offset + 1, (end - start).cast("int")), " "
            )
            return F.struct(
                block.alias("block"), position.alias("position"), text.alias("text")
            )

        block_size = self.block_tokens
        spanned_blocks = F.expr(
            f"sequence(start DIV {block_size}, (start + size - 1) DIV {block_size})"
        )
        doc_columns = ["source", "source_number", "start", "doc_id", "size"]
        return docs_with_offsets.select(
            *doc_columns, F.inline(F.transform(spanned_blocks, build_segment))
        )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: float = 3.0,
    block_tokens: int = 1024,
    shard_blocks: int = 4096,
    seed: int = 0,
) -> DataMixture:
    """Sample a mixture of ``docs`` according to ``weights``, a table of ``source`` and ``weight``.

    ``docs`` requires ``doc_id``, ``source`` and ``text``, which is tokenized on ASCII whitespace.
    A total of ``budget`` times the corpus token count is allocated to the sources by weight. Each
    target is capped at ``max_epochs`` times its source's size; the excess is redistributed by
    weight to the other sources, up to their own caps. The mixture meets each target, rounded to a
    whole token, and repeats a block only after all others of its source have been sampled as often.

    A null source is treated like any other. A source without a positive, finite weight gets no
    tokens, and multiple weights for one source are summed. Null and empty texts have size 0, and a
    long text spans multiple blocks. Every row is a separate document, even if it is a duplicate or
    has a null id. Other columns are ignored, and empty input gives an empty mixture.
    """
    if min(block_tokens, shard_blocks) < 1 or min(budget, max_epochs) < 0:
        raise ValueError(
            "blocks and shards must not be empty, nor budget and epochs negative"
        )
    texts = _measure_docs(docs, seed)
    sizes = materialize(texts.drop("text"))
    source_sizes = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = materialize(
        _compute_token_targets(source_sizes, weights, float(budget), max_epochs)
    )
    slots = materialize(_draw_slots(sources, block_tokens, shard_blocks, seed))
    return DataMixture(sources, slots, texts, sizes, block_tokens)
