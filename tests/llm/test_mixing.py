"""Test source mixing: token targets, block packing and sharding."""

from __future__ import annotations

import random
import statistics
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from haunts.llm.jobs import mix_corpus_sources, build_cyclic_weights
from haunts.llm.mixing import mix_sources, permute
from haunts.session import overriding
from tests.llm.support import table
from tests.support import assert_rows, get_physical_plan, get_sample_dir

DOCS_SCHEMA = "doc_id bigint, source string, text string"
WEIGHTS_SCHEMA = "source string, weight double"


def make_numbered_text(doc_id: int, num_tokens: int) -> str:
    return " ".join(f"{doc_id}.{i}" for i in range(num_tokens))


def test_permute_is_bijective_and_depends_on_key(spark):
    rows = [
        (size, key, index)
        for size in (1, 2, 7, 300)
        for key in (1, 2)
        for index in range(size)
    ]
    indices = table(spark, "size bigint, key bigint, index bigint", rows)
    permuted = indices.withColumn(
        "to", permute(F.col("index"), F.col("size"), F.col("key"))
    ).collect()
    assert (
        sorted((size, key, new_index) for size, key, _, new_index in permuted) == rows
    )
    assert (
        len(
            {
                (index, new_index)
                for size, _, index, new_index in permuted
                if size == 300 and index != new_index
            }
        )
        > 580
    )


def test_redistributes_excess_budget_of_capped_sources(spark):
    sizes = {"B": 900, "a": 10, "z": 100, "é": 140, None: 50}
    rows = [
        (doc_id, source, make_numbered_text(doc_id, size))
        for doc_id, (source, size) in enumerate(sizes.items())
    ]
    docs = table(spark, DOCS_SCHEMA, rows)
    # Weights 1, 2, 3, 1, 2: three sources are capped at 3x their size, and two split the remainder.
    targets = [360, 30, 300, 360, 150]
    assert_rows(
        mix_sources(docs, build_cyclic_weights(docs), block_tokens=16).usage(),
        [
            (doc_id, size, size, float(target), target, source)
            for doc_id, ((source, size), target) in enumerate(
                zip(sizes.items(), targets)
            )
        ],
    )


def test_targets_match_iterative_redistribution(spark):
    rng = random.Random(3)
    sizes = {f"s{i}": int(1.35**i) for i in range(24)}
    weights = {source: float(rng.randint(1, 9)) for source in sizes}
    capped, iterations = {}, 0
    while True:
        budget, uncapped = (
            sum(sizes.values()) - sum(capped.values()),
            sizes.keys() - capped.keys(),
        )
        shares = {
            source: budget * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        newly_capped = {
            source: 3.0 * sizes[source]
            for source in uncapped
            if shares[source] > 3 * sizes[source]
        }
        if not newly_capped:
            break
        capped, iterations = capped | newly_capped, iterations + 1
    assert iterations > 1
    docs = table(
        spark,
        DOCS_SCHEMA,
        [(0, source, make_numbered_text(0, size)) for source, size in sizes.items()],
    )
    usage = mix_sources(
        docs, table(spark, WEIGHTS_SCHEMA, weights.items()), block_tokens=16
    ).usage()
    expected = [
        (source, target, round(target)) for source, target in (capped | shares).items()
    ]
    assert_rows(usage.select("source", "target", "taken"), expected)


def test_blocks_match_usage_regardless_of_row_order_and_partitioning(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, rng.choice("aaaabc"), make_numbered_text(doc_id, rng.randint(1, 90)))
        for doc_id in range(400)
    ]
    rows.append((400, "a", make_numbered_text(400, 5000)))
    weights = table(spark, WEIGHTS_SCHEMA, [("a", 1.0), ("b", 1.0), ("c", 2.0)])
    mix = mix_sources(
        table(spark, DOCS_SCHEMA, rows), weights, block_tokens=8, shard_blocks=40
    )
    blocks = mix.blocks().collect()
    usage = mix.usage().collect()

    token_counts = Counter(token for block in blocks for token in block.text.split())
    tokens_per_doc = Counter(
        int(token.split(".")[0]) for token in token_counts.elements()
    )
    assert {doc.doc_id: doc.taken for doc in usage if doc.taken} == tokens_per_doc
    assert max(token_counts.values()) == 3
    for block in blocks:
        assert len(block.text.split()) == block.n_tokens
        assert [
            int(line.split(".")[0]) for line in block.text.split("\n")
        ] == block.doc_ids
    for source in mix.sources.collect():
        block_sizes = [
            block.n_tokens for block in blocks if block.source == source.source
        ]
        assert sum(block_sizes) == pytest.approx(source.target, abs=0.5)
        assert sum(size < 8 for size in block_sizes) <= 3

    assert len({(block.shard, block.slot) for block in blocks}) == len(blocks)
    first_shards = [
        [block.source for block in blocks if block.shard == shard]
        for shard in range(60)
    ]
    share = statistics.mean(block.source == "c" for block in blocks)
    assert {len(shard) for shard in first_shards} == {40}
    variance = statistics.variance(shard.count("c") for shard in first_shards)
    assert variance == pytest.approx(40 * share * (1 - share), rel=0.5)

    assert not any(
        keyword in get_physical_plan(mix.blocks())
        for keyword in ("Python", "Arrow", "Cartesian")
    )
    with overriding(spark, {"spark.sql.shuffle.partitions": 3}):
        reordered_mix = mix_sources(
            table(spark, DOCS_SCHEMA, rows[::-1]),
            weights,
            block_tokens=8,
            shard_blocks=40,
        )
        assert_rows(reordered_mix.blocks(), blocks)


def test_usage_counts_tokens_actually_packed_into_blocks(spark):
    docs = table(
        spark,
        DOCS_SCHEMA,
        [(doc_id, "a", make_numbered_text(doc_id, 10)) for doc_id in range(5)],
    )
    mix = mix_sources(docs, build_cyclic_weights(docs), block_tokens=8)
    # Simulate texts being truncated after their token counts were computed.
    truncated_mix = replace(
        mix, texts=mix.texts.withColumn("text", F.substring_index("text", " ", 6))
    )
    assert_rows(truncated_mix.usage().select("size", "taken"), 5 * [(10, 6)])
    assert (
        sum(len(block.text.split()) for block in truncated_mix.blocks().collect())
        == 5 * 6
    )


def test_handles_edge_case_rows_and_weights(spark):
    rows = [
        (1, "a", "x\x0by\u00a0z"),
        (1, "a", "x\x0by\u00a0z"),
        (None, "a", "w"),
        (2, "a", None),
    ]
    rows += [(3, "empty", " "), (4, "unweighted", "p q r"), (5, "negative", "s t")]
    docs = table(
        spark, f"{DOCS_SCHEMA}, size int, tokens int", [(*row, 7, 7) for row in rows]
    )
    weights = table(
        spark,
        WEIGHTS_SCHEMA,
        [("a", 1.0), ("empty", 1.0), ("negative", -1.0), ("gone", 1.0)],
    )
    usage = mix_sources(docs, weights).usage().select("doc_id", "size", "taken")
    assert_rows(
        usage,
        [
            (1, 2, 4),
            (1, 2, 4),
            (None, 1, 2),
            (2, 0, 0),
            (3, 0, 0),
            (4, 3, 0),
            (5, 2, 0),
        ],
    )


def test_mix_meets_targets_on_sample_corpus(spark):
    usage = mix_corpus_sources(spark, get_sample_dir("sf0.01")).toPandas()
    sources = usage.groupby("source").agg({"taken": "sum", "target": "max"})
    assert (usage["taken"] <= 3 * usage["size"]).all()
    assert ((sources.taken - sources.target).abs() <= 0.5).all()
    assert sources.target.sum() == pytest.approx(usage["size"].sum())
