"""Test Wu-Manber search and benchmark overlap detection against a brute-force reference."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from haunts.llm.decontamination import drop_contaminated, find_contamination
from haunts.llm.jobs import audit_benchmark_overlap
from haunts.llm.jobs_sql import BENCHMARK_OVERLAP
from haunts.llm.wu_manber import PatternSet
from tests.llm.support import TEXTS_SCHEMA, random_text, run_sql, table, words
from tests.support import assert_rows, get_physical_plan, get_sample_dir

ITEMS_SCHEMA = "item_id bigint, text string"


def split(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def expected_hits(text: str | None, items: list[tuple]) -> tuple:
    tokens = split(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in ((item_id, split(item)) for item_id, item in items):
        width = min(10, len(item))
        ngrams = {item[i : i + width] for i in range(len(item) - width + 1) if item}
        for start in (i for i in range(len(tokens)) if tokens[i : i + width] in ngrams):
            hit_positions.update(range(start, start + width))
            matched_ids.add(item_id)
    return (
        len(tokens),
        sorted(hit_positions),
        sorted(map(str, matched_ids - {None})),
        len(hit_positions),
        bool(hit_positions),
    )


@settings(max_examples=100, deadline=None, derandomize=True)
@given(st.randoms(use_true_random=True), st.integers(0, 900))
def test_search_finds_every_occurrence(rng, size):
    text = bytes(rng.choices(b"ab\x00", [8, 2, 1], k=size))
    spans = [
        (rng.randint(0, size), rng.choice([1, 3, 9, 21, 45, 300])) for _ in range(12)
    ]
    patterns = sorted(
        {(text + b"\x00a")[start : start + length] for start, length in spans}
    )
    data = np.frombuffer(b"".join(patterns), np.uint8)
    sizes = np.array(list(map(len, patterns)))
    pattern_set = PatternSet(data, sizes.cumsum() - sizes, sizes)
    matches = zip(*pattern_set.find(np.frombuffer(text, np.uint8)))
    assert sorted(matches) == [
        (start, pattern_id)
        for start in range(size)
        for pattern_id, pattern in enumerate(patterns)
        if text.startswith(pattern, start)
    ]


@pytest.mark.parametrize(
    "part_bytes", [1 << 20, 200], ids=["one part", "several parts"]
)
def test_hits_match_brute_force_ngram_search(spark, part_bytes):
    rng = random.Random(1)
    item = words(rng, 25, "south")
    items = [
        (2, " ".join(item)),
        (10, ", ".join(item[5:17])),
        (3, "Tiny É item"),
        (4, "solo"),
    ]
    items += [
        (4, "second text"),
        (4, "solo"),
        (5, None),
        (6, " ?! "),
        (None, "nameless words"),
    ]
    texts = [
        " ".join(item[:9]),
        "\n".join(item[:10]),
        f"x{' '.join(item[:10])}",
        " ".join(item[3:20]),
    ]
    texts += [
        None,
        "",
        "...",
        "TINY É_item",
        "tiny é item",
        "solo solos Solo",
        "nameless words",
    ]
    texts += [
        "ends with second",
        "text begins",
        f"{random_text(rng, 200_000)} second--text",
    ]
    rows = [*enumerate(texts), (None, "solo"), (1, texts[1])]
    docs = table(spark, TEXTS_SCHEMA, rows)
    benchmark = table(spark, ITEMS_SCHEMA, items)
    result = find_contamination(docs, benchmark, part_bytes=part_bytes)
    assert_rows(result, [(*row, *expected_hits(row[1], items)) for row in rows])


def test_distinguishes_similar_ngrams(spark):
    items = [(1, "dog bites man"), (2, "man bites dog"), (3, "Dog bites man")]
    items += [(4, "underestimate"), (5, "underestimata")]
    rows = [(1, "a dog bites man"), (2, "man bites dog"), (3, "underestimata")]
    result = find_contamination(
        table(spark, TEXTS_SCHEMA, rows), table(spark, ITEMS_SCHEMA, items)
    )
    assert_rows(result, [(*row, *expected_hits(row[1], items)) for row in rows])


def test_multi_megabyte_benchmark_uses_single_scan(spark):
    tokens_expr = "transform(sequence(1, 50), at -> hex(xxhash64(id, at) & 1048575))"
    items = spark.range(20_000).selectExpr(
        "id AS item_id", f"array_join({tokens_expr}, ' ') AS text"
    )
    docs = items.filter("item_id % 5000 = 0").selectExpr(
        "item_id", "concat('x ', text) AS text"
    )
    result = find_contamination(docs, items)
    assert get_physical_plan(result).count("ArrowEvalPython") == 1
    expected = [(item_id, [str(item_id)], 50) for item_id in range(0, 20_000, 5000)]
    assert_rows(result.select("item_id", "item_ids", "n_hit"), expected)


def test_drop_contaminated_searches_once_and_preserves_columns(spark):
    rows = [(1, "clean", 1, 2, True), (2, "a leak", 1, 2, False), (3, None, 1, 2, True)]
    docs = table(
        spark, f"{TEXTS_SCHEMA}, row int, n_hit int, contaminated boolean", rows
    )
    clean_docs = drop_contaminated(docs, table(spark, ITEMS_SCHEMA, [(1, "leak")]))
    assert_rows(clean_docs, [rows[0], rows[2]])
    assert (
        get_physical_plan(clean_docs).split("Initial Plan")[0].count("ArrowEvalPython")
        == 1
    )
    assert_rows(drop_contaminated(docs, table(spark, ITEMS_SCHEMA, [])), rows)


def test_job_matches_reference_sql_on_sample_corpus(spark):
    corpus_dir = get_sample_dir("sf0.001")
    assert_rows(
        audit_benchmark_overlap(spark, corpus_dir),
        run_sql(corpus_dir, BENCHMARK_OVERLAP),
    )
