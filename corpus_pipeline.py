"""Turn the ``documents`` table of a corpus directory into a cleaned, mixed training set.

Each stage takes the session, the output of the previous stage, and the corpus directory. Every
stage except the last preserves its input columns, regardless of their names. All stages process
long texts without truncation, handle nulls in any column and duplicate rows as documented by their
operators, and return an empty table for empty input.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haunts.llm.decontamination import drop_contaminated
from haunts.llm.frames import materialize_and_clean_up, to_valid_utf8
from haunts.llm.jobs import read_table, build_cyclic_weights
from haunts.llm.language import train_language_identifier
from haunts.llm.mixing import mix_sources
from haunts.llm.near_duplicates import NearDuplicateDetector
from haunts.llm.repeats import remove_repeats

logger = logging.getLogger(__name__)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str, *, max_languages: int = 2000
) -> DataFrame:
    """Train on up to ``max_languages`` labels from ``lang`` and drop documents that match none.

    Null texts and texts with no letters are dropped. Documents with a null ``lang`` are classified
    like any other. If there are no labels to train on, a warning is logged and all remaining
    documents are kept.
    """
    identifier = train_language_identifier(
        docs, min_texts=2, max_languages=max_languages
    )
    if identifier.languages:
        return identifier.drop_rejected(docs)
    logger.warning(
        "no text has a lang to learn from, so none is dropped for its language"
    )
    return docs.filter(to_valid_utf8().rlike(r"\p{L}"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate rows and exact or near-duplicate texts, keeping each group's smallest id."""
    return NearDuplicateDetector().deduplicate(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all repeated 200-byte substrings and drop documents that become empty."""
    deduplicated = remove_repeats(docs)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn("n_chars", F.length("text").cast("bigint"))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a word 10-gram, or all the words, of a ``benchmark`` item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_training_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix the sources by weight and return one row per block, with its shard, slot and text."""
    return mix_sources(docs, build_cyclic_weights(docs)).blocks()


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", pack_training_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages. Each output is materialized as Parquet and deleted once the next is written."""

    def run_stages(num_stages: int) -> DataFrame:
        if not num_stages:
            return read_table(spark, sf_dir, "documents")
        _, stage = STAGES[num_stages - 1]
        return materialize_and_clean_up(
            spark, lambda: stage(spark, run_stages(num_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))
