"""Jobs that apply each text operator to the tables in a corpus directory."""

from __future__ import annotations

import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haunts.llm import urls
from haunts.llm.byte_pairs import BytePairCodec
from haunts.llm.centroids import cluster_vectors
from haunts.llm.decontamination import find_contamination
from haunts.llm.frames import materialize_and_clean_up
from haunts.llm.infilling import FillInMiddle
from haunts.llm.language import train_language_identifier
from haunts.llm.mixing import mix_sources
from haunts.llm.near_duplicates import NearDuplicateDetector
from haunts.llm.quotations import format_conversations, link_quotations
from haunts.llm.repeats import find_repeats
from haunts.llm.search import top_inner_products
from haunts.llm.token_counts import LengthHistogram, with_token_counts
from haunts.llm.toxicity import train_toxicity_scorer

URL_RULES = {
    "com/": urls.ALLOW,
    "example.com/en/": urls.BLOCK,
    "www.example.com/en/": urls.ALLOW,
    "net/es/": urls.BLOCK,
    "net/fr/": urls.BLOCK,
}
# Hostname keywords that indicate gambling, pharmacy, adult, lending or advertising spam.
SPAM_WORDS = tuple(
    "casino poker bet bets pills viagra porn xxx payday loans ads adserver".split()
)
DEFAULT_TOKENIZER = "byte_bpe_50k.tiktoken"
# Broadcast up to this many labels to avoid shuffling the texts; above that, use a regular join.
MAX_BROADCAST_LABELS = 2_000_000


def read_table(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/{table_name}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Test whether ``crc32(string(doc_id)) % num_folds`` equals ``fold``; false for a null ID."""
    return F.expr(f"crc32(string(doc_id)) % {num_folds} <=> {fold}")


def build_cyclic_weights(docs: DataFrame, max_weight: int = 3) -> DataFrame:
    """Assign weights 1 to ``max_weight`` round-robin to sources in code point order, nulls last."""
    row_number = F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))
    return (
        docs.select("source")
        .distinct()
        .withColumn("weight", (row_number - 1) % max_weight + 1)
    )


def quantize_embeddings(embeddings: DataFrame, scale: int) -> DataFrame:
    """Return ``(vec_id, vector)`` with each component quantized to ``floor(scale * x)``.

    Non-finite components become null, and out-of-range values are clamped to the ``bigint`` range.
    """
    quantize_expr = (
        f"x -> IF(abs(double(x)) < double('inf'), floor({scale} * double(x)), NULL)"
    )
    return embeddings.selectExpr(
        "vec_id", f"transform(embedding, {quantize_expr}) AS vector"
    )


def resolve_tokenizer_path(path: str) -> str:
    """Return ``path``, or the default byte-level vocabulary in ``$TOKENIZER_DIR`` if it's empty."""
    if path:
        return path
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            "give a tokenizer_path, or name the vocabulary's folder in TOKENIZER_DIR"
        )
    return f"file://{Path(os.environ['TOKENIZER_DIR'], DEFAULT_TOKENIZER).absolute()}"


def judge_page_urls(
    spark: SparkSession, corpus_dir: str, spam_words: Sequence[str] = SPAM_WORDS
) -> DataFrame:
    """Allow or block each page URL using ``URL_RULES``, falling back to a boosted-tree classifier.

    For training, a URL is labelled as blocked if its host contains one of the ``spam_words``. The
    words themselves are not features, so the classifier also blocks hosts that only look similar.
    """
    pages = read_table(spark, corpus_dir, "pages").select("page_id", "url")
    spam_array = F.lit(list(spam_words)).cast("array<string>")
    is_spam = F.arrays_overlap(F.split("host", "[^a-z]+"), spam_array)
    classifier = urls.train_url_classifier(
        urls.split_urls(pages).withColumn("blocked", is_spam)
    )
    classified_df = urls.filter_urls(pages, URL_RULES, classifier)
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def group_near_duplicates(
    spark: SparkSession, corpus_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Cluster exact and near-duplicate documents, and flag the one to keep in each cluster."""
    return NearDuplicateDetector(threshold).classes(
        read_table(spark, corpus_dir, "documents")
    )


def identify_languages(
    spark: SparkSession, corpus_dir: str, max_languages: int = 2000
) -> DataFrame:
    """Predict each document's language, training on the two thirds that are not ``held_out``."""
    docs = read_table(spark, corpus_dir, "documents").withColumn(
        "held_out", in_fold(1, 3)
    )
    identifier = train_language_identifier(
        docs.filter("NOT held_out"), max_languages=max_languages
    )
    return identifier.identify(docs.select("doc_id", "held_out", "text")).drop("text")


def audit_benchmark_overlap(
    spark: SparkSession, corpus_dir: str, window: int = 10
) -> DataFrame:
    """Count each document's words that overlap the benchmark, and hash the matched item IDs."""
    docs, benchmark = (
        read_table(spark, corpus_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark, window).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def mix_corpus_sources(
    spark: SparkSession, corpus_dir: str, seed: int = 0
) -> DataFrame:
    """Mix sources using ``build_cyclic_weights`` and report the words used from each document."""
    docs = read_table(spark, corpus_dir, "documents")
    return mix_sources(docs, build_cyclic_weights(docs), seed=seed).usage()


def search_embeddings(
    spark: SparkSession,
    corpus_dir: str,
    k: int = 20,
    query_every: int = 20,
    scale: int = 64,
) -> DataFrame:
    """Find the top ``k`` other vectors by inner product for each query vector.

    Queries are the vectors whose ID is divisible by ``query_every``. Each component ``x`` is
    quantized to ``floor(scale * x)``, so scores and ties are exact.
    """
    vectors = quantize_embeddings(read_table(spark, corpus_dir, "embeddings"), scale)
    queries = vectors.filter(F.col("vec_id") % query_every == 0)
    return top_inner_products(queries, vectors, k, skip_own_id=True)


def audit_repeated_passages(
    spark: SparkSession, corpus_dir: str, length: int = 200
) -> DataFrame:
    """Remove all repeated substrings of ``length`` bytes, and hash each document's remainder."""
    repeats_df = find_repeats(
        read_table(spark, corpus_dir, "documents").select("doc_id", "text"), length
    )
    return repeats_df.selectExpr(
        "doc_id",
        "bigint(zeroifnull(octet_length(text))) AS n_bytes",
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(array_join(CAST(kept_parts AS array<string>), ''), 256) AS kept_sha256",
    )


def count_corpus_tokens(
    spark: SparkSession, corpus_dir: str, tokenizer_path: str = ""
) -> DataFrame:
    """Return the exact histogram of document token counts, with quantiles and truncated totals.

    ``tokenizer_path`` defaults to the byte-level vocabulary in the directory given by the
    ``TOKENIZER_DIR`` environment variable.
    """
    docs = read_table(spark, corpus_dir, "documents")
    return LengthHistogram(
        with_token_counts(docs, resolve_tokenizer_path(tokenizer_path))
    ).table()


def score_toxicity(
    spark: SparkSession, corpus_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Score every document for toxicity, training on labelled documents that are not ``held_out``.

    A document with multiple labels is treated as toxic if any of them is toxic.
    """
    docs = read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, corpus_dir, "labels").filter(~in_fold(2, 4))
    labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    if labels.count() <= MAX_BROADCAST_LABELS:
        labels = F.broadcast(labels)
    scored_df = train_toxicity_scorer(docs.join(labels, "doc_id")).score(docs)
    return scored_df.select(
        "doc_id",
        in_fold(2, 4).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
        "ordinary_log_likelihood",
        "toxic_log_likelihood",
        "excess_log_ratio",
    )


def build_chat_transcripts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Format each conversation as a transcript in reply order, with quoted text removed."""
    return format_conversations(
        link_quotations(read_table(spark, corpus_dir, "conversations"))
    )


def cluster_embeddings(
    spark: SparkSession,
    corpus_dir: str,
    k: int = 8,
    rounds: int = 10,
    dimensions: int = 64,
    scale: int = 1024,
    seed: int = 3,
) -> DataFrame:
    """Assign each vector to the nearest of ``k`` centroids, and report cluster inertia.

    Each component ``x`` is quantized to ``floor(scale * x)``, so distances and ties are exact.
    """
    vectors = quantize_embeddings(read_table(spark, corpus_dir, "embeddings"), scale)
    clustering = cluster_vectors(vectors, k, rounds, dimensions, seed)
    return clustering.members.join(
        F.broadcast(clustering.clusters()), "cluster"
    ).selectExpr(
        "vec_id",
        "cluster",
        "distance",
        "cluster_inertia",
        "inertia",
        "sha2(array_join(centroid, ','), 256) AS centroid_sha256",
    )


def audit_fill_in_middle(
    spark: SparkSession,
    corpus_dir: str,
    unit: str = "line",
    rate: int = 100,
    seed: int = 7,
) -> DataFrame:
    """Apply the fill-in-the-middle transform to the documents, invert it, and hash both results."""
    infilling = FillInMiddle(unit, rate, seed=seed)
    docs = read_table(spark, corpus_dir, "documents")
    return infilling.restore(infilling.transform(docs)).selectExpr(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        "sha2(output, 256) AS output_sha256",
        "sha2(restored, 256) AS restored_sha256",
    )


def audit_token_round_trip(
    spark: SparkSession, corpus_dir: str, tokenizer_path: str = ""
) -> DataFrame:
    """Round-trip each document through byte-level BPE, and hash the token IDs and decoded bytes.

    ``tokenizer_path`` defaults to the rank file in the directory given by the ``TOKENIZER_DIR``
    environment variable.
    """
    codec = BytePairCodec(spark, resolve_tokenizer_path(tokenizer_path))
    docs = read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    audit_exprs = [
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(token_ids, ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    ]
    return materialize_and_clean_up(
        spark,
        lambda: codec.decode(codec.encode(docs)).selectExpr("doc_id", *audit_exprs),
    )
