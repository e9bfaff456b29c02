"""Cluster near-duplicate documents using ProbMinHash, LSH banding and exact verification.

Texts whose signatures match on a whole band share a bucket. Buckets are never expanded into all
pairs. Members are first verified against a single pivot, which resolves most buckets. Where a
bucket still spans several clusters, exact similarity bounds prune nearly all cross-cluster pairs,
and the rest are verified. This loses no link that all-pairs verification of every bucket would
have found. Column names refer to a cluster as a ``class``.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haunts.llm import arrays
from haunts.llm.frames import materialize_and_clean_up, to_valid_utf8
from haunts.llm.probminhash import Shingles, compute_signatures, similarities
from haunts.operators.components import connected_components
from haunts.operators.skew import fanout_join, join_aggregate, restrict
from haunts.sources.scratch import materialize

# Iteration n over the unresolved texts generates about MAX_PAIR_GROWTH ** n pairs per index entry.
MAX_PAIR_GROWTH = 8
# A text's remainder from a given shingle on: its shingle count and weight, and the text's total.
REMAINDER_COLUMNS = ["shingles", "weight", "total"]
# Prevents floating-point rounding from rejecting a similarity exactly at the threshold.
ROUNDING_TOLERANCE = 1e-9


def _text_digest() -> Column:
    """Return a digest of ``text``. A null text matches only a null text with the same id."""
    return F.coalesce(
        F.unhex(F.sha2("text", 256)), F.expr("binary(string(doc_id))"), F.lit(b"")
    )


def _row_key(digest: Column) -> Column:
    return F.concat(digest, F.expr("binary(concat_ws(':', '', doc_id))")).alias(
        "row_key"
    )


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Links texts whose ``shingle_words``-word shingles have a similarity of ``threshold`` or more.

    The metric is the probability Jaccard similarity of the shingle counts, and a cluster is a
    connected component of the links. Case and ASCII punctuation are ignored. Every link is verified
    on the full texts. A pair with similarity ``s`` shares no bucket with probability
    ``(1 - s ** band_size) ** bands``, by default 0.00006 at the threshold and far less above it.

    ``docs`` requires an integer ``doc_id`` and a ``text``; other columns are ignored. Identical
    texts always share a cluster, including empty texts and duplicate rows. A text shorter than a
    shingle counts as one shingle, and a text without words has no near duplicates. A null text is a
    duplicate only of a null text with the same id. Empty input returns no rows.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 6

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_size) < 1
        ):
            raise ValueError("the threshold must be in (0, 1], and all sizes positive")

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, class_id, class_size, kept)`` for every row.

        ``class_id`` is the smallest id in the cluster, or null if all its ids are null. ``kept``
        flags that document and any rows with the same id and text.
        """
        return self._classify(docs).drop("row_key")

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Return exactly one row per cluster, the one with the smallest id, with all columns."""
        kept_keys = self._classify(docs).filter("kept").select("row_key")
        keyed_docs = docs.select(_row_key(_text_digest()), F.struct("*").alias("row"))
        return (
            keyed_docs.dropDuplicates(["row_key"])
            .join(kept_keys, "row_key", "left_semi")
            .select("row.*")
        )

    def _classify(self, docs: DataFrame) -> DataFrame:
        def build() -> DataFrame:
            hashed_docs = materialize(
                docs.select(
                    "doc_id",
                    _text_digest().alias("digest"),
                    self._buckets().alias("buckets"),
                )
            )
            distinct_texts = hashed_docs.groupBy("digest").agg(
                F.min("doc_id").alias("doc_id"),
                F.count("*").alias("copies"),
                F.any_value("buckets").alias("buckets"),
            )
            nodes = materialize(
                distinct_texts.withColumn("node", F.monotonically_increasing_id())
            )
            labeled_nodes = _with_class(
                nodes.drop("buckets"), self._components(nodes, docs)
            )
            representative = F.min(
                F.struct(F.isnull("doc_id"), "doc_id", _row_key(F.col("digest")))
            )
            cluster_summary = labeled_nodes.groupBy("class").agg(
                representative.alias("first"), F.sum("copies").alias("class_size")
            )
            clusters_by_digest = join_aggregate(
                labeled_nodes.select("digest", "class"), cluster_summary, "class"
            )
            row_key = _row_key(F.col("digest"))
            return hashed_docs.join(clusters_by_digest, "digest").select(
                row_key,
                "doc_id",
                F.col("first.doc_id").alias("class_id"),
                "class_size",
                (F.col("first.row_key") == row_key).alias("kept"),
            )

        return materialize_and_clean_up(docs.sparkSession, build)

    def _components(self, nodes: DataFrame, docs: DataFrame) -> DataFrame:
        """Return ``(node, class)`` for each distinct text with at least one link."""
        node_buckets = nodes.select("node", F.explode("buckets").alias("bucket"))
        shared_buckets = node_buckets.groupBy("bucket").count().filter("count > 1")
        members = materialize(join_aggregate(node_buckets, shared_buckets, "bucket"))
        candidates = restrict(nodes, members.select("node")).select(
            _row_key(F.col("digest")), "node"
        )
        texts = docs.select(
            _row_key(_text_digest()), to_valid_utf8().alias("text")
        ).join(candidates, "row_key")
        texts = materialize(texts.select("node", "text").distinct())

        # A bucket's pivot is the text with the most collisions: the original, if there is one.
        collision_counts = members.groupBy("node").agg(F.sum("count").alias("met"))
        pivots = join_aggregate(members, collision_counts, "node").groupBy("bucket")
        pivots = pivots.agg(F.expr("max_by(node, struct(met, node)) AS pivot"))
        members = materialize(
            join_aggregate(members, pivots, "bucket").filter("node != pivot")
        )
        labels = _label_components(self._verify(members, texts))

        labeled_members = _with_class(members, labels)
        unresolved = restrict(
            labeled_members,
            _find_cross_class_keys(labeled_members, "bucket").select("bucket"),
        )
        unresolved = texts.join(unresolved.select("node", "class").distinct(), "node")
        return self._link_undecided(self._rare_shingles(unresolved), labels, texts)

    def _buckets(self) -> Column:
        def hash_bands(texts: pa.Array) -> pa.Array:
            shingles = Shingles.of(texts, self.shingle_words)
            has_shingles = shingles.totals() > 0
            signatures = compute_signatures(shingles, self.bands * self.band_size)[
                has_shingles
            ]
            bands = signatures.reshape(-1, self.band_size)
            band_ids = np.arange(len(bands), dtype=np.uint64) % self.bands
            hashes = arrays.hash_columns([band_ids, *bands.T], len(bands))
            return arrays.lists(hashes.view(np.int64), has_shingles * self.bands)

        @F.arrow_udf("array<bigint>")
        def buckets_udf(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [hash_bands(chunk) for chunk in arrays.iter_chunks(texts)]
            )

        return buckets_udf(to_valid_utf8())

    def _verify(self, pairs: DataFrame, texts: DataFrame) -> DataFrame:
        """Materialize the distinct ``(node, pivot)`` pairs that meet the similarity threshold."""

        @F.arrow_udf("double")
        def similarity_udf(left: pa.Array, right: pa.Array) -> pa.Array:
            chunk_scores = [
                similarities(
                    *(
                        Shingles.of(side[chunk_slice], self.shingle_words)
                        for side in (left, right)
                    )
                )
                for chunk_slice in arrays.chunk_slices(left, right)
            ]
            return pa.array(np.concatenate(chunk_scores))

        # Attach one text before joining on the pivot, so Spark sees the true size of a skewed
        # pivot's partition and splits it across tasks.
        pairs_with_texts = (
            pairs.select("node", "pivot")
            .distinct()
            .join(texts, "node")
            .join(texts.toDF("pivot", "pivot_text"), "pivot")
        )
        is_similar = (
            similarity_udf("text", "pivot_text") >= self.threshold - ROUNDING_TOLERANCE
        )
        return materialize(pairs_with_texts.filter(is_similar).select("node", "pivot"))

    def _rare_shingles(self, texts: DataFrame) -> DataFrame:
        """Index each ``shingle`` that could be the rarest one a text shares with a near duplicate.

        This is prefix filtering. Only shingles that occur in several clusters can be shared with
        another cluster, and the similarity is at most the fraction of a text's weight that remains
        from the rarest shared shingle on.
        """

        def explode_shingles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk_slice in arrays.chunk_slices(batch["text"]):
                    shingles = Shingles.of(
                        batch["text"][chunk_slice], self.shingle_words
                    )
                    yield pa.record_batch(
                        {
                            "node": batch["node"][chunk_slice].take(shingles.rows),
                            "class": batch["class"][chunk_slice].take(shingles.rows),
                            "shingle": shingles.hashes.view(np.int64),
                            "count": shingles.counts,
                            "total": shingles.totals()[shingles.rows].astype(np.int64),
                        }
                    )

        schema = "node bigint, class bigint, shingle bigint, count bigint, total bigint"
        shingles = materialize(texts.mapInArrow(explode_shingles, schema))
        frequency_window = Window.partitionBy("node").orderBy(
            F.desc("holders"), "shingle"
        )
        return materialize(
            join_aggregate(
                shingles, _find_cross_class_keys(shingles, "shingle"), "shingle"
            )
            .withColumn("shingles", F.count("*").over(frequency_window))
            .withColumn("weight", F.sum("count").over(frequency_window))
            .filter(
                F.col("weight")
                >= (self.threshold - ROUNDING_TOLERANCE) * F.col("total")
            )
            .select("shingle", "node", *REMAINDER_COLUMNS)
        )

    def _link_undecided(
        self, entries: DataFrame, labels: DataFrame, texts: DataFrame
    ) -> DataFrame:
        """Extend ``labels`` with all links between texts indexed under the same shingle.

        For each shingle, the texts outside its largest cluster probe for candidates, first among
        the distinct remainders and then among the other clusters that have those remainders. If
        that would generate too many pairs, a sample is processed first, and the clusters it merges
        need no further comparison.
        """
        remainder_keys = ["shingle", *REMAINDER_COLUMNS]
        for iteration in itertools.count(1):
            entries = materialize(_with_class(entries, labels))
            largest_clusters = (
                entries.groupBy("shingle", "class").count().groupBy("shingle")
            )
            largest_clusters = largest_clusters.agg(
                F.expr("max_by(class, struct(count, class)) AS largest")
            )
            probes = join_aggregate(entries, largest_clusters, "shingle").filter(
                "class != largest"
            )
            probe_columns = [
                f"{name} AS own_{name}" for name in ["class", *REMAINDER_COLUMNS]
            ]
            probes = materialize(
                probes.selectExpr("shingle", "node AS pivot", *probe_columns)
            )
            candidate_groups = fanout_join(
                probes, entries.groupBy(*remainder_keys).count(), ["shingle"]
            )
            candidate_groups = materialize(
                candidate_groups.filter(self._within_reach())
            )
            if not (num_pairs := candidate_groups.agg(F.sum("count")).first()[0]):
                return labels

            sample_fraction = MAX_PAIR_GROWTH**iteration * entries.count() / num_pairs
            is_sampled = (
                F.pmod(F.xxhash64("pivot", F.lit(iteration)), F.lit(2**53))
                < sample_fraction * 2**53
            )
            clusters = entries.select(*remainder_keys, "class").distinct()
            candidate_clusters = join_aggregate(
                candidate_groups.filter(is_sampled), clusters, remainder_keys
            ).filter("class != own_class")
            candidate_pairs = fanout_join(
                materialize(candidate_clusters), entries, [*remainder_keys, "class"]
            )
            if not (new_links := self._verify(candidate_pairs, texts)).isEmpty():
                labels = _label_components(labels.union(new_links))
            if sample_fraction >= 1:
                return labels
            processed = probes.filter(is_sampled).selectExpr("shingle", "pivot AS node")
            entries = entries.join(processed, ["shingle", "node"], "left_anti")

    def _within_reach(self) -> Column:
        """Check whether two texts could meet the threshold if their remainders overlap maximally.

        If they share fractions ``a`` and ``b`` of their weights, their similarity is at most
        ``1 / (1 / a + 1 / b - 1)``. Shingles in excess of the other text's count cannot be shared.
        """
        inverse_bound_sql = """
            total / (weight - greatest(shingles - own_shingles, 0))
            + own_total / (own_weight - greatest(own_shingles - shingles, 0)) - 1"""
        return F.expr(inverse_bound_sql) * (self.threshold - ROUNDING_TOLERANCE) <= 1


def _label_components(links: DataFrame) -> DataFrame:
    return materialize(
        connected_components(links).selectExpr("id AS node", "component AS class")
    )


def _with_class(df: DataFrame, labels: DataFrame) -> DataFrame:
    labeled = df.drop("class").join(labels, "node", "left")
    return labeled.withColumn("class", F.coalesce("class", "node"))


def _find_cross_class_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the ``key`` values found in several clusters, with their row count as ``holders``."""
    aggregations = [
        F.expr("count(*) AS holders"),
        F.expr("min(class) < max(class) AS contested"),
    ]
    return df.groupBy(key).agg(*aggregations).filter("contested").drop("contested")
