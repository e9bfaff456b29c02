"""Allow or block URLs with host and path rules, falling back to gradient-boosted trees."""

from __future__ import annotations

import string
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haunts.llm.frames import with_struct_fields
from haunts.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
HOST_PATH_QUERY_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
SUFFIX_KINDS = ("top_level", "domain", "extension")
# Hash buckets per suffix kind. This bounds the size of the broadcast statistics.
SUFFIX_HASH_BUCKETS = 1 << 18
# Each suffix's block rate is smoothed toward a prior of 0.5, weighted as this many URLs.
PRIOR_URLS = 10


def _extract_url_part(group_index: int) -> Column:
    return F.coalesce(
        F.regexp_extract("url", HOST_PATH_QUERY_PATTERN, group_index), F.lit("")
    )


def split_urls(urls: DataFrame) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, both empty if it is null or has no ``://``.

    The host runs from the first ``://`` to the next ``/``, ``?``, ``#`` or the end of the URL, with
    A-Z lowercased. The path runs from there to the next ``?``, ``#`` or the end of the URL.
    """
    host = F.translate(
        _extract_url_part(1), string.ascii_uppercase, string.ascii_lowercase
    )
    return urls.withColumns({"host": host, "path": _extract_url_part(2)})


def apply_rules(urls: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Add ``host``, ``path``, the longest matching ``rule`` and its ``verdict``.

    ``rules`` maps a host and path prefix, such as ``example.com/en/``, to ``allow`` or ``block``. A
    rule matches URLs on its host or any subdomain whose path starts with the prefix. Ties on length
    go to the rule listed first. ``rule`` and ``verdict`` are null if no rule matches.
    """
    rule_matches = []
    for rule in sorted(rules, key=len, reverse=True):
        if rules[rule] not in (ALLOW, BLOCK):
            raise ValueError(f"the verdict of {rule!r} must be {ALLOW!r} or {BLOCK!r}")
        host, slash, path = rule.partition("/")
        host_matches = F.concat(F.lit("."), "host").endswith(f".{host.lower()}")
        outcome = F.struct(
            F.lit(rule).alias("rule"), F.lit(rules[rule]).alias("verdict")
        )
        rule_matches.append(
            F.when(host_matches & F.col("path").startswith(slash + path), outcome)
        )
    no_match = F.lit(None).cast("struct<rule: string, verdict: string>")
    return with_struct_fields(split_urls(urls), F.coalesce(*rule_matches, no_match))


def _match_ratio(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)) / F.greatest(F.length(text), F.lit(1))


def _entropy(text: Column) -> Column:
    """Return the Shannon entropy of the text's character distribution, in bits per character."""
    length = F.length(text)

    def add_entropy_term(acc: Column, char: Column) -> Column:
        probability = (length - F.length(F.replace(text, char))) / F.greatest(
            length, F.lit(1)
        )
        return acc - F.zeroifnull(probability * F.log2(probability))

    return F.aggregate(
        F.array_distinct(F.split(text, "")), F.lit(0.0), add_entropy_term
    )


def lexical_features() -> dict[str, Column]:
    """Return the classifier's lexical feature expressions over the output of ``split_urls``."""
    url = F.coalesce("url", F.lit(""))
    host = F.col("host")
    path = F.col("path")
    query = _extract_url_part(3)
    return {
        "length": F.length(url),
        "host_length": F.length(host),
        "path_length": F.length(path),
        "query_length": F.length(query),
        "host_depth": F.regexp_count(host, F.lit("[^.]+")),
        "path_depth": F.regexp_count(path, F.lit("[^/]+")),
        "digit_ratio": _match_ratio(url, "[0-9]"),
        "host_digit_ratio": _match_ratio(host, "[0-9]"),
        "host_hyphen_ratio": _match_ratio(host, "-"),
        "escape_ratio": _match_ratio(url, "%"),
        "entropy": _entropy(url),
        "host_entropy": _entropy(host),
        "parameters": F.regexp_count(query, F.lit("[^&;]+")),
        "numeric_parameters": F.regexp_count(query, F.lit("=[0-9]+(?![^&;])")),
    }


def _suffix_hash_buckets() -> dict[str, Column]:
    suffixes = (
        F.substring_index("host", ".", -1),
        F.substring_index("host", ".", -2),
        F.lower(F.regexp_extract("path", r"\.(\w{1,8})$", 1)),
    )
    return {
        kind: F.pmod(F.xxhash64(suffix), F.lit(SUFFIX_HASH_BUCKETS))
        for kind, suffix in zip(SUFFIX_KINDS, suffixes, strict=True)
    }


def _url_fold() -> Column:
    return F.pmod(F.hash("url"), F.lit(2))


def _compute_suffix_statistics(labelled: DataFrame) -> DataFrame:
    """Compute the log count and smoothed block rate per suffix bucket in each of the two folds."""
    buckets = [
        F.struct(F.lit(kind).alias("kind"), bucket.alias("slot"))
        for kind, bucket in _suffix_hash_buckets().items()
    ]
    return (
        labelled.select(
            "blocked", _url_fold().alias("half"), F.inline(F.array(*buckets))
        )
        .groupBy("kind", "slot", "half")
        .agg(
            F.expr("log1p(count(*)) AS support"),
            F.expr(
                f"(count_if(blocked) + {PRIOR_URLS} / 2) / (count(*) + {PRIOR_URLS}) AS risk"
            ),
        )
    )


def _with_features(urls: DataFrame, statistics: DataFrame) -> DataFrame:
    """Add ``features``, using out-of-fold suffix statistics to avoid target leakage."""
    features = list(lexical_features().values())
    urls = urls.withColumns({"half": 1 - _url_fold(), **_suffix_hash_buckets()})
    for kind in SUFFIX_KINDS:
        suffix_stats = statistics.filter(F.col("kind") == kind).selectExpr(
            f"slot AS {kind}",
            "half",
            f"support AS {kind}_support",
            f"risk AS {kind}_risk",
        )
        urls = urls.join(F.broadcast(suffix_stats), [kind, "half"], "left")
        features += [
            F.zeroifnull(f"{kind}_support"),
            F.coalesce(f"{kind}_risk", F.lit(0.5)),
        ]
    return urls.withColumn(
        "features", array_to_vector(F.array(*features).cast("array<double>"))
    )


@dataclass(frozen=True)
class UrlClassifier:
    """A GBT model and its suffix statistics. ``trees`` is None if there was no training data."""

    trees: GBTClassificationModel | None
    statistics: DataFrame

    def score(self, urls: DataFrame) -> DataFrame:
        """Add ``block_score`` in [0, 1], or 0 without a model. Null URLs are scored as empty."""
        urls = urls.drop("block_score")
        if self.trees is None:
            return urls.withColumn("block_score", F.lit(0.0))
        wrapped = split_urls(urls.select(F.struct("*").alias("row"), "url"))
        scored = self.trees.transform(_with_features(wrapped, self.statistics))
        return scored.select(
            "row.*", vector_to_array("probability")[1].alias("block_score")
        )


def train_url_classifier(
    labelled: DataFrame,
    max_examples: int = 200_000,
    trees: int = 20,
    max_depth: int = 4,
) -> UrlClassifier:
    """Train on ``url`` and the boolean label ``blocked``, ignoring rows where either is null.

    Suffix statistics are computed over all rows. The model is fitted on the deduplicated rows,
    limited to the ``max_examples`` with the lowest URL hashes.
    """
    labelled = labelled.select("url", "blocked").dropna()
    statistics = materialize(_compute_suffix_statistics(split_urls(labelled)))
    sample = (
        labelled.distinct()
        .orderBy(F.xxhash64("url"), "url", "blocked")
        .limit(max_examples)
    )
    examples = materialize(
        _with_features(split_urls(sample), statistics).selectExpr(
            "xxhash64(url) AS draw", "double(blocked) AS label", "features"
        )
    )
    if examples.isEmpty():
        return UrlClassifier(None, statistics)
    # Boosting makes many passes over this bounded sample, and its split points depend on row order.
    # A single sorted partition keeps the passes cheap and the model deterministic.
    sorted_examples = examples.coalesce(1).sortWithinPartitions("draw", "label")
    estimator = GBTClassifier(maxIter=trees, maxDepth=max_depth, stepSize=0.2, seed=0)
    return UrlClassifier(estimator.fit(sorted_examples), statistics)


def filter_urls(
    urls: DataFrame,
    rules: Mapping[str, str],
    classifier: UrlClassifier,
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` to every row of ``urls``.

    A matching rule determines the verdict (see ``apply_rules``). Otherwise, including for null,
    empty and malformed URLs, the verdict is ``block`` if the score is at least ``threshold``. URLs
    are never truncated, duplicate rows get the same result, and existing columns with the output
    names are overwritten.
    """
    model_verdict = F.when(F.col("block_score") >= threshold, BLOCK).otherwise(ALLOW)
    scored = classifier.score(apply_rules(urls, rules))
    return scored.withColumn("verdict", F.coalesce("verdict", model_verdict))
