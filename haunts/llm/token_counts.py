"""Compute exact token counts for a corpus and a histogram of its document lengths."""

from __future__ import annotations

import base64
import functools
from collections.abc import Callable, Sequence
from pathlib import PurePosixPath

import pyarrow as pa
import regex
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haunts.llm.frames import exclusive_running_sum, to_valid_utf8
from haunts.sources import files
from haunts.sources.scratch import materialize

# Pre-tokenization pattern expected by byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Whitespace runs this long can overflow the regex engine's stack when matched by that pattern.
LONG_WHITESPACE_LENGTH = 100_000
_LONG_WHITESPACE_REGEX = regex.compile(
    rf"(?<!\p{{WSpace}})(\p{{WSpace}}{{{LONG_WHITESPACE_LENGTH},}})(?!\P{{WSpace}})"
)
MAX_TOKENIZER_BYTES = 256 << 20
# Cumulative sums are computed within buckets of this many lengths, and then across buckets.
LENGTH_BUCKET_SIZE = 1 << 16
TokenCounter = Callable[[str], int]


def _load_tiktoken_counter(content: bytes) -> TokenCounter:
    lines = map(bytes.split, content.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}

    @functools.cache
    def get_encoder(pattern: str) -> Callable[[str], list[int]]:
        encoding = tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        return encoding.encode_ordinary

    def count_tokens(text: str) -> int:
        parts = (
            _LONG_WHITESPACE_REGEX.split(text)
            if len(text) >= LONG_WHITESPACE_LENGTH
            else [text]
        )
        whitespace_tokens = sum(len(get_encoder(r"\s+")(part)) for part in parts[1::2])
        return whitespace_tokens + sum(
            len(get_encoder(SPLIT_PATTERN)(part)) for part in parts[::2]
        )

    return count_tokens


def _load_json_counter(content: bytes) -> TokenCounter:
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def _load_sentencepiece_counter(content: bytes) -> TokenCounter:
    processor = sentencepiece.SentencePieceProcessor(model_proto=content)
    return lambda text: len(processor.encode(text))


LOADERS = {
    ".tiktoken": _load_tiktoken_counter,
    ".json": _load_json_counter,
    ".model": _load_sentencepiece_counter,
}


@functools.lru_cache(maxsize=1)
def _load_counter(suffix: str, content: bytes) -> TokenCounter:
    return LOADERS[suffix](content)


def with_token_counts(docs_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add or replace ``n_tokens``, the token count of each untruncated ``text``.

    The tokenizer is a ``.tiktoken`` rank file, a ``.json`` file from the tokenizers library or a
    SentencePiece ``.model``, on any file system Spark supports. No special tokens are added, and
    special token strings are encoded as ordinary text. Null and empty texts have 0 tokens.
    """
    spark = docs_df.sparkSession
    suffix = PurePosixPath(tokenizer_path).suffix
    if suffix not in LOADERS:
        raise ValueError(f"a tokenizer file must end with one of {', '.join(LOADERS)}")
    if files.get_total_bytes(spark, tokenizer_path) > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{tokenizer_path} is too large for a tokenizer")
    tokenizer_broadcast = spark.sparkContext.broadcast(
        files.read_bytes(spark, tokenizer_path)
    )

    @F.arrow_udf("bigint")
    def count_tokens_udf(texts: pa.Array) -> pa.Array:
        count_tokens = _load_counter(suffix, tokenizer_broadcast.value)
        return pa.array(
            [count_tokens(text.as_py() or "") for text in texts], pa.int64()
        )

    return docs_df.withColumn("n_tokens", count_tokens_udf(to_valid_utf8()))


class LengthHistogram:
    """Histogram of ``n_tokens`` in ``token_counts_df``, with cumulative sums in descending order.

    Every row is counted, including duplicates, and a null length counts as 0. The histogram is
    materialized, so any number of queries need only one pass over the texts. It stays small: ``n``
    distinct lengths require a corpus of about ``n * n / 2`` tokens.
    """

    def __init__(self, token_counts_df: DataFrame):
        length_col = F.zeroifnull("n_tokens").cast("bigint").alias("n_tokens")
        histogram_df = materialize(
            token_counts_df.groupBy(length_col).agg(F.count("*").alias("documents"))
        )
        self._bars = histogram_df.withColumn(
            "tokens", F.col("n_tokens") * F.col("documents")
        )
        totals_df = self._bars.selectExpr(
            "zeroifnull(sum(documents))", "zeroifnull(sum(tokens))"
        )
        self.documents, self.tokens = totals_df.first()

    def table(self) -> DataFrame:
        """Return one row per distinct length, or no rows for an empty corpus.

        - ``documents`` and ``tokens``: totals for documents of exactly ``n_tokens``
        - ``longer_documents`` and ``longer_tokens``: totals for all longer documents
        - ``truncated_tokens``: tokens remaining if every document is truncated to ``n_tokens``; up
          to the next length, each extra token of context adds ``longer_documents``
        - ``quantile``: the fraction of documents with at most ``n_tokens``
        - ``total_documents`` and ``total_tokens``: totals for the corpus
        """
        return self._summed(self._bars)

    def at_limits(self, limits: Sequence[int]) -> DataFrame:
        """Return ``table`` rows for the given context limits, even if no document has that length."""
        limits_array = F.lit(list(limits)).cast("array<bigint>")
        empty_bins_df = self._bars.sparkSession.range(1).select(
            F.explode(limits_array), F.lit(0), F.lit(0)
        )
        sum_exprs = [F.sum(name).alias(name) for name in ("documents", "tokens")]
        cumulative_df = self._summed(
            self._bars.union(empty_bins_df).groupBy("n_tokens").agg(*sum_exprs)
        )
        return cumulative_df.filter(F.array_contains(limits_array, F.col("n_tokens")))

    def quantiles(self, probabilities: Sequence[float]) -> DataFrame:
        """Return ``(share, n_tokens)``: the smallest length whose quantile reaches each probability."""
        probability_col = F.explode(
            F.lit([float(probability) for probability in probabilities]).cast(
                "array<double>"
            )
        )
        eligible_df = (
            self.table()
            .withColumn("share", probability_col)
            .filter("quantile >= share")
        )
        return eligible_df.groupBy("share").agg(F.min("n_tokens").alias("n_tokens"))

    def _summed(self, histogram_df: DataFrame) -> DataFrame:
        count_columns = ("documents", "tokens")
        bucketed_df = histogram_df.withColumn(
            "band", F.expr(f"n_tokens DIV {LENGTH_BUCKET_SIZE}")
        )
        bucket_totals_df = bucketed_df.groupBy("band").agg(
            *(F.sum(name).alias(name) for name in count_columns)
        )
        bucket_offsets_df = bucket_totals_df.select(
            "band",
            *(
                exclusive_running_sum(name, [], [F.desc("band")]).alias(f"{name}_above")
                for name in count_columns
            ),
        )
        longer_totals = {
            f"longer_{name}": F.col(f"{name}_above")
            + exclusive_running_sum(name, ["band"], [F.desc("n_tokens")])
            for name in count_columns
        }
        cumulative_df = bucketed_df.join(bucket_offsets_df, "band").withColumns(
            longer_totals
        )
        return cumulative_df.selectExpr(
            "n_tokens",
            *count_columns,
            *longer_totals,
            f"{self.tokens}L - longer_tokens + n_tokens * longer_documents AS truncated_tokens",
            f"try_divide({self.documents}L - longer_documents, {self.documents}L) AS quantile",
            f"{self.documents}L AS total_documents",
            f"{self.tokens}L AS total_tokens",
        )
