"""Test token counts against reference tokenizers, and the histogram against plain Python sums."""

from __future__ import annotations

import math
import os
import random

import pytest
import sentencepiece
from tokenizers import Tokenizer

from haunts.llm.jobs import count_corpus_tokens, read_table
from haunts.llm.token_counts import (
    LENGTH_BUCKET_SIZE,
    LengthHistogram,
    with_token_counts,
)
from tests.llm.support import random_text, table
from tests.support import assert_rows, get_sample_dir

TEXTS = [
    None,
    "",
    "It's 2 o'clock.\n\n",
    "<|endoftext|> <s>",
    "día 🙂 да",
    "same",
    "same",
]


def tokenizer_path(name: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name a folder of tokenizers")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_level_lengths(texts: list[str | None]) -> list[int]:
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.tiktoken", "byte_bpe_50k.json"])
def test_tiktoken_and_json_formats_give_same_counts(spark, name):
    texts = [
        *TEXTS,
        random_text(random.Random(1), 20_000),
        "a" + "\n" * 1_100_001 + " b",
    ]
    docs = table(
        spark, "text string, n_tokens string", [(text, "old") for text in texts]
    )
    result = with_token_counts(docs, tokenizer_path(name))
    assert_rows(result, list(zip(texts, byte_level_lengths(texts))))


def test_sentencepiece_counts(spark):
    path = tokenizer_path("piece_bpe_32k.model")
    encode = sentencepiece.SentencePieceProcessor(model_file=path).encode
    result = with_token_counts(table(spark, "text string", zip(TEXTS)), path)
    assert_rows(result, [(text, len(encode(text or ""))) for text in TEXTS])


def test_histogram_supports_arbitrary_limits_and_quantiles(spark):
    lengths = sorted(
        [
            0,
            0,
            3,
            3,
            3,
            8,
            100,
            LENGTH_BUCKET_SIZE - 1,
            LENGTH_BUCKET_SIZE,
            5 * LENGTH_BUCKET_SIZE + 7,
        ]
    )
    histogram = LengthHistogram(
        table(spark, "n_tokens bigint", zip([None, *lengths[1:]]))
    )
    assert (histogram.documents, histogram.tokens) == (10, sum(lengths))

    def expected_row(limit: int) -> tuple:
        over_limit = [length for length in lengths if length > limit]
        num_at_limit = lengths.count(limit)
        tokens_after_truncation = sum(min(length, limit) for length in lengths)
        stats = (
            len(over_limit),
            sum(over_limit),
            tokens_after_truncation,
            1 - len(over_limit) / 10,
        )
        return limit, num_at_limit, num_at_limit * limit, *stats, 10, sum(lengths)

    limits = [1, 3, 2048, 2 * LENGTH_BUCKET_SIZE, 10**9]
    quantiles = [0.1, 0.5, 0.55, 1.0]
    assert_rows(histogram.table(), [expected_row(length) for length in set(lengths)])
    assert_rows(histogram.at_limits(limits), [expected_row(limit) for limit in limits])
    expected = [
        (quantile, lengths[math.ceil(10 * quantile) - 1]) for quantile in quantiles
    ]
    assert_rows(histogram.quantiles(quantiles), expected)


def test_histogram_of_empty_corpus(spark):
    path = tokenizer_path("byte_bpe_50k.tiktoken")
    histogram = LengthHistogram(
        with_token_counts(table(spark, "text string", []), path)
    )
    assert histogram.table().isEmpty() and histogram.quantiles([0.5]).isEmpty()
    assert_rows(histogram.at_limits([8]), [(8, 0, 0, 0, 0, 0, None, 0, 0)])


def test_histogram_of_sample_corpus(spark):
    input_dir = get_sample_dir("sf0.001")
    lengths = byte_level_lengths(
        [doc.text for doc in read_table(spark, input_dir, "documents").collect()]
    )
    result = count_corpus_tokens(spark, input_dir).select(
        "n_tokens", "documents", "total_tokens"
    )
    assert_rows(
        result,
        [(length, lengths.count(length), sum(lengths)) for length in set(lengths)],
    )
