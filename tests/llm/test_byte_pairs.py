"""Test that chunked BPE encoding matches tiktoken on full texts and that decoding inverts it."""

from __future__ import annotations

import base64
import hashlib
import itertools
import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from haunts.llm.byte_pairs import BytePairCodec
from haunts.llm.jobs import DEFAULT_TOKENIZER, audit_token_round_trip
from haunts.llm.pretokens import PreTokenizer
from haunts.llm.token_counts import SPLIT_PATTERN
from tests.llm.support import TEXTS_SCHEMA, random_text, table
from tests.support import assert_rows, get_physical_plan, get_sample_dir

TEXT_FRAGMENTS = [
    *"'''sltrev  \n\t1!é語🧭",
    "'ll",
    "'re",
    "\xa0",
    "\x1c",
    "\x85",
    "٣",
    "\u0301",
    "\x00",
]
# Digits are grouped in threes, so a chunk starting mid-number may never realign with the full split.
THREE_DIGIT_SPLIT_PATTERN = r" ?\p{L}+|\p{N}{1,3}|[^\p{L}\p{N}]"


def ranks_path(name: str = DEFAULT_TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def load_reference_encoder(path: str):
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "whole", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def mark_chunks(splitter: PreTokenizer, data: bytes) -> list[bytes]:
    return [
        splitter.mark(
            data[start : start + splitter.width], start + splitter.width >= len(data)
        )
        for start in range(0, len(data) - splitter.overlap, splitter.stride)
    ]


def expected_end_offsets(pattern: str, text: str) -> list[int]:
    return list(
        itertools.accumulate(
            len(piece.encode()) for piece in regex.findall(pattern, text)
        )
    )


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(
    runs=st.lists(
        st.tuples(st.sampled_from(TEXT_FRAGMENTS), st.sampled_from([1, 2, 25])),
        max_size=40,
    ),
    pattern=st.sampled_from([SPLIT_PATTERN, THREE_DIGIT_SPLIT_PATTERN]),
    stride=st.integers(1, 20),
    overlap=st.integers(0, 12),
)
def test_stitched_chunks_match_full_text_split(runs, pattern, stride, overlap):
    text = "".join(fragment * count for fragment, count in runs)
    splitter = PreTokenizer(pattern, stride, overlap)
    stitched = splitter.stitch(text.encode(), mark_chunks(splitter, text.encode()))
    assert stitched.tolist() == expected_end_offsets(pattern, text)


def test_prose_chunks_realign_within_overlap(monkeypatch):
    text = random_text(random.Random(1), 3000, "south")
    splitter = PreTokenizer(SPLIT_PATTERN, 200, 64)
    boundaries = mark_chunks(splitter, text.encode())
    monkeypatch.delattr(PreTokenizer, "_split_on")
    assert splitter.stitch(text.encode(), boundaries).tolist() == expected_end_offsets(
        SPLIT_PATTERN, text
    )


@pytest.mark.parametrize(
    ("name", "layout"),
    [
        (DEFAULT_TOKENIZER, {"stride": 19, "overlap": 9}),
        ("byte_bpe_multi_50k.tiktoken", {}),
    ],
)
def test_token_ids_match_tiktoken_and_round_trip(spark, name, layout):
    rng = random.Random(5)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 90))) for _ in range(300)
    ]
    texts += [None, "", "<|endoftext|>", 40_000 * "a", 20_000 * " " + "x", 9_000 * "語"]
    texts += [random_text(rng, 8_000, "east"), "\u088f's \U000323b0's"]
    rows = [*enumerate(texts), *2 * [(None, texts[-2]), (1, "it's")]]
    codec = BytePairCodec(spark, ranks_path(name), **layout)
    encode = load_reference_encoder(ranks_path(name))
    result = codec.decode(codec.encode(table(spark, TEXTS_SCHEMA, rows)))
    assert_rows(
        result, [(*row, encode(row[1] or ""), (row[1] or "").encode()) for row in rows]
    )


def test_decode_returns_raw_bytes_and_null_for_unknown_ids(spark):
    ids = load_reference_encoder(ranks_path())("🧭")
    id_lists = [ids, ids[:1], [], None, [None], [-1], [5, 50_256], [2**31 - 1]]
    df = table(spark, "row int, token_ids array<int>", enumerate(id_lists)).coalesce(1)
    decoded = BytePairCodec(spark, ranks_path()).decode(df).select("row", "decoded")
    assert_rows(
        decoded, list(enumerate(["🧭".encode(), b"\xf0\x9f", b"", *5 * [None]]))
    )


def test_preserves_extra_columns_and_overwrites_output_columns(spark):
    names = ["row", "marks", "number", "token_ids", "decoded", "`odd.name`"]
    texts = ["hello", "hello hello hello"]
    docs = table(spark, TEXTS_SCHEMA, enumerate(texts)).selectExpr(
        "*", *(f"'x' AS {n}" for n in names)
    )
    codec = BytePairCodec(spark, ranks_path(), stride=8, overlap=2)
    result = codec.decode(codec.encode(docs))
    encode = load_reference_encoder(ranks_path())
    assert result.columns == docs.columns
    assert_rows(
        result,
        [
            (i, text, *"xxx", encode(text), text.encode(), "x")
            for i, text in enumerate(texts)
        ],
    )
    assert codec.encode(docs.limit(0)).collect() == []


def test_round_trip_encodes_each_text_once(spark):
    codec = BytePairCodec(spark, ranks_path())
    docs = spark.read.parquet(f"{get_sample_dir('sf0.001')}/documents.parquet")
    plan = get_physical_plan(codec.decode(codec.encode(docs)))
    assert plan.count("encoded(") == plan.count("decoded(")


def test_rejects_invalid_config(spark, tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="some byte"):
        BytePairCodec(spark, f"{tmp_path}/ranks")
    with pytest.raises(ValueError, match="stride"):
        PreTokenizer(SPLIT_PATTERN, 0, 0)
    with pytest.raises(ValueError, match="every character"):
        PreTokenizer(r"\w+", 8, 2).stitch(b"a b", [])


def test_job_digests_match_tiktoken(spark):
    corpus_dir = get_sample_dir("sf0.01")
    encode = load_reference_encoder(ranks_path())
    expected = []
    for row in pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist():
        ids = encode(row["text"])
        parts = (" ".join(map(str, ids)), row["text"])
        digests = (hashlib.sha256(part.encode()).hexdigest() for part in parts)
        expected.append((row["doc_id"], len(ids), *digests))
    assert_rows(audit_token_round_trip(spark, corpus_dir), expected)
