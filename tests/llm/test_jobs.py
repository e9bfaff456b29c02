"""Test that every text job handles nulls, duplicates, conflicting column names and empty tables."""

from __future__ import annotations

import pytest

from haunts import cli
from haunts.llm import jobs
from tests.llm.support import table

CONFLICTING_COLUMNS = [
    "score",
    "size",
    "row",
    "count",
    "held_out",
    "rule",
    "label",
    "position",
]
TABLES = {
    "documents": (
        "doc_id bigint, text string, lang string, source string",
        (4, "ka ti", "xx", "a"),
    ),
    "benchmark": ("item_id bigint, text string", (4, "ka")),
    "labels": ("doc_id bigint, toxic int", (4, 1)),
    "pages": ("page_id bigint, url string", (4, "http://a.com/")),
    "embeddings": ("vec_id bigint, embedding array<float>", (20, 64 * [0.5])),
    "conversations": (
        "conv_id bigint, turn bigint, role string, text string",
        (4, 0, "a", "ka"),
    ),
}
# Each table contains its sample row twice, plus one copy per column with that column set to null.
EXPECTED_ROWS = {
    jobs.judge_page_urls: 4,
    jobs.group_near_duplicates: 6,
    jobs.identify_languages: 6,
    jobs.audit_benchmark_overlap: 6,
    jobs.mix_corpus_sources: 6,
    jobs.search_embeddings: 0,
    jobs.audit_repeated_passages: 6,
    jobs.count_corpus_tokens: 2,
    jobs.score_toxicity: 6,
    jobs.build_chat_transcripts: 2,
    jobs.cluster_embeddings: 3,
    jobs.audit_fill_in_middle: 6,
    jobs.audit_token_round_trip: 6,
}


@pytest.fixture(scope="module")
def corpora(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("corpora")
    for name, (ddl, row) in TABLES.items():
        rows = [row, row, *((*row[:i], None, *row[i + 1 :]) for i in range(len(row)))]
        dirty_df = table(spark, ddl, rows).selectExpr(
            "*", *(f"'x' AS {column}" for column in CONFLICTING_COLUMNS)
        )
        dirty_df.write.parquet(f"{base_dir}/odd/{name}.parquet")
        dirty_df.limit(0).write.parquet(f"{base_dir}/empty/{name}.parquet")
    return base_dir


def test_cli_discovers_exactly_the_expected_jobs():
    assert set(cli.discover_jobs([jobs]).values()) == set(EXPECTED_ROWS)


@pytest.mark.parametrize("job", EXPECTED_ROWS, ids=lambda job: job.__name__)
def test_job_handles_dirty_and_empty_tables(spark, corpora, job):
    assert len(job(spark, f"{corpora}/odd").collect()) == EXPECTED_ROWS[job]
    assert job(spark, f"{corpora}/empty").collect() == []


def test_missing_tokenizer_dir_raises_descriptive_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR", raising=False)
    assert jobs.resolve_tokenizer_path("own.tiktoken") == "own.tiktoken"
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        jobs.resolve_tokenizer_path("")
