"""Test end to end that each corpus pipeline stage's filtering carries into the training mix."""

from __future__ import annotations

import random
from pathlib import Path

from pyspark.sql import SparkSession

import corpus_pipeline
from tests.llm.support import random_text, table

DOCUMENTS_SCHEMA = """doc_id bigint, text string, lang string, source string, n_chars bigint,
    row int, rejected int, size int, `with.dot` int"""


def write_corpus(
    spark: SparkSession, data_dir: Path, texts: dict, benchmark_rows: list[tuple]
) -> str:
    rows = [
        (doc_id, text, "north", None, len(text or ""), 1, 2, 3, 4)
        for doc_id, text in texts.items()
    ]
    table(spark, DOCUMENTS_SCHEMA, rows + rows[:1]).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    table(spark, "item_id bigint, text string", benchmark_rows).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_its_targeted_quality_issue(spark, tmp_path, monkeypatch):
    rng = random.Random(1)
    clean_texts = {doc_id: random_text(rng, 120) for doc_id in range(80)}
    clean_texts[80] = random_text(random.Random(2), 120_000)
    repeated_passage = random_text(rng, 55)
    benchmark_text = random_text(rng, 15)
    texts = clean_texts | {
        1: f"{clean_texts[1]}, {repeated_passage}",
        2: f"{clean_texts[2]}; {repeated_passage}",
        100: "καλημέρα σε όλους τους φίλους",
        101: None,
        102: clean_texts[3],
        103: f"{clean_texts[4]} ka",
        104: f"{random_text(rng, 60)} {benchmark_text}",
        105: "",
    }
    stage_inputs = []

    def record_inputs(stage):
        def wrapper(spark, docs, data_dir):
            assert (
                docs.schema.simpleString()
                == table(spark, DOCUMENTS_SCHEMA, []).schema.simpleString()
            )
            stage_inputs.append(docs.orderBy("doc_id").collect())
            return stage(spark, docs, data_dir)

        return wrapper

    stages = [(name, record_inputs(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    blocks = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, texts, [(1, benchmark_text)])
    ).collect()

    bad_ids_by_stage = [
        [doc.doc_id for doc in docs if doc.doc_id >= 100] for docs in stage_inputs
    ]
    assert bad_ids_by_stage == [
        [100, 101, 102, 103, 104, 105],
        [102, 103, 104],
        [104],
        [104],
        [],
    ]
    expected_texts = clean_texts | {1: f"{clean_texts[1]},", 2: f"{clean_texts[2]};"}
    final_rows = [(doc.doc_id, doc.text, doc.n_chars) for doc in stage_inputs[-1]]
    assert final_rows == [
        (doc_id, text, len(text)) for doc_id, text in expected_texts.items()
    ]
    mixed_text = " ".join(block.text for block in blocks)
    assert sorted(mixed_text.split()) == sorted(
        " ".join(expected_texts.values()).split()
    )


def test_empty_corpus_passes_through_all_stages(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, {}, [])).isEmpty()


def test_language_stage_without_labels_warns_and_keeps_texts_with_letters(
    spark, caplog
):
    rows = [
        (doc_id, text, None)
        for doc_id, text in enumerate(["ka ti", "καλημέρα", "", "12", None])
    ]
    docs = table(spark, "doc_id bigint, text string, lang string", rows)
    assert (
        corpus_pipeline.keep_known_languages(spark, docs, "unused").collect()
        == rows[:2]
    )
    assert "no text has a lang" in caplog.text
