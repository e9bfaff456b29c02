"""Test the wavelet matrix against naive counting and fill-in-the-middle splits against regexes."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from haunts.llm import jobs_sql
from haunts.llm.infilling import FillInMiddle
from haunts.llm.jobs import audit_fill_in_middle
from haunts.llm.wavelet import WaveletMatrix
from tests.llm.support import TEXTS_SCHEMA, run_sql, table
from tests.support import assert_rows, get_physical_plan, get_sample_dir

UNIT_PATTERNS = {
    "line": r"[^\n]*\n|[^\n]+",
    "word": r"(?a)\S*\s|\S+",
    "character": r"(?s).",
}
RESULT_COLUMNS = [
    "doc_id",
    "n",
    "form",
    "prefix_chars",
    "middle_chars",
    "output",
    "restored",
]


def reference_infilling(
    settings: FillInMiddle, doc_id: int | None, text: str | None
) -> tuple:
    text = text or ""
    units = re.findall(UNIT_PATTERNS[settings.unit], text)
    digest = hashlib.sha256(
        f"{settings.seed}:{'' if doc_id is None else doc_id}".encode()
    )
    draws = [int(digest.hexdigest()[i : i + 8], 16) for i in range(0, 32, 8)]
    if (
        not text
        or any(sentinel in text for sentinel in settings.marks)
        or draws[2] % 100 >= settings.rate
    ):
        return doc_id, len(units), "plain", None, None, text, text
    low, high = sorted(draw % (len(units) + 1) for draw in draws[:2])
    parts = ["".join(part) for part in (units[:low], units[high:], units[low:high])]
    segments = dict(zip("psm", map(str.__add__, settings.marks, parts)))
    form = "spm" if draws[3] % 100 < settings.suffix_first else "psm"
    output = "".join(segments[letter] for letter in form)
    return doc_id, len(units), form, len(parts[0]), len(parts[2]), output, text


@pytest.mark.parametrize("length", [0, 1, 63, 64, 65, 128, 1000])
@pytest.mark.parametrize("wanted", [[0], [5], [7], [1, 2, 6]], ids=str)
def test_rank_and_select_match_naive_counting(length, wanted):
    symbols = np.random.default_rng(length).integers(0, 8, length, np.uint8)
    index = WaveletMatrix(symbols, levels=3)
    is_match = np.isin(symbols, wanted)
    assert index.rank(wanted, np.arange(length + 1)).tolist() == [
        0,
        *np.cumsum(is_match),
    ]
    positions = index.select(wanted, np.arange(is_match.sum()))
    assert positions.tolist() == np.flatnonzero(is_match).tolist()


@pytest.mark.parametrize(
    "settings",
    [
        FillInMiddle(seed=7),
        FillInMiddle("word", rate=70, suffix_first=20),
        FillInMiddle("character", marks=("«pre»", "«suf»", "«mid»")),
    ],
    ids=lambda settings: settings.unit,
)
def test_splits_match_regex_reference_and_round_trip(spark, settings):
    rng = random.Random(3)
    fragments = [
        "a",
        "é",
        "語",
        "🧭",
        "\n",
        "\n",
        " ",
        "\r",
        "\x00",
        "\x85",
        "\u2028",
        "<",
        "S>",
        "<M",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(700)]
    texts += [
        None,
        "",
        "\n",
        "\n\n",
        "a",
        "x<P>y\nz",
        "«mid»",
        200_000 * "línea\n",
        700_000 * "é",
    ]
    rows = [*enumerate(texts, -3), (None, "a\nb\nc"), (1, "a\nb\n"), (1, "a\nb\n")]
    result = settings.restore(
        settings.transform(table(spark, TEXTS_SCHEMA, rows).coalesce(1))
    )
    assert_rows(
        result.select(*RESULT_COLUMNS),
        [reference_infilling(settings, *row) for row in rows],
    )


def test_preserves_extra_columns_and_overwrites_output_columns(spark):
    settings = FillInMiddle()
    docs = table(spark, TEXTS_SCHEMA, [(5, "a\nb\nc\n")]).selectExpr(
        "*", "1 AS `odd.name`", *(f"'x' AS {name}" for name in RESULT_COLUMNS[1:])
    )
    result = settings.restore(settings.transform(docs))
    assert result.columns == docs.columns
    assert_rows(
        result.select(*RESULT_COLUMNS), [reference_infilling(settings, 5, "a\nb\nc\n")]
    )
    assert settings.transform(docs.limit(0)).collect() == []


def test_invalid_utf8_becomes_replacement_characters(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    docs = spark.sql("SELECT 1L AS doc_id, string(X'61800A62') AS text")
    result = FillInMiddle().restore(FillInMiddle().transform(docs))
    assert_rows(
        result.select(*RESULT_COLUMNS),
        [reference_infilling(FillInMiddle(), 1, "a\ufffd\nb")],
    )


@pytest.mark.parametrize(
    "options",
    [{"unit": "page"}, {"marks": ("a", "ab", "c")}, {"marks": ("<|", "|>", "#")}],
)
def test_rejects_invalid_config(options):
    with pytest.raises(ValueError):
        FillInMiddle(**options)


def test_job_matches_reference_sql_without_shuffle(spark):
    corpus_dir = get_sample_dir("sf0.01")
    result = audit_fill_in_middle(spark, corpus_dir)
    plan = get_physical_plan(result)
    assert "Exchange" not in plan and plan.count("locate(") == 1
    assert_rows(result, run_sql(corpus_dir, jobs_sql.FILL_IN_MIDDLE))
