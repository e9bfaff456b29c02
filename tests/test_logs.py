"""Tests for loading directories of text logs. The malformed lines are synthetic."""

from __future__ import annotations

import gzip
from datetime import datetime

import pytest

from haunts.plans import logs
from haunts.sources.logs import RejectedLineError, read_friendships
from haunts.sources.tables import OutputFolder
from tests.networks import CHECKIN_LINES, FRIENDSHIP_LINES
from tests.support import assert_rows


@pytest.fixture
def output(spark, tmp_path):
    return OutputFolder(spark, str(tmp_path / "output"))


@pytest.fixture
def log_folder(tmp_path):
    def write_logs(name: str, lines: list[str]) -> str:
        """Write half of the lines as plain text and the rest gzipped with CRLF line endings."""
        log_dir = tmp_path / name
        log_dir.mkdir()
        (log_dir / "a.tsv").write_bytes(
            "".join(f"{line}\n" for line in lines[::2]).encode()
        )
        crlf_text = "".join(f"{line}\r\n" for line in lines[1::2])
        (log_dir / "b.tsv.gz").write_bytes(gzip.compress(crlf_text.encode()))
        return str(log_dir)

    return write_logs


def test_checkin_lines_are_parsed_or_quarantined(spark, log_folder, output):
    checkins_df = logs.load_checkin_log(
        spark, log_folder("visits", CHECKIN_LINES), output.path
    )
    assert_rows(
        checkins_df,
        [
            (1, datetime(2022, 3, 9, 17, 4, 55), 48.5, -11.0, 7),
            (2, datetime(2022, 3, 13, 2, 30), 1.5, 200.0, -7),
            *[(3, None, None, None, 8)] * 3,
        ],
    )
    rejected_df = output.table("rejected_checkins").read().select("raw_line")
    assert_rows(rejected_df, [(line,) for line in CHECKIN_LINES[5:]])


def test_friendship_load_preserves_duplicates_and_self_loops(spark, log_folder):
    friendships_df = logs.load_friendship_list(
        spark, log_folder("links", FRIENDSHIP_LINES)
    )
    assert_rows(friendships_df, [(1, 2), (1, 2), (7, 7)])


def test_failed_strict_load_preserves_existing_table(spark, log_folder, output):
    logs.load_friendship_list(
        spark, log_folder("good", ["1\t2"]), output.path, strict=True
    )
    malformed_dir = log_folder("broken", ["3\t4", "5\tx"])
    with pytest.raises(RejectedLineError, match="bad_other_id in b.tsv.gz"):
        logs.load_friendship_list(spark, malformed_dir, output.path, strict=True)
    assert_rows(output.table("friendships").read(), [(1, 2)])


def test_rejected_lines_record_relative_file_path(spark, tmp_path, output):
    names = ["log.tsv", "monday/log.tsv", "day 2+3/100%/log.tsv"]
    for path in (tmp_path / "all logs" / name for name in names):
        path.parent.mkdir(parents=True)
        path.write_text("1\t2\nbroken\n")
    for source, expected in [
        ("all logs", names),
        ("all logs/monday/log.tsv", ["log.tsv"]),
    ]:
        logs.load_friendship_list(spark, f"{tmp_path}/{source}", output.path)
        rejected_df = output.table("rejected_friendships").read()
        assert_rows(rejected_df.select("file_name"), list(zip(expected)))


def test_accepted_lines_are_materialized_as_parquet(spark, log_folder):
    accepted_df = read_friendships(spark, log_folder("links", FRIENDSHIP_LINES))
    assert all(name.endswith(".parquet") for name in accepted_df.inputFiles())


def test_graph_from_logs_distinguishes_vertex_kinds_with_same_id(
    spark, log_folder, output
):
    log_dirs = log_folder("visits", CHECKIN_LINES[:1]), log_folder(
        "links", FRIENDSHIP_LINES
    )
    assert_rows(
        logs.build_graph_from_logs(spark, *log_dirs, output.path),
        [
            ("user", 1, None, None, 2, 1),
            ("user", 2, None, None, 0, 2),
            ("user", 7, None, None, 1, 1),
            ("location", 7, 48.5, -11.0, 1, 0),
        ],
    )
    assert output.table("edges").read().filter("ts IS NOT NULL").count() == 1


def test_recommendations_from_logs(spark, log_folder):
    checkins_dir = log_folder(
        "visits", ["1\t\t\t\t7", "2\t\t\t\t7", "2\t\t\t\t8", "2\t9"]
    )
    result_df = logs.recommend_from_logs(
        spark, checkins_dir, log_folder("links", FRIENDSHIP_LINES)
    )
    assert_rows(result_df, [(1, 8, 0.5, 1)])


def test_quarantine_reports_line_counts_per_file(spark, messy_town, output):
    logs.quarantine_log_lines(spark, messy_town, output.path)
    assert_rows(
        output.table("line_counts").read(),
        [
            ("checkins", "part-0.tsv", 3, 3),
            ("checkins", "part-1.tsv", 2, 3),
            ("friendships", "part-0.tsv", 2, 3),
            ("friendships", "part-1.tsv", 1, 3),
        ],
    )
