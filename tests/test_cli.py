"""Test the command-line interface."""

from __future__ import annotations

import pytest

from haunts import cli
from haunts.sources.tables import Table
from tests.support import assert_rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _name: spark)


def test_job_writes_its_output_tables(spark, five_users, tmp_path):
    cli.main(["publish_top_recommendations", five_users, str(tmp_path), "--k", "1"])
    serving_df = Table(spark, f"{tmp_path}/serving").read()
    assert_rows(serving_df.filter("user_id = 4"), [(4, "user4", [13], 2)])


def test_query_result_is_written_to_table_named_after_query(
    spark, five_users, tmp_path
):
    cli.main(["filter_vertices", five_users, str(tmp_path), "--kind", "cluster"])
    assert_rows(
        Table(spark, f"{tmp_path}/filter_vertices").read().select("id"),
        [(100,), (200,)],
    )


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    output = capsys.readouterr().out
    assert all(name in output for name in cli.discover_jobs())
