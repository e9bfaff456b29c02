"""Erase closed accounts from every table that references users."""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haunts.functions.parsing import parse_id
from haunts.operators.graph import union_all
from haunts.session import run_concurrently
from haunts.sources.network import SCHEMAS, read_table
from haunts.sources.scratch import materialize
from haunts.sources.tables import OutputFolder

# User id fields of each table: column names, or field indexes for raw tab-separated lines.
USER_ID_FIELDS: dict[str, list[str | int]] = {
    "checkins": ["user_id"],
    "friendships": ["user_id", "friend_id"],
    "memberships": ["user_id"],
    "checkin_feed": ["user_id"],
    "friendship_changes": ["user_id", "friend_id"],
    "checkin_lines": [0],
    "friendship_lines": [0, 1],
}


class IncompleteErasureError(RuntimeError):
    """Raised when a file in the output directory still references a closed account."""


def _parse_user_id_field(place: str | int) -> Column:
    if isinstance(place, str):
        return F.col(place)
    return parse_id(F.get(F.split("raw_line", "\t", place + 2), place))


def _extract_user_references(
    rows: DataFrame, table_name: str, origin: Column
) -> DataFrame:
    """Return one row for each distinct user id referenced by each input row."""
    user_ids = F.array_compact(
        F.array_distinct(
            F.array(*map(_parse_user_id_field, USER_ID_FIELDS[table_name]))
        )
    )
    return rows.select(F.explode(user_ids).alias("user_id"), origin.alias("origin"))


def erase_closed_accounts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every table that references users, dropping the rows that reference a closed account.

    An account is closed if it is referenced anywhere but missing from ``users``. A raw line
    references a user if a user id field holds a well-formed id, even if the rest of the line is
    malformed. The result is an audit log, also stored as ``erasures``, with the number of
    ``removed_rows`` per closed account and table.

    Before the audit log is written, every file of the output tables is rescanned, including those
    from earlier runs. If one still references a closed account, the job fails and reports its path;
    use a new output directory or expire the old versions.
    """
    output = OutputFolder(spark, output_dir)
    users = read_table(spark, input_dir, "users").select("user_id")
    tables = {name: read_table(spark, input_dir, name) for name in USER_ID_FIELDS}

    def count_closed_references(references: list[DataFrame]) -> DataFrame:
        counts = union_all(references).groupBy("user_id", "origin").count()
        return counts.join(users, "user_id", "left_anti")

    audit_log = count_closed_references(
        [
            _extract_user_references(rows, name, F.lit(name))
            for name, rows in tables.items()
        ]
    )
    audit_log = materialize(audit_log.toDF("user_id", "table_name", "removed_rows"))
    closed_ids = materialize(audit_log.selectExpr("user_id AS closed_id").distinct())

    def erase_and_rescan(name: str) -> DataFrame:
        rows, table = tables[name], output.table(name)
        for field in USER_ID_FIELDS[name]:
            rows = rows.join(
                closed_ids,
                _parse_user_id_field(field) == F.col("closed_id"),
                "left_anti",
            )
        table.write(rows)
        all_versions = spark.read.schema(SCHEMAS[name]).parquet(table.versions_path)
        return _extract_user_references(
            all_versions, name, F.col("_metadata.file_path")
        )

    output_references = run_concurrently(
        spark, *(functools.partial(erase_and_rescan, name) for name in USER_ID_FIELDS)
    )
    if (violation := count_closed_references(output_references).first()) is not None:
        raise IncompleteErasureError(f"{violation.origin} still names a closed account")
    return output.table("erasures").write(audit_log)
