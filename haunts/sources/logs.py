"""Readers for raw check-in and friendship logs: tab-separated text without header or quoting.

A line is rejected if it has too few fields or either of its two ids is malformed. A malformed
timestamp or coordinate is parsed as null, and extra fields are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haunts.functions.parsing import parse_coordinate, parse_id, parse_time
from haunts.sources import files
from haunts.sources.scratch import materialize
from haunts.sources.tables import Table

FieldParsers = Mapping[str, Callable[[Column], Column]]

# Parser for each field, in line order. The first and last fields are ids.
CHECKIN_PARSERS: FieldParsers = {
    "user_id": parse_id,
    "ts": parse_time,
    "lat": parse_coordinate,
    "lon": parse_coordinate,
    "location_id": parse_id,
}
FRIENDSHIP_PARSERS: FieldParsers = {"user_id": parse_id, "friend_id": parse_id}


class RejectedLineError(ValueError):
    """Raised when a line fails validation in strict mode."""


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the text files in ``folder`` as ``file_url`` and ``raw_line`` columns."""
    text_df = spark.read.text(folder, recursiveFileLookup=True)
    return text_df.selectExpr("_metadata.file_path AS file_url", "value AS raw_line")


def _relative_file_path(spark: SparkSession, folder: str) -> Column:
    """Return ``file_url`` relative to ``folder``, or its base name if ``folder`` is that file."""
    fs, hadoop_path = files.resolve_path(spark, folder)
    depth = fs.makeQualified(hadoop_path).depth()
    relative_path = F.regexp_replace(
        "file_url", f"^[^/]*(//[^/]*)?(/[^/]+){{0,{depth}}}/", ""
    )
    return F.url_decode(F.replace(relative_path, F.lit("+"), F.lit("%2B"))).alias(
        "file_name"
    )


def parse_lines(lines: DataFrame, parsers: FieldParsers) -> DataFrame:
    """Parse ``raw_line`` into typed columns and add a rejection ``reason`` (null if valid)."""
    fields = F.col("_fields")
    typed_cols = {
        name: parse(F.get(fields, i)) for i, (name, parse) in enumerate(parsers.items())
    }
    first_id, *_, second_id = parsers
    reason = f"""
        CASE WHEN raw_line = '' THEN 'empty'
             WHEN size(_fields) < {len(parsers)} THEN 'too_few_fields'
             WHEN {first_id} IS NULL THEN 'bad_user_id'
             WHEN {second_id} IS NULL THEN 'bad_other_id'
        END"""
    return (
        lines.withColumn("_fields", F.split("raw_line", "\t", len(parsers) + 1))
        .withColumns(typed_cols)
        .withColumn("reason", F.expr(reason))
        .drop("_fields")
    )


def read_log(
    spark: SparkSession,
    folder: str,
    parsers: FieldParsers,
    quarantine: Table | None = None,
    strict: bool = False,
) -> DataFrame:
    """Read the valid lines of a log folder as typed rows, keeping duplicates.

    The text is parsed once and materialized. Rejected lines are written unchanged to
    ``quarantine``, with their file path relative to ``folder``. If ``strict`` is set,
    ``RejectedLineError`` is then raised for the first rejected line found.
    """
    parsed = parse_lines(read_lines(spark, folder), parsers)
    is_rejected = F.col("reason").isNotNull()
    parsed = materialize(
        parsed.withColumn("raw_line", F.when(is_rejected, F.col("raw_line")))
    )
    rejected = parsed.filter(is_rejected).select(
        _relative_file_path(spark, folder), "reason", "raw_line"
    )
    if quarantine is not None:
        rejected = quarantine.write(rejected)
    if strict and (line := rejected.first()) is not None:
        raise RejectedLineError(
            f"{line.reason} in {line.file_name}: {line.raw_line!r:.200}"
        )
    return parsed.filter("reason IS NULL").select(*parsers)


def read_checkins(
    spark: SparkSession,
    folder: str,
    quarantine: Table | None = None,
    strict: bool = False,
) -> DataFrame:
    """Read check-in logs (user, timestamp, latitude, longitude, location). See ``read_log``."""
    return read_log(spark, folder, CHECKIN_PARSERS, quarantine, strict)


def read_friendships(
    spark: SparkSession,
    folder: str,
    quarantine: Table | None = None,
    strict: bool = False,
) -> DataFrame:
    """Read friendship logs (user, friend). See ``read_log``."""
    return read_log(spark, folder, FRIENDSHIP_PARSERS, quarantine, strict)
