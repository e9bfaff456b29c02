"""Arithmetic on UTC ``TIMESTAMP_NTZ`` values, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def timestamp_literal(iso_string: str) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal for an ISO date or datetime string."""
    return F.expr(
        f"TIMESTAMP_NTZ '{datetime.fromisoformat(iso_string).isoformat(sep=' ')}'"
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end`` as an exact decimal."""
    return (end - start).cast("decimal(19, 6)")


def epoch_seconds(time_col: str) -> Column:
    return seconds_between(F.expr(_EPOCH), F.col(time_col))


def time_bucket(time_col: str, seconds: int) -> Column:
    """Return the index of the fixed-width time bucket, aliased as ``slot``.

    Timestamps at most ``seconds`` apart fall in the same or adjacent buckets.
    """
    bucket_width = F.lit(seconds or 1e-6).cast("decimal(15, 6)")
    return F.floor(epoch_seconds(time_col) / bucket_width).cast("bigint").alias("slot")
