"""Strict parsers for the fields of a log line. Each returns null for a malformed field.

Spark's casts are lenient: they trim whitespace and accept '7.0', 'NaN' or a date without a time.
Every field is therefore validated against a regex before it is cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted formats for an id, a coordinate and a UTC timestamp such as 2022-03-09T17:04:55Z.
ID_PATTERN = r"[+-]?[0-9]+"
COORDINATE_PATTERN = r"[+-]?[0-9]+(\.[0-9]+)?"
TIME_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z"


def _cast_if_matching(text: Column, pattern: str, data_type: str) -> Column:
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def parse_id(text: Column) -> Column:
    return _cast_if_matching(text, ID_PATTERN, "bigint")


def parse_coordinate(text: Column) -> Column:
    return _cast_if_matching(text, COORDINATE_PATTERN, "double")


def parse_time(text: Column) -> Column:
    return _cast_if_matching(text, TIME_PATTERN, "timestamp_ntz")
