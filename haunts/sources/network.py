"""The input tables of a network and their fixed schemas."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from haunts.session import enable_skew_join_optimization

# All timestamps are UTC. Ids are scoped by entity type: user 7 and location 7 can both exist.
SCHEMAS = {
    "users": "user_id bigint, username string, full_name string",
    "locations": "location_id bigint, lat double, lon double",
    "clusters": "cluster_id bigint",
    "memberships": "user_id bigint, cluster_id bigint",
    "friendships": "user_id bigint, friend_id bigint",
    "checkins": "user_id bigint, ts timestamp_ntz, lat double, lon double, location_id bigint",
    "checkin_feed": (
        "event_id bigint, user_id bigint, ts timestamp_ntz, lat double, lon double,"
        " location_id bigint, received_at timestamp_ntz"
    ),
    "friendship_changes": (
        "change_id bigint, user_id bigint, friend_id bigint, change_type string,"
        " changed_at timestamp_ntz"
    ),
    "checkin_lines": "line_id bigint, file_name string, raw_line string",
    "friendship_lines": "line_id bigint, file_name string, raw_line string",
}


class SchemaError(ValueError):
    """Raised when an input table has a missing column or a column of the wrong type."""


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read ``<input_dir>/<name>.parquet`` with its fixed schema, ignoring extra columns.

    The stored schema is validated first, because Spark would fill a missing column with nulls and
    every job would then silently return an empty result.
    """
    path = f"{input_dir}/{name}.parquet"
    expected_schema = StructType.fromDDL(SCHEMAS[name])
    stored_types = dict(spark.read.parquet(path).dtypes)
    for field in expected_schema:
        expected = field.dataType.simpleString()
        actual = stored_types.get(field.name)
        if actual is None:
            raise SchemaError(f"table {name} has no column {field.name}")
        # Accept timestamp in place of timestamp_ntz: both are read as UTC.
        if actual != expected and (actual, expected) != ("timestamp", "timestamp_ntz"):
            raise SchemaError(
                f"column {name}.{field.name} is {actual}, expected {expected}"
            )
    return spark.read.schema(expected_schema).parquet(path)


def _lazy_table(name: str) -> cached_property[DataFrame]:
    return cached_property(lambda self: read_table(self.spark, self.input_dir, name))


class Network:
    """The tables in one input folder. Each is loaded lazily, so unused ones may be absent."""

    users = _lazy_table("users")
    locations = _lazy_table("locations")
    clusters = _lazy_table("clusters")
    memberships = _lazy_table("memberships")
    friendships = _lazy_table("friendships")
    checkins = _lazy_table("checkins")
    checkin_feed = _lazy_table("checkin_feed")
    friendship_changes = _lazy_table("friendship_changes")
    checkin_lines = _lazy_table("checkin_lines")
    friendship_lines = _lazy_table("friendship_lines")

    def __init__(self, spark: SparkSession, input_dir: str):
        enable_skew_join_optimization(spark)
        self.spark = spark
        self.input_dir = input_dir
