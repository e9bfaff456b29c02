"""Shared test helpers for creating test data, querying DuckDB and comparing results."""

from __future__ import annotations

import io
import math
import os
import uuid
from collections.abc import Callable, Iterable, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from haunts.sources.network import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def get_sample_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def _build_arrow_table(ddl: str, rows: Iterable[tuple]) -> pa.Table:
    fields = [field.split() for field in ddl.split(",")]
    schema = pa.schema(
        [(column, ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def create_df(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(_build_arrow_table(ddl, rows), ddl)


def write_network(directory: Path, **tables: Sequence[tuple]) -> str:
    """Write Parquet input tables from rows in schema order. Omitted tables are written empty."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, ddl in SCHEMAS.items():
        pq.write_table(
            _build_arrow_table(ddl, tables.get(name, [])), directory / f"{name}.parquet"
        )
    return str(directory)


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def count_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


def connect_duckdb(input_dir: str, **results: DataFrame) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with the input tables and ``results`` registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{input_dir}/{name}.parquet").create_view(name)
    for name, df in results.items():
        connection.register(name, df.toArrow())
    return connection


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, (list, tuple))
        else value
    )


def _is_exact(value) -> bool:
    return (
        all(map(_is_exact, value))
        if isinstance(value, tuple)
        else not isinstance(value, float)
    )


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if _is_exact(value)]
    return exact_values, [
        f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
    ]


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, tuple) and isinstance(expected, tuple):
        return len(actual) == len(expected) and all(
            _values_match(*pair, tolerance) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=tolerance)
    return actual == expected


def assert_rows(
    result: DataFrame, expected: Sequence[tuple], tolerance: float = 1e-7
) -> None:
    """Assert that rows match in any order, comparing doubles with a relative ``tolerance``."""
    actual, expected = (
        sorted(map(_normalize_value, rows), key=_sort_key)
        for rows in (result.collect(), expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result: DataFrame, input_dir: str, query: str) -> None:
    expected = connect_duckdb(input_dir).sql(query)
    assert result.columns == expected.columns
    assert_rows(result, expected.fetchall())
