"""Intermediate tables in the cluster's shared storage.

Results that are reused by several steps, or that have a long lineage, are materialized as Parquet
under ``spark.checkpoint.dir``. They then survive executor loss, and downstream joins are planned
with accurate size statistics.
"""

from __future__ import annotations

import functools
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from haunts.sources.files import resolve_path

_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope_folder", default=None)


@functools.cache
def _get_local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="haunts-")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master == "local" or sc.master.startswith("local["):
        return _get_local_temp_dir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that all executors can reach"
    )


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory, inside the active ``scratch_scope`` if any."""
    parent = _scope_folder.get() or get_shared_dir(spark)
    return f"{parent}/haunts-{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so it is computed only once."""
    spark = df.sparkSession
    path = new_scratch_path(spark, "step")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Store scratch tables created inside the block in a temporary folder, deleted on exit.

    DataFrames built inside the block must be written out before it ends.
    """
    folder = new_scratch_path(spark, "scope")
    fs, hadoop_path = resolve_path(spark, folder)
    fs.mkdirs(hadoop_path)
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        fs.delete(hadoop_path, True)
