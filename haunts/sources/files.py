"""File utilities for whichever Hadoop file system Spark is configured to use."""

from __future__ import annotations

from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def get_total_bytes(spark: SparkSession, folder: str) -> int:
    fs, hadoop_path = resolve_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Return the contents of a small file."""
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    fs, hadoop_path = resolve_path(spark, path)
    return read_bytes(spark, path).decode() if fs.exists(hadoop_path) else None


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file, so readers never see a partial write."""
    fs, hadoop_path = resolve_path(spark, path)
    temp_path = hadoop_path.suffix(".draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not create {path}")
