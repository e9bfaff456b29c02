"""DataFrame helpers shared by the text operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haunts.session import overriding
from haunts.sources.scratch import new_scratch_path, scratch_scope

LOW_FOOTPRINT_SETTINGS = {
    # Delete a query's shuffle files when it ends instead of waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep Arrow batches small: each has several copies in memory, off-heap and in Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def materialize_and_clean_up(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build``, then delete its scratch tables and shuffle files."""
    path = new_scratch_path(spark, "step")
    with scratch_scope(spark), overriding(spark, LOW_FOOTPRINT_SETTINGS):
        df = build()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_bucketed(df: DataFrame, column: str) -> DataFrame:
    """Materialize ``df`` bucketed by ``column``, so grouping and joining on it need no shuffle.

    Each task writes one file per bucket it holds, so each value should span many consecutive rows.
    Spark only supports bucketing for catalog tables, so one is created and immediately dropped.
    """
    spark = df.sparkSession
    table_name = f"haunts_{uuid.uuid4().hex}"
    limit_keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.sources.bucketing.maxBuckets",
    )
    writer = df.write.bucketBy(
        min(int(spark.conf.get(key)) for key in limit_keys), column
    )
    writer.saveAsTable(table_name, "parquet", path=new_scratch_path(spark, "step"))
    bucketed_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column, replacing any column with the same name."""
    temp_column = "_" * (1 + max(map(len, df.columns)))
    extended_df = df.withColumn(temp_column, struct)
    field_names = extended_df.schema[temp_column].dataType.names
    return extended_df.withColumns(
        {name: F.col(temp_column)[name] for name in field_names}
    ).drop(temp_column)


def to_valid_utf8(column: str = "text") -> Column:
    """Cast a column to string, replacing invalid UTF-8 with the replacement character."""
    return F.make_valid_utf8(F.col(column).cast("string"))


def exclusive_running_sum(
    column: str, partition_by: Sequence[str], order_by: Sequence[Column | str]
) -> Column:
    """Sum ``column`` over the preceding rows of a window partition, which must fit in one task."""
    window_spec = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.zeroifnull(F.sum(column).over(window_spec))
