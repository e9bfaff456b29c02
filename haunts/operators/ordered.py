"""Skew-tolerant window operations that never sort a hot group in a single task.

Regular groups use a plain window. A group that is too large for one task is range-partitioned into
consecutive slices; each slice is windowed independently and then combined with the aggregate of the
preceding slices. Group columns must not be null.

Detecting hot groups requires a count. Where a function accepts ``sizes``, an upper bound ``rows``
per group, that is used instead, which avoids computing an expensive input twice.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from haunts.operators.skew import SPLITS_PER_TASK, compute_group_sizes, find_hot_keys
from haunts.session import compute_task_count
from haunts.sources.scratch import materialize

SortOrder = Sequence[Column | str]


def rank_small_groups(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Add a 1-based ``rank`` using a plain window. Each group must be known to fit in one task."""
    return df.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    )


def top_k(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``rank``.

    For ``k`` up to 1,000, Spark applies the limit in every input partition before the shuffle, so a
    hot group sends at most ``k`` rows per partition to its task.
    """
    return rank_small_groups(df, group_cols, order_by).filter(f"rank <= {k}")


def rank_within_groups(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Add a 1-based ``rank`` within groups of any size. ``df`` should be materialized."""
    regular_rows, hot_slices = _split_hot_groups(df, group_cols, order_by, None)
    ranked = rank_small_groups(regular_rows, group_cols, order_by)
    if hot_slices is None:
        return ranked
    with_counts = _aggregate_across_slices(
        hot_slices, group_cols, order_by, F.lit(1), F.sum
    )
    rank_expr = (
        "int(zeroifnull(_in_earlier_slices) + zeroifnull(_in_slice) + 1) AS rank"
    )
    return ranked.unionByName(with_counts.selectExpr(*df.columns, rank_expr))


def add_preceding_max(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    value: Column,
    output_col: str,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Add ``output_col``, the maximum ``value`` over the preceding rows of the group."""
    regular_rows, hot_slices = _split_hot_groups(df, group_cols, order_by, sizes)
    regular_result = regular_rows.withColumn(
        output_col, F.max(value).over(_preceding_rows_window(group_cols, order_by))
    )
    if hot_slices is None:
        return regular_result
    with_partials = _aggregate_across_slices(
        hot_slices, group_cols, order_by, value, F.max
    )
    max_expr = f"greatest(_in_earlier_slices, _in_slice) AS {output_col}"
    return regular_result.unionByName(with_partials.selectExpr(*df.columns, max_expr))


def add_preceding_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    values: Mapping[str, Column],
) -> DataFrame:
    """Add each of ``values``, summed over the group's preceding rows, to a materialized ``df``."""
    regular_rows, hot_slices = _split_hot_groups(df, group_cols, order_by, None)
    window = _preceding_rows_window(group_cols, order_by)
    sums = {
        name: F.zeroifnull(F.sum(value).over(window)) for name, value in values.items()
    }
    regular_result = regular_rows.withColumns(sums)
    if hot_slices is None:
        return regular_result
    for name, value in values.items():
        sum_expr = f"zeroifnull(_in_earlier_slices) + zeroifnull(_in_slice) AS {name}"
        with_partials = _aggregate_across_slices(
            hot_slices, group_cols, order_by, value, F.sum
        )
        hot_slices = with_partials.selectExpr(*hot_slices.columns, sum_expr)
    return regular_result.unionByName(hot_slices.drop("_slice"))


def with_previous(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Add the struct ``previous``: the ``order_by`` columns of the preceding row of the group."""
    return add_preceding_max(
        df, group_cols, order_by, F.struct(*order_by), "previous", sizes
    )


def _preceding_rows_window(
    group_cols: Sequence[str], order_by: SortOrder
) -> WindowSpec:
    return (
        Window.partitionBy(*group_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _split_hot_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    sizes: DataFrame | None,
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into regular groups and hot groups, if any, adding ``_slice`` to the latter."""
    group_cols = list(group_cols)
    hot_keys = find_hot_keys(
        compute_group_sizes(df, group_cols) if sizes is None else sizes
    )
    if hot_keys is None:
        return df, None
    num_slices = SPLITS_PER_TASK * compute_task_count(
        df.sparkSession, hot_keys.agg(F.sum("rows")).first()[0]
    )
    # Range partitioning samples its input to choose bounds, so materialize the input first. The
    # slices are materialized too, because recomputing them could produce different bounds.
    hot_rows = materialize(df.join(hot_keys, group_cols, "left_semi"))
    range_partitioned = hot_rows.repartitionByRange(num_slices, *group_cols, *order_by)
    return (
        df.join(hot_keys, group_cols, "left_anti").select(*df.columns),
        materialize(range_partitioned.withColumn("_slice", F.spark_partition_id())),
    )


def _aggregate_across_slices(
    hot_slices: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    value: Column,
    agg_func: Callable[[Column | str], Column],
) -> DataFrame:
    """Aggregate ``value`` over preceding rows, as ``_in_slice`` and ``_in_earlier_slices``."""
    slice_keys = [*group_cols, "_slice"]
    preceding_total = agg_func("_total").over(
        _preceding_rows_window(group_cols, ["_slice"])
    )
    slice_totals = hot_slices.groupBy(*slice_keys).agg(agg_func(value).alias("_total"))
    return hot_slices.join(
        slice_totals.withColumn("_in_earlier_slices", preceding_total), slice_keys
    ).withColumn(
        "_in_slice", agg_func(value).over(_preceding_rows_window(slice_keys, order_by))
    )
