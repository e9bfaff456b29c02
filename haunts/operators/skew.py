"""Skew-aware joins that stay balanced when one key holds a large share of the rows.

Rows are never dropped or sampled: hot keys are only spread across more tasks.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from haunts.session import get_rows_per_task, compute_task_count
from haunts.sources.scratch import materialize

# A key outside the 100,000 largest holds less than 1/100,000 of the work, so it cannot dominate
# a stage. That bounds the list of hot keys and makes it safe to broadcast.
MAX_HOT_KEYS = 100_000
# Splits of a hot key are hash-partitioned; having several per task evens out the collisions.
SPLITS_PER_TASK = 4
SIZE_STATS_BUCKETS = 16
# Aggregating or sorting more rows than this would spill, so a stage gets more tasks, up to a limit.
MAX_ROWS_IN_MEMORY = 2_000_000
MAX_TASKS = 10_000


def compute_group_sizes(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the ``rows`` for each key."""
    return rows.groupBy(*keys).agg(F.expr("count(*) AS rows"))


@dataclass(frozen=True)
class SizeStats:
    """A table's total weighted row count (``rows``) and an upper bound for any key (``most``)."""

    rows: float
    most: float

    def __add__(self, other: SizeStats) -> SizeStats:
        return SizeStats(self.rows + other.rows, self.most + other.most)


def materialize_with_stats(
    rows: DataFrame, keys: Sequence[str], weight: str = "1"
) -> tuple[DataFrame, *tuple[SizeStats, ...]]:
    """Materialize ``rows`` and return the table with ``SizeStats`` for each of the ``keys``.

    The write observes the total ``weight`` in a few hash buckets per key column. No key can exceed
    its bucket's total, so hot keys can be ruled out for a small table without an extra job.
    """
    bucket_columns = {
        f"_bucket_{key}": F.expr(f"pmod(hash({key}), {SIZE_STATS_BUCKETS})")
        for key in keys
    }
    sum_exprs = (
        ", ".join(
            f"sum(if({bucket} = {i}, double({weight}), 0D))"
            for i in range(SIZE_STATS_BUCKETS)
        )
        for bucket in bucket_columns
    )
    observation = Observation()
    metrics = [
        F.expr(f"array({sum_expr}) AS {key}") for sum_expr, key in zip(sum_exprs, keys)
    ]
    materialized = materialize(
        rows.withColumns(bucket_columns)
        .observe(observation, *metrics)
        .drop(*bucket_columns)
    )
    bucket_totals = ([total or 0 for total in observation.get[key]] for key in keys)
    return materialized, *(
        SizeStats(sum(totals), max(totals)) for totals in bucket_totals
    )


def find_hot_keys(sizes: DataFrame, gauge: SizeStats | None = None) -> DataFrame | None:
    """Return the entries of ``sizes`` with too many ``rows`` for one task, marked for broadcast.

    Returns None if there are no hot keys. ``sizes`` is not evaluated if the size statistics in
    ``gauge`` already rule them out.
    """
    spark = sizes.sparkSession
    if gauge is not None and gauge.most <= get_rows_per_task(spark):
        return None
    oversized = sizes.filter(f"rows > {get_rows_per_task(spark)}")
    hot_keys = oversized.orderBy(F.desc("rows")).limit(MAX_HOT_KEYS).toArrow()
    return F.broadcast(spark.createDataFrame(hot_keys)) if hot_keys.num_rows else None


@dataclass(frozen=True)
class StageLoad:
    """A stage's workload: its total ``rows``, its number of ``tasks``, and its ``hot`` keys."""

    rows: float
    tasks: int
    hot: DataFrame | None


def measure_load(sizes: DataFrame, gauge: SizeStats | None = None) -> StageLoad:
    """Measure the load of a stage from the number of ``rows`` it processes for each key.

    ``sizes`` is evaluated at most once. Without ``gauge``, the total is observed in the same pass.
    """
    if gauge is None:
        observation = Observation()
        hot_keys = find_hot_keys(
            sizes.observe(observation, F.expr("zeroifnull(sum(rows)) AS total"))
        )
        total_rows = observation.get["total"]
    else:
        hot_keys = find_hot_keys(sizes, gauge)
        total_rows = gauge.rows
    spark = sizes.sparkSession
    tasks_to_avoid_spill = math.ceil(
        total_rows / max(MAX_ROWS_IN_MEMORY, get_rows_per_task(spark))
    )
    return StageLoad(
        total_rows,
        max(
            compute_task_count(spark, total_rows), min(tasks_to_avoid_spill, MAX_TASKS)
        ),
        hot_keys,
    )


def measure_self_join_load(rows: DataFrame, keys: Sequence[str]) -> StageLoad:
    """Measure the load of generating all unordered pairs of ``rows`` with equal ``keys``."""
    return measure_load(
        compute_group_sizes(rows, keys).withColumn("rows", F.expr("rows / 2 * rows"))
    )


def hash_salt(columns: Sequence[str], num_salts_column: str) -> Column:
    """Return a salt from 0 up to but excluding ``num_salts_column``, or 0 where that is null.

    The salt is a hash of ``columns`` rather than random, so it is stable across task retries.
    """
    return F.pmod(
        F.xxhash64(*columns), F.expr(f"coalesce({num_salts_column}, 1)")
    ).cast("int")


def explode_salts(num_salts_column: str) -> Column:
    """Replicate the row once for each value that ``hash_salt`` can return."""
    return F.expr(
        f"explode(sequence(0, CAST(coalesce({num_salts_column}, 1) AS int) - 1))"
    )


def join_aggregate(
    rows: DataFrame,
    aggregated: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to an aggregate with one row, or a few, per key.

    Adaptive execution splits a skewed join only if both inputs come straight from a shuffle. An
    aggregate is already partitioned by its key, which would pin all rows of a hot key to one task.
    Wrapping its ids in ``coalesce`` changes no value but hides that partitioning from the planner.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    select_exprs = [
        (
            f"coalesce({name}, 0) AS {name}"
            if name in keys and data_type == "bigint"
            else name
        )
        for name, data_type in aggregated.dtypes
    ]
    non_null_rows = aggregated.filter(
        " AND ".join(f"{key} IS NOT NULL" for key in keys)
    )
    return rows.join(non_null_rows.selectExpr(*select_exprs), keys, how)


def restrict(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``rows`` to ``keys`` on all columns of ``keys``."""
    return join_aggregate(rows, keys.distinct(), keys.columns, "left_semi")


def fanout_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    right_weight: str = "1",
    load: StageLoad | None = None,
) -> DataFrame:
    """Run a many-to-many inner join with tasks balanced by output size rather than input size.

    Adaptive execution sees only input bytes, so it misses a key whose few thousand rows on each
    side multiply to millions. Here the cross product of such a key is split into a grid of tiles,
    and rows are assigned to tiles by hashing their ``bigint`` columns. ``right_weight`` is the
    number of rows that each right row counts as. Both inputs are read more than once and should be
    cheap to compute. Passing the output's ``load`` avoids the extra reads, unless it has hot keys.
    """
    keys = list(keys)
    if load is None or load.hot is not None:
        load = measure_load(_compute_join_sizes(left, right, keys, right_weight))
    if load.hot is None:
        return _sort_merge_join(left, right, keys, load.tasks)

    # Each tile replicates rows, so create only as many tiles as the tasks need.
    rows_per_tile = max(
        get_rows_per_task(left.sparkSession), load.rows / (SPLITS_PER_TASK * load.tasks)
    )
    tile_width = f"greatest({math.sqrt(rows_per_tile)}D, {rows_per_tile}D / _left)"
    grid_sizes = load.hot.withColumn(
        "_across", F.expr(f"least(_right, ceil(_weight / {tile_width}))")
    )
    grid_sizes = grid_sizes.selectExpr(
        *keys, "_across", f"ceil(rows / {rows_per_tile}D / _across) AS _down"
    )
    salted_left = left.join(grid_sizes, keys, "left").select(
        *left.columns,
        hash_salt(_get_salt_columns(left), "_down").alias("_tile_row"),
        explode_salts("_across").alias("_tile_column"),
    )
    salted_right = right.join(grid_sizes, keys, "left").select(
        *right.columns,
        explode_salts("_down").alias("_tile_row"),
        hash_salt(_get_salt_columns(right), "_across").alias("_tile_column"),
    )
    salted_keys = [*keys, "_tile_row", "_tile_column"]
    joined = _sort_merge_join(salted_left, salted_right, salted_keys, load.tasks)
    return joined.drop("_tile_row", "_tile_column")


def pairs_within(
    rows: DataFrame,
    keys: Sequence[str],
    partner: Mapping[str, str],
    load: StageLoad | None = None,
) -> DataFrame:
    """Self-join ``rows`` on ``keys``, emitting each pair once, balanced like ``fanout_join``.

    ``partner`` maps the non-key columns to their names on the right side. Its first column must be
    an id that is unique within a key; any two ids are ordered the same way under all keys. Rows of
    a hot key are bucketed by a hash of the id, and each bucket joins only to itself and later
    buckets. Passing the ``load`` from ``measure_self_join_load`` avoids a count.
    """
    keys, (left_id, right_id) = list(keys), next(iter(partner.items()))
    load = load or measure_self_join_load(rows, keys)
    if load.hot is None:
        # Rename after the shuffle so that both sides reuse the same exchange.
        partitioned = rows.repartition(load.tasks, *keys)
        right = partitioned.withColumnsRenamed(dict(partner))
        return (
            partitioned.hint("merge")
            .join(right, keys)
            .filter(f"{left_id} < {right_id}")
        )

    right = rows.withColumnsRenamed(dict(partner))
    rows_per_tile = max(
        get_rows_per_task(rows.sparkSession), load.rows / (SPLITS_PER_TASK * load.tasks)
    )
    grid_sizes = load.hot.selectExpr(
        *keys, f"ceil(sqrt(2 * rows / {rows_per_tile}D)) AS _stripes"
    )

    def assign_tiles(
        df: DataFrame, id_column: str, bucket_column: str, explode_expr: str
    ) -> DataFrame:
        with_bucket_counts = df.join(grid_sizes, keys, "left").fillna(1, ["_stripes"])
        bucket_expr = f"shiftright((shiftright(xxhash64({id_column}), 32) + {2**31}) * _stripes, 32)"
        return with_bucket_counts.withColumn(
            bucket_column, F.expr(bucket_expr)
        ).selectExpr(*df.columns, bucket_column, explode_expr)

    later_buckets = "explode(sequence(_tile_row, _stripes - 1)) AS _tile_column"
    earlier_buckets = "explode(sequence(0L, _tile_column)) AS _tile_row"
    joined = _sort_merge_join(
        assign_tiles(rows, left_id, "_tile_row", later_buckets),
        assign_tiles(right, right_id, "_tile_column", earlier_buckets),
        [*keys, "_tile_row", "_tile_column"],
        load.tasks,
    )
    is_ordered = f"array(xxhash64({left_id}), {left_id}) < array(xxhash64({right_id}), {right_id})"
    return joined.filter(is_ordered).drop("_tile_row", "_tile_column")


def shuffle_and_explode(
    packs: DataFrame, partition_key: str, array_columns: Sequence[str], load: StageLoad
) -> tuple[DataFrame, list[str]]:
    """Repartition ``packs`` by ``partition_key``, then explode their parallel ``array_columns``.

    Also returns the partition columns. Grouping by those and the first array column needs no
    further shuffle. ``load`` describes the entries per key; the entries of a hot key are spread
    across several tasks by their value in the first array. Packs must not be empty.
    """
    partition_columns = [partition_key]
    if load.hot is not None:
        rows_per_task = get_rows_per_task(packs.sparkSession)
        split_counts = load.hot.selectExpr(
            partition_key, f"ceil(rows / {rows_per_task}) AS _ways"
        )
        positions = f"explode(if(_ways IS NULL, array(0), sequence(1, size({array_columns[0]}))))"
        slices = {
            name: F.expr(f"if(_at = 0, {name}, slice({name}, _at, 1))")
            for name in array_columns
        }
        packs = (
            packs.join(split_counts, partition_key, "left")
            .withColumn("_at", F.expr(positions))
            .withColumns(slices)
            .withColumn(
                "_part",
                F.expr(f"pmod(xxhash64({array_columns[0]}[0]), coalesce(_ways, 1))"),
            )
            .drop("_at", "_ways")
        )
        partition_columns.append("_part")
    other_columns = [name for name in packs.columns if name not in array_columns]
    array_names = ", ".join(array_columns)
    partitioned = packs.repartition(load.tasks, *partition_columns)
    return (
        partitioned.selectExpr(
            *other_columns, f"inline(arrays_zip({array_names})) AS ({array_names})"
        ),
        partition_columns,
    )


def _get_salt_columns(rows: DataFrame) -> list[str]:
    """Return the ``bigint`` columns to salt by; sums of doubles can vary across task retries."""
    return [name for name, data_type in rows.dtypes if data_type == "bigint"]


def _sort_merge_join(
    left: DataFrame, right: DataFrame, keys: list[str], num_partitions: int
) -> DataFrame:
    """Sort-merge join in exactly ``num_partitions`` partitions, which Spark will not coalesce."""
    return (
        left.repartition(num_partitions, *keys)
        .hint("merge")
        .join(right.repartition(num_partitions, *keys), keys)
    )


def _compute_join_sizes(
    left: DataFrame, right: DataFrame, keys: list[str], weight: str
) -> DataFrame:
    return (
        left.selectExpr(*keys, "CAST(NULL AS bigint) AS _weight")
        .union(right.selectExpr(*keys, weight))
        .groupBy(*keys)
        .agg(
            F.expr("count_if(_weight IS NULL) AS _left"),
            F.expr("count(_weight) AS _right"),
            F.expr("coalesce(sum(_weight), 0) AS _weight"),
        )
        .withColumn("rows", F.expr("double(_left) * _weight"))
    )
