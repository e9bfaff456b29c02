"""Aggregate visits into the finest quadtree cells that meet a minimum visitor count.

A cell with too few visitors is rolled up into its parent, along with its short list of visitor ids.
As a result, only the finest level processes all check-ins, and row size stays bounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haunts.functions.geo import valid_position
from haunts.operators.graph import union_all
from haunts.sources.scratch import materialize

# A task rolls up this many levels without a shuffle, so each block has at most 4,096 cells.
LEVELS_PER_SHUFFLE = 6

_CELL_KEYS = ["level", "x", "y"]
_BLOCK_KEYS = ["block_x", "block_y"]


def visit_map(checkins: DataFrame, min_visitors: int, finest_level: int) -> DataFrame:
    """Return ``(level, x, y, visits, visitors)`` for check-ins with a user and a valid position.

    Each level divides the world into 2**level cells per axis. From the finest level up, a cell is
    assigned the check-ins not assigned to a finer cell, provided they come from at least
    ``min_visitors`` distinct users. The remaining check-ins are suppressed.
    """
    grid_size = 2**finest_level
    binned_checkins = checkins.filter(
        valid_position() & F.isnotnull("user_id")
    ).selectExpr(
        f"{finest_level} AS level",
        f"least(floor((lon + 180) / 360 * {grid_size}D), {grid_size - 1}L) AS x",
        f"least(floor((lat + 90) / 180 * {grid_size}D), {grid_size - 1}L) AS y",
        "user_id",
    )
    user_visits = materialize(binned_checkins.groupBy(*_CELL_KEYS, "user_id").count())
    cells = materialize(
        user_visits.groupBy(*_CELL_KEYS).agg(
            F.expr("sum(count) AS visits"), F.expr("count(*) AS visitors")
        )
    )
    is_sparse = F.col("visitors") < min_visitors
    sparse_groups = user_visits.join(cells.filter(is_sparse), _CELL_KEYS).groupBy(
        *cells.columns
    )
    sparse_cells = sparse_groups.agg(F.expr("collect_list(user_id) AS users"))
    dense_cell_dfs = [cells.filter(~is_sparse)]
    for level in range(finest_level, 0, -LEVELS_PER_SHUFFLE):
        cells = materialize(
            _roll_up_sparse_cells(
                sparse_cells, min(level, LEVELS_PER_SHUFFLE), min_visitors
            )
        )
        sparse_cells = cells.filter(is_sparse)
        dense_cell_dfs.append(cells.filter(~is_sparse).drop("users"))
    return union_all(dense_cell_dfs)


def _roll_up_sparse_cells(
    cells: DataFrame, num_levels: int, min_visitors: int
) -> DataFrame:
    """Merge the cells with too few visitors into their parents, ``num_levels`` times."""
    block_cols = {
        block_key: F.shiftright(axis, num_levels)
        for block_key, axis in zip(_BLOCK_KEYS, "xy")
    }
    cells = cells.withColumns(block_cols).repartition(*_BLOCK_KEYS)
    shift_expr = f"int(visitors < {min_visitors})"
    parent_exprs = [
        f"level - {shift_expr} AS level",
        f"shiftright(x, {shift_expr}) AS x",
        f"shiftright(y, {shift_expr}) AS y",
    ]
    for _ in range(num_levels):
        merged = cells.groupBy(*_BLOCK_KEYS, *map(F.expr, parent_exprs)).agg(
            F.expr("sum(visits) AS visits"),
            F.expr("array_distinct(flatten(collect_list(users))) AS users"),
        )
        cells = merged.withColumn("visitors", F.expr("bigint(size(users))"))
    return cells.drop(*_BLOCK_KEYS)
