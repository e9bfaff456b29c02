"""Nearest-neighbour search over locations with a bounding-box tree and no distance limit.

Locations are sorted along a Z-order curve in Earth-centred coordinates. Every ``FANOUT``
consecutive locations share a bounding box, as do every ``FANOUT`` consecutive boxes, so the tree is
balanced regardless of spatial skew. All query positions traverse it together, one join per level,
and each prunes the boxes that are farther away than its nearest location so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haunts.functions.geo import (
    EARTH_RADIUS_KM,
    cartesian_km,
    distance_km,
    valid_position,
)
from haunts.operators.ordered import add_preceding_sums
from haunts.operators.skew import materialize_with_stats
from haunts.operators.spatial import AXES, MARGIN_KM
from haunts.sources.scratch import materialize

FANOUT = 32
MORTON_BITS = 21

_OVER_POSITION = "OVER (PARTITION BY lat, lon)"


def nearest_places(
    positions: DataFrame, locations: DataFrame, tolerance_km: float
) -> DataFrame:
    """Return ``(lat, lon, nearest_id, distance_km)`` for each distinct valid position.

    Locations within ``tolerance_km`` of the minimum distance are tied, and the smallest id is
    chosen. The result is empty if no location has a valid position.
    """
    search_radius = f"bound + {tolerance_km + MARGIN_KM}D"
    min_site_distance = (
        f"array_min(transform(boxes, box -> {_length('{a} - box.site.{a}')}))"
    )
    box_distance = _length("greatest(0, box.min_{a} - {a}, {a} - box.max_{a})")
    queries = positions.filter(valid_position()).select("lat", "lon").distinct()
    candidates = queries.withColumns(
        {**cartesian_km(), "node": F.lit(0), "bound": F.lit(float("inf"))}
    )
    for nodes in reversed(_levels(locations)):
        candidates = (
            candidates.join(nodes, "node")
            .withColumn("bound", F.expr(f"least(bound, {min_site_distance})"))
            .withColumn(
                "box",
                F.expr(
                    f"explode(filter(boxes, box -> {box_distance} <= {search_radius}))"
                ),
            )
            .selectExpr(
                "lat", "lon", *AXES, "box", f"min(bound) {_OVER_POSITION} AS bound"
            )
            .filter(f"{box_distance} <= {search_radius}")
            .withColumn("node", F.col("box.node"))
        )
    distance = distance_km("lat", "lon", "box.site.lat", "box.site.lon")
    return (
        candidates.select(
            "lat", "lon", "box.site.nearest_id", distance.alias("distance_km")
        )
        .withColumn("shortest", F.expr(f"min(distance_km) {_OVER_POSITION}"))
        .filter(f"distance_km <= shortest + {tolerance_km}D")
        .groupBy("lat", "lon")
        .agg(F.expr("min(struct(nearest_id, distance_km)) AS nearest"))
        .select("lat", "lon", "nearest.*")
    )


def _levels(locations: DataFrame) -> list[DataFrame]:
    """Build one materialized ``(node, boxes)`` DataFrame per tree level, from leaves to root.

    Each child box has its own node id, its bounds and a representative ``site``: a position inside
    the box, with the smallest location id at that position.
    """
    sites = locations.filter(valid_position()).groupBy("lat", "lon")
    sites = sites.agg(F.expr("min(location_id) AS nearest_id")).withColumns(
        cartesian_km()
    )
    sites, stats = materialize_with_stats(
        _with_morton_code(sites).selectExpr("*", "0 AS all"), ["curve"]
    )
    indexed_sites = add_preceding_sums(
        sites, ["all"], ["curve", "lat", "lon"], {"node": F.lit(1)}
    )
    bounds = [(bound, axis) for bound in ("min", "max") for axis in AXES]
    boxes = indexed_sites.selectExpr(
        "node",
        f"struct(nearest_id, lat, lon, {', '.join(AXES)}) AS site",
        *(f"{axis} AS {bound}_{axis}" for bound, axis in bounds),
    )
    levels = []
    while not levels or FANOUT ** len(levels) < stats.rows:
        parents = boxes.selectExpr(
            f"node div {FANOUT} AS node", "struct(*) AS box"
        ).groupBy("node")
        levels.append(materialize(parents.agg(F.expr("collect_list(box) AS boxes"))))
        boxes = levels[-1].selectExpr(
            "node",
            "array_min(boxes.site) AS site",
            *(
                f"array_{bound}(boxes.{bound}_{axis}) AS {bound}_{axis}"
                for bound, axis in bounds
            ),
        )
    return levels


def _with_morton_code(points: DataFrame) -> DataFrame:
    """Add the Morton code as ``curve``, interleaving the axes by parsing their bits as octal."""
    cell_size_km = 2 * EARTH_RADIUS_KM / (2**MORTON_BITS - 1)
    axis_terms = (
        f"{2**i} * bigint(conv(bin(floor(({axis} + {EARTH_RADIUS_KM}D) / {cell_size_km}D)), 8, 10))"
        for i, axis in enumerate(AXES)
    )
    return points.withColumn("curve", F.expr(" + ".join(axis_terms)))


def _length(axis_template: str) -> str:
    return f"sqrt({' + '.join(f'pow({axis_template.format(a=axis)}, 2)' for axis in AXES)})"
