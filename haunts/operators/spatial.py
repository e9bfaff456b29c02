"""Distance joins and density-based clustering of locations.

Locations are binned into a 3D grid in Earth-centred coordinates, so distance joins become
equi-joins and neither the poles nor the antimeridian need special handling.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haunts.functions.geo import cartesian_km, chord_km, distance_km, valid_position
from haunts.operators.components import connected_components
from haunts.operators.skew import fanout_join
from haunts.sources.scratch import materialize

AXES = "xyz"
BLOCK_KEYS = [f"block_{axis}" for axis in AXES]
CELL_KEYS = [f"cell_{axis}" for axis in AXES]
CELLS_PER_BLOCK = 4
# Added to the search radius so that rounding errors cannot drop a match at a grid boundary.
MARGIN_KM = 1e-9


def _bin_points(points: DataFrame, bin_columns: list[str], side_km: float) -> DataFrame:
    bin_exprs = [
        f"floor({axis} / {side_km}D) AS {name}" for axis, name in zip(AXES, bin_columns)
    ]
    return points.selectExpr("*", *bin_exprs)


def _replicate_to_nearby_blocks(
    points: DataFrame, radius_km: float, side_km: float
) -> DataFrame:
    """Replicate each point to every block within ``radius_km`` of it along each axis."""
    padded_radius_km = radius_km + MARGIN_KM
    for axis, block_key in zip(AXES, BLOCK_KEYS):
        low, high = (
            f"floor(({axis} {sign} {padded_radius_km}D) / {side_km}D)" for sign in "-+"
        )
        points = points.selectExpr(
            "*", f"explode(sequence({low}, {high})) AS {block_key}"
        )
    return points


def find_pairs_within_radius(locations: DataFrame, radius_km: float) -> DataFrame:
    """Find pairs at most ``radius_km`` apart, as ``location_id < other_id`` with ``distance_km``."""
    side_km = 4 * (radius_km + MARGIN_KM)
    points = locations.filter(valid_position()).withColumns(cartesian_km())
    query_points = _replicate_to_nearby_blocks(points, radius_km, side_km)
    binned_points = _bin_points(points, BLOCK_KEYS, side_km).selectExpr(
        *BLOCK_KEYS, "location_id AS other_id", "lat AS other_lat", "lon AS other_lon"
    )
    distance = distance_km("lat", "lon", "other_lat", "other_lon")
    return (
        fanout_join(
            query_points.select(*BLOCK_KEYS, "location_id", "lat", "lon"),
            binned_points,
            BLOCK_KEYS,
        )
        .filter("location_id < other_id")
        .select("location_id", "other_id", distance.alias("distance_km"))
        .filter(F.col("distance_km") <= radius_km)
    )


def run_dbscan(locations: DataFrame, radius_km: float, min_places: int) -> DataFrame:
    """Run DBSCAN on validly positioned locations: ``(location_id, nearby, role, cluster_id)``.

    ``nearby`` counts the locations within ``radius_km``, including the location itself. ``role``
    is 'core' if that count is at least ``min_places``, otherwise 'border' if a core location is in
    range, or else 'noise'. A cluster is a connected component of core locations, identified by
    their smallest id. A border location joins the adjacent cluster with the smallest id.

    Locations with identical coordinates are deduplicated into a single weighted site.
    """
    valid_locations = locations.filter(valid_position())
    sites = materialize(
        valid_locations.groupBy("lat", "lon")
        .agg(F.expr("min(location_id) AS site"), F.expr("count(*) AS places"))
        .withColumns(cartesian_km())
    )
    nearby_counts = (
        _count_nearby_by_cell(sites, sites, radius_km)
        .groupBy("site")
        .agg(F.sum("places"))
    )
    sites = materialize(
        sites.join(nearby_counts.toDF("site", "nearby"), "site").withColumn(
            "core", F.col("nearby") >= min_places
        )
    )
    core_sites = sites.filter("core")
    site_cell_edges = materialize(
        _count_nearby_by_cell(sites, core_sites, radius_km)
        .select("site", "cell")
        .distinct()
    )
    components = connected_components(
        site_cell_edges.join(core_sites, "site", "left_semi")
    )
    cluster_assignments = (
        site_cell_edges.join(components.selectExpr("id AS cell", "component"), "cell")
        .groupBy("site")
        .agg(F.expr("min(component) AS cluster_id"))
    )
    return valid_locations.join(
        sites.join(cluster_assignments, "site", "left"), ["lat", "lon"]
    ).selectExpr(
        "location_id",
        "nearby",
        "CASE WHEN core THEN 'core' WHEN cluster_id IS NULL THEN 'noise' ELSE 'border' END AS role",
        "cluster_id",
    )


def _count_nearby_by_cell(
    sites: DataFrame, targets: DataFrame, radius_km: float
) -> DataFrame:
    """Return partial counts ``(site, cell, places)`` of the target locations near each site.

    Cells are small enough that all targets in one are within ``radius_km`` of each other, and each
    is identified by its smallest site id. Sites are first compared with cell bounding boxes. Only
    boxes partially within the radius are expanded to individual targets, so a dense cell that is
    fully in range yields one row per site instead of one per pair.
    """
    chord_length_km = max(chord_km(radius_km), MARGIN_KM)
    cell_km = 0.999 * chord_length_km / math.sqrt(len(AXES))
    targets = _bin_points(targets, CELL_KEYS, cell_km)
    bounding_boxes = (
        targets.groupBy(*CELL_KEYS)
        .agg(
            F.expr("min(site) AS cell"),
            F.expr("sum(places) AS places"),
            *(
                F.expr(f"{bound}({axis}) AS {bound}_{axis}")
                for axis in AXES
                for bound in ("min", "max")
            ),
        )
        .selectExpr(
            "*",
            *(
                f"floor({c} / {CELLS_PER_BLOCK}) AS {b}"
                for c, b in zip(CELL_KEYS, BLOCK_KEYS)
            ),
        )
    )

    def within_radius(delta_template: str) -> str:
        return (
            " + ".join(f"pow({delta_template.format(a=axis)}, 2)" for axis in AXES)
            + f" <= {chord_length_km**2}D"
        )

    query_points = _replicate_to_nearby_blocks(
        sites.select("site", *AXES), chord_length_km, CELLS_PER_BLOCK * cell_km
    )
    is_fully_contained = within_radius("greatest({a} - min_{a}, max_{a} - {a})")
    intersecting_cells = materialize(
        query_points.join(materialize(bounding_boxes), BLOCK_KEYS)
        .filter(within_radius("greatest(0, min_{a} - {a}, {a} - max_{a})"))
        .selectExpr(
            "site",
            "cell",
            "places",
            *AXES,
            *CELL_KEYS,
            f"{is_fully_contained} AS whole",
        )
    )
    target_columns = [f"{name} AS target_{name}" for name in ("site", *AXES)]
    cell_targets = targets.selectExpr(*CELL_KEYS, "places", *target_columns)
    candidate_pairs = fanout_join(
        intersecting_cells.filter("NOT whole").drop("places"), cell_targets, CELL_KEYS
    )
    output_columns = ["site", "cell", "places"]
    nearby_pairs = candidate_pairs.filter(within_radius("{a} - target_{a}")).select(
        *output_columns
    )
    return (
        intersecting_cells.filter("whole").select(*output_columns).union(nearby_pairs)
    )
