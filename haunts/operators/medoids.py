"""Find each user's medoid location without computing all pairwise distances."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haunts.functions.geo import EARTH_RADIUS_KM, cartesian_km, distance_km
from haunts.operators.ordered import rank_within_groups, top_k
from haunts.operators.profiles import VISIT_KEYS
from haunts.operators.skew import fanout_join, join_aggregate
from haunts.sources.scratch import materialize

# Mean distances within this tolerance are treated as tied.
TIE_TOLERANCE_KM = 1e-6
# Exceeds the worst-case rounding error in a lower bound, even for antipodal points.
MARGIN_KM = 1e-3

_PLACE_COLUMNS = [*VISIT_KEYS, "lat", "lon"]


def _weighted_mean(value: Column) -> Column:
    return F.sum(F.col("points") * value) / F.sum("points")


def find_medoids(locations: DataFrame) -> DataFrame:
    """Return each user's location with the smallest mean distance to all their ``points``.

    ``locations`` has one row per user and location, with ``lat``, ``lon`` and a count of
    ``points``. The result has the user's total ``points`` and ``radius_km``, their root mean square
    distance from the medoid. Ties are broken by the smallest location id.

    A user's n locations are split into about sqrt(n) spatial buckets. The distance to a bucket's
    centroid is a lower bound on the mean distance to its points, which prunes most candidates
    before exact distances are computed.
    """
    spatial_order = [
        F.floor(F.col(name) * 4**zoom)
        for zoom in range(-1, 5)
        for name in _PLACE_COLUMNS[2:]
    ]
    ranked = rank_within_groups(
        materialize(locations), ["user_id"], [*spatial_order, "location_id"]
    )
    locations = materialize(ranked.withColumns(cartesian_km()))
    centroids = locations.groupBy(
        "user_id", F.floor(F.sqrt("rank")).alias("patch")
    ).agg(
        *(_weighted_mean(F.col(axis)).alias(f"centre_{axis}") for axis in "xyz"),
        F.sum("points").alias("points"),
    )
    chord_km = F.sqrt(
        sum((F.col(axis) - F.col(f"centre_{axis}")) ** 2 for axis in "xyz")
    )
    arc_km = (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.least(chord_km / (2 * EARTH_RADIUS_KM), F.lit(1.0)))
    )
    centroid_pairs = fanout_join(locations.drop("points"), centroids, ["user_id"])
    lower_bounds = materialize(
        centroid_pairs.groupBy(*_PLACE_COLUMNS).agg(
            _weighted_mean(arc_km).alias("bound")
        )
    )

    def compute_distance_stats(candidates: DataFrame) -> DataFrame:
        other_locations = locations.selectExpr(
            "user_id",
            "location_id AS other_id",
            "lat AS other_lat",
            "lon AS other_lon",
            "points",
        )
        distance = distance_km("lat", "lon", "other_lat", "other_lon")
        pairs = fanout_join(
            materialize(candidates.select(*_PLACE_COLUMNS)),
            other_locations,
            ["user_id"],
        )
        return pairs.groupBy(*_PLACE_COLUMNS).agg(
            _weighted_mean(distance).alias("mean"),
            F.sqrt(_weighted_mean(distance**2)).alias("radius_km"),
            F.sum("points").alias("points"),
        )

    upper_bounds = compute_distance_stats(
        top_k(lower_bounds, ["user_id"], ["bound", "location_id"], 1)
    )
    with_bounds = join_aggregate(
        lower_bounds, upper_bounds.select("user_id", "mean"), "user_id"
    )
    means = materialize(
        compute_distance_stats(with_bounds.filter(f"bound <= mean + {MARGIN_KM}D"))
    )
    min_means = means.groupBy("user_id").agg(F.expr("min(mean) AS least"))
    tied = join_aggregate(means, min_means, "user_id").filter(
        f"mean <= least + {TIE_TOLERANCE_KM}D"
    )
    return top_k(tied, ["user_id"], ["location_id"], 1).select(
        *_PLACE_COLUMNS, "points", "radius_km"
    )
