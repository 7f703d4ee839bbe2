"""Closest and farthest point pairs, globally or per group.

Results have the group column, if any, followed by ``rank``, ``id_a < id_b`` and ``distance_km``.
Ties are broken by ascending ids.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from georec.functions.geo import HALF_CIRCUMFERENCE_KM, haversine
from georec.operators.ranking import ranking_key, top_k_per_group
from georec.operators.spatial import grid
from georec.operators.spatial.cell_pairs import refine_to_point_pairs
from georec.operators.spatial.far_tiles import TILE_POINTS, far_pair_candidates
from georec.operators.spatial.grid import TOLERANCE_KM
from georec.plans.concurrency import run_concurrently
from georec.plans.joins import lookup_join, add_column_suffix
from georec.plans.lineage import materialize, materialize_with_metrics
from georec.plans.partitions import hash_bucket

# Cell width in search radii; wide cells let most points skip probing neighbouring cells.
RADII_PER_CELL = 8
# A few hundred cells of this width cover the globe.
CONTINENTAL_CELL_KM = 2048.0
HEATS_PER_RANK = 1000
MAX_POINTS_IN_TILES = 16 * TILE_POINTS
# Near the antipode, great-circle distances are only accurate to a few decimetres.
ANTIPODE_SLACK_KM = 1e-3


def closest_pairs(points: DataFrame, k: int, group: str | None = None) -> DataFrame:
    """Return the ``k`` closest pairs. Points with identical coordinates pair at distance 0."""
    candidate_points, _ = _candidate_points(points, k, group)
    return _find_closest_pairs(candidate_points, k, group)


def farthest_pairs(points: DataFrame, k: int, group: str | None = None) -> DataFrame:
    """Return the ``k`` farthest pairs."""
    return _find_farthest_pairs(*_candidate_points(points, k, group), k, group)


def extreme_pairs(points: DataFrame, k: int, group: str | None = None) -> DataFrame:
    """Return both rankings, with a leading ``kind`` column of ``closest`` or ``farthest``."""
    candidate_points, count = _candidate_points(points, k, group)
    closest, farthest = run_concurrently(
        points.sparkSession,
        [
            lambda: _find_closest_pairs(candidate_points, k, group),
            lambda: _find_farthest_pairs(candidate_points, count, k, group),
        ],
    )
    return closest.select(F.lit("closest").alias("kind"), "*").unionByName(
        farthest.select(F.lit("farthest").alias("kind"), "*")
    )


def _find_closest_pairs(points: DataFrame, k: int, group: str | None) -> DataFrame:
    """Find the closest pairs with a grid self-join sized by an upper bound on their distance.

    Consecutive points on a Z-order curve are valid pairs, so the k-th smallest distance between
    them is an upper bound. Cells at that scale hold only a few points each, since denser cells
    would have produced a smaller bound.
    """
    curve_window = Window.partitionBy("run", "scope").orderBy("curve", "id")
    lag_distance = haversine(
        "lat", "lon", F.lag("lat").over(curve_window), F.lag("lon").over(curve_window)
    )
    lag_distances = (
        points.withColumn("curve", grid.z_order_key())
        .repartitionByRange("scope", "curve", "id")
        .withColumn("run", F.spark_partition_id())
        .select(
            "scope",
            F.coalesce(lag_distance, F.lit(HALF_CIRCUMFERENCE_KM)).alias("step"),
        )
    )
    smallest_distances = top_k_per_group(lag_distances, ["scope"], ["step"], k)
    upper_bounds = materialize(
        smallest_distances.groupBy("scope").agg(F.max("step").alias("radius"))
    )

    points_with_radius = lookup_join(points, upper_bounds, "scope")
    width = RADII_PER_CELL * (F.col("radius") + TOLERANCE_KM)
    probes = grid.explode_covering_cells(points_with_radius, "xyz", "radius", width)
    indexed_points = points_with_radius.withColumn(
        "cell", grid.grid_cell_key("xyz", width)
    )
    join_keys = ["scope", "cell"]
    candidates = (
        add_column_suffix(probes, "_a", join_keys)
        .join(add_column_suffix(indexed_points, "_b", join_keys), join_keys)
        .filter(F.col("id_a") < F.col("id_b"))
        .filter(
            grid.chord_distance("xyz_a", "xyz_b") <= F.col("radius_a") + TOLERANCE_KM
        )
    )
    return _rank_pairs(candidates, ranking_key("distance_km"), k, group)


def _find_farthest_pairs(
    points: DataFrame, count: int, k: int, group: str | None
) -> DataFrame:
    """Find the farthest pairs of each group by branch and bound over cell pairs.

    The anchors of two cells are a valid pair, so the k-th largest anchor distance is a lower
    bound. Cell pairs whose upper bound falls below it are pruned and the rest are subdivided.
    Inputs that fit in a few tiles are searched within tasks, avoiding a shuffle per level.
    """
    distance_desc = ranking_key("distance_km").desc()
    if count <= MAX_POINTS_IN_TILES:
        return _rank_pairs(far_pair_candidates(points, k), distance_desc, k, group)

    def prune(pairs: DataFrame) -> DataFrame:
        pairs = pairs.withColumn("anchors_km", grid.pair_distance())
        # The maxima of many hash buckets approximate the largest distances without a full sort.
        buckets = pairs.groupBy(
            "scope", hash_bucket(HEATS_PER_RANK * k, "id_a", "id_b")
        )
        bucket_maxima = buckets.agg(F.max("anchors_km").alias("floor")).select(
            "scope", "floor"
        )
        largest_distances = top_k_per_group(
            bucket_maxima, ["scope"], [F.desc("floor")], k
        )
        lower_bounds = materialize(
            largest_distances.filter(F.col("rank") == k).drop("rank")
        )
        upper_bound = (
            F.col("anchors_km")
            + F.col("radius_a")
            + F.col("radius_b")
            + ANTIPODE_SLACK_KM
        )
        return lookup_join(pairs, lower_bounds, "scope", "left").filter(
            F.col("floor").isNull() | (upper_bound >= F.col("floor"))
        )

    points = points.withColumn("cell", F.col("scope").cast("string"))
    root_pairs = points.select(
        "scope", F.col("cell").alias("cell_a"), F.col("cell").alias("cell_b")
    )
    candidates = refine_to_point_pairs(
        points, root_pairs.distinct(), prune, CONTINENTAL_CELL_KM, count
    )
    return _rank_pairs(candidates, distance_desc, k, group)


def _candidate_points(
    points: DataFrame, k: int, group: str | None
) -> tuple[DataFrame, int]:
    """Return the ``k + 1`` lowest-id points per group and location, and their total count.

    No other point can appear in the top ``k`` pairs.
    """
    scope = F.col(group) if group else F.lit(0)
    scoped_points = points.select(scope.alias("scope"), "id", "lat", "lon").dropna(
        subset="scope"
    )
    lowest_id_points = top_k_per_group(
        scoped_points, ["scope", "lat", "lon"], ["id"], k + 1
    ).drop("rank")
    candidate_points, metrics = materialize_with_metrics(
        grid.with_xyz(lowest_id_points)
    )
    return candidate_points, metrics["rows"]


def _rank_pairs(
    candidates: DataFrame, order: Column, k: int, group: str | None
) -> DataFrame:
    pairs = candidates.select(
        "scope",
        F.least("id_a", "id_b").alias("id_a"),
        F.greatest("id_a", "id_b").alias("id_b"),
        grid.pair_distance().alias("distance_km"),
    )
    ranked = top_k_per_group(pairs, ["scope"], [order, "id_a", "id_b"], k)
    group_cols = [F.col("scope").alias(group)] if group else []
    return ranked.select(*group_cols, "rank", "id_a", "id_b", "distance_km")
