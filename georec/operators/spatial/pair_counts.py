"""Estimate the distribution of pairwise distances between points by sampling."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from georec.operators.spatial import grid
from georec.plans.joins import add_column_suffix
from georec.plans.lineage import materialize, materialize_with_metrics
from georec.plans.partitions import hash_bucket, compute_task_count

RING_SIZE = 8192
COMPARISONS_PER_TASK = 2_000_000


def estimate_pairs_within(
    points: DataFrame,
    distances_km: Sequence[float],
    sample_size: int = 1_000_000,
    seed: int = 42,
) -> DataFrame:
    """Estimate how many of ``all_pairs`` are within each ``within_km``, as ``approx_pairs``.

    Points are hashed into randomly ordered circular buckets (rings) and compared with their next
    few neighbours, sampling at least ``sample_size`` pairs. Each pair is equally likely and each
    point is sampled equally often, so the estimate is unbiased. For a true fraction p, the standard
    error is at most about ``sqrt(p / sample_size)`` of all pairs, regardless of the point count.
    """
    points, metrics = materialize_with_metrics(points.select("id", "lat", "lon"))
    num_points = metrics["rows"]
    total_pairs = num_points * (num_points - 1) // 2
    pairs_per_point = math.ceil(sample_size / max(num_points, 1))

    num_rings = max(num_points // RING_SIZE, 1)
    ring_window = Window.partitionBy("ring")
    position = (
        F.row_number().over(ring_window.orderBy(F.xxhash64("id", F.lit(seed)), "id"))
        - 1
    )
    indexed_points = materialize(
        points.withColumn("ring", hash_bucket(num_rings, F.lit(seed), "id")).select(
            "ring",
            position.alias("seat"),
            F.count("*").over(ring_window).alias("seats"),
            "lat",
            "lon",
        )
    )

    # In an even-sized ring, opposite positions would be paired twice if both used offset size / 2.
    max_offset = F.floor(
        (F.col("seats") - (2 * F.col("seat") >= F.col("seats")).cast("int")) / 2
    )
    num_tasks = compute_task_count(
        points.sparkSession, num_points * pairs_per_point, COMPARISONS_PER_TASK
    )
    probes = (
        indexed_points.repartition(num_tasks, "ring", "seat")
        .filter(max_offset > 0)
        .withColumn(
            "offset",
            F.explode(
                F.sequence(F.lit(1), F.least(max_offset, F.lit(pairs_per_point)))
            ),
        )
        .withColumn("seat", (F.col("seat") + F.col("offset")) % F.col("seats"))
    )
    join_keys = ["ring", "seat"]
    sampled_pairs = add_column_suffix(probes, "_a", join_keys).join(
        add_column_suffix(indexed_points, "_b", join_keys).hint("merge"), join_keys
    )

    def estimate_pair_count(threshold_km: float) -> Column:
        fraction = F.coalesce(
            F.avg((F.col("distance") <= threshold_km).cast("int")), F.lit(0.0)
        )
        approx_pairs = F.round(fraction * total_pairs).cast("long")
        return F.struct(
            F.lit(threshold_km).alias("within_km"),
            F.lit(total_pairs).cast("long").alias("all_pairs"),
            F.least(approx_pairs, F.lit(total_pairs)).alias("approx_pairs"),
        )

    distances = sampled_pairs.select(grid.pair_distance().alias("distance"))
    estimates = distances.agg(
        F.array(*map(estimate_pair_count, distances_km)).alias("estimates")
    )
    return estimates.select(F.inline("estimates"))
