"""Bike trip distance and route metrics. Duplicate rows are counted unless stated otherwise."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from georec.functions.geo import haversine
from georec.functions.times import (
    SECONDS_PER_HOUR,
    daypart,
    hour_start,
    seconds_between,
)
from georec.operators.quantiles import exact_median, limit_sketch_partitions
from georec.operators.ranking import top_k, top_k_per_group
from georec.operators.sequences import running_balance_range, with_lag
from georec.plans.lineage import materialize

ROUTE_COLUMNS = ["start_station_id", "end_station_id"]
SIDES = ("start", "end")

# Maps each leg column to its (start, end) source columns in the trips table.
LEG_COLUMNS = {
    "station_id": ("start_station_id", "end_station_id"),
    "station_name": ("start_station_name", "end_station_name"),
    "time": ("start_time", "stop_time"),
    "lat": ("start_lat", "end_lat"),
    "lon": ("start_lon", "end_lon"),
}

# The rank error of a quantile sketch is at most the number of values divided by its accuracy.
MEDIAN_ACCURACY = 20_000
STATION_QUANTILE_ACCURACY = 2_000


def legs(trips: DataFrame, side: str | None = None) -> DataFrame:
    """Explode each trip into a departure leg and an arrival leg in a single scan.

    If ``side`` is given, only that leg is returned. Adds ``side`` and the ``LEG_COLUMNS`` to the
    input columns.
    """
    if side not in (None, *SIDES):
        raise ValueError(f"side must be one of {SIDES}, not {side!r}")
    side_col = F.lit(side) if side else F.explode(F.lit(list(SIDES)))
    leg_cols = {
        name: F.when(is_departure(), F.col(start)).otherwise(F.col(end))
        for name, (start, end) in LEG_COLUMNS.items()
        if {start, end} <= set(trips.columns)
    }
    return trips.withColumn("side", side_col).withColumns(leg_cols)


def is_departure() -> Column:
    """Return whether a leg is the start of its trip."""
    return F.col("side") == "start"


def leg_count_aggs(departures_alias: str, arrivals_alias: str) -> list[Column]:
    """Return aggregate expressions that count departure and arrival legs."""
    is_start = is_departure()
    return [
        F.count_if(is_start).alias(departures_alias),
        F.count_if(~is_start).alias(arrivals_alias),
    ]


def is_between_stations() -> Column:
    """Return whether a trip's start and end station IDs are non-null and different."""
    return F.col("start_station_id") != F.col("end_station_id")


def distance_m() -> Column:
    """Return the great-circle distance in metres between a trip's start and end coordinates."""
    return haversine("start_lat", "start_lon", "end_lat", "end_lon", unit="m")


def trip_distances(trips: DataFrame) -> DataFrame:
    """Filter to trips between different stations and add ``distance_m``.

    The distance is null if any coordinate is missing.
    """
    return trips.filter(is_between_stations()).withColumn("distance_m", distance_m())


def trips_with_valid_distance(trips: DataFrame) -> DataFrame:
    """Return the ``trip_distances`` rows with finite coordinates, and so a non-null distance."""
    for coordinate in ("start_lat", "start_lon", "end_lat", "end_lon"):
        trips = trips.filter(
            (F.col(coordinate) > -math.inf) & (F.col(coordinate) < math.inf)
        )
    return trip_distances(trips)


def distance_summary_aggs() -> list[Column]:
    """Return aggregate expressions for ``trips``, ``max_m``, ``mean_m`` and sample ``stddev_m``."""
    return [
        F.count("*").alias("trips"),
        F.max("distance_m").alias("max_m"),
        F.avg("distance_m").alias("mean_m"),
        F.stddev_samp("distance_m").alias("stddev_m"),
    ]


def trip_distance_stats(trips: DataFrame, exact: bool = False) -> DataFrame:
    """Return a single row with the ``distance_summary_aggs`` columns and ``median_m``.

    The median is approximate unless ``exact`` is set. It is always an observed distance.
    """
    distances = trips_with_valid_distance(trips)
    if exact:
        summary = exact_median(distances, [], "distance_m", *distance_summary_aggs())
        return summary.withColumnRenamed("median", "median_m")
    median = F.percentile_approx("distance_m", 0.5, MEDIAN_ACCURACY)
    return limit_sketch_partitions(distances).agg(
        *distance_summary_aggs(), median.alias("median_m")
    )


def distance_by_rider_type(trips: DataFrame) -> DataFrame:
    """Compute ``distance_summary_aggs`` and the exact median per ``user_type`` and daypart.

    Each user type also gets a rollup row with the daypart ``all``.
    """
    group_cols = ["user_type", "daypart"]
    distances = trips_with_valid_distance(
        trips.filter(F.col("start_time").isNotNull())
    ).withColumn("daypart", F.explode(F.array(daypart("start_time"), F.lit("all"))))
    summaries = exact_median(
        distances, group_cols, "distance_m", *distance_summary_aggs()
    )
    return summaries.withColumnRenamed("median", "median_m")


def station_distance_quantiles(trips: DataFrame) -> DataFrame:
    """Compute ``trips`` and approximate ``p50_m``, ``p90_m`` and ``p99_m`` per start station."""
    quantiles = {"p50_m": 0.5, "p90_m": 0.9, "p99_m": 0.99}
    sketch = F.percentile_approx(
        "distance_m", list(quantiles.values()), STATION_QUANTILE_ACCURACY
    )
    quantile_cols = [
        F.col("quantiles")[i].alias(name) for i, name in enumerate(quantiles)
    ]
    return (
        trips_with_valid_distance(trips)
        .groupBy(F.col("start_station_id").alias("station_id"))
        .agg(F.count("*").alias("trips"), sketch.alias("quantiles"))
        .select("station_id", "trips", *quantile_cols)
    )


def top_routes_per_daypart(trips: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` routes by trip count in each daypart, with their mean distance."""
    routes = (
        trip_distances(trips.filter(F.col("start_time").isNotNull()))
        .groupBy(daypart("start_time").alias("daypart"), *ROUTE_COLUMNS)
        .agg(F.count("*").alias("trips"), F.avg("distance_m").alias("mean_distance_m"))
    )
    ranked = top_k_per_group(routes, ["daypart"], [F.desc("trips"), *ROUTE_COLUMNS], k)
    return ranked.select("daypart", "rank", *ROUTE_COLUMNS, "trips", "mean_distance_m")


def frequent_routes(trips: DataFrame, k: int = 100) -> DataFrame:
    """Return the top ``k`` routes by trip count, with the count in ``trips``.

    There are far fewer routes than trips, so partial aggregation shuffles as little data as a
    sketch would.
    """
    routes = (
        trips.filter(is_between_stations())
        .groupBy(*ROUTE_COLUMNS)
        .agg(F.count("*").alias("trips"))
    )
    return top_k(routes, [F.desc("trips"), *ROUTE_COLUMNS], k).drop("rank")


def bike_relocations(trips: DataFrame) -> DataFrame:
    """Count relocations and distinct relocated bikes per station pair.

    A relocation is a trip that starts at a different station from where the bike's previous trip
    ended. Trips are first deduplicated on bike, times and stations.
    """
    sort_cols = ["start_time", "stop_time", *ROUTE_COLUMNS]
    distinct_trips = (
        trips.filter(F.col("bike_id").isNotNull() & F.col("start_time").isNotNull())
        .select("bike_id", *sort_cols)
        .distinct()
    )
    order_by = [F.asc_nulls_last(name) for name in sort_cols]
    return (
        with_lag(
            distinct_trips,
            ["bike_id"],
            order_by,
            "end_station_id",
            hour_start("start_time"),
        )
        .filter(F.col("previous") != F.col("start_station_id"))
        .groupBy("previous", "start_station_id")
        .agg(F.count("*"), F.count_distinct("bike_id"))
        .toDF("from_station_id", "to_station_id", "relocations", "bikes")
    )


def hourly_bikes_in_use(trips: DataFrame) -> DataFrame:
    """Compute ``bikes_used`` and concurrent ``peak_bikes`` and ``mean_bikes`` per ``hour_start``.

    A bike is in use over the half-open interval ``[start_time, stop_time)`` and counts once even if
    its trips overlap. Trips are split at hour boundaries, which avoids sorting across hours.
    """
    first_hour = hour_start("start_time")
    max_hour_offset = (
        F.ceil(seconds_between(first_hour, "stop_time") / SECONDS_PER_HOUR) - 1
    )
    hour = F.col("hour_start")
    intervals = (
        trips.filter(
            F.col("bike_id").isNotNull() & (F.col("stop_time") > F.col("start_time"))
        )
        .withColumn(
            "later", F.explode(F.sequence(F.lit(0), max_hour_offset.cast("int")))
        )
        .withColumn("hour_start", first_hour + F.make_dt_interval(hours="later"))
        .select(
            "hour_start",
            "bike_id",
            F.greatest("start_time", hour).alias("out"),
            F.least("stop_time", hour + F.make_dt_interval(hours=F.lit(1))).alias(
                "back"
            ),
        )
        .distinct()
    )
    bike_window = Window.partitionBy("hour_start", "bike_id").orderBy("out", "back")
    prev_max_end = F.max("back").over(
        bike_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    intervals = intervals.withColumns(
        {"out": F.greatest("out", prev_max_end), "new": prev_max_end.isNull()}
    )
    intervals = materialize(intervals.filter(F.col("out") < F.col("back")))

    hourly_usage = intervals.groupBy("hour_start").agg(
        F.count_if("new").alias("bikes_used"),
        (F.sum(seconds_between("out", "back")) / SECONDS_PER_HOUR).alias("mean_bikes"),
    )
    events = F.stack(F.lit(2), "out", F.lit(1), F.lit(0), "back", F.lit(0), F.lit(1))
    deltas = intervals.select("hour_start", events.alias("time", "gains", "losses"))
    minute = F.floor(seconds_between("hour_start", "time") / 60)
    peaks = running_balance_range(deltas, ["hour_start"], "time", minute)
    return hourly_usage.join(peaks, "hour_start").select(
        "hour_start", "bikes_used", F.col("highest").alias("peak_bikes"), "mean_bikes"
    )
