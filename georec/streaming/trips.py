"""Tables incrementally updated from a stream of trips."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from georec.analytics.stations import station_legs
from georec.analytics.trips import distance_summary_aggs, trips_with_valid_distance
from georec.analytics.zones import zone_hourly_traffic
from georec.functions.times import EXACT_TIME_FORMAT, calendar_date, daypart
from georec.operators.spatial.polygons import ZoneIndex
from georec.sources.stored import keep_max_by, sum_by
from georec.streaming.live_table import LiveTable, keep_latest_batch


def hourly_zone_traffic(trips: DataFrame, folder: str, zones: DataFrame) -> LiveTable:
    """Maintain ``starts`` and ``ends`` per zone and hour by summing each micro-batch's counts."""
    count_traffic = partial(zone_hourly_traffic, index=ZoneIndex.build(zones))
    return LiveTable(
        trips, folder, sum_by(["zone_name", "hour_start"]), per_batch=count_traffic
    )


def daypart_demand(trips: DataFrame, folder: str) -> LiveTable:
    """Maintain ``departures``, ``active_days`` and ``mean_departures`` per station and daypart.

    The state stores distinct dates, so it grows with the number of days rather than trip volume.
    """
    demand = (
        station_legs(trips, "start")
        .groupBy("station_id", daypart("time").alias("daypart"))
        .agg(
            F.count("*").alias("departures"),
            F.size(F.collect_set(calendar_date("time")))
            .cast("long")
            .alias("active_days"),
        )
        .withColumn("mean_departures", F.col("departures") / F.col("active_days"))
    )
    return LiveTable(demand, folder, keep_latest_batch("station_id", "daypart"))


def daily_distance_stats(trips: DataFrame, folder: str) -> LiveTable:
    """Maintain distance statistics per start date over deduplicated trips.

    Duplicates can arrive at any time, so the on-disk state keeps a 32-byte digest of every trip.
    Deduplication uses an aggregation, which combines duplicates before the shuffle, whereas
    streaming ``dropDuplicates`` sends them all to one task. A trip is new if it has appeared in
    only one micro-batch.
    """
    row_json = F.to_json(
        F.struct(*trips.columns), {"timestampNTZFormat": EXACT_TIME_FORMAT}
    )
    digest = F.unhex(F.sha2(row_json, 256)).alias("digest")
    new_trips = (
        trips_with_valid_distance(trips.filter(F.col("start_time").isNotNull()))
        .withColumn("batch_time", F.current_timestamp())
        .groupBy(digest, calendar_date("start_time").alias("trip_date"), "distance_m")
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
    )

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy("trip_date").agg(*distance_summary_aggs())

    return LiveTable(new_trips, folder, _merge_summaries, per_batch=aggregate_batch)


def bike_positions(trips: DataFrame, folder: str) -> LiveTable:
    """Maintain each bike's latest drop-off location and time; late data never overwrites newer."""
    position_cols = ["last_seen", "station_id", "lat", "lon"]
    dropoffs = (
        trips.filter(F.col("bike_id").isNotNull() & F.col("stop_time").isNotNull())
        .select("bike_id", "stop_time", "end_station_id", "end_lat", "end_lon")
        .toDF("bike_id", *position_cols)
    )
    return LiveTable(dropoffs, folder, keep_max_by(["bike_id"], position_cols))


def _merge_summaries(parts: DataFrame) -> DataFrame:
    """Merge each date's few partial aggregates into an overall count, max, mean and stddev."""
    count = F.col("trips")
    mean = F.col("mean_m")
    date_window = Window.partitionBy("trip_date")
    mean_offset = F.sum(count * (mean - F.col("lowest"))).over(date_window) / F.sum(
        count
    ).over(date_window)
    sum_of_squares = (count - 1) * F.zeroifnull("stddev_m") ** 2 + count * (
        mean - F.col("pooled")
    ) ** 2
    return (
        parts.withColumn("lowest", F.min(mean).over(date_window))
        .withColumn("pooled", F.col("lowest") + mean_offset)
        .groupBy("trip_date")
        .agg(
            F.sum(count).alias("trips"),
            F.max("max_m").alias("max_m"),
            F.max("pooled").alias("mean_m"),
            F.sqrt(F.try_divide(F.sum(sum_of_squares), F.sum(count) - 1)).alias(
                "stddev_m"
            ),
            F.max("batch_id").alias("batch_id"),
        )
    )
