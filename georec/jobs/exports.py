"""Parquet tables published for downstream teams. A rerun overwrites the existing tables."""

from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from georec.analytics import stations
from georec.analytics.trips import is_between_stations, distance_m
from georec.analytics.zones import with_trip_zones
from georec.functions.times import SUNDAY, WEDNESDAY, calendar_date, daypart
from georec.plans.concurrency import run_concurrently
from georec.plans.joins import lookup_join
from georec.plans.lineage import materialize_all
from georec.sources.filesystem import publish

STATION_ORDER = ["station_id", "daypart", "lat", "lon"]
STATION_COLUMNS = [*STATION_ORDER, "mean_starts", "mean_ends"]


def curate_trips(trips: DataFrame, zones: DataFrame, output_dir: str) -> DataFrame:
    """Publish the curated ``trips`` table, partitioned by ``trip_date``, and return its rows.

    Identical rows are deduplicated, with their count in ``copies``. Each trip is enriched with its
    start and end zones, its daypart and, if the stations differ, its distance. Rows that are
    missing a timestamp or stop before they start are written to ``rejected`` with a ``reason``.
    """
    spark = trips.sparkSession
    stops_before_start = F.col("stop_time") < F.col("start_time")
    reason = F.when(stops_before_start.isNull(), "missing_time").when(
        stops_before_start, "stop_before_start"
    )
    rejected = trips.withColumn("reason", reason).filter(reason.isNotNull())

    deduplicated = (
        trips.filter(~stops_before_start)
        .groupBy(*trips.columns)
        .agg(F.count("*").alias("copies"))
    )
    derived_cols = {
        "distance_m": F.when(is_between_stations(), distance_m()),
        "trip_date": calendar_date("start_time"),
        "daypart": daypart("start_time"),
    }
    curated = with_trip_zones(deduplicated, zones).withColumns(derived_cols)
    partitioned_writer = curated.hint("rebalance", "trip_date").write.partitionBy(
        "trip_date"
    )
    publish(spark, output_dir, "rejected", rejected.write.parquet)
    publish(spark, output_dir, "trips", partitioned_writer.parquet)
    return (
        spark.read.schema(curated.schema)
        .parquet(f"{output_dir}/trips")
        .select(curated.columns)
    )


def export_station_tables(trips: DataFrame, output_dir: str) -> DataFrame:
    """Publish ``starts``, ``ends``, ``wednesday`` and ``sunday``, sorted by station and daypart.

    ``starts`` and ``ends`` hold one side's mean trip count per station location and daypart. The
    weekday tables hold both means for trips that start on that day. Returns the rows read back from
    storage, with ``table_name`` and ``row_pos``, the 1-based row number when the table's files are
    read in file name order.
    """
    daypart_means, weekday_profile = materialize_all(
        stations.station_daypart_means(trips), stations.station_weekday_profile(trips)
    )

    def get_side_means(side: str) -> DataFrame:
        return daypart_means.filter(F.col("side") == side).withColumnRenamed(
            "mean_trips", f"mean_{side}s"
        )

    tables = {
        "starts": get_side_means("start"),
        "ends": get_side_means("end"),
        "wednesday": weekday_profile.filter(F.col("weekday") == WEDNESDAY),
        "sunday": weekday_profile.filter(F.col("weekday") == SUNDAY),
    }
    tasks = [
        partial(_export_sorted, table, output_dir, name)
        for name, table in tables.items()
    ]
    return reduce(DataFrame.union, run_concurrently(trips.sparkSession, tasks))


def _export_sorted(table: DataFrame, output_dir: str, name: str) -> DataFrame:
    spark = table.sparkSession
    missing_cols = {
        c: F.lit(None).cast("double") for c in STATION_COLUMNS if c not in table.columns
    }
    table = table.withColumns(missing_cols).select(STATION_COLUMNS)
    publish(spark, output_dir, name, table.orderBy(STATION_ORDER).write.parquet)

    published = spark.read.schema(table.schema).parquet(f"{output_dir}/{name}")
    published = published.select("*", "_metadata.file_name", "_metadata.row_index")
    row_offset = F.sum("count").over(Window.orderBy("file_name")) - F.col("count")
    file_offsets = (
        published.groupBy("file_name")
        .count()
        .select("file_name", row_offset.alias("before"))
    )
    return lookup_join(published, file_offsets, "file_name").select(
        F.lit(name).alias("table_name"),
        (F.col("before") + F.col("row_index") + 1).alias("row_pos"),
        *STATION_COLUMNS,
    )
