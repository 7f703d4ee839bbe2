"""Queries on bike trips and stations."""

from pyspark.sql import DataFrame, SparkSession

from georec.analytics import quality, stations, trip_models, trips
from georec.analytics.trips import ROUTE_COLUMNS
from georec.jobs import exports, reports
from georec.plans.lineage import new_checkpoint_path
from georec.queries.staging import lay_out
from georec.sources.files import AS_WRITTEN
from georec.sources.tables import read_table


def trip_distance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the max, mean, stddev and approximate median trip distance, using CSV input."""
    return reports.trip_distance(
        spark, *lay_out(spark, data_dir, "trips"), records=AS_WRITTEN
    )


def station_demand_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily station means and write daypart, weekday and heat map data, using CSV input."""
    inputs = lay_out(spark, data_dir, "trips")
    return reports.station_demand(
        spark, *inputs, new_checkpoint_path(spark, "demand"), records=AS_WRITTEN
    )


def trip_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incomplete, implausible and duplicate trips per day."""
    return quality.audit_trips(read_table(spark, data_dir, "trips"))


def trip_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the great-circle distance of each trip between different stations."""
    distances_df = trips.trip_distances(read_table(spark, data_dir, "trips"))
    return distances_df.select(
        "bike_id", "start_time", "stop_time", *ROUTE_COLUMNS, "distance_m"
    )


def trip_distance_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute overall trip distance statistics, including the exact median."""
    return trips.trip_distance_stats(read_table(spark, data_dir, "trips"), exact=True)


def trip_distance_by_rider_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distance statistics, including the exact median, per rider type and daypart."""
    return trips.distance_by_rider_type(read_table(spark, data_dir, "trips"))


def approx_station_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and upper quantiles of trip distance per start station."""
    return trips.station_distance_quantiles(read_table(spark, data_dir, "trips"))


def top_routes_per_daypart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten routes by trip count for each daypart."""
    return trips.top_routes_per_daypart(read_table(spark, data_dir, "trips"))


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 routes by trip count; counts are exact, as approximating is no cheaper."""
    routes_df = trips.frequent_routes(read_table(spark, data_dir, "trips"))
    return routes_df.withColumnRenamed("trips", "approx_trips")


def bike_relocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bike relocations between consecutive rentals for each station pair."""
    return trips.bike_relocations(read_table(spark, data_dir, "trips"))


def hourly_bikes_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and peak number of bikes in concurrent use per hour."""
    return trips.hourly_bikes_in_use(read_table(spark, data_dir, "trips"))


def station_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departures and arrivals per station and coordinate pair."""
    return stations.station_trip_counts(read_table(spark, data_dir, "trips"))


def station_day_of_month_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's mean departures and arrivals per day of month, pooling all months."""
    return stations.station_daily_means(
        read_table(spark, data_dir, "trips"), day="dayofmonth"
    )


def station_daypart_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean departures and arrivals per station and daypart, joined to its coordinates."""
    return stations.station_daypart_means(read_table(spark, data_dir, "trips"))


def station_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean departures and arrivals per station and daypart on Wednesdays and Sundays."""
    return stations.station_weekday_profile(read_table(spark, data_dir, "trips"))


def export_sorted_station_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four station demand tables sorted by station and daypart, then read them back."""
    output_dir = new_checkpoint_path(spark, "station-tables")
    return exports.export_station_tables(
        read_table(spark, data_dir, "trips"), output_dir
    )


def heatmap_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weighted points and centre of a departure heat map with one frame per daypart."""
    means_df = stations.station_daypart_means(
        read_table(spark, data_dir, "trips"), "start"
    )
    return stations.centred_heatmap(means_df)


def station_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest name and coordinates of each station in the trip data."""
    return stations.station_directory(read_table(spark, data_dir, "trips"))


def station_daily_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of bikes and free docks each station needs at the start of each day."""
    return stations.station_daily_imbalance(read_table(spark, data_dir, "trips"))


def station_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of each station in the trip graph."""
    return stations.station_pagerank(read_table(spark, data_dir, "trips"))


def station_usage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into four clusters by their time-of-day departure and arrival patterns."""
    return trip_models.station_usage_clusters(read_table(spark, data_dir, "trips"))


def station_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual departures per station and daypart for the final week."""
    return trip_models.station_demand_forecast(read_table(spark, data_dir, "trips"))


def trip_duration_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual duration of each trip in the final week."""
    predictions_df = trip_models.predict_trip_durations(
        read_table(spark, data_dir, "trips")
    )
    return predictions_df.select(
        "bike_id",
        "start_time",
        *ROUTE_COLUMNS,
        "trip_duration",
        "distance_m",
        "predicted_seconds"
    )
