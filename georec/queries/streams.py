"""Queries that replay a table through a streaming job and return the job's output table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from georec.plans.lineage import new_checkpoint_path
from georec.recommend.factorization import fit_als
from georec.recommend.ratings import holdout_split
from georec.sources.tables import as_items, as_movies, read_table, read_tables
from georec.streaming import ratings, trips
from georec.streaming.live_table import LiveTable
from georec.streaming.replay import replay


def stream_zone_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hourly departures and arrivals per zone."""
    trips_df, zones_df = read_tables(spark, data_dir, "trips", "zone_features")
    return replay(trips_df, partial(trips.hourly_zone_traffic, zones=zones_df))


def stream_station_daypart_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean departures per station and daypart, including late-arriving records."""
    return replay(read_table(spark, data_dir, "trips"), trips.daypart_demand)


def stream_trip_distance_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily distance statistics, deduplicating redelivered trips."""
    return replay(read_table(spark, data_dir, "trips"), trips.daily_distance_stats)


def stream_bike_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest drop-off location of each bike."""
    return replay(read_table(spark, data_dir, "trips"), trips.bike_positions)


def stream_current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest rating for each user and movie pair."""
    ratings_df = as_items(read_table(spark, data_dir, "movie_ratings"))
    return as_movies(replay(ratings_df, ratings.current_ratings))


def stream_genre_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-rated movies in each genre."""
    ratings_df, movies_df = map(
        as_items, read_tables(spark, data_dir, "movie_ratings", "movies")
    )
    return as_movies(
        replay(ratings_df, partial(ratings.genre_leaders, items=movies_df))
    )


def stream_low_rating_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products that received a low rating in each month."""
    ratings_df, metadata_df = read_tables(
        spark, data_dir, "product_ratings", "product_meta"
    )
    return replay(ratings_df, partial(ratings.low_rating_watch, meta=metadata_df))


def stream_als_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save an ALS model, then use it to score a stream of test ratings."""
    ratings_df = as_items(read_table(spark, data_dir, "movie_ratings"))
    model_dir = new_checkpoint_path(spark, "model")
    train_df, _ = holdout_split(ratings_df)
    fit_als(train_df).save(model_dir)

    def score_test_split(stream_df: DataFrame, output_dir: str) -> LiveTable:
        _, test_df = holdout_split(stream_df)
        return ratings.score_rating_stream(test_df, output_dir, model_dir)

    return as_movies(replay(ratings_df, score_test_split))
