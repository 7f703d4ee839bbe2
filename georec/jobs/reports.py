"""Report jobs that read CSV, JSON Lines and GeoJSON files.

Each job returns its main DataFrame. Additional tables are written to named subdirectories of
``output_dir``, overwriting previous output. ``records`` sets how CSV inputs are split into records.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from georec.analytics import genres, places, products, stations, trips, zones
from georec.plans.concurrency import run_concurrently
from georec.plans.lineage import materialize
from georec.recommend import evaluation, neighbourhood, tuning
from georec.recommend.ratings import (
    CELL,
    holdout_split,
    add_split_label,
    filter_valid_ratings,
)
from georec.sources import files
from georec.sources.files import (
    DETECTED,
    MOVIE_FEED,
    MOVIE_RATING_FEED,
    TRIP_FEED,
    Records,
)
from georec.sources.filesystem import publish
from georec.sources.geojson import feature_json, read_zones
from georec.sources.tables import as_items, as_movies

# Default target movie for the similarity report.
TARGET_MOVIE_ID = 589


def place_proximity(
    spark: SparkSession,
    places_path: str,
    lat: float = places.CITY_CENTRE[0],
    lon: float = places.CITY_CENTRE[1],
    k: int = 10,
    records: Records = DETECTED,
) -> DataFrame:
    """Return the places nearest to a point, plus the closest and farthest pairs of places."""
    place_name = F.nullif("place_name", F.lit("")).alias("place_name")
    places_df = files.PLACE_FEED.read(spark, places_path, records)
    places_df = materialize(
        places_df.select("place_id", place_name, "latitude", "longitude")
    )
    nearest = (
        places.nearest_places(places_df, lat, lon, k)
        .withColumnsRenamed({"place_id": "id_a", "place_name": "name_a"})
        .withColumn("kind", F.lit("nearest"))
    )
    rankings = places.extreme_pairs(places_df, k).unionByName(
        nearest, allowMissingColumns=True
    )
    return materialize(rankings).orderBy("kind", "rank")


def product_ratings(
    spark: SparkSession,
    ratings_path: str,
    meta_path: str,
    output_dir: str,
    k: int = 10,
    records: Records = DETECTED,
) -> DataFrame:
    """Return the lowest-rated titles, with the overall mean rating on each row.

    Writes the titles to ``lowest_rated`` and the mean to ``mean_rating``. The mean is written even
    if there are no titles.
    """
    ratings = files.PRODUCT_RATING_FEED.read(spark, ratings_path, records)
    rating_counts = materialize(ratings.groupBy("asin", "rating").count())
    meta = files.read_product_meta(spark, meta_path)
    lowest_rated = materialize(products.lowest_rated_items(rating_counts, meta, k=k))
    mean_df = products.mean_rating(rating_counts, weight="count")
    ranked_titles = lowest_rated.orderBy("rank").select("rating", "title")
    _write_csv_tables(output_dir, lowest_rated=ranked_titles, mean_rating=mean_df)
    return lowest_rated.withColumn(
        "mean_rating", mean_df.select("mean_rating").scalar()
    )


def export_low_ratings(
    ratings: DataFrame, meta: DataFrame, output_dir: str
) -> DataFrame:
    """Write every low rating and its title to ``low_ratings``, then read the output back."""
    low_ratings = products.low_rated_titles(ratings, meta)
    _write_csv_tables(output_dir, low_ratings=low_ratings)
    path = f"{output_dir}/low_ratings"
    return files.read_csv(
        ratings.sparkSession, path, low_ratings.schema, files.AS_WRITTEN, header=True
    )


def similar_movies(
    spark: SparkSession,
    ratings_path: str,
    movies_path: str,
    movie_id: int = TARGET_MOVIE_ID,
    k: int = 10,
    profile: str = "users",
    records: Records = DETECTED,
) -> DataFrame:
    """Return the ``k`` movies whose ratings are most similar to those of ``movie_id``."""
    ratings = as_items(MOVIE_RATING_FEED.read(spark, ratings_path, records))
    ratings = materialize(ratings.select(*CELL, "rating"))
    movies = as_items(MOVIE_FEED.read(spark, movies_path, records))
    return as_movies(neighbourhood.similar_items(ratings, movies, movie_id, k, profile))


def zone_traffic(
    spark: SparkSession,
    trips_path: str,
    zones_path: str,
    output_dir: str,
    records: Records = DETECTED,
) -> DataFrame:
    """Count departures and arrivals per zone.

    Writes the rankings ``by_starts``, ``by_ends`` and ``by_total``. Also writes ``map``, which has
    one GeoJSON Feature per line with its zone's total.
    """
    features = read_zones(spark, zones_path)
    traffic = materialize(
        zones.zone_traffic(TRIP_FEED.read(spark, trips_path, records), features)
    )
    choropleth = zones.choropleth_table(traffic, features).orderBy("feature_pos")
    geojson_lines = choropleth.select(
        feature_json(zone=F.col("zone_name"), total=F.col("total"))
    )
    rankings = {
        f"by_{metric}": traffic.orderBy(F.desc(metric), "zone_name")
        for metric in ("starts", "ends", "total")
    }
    write_map = partial(publish, spark, output_dir, "map", geojson_lines.write.text)
    run_concurrently(
        spark, [write_map, partial(_write_csv_tables, output_dir, **rankings)]
    )
    return rankings["by_total"]


def trip_distance(
    spark: SparkSession,
    trips_path: str,
    exact: bool = False,
    records: Records = DETECTED,
) -> DataFrame:
    """Return the max, mean, standard deviation and median of station-to-station trip distances."""
    return trips.trip_distance_stats(TRIP_FEED.read(spark, trips_path, records), exact)


def station_demand(
    spark: SparkSession,
    trips_path: str,
    output_dir: str,
    day: str = "date",
    records: Records = DETECTED,
) -> DataFrame:
    """Return the mean daily departures and arrivals for each station.

    Writes ``daypart_means``, ``weekday_profile``, ``heatmap_frames`` and ``heatmap_center``. Within
    each side, weekday and frame, rows are sorted by station and daypart.
    """
    leg_fields = ("station_id", "time", "lat", "lon")
    required_cols = [name for field in leg_fields for name in trips.LEG_COLUMNS[field]]
    trips_df = materialize(
        TRIP_FEED.read(spark, trips_path, records).select(required_cols)
    )
    daypart_means = materialize(stations.station_daypart_means(trips_df, day=day))
    heatmap_frames = stations.centred_heatmap(daypart_means)
    weekday_profile = stations.station_weekday_profile(trips_df, day=day)
    _write_csv_tables(
        output_dir,
        daypart_means=daypart_means.orderBy(
            "side", "station_id", "daypart", *stations.COORD_COLUMNS
        ),
        weekday_profile=weekday_profile.orderBy("weekday", "station_id", "daypart"),
        heatmap_frames=heatmap_frames.orderBy(
            "frame", "station_id", *stations.COORD_COLUMNS
        ),
        heatmap_center=stations.heatmap_center(heatmap_frames),
    )
    return stations.station_daily_means(trips_df, day).orderBy("station_id")


def genre_rankings(
    spark: SparkSession,
    movies_path: str,
    ratings_path: str,
    output_dir: str,
    selected: Sequence[str] = genres.SELECTED_GENRES,
    k: int = 10,
    records: Records = DETECTED,
) -> DataFrame:
    """Return the most, least, best and worst rated movies in the selected genres.

    Writes the number of movies in every genre to ``genre_counts``.
    """
    movies = as_items(MOVIE_FEED.read_by_header(spark, movies_path, records))
    ratings = as_items(MOVIE_RATING_FEED.read_by_header(spark, ratings_path, records))
    _write_csv_tables(
        output_dir, genre_counts=genres.genre_counts(movies).toDF("genre", "num_movies")
    )
    rankings = genres.genre_rankings(
        genres.genre_item_stats(ratings, movies, selected), k
    )
    return as_movies(rankings).orderBy("ranking", "genre", "list_pos")


def user_cf_evaluation(
    spark: SparkSession,
    ratings_path: str,
    movies_path: str,
    train_share: float | None = None,
    seed: int = 42,
    records: Records = DETECTED,
) -> DataFrame:
    """Evaluate the mean baseline and user-based collaborative filtering on held-out ratings.

    If ``train_share`` is set, a random split seeded with ``seed`` replaces the fixed holdout.
    """
    ratings = as_items(
        MOVIE_RATING_FEED.read_by_header(spark, ratings_path, records, infer=True)
    )
    movies = as_items(
        MOVIE_FEED.read_by_header(spark, movies_path, records, infer=True)
    )
    return evaluation.evaluate_user_cf(
        *_train_test_split(filter_valid_ratings(ratings, movies), train_share, seed)
    )


def als_tuning(
    spark: SparkSession,
    ratings_path: str,
    factor_grid: Sequence[int] = tuning.FACTOR_GRID,
    reg_grid: Sequence[float] = tuning.REG_GRID,
    folds: int = tuning.FOLDS,
    seed: int = 42,
    train_share: float | None = None,
    records: Records = DETECTED,
) -> DataFrame:
    """Return the cross-validation errors of an ALS grid search and the best model's test error.

    If ``train_share`` is set, a random split seeded with ``seed`` replaces the fixed holdout.
    """
    ratings = as_items(
        MOVIE_RATING_FEED.read_by_header(spark, ratings_path, records, infer=True)
    )
    train, test = _train_test_split(filter_valid_ratings(ratings), train_share, seed)
    return tuning.evaluate_tuned_als(train, test, factor_grid, reg_grid, folds, seed)


def recommender_comparison(
    spark: SparkSession,
    ratings_path: str,
    output_dir: str,
    train_share: float = 0.8,
    seed: int = 42,
    records: Records = DETECTED,
) -> DataFrame:
    """Return every rating with its random train/test label and, for test rows, three predictions.

    The predictions come from the training mean, user-based collaborative filtering and the tuned
    ALS model. Writes the training mean and best hyperparameters to ``training``, and each model's
    error on the same set of rows to ``errors``.
    """
    ratings = as_items(
        MOVIE_RATING_FEED.read_by_header(spark, ratings_path, records, infer=True)
    )
    train, test = _train_test_split(filter_valid_ratings(ratings), train_share, seed)
    model, cv_results = tuning.tune_als(train, seed=seed)
    predictions = materialize(evaluation.predict_with_all(model, train, test))
    train_mean = F.lit(model.mean_rating).cast("double").alias("train_mean")
    _write_csv_tables(
        output_dir,
        training=cv_results.filter("is_best").select(
            train_mean, "num_factors", "reg", "cv_rmse"
        ),
        errors=evaluation.errors_on_common_rows(predictions),
    )
    prediction_cols = ["mean_prediction", "cf_prediction", "als_prediction"]
    predictions = predictions.toDF(*test.columns, *prediction_cols).withColumn(
        "split", F.lit("test")
    )
    labelled_train = train.withColumn("split", F.lit("train"))
    return as_movies(labelled_train.unionByName(predictions, allowMissingColumns=True))


def _train_test_split(
    ratings: DataFrame, train_share: float | None, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Materialize the ratings once and split them into training and test sets."""
    ratings = ratings.select(*CELL, "rating")
    if train_share is None:
        return holdout_split(materialize(ratings))
    labelled = materialize(add_split_label(ratings, train_share, seed))
    return tuple(
        labelled.filter(F.col("split") == split).drop("split")
        for split in ("train", "test")
    )


def _write_csv_tables(output_dir: str, **tables: DataFrame) -> None:
    """Write each table as CSV to ``output_dir/<name>``."""
    spark = next(iter(tables.values())).sparkSession

    def write_table(name: str) -> None:
        publish(spark, output_dir, name, partial(files.write_csv, tables[name]))

    run_concurrently(spark, [partial(write_table, name) for name in tables])
