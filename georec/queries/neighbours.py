"""Queries on similarity, collaborative filtering and rating baselines."""

from pyspark.sql import DataFrame, SparkSession

from georec.analytics.genres import MIN_RATINGS, explode_genres
from georec.analytics.products import as_user_item_ratings
from georec.jobs import reports
from georec.queries.staging import lay_out
from georec.recommend import baselines, evaluation, neighbourhood, ratings
from georec.recommend.ratings import holdout_split
from georec.sources.files import AS_WRITTEN
from georec.sources.tables import as_items, as_movies, read_table


def similar_movies_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten movies most similar to the default target movie, using CSV input."""
    inputs = lay_out(spark, data_dir, "movie_ratings", "movies")
    return reports.similar_movies(spark, *inputs, records=AS_WRITTEN)


def user_cf_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the test RMSE of the global mean baseline and user-based CF, using CSV input."""
    inputs = lay_out(spark, data_dir, "movie_ratings", "movies")
    return reports.user_cf_evaluation(spark, *inputs, records=AS_WRITTEN)


def rating_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each rating as train or test using a deterministic split of roughly 80/20."""
    return ratings.add_split_label(read_table(spark, data_dir, "movie_ratings"))


def rating_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean rating for each user and movie pair."""
    return as_movies(ratings.build_rating_matrix(_read_ratings(spark, data_dir)))


def dense_vector_cosine_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten embeddings by cosine similarity to the first valid embedding."""
    vectors_df = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    neighbours_df = neighbourhood.similar_vectors(vectors_df.toDF("id", "vector"))
    return neighbours_df.withColumnRenamed("id", "vec_id")


def user_top_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most similar users for each user."""
    neighbours_df = neighbourhood.user_neighbours(_read_ratings(spark, data_dir))
    return neighbours_df.withColumnRenamed("common", "common_movies")


def movie_top_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most similar movies for each movie."""
    neighbours_df = neighbourhood.item_neighbours(_read_ratings(spark, data_dir))
    return as_movies(neighbours_df).withColumnRenamed("common", "common_raters")


def product_top_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most similar products for each product."""
    ratings_df = as_user_item_ratings(read_table(spark, data_dir, "product_ratings"))
    return neighbourhood.item_neighbours(ratings_df).withColumnsRenamed(
        {
            "item_id": "asin",
            "neighbour_id": "neighbour_asin",
            "common": "common_reviewers",
        }
    )


def approx_similar_user_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active user pairs with similarity >= 0.7; prefix filtering has no false negatives."""
    return neighbourhood.user_similarity(
        _read_ratings(spark, data_dir), 0.7, min_items=MIN_RATINGS
    )


def global_mean_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict test ratings using the global mean of the training set."""
    return as_movies(
        baselines.predict_global_mean(*holdout_split(_read_ratings(spark, data_dir)))
    )


def user_cf_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict test ratings using user-based collaborative filtering."""
    return as_movies(
        neighbourhood.predict_user_cf(*holdout_split(_read_ratings(spark, data_dir)))
    )


def item_cf_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict test ratings using item-based collaborative filtering."""
    return as_movies(
        neighbourhood.predict_item_cf(*holdout_split(_read_ratings(spark, data_dir)))
    )


def user_based_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unrated movies per user, based on their ten most similar users."""
    return as_movies(neighbourhood.recommend_from_users(_read_ratings(spark, data_dir)))


def item_based_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unrated movies per user, based on similarity to the movies they rated."""
    return as_movies(neighbourhood.recommend_from_items(_read_ratings(spark, data_dir)))


def cf_error_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RMSE of the global mean baseline and user-based CF per genre."""
    movies_df = as_items(read_table(spark, data_dir, "movies"))
    train_df, test_df = holdout_split(_read_ratings(spark, data_dir), movies_df)
    return evaluation.cf_error_by_segment(
        train_df, test_df, explode_genres(movies_df), "genre"
    )


def yearly_baseline_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly RMSE of the global, item and user mean baselines fitted on prior years."""
    return baselines.backtest_means(_read_ratings(spark, data_dir))


def bias_baseline_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict test ratings using the global mean plus user and movie biases."""
    return as_movies(
        baselines.predict_with_offsets(*holdout_split(_read_ratings(spark, data_dir)))
    )


def _read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return as_items(read_table(spark, data_dir, "movie_ratings"))
