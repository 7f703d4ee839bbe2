"""Ranking and data quality queries for movies and products."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from georec.analytics import genres, products, quality
from georec.jobs import reports
from georec.plans.lineage import new_checkpoint_path
from georec.queries.staging import lay_out
from georec.sources.files import AS_WRITTEN
from georec.sources.tables import as_items, as_movies, read_table, read_tables


def genre_ranking_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the most, least, best and worst rated movies in three genres from CSV input."""
    input_paths = lay_out(spark, data_dir, "movies", "movie_ratings")
    return reports.genre_rankings(
        spark, *input_paths, new_checkpoint_path(spark, "genres"), records=AS_WRITTEN
    )


def genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the movies in each genre and flag the genres selected for reports."""
    counts = genres.genre_counts(read_table(spark, data_dir, "movies")).toDF(
        "genre", "num_movies"
    )
    return counts.withColumn(
        "is_selected", F.col("genre").isin(*genres.SELECTED_GENRES)
    )


def genre_movie_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count and mean per genre and movie, for movies with over ten ratings."""
    return as_movies(genres.genre_item_stats(*_read_movie_tables(spark, data_dir)))


def genre_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count, distinct rater count and mean rating per genre and year."""
    return genres.genre_rating_trend(*_read_movie_tables(spark, data_dir))


def approx_genre_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users who rate each genre, per year and overall."""
    return genres.genre_audiences(*_read_movie_tables(spark, data_dir))


def user_favourite_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top three genres by rating count."""
    return genres.favourite_genres(*_read_movie_tables(spark, data_dir))


def product_rating_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the mean rating and the ten lowest-rated titles from CSV and JSON input."""
    input_paths = lay_out(spark, data_dir, "product_ratings", "product_meta")
    return reports.product_ratings(
        spark, *input_paths, new_checkpoint_path(spark, "lowest"), records=AS_WRITTEN
    )


def product_mean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and mean of all product ratings."""
    return products.mean_rating(read_table(spark, data_dir, "product_ratings"))


def export_low_ratings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export low ratings with their product titles to CSV and read them back."""
    output_dir = new_checkpoint_path(spark, "export")
    return reports.export_low_ratings(
        *_read_product_tables(spark, data_dir), output_dir
    )


def worst_products_per_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten products with the lowest mean rating for each brand."""
    return products.worst_per_brand(*_read_product_tables(spark, data_dir))


def better_rated_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-rated related product for each low-rated product."""
    return products.better_rated_alternatives(*_read_product_tables(spark, data_dir))


def bought_together_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of the co-purchase graph, with their mean ratings."""
    return products.co_purchase_components(*_read_product_tables(spark, data_dir))


def rating_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values, unmatched items, duplicates and conflicts in both rating feeds."""
    movie_audit = quality.audit_ratings(
        *_read_movie_tables(spark, data_dir), "user_id", "item_id"
    )
    product_audit = quality.audit_ratings(
        *_read_product_tables(spark, data_dir), "reviewer_id", "asin"
    )
    return movie_audit.select(F.lit("movie").alias("feed"), "*").unionByName(
        product_audit.select(F.lit("product").alias("feed"), "*")
    )


def _read_movie_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        as_items(table)
        for table in read_tables(spark, data_dir, "movie_ratings", "movies")
    ]


def _read_product_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "product_ratings", "product_meta")
