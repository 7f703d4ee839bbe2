"""Rankings and trends by genre.

Items have a unique ``item_id``, a ``title`` and ``genres``. Ratings have ``user_id``, ``item_id``,
``rating`` and ``rated_at``. Where user-level detail is not needed, ratings are aggregated per item
before the catalog join, so popular items do not skew it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from georec.functions.times import utc_date
from georec.operators.ranking import top_k_per_group
from georec.plans.joins import lookup_join

# Genres featured in reports, and the minimum number of ratings an item needs to be ranked.
SELECTED_GENRES = ("Animation", "Romance", "Documentary")
MIN_RATINGS = 11

# Metric column and sort direction for each ranking: 1 ascending, -1 descending.
RANKINGS = {
    "most_rated": ("num_ratings", -1),
    "least_rated": ("num_ratings", 1),
    "best_rated": ("average_rating", -1),
    "worst_rated": ("average_rating", 1),
}

# 2**14 HyperLogLog registers give a relative standard error of 0.8%.
AUDIENCE_SKETCH_BITS = 14


def explode_genres(df: DataFrame, genres: Sequence[str] | None = None) -> DataFrame:
    """Explode ``genres`` to one row per distinct ``genre``, optionally keeping only those given."""
    genre_array = F.array_distinct(F.split("genres", r"\|"))
    exploded = df.withColumn("genre", F.explode(genre_array)).drop("genres")
    return (
        exploded
        if genres is None
        else exploded.filter(F.col("genre").isin(list(genres)))
    )


def rating_summary_aggs() -> list[Column]:
    """Return the ``num_ratings`` and ``average_rating`` aggregates, ignoring null ratings."""
    return [
        F.count("rating").alias("num_ratings"),
        F.avg("rating").alias("average_rating"),
    ]


def aggregate_item_ratings(ratings: DataFrame) -> DataFrame:
    """Compute ``rating_summary_aggs`` per item. Supports streaming input."""
    return (
        ratings.filter(F.col("rating").isNotNull())
        .groupBy("item_id")
        .agg(*rating_summary_aggs())
    )


def genre_counts(items: DataFrame, genres: Sequence[str] | None = None) -> DataFrame:
    """Return ``num_items`` per genre, in descending order."""
    counts = (
        explode_genres(items, genres)
        .groupBy("genre")
        .agg(F.count("*").alias("num_items"))
    )
    return counts.orderBy(F.desc("num_items"), "genre")


def genre_item_stats(
    ratings: DataFrame,
    items: DataFrame,
    genres: Sequence[str] | None = None,
    min_ratings: int = MIN_RATINGS,
) -> DataFrame:
    """Return rating statistics by genre for catalog items with at least ``min_ratings`` ratings.

    Output columns: ``genre, item_id, title, num_ratings, average_rating``.
    """
    return genre_item_stats_from_totals(
        aggregate_item_ratings(ratings), items, genres, min_ratings
    )


def genre_item_stats_from_totals(
    item_totals: DataFrame,
    items: DataFrame,
    genres: Sequence[str] | None = None,
    min_ratings: int = MIN_RATINGS,
) -> DataFrame:
    """Compute ``genre_item_stats`` from precomputed ``aggregate_item_ratings`` output."""
    eligible_items = item_totals.filter(F.col("num_ratings") >= min_ratings).join(
        items, "item_id"
    )
    return explode_genres(eligible_items, genres).select(
        "genre", "item_id", "title", "num_ratings", "average_rating"
    )


def genre_rankings(
    stats: DataFrame, k: int = 10, rankings: Sequence[str] = tuple(RANKINGS)
) -> DataFrame:
    """Return the top ``k`` items per genre for each ``ranking``, computed in a single pass.

    ``list_pos`` breaks ties by item id, whereas tied items share the same ``rank``.
    """
    metrics = [
        F.struct(
            F.lit(name).alias("ranking"),
            (F.col(RANKINGS[name][0]).cast("double") * RANKINGS[name][1]).alias(
                "measure"
            ),
        )
        for name in rankings
    ]
    group_cols = ["ranking", "genre"]
    candidates = stats.select("*", F.inline(F.array(metrics)))
    top_items = top_k_per_group(
        candidates, group_cols, ["measure", "item_id"], k, "list_pos"
    )
    # Every item that outranks a top-k item is also in the top k, so ranking this subset is exact.
    rank = F.rank().over(Window.partitionBy(*group_cols).orderBy("measure"))
    return top_items.select(
        *group_cols, "list_pos", rank.alias("rank"), *stats.drop("genre").columns
    )


def most_rated_per_genre(stats: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` items with the most ratings in each genre."""
    return genre_rankings(stats, k, ["most_rated"]).drop("ranking")


def least_rated_per_genre(stats: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` items with the fewest ratings in each genre."""
    return genre_rankings(stats, k, ["least_rated"]).drop("ranking")


def best_rated_per_genre(stats: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` items with the highest mean rating in each genre."""
    return genre_rankings(stats, k, ["best_rated"]).drop("ranking")


def worst_rated_per_genre(stats: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` items with the lowest mean rating in each genre."""
    return genre_rankings(stats, k, ["worst_rated"]).drop("ranking")


def genre_rating_trend(ratings: DataFrame, items: DataFrame) -> DataFrame:
    """Return rating count, distinct ``raters``, mean and prior-year mean per genre and UTC year."""
    per_user = (
        _genre_ratings_with_year(ratings, items)
        .groupBy("genre", "rating_year", "user_id")
        .agg(F.count("*").alias("n"), F.sum("rating").alias("total"))
    )
    yearly = per_user.groupBy("genre", "rating_year").agg(
        F.sum("n").alias("num_ratings"),
        F.count("user_id").alias("raters"),
        (F.sum("total") / F.sum("n")).alias("average_rating"),
    )
    prev_year_window = (
        Window.partitionBy("genre").orderBy("rating_year").rangeBetween(-1, -1)
    )
    return yearly.withColumn(
        "previous_average", F.max("average_rating").over(prev_year_window)
    )


def genre_audiences(ratings: DataFrame, items: DataFrame) -> DataFrame:
    """Return ``num_ratings`` and ``approx_raters`` per genre and year.

    Each genre also has an all-time rollup row with a null year.
    """
    yearly = (
        _genre_ratings_with_year(ratings, items)
        .groupBy("genre", "rating_year")
        .agg(
            F.count("*").alias("n"),
            F.hll_sketch_agg("user_id", AUDIENCE_SKETCH_BITS).alias("audience"),
        )
    )
    grouping_sets = [["genre", "rating_year"], ["genre"]]
    return yearly.groupingSets(grouping_sets, "genre", "rating_year").agg(
        F.sum("n").alias("num_ratings"),
        F.hll_sketch_estimate(F.hll_union_agg("audience")).alias("approx_raters"),
    )


def favourite_genres(ratings: DataFrame, items: DataFrame, k: int = 3) -> DataFrame:
    """Return each user's top ``k`` genres by rating count, breaking ties by mean rating."""
    profiles = (
        _join_ratings_with_genres(ratings, items)
        .groupBy("user_id", "genre")
        .agg(*rating_summary_aggs())
    )
    order_by = [F.desc("num_ratings"), F.desc("average_rating"), "genre"]
    ranked = top_k_per_group(profiles, ["user_id"], order_by, k)
    return ranked.select("user_id", "rank", "genre", "num_ratings", "average_rating")


def _join_ratings_with_genres(ratings: DataFrame, items: DataFrame) -> DataFrame:
    valid_ratings = ratings.filter(
        F.col("item_id").isNotNull() & F.col("rating").isNotNull()
    )
    return explode_genres(
        lookup_join(valid_ratings, items.select("item_id", "genres"), "item_id")
    )


def _genre_ratings_with_year(ratings: DataFrame, items: DataFrame) -> DataFrame:
    dated_ratings = ratings.filter(F.col("rated_at").isNotNull())
    return _join_ratings_with_genres(
        dated_ratings.withColumn("rating_year", F.year(utc_date("rated_at"))), items
    )
