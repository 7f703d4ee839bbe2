"""Tables incrementally updated from a stream of ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from georec.analytics.genres import (
    best_rated_per_genre,
    aggregate_item_ratings,
    genre_item_stats_from_totals,
)
from georec.analytics.products import monthly_low_ratings, product_titles
from georec.plans.lineage import materialize
from georec.recommend.factorization import FactorModel
from georec.recommend.ratings import CELL
from georec.sources.stored import keep_max_by
from georec.streaming.live_table import LiveTable, keep_latest_batch


def current_ratings(ratings: DataFrame, folder: str) -> LiveTable:
    """Maintain the latest rating per user-item pair, breaking ties by highest rating."""
    non_null_ratings = ratings.filter(F.col("rating").isNotNull())
    return LiveTable(
        non_null_ratings, folder, keep_max_by(CELL, ["rated_at", "rating"])
    )


def genre_leaders(
    ratings: DataFrame, folder: str, items: DataFrame, k: int = 10
) -> LiveTable:
    """Maintain the top ``k`` items by rating in each genre.

    Any item can overtake a top-ranked one, so rankings are recomputed from the totals of all items.
    """

    def select_top_items(totals: DataFrame) -> DataFrame:
        return best_rated_per_genre(
            genre_item_stats_from_totals(totals, items), k
        ).drop("rank")

    return LiveTable(
        aggregate_item_ratings(ratings),
        folder,
        keep_latest_batch("item_id"),
        publish=select_top_items,
    )


def low_rating_watch(ratings: DataFrame, folder: str, meta: DataFrame) -> LiveTable:
    """Maintain the title and rating summary for each product and month with a low rating."""
    keys = ["asin", "rating_month"]
    titles = materialize(product_titles(meta))

    def with_titles(monthly_stats: DataFrame) -> DataFrame:
        joined = monthly_stats.join(titles, "asin", "left")
        return joined.select(*keys, "title", *monthly_stats.drop(*keys).columns)

    changes = monthly_low_ratings(ratings)
    return LiveTable(changes, folder, keep_latest_batch(*keys), per_batch=with_titles)


def score_rating_stream(
    ratings: DataFrame, folder: str, model_folder: str
) -> LiveTable:
    """Add a saved model's ``prediction`` to each rating, falling back to the global mean.

    The ``source`` column records which of the two was used.
    """
    model = FactorModel.load(ratings.sparkSession, model_folder)

    def score_batch(batch_df: DataFrame) -> DataFrame:
        source = F.when(F.col("prediction").isNull(), "global_mean").otherwise("model")
        prediction = F.coalesce("prediction", F.lit(model.mean_rating))
        return model.predict(batch_df).select(
            *batch_df.columns, source.alias("source"), prediction.alias("prediction")
        )

    return LiveTable(ratings, folder, per_batch=score_batch)
