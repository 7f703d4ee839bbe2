"""Analytics for low ratings and related products.

Products are keyed by a non-empty ``asin``. A product may have several metadata rows, so ratings
and metadata are each aggregated or deduplicated per product before joining to avoid fan-out.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from georec.analytics.genres import MIN_RATINGS, rating_summary_aggs
from georec.functions.columns import ColumnLike, as_column
from georec.functions.times import utc_date
from georec.operators.graphs import connected_components
from georec.operators.ranking import top_k, top_k_per_group
from georec.plans.joins import lookup_join
from georec.plans.lineage import materialize

# Ratings strictly below this value count as low.
LOW_RATING_THRESHOLD = 3.0


def mean_rating(ratings: DataFrame, weight: ColumnLike = 1) -> DataFrame:
    """Return a single row with ``num_ratings`` and ``mean_rating``, both weighted by ``weight``."""
    weight_col = as_column(weight)
    return ratings.filter(F.col("rating").isNotNull()).agg(
        F.zeroifnull(F.sum(weight_col)).alias("num_ratings"),
        F.try_divide(F.sum(F.col("rating") * weight_col), F.sum(weight_col)).alias(
            "mean_rating"
        ),
    )


def low_rated_titles(
    ratings: DataFrame, meta: DataFrame, threshold: float = LOW_RATING_THRESHOLD
) -> DataFrame:
    """Return distinct ``(rating, title)`` pairs for individual ratings below ``threshold``.

    Empty titles are dropped; null titles are kept.
    """
    low_ratings = (
        _filter_valid_asins(ratings)
        .filter(F.col("rating") < threshold)
        .select("asin", "rating")
        .distinct()
    )
    titles = meta.filter(~F.col("title").eqNullSafe("")).select("asin", "title")
    return lookup_join(titles, low_ratings, "asin").select("rating", "title").distinct()


def lowest_rated_items(
    ratings: DataFrame,
    meta: DataFrame,
    threshold: float = LOW_RATING_THRESHOLD,
    k: int = 10,
) -> DataFrame:
    """Return the first ``k`` rows of ``low_rated_titles`` by rating and title, with a ``rank``."""
    order_by = ["rating", F.asc_nulls_last("title")]
    return top_k(low_rated_titles(ratings, meta, threshold), order_by, k).select(
        "rank", "rating", "title"
    )


def product_titles(meta: DataFrame) -> DataFrame:
    """Return each product's first non-empty ``title`` in code point order, or null if none."""
    title = F.min(F.when(F.col("title") != "", F.col("title")))
    return _filter_valid_asins(meta).groupBy("asin").agg(title.alias("title"))


def worst_per_brand(
    ratings: DataFrame, meta: DataFrame, k: int = 10, min_ratings: int = MIN_RATINGS
) -> DataFrame:
    """Return each brand's bottom ``k`` products by mean rating, subject to ``min_ratings``."""
    rating_stats = (
        _filter_valid_asins(ratings)
        .groupBy("asin")
        .agg(*rating_summary_aggs(), _count_low_ratings())
    )
    eligible = rating_stats.filter(F.col("num_ratings") >= min_ratings).join(
        product_titles(meta), "asin"
    )
    brands = meta.filter(F.col("brand") != "").select("asin", "brand").distinct()
    brand_products = lookup_join(brands, eligible, "asin")
    ranked = top_k_per_group(brand_products, ["brand"], ["average_rating", "asin"], k)
    return ranked.select("brand", "rank", "asin", "title", *rating_stats.columns[1:])


def better_rated_alternatives(
    ratings: DataFrame, meta: DataFrame, threshold: float = LOW_RATING_THRESHOLD
) -> DataFrame:
    """Find the best-rated related product for each catalog product with a mean below ``threshold``.

    Only related products with a mean rating of at least ``threshold`` are candidates.
    """
    rating_stats = materialize(
        _filter_valid_asins(ratings).groupBy("asin").agg(*rating_summary_aggs())
    )
    is_low_rated = F.col("average_rating") < threshold
    low_rated = rating_stats.filter(is_low_rated).select("asin", "average_rating")
    candidates = rating_stats.filter(~is_low_rated).toDF(
        "other", "other_count", "other_mean"
    )
    related_asins = F.concat(
        *[F.coalesce(name, F.array()) for name in ("also_buy", "also_viewed")]
    )
    related_pairs = (
        lookup_join(meta, low_rated, "asin")
        .select("asin", "average_rating", F.explode_outer(related_asins).alias("other"))
        .distinct()
    )
    sort_key = F.struct(
        -F.col("other_mean"), -F.col("other_count"), "other", "other_mean"
    )
    best_candidate = F.min(F.when(F.col("other_mean").isNotNull(), sort_key))
    return (
        lookup_join(related_pairs, candidates, "other", "left")
        .groupBy("asin", "average_rating")
        .agg(
            F.count("other_mean").alias("candidates"),
            best_candidate["other"].alias("alternative_asin"),
            best_candidate["other_mean"].alias("alternative_rating"),
        )
    )


def co_purchase_components(ratings: DataFrame, meta: DataFrame) -> DataFrame:
    """Assign each product to its connected component in the ``also_buy`` graph.

    Each row includes the component's smallest ASIN, size and mean rating.
    """
    products = materialize(_filter_valid_asins(meta).select("asin").distinct())
    edges = (
        _filter_valid_asins(meta)
        .select("asin", F.explode("also_buy"))
        .toDF("source", "target")
    )
    edges = lookup_join(edges, products.toDF("target"), "target", "left_semi")
    rating_totals = ratings.groupBy("asin").agg(
        F.count("rating").alias("n"), F.sum("rating").alias("total")
    )
    members = materialize(
        products.join(
            connected_components(edges).toDF("asin", "family"), "asin", "left"
        )
        .join(rating_totals, "asin", "left")
        .withColumn("family", F.coalesce("family", "asin"))
    )
    component_stats = members.groupBy("family").agg(
        F.min("asin").alias("family_id"),
        F.count("*").alias("family_size"),
        F.try_divide(F.sum("total"), F.sum("n")).alias("family_rating"),
    )
    enriched = lookup_join(
        members.select("asin", "family"), materialize(component_stats), "family"
    )
    return enriched.drop("family")


def monthly_low_ratings(ratings: DataFrame) -> DataFrame:
    """Aggregate all ratings per product and UTC month, keeping groups that have a low rating.

    Supports streaming input.
    """
    valid_ratings = _filter_valid_asins(ratings).filter(
        F.col("rating").isNotNull() & F.col("rated_at").isNotNull()
    )
    by_month = valid_ratings.groupBy(
        "asin", F.trunc(utc_date("rated_at"), "month").alias("rating_month")
    )
    return by_month.agg(_count_low_ratings(), *rating_summary_aggs()).filter(
        F.col("low_ratings") > 0
    )


def as_user_item_ratings(ratings: DataFrame) -> DataFrame:
    """Keep ratings with both a reviewer id and an ASIN, renamed to the recommender schema."""
    valid_ratings = _filter_valid_asins(ratings).filter(F.col("reviewer_id") != "")
    return valid_ratings.withColumnsRenamed(
        {"reviewer_id": "user_id", "asin": "item_id"}
    )


def _filter_valid_asins(df: DataFrame) -> DataFrame:
    return df.filter(F.col("asin") != "")


def _count_low_ratings() -> Column:
    return F.count_if(F.col("rating") < LOW_RATING_THRESHOLD).alias("low_ratings")
