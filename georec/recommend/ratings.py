"""Rating matrix construction and train/test splits."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from georec.functions.times import SECONDS_PER_DAY
from georec.plans.joins import lookup_join
from georec.plans.lineage import materialize_with_metrics

CELL = ["user_id", "item_id"]

# Deterministic holdout: test rows satisfy (7919 * user + 104729 * item) mod 1000003 mod 10 >= 8.
USER_FACTOR = 7919
ITEM_FACTOR = 104_729
MODULUS = 1_000_003
TRAINING_TENTHS = 8

COPIES_PER_TASK = 1_000_000


def filter_valid_ratings(
    ratings: DataFrame, items: DataFrame | None = None
) -> DataFrame:
    """Drop rows with a null user, item or rating, and optionally restrict them to ``items``."""
    valid_ratings = ratings.filter(
        F.col("user_id").isNotNull() & F.col("item_id").isNotNull()
    )
    valid_ratings = valid_ratings.filter(F.col("rating").isNotNull())
    if items is None:
        return valid_ratings
    return lookup_join(valid_ratings, items.select("item_id"), "item_id", "left_semi")


def build_rating_matrix(ratings: DataFrame) -> DataFrame:
    """Build a sparse matrix with the mean ``rating`` and ``num_ratings`` per user-item pair."""
    return (
        filter_valid_ratings(ratings)
        .groupBy(*CELL)
        .agg(F.avg("rating").alias("rating"), F.count("*").alias("num_ratings"))
    )


def is_held_out() -> Column:
    """Return the holdout predicate, which requires integer IDs and is reproducible in any tool."""
    # Apply the modulus to the IDs first to avoid 64-bit overflow in the products.
    user, item = (F.pmod(F.col(name).cast("long"), MODULUS) for name in CELL)
    return (USER_FACTOR * user + ITEM_FACTOR * item) % MODULUS % 10 >= TRAINING_TENTHS


def holdout_split(
    ratings: DataFrame, items: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split valid ratings into train and test sets, keeping each user-item pair in one set."""
    valid_ratings = filter_valid_ratings(ratings, items).select(*CELL, "rating")
    return valid_ratings.filter(~is_held_out()), valid_ratings.filter(is_held_out())


def cold_start_split(ratings: DataFrame, days: int) -> tuple[DataFrame, DataFrame]:
    """Split valid ratings into existing users and users first seen in the last ``days`` days."""
    valid_ratings = filter_valid_ratings(ratings)
    user_activity, metrics = materialize_with_metrics(
        valid_ratings.groupBy("user_id").agg(
            F.min("rated_at").alias("first"), F.max("rated_at").alias("last")
        ),
        latest=F.max("last"),
    )
    new_users = user_activity.filter(
        F.lit(metrics["latest"]) - F.col("first") < days * SECONDS_PER_DAY
    )
    existing_user_ratings = lookup_join(
        valid_ratings, new_users, "user_id", "left_anti"
    )
    return existing_user_ratings, lookup_join(
        valid_ratings, new_users, "user_id", "left_semi"
    )


def add_split_label(
    rows: DataFrame,
    train: float = 0.8,
    seed: int = 42,
    keys: Sequence[str] | None = None,
) -> DataFrame:
    """Add a ``split`` column set to "train" with probability ``train``, and "test" otherwise.

    The label is derived from a hash of the row, so it is independent of row order, partitioning
    and task retries. Duplicate rows are assigned independently. If ``keys`` is given, rows with
    the same key get the same label.
    """
    if not 0 <= train <= 1:
        raise ValueError(f"train must be a share between 0 and 1, not {train}")
    hash_input = rows if keys else _add_duplicate_index(rows)
    normalized_hash = (
        F.pmod(F.xxhash64(F.lit(seed), *(keys or hash_input.columns)), 2**53) / 2**53
    )
    split_label = F.when(normalized_hash < train, "train").otherwise("test")
    return hash_input.select(*rows.columns, split_label.alias("split"))


def train_test_split(
    rows: DataFrame,
    train: float = 0.8,
    seed: int = 42,
    keys: Sequence[str] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into train and test sets using ``add_split_label``."""
    labelled = add_split_label(rows, train, seed, keys)
    is_training = F.col("split") == "train"
    return labelled.filter(is_training).drop("split"), labelled.filter(
        ~is_training
    ).drop("split")


def _add_duplicate_index(rows: DataFrame) -> DataFrame:
    """Add a zero-based ``_copy`` index within each group of duplicate rows.

    Duplicates are counted and then exploded in chunks, which spreads large groups across tasks.
    """
    last_index = F.col("_copies") - 1
    chunks = (
        rows.groupBy(*rows.columns)
        .agg(F.count("*").alias("_copies"))
        .withColumn(
            "_start",
            F.explode(F.sequence(F.lit(0), last_index, F.lit(COPIES_PER_TASK))),
        )
        .repartition(*rows.columns, "_start")
    )
    chunk_end = F.least(F.col("_start") + COPIES_PER_TASK - 1, last_index)
    return chunks.select(
        *rows.columns, F.explode(F.sequence("_start", chunk_end)).alias("_copy")
    )
