"""Exact deduplication with staged candidate filtering, using only Spark SQL functions.

Documents are grouped by length, then by prefix hash, and only the remaining duplicate candidates
are grouped by a SHA-256 of their full text. The first two stages need just three numbers per
document. The text of non-candidates is never fully hashed or shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from georec.llm.columns import (
    doc_id_nulls_last,
    is_first_row,
    row_hash,
    normalize_whitespace,
    text_or_empty,
    flatten_struct,
    temp_column_names,
)
from georec.plans.joins import lookup_join
from georec.plans.lineage import materialize

RESULT_COLUMNS = ("keep_id", "group_size", "kept")


def normalized_text() -> Column:
    """Return the text used for comparison, with nulls as empty strings and whitespace collapsed."""
    return normalize_whitespace(text_or_empty())


def mark_exact_duplicates(
    docs: DataFrame, prefix_chars: int = 64, filter_words: int = 2**20
) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept``, grouping documents by ``normalized_text``.

    The row with the smallest ID in each group is kept. ``keep_id`` is that ID, and is null only if
    all IDs in the group are null. Null and empty texts form one group. Duplicate rows count towards
    ``group_size``, and exactly one row per group is kept even if its ID is not unique.

    Candidates from the length and prefix stages are looked up in a broadcast bitmap of at most
    ``filter_words`` 64-bit words. An undersized bitmap causes more false positives, so more texts
    are fully hashed. Neither ``filter_words`` nor ``prefix_chars`` affects the result.
    """
    (result_col,) = temp_column_names(docs, "verdict")
    return flatten_struct(
        _with_dedup_result(docs, result_col, prefix_chars, filter_words), result_col
    )


def drop_exact_duplicates(
    docs: DataFrame, prefix_chars: int = 64, filter_words: int = 2**20
) -> DataFrame:
    """Return the rows kept by ``mark_exact_duplicates``, preserving the input schema."""
    (result_col,) = temp_column_names(docs, "verdict")
    marked = _with_dedup_result(docs, result_col, prefix_chars, filter_words)
    return marked.filter(F.col(result_col)["kept"]).drop(result_col)


def _with_dedup_result(
    docs: DataFrame, result_col: str, prefix_chars: int, filter_words: int
) -> DataFrame:
    word_col, bits_col, digest_col, id_col, row_hash_col, group_col = temp_column_names(
        docs, "word", "bits", "digest", "number", "content", "group"
    )

    def build_result(*values: Column) -> Column:
        return F.struct(*map(Column.alias, values, RESULT_COLUMNS))

    bit_index = F.pmod(F.xxhash64(doc_id_nulls_last()), F.lit(64 * filter_words))
    word_index = F.shiftright(bit_index, 6)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (bit_index % 64).cast("int")
    )
    bitmap = (
        _duplicate_candidates(docs, prefix_chars)
        .groupBy(word_index)
        .agg(F.bit_or(bit_mask))
    )
    bitmap = F.broadcast(materialize(bitmap.toDF(word_col, bits_col)))
    probed = lookup_join(
        docs.withColumn(word_col, word_index), bitmap, word_col, "left"
    )
    is_candidate = F.coalesce(bits_col, F.lit(0)).bitwiseAND(bit_mask) != 0

    unique = probed.filter(~is_candidate).drop(word_col, bits_col)
    unique = unique.withColumn(
        result_col, build_result(F.col("doc_id"), F.lit(1).cast("long"), F.lit(True))
    )

    candidates = probed.filter(is_candidate).drop(word_col, bits_col)
    candidates = candidates.withColumns(
        {
            digest_col: F.sha2(normalized_text(), 256),
            id_col: doc_id_nulls_last(),
            row_hash_col: row_hash(),
        }
    )
    members = materialize(candidates.groupBy(digest_col, id_col, "doc_id").count())
    group_stats = F.struct(F.min("doc_id").alias("first"), F.sum("count").alias("size"))
    groups = members.groupBy(digest_col).agg(group_stats.alias(group_col))

    # Shuffle full rows only once, keyed by digest and ID to avoid skew from very common texts.
    keep_id = F.col(group_col)["first"]
    group_size = F.col(group_col)["size"]
    is_kept = F.col("doc_id").eqNullSafe(keep_id) & is_first_row(
        [digest_col, id_col], row_hash_col
    )
    marked_candidates = (
        candidates.join(
            lookup_join(members.select(digest_col, id_col), groups, digest_col),
            [digest_col, id_col],
        )
        .withColumn(result_col, build_result(keep_id, group_size, is_kept))
        .drop(digest_col, id_col, row_hash_col, group_col)
    )
    return unique.union(marked_candidates)


def _duplicate_candidates(docs: DataFrame, prefix_chars: int) -> DataFrame:
    """Return documents that share both their length and prefix hash with another document."""
    candidates = materialize(
        docs.select("doc_id", normalized_text().alias("text")).select(
            "doc_id",
            F.octet_length("text").alias("length"),
            F.xxhash64(F.substring("text", 1, prefix_chars)).alias("prefix"),
        )
    )
    for keys in (["length"], ["length", "prefix"]):
        duplicate_keys = candidates.groupBy(*keys).count().filter(F.col("count") > 1)
        candidates = lookup_join(
            candidates, duplicate_keys.select(*keys), keys, "left_semi"
        )
    return candidates
