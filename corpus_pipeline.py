"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the table directory. All stages
except the last preserve their input columns, including any extra ones. Empty input produces empty
output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from georec.llm.columns import temp_column_names
from georec.llm.exact_dedup import drop_exact_duplicates
from georec.llm.jaccard import drop_near_duplicates
from georec.llm.language import fit_language_model, filter_by_language_score
from georec.llm.mixing import mix_sources
from georec.llm.packing import pack_documents
from georec.plans.lineage import materialize_and_clean_up
from georec.sources.tables import read_table


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, contains no letters or has an ambiguous language.

    The model is trained on rows with a ``lang`` label and scores labelled and unlabelled rows alike.
    """
    return filter_by_language_score(docs, fit_language_model(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace differences; keep one row with the smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each cluster of near-duplicate documents.

    Documents match at a Jaccard similarity of 0.8 on five-word shingles. Documents with no words
    never match and are retained.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, returning one row per sampled copy.

    Null is treated as a separate source. Documents with no words are never sampled.
    """
    (draw_col,) = temp_column_names(docs, "draw")
    return mix_sources(docs, draw=draw_col).drop(draw_col)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack rows into sequences with at most one row per source and one copy of each document.

    Null sources are exempt from the source constraint. Documents with no words are not assigned
    to a sequence.
    """
    return pack_documents(docs)


STAGES = [
    ("language_id", keep_clear_languages),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", balance_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet.

    A stage's intermediate tables are deleted as soon as its output is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_clean_up(spark, partial(stage, spark, docs, sf_dir))
    return docs
