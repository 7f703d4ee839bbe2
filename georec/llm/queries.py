"""Predefined corpus queries over a directory of Parquet tables, with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from georec.llm.columns import text_or_empty
from georec.llm.exact_dedup import normalized_text, mark_exact_duplicates
from georec.llm.host_rules import apply_host_rules, add_text_metrics
from georec.llm.jaccard import jaccard_components
from georec.llm.language import fit_language_model, identify_language
from georec.llm.mixing import mix_sources
from georec.llm.packing import pack_documents
from georec.llm.repeats import remove_duplicate_substrings
from georec.llm.sharding import stored_size_bytes, write_shards
from georec.llm.toxicity import fit_toxicity_model, score_toxicity
from georec.plans.lineage import new_checkpoint_path
from georec.sources.tables import read_table, read_tables

NUM_SHARDS = 8
TOXICITY_THRESHOLD = 0.3


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document stats on removed duplicate substrings (100+ bytes) and a hash of the rest."""
    num_bytes = F.octet_length(text_or_empty()).cast("long")
    return remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), length=100
    ).select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    docs = read_table(spark, data_dir, "documents")
    components = jaccard_components(docs, width=3, threshold=0.9)
    return components.select("doc_id", "n_shingles", "component_id")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the 75% training split."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_language(
        docs, fit_language_model(docs.filter(~_is_held_out()))
    )
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model fitted on the training split's labels."""
    docs, labels = read_tables(spark, data_dir, "documents", "labels")
    return score_toxicity(
        docs, fit_toxicity_model(docs, labels.filter(~_is_held_out()))
    ).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        F.size("passages").alias("n_passages"),
    )


def curve_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write eight byte-balanced shards and return each document's shard assignment.

    Documents are clustered by language, source and size.
    """
    docs = read_table(spark, data_dir, "documents")
    dimensions = ["lang", "source", stored_size_bytes()]
    return write_shards(
        docs, new_checkpoint_path(spark, "shards"), dimensions, NUM_SHARDS
    ).select(
        "doc_id",
        stored_size_bytes().alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one that is kept from its group of exact duplicates."""
    docs = read_table(spark, data_dir, "documents")
    docs = docs.select(
        "doc_id", "text", F.sha2(normalized_text(), 256).alias("text_sha256")
    )
    return mark_exact_duplicates(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample documents so that no source dominates, returning one row per draw."""
    docs = read_table(spark, data_dir, "documents")
    return mix_sources(docs).select("doc_id", "source", "draw.*")


def quality_filter_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it and its source pass the filters."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return apply_host_rules(add_text_metrics(docs).drop("text"), host="source").select(
        "doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        *("base_failed", "kept", "host_rate"),
    )


def _is_held_out() -> Column:
    """Check whether ``doc_id`` is in the deterministic 25% holdout split, excluded from training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
