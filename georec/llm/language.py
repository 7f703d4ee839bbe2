"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from georec.llm.buffers import (
    changes,
    lengths_to_offsets,
    split_batches,
    iter_text_slices,
)
from georec.llm.columns import text_or_empty, flatten_struct, temp_column_names
from georec.operators.arrays import flatten_lists, parent_indices

UNDETERMINED = "und"
LETTER = r"\p{L}"
CHARACTERS_AT_ONCE = 2**16
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Caps the matrix at 128 MiB, since it is broadcast to every executor.
MAX_MATRIX_CELLS = 2**25


@dataclass(frozen=True)
class LanguageModel:
    """Log priors per language, and log probabilities with a row per n-gram hash."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    longest_gram: int


def fit_language_model(
    docs: DataFrame, longest_gram: int = 4, hash_bits: int = 17, smoothing: float = 0.5
) -> LanguageModel:
    """Fit a model from per-``lang`` counts of n-grams of up to ``longest_gram`` characters.

    Rows with a null ``lang`` or no letters are ignored; duplicate rows are counted each time.
    Model size depends on the number of languages and ``hash_bits``, not on the corpus size.
    """
    examples = docs.filter(F.col("lang").isNotNull() & F.col("text").rlike(LETTER))
    examples = examples.select(F.col("lang").cast("string"), "text")
    max_languages = MAX_MATRIX_CELLS >> hash_bits
    doc_counts = dict(
        examples.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(max_languages + 1)
        .collect()
    )
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"{hash_bits} hash bits allow at most {max_languages} languages"
        )

    count_ngrams = partial(
        _count_ngrams, languages=list(doc_counts), longest=longest_gram, bits=hash_bits
    )
    ngram_counts = (
        examples.mapInArrow(count_ngrams, "language int, gram int, count long")
        .groupBy("language", "gram")
        .agg(F.sum("count").alias("count"))
        .groupBy("language")
        .agg(F.collect_list(F.struct("gram", "count")).alias("cells"))
        .select("language", "cells.gram", "cells.count")
        .toArrow()
    )
    counts = np.full((2**hash_bits, len(doc_counts)), smoothing)
    if doc_counts:
        language_indices = ngram_counts["language"].to_numpy()[
            parent_indices(ngram_counts["gram"])
        ]
        counts[flatten_lists(ngram_counts["gram"]), language_indices] += flatten_lists(
            ngram_counts["count"]
        )
    return LanguageModel(
        languages=tuple(doc_counts),
        log_priors=np.log(
            [count / sum(doc_counts.values()) for count in doc_counts.values()]
        ),
        log_probabilities=np.log(counts / counts.sum(axis=0)).astype(np.float32),
        longest_gram=longest_gram,
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the whole text, and its posterior ``score``.

    Texts that are null or have no letters get ``und`` and 0, as do all texts if the model has no
    languages. Ties go to the language that sorts first. Requires no shuffle.
    """
    (prediction_col,) = temp_column_names(docs, "prediction")
    return flatten_struct(
        docs.withColumn(prediction_col, _predict_language(docs, model)), prediction_col
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.65
) -> DataFrame:
    """Keep rows that contain a letter and score at least ``min_score``, preserving the input schema.

    A model with no languages cannot score texts, so in that case all rows with a letter are kept.
    """
    if not model.languages:
        return docs.filter(text_or_empty().rlike(LETTER))
    prediction = _predict_language(docs, model)
    return docs.filter((prediction["score"] >= min_score) & (prediction["score"] > 0))


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    log_probs_broadcast = docs.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )
    labels = pa.array([*model.languages, UNDETERMINED])
    log_priors = model.log_priors
    longest = model.longest_gram

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array, has_letter: pa.Array) -> pa.Array:
        label_indices = np.full(len(texts), len(log_priors))
        scores = np.zeros(len(texts))
        if len(log_priors):
            mask = has_letter.to_numpy(zero_copy_only=False)
            # Scale down the likelihood: n-grams of every length cover each character, so they are
            # far from independent.
            logits = (
                _log_likelihoods(texts, log_probs_broadcast.value, longest)[mask]
                / longest
                + log_priors
            )
            label_indices[mask] = logits.argmax(axis=1)
            scores[mask] = 1 / np.exp(logits - logits.max(axis=1, keepdims=True)).sum(
                axis=1
            )
        return pa.StructArray.from_arrays(
            [labels.take(label_indices), scores], ["lang_pred", "score"]
        )

    return predict("text", text_or_empty().rlike(LETTER))


def _log_likelihoods(
    texts: pa.Array, log_probs: np.ndarray, longest: int
) -> np.ndarray:
    """Multiply the sparse n-gram counts of ``texts`` by the dense ``log_probs`` matrix."""
    totals = np.zeros((len(texts), log_probs.shape[1]))
    for text_slice in iter_text_slices(texts):
        for rows, ngrams in _hash_ngrams(
            texts[text_slice], longest, len(log_probs).bit_length() - 1
        ):
            row_starts = np.flatnonzero(changes(rows))
            weights = log_probs.take(ngrams, axis=0)
            totals[text_slice.start + rows[row_starts]] += np.add.reduceat(
                weights, row_starts, dtype=np.float64
            )
    return totals


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], languages: list[str], longest: int, bits: int
) -> Iterator[pa.RecordBatch]:
    counts_by_language = defaultdict(lambda: np.zeros(2**bits, np.int64))
    for batch in split_batches(batches):
        for language in pc.unique(batch["lang"]):
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for _, ngrams in _hash_ngrams(texts, longest, bits):
                np.add.at(counts_by_language[language.as_py()], ngrams, 1)
    for language, counts in counts_by_language.items():
        ngrams = np.flatnonzero(counts).astype(np.int32)
        language_indices = np.full_like(ngrams, languages.index(language))
        yield pa.record_batch(
            {"language": language_indices, "gram": ngrams, "count": counts[ngrams]}
        )


def _hash_ngrams(
    texts: pa.Array, longest: int, bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row index and hash of each n-gram of the lowercased, space-padded texts, in chunks."""
    padded = [f" {text or ''} ".lower() for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    offsets = lengths_to_offsets([len(text) for text in padded])
    for start in range(0, len(code_points), CHARACTERS_AT_ONCE):
        chunk = code_points[start : start + CHARACTERS_AT_ONCE + longest - 1]
        lengths = np.diff(offsets.clip(start, start + len(chunk)))
        rows = np.repeat(np.arange(len(padded), dtype=np.int32), lengths)
        hashes = np.ones(CHARACTERS_AT_ONCE, np.uint32)
        for shift in range(min(longest, len(chunk))):
            size = min(CHARACTERS_AT_ONCE, len(chunk) - shift)
            hashes = hashes[:size] ^ (hashes[:size] >> np.uint32(15))
            hashes = (hashes + chunk[shift : shift + size]) * HASH_MULTIPLIER
            same_row = rows[:size] == rows[shift : shift + size]
            if same_row.any():
                yield rows[:size][same_row], (
                    hashes[same_row] >> np.uint32(32 - bits)
                ).astype(np.intp)
