"""A toxicity lexicon: per-word log-odds of toxic versus clean text under a Dirichlet prior."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from georec.llm.buffers import (
    flatten_to_bytes,
    mix64,
    find_true_runs,
    split_batches,
    hash_spans,
)
from georec.plans.lineage import materialize_with_metrics

# A word's score is the maximum over the word and its stems, so unseen inflections also match.
STEM_BYTES = (4, 6)
MIN_CONTEXTS = 3
MIN_ODDS_RATIO = 8
# Non-ASCII characters other than letters, marks and digits.
NON_ASCII_PUNCTUATION_PATTERN = r"[^\x00-\x7F\pL\pM\pN]"
IS_WORD_BYTE = np.array([byte > 0x7F or chr(byte).isalnum() for byte in range(256)])

Counts = TypeVar("Counts", Column, np.ndarray)


@dataclass(frozen=True)
class Tokens:
    """The lowercased words of a batch of texts, stored as spans of ``data``.

    ``terms`` has one row of hashes per stem length, followed by a row for the whole words.
    ``offsets`` and ``bounds`` hold the starting byte offset and word index of each text.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    terms: np.ndarray
    offsets: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        """Tokenize ``texts``, splitting on any character that is not a letter, mark or digit."""
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(texts), NON_ASCII_PUNCTUATION_PATTERN, " "
        )
        data, offsets = flatten_to_bytes(normalized)
        starts, ends = find_true_runs(IS_WORD_BYTE[data], offsets)
        stem_hashes = [
            hash_spans(data, starts, np.minimum(ends, starts + size)) + np.uint64(size)
            for size in STEM_BYTES
        ]
        terms = np.stack([*stem_hashes, hash_spans(data, starts, ends)]).view(np.int64)
        return cls(data, starts, ends, terms, offsets, np.searchsorted(starts, offsets))

    def contexts(self) -> np.ndarray:
        """Return a hash of each word's previous and next word within the same text."""
        words = self.terms[-1].view(np.uint64)
        prev_words = np.roll(words, 1)
        next_words = np.roll(words, -1)
        non_empty = np.diff(self.bounds) > 0
        prev_words[self.bounds[:-1][non_empty]] = next_words[
            self.bounds[1:][non_empty] - 1
        ] = 0
        return mix64(mix64(prev_words) + next_words).astype(np.int32)


@dataclass(frozen=True)
class Prior:
    """Per-term pseudo-counts, proportional to the class sizes so that neither class is favoured."""

    toxic: float
    clean: float

    def odds_ratio(self, toxic: Counts, clean: Counts) -> Counts:
        """Return the ratio of a term's posterior rate in toxic text to its rate in clean text."""
        return (1 + toxic / self.toxic) / (1 + clean / self.clean)


@dataclass(frozen=True)
class Lexicon:
    """Sorted hashes of the terms associated with toxic text, with their per-class counts.

    All other words default to the slightly negative log-odds ``background``.
    """

    terms: np.ndarray
    toxic: np.ndarray
    clean: np.ndarray
    prior: Prior
    background: float

    def log_odds(self, tokens: Tokens, train_labels: np.ndarray) -> np.ndarray:
        """Return the log-odds score of each word.

        ``train_labels`` is 1 for a toxic training text, 0 for a clean one and -1 for any other
        text. A training text's own words are subtracted from the counts (leave-one-out), so that
        it scores like an unseen text.
        """
        scores = np.full(len(tokens.starts), self.background)
        for terms in tokens.terms if len(self.terms) else ():
            term_indices = np.searchsorted(self.terms, terms).clip(
                max=len(self.terms) - 1
            )
            matches = np.flatnonzero(self.terms[term_indices] == terms)
            term_indices = term_indices[matches]
            rows = np.searchsorted(tokens.bounds, matches, side="right") - 1
            _, inverse, in_doc_counts = np.unique(
                rows * len(self.terms) + term_indices,
                return_inverse=True,
                return_counts=True,
            )
            toxic = self.toxic[term_indices] - in_doc_counts[inverse] * (
                train_labels[rows] == 1
            )
            clean = self.clean[term_indices] - in_doc_counts[inverse] * (
                train_labels[rows] == 0
            )
            ratio = self.prior.odds_ratio(toxic, clean.clip(min=0))
            is_informative = (toxic >= MIN_CONTEXTS) & (ratio >= MIN_ODDS_RATIO)
            np.maximum.at(
                scores, matches[is_informative], np.log(ratio[is_informative])
            )
        return scores


def fit_lexicon(examples: DataFrame, prior_weight: float, max_terms: int) -> Lexicon:
    """Fit a lexicon on the words and stems of ``examples``, with columns ``text`` and ``toxic``.

    In toxic texts, a term is counted once per distinct context (pair of neighbouring words), so
    duplicates of a toxic document do not inflate the counts of its benign words. Keeps the
    ``max_terms`` most frequent terms associated with toxic text.
    """
    counts, metrics = materialize_with_metrics(
        examples.mapInArrow(_count_terms, "term long, context int, count long")
        .groupBy("term")
        .agg(F.count_distinct("context").alias("toxic"), F.sum("count").alias("clean")),
        toxic=F.sum("toxic"),
        clean=F.sum("clean"),
    )
    toxic_total, clean_total = (1 + (metrics[name] or 0) for name in ("toxic", "clean"))
    toxic_share = toxic_total / (toxic_total + clean_total)
    prior = Prior(prior_weight * toxic_share, prior_weight * (1 - toxic_share))

    # Filter at half the minimum ratio, since leaving out a clean text can push a term above it.
    ratio = prior.odds_ratio(F.col("toxic"), F.col("clean"))
    candidates = counts.filter(
        (F.col("toxic") >= MIN_CONTEXTS) & (ratio >= MIN_ODDS_RATIO / 2)
    )
    top_terms = (
        candidates.orderBy(F.desc("toxic"), "term")
        .limit(max_terms)
        .toArrow()
        .sort_by("term")
    )
    terms, toxic, clean = (column.to_numpy() for column in top_terms.columns)
    background = math.log(
        (1 - toxic.sum() / toxic_total) / (1 - clean.sum() / clean_total)
    )
    return Lexicon(terms, toxic, clean, prior, background)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield terms with their contexts for toxic texts, and with their counts for clean texts."""
    for batch in split_batches(batches):
        toxic_tokens = Tokens.of(batch["text"].filter(batch["toxic"]))
        clean_tokens = Tokens.of(batch["text"].filter(pc.invert(batch["toxic"])))
        clean_terms, clean_counts = np.unique(clean_tokens.terms, return_counts=True)
        contexts = pa.array(np.tile(toxic_tokens.contexts(), len(toxic_tokens.terms)))
        yield pa.record_batch(
            {
                "term": np.concatenate([toxic_tokens.terms.ravel(), clean_terms]),
                "context": pa.concat_arrays(
                    [contexts, pa.nulls(len(clean_terms), pa.int32())]
                ),
                "count": np.concatenate(
                    [np.zeros(len(contexts), np.int64), clean_counts]
                ),
            }
        )
