"""Score the toxicity of a text from its maximal-scoring passages.

Each word has a toxicity log-odds score (``lexicon``), and a single linear scan finds all passages
whose summed score is maximal (``segments``), so a short insult is not diluted by a long text. In
non-toxic text of ``n`` words, the number of passages scoring at least ``s`` is approximately
Poisson with mean ``rate * n * exp(-decay * s)`` (Karlin and Altschul, 1990). This extreme-value
distribution gives each passage a p-value that is corrected for text length. A text's p-values are
multiplied, and logistic calibration converts the result to a probability.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from georec.llm.buffers import lengths_to_offsets, iter_text_slices
from georec.llm.columns import temp_column_names
from georec.llm.lexicon import Lexicon, Tokens, fit_lexicon
from georec.llm.segments import maximal_segments
from georec.plans.joins import broadcast_if_small
from georec.plans.lineage import materialize_with_metrics

SEGMENT_TYPE = pa.struct(
    [("start", pa.int64()), ("end", pa.int64()), ("log_odds", pa.float64())]
)
SCAN_RESULT_TYPE = pa.struct(
    [("words", pa.int64()), ("segments", pa.list_(SEGMENT_TYPE))]
)
BYTES_PER_LABEL = 96
# Prior intercept and slope for the logistic calibration, and the strength of that prior.
DEFAULT_CALIBRATION = np.array([-5.0, 1.0])
CALIBRATION_RIDGE_PENALTY = 0.5
CALIBRATION_MAX_ITERATIONS = 200
# Above this, the logistic curve saturates and a p-value equals the expected passage count.
MAX_SURPRISAL = 30.0
# Non-toxic pseudo-count that smooths the toxic rate of texts with no passages.
CLEAN_PSEUDO_COUNT = 10


@dataclass(frozen=True)
class NullDistribution:
    """Passage ``rate`` per word of non-toxic text, and exponential ``decay`` of passage scores."""

    rate: float
    decay: float

    def surprise(self, scan: Column, segment: Column) -> Column:
        """Return the negative log p-value of ``segment`` in non-toxic text of the same length."""
        log_expected = (
            F.log(self.rate * scan["words"]) - self.decay * segment["log_odds"]
        )
        exact_surprisal = -F.log(-F.expm1(-F.exp(log_expected)))
        return F.when(log_expected < -MAX_SURPRISAL, -log_expected).otherwise(
            exact_surprisal
        )

    def evidence(self, scan: Column) -> Column:
        """Return the total surprisal of all passages in a text."""
        return F.aggregate(
            scan["segments"],
            F.lit(0.0),
            lambda acc, segment: acc + self.surprise(scan, segment),
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, a null distribution of passage scores, and a logistic calibration curve.

    ``floor`` is the curve's lower bound: the toxic rate among texts with no passages.
    """

    lexicon: Lexicon
    law: NullDistribution
    floor: float
    intercept: float
    slope: float


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    prior_weight: float = 2.0,
    max_terms: int = 200_000,
) -> ToxicityModel:
    """Fit a model on the documents whose ``doc_id`` has a ``toxic`` label of 1 or 0 in ``labels``.

    Null ids and null labels are ignored, and an id with several labels is toxic if any of them is.
    With no training examples, every text gets the same low score. ``prior_weight`` is the
    pseudo-count for each term, and ``max_terms`` caps the vocabulary size. The null distribution
    and calibration are fitted on leave-one-out scores, so they generalize to unseen texts.
    """
    doc_labels = labels.select("doc_id", F.col("toxic").cast("boolean")).dropna()
    doc_labels, label_metrics = materialize_with_metrics(
        doc_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )
    doc_labels = broadcast_if_small(doc_labels, label_metrics["rows"] * BYTES_PER_LABEL)
    examples = (
        docs.select("doc_id", "text").join(doc_labels, "doc_id").select("text", "toxic")
    )
    lexicon = fit_lexicon(examples, prior_weight, max_terms)

    def smoothed_clean_sum(value: Column) -> Column:
        return 1 + F.coalesce(F.sum(F.when(~F.col("toxic"), value)), F.lit(0))

    scans, clean_totals = materialize_with_metrics(
        examples.select(
            "toxic", _scan(lexicon, F.col("toxic").cast("int")).alias("scan")
        ),
        words=smoothed_clean_sum(F.col("scan.words")),
        passages=smoothed_clean_sum(F.size("scan.segments")),
        log_odds=smoothed_clean_sum(
            F.aggregate("scan.segments.log_odds", F.lit(0.0), lambda acc, x: acc + x)
        ),
    )
    null_dist = NullDistribution(
        clean_totals["passages"] / clean_totals["words"],
        clean_totals["passages"] / clean_totals["log_odds"],
    )

    # Safe to collect: the histogram has at most a few hundred rows, regardless of input size.
    evidence_bin = F.ceil(
        10 * F.least(null_dist.evidence(F.col("scan")), F.lit(MAX_SURPRISAL))
    )
    histogram = scans.groupBy(evidence_bin / 10, "toxic").count().collect()
    return ToxicityModel(
        lexicon,
        null_dist,
        *_fit_calibration(np.array(sorted(histogram)).reshape(-1, 3)),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, significance: float = 0.05
) -> DataFrame:
    """Add each text's toxicity probability (``score``) and its significant ``passages``.

    Each passage has zero-based ``start`` and ``end`` code point offsets, its ``log_odds``, and a
    ``p_value`` of at most ``significance``. Null and empty texts have no passages and get the
    minimum score. The score depends only on the text, so no shuffle is needed.
    """
    (scan_col,) = temp_column_names(docs, "scan")
    scan = F.col(scan_col)
    passages = F.transform(
        scan["segments"],
        lambda segment: segment.withField(
            "p_value", F.exp(-model.law.surprise(scan, segment))
        ),
    )
    odds_against = F.exp(-model.intercept - model.slope * model.law.evidence(scan))
    output_columns = {
        "score": (1 + model.floor * odds_against) / (1 + odds_against),
        "passages": F.filter(
            passages, lambda passage: passage["p_value"] <= significance
        ),
    }
    return (
        docs.withColumn(scan_col, _scan(model.lexicon, F.lit(-1)))
        .withColumns(output_columns)
        .drop(scan_col)
    )


def _scan(lexicon: Lexicon, training_label: Column) -> Column:
    """Return a struct of the text's word count (``words``) and its maximal-scoring ``segments``."""

    @F.arrow_udf(from_arrow_type(SCAN_RESULT_TYPE))
    def scan(texts: pa.Array, labels: pa.Array) -> pa.Array:
        results = []
        for rows in iter_text_slices(texts):
            tokens = Tokens.of(texts[rows])
            scores = lexicon.log_odds(tokens, labels[rows].to_numpy())
            for row, (start, stop) in enumerate(pairwise(tokens.bounds.tolist())):
                segments = maximal_segments(scores[start:stop])
                results.append(
                    (
                        stop - start,
                        segments and _to_code_point_spans(segments, tokens, row),
                    )
                )
        return pa.array(results, SCAN_RESULT_TYPE)

    return scan("text", training_label)


def _to_code_point_spans(
    segments: list[tuple], tokens: Tokens, row: int
) -> list[tuple]:
    """Convert one text's segments from word indices to code point offsets."""
    base_offset = tokens.offsets[row]
    word_slice = slice(tokens.bounds[row], tokens.bounds[row + 1])
    is_char_start = tokens.data[base_offset : tokens.offsets[row + 1]] & 0xC0 != 0x80
    char_offsets = lengths_to_offsets(is_char_start)
    starts = char_offsets[tokens.starts[word_slice] - base_offset]
    ends = char_offsets[tokens.ends[word_slice] - base_offset]
    return [(starts[start], ends[stop - 1], score) for start, stop, score in segments]


def _fit_calibration(histogram: np.ndarray) -> tuple[float, float, float]:
    """Fit the floor, intercept and slope from (evidence, label, count) rows.

    The intercept and slope come from an L2-regularized logistic regression on texts with at least
    one passage, solved with damped Newton steps.
    """
    _, labels, counts = histogram[histogram[:, 0] == 0].T
    floor = float(labels @ counts / (counts.sum() + CLEAN_PSEUDO_COUNT))
    evidence, labels, counts = histogram[histogram[:, 0] > 0].T
    design = np.column_stack([np.ones(len(evidence)), evidence])
    coefs = DEFAULT_CALIBRATION
    for _ in range(CALIBRATION_MAX_ITERATIONS):
        predicted = (1 + np.tanh(design @ coefs / 2)) / 2
        gradient = design.T @ (
            counts * (labels - predicted)
        ) - CALIBRATION_RIDGE_PENALTY * (coefs - DEFAULT_CALIBRATION)
        hessian = design.T * (
            counts * predicted * (1 - predicted)
        ) @ design + CALIBRATION_RIDGE_PENALTY * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefs = coefs + step / (1 + 4 * math.hypot(*step))
    return floor, float(coefs[0]), max(float(coefs[1]), 0.0)
