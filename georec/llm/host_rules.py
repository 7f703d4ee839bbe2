"""Host-level quality filtering, using only Spark SQL functions.

Documents that are too short or repetitive are always rejected. These base rules and some softer
ones also count towards the host's failure rate, and all documents from a host are rejected if that
rate is too high. Raw rates are noisy for hosts with few documents, so they are shrunk towards the
corpus-wide rates using a beta prior estimated from all hosts (empirical Bayes).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from georec.llm.columns import (
    WORD_PATTERN,
    bind_once,
    text_or_empty,
    flatten_struct,
    temp_column_names,
    words,
)
from georec.plans.joins import lookup_join
from georec.plans.lineage import materialize, materialize_with_metrics

SYMBOL_PATTERN = "[#*$%&|<>]"
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
MAX_SYMBOL_PERCENT = 10
MEAN_WORD_LENGTH_RANGE = (2, 12)
# Bounds on the prior weight, in documents, for maximal and zero between-host variance respectively.
PRIOR_WEIGHT_BOUNDS = (1.0, 1e6)


def add_text_metrics(docs: DataFrame) -> DataFrame:
    """Add the metrics used by the quality rules. All are 0 for null or empty text.

    - ``n_words``, ``word_chars``: words split on ASCII whitespace, and their total code points.
    - ``n_symbols``: occurrences of the characters ``#*$%&|<>``.
    - ``n_lines``, ``n_dup_lines``: non-blank lines, and those that duplicate an earlier line.
    - ``n_repeat_words``: words covered by any 8-gram that occurs more than once.

    Requires no shuffle and takes ``O(n log n)`` time for a text of ``n`` words.
    """
    text = text_or_empty()
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )

    def build_metrics(tokens: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(tokens),
            "word_chars": F.length(F.concat_ws("", tokens)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(tokens),
        }
        return F.struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    (metrics_col,) = temp_column_names(docs, "measures")
    metrics = bind_once(
        words(text),
        lambda tokens: bind_once(
            non_blank_lines, lambda lines: build_metrics(tokens, lines)
        ),
    )
    return flatten_struct(docs.withColumn(metrics_col, metrics), metrics_col)


def rule_failures() -> dict[str, Column]:
    """Return each rule's failure predicate over the text metrics, plus ``base`` and ``any`` rollups."""
    n_words, (min_length, max_length) = F.col("n_words"), MEAN_WORD_LENGTH_RANGE
    too_short = n_words < MIN_WORDS
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    excess_symbols = 100 * F.col("n_symbols") > MAX_SYMBOL_PERCENT * n_words
    excess_dup_lines = 100 * F.col("n_dup_lines") > MAX_REPEATED_PERCENT * F.col(
        "n_lines"
    )
    bad_word_length = ~F.col("word_chars").between(
        min_length * n_words, max_length * n_words
    )
    return {
        "short": too_short,
        "repetitive": too_repetitive,
        "symbols": excess_symbols,
        "dup_lines": excess_dup_lines,
        "word_length": bad_word_length,
        "base": too_short | too_repetitive,
        "any": too_short
        | too_repetitive
        | excess_symbols
        | excess_dup_lines
        | bad_word_length,
    }


def extract_domain(url: Column) -> Column:
    """Return the URL's lowercase host without a leading ``www.`` or ``m.``, or null if it has none."""
    return F.regexp_replace(
        F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^(www|m)\.", ""
    )


def compute_host_quality(
    metrics_df: DataFrame, host: str = "source", max_rate: float = 0.5
) -> DataFrame:
    """Compute ``documents`` and each rule's ``_failures`` and smoothed ``_rate`` per non-null host.

    ``host_kept`` is true if the smoothed rate of failing any rule is at most ``max_rate``.
    """
    rules = rule_failures()
    host_stats = (
        metrics_df.filter(F.col(host).isNotNull())
        .groupBy(F.col(host).alias("host"))
        .agg(
            F.count("*").alias("documents"),
            *[
                F.count_if(failed).alias(f"{rule}_failures")
                for rule, failed in rules.items()
            ],
        )
    )
    n_docs = F.col("documents").cast("double")
    failure_counts = {rule: F.col(f"{rule}_failures").cast("double") for rule in rules}
    host_stats, totals = materialize_with_metrics(
        host_stats,
        documents=F.sum(n_docs),
        squares=F.sum(n_docs * n_docs),
        **{rule: F.sum(n_failed) for rule, n_failed in failure_counts.items()},
        **{
            f"{rule}_squares": F.sum(n_failed * n_failed / n_docs)
            for rule, n_failed in failure_counts.items()
        },
    )
    rates = {}
    for rule, n_failed in failure_counts.items():
        prior_mean, prior_weight = _fit_beta_prior(totals, rule)
        rates[f"{rule}_rate"] = (n_failed + prior_mean * prior_weight) / (
            n_docs + prior_weight
        )
    return host_stats.withColumns(rates).withColumn(
        "host_kept", F.col("any_rate") <= max_rate
    )


def apply_host_rules(
    metrics_df: DataFrame, host: str = "source", max_rate: float = 0.5
) -> DataFrame:
    """Add ``base_failed``, the smoothed ``host_rate``, ``host_kept`` and ``kept``.

    ``metrics_df`` is the output of ``add_text_metrics``. It is materialized once, so drop the text
    column first if it is not needed downstream. A row is kept unless it fails a base rule or its
    host is rejected. Rows with a null host get a null rate and are never rejected at the host
    level. Duplicate rows are counted separately.
    """
    join_key, quality_col = temp_column_names(metrics_df, "host", "verdict")
    metrics_df = materialize(metrics_df)
    host_quality = compute_host_quality(metrics_df, host, max_rate)
    host_quality = host_quality.select("host", F.struct("any_rate", "host_kept")).toDF(
        join_key, quality_col
    )
    base_failed = rule_failures()["base"]
    host_kept = F.coalesce(F.col(quality_col).host_kept, F.lit(True))
    output_cols = {
        "base_failed": base_failed,
        "host_rate": F.col(quality_col).any_rate,
        "host_kept": host_kept,
        "kept": ~base_failed & host_kept,
    }
    joined = lookup_join(
        metrics_df.withColumn(join_key, F.col(host)),
        materialize(host_quality),
        join_key,
        "left",
    )
    return joined.withColumns(output_cols).drop(join_key, quality_col)


def _fit_beta_prior(totals: dict[str, float], rule: str) -> tuple[float, float]:
    """Estimate the beta prior's mean and weight (in documents) by the method of moments.

    The variance of the observed host rates, minus the expected sampling variance, gives the
    intraclass correlation between documents from the same host (Kleinman, 1973).
    """
    min_weight, max_weight = PRIOR_WEIGHT_BOUNDS
    if not totals["rows"]:
        return 0.0, max_weight
    n_docs = totals["documents"]
    dof = totals["rows"] - 1
    mean = totals[rule] / n_docs
    overdispersion = (
        totals[f"{rule}_squares"] - n_docs * mean**2 - mean * (1 - mean) * dof
    )
    max_overdispersion = mean * (1 - mean) * (n_docs - totals["squares"] / n_docs - dof)
    if min(overdispersion, max_overdispersion) <= 1e-9:
        return mean, max_weight
    return mean, min(
        max(max_overdispersion / overdispersion - 1, min_weight), max_weight
    )


def _count_repeated_words(tokens: Column) -> Column:
    """Count words covered by a repeated n-gram. Most texts have no repeats and skip the sort."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                *[F.get(sorted_ngrams, i + offset)["window"] for offset in (-1, 1)]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(WINDOW_WORDS)),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    def count_repeated(ngrams: Column) -> Column:
        indexed = F.transform(
            ngrams, lambda ngram, i: F.struct(ngram.alias("window"), i.alias("start"))
        )
        has_duplicates = F.size(F.array_distinct(ngrams)) < F.size(ngrams)
        return F.when(
            has_duplicates,
            bind_once(
                bind_once(F.sort_array(indexed), find_duplicate_starts), count_covered
            ),
        ).otherwise(0)

    ngrams = F.transform(
        F.sequence(F.lit(1), F.size(tokens) - WINDOW_WORDS + 1),
        lambda start: F.concat_ws(" ", F.slice(tokens, start, WINDOW_WORDS)),
    )
    return F.when(
        F.size(tokens) > WINDOW_WORDS, bind_once(ngrams, count_repeated)
    ).otherwise(0)
