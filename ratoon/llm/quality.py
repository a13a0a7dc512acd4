"""Evaluate document quality using heuristic rules and the failure rate of each document's host.

Failures are counted per host. A beta prior, fitted to all hosts by the method of moments, shrinks each rate towards
the global mean, so a small host is not penalized for a few bad pages. The host verdicts are then joined back.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    inline,
    lit,
    lower,
    regexp_replace,
    size,
    struct,
    try_parse_url,
    when,
)

from ratoon.llm.ragged import (
    Ragged,
    window_coverage_mask,
    factorize,
    hash_windows,
    hash_words,
    map_texts,
    concat_ranges,
)
from ratoon.operators.sizing import broadcast_if_small
from ratoon.workspace import materialize

SYMBOLS = b"#*$%&|<>"
REPEAT_WIDTH = 8
METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_capitals",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_SPACE_AND_CONTINUATION_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document metrics (ratios given as percentages) and for a host's smoothed failure rate."""

    min_words: int = 20
    max_repeated_words: int = 30
    max_repeated_lines: int = 50
    max_symbols_per_word: int = 25
    max_capitals: int = 50
    mean_word_length: tuple[float, float] = (2, 15)
    # Percentage thresholds are halved for documents from a suspect host. All documents from a blocked host are dropped.
    suspect_rate: float = 0.5
    blocked_rate: float = 0.9

    def broken(self, leeway: float = 1) -> Column:
        """Return the names of the rules a row of metrics violates, with percentage thresholds scaled by ``leeway``."""
        n_words = col("n_words")
        min_length, max_length = self.mean_word_length

        def exceeds_percent(numerator: str, percent: int, denominator: str) -> Column:
            return 100 * col(numerator) > leeway * percent * col(denominator)

        violations = {
            "too_short": n_words < self.min_words,
            "repeated_words": exceeds_percent(
                "n_repeat_words", self.max_repeated_words, "n_words"
            ),
            "repeated_lines": exceeds_percent(
                "n_dup_lines", self.max_repeated_lines, "n_lines"
            ),
            "symbols": exceeds_percent(
                "n_symbols", self.max_symbols_per_word, "n_words"
            ),
            "capitals": exceeds_percent("n_capitals", self.max_capitals, "word_chars"),
            "word_length": ~col("word_chars").between(
                min_length * n_words, max_length * n_words
            ),
        }
        return array_compact(
            array(*(when(condition, name) for name, condition in violations.items()))
        )


def extract_host(url: Column | str) -> Column:
    """Return the lower-case host of a URL without a ``www.`` or mobile prefix, or null if it has no host."""
    return regexp_replace(
        lower(try_parse_url(url, lit("HOST"))), r"^(?:www\d?|m)\.(?=.+\..)|\.$", ""
    )


def text_measures(text: Column | str = "text") -> Column:
    """Compute a struct of the ``METRIC_COLUMNS``, all 0 for a null or empty text.

    ``word_chars`` counts the code points in words and ``n_capitals`` the letters A to Z. ``n_lines`` counts non-blank
    lines, and ``n_dup_lines`` those that duplicate an earlier line. ``n_repeat_words`` counts the words covered by
    8-grams that occur more than once in the text, compared by 64-bit hash.
    """
    return map_texts(
        text,
        _compute_metrics,
        f"struct<{', '.join(f'{name}: long' for name in METRIC_COLUMNS)}>",
    )


def fit_beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Fit a beta prior on failure rates to per-host ``documents`` and ``failures``, and return ``(alpha, beta)``.

    The prior's strength is estimated from the overdispersion of the host rates, and is clamped between 2 and the total
    document count. It falls back to 2 when it cannot be estimated, such as with one host or one document per host.
    """
    n = col("documents").cast("double")
    failed = col("failures").cast("double")
    aggs = [
        count("*"),
        F.sum(n),
        F.sum(n * n),
        F.sum(failed),
        F.sum(failed * failed / n),
    ]
    n_hosts, n_docs, sum_sq_docs, n_failures, weighted_sum_sq_rates = hosts.agg(
        *aggs
    ).first()
    if not n_hosts:
        return 1.0, 1.0
    mean, strength = n_failures / n_docs, 2.0
    if 0 < mean < 1 and 1 < n_hosts < n_docs:
        chi_squared = (weighted_sum_sq_rates - n_docs * mean**2) / (mean * (1 - mean))
        correlation = (chi_squared - (n_hosts - 1)) / (
            n_docs - sum_sq_docs / n_docs - (n_hosts - 1)
        )
        strength = max(
            strength, min(n_docs, 1 / correlation - 1) if correlation > 0 else n_docs
        )
    return mean * strength, (1 - mean) * strength


def evaluate_hosts(
    metrics: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Aggregate metrics by ``host`` into ``documents``, ``failures``, a smoothed ``host_rate`` and ``host_verdict``."""
    counts = (
        metrics.where(col("host").isNotNull())
        .groupBy("host")
        .agg(
            count("*").alias("documents"),
            count_if(size(rules.broken()) > 0).alias("failures"),
        )
    )
    hosts = materialize(counts, "host_failures")
    alpha, beta = fit_beta_prior(hosts)
    rate = (col("failures") + alpha) / (col("documents") + alpha + beta)
    verdict = when(rate >= rules.blocked_rate, "blocked").when(
        rate >= rules.suspect_rate, "suspect"
    )
    return hosts.withColumns(
        {"host_rate": rate, "host_verdict": verdict.otherwise("trusted")}
    )


def evaluate_documents(
    docs: DataFrame, host: Column | str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's ``doc_id``, ``host``, metrics, ``broken_rules``, host rate and verdict, and ``kept`` flag.

    A null or empty text fails as too short. A row with a null host has no host verdict and is evaluated on its own
    metrics. Duplicate rows are counted and returned separately. A value exactly at a document threshold passes. Other
    columns are ignored.
    """
    metrics = materialize(_with_metrics(docs, host, col("doc_id")), "text_measures")
    return _with_verdicts(metrics, evaluate_hosts(metrics, rules), rules)


def filter_documents(
    docs: DataFrame, host: Column | str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that ``evaluate_documents`` marks as ``kept``, with all their original columns.

    Metrics are computed twice, for the host rates and for the filter, to avoid materializing or shuffling the text.
    """
    metrics = _with_metrics(docs, host, struct("*").alias("document"))
    return (
        _with_verdicts(metrics, evaluate_hosts(metrics, rules), rules)
        .where("kept")
        .select("document.*")
    )


def _with_metrics(
    docs: DataFrame, host: Column | str, passthrough: Column
) -> DataFrame:
    # Wrap the UDF in a generator so that predicate pushdown does not duplicate the call in each downstream filter.
    host = col(host) if isinstance(host, str) else host
    return docs.select(passthrough, host.alias("host"), inline(array(text_measures())))


def _with_verdicts(
    metrics: DataFrame, hosts: DataFrame, rules: QualityRules
) -> DataFrame:
    verdict = col("host_verdict")
    should_keep = (
        when(verdict == "blocked", False)
        .when(verdict == "suspect", size(rules.broken(leeway=0.5)) == 0)
        .otherwise(size(rules.broken()) == 0)
    )
    return metrics.join(broadcast_if_small(hosts), "host", "left").select(
        *metrics.columns,
        rules.broken().alias("broken_rules"),
        "host_rate",
        "host_verdict",
        should_keep.alias("kept"),
    )


def _compute_metrics(texts: list[bytes]) -> pa.StructArray:
    words = hash_words(texts)
    windows = hash_windows(words, REPEAT_WIDTH)
    _, window_ids = factorize(windows.values + windows.owners().astype(np.uint64))
    repeat_starts = concat_ranges(words.starts(), windows.sizes)[
        np.bincount(window_ids)[window_ids] > 1
    ]
    n_repeat_words = Ragged(
        window_coverage_mask(repeat_starts, REPEAT_WIDTH, len(words.values)),
        words.sizes,
    ).sums()
    counts = np.array(
        [_count_characters_and_lines(text) for text in texts], np.int64
    ).reshape(-1, 5)
    return pa.StructArray.from_arrays(
        [words.sizes, *counts.T, n_repeat_words], METRIC_COLUMNS
    )


def _count_characters_and_lines(text: bytes) -> tuple[int, ...]:
    lines = [line for line in text.split(b"\n") if line.strip()]
    n_symbols, n_capitals = (
        len(text) - len(text.translate(None, chars)) for chars in (SYMBOLS, _CAPITALS)
    )
    word_chars = len(text.translate(None, _SPACE_AND_CONTINUATION_BYTES))
    return word_chars, n_symbols, n_capitals, len(lines), len(lines) - len(set(lines))
