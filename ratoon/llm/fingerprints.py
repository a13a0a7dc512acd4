"""Weighted MinHash fingerprints using consistent weighted sampling (Ioffe, "Improved Consistent Sampling", 2010).

The probability that two fingerprints match on a sample equals the weighted Jaccard similarity of their texts: the sum
of per-term minimum weights divided by the sum of per-term maximum weights. A fingerprint depends only on its text and
the parameters, so it requires no shuffle and is comparable across runs.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, length, lit, sequence, size, substring, when

from ratoon.llm.columns import bind
from ratoon.llm.ragged import (
    Ragged,
    factorize,
    hash_windows,
    hash_words,
    map_texts,
    hash_multipliers,
    run_starts,
)

# Each sample is stored in two bytes, so different samples collide with probability 1 / 65,536.
SAMPLE_BYTES = 2

Weighting = Callable[[np.ndarray], np.ndarray]


def damped(counts: np.ndarray) -> np.ndarray:
    """Return the sublinear term frequency 1 + ln(count), which keeps common words from dominating the similarity."""
    return 1 + np.log(counts)


def fingerprint(
    text: Column | str = "text",
    *,
    samples: int = 64,
    term_words: int = 1,
    weigh: Weighting = damped,
    seed: int = 0
) -> Column:
    """Compute a binary fingerprint of the full text, using n-grams of ``term_words`` words as terms.

    ``weigh`` maps term counts to positive weights. A text with fewer than ``term_words`` words is a single term. Null
    and blank texts therefore share one fingerprint, which differs from that of any other text.
    """

    def fingerprint_batch(texts: list[bytes]) -> pa.Array:
        terms = hash_windows(hash_words(texts), term_words, whole_if_short=True)
        return pa.array(
            [row.tobytes() for row in _weighted_minhash(terms, samples, weigh, seed)],
            pa.binary(),
        )

    return map_texts(text, fingerprint_batch, "binary")


def fingerprint_documents(docs_df: DataFrame, **options) -> DataFrame:
    """Add or replace a ``fingerprint`` column, preserving all rows, including duplicates."""
    return docs_df.withColumn("fingerprint", fingerprint("text", **options))


def likeness(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching samples in two fingerprint columns, from 0 to 1, or null if either is null."""

    def compute_match_ratio(pair: Column) -> Column:
        def samples_match(start: Column) -> Column:
            return substring(pair[0], start, SAMPLE_BYTES) == substring(
                pair[1], start, SAMPLE_BYTES
            )

        starts = sequence(lit(1), length(pair[0]), lit(SAMPLE_BYTES))
        return when(
            pair[1].isNotNull(), size(F.filter(starts, samples_match)) / size(starts)
        )

    return bind(array(left, right), compute_match_ratio)


def _weighted_minhash(
    terms: Ragged, samples: int, weigh: Weighting, seed: int
) -> np.ndarray:
    """Return one signature row per text. Each distinct (term, count) pair is sampled only once across all texts."""
    vocabulary, term_ids = factorize(terms.values)
    text_term_keys, counts = np.unique(
        terms.owners() << 32 | term_ids, return_counts=True
    )
    text_starts = np.flatnonzero(run_starts(text_term_keys >> 32))
    count_term_keys, inverse = factorize(counts << 32 | text_term_keys & 0xFFFFFFFF)
    hashes = vocabulary[count_term_keys & 0xFFFFFFFF]
    inverse = inverse.astype(np.intp)
    low = hashes.astype(np.uint32)
    high = (hashes >> np.uint64(32)).astype(np.uint32)
    log_weights = np.log(weigh(count_term_keys >> 32)).astype(np.float32)

    signatures = np.empty((len(terms.sizes), samples), ">u2")
    for i, multipliers in enumerate(
        hash_multipliers(12 * samples, seed).astype(np.uint32).reshape(samples, 6, 2)
    ):
        *bits, term_hash = (
            low * low_mult + high * high_mult for low_mult, high_mult in multipliers
        )
        step = _gamma(*bits[:2])
        scale = _gamma(*bits[2:4])
        shift = _uniform(bits[4])
        level = np.floor(log_weights / step + shift)
        score = scale * np.exp(step * (shift - level - 1))
        sample_hash = (
            term_hash + level.astype(np.int32).view(np.uint32) * np.uint32(0x9E3779B1)
        ) >> np.uint32(16)
        # Positive floats sort like their bit patterns, so the minimum key holds the hash of the lowest-scoring sample.
        keys = score.view(np.uint32).astype(np.int64) << 16 | sample_hash
        signatures[:, i] = np.minimum.reduceat(keys[inverse], text_starts) & 0xFFFF
    return signatures


def _uniform(bits: np.ndarray) -> np.ndarray:
    """Convert random bits to uniform samples in the open interval (0, 1)."""
    return (bits >> np.uint32(8) | np.uint32(1)).view(np.int32).astype(
        np.float32
    ) * np.float32(2.0**-24)


def _gamma(bits_a: np.ndarray, bits_b: np.ndarray) -> np.ndarray:
    """Convert random bits to Gamma(2, 1) samples by summing two exponential samples."""
    return -np.log(_uniform(bits_a) * _uniform(bits_b))
