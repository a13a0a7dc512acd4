import math
import random
import statistics
from collections import Counter

import pytest

from ratoon.llm.fingerprints import damped, fingerprint, fingerprint_documents, likeness
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    collect_ordered_column,
    random_words,
    with_extra_columns,
    words_of,
)


def generalised_jaccard(left, right, weight_fn):
    left = Counter(words_of(left))
    right = Counter(words_of(right))
    return sum(map(weight_fn, (left & right).values())) / sum(
        map(weight_fn, (left | right).values())
    )


@pytest.mark.parametrize("weigh", [damped, lambda count: count / 7])
def test_collision_rate_matches_generalised_jaccard_similarity(spark, weigh):
    rng = random.Random(4)
    num_samples = 1024
    pairs = []
    for _ in range(150):
        terms = random_words(rng, rng.choice([3, 20, 300]))
        pairs.append(
            [" ".join(rng.choices(terms, k=rng.randint(30, 600))) for _ in range(2)]
        )
    docs = make_corpus(
        spark, [left for left, _ in pairs], other=[right for _, right in pairs]
    )
    fingerprints = [
        fingerprint(column, samples=num_samples, weigh=weigh)
        for column in ("text", "other")
    ]
    estimates = collect_ordered_column(
        docs.withColumn("likeness", likeness(*fingerprints)), "likeness"
    )
    expected = [generalised_jaccard(*pair, weigh) for pair in pairs]
    z_scores = [
        (estimate - p) / math.sqrt(p * (1 - p) / num_samples)
        for estimate, p in zip(estimates, expected)
    ]
    assert abs(statistics.mean(z_scores)) < 0.3
    assert 0.8 < statistics.stdev(z_scores) < 1.2


def test_fingerprint_depends_only_on_document_text(spark):
    rng = random.Random(5)
    texts = [" ".join(random_words(rng, 50)) for _ in range(40)] + EDGE_CASE_TEXTS
    baseline = collect_ordered_column(
        fingerprint_documents(make_corpus(spark, texts).coalesce(1)), "fingerprint"
    )
    assert (
        collect_ordered_column(
            fingerprint_documents(make_corpus(spark, texts[::-1])), "fingerprint"
        )
        == baseline[::-1]
    )
    assert len(set(baseline)) == len({tuple(words_of(text)) for text in texts})


def test_long_texts_are_not_truncated_and_bigrams_capture_word_order(spark):
    words = [f"w{i}" for i in range(900_000)]
    docs = make_corpus(
        spark,
        [" ".join(words), "a b c d", None],
        other=[" ".join(words[:300_000]), "d c b a", "a"],
    )
    unigram_scores, bigram_scores = (
        collect_ordered_column(
            docs.withColumn(
                "near",
                likeness(*(fingerprint(c, term_words=n) for c in ("text", "other"))),
            ),
            "near",
        )
        for n in (1, 2)
    )
    assert 0.15 < unigram_scores[0] < 0.55
    assert (unigram_scores[1:], bigram_scores[1:]) == ([1, 0], [0, 0])


def test_handles_nulls_duplicates_column_collisions_and_empty_input(spark):
    rows = fingerprint_documents(
        with_extra_columns(
            make_corpus(spark, ["a", "a", None], [1, 1, None]), "fingerprint"
        )
    ).collect()
    assert (
        rows[0] == rows[1]
        and rows[2].doc_id is None
        and len(rows[2].fingerprint) == 128
    )
    assert fingerprint_documents(make_corpus(spark, [])).count() == 0
