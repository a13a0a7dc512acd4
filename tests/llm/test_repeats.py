import random
from collections import Counter

import pytest

from ratoon.llm import queries, repeats
from ratoon.llm.duckdb_sql import REPEATED_PASSAGES
from ratoon.llm.repeats import remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_match_sql,
    make_corpus,
    random_words,
    with_extra_columns,
    words_of,
)
from tests.support import get_sample_dir


def brute_force_remove_repeats(ids, texts, window):
    def get_ngrams(words):
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    docs = list(zip(ids, map(words_of, texts)))
    min_id_by_ngram = {}
    deduplicated = Counter()
    for doc_id, words in docs:
        for ngram in get_ngrams(words) if doc_id is not None else []:
            min_id_by_ngram[ngram] = min(doc_id, min_id_by_ngram.get(ngram, doc_id))
    for doc_id, words in docs:
        duplicate_starts = [
            index
            for index, ngram in enumerate(get_ngrams(words))
            if doc_id is not None and min_id_by_ngram[ngram] < doc_id
        ]
        removed_indices = {
            index
            for start in duplicate_starts
            for index in range(start, start + window)
        }
        deduplicated[
            doc_id,
            len(words),
            len(removed_indices),
            tuple(
                word for index, word in enumerate(words) if index not in removed_indices
            ),
        ] += 1
    return deduplicated


def collect_retained_words(df):
    return Counter(
        (row.doc_id, row.n_words, row.n_removed, tuple(words_of(row.text)))
        for row in df.collect()
    )


@pytest.mark.parametrize(("window", "fan_out"), [(1, 1024), (7, 2), (10, 3)])
def test_matches_brute_force_on_small_vocabulary_with_null_and_duplicate_ids(
    spark, monkeypatch, window, fan_out
):
    monkeypatch.setattr(repeats, "FAN_OUT", fan_out)
    rng = random.Random(window)
    texts = [
        " ".join(rng.choices("abc", k=rng.randint(0, 60))) for _ in range(150)
    ] + EDGE_CASE_TEXTS
    ids = [rng.choice([None, *range(-20, 60)]) for _ in texts]
    actual = remove_repeated_passages(
        with_extra_columns(make_corpus(spark, texts, ids), "codes shard n_words"),
        window,
    )
    assert collect_retained_words(actual) == brute_force_remove_repeats(
        ids, texts, window
    )


def test_detects_duplicate_passages_of_at_least_fifty_words_at_every_offset(spark):
    rng, texts = random.Random(12), []
    shared_passage = random_words(rng, 60)
    for offset in range(52):
        for passage in (random_words(rng, 49), random_words(rng, 50), shared_passage):
            texts.append(random_words(rng, offset) + passage)
            texts.append(
                random_words(rng, rng.randint(0, 30)) + passage + random_words(rng, 3)
            )
    rng.shuffle(texts)
    texts = [" ".join(words) for words in [shared_passage[:40], *texts]]
    actual = collect_retained_words(remove_repeated_passages(make_corpus(spark, texts)))
    assert actual == brute_force_remove_repeats(range(len(texts)), texts, 50)
    assert Counter(row[2] for row in actual) == {0: 158, 50: 52, 60: 103}


def test_preserves_whitespace_and_merges_overlapping_spans(spark):
    texts = ["a b c d", "c d e", "x\n\na  b\tc d e\ny  é a b c", "p q r p q r"]
    rows = sorted(
        remove_repeated_passages(make_corpus(spark, texts), window=3).collect()
    )
    assert [row.text for row in rows] == [*texts[:2], "x\n\ny  é ", texts[3]]
    assert rows[2].removed == [(1, 6), (8, 11)]


def test_handles_very_long_texts_and_empty_input(spark):
    long_text = " ".join(f"w{index}" for index in range(700_000))
    rows = sorted(
        remove_repeated_passages(
            make_corpus(
                spark, [long_text, f"new {long_text}", "a " * 100_000, "a " * 100_000]
            )
        ).collect()
    )
    assert [row.n_removed for row in rows] == [0, 700_000, 0, 100_000]
    assert remove_repeated_passages(make_corpus(spark, [])).count() == 0


def test_sample_report_matches_sql(spark):
    data_dir = get_sample_dir("sf0.01")
    assert_columns_match_sql(
        queries.repeated_passages(spark, data_dir), data_dir, REPEATED_PASSAGES
    )
