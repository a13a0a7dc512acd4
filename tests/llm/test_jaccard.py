import itertools
import random
from collections import Counter

import pytest

from ratoon.llm import chosen_path, queries
from ratoon.llm.chosen_path import ChosenPathConfig
from ratoon.llm.jaccard import drop_near_duplicates, cluster_near_duplicates
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    random_words,
    read_sample_rows,
    with_extra_columns,
    words_of,
)
from tests.support import collect_rows, get_sample_dir


def brute_force_classes(texts):
    shingles = [
        {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}
        for words in map(words_of, texts)
    ]
    labels, degrees = list(range(len(shingles))), Counter()
    for (left_id, left_set), (right_id, right_set) in itertools.combinations(
        enumerate(shingles), 2
    ):
        if 9 * len(left_set & right_set) >= 4 * (len(left_set) + len(right_set)):
            degrees.update([left_id, right_id])
            new_label, old_label = sorted([labels[left_id], labels[right_id]])
            labels = (
                [new_label if label == old_label else label for label in labels]
                if new_label != old_label
                else labels
            )
    return Counter(
        (doc_id, label, labels.count(label), degrees[doc_id])
        for doc_id, label in enumerate(labels)
    )


def make_near_duplicate_texts(rng):
    """Generate many copies with varying edit counts, a chain of versions, and texts that only share a passage."""
    original = random_words(rng, 200)
    passage = random_words(rng, 60)
    version = random_words(rng, 100)
    texts = [original] * 5 + [passage + random_words(rng, 40) for _ in range(80)]
    for _ in range(160):
        edit_positions = rng.sample(range(200), rng.choice([1, 1, 2, 4, 6]))
        texts.append(
            [word + "x" * (i in edit_positions) for i, word in enumerate(original)]
        )
    for _ in range(25):
        version = version[8:] + random_words(rng, 8)
        texts.append(version)
    rng.shuffle(texts)
    return [" ".join(words) for words in texts] + EDGE_CASE_TEXTS


def test_clusters_and_link_counts_match_brute_force(spark):
    texts = make_near_duplicate_texts(random.Random(13))
    assert collect_rows(
        cluster_near_duplicates(
            make_corpus(spark, texts), ChosenPathConfig(small_bucket=8)
        )
    ) == brute_force_classes(texts)


def test_buckets_exceeding_task_limit_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(chosen_path, "MAX_DEPTH", 3)
    texts = make_near_duplicate_texts(random.Random(14))
    config = ChosenPathConfig(small_bucket=8, task_bucket=30, slice_bytes=80_000)
    assert collect_rows(
        cluster_near_duplicates(make_corpus(spark, texts), config)
    ) == brute_force_classes(texts)


def test_links_pairs_at_threshold_but_not_below(spark):
    rng, texts = random.Random(15), []
    for prefix_length in [84, 83] * 300:
        words = random_words(rng, 104)
        texts += [" ".join(words), " ".join(words[:prefix_length])]
    long_text = " ".join(f"w{i}" for i in range(200_000))
    rows = sorted(
        cluster_near_duplicates(
            make_corpus(
                spark,
                [
                    *texts,
                    long_text,
                    f"{long_text} more",
                    long_text[: len(long_text) // 2],
                ],
            )
        ).collect()
    )
    assert [row.n_links for row in rows] == [1, 1, 0, 0] * 300 + [1, 1, 0]


def test_higher_recall_requires_more_runs():
    assert ChosenPathConfig(threshold=1).runs() == 1
    assert (
        ChosenPathConfig(recall=0.9).runs()
        < ChosenPathConfig().runs()
        < ChosenPathConfig(recall=0.9999).runs()
    )
    with pytest.raises(ValueError):
        ChosenPathConfig(recall=1)


def test_keeps_one_row_per_cluster_with_null_or_duplicate_ids(spark):
    rows = [
        (5, "a"),
        (5, "a"),
        (7, " a"),
        (None, "a"),
        (None, "b"),
        (None, "b "),
        (5, "c"),
        (9, None),
        (8, ""),
    ]
    docs = with_extra_columns(
        make_corpus(spark, [text for _, text in rows], [doc_id for doc_id, _ in rows]),
        "digest document leads",
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(
        (row.doc_id, row.text.strip()) for row in deduplicated_df.collect()
    ) == Counter([(5, "a"), (None, "b"), (5, "c"), (8, "")])
    assert cluster_near_duplicates(make_corpus(spark, [])).count() == 0


def test_sample_report_matches_brute_force(spark):
    expected = brute_force_classes([doc["text"] for doc in read_sample_rows()])
    assert (
        collect_rows(queries.near_duplicate_classes(spark, get_sample_dir("sf0.01")))
        == expected
    )
