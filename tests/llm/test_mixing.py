import random
from collections import Counter, defaultdict

import pytest

from ratoon.llm import queries
from ratoon.llm.mixing import cycled_weights, allocate_budget, mix_sources, plan_mix
from tests.llm.support import (
    make_corpus,
    get_physical_plan,
    read_sample_rows,
    with_extra_columns,
    words_of,
)
from tests.support import collect_rows, get_sample_dir


def water_fill(sizes, weights, budget, max_epochs=3):
    capped = {}
    while True:
        unit_share = (budget - sum(capped.values())) / sum(
            weights[name] for name in sizes if name not in capped
        )
        targets = {name: unit_share * weights[name] for name in sizes} | capped
        newly_capped = {
            name: max_epochs * sizes[name]
            for name in sizes
            if targets[name] > max_epochs * sizes[name]
        }
        if not newly_capped:
            return targets
        capped |= newly_capped


def test_redistributes_budget_until_no_source_exceeds_its_cap(spark):
    rows = [
        ("tiny", 10, 5.0),
        ("small", 150, 3.0),
        ("large", 840, 1.0),
        ("empty", 0, 9.0),
        ("unwanted", 50, 0.0),
    ]
    sources = spark.createDataFrame(
        rows, "source string, source_size long, weight double"
    )
    assert [row.target for row in allocate_budget(sources, 1000, 3).collect()] == [
        30,
        450,
        520,
        0,
        0,
    ]
    assert [row.target for row in allocate_budget(sources, 10**6, 3).collect()] == [
        30,
        450,
        2520,
        0,
        0,
    ]


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    names = ["", "B", "a", "src10", "src2", "～", "😀", None]
    weights = cycled_weights(make_corpus(spark, ["x"] * 16, source=names[::-1] * 2))
    assert dict(weights.collect()) == dict(zip(names, [1, 2, 3] * 3))


def test_mix_depends_on_seed_but_not_partitioning(spark):
    rng = random.Random(11)
    docs = make_corpus(
        spark,
        ["w " * rng.randint(1, 20) for _ in range(600)],
        source=["a", "a", "b"] * 200,
    )
    mix = collect_rows(mix_sources(docs, {"a": 1, "b": 3}))
    assert collect_rows(mix_sources(docs.repartition(3), {"a": 1, "b": 3})) == mix
    assert collect_rows(mix_sources(docs, {"a": 1, "b": 3}, seed=1)) != mix
    assert {(source, copies) for (_, _, source), copies in mix.items()} == {
        ("a", 1),
        ("b", 2),
        ("b", 3),
    }


def test_handles_nulls_duplicates_long_texts_column_collisions_and_empty_input(spark):
    texts = ["a b", "a b", None, "c d e f", "w " * 200_000]
    sources = ["x", "x", "blank", None, "unweighted"]
    docs = with_extra_columns(
        make_corpus(spark, texts, [1, 1, 2, None, 3], source=sources),
        "size copies document draw col",
    )
    plan = plan_mix(docs, {"x": 2, None: 1, "blank": 1}, budget=12)
    assert collect_rows(
        plan, "document.doc_id", "size", "source_size", "target", "copies"
    ) == Counter(
        [
            (1, 2, 4, 8, 2),
            (1, 2, 4, 8, 2),
            (2, 0, 0, 0, 0),
            (None, 4, 4, 4, 1),
            (3, 200_000, 200_000, 0, 0),
        ]
    )
    assert plan.select("document.*").columns == docs.columns
    empty_docs = make_corpus(spark, [], source=[])
    assert mix_sources(empty_docs, cycled_weights(empty_docs)).count() == 0


def test_sample_report_is_within_half_a_document_of_each_target(spark):
    report = queries.source_mix(spark, get_sample_dir("sf0.01"))
    sizes = Counter()
    rows_by_source = defaultdict(list)
    for row, doc in zip(sorted(report.collect()), read_sample_rows(), strict=True):
        assert row.size == len(words_of(doc["text"])) and row.taken <= 3 * row.size
        sizes[row.source] += row.size
        rows_by_source[row.source].append(row)
    targets = water_fill(
        sizes, {name: 1 + i % 3 for i, name in enumerate(sorted(sizes))}, sizes.total()
    )
    for name, rows in rows_by_source.items():
        assert all(
            row.source_size == sizes[name]
            and row.target == pytest.approx(targets[name])
            for row in rows
        )
        assert (
            abs(sum(row.taken for row in rows) - targets[name])
            <= max(row.size for row in rows) / 2
        )
    assert "Python" not in get_physical_plan(report)
