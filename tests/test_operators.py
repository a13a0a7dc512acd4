"""Compare each operator with a brute-force implementation on random rows with a hot key, nulls and ties."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col

from ratoon.operators.components import connected_components
from ratoon.operators.intervals import overlapping_pairs
from ratoon.operators.joins import PairDetails, join_as_of, join_groups, salted_join
from ratoon.operators.repeats import repeat_rows
from ratoon.operators.running import exact_quantiles, running_total, stratified_sample
from ratoon.operators.trees import subtree_totals, find_roots
from tests.support import collect_rows, settings


@pytest.fixture
def chance():
    return random.Random(11)


def random_skewed_key(chance):
    return chance.choice([1, 1, 1, None, chance.randrange(2, 30)])


def test_salted_join_matches_unsalted_join(spark, chance):
    left_rows = [(random_skewed_key(chance), i) for i in range(400)]
    right_rows = [(random_skewed_key(chance), i % 5) for i in range(30)]
    joined_df = salted_join(
        spark.createDataFrame(left_rows, "key long, row long"),
        spark.createDataFrame(right_rows, "key long, partner long"),
        ["key"],
        pairs_per_block=7,
    )
    expected = [
        (key, left, right)
        for key, left in left_rows
        for right_key, right in right_rows
        if key and key == right_key
    ]
    assert collect_rows(joined_df) == Counter(expected)


def test_salted_join_matches_details_across_blocks_with_nulls_duplicates_and_mixed_types(
    spark, chance
):
    def make_random_df(num_rows, schema):
        keys = [0, 0, 0, 0, 1, 2, 3, None]
        values = [*range(9), None]
        rows = [
            (chance.choice(keys), *chance.choices(values, k=schema.count(",")))
            for _ in range(num_rows)
        ]
        return spark.createDataFrame(rows, schema)

    left_df = make_random_df(60, "key long, entry long, code long")
    right_df = make_random_df(40, "key int, cell long, planned long")
    details_df = make_random_df(150, "key int, entry int, cell int, area long")
    joined_df = salted_join(
        left_df,
        right_df,
        ["key"],
        details=PairDetails(details_df, "entry", "cell"),
        pairs_per_block=50,
    )
    expected_df = left_df.join(right_df, "key").join(
        details_df, ["key", "entry", "cell"], "left"
    )
    assert collect_rows(joined_df) == collect_rows(
        expected_df, *joined_df.columns
    ) and sorted(joined_df.columns) == sorted(expected_df.columns)


def test_join_groups_is_null_safe(spark):
    df = spark.sql("VALUES (1, 5), (NULL, 6), (NULL, 7) AS t(key, value)")
    joined_df = join_groups(
        df, df.groupBy("key").agg(F.sum("value").alias("total")), ["key"]
    )
    assert collect_rows(joined_df) == Counter([(1, 5, 5), (None, 6, 13), (None, 7, 13)])


def test_as_of_join_uses_latest_version_even_if_null(spark, chance):
    days = [date(2024, 1, day) for day in range(1, 15)]
    versions = {
        (chance.randrange(6), chance.choice(days)): chance.choice([None, 1, 2])
        for _ in range(25)
    }
    rows = [
        (random_skewed_key(chance), chance.choice([None, *days])) for _ in range(200)
    ]
    joined_df = join_as_of(
        spark.createDataFrame(rows, "key long, day date"),
        spark.createDataFrame(
            [(*version_key, value) for version_key, value in versions.items()],
            "key long, since date, value int",
        ),
        "key",
        day="day",
        valid_from="since",
    )

    def lookup_as_of(key, day):
        valid_from = max(
            (
                start
                for other_key, start in versions
                if other_key == key and day and start <= day
            ),
            default=None,
        )
        return key, day, valid_from, versions.get((key, valid_from))

    assert collect_rows(joined_df) == Counter(lookup_as_of(*row) for row in rows)


def test_running_total_accumulates_across_range_partitions(spark, chance):
    rows = [
        (random_skewed_key(chance), number, chance.choice([None, -3, 1, 8]))
        for number in range(500)
    ]
    totals, expected = Counter(), []
    for key, number, value in rows:
        totals[key] += value or 0
        expected.append((key, number, value, totals[key]))
    unordered_df = spark.createDataFrame(
        chance.sample(rows, len(rows)), "key long, number long, value long"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert collect_rows(
            running_total(unordered_df, ["key"], [asc("number")], "value", "total")
        ) == Counter(expected)


def test_quantiles_are_exact_across_buckets(spark, chance):
    rows = [
        (random_skewed_key(chance), chance.choice([None, 5, chance.randrange(-60, 60)]))
        for _ in range(700)
    ]
    quantiles = {"median": Fraction(1, 2), "p90": Fraction(9, 10), "most": Fraction(1)}
    groups = defaultdict(list)
    for key, value in rows:
        if value is not None:
            groups[key].append(value)
    expected = Counter(
        (
            key,
            *(
                sorted(values)[math.ceil(quantile * len(values)) - 1]
                for quantile in quantiles.values()
            ),
        )
        for key, values in groups.items()
    )
    df = spark.createDataFrame(rows, "key long, value long")
    assert (
        collect_rows(exact_quantiles(df, ["key"], "value", quantiles, band_width=7))
        == expected
    )


def test_stratified_sample_has_exact_sizes_is_unbiased_and_ignores_row_order(
    spark, chance
):
    rows = [(random_skewed_key(chance), row_id) for row_id in range(10_000)]

    def draw_sample(input_rows, seed=0):
        df = spark.createDataFrame(input_rows, "key long, id long")
        return collect_rows(
            stratified_sample(df, ["key"], Fraction(1, 20), identity="id", seed=seed)
        )

    sample = draw_sample(rows)
    stratum_sizes = Counter(key for key, _ in rows)
    assert set(sample.values()) == {1} and {row[:2] for row in sample} <= set(rows)
    assert Counter((key, size) for key, _, size in sample) == {
        item: math.ceil(item[1] / 20) for item in stratum_sizes.items()
    }
    assert 0.42 < sum(row_id >= 5000 for _, row_id, _ in sample) / len(sample) < 0.58
    assert draw_sample(rows[::-1]) == sample != draw_sample(rows, seed=1)


def test_overlapping_pairs_handles_intervals_from_microseconds_to_centuries(
    spark, chance
):
    durations = [
        timedelta(hours=hours) for hours in (-1, 0, 1, 2, 9, 400, 2_000_000)
    ] + [timedelta(microseconds=3)]
    intervals = []
    for interval_id in range(250):
        start = datetime(1969, 12, 25) + timedelta(hours=chance.randrange(400))
        intervals.append(
            (
                random_skewed_key(chance),
                interval_id,
                start,
                start + chance.choice(durations),
            )
        )
    expected = Counter(
        (a[0], a[1], b[1], max(a[2], b[2]), min(a[3], b[3]))
        for a, b in combinations(intervals, 2)
        if a[0] and a[0] == b[0] and max(a[2], b[2]) < min(a[3], b[3])
    )
    df = spark.createDataFrame(
        intervals, "key long, id long, start timestamp_ntz, end timestamp_ntz"
    )
    assert collect_rows(overlapping_pairs(df, ["key"])) == expected


def test_connected_components_on_long_chain_star_and_random_edges(spark, chance):
    chain = chance.sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((150, leaf) for leaf in range(100, 200)),
        (300, 300),
    ]
    edges += [
        (chance.randrange(400, 500), chance.randrange(400, 500)) for _ in range(60)
    ]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    expected = Counter(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
    assert (
        collect_rows(
            connected_components(spark.createDataFrame(edges * 2, "a long, b long"))
        )
        == expected
    )


@pytest.fixture
def parents(chance):
    """Return a node-to-parent map with a deep chain, cycles of several lengths and random descendants of both."""
    parent_by_node = {0: None, **{node: node - 1 for node in range(1, 40)}}
    for first_id, length in ((100, 1), (200, 2), (300, 8), (400, 19)):
        cycle = chance.sample(range(first_id, first_id + length), length)
        parent_by_node |= dict(zip(cycle, cycle[1:] + cycle[:1], strict=True))
    for node in range(-1, -150, -1):
        parent_by_node[node] = chance.choice(list(parent_by_node))
    return parent_by_node


def get_ancestor_path(node, parents):
    path = []
    while node is not None and node not in path:
        path.append(node)
        node = parents[node]
    return path


def test_find_roots_returns_root_and_depth(spark, parents):
    paths = {node: get_ancestor_path(node, parents) for node in parents}
    expected = Counter(
        (
            (node, path[-1], len(path) - 1)
            if parents[path[-1]] is None
            else (node, None, None)
        )
        for node, path in paths.items()
    )
    assert (
        collect_rows(
            find_roots(
                spark.createDataFrame(parents.items(), "id long, parent_id long")
            )
        )
        == expected
    )


def test_subtree_totals_count_each_node_once_in_cycles(spark, parents, chance):
    nodes = [
        (node, parent, chance.randrange(-5, 100)) for node, parent in parents.items()
    ]
    expected = defaultdict(int)
    for node, _, weight in nodes:
        for ancestor in get_ancestor_path(node, parents):
            expected[ancestor] += weight
    df = spark.createDataFrame(nodes, "id long, parent_id long, weight long")
    assert collect_rows(subtree_totals(df, ["weight"])) == Counter(expected.items())


def test_repeat_rows_produces_exact_counts_across_batches(spark):
    counts = [None, -1, 0, 1, 2, 3, 4, 6, 7, 7]
    df = spark.createDataFrame([(count,) for count in counts], "times long")
    expected = Counter((count,) for count in counts for _ in range(count or 0))
    assert collect_rows(repeat_rows(df, col("times"), at_once=3)) == expected
