import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from ratoon.llm import queries
from ratoon.llm.duckdb_sql import QUALITY_MEASURES
from ratoon.llm.quality import (
    filter_documents,
    fit_beta_prior,
    extract_host,
    evaluate_documents,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_match_sql,
    make_corpus,
    collect_ordered_column,
    random_words,
    read_sample_rows,
    with_extra_columns,
)
from tests.support import collect_rows, get_sample_dir


def test_quality_metrics_match_sql_on_edge_case_texts(spark, tmp_path):
    rng = random.Random(16)
    texts = [
        "".join(rng.choices(["a ", "a ", "a ", "é#\n", "\r\n", "\n"], k=80))
        for _ in range(200)
    ] + EDGE_CASE_TEXTS
    make_corpus(spark, texts, source=["s"] * len(texts)).toPandas().to_parquet(
        tmp_path / "documents.parquet"
    )
    assert_columns_match_sql(
        queries.quality_verdicts(spark, str(tmp_path)), str(tmp_path), QUALITY_MEASURES
    )


def test_quality_rules_enforce_thresholds(spark):
    words = random_words(random.Random(17), 100)
    cases = [
        (words[:20], []),
        (words[:19], ["too_short"]),
        (words[:85] + words[:15], []),
        (words[:84] + words[:15], ["repeated_words"]),
        (words + ["\nmenu"] * 9, ["repeated_lines"]),
        ([f"{word}#" for word in words], ["symbols"]),
        ([word.upper() for word in words], ["capitals"]),
        ([word * 9 for word in words], ["word_length"]),
        (
            [f"w{index}" for index in range(300_000)] + ["again"] * 300_000,
            ["repeated_words"],
        ),
    ]
    docs = make_corpus(
        spark, [" ".join(words) for words, _ in cases], source=[None] * len(cases)
    )
    assert collect_ordered_column(evaluate_documents(docs), "broken_rules") == [
        rules for _, rules in cases
    ]


def test_fit_beta_prior_recovers_parameters_from_simulated_hosts(spark):
    rng, host_stats = random.Random(18), []
    for _ in range(3000):
        failure_rate, doc_count = rng.betavariate(2, 8), rng.randint(1, 60)
        host_stats.append(
            (doc_count, sum(rng.random() < failure_rate for _ in range(doc_count)))
        )
    prior = fit_beta_prior(
        spark.createDataFrame(host_stats, "documents long, failures long")
    )
    assert prior == pytest.approx((2, 8), rel=0.15)


def test_filters_documents_by_host_quality_without_penalizing_small_hosts(spark):
    words = random_words(random.Random(19), 50)
    texts = {
        "clean": " ".join(words),
        "borderline": " ".join(words) + " " + "#" * 9,
        "junk": "buy",
    }
    junk_counts = {"spam": 200, "mixed": 6, "small": 2, None: 200} | {
        f"good{index}": 0 for index in range(9)
    }
    rows = [
        (host, kind)
        for host, count in junk_counts.items()
        for kind in ["clean", "borderline"] + ["junk"] * count
    ]
    rows += [(f"good{index}", "clean") for index in range(9)] * 100
    hosts, kinds = map(list, zip(*rows))
    docs = make_corpus(
        spark,
        [texts[kind] for kind in kinds],
        [None] * len(rows),
        source=hosts,
        kind=kinds,
    )
    docs = with_extra_columns(docs, "host kept n_words document documents")
    filtered = filter_documents(docs)
    assert filtered.columns == docs.columns
    expected_dropped = {
        ("spam", "clean"),
        ("spam", "borderline"),
        ("mixed", "borderline"),
    }
    assert collect_rows(filtered, "source", "kind") == Counter(
        row for row in rows if row[1] != "junk" and row not in expected_dropped
    )


def test_extracts_hosts_from_urls_and_handles_empty_input(spark):
    urls = [
        "https://WWW.Example.org/a?b",
        "http://m.blog.example.org:80",
        "https://m.example",
        "not a url",
        None,
    ]
    assert spark.range(1).select(*(extract_host(lit(url)) for url in urls)).first() == (
        *("example.org", "blog.example.org", "m.example"),
        *(None, None),
    )
    assert (
        evaluate_documents(make_corpus(spark, [], url=[]), extract_host("url")).count()
        == 0
    )


def test_sample_report_agrees_with_sql_and_labels(spark):
    data_dir = get_sample_dir("sf0.01")
    report = queries.quality_verdicts(spark, data_dir)
    assert_columns_match_sql(report, data_dir, QUALITY_MEASURES)
    labels = {row["doc_id"]: row["quality"] for row in read_sample_rows("labels")}
    rows = report.collect()
    assert not any(row.kept for row in rows if row.base_failed)
    confusion_matrix = Counter(
        (labels[row.doc_id], row.kept)
        for row in rows
        if row.doc_id in labels and not row.base_failed
    )
    assert confusion_matrix[1, True] > 0.97 * (
        confusion_matrix[1, True] + confusion_matrix[1, False]
    )
    assert confusion_matrix[0, False] > confusion_matrix[0, True]
