"""All keys and passwords in these tests are synthetic."""

import hashlib
import random
import re
import string

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from ratoon.llm import queries
from ratoon.llm.secret_scan import (
    find_secrets,
    generate_training_samples,
    redact_secrets,
    train_randomness_model,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    collect_ordered_column,
    get_physical_plan,
    read_sample_rows,
    with_extra_columns,
)
from tests.support import get_sample_dir


@pytest.fixture(scope="module")
def model(spark):
    return train_randomness_model(
        generate_training_samples(
            spark.read.parquet(f"{get_sample_dir('sf0.01')}/documents.parquet")
        )
    )


def known_spans(text):
    assignment_pattern = r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_known_secret_formats_match_regex_reference(spark, model):
    rng = random.Random(1)
    parts = "token PassWord api_key apikey ſecret toKen = : \" ' AKIA ABCD1234 deadbeef0123 x.y 😀 é".split()
    parts += [" ", "\n"]
    texts = ["".join(rng.choices(parts, k=60)) for _ in range(400)] + EDGE_CASE_TEXTS
    texts += [
        "a" * 23,
        "a" * 24,
        "AKIA" + "Z" * 15,
        "AKIA" + "Z" * 16,
        "token=12345",
        "token=123456",
    ]
    texts += ["f" * 100_000, "😀 secret: abcdef " * 10_000]
    spans_per_doc = collect_ordered_column(
        find_secrets(make_corpus(spark, texts), model), "spans"
    )
    assert [
        [span[:3] for span in spans if span.kind != "random"] for spans in spans_per_doc
    ] == list(map(known_spans, texts))


def test_flags_held_out_keys_but_not_identifiers(spark, model):
    rng = random.Random(2)
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_uppercase + "234567",
        "0123456789ABCDEF",
    ]
    keys = [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randint(24, 48)))
        for _ in range(300)
    ]
    identifiers = [
        name
        for obj in (F, spark, spark.range(1), pytest, spark.sparkContext)
        for name in dir(obj)
    ]
    identifiers = [name for name in identifiers if len(name) >= 20]
    flagged = [
        bool(spans)
        for spans in collect_ordered_column(
            find_secrets(make_corpus(spark, keys + identifiers), model), "spans"
        )
    ]
    assert len(identifiers) > 40
    assert sum(flagged[: len(keys)]) >= 0.97 * len(keys)
    assert sum(flagged[len(keys) :]) <= 0.05 * len(identifiers)


def test_randomness_scores_reflect_training_labels(spark):
    rows = [("abab", True), ("aabb", False), (None, True), ("zz", None)] * 50
    trained_model = train_randomness_model(
        spark.createDataFrame(rows, "token string, is_random boolean")
    )
    scores = (
        spark.range(1)
        .select(
            *(trained_model.score(lit(token)) for token in ("ababab", "aaabbb", ""))
        )
        .first()
    )
    assert scores[0] > 0 > scores[1] and scores[2] == 0


def test_redaction_preserves_rows_nulls_and_other_columns(spark, model):
    texts = [
        "use token=" + "ab12" * 8 + " now",
        "key Zq8xV2mK9pLw4RtY7bNc3HdF.",
        None,
        None,
    ]
    redacted = redact_secrets(
        with_extra_columns(
            make_corpus(spark, texts, [1, 2, None, None]), "spans start"
        ),
        model,
    )
    assert [tuple(row)[:2] for row in redacted.collect()] == [
        (1, "use [ASSIGN] now"),
        (2, "key [RANDOM]."),
    ] + [(None, None)] * 2
    assert redacted.columns == ["doc_id", "text", "spans", "start"]
    assert not re.search("Python|Exchange", get_physical_plan(redacted))


def test_training_and_scanning_handle_corpus_without_text(spark):
    for docs in (
        make_corpus(spark, []),
        with_extra_columns(
            make_corpus(spark, [None, ""], [None, None]), "spans draw words"
        ),
    ):
        scanned = find_secrets(
            docs,
            train_randomness_model(generate_training_samples(docs, max_documents=50)),
        )
        assert [row.spans for row in scanned.collect()] == [[]] * docs.count()


def test_sample_report_matches_regex_reference(spark):
    report = (
        queries.secret_report(spark, get_sample_dir("sf0.01"))
        .orderBy("doc_id")
        .collect()
    )
    for row, doc in zip(report, read_sample_rows(), strict=True):
        spans = known_spans(doc["text"])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        assert row.spans == serialized_spans
