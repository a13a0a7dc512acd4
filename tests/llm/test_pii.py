"""All addresses and numbers in these tests are synthetic or published examples."""

import hashlib
import random
import re

from ratoon.llm import queries
from ratoon.llm.pii import find_pii, redact_pii
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    collect_ordered_column,
    get_physical_plan,
    read_sample_rows,
    with_extra_columns,
)
from tests.support import get_sample_dir


def extract_digits(text):
    return [int(character) for character in re.findall("[0-9]", text)]


def is_luhn_valid(text):
    return (
        sum(
            sum(divmod(digit * (1 + index % 2), 10))
            for index, digit in enumerate(extract_digits(text)[::-1])
        )
        % 10
        == 0
    )


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda text: 14 <= len(extract_digits(text)) <= 19 and is_luhn_valid(text),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}


def certain_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_base_pii_spans_match_regex_reference(spark):
    rng = random.Random(3)
    parts = "a b.c @ @x.org _ . . - + +1 ( ) 0 25 255 256 1.2 00000000001 4111 4111111111111111 😀 é ٣".split() + [
        " "
    ]
    texts = (
        ["".join(rng.choices(parts, k=40)) for _ in range(1500)]
        + EDGE_CASE_TEXTS
        + ["a@b.c_d@e.f", "1.2.3.4.5.6.7.8"]
    )
    spans_per_doc = collect_ordered_column(find_pii(make_corpus(spark, texts)), "spans")
    assert [
        [span[:3] for span in spans if span.kind in PII_RULES]
        for spans in spans_per_doc
    ] == list(map(certain_spans, texts))
    assert {span.kind for spans in spans_per_doc for span in spans} >= set(PII_RULES)


def test_redaction_uses_checksums_and_context(spark):
    cases = {
        "pay GB82 WEST 1234 5698 7654 32 today": "pay [IBAN] today",
        "pay GB83WEST12345698765432 today": None,
        "4111 1111 1111 1111 or 4111 1111 1111 1112": "[CARD] or 4111 1111 1111 1112",
        "10.0.0.1 4111111111111111": "[IP] [PAYMENT]",
        "Call (202) 555-0143": "Call [LOCAL_PHONE]",
        "sizes 202 555 0143": None,
        "has 123-45-6789": "has [SSN]",
        "invoice 123-45-6789": None,
        "ssn 000-45-6789": None,
        "from 2001:db8::8a2e:370:7334 at 12:30:45": "from [IPV6] at 12:30:45",
        "﻿😀 ann@example.org﻿𝒳 +1 (202) 555-0143": "﻿😀 [EMAIL]﻿𝒳 [PHONE]",
        "root@10.0.0.1!": "[EMAIL]!",
        "7" * 200_000 + " " + "x" * 200_000 + " @": None,
        "é a@b.c" * 20_000: "é [EMAIL]" * 20_000,
        "a@" + "b." * 100_000 + "c": "[EMAIL]",
    }
    assert collect_ordered_column(
        redact_pii(make_corpus(spark, list(cases))), "text"
    ) == [redacted or original for original, redacted in cases.items()]


def test_context_keywords_adjust_confidence_score(spark):
    spans_per_doc = collect_ordered_column(
        find_pii(
            make_corpus(spark, ["host 1.2.3.4", "see 1.2.3.4", "version 1.2.3.4"])
        ),
        "spans",
    )
    assert [spans[0].score for spans in spans_per_doc] == [0.95, 0.6, 0.25]


def test_handles_nulls_duplicates_column_collisions_and_empty_input(spark):
    docs = with_extra_columns(
        make_corpus(spark, [None, "", "a@b.c", "a@b.c"], [None, 1, 2, 2]), "spans kind"
    )
    redacted = redact_pii(docs)
    assert [tuple(row) for row in redacted.collect()] == [
        (doc_id, text, "spans", "kind")
        for doc_id, text in [(None, None), (1, ""), (2, "[EMAIL]"), (2, "[EMAIL]")]
    ]
    assert [len(row.spans) for row in find_pii(docs).collect()] == [0, 0, 1, 1]
    assert find_pii(make_corpus(spark, [])).count() == 0


def test_sample_report_matches_regex_reference(spark):
    report = queries.pii_report(spark, get_sample_dir("sf0.01"))
    assert not re.search("Python|Exchange", get_physical_plan(report))
    for row, doc in zip(sorted(report.collect()), read_sample_rows(), strict=True):
        spans = certain_spans(doc["text"])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in PII_RULES
        )
