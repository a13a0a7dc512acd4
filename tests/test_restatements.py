"""Tests for change detection between report snapshots. The malformed JSON is synthetic."""

import json
from collections import defaultdict
from datetime import date
from decimal import Decimal
from itertools import pairwise

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ratoon.functions.json_digest import object_digest
from ratoon.lake.queries import lake_report_restatement
from tests.support import expected_rows, make_records, collect_rows, write_tables

EQUIVALENT_JSON_GROUPS = [
    ['{"a":7}', ' { "a" : 7.00 } ', '{"a":0.7e1,"b":null}', '{"a":1,"\\u0061":70E-1}'],
    ['{"a":"7"}'],
    ['{"a":70}'],
    ['{"a":-7}'],
    ['{"A":7}'],
    ['{"a":0}', '{"a":-0.0e5}'],
    ['{"a":1}'],
    ['{"a":true}'],
    ['{"a":1e-400}'],
    ['{"a":9007199254740992e0}'],
    ['{"a":9007199254740993e0}', '{"a":9007199254740993}'],
    ["{}", '{"a":null}', '{"a":7,"a":null}'],
    ['{"a":{}}', '{"a":{"b":null}}'],
    ['{"a":[]}'],
    ['{"a":[null]}'],
    ['{"a":[1,{"x":"é/","y":2}]}', '{"a":[1.0,{"y":2,"x":"\\u00e9\\/"}]}'],
    ['{"a":[{"x":"é/","y":2},1]}'],
    ['{"a":"\\ud800"}'],
]
INVALID_JSON_OBJECTS = [
    None,
    "",
    "7",
    '"{}"',
    "[{}]",
    '{"a":7',
    '{"a":7} x',
    "{}{}",
    '{"a":NaN}',
    '{"a":07}',
    "{'a':7}",
]


def test_digests_match_if_and_only_if_objects_are_equivalent(spark):
    json_strings = [
        *INVALID_JSON_OBJECTS,
        *(text for group in EQUIVALENT_JSON_GROUPS for text in group),
    ]
    df = spark.createDataFrame([(text,) for text in json_strings], "text string")
    json_by_digest = defaultdict(list)
    for text, digest in df.select("text", F.hex(object_digest(col("text")))).collect():
        json_by_digest[digest].append(text)
    assert json_by_digest.pop(None) == INVALID_JSON_OBJECTS
    assert list(json_by_digest.values()) == EQUIVALENT_JSON_GROUPS


def test_restatement_compares_consecutive_snapshots_even_if_malformed(spark, tmp_path):
    snapshots = {
        1: ['{"a":1}', '{"a":2}'],
        3: ['{"a":1.0}', '{"a":1}', '{"a":2.0}'],
        4: ['{"a":'],
        5: ['{"a":2}'],
    }
    area_rows = [
        ("areas", f"2024-01-0{day}", text)
        for day, json_strings in snapshots.items()
        for text in json_strings
    ]
    rows = make_records(
        "table_name extract_date json_field",
        *area_rows,
        ("pay", "2024-01-02", '{"a":1}'),
    )
    jan_1, jan_3, jan_4, jan_5 = (date(2024, 1, day) for day in snapshots)
    assert collect_rows(
        lake_report_restatement(spark, write_tables(tmp_path, report_snapshots=rows))
    ) == expected_rows(
        ("areas", jan_3, jan_1, '{"a":1.0}', 1, 2, "recounted"),
        ("areas", jan_4, jan_3, '{"a":1.0}', 2, 0, "removed"),
        ("areas", jan_4, jan_3, '{"a":2.0}', 1, 0, "removed"),
        ("areas", jan_5, jan_4, '{"a":2}', 0, 1, "added"),
    )


def test_restatement_matches_reference_implementation_on_sample_data(spark, untidy):
    tables = defaultdict(lambda: defaultdict(lambda: defaultdict(list)))
    for row in pq.read_table(f"{untidy}/report_snapshots.parquet").to_pylist():
        snapshot = tables[row["table_name"]][row["extract_date"]]
        try:
            fields = json.loads(row["json_field"] or "", parse_float=Decimal)
        except ValueError:
            continue
        if isinstance(fields, dict):
            snapshot[
                frozenset(item for item in fields.items() if item[1] is not None)
            ].append(row["json_field"])
    expected = [
        (
            name,
            day,
            previous_day,
            min(old[fields] + new[fields]),
            len(old[fields]),
            len(new[fields]),
        )
        for name, snapshots in tables.items()
        for (previous_day, old), (day, new) in pairwise(sorted(snapshots.items()))
        for fields in old.keys() | new.keys()
        if len(old[fields]) != len(new[fields])
    ]
    assert expected and collect_rows(
        lake_report_restatement(spark, untidy).drop("change")
    ) == expected_rows(*expected)


def test_restatement_is_empty_without_snapshots(spark, empty):
    assert lake_report_restatement(spark, empty).isEmpty()
