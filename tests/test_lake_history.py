"""Tests for snapshot history queries and the tables built by merging snapshots."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from ratoon.lake import queries
from ratoon.lake.current import CurrentTable
from ratoon.lake.duckdb_sql import SCALAR_FIELDS
from ratoon.lake.keyed import KeyedTable
from ratoon.lake.orders import build_order_schema
from ratoon.lake.records import write_latest_typed
from ratoon.sources.tables import ParquetFolder
from ratoon.storage import Journal
from tests.support import expected_rows, run_duckdb_query, collect_rows, write_tables

D1, D2, D5, D6 = (date(2024, 1, day) for day in (1, 2, 5, 6))

# Order 1 changes only in formatting, order 2 is deleted and reinserted, and order 3 has two versions.
# The malformed records are synthetic.
SNAPSHOTS = {
    D1: ['{"id":1,"status":1}', '{"id":2,"status":1}', '{"id":3,"status":null}'],
    D2: [
        '{"status":1.0,"id":1.0}',
        '{"id":3,"status":0}',
        '{"id":3,"status":2}',
        '{"id":3,"status":2}',
    ],
    D5: [
        '{"id":1,"status":1}',
        '{"id":2,"status":1}',
        '{"id":3,"status":7,"status":"2"}',
    ],
    D6: [None, '{"id":1,"sta', '{"ID":1}'],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    rows = [
        {
            "table_name": "farm_work_order",
            "extract_date": extract_date,
            "json_field": document,
        }
        for extract_date, documents in SNAPSHOTS.items()
        for document in documents
    ]
    return write_tables(tmp_path_factory.mktemp("snapshots"), lake_snapshots=rows)


def test_change_feed(spark, folder):
    assert collect_rows(queries.lake_snapshot_diff(spark, folder)) == expected_rows(
        (D2, 2, D1, "deleted", None),
        (D2, 3, D1, "updated", "status"),
        (D5, 2, D2, "inserted", None),
        (D5, 3, D2, "updated", "status"),
        *((D6, order_id, D5, "deleted", None) for order_id in (1, 2, 3)),
    )


def test_order_history(spark, folder):
    assert collect_rows(
        queries.lake_order_history(spark, folder).drop("team_id")
    ) == expected_rows(
        (1, D1, D6, 1, 1),
        (2, D1, D2, 1, 1),
        (2, D5, D6, 2, 1),
        (3, D1, D2, 1, None),
        (3, D2, D5, 2, 2),
        (3, D5, D6, 3, None),
    )


def test_schema_drift_counts_duplicate_key_once_using_last_value(spark, folder):
    drift_df = (
        queries.lake_schema_drift(spark, folder)
        .where("field <> 'id'")
        .drop("table_name")
    )
    assert collect_rows(drift_df) == expected_rows(
        (D1, "status", 3, 1, "number", "first"),
        (D2, "status", 4, 0, "number", "same"),
        (D5, "status", 3, 0, "number,string", "retyped"),
        (D6, "status", 0, 0, None, "dropped"),
        (D6, "ID", 1, 0, "number", "added"),
    )


def test_latest_snapshot_is_used_even_if_all_rows_are_quarantined(
    spark, folder, tmp_path
):
    snapshots_df = ParquetFolder(spark, folder)["lake_snapshots"]
    typed_df, quarantine_df = write_latest_typed(
        snapshots_df, build_order_schema("status"), str(tmp_path)
    )
    assert typed_df.isEmpty()
    assert collect_rows(quarantine_df, "json_field", "reason") == expected_rows(
        (None, "empty"),
        ('{"id":1,"sta', "not_a_json_object"),
        ('{"ID":1}', "no_whole_number_id"),
    )


def test_current_table_resumes_and_ignores_old_dates(spark, folder, tmp_path):
    snapshots_df = ParquetFolder(spark, folder)["lake_snapshots"]

    def open_table():
        return CurrentTable(spark, str(tmp_path), build_order_schema("status"))

    open_table().catch_up(
        snapshots_df.where(col("extract_date") < D5), in_bulk_before=D5
    )
    assert collect_rows(open_table().read()) == expected_rows(
        (1, 1, D1, D2, False), (2, 1, D1, D1, True), (3, 2, D1, D2, False)
    )
    open_table().catch_up(snapshots_df.where(col("extract_date") < D6))
    open_table().merge(snapshots_df, D2, D2)
    assert collect_rows(open_table().read()) == expected_rows(
        (1, 1, D1, D5, False), (2, 1, D1, D5, False), (3, None, D1, D5, False)
    )
    open_table().catch_up(snapshots_df)
    assert collect_rows(open_table().read(), "is_deleted") == expected_rows(
        *[(True,)] * 3
    )


def test_approx_field_cardinality_is_close_to_exact_count(spark, untidy):
    exact_counts = run_duckdb_query(
        untidy,
        f"""SELECT table_name, field, count(type),
            count(DISTINCT if(type = 'number', value::DOUBLE::VARCHAR, value::VARCHAR)) FILTER (type IS NOT NULL)
        FROM ({SCALAR_FIELDS}) GROUP BY 1, 2""",
    ).fetchall()
    approx_counts = {
        row[:3]: row[3]
        for row in queries.approx_lake_field_cardinality(spark, untidy).collect()
    }
    assert approx_counts == pytest.approx(
        {row[:3]: row[3] for row in exact_counts}, rel=0.05, abs=2
    )


def add_up(rows):
    return rows.groupBy("id").agg(F.sum("n").alias("n"))


def test_small_loads_do_not_rewrite_keyed_table_base_files(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id long, n long", add_up, max_patches=2)
    table.merge("all", spark.range(50_000).withColumn("n", lit(0)))
    base_files = set(table.read().inputFiles())
    for load_index in range(4):
        table.merge(
            f"small_{load_index}",
            spark.range(1, numPartitions=1).withColumn("n", lit(1)),
        )
    assert (
        base_files < set(table.read().inputFiles())
        and len(table.read().inputFiles()) <= len(base_files) + 2
    )
    assert table.read().agg(count("*"), F.max("n")).first() == (50_000, 4)


@pytest.mark.parametrize(
    "limits", [{}, {"max_patches": 2}], ids=["patches", "compacts"]
)
def test_keyed_table_applies_each_load_exactly_once_despite_failed_commit(
    spark, tmp_path, monkeypatch, limits
):
    def open_table():
        return KeyedTable(spark, str(tmp_path), "id long, n long", add_up, **limits)

    assert open_table().read().isEmpty()
    for size in range(1, 6):
        changes_df = spark.range(size).withColumn("n", lit(1))
        if size == 3:
            with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
                patch.setattr(Journal, "append", lambda *_: 1 / 0)
                open_table().merge("load/3", changes_df)
            assert dict(open_table().read().collect()) == {0: 2, 1: 1}
        assert open_table().merge(
            f"load/{size}", changes_df
        ) and not open_table().merge(f"load/{size}", changes_df)
    assert dict(open_table().read().collect()) == {0: 5, 1: 4, 2: 3, 3: 2, 4: 1}
    assert open_table().loads() == [f"load/{size}" for size in range(1, 6)]
    superseded_dirs = open_table().superseded_folders()
    assert superseded_dirs and not any(
        directory in file
        for directory in superseded_dirs
        for file in open_table().read().inputFiles()
    )
