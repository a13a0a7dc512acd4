"""Tests for manifests, extract date labels, job restarts and backfills."""

import json
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pytest

from ratoon.farm.reports import work_order_completion
from ratoon.plans.backfill import backfill_payroll
from ratoon.plans.labels import Cadence, JobProgress
from ratoon.plans.landing import land_manifest
from ratoon.plans.manifest import ManifestError, read_manifest
from ratoon.sources.tables import ParquetFolder
from tests.support import (
    expected_rows,
    make_records,
    collect_rows,
    write_rows,
    write_tables,
)

DAY = date(2024, 1, 14)
EVENING = datetime(2024, 1, 14, 18, 30)
ORDERS = {"group": "farm", "name": "orders", "table": "work_orders"}
CELL_ENTRIES_CONFIG = {"group": "farm", "name": "lines", "table": "cell_entries"}


@pytest.fixture
def manifest_of(lake, tmp_path):
    write_rows(
        tmp_path / "data/work_orders.parquet", "work_orders", [{"id": 1}, {"id": 2}]
    )

    def write_manifest(*items, **overrides):
        source = {"parquet": str(tmp_path / "data")}
        manifest = {
            "system": "fieldwork",
            "cadence": "daily",
            "lake": {"root": lake.root, "database": lake.database},
            "connections": [
                {"name": "farm", "source": source, "items": [item]} for item in items
            ],
        }
        (tmp_path / "job.json").write_text(json.dumps(manifest | overrides))
        return str(tmp_path / "job.json")

    return write_manifest


@pytest.mark.parametrize(
    ("items", "differences", "complaint"),
    [
        (
            [ORDERS, CELL_ENTRIES_CONFIG | {"name": "ORDERS"}],
            {},
            "several items land in farm_orders",
        ),
        (
            [
                ORDERS | {"group": "a_b", "name": "c"},
                CELL_ENTRIES_CONFIG | {"group": "a", "name": "b_c"},
            ],
            {},
            "several items",
        ),
        ([{"group": "farm", "table": "work_orders"}], {}, "lacks name"),
        ([{"group": "farm", "name": "orders"}], {}, "exactly one of"),
        ([ORDERS | {"report": "entry_progress"}], {}, "exactly one of"),
        ([ORDERS | {"name": "../up"}], {}, "only letters"),
        ([ORDERS | {"tabel": "x"}], {}, "unknown fields: tabel"),
        ([{"group": "r", "name": "x", "report": "nothing"}], {}, "unknown report"),
        (
            [
                {
                    "group": "r",
                    "name": "x",
                    "report": "top_overruns",
                    "options": {"n": 1},
                }
            ],
            {},
            "options of report",
        ),
        ([{"group": "r", "name": "x", "sql_file": "absent.sql"}], {}, "no SQL file"),
        ([ORDERS], {"cadence": "hourly"}, "unknown cadence"),
        ([ORDERS], {"system": "${SYSTEM}"}, "needs the variable SYSTEM"),
        ([], {}, "lacks connections"),
    ],
)
def test_invalid_manifest_is_rejected_before_any_write(
    spark, lake, manifest_of, items, differences, complaint
):
    with pytest.raises(ManifestError, match=complaint):
        land_manifest(spark, manifest_of(*items, **differences), EVENING, DAY)
    assert not Path(lake.root).exists()


def test_cadence_derives_extract_date_from_run_time():
    assert Cadence.DAILY.label_at(datetime(2023, 12, 31, 16, 59)) == date(2023, 12, 31)
    assert Cadence.DAILY.label_at(datetime(2023, 12, 31, 17)) == date(2024, 1, 1)
    assert Cadence.MONTHLY.label_at(
        datetime(2024, 1, 1, 6, tzinfo=timezone(timedelta(hours=7)))
    ) == date(2023, 12, 1)


def test_restart_completes_same_extract_date_before_advancing_checkpoint(
    spark, manifest_of, tmp_path
):
    path = manifest_of(ORDERS, CELL_ENTRIES_CONFIG)
    with pytest.raises(ValueError, match="needs a date"):
        land_manifest(spark, path, EVENING)
    checkpoint = read_manifest(spark, path).saved_label
    checkpoint.save(JobProgress(DAY))
    with pytest.raises(ExceptionGroup, match="could not land farm_lines"):
        land_manifest(spark, path, EVENING)
    assert checkpoint.load() == JobProgress(DAY, begun_on=DAY, landed={"farm_orders"})

    write_rows(tmp_path / "data/cell_entries.parquet", "cell_entries", [{"id": 1}])
    resumed_run = land_manifest(spark, path, EVENING)
    assert (resumed_run.extract_date, resumed_run.row_counts) == (
        DAY,
        {"farm_lines": 1},
    )
    assert [table.read(DAY).count() for table in resumed_run.tables] == [2, 1]
    assert checkpoint.load() == JobProgress(date(2024, 1, 15))

    next_run = land_manifest(spark, path, EVENING + timedelta(days=1))
    assert (next_run.extract_date, next_run.row_counts) == (
        date(2024, 1, 15),
        {"farm_orders": 2, "farm_lines": 1},
    )


def test_late_restart_uses_period_of_failed_run(spark, manifest_of, tmp_path):
    path = manifest_of(
        {"group": "report", "name": "due", "sql_file": "due.sql"}, cadence="monthly"
    )
    (tmp_path / "due.sql").write_text("SELECT :period AS period FROM cell_entries")
    december = date(2023, 12, 1)
    read_manifest(spark, path).saved_label.save(JobProgress(december))
    with pytest.raises(ExceptionGroup):
        land_manifest(spark, path, datetime(2024, 1, 31))
    write_rows(tmp_path / "data/cell_entries.parquet", "cell_entries", [{"id": 1}])
    (table,) = land_manifest(spark, path, datetime(2024, 2, 1)).tables
    assert collect_rows(table.source_rows(december)) == expected_rows(("2023-12",))


def test_writes_one_partition_per_day_regardless_of_run_time_or_reruns(
    spark, manifest_of
):
    path = manifest_of(ORDERS)
    morning = datetime(2024, 1, 14, 1)
    land_manifest(spark, path, morning, DAY)
    runs = [
        land_manifest(spark, path, morning + timedelta(days=days)) for days in (1, 1, 2)
    ]
    assert [run.extract_date.day for run in runs] == [15, 15, 16]
    assert [extract_date.day for extract_date in runs[-1].tables[0].dates()] == [
        14,
        15,
        16,
    ]


def test_rerun_of_past_month_uses_requested_period(spark, manifest_of, tmp_path):
    path = manifest_of(
        {"group": "report", "name": "due", "sql_file": "due.sql"}, cadence="monthly"
    )
    (tmp_path / "due.sql").write_text("SELECT :period AS period")
    (table,) = land_manifest(spark, path, EVENING, date(2023, 6, 1)).tables
    assert collect_rows(table.source_rows(date(2023, 6, 1))) == expected_rows(
        ("2023-06",)
    )


def test_table_item_can_specify_source_schema(spark, manifest_of, tmp_path):
    write_rows(
        tmp_path / "data/archive/work_orders.parquet", "work_orders", [{"id": 9}]
    )
    path = manifest_of(ORDERS, ORDERS | {"group": "archive", "schema": "archive"})
    assert land_manifest(spark, path, EVENING, DAY).row_counts == {
        "farm_orders": 2,
        "archive_orders": 1,
    }


def test_rerun_of_earlier_date_does_not_advance_checkpoint(spark, manifest_of):
    path = manifest_of(ORDERS)
    assert land_manifest(spark, path, EVENING, DAY).next_label == date(2024, 1, 15)
    assert land_manifest(
        spark, path, EVENING + timedelta(days=3), DAY
    ).next_label == date(2024, 1, 15)


def test_sql_file_binds_parameters_and_failed_query_preserves_snapshot(
    spark, manifest_of, tmp_path
):
    path = manifest_of(
        {
            "group": "report",
            "name": "some",
            "sql_file": "some.sql",
            "options": {"least": 2},
        }
    )
    (tmp_path / "some.sql").write_text(
        "WITH o AS (SELECT * FROM work_orders) SELECT id, :period AS p, '{;}' AS odd FROM o WHERE id >= :least;\n-- end"
    )
    (table,) = land_manifest(spark, path, EVENING, DAY).tables
    (tmp_path / "some.sql").write_text("SELECT 1 / (id - id) AS x FROM work_orders")
    with pytest.raises(ExceptionGroup):
        land_manifest(spark, path, EVENING, DAY)
    assert collect_rows(table.source_rows(DAY)) == expected_rows((2, "2023-12", "{;}"))
    assert not spark.catalog.tableExists("work_orders")


def test_backfill_overwrites_exactly_the_partitions_in_range(spark, lake, tmp_path):
    items = make_records(
        "id periode", (1, "2023-10"), (2, "2023-12"), (3, "2023-12"), (4, "2024-01")
    )
    tables = ParquetFolder(
        spark, write_tables(tmp_path / "data", payroll_data_items=items)
    )
    table = lake.table("people", "payroll", "history")
    for month in (10, 11):
        table.land(spark.range(5), date(2023, month, 1))
    assert backfill_payroll(tables, table, "2023-11", "2023-12") == 2
    assert dict(table.read().groupBy("extract_date").count().collect()) == {
        date(2023, 10, 1): 5,
        date(2023, 12, 1): 2,
    }
    assert [extract_date.month for extract_date in table.dates()] == [10, 11, 12]
    assert collect_rows(
        table.source_rows(date(2023, 12, 1)), "periode"
    ) == expected_rows(("2023-12",), ("2023-12",))
