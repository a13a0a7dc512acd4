"""Tests for writing, replacing, recovering and expiring snapshots."""

import json
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, date_add, input_file_name, lit, raise_error, when

from ratoon.lake.envelope import wrap
from ratoon.lake.export import export_records, query_lake
from ratoon.lake.records import with_parsed_fields
from ratoon.lake.retention import apply_retention, select_retained_dates
from ratoon.lake.snapshots import SnapshotTable
from tests.support import expected_rows, collect_rows

DAY_1, DAY_2, DAY_3 = (date(2024, 1, day) for day in (1, 2, 3))


@pytest.fixture
def table(lake):
    return lake.table("fieldwork", "farm", "things")


def sizes(table):
    return dict(table.read().groupBy("extract_date").count().collect())


def get_file_mtimes(lake, extract_date):
    partition_dir = Path(
        lake.root, "fieldwork/farm/things", f"extract_date={extract_date}"
    )
    return {file: file.stat().st_mtime_ns for file in partition_dir.glob("*.parquet")}


def test_envelope_preserves_column_order_nulls_and_precision(spark):
    row = {
        "z string": ' "é"\n',
        "`a.b` long": 2**63 - 1,
        "gone int": None,
        "amount decimal(28,2)": Decimal("12345678901234567890.10"),
        "ratio double": float("nan"),
        "day date": date(2023, 1, 2),
        "at timestamp_ntz": datetime(2023, 3, 12, 2, 30, 5, 999_999),
        "instant timestamp": datetime(2023, 1, 2, 3, tzinfo=UTC),
    }
    assert wrap(
        spark.createDataFrame([tuple(row.values())], ", ".join(row))
    ).first().json_field == (
        '{"z":" \\"é\\"\\n","a.b":9223372036854775807,"gone":null,"amount":12345678901234567890.10,"ratio":null,'
        '"day":"2023-01-02T00:00:00.000","at":"2023-03-12T02:30:05.999","instant":"2023-01-02T03:00:00.000Z"}'
    )


def test_envelope_round_trips_through_strict_parser(spark):
    df = spark.createDataFrame(
        [
            (
                -(2**63),
                "",
                Decimal("-0.0001"),
                1e-9,
                True,
                DAY_1,
                datetime(2023, 3, 12, 2, 30),
            ),
            (None,) * 7,
        ],
        "id long, name string, area decimal(18,4), ratio double, sown boolean, day date, at timestamp_ntz",
    )
    assert collect_rows(
        with_parsed_fields(wrap(df), df.schema), *df.columns
    ) == collect_rows(df)


def test_rerun_overwrites_only_its_partition_even_with_empty_input(spark, lake, table):
    assert table.land(spark.range(3), DAY_1) == 3
    original_mtimes = get_file_mtimes(lake, DAY_1)
    table.land(spark.range(4), DAY_2)
    table.land(spark.range(2), DAY_2)
    assert sizes(table) == {DAY_1: 3, DAY_2: 2}
    assert table.land(spark.range(9).where("id < 0"), DAY_2) == 0
    assert sizes(table) == {DAY_1: 3} and table.has_date(DAY_2)
    assert get_file_mtimes(lake, DAY_1) == original_mtimes
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression
        for file in original_mtimes
    } == {"SNAPPY"}


def test_failed_write_leaves_table_unchanged(spark, lake, table):
    table.land(spark.range(2), DAY_1)
    failing_df = spark.range(1000, numPartitions=4).select(
        when(col("id") == 900, raise_error("lost")).alias("id")
    )
    for day in (DAY_1, DAY_2):
        with pytest.raises(Exception, match="lost"):
            table.land(failing_df, day)
    table.recover()
    assert sizes(table) == {DAY_1: 2} and table.dates() == [DAY_1]


def test_task_retry_does_not_duplicate_rows(spark, table):
    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if (
                TaskContext.get().attemptNumber() == 0
                and TaskContext.get().partitionId() == 1
            ):
                raise OSError("executor lost")

    assert (
        table.land(
            spark.range(60_000, numPartitions=3).mapInArrow(
                fail_first_attempt, "id long"
            ),
            DAY_1,
        )
        == 60_000
    )
    assert table.read().count() == table.read().distinct().count() == 60_000


def test_replace_rejects_rows_outside_target_dates(spark, table):
    table.land(spark.range(2), DAY_2)
    envelopes_df = wrap(
        spark.range(2), extract_date=date_add(lit(DAY_1), col("id").cast("int"))
    )
    with pytest.raises(Exception, match="outside the dates"):
        table.replace(envelopes_df, [DAY_1])
    assert sizes(table) == {DAY_2: 2}


def test_each_snapshot_is_read_with_its_original_schema(spark, table):
    table.land(spark.range(1), DAY_1)
    table.land(spark.range(1).withColumn("sown", lit(DAY_3)), DAY_2)
    assert table.read().columns == ["json_field", "extract_date"]
    assert collect_rows(table.source_rows(DAY_1)) == expected_rows((0,))
    assert collect_rows(table.source_rows(DAY_2)) == expected_rows((0, DAY_3))
    with pytest.raises(LookupError):
        table.source_rows(DAY_3)


def test_dropped_table_can_be_reregistered_from_storage(spark, lake, table):
    table.land(spark.range(3), DAY_1)
    spark.sql(f"DROP DATABASE {lake.database} CASCADE")
    assert not table.exists() and not table.has_date(DAY_1)
    (stored_table,) = lake.stored_tables()
    assert stored_table.register() and not stored_table.register()
    assert sizes(table) == {DAY_1: 3}


def test_files_are_not_visible_until_partition_is_published(spark, table):
    table.register()
    wrap(spark.range(3)).write.parquet(str(table.folder_of(DAY_1)))
    assert sizes(table) == {}
    table.publish([DAY_1])
    table.publish([DAY_1])
    assert sizes(table) == {DAY_1: 3}


def test_rejects_table_name_registered_at_another_location(spark, lake, table):
    table.register()
    conflicting_table = lake.table("other_system", "farm", "things")
    with pytest.raises(ValueError, match="already stands for"):
        conflicting_table.land(spark.range(1), DAY_1)
    assert not conflicting_table.location.exists()


def test_retention_policy():
    dates = [
        date(2023, 1, 5),
        date(2023, 12, 29),
        date(2023, 12, 30),
        *(date(2024, 1, day) for day in range(1, 6)),
    ]
    assert select_retained_dates(dates) == [dates[0], dates[2], *dates[-3:]]


def test_retention_handles_interruption_table_recovery_and_new_writes(
    spark, table, monkeypatch
):
    for day in (DAY_1, DAY_2, DAY_3):
        table.land(spark.range(40, numPartitions=4), day)
    retained_rows = collect_rows(table.read().where(col("extract_date") > DAY_1))
    with monkeypatch.context() as patch:
        patch.setattr(SnapshotTable, "switch_to_compacted", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            apply_retention(table, newest=2)
    assert sizes(table) == {DAY_1: 40, DAY_2: 40, DAY_3: 40}

    assert apply_retention(table, newest=2) == ([DAY_2, DAY_3], [DAY_1], [DAY_2, DAY_3])
    assert collect_rows(table.read()) == retained_rows
    spark.sql(f"DROP TABLE {table.qualified_name}")
    assert apply_retention(table, newest=2) == ([DAY_2, DAY_3], [], [])
    assert table.read().select(input_file_name()).distinct().count() == 2

    table.land(spark.range(1), DAY_1)
    table.land(spark.range(2), DAY_2)
    assert sizes(table) == {DAY_1: 1, DAY_2: 2, DAY_3: 40}


def test_export_writes_every_field_as_string_or_null(spark, lake, table, tmp_path):
    table.land(spark.sql("VALUES (7.0, ''), (8.5, NULL) AS t(id, note)"), DAY_1)
    table.land(spark.range(5), DAY_2)
    sql = "SELECT extract_date, id, note FROM farm_things WHERE extract_date = :day; -- one day"
    result_df = query_lake(
        spark,
        lake.database,
        sql,
        {"day": DAY_1},
        {"farm_things": "id bigint, note string"},
    )
    expected = [
        {"extract_date": "2024-01-01", "id": "7", "note": ""},
        {"extract_date": "2024-01-01", "id": None, "note": None},
    ]
    assert collect_rows(export_records(result_df, str(tmp_path))) == expected_rows(
        *(tuple(row.values()) for row in expected)
    )
    lines = sorted(
        line
        for file in tmp_path.glob("records/part-*")
        for line in file.read_text().splitlines()
    )
    assert list(map(json.loads, lines)) == expected
    assert spark.catalog.currentDatabase() == "default"


def test_export_rejects_missing_tables_and_duplicate_columns(spark, lake, tmp_path):
    lake.create_database()
    with pytest.raises(AnalysisException):
        query_lake(spark, lake.database, "SELECT * FROM nowhere")
    with pytest.raises(ValueError, match="duplicate column names"):
        export_records(
            query_lake(spark, lake.database, "SELECT 1 AS id, 2 AS id"), str(tmp_path)
        )
    assert spark.catalog.currentDatabase() == "default"
