"""Tests for snapshot control totals, covering both the text-search path and the JSON-parsing path."""

from datetime import date
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql.functions import col

from ratoon.plans.control_totals import area_totals, field_totals
from tests.support import expected_rows, get_executed_plan, collect_rows

DAY_1, DAY_2, DAY_3, DAY_4, DAY_5 = DAYS = [date(2024, 1, day) for day in range(1, 6)]


@pytest.fixture
def table(lake):
    return lake.table("fieldwork", "farm", "things")


@pytest.mark.parametrize("totals", [area_totals, field_totals])
def test_flat_snapshot_totals_skip_json_parsing(spark, table, totals):
    table.land(
        spark.range(3).withColumn("total_area", col("id").cast("decimal(18,4)")), DAY_1
    )
    assert "from_json" not in get_executed_plan(totals([table], [DAY_1]))


def test_json_fragments_in_string_values_are_not_counted(spark, table):
    # Synthetic JSON fragments to embed in string values.
    fragments = ["", '"', "\\", ":null", ",", "}", "\n", " é", '"entry_area":9,']
    notes = [None, *map("".join, product(fragments, repeat=3))]
    area = Decimal("-12345678901234567.8901")
    rows = [(note, amount, note) for note in notes for amount in (None, area)]
    table.land(
        spark.createDataFrame(
            rows, "note string, entry_area decimal(28,4), old_entry_area string"
        ),
        DAY_1,
    )
    expected = len(rows), sum(row.count(None) for row in rows), area * len(notes)
    assert collect_rows(
        field_totals([table], [DAY_1]), "row_count", "null_values", "total"
    ) == expected_rows(expected)


def test_each_partition_is_read_with_its_own_schema(spark, table):
    table.land(
        spark.sql("SELECT CAST(NULL AS INT) AS total_area, 1.5e10 AS entry_area"), DAY_1
    )
    table.land(
        spark.sql(
            "SELECT 2 AS total_area, named_struct('total_area', 7, 'x', NULL) AS part"
        ),
        DAY_2,
    )
    table.land(spark.sql("SELECT '3.25' AS total_area"), DAY_3)
    rows_with_whitespace = [('{"note" : null, "total_income": 4.5}', DAY_4)]
    table.replace(
        spark.createDataFrame(
            rows_with_whitespace, "json_field string, extract_date date"
        ),
        [DAY_4],
    )
    assert collect_rows(
        field_totals([table], DAYS).drop("table_name")
    ) == expected_rows(
        (DAY_1, 1, 1, 15_000_000_000),
        (DAY_2, 1, 0, 2),
        (DAY_3, 1, 0, 3.25),
        (DAY_4, 1, 1, 4.5),
        (DAY_5, 0, 0, None),
    )
