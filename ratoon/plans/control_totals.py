"""Control totals computed from landed tables, for reconciliation with the source."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
)
from pyspark.sql.types import NumericType

from ratoon.functions.amounts import AREA_TOTAL_TYPE, MONEY_TOTAL_TYPE
from ratoon.lake.envelope import (
    JSON_FIELD,
    count_flat_null_fields,
    extract_flat_number,
    count_null_fields,
    unwrap,
    is_flat_schema,
)
from ratoon.lake.snapshots import SnapshotTable

# Area fields of the landed farm tables. Each table has at most one of them.
AREA_FIELDS = ("total_area", "realized_area", "entry_area")

PAY_TOTALS = {
    "income_total": "total_income",
    "deduction_total": "total_potongan",
    "thp_total": "thp",
}


def row_totals(tables: list[SnapshotTable], dates: list[date]) -> DataFrame:
    """Return the total and distinct row counts per table and date."""
    totals_df = _aggregate_per_snapshot(
        tables,
        dates,
        _union_snapshots(tables, dates),
        count_distinct(JSON_FIELD).alias("distinct_rows"),
    )
    return totals_df.fillna(0)


def area_totals(tables: list[SnapshotTable], dates: list[date]) -> DataFrame:
    """Return the row count and total area per table and date."""
    metrics_df = _row_metrics(tables, dates, AREA_FIELDS)
    return _aggregate_per_snapshot(
        tables,
        dates,
        metrics_df,
        F.sum("amount").cast(AREA_TOTAL_TYPE).alias("area_total"),
    )


def pay_totals(tables: list[SnapshotTable], dates: list[date]) -> DataFrame:
    """Return the payslip count, null income count and pay totals per table and date."""
    payslips_df = unwrap(
        _union_snapshots(tables, dates),
        ", ".join(f"{name} {MONEY_TOTAL_TYPE}" for name in PAY_TOTALS.values()),
    )
    return _aggregate_per_snapshot(
        tables,
        dates,
        payslips_df,
        count_if(col("total_income").isNull()).alias("null_income_rows"),
        *(
            F.sum(field).cast(MONEY_TOTAL_TYPE).alias(name)
            for name, field in PAY_TOTALS.items()
        ),
    ).fillna(0, "null_income_rows")


def field_totals(tables: list[SnapshotTable], dates: list[date]) -> DataFrame:
    """Return the row count, null field count and total area or income, if any, per table and date."""
    metrics_df = _row_metrics(tables, dates, (*AREA_FIELDS, "total_income"))
    agg_exprs = F.sum("nulls").alias("null_values"), F.sum("amount").cast(
        AREA_TOTAL_TYPE
    ).alias("total")
    return _aggregate_per_snapshot(tables, dates, metrics_df, *agg_exprs).fillna(
        0, "null_values"
    )


def _row_metrics(
    tables: list[SnapshotTable], dates: list[date], amount_fields: Sequence[str]
) -> DataFrame:
    """Return each landed row's null field count as ``nulls`` and its coalesced ``amount_fields`` as ``amount``."""
    snapshot_dfs = (
        _snapshot_metrics(table, day, amount_fields)
        for table in tables
        for day in dict.fromkeys(dates)
    )
    return reduce(DataFrame.union, snapshot_dfs)


def _snapshot_metrics(
    table: SnapshotTable, extract_date: date, amount_fields: Sequence[str]
) -> DataFrame:
    """Compute one snapshot's row metrics. Parsing a row costs more than writing it, so known flat schemas skip it."""
    snapshot_df = table.read(extract_date)
    key_cols = lit(table.name).alias("table_name"), "extract_date"
    if table.has_source_columns(extract_date) and is_flat_schema(
        schema := table.source_columns(extract_date)
    ):
        present_fields = [name for name in amount_fields if name in schema.names]
        if all(
            isinstance(schema[name].dataType, NumericType) for name in present_fields
        ):
            amount = coalesce(
                *(
                    extract_flat_number(name, AREA_TOTAL_TYPE)
                    for name in present_fields
                ),
                lit(None).cast(AREA_TOTAL_TYPE),
            )
            return snapshot_df.select(
                *key_cols,
                count_flat_null_fields().alias("nulls"),
                amount.alias("amount"),
            )
    parsed_df = unwrap(
        snapshot_df.withColumn("nulls", count_null_fields()),
        ", ".join(f"{name} {AREA_TOTAL_TYPE}" for name in amount_fields),
    )
    return parsed_df.select(
        *key_cols, "nulls", coalesce(*amount_fields).alias("amount")
    )


def _union_snapshots(tables: list[SnapshotTable], dates: list[date]) -> DataFrame:
    table_dfs = (
        table.read().withColumn("table_name", lit(table.name)) for table in tables
    )
    return reduce(DataFrame.union, table_dfs).where(col("extract_date").isin(dates))


def _aggregate_per_snapshot(
    tables: list[SnapshotTable], dates: list[date], df: DataFrame, *agg_exprs: Column
) -> DataFrame:
    """Aggregate ``df`` to one row per table and date, including empty snapshots."""
    key_cols = ["table_name", "extract_date"]
    snapshot_keys = (
        struct(lit(table.name), lit(day)) for table in tables for day in dates
    )
    expected_keys_df = df.sparkSession.tvf.inline(array(*snapshot_keys)).toDF(*key_cols)
    totals_df = df.groupBy(*key_cols).agg(count("*").alias("row_count"), *agg_exprs)
    return expected_keys_df.join(totals_df, key_cols, "left").fillna(0, "row_count")
