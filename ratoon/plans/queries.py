"""Entry points that run the landing jobs on a directory of Parquet tables and read the results back from the lake.

Jobs write to ``lake``, which defaults to a new lake in the session's shared directory.
"""

from datetime import date, datetime, time
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, json_object_keys
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from ratoon.functions.amounts import AREA_TOTAL_TYPE
from ratoon.lake.envelope import JSON_FIELD, unwrap
from ratoon.lake.snapshots import Lake
from ratoon.payroll.items import first_day_of, previous_period, periods_between
from ratoon.plans import control_totals
from ratoon.plans.backfill import backfill_payroll
from ratoon.plans.landing import LandingResult, land_manifest
from ratoon.run_dates import AS_OF, HISTORY_START_DATE
from ratoon.sources.tables import ParquetFolder

MANIFESTS_DIR = Path(__file__).parent / "manifests"
REALIZED_AREA_SQL_PATH = Path(__file__).parent / "sql" / "realized_area.sql"


def daily_farm_landing(
    spark: SparkSession, data_dir: str, lake: Lake | None = None, day: date = AS_OF
) -> DataFrame:
    """Land the daily job's three field tables and three work-order reports. Return row count and area per table."""
    result = _run_manifest(
        spark, "daily_farm.json", data_dir, lake, today=day, extract_date=day
    )
    return control_totals.area_totals(result.tables, [day])


def monthly_payroll_landing(
    spark: SparkSession, data_dir: str, lake: Lake | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Land the previous month's payroll in one table per source database. Return pay totals per table."""
    month_start = first_day_of(previous_period(as_of))
    result = _run_manifest(
        spark,
        "monthly_payroll.json",
        data_dir,
        lake,
        today=as_of,
        extract_date=month_start,
    )
    return control_totals.pay_totals(result.tables, [month_start])


def master_data_landing(
    spark: SparkSession, data_dir: str, lake: Lake | None = None, day: date = AS_OF
) -> DataFrame:
    """Land tables, a SQL query result and a report from two connections in one run. Return row counts per table."""
    result = _run_manifest(
        spark, "master_data.json", data_dir, lake, today=day, extract_date=day
    )
    return control_totals.row_totals(result.tables, [day])


def payroll_backfill(
    spark: SparkSession, data_dir: str, lake: Lake | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Backfill payroll for every complete month of history. Return pay totals per month."""
    start_period = f"{HISTORY_START_DATE:%Y-%m}"
    end_period = previous_period(as_of)
    table = (lake or Lake.fresh(spark)).table("people", "payroll", "history")
    backfill_payroll(ParquetFolder(spark, data_dir), table, start_period, end_period)
    month_starts = [
        first_day_of(period) for period in periods_between(start_period, end_period)
    ]
    return control_totals.pay_totals([table], month_starts).drop("table_name")


def land_work_orders(
    spark: SparkSession, data_dir: str, lake: Lake | None = None, day: date = AS_OF
) -> DataFrame:
    """Land the work orders. Return the parsed rows and their JSON keys, leaving timestamps as serialized strings."""
    orders_df = ParquetFolder(spark, data_dir)["work_orders"]
    table = (lake or Lake.fresh(spark)).table("fieldwork", "farm", "work_orders")
    table.land(orders_df, day)
    fields = [
        (
            StructField(field.name, StringType())
            if field.dataType == TimestampNTZType()
            else field
        )
        for field in orders_df.schema
    ]
    json_keys = array_join(json_object_keys(JSON_FIELD), ",").alias("field_names")
    return unwrap(
        table.read(day).select(JSON_FIELD, json_keys, "extract_date"),
        StructType(fields),
    )


def realized_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the SQL file that sums the worked area per order and cell against the source tables."""
    return ParquetFolder(spark, data_dir).query(REALIZED_AREA_SQL_PATH.read_text())


def land_realized_area(
    spark: SparkSession, data_dir: str, lake: Lake | None = None, day: date = AS_OF
) -> DataFrame:
    """Land the result of ``realized_area``. Return the landed rows parsed from JSON."""
    table = (lake or Lake.fresh(spark)).table("fieldwork", "report", "realized_area")
    table.land(realized_area(spark, data_dir), day)
    return unwrap(
        table.read(day),
        f"work_order_id bigint, cell_agr_id bigint, realized_area {AREA_TOTAL_TYPE}",
    )


def _run_manifest(
    spark: SparkSession,
    filename: str,
    data_dir: str,
    lake: Lake | None,
    *,
    today: date,
    extract_date: date,
) -> LandingResult:
    lake = lake or Lake.fresh(spark)
    variables = {
        "DATA_DIR": data_dir,
        "LAKE_ROOT": lake.root,
        "LAKE_DATABASE": lake.database,
    }
    run_timestamp = datetime.combine(today, time())
    return land_manifest(
        spark,
        f"file://{MANIFESTS_DIR / filename}",
        run_timestamp,
        extract_date,
        variables,
    )
