"""Work order analyses that require snapshot history."""

from datetime import date
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if
from pyspark.sql.types import StructType

from ratoon.farm.dimensions import ENTRY_CLOSED
from ratoon.functions.dates import day_of
from ratoon.lake.changes import detect_value_changes
from ratoon.lake.export import export_records, query_lake
from ratoon.lake.records import parse_unique_records
from ratoon.operators.joins import join_as_of
from ratoon.sources.schemas import WORK_ORDER_ENTRIES, WORK_ORDERS, select_fields

# Table names under which earlier daily runs landed the orders and the recent entries.
LANDED_ORDERS = "farm_work_order"
LANDED_ENTRIES = "farm_recent_entry"

OPEN_ORDERS = files(__package__) / "sql" / "open_orders.sql"
ENTRIES_BY_STATUS = files(__package__) / "sql" / "entries_by_status.sql"


def build_order_schema(*field_names: str) -> StructType:
    """Build a work order schema of ``id`` and the given fields. Parsing only these keeps scans cheap."""
    return select_fields(WORK_ORDERS, "id", *field_names)


def count_status_transitions(order_snapshots: DataFrame) -> DataFrame:
    """Count the transitions and distinct orders for each pair of old and new status."""
    return (
        detect_value_changes(
            parse_unique_records(order_snapshots, build_order_schema("status")),
            "status",
        )
        .groupBy("old_status", "new_status")
        .agg(count("*").alias("transitions"), count_distinct("id").alias("work_orders"))
    )


def join_orders_as_of_entry(
    order_snapshots: DataFrame, entries: DataFrame
) -> DataFrame:
    """Join each entry to its order's status and team from the latest snapshot as of the execution date."""
    order_versions = parse_unique_records(
        order_snapshots, build_order_schema("status", "team_id")
    ).withColumnsRenamed(
        {
            "id": "work_order_id",
            "extract_date": "snapshot_date",
            "status": "order_status",
        }
    )
    dated_entries = entries.select(
        col("id").alias("entry_id"),
        "work_order_id",
        day_of("execution_date").alias("day"),
    )
    return join_as_of(
        dated_entries,
        order_versions,
        "work_order_id",
        day="day",
        valid_from="snapshot_date",
    ).select("entry_id", "work_order_id", "snapshot_date", "order_status", "team_id")


def compute_entry_backlog(
    entry_snapshots: DataFrame, order_snapshots: DataFrame
) -> DataFrame:
    """Count entries, unclosed entries and orders with unclosed entries per snapshot date and production unit."""
    counts_per_order = (
        parse_unique_records(
            entry_snapshots,
            select_fields(WORK_ORDER_ENTRIES, "id", "work_order_id", "status"),
        )
        .groupBy("extract_date", "work_order_id")
        .agg(
            count("*").alias("entries"),
            count_if(~col("status").eqNullSafe(ENTRY_CLOSED)).alias("unclosed"),
        )
    )
    order_units = parse_unique_records(
        order_snapshots, build_order_schema("production_unit_id")
    ).withColumnRenamed("id", "work_order_id")
    return (
        counts_per_order.join(order_units, ["extract_date", "work_order_id"], "left")
        .groupBy("extract_date", "production_unit_id")
        .agg(
            F.sum("entries").alias("entries"),
            F.sum("unclosed").alias("unclosed_entries"),
            count_if(col("work_order_id").isNotNull() & (col("unclosed") > 0)).alias(
                "unclosed_orders"
            ),
        )
    )


def entries_by_status(spark: SparkSession, database: str, day: date) -> DataFrame:
    """Count the entries that the daily job landed on ``day``, and their orders, by status."""
    return query_lake(spark, database, ENTRIES_BY_STATUS.read_text(), {"day": day})


def export_open_orders(
    spark: SparkSession, database: str, first_day: date, last_day: date, output: str
) -> DataFrame:
    """Export the open orders of each snapshot in a date range as records with string values."""
    table_schemas = {
        LANDED_ORDERS: "id bigint, code string, status int, opening_date string, team_id bigint"
    }
    query_params = {"first_day": first_day, "last_day": last_day}
    return export_records(
        query_lake(
            spark, database, OPEN_ORDERS.read_text(), query_params, table_schemas
        ),
        output,
    )
