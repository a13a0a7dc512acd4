"""Lake job entry points that run on a folder of Parquet tables, with snapshot history in ``lake_snapshots``.

Jobs that write take an ``output`` folder, which defaults to a new one in the session's shared folder.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from ratoon.lake import audit, changes, orders
from ratoon.lake.current import CurrentTable
from ratoon.lake.orders import LANDED_ENTRIES, LANDED_ORDERS, build_order_schema
from ratoon.lake.records import filter_snapshots_by_table, write_latest_typed
from ratoon.lake.restatements import detect_restatements
from ratoon.run_dates import AS_OF
from ratoon.sources.schemas import WORK_ORDERS, select_fields
from ratoon.sources.tables import ParquetFolder
from ratoon.workspace import generate_temp_path, save_result

# The current orders table is bulk loaded before this date and merged daily from this date onward.
DAILY_MERGE_START_DATE = date(2024, 1, 5)


def lake_latest_typed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the latest order snapshot as a typed table, quarantining invalid rows."""
    output = output or generate_temp_path(spark, "latest_orders")
    return write_latest_typed(
        _read_order_snapshots(spark, data_dir), select_fields(WORK_ORDERS), output
    ).clean


def lake_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot's order inserts, deletes and updates to status, closing date or team."""
    return changes.build_change_feed(
        _read_order_snapshots(spark, data_dir),
        build_order_schema("status", "closing_date", "team_id"),
    )


def lake_report_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of each landed report that were added, removed or changed in count between snapshots."""
    return detect_restatements(ParquetFolder(spark, data_dir)["report_snapshots"])


def lake_order_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the versions of each order's status and team, with their validity dates."""
    versions = changes.history(
        _read_order_snapshots(spark, data_dir), build_order_schema("status", "team_id")
    )
    return save_result(
        versions, output or generate_temp_path(spark, "orders"), "history"
    )


def lake_current_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the current orders table to the latest snapshot and return it."""
    output = output or generate_temp_path(spark, "current_orders")
    current_table = CurrentTable(
        spark, output, build_order_schema("code", "status", "team_id")
    )
    current_table.catch_up(
        _read_order_snapshots(spark, data_dir), in_bulk_before=DAILY_MERGE_START_DATE
    )
    return current_table.read()


def lake_source_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders whose latest snapshot differs from the source table in code, status or team."""
    source = ParquetFolder(spark, data_dir)["work_orders"]
    mismatches = changes.reconcile(
        _read_order_snapshots(spark, data_dir),
        source,
        build_order_schema("code", "status", "team_id"),
    )
    return mismatches.drop("lake_code", "source_code")


def lake_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order status transitions."""
    return orders.count_status_transitions(_read_order_snapshots(spark, data_dir))


def lake_order_as_of_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each entry to its order's latest snapshot as of the execution date."""
    entries = ParquetFolder(spark, data_dir)["work_order_entries"]
    return orders.join_orders_as_of_entry(
        _read_order_snapshots(spark, data_dir), entries
    )


def lake_entry_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unclosed entries per snapshot date and production unit."""
    snapshots = _read_snapshots(spark, data_dir)
    return orders.compute_entry_backlog(
        filter_snapshots_by_table(snapshots, LANDED_ENTRIES),
        filter_snapshots_by_table(snapshots, LANDED_ORDERS),
    )


def lake_snapshot_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every snapshot for malformed rows, duplicates, conflicts and drops in volume."""
    return audit.audit_snapshots(_read_snapshots(spark, data_dir))


def lake_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect fields that were added, removed or changed type between snapshots."""
    return audit.detect_schema_drift(_read_snapshots(spark, data_dir))


def approx_lake_field_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values of every landed field."""
    return audit.estimate_field_cardinality(_read_snapshots(spark, data_dir))


def partition_calendar(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Report which snapshot partitions exist for the three weeks before ``as_of``."""
    return audit.build_partition_calendar(
        _read_snapshots(spark, data_dir),
        as_of - timedelta(weeks=3),
        as_of - timedelta(days=1),
    )


def _read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return ParquetFolder(spark, data_dir)["lake_snapshots"]


def _read_order_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_snapshots_by_table(_read_snapshots(spark, data_dir), LANDED_ORDERS)
