"""Entry points for running the field-work reports on a directory of Parquet tables.

Queries that write data take an ``output_dir``, which defaults to a new path in the session's shared directory.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ratoon.farm import output as worked
from ratoon.farm import places, progress, quality, reports, scheduling, sketches
from ratoon.functions.text import ANY_VALUE
from ratoon.run_dates import AS_OF, HISTORY_START_DATE
from ratoon.sources.tables import ParquetFolder
from ratoon.workspace import generate_temp_path, save_result

PLANTING_TYPE_ID = 3


def work_order_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return planned area, realized area and completion per order, paddock and subprocess."""
    return reports.work_order_completion(ParquetFolder(spark, data_dir))


def work_order_completion_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the completion report for closed orders of two companies in the commercial and seed projects."""
    return reports.work_order_completion(
        ParquetFolder(spark, data_dir),
        companies=["Velmora Cane", "Tarsuk Plains"],
        project_codes=["PJ1", "PJ2"],
        periods=["Season 2023", ANY_VALUE],
        order_types=[ANY_VALUE],
        status="Closed",
    )


def entry_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return realized area, varieties and completion per entry, planned paddock and planned operation."""
    return reports.entry_progress(ParquetFolder(spark, data_dir))


def entry_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return executed area per entry with order type, team, operation and location."""
    return reports.entry_monitoring(ParquetFolder(spark, data_dir))


def entry_monitoring_first_crop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monitoring report for first crops of commercial and seed cane in three production units."""
    return reports.entry_monitoring(
        ParquetFolder(spark, data_dir),
        first_crop_only=True,
        projects=["Commercial Cane", "Seed Cane"],
        periods=[ANY_VALUE],
        units=["U01 - Velmora Cane", "U02 - Tarsuk Plains", " - Kivara Delta"],
    )


def entry_monitoring_closed_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monitoring report for closed entries of planting orders."""
    return reports.entry_monitoring(
        ParquetFolder(spark, data_dir), order_type_id=PLANTING_TYPE_ID, closed_only=True
    )


def completion_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up planned and realized area to block, farm, region and grand total."""
    return progress.completion_rollup(ParquetFolder(spark, data_dir))


def cumulative_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each planned cell's cumulative completion after each entry."""
    return progress.cumulative_progress(ParquetFolder(spark, data_dir))


def unplanned_work(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return work recorded on cells outside the order's plan."""
    return progress.unplanned_work(ParquetFolder(spark, data_dir))


def top_overruns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest overruns per production unit and period."""
    return progress.top_overruns(ParquetFolder(spark, data_dir))


def executed_area_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum executed area by order type, operation and month."""
    return worked.executed_area_by_type(ParquetFolder(spark, data_dir))


def team_monthly_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank teams within each month by area per working day."""
    return worked.team_monthly_output(ParquetFolder(spark, data_dir))


def variety_area_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return planted area per season and variety."""
    return worked.variety_area_share(ParquetFolder(spark, data_dir))


def cell_work_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cell's work sessions and the gaps between them."""
    return worked.cell_work_spells(ParquetFolder(spark, data_dir))


def open_order_aging(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the age and idle time of open orders."""
    return scheduling.open_order_aging(ParquetFolder(spark, data_dir), as_of)


def daily_open_orders(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the daily backlog per production unit from the start of history through the day before ``as_of``."""
    return scheduling.daily_open_orders(
        ParquetFolder(spark, data_dir), HISTORY_START_DATE, as_of - timedelta(days=1)
    )


def order_cycle_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cycle time of closed orders per production unit and order type."""
    return scheduling.order_cycle_time(ParquetFolder(spark, data_dir))


def overlapping_orders(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Find pairs of orders of the same type whose open intervals overlap on the same cell."""
    return scheduling.overlapping_orders(ParquetFolder(spark, data_dir), as_of)


def linked_order_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group open orders into connected components based on shared cells."""
    return scheduling.linked_order_groups(ParquetFolder(spark, data_dir))


def location_ancestry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's topmost ancestor and depth, flagging dangling references and cycles."""
    return places.location_ancestry(ParquetFolder(spark, data_dir))


def location_subtree_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cell counts and worked area for each layer's subtree."""
    return places.location_subtree_area(ParquetFolder(spark, data_dir))


def farm_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and dangling references in the foreign keys that the reports join on."""
    return quality.link_audit(ParquetFolder(spark, data_dir))


def monitoring_drop_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the rows dropped from the monitoring report by reason."""
    return quality.monitoring_drop_reasons(ParquetFolder(spark, data_dir))


def progress_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's progress report row count and how much the fan-out inflates its area."""
    return quality.compute_progress_fan_out(ParquetFolder(spark, data_dir))


def view_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between the flat view and the entry lines."""
    return quality.view_staleness(ParquetFolder(spark, data_dir))


def duplicate_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entries that were submitted more than once."""
    return quality.duplicate_entries(ParquetFolder(spark, data_dir))


def entry_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split entries into clean and quarantine tables, then read back each entry's validation result."""
    output_dir = output_dir or generate_temp_path(spark, "validation")
    clean, quarantine = quality.validate_entries(
        ParquetFolder(spark, data_dir), output_dir
    )
    return clean.unionByName(quarantine, allowMissingColumns=True).select(
        col("id").alias("entry_id"),
        col("reasons").isNull().alias("is_valid"),
        "reasons",
    )


def approx_cells_worked(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write monthly sketches of each unit's worked cells and estimate distinct counts from the sketches alone."""
    monthly = sketches.build_monthly_cell_sketches(ParquetFolder(spark, data_dir))
    return sketches.cells_worked(
        save_result(
            monthly,
            output_dir or generate_temp_path(spark, "cells_worked"),
            "monthly_sketches",
        )
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the orders, cells and operations that account for at least 1% of the flat view's rows."""
    return sketches.find_frequent_view_keys(ParquetFolder(spark, data_dir))
