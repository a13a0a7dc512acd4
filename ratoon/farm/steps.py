"""Intermediate results of the work order reports, for debugging unexpected values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ratoon.farm import areas, dimensions, reports
from ratoon.farm.areas import ORDER_CELL_KEY
from ratoon.farm.queries import PLANTING_TYPE_ID
from ratoon.functions.text import FilterValues, matches_filter
from ratoon.operators.joins import salted_join
from ratoon.sources.tables import ParquetFolder
from ratoon.workspace import materialize


def order_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders in the completion and progress reports, with their status labels."""
    return dimensions.get_progress_headers(ParquetFolder(spark, data_dir))


def monitored_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders in the monitoring report, with that report's status labels."""
    return dimensions.get_monitoring_headers(ParquetFolder(spark, data_dir)).select(
        "work_order_id", "wo_status", "team"
    )


def chosen_orders(
    spark: SparkSession,
    data_dir: str,
    project_codes: FilterValues = ("PJ1", "PJ2"),
    companies: FilterValues = None,
) -> DataFrame:
    """Return the orders that match the completion report's project and company filters."""
    predicate = matches_filter(col("project_code"), project_codes) & matches_filter(
        col("company"), companies
    )
    return order_headers(spark, data_dir).where(predicate)


def order_cultures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order with its culture and team names, which are null if the lookup has no match."""
    enriched_orders = dimensions.enrich_orders(
        ParquetFolder(spark, data_dir), (), optional=["culture", "team"]
    )
    return enriched_orders.select("work_order_id", "culture", "team")


def fully_placed_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the farmed cells with a complete location hierarchy: paddock, block, farm and region."""
    return dimensions.get_cell_locations(
        ParquetFolder(spark, data_dir), "region", required=True
    )


def placed_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all farmed cells with their paddock, block and farm, where available."""
    return dimensions.get_cell_locations(
        ParquetFolder(spark, data_dir), "farm", required=False
    )


def planned_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct combinations of order, cell and planned area in the flat view."""
    return areas.get_planned_areas(ParquetFolder(spark, data_dir))


def planned_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plan rows that have both a cell and an operation."""
    return areas.get_planned_operations(ParquetFolder(spark, data_dir))


def subprocess_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subprocess labels that fan out each planned cell in the completion report."""
    return reports.get_planned_subprocesses(ParquetFolder(spark, data_dir))


def booked_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines that have a matching entry and order."""
    lines = areas.get_entry_lines(ParquetFolder(spark, data_dir), "production_unit_id")
    return lines.select(
        "line_id", "entry_id", *ORDER_CELL_KEY, "production_unit_id", "total_area"
    )


def entry_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the realized area per entry and cell."""
    return areas.sum_realized_area_by_entry(ParquetFolder(spark, data_dir))


def entry_varieties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the planted varieties per entry and cell."""
    return areas.collect_planted_varieties(ParquetFolder(spark, data_dir))


def entry_closing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date that the monitoring report uses for each entry."""
    return reports.get_entry_closing_dates(ParquetFolder(spark, data_dir))


def plan_against_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each planned cell to its order's total realized area, which is null if there are no lines."""
    tables = ParquetFolder(spark, data_dir)
    return areas.plan_lines(tables).join(
        areas.sum_realized_area_by_order(tables), ORDER_CELL_KEY, "left"
    )


def realized_or_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each planned area with its realized area, defaulting to 0 if no work was recorded."""
    tables = ParquetFolder(spark, data_dir)
    return areas.with_realized_area(areas.get_planned_areas(tables), tables)


def cell_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the completion percentage of each planned cell."""
    tables = ParquetFolder(spark, data_dir)
    return areas.with_realized_area(areas.plan_lines(tables), tables).select(
        *ORDER_CELL_KEY, areas.completion_percent()
    )


def entry_plan_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each entry to its order's planned cells and operations, reproducing the progress report's fan-out."""
    tables = ParquetFolder(spark, data_dir)
    entries = dimensions.entries(tables).select("work_order_id", "entry_id")
    return salted_join(
        entries,
        materialize(areas.get_planned_operations(tables), "operations"),
        ["work_order_id"],
    )


def executed_project_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each executed view row to every area record for its cell in the order's project."""
    tables = ParquetFolder(spark, data_dir)
    executions = areas.select_execution_columns(tables).join(
        dimensions.orders(tables), "work_order_id"
    )
    execution_areas = executions.join(
        reports.get_project_areas(tables), ["cell_id", "project_id"]
    )
    return execution_areas.select(
        "work_order_id", "entry_id", "cell_id", "cell_area_id", "entry_area"
    )


def closed_executions(
    spark: SparkSession, data_dir: str, order_type_id: int = PLANTING_TYPE_ID
) -> DataFrame:
    """Return the executed view rows with a closed entry for the given order type."""
    tables = ParquetFolder(spark, data_dir)
    orders = dimensions.orders(tables).where(col("type_work_order_id") == order_type_id)
    closed_rows = areas.select_execution_columns(tables).join(
        reports.get_entry_closing_dates(tables, closed_only=True), "entry_id"
    )
    return closed_rows.join(orders, "work_order_id", "semi").select(
        *ORDER_CELL_KEY, "entry_id", "entry_date", "entry_area"
    )


def first_crops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crop records that are newly planted or at their first harvest."""
    return reports.get_first_crops(ParquetFolder(spark, data_dir))
