"""Planned vs. actual area, counting each planned cell once so that the measures are additive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, asc_nulls_last, col, desc, grouping_id, lit

from ratoon.farm import areas, dimensions
from ratoon.farm.areas import ORDER_CELL_KEY
from ratoon.functions.amounts import AREA_TOTAL_TYPE, area_sum, percent
from ratoon.functions.text import map_code_to_label
from ratoon.operators.joins import join_groups
from ratoon.operators.ranking import top_per_group
from ratoon.operators.running import running_total
from ratoon.sources.tables import Tables

# Rollup level names by grouping ID. Each set bit marks a location column that is aggregated away.
ROLLUP_LEVELS = {0b000: "block", 0b001: "farm", 0b011: "region", 0b111: "total"}


def completion_rollup(tables: Tables) -> DataFrame:
    """Roll up planned and realized area to block, farm, region and grand total. Null locations also form groups."""
    location_cols = ["region_id", "farm_id", "block_id"]
    block_totals = (
        areas.with_realized_area(areas.plan_lines(tables), tables)
        .join(
            dimensions.get_cell_locations(tables, "region", required=False),
            "cell_id",
            "left",
        )
        .groupBy(*location_cols)
        .agg(
            F.count("*").alias("plan_lines"),
            area_sum("planned_area").alias("planned_area"),
            area_sum("realized_area").alias("realized_area"),
        )
    )
    # A rollup of empty input has no grand total, so add a placeholder row that is kept only at the total level.
    placeholder = block_totals.sparkSession.range(1, numPartitions=1).select(
        lit(0).alias("plan_lines")
    )
    return (
        block_totals.unionByName(placeholder, allowMissingColumns=True)
        .rollup(*location_cols)
        .agg(
            map_code_to_label(grouping_id(), ROLLUP_LEVELS).alias("level"),
            F.sum("plan_lines").alias("plan_lines"),
            area_sum("planned_area").alias("planned_area"),
            area_sum("realized_area").alias("realized_area"),
        )
        .where((col("plan_lines") > 0) | (col("level") == "total"))
        .select(
            "level",
            *location_cols,
            "plan_lines",
            "planned_area",
            "realized_area",
            areas.completion_percent()
        )
    )


def cumulative_progress(tables: Tables) -> DataFrame:
    """Compute each planned cell's cumulative area and completion after each entry, in execution order."""
    cell_entries = (
        areas.worked_cells(tables)
        .withColumnRenamed("realized_area", "entry_area")
        .join(areas.plan_lines(tables), ORDER_CELL_KEY)
        .select(
            *ORDER_CELL_KEY, "entry_id", "execution_date", "planned_area", "entry_area"
        )
    )
    order_by = [asc_nulls_last("execution_date"), asc("entry_id")]
    return (
        running_total(
            cell_entries, ORDER_CELL_KEY, order_by, "entry_area", "cumulative_area"
        )
        .withColumn("cumulative_area", col("cumulative_area").cast(AREA_TOTAL_TYPE))
        .withColumn(
            "cumulative_comp", percent(col("cumulative_area"), col("planned_area"))
        )
    )


def top_overruns(tables: Tables, count: int = 10) -> DataFrame:
    """Return the top ``count`` planned cells by hectares over plan for each production unit and period."""
    group_cols = ["production_unit_id", "period_id"]
    overruns = (
        areas.plan_lines(tables, *group_cols)
        .join(areas.sum_realized_area_by_order(tables), ORDER_CELL_KEY)
        .withColumn(
            "excess_area",
            (col("realized_area") - col("planned_area")).cast(AREA_TOTAL_TYPE),
        )
        .where((col("planned_area") > 0) & (col("excess_area") > 0))
    )
    order_by = [desc("excess_area"), asc("work_order_id"), asc("cell_id")]
    return top_per_group(overruns, group_cols, order_by, count).select(
        *group_cols,
        "position",
        *ORDER_CELL_KEY,
        "planned_area",
        "realized_area",
        "excess_area"
    )


def unplanned_work(tables: Tables) -> DataFrame:
    """Return work recorded on cells outside the order's plan, which the completion report omits."""
    planned_cells = areas.get_planned_cells(tables)
    unplanned_cells = (
        areas.worked_cells(tables)
        .groupBy(*ORDER_CELL_KEY)
        .agg(
            F.count("*").alias("entries"),
            area_sum("realized_area").alias("area"),
            F.max("execution_date").alias("last_execution"),
        )
        .join(planned_cells, ORDER_CELL_KEY, "anti")
    )
    orders_with_plan = (
        planned_cells.select("work_order_id")
        .distinct()
        .withColumn("order_has_plan", lit(True))
    )
    known_orders = (
        dimensions.orders(tables)
        .select("work_order_id")
        .join(orders_with_plan, "work_order_id", "left")
    )
    return join_groups(
        unplanned_cells,
        known_orders.fillna({"order_has_plan": False}),
        ["work_order_id"],
    )
