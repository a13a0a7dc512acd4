"""Worked area aggregated by order type, team, variety and cell."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    datediff,
    desc,
    explode,
    rank,
    size,
)

from ratoon.farm import areas, dimensions
from ratoon.functions.amounts import area_sum, rounded_ratio
from ratoon.functions.dates import day_of, month_of
from ratoon.operators.runs import assign_run_ids
from ratoon.sources.lookups import lookup
from ratoon.sources.tables import Tables


def executed_area_by_type(tables: Tables) -> DataFrame:
    """Sum executed area by order type, operation and closing month after deduplicating the flat view."""
    group_cols = ["work_order_type", "operation", "month"]
    order_types = dimensions.enrich_orders(
        tables, required=(), optional=["work_order_type"]
    )
    closing_months = dimensions.entries(tables).select(
        "entry_id", month_of("closing_date").alias("month")
    )
    return (
        areas.select_execution_columns(tables)
        .distinct()
        .join(closing_months, "entry_id")
        .join(order_types.select("work_order_id", "work_order_type"), "work_order_id")
        .join(dimensions.get_process_operations(tables), "process_id", "left")
        .groupBy(*group_cols)
        .agg(
            count_distinct("work_order_id").alias("work_orders"),
            count_distinct("entry_id").alias("entries"),
            area_sum("entry_area").alias("area"),
        )
    )


def team_monthly_output(tables: Tables) -> DataFrame:
    """Rank teams within each month by area worked per working day."""
    entry_areas = (
        areas.lines(tables).groupBy("entry_id").agg(F.sum("total_area").alias("area"))
    )
    # Each window partition has one row per team, so its size is bounded by the team lookup.
    rank_window = Window.partitionBy("month").orderBy(desc("area_per_day"))
    return (
        dimensions.entries(tables)
        .where(col("execution_date").isNotNull())
        .join(entry_areas, "entry_id", "left")
        .join(
            dimensions.orders(tables).select("work_order_id", "team_id"),
            "work_order_id",
        )
        .groupBy("team_id", month_of("execution_date").alias("month"))
        .agg(
            count("*").alias("entries"),
            count_distinct(day_of("execution_date")).alias("work_days"),
            area_sum("area").alias("area"),
        )
        .join(lookup(tables, "team", "team_id", team="description"), "team_id")
        .withColumn("area_per_day", rounded_ratio(col("area"), col("work_days"), 4))
        .withColumn("month_rank", rank().over(rank_window))
        .select(
            "team_id",
            "month",
            "team",
            "entries",
            "work_days",
            "area",
            "area_per_day",
            "month_rank",
        )
    )


def variety_area_share(tables: Tables) -> DataFrame:
    """Compute planted area and share by period and variety, splitting each line's area evenly across its varieties."""
    # Only varieties present in the lookup reach this point, which bounds the size of each line's set.
    line_varieties = (
        areas.get_line_varieties(tables)
        .groupBy("line_id")
        .agg(collect_set("variety_id").alias("varieties"))
    )
    area_per_variety = col("total_area").cast("double") / size("varieties")
    return (
        areas.lines(tables)
        .where(col("total_area") > 0)
        .join(line_varieties, "line_id")
        .join(
            dimensions.entries(tables).select("entry_id", "work_order_id"), "entry_id"
        )
        .join(
            dimensions.orders(tables).select("work_order_id", "period_id"),
            "work_order_id",
        )
        .select(
            "period_id",
            explode("varieties").alias("variety_id"),
            area_per_variety.alias("portion"),
        )
        .groupBy("period_id", "variety_id")
        .agg(count("*").alias("lines"), F.sum("portion").alias("area"))
        .join(
            lookup(tables, "variety", "variety_id", variety="description"), "variety_id"
        )
        .withColumn(
            "share", col("area") / F.sum("area").over(Window.partitionBy("period_id"))
        )
        .select("period_id", "variety_id", "variety", "lines", "area", "share")
    )


def cell_work_spells(tables: Tables, max_gap_days: int = 7) -> DataFrame:
    """Sessionize each cell's work days on gaps over ``max_gap_days`` and report the gap before each session."""
    # Each entry has a single execution day, so entry counts are additive across days.
    daily_totals = (
        areas.worked_cells(tables)
        .where(col("execution_date").isNotNull())
        .groupBy("cell_id", day_of("execution_date").alias("day"))
        .agg(count("*").alias("entries"), F.sum("realized_area").alias("area"))
    )
    previous_end = F.lag("last_day").over(Window.partitionBy("cell_id").orderBy("run"))
    return (
        assign_run_ids(
            daily_totals,
            ["cell_id"],
            "day",
            lambda lag: datediff("day", lag("day")) <= max_gap_days,
        )
        .groupBy("cell_id", "run")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.sum("entries").alias("entries"),
            area_sum("area").alias("area"),
        )
        .withColumn("rest_days_before", datediff("first_day", previous_end))
        .drop("run")
    )
