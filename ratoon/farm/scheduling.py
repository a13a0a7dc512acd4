"""Work order lifecycle reports: backlog, aging, cycle time and scheduling conflicts."""

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    floor,
    greatest,
    lit,
    stack,
    when,
)

from ratoon.farm import areas, dimensions
from ratoon.farm.dimensions import (
    ORDER_CANCELED,
    ORDER_CLOSED,
    UNFINISHED_ORDER_STATUSES,
)
from ratoon.functions.amounts import zero_if_null
from ratoon.functions.dates import day_of, explode_date_range, seconds_between
from ratoon.operators.components import connected_components
from ratoon.operators.intervals import overlapping_pairs
from ratoon.operators.joins import join_groups
from ratoon.operators.running import exact_quantiles
from ratoon.sources.tables import Tables
from ratoon.workspace import materialize

MINUTES_PER_WEEK = 7 * 24 * 60


def get_unfinished_orders(tables: Tables) -> DataFrame:
    return dimensions.orders(tables).where(
        col("status").isin(*UNFINISHED_ORDER_STATUSES)
    )


def open_order_aging(
    tables: Tables, as_of: date, stalled_after_days: int = 30
) -> DataFrame:
    """Return the age of each unfinished order and flag stalled orders."""
    as_of_date = lit(as_of)
    execution_day = day_of("execution_date")
    activity = (
        dimensions.entries(tables)
        .groupBy("work_order_id")
        .agg(
            count("*").alias("entries"),
            F.max(when(execution_day <= as_of_date, execution_day)).alias(
                "last_work_day"
            ),
        )
    )
    idle_days = datediff(as_of_date, coalesce("last_work_day", day_of("opening_date")))
    return (
        get_unfinished_orders(tables)
        .join(activity, "work_order_id", "left")
        .select(
            "work_order_id",
            "status",
            "production_unit_id",
            zero_if_null("entries").alias("entries"),
            "last_work_day",
            datediff(as_of_date, day_of("opening_date")).alias("age_days"),
            idle_days.alias("idle_days"),
            coalesce(idle_days > stalled_after_days, lit(False)).alias("stalled"),
        )
    )


def daily_open_orders(tables: Tables, first_day: date, last_day: date) -> DataFrame:
    """Count opened, closed and still-open orders per production unit for each day in a date range."""
    unit_column = "production_unit_id"
    valid_orders = tables["work_orders"].where(
        col("opening_date") <= coalesce("closing_date", "opening_date")
    )
    events = stack(
        lit(2), day_of("opening_date"), lit(1), day_of("closing_date"), lit(-1)
    )
    in_range = col("happened") >= lit(first_day)
    # Roll events before the range into its first day to seed the backlog.
    daily_changes = (
        valid_orders.select(unit_column, events.alias("happened", "change"))
        .where(col("happened").isNotNull())
        .groupBy(unit_column, greatest("happened", lit(first_day)).alias("day"))
        .agg(
            count_if(in_range & (col("change") > 0)).alias("opened"),
            count_if(in_range & (col("change") < 0)).alias("closed"),
            F.sum("change").alias("change"),
        )
    )
    date_spine = (
        valid_orders.select(unit_column)
        .distinct()
        .withColumn("day", explode_date_range(first_day, last_day))
    )
    backlog = F.sum("change").over(Window.partitionBy(unit_column).orderBy("day"))
    return (
        join_groups(date_spine, daily_changes, [unit_column, "day"], "left")
        .fillna(0, ["opened", "closed", "change"])
        .select(unit_column, "day", "opened", "closed", backlog.alias("open_at_end"))
    )


def order_cycle_time(tables: Tables) -> DataFrame:
    """Compute minutes from opening to closing per production unit and type: mean, exact median and p90, and max."""
    group_keys = ["production_unit_id", "type_work_order_id"]
    seconds = seconds_between(col("opening_date"), col("closing_date"))
    durations = (
        tables["work_orders"]
        .where(
            (col("status") == ORDER_CLOSED)
            & (col("opening_date") <= col("closing_date"))
        )
        .select(*group_keys, floor(seconds / 60).cast("bigint").alias("minutes"))
    )
    probabilities = {"median_minutes": Fraction(1, 2), "p90_minutes": Fraction(9, 10)}
    quantiles = exact_quantiles(
        durations, group_keys, "minutes", probabilities, band_width=MINUTES_PER_WEEK
    )
    stats = durations.groupBy(*group_keys).agg(
        count("*").alias("work_orders"),
        avg("minutes").alias("mean_minutes"),
        F.max("minutes").alias("max_minutes"),
    )
    return join_groups(stats, quantiles, group_keys).select(
        *group_keys, "work_orders", "mean_minutes", *probabilities, "max_minutes"
    )


def overlapping_orders(tables: Tables, as_of: date) -> DataFrame:
    """Find pairs of same-type orders that overlap in time on the same cell. Open orders end at ``as_of``."""
    intervals = (
        tables["work_orders"]
        .where(
            col("type_work_order_id").isNotNull()
            & ~col("status").eqNullSafe(ORDER_CANCELED)
        )
        .select(
            "id",
            "type_work_order_id",
            col("opening_date").alias("start"),
            coalesce("closing_date", lit(as_of).cast("timestamp_ntz")).alias("end"),
        )
    )
    cell_intervals = intervals.join(
        areas.get_planned_cells(tables).withColumnRenamed("work_order_id", "id"), "id"
    )
    return (
        overlapping_pairs(cell_intervals, ["cell_id", "type_work_order_id"])
        .groupBy(
            col("first_id").alias("first_order_id"),
            col("second_id").alias("second_order_id"),
            "type_work_order_id",
        )
        .agg(
            count("*").alias("shared_cells"),
            F.min("overlap_start").alias("overlap_start"),
            F.min("overlap_end").alias("overlap_end"),
        )
    )


def linked_order_groups(tables: Tables) -> DataFrame:
    """Find connected components of unfinished orders that share cells and must be scheduled together."""
    unfinished_orders = get_unfinished_orders(tables).select("work_order_id")
    order_cells = materialize(
        areas.get_planned_cells(tables).join(unfinished_orders, "work_order_id"),
        "cell_claims",
    )
    # Linking a cell's orders to its minimum order ID connects them all with only one edge per order.
    anchors = order_cells.groupBy("cell_id").agg(
        F.min("work_order_id").alias("anchor_id")
    )
    edges = join_groups(order_cells, anchors, ["cell_id"]).select(
        "work_order_id", "anchor_id"
    )
    components = connected_components(edges).withColumnRenamed("node", "work_order_id")
    anchor_cell_counts = anchors.groupBy(col("anchor_id").alias("work_order_id")).agg(
        count("*").alias("cells")
    )
    group_members = unfinished_orders.join(components, "work_order_id", "left").select(
        "work_order_id", coalesce("component", "work_order_id").alias("group_id")
    )
    group_sizes = (
        group_members.join(anchor_cell_counts, "work_order_id", "left")
        .groupBy("group_id")
        .agg(
            count("*").alias("group_orders"),
            zero_if_null(F.sum("cells")).alias("group_cells"),
        )
    )
    return join_groups(group_members, group_sizes, ["group_id"])
