"""Assignments and headcount derived from payslips. Windows are partitioned by member, with one row per month."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    date_format,
    lead,
    lit,
    stack,
    struct,
    when,
)

from ratoon.operators.ranking import latest_per_key
from ratoon.operators.runs import assign_run_ids
from ratoon.payroll.items import first_day_of, member_items
from ratoon.sources.tables import Tables

ASSIGNMENT_COLUMNS = ("department", "afdeling", "grade")
MOVEMENT_TYPES = ("joined", "moved_in", "moved_out", "departed")


def member_months(tables: Tables, *columns: str) -> DataFrame:
    """Deduplicate payslips per member and month, keeping ``columns`` from the latest one by ``item_id``."""
    items_df = member_items(tables).select(
        "member_id", "month", "periode", "item_id", *columns
    )
    return latest_per_key(items_df, ["member_id", "month"], ["item_id"]).drop("item_id")


def assignment_history(tables: Tables) -> DataFrame:
    """Collapse each member's consecutive months in the same department, work location and grade into one row."""
    assignment = struct(*ASSIGNMENT_COLUMNS)
    runs_df = assign_run_ids(
        member_months(tables, *ASSIGNMENT_COLUMNS),
        ["member_id"],
        "month",
        lambda lag: (lag("month") == add_months("month", -1))
        & (lag(assignment) == assignment),
    )
    return (
        runs_df.groupBy("member_id", "run", *ASSIGNMENT_COLUMNS)
        .agg(
            F.min("periode").alias("first_periode"),
            F.max("periode").alias("last_periode"),
            count("*").cast("int").alias("months"),
        )
        .select(
            "member_id", "first_periode", "last_periode", "months", *ASSIGNMENT_COLUMNS
        )
    )


def headcount_movement(
    tables: Tables, first_period: str, last_period: str
) -> DataFrame:
    """Compute headcount, joiners, leavers and transfers per month and department."""
    member_window = Window.partitionBy("member_id").orderBy("month")

    def classify_movement(
        offset: int, absent_label: str, transfer_label: str
    ) -> Column:
        """Label the member as absent or transferred ``offset`` calendar months away; null if in the same department."""
        adjacent_row = lead(struct("month", "department"), offset).over(member_window)
        return when(
            ~adjacent_row.month.eqNullSafe(add_months("month", offset)), absent_label
        ).when(~adjacent_row.department.eqNullSafe(col("department")), transfer_label)

    movements_df = member_months(tables, "department").select(
        "department",
        "month",
        classify_movement(-1, "joined", "moved_in").alias("arrival"),
        classify_movement(+1, "departed", "moved_out").alias("leaving"),
    )
    # Emit two rows per member and month: one for that month's headcount, and one for a possible exit in the next.
    events = stack(
        lit(2),
        *("month", lit(True), "arrival"),
        *(add_months("month", 1), lit(False), "leaving"),
    )
    return (
        movements_df.select("department", events.alias("month", "is_present", "move"))
        .where(
            col("month").between(first_day_of(first_period), first_day_of(last_period))
        )
        .groupBy(date_format("month", "yyyy-MM").alias("periode"), "department")
        .agg(
            count_if("is_present").alias("headcount"),
            *(count_if(col("move") == name).alias(name) for name in MOVEMENT_TYPES),
        )
    )
