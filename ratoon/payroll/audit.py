"""Data quality checks for payslips and contributions, and sampling for manual audit."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, last_day, lit, struct

from ratoon.functions.amounts import MONEY_TOTAL_TYPE, money_sum, zero_if_null
from ratoon.functions.dates import period_start
from ratoon.functions.text import first_matching_name, matching_names
from ratoon.operators.joins import join_groups
from ratoon.operators.running import exact_quantiles, stratified_sample
from ratoon.payroll.contributions import report_periods
from ratoon.payroll.items import exclude_deleted, active_items, member_items
from ratoon.payroll.report import payslips
from ratoon.sources.tables import Tables
from ratoon.workspace import materialize

DEPARTMENT_MONTH_KEYS = ["periode", "department"]


def take_home_reconciliation(tables: Tables) -> DataFrame:
    """Return payslips whose stored take-home pay differs from income minus deductions, or cannot be checked."""
    difference = (col("thp") - (col("total_income") - col("total_potongan"))).cast(
        MONEY_TOTAL_TYPE
    )
    finding = first_matching_name(
        {
            "unknown": difference.isNull(),
            "overpaid": difference > 0,
            "underpaid": difference < 0,
        }
    )
    return (
        payslips(tables)
        .select(
            "item_id", "periode", "member_id", "total_income", "total_potongan", "thp"
        )
        .withColumns({"difference": difference, "finding": finding})
        .where(~col("difference").eqNullSafe(0))
    )


def contribution_gaps(tables: Tables) -> DataFrame:
    """Return unmatched contributions, each with its first failed check, and payslips with no contributions."""
    details = exclude_deleted(tables["bpjs_report_details"]).withColumnRenamed(
        "payroll_data_item_id", "item_id"
    )
    amount = zero_if_null("corporate_contribution") + zero_if_null(
        "employee_contribution"
    )
    contributions = (
        details.join(report_periods(tables), "bpjs_report_id", "left")
        .groupBy("item_id", "member_id", "periode")
        .agg(count("*").alias("details"), money_sum(amount).alias("amount"))
    )
    items = tables["payroll_data_items"].select(
        col("id").alias("item_id"),
        struct("member_id", "periode", "deleted_at").alias("item"),
    )

    def is_mismatched(col_name: str) -> Column:
        return coalesce(col(col_name) != col("item")[col_name], lit(True))

    problem = first_matching_name(
        {
            "no_item": col("item").isNull(),
            "deleted_item": col("item.deleted_at").isNotNull(),
            "wrong_member": is_mismatched("member_id"),
            "wrong_period": is_mismatched("periode"),
        }
    )
    unmatched = (
        contributions.join(items, "item_id", "left")
        .select(
            "item_id",
            "member_id",
            "periode",
            problem.alias("problem"),
            "details",
            "amount",
        )
        .where(col("problem").isNotNull())
    )
    uninsured = active_items(tables).join(
        details.select("item_id").distinct(), "item_id", "anti"
    )
    return unmatched.union(
        uninsured.select(
            "item_id", "member_id", "periode", lit("no_details"), lit(0), lit(0)
        )
    )


def payslip_exceptions(tables: Tables) -> DataFrame:
    """Return one row per active payslip and violated rule. The date rules apply only when the period is valid."""
    member_month_keys = ["member_id", "periode"]
    duplicates = (
        member_items(tables).groupBy(*member_month_keys).count().where(col("count") > 1)
    )
    month_start = period_start(col("periode"))
    rules = {
        "bad_period": month_start.isNull(),
        "negative_pay": col("thp") < 0,
        "paid_twice": col("count").isNotNull(),
        "after_termination": col("termination_date") < month_start,
        "before_joining": col("join_date") > last_day(month_start),
    }
    return join_groups(
        active_items(tables), duplicates, member_month_keys, "left"
    ).select(
        "item_id",
        explode(matching_names(rules)).alias("rule"),
        "member_id",
        "periode",
        "thp",
    )


def overtime_outliers(tables: Tables, deviations: int = 5) -> DataFrame:
    """Return payslips whose overtime is more than ``deviations`` MADs above their department's median.

    The median and the median absolute deviation (MAD) are exact, and cover only the month's payslips with overtime.
    """
    overtime = (
        active_items(tables)
        .select(
            "item_id",
            *DEPARTMENT_MONTH_KEYS,
            col("total_overtime_hours").alias("hours")
        )
        .where(col("hours") > 0)
    )
    hours_type = overtime.schema["hours"].dataType

    def median(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
        return exact_quantiles(
            df,
            DEPARTMENT_MONTH_KEYS,
            value_col,
            {output_col: Fraction(1, 2)},
            band_width=100,
        )

    medians = materialize(median(overtime, "hours", "median_hours"), "median_hours")
    excess = col("hours") - col("median_hours")
    with_median = join_groups(overtime, medians, DEPARTMENT_MONTH_KEYS)
    mads = median(
        with_median.withColumn("distance", F.abs(excess).cast(hours_type)),
        "distance",
        "deviation_hours",
    )
    return join_groups(with_median, mads, DEPARTMENT_MONTH_KEYS).where(
        (col("deviation_hours") > 0) & (excess > col("deviation_hours") * deviations)
    )


def audit_sample(
    tables: Tables, share: Fraction = Fraction(1, 20), seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of ``share`` of the payslips per period and department, rounded up."""
    items = active_items(tables).select(
        "item_id", *DEPARTMENT_MONTH_KEYS, "member_id", "thp"
    )
    sample = stratified_sample(
        items, DEPARTMENT_MONTH_KEYS, share, identity="item_id", seed=seed
    )
    return sample.withColumnRenamed("group_rows", "stratum_items")
