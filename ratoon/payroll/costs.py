"""Payroll cost aggregations by location, member and month."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_distinct,
    grouping_id,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lag,
    lit,
    substring,
    when,
)

from ratoon.functions.amounts import MONEY_TOTAL_TYPE, money_sum, percent
from ratoon.functions.text import map_code_to_label
from ratoon.operators.sketching import salted_group_by
from ratoon.payroll.items import active_items, member_items
from ratoon.sources.tables import Tables

# Rollup level by grouping id. Each set bit marks a column excluded from the grouping set.
ROLLUP_LEVELS = {0b000: "afdeling", 0b001: "department", 0b011: "periode"}

PAY_QUANTILES = {"p10": 0.10, "p50": 0.50, "p90": 0.90, "p99": 0.99}

# A KLL sketch of this size has a rank error within 0.3% and takes about 25 kB.
KLL_SIZE = 1024


def cost_rollup(tables: Tables) -> DataFrame:
    """Count payslips and members and sum pay per period, department and work location, with subtotals."""
    group_cols = ["periode", "department", "afdeling"]
    cost_cols = {
        "wages": "upah",
        "premiums": "total_premi",
        "overtime": "overtime",
        "thp": "thp",
    }
    return (
        active_items(tables)
        .groupingSets([group_cols, group_cols[:2], group_cols[:1]], *group_cols)
        .agg(
            map_code_to_label(grouping_id(), ROLLUP_LEVELS).alias("level"),
            count("*").alias("items"),
            count_distinct("member_id").alias("members"),
            *(
                money_sum(amount_col).alias(name)
                for name, amount_col in cost_cols.items()
            ),
        )
        .select("level", *group_cols, "items", "members", *cost_cols)
    )


def year_to_date(tables: Tables) -> DataFrame:
    """Compute monthly and calendar year-to-date wages, income tax and take-home pay for each member."""
    amount_cols = ("upah", "pph21", "thp")
    ytd_window = Window.partitionBy("member_id", substring("periode", 1, 4)).orderBy(
        "periode"
    )
    return (
        member_items(tables)
        .groupBy("member_id", "periode")
        .agg(
            count("*").alias("items"),
            *(money_sum(name).alias(name) for name in amount_cols),
        )
        .withColumns(
            {
                f"{name}_ytd": F.sum(name).over(ytd_window).cast(MONEY_TOTAL_TYPE)
                for name in amount_cols
            }
        )
    )


def pay_changes(tables: Tables, above: Decimal = Decimal("0.2")) -> DataFrame:
    """Return each member's month-over-month changes in take-home pay that exceed the fraction ``above``."""
    member_window = Window.partitionBy("member_id").orderBy("month")
    is_consecutive = lag("month").over(member_window) == add_months("month", -1)
    change = col("thp") - col("previous_thp")
    return (
        member_items(tables)
        .groupBy("member_id", "periode", "month")
        .agg(F.sum("thp").alias("thp"))
        .select(
            "member_id",
            "periode",
            "thp",
            when(is_consecutive, lag("thp").over(member_window)).alias("previous_thp"),
        )
        .where(
            (col("previous_thp") > 0) & (F.abs(change) > col("previous_thp") * above)
        )
        .withColumn("change_percent", percent(change, col("previous_thp")))
    )


def pay_quantiles(tables: Tables) -> DataFrame:
    """Compute approximate quantiles of take-home pay per period and grade.

    The sketch stores integer cents, so each estimate is an amount that was actually paid.
    """
    pay_df = (
        active_items(tables)
        .where(col("thp").isNotNull())
        .withColumn("cents", (col("thp") * 100).cast("bigint"))
    )
    sketches_df = (
        salted_group_by(pay_df, "periode", "grade")
        .agg(
            count("*").alias("items"),
            kll_sketch_agg_bigint("cents", KLL_SIZE).alias("sketch"),
        )
        .groupBy("periode", "grade")
        .agg(
            F.sum("items").alias("items"),
            kll_merge_agg_bigint("sketch", KLL_SIZE).alias("sketch"),
        )
    )
    quantile_cents = kll_sketch_get_quantile_bigint(
        "sketch", lit(list(PAY_QUANTILES.values()))
    )
    quantile_cols = (
        (quantile_cents[index].cast("decimal(20,0)") / 100)
        .cast("decimal(18,2)")
        .alias(name)
        for index, name in enumerate(PAY_QUANTILES)
    )
    return sketches_df.select("periode", "grade", "items", *quantile_cols)
