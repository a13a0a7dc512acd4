"""Predict employee attrition, defined as absence from the next month's payroll."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    datediff,
    greatest,
    lead,
    lit,
    log1p,
    try_divide,
    when,
)

from ratoon.models.linear import predict_probability
from ratoon.payroll.items import first_day_of
from ratoon.payroll.workforce import member_months
from ratoon.sources.tables import Tables

FULL_MONTH_DAYS = 25

# The termination date is deliberately excluded: it is populated after the exit and would cause target leakage.
PREDICTORS = (
    "employee_type",
    "grade",
    "absent_days",
    "recent_absent_days",
    "days_short",
    "log_tenure",
)


def predict_employee_exits(
    tables: Tables, first_period: str, last_period: str
) -> DataFrame:
    """Predict each member's risk of leaving after each month in the range, training on months before ``first_period``.

    ``last_period`` is the latest complete payroll period, so its ``exited`` label is not yet known.
    """
    member_months_df = member_months(
        tables,
        "employee_type",
        "grade",
        "join_date",
        "total_hk",
        "upah",
        "potongan_mangkir",
    )
    member_window = Window.partitionBy("member_id").orderBy("month")
    first_month = first_day_of(first_period)
    last_month = first_day_of(last_period)
    absence_ratio = try_divide("potongan_mangkir", "upah").cast("double")
    absent_days = when(absence_ratio.between(0, 1), absence_ratio * FULL_MONTH_DAYS)
    has_exited = ~lead("month").over(member_window).eqNullSafe(add_months("month", 1))
    features_df = member_months_df.withColumns(
        {
            "exited": when(col("month") < last_month, has_exited),
            "absent_days": absent_days,
            "recent_absent_days": avg(absent_days).over(
                member_window.rowsBetween(-2, 0)
            ),
            "days_short": when(
                col("total_hk").between(0, 31), FULL_MONTH_DAYS - col("total_hk")
            ).cast("double"),
            "log_tenure": log1p(greatest(datediff("month", "join_date"), lit(0)) / 365),
        }
    ).select("member_id", "periode", "month", "exited", *PREDICTORS)
    scored_df = predict_probability(
        features_df, PREDICTORS, when(col("month") < first_month, col("exited")), "risk"
    )
    return scored_df.where(col("month").between(first_month, last_month)).select(
        "member_id", "periode", "exited", "risk"
    )
