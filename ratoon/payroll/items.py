"""Payslip readers that apply the report column names, and pay period helpers."""

import re
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ratoon.functions.amounts import sum_money_columns
from ratoon.functions.dates import PERIOD_PATTERN, period_start
from ratoon.functions.nulls import all_not_null
from ratoon.sources.tables import Tables

# Maps source column names to report column names.
REPORT_COLUMN_NAMES = {
    "id": "item_id",
    "name": "employee_name",
    "addin_position_name": "job_position",
    "addin_grade_name": "grade",
    "addin_employment_statuses": "employee_type",
    "addin_department_name": "department",
    "work_location_name": "afdeling",
    "addin_join_date": "join_date",
    "addin_termination_date": "termination_date",
    "addin_total_hk": "total_hk",
    "addin_total_overtime_duration": "total_overtime_hours",
    "addin_upah": "upah",
    "back_pay": "rapel",
    "addin_overtime": "overtime",
    "addin_total_allowance": "total_allowance",
    "addin_tunjangan_acting": "acting_allowance",
    "addin_rupiah_mangkir": "potongan_mangkir",
    "addin_pph21_deduction": "pph21",
    "addin_loan_deduction": "loan_deduction",
    "total_payable": "thp",
}

# Source columns summed into the total premium.
PREMIUM_COLUMNS = (
    "addin_premi_traksi",
    "addin_premi_tetap",
    "addin_premi_teknis",
    "addin_premi_lainnya",
    "addin_premi_supervisi",
    "addin_premi_support",
    "monthly_incentive",
)


def exclude_deleted(df: DataFrame) -> DataFrame:
    """Filter out soft-deleted rows and drop the ``deleted_at`` column."""
    return df.where(col("deleted_at").isNull()).drop("deleted_at")


def active_items(tables: Tables) -> DataFrame:
    """Return active payslips renamed per ``REPORT_COLUMN_NAMES``, replacing the premiums with ``total_premi``."""
    items_df = exclude_deleted(tables["payroll_data_items"]).withColumnsRenamed(
        REPORT_COLUMN_NAMES
    )
    return items_df.withColumn("total_premi", sum_money_columns(*PREMIUM_COLUMNS)).drop(
        *PREMIUM_COLUMNS
    )


def member_items(tables: Tables) -> DataFrame:
    """Return active payslips with a member id and a valid period, adding the period's start date as ``month``."""
    items_df = active_items(tables).withColumn("month", period_start(col("periode")))
    return items_df.where(all_not_null("member_id", "month"))


def previous_period(as_of: date) -> str:
    """Return the pay period due on ``as_of``, which is the previous calendar month."""
    return f"{as_of.replace(day=1) - timedelta(days=1):%Y-%m}"


def first_day_of(period: str) -> date:
    if not re.fullmatch(PERIOD_PATTERN, period):
        raise ValueError(f"{period!r} is not a period of the form yyyy-MM")
    return date.fromisoformat(f"{period}-01")


def periods_between(first_period: str, last_period: str) -> list[str]:
    """Return all periods from ``first_period`` to ``last_period``, inclusive."""
    start, end = (
        day.year * 12 + day.month - 1
        for day in map(first_day_of, (first_period, last_period))
    )
    if end < start:
        raise ValueError(
            f"the last period {last_period} lies before the first period {first_period}"
        )
    return [
        f"{month_index // 12:04d}-{month_index % 12 + 1:02d}"
        for month_index in range(start, end + 1)
    ]
