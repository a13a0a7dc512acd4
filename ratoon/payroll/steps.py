"""Intermediate results of the payroll report, for debugging unexpected values."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ratoon.payroll import contributions, items, report
from ratoon.run_dates import AS_OF
from ratoon.sources.tables import ParquetFolder


def renamed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the renamed report columns from the active payslips."""
    return items.active_items(ParquetFolder(spark, data_dir)).select(
        *items.REPORT_COLUMN_NAMES.values()
    )


def items_due(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return the active payslips for the month before ``as_of``."""
    due_df = items.active_items(ParquetFolder(spark, data_dir)).where(
        col("periode") == items.previous_period(as_of)
    )
    return due_df.select("item_id", "db_name", "member_id", "periode", "thp")


def active_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contribution details, excluding soft-deleted rows."""
    return items.exclude_deleted(ParquetFolder(spark, data_dir)["bpjs_report_details"])


def scheme_details(
    spark: SparkSession, data_dir: str, scheme: str = "JKK"
) -> DataFrame:
    """Return the active details whose contribution code belongs to ``scheme``."""
    codes = [
        code
        for code, scheme_name in contributions.SCHEME_BY_CODE.items()
        if scheme_name == scheme
    ]
    return active_details(spark, data_dir).where(col("bpjs_def").isin(codes))


def report_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the ten shares per filed report, for reconciliation with the insurer's invoice."""
    tables = ParquetFolder(spark, data_dir)
    details_df = contributions.filed_details(tables["bpjs_report_details"], tables)
    return details_df.groupBy("bpjs_report_id", "periode").agg(
        *contributions.scheme_shares()
    )


def matched_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active payslip's contribution lines, joined on period, item id and member (null if unmatched)."""
    return report.payslips(ParquetFolder(spark, data_dir)).select(
        "item_id", *contributions.PAYSLIP_LINES
    )


def payslip_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the totals of each active payslip. A total is null if any of its components is null."""
    total_cols = ("total_premi", "total_income", "potongan_pinjaman", "total_potongan")
    return report.payslips(ParquetFolder(spark, data_dir)).select(
        "item_id", *total_cols
    )
