"""Entry points that run the payroll reports on a directory of Parquet tables."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from ratoon.payroll import audit, contributions, costs, workforce
from ratoon.payroll.items import previous_period
from ratoon.run_dates import AS_OF, HISTORY_START_DATE
from ratoon.sources.tables import ParquetFolder


def contribution_summary(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the previous month's contribution income and deductions per payslip."""
    return contributions.contribution_summary(
        ParquetFolder(spark, data_dir), [previous_period(as_of)]
    )


def contribution_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the company and employee shares of the five schemes per period, item and member."""
    return contributions.contribution_pivot(ParquetFolder(spark, data_dir))


def payroll_cost_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payroll costs per period, department and work location, with subtotals."""
    return costs.cost_rollup(ParquetFolder(spark, data_dir))


def payroll_year_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return year-to-date wages, tax and take-home pay for each member."""
    return costs.year_to_date(ParquetFolder(spark, data_dir))


def pay_month_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month changes in take-home pay of more than 20%."""
    return costs.pay_changes(ParquetFolder(spark, data_dir))


def approx_pay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of take-home pay per period and grade."""
    return costs.pay_quantiles(ParquetFolder(spark, data_dir))


def headcount_movement(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count joiners, leavers and transfers, skipping the first month of history because it has no baseline."""
    second_month = f"{HISTORY_START_DATE + timedelta(days=31):%Y-%m}"
    return workforce.headcount_movement(
        ParquetFolder(spark, data_dir), second_month, previous_period(as_of)
    )


def employee_assignment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's department, work location and grade history."""
    return workforce.assignment_history(ParquetFolder(spark, data_dir))


def take_home_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payslips whose take-home pay does not equal income minus deductions."""
    return audit.take_home_reconciliation(ParquetFolder(spark, data_dir))


def contribution_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contributions without a matching payslip, and payslips without contributions."""
    return audit.contribution_gaps(ParquetFolder(spark, data_dir))


def payslip_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate payslips and those with negative pay, an invalid period or a period outside employment."""
    return audit.payslip_exceptions(ParquetFolder(spark, data_dir))


def overtime_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payslips with overtime far above the department's median for the same month."""
    return audit.overtime_outliers(ParquetFolder(spark, data_dir))


def payroll_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 5% sample of payslips, stratified by period and department."""
    return audit.audit_sample(ParquetFolder(spark, data_dir))
