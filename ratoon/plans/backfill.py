"""Backfill payroll snapshots for a range of past months."""

from pyspark.sql.functions import col

from ratoon.functions.dates import period_start
from ratoon.lake.envelope import wrap
from ratoon.lake.snapshots import SnapshotTable
from ratoon.payroll.items import first_day_of, periods_between
from ratoon.payroll.report import payroll_of_periods
from ratoon.sources.tables import Tables


def backfill_payroll(
    tables: Tables, target: SnapshotTable, first_period: str, last_period: str
) -> int:
    """Overwrite the snapshot dated the first day of each period in the range and return the number of rows written.

    All months are processed in one scan, one join and one write. Months outside the range are not modified, and
    an interrupted run is safe to retry.
    """
    periods = periods_between(first_period, last_period)
    # Without the rebalance, every task would write a small file to every monthly partition.
    payroll_df = payroll_of_periods(tables, periods).hint("rebalance", "periode")
    envelopes_df = wrap(payroll_df, extract_date=period_start(col("periode")))
    return target.replace(
        envelopes_df, [first_day_of(period) for period in periods], payroll_df.schema
    )
