"""Social-insurance contributions per payslip."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from ratoon.functions.amounts import MONEY_TOTAL_TYPE, sum_money_columns
from ratoon.functions.text import FilterValues, matches_filter, map_code_to_label
from ratoon.operators.joins import filter_to_key_range
from ratoon.payroll.items import exclude_deleted
from ratoon.sources.lookups import lookup
from ratoon.sources.tables import Tables

# Maps each contribution code to its scheme: old age, death, pension, health, and work accident (four classes).
SCHEME_BY_CODE = {
    "JHT": "JHT",
    "JKM": "JKM",
    "JP": "JP",
    "KS": "KS",
    "JKK1": "JKK",
    "JKK2": "JKK",
    "JKK3": "JKK",
    "JKK4": "JKK",
}
UNKNOWN_SCHEME = "UNKNOWN"

# Some databases limit an IN list to this many values.
MAX_LISTED_REPORTS = 1000

PAYER_AMOUNTS = {
    "company": "corporate_contribution",
    "employee": "employee_contribution",
}

# Share columns summed into each payslip line. The first two lines are income; the others are deductions.
PAYSLIP_LINES = {
    "total_jkk": ("jkk_company", "jkm_company"),
    "total_bpjsks": ("ks_company",),
    "potongan_jamsostek": ("jkk_company", "jkm_company", "jht_employee", "jp_employee"),
    "potongan_bpjs_kesehatan": ("ks_company", "ks_employee"),
}


def scheme() -> Column:
    """Map ``bpjs_def`` to its scheme. Matching is exact, so lowercase or padded codes map to ``UNKNOWN_SCHEME``."""
    return coalesce(
        map_code_to_label(col("bpjs_def"), SCHEME_BY_CODE), lit(UNKNOWN_SCHEME)
    )


def report_periods(tables: Tables) -> DataFrame:
    return lookup(tables, "bpjs_report", "bpjs_report_id", periode="periode")


def filed_details(details_df: DataFrame, tables: Tables) -> DataFrame:
    """Inner join active details (batch or streaming) to their reports, adding ``periode`` and ``scheme``."""
    return (
        exclude_deleted(details_df)
        .join(report_periods(tables), "bpjs_report_id")
        .withColumn("scheme", scheme())
    )


def scheme_shares() -> list[Column]:
    """Build aggregate expressions for the company and employee share of each scheme, such as ``jht_company``.

    Uses conditional sums because ``pivot`` would return null for a missing scheme. Rows of other schemes add 0, so
    a share is null only when every row in the group belongs to that scheme and has a null amount.
    """
    return [
        F.sum(when(col("scheme") == scheme_name, col(amount_col)).otherwise(0))
        .cast(MONEY_TOTAL_TYPE)
        .alias(f"{scheme_name.lower()}_{payer}")
        for scheme_name in dict.fromkeys(SCHEME_BY_CODE.values())
        for payer, amount_col in PAYER_AMOUNTS.items()
    ]


def details_for_periods(tables: Tables, periods: FilterValues) -> DataFrame:
    """Return the filed details for ``periods``, or for all periods if it is ``None``.

    Details are stored in report order, so filtering on the selected report ids enables data skipping during the
    scan, which the join alone does not.
    """
    filed_df = filed_details(tables["bpjs_report_details"], tables)
    if periods is None:
        return filed_df
    period_filter = matches_filter(col("periode"), periods)
    reports_df = report_periods(tables).where(period_filter)
    return filter_to_key_range(
        filed_df, reports_df, "bpjs_report_id", list_up_to=MAX_LISTED_REPORTS
    ).where(period_filter)


def contribution_pivot(tables: Tables, periods: FilterValues = None) -> DataFrame:
    """Aggregate the ten shares per period, item and member, including details with no matching payroll item."""
    details_df = details_for_periods(tables, periods)
    return details_df.groupBy("periode", "payroll_data_item_id", "member_id").agg(
        *scheme_shares()
    )


def contribution_summary(tables: Tables, periods: FilterValues = None) -> DataFrame:
    """Compute the ``PAYSLIP_LINES`` per period, member and item."""
    line_cols = (
        sum_money_columns(*share_cols).alias(name)
        for name, share_cols in PAYSLIP_LINES.items()
    )
    return contribution_pivot(tables, periods).select(
        "member_id",
        "periode",
        "payroll_data_item_id",
        "jkk_company",
        "jkm_company",
        "ks_company",
        *line_cols,
    )
