"""DuckDB reference queries that compute the landing jobs' expected results from the source tables."""

from ratoon.farm.duckdb_sql import (
    ENTRY_MONITORING,
    ENTRY_PROGRESS,
    WORK_ORDER_COMPLETION,
)
from ratoon.lake.duckdb_sql import LANDED_TIMESTAMP_FORMAT
from ratoon.payroll.duckdb_sql import CONTRIBUTION_PIVOT, PAYSLIPS

REALIZED_AREA = """
SELECT work_order_id, cell_agr_id, sum(total_area)::DECIMAL(28,4) AS realized_area
FROM cell_entries JOIN work_order_entries e ON e.id = work_order_entry_id GROUP BY ALL
"""

LANDED_REALIZED_AREA = (
    f"SELECT *, DATE '2024-01-15' AS extract_date FROM ({REALIZED_AREA})"
)

LANDED_WORK_ORDERS = f"""
SELECT * REPLACE (strftime(opening_date, {LANDED_TIMESTAMP_FORMAT}) AS opening_date,
        strftime(closing_date, {LANDED_TIMESTAMP_FORMAT}) AS closing_date),
    array_to_string(json_keys(to_json(o)), ',') AS field_names, DATE '2024-01-15' AS extract_date
FROM work_orders o
"""

DAILY_FARM_TOTALS = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, DATE '2024-01-15' AS extract_date, count(*) AS row_count,
        sum({area})::DECIMAL(28,4) AS area_total FROM {source}"""
    for name, source, area in (
        ("farm_work_orders", "work_orders", "NULL"),
        ("farm_work_order_entries", "work_order_entries", "NULL"),
        ("farm_cell_entries", "cell_entries", "total_area"),
        ("report_work_order_completion", f"({WORK_ORDER_COMPLETION})", "realized_area"),
        ("report_entry_progress", f"({ENTRY_PROGRESS})", "realized_area"),
        ("report_entry_monitoring", f"({ENTRY_MONITORING})", "entry_area"),
    )
)

MASTER_DATA_TOTALS = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, DATE '2024-01-15' AS extract_date, count(*) AS row_count,
        count(DISTINCT landed) AS distinct_rows FROM {source} landed"""
    for name, source in (
        ("farm_locations", "locations"),
        ("farm_cell_area_cultures", "cell_area_cultures"),
        ("report_realized_area", f"({REALIZED_AREA})"),
        ("report_contributions", f"({CONTRIBUTION_PIVOT})"),
    )
)

_PAY_TOTALS = """count(item_id) AS row_count, count(item_id) - count(total_income) AS null_income_rows,
    sum(total_income)::DECIMAL(28,2) AS income_total, sum(total_potongan)::DECIMAL(28,2) AS deduction_total,
    sum(thp)::DECIMAL(28,2) AS thp_total"""

MONTHLY_PAYROLL_TOTALS = f"""
SELECT 'payroll_' || source AS table_name, DATE '2023-12-01' AS extract_date, {_PAY_TOTALS}
FROM unnest(['estate_north', 'estate_south', 'mill']) sources (source)
LEFT JOIN ({PAYSLIPS}) ON db_name = source AND periode = '2023-12' GROUP BY source
"""

PAYROLL_BACKFILL_TOTALS = f"""
SELECT first_day::DATE AS extract_date, {_PAY_TOTALS}
FROM generate_series(DATE '2022-11-01', DATE '2023-12-01', INTERVAL 1 MONTH) months (first_day)
LEFT JOIN ({PAYSLIPS}) ON periode = strftime(first_day, '%Y-%m') GROUP BY 1
"""
