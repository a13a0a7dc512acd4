"""DuckDB batch queries that reproduce the final results of the streaming jobs."""

from ratoon.functions.duckdb_sql import area_sum, money_sum, percent
from ratoon.lake import duckdb_sql as lake_sql

STATUS_EVENTS = lake_sql.STATUS_CHANGES

LANDED_ENTRIES = f"""
SELECT id, work_order_id, code, status, strftime(execution_date, {lake_sql.LANDED_TIMESTAMP_FORMAT}) AS execution_date,
    date_trunc('month', closing_date)::DATE AS extract_date
FROM work_order_entries WHERE closing_date IS NOT NULL
"""

CELL_COMPLETION = f"""
SELECT *, {percent("realized_area", "planned_area")} AS comp FROM (
    SELECT work_order_id, cell_agr_id AS cell_id, planned_area, count(*) AS lines,
        {area_sum("total_area")} AS realized_area
    FROM cell_entries
    JOIN work_order_entries e ON e.id = work_order_entry_id
    JOIN (SELECT id AS work_order_id, id_cell_os AS cell_agr_id, max(area_cell_os) AS planned_area
          FROM work_order_view SEMI JOIN work_orders USING (id) GROUP BY ALL) USING (work_order_id, cell_agr_id)
    GROUP BY ALL)
"""

DAILY_AREA = f"""
SELECT execution_date::DATE AS day, count(*) AS lines, {area_sum("total_area")} AS area,
    {area_sum("if(closing_date > execution_date + INTERVAL 168 HOUR, total_area, 0)")} AS late_area
FROM cell_entries JOIN work_order_entries e ON e.id = work_order_entry_id
WHERE execution_date IS NOT NULL GROUP BY 1
"""

CONTRIBUTION_TOTALS = f"""
SELECT periode,
    CASE WHEN bpjs_def IN ('JHT', 'JKM', 'JP', 'KS') THEN bpjs_def
        WHEN regexp_full_match(bpjs_def, 'JKK[1-4]') THEN 'JKK' ELSE 'UNKNOWN' END AS scheme,
    count(*) AS details, {money_sum("corporate_contribution")} AS company_total,
    {money_sum("employee_contribution")} AS employee_total
FROM bpjs_report_details JOIN lookups ON id = bpjs_report_id AND kind = 'bpjs_report'
WHERE deleted_at IS NULL GROUP BY 1, 2
"""

REPLICATED_ENTRIES = """
WITH deciding AS (
    SELECT * FROM entry_changes
    WHERE position > ALL (SELECT position FROM entry_changes WHERE committed_at < TIMESTAMP '2024-01-01')
    QUALIFY position = max(position) OVER (PARTITION BY entry_id))
SELECT id, work_order_id, code, execution_date, closing_date, status, NULL::BIGINT AS last_position
FROM work_order_entries ANTI JOIN deciding ON id = entry_id
UNION ALL
SELECT entry_id, new_work_order_id, new_code, new_execution_date, new_closing_date, new_status, position
FROM deciding WHERE change_type <> 'delete'
"""
