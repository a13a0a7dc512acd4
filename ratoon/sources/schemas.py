"""Explicit schemas for reads that cannot use schema inference: streams and rows landed as JSON."""

from pyspark.sql.types import StructType

WORK_ORDERS = """
    id bigint, code string, status int, opening_date timestamp_ntz, closing_date timestamp_ntz,
    type_work_order_id bigint, production_unit_id bigint, project_id bigint, period_id bigint,
    culture_id bigint, team_id bigint
"""
WORK_ORDER_ENTRIES = """
    id bigint, work_order_id bigint, code string, execution_date timestamp_ntz, closing_date timestamp_ntz,
    status int
"""
ENTRY_CHANGES = """
    position bigint, committed_at timestamp_ntz, change_type string, entry_id bigint, new_work_order_id bigint,
    new_code string, new_execution_date timestamp_ntz, new_closing_date timestamp_ntz, new_status int
"""
CELL_ENTRIES = "id bigint, work_order_entry_id bigint, cell_agr_id bigint, total_area decimal(18,4)"
CONTRIBUTION_DETAILS = """
    bpjs_report_id bigint, payroll_data_item_id bigint, member_id bigint, bpjs_def string,
    corporate_contribution decimal(18,2), employee_contribution decimal(18,2), deleted_at timestamp_ntz
"""
LAKE_SNAPSHOTS = "table_name string, extract_date date, json_field string"
API_EXCHANGES = """
    request_id bigint, feed string, body_format string, url string, method string,
    headers array<struct<name: string, value: string>>, payload string, fetched_at timestamp_ntz,
    status_code int, body string
"""


def select_fields(ddl: str, *names: str) -> StructType:
    """Parse a DDL schema and return the named fields, or all fields if no names are given."""
    schema = StructType.fromDDL(ddl)
    return StructType([schema[name] for name in names]) if names else schema
