"""DuckDB SQL reference queries for the lake results, implemented independently of the Spark code."""


def extract_integer(field: str, data_type: str = "BIGINT") -> str:
    digits = f"regexp_extract((doc -> '$.{field}')::VARCHAR, '^(-?[0-9]+)([.]0+)?$', 1)"
    return f"try_cast({digits} AS {data_type})"


def text(field: str) -> str:
    return f"if(json_type(doc, '$.{field}') = 'VARCHAR', doc ->> '$.{field}', NULL)"


def _extract_timestamp(field: str) -> str:
    return f"try_strptime({text(field)}, '%Y-%m-%dT%H:%M:%S.%g')"


OBJECTS = """
SELECT *, if(json_type(parsed) = 'OBJECT', parsed, NULL) AS doc
FROM (SELECT *, try_cast(json_field AS JSON) AS parsed FROM lake_snapshots)
"""

_WITH = f"""
WITH decoded AS (
    SELECT table_name, json_field, doc, {extract_integer("work_order_id")} AS work_order_id,
        {extract_integer("id")} AS id, extract_date, {text("code")} AS code, {extract_integer("status", "INT")} AS status,
        {_extract_timestamp("opening_date")} AS opening_date, {_extract_timestamp("closing_date")} AS closing_date,
        {extract_integer("type_work_order_id")} AS type_work_order_id,
        {extract_integer("production_unit_id")} AS production_unit_id, {extract_integer("project_id")} AS project_id,
        {extract_integer("period_id")} AS period_id, {extract_integer("culture_id")} AS culture_id,
        {extract_integer("team_id")} AS team_id
    FROM ({OBJECTS})
), record AS (
    FROM decoded WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY table_name, extract_date, id ORDER BY json_field DESC) = 1
), seen AS (
    SELECT * EXCLUDE (table_name, json_field, doc, work_order_id) FROM record WHERE table_name = 'farm_work_order'
), snapshot AS (
    SELECT extract_date, row_number() OVER by_date AS number, lead(extract_date) OVER by_date AS next_date
    FROM (SELECT DISTINCT extract_date FROM lake_snapshots WHERE table_name = 'farm_work_order')
    WINDOW by_date AS (ORDER BY extract_date)
), newest AS (FROM seen WHERE extract_date = (SELECT max(extract_date) FROM snapshot))
"""

LATEST_ORDERS = f"{_WITH} SELECT * FROM newest"

ORDER_CHANGES = f"""{_WITH}, sides AS (
    SELECT s.next_date AS later, s.extract_date AS earlier, r.* FROM snapshot s JOIN seen r
    ON r.extract_date IN (s.extract_date, s.next_date) WHERE s.next_date IS NOT NULL
)
SELECT later AS extract_date, id, earlier AS previous_date,
    CASE WHEN a.extract_date IS NULL THEN 'inserted' WHEN b.extract_date IS NULL THEN 'deleted' ELSE 'updated' END
        AS change,
    if(change = 'updated', concat_ws(',',
        if(a.status IS DISTINCT FROM b.status, 'status', NULL),
        if(a.closing_date IS DISTINCT FROM b.closing_date, 'closing_date', NULL),
        if(a.team_id IS DISTINCT FROM b.team_id, 'team_id', NULL)), NULL) AS changed_fields
FROM (FROM sides WHERE extract_date = earlier) a
FULL JOIN (FROM sides WHERE extract_date = later) b USING (later, earlier, id)
WHERE changed_fields IS DISTINCT FROM ''
"""

ORDER_HISTORY = f"""{_WITH}
SELECT id, min(extract_date) AS valid_from, last(next_date ORDER BY extract_date) AS valid_to,
    (row_number() OVER (PARTITION BY id ORDER BY min(extract_date)))::INT AS version, status, team_id
FROM (SELECT *, number - row_number() OVER (PARTITION BY id, status, team_id ORDER BY number) AS island
      FROM seen JOIN snapshot USING (extract_date))
GROUP BY id, status, team_id, island
"""

CURRENT_ORDERS = f"""{_WITH}
SELECT id, code, status, team_id, min(extract_date) OVER (PARTITION BY id) AS first_seen, extract_date AS last_seen,
    extract_date < (SELECT max(extract_date) FROM snapshot) AS is_deleted
FROM seen QUALIFY extract_date = max(extract_date) OVER (PARTITION BY id)
"""

SOURCE_RECONCILIATION = f"""{_WITH}
SELECT id, CASE WHEN s.id IS NULL THEN 'only_in_lake' WHEN l.id IS NULL THEN 'only_in_source' ELSE 'differs' END
        AS finding,
    l.status AS lake_status, s.status AS source_status, l.team_id AS lake_team_id, s.team_id AS source_team_id
FROM newest l FULL JOIN work_orders s USING (id)
WHERE (l.id, l.code, l.status, l.team_id) IS DISTINCT FROM (s.id, s.code, s.status, s.team_id)
"""

STATUS_CHANGES = f"""{_WITH}
SELECT b.id, b.extract_date, a.extract_date AS previous_date, a.status AS old_status, b.status AS new_status
FROM seen b ASOF JOIN seen a ON a.id = b.id AND b.extract_date > a.extract_date
WHERE a.status IS DISTINCT FROM b.status
"""

STATUS_TRANSITIONS = f"""
SELECT old_status, new_status, count(*) AS transitions, count(DISTINCT id) AS work_orders
FROM ({STATUS_CHANGES}) GROUP BY 1, 2
"""

ORDER_AS_OF_ENTRY = f"""{_WITH}
SELECT e.id AS entry_id, work_order_id, extract_date AS snapshot_date, s.status AS order_status, team_id
FROM work_order_entries e LEFT JOIN seen s ON s.id = work_order_id AND extract_date <= execution_date::DATE
QUALIFY row_number() OVER (PARTITION BY e.id ORDER BY extract_date DESC) = 1
"""

ENTRY_BACKLOG = f"""{_WITH}
SELECT e.extract_date, o.production_unit_id, count(*) AS entries,
    count(*) FILTER (e.status IS DISTINCT FROM 2) AS unclosed_entries,
    count(DISTINCT e.work_order_id) FILTER (e.status IS DISTINCT FROM 2) AS unclosed_orders
FROM record e LEFT JOIN seen o ON o.extract_date = e.extract_date AND o.id = e.work_order_id
WHERE e.table_name = 'farm_recent_entry' GROUP BY 1, 2
"""

SNAPSHOT_AUDIT = f"""{_WITH}
SELECT table_name, extract_date, count(*) AS row_count, count(*) - count(id) AS bad_rows,
    count(DISTINCT id) AS distinct_ids, count(id) - count(DISTINCT json_field) FILTER (id IS NOT NULL) AS repeated_rows,
    count(DISTINCT id) FILTER (json_field <> least_text) AS conflicting_ids,
    lag(count(*)) OVER (PARTITION BY table_name ORDER BY extract_date) AS previous_rows,
    row_count < previous_rows / 2 IS TRUE AS shrunk
FROM (SELECT *, min(json_field) OVER (PARTITION BY table_name, extract_date, id) AS least_text FROM decoded)
GROUP BY 1, 2
"""

SCALAR_FIELDS = f"""
SELECT table_name, extract_date, field, doc -> field AS value,
    CASE json_type(value) WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS type
FROM (SELECT *, unnest(json_keys(doc)) AS field FROM ({OBJECTS}))
"""

SCHEMA_DRIFT = f"""
WITH profile AS (
    SELECT table_name, extract_date, field, count(*) AS present, count(*) - count(type) AS missing,
        string_agg(DISTINCT type, ',' ORDER BY type) AS types
    FROM ({SCALAR_FIELDS}) GROUP BY 1, 2, 3
), snapshot AS (
    SELECT *, lag(extract_date) OVER (PARTITION BY table_name ORDER BY extract_date) AS earlier
    FROM (SELECT DISTINCT table_name, extract_date FROM ({OBJECTS}) WHERE doc IS NOT NULL)
), wanted AS (
    SELECT DISTINCT s.*, field FROM snapshot s
    JOIN profile p ON p.table_name = s.table_name AND p.extract_date IN (s.extract_date, earlier)
)
SELECT w.table_name, w.extract_date, w.field, coalesce(b.present, 0) AS present_rows,
    coalesce(b.missing, 0) AS null_rows, b.types AS json_types,
    CASE WHEN earlier IS NULL THEN 'first' WHEN a.present IS NULL THEN 'added' WHEN b.present IS NULL THEN 'dropped'
        WHEN a.types <> b.types THEN 'retyped' ELSE 'same' END AS change
FROM wanted w
LEFT JOIN profile b USING (table_name, extract_date, field)
LEFT JOIN profile a ON (a.table_name, a.extract_date, a.field) = (w.table_name, earlier, w.field)
"""

PARTITION_CALENDAR = """
SELECT table_name, day, bool_or(extract_date = day) AS is_present,
    max(extract_date) FILTER (extract_date <= day) AS last_available, (day - last_available)::INT AS days_stale
FROM (SELECT *, unnest(generate_series(DATE '2023-12-25', DATE '2024-01-14', INTERVAL 1 DAY))::DATE AS day
      FROM (SELECT DISTINCT table_name, extract_date FROM lake_snapshots))
GROUP BY 1, 2
"""

LANDED_TIMESTAMP_FORMAT = "'%Y-%m-%dT%H:%M:%S.%g'"

WRAPPED_ENTRIES = f"""
SELECT to_json(e)::VARCHAR AS json_field FROM (
    SELECT * REPLACE (strftime(execution_date, {LANDED_TIMESTAMP_FORMAT}) AS execution_date,
        strftime(closing_date, {LANDED_TIMESTAMP_FORMAT}) AS closing_date) FROM work_order_entries) e
"""
WRITTEN_LINES = "SELECT * FROM cell_entries"
EXPORTED_LINES = "SELECT COLUMNS(*)::VARCHAR FROM cell_entries"
