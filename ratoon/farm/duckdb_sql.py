"""DuckDB reference queries for the field work results, implemented independently of the Spark code."""

from ratoon.functions.duckdb_sql import area_sum, percent, rounded_ratio

_STATUS = """CASE o.status WHEN 0 THEN 'Closed' WHEN 1 THEN 'Open' WHEN 2 THEN 'Pending' WHEN 3 THEN 'Canceled'
    WHEN 4 THEN 'Pending Approval' WHEN 5 THEN 'Registration In Progress' END"""
_MONITORING_STATUS = "CASE o.status WHEN 0 THEN 'Closed' WHEN 1 THEN 'Open' WHEN 5 THEN 'Registration in progress' END"

_WITH = f"""
WITH described AS (
    SELECT o.*, {_STATUS} AS wo_status, {_MONITORING_STATUS} AS monitoring_status,
        t.description AS wo_type, u.description AS company, u.code AS unit_code, j.description AS project,
        j.code AS project_code, p.description AS period, c.description AS culture, m.description AS team,
        t.id + u.id + j.id + p.id IS NOT NULL AS is_reported, is_reported AND m.id IS NOT NULL AS is_monitored
    FROM work_orders o
    LEFT JOIN lookups t ON t.id = o.type_work_order_id AND t.kind = 'work_order_type'
    LEFT JOIN lookups u ON u.id = o.production_unit_id AND u.kind = 'production_unit'
    LEFT JOIN lookups j ON j.id = o.project_id AND j.kind = 'project'
    LEFT JOIN lookups p ON p.id = o.period_id AND p.kind = 'period'
    LEFT JOIN lookups c ON c.id = o.culture_id AND c.kind = 'culture'
    LEFT JOIN lookups m ON m.id = o.team_id AND m.kind = 'team'
), layer AS (FROM locations WHERE kind = 'layer'
), place AS (
    SELECT c.id AS cell_id, p.id AS paddock_id, p.description AS paddock, b.id AS block_id, b.description AS block,
        f.id AS farm_id, f.description AS farm, r.id AS region_id, r.description AS region
    FROM locations c
    LEFT JOIN layer p ON p.id = c.parent_id LEFT JOIN layer b ON b.id = p.parent_id
    LEFT JOIN layer f ON f.id = b.parent_id LEFT JOIN layer r ON r.id = f.parent_id
    WHERE c.kind = 'cell_agr'
), process AS (
    SELECT p.id AS process_id, p.code AS operation_code, p.description AS operation,
        g.code AS operation_group_code, g.description AS operation_group, s.code AS subprocess_code,
        s.description AS subprocess, c.id AS catalogue_id, c.description AS catalogue_name
    FROM lookups p
    LEFT JOIN lookups g ON g.id = p.parent_id AND g.kind = 'process'
    LEFT JOIN lookups s ON s.id = g.parent_id AND s.kind = 'process'
    LEFT JOIN lookups c ON c.id = p.operation_id AND c.kind = 'operation'
    WHERE p.kind = 'process'
), line AS (
    SELECT l.id AS line_id, l.cell_agr_id AS cell_id, l.total_area, e.id AS entry_id, e.* EXCLUDE (id)
    FROM cell_entries l JOIN work_order_entries e ON e.id = l.work_order_entry_id
), realized AS (
    SELECT work_order_id, cell_id, {area_sum("total_area")} AS area FROM line GROUP BY ALL
), planned_area AS (
    SELECT DISTINCT id AS work_order_id, id_cell_os AS cell_id, area_cell_os AS planned_area FROM work_order_view
), planned_operation AS (
    SELECT DISTINCT id AS work_order_id, id_cell_os AS cell_id, id_operacao_os AS process_id
    FROM work_order_view WHERE id_cell_os + id_operacao_os IS NOT NULL
), plan_line AS (
    SELECT p.*, coalesce(r.area, 0) AS realized_area, r.area AS booked_area
    FROM (SELECT work_order_id, cell_id, max(planned_area) AS planned_area FROM planned_area
          WHERE cell_id IS NOT NULL AND work_order_id IN (SELECT id FROM work_orders) GROUP BY ALL) p
    LEFT JOIN realized r USING (work_order_id, cell_id)
), entry_area AS (
    SELECT work_order_entry_id AS entry_id, cell_agr_id AS cell_id, {area_sum("total_area")} AS realized_area
    FROM cell_entries GROUP BY ALL
), entry_variety AS (
    SELECT l.work_order_entry_id AS entry_id, l.cell_agr_id AS cell_id,
        string_agg(DISTINCT v.description, ', ' ORDER BY v.description) AS variety
    FROM plant_entries p
    JOIN lookups v ON v.id = p.variety_id AND v.kind = 'variety'
    JOIN cell_entries l ON l.id = p.work_order_cell_entry_id
    GROUP BY ALL
), project_area AS (SELECT DISTINCT cell_id, project_id, cell_area_id FROM cell_area_cultures
), crop AS (
    SELECT *, plant = 1 OR culture_stage_id IN (
        SELECT id FROM lookups WHERE kind = 'culture_stage' AND harvest_number = 1) AS is_first
    FROM cell_area_cultures
)
"""

WORK_ORDER_COMPLETION = f"""{_WITH}
SELECT DISTINCT o.code AS wo_code, a.planned_area, coalesce(r.area, 0) AS realized_area, project, period, culture,
    opening_date AS wo_open_date, closing_date AS wo_close_date, farm, block, paddock, wo_type,
    concat(subprocess_code, ' - ', process.subprocess) AS subprocess, wo_status,
    {percent("coalesce(r.area, 0)", "a.planned_area")} AS comp, company
FROM described o
LEFT JOIN planned_area a ON a.work_order_id = o.id
LEFT JOIN planned_operation USING (work_order_id, cell_id)
LEFT JOIN realized r USING (work_order_id, cell_id)
LEFT JOIN place USING (cell_id)
LEFT JOIN process USING (process_id)
WHERE is_reported
"""

FILTERED_COMPLETION = f"""{WORK_ORDER_COMPLETION}
AND company IN ('Velmora Cane', 'Tarsuk Plains') AND project_code IN ('PJ1', 'PJ2') AND o.status = 0
"""

ENTRY_PROGRESS = f"""{_WITH}
SELECT o.code AS wo_code, e.code AS entry_code, execution_date, a.planned_area,
    coalesce(r.realized_area, 0) AS realized_area, project, period, culture, opening_date AS wo_open_date,
    o.closing_date AS wo_close_date, farm, block, paddock, wo_type, operation_code, operation,
    operation_group_code, operation_group, subprocess_code, subprocess, variety, wo_status,
    {percent("coalesce(r.realized_area, 0)", "a.planned_area")} AS comp, company
FROM (SELECT id AS entry_id, * FROM work_order_entries) e
JOIN planned_area a USING (work_order_id)
JOIN place USING (cell_id)
LEFT JOIN planned_operation USING (work_order_id, cell_id)
LEFT JOIN process USING (process_id)
LEFT JOIN entry_area r USING (entry_id, cell_id)
LEFT JOIN entry_variety USING (entry_id, cell_id)
JOIN described o ON o.id = e.work_order_id
WHERE is_reported AND farm_id IS NOT NULL
"""

ENTRY_MONITORING = f"""{_WITH}
SELECT o.id AS work_order_id, o.code AS work_order_code, monitoring_status AS wo_status, wo_type AS work_order_type,
    company AS production_unit, project, period, team, e.id AS entry_id, e.code AS entry_code,
    e.closing_date::DATE AS entry_date, catalogue_name AS operation, region, farm, block, paddock,
    area_cell_lanc AS entry_area
FROM work_order_view v
JOIN described o USING (id)
JOIN work_order_entries e ON e.id = v.id_lanc
JOIN process ON process_id = v.id_operacao_lanc
JOIN place ON place.cell_id = v.id_cell_lanc
JOIN project_area USING (cell_id, project_id)
LEFT JOIN crop USING (cell_id, project_id, cell_area_id, period_id, culture_id)
WHERE is_monitored AND catalogue_id IS NOT NULL AND region_id IS NOT NULL
"""

FIRST_CROP_MONITORING = f"""{ENTRY_MONITORING}
AND is_first AND project IN ('Commercial Cane', 'Seed Cane')
AND concat(unit_code, ' - ', company) IN ('U01 - Velmora Cane', 'U02 - Tarsuk Plains', ' - Kivara Delta')
"""

CLOSED_PLANTING_MONITORING = (
    f"{ENTRY_MONITORING} AND o.type_work_order_id = 3 AND e.status = 2"
)

COMPLETION_ROLLUP = f"""{_WITH}
SELECT *, {percent("realized_area", "planned_area")} AS comp FROM (
    SELECT ['block', 'farm', 'region', 'total'][1 + bit_count(grouping(region_id, farm_id, block_id))] AS level,
        region_id, farm_id, block_id, count(*) AS plan_lines, {area_sum("planned_area")} AS planned_area,
        {area_sum("realized_area")} AS realized_area
    FROM plan_line LEFT JOIN place USING (cell_id) GROUP BY ROLLUP (region_id, farm_id, block_id))
"""

CUMULATIVE_PROGRESS = f"""{_WITH}
SELECT *, {percent("cumulative_area", "planned_area")} AS cumulative_comp FROM (
    SELECT p.work_order_id, p.cell_id, entry_id, execution_date, planned_area, a.realized_area AS entry_area,
        (sum(a.realized_area) OVER (PARTITION BY p.work_order_id, p.cell_id
            ORDER BY execution_date NULLS LAST, entry_id))::DECIMAL(28,4) AS cumulative_area
    FROM entry_area a
    JOIN work_order_entries e ON e.id = a.entry_id
    JOIN plan_line p USING (work_order_id, cell_id))
"""

TOP_OVERRUNS = f"""{_WITH}
SELECT production_unit_id, period_id,
    (row_number() OVER (PARTITION BY production_unit_id, period_id
        ORDER BY realized_area - planned_area DESC, work_order_id, cell_id))::INT AS position,
    work_order_id, cell_id, planned_area, realized_area, (realized_area - planned_area)::DECIMAL(28,4) AS excess_area
FROM plan_line JOIN work_orders ON id = work_order_id
WHERE planned_area > 0 AND realized_area > planned_area
QUALIFY position <= 10
"""

UNPLANNED_WORK = f"""{_WITH}
SELECT work_order_id, cell_id, count(DISTINCT entry_id) AS entries, {area_sum("total_area")} AS area,
    max(execution_date) AS last_execution, work_order_id IN (SELECT work_order_id FROM plan_line) AS order_has_plan
FROM line ANTI JOIN planned_area USING (work_order_id, cell_id)
WHERE cell_id IS NOT NULL AND work_order_id IN (SELECT id FROM work_orders)
GROUP BY work_order_id, cell_id
"""

EXECUTED_AREA_BY_TYPE = f"""{_WITH}
SELECT wo_type AS work_order_type, catalogue_name AS operation, date_trunc('month', e.closing_date)::DATE AS month,
    count(DISTINCT o.id) AS work_orders, count(DISTINCT e.id) AS entries, {area_sum("area_cell_lanc")} AS area
FROM (SELECT DISTINCT id, id_lanc, id_cell_lanc, id_operacao_lanc, area_cell_lanc FROM work_order_view) v
JOIN described o USING (id)
JOIN work_order_entries e ON e.id = id_lanc
LEFT JOIN process ON process_id = id_operacao_lanc
GROUP BY 1, 2, 3
"""

TEAM_MONTHLY_OUTPUT = f"""
SELECT *, (rank() OVER (PARTITION BY month ORDER BY area_per_day DESC))::INT AS month_rank FROM (
    SELECT *, {rounded_ratio("area", "work_days", 4)} AS area_per_day FROM (
        SELECT team_id, date_trunc('month', execution_date)::DATE AS month, t.description AS team,
            count(DISTINCT e.id) AS entries, count(DISTINCT execution_date::DATE) AS work_days,
            {area_sum("total_area")} AS area
        FROM work_order_entries e
        JOIN work_orders o ON o.id = e.work_order_id
        JOIN lookups t ON t.id = o.team_id AND t.kind = 'team'
        LEFT JOIN cell_entries l ON l.work_order_entry_id = e.id
        WHERE execution_date IS NOT NULL GROUP BY ALL))
"""

VARIETY_AREA_SHARE = f"""{_WITH}
SELECT period_id, variety_id, variety, count(*) AS lines, sum(portion) AS area,
    sum(portion) / sum(sum(portion)) OVER (PARTITION BY period_id) AS share
FROM (
    SELECT period_id, variety_id, v.description AS variety,
        total_area::DOUBLE / count(*) OVER (PARTITION BY line_id) AS portion
    FROM (SELECT DISTINCT work_order_cell_entry_id AS line_id, variety_id FROM plant_entries)
    JOIN lookups v ON v.id = variety_id AND v.kind = 'variety'
    JOIN line USING (line_id)
    JOIN work_orders o ON o.id = work_order_id
    WHERE total_area > 0)
GROUP BY 1, 2, 3
"""

CELL_WORK_SPELLS = f"""{_WITH}, worked AS (
    SELECT *, execution_date::DATE AS day FROM line WHERE cell_id IS NOT NULL AND execution_date IS NOT NULL
), beginning AS (
    SELECT DISTINCT cell_id, day FROM worked w
    WHERE NOT EXISTS (SELECT 1 FROM (SELECT DISTINCT cell_id, day FROM worked) b
                      WHERE b.cell_id = w.cell_id AND w.day - b.day BETWEEN 1 AND 7)
)
SELECT w.cell_id, b.day AS first_day, max(w.day) AS last_day, count(DISTINCT entry_id) AS entries,
    {area_sum("total_area")} AS area,
    (b.day - lag(max(w.day)) OVER (PARTITION BY w.cell_id ORDER BY b.day))::INT AS rest_days_before
FROM worked w ASOF JOIN beginning b ON w.cell_id = b.cell_id AND w.day >= b.day
GROUP BY w.cell_id, b.day
"""

OPEN_ORDER_AGING = """
SELECT *, coalesce(DATE '2024-01-15' - last_work_day, age_days)::INT AS idle_days, idle_days > 30 IS TRUE AS stalled
FROM (
    SELECT o.id AS work_order_id, o.status, production_unit_id, count(e.id) AS entries,
        max(execution_date::DATE) FILTER (execution_date::DATE <= '2024-01-15') AS last_work_day,
        (DATE '2024-01-15' - opening_date::DATE)::INT AS age_days
    FROM work_orders o LEFT JOIN work_order_entries e ON e.work_order_id = o.id
    WHERE o.status IN (1, 2, 4, 5) GROUP BY ALL)
"""

DAILY_OPEN_ORDERS = """
SELECT production_unit_id, day, count(*) FILTER (opened_on = day) AS opened,
    count(*) FILTER (closed_on = day) AS closed,
    count(*) FILTER (opened_on <= day AND (closed_on <= day) IS NOT TRUE) AS open_at_end
FROM (
    SELECT production_unit_id, opening_date::DATE AS opened_on, closing_date::DATE AS closed_on,
        unnest(generate_series(DATE '2022-11-01', DATE '2024-01-14', INTERVAL 1 DAY))::DATE AS day
    FROM work_orders WHERE opening_date IS NOT NULL AND (closing_date < opening_date) IS NOT TRUE)
GROUP BY 1, 2
"""

ORDER_CYCLE_TIME = """
SELECT production_unit_id, type_work_order_id, len(sorted) AS work_orders, list_avg(sorted) AS mean_minutes,
    sorted[(len(sorted) + 1) // 2] AS median_minutes, sorted[(9 * len(sorted) + 9) // 10] AS p90_minutes,
    sorted[-1] AS max_minutes
FROM (
    SELECT production_unit_id, type_work_order_id,
        list_sort(list((epoch_us(closing_date) - epoch_us(opening_date)) // 60000000)) AS sorted
    FROM work_orders WHERE status = 0 AND closing_date >= opening_date GROUP BY 1, 2)
"""

OVERLAPPING_ORDERS = """
WITH span AS (
    SELECT DISTINCT id, type_work_order_id, id_cell_os, opening_date AS opens,
        coalesce(closing_date, TIMESTAMP '2024-01-15') AS closes
    FROM work_orders JOIN work_order_view USING (id) WHERE status IS DISTINCT FROM 3 AND opening_date IS NOT NULL
)
SELECT a.id AS first_order_id, b.id AS second_order_id, type_work_order_id, count(*) AS shared_cells,
    greatest(a.opens, b.opens) AS overlap_start, least(a.closes, b.closes) AS overlap_end
FROM span a JOIN span b USING (type_work_order_id, id_cell_os)
WHERE a.id < b.id AND overlap_start < overlap_end GROUP BY ALL
"""

LINKED_ORDER_GROUPS = """
WITH RECURSIVE claim AS (
    SELECT DISTINCT id, id_cell_os AS cell_id FROM work_orders LEFT JOIN work_order_view USING (id)
    WHERE status IN (1, 2, 4, 5)
), link AS (SELECT DISTINCT a.id, b.id AS other FROM claim a JOIN claim b USING (cell_id)
), reach (origin, id) AS (
    SELECT id, id FROM claim UNION SELECT origin, other FROM reach JOIN link USING (id) WHERE other > origin
), member AS (SELECT id, min(origin) AS group_id FROM reach GROUP BY id)
SELECT id AS work_order_id, group_id, group_orders, group_cells
FROM member JOIN (
    SELECT group_id, count(DISTINCT id) AS group_orders, count(DISTINCT cell_id) AS group_cells
    FROM member JOIN claim USING (id) GROUP BY 1) USING (group_id)
"""

LOCATION_ANCESTRY = """
WITH RECURSIVE descent AS (
    SELECT id, kind, if(parent_id IS NULL, 'rooted', 'dangling') AS state, id AS top_id, 0 AS depth
    FROM locations l WHERE NOT EXISTS (SELECT 1 FROM locations p WHERE p.id = l.parent_id AND p.kind = 'layer')
    UNION ALL
    SELECT l.id, l.kind, state, top_id, depth + 1 FROM descent d JOIN locations l ON l.parent_id = d.id
    WHERE d.kind = 'layer'
)
SELECT id, coalesce(state, 'cyclic') AS state, top_id, depth FROM locations LEFT JOIN descent USING (id)
"""

LOCATION_SUBTREE_AREA = f"""
WITH RECURSIVE layer AS (FROM locations WHERE kind = 'layer'
), above (cell_id, layer_id) AS (
    SELECT id, parent_id FROM locations WHERE kind = 'cell_agr'
    UNION SELECT cell_id, parent_id FROM above JOIN layer ON id = layer_id
)
SELECT layer.id AS layer_id, count(DISTINCT cell_id) AS cells, count(DISTINCT cell_agr_id) AS worked_cells,
    {area_sum("total_area")} AS area
FROM layer LEFT JOIN above ON layer_id = layer.id LEFT JOIN cell_entries ON cell_agr_id = cell_id GROUP BY 1
"""

_FOREIGN_KEYS = (
    ("work_orders", "type_work_order_id", "lookups WHERE kind = 'work_order_type'"),
    ("work_orders", "production_unit_id", "lookups WHERE kind = 'production_unit'"),
    ("work_orders", "project_id", "lookups WHERE kind = 'project'"),
    ("work_orders", "period_id", "lookups WHERE kind = 'period'"),
    ("work_orders", "culture_id", "lookups WHERE kind = 'culture'"),
    ("work_orders", "team_id", "lookups WHERE kind = 'team'"),
    ("work_order_entries", "work_order_id", "work_orders"),
    ("cell_entries", "work_order_entry_id", "work_order_entries"),
    ("cell_entries", "cell_agr_id", "locations WHERE kind = 'cell_agr'"),
    ("plant_entries", "work_order_cell_entry_id", "cell_entries"),
    ("plant_entries", "variety_id", "lookups WHERE kind = 'variety'"),
    ("work_order_view", "id", "work_orders"),
    ("work_order_view", "id_lanc", "work_order_entries"),
    ("work_order_view", "id_cell_os", "locations WHERE kind = 'cell_agr'"),
    ("work_order_view", "id_cell_lanc", "locations WHERE kind = 'cell_agr'"),
    ("work_order_view", "id_operacao_os", "lookups WHERE kind = 'process'"),
    ("work_order_view", "id_operacao_lanc", "lookups WHERE kind = 'process'"),
)

LINK_AUDIT = " UNION ALL ".join(
    f"""SELECT '{table}.{column}' AS link, count(*) AS row_count, count(*) - count(r.{column}) AS null_rows,
        count(r.{column}) - count(t.id) AS dangling_rows,
        count(DISTINCT r.{column}) - count(DISTINCT t.id) AS dangling_values
    FROM {table} r LEFT JOIN (SELECT id FROM {target}) t ON t.id = r.{column}"""
    for table, column, target in _FOREIGN_KEYS
)

MONITORING_DROP_REASONS = f"""{_WITH}
SELECT CASE WHEN o.id IS NULL THEN 'order' WHEN NOT is_monitored THEN 'header' WHEN e.id IS NULL THEN 'entry'
        WHEN catalogue_id IS NULL THEN 'operation' WHEN place.cell_id IS NULL THEN 'cell'
        WHEN region_id IS NULL THEN 'layers' WHEN a.cell_id IS NULL THEN 'cell_area' ELSE 'kept' END AS reason,
    production_unit_id, count(*) AS view_rows, {area_sum("area_cell_lanc")} AS area
FROM work_order_view v
LEFT JOIN described o ON o.id = v.id
LEFT JOIN work_order_entries e ON e.id = v.id_lanc
LEFT JOIN process ON process_id = v.id_operacao_lanc
LEFT JOIN place ON place.cell_id = v.id_cell_lanc
LEFT JOIN (SELECT DISTINCT cell_id, project_id FROM project_area) a
    ON a.cell_id = v.id_cell_lanc AND a.project_id = o.project_id
GROUP BY 1, 2
"""

VIEW_STALENESS = """
SELECT entry_id, cell_id,
    CASE WHEN NOT bool_or(in_view) THEN 'missing_in_view' WHEN bool_and(in_view) THEN 'missing_in_source'
        WHEN max(shown) IS DISTINCT FROM sum(booked) THEN 'area_differs' END AS finding,
    max(shown) AS view_area, sum(booked)::DECIMAL(28,4) AS source_area
FROM (SELECT id_lanc, id_cell_lanc, true, area_cell_lanc, NULL FROM work_order_view
      UNION ALL SELECT work_order_entry_id, cell_agr_id, false, NULL, total_area FROM cell_entries
     ) sides (entry_id, cell_id, in_view, shown, booked)
WHERE entry_id IS NOT NULL AND cell_id IS NOT NULL GROUP BY 1, 2 HAVING finding IS NOT NULL
"""

ENTRY_VALIDATION = """
SELECT entry_id, broken = '' AS is_valid, nullif(broken, '') AS reasons FROM (
    SELECT e.id AS entry_id, concat_ws(',',
        if(o.id IS NULL, 'no_order', NULL),
        if(execution_date IS NULL, 'no_execution_date', NULL),
        if(execution_date < opening_date, 'before_opening', NULL),
        if(e.closing_date < execution_date, 'closed_before_execution', NULL),
        if(e.status = 2 AND e.closing_date IS NULL, 'closed_without_date', NULL),
        if(EXISTS (FROM cell_entries WHERE work_order_entry_id = e.id), NULL, 'no_lines'),
        if(EXISTS (FROM cell_entries WHERE work_order_entry_id = e.id AND coalesce(total_area, -1) < 0),
           'bad_area', NULL)) AS broken
    FROM work_order_entries e LEFT JOIN work_orders o ON o.id = e.work_order_id)
"""

DUPLICATE_ENTRIES = f"""{_WITH}
SELECT entry_id, min(entry_id) OVER (PARTITION BY work_order_id, execution_date, content) AS original_entry_id,
    work_order_id, lines, area
FROM (SELECT entry_id, work_order_id, execution_date, count(*) AS lines, {area_sum("total_area")} AS area,
          list((cell_id, total_area) ORDER BY cell_id, total_area) AS content
      FROM line WHERE work_order_id IS NOT NULL AND execution_date IS NOT NULL GROUP BY 1, 2, 3)
QUALIFY entry_id <> original_entry_id
"""

PROGRESS_FAN_OUT = f"""{_WITH}, shown AS (
    SELECT e.work_order_id, e.id AS entry_id, a.cell_id, count(*) AS copies, coalesce(max(r.realized_area), 0) AS area
    FROM work_order_entries e
    JOIN planned_area a USING (work_order_id)
    JOIN place USING (cell_id)
    LEFT JOIN planned_operation USING (work_order_id, cell_id)
    LEFT JOIN entry_area r ON r.entry_id = e.id AND r.cell_id = a.cell_id
    WHERE farm_id IS NOT NULL AND e.work_order_id IN (SELECT id FROM described WHERE is_reported) GROUP BY 1, 2, 3
)
SELECT work_order_id, count(DISTINCT entry_id) AS entries, sum(copies)::BIGINT AS report_rows,
    {area_sum("area")} AS realized_area, {area_sum("area * copies")} AS summed_area
FROM shown GROUP BY 1
"""

ORDER_HEADERS = f"""{_WITH}
SELECT id AS work_order_id, code AS wo_code, opening_date AS wo_open_date, closing_date AS wo_close_date, wo_type,
    wo_status, company, project_code, project, period, culture
FROM described WHERE is_reported
"""
CHOSEN_ORDERS = f"{ORDER_HEADERS} AND project_code IN ('PJ1', 'PJ2')"
MONITORED_ORDERS = f"""{_WITH}
SELECT id AS work_order_id, monitoring_status AS wo_status, team FROM described WHERE is_monitored
"""
ORDER_CULTURES = f"{_WITH} SELECT id AS work_order_id, culture, team FROM described"
FULLY_PLACED_CELLS = f"{_WITH} SELECT * FROM place WHERE region_id IS NOT NULL"
PLACED_CELLS = f"{_WITH} SELECT * EXCLUDE (region_id, region) FROM place"
PLANNED_AREAS = f"{_WITH} SELECT * FROM planned_area"
PLANNED_OPERATIONS = f"{_WITH} SELECT * FROM planned_operation"
SUBPROCESS_LABELS = f"""{_WITH}
SELECT DISTINCT work_order_id, cell_id, planned_area,
    if(process_id IS NULL, NULL, concat(subprocess_code, ' - ', process.subprocess)) AS subprocess
FROM planned_area LEFT JOIN planned_operation USING (work_order_id, cell_id) LEFT JOIN process USING (process_id)
"""
BOOKED_LINES = f"""{_WITH}
SELECT line_id, entry_id, work_order_id, cell_id, production_unit_id, total_area
FROM line JOIN work_orders ON id = work_order_id
"""
ENTRY_AREAS = f"{_WITH} SELECT * FROM entry_area"
ENTRY_VARIETIES = f"{_WITH} SELECT * FROM entry_variety"
ENTRY_CLOSING_DAYS = """
SELECT id AS entry_id, code AS entry_code, closing_date::DATE AS entry_date FROM work_order_entries
"""
PLAN_AGAINST_ACTUAL = f"""{_WITH}
SELECT work_order_id, cell_id, planned_area, booked_area AS realized_area FROM plan_line
"""
REALIZED_OR_ZERO = f"""{_WITH}
SELECT a.*, coalesce(area, 0) AS realized_area FROM planned_area a LEFT JOIN realized USING (work_order_id, cell_id)
"""
CELL_COMPLETION = f"""{_WITH}
SELECT work_order_id, cell_id, {percent("realized_area", "planned_area")} AS comp FROM plan_line
"""
ENTRY_PLAN_PAIRS = f"""{_WITH}
SELECT work_order_id, id AS entry_id, cell_id, process_id
FROM work_order_entries JOIN planned_operation USING (work_order_id)
"""
EXECUTED_PROJECT_AREAS = f"""{_WITH}
SELECT id AS work_order_id, id_lanc AS entry_id, cell_id, cell_area_id, area_cell_lanc AS entry_area
FROM work_order_view JOIN work_orders o USING (id)
JOIN project_area a ON a.cell_id = id_cell_lanc AND a.project_id = o.project_id
"""
CLOSED_EXECUTIONS = """
SELECT o.id AS work_order_id, id_cell_lanc AS cell_id, e.id AS entry_id, e.closing_date::DATE AS entry_date,
    area_cell_lanc AS entry_area
FROM work_order_view JOIN work_orders o USING (id) JOIN work_order_entries e ON e.id = id_lanc
WHERE type_work_order_id = 3 AND e.status = 2
"""
FIRST_CROPS = f"{_WITH} SELECT cell_id, project_id, cell_area_id, period_id, culture_id FROM crop WHERE is_first"
