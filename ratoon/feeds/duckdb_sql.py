"""DuckDB reference queries for the feeds, independent of the Spark code. DuckDB cannot parse XML."""

from ratoon.lake.duckdb_sql import text

_WITH = "WITH exchange AS (SELECT DISTINCT ON (request_id) * FROM api_exchanges)"

CAPTURED_JSON = f"""{_WITH}
SELECT request_id, url, status_code, body AS json_field FROM exchange WHERE body_format = 'json'
"""

DATE_LABELS = f"""{_WITH}
SELECT request_id, (fetched_at + INTERVAL 7 HOUR)::DATE AS daily_label,
    date_trunc('month', fetched_at)::DATE AS monthly_label, strftime(monthly_label - 1, '%Y-%m') AS pay_period
FROM exchange
"""
CALLS_PER_DAILY_LABEL = (
    f"SELECT daily_label, count(*) AS calls FROM ({DATE_LABELS}) GROUP BY 1"
)
CALLS_PER_MONTHLY_LABEL = (
    f"SELECT monthly_label, count(*) AS calls FROM ({DATE_LABELS}) GROUP BY 1"
)
CALLS_PER_PAY_PERIOD = (
    f"SELECT pay_period, count(*) AS calls FROM ({DATE_LABELS}) GROUP BY 1"
)

CAPTURE_HEALTH = f"""{_WITH}, judged AS (
    SELECT *, status_code BETWEEN 200 AND 299 AS answered, (answered AND body <> '') IS TRUE AS good FROM exchange
)
SELECT feed, (fetched_at + INTERVAL 7 HOUR)::DATE AS extract_date, count(*) AS calls,
    count(*) FILTER (answered IS NULL) AS timeouts, count(*) FILTER (NOT answered) AS errors,
    count(*) FILTER (answered AND NOT good) AS empty_bodies, count(*) FILTER (NOT good_since) AS unrecovered
FROM (SELECT *, bool_or(good) OVER (PARTITION BY url, method, payload ORDER BY fetched_at DESC) AS good_since
      FROM judged)
GROUP BY 1, 2
"""

WEATHER_READINGS = f"""{_WITH}, element AS (
    SELECT request_id, fetched_at, unnest(elements) AS doc, generate_subscripts(elements, 1) AS place
    FROM (SELECT *, try_cast(body AS JSON) -> '$[*]' AS elements
          FROM exchange WHERE feed = 'weather' AND status_code = 200)
)
SELECT {text("station")} AS station, try_cast({text("day")} AS DATE) AS day,
    try_cast((doc -> 'rain_mm')::VARCHAR AS DOUBLE) AS rain_mm,
    try_cast((doc -> 'temp_c')::VARCHAR AS DOUBLE) AS temp_c, request_id
FROM element WHERE station IS NOT NULL AND day::VARCHAR = {text("day")}
QUALIFY row_number() OVER (PARTITION BY station, day ORDER BY fetched_at DESC, request_id DESC, place DESC) = 1
"""
