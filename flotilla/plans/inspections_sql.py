"""Reference SQL (DuckDB dialect) for the inspection reports and refreshes."""

from flotilla.plans.fleet_sql import exact_pct_sql

_COLS = ("inspection_id, client_id, inspector_id, status, scheduled_at, started_at, "
         "completed_at, metadata")
_CHANGE_ORDER = ("changed_at DESC NULLS LAST, completed_at DESC NULLS LAST, "
                 "started_at DESC NULLS LAST, status DESC NULLS LAST, metadata DESC NULLS LAST, "
                 # rows tied on the change order: the greatest remaining columns win
                 "client_id DESC NULLS LAST, inspector_id DESC NULLS LAST, "
                 "scheduled_at DESC NULLS LAST")
_MARK = ("mark AS (SELECT coalesce(max(completed_at), TIMESTAMP '1900-01-01') AS m "
         "FROM inspections)")

DIM_CLIENTS_SQL = "SELECT client_id, company_name, plan FROM client_accounts"

SOURCE_TABLE_SNAPSHOT_SQL = f"SELECT {_COLS} FROM inspections"

INSPECTIONS_WITH_CLIENTS_SQL = """
SELECT i.inspection_id, i.client_id, c.company_name, c.plan, i.status, i.scheduled_at,
       i.started_at, i.completed_at
FROM inspections i JOIN client_accounts c ON i.client_id = c.client_id
WHERE i.completed_at >= TIMESTAMP '2024-01-01' AND i.completed_at < TIMESTAMP '2025-01-01'
"""

LATEST_INSPECTIONS_SQL = INSPECTIONS_WITH_CLIENTS_SQL + """
ORDER BY completed_at DESC, inspection_id LIMIT 100
"""

INSPECTION_MONTHLY_METRICS_SQL = """
WITH done AS (
    SELECT client_id, completed_at, started_at,
           CASE WHEN json_valid(metadata)
                THEN json_extract_string(metadata, '$.inspection_type') END AS itype
    FROM inspections
    WHERE status = 'completed'
      AND completed_at >= TIMESTAMP '2024-01-01' AND completed_at < TIMESTAMP '2025-01-01'
      AND started_at IS NOT NULL AND completed_at IS NOT NULL AND completed_at >= started_at)
SELECT c.client_id, c.company_name,
       CAST(date_trunc('month', d.completed_at) AS DATE) AS inspection_month,
       coalesce(d.itype, 'unknown') AS inspection_type,
       count(*) AS total_completed_inspections,
       avg(datediff('minute', d.started_at, d.completed_at)) AS avg_duration_minutes
FROM done d JOIN client_accounts c ON d.client_id = c.client_id
GROUP BY 1, 2, 3, 4
ORDER BY 3, 2, 4
"""

# Completed inspections per inspector and completion month; mean over well-timed ones.
INSPECTOR_WORKLOAD_SQL = """
SELECT inspector_id, CAST(date_trunc('month', completed_at) AS DATE) AS inspection_month,
       count(*) AS total_completed_inspections,
       avg(datediff('minute', started_at, completed_at))
           FILTER (WHERE started_at IS NOT NULL AND completed_at >= started_at)
           AS avg_duration_minutes
FROM inspections
WHERE status = 'completed' AND completed_at IS NOT NULL
GROUP BY 1, 2
ORDER BY 2, 1
"""

TOP_CLIENTS_BY_FAILURE_RATE_SQL = f"""
WITH per_client AS (
    SELECT c.client_id, c.company_name, count(*) AS total_inspections,
           count(*) FILTER (WHERE i.status = 'failed') AS failed_inspections
    FROM inspections i JOIN client_accounts c ON i.client_id = c.client_id
    WHERE i.scheduled_at >= TIMESTAMP '2024-01-01' AND i.scheduled_at < TIMESTAMP '2025-01-01'
    GROUP BY 1, 2)
SELECT client_id, company_name, total_inspections, failed_inspections,
       {exact_pct_sql('failed_inspections', 'total_inspections')} AS failed_percentage
FROM per_client
ORDER BY failed_percentage DESC NULLS FIRST, failed_inspections DESC, client_id
LIMIT 3
"""

INCREMENTAL_SELECT_SQL = f"""
WITH {_MARK}
SELECT u.* FROM inspection_updates u, mark WHERE u.completed_at >= mark.m
"""

INCREMENTAL_MISSED_CHANGES_SQL = f"""
WITH {_MARK},
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY inspection_id ORDER BY {_CHANGE_ORDER}) AS rn
        FROM inspection_updates) WHERE rn = 1)
SELECT inspection_id, changed_at, completed_at,
       CASE WHEN completed_at IS NULL THEN 'null_cursor' ELSE 'before_cursor' END AS reason
FROM latest, mark
WHERE completed_at IS NULL OR completed_at < mark.m
"""


def _merge_sql(selection: str) -> str:
    return f"""
WITH {_MARK},
sel AS (SELECT u.* FROM inspection_updates u, mark WHERE {selection}),
win AS (
    SELECT {_COLS} FROM (
        SELECT *, row_number() OVER (PARTITION BY inspection_id ORDER BY {_CHANGE_ORDER}) AS rn
        FROM sel) WHERE rn = 1)
SELECT {_COLS} FROM inspections
WHERE inspection_id NOT IN (SELECT inspection_id FROM win)
UNION ALL
SELECT {_COLS} FROM win
"""


FCT_INSPECTIONS_INCREMENTAL_SQL = _merge_sql("u.completed_at >= mark.m")

FCT_INSPECTIONS_INCREMENTAL_LOOKBACK_SQL = _merge_sql(
    "u.completed_at >= mark.m - INTERVAL 30 DAY OR u.completed_at IS NULL")

INSPECTION_CHANGE_MERGE_SQL = _merge_sql("TRUE")
