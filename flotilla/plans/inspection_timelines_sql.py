"""Reference SQL (DuckDB dialect) for inspections over time, by comparing rows directly."""

from flotilla.plans.fleet_sql import exact_pct_sql
from flotilla.schemas import INSPECTION_COLUMNS

_COLS = ", ".join(INSPECTION_COLUMNS)

INSPECTIONS_HISTORY_SQL = f"""
WITH one_each AS (
    SELECT * FROM inspection_updates WHERE inspection_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY inspection_id, changed_at ORDER BY
        completed_at DESC NULLS LAST, started_at DESC NULLS LAST, status DESC NULLS LAST,
        metadata DESC NULLS LAST, client_id DESC NULLS LAST, inspector_id DESC NULLS LAST,
        scheduled_at DESC NULLS LAST) = 1),
states AS (
    SELECT {_COLS}, CAST(NULL AS TIMESTAMP) AS valid_from FROM inspections
    UNION ALL SELECT {_COLS}, changed_at FROM one_each),
opened AS (
    SELECT * FROM states
    WINDOW w AS (PARTITION BY inspection_id ORDER BY valid_from NULLS FIRST)
    QUALIFY row_number() OVER w = 1 OR {" OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER w"
                                                    for c in INSPECTION_COLUMNS)})
SELECT {_COLS}, valid_from, lead(valid_from) OVER w AS valid_to,
       lead(valid_from) OVER w IS NULL AS is_current
FROM opened WINDOW w AS (PARTITION BY inspection_id ORDER BY valid_from NULLS FIRST)
"""

OVERLAPPING_INSPECTIONS_SQL = """
WITH timed AS (SELECT * FROM inspections WHERE inspector_id IS NOT NULL AND completed_at > started_at)
SELECT a.inspection_id, a.inspector_id, a.client_id, a.started_at, a.completed_at,
       count(*) AS overlaps
FROM timed a JOIN timed b ON a.inspector_id = b.inspector_id AND a.inspection_id <> b.inspection_id
     AND b.started_at < a.completed_at AND a.started_at < b.completed_at
GROUP BY ALL
"""

CLIENT_RETENTION_SQL = f"""
WITH active AS (
    SELECT DISTINCT i.client_id, coalesce(lower(trim(c.plan, ' ')), 'unknown') AS plan,
           CAST(date_trunc('month', i.completed_at) AS DATE) AS month
    FROM inspections i JOIN client_accounts c ON i.client_id = c.client_id
    WHERE i.status = 'completed' AND i.completed_at IS NOT NULL),
cohorts AS (SELECT client_id, plan, min(month) AS cohort_month FROM active GROUP BY 1, 2),
sizes AS (SELECT cohort_month, plan, count(*) AS cohort_clients FROM cohorts GROUP BY 1, 2),
grid AS (
    SELECT *, CAST(unnest(range(0, datediff('month', cohort_month, (SELECT max(month) FROM active)) + 1))
                   AS INTEGER) AS months_since
    FROM sizes),
counted AS (
    SELECT g.*, (SELECT count(*) FROM cohorts c JOIN active a USING (client_id)
                 WHERE c.cohort_month = g.cohort_month AND c.plan = g.plan
                   AND datediff('month', c.cohort_month, a.month) = g.months_since) AS active_clients
    FROM grid g)
SELECT cohort_month, plan, months_since, cohort_clients, active_clients,
       {exact_pct_sql("active_clients", "cohort_clients")} AS retention_pct
FROM counted
"""
