"""Reference SQL (DuckDB dialect) for the hourly refresh, by computing all metrics before and after the merge."""

from flotilla.plans.inspections_sql import INSPECTION_CHANGE_MERGE_SQL, INSPECTION_MONTHLY_METRICS_SQL

_MERGED = INSPECTION_CHANGE_MERGE_SQL.replace("FROM inspections", "FROM main.inspections")

INSPECTIONS_HOURLY_RUN_SQL = f"""
WITH earlier AS ({INSPECTION_MONTHLY_METRICS_SQL}),
later AS (WITH inspections AS ({_MERGED}) SELECT * FROM ({INSPECTION_MONTHLY_METRICS_SQL})),
both_runs AS (
    SELECT coalesce(a.client_id, b.client_id) AS client_id, coalesce(a.company_name, b.company_name) AS company_name,
           coalesce(a.inspection_month, b.inspection_month) AS inspection_month,
           coalesce(a.inspection_type, b.inspection_type) AS inspection_type,
           coalesce(a.total_completed_inspections, 0) AS inspections_before,
           coalesce(b.total_completed_inspections, 0) AS inspections_after,
           a.avg_duration_minutes AS minutes_before, b.avg_duration_minutes AS minutes_after
    FROM earlier a FULL JOIN later b ON a.client_id = b.client_id AND a.inspection_month = b.inspection_month
         AND a.inspection_type = b.inspection_type)
SELECT * FROM both_runs
WHERE inspections_before <> inspections_after
   OR round(minutes_before * inspections_before) <> round(minutes_after * inspections_after)
"""
