"""Reference SQL (DuckDB dialect) for changes to stored fleet data, by building both states in full."""

from flotilla.plans.fleet_sql import FCT_ROAD_CTE, STG_RENTALS_CTE, STG_ROAD_CTE


def _mart_at(time: str) -> str:
    return f"""(
    WITH road_assistance_landing AS (
        SELECT * FROM main.road_assistance_landing WHERE ingested_at <= TIMESTAMP '{time}'),
    geo_distribution AS (SELECT * FROM main.geo_distribution WHERE updated_at <= TIMESTAMP '{time}'),
    {FCT_ROAD_CTE}
    SELECT * FROM fct_ra)"""


# Between two runs at the beginnings of May and July 2023.
ROAD_ASSISTANCE_CHANGES_SQL = f"""
WITH earlier AS {_mart_at('2023-05-01')}, later AS {_mart_at('2023-07-01')}
SELECT CASE WHEN e.auxilio_id IS NULL THEN 'insert' ELSE 'update' END AS change, l.*
FROM later l LEFT JOIN earlier e ON l.auxilio_id = e.auxilio_id
WHERE l.auxilio_id IS NOT NULL AND (e.auxilio_id IS NULL OR e IS DISTINCT FROM l)
UNION ALL SELECT 'insert', * FROM (
    SELECT * FROM later WHERE auxilio_id IS NULL EXCEPT ALL SELECT * FROM earlier WHERE auxilio_id IS NULL)
UNION ALL SELECT 'delete', * FROM (
    SELECT * FROM earlier WHERE auxilio_id IS NULL EXCEPT ALL SELECT * FROM later WHERE auxilio_id IS NULL)
"""


def _staged_files(dataset: str, table: str, staging: str, staged: str, key: str) -> str:
    without = f"""(
    WITH {table} AS (
        SELECT * FROM main.{table} WHERE NOT (ingested_at >= TIMESTAMP '2024-03-01' AND ingested_at < TIMESTAMP '2024-04-01')),
    {staging}
    SELECT {key} AS business_key, source_file FROM {staged} WHERE {key} IS NOT NULL)"""
    return f"""(
    WITH {staging}
    SELECT '{dataset}' AS dataset_name, a.{key} AS business_key,
           CASE WHEN b.business_key IS NULL THEN 'removed' ELSE 'restored' END AS outcome,
           a.source_file AS withdrawn_file, b.source_file AS restored_file
    FROM {staged} a LEFT JOIN {without} b ON a.{key} = b.business_key
    WHERE a.{key} IS NOT NULL AND a.ingested_at >= TIMESTAMP '2024-03-01' AND a.ingested_at < TIMESTAMP '2024-04-01')"""


# Without everything that was loaded in March 2024.
DELIVERY_WITHDRAWAL_SQL = (
    "SELECT * FROM " + _staged_files("road_assistance", "road_assistance_landing", STG_ROAD_CTE, "stg_ra", "auxilio_id")
    + " UNION ALL SELECT * FROM " + _staged_files("rentals", "rentals_landing", STG_RENTALS_CTE, "stg_al", "alquiler_id"))
