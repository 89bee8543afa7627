"""Reference SQL (DuckDB dialect) for the audit reports."""

RECONCILE_ROW_COUNTS_SQL = """
SELECT batch_id, dataset_name, source_file, load_status, expected_rows, loaded_rows,
       rejected_rows, expected_rows - loaded_rows AS gap_rows,
       expected_rows - loaded_rows - coalesce(rejected_rows, 0) AS unexplained_rows
FROM file_manifest
WHERE expected_rows IS NOT NULL AND loaded_rows IS NOT NULL AND expected_rows <> loaded_rows
"""

UNDER_VOLUME_SUBMISSIONS_SQL = """
WITH loads AS (
    SELECT dataset_name, file_date, count(*) AS successful_loads,
           CAST(coalesce(sum(loaded_rows), 0) AS BIGINT) AS loaded_rows_total
    FROM file_manifest WHERE load_status = 'SUCCESS' GROUP BY 1, 2)
SELECT e.dataset_name, e.expected_date, e.expected_min_rows, l.successful_loads,
       l.loaded_rows_total
FROM expected_submissions e
JOIN loads l ON l.dataset_name = e.dataset_name AND l.file_date = e.expected_date
WHERE l.loaded_rows_total < e.expected_min_rows
"""

LOAD_HISTORY_SQL = """
SELECT dataset_name, file_date, count(*) AS attempts,
       count(*) FILTER (WHERE load_status = 'SUCCESS') AS success_loads,
       CAST(coalesce(sum(loaded_rows), 0) AS BIGINT) AS loaded_rows_total,
       CAST(coalesce(sum(rejected_rows), 0) AS BIGINT) AS rejected_rows_total,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at,
       arg_max(load_status, (received_at, coalesce(loaded_at, TIMESTAMP '0001-01-01'),
                             loaded_at IS NOT NULL, source_file)) AS latest_status
FROM file_manifest GROUP BY 1, 2
"""

REPEATED_CHECKSUM_LOADS_SQL = """
SELECT file_checksum, count(*) AS loads,
       count(*) FILTER (WHERE load_status = 'SUCCESS') AS success_loads,
       list_sort(list_distinct(list(source_file))) AS source_files
FROM file_manifest GROUP BY 1 HAVING count(*) > 1
"""

DOUBLE_LOADED_ROWS_SQL = """
WITH pos AS (
    SELECT 'road_assistance' AS dataset_name, source_file, source_row_number, count(*) AS n
    FROM road_assistance_landing GROUP BY 1, 2, 3 HAVING count(*) > 1
    UNION ALL
    SELECT 'rentals', source_file, source_row_number, count(*)
    FROM rentals_landing GROUP BY 1, 2, 3 HAVING count(*) > 1)
SELECT dataset_name, source_file, count(*) AS positions, CAST(sum(n - 1) AS BIGINT) AS extra_rows
FROM pos GROUP BY 1, 2
"""

_ORDER = ("ingested_at DESC NULLS LAST, source_file DESC NULLS LAST, "
          "source_row_number DESC NULLS LAST, row_hash DESC NULLS LAST")

ASSISTANCE_RESEND_CHANGES_SQL = f"""
WITH k AS (SELECT trim(auxilio_id, ' ') AS key, * FROM road_assistance_landing
           WHERE auxilio_id IS NOT NULL),
w AS (SELECT key, source_file AS latest_file FROM (
        SELECT key, source_file, row_number() OVER (PARTITION BY key ORDER BY {_ORDER}) AS rn
        FROM k) WHERE rn = 1),
g AS (SELECT key, count(DISTINCT row_hash) AS versions, count(DISTINCT source_file) AS files,
             min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
      FROM k GROUP BY key)
SELECT g.key AS auxilio_id, g.versions, g.files, g.first_ingested_at, g.last_ingested_at,
       w.latest_file
FROM g JOIN w USING (key) WHERE g.versions >= 2 AND g.files >= 2
"""

RENTAL_RESEND_CHANGES_SQL = f"""
WITH k AS (SELECT trim(alquiler_id, ' ') AS key, * FROM rentals_landing
           WHERE alquiler_id IS NOT NULL),
w AS (SELECT key, costo AS latest_costo FROM (
        SELECT key, costo, row_number() OVER (PARTITION BY key ORDER BY {_ORDER},
               costo DESC NULLS LAST) AS rn
        FROM k) WHERE rn = 1),
g AS (SELECT key, count(DISTINCT row_hash) AS versions, count(DISTINCT source_file) AS files,
             count(DISTINCT costo) >= 2 AS cost_changed
      FROM k GROUP BY key)
SELECT g.key AS alquiler_id, g.versions, g.files, g.cost_changed, w.latest_costo
FROM g JOIN w USING (key) WHERE g.versions >= 2 AND g.files >= 2
"""

# Per assistance landing file: rows, rows of an earlier week than the file's, the largest
# delay in weeks and rows dated after the file's week; copies of a file row count once.
LATE_ARRIVALS_SQL = r"""
WITH rows AS (
    SELECT DISTINCT source_file, source_row_number, fecha_auxilio FROM road_assistance_landing),
weeks AS (
    SELECT source_file,
           CAST(date_trunc('week', CAST(try_strptime(nullif(regexp_extract(
               source_file, '_([0-9]{8})_v[0-9]+\.csv$', 1), ''), '%Y%m%d') AS DATE)) AS DATE)
               AS file_week,
           fecha_auxilio
    FROM rows),
per_row AS (
    SELECT source_file, file_week,
           CAST(floor(date_diff('day', CAST(date_trunc('week', fecha_auxilio) AS DATE),
                                file_week) / 7) AS INTEGER) AS weeks_late
    FROM weeks)
SELECT source_file, any_value(file_week) AS file_week, count(*) AS total_rows,
       count(*) FILTER (WHERE weeks_late >= 1) AS late_rows,
       max(weeks_late) FILTER (WHERE weeks_late >= 1) AS max_weeks_late,
       count(*) FILTER (WHERE weeks_late < 0) AS future_rows
FROM per_row GROUP BY source_file
ORDER BY file_week NULLS LAST, source_file
"""

LANDING_MANIFEST_RECONCILIATION_SQL = """
WITH landed AS (
    SELECT 'road_assistance' AS dataset_name, source_file, batch_id FROM road_assistance_landing
    UNION ALL SELECT 'rentals', source_file, batch_id FROM rentals_landing),
files AS (SELECT dataset_name, source_file FROM landed UNION SELECT dataset_name, source_file FROM file_manifest),
counted AS (
    SELECT *, (SELECT count(*) FROM landed l
               WHERE l.dataset_name = f.dataset_name AND l.source_file = f.source_file) AS landed_rows,
           (SELECT count(*) FROM file_manifest m WHERE m.dataset_name = f.dataset_name
               AND m.source_file = f.source_file AND m.load_status = 'SUCCESS') AS success_loads,
           CAST(coalesce((SELECT sum(loaded_rows) FROM file_manifest m WHERE m.dataset_name = f.dataset_name
               AND m.source_file = f.source_file AND m.load_status = 'SUCCESS'), 0) AS BIGINT) AS loaded_rows_total,
           (SELECT count(*) FROM landed l WHERE l.dataset_name = f.dataset_name AND l.source_file = f.source_file
               AND NOT EXISTS (SELECT 1 FROM file_manifest m WHERE m.dataset_name = l.dataset_name
                               AND m.source_file = l.source_file AND m.batch_id = l.batch_id)) AS unknown_batch_rows
    FROM files f)
SELECT *, CASE WHEN landed_rows > 0 AND success_loads = 0 THEN 'unrecorded'
               WHEN landed_rows = loaded_rows_total THEN 'match'
               WHEN landed_rows < loaded_rows_total THEN 'short' ELSE 'excess' END AS outcome
FROM counted
"""


def _column_values(dataset: str, table: str, columns: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{dataset}' AS dataset_name, source_file, source_row_number, '{c}' AS column_name, "
        f"CAST({c} AS VARCHAR) AS value, ingested_at FROM {table}" for c in columns.split())


LANDING_COLUMN_PROFILE_SQL = f"""
WITH landed AS (
    {_column_values("road_assistance", "road_assistance_landing",
                    "auxilio_id placa tipo_vehiculo cedi fecha_auxilio motivo tiempo_atencion estado")}
    UNION ALL {_column_values("rentals", "rentals_landing",
                              "alquiler_id cedi tipo_vehiculo motivo_alquiler fecha_inicio fecha_fin costo proveedor")}),
files AS (
    SELECT dataset_name, source_file, row_number() OVER (PARTITION BY dataset_name ORDER BY min(ingested_at), source_file) AS k
    FROM landed GROUP BY 1, 2),
firsts AS (
    SELECT dataset_name, column_name, value, min(k) AS k FROM landed JOIN files USING (dataset_name, source_file) GROUP BY 1, 2, 3)
SELECT l.dataset_name, l.source_file, l.column_name, count(DISTINCT source_row_number) AS file_rows,
       count(DISTINCT source_row_number) FILTER (WHERE l.value IS NULL) AS null_rows,
       count(DISTINCT l.value) AS distinct_values, count(DISTINCT l.value) FILTER (WHERE v.k = f.k) AS new_values
FROM landed l JOIN files f USING (dataset_name, source_file)
LEFT JOIN firsts v ON v.dataset_name = l.dataset_name AND v.column_name = l.column_name AND v.value = l.value
GROUP BY 1, 2, 3
"""
