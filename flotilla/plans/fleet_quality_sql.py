"""Reference SQL (DuckDB dialect) for the fleet quality checks and alerts."""

from flotilla.plans.fleet_quality import FCT_ROAD_NOT_NULL, QUALITY_RULES
from flotilla.plans.fleet_sql import STG_GEO_CTE, STG_RENTALS_CTE, STG_ROAD_CTE

# Every fleet model, as named by the declared tests.
ALL_MODELS_CTE = STG_GEO_CTE + "," + STG_ROAD_CTE + "," + STG_RENTALS_CTE + """,
fct_ra AS (
    SELECT s.auxilio_id, s.placa, s.tipo_vehiculo, s.cedi, s.fecha_auxilio, s.motivo,
           s.tiempo_atencion, s.estado, g.territory, g.logistic_operator, g.inspection_site
    FROM stg_ra s LEFT JOIN stg_geo g ON s.cedi = g.cedi),
fct_al AS (
    SELECT s.alquiler_id, s.cedi, s.tipo_vehiculo, s.motivo_alquiler, s.fecha_inicio,
           s.fecha_fin, s.costo, s.proveedor,
           CAST(s.fecha_fin - s.fecha_inicio AS INTEGER) AS dias_alquiler,
           g.territory, g.logistic_operator, g.inspection_site
    FROM stg_al s LEFT JOIN stg_geo g ON s.cedi = g.cedi)
"""

MODEL_RELATION = {
    "stg_geo_distribution": "stg_geo",
    "stg_road_assistance": "stg_ra",
    "stg_rentals": "stg_al",
    "int_road_assistance_enriched": "fct_ra",
    "fct_road_assistance": "fct_ra",
    "int_rentals_enriched": "fct_al",
    "fct_rentals": "fct_al",
}

DUPLICATE_ASSISTANCE_IDS_SQL = """
SELECT auxilio_id, count(*) AS total_records FROM road_assistance_landing
WHERE auxilio_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1 ORDER BY 2 DESC
"""

DUPLICATE_RENTAL_IDS_SQL = """
SELECT alquiler_id, count(*) AS total_records FROM rentals_landing
WHERE alquiler_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1 ORDER BY 2 DESC
"""

_UNKNOWN = """
SELECT a.cedi, count(*) AS total_records FROM {t} a
WHERE NOT EXISTS (SELECT 1 FROM geo_distribution g
                  WHERE upper(trim(g.cedi, ' ')) = upper(trim(a.cedi, ' ')))
GROUP BY a.cedi ORDER BY 2 DESC
"""
ASSISTANCE_UNKNOWN_CEDI_SQL = _UNKNOWN.format(t="road_assistance_landing")
RENTALS_UNKNOWN_CEDI_SQL = _UNKNOWN.format(t="rentals_landing")

MISSING_SUBMISSIONS_SQL = """
SELECT e.dataset_name, e.expected_date, e.expected_due_timestamp, e.expected_min_rows
FROM expected_submissions e
WHERE e.is_required AND e.expected_due_timestamp < TIMESTAMP '2025-02-01'
  AND NOT EXISTS (SELECT 1 FROM file_manifest m
                  WHERE m.dataset_name = e.dataset_name AND m.file_date = e.expected_date
                    AND m.load_status = 'SUCCESS' AND m.batch_id IS NOT NULL)
"""

NOT_NULL_VIOLATIONS_SQL = "WITH " + ALL_MODELS_CTE + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, auxilio_id, placa, cedi, fecha_auxilio, estado "
    f"FROM fct_ra WHERE {c} IS NULL" for c in FCT_ROAD_NOT_NULL)


def _values_clause(values) -> str:
    return ", ".join(f"'{v}'" for v in values)


ACCEPTED_VALUES_VIOLATIONS_SQL = "WITH " + ALL_MODELS_CTE + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{r.model}' AS model, '{r.column}' AS column_name, {r.column} AS value, "
    f"count(*) AS total_records FROM {MODEL_RELATION[r.model]} "
    f"WHERE {r.column} IS NOT NULL AND {r.column} NOT IN ({_values_clause(r.values)}) "
    f"GROUP BY {r.column}"
    for r in QUALITY_RULES if r.test == "accepted_values")

RELATIONSHIPS_VIOLATIONS_SQL = "WITH " + ALL_MODELS_CTE + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{r.model}' AS model, c.cedi, count(*) AS total_records "
    f"FROM {MODEL_RELATION[r.model]} c WHERE c.cedi IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM stg_geo p WHERE p.cedi = c.cedi) GROUP BY c.cedi"
    for r in QUALITY_RULES if r.test == "relationships")


def _rule_sql(r) -> str:
    rel = MODEL_RELATION[r.model]
    head = f"SELECT '{r.model}' AS model, '{r.column}' AS column_name, '{r.test}' AS test, "
    if r.test == "not_null":
        body = f"count(*) FILTER (WHERE {r.column} IS NULL) AS failures FROM {rel}"
    elif r.test == "unique":
        body = (f"count(*) AS failures FROM (SELECT {r.column} FROM {rel} "
                f"WHERE {r.column} IS NOT NULL GROUP BY 1 HAVING count(*) > 1)")
    elif r.test == "accepted_values":
        body = (f"count(DISTINCT {r.column}) AS failures FROM {rel} "
                f"WHERE {r.column} NOT IN ({_values_clause(r.values)})")
    else:
        parent = MODEL_RELATION[r.parent]
        body = (f"count(*) AS failures FROM {rel} c WHERE c.{r.column} IS NOT NULL AND NOT EXISTS "
                f"(SELECT 1 FROM {parent} p WHERE p.{r.parent_column} = c.{r.column})")
    return head + body


QUALITY_SUITE_SQL = "WITH " + ALL_MODELS_CTE + """,
suite AS (
""" + "\nUNION ALL\n".join(_rule_sql(r) for r in QUALITY_RULES) + """)
SELECT model, column_name, test, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM suite
"""

QUALITY_ALERTS_SQL = "WITH " + ALL_MODELS_CTE + """,
suite AS (
""" + "\nUNION ALL\n".join(_rule_sql(r) for r in QUALITY_RULES) + """),
missing AS (""" + MISSING_SUBMISSIONS_SQL + """)
SELECT 'test_failure' AS alert_type, model || '.' || column_name || '.' || test AS subject,
       CAST(failures AS BIGINT) AS failures, TIMESTAMP '2025-02-01' AS raised_at
FROM suite WHERE failures > 0
UNION ALL
SELECT 'missing_submission', dataset_name || '/' || strftime(expected_date, '%Y-%m-%d'),
       CAST(1 AS BIGINT), TIMESTAMP '2025-02-01'
FROM missing
"""


def _alerts_known_at(at: str) -> str:
    """The alerts of a moment, over tables that end there."""
    tables = {"road_assistance_landing": "ingested_at", "rentals_landing": "ingested_at",
              "geo_distribution": "updated_at", "file_manifest": "received_at"}
    cut = ", ".join(f"{name} AS (SELECT * FROM main.{name} WHERE {column} <= TIMESTAMP '{at}')"
                    for name, column in tables.items())
    alerts = QUALITY_ALERTS_SQL.replace("TIMESTAMP '2025-02-01'", f"TIMESTAMP '{at}'")
    return f"(WITH {cut}, " + alerts.removeprefix("WITH ") + ")"


ALERT_NOTIFICATIONS_SQL = f"""
SELECT coalesce(b.alert_type, n.alert_type) AS alert_type, coalesce(b.subject, n.subject) AS subject,
       CASE WHEN b.subject IS NULL THEN 'new' WHEN n.subject IS NULL THEN 'resolved'
            ELSE 'continuing' END AS state,
       b.failures AS failures_before, n.failures AS failures_now
FROM {_alerts_known_at("2024-03-06")} b FULL JOIN {_alerts_known_at("2025-02-01")} n
  ON b.alert_type = n.alert_type AND b.subject = n.subject
"""
