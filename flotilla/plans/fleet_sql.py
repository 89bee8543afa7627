"""Reference SQL (DuckDB dialect) for the fleet models and reports.

Each constant states in plain SQL what the matching DataFrame job returns,
over the raw tables registered as views under their own names. The tests
run both and compare the rows. Shared staging steps are common table
expressions, composed in front of each report.
"""

# Staged centre master: trimmed, code upper-cased, newest version per code.
STG_GEO_CTE = """
geo_norm AS (
    SELECT upper(trim(cedi, ' ')) AS cedi, trim(territory, ' ') AS territory,
           trim(logistic_operator, ' ') AS logistic_operator,
           trim(inspection_site, ' ') AS inspection_site, updated_at
    FROM geo_distribution),
stg_geo AS (
    SELECT cedi, territory, logistic_operator, inspection_site FROM (
        SELECT *, row_number() OVER (PARTITION BY cedi ORDER BY updated_at DESC NULLS LAST,
               territory DESC NULLS LAST, logistic_operator DESC NULLS LAST,
               inspection_site DESC NULLS LAST) AS rn
        FROM geo_norm WHERE cedi IS NOT NULL) WHERE rn = 1
    UNION ALL
    SELECT cedi, territory, logistic_operator, inspection_site FROM geo_norm WHERE cedi IS NULL)
"""

_LANDING_ORDER = ("ingested_at DESC NULLS LAST, source_file DESC NULLS LAST, "
                  "source_row_number DESC NULLS LAST, row_hash DESC NULLS LAST")

# Staged assistance rows: trimmed, centre upper-cased, latest version per id.
STG_ROAD_CTE = f"""
ra_norm AS (
    SELECT trim(auxilio_id, ' ') AS auxilio_id, trim(placa, ' ') AS placa,
           trim(tipo_vehiculo, ' ') AS tipo_vehiculo, upper(trim(cedi, ' ')) AS cedi,
           fecha_auxilio, trim(motivo, ' ') AS motivo, tiempo_atencion,
           trim(estado, ' ') AS estado, batch_id, source_file, source_row_number, row_hash,
           ingested_at
    FROM road_assistance_landing),
stg_ra AS (
    SELECT auxilio_id, placa, tipo_vehiculo, cedi, fecha_auxilio, motivo, tiempo_atencion,
           estado, batch_id, source_file, ingested_at FROM (
        SELECT *, row_number() OVER (PARTITION BY auxilio_id ORDER BY {_LANDING_ORDER}) AS rn
        FROM ra_norm WHERE auxilio_id IS NOT NULL) WHERE rn = 1
    UNION ALL
    SELECT auxilio_id, placa, tipo_vehiculo, cedi, fecha_auxilio, motivo, tiempo_atencion,
           estado, batch_id, source_file, ingested_at FROM ra_norm WHERE auxilio_id IS NULL)
"""

# Staged rentals: trimmed, centre upper-cased, latest version per id.
STG_RENTALS_CTE = f"""
al_norm AS (
    SELECT trim(alquiler_id, ' ') AS alquiler_id, upper(trim(cedi, ' ')) AS cedi,
           trim(tipo_vehiculo, ' ') AS tipo_vehiculo, trim(motivo_alquiler, ' ') AS motivo_alquiler,
           fecha_inicio, fecha_fin, costo, trim(proveedor, ' ') AS proveedor,
           batch_id, source_file, source_row_number, row_hash, ingested_at
    FROM rentals_landing),
stg_al AS (
    SELECT alquiler_id, cedi, tipo_vehiculo, motivo_alquiler, fecha_inicio, fecha_fin, costo,
           proveedor, batch_id, source_file, ingested_at FROM (
        SELECT *, row_number() OVER (PARTITION BY alquiler_id ORDER BY {_LANDING_ORDER}) AS rn
        FROM al_norm WHERE alquiler_id IS NOT NULL) WHERE rn = 1
    UNION ALL
    SELECT alquiler_id, cedi, tipo_vehiculo, motivo_alquiler, fecha_inicio, fecha_fin, costo,
           proveedor, batch_id, source_file, ingested_at FROM al_norm WHERE alquiler_id IS NULL)
"""

# Assistance mart: staged rows left-joined to the staged centre master.
FCT_ROAD_CTE = STG_GEO_CTE + "," + STG_ROAD_CTE + """,
fct_ra AS (
    SELECT s.auxilio_id, s.placa, s.tipo_vehiculo, s.cedi, s.fecha_auxilio, s.motivo,
           s.tiempo_atencion, s.estado, g.territory, g.logistic_operator, g.inspection_site
    FROM stg_ra s LEFT JOIN stg_geo g ON s.cedi = g.cedi)
"""

# Rentals mart: staged rows with geography and rental days.
FCT_RENTALS_CTE = STG_GEO_CTE + "," + STG_RENTALS_CTE + """,
fct_al AS (
    SELECT s.alquiler_id, s.cedi, s.tipo_vehiculo, s.motivo_alquiler, s.fecha_inicio,
           s.fecha_fin, s.costo, s.proveedor,
           CAST(s.fecha_fin - s.fecha_inicio AS INTEGER) AS dias_alquiler,
           g.territory, g.logistic_operator, g.inspection_site
    FROM stg_al s LEFT JOIN stg_geo g ON s.cedi = g.cedi)
"""


def exact_pct_sql(num: str, den: str) -> str:
    """``num * 100 / den`` rounded once to 2 places, half away from zero, in integer cents."""
    n = f"CAST(({num}) * 100 AS HUGEINT)"
    d = f"CAST(({den}) * 100 AS HUGEINT)"
    return (f"CASE WHEN ({num}) IS NULL OR ({den}) IS NULL OR ({den}) = 0 THEN NULL ELSE "
            f"CAST(sign({n}) * sign({d}) * ((2 * abs({n}) * 10000 + abs({d})) // (2 * abs({d})))"
            f" / 100.0 AS DECIMAL(38,2)) END")


STG_GEO_DISTRIBUTION_SQL = "WITH " + STG_GEO_CTE + " SELECT * FROM stg_geo"

STG_ROAD_ASSISTANCE_SQL = "WITH " + STG_ROAD_CTE + " SELECT * FROM stg_ra"

STG_RENTALS_SQL = "WITH " + STG_RENTALS_CTE + " SELECT * FROM stg_al"

FCT_ROAD_ASSISTANCE_SQL = "WITH " + FCT_ROAD_CTE + " SELECT * FROM fct_ra"

FCT_RENTALS_SQL = "WITH " + FCT_RENTALS_CTE + " SELECT * FROM fct_al"

INT_ROAD_ASSISTANCE_ENRICHED_SQL = "WITH " + STG_GEO_CTE + "," + STG_ROAD_CTE + """
SELECT s.cedi, s.auxilio_id, s.placa, s.tipo_vehiculo, s.fecha_auxilio, s.motivo,
       s.tiempo_atencion, s.estado, s.batch_id, s.source_file, s.ingested_at,
       g.territory, g.logistic_operator, g.inspection_site
FROM stg_ra s LEFT JOIN stg_geo g ON s.cedi = g.cedi
"""

INT_RENTALS_ENRICHED_SQL = "WITH " + STG_GEO_CTE + "," + STG_RENTALS_CTE + """
SELECT s.cedi, s.alquiler_id, s.tipo_vehiculo, s.motivo_alquiler, s.fecha_inicio, s.fecha_fin,
       s.costo, s.proveedor, s.batch_id, s.source_file, s.ingested_at,
       g.territory, g.logistic_operator, g.inspection_site,
       CAST(s.fecha_fin - s.fecha_inicio AS INTEGER) AS dias_alquiler
FROM stg_al s LEFT JOIN stg_geo g ON s.cedi = g.cedi
"""

AGG_RENTALS_MONTHLY_SQL = "WITH " + FCT_RENTALS_CTE + """
SELECT CAST(date_trunc('month', fecha_inicio) AS DATE) AS rental_month, territory, cedi,
       tipo_vehiculo, motivo_alquiler, count(*) AS total_rentals,
       CAST(sum(costo) AS DECIMAL(38,2)) AS total_cost_cop
FROM fct_al GROUP BY ALL
"""

CLUSTERED_FACT_SQL = "WITH " + FCT_ROAD_CTE + """
SELECT CAST(date_trunc('month', fecha_auxilio) AS DATE) AS assistance_month, * FROM fct_ra
"""

RENTALS_BY_MONTH_TERRITORY_SQL = "WITH " + FCT_RENTALS_CTE + """
SELECT CAST(date_trunc('month', fecha_inicio) AS DATE) AS rental_month,
       coalesce(territory, 'Sin territorio') AS territory, count(*) AS total_rentals
FROM fct_al WHERE fecha_inicio IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2
"""

_TREND_TAIL = f"""
SELECT {{keys}}, monthly_cost_cop, accumulated_cost_cop,
       CAST(monthly_cost_cop - prev AS DECIMAL(38,2)) AS variation_vs_previous_month_cop,
       {exact_pct_sql('monthly_cost_cop - prev', 'prev')} AS variation_vs_previous_month_pct
FROM t ORDER BY {{keys}}
"""

RENTAL_COST_TREND_SQL = "WITH " + FCT_RENTALS_CTE + """,
monthly AS (
    SELECT CAST(date_trunc('month', fecha_inicio) AS DATE) AS rental_month,
           CAST(sum(costo) AS DECIMAL(38,2)) AS monthly_cost_cop
    FROM fct_al WHERE fecha_inicio IS NOT NULL GROUP BY 1),
t AS (
    SELECT rental_month, monthly_cost_cop,
           CAST(sum(monthly_cost_cop) OVER (ORDER BY rental_month ROWS BETWEEN UNBOUNDED
                PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS accumulated_cost_cop,
           lag(monthly_cost_cop) OVER (ORDER BY rental_month) AS prev
    FROM monthly)
""" + _TREND_TAIL.format(keys="rental_month")

RENTAL_COST_TREND_BY_TERRITORY_SQL = "WITH " + FCT_RENTALS_CTE + """,
monthly AS (
    SELECT coalesce(territory, 'Sin territorio') AS territory,
           CAST(date_trunc('month', fecha_inicio) AS DATE) AS rental_month,
           CAST(sum(costo) AS DECIMAL(38,2)) AS monthly_cost_cop
    FROM fct_al WHERE fecha_inicio IS NOT NULL GROUP BY 1, 2),
t AS (
    SELECT territory, rental_month, monthly_cost_cop,
           CAST(sum(monthly_cost_cop) OVER (PARTITION BY territory ORDER BY rental_month
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2))
                AS accumulated_cost_cop,
           lag(monthly_cost_cop) OVER (PARTITION BY territory ORDER BY rental_month) AS prev
    FROM monthly)
""" + _TREND_TAIL.format(keys="territory, rental_month")

RENTALS_BY_REASON_SQL = "WITH " + FCT_RENTALS_CTE + """
SELECT coalesce(motivo_alquiler, 'Sin motivo informado') AS rental_reason,
       count(*) AS total_rentals
FROM fct_al GROUP BY 1 ORDER BY 2 DESC, 1
"""

RENTALS_BY_VEHICLE_TYPE_SQL = "WITH " + FCT_RENTALS_CTE + """
SELECT coalesce(tipo_vehiculo, 'Sin tipo informado') AS vehicle_type,
       count(*) AS total_rentals
FROM fct_al GROUP BY 1 ORDER BY 2 DESC, 1
"""

# Monthly rentals, cost and mean non-negative rental days per upper-cased supplier.
RENTAL_COST_BY_SUPPLIER_SQL = "WITH " + FCT_RENTALS_CTE + """
SELECT CAST(date_trunc('month', fecha_inicio) AS DATE) AS rental_month,
       coalesce(nullif(upper(trim(proveedor, ' ')), ''), 'Sin proveedor informado') AS supplier,
       count(*) AS total_rentals, CAST(sum(costo) AS DECIMAL(38,2)) AS total_cost_cop,
       avg(dias_alquiler) FILTER (WHERE dias_alquiler >= 0) AS avg_rental_days
FROM fct_al WHERE fecha_inicio IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2
"""

SUPPLIER_COST_ANOMALIES_SQL = "WITH " + FCT_RENTALS_CTE + """,
priced AS (
    SELECT CAST(date_trunc('month', fecha_inicio) AS DATE) AS rental_month,
           coalesce(nullif(upper(trim(proveedor, ' ')), ''), 'Sin proveedor informado') AS supplier,
           coalesce(tipo_vehiculo, 'Sin tipo informado') AS vehicle_type,
           alquiler_id, cedi, costo
    FROM fct_al WHERE fecha_inicio IS NOT NULL AND costo IS NOT NULL),
peer_groups AS (
    SELECT rental_month, supplier, vehicle_type, count(*) AS group_rentals,
           quantile_disc(costo, 0.5) AS median_cost_cop
    FROM priced GROUP BY rental_month, supplier, vehicle_type
    HAVING count(*) >= 5 AND quantile_disc(costo, 0.5) > 0)
SELECT p.rental_month, p.supplier, p.vehicle_type, p.alquiler_id, p.cedi, p.costo AS cost_cop,
       CAST(g.median_cost_cop AS DECIMAL(18,2)) AS median_cost_cop, g.group_rentals,
       round(CAST(p.costo AS DOUBLE) / CAST(g.median_cost_cop AS DOUBLE), 4) AS cost_to_median
FROM priced p JOIN peer_groups g USING (rental_month, supplier, vehicle_type)
WHERE p.costo > g.median_cost_cop * 3
"""

CEDI_WEEKLY_DELIVERY_SCORECARD_SQL = "WITH " + FCT_ROAD_CTE + r""",
events AS (
    SELECT cedi, CAST(date_trunc('week', fecha_auxilio) AS DATE) AS event_week, 1 AS event,
           CASE WHEN estado = 'resuelto' THEN 1 ELSE 0 END AS resolved,
           CASE WHEN estado = 'resuelto' THEN tiempo_atencion END AS minutes, 0 AS late
    FROM fct_ra WHERE fecha_auxilio IS NOT NULL),
file_rows AS (
    SELECT DISTINCT source_file, source_row_number, cedi, fecha_auxilio
    FROM road_assistance_landing),
arrivals AS (
    SELECT upper(trim(cedi, ' ')) AS cedi,
           CAST(date_trunc('week', fecha_auxilio) AS DATE) AS event_week, 0 AS event,
           0 AS resolved, CAST(NULL AS BIGINT) AS minutes,
           CASE WHEN date_diff('day', CAST(date_trunc('week', fecha_auxilio) AS DATE),
                               CAST(date_trunc('week', CAST(try_strptime(nullif(regexp_extract(
                                   source_file, '_([0-9]{8})_v[0-9]+\.csv$', 1), ''), '%Y%m%d')
                                   AS DATE)) AS DATE)) >= 7
                THEN 1 ELSE 0 END AS late
    FROM file_rows WHERE fecha_auxilio IS NOT NULL),
per_week AS (
    SELECT cedi, event_week, sum(event) AS total_assistance, sum(resolved) AS resolved,
           avg(minutes) AS avg_attention_minutes, sum(late) AS late_rows
    FROM (SELECT * FROM events UNION ALL SELECT * FROM arrivals)
    GROUP BY cedi, event_week)
SELECT cedi, event_week, CAST(total_assistance AS BIGINT) AS total_assistance,
       """ + exact_pct_sql("resolved", "total_assistance") + """ AS resolved_pct,
       avg_attention_minutes, CAST(late_rows AS BIGINT) AS late_rows
FROM per_week WHERE total_assistance > 0 OR late_rows > 0
"""

NET_ASSISTANCE_BY_MONTH_CEDI_SQL = "WITH " + FCT_ROAD_CTE + """
SELECT CAST(date_trunc('month', fecha_auxilio) AS DATE) AS assistance_month, cedi,
       coalesce(territory, 'Sin territorio') AS territory,
       coalesce(logistic_operator, 'Sin operador') AS logistic_operator,
       count(*) FILTER (WHERE estado IS NOT NULL AND estado <> 'cancelado')
           AS net_road_assistance_count,
       count(*) FILTER (WHERE estado = 'cancelado') AS cancelled_count,
       count(*) AS total_records
FROM fct_ra WHERE fecha_auxilio IS NOT NULL
GROUP BY 1, 2, 3, 4 ORDER BY 1, 2
"""

TOP_PLATES_BY_ASSISTANCE_SQL = "WITH " + FCT_ROAD_CTE + """
SELECT placa, count(*) AS total_road_assistance,
       avg(tiempo_atencion) AS avg_resolution_minutes,
       count(*) FILTER (WHERE estado = 'resuelto') AS resolved_count,
       count(*) FILTER (WHERE estado = 'en_proceso') AS in_progress_count
FROM fct_ra
WHERE placa IS NOT NULL AND estado IS NOT NULL AND estado <> 'cancelado'
GROUP BY placa
ORDER BY total_road_assistance DESC, avg_resolution_minutes DESC NULLS FIRST, placa
LIMIT 10
"""

ATTENTION_TIME_BY_MONTH_CEDI_SQL = "WITH " + FCT_ROAD_CTE + """
SELECT CAST(date_trunc('month', fecha_auxilio) AS DATE) AS assistance_month, cedi,
       coalesce(territory, 'Sin territorio') AS territory,
       avg(tiempo_atencion) AS avg_attention_minutes, count(*) AS total_assistance
FROM fct_ra WHERE estado = 'resuelto' AND fecha_auxilio IS NOT NULL
GROUP BY 1, 2, 3 ORDER BY 1, 2
"""
