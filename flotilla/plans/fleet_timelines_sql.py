"""Reference SQL (DuckDB dialect) for the fleet over time, by looking at every day, version or month."""

from flotilla.plans.fleet_sql import (
    FCT_RENTALS_CTE, FCT_ROAD_CTE, STG_GEO_CTE, STG_ROAD_CTE, exact_pct_sql)

ASSISTANCE_GEO_AT_EVENT_SQL = "WITH " + STG_GEO_CTE + "," + STG_ROAD_CTE + """,
versions AS (
    SELECT * FROM geo_norm WHERE cedi IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cedi, updated_at ORDER BY territory DESC NULLS LAST,
        logistic_operator DESC NULLS LAST, inspection_site DESC NULLS LAST) = 1),
events AS (SELECT row_number() OVER () AS n, * FROM stg_ra),
dated AS (
    SELECT e.n, v.* FROM events e JOIN versions v
      ON e.cedi = v.cedi AND CAST(v.updated_at AS DATE) <= e.fecha_auxilio
    QUALIFY row_number() OVER (PARTITION BY e.n ORDER BY v.updated_at DESC) = 1)
SELECT e.auxilio_id, e.cedi, e.fecha_auxilio, d.territory, d.logistic_operator, d.inspection_site,
       d.updated_at AS version_from, g.territory AS current_territory
FROM events e LEFT JOIN dated d ON e.n = d.n LEFT JOIN stg_geo g ON e.cedi = g.cedi
"""

# Staging is repeated for every load month, over the rows loaded by its end.
RENTAL_COST_RESTATEMENTS_SQL = """
WITH months AS (SELECT DISTINCT date_trunc('month', ingested_at) AS load_month FROM rentals_landing),
staged AS (
    SELECT m.load_month, r.fecha_inicio, r.costo
    FROM months m JOIN rentals_landing r ON r.ingested_at < m.load_month + INTERVAL 1 MONTH
    QUALIFY r.alquiler_id IS NULL OR row_number() OVER (
        PARTITION BY m.load_month, trim(r.alquiler_id, ' ') ORDER BY r.ingested_at DESC NULLS LAST,
        r.source_file DESC NULLS LAST, r.source_row_number DESC NULLS LAST,
        r.row_hash DESC NULLS LAST) = 1),
known AS (
    SELECT CAST(date_trunc('month', fecha_inicio) AS DATE) AS rental_month, load_month, sum(costo) AS cost
    FROM staged WHERE fecha_inicio IS NOT NULL GROUP BY ALL),
grid AS (
    SELECT r.rental_month, m.load_month, coalesce(k.cost, 0) AS cost
    FROM (SELECT DISTINCT rental_month FROM known) r CROSS JOIN months m
    LEFT JOIN known k ON k.rental_month = r.rental_month AND k.load_month = m.load_month),
pairs AS (
    SELECT *, coalesce(lag(cost) OVER (PARTITION BY rental_month ORDER BY load_month), 0) AS before FROM grid)
SELECT rental_month, CAST(load_month AS DATE) AS load_month, before AS previous_cost_cop,
       cost AS known_cost_cop, cost - before AS change_cop
FROM pairs WHERE cost <> before
"""

_COVERED_DAYS_CTE = """,
rentals AS (
    SELECT row_number() OVER () AS n, *,
           CASE WHEN fecha_fin > fecha_inicio THEN fecha_fin ELSE fecha_inicio + 1 END AS ended
    FROM fct_al WHERE fecha_inicio IS NOT NULL),
days AS (
    SELECT *, CAST(unnest(generate_series(fecha_inicio, ended - 1, INTERVAL 1 DAY)) AS DATE) AS day
    FROM rentals)
"""

_ROUNDED = exact_pct_sql("costo * covered", "days * 100")

RENTAL_COST_ACCRUAL_BY_MONTH_SQL = "WITH " + FCT_RENTALS_CTE + _COVERED_DAYS_CTE + f""",
per_month AS (
    SELECT n, coalesce(territory, 'Sin territorio') AS territory, costo, ended - fecha_inicio AS days,
           date_trunc('month', day) AS month, date_trunc('month', fecha_inicio) AS start_month,
           count(*) AS in_month
    FROM days GROUP BY ALL),
running AS (
    SELECT *, sum(in_month) OVER (PARTITION BY n ORDER BY month) AS covered FROM per_month),
rounded AS (SELECT *, {_ROUNDED} AS cost_so_far FROM running),
shares AS (
    SELECT *, cost_so_far - coalesce(lag(cost_so_far) OVER (PARTITION BY n ORDER BY month), 0) AS share
    FROM rounded)
SELECT territory, CAST(month AS DATE) AS accrual_month, CAST(sum(in_month) AS BIGINT) AS rental_days,
       coalesce(sum(share), 0) AS accrued_cost_cop,
       coalesce(sum(costo) FILTER (WHERE month = start_month), 0) AS booked_cost_cop
FROM shares GROUP BY 1, 2
"""

PEAK_RENTALS_BY_CEDI_SQL = "WITH " + FCT_RENTALS_CTE + _COVERED_DAYS_CTE + """,
per_day AS (SELECT cedi, day, count(*) AS trucks FROM days GROUP BY ALL)
SELECT cedi, CAST(date_trunc('month', day) AS DATE) AS month, CAST(sum(trucks) AS BIGINT) AS truck_days,
       count(*) AS days_with_rentals, max(trucks) AS peak_trucks,
       first(day ORDER BY trucks DESC, day) AS peak_date
FROM per_day GROUP BY 1, 2
"""

REPEAT_BREAKDOWNS_SQL = "WITH " + FCT_ROAD_CTE + """,
events AS (
    SELECT *, lag(fecha_auxilio) OVER (PARTITION BY placa ORDER BY fecha_auxilio) AS before
    FROM fct_ra WHERE placa IS NOT NULL AND fecha_auxilio IS NOT NULL AND estado <> 'cancelado'),
numbered AS (
    SELECT *, count(*) FILTER (WHERE fecha_auxilio - before > 30)
              OVER (PARTITION BY placa ORDER BY fecha_auxilio) AS series
    FROM events)
SELECT placa, min(fecha_auxilio) AS first_date, max(fecha_auxilio) AS last_date, count(*) AS events,
       count(DISTINCT cedi) AS centres
FROM numbered GROUP BY placa, series HAVING count(*) >= 3
"""

MART_FLEET_MONTHLY_SQL = "WITH " + FCT_RENTALS_CTE + "," + STG_ROAD_CTE + """,
keys AS (
    SELECT date_trunc('month', fecha_auxilio) AS month, cedi FROM stg_ra WHERE fecha_auxilio IS NOT NULL
    UNION SELECT date_trunc('month', fecha_inicio), cedi FROM fct_al WHERE fecha_inicio IS NOT NULL),
assisted AS (
    SELECT date_trunc('month', fecha_auxilio) AS month, cedi,
           count(*) FILTER (WHERE estado <> 'cancelado') AS net,
           count(DISTINCT placa) FILTER (WHERE estado <> 'cancelado') AS vehicles,
           avg(tiempo_atencion) FILTER (WHERE estado = 'resuelto') AS minutes
    FROM stg_ra GROUP BY 1, 2),
rented AS (
    SELECT date_trunc('month', fecha_inicio) AS month, cedi, count(*) AS n, sum(costo) AS cost
    FROM fct_al GROUP BY 1, 2)
SELECT CAST(k.month AS DATE) AS month, k.cedi, coalesce(g.territory, 'Sin territorio') AS territory,
       coalesce(g.logistic_operator, 'Sin operador') AS logistic_operator,
       coalesce(a.net, 0) AS net_assistance, coalesce(a.vehicles, 0) AS vehicles_assisted,
       a.minutes AS avg_attention_minutes, coalesce(r.n, 0) AS total_rentals, r.cost AS rental_cost_cop
FROM keys k LEFT JOIN assisted a ON a.month = k.month AND a.cedi IS NOT DISTINCT FROM k.cedi
LEFT JOIN rented r ON r.month = k.month AND r.cedi IS NOT DISTINCT FROM k.cedi
LEFT JOIN stg_geo g ON g.cedi = k.cedi
"""
