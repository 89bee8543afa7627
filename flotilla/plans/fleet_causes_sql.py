"""Reference SQL (DuckDB dialect) for the causes behind fleet figures, by looking at every pair of months and every day."""

from flotilla.plans.fleet_sql import FCT_RENTALS_CTE, FCT_ROAD_CTE, exact_pct_sql

RENTAL_COST_CHANGE_DRIVERS_SQL = "WITH " + FCT_RENTALS_CTE + f""",
monthly AS (
    SELECT date_trunc('month', fecha_inicio) AS month, coalesce(tipo_vehiculo, 'Sin tipo informado') AS vehicle_type,
           count(*) AS n, sum(CASE WHEN fecha_fin > fecha_inicio THEN fecha_fin - fecha_inicio ELSE 1 END) AS d,
           sum(costo) AS c
    FROM fct_al WHERE fecha_inicio IS NOT NULL AND costo IS NOT NULL GROUP BY 1, 2),
months AS (SELECT month, lag(month) OVER (ORDER BY month) AS before FROM (SELECT DISTINCT month FROM monthly)),
grid AS (
    SELECT m.month, t.vehicle_type, coalesce(a.n, 0) AS n1, coalesce(a.d, 0) AS d1, coalesce(a.c, 0) AS c1,
           coalesce(b.n, 0) AS n0, coalesce(b.d, 0) AS d0, coalesce(b.c, 0) AS c0
    FROM months m CROSS JOIN (SELECT DISTINCT vehicle_type FROM monthly) t
    LEFT JOIN monthly a ON a.month = m.month AND a.vehicle_type = t.vehicle_type
    LEFT JOIN monthly b ON b.month = m.before AND b.vehicle_type = t.vehicle_type
    WHERE m.before IS NOT NULL AND (a.n > 0 OR b.n > 0)),
valued AS (
    SELECT *, CASE WHEN n0 = 0 THEN c1 ELSE {exact_pct_sql('n1 * c0', 'n0 * 100')} END AS a,
           CASE WHEN n0 = 0 THEN c1 ELSE {exact_pct_sql('d1 * c0', 'd0 * 100')} END AS b
    FROM grid)
SELECT CAST(month AS DATE) AS rental_month, vehicle_type, c1 - c0 AS change_cop, a - c0 AS volume_effect_cop,
       b - a AS length_effect_cop, c1 - b AS price_effect_cop
FROM valued
"""

# Breakdowns up to the last day of 2024; every day after an event is looked at in turn.
BREAKDOWN_RECURRENCE_BY_REASON_SQL = "WITH " + FCT_ROAD_CTE + """,
events AS (
    SELECT * FROM fct_ra WHERE placa IS NOT NULL AND fecha_auxilio <= DATE '2024-12-31' AND estado <> 'cancelado'),
dates AS (
    SELECT placa, fecha_auxilio, lead(fecha_auxilio) OVER (PARTITION BY placa ORDER BY fecha_auxilio) AS next_date
    FROM (SELECT DISTINCT placa, fecha_auxilio FROM events)),
spans AS (
    SELECT e.motivo, d.next_date IS NOT NULL AS returned,
           coalesce(d.next_date, DATE '2024-12-31') - e.fecha_auxilio AS span
    FROM events e JOIN dates d ON e.placa = d.placa AND e.fecha_auxilio = d.fecha_auxilio),
watched AS (
    SELECT s.motivo, t.day, count(*) AS w, count(*) FILTER (WHERE s.returned AND s.span = t.day) AS r
    FROM spans s JOIN (SELECT unnest(range(1, 91)) AS day) t ON s.span >= t.day GROUP BY ALL),
curves AS (
    SELECT motivo, product(1 - r / w) FILTER (WHERE day <= 30) AS stay_30d, product(1 - r / w) AS stay_90d
    FROM watched GROUP BY 1)
SELECT s.motivo, count(*) AS events, 1 - coalesce(max(c.stay_30d), 1) AS return_30d,
       1 - coalesce(max(c.stay_90d), 1) AS return_90d
FROM spans s LEFT JOIN curves c ON s.motivo IS NOT DISTINCT FROM c.motivo GROUP BY 1
"""
