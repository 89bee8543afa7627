"""Fleet models and dashboard reports against their reference SQL."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duck_for, tables_dir
from flotilla.plans import fleet_models as fm
from flotilla.plans import fleet_reports as fr
from flotilla.plans import fleet_sql as sql

SCALES = ["sf0.01", "odd"]

CASES = [
    (fr.rentals_by_month_territory_job, sql.RENTALS_BY_MONTH_TERRITORY_SQL, True),
    (fr.rental_cost_trend_job, sql.RENTAL_COST_TREND_SQL, True),
    (fr.rental_cost_trend_by_territory_job, sql.RENTAL_COST_TREND_BY_TERRITORY_SQL, True),
    (fr.rentals_by_reason_job, sql.RENTALS_BY_REASON_SQL, True),
    (fr.rentals_by_vehicle_type_job, sql.RENTALS_BY_VEHICLE_TYPE_SQL, True),
    (fr.net_assistance_by_month_cedi_job, sql.NET_ASSISTANCE_BY_MONTH_CEDI_SQL, False),
    (fr.top_plates_by_assistance_job, sql.TOP_PLATES_BY_ASSISTANCE_SQL, True),
    (fr.attention_time_by_month_cedi_job, sql.ATTENTION_TIME_BY_MONTH_CEDI_SQL, False),
    (fr.rental_cost_by_supplier_job, sql.RENTAL_COST_BY_SUPPLIER_SQL, True),
    (fr.supplier_cost_anomalies_job, sql.SUPPLIER_COST_ANOMALIES_SQL, False),
    (fr.cedi_weekly_delivery_scorecard_job, sql.CEDI_WEEKLY_DELIVERY_SCORECARD_SQL, False),
    (fm.int_road_assistance_enriched_job, sql.INT_ROAD_ASSISTANCE_ENRICHED_SQL, False),
    (fm.int_rentals_enriched_job, sql.INT_RENTALS_ENRICHED_SQL, False),
    (fm.rentals_mart_from_tables, sql.FCT_RENTALS_SQL, False),
    (fm.road_assistance_mart_from_tables, sql.FCT_ROAD_ASSISTANCE_SQL, False),
]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job,query,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, scale, job, query, ordered):
    d = tables_dir(scale)
    assert_same_rows(job(spark, d), duck_for(d), query, ordered=ordered)


def _lower_median(values):
    ordered = sorted(values)
    return ordered[(len(ordered) + 1) // 2 - 1]


def test_supplier_cost_anomalies_against_brute_force(spark):
    import datetime as dt
    from decimal import Decimal as D

    jan, feb, mar = dt.date(2024, 1, 9), dt.date(2024, 2, 3), dt.date(2024, 3, 15)
    rows = []
    # one supplier spelled three ways; 330 sits exactly on three times the median of 110
    for i, (sup, cost) in enumerate([("acme ", 100), ("ACME", 100), (" Acme", 110), ("ACME", 90),
                                     ("ACME", 1000), ("ACME", 301), ("ACME", 330), ("ACME", 300)]):
        rows.append((f"a{i}", "C1", "camion", jan, D(cost), sup))
    rows.append(("a-null-cost", "C1", "camion", jan, None, "ACME"))
    rows.append(("a-null-date", "C1", "camion", None, D(5000), "ACME"))
    # missing supplier (NULL and blank) and missing vehicle type form one group
    for i, (sup, cost) in enumerate([(None, 10), ("  ", 10), (None, 10), ("", 10), (None, 50)]):
        rows.append((f"b{i}", None, None, feb, D(cost), sup))
    # four rentals are too few to judge, however far apart
    for i, cost in enumerate([1, 1, 1, 9999]):
        rows.append((f"c{i}", "C2", "moto", jan, D(cost), "SMALL"))
    # a zero median flags nothing
    for i, cost in enumerate([0, 0, 0, 0, 5]):
        rows.append((f"d{i}", "C2", "moto", mar, D(cost), "FREE"))
    # a repeated NULL id is judged once per row
    rows += [(None, "C3", "van", mar, D(20), "VANCO") for _ in range(5)]
    rows.append((None, "C3", "van", mar, D(200), "VANCO"))
    fct = spark.createDataFrame(
        rows, "alquiler_id string, cedi string, tipo_vehiculo string, fecha_inicio date, "
              "costo decimal(18,2), proveedor string")

    got = sorted((r.alquiler_id or "", r.supplier, r.vehicle_type, r.median_cost_cop,
                  r.group_rentals) for r in fr.supplier_cost_anomalies(fct).collect())

    groups = {}
    for rid, _cedi, vt, start, cost, sup in rows:
        if start is None or cost is None:
            continue
        supplier = (sup or "").strip(" ").upper() or "Sin proveedor informado"
        key = (start.replace(day=1), supplier, vt or "Sin tipo informado")
        groups.setdefault(key, []).append((rid, cost))
    want = []
    for (month, supplier, vt), members in groups.items():
        median = _lower_median([c for _, c in members])
        if len(members) < 5 or median <= 0:
            continue
        want += [(rid or "", supplier, vt, median, len(members))
                 for rid, c in members if c > 3 * median]
    assert got == sorted(want)
    assert {r[0] for r in got} == {"a4", "b4", ""}


def test_scorecard_counts_copied_rows_once_and_keeps_missing_centre(spark):
    import datetime as dt

    mon = dt.date(2024, 1, 1)  # a Monday
    fct = spark.createDataFrame(
        [("r1", "C1", dt.date(2024, 1, 3), 30, "resuelto"),
         ("r2", "C1", dt.date(2024, 1, 7), None, "resuelto"),
         ("r3", "C1", dt.date(2024, 1, 5), 99, "cancelado"),
         ("r4", None, dt.date(2024, 1, 2), 10, "resuelto"),
         ("r5", "C1", None, 10, "resuelto")],
        "auxilio_id string, cedi string, fecha_auxilio date, tiempo_atencion bigint, estado string")
    # file names follow the delivery naming; one row is copied, one file names no date
    landing = spark.createDataFrame(
        [("assist_20240115_v1.csv", 1, " c1 ", dt.date(2024, 1, 3)),
         ("assist_20240115_v1.csv", 1, " c1 ", dt.date(2024, 1, 3)),
         ("assist_20240101_v1.csv", 2, "C1", dt.date(2024, 1, 5)),
         ("assist_undated.csv", 3, "C1", dt.date(2024, 1, 5)),
         ("assist_20240108_v1.csv", 4, None, dt.date(2024, 1, 2)),
         ("assist_20240108_v1.csv", 5, "C9", dt.date(2023, 12, 20))],
        "source_file string, source_row_number bigint, cedi string, fecha_auxilio date")
    got = {(r.cedi, r.event_week): (r.total_assistance, float(r.resolved_pct)
                                    if r.resolved_pct is not None else None,
                                    r.avg_attention_minutes, r.late_rows)
           for r in fr.cedi_weekly_delivery_scorecard(fct, landing).collect()}
    assert got == {
        ("C1", mon): (3, 66.67, 30.0, 1),
        (None, mon): (1, 100.0, 10.0, 1),
        ("C9", dt.date(2023, 12, 18)): (0, None, None, 1),
    }
