"""The fleet over time against reference SQL, totals of other reports and hand-made cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duck_for, tables_dir
from flotilla.plans import fleet_timelines as ft
from flotilla.plans import fleet_timelines_sql as sql
from flotilla.plans.fleet_models import mart_fleet_monthly_job
from flotilla.plans.fleet_reports import rental_cost_trend_job

CASES = [
    (ft.assistance_geo_at_event_job, sql.ASSISTANCE_GEO_AT_EVENT_SQL),
    (ft.rental_cost_restatements_job, sql.RENTAL_COST_RESTATEMENTS_SQL),
    (ft.rental_cost_accrual_by_month_job, sql.RENTAL_COST_ACCRUAL_BY_MONTH_SQL),
    (ft.peak_rentals_by_cedi_job, sql.PEAK_RENTALS_BY_CEDI_SQL),
    (ft.repeat_breakdowns_job, sql.REPEAT_BREAKDOWNS_SQL),
    (mart_fleet_monthly_job, sql.MART_FLEET_MONTHLY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, scale, job, query):
    d = tables_dir(scale)
    assert_same_rows(job(spark, d), duck_for(d), query)


def day(text):
    return dt.date.fromisoformat(text)


def test_restatements_add_up_to_the_trend(spark):
    d = tables_dir("sf0.01")
    changes = ft.rental_cost_restatements_job(spark, d).groupBy("rental_month").agg(F.sum("change_cop").alias("cost"))
    got = {r.rental_month: r.cost for r in changes.collect()}
    trend = {r.rental_month: r.monthly_cost_cop for r in rental_cost_trend_job(spark, d).collect()}
    assert {k: v for k, v in got.items() if v} == {k: v for k, v in trend.items() if k and v}


def test_a_resend_takes_its_old_cost_back(spark):
    # a busy rental is sent thousands of times, from another month in the end
    rows = [("r1", "2024-01-05", 100, "2024-01-10", k) for k in range(3000)]
    rows += [("r1 ", "2024-02-05", 70, "2024-03-10", 1), ("r2", "2024-01-05", 5, "2024-01-31", 1),
             ("r2", "2024-01-06", 5, "2024-02-01", 1), (None, "2024-01-05", 1, "2024-01-10", 1),
             (None, "2024-01-05", 1, "2024-02-10", 1), ("r3", None, 9, "2024-02-10", 1), ("r4", "2024-02-05", None, "2024-02-10", 1)]
    landing = spark.createDataFrame(rows, "alquiler_id string, start string, cost int, loaded string, n long").select(
        "alquiler_id", F.to_date("start").alias("fecha_inicio"), F.col("cost").cast("decimal(18,2)").alias("costo"),
        F.col("loaded").cast("timestamp_ntz").alias("ingested_at"), F.lit("f").alias("source_file"),
        F.col("n").alias("source_row_number"), F.lit("h").alias("row_hash"))
    got = sorted(tuple(r) for r in ft.rental_cost_restatements(landing).collect())
    jan, feb, mar = day("2024-01-01"), day("2024-02-01"), day("2024-03-01")
    assert got == [(jan, jan, D(0), D(106), D(106)), (jan, feb, D(106), D(107), D(1)), (jan, mar, D(107), D(7), D(-100)),
                   (feb, mar, D(0), D(70), D(70))]


def rentals(spark, rows):
    return spark.createDataFrame(
        [(c, t, day(a) if a else None, day(b) if b else None, None if x is None else D(x)) for c, t, a, b, x in rows],
        "cedi string, territory string, fecha_inicio date, fecha_fin date, costo decimal(18,2)")


def test_accrued_shares_are_exact(spark):
    fct = rentals(spark, [("C", "T", "2024-01-30", "2024-02-02", "100.00"), ("C", "T", "2024-01-31", None, None),
                          ("C", "T", "2023-11-30", "2024-03-01", "-0.01"), ("C", None, None, "2024-01-01", "5"),
                          ("C", None, "2024-05-05", "2024-05-01", "9999999999999999.99")])
    rows = {(r.territory, str(r.accrual_month)): (r.rental_days, r.accrued_cost_cop, r.booked_cost_cop)
            for r in ft.rental_cost_accrual_by_month(fct).collect()}
    assert rows == {
        ("T", "2023-11-01"): (1, D(0), D("-0.01")), ("T", "2023-12-01"): (31, D(0), D(0)),
        ("T", "2024-01-01"): (34, D("66.66"), D(100)), ("T", "2024-02-01"): (30, D("33.33"), D(0)),
        ("Sin territorio", "2024-05-01"): (1, D("9999999999999999.99"), D("9999999999999999.99"))}
    assert sum(r[1] for r in rows.values()) == sum(r[2] for r in rows.values())


def test_peaks_split_at_month_borders(spark):
    fct = rentals(spark, [(None, None, "2024-01-30", "2024-04-02", None)] + [("C", None, "2024-01-31", "2024-02-02", None)] * 500
                  + [("C", None, "2024-02-10", "2024-02-12", None)] * 500)
    rows = sorted(((r.cedi or "", *map(str, tuple(r)[1:])) for r in ft.peak_rentals_by_cedi(fct).collect()))
    assert rows == [
        ("", "2024-01-01", "2", "2", "1", "2024-01-30"), ("", "2024-02-01", "29", "29", "1", "2024-02-01"),
        ("", "2024-03-01", "31", "31", "1", "2024-03-01"), ("", "2024-04-01", "1", "1", "1", "2024-04-01"),
        ("C", "2024-01-01", "500", "1", "500", "2024-01-31"), ("C", "2024-02-01", "1500", "3", "500", "2024-02-01")]


def test_breakdowns_continue_within_the_gap(spark):
    events = [("A", "2024-01-01", "x", "C1"), ("A", "2024-01-31", "x", None), ("A", "2024-03-01", "x", "C2"),
              ("A", "2024-04-01", "x", "C2"), ("A", "2024-04-01", None, "C2"), ("A", "2024-04-01", "cancelado", "C2"),
              (None, "2024-01-01", "x", "C1"), ("B", None, "x", "C1")]
    events += [("hot", "2024-01-01", "x", f"C{k % 3}") for k in range(5000)]
    fct = spark.createDataFrame([(p, day(d) if d else None, e, c) for p, d, e, c in events],
                                "placa string, fecha_auxilio date, estado string, cedi string")
    assert sorted(tuple(map(str, r)) for r in ft.repeat_breakdowns(fct).collect()) == [
        ("A", "2024-01-01", "2024-03-01", "3", "2"), ("hot", "2024-01-01", "2024-01-01", "5000", "3")]


def test_events_see_the_centre_of_their_day(spark):
    geo = spark.createDataFrame(
        [("c1 ", "Old", "2024-01-01 08:00:00"), ("C1", "Noon", "2024-02-01 12:00:00"), ("C1", "Night", "2024-02-01 23:00:00"),
         ("C1", "Nacht", "2024-02-01 23:00:00"), ("C1", None, "2024-03-01 00:00:00"), (None, "No", "2024-01-01 00:00:00")],
        "cedi string, territory string, at string").select(
        "cedi", "territory", F.lit("o").alias("logistic_operator"), F.lit(None).cast("string").alias("inspection_site"),
        F.col("at").cast("timestamp_ntz").alias("updated_at"))
    events = [("C1", "2023-12-31"), ("C1", "2024-01-31"), ("C1", "2024-02-01"), ("C1", "2024-03-05"), ("C1", None),
              (None, "2024-02-01"), ("C9", "2024-02-01")]
    stg = spark.createDataFrame([(str(k), c, day(d) if d else None) for k, (c, d) in enumerate(events)],
                                "auxilio_id string, cedi string, fecha_auxilio date")
    current = spark.createDataFrame([("C1", "Now"), (None, "No")], "cedi string, territory string")
    rows = ft.assistance_geo_at_event(stg, ft.centre_history(geo), current).orderBy("auxilio_id").collect()
    assert [r.territory for r in rows] == [None, "Old", "Night", None, None, None, None]
    assert [r.logistic_operator for r in rows] == [None, "o", "o", "o", None, None, None]
    assert [r.current_territory for r in rows] == ["Now"] * 5 + [None, None]
