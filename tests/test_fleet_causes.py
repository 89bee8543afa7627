"""Causes behind fleet figures against reference SQL, a dense regression and hand-made cases."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal as D

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duck_for, tables_dir
from flotilla.plans import fleet_causes as fc
from flotilla.plans import fleet_causes_sql as sql
from flotilla.plans.fleet_models import road_assistance_mart_from_tables
from flotilla.plans.fleet_reports import rental_cost_trend_job

YEAR_END = dt.date(2024, 12, 31)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_cost_drivers_match_sql(spark, scale):
    d = tables_dir(scale)
    assert_same_rows(fc.rental_cost_change_drivers_job(spark, d), duck_for(d), sql.RENTAL_COST_CHANGE_DRIVERS_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_recurrence_matches_sql(spark, scale):
    d = tables_dir(scale)
    assert_same_rows(fc.breakdown_recurrence_by_reason_job(spark, d, YEAR_END), duck_for(d),
                     sql.BREAKDOWN_RECURRENCE_BY_REASON_SQL)


def test_cost_drivers_add_up_to_the_trend(spark):
    d = tables_dir("sf0.01")
    got = {r.rental_month: r for r in fc.rental_cost_change_drivers_job(spark, d).groupBy("rental_month").agg(
        F.sum("change_cop").alias("change"),
        F.sum(F.expr("volume_effect_cop + length_effect_cop + price_effect_cop")).alias("effects")).collect()}
    assert all(r.change == r.effects for r in got.values())
    trend = {r.rental_month: r.variation_vs_previous_month_cop for r in rental_cost_trend_job(spark, d).collect()}
    compared = [k for k, v in trend.items() if k and v is not None]
    assert compared and all(got[k].change == trend[k] for k in compared)


def test_cost_drivers_by_hand(spark):
    day = dt.date
    rows = [("van", day(2024, 1, 1), day(2024, 1, 3), "100"), ("van", day(2024, 1, 9), None, "50"),
            ("van", day(2024, 3, 1), day(2024, 3, 5), "400"), ("van", None, None, "9"), ("van", day(2024, 2, 1), None, None),
            (None, day(2024, 3, 1), day(2024, 2, 1), "7"), ("bus", day(2024, 1, 1), day(2024, 1, 2), "0.01")]
    fct = spark.createDataFrame([(t, a, b, c and D(c)) for t, a, b, c in rows],
                                "tipo_vehiculo string, fecha_inicio date, fecha_fin date, costo decimal(18,2)")
    got = {r.vehicle_type: tuple(r)[2:] for r in fc.rental_cost_change_drivers(fct).collect()}
    # a van cost 75 per rental and 50 per day in January; no month between has a cost
    assert got == {"van": (D(250), D(-75), D(125), D(200)), "Sin tipo informado": (D(7), D(7), D(0), D(0)),
                   "bus": (D("-0.01"), D("-0.01"), D(0), D(0))}
    assert fc.rental_cost_change_drivers(fct.limit(0)).collect() == []


def test_recurrence_by_hand(spark):
    events = [("A", "2024-12-01", "x", "m"), ("A", "2024-12-11", "x", "n"), ("A", "2024-12-11", "x", "m"),
              ("A", "2024-12-11", "cancelado", "m"), ("A", "2025-01-01", "x", "m"), ("B", "2024-12-31", "x", None),
              ("B", "2024-12-30", None, "m"), (None, "2024-12-01", "x", "m")]
    events += [("hot", "2024-12-02", "x", "m")] * 2 + [("C", None, "x", "m")]
    fct = spark.createDataFrame([(p, d and dt.date.fromisoformat(d), e, m) for p, d, e, m in events],
                                "placa string, fecha_auxilio date, estado string, motivo string")
    got = {r.motivo: tuple(r)[1:] for r in fc.breakdown_recurrence_by_reason(fct, YEAR_END).collect()}
    assert got == {"m": (4, 0.25, 0.25), "n": (1, 0.0, 0.0), None: (1, 0.0, 0.0)}


def dense_effects(rows):
    """Centre effects of the same regression over single rows, all effects at once."""
    columns = {("base",): 0}
    for row in rows:
        for level in enumerate(row[:4]):
            columns.setdefault(level, len(columns))
    x = np.zeros((len(rows), len(columns)))
    for k, row in enumerate(rows):
        x[k, [0, *[columns[level] for level in enumerate(row[:4])]]] = 1
    penalty = np.eye(len(columns))
    penalty[0, 0] = 0
    solved = np.linalg.solve(x.T @ x + penalty, x.T @ np.log([row[4] for row in rows]))
    return {level[1]: math.exp(solved[k]) for level, k in columns.items() if level[0] == 0}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_centre_effects_match_a_dense_regression(spark, scale):
    d = tables_dir(scale)
    mart = road_assistance_mart_from_tables(spark, d)
    rows = [tuple(r) for r in mart.where("estado = 'resuelto' AND tiempo_atencion > 0").select(
        "cedi", "tipo_vehiculo", "motivo", F.trunc("fecha_auxilio", "month"), "tiempo_atencion").collect()]
    got = fc.attention_time_centre_effects_job(spark, d).collect()
    want = dense_effects(rows)
    assert {r.cedi for r in got} == set(want) and sum(r.resolved_events for r in got) == len(rows)
    assert all(math.isclose(r.adjusted_ratio, want[r.cedi], rel_tol=1e-9) for r in got)
    assert abs(sum(math.log(r.adjusted_ratio) for r in got)) < 1e-7
    usual = np.mean(np.log([r[4] for r in rows]))
    for r in got:
        own = np.mean(np.log([row[4] for row in rows if row[0] == r.cedi]))
        assert math.isclose(r.observed_ratio, math.exp(own - usual), rel_tol=1e-9)


def test_centre_effects_of_no_and_too_many_cases(spark):
    fct = spark.createDataFrame([("C", "van", "m", None, "resuelto", 5), ("", None, None, None, "resuelto", 0)],
                                "cedi string, tipo_vehiculo string, motivo string, fecha_auxilio date, estado string, "
                                "tiempo_atencion bigint")
    cases = fc.attention_cases(fct)
    assert [tuple(r) for r in fc.attention_time_centre_effects(cases).collect()] == [("C", 1, 1.0, 1.0)]
    assert fc.attention_time_centre_effects(cases.limit(0)).collect() == []
    with pytest.raises(ValueError):
        fc.attention_time_centre_effects(cases, max_levels=3)
