"""The two sketch reports against exact answers computed by DuckDB over the same tables."""

from __future__ import annotations

import bisect
import math

import pytest
from pyspark.sql import functions as F

from compare import duck_for, tables_dir
from flotilla.plans import fleet_reports as fr
from flotilla.plans import fleet_sql as sql

SCALES = ["sf0.01", "odd"]


def _key(*values):
    return tuple(("" if v is None else str(v)) for v in values)


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_plates_within_five_percent(spark, scale):
    d = tables_dir(scale)
    exact = duck_for(d).execute("WITH " + sql.FCT_ROAD_CTE + """
        SELECT CAST(date_trunc('month', fecha_auxilio) AS DATE), cedi,
               count(DISTINCT placa), count(*)
        FROM fct_ra WHERE fecha_auxilio IS NOT NULL AND placa IS NOT NULL GROUP BY 1, 2""").fetchall()
    want = {_key(m, c): (n, rows) for m, c, n, rows in exact}
    got_df = fr.approx_distinct_plates_by_month_cedi_job(spark, d)
    assert got_df.columns == ["assistance_month", "cedi", "distinct_plates", "total_records"]
    got = {_key(r.assistance_month, r.cedi): r for r in got_df.collect()}
    assert set(got) == set(want)
    for k, (n, rows) in want.items():
        r = got[k]
        assert r.total_records == rows
        assert abs(r.distinct_plates - n) <= 0.05 * n, (k, r.distinct_plates, n)


def _rank_ok(values: list[int], v: int, q: float) -> bool:
    """Whether ``v`` occupies some rank r of the sorted group with |r/n - q| <= 0.01."""
    n = len(values)
    lo = bisect.bisect_left(values, v) + 1
    hi = bisect.bisect_right(values, v)
    if lo > hi:
        return False
    target_lo, target_hi = math.ceil((q - 0.01) * n), math.floor((q + 0.01) * n)
    return lo <= target_hi and hi >= target_lo


def _nearest_rank(values: list[int], q: float) -> int:
    return values[max(1, math.ceil(q * len(values))) - 1]


@pytest.mark.parametrize("scale", SCALES)
def test_attention_quantiles_rank_error(spark, scale):
    d = tables_dir(scale)
    rows = duck_for(d).execute("WITH " + sql.FCT_ROAD_CTE + """
        SELECT cedi, list(tiempo_atencion ORDER BY tiempo_atencion)
        FROM fct_ra WHERE estado = 'resuelto' AND tiempo_atencion IS NOT NULL
        GROUP BY 1""").fetchall()
    want = {_key(c): list(vs) for c, vs in rows}
    got_df = fr.attention_time_quantiles_by_cedi_job(spark, d)
    assert got_df.columns == ["cedi", "n", "p50_minutes", "p90_minutes"]
    got = {_key(r.cedi): r for r in got_df.collect()}
    assert set(got) == set(want)
    for k, values in want.items():
        r = got[k]
        assert r.n == len(values)
        for q, v in ((0.5, r.p50_minutes), (0.9, r.p90_minutes)):
            if len(values) < 100:
                assert v == _nearest_rank(values, q), (k, q, v)
            else:
                assert _rank_ok(values, v, q), (k, q, v)


def test_distinct_plates_small_and_hot_groups(spark):
    # made-up mart rows: a hot centre with many plates, tiny groups and a NULL centre
    rows = [("HOT", f"P{i:05d}") for i in range(20000)] + [("HOT", "P00001")] * 500
    rows += [("ONE", "A"), ("ONE", "A"), ("TWO", "A"), ("TWO", "B"), (None, "Z")]
    fct = (spark.createDataFrame(rows, "cedi string, placa string")
                .withColumn("fecha_auxilio", F.lit("2024-03-05").cast("date")))
    got = {r.cedi: r for r in fr.approx_distinct_plates_by_month_cedi(fct).collect()}
    assert got["ONE"].distinct_plates == 1 and got["TWO"].distinct_plates == 2
    assert got[None].distinct_plates == 1 and got[None].total_records == 1
    assert abs(got["HOT"].distinct_plates - 20000) <= 0.05 * 20000
    assert got["HOT"].total_records == 20500
