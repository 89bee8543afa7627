"""Changes to stored fleet data against reference SQL, and their effect when applied."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duck_for, tables_dir
from flotilla.plans import fleet_changes as fc
from flotilla.plans import fleet_changes_sql as sql
from flotilla.plans import fleet_models as fm
from flotilla.sources.tables import read_table

MAY, JULY = dt.datetime(2023, 5, 1), dt.datetime(2023, 7, 1)
MARCH, APRIL = dt.datetime(2024, 3, 1), dt.datetime(2024, 4, 1)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_mart_changes_match_sql(spark, scale):
    d = tables_dir(scale)
    assert_same_rows(fc.road_assistance_changes_job(spark, d, MAY, JULY), duck_for(d), sql.ROAD_ASSISTANCE_CHANGES_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_withdrawal_matches_sql(spark, scale):
    d = tables_dir(scale)
    assert_same_rows(fc.delivery_withdrawal_job(spark, d, MARCH, APRIL), duck_for(d), sql.DELIVERY_WITHDRAWAL_SQL)


def landing(spark, rows):
    """Assistance rows of (id, centre, state, month of 2023 they were loaded in)."""
    return spark.createDataFrame(
        [(i, None, None, c, None, None, None, e, f"b{m}", f"f{m}", n, "h", dt.datetime(2023, m, 1, 8))
         for n, (i, c, e, m) in enumerate(rows)],
        "auxilio_id string, placa string, tipo_vehiculo string, cedi string, fecha_auxilio date, motivo string, "
        "tiempo_atencion bigint, estado string, batch_id string, source_file string, source_row_number bigint, "
        "row_hash string, ingested_at timestamp_ntz")


def centres(spark, rows):
    return spark.createDataFrame([(c, t, None, None, dt.datetime(2023, m, 1)) for c, t, m in rows],
                                 "cedi string, territory string, logistic_operator string, inspection_site string, "
                                 "updated_at timestamp_ntz")


def test_changes_turn_one_mart_into_the_other(spark):
    rows = landing(spark, [("same", "C1", "x", 1), ("same ", "c1", "x", 6), ("new", None, "x", 6), ("moved", "C2", "x", 1),
                           ("fixed", "C1", "x", 1), ("fixed", "C1", None, 6), ("late", "C1", "x", 8)]
                   + [(None, "C2", "x", 1)] * 5000 + [(None, "C1", "y", 1)] * 2 + [(None, "C1", "y", 6)])
    geo = centres(spark, [("C1", "East", 1), ("C2", None, 1), ("c2 ", "West", 6), ("C1", "North", 9)])

    def mart(at):
        return Counter(tuple(r) for r in fm.road_assistance_mart(
            rows.where(F.col("ingested_at") <= at), geo.where(F.col("updated_at") <= at)).collect())

    changes = [tuple(r) for r in fc.road_assistance_changes(rows, geo, MAY, JULY).collect()]
    assert Counter((c[0], c[1]) for c in changes) == {
        ("insert", "new"): 1, ("update", "moved"): 1, ("update", "fixed"): 1, ("insert", None): 5001, ("delete", None): 5000}
    replaced = {c[1] for c in changes if c[0] == "update"}
    copy = Counter({row: n for row, n in mart(MAY).items() if row[0] not in replaced})
    copy.update(c[1:] for c in changes if c[0] != "delete")
    copy.subtract(c[1:] for c in changes if c[0] == "delete")
    assert +copy == mart(JULY)
    assert fc.road_assistance_changes(rows, geo, JULY, JULY).collect() == []


def test_withdrawal_brings_stored_tables_back(spark, tmp_path):
    rows = landing(spark, [("a", "C1", "old", 1), ("a", "C1", "wrong", 5), ("b", "C1", "wrong", 5), ("c", "C1", "wrong", 5),
                           ("c", "C1", "right", 7), (None, "C1", "wrong", 5), ("d", "C1", "x", 1)])
    manifest = spark.createDataFrame(
        [("b1", "f1", "SUCCESS"), ("b5", "f5", "SUCCESS"), (None, "f5", "SUCCESS"), ("b4", "f5", "FAILED"), ("b7", "f7", "SUCCESS")],
        "batch_id string, source_file string, load_status string").withColumn("dataset_name", F.lit("road_assistance"))
    root = str(tmp_path)
    report = fc.withdraw_loads({"road_assistance": rows}, manifest, MAY, JULY, root)
    assert sorted(tuple(r)[1:] for r in report.collect()) == [("a", "restored", "f5", "f1"), ("b", "removed", "f5", None)]
    staged = spark.read.parquet(f"{root}/staging/stg_road_assistance")
    assert {(r.auxilio_id, r.estado) for r in staged.collect()} == {("a", "old"), ("c", "right"), ("d", "x")}
    assert spark.read.parquet(f"{root}/audit/road_assistance_landing_withdrawn").count() == 4
    states = spark.read.parquet(f"{root}/audit/file_manifest").select("batch_id", "load_status").collect()
    assert {tuple(r) for r in states} == {("b1", "SUCCESS"), ("b5", "WITHDRAWN"), (None, "WITHDRAWN"), ("b4", "FAILED"),
                                         ("b7", "SUCCESS")}


def test_withdrawal_of_an_empty_period_changes_nothing(spark):
    rows = read_table(spark, tables_dir("sf0.001"), "rentals_landing")
    assert fc.withdrawn_keys(rows, "rentals", MARCH, MARCH).collect() == []
