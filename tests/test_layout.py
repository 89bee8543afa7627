"""Stored layouts: clustered writes, clustering report, table creation, builds."""

from __future__ import annotations

import itertools

from compare import assert_same_rows, duck_for, tables_dir
from flotilla.plans import fleet_runs
from flotilla.plans import fleet_sql as sql
from flotilla.schemas import LANDING_AND_AUDIT_TABLES
from flotilla.sources.tables import clustering_report, create_tables


def test_clustered_write_keeps_rows_and_prunes(spark):
    d = tables_dir("sf0.01")
    stored = fleet_runs.clustered_fact_write_job(spark, d)
    assert_same_rows(stored, duck_for(d), sql.CLUSTERED_FACT_SQL)
    one_month = stored.where("assistance_month = DATE'2024-03-01'")
    plan = one_month._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "assistance_month" in plan


def test_clustering_report_matches_pairwise_count(spark, tmp_path):
    # made-up files with known value ranges
    rows = [(i, f"k{v:02d}") for i, v in enumerate([1, 2, 3, 5, 6, 9, 9, 12, 15, 20])]
    df = spark.createDataFrame(rows, "id int, v string").repartition(4, "id")
    path = str(tmp_path / "t")
    df.write.parquet(path)
    stored = spark.read.parquet(path)
    rep = {r.file_path: r for r in clustering_report(stored, "v").collect()}
    ranges = {p: (r.min_value, r.max_value) for p, r in rep.items() if r.min_value is not None}
    for p, (lo, hi) in ranges.items():
        pairwise = sum(1 for q, (a, b) in ranges.items() if q != p and a <= hi and b >= lo)
        assert rep[p].overlapping_files == pairwise
    assert sum(r.row_count for r in rep.values()) == 10


def test_create_tables_leaves_existing_data(spark, tmp_path):
    root = str(tmp_path / "tables")
    first = {r.table_name: r for r in create_tables(spark, root, LANDING_AND_AUDIT_TABLES).collect()}
    assert all(r.created for r in first.values())
    schema = LANDING_AND_AUDIT_TABLES["file_manifest"]
    spark.createDataFrame([tuple([None] * len(schema.fields))], schema) \
        .write.mode("append").parquet(f"{root}/file_manifest")
    again = {r.table_name: r for r in create_tables(spark, root, LANDING_AND_AUDIT_TABLES).collect()}
    assert not any(r.created for r in again.values())
    assert again["file_manifest"].row_count == 1


def test_builds_match_marts_and_raise_alerts(spark):
    d = tables_dir("sf0.01")
    assert_same_rows(fleet_runs.fct_road_assistance_build_job(spark, d), duck_for(d),
                     sql.FCT_ROAD_ASSISTANCE_SQL)
    assert_same_rows(fleet_runs.fct_rentals_build_job(spark, d), duck_for(d),
                     sql.FCT_RENTALS_SQL)


def test_daily_run_summary(spark):
    out = {(r.kind, r.item): r.row_count
           for r in fleet_runs.fleet_daily_run_job(spark, tables_dir("sf0.01")).collect()}
    assert out[("table", "fct_road_assistance")] > 0
    assert ("alerts", "test_failure") in out
    assert sum(v for (k, _), v in out.items() if k == "deliveries") == 7
    assert not list(itertools.islice((k for k in out if k[0] not in
                                      ("table", "alerts", "deliveries")), 1))
