"""The hourly refresh against reference SQL, full recomputation and a second run."""

from __future__ import annotations

import datetime as dt

import pytest

from compare import assert_same_rows, duck_for, normalized_rows, tables_dir
from flotilla.plans import inspections as ins
from flotilla.plans.inspection_refresh import inspections_hourly_run_job, refresh_inspections
from flotilla.plans.inspection_refresh_sql import INSPECTIONS_HOURLY_RUN_SQL
from flotilla.schemas import INSPECTION_UPDATES, INSPECTIONS
from flotilla.sources.tables import read_table


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_moved_metrics_match_sql(spark, scale):
    d = tables_dir(scale)
    assert_same_rows(inspections_hourly_run_job(spark, d), duck_for(d), INSPECTIONS_HOURLY_RUN_SQL)


def test_stored_tables_equal_a_full_build_and_a_second_run_moves_nothing(spark, tmp_path):
    d = tables_dir("sf0.01")
    inspections_hourly_run_job(spark, d, f"{tmp_path}/1")
    merged, metrics = (spark.read.parquet(f"{tmp_path}/1/{t}") for t in ("inspections", "monthly_metrics"))
    clients, changes = read_table(spark, d, "client_accounts"), read_table(spark, d, "inspection_updates")
    want = ins.inspection_change_merge(read_table(spark, d, "inspections"), changes)
    assert sorted(normalized_rows(merged.collect())) == sorted(normalized_rows(want.collect()))
    full = ins.inspection_monthly_metrics(merged, clients)
    assert sorted(normalized_rows(metrics.collect())) == sorted(normalized_rows(full.collect()))
    assert refresh_inspections(merged, metrics, clients, changes, f"{tmp_path}/2").collect() == []
    again = spark.read.parquet(f"{tmp_path}/2/monthly_metrics")
    assert sorted(normalized_rows(again.collect())) == sorted(normalized_rows(metrics.collect()))


def test_inspections_move_between_groups(spark, tmp_path):
    def row(key, client, status, month, minutes):
        start = dt.datetime(2024, month, 5, 10)
        return key, client, 1, status, start, start, start + dt.timedelta(minutes=minutes), None

    before = [row(1, 1, "completed", 1, 10), row(2, 1, "completed", 1, 20), row(3, 2, "completed", 2, 30),
              row(4, 1, "completed", 3, 5), row(5, 1, "completed", 3, 7), row(6, 9, "completed", 1, 1)]
    changes = [row(2, 2, "completed", 1, 20), row(3, 2, "cancelled", 2, 30), row(4, 1, "completed", 3, 7),
               row(5, 1, "completed", 3, 5), row(7, 9, "completed", 1, 1), row(8, None, "completed", 1, 1)]
    later = dt.datetime(2024, 6, 1)
    inspections = spark.createDataFrame(before, INSPECTIONS)
    feed = spark.createDataFrame([(*r, later) for r in changes], INSPECTION_UPDATES)
    clients = spark.createDataFrame([(1, "One", "pro"), (2, None, "pro")], "client_id bigint, company_name string, plan string")
    metrics = ins.inspection_monthly_metrics(inspections, clients)
    moved = refresh_inspections(inspections, metrics, clients, feed, str(tmp_path)).collect()
    # the minutes of March are only swapped, and client 9 is not on record
    assert sorted((r.client_id, r.inspection_month.month, *tuple(r)[4:]) for r in moved) == [
        (1, 1, 2, 1, 15.0, 10.0), (2, 1, 0, 1, None, 20.0), (2, 2, 1, 0, 30.0, None)]
