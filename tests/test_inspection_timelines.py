"""Inspections over time against reference SQL and hand-made cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duck_for, normalized_rows, tables_dir
from flotilla.plans import inspection_timelines as it
from flotilla.plans import inspection_timelines_sql as sql
from flotilla.plans.inspections import inspection_change_merge_job

CASES = [
    (it.inspections_history_job, sql.INSPECTIONS_HISTORY_SQL),
    (it.overlapping_inspections_job, sql.OVERLAPPING_INSPECTIONS_SQL),
    (it.client_retention_job, sql.CLIENT_RETENTION_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, scale, job, query):
    d = tables_dir(scale)
    assert_same_rows(job(spark, d), duck_for(d), query)


def test_current_versions_are_the_merged_table(spark):
    d = tables_dir("sf0.01")
    merged = inspection_change_merge_job(spark, d)
    current = it.inspections_history_job(spark, d).where("is_current").select(*merged.columns)
    assert sorted(normalized_rows(current.collect())) == sorted(normalized_rows(merged.collect()))


COLUMNS = ("inspection_id long, client_id long, inspector_id long, status string, scheduled_at timestamp_ntz, "
           "started_at timestamp_ntz, completed_at timestamp_ntz, metadata string")


def at(minutes):
    return dt.datetime(2024, 1, 31, 23, 0) + dt.timedelta(minutes=minutes)


def test_versions_open_only_on_real_changes(spark):
    def row(status, end=None):
        return 1, 7, None, status, at(0), None, end, None

    stored = spark.createDataFrame([row("scheduled")], COLUMNS)
    # one busy inspection over many months: same state, a change, a tie, and back again
    changes = [(*row("scheduled"), at(1)), (*row("completed"), at(2)), (*row("completed"), at(90)),
               (*row("completed", at(1)), at(91)), (*row("failed"), at(91)), (*row("scheduled"), at(90_000)),
               (*row("scheduled"), at(90_000)), (*row("scheduled"), at(200_000)),
               (2, *row(None)[1:], at(5))]
    feed = spark.createDataFrame(changes, COLUMNS + ", changed_at timestamp_ntz")
    rows = it.with_validity(it.inspection_versions(stored, feed)).orderBy(
        "inspection_id", F.asc_nulls_first("valid_from")).collect()
    assert [(r.inspection_id, r.status, r.completed_at, r.valid_from, r.valid_to, r.is_current) for r in rows] == [
        (1, "scheduled", None, None, at(2), False), (1, "completed", None, at(2), at(91), False),
        (1, "completed", at(1), at(91), at(90_000), False), (1, "scheduled", None, at(90_000), None, True),
        (2, None, None, at(5), None, True)]


def test_overlaps_of_a_busy_inspector_equal_all_pairs(spark):
    # one inspector has most rows; spans of minutes to days with many equal times, some of them empty
    spans = [(k, 1 if k % 5 else k, 10 * (k * 37 % 300), 10 * (k * 37 % 300 + (k * k) % 23 - 1)) for k in range(600)]
    spans += [(1000, 1, 0, 9000), (1001, None, 0, 9000), (1002, 1, None, 10), (1003, 1, 10, None)]
    table = spark.createDataFrame(
        [(i, 7, who, "x", None, None if a is None else at(a), None if b is None else at(b), None)
         for i, who, a, b in spans], COLUMNS)
    kept = [s for s in spans if None not in s and s[3] > s[2]]
    want = {a[0]: sum(b[1] == a[1] and b[2] < a[3] and a[2] < b[3] for b in kept) - 1 for a in kept}
    got = {r.inspection_id: r.overlaps for r in it.overlapping_inspections(table).collect()}
    assert got == {k: n for k, n in want.items() if n}


def test_retention_keeps_months_without_anyone(spark):
    done = [(1, "2023-12-31"), (1, "2024-03-01"), (2, "2023-12-01"), (3, "2024-04-30"), (9, "2025-01-01")]
    table = spark.createDataFrame([(c, "completed", d) for c, d in done] + [(2, "failed", "2024-02-02")],
                                  "client_id long, status string, day string").select(
        "client_id", "status", F.col("day").cast("timestamp_ntz").alias("completed_at"))
    clients = spark.createDataFrame([(1, " Pro "), (2, "pro"), (3, None), (4, "pro")], "client_id long, plan string")
    rows = it.client_retention(table, clients).orderBy("cohort_month", "months_since").collect()
    assert [(str(r.cohort_month), r.plan, r.months_since, r.cohort_clients, r.active_clients, str(r.retention_pct))
            for r in rows] == [
        ("2023-12-01", "pro", 0, 2, 2, "100.00"), ("2023-12-01", "pro", 1, 2, 0, "0.00"),
        ("2023-12-01", "pro", 2, 2, 0, "0.00"), ("2023-12-01", "pro", 3, 2, 1, "50.00"),
        ("2023-12-01", "pro", 4, 2, 0, "0.00"), ("2024-04-01", "unknown", 0, 1, 1, "100.00")]
