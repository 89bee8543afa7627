"""Audit reports against their reference SQL."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duck_for, tables_dir
from flotilla.plans import audit
from flotilla.plans import audit_sql as sql

SCALES = ["sf0.01", "odd"]

CASES = [
    (audit.reconcile_row_counts_job, sql.RECONCILE_ROW_COUNTS_SQL),
    (audit.under_volume_submissions_job, sql.UNDER_VOLUME_SUBMISSIONS_SQL),
    (audit.load_history_job, sql.LOAD_HISTORY_SQL),
    (audit.repeated_checksum_loads_job, sql.REPEATED_CHECKSUM_LOADS_SQL),
    (audit.double_loaded_rows_job, sql.DOUBLE_LOADED_ROWS_SQL),
    (audit.assistance_resend_changes_job, sql.ASSISTANCE_RESEND_CHANGES_SQL),
    (audit.rental_resend_changes_job, sql.RENTAL_RESEND_CHANGES_SQL),
    (audit.late_arrivals_job, sql.LATE_ARRIVALS_SQL),
    (audit.landing_manifest_reconciliation_job, sql.LANDING_MANIFEST_RECONCILIATION_SQL),
    (audit.landing_column_profile_job, sql.LANDING_COLUMN_PROFILE_SQL),
]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_audit_job_matches_sql(spark, scale, job, query):
    d = tables_dir(scale)
    assert_same_rows(job(spark, d), duck_for(d), query)


def test_late_arrivals_counts_whole_weeks_and_copies_once(spark):
    import datetime as dt
    d = dt.date
    on_time = "road_assistance_20240108_v1.csv"  # a Monday
    rows = [
        (on_time, 1, d(2024, 1, 10)),   # its own week
        (on_time, 2, d(2024, 1, 7)),    # Sunday of the week before: 1 week late
        (on_time, 2, d(2024, 1, 7)),    # a copy of row 2
        (on_time, 3, d(2023, 12, 20)),  # week of 2023-12-18: 3 weeks late
        (on_time, 4, None),             # no event date
        (on_time, 5, d(2034, 1, 1)),    # dated after the file's week
        ("manual_upload.csv", 1, d(2024, 1, 1)),  # the name carries no week
    ]
    landing = spark.createDataFrame(
        rows, "source_file string, source_row_number long, fecha_auxilio date")
    got = {r.source_file: r for r in audit.late_arrivals(landing).collect()}
    a = got[on_time]
    assert (a.file_week, a.total_rows, a.late_rows, a.max_weeks_late, a.future_rows) == \
        (d(2024, 1, 8), 5, 2, 3, 1)
    b = got["manual_upload.csv"]
    assert (b.file_week, b.total_rows, b.late_rows, b.max_weeks_late, b.future_rows) == \
        (None, 1, 0, None, 0)


def test_column_profile_finds_new_values_in_load_order(spark):
    import datetime as dt
    # the file that sorts last was loaded first, and one of its rows twice
    rows = [("b", 1, "x", 1), ("b", 1, "x", 1), ("b", 2, "", 3), ("a", 1, "x", 2), ("a", 2, "X", 2), ("a", 3, None, 2),
            ("c", 1, "x ", 2), ("c", 2, "X", 2), ("d", 1, None, 4)]
    landing = spark.createDataFrame(
        [("id", "p", e, f, n, dt.datetime(2024, 1, day)) for f, n, e, day in rows],
        "auxilio_id string, placa string, estado string, source_file string, source_row_number long, "
        "ingested_at timestamp_ntz").selectExpr("*", "null as tipo_vehiculo", "null as cedi", "null as fecha_auxilio",
                                                "null as motivo", "null as tiempo_atencion")
    profile = audit.landing_column_profile(landing, "road_assistance").where("column_name = 'estado'").collect()
    assert {r.source_file: tuple(r)[3:] for r in profile} == {
        "b": (2, 0, 2, 2), "a": (3, 1, 2, 1), "c": (2, 0, 2, 1), "d": (1, 1, 0, 0)}
