"""Fleet quality checks and alerts against their reference SQL."""

from __future__ import annotations

import datetime as dt

import pytest

from compare import assert_same_rows, duck_for, tables_dir
from flotilla.plans import fleet_quality as fq
from flotilla.session import new_run_dir
from flotilla.plans import fleet_quality_sql as sql

SCALES = ["sf0.01", "odd"]

CASES = [
    (fq.duplicate_assistance_ids_job, sql.DUPLICATE_ASSISTANCE_IDS_SQL),
    (fq.duplicate_rental_ids_job, sql.DUPLICATE_RENTAL_IDS_SQL),
    (fq.assistance_unknown_cedi_job, sql.ASSISTANCE_UNKNOWN_CEDI_SQL),
    (fq.rentals_unknown_cedi_job, sql.RENTALS_UNKNOWN_CEDI_SQL),
    (fq.missing_submissions_job, sql.MISSING_SUBMISSIONS_SQL),
    (fq.not_null_violations_job, sql.NOT_NULL_VIOLATIONS_SQL),
    (fq.accepted_values_violations_job, sql.ACCEPTED_VALUES_VIOLATIONS_SQL),
    (fq.relationships_violations_job, sql.RELATIONSHIPS_VIOLATIONS_SQL),
    (fq.quality_suite_job, sql.QUALITY_SUITE_SQL),
    (fq.quality_alerts_job, sql.QUALITY_ALERTS_SQL),
]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_quality_job_matches_sql(spark, scale, job, query):
    d = tables_dir(scale)
    given = {"as_of": dt.datetime(2025, 2, 1)} if job in (fq.missing_submissions_job, fq.quality_alerts_job) else {}
    assert_same_rows(job(spark, d, **given), duck_for(d), query)


def test_rule_set_has_all_declared_tests():
    rules = fq.QUALITY_RULES
    assert len(rules) == 39
    counts = {}
    for r in rules:
        counts[r.test] = counts.get(r.test, 0) + 1
    assert counts == {"not_null": 27, "unique": 7, "accepted_values": 3, "relationships": 2}


def test_duplicate_ids_come_most_frequent_first(spark):
    rows = fq.duplicate_assistance_ids_job(spark, tables_dir("sf0.01")).collect()
    counts = [r["total_records"] for r in rows]
    assert counts == sorted(counts, reverse=True)


def test_unknown_centre_edge_cases(spark):
    # made-up landing and master rows for the test
    geo = spark.createDataFrame([(" bog ", "2024-01-01")], "cedi string, updated_at string")
    facts = spark.createDataFrame([(" bog ",), ("BOG",), ("x",), ("X",), (None,), ("BOG\t",)],
                                  "cedi string")
    got = {r["cedi"]: r["total_records"] for r in fq.unknown_cedi(facts, geo).collect()}
    assert got == {"x": 1, "X": 1, None: 1, "BOG\t": 1}


def test_each_recipient_gets_a_message_per_type_of_alert(spark):
    out = new_run_dir(spark, "test-outbox")
    alerts = fq.quality_alerts_job(spark, tables_dir("sf0.001"), as_of=dt.datetime(2025, 2, 1), outbox_path=out,
                                   recipients=("a", "b"))
    want = {(r.alert_type, who, r["count"]) for r in alerts.groupBy("alert_type").count().collect() for who in "ab"}
    assert {(r.alert_type, r.recipient, r.alerts) for r in spark.read.parquet(out).collect()} == want


@pytest.mark.parametrize("scale", SCALES)
def test_notifications_match_sql_and_are_sent_once(spark, scale):
    d, out = tables_dir(scale), new_run_dir(spark, "test-notifications")
    times = dt.datetime(2024, 3, 6), dt.datetime(2025, 2, 1)
    changes = fq.alert_notifications_job(spark, d, *times, outbox_path=out, recipients=("a", "b"))
    assert_same_rows(changes, duck_for(d), sql.ALERT_NOTIFICATIONS_SQL)
    want = sorted((r.alert_type, r.subject, r.state, who) for r in changes.collect() if r.state != "continuing"
                  for who in "ab")

    def sent():
        return sorted((r.alert_type, r.subject, r.state, r.recipient) for r in spark.read.parquet(out).collect())

    assert sent() == want and want
    fq.alert_notifications_job(spark, d, *times, outbox_path=out, recipients=("a", "b"))
    assert sent() == want


def test_alerts_are_new_resolved_or_continuing(spark):
    schema = "alert_type string, subject string, failures long"
    before = spark.createDataFrame([("t", "gone", 1), ("t", "same", 2), ("u", "same", 5)], schema)
    now = spark.createDataFrame([("t", "same", 9), ("t", "fresh", 1)], schema)
    assert sorted(tuple(r)[:3] for r in fq.alert_changes(before, now).collect()) == [
        ("t", "fresh", "new"), ("t", "gone", "resolved"), ("t", "same", "continuing"), ("u", "same", "resolved")]
