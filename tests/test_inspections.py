"""Inspection reports, incremental refreshes and merges against their reference SQL."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duck_for, tables_dir
from flotilla.plans import inspections as ins
from flotilla.plans import inspections_sql as sql

SCALES = ["sf0.01", "odd"]

CASES = [
    (ins.dim_clients_job, sql.DIM_CLIENTS_SQL, False),
    (ins.inspections_with_clients_job, sql.INSPECTIONS_WITH_CLIENTS_SQL, False),
    (ins.latest_inspections_job, sql.LATEST_INSPECTIONS_SQL, True),
    (ins.inspection_monthly_metrics_job, sql.INSPECTION_MONTHLY_METRICS_SQL, False),
    (ins.top_clients_by_failure_rate_job, sql.TOP_CLIENTS_BY_FAILURE_RATE_SQL, True),
    (ins.inspector_workload_job, sql.INSPECTOR_WORKLOAD_SQL, True),
    (ins.incremental_select_job, sql.INCREMENTAL_SELECT_SQL, False),
    (ins.incremental_missed_changes_job, sql.INCREMENTAL_MISSED_CHANGES_SQL, False),
    (ins.fct_inspections_incremental_job, sql.FCT_INSPECTIONS_INCREMENTAL_SQL, False),
    (ins.fct_inspections_incremental_lookback_job, sql.FCT_INSPECTIONS_INCREMENTAL_LOOKBACK_SQL,
     False),
    (ins.inspection_change_merge_job, sql.INSPECTION_CHANGE_MERGE_SQL, False),
    (ins.source_table_snapshot_job, sql.SOURCE_TABLE_SNAPSHOT_SQL, False),
]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job,query,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_inspection_job_matches_sql(spark, scale, job, query, ordered):
    d = tables_dir(scale)
    assert_same_rows(job(spark, d), duck_for(d), query, ordered=ordered)
