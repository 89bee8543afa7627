"""Inspections: client dimension, inspection reports and the incremental mart.

Reports join inspections to the client dimension on ``client_id``. The client
table is broadcast only behind a row-count check; above it the join is a
shuffled join where adaptive execution splits the partitions of the few
large clients (about an eighth of all inspections belong to three of them).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flotilla.functions.columns import (
    count_where, exact_pct, inspection_type, minutes_crossed, month_start)
from flotilla.operators.incremental import (
    high_water_mark, incremental_filter, latest_change_per_key, merge_upsert)
from flotilla.schemas import INSPECTION_COLUMNS
from flotilla.session import new_run_dir
from flotilla.sources.tables import materialize_table, read_table

YEAR_START = dt.datetime(2024, 1, 1)
YEAR_END = dt.datetime(2025, 1, 1)
# Order that picks the winning change of one inspection: newest change first.
# Rows tied on all five are decided by the greatest remaining columns
# (client_id, inspector_id, scheduled_at), NULL last, so reruns agree.
CHANGE_ORDER = ["changed_at", "completed_at", "started_at", "status", "metadata"]
CHANGE_TIE_BREAK = ["client_id", "inspector_id", "scheduled_at"]


def _ts(value) -> F.Column:
    return F.lit(value).cast("timestamp_ntz")


def _in_period(col: str, start, end) -> F.Column:
    return (F.col(col) >= _ts(start)) & (F.col(col) < _ts(end))


def _clients(clients: DataFrame, cols: list[str]) -> DataFrame:
    return clients.select(*cols)


def dim_clients(clients: DataFrame) -> DataFrame:
    """The client dimension: id, name and plan exactly as stored."""
    return clients.select("client_id", "company_name", "plan")


def inspections_with_clients(inspections: DataFrame, clients: DataFrame,
                             start=YEAR_START, end=YEAR_END) -> DataFrame:
    """Inspections completed in ``[start, end)`` with their client's name and plan.

    Inspections with no matching client are dropped; there is no status filter.
    The period filter is a plain range on the column, so it reaches the scan.
    """
    done = inspections.where(_in_period("completed_at", start, end))
    joined = done.join(_clients(clients, ["client_id", "company_name", "plan"]), "client_id")
    return joined.select("inspection_id", "client_id", "company_name", "plan", "status",
                         "scheduled_at", "started_at", "completed_at")


def latest_inspections(inspections: DataFrame, clients: DataFrame, k: int = 100,
                       start=YEAR_START, end=YEAR_END) -> DataFrame:
    """The ``k`` most recently completed inspections of the period, newest first.

    Planned as a top-k (each task keeps its own best ``k``), not a full sort.
    """
    rows = inspections_with_clients(inspections, clients, start, end)
    return rows.orderBy(F.col("completed_at").desc_nulls_first(),
                        F.col("inspection_id").asc()).limit(k)


def timed_inspections(inspections: DataFrame, start=YEAR_START, end=YEAR_END) -> DataFrame:
    """Month, type and minutes of the inspections that the monthly metrics count, without client names.

    Keeps status exactly ``completed`` with both times present and the end
    not before the start. The type is the metadata's ``inspection_type``
    field, ``unknown`` when absent. Minutes count minute boundaries crossed.
    """
    return (inspections
            .where((F.col("status") == "completed") & _in_period("completed_at", start, end)
                   & F.col("started_at").isNotNull()
                   & (F.col("completed_at") >= F.col("started_at")))
            .select("client_id",
                    month_start("completed_at").alias("inspection_month"),
                    inspection_type("metadata").alias("inspection_type"),
                    minutes_crossed("started_at", "completed_at").alias("minutes")))


def inspection_monthly_metrics(inspections: DataFrame, clients: DataFrame,
                               start=YEAR_START, end=YEAR_END) -> DataFrame:
    """Completed inspections and mean minutes by client, completion month and type.

    :func:`timed_inspections` says which inspections count.
    """
    done = timed_inspections(inspections, start, end)
    joined = done.join(_clients(clients, ["client_id", "company_name"]), "client_id")
    return (joined.groupBy("client_id", "company_name", "inspection_month", "inspection_type")
                  .agg(F.count(F.lit(1)).alias("total_completed_inspections"),
                       F.avg("minutes").alias("avg_duration_minutes"))
                  .orderBy(F.col("inspection_month").asc_nulls_last(),
                           F.col("company_name").asc_nulls_last(),
                           F.col("inspection_type").asc_nulls_last()))


def inspector_workload(inspections: DataFrame) -> DataFrame:
    """Completed inspections and mean minutes per inspector and completion month, all time.

    Every inspection with status exactly ``completed`` and a completion time
    counts; the mean covers those that also have a start time not after
    the end, measured in minute boundaries crossed as in the monthly
    metrics. Inspections with no inspector form their own NULL row, so
    unassigned work stays visible. Partial aggregation keeps a busy
    inspector from landing in one task.
    """
    done = inspections.where((F.col("status") == "completed") & F.col("completed_at").isNotNull())
    timed = F.col("started_at").isNotNull() & (F.col("completed_at") >= F.col("started_at"))
    return (done.groupBy("inspector_id", month_start("completed_at").alias("inspection_month"))
                .agg(F.count(F.lit(1)).alias("total_completed_inspections"),
                     F.avg(F.when(timed, minutes_crossed("started_at", "completed_at")))
                     .alias("avg_duration_minutes"))
                .orderBy(F.col("inspection_month").asc_nulls_last(),
                         F.col("inspector_id").asc_nulls_last()))


def top_clients_by_failure_rate(inspections: DataFrame, clients: DataFrame, k: int = 3,
                                start=YEAR_START, end=YEAR_END) -> DataFrame:
    """The ``k`` clients with the highest share of failed inspections scheduled in the period.

    Every status counts in the total; the share is exact and rounded once.
    Per-client counts are pre-aggregated before the join, so the join sees
    one row per client instead of one per inspection.
    """
    per_client = (inspections.where(_in_period("scheduled_at", start, end))
                  .groupBy("client_id")
                  .agg(F.count(F.lit(1)).alias("total_inspections"),
                       count_where(F.col("status") == "failed").alias("failed_inspections")))
    joined = per_client.join(_clients(clients, ["client_id", "company_name"]), "client_id")
    return (joined.select("client_id", "company_name", "total_inspections", "failed_inspections",
                          exact_pct("failed_inspections", "total_inspections")
                          .alias("failed_percentage"))
                  .orderBy(F.col("failed_percentage").desc_nulls_first(),
                           F.col("failed_inspections").desc(), F.col("client_id").asc())
                  .limit(k))


def fct_inspections_projection(inspections: DataFrame) -> DataFrame:
    """The eight mart columns of an inspections source."""
    return inspections.select(*INSPECTION_COLUMNS)


def incremental_select(source: DataFrame, target: DataFrame) -> DataFrame:
    """Source rows at or after the target's greatest ``completed_at``, all kept as they are."""
    return incremental_filter(source, target, "completed_at")


def incremental_missed_changes(target: DataFrame, changes: DataFrame) -> DataFrame:
    """Inspections whose latest change a completion-time cursor would miss, with the reason."""
    latest = latest_change_per_key(changes, "inspection_id", CHANGE_ORDER, CHANGE_TIE_BREAK)
    mark = high_water_mark(target, "completed_at")
    reason = (F.when(F.col("completed_at").isNull(), F.lit("null_cursor"))
               .when(F.col("completed_at") < mark, F.lit("before_cursor")))
    return (latest.select("inspection_id", "changed_at", "completed_at", reason.alias("reason"))
                  .where(F.col("reason").isNotNull()))


def refresh_inspections_mart(source: DataFrame, target: DataFrame | None,
                             lookback_days: int = 0,
                             include_null_cursor: bool = False) -> DataFrame:
    """The inspections mart after one incremental run.

    First run (no target): the whole source, projected. Later runs: source
    rows selected by the completion-time cursor (optionally with a look-back
    and NULL cursors), reduced to the latest change per inspection and merged
    by ``inspection_id``; unselected keys keep their stored values.
    """
    if target is None:
        return fct_inspections_projection(source)
    selected = incremental_filter(source, target, "completed_at", lookback_days,
                                  include_null_cursor)
    if "changed_at" in selected.columns:
        selected = latest_change_per_key(selected, "inspection_id", CHANGE_ORDER, CHANGE_TIE_BREAK)
    else:
        selected = latest_change_per_key(selected, "inspection_id", CHANGE_ORDER[1:],
                                         CHANGE_TIE_BREAK)
    return merge_upsert(target, fct_inspections_projection(selected), "inspection_id")


def inspection_change_merge(target: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply every change to the table by key, whatever its completion time.

    The winning change per key (newest ``changed_at``, then the other order
    columns) replaces the stored row; keys without a change are unchanged.
    """
    latest = latest_change_per_key(changes, "inspection_id", CHANGE_ORDER, CHANGE_TIE_BREAK)
    return merge_upsert(fct_inspections_projection(target),
                        fct_inspections_projection(latest), "inspection_id")


# ---------------------------------------------------------------------------
# Jobs over a folder of input tables
# ---------------------------------------------------------------------------

def _ins(spark, d):
    return read_table(spark, d, "inspections")


def _clients_table(spark, d):
    return read_table(spark, d, "client_accounts")


def dim_clients_job(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Publish the client dimension, overwriting the stored table."""
    out_path = out_path or f"{new_run_dir(spark, 'marts')}/dim_clients"
    return materialize_table(dim_clients(_clients_table(spark, tables_dir)), out_path)


def inspections_with_clients_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inspections_with_clients(_ins(spark, tables_dir), _clients_table(spark, tables_dir))


def latest_inspections_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_inspections(_ins(spark, tables_dir), _clients_table(spark, tables_dir))


def inspection_monthly_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inspection_monthly_metrics(_ins(spark, tables_dir), _clients_table(spark, tables_dir))


def inspector_workload_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inspector_workload(_ins(spark, tables_dir))


def top_clients_by_failure_rate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_clients_by_failure_rate(_ins(spark, tables_dir), _clients_table(spark, tables_dir))


def incremental_select_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incremental_select(read_table(spark, tables_dir, "inspection_updates"),
                              _ins(spark, tables_dir))


def incremental_missed_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incremental_missed_changes(_ins(spark, tables_dir),
                                      read_table(spark, tables_dir, "inspection_updates"))


def _two_runs(spark: SparkSession, tables_dir: str, lookback_days: int,
              include_null_cursor: bool) -> DataFrame:
    root = new_run_dir(spark, "fct_inspections")
    first = materialize_table(refresh_inspections_mart(_ins(spark, tables_dir), None),
                              f"{root}/v1")
    second = refresh_inspections_mart(read_table(spark, tables_dir, "inspection_updates"), first,
                                      lookback_days, include_null_cursor)
    return materialize_table(second, f"{root}/v2")


def fct_inspections_incremental_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run 1 stores the whole inspections table; run 2 merges the change feed by cursor.

    Each run writes a new version folder, so the stored table stays readable
    if a run fails.
    """
    return _two_runs(spark, tables_dir, 0, False)


def fct_inspections_incremental_lookback_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`fct_inspections_incremental_job` with a 30-day look-back and NULL cursors."""
    return _two_runs(spark, tables_dir, 30, True)


def inspection_change_merge_job(spark: SparkSession, tables_dir: str,
                                out_path: str | None = None) -> DataFrame:
    """Merge every change of the feed into the inspections table, written to a new location."""
    out_path = out_path or f"{new_run_dir(spark, 'fct_inspections')}/merged"
    merged = inspection_change_merge(_ins(spark, tables_dir),
                                     read_table(spark, tables_dir, "inspection_updates"))
    return materialize_table(merged, out_path)


def source_table_snapshot_job(spark: SparkSession, tables_dir: str, num_ranges: int | None = None,
                              out_path: str | None = None) -> DataFrame:
    """Copy the inspections source into the raw layer in parallel key ranges.

    The exported source table stands in for the database here; against a live
    database use :func:`flotilla.sources.snapshot.database_snapshot`, which
    splits the JDBC read the same way.
    """
    from flotilla.sources.snapshot import range_split_read
    num_ranges = num_ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    out_path = out_path or f"{new_run_dir(spark, 'raw')}/inspections"
    snap = range_split_read(_ins(spark, tables_dir), "inspection_id", num_ranges)
    return materialize_table(snap, out_path)
