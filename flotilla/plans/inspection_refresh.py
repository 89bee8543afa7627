"""The hourly refresh of the inspections: merge the changes, then correct only the metrics they touch.

A change takes its inspection out of one group of the monthly metrics and puts it into
another one, or the same. So the metrics follow from the changed inspections alone, and
nothing is counted again for the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flotilla.operators.incremental import latest_change_per_key, merge_upsert
from flotilla.plans import inspections as ins
from flotilla.session import new_run_dir
from flotilla.sources.tables import materialize_table, materialize_tables, read_table

GROUP = ["client_id", "inspection_month", "inspection_type"]


def metric_moves(inspections: DataFrame, changes: DataFrame) -> DataFrame:
    """Inspections and minutes that each group gains or loses; ``changes`` holds one row per inspection."""
    replaced = inspections.join(changes.select("inspection_id"), "inspection_id", "left_semi")
    moved = (ins.timed_inspections(replaced).withColumn("inspections", F.lit(-1))
             .unionByName(ins.timed_inspections(changes).withColumn("inspections", F.lit(1))))
    return (moved.groupBy(*GROUP).agg(F.sum(F.col("inspections") * F.col("minutes")).alias("minutes"),
                                      F.sum("inspections").alias("inspections"))
                 .where((F.col("inspections") != 0) | (F.col("minutes") != 0)))


def moved_metrics(metrics: DataFrame, moves: DataFrame, clients: DataFrame) -> DataFrame:
    """The groups whose figures change, before and after. Clients that are not on record have no metrics."""
    stored = metrics.select(*GROUP, "total_completed_inspections", "avg_duration_minutes")
    n_before = F.coalesce("total_completed_inspections", F.lit(0)).cast("long")
    # the mean of whole minutes gives back their sum
    sum_before = F.coalesce(F.round(F.col("avg_duration_minutes") * n_before), F.lit(0)).cast("long")
    n_after = n_before + F.col("inspections")
    return (moves.join(clients.select("client_id", "company_name"), "client_id").join(stored, GROUP, "left")
                 .select("client_id", "company_name", "inspection_month", "inspection_type",
                         n_before.alias("inspections_before"), n_after.alias("inspections_after"),
                         F.col("avg_duration_minutes").alias("minutes_before"),
                         F.when(n_after > 0, (sum_before + F.col("minutes")) / n_after).alias("minutes_after")))


def corrected_metrics(metrics: DataFrame, moved: DataFrame) -> DataFrame:
    """The monthly metrics with the moved groups replaced; emptied groups disappear."""
    fresh = moved.where(F.col("inspections_after") > 0).select(
        "client_id", "company_name", "inspection_month", "inspection_type",
        F.col("inspections_after").alias("total_completed_inspections"), F.col("minutes_after").alias("avg_duration_minutes"))
    return metrics.join(moved.select(*GROUP), GROUP, "left_anti").select(*fresh.columns).unionByName(fresh)


def refresh_inspections(inspections: DataFrame, metrics: DataFrame, clients: DataFrame, changes: DataFrame,
                        root: str) -> DataFrame:
    """Write ``inspections`` and ``monthly_metrics`` with all changes applied below ``root``.

    The tables given stay as they are, so a failed run is simply repeated. Returns the
    metrics that moved; applying the same changes to the result moves none.
    """
    latest = latest_change_per_key(changes, "inspection_id", ins.CHANGE_ORDER, ins.CHANGE_TIE_BREAK)
    latest = materialize_table(ins.fct_inspections_projection(latest), f"{root}/latest_changes")
    moved = materialize_table(moved_metrics(metrics, metric_moves(inspections, latest), clients), f"{root}/moved_metrics")
    materialize_tables({
        "inspections": (merge_upsert(ins.fct_inspections_projection(inspections), latest, "inspection_id"),
                        f"{root}/inspections"),
        "monthly_metrics": (corrected_metrics(metrics, moved), f"{root}/monthly_metrics")})
    return moved


def inspections_hourly_run_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Store the metrics of the inspections table, then run one refresh with the whole change feed."""
    root = root or new_run_dir(spark, "inspections_hourly")
    inspections, clients = (read_table(spark, tables_dir, t) for t in ("inspections", "client_accounts"))
    metrics = materialize_table(ins.inspection_monthly_metrics(inspections, clients), f"{root}/previous_metrics")
    return refresh_inspections(inspections, metrics, clients, read_table(spark, tables_dir, "inspection_updates"), root)
