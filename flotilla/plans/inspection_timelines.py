"""Inspections over time: versions, overlapping reports and returning clients."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flotilla.functions.columns import exact_pct, month_start
from flotilla.operators.dedup import latest_per_key
from flotilla.operators.timelines import month_number, with_neighbour, with_running_sums
from flotilla.plans.inspections import CHANGE_ORDER, CHANGE_TIE_BREAK
from flotilla.schemas import INSPECTION_COLUMNS
from flotilla.session import new_run_dir
from flotilla.sources.tables import materialize_table, read_table


def _placed(states: DataFrame) -> DataFrame:
    """Add the time and month that order states; the one before any change comes first."""
    beginning = F.lit("0001-01-01").cast("timestamp_ntz")
    return states.withColumn("_at", F.coalesce("valid_from", beginning)).withColumn("_month", month_number("_at"))


def inspection_versions(inspections: DataFrame, changes: DataFrame) -> DataFrame:
    """Every state that each inspection has had, with ``valid_from``, when it began.

    The first state is the stored row, with a NULL ``valid_from``; changes follow
    in ``changed_at`` order. Of changes to one inspection at one time, the greatest
    counts (in the order of the change merge). A change that repeats all columns of
    the state before it opens no version; one back to an earlier state does.
    """
    moment = F.when(F.col("inspection_id").isNotNull(), F.struct("inspection_id", "changed_at"))
    one_each = latest_per_key(changes, moment, CHANGE_ORDER[1:], CHANGE_TIE_BREAK, keep_null_keys=False)
    state = F.struct(*INSPECTION_COLUMNS)
    states = (inspections.select(*INSPECTION_COLUMNS, F.lit(None).cast("timestamp_ntz").alias("valid_from"))
              .unionByName(one_each.select(*INSPECTION_COLUMNS, F.col("changed_at").alias("valid_from"))))
    compared = with_neighbour(_placed(states), ["inspection_id"], "_at", "_month", state, "_before")
    return compared.where(~state.eqNullSafe(F.col("_before"))).select(*INSPECTION_COLUMNS, "valid_from")


def with_validity(versions: DataFrame) -> DataFrame:
    """Add ``valid_to``, when the next version begins, and whether a version is the current one."""
    following = with_neighbour(_placed(versions), ["inspection_id"], "_at", "_month", F.struct("valid_from"),
                               "_next", following=True)
    return following.select(*versions.columns, F.col("_next.valid_from").alias("valid_to"),
                            F.col("_next").isNull().alias("is_current"))


def overlapping_inspections(inspections: DataFrame) -> DataFrame:
    """Inspections that run while another one of the same inspector does, with the number of those.

    Of all inspections that start before this one is completed, those that were
    completed by its start don't overlap it. Both numbers are running counts over
    the sorted starts and ends, so no two inspections are ever paired.
    """
    columns = ["inspection_id", "inspector_id", "client_id", "started_at", "completed_at"]
    timed = inspections.select(*columns).where(
        F.col("inspector_id").isNotNull() & (F.col("completed_at") > F.col("started_at")))
    start = F.struct(F.col("started_at").alias("at"), F.lit(1).alias("starts"), F.lit(0).alias("ends"))
    end = F.struct(F.col("completed_at").alias("at"), F.lit(0).alias("starts"), F.lit(1).alias("ends"))
    points = (timed.select(*columns, F.inline(F.array(start, end)))
                   .withColumn("is_end", F.col("ends") == 1).withColumn("day", F.to_date("at")))
    # an inspection that starts exactly when another is completed comes after it
    counted = with_running_sums(points, ["inspector_id"], [F.col("at"), F.col("ends").desc()], "day", ["starts", "ends"])
    others = F.sum(F.when(F.col("is_end"), F.col("starts") - 1).otherwise(-F.col("ends")))
    return (counted.groupBy(*columns).agg(others.cast("long").alias("overlaps"))
                   .where(F.col("overlaps") > 0))


def client_retention(inspections: DataFrame, clients: DataFrame) -> DataFrame:
    """Share of each month's new clients that complete inspections again, month by month.

    A client belongs to the month of its first completed inspection. Every cohort
    has a row for each month up to the latest one in which any client was active,
    also where none of its clients was.
    """
    months = (inspections.where((F.col("status") == "completed") & F.col("completed_at").isNotNull())
              .select("client_id", month_start("completed_at").alias("month")).distinct())
    plan = F.coalesce(F.lower(F.trim("plan")), F.lit("unknown")).alias("plan")
    active = months.join(clients.select("client_id", plan), "client_id")
    # a client has at most one row per month here
    cohorts = active.groupBy("client_id", "plan").agg(F.min("month").alias("cohort_month"),
                                                      F.collect_list("month").alias("months"))
    since = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    seen = (cohorts.select("cohort_month", "plan", F.explode("months").alias("month"))
                   .groupBy("cohort_month", "plan", since).agg(F.count("*").alias("active_clients")))
    latest = active.agg(F.max("month")).scalar()
    grid = (cohorts.groupBy("cohort_month", "plan").agg(F.count("*").alias("cohort_clients"))
                   .withColumn("months_since", F.explode(F.sequence(
                       F.lit(0), F.months_between(latest, "cohort_month").cast("int")))))
    return (grid.join(seen, ["cohort_month", "plan", "months_since"], "left")
                .withColumn("active_clients", F.coalesce("active_clients", F.lit(0)).cast("long"))
                .select("cohort_month", "plan", "months_since", "cohort_clients", "active_clients",
                        exact_pct("active_clients", "cohort_clients").alias("retention_pct")))


# ---------------------------------------------------------------------------
# Jobs over a folder of input tables
# ---------------------------------------------------------------------------

def inspections_history_job(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Store every version of each inspection with the time it was valid."""
    run = new_run_dir(spark, "inspections_history")
    versions = materialize_table(inspection_versions(
        read_table(spark, tables_dir, "inspections"), read_table(spark, tables_dir, "inspection_updates")),
        f"{run}/versions")
    return materialize_table(with_validity(versions), out_path or f"{run}/history")


def overlapping_inspections_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return overlapping_inspections(read_table(spark, tables_dir, "inspections"))


def client_retention_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return client_retention(read_table(spark, tables_dir, "inspections"),
                            read_table(spark, tables_dir, "client_accounts"))
