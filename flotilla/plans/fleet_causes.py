"""Why fleet figures are what they are: what moves rental cost, which repairs last, which centres are slow.

Each job sums its rows first, by month and vehicle type, by vehicle and day, or by
equal cases. What follows works on those sums, so no busy vehicle or centre weighs on
one task.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flotilla.functions.columns import exact_pct, month_start
from flotilla.plans import fleet_models as fm
from flotilla.schemas import NO_VEHICLE_TYPE
from flotilla.session import new_run_dir, utc_now
from flotilla.sources.tables import materialize_table


def rental_cost_change_drivers(fct: DataFrame) -> DataFrame:
    """Each month's change in rental cost since the month before, by vehicle type and cause.

    The volume effect is what the change in rentals costs at the old cost per rental, the
    length effect what longer or shorter rentals add at the old price per day, and the price
    effect the rest, so the three add up exactly. A type that is new counts as volume.
    The month before is the latest one with any rental that has a cost.
    """
    days = (F.when(F.col("fecha_fin") > F.col("fecha_inicio"), F.datediff("fecha_fin", "fecha_inicio"))
             .otherwise(F.lit(1)))
    monthly = (fct.where(F.col("fecha_inicio").isNotNull() & F.col("costo").isNotNull())
                  .groupBy(month_start("fecha_inicio").alias("month"),
                           F.coalesce("tipo_vehiculo", F.lit(NO_VEHICLE_TYPE)).alias("vehicle_type"))
                  .agg(F.count("*").alias("n"), F.sum(days).alias("d"), F.sum("costo").cast("decimal(38,2)").alias("c")))
    # a row per month and vehicle type is left; each counts in its own month and in the next one
    numbered = monthly.withColumn("k", F.dense_rank().over(Window.orderBy("month")))

    def figures(k: Column, month: Column, now: bool) -> Column:
        def kept(name: str, wanted: bool) -> Column:
            return F.when(F.lit(now == wanted), F.col(name))
        return F.struct(k.alias("k"), month.alias("month"), *[kept(c, True).alias(f"{c}1") for c in "ndc"],
                        *[kept(c, False).alias(f"{c}0") for c in "ndc"])

    no_month = F.lit(None).cast("date")
    both = (numbered.select("vehicle_type", F.inline(F.array(figures(F.col("k"), F.col("month"), True),
                                                             figures(F.col("k") + 1, no_month, False))))
                    .groupBy("k", "vehicle_type")
                    .agg(F.max("month").alias("month"),
                         *[F.coalesce(F.sum(c), F.lit(0)).cast("decimal(38,2)" if c[0] == "c" else "decimal(12,0)").alias(c)
                           for c in ("n1", "d1", "c1", "n0", "d0", "c0")])
                    .withColumn("month", F.max("month").over(Window.partitionBy("k")))
                    .where((F.col("k") > 1) & F.col("month").isNotNull()))
    is_new = F.col("n0") == 0
    at_old_cost = F.when(is_new, F.col("c1")).otherwise(exact_pct(F.col("n1") * F.col("c0"), F.col("n0") * 100))
    at_old_price = F.when(is_new, F.col("c1")).otherwise(exact_pct(F.col("d1") * F.col("c0"), F.col("d0") * 100))
    effects = {"change_cop": F.col("c1") - F.col("c0"), "volume_effect_cop": at_old_cost - F.col("c0"),
               "length_effect_cop": at_old_price - at_old_cost, "price_effect_cop": F.col("c1") - at_old_price}
    return both.select(F.col("month").alias("rental_month"), "vehicle_type",
                       *[effect.cast("decimal(38,2)").alias(name) for name, effect in effects.items()])


def breakdown_recurrence_by_reason(fct: DataFrame, as_of: dt.date) -> DataFrame:
    """Share of breakdowns after which the vehicle needs help again within 30 and 90 days, by reason.

    These are Kaplan-Meier estimates: an event counts for as many days as it was watched,
    up to the vehicle's next event on a later date or to ``as_of``. Cancelled events and those
    without a plate, date or status don't count.
    """
    events = (fct.where(F.col("placa").isNotNull() & (F.col("fecha_auxilio") <= F.lit(as_of))
                        & (F.col("estado") != "cancelado"))
                 .groupBy("placa", "fecha_auxilio", "motivo").agg(F.count("*").alias("n")))
    latest_first = Window.partitionBy("placa").orderBy(F.col("fecha_auxilio").desc(), "motivo")
    later = F.when(F.col("_last") > F.col("fecha_auxilio"), F.col("_last"))
    following = (events.withColumn("_last", F.lag("fecha_auxilio").over(latest_first))
                       .withColumn("next_date", F.last(later, ignorenulls=True).over(
                           latest_first.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    returned = F.col("next_date").isNotNull()
    # past 90 days only that an event was watched so long matters
    span = F.least(F.datediff(F.coalesce("next_date", F.lit(as_of)), "fecha_auxilio"), F.lit(91))
    per_span = (following.groupBy("motivo", span.alias("span"))
                         .agg(F.sum("n").alias("events"), F.sum(F.when(returned, F.col("n")).otherwise(0)).alias("returned")))
    watched = F.sum("events").over(Window.partitionBy("motivo").orderBy(F.col("span").desc()))
    stayed = per_span.withColumn("stayed", 1 - F.col("returned") / watched)

    def return_within(days: int) -> Column:
        return 1 - F.coalesce(F.product(F.when(F.col("span").between(1, days), F.col("stayed"))), F.lit(1.0))

    return stayed.groupBy("motivo").agg(F.sum("events").alias("events"), return_within(30).alias("return_30d"),
                                        return_within(90).alias("return_90d"))


def attention_cases(fct: DataFrame) -> DataFrame:
    """Resolved events with a positive attention time, summed by equal centre, vehicle type, reason and month."""
    minutes = F.ln("tiempo_atencion")
    return (fct.where((F.col("estado") == "resuelto") & (F.col("tiempo_atencion") > 0))
               .groupBy("cedi", "tipo_vehiculo", "motivo", month_start("fecha_auxilio").alias("month"))
               .agg(F.count("*").alias("n"), F.sum(minutes).alias("log_minutes")))


def attention_time_centre_effects(cases: DataFrame, max_levels: int = 5000) -> DataFrame:
    """How slow each centre is for equal cases (``adjusted_ratio``), beside its plain ratio to the mean.

    ``cases`` comes from :func:`attention_cases`. A ridge regression explains the logarithm of
    the minutes by centre, vehicle type, reason and month. Reasons are free text and may be
    many; each one's effect follows from the others, so Spark takes them out of the equations.
    Centres, vehicle types and months are left: one small system, solved exactly. With more
    than ``max_levels`` of them the job stops with an error. NULL is a value like any other.
    """
    def level(factor: str) -> Column:
        return F.concat(F.lit(factor), F.coalesce(F.concat(F.lit("="), F.col(factor).cast("string")), F.lit("")))

    levels = F.array(F.lit("base"), *[level(c) for c in ("cedi", "tipo_vehiculo", "month")])
    totals = cases.select("cedi", F.explode(levels).alias("level"), "n", "log_minutes").groupBy("level").agg(
        F.sum("n").alias("n"), F.sum("log_minutes").alias("log_minutes"),
        # only the centre's own level has one centre
        F.max("cedi").alias("cedi")).orderBy("level").limit(max_levels + 1).collect()
    if len(totals) > max_levels:
        raise ValueError(f"more than {max_levels} centres, vehicle types and months to compare")
    spark = cases.sparkSession
    schema = "cedi string, resolved_events bigint, observed_ratio double, adjusted_ratio double"
    if not totals:
        return spark.createDataFrame([], schema)

    # what each reason has in common with every level; it holds at most max_levels entries
    per_reason = (cases.select("motivo", F.explode(levels).alias("level"), "n", "log_minutes")
                       .groupBy("motivo", "level").agg(F.sum("n").cast("double").alias("n"),
                                                       F.sum("log_minutes").alias("log_minutes"))
                       .groupBy("motivo").agg(F.collect_list(F.struct("level", "n")).alias("levels"),
                                              F.max(F.when(F.col("level") == "base", F.struct("n", "log_minutes"))).alias("all")))
    share = per_reason.select("levels", (F.col("all.n") + 1).alias("size"), F.col("all.log_minutes").alias("log_minutes"))
    first = share.select("levels", "size", "log_minutes", F.explode("levels").alias("a"))
    taken = first.select(F.col("a.level").alias("a"), F.explode("levels").alias("b"), (-F.col("a.n") / F.col("size")).alias("w"))
    together = (cases.groupBy("cedi", "tipo_vehiculo", "month").agg(F.sum("n").cast("double").alias("n"))
                     .select(levels.alias("levels"), "n")
                     .select("levels", F.explode("levels").alias("a"), "n")
                     .select("a", F.explode("levels").alias("b"), "n"))
    entries = (taken.select("a", F.col("b.level").alias("b"), (F.col("w") * F.col("b.n")).alias("n"))
                    .unionByName(together).groupBy("a", "b").agg(F.sum("n").alias("n")))
    sums = first.groupBy("a.level").agg(F.sum(F.col("a.n") / F.col("size") * F.col("log_minutes")).alias("taken"))

    place = {r["level"]: k for k, r in enumerate(totals)}
    matrix, wanted = np.zeros((len(place), len(place))), np.array([r["log_minutes"] for r in totals])
    for a, b, n in entries.toLocalIterator():
        matrix[place[a], place[b]] = n
    for name, log_minutes in sums.collect():
        wanted[place[name]] -= log_minutes
    for name, k in place.items():
        matrix[k, k] += name != "base"
    effects = np.linalg.solve(matrix, wanted)

    base = totals[place["base"]]
    usual = base["log_minutes"] / base["n"]
    return spark.createDataFrame(
        [(r["cedi"], r["n"], math.exp(r["log_minutes"] / r["n"] - usual), math.exp(effects[place[r["level"]]]))
         for r in totals if r["level"] == "cedi" or r["level"].startswith("cedi=")], schema)


# ---------------------------------------------------------------------------
# Jobs over a folder of input tables
# ---------------------------------------------------------------------------

def rental_cost_change_drivers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rental_cost_change_drivers(fm.rentals_mart_from_tables(spark, tables_dir))


def breakdown_recurrence_by_reason_job(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    return breakdown_recurrence_by_reason(fm.road_assistance_mart_from_tables(spark, tables_dir),
                                          as_of or utc_now().date())


def attention_time_centre_effects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the summed cases, then compare the centres."""
    cases = attention_cases(fm.road_assistance_mart_from_tables(spark, tables_dir))
    return attention_time_centre_effects(materialize_table(cases, f"{new_run_dir(spark, 'causes')}/attention_cases"))
