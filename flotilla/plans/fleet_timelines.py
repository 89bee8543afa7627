"""The fleet over time: centres as they were, costs as they were known, trucks and breakdowns day by day.

Rentals are never expanded into days, nor compared with each other. Each adds
what changes at its start, at its end and at the month borders between; those
are summed per day first, so even the busiest centre or vehicle leaves no more
rows than the calendar has days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flotilla.functions.columns import exact_pct, month_start, trim_spaces
from flotilla.operators.dedup import latest_per_key
from flotilla.plans import fleet_models as fm
from flotilla.schemas import NO_TERRITORY
from flotilla.session import new_run_dir
from flotilla.sources.tables import materialize_table, read_table


def centre_history(geo: DataFrame) -> DataFrame:
    """Versions of each centre with the dates they were in force: ``valid_from``, up to before ``valid_to``.

    Strings are staged as in the current master. A version that another one replaced
    on the same date is left out; of versions with equal times the greatest counts.
    """
    staged = fm.normalize(geo.select("cedi", *fm.GEO_COLUMNS, "updated_at"), fm.GEO_COLUMNS, ["cedi"])
    dated = staged.withColumn("valid_from", F.to_date("updated_at"))
    day = F.when(F.col("cedi").isNotNull(), F.struct("cedi", "valid_from"))
    last_of_day = latest_per_key(dated, day, ["updated_at", *fm.GEO_COLUMNS], keep_null_keys=False)
    following = F.lead("valid_from").over(Window.partitionBy("cedi").orderBy("valid_from"))
    return last_of_day.select("cedi", *fm.GEO_COLUMNS, F.col("updated_at").alias("version_from"), "valid_from",
                              following.alias("valid_to"))


def assistance_geo_at_event(stg: DataFrame, history: DataFrame, current: DataFrame) -> DataFrame:
    """Every staged assistance event with its centre's attributes on the date of the event, and today's territory.

    At most one version of a centre is in force on a date, so no event is repeated.
    Events before the first version, and those without a date or known centre, have none.
    The versions are few, so Spark sends them to the events where their measured size allows;
    otherwise adaptive execution splits the events of a busy centre.
    """
    events, versions = stg.alias("e"), history.alias("v")
    in_force = ((F.col("e.cedi") == F.col("v.cedi")) & (F.col("e.fecha_auxilio") >= F.col("v.valid_from"))
                & (F.col("v.valid_to").isNull() | (F.col("e.fecha_auxilio") < F.col("v.valid_to"))))
    dated = events.join(versions, in_force, "left").select(
        "e.auxilio_id", "e.cedi", "e.fecha_auxilio", *[f"v.{c}" for c in fm.GEO_COLUMNS], "v.version_from")
    today = current.where(F.col("cedi").isNotNull()).select("cedi", F.col("territory").alias("current_territory"))
    return dated.join(today, "cedi", "left").select(*dated.columns, "current_territory")


def rental_cost_restatements(landing: DataFrame) -> DataFrame:
    """How much the cost of each rental month changed in each later load month.

    The version of a rental known at the end of a load month replaces the one known
    before: the new cost is added to its month and the old one taken from its own.
    So each landing row counts once, however many months are reported. Rentals
    without an id replace nothing.
    """
    rows = landing.select(trim_spaces("alquiler_id").alias("id"), "fecha_inicio", "costo", *fm.LANDING_ORDER,
                          month_start("ingested_at").alias("load_month"))
    moment = F.when(F.col("id").isNotNull(), F.struct("id", "load_month"))
    known = latest_per_key(rows, moment, fm.LANDING_ORDER)
    # rows without an id stay apart, each in a group of its own
    alone = F.when(F.col("id").isNull(), F.monotonically_increasing_id())
    before = F.lag(F.struct("fecha_inicio", "costo")).over(Window.partitionBy("id", "alone").orderBy("load_month"))
    replaced = known.withColumn("alone", alone).withColumn("before", before)
    change = F.array(F.struct(month_start("fecha_inicio").alias("rental_month"), F.col("costo").alias("cost")),
                     F.struct(month_start("before.fecha_inicio").alias("rental_month"),
                              (-F.col("before.costo")).alias("cost")))
    changes = (replaced.select("load_month", F.inline(change)).where(F.col("rental_month").isNotNull())
                       .groupBy("rental_month", "load_month")
                       .agg(F.sum("cost").cast("decimal(38,2)").alias("change_cop"))
                       .where(F.col("change_cop") != 0))
    so_far = Window.partitionBy("rental_month").orderBy("load_month").rowsBetween(Window.unboundedPreceding, 0)
    return (changes.withColumn("known_cost_cop", F.sum("change_cop").over(so_far).cast("decimal(38,2)"))
                   .select("rental_month", "load_month",
                           (F.col("known_cost_cop") - F.col("change_cop")).cast("decimal(38,2)")
                           .alias("previous_cost_cop"), "known_cost_cop", "change_cop"))


def _with_covered_days(fct: DataFrame) -> DataFrame:
    """Rentals with a start, the day after their last one (``ended``) and the months they touch.

    Without an end after its start a rental covers its start day.
    """
    day_after = F.date_add("fecha_inicio", 1)
    ended = F.when(F.col("fecha_fin") > F.col("fecha_inicio"), F.col("fecha_fin")).otherwise(day_after)
    months = F.sequence(month_start("fecha_inicio"), month_start(F.date_sub("ended", 1)), F.expr("interval 1 month"))
    return fct.where(F.col("fecha_inicio").isNotNull()).withColumn("ended", ended).withColumn("months", months)


def rental_cost_accrual_by_month(fct: DataFrame) -> DataFrame:
    """Rental cost spread over the rented days, beside the cost booked when rentals start.

    A month's share is the rounded cost up to its end less that up to its beginning,
    so the shares of a rental add up to its cost exactly.
    """
    rentals = _with_covered_days(fct).select(
        F.coalesce("territory", F.lit(NO_TERRITORY)).alias("territory"), "fecha_inicio", "ended", "costo",
        F.explode("months").alias("accrual_month"))
    days = F.datediff("ended", "fecha_inicio")
    until = F.datediff(F.least("ended", F.add_months("accrual_month", 1)), "fecha_inicio")
    before = F.greatest(F.datediff("accrual_month", "fecha_inicio"), F.lit(0))

    def cost_of(covered: Column) -> Column:
        return exact_pct(F.col("costo") * covered.cast("decimal(8,0)"), days * 100)

    booked = F.when(F.col("accrual_month") == month_start("fecha_inicio"), F.col("costo"))

    def total(cost: Column) -> Column:
        return F.coalesce(F.sum(cost), F.lit(0)).cast("decimal(38,2)")

    return rentals.groupBy("territory", "accrual_month").agg(
        F.sum(until - before).alias("rental_days"), total(cost_of(until) - cost_of(before)).alias("accrued_cost_cop"),
        total(booked).alias("booked_cost_cop"))


def peak_rentals_by_cedi(fct: DataFrame) -> DataFrame:
    """Rented trucks per centre and month: truck days, days with any, and the most on one day."""
    def point(day: Column, change: int) -> Column:
        return F.struct(day.alias("day"), F.lit(change).alias("change"))

    # the borders of months within a rental change nothing, but no stretch of days may cross one
    borders = F.transform(F.slice("months", F.lit(2), F.greatest(F.size("months") - 1, F.lit(0))), lambda m: point(m, 0))
    points = (_with_covered_days(fct)
              .select("cedi", F.inline(F.concat(F.array(point(F.col("fecha_inicio"), 1), point(F.col("ended"), -1)),
                                                borders)))
              .groupBy("cedi", "day").agg(F.sum("change").alias("change")))
    in_order = Window.partitionBy("cedi").orderBy("day")
    stretches = (points.withColumn("trucks", F.sum("change").over(in_order))
                       .withColumn("days", F.datediff(F.lead("day").over(in_order), "day"))
                       .where(F.col("trucks") > 0))
    # of equal counts the earliest day
    peak = F.max(F.struct("trucks", (-F.unix_date("day")).alias("earliness"), "day"))
    return (stretches.groupBy("cedi", month_start("day").alias("month"))
                     .agg(F.sum(F.col("trucks") * F.col("days")).alias("truck_days"),
                          F.sum("days").alias("days_with_rentals"), peak.alias("peak"))
                     .select("cedi", "month", "truck_days", "days_with_rentals",
                             F.col("peak.trucks").alias("peak_trucks"), F.col("peak.day").alias("peak_date")))


def repeat_breakdowns(fct: DataFrame, gap: int = 30, least_events: int = 3) -> DataFrame:
    """Series of breakdowns of one vehicle, each at most ``gap`` days after the one before.

    Cancelled events and those without a plate, date or status don't count.
    """
    events = (fct.where(F.col("placa").isNotNull() & F.col("fecha_auxilio").isNotNull() & (F.col("estado") != "cancelado"))
                 .groupBy("placa", "fecha_auxilio", "cedi").agg(F.count("*").alias("events")))
    in_order = Window.partitionBy("placa").orderBy("fecha_auxilio", "cedi")
    waited = F.datediff("fecha_auxilio", F.lag("fecha_auxilio").over(in_order))
    series = (events.withColumn("starts", F.coalesce(waited > gap, F.lit(False)).cast("int"))
                    .withColumn("series", F.sum("starts").over(in_order)))
    return (series.groupBy("placa", "series")
                  .agg(F.min("fecha_auxilio").alias("first_date"), F.max("fecha_auxilio").alias("last_date"),
                       F.sum("events").alias("events"), F.count_distinct("cedi").alias("centres"))
                  .where(F.col("events") >= least_events)
                  .select("placa", "first_date", "last_date", "events", "centres"))


# ---------------------------------------------------------------------------
# Jobs over a folder of input tables
# ---------------------------------------------------------------------------

def assistance_geo_at_event_job(spark: SparkSession, tables_dir: str, history_path: str | None = None) -> DataFrame:
    """Store the history of the centres and look up every assistance event in it."""
    geo = read_table(spark, tables_dir, "geo_distribution")
    history = materialize_table(centre_history(geo), history_path or f"{new_run_dir(spark, 'centres')}/centre_history")
    stg = fm.stg_road_assistance(read_table(spark, tables_dir, "road_assistance_landing"))
    return assistance_geo_at_event(stg, history, fm.stg_geo_distribution(geo))


def rental_cost_restatements_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rental_cost_restatements(read_table(spark, tables_dir, "rentals_landing"))


def rental_cost_accrual_by_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rental_cost_accrual_by_month(fm.rentals_mart_from_tables(spark, tables_dir))


def peak_rentals_by_cedi_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return peak_rentals_by_cedi(fm.rentals_mart_from_tables(spark, tables_dir))


def repeat_breakdowns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repeat_breakdowns(fm.road_assistance_mart_from_tables(spark, tables_dir))
