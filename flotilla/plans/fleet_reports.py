"""Fleet dashboard reports over the rentals and roadside-assistance marts.

Each report takes mart rows (as built by :mod:`flotilla.plans.fleet_models`)
and aggregates them with partial (map-side) aggregation, so a centre holding
a tenth of the rows or a plate that recurs very often never piles up in one
task. Windows run only after aggregation, over one row per month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flotilla.functions.columns import count_where, exact_pct, month_start, normalize_code
from flotilla.operators.trend import period_trend
from flotilla.plans.audit import file_week
from flotilla.plans.fleet_models import (
    rentals_mart_from_tables, road_assistance_mart_from_tables)
from flotilla.sources.tables import read_table
from flotilla.schemas import (
    NO_OPERATOR, NO_REASON, NO_SUPPLIER, NO_TERRITORY, NO_VEHICLE_TYPE)

TREND_COLUMNS = ["monthly_cost_cop", "accumulated_cost_cop",
                 "variation_vs_previous_month_cop", "variation_vs_previous_month_pct"]


def rentals_by_month_territory(fct: DataFrame) -> DataFrame:
    """Rentals by start month and territory; a NULL territory reads ``Sin territorio``."""
    return (fct.where(F.col("fecha_inicio").isNotNull())
               .groupBy(month_start("fecha_inicio").alias("rental_month"),
                        F.coalesce("territory", F.lit(NO_TERRITORY)).alias("territory"))
               .agg(F.count(F.lit(1)).alias("total_rentals"))
               .orderBy(F.col("rental_month").asc_nulls_last(), F.col("territory").asc_nulls_last()))


def _monthly_cost(fct: DataFrame, group_cols: list) -> DataFrame:
    return (fct.where(F.col("fecha_inicio").isNotNull())
               .groupBy(*group_cols, month_start("fecha_inicio").alias("rental_month"))
               .agg(F.sum("costo").cast("decimal(38,2)").alias("monthly_cost_cop")))


def rental_cost_trend(fct: DataFrame) -> DataFrame:
    """Monthly rental cost, running total and change from the previous month with rentals.

    The whole cost of a rental falls in its start month. A month without
    rentals has no row, so "previous" is the previous row.
    """
    monthly = _monthly_cost(fct, [])
    trend = period_trend(monthly, "rental_month", "monthly_cost_cop",
                         total_name="accumulated_cost_cop",
                         change_name="variation_vs_previous_month_cop",
                         pct_name="variation_vs_previous_month_pct")
    return trend.select("rental_month", *TREND_COLUMNS).orderBy("rental_month")


def rental_cost_trend_by_territory(fct: DataFrame) -> DataFrame:
    """:func:`rental_cost_trend` restarted for each territory (NULL reads ``Sin territorio``)."""
    monthly = _monthly_cost(
        fct, [F.coalesce("territory", F.lit(NO_TERRITORY)).alias("territory")])
    trend = period_trend(monthly, "rental_month", "monthly_cost_cop", group_cols=["territory"],
                         total_name="accumulated_cost_cop",
                         change_name="variation_vs_previous_month_cop",
                         pct_name="variation_vs_previous_month_pct")
    return trend.select("territory", "rental_month", *TREND_COLUMNS).orderBy("territory", "rental_month")


def _count_by_label(fct: DataFrame, source_col: str, label: str, name: str) -> DataFrame:
    return (fct.groupBy(F.coalesce(source_col, F.lit(label)).alias(name))
               .agg(F.count(F.lit(1)).alias("total_rentals"))
               .orderBy(F.col("total_rentals").desc(), F.col(name).asc_nulls_last()))


def rentals_by_reason(fct: DataFrame) -> DataFrame:
    """Rentals by reason over all time; NULL reads ``Sin motivo informado``."""
    return _count_by_label(fct, "motivo_alquiler", NO_REASON, "rental_reason")


def rentals_by_vehicle_type(fct: DataFrame) -> DataFrame:
    """Rentals by vehicle type over all time; NULL reads ``Sin tipo informado``."""
    return _count_by_label(fct, "tipo_vehiculo", NO_VEHICLE_TYPE, "vehicle_type")


def rental_cost_by_supplier(fct: DataFrame) -> DataFrame:
    """Monthly rentals, cost and mean rental days per supplier, to compare partners.

    The supplier code is trimmed and upper-cased, so a code sent in lower
    case joins its upper-case spelling; NULL or blank reads
    ``Sin proveedor informado``. The whole cost of a rental falls in its
    start month, as in the cost trend. The mean of days skips rentals with
    no end date or an end before the start.
    """
    supplier = normalize_code("proveedor")
    days = F.col("dias_alquiler")
    return (fct.where(F.col("fecha_inicio").isNotNull())
               .groupBy(month_start("fecha_inicio").alias("rental_month"),
                        F.coalesce(F.nullif(supplier, F.lit("")), F.lit(NO_SUPPLIER))
                        .alias("supplier"))
               .agg(F.count(F.lit(1)).alias("total_rentals"),
                    F.sum("costo").cast("decimal(38,2)").alias("total_cost_cop"),
                    F.avg(F.when(days >= 0, days)).alias("avg_rental_days"))
               .orderBy(F.col("rental_month").asc_nulls_last(), F.col("supplier").asc_nulls_last()))


def supplier_cost_anomalies(fct: DataFrame, factor: str = "3", min_group_rentals: int = 5,
                            accuracy: int = 10_000) -> DataFrame:
    """Rentals costing more than ``factor`` times their peer group's median, to catch billing errors.

    A rental's peers share its start month, supplier (trimmed, upper-cased;
    NULL or blank reads ``Sin proveedor informado``) and vehicle type (NULL
    reads ``Sin tipo informado``). Rentals without a start date or a cost
    are not judged. Groups of fewer than ``min_group_rentals`` priced
    rentals, or with a median of zero or less, flag nothing: their median
    says too little.

    The median is the lower one (the least cost at or above half the
    group), from a mergeable quantile sketch with rank error under
    1/``accuracy`` of the group, so it is exact for groups below
    ``accuracy`` rows and a supplier holding a third of all rentals is
    summarised map-side instead of sorted in one task. The factor is a
    decimal, so the comparison with the exact decimal cost is exact. The
    group table joins back on its keys; adaptive execution broadcasts it
    when its measured size allows and otherwise splits skewed keys. Run it
    over the stored mart: both sides of the join are then pruned scans of
    that table rather than two rebuilds of it.
    """
    supplier = F.coalesce(F.nullif(normalize_code("proveedor"), F.lit("")), F.lit(NO_SUPPLIER))
    keys = ["rental_month", "supplier", "vehicle_type"]
    priced = (fct.where(F.col("fecha_inicio").isNotNull() & F.col("costo").isNotNull())
                 .select(month_start("fecha_inicio").alias("rental_month"),
                         supplier.alias("supplier"),
                         F.coalesce("tipo_vehiculo", F.lit(NO_VEHICLE_TYPE)).alias("vehicle_type"),
                         "alquiler_id", "cedi", "costo"))
    groups = (priced.groupBy(*keys)
                    .agg(F.count(F.lit(1)).alias("group_rentals"),
                         F.percentile_approx("costo", 0.5, accuracy).alias("median_cost_cop"))
                    .where((F.col("group_rentals") >= min_group_rentals)
                           & (F.col("median_cost_cop") > 0)))
    threshold = F.col("median_cost_cop") * F.lit(factor).cast("decimal(10,4)")
    return (priced.join(groups, keys)
                  .where(F.col("costo") > threshold)
                  .select(*keys, "alquiler_id", "cedi", F.col("costo").alias("cost_cop"),
                          F.col("median_cost_cop").cast("decimal(18,2)").alias("median_cost_cop"),
                          "group_rentals",
                          F.round(F.col("costo").cast("double")
                                  / F.col("median_cost_cop").cast("double"), 4)
                          .alias("cost_to_median")))


def net_assistance_by_month_cedi(fct: DataFrame) -> DataFrame:
    """Net, cancelled and total assistance events by month, centre, territory and operator.

    Net counts a present status other than exactly ``cancelado``; a NULL
    status is only in the total. Comparisons are case-sensitive.
    """
    estado = F.col("estado")
    return (fct.where(F.col("fecha_auxilio").isNotNull())
               .groupBy(month_start("fecha_auxilio").alias("assistance_month"), "cedi",
                        F.coalesce("territory", F.lit(NO_TERRITORY)).alias("territory"),
                        F.coalesce("logistic_operator", F.lit(NO_OPERATOR)).alias("logistic_operator"))
               .agg(count_where(estado.isNotNull() & (estado != "cancelado"))
                    .alias("net_road_assistance_count"),
                    count_where(estado == "cancelado").alias("cancelled_count"),
                    F.count(F.lit(1)).alias("total_records"))
               .orderBy(F.col("assistance_month").asc_nulls_last(), F.col("cedi").asc_nulls_last()))


def top_plates_by_assistance(fct: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` plates with the most non-cancelled events.

    The mean covers every kept row with minutes, whatever its status. Ties
    are ordered by the mean descending with NULL first, then the plate. The
    global top-k is taken from per-partition top-k lists, never a full sort.
    """
    estado = F.col("estado")
    per_plate = (fct.where(F.col("placa").isNotNull() & estado.isNotNull()
                           & (estado != "cancelado"))
                    .groupBy("placa")
                    .agg(F.count(F.lit(1)).alias("total_road_assistance"),
                         F.avg("tiempo_atencion").alias("avg_resolution_minutes"),
                         count_where(estado == "resuelto").alias("resolved_count"),
                         count_where(estado == "en_proceso").alias("in_progress_count")))
    return per_plate.orderBy(F.col("total_road_assistance").desc(),
                             F.col("avg_resolution_minutes").desc_nulls_first(),
                             F.col("placa").asc()).limit(k)


def attention_time_by_month_cedi(fct: DataFrame) -> DataFrame:
    """Mean minutes and count of resolved events by month, centre and territory.

    The count includes resolved rows with NULL minutes; the mean skips them.
    """
    return (fct.where((F.col("estado") == "resuelto") & F.col("fecha_auxilio").isNotNull())
               .groupBy(month_start("fecha_auxilio").alias("assistance_month"), "cedi",
                        F.coalesce("territory", F.lit(NO_TERRITORY)).alias("territory"))
               .agg(F.avg("tiempo_atencion").alias("avg_attention_minutes"),
                    F.count(F.lit(1)).alias("total_assistance"))
               .orderBy(F.col("assistance_month").asc_nulls_last(), F.col("cedi").asc_nulls_last()))


def cedi_weekly_delivery_scorecard(fct: DataFrame, landing: DataFrame) -> DataFrame:
    """Per centre and event week: events, share resolved, mean attention minutes, late rows.

    Events are mart rows (the latest version of each assistance id) with an
    event date, placed in the week (Monday to Sunday) of that date; the
    mean skips resolved rows without minutes. Late rows are landing rows of
    the centre and week that came in a file named for a later week, each
    file row counted once however often it was copied; they show which
    centres report late. The centre is the trimmed, upper-cased code, and a
    missing centre is a group of its own.

    Both sides are brought to one row shape and meet in one grouped
    aggregate: a single shuffle on (centre, week), combined map-side, and
    no join, so a centre holding a third of the rows never lands whole in
    one task.
    """
    resolved = F.col("estado") == "resuelto"
    events = (fct.where(F.col("fecha_auxilio").isNotNull())
                 .select("cedi", F.trunc("fecha_auxilio", "week").alias("event_week"),
                         F.lit(1).alias("event"), F.when(resolved, 1).otherwise(0).alias("resolved"),
                         F.when(resolved, F.col("tiempo_atencion")).cast("long").alias("minutes"),
                         F.lit(0).alias("late")))
    week = F.trunc("fecha_auxilio", "week")
    arrivals = (landing.select("source_file", "source_row_number", "cedi", "fecha_auxilio")
                       .dropDuplicates(["source_file", "source_row_number"])
                       .where(F.col("fecha_auxilio").isNotNull())
                       .select(normalize_code("cedi").alias("cedi"), week.alias("event_week"),
                               F.lit(0).alias("event"), F.lit(0).alias("resolved"),
                               F.lit(None).cast("long").alias("minutes"),
                               F.when(F.datediff(file_week("source_file"), week) >= 7, 1)
                               .otherwise(0).alias("late")))
    return (events.unionByName(arrivals)
                  .groupBy("cedi", "event_week")
                  .agg(F.sum("event").cast("long").alias("total_assistance"),
                       F.sum("resolved").cast("long").alias("resolved"),
                       F.avg("minutes").alias("avg_attention_minutes"),
                       F.sum("late").cast("long").alias("late_rows"))
                  .where((F.col("total_assistance") > 0) | (F.col("late_rows") > 0))
                  .select("cedi", "event_week", "total_assistance",
                          exact_pct("resolved", "total_assistance").alias("resolved_pct"),
                          "avg_attention_minutes", "late_rows"))


def approx_distinct_plates_by_month_cedi(fct: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct plates per month and centre, with exact row counts.

    Each task builds one HyperLogLog sketch (Apache DataSketches) per group
    and the sketches merge after the shuffle, so a hot centre never needs
    its plates in one place. A sketch holding few plates is a compact list
    of 26-bit hash coupons, which counts small groups all but exactly and
    keeps the shuffled partial sketches small; it turns into 2^``lg_config_k``
    registers only when the group is large. With 2^14 registers the
    relative standard error is about 0.8%, so 5% is more than six standard
    errors. (Spark's ``approx_count_distinct`` keeps a dense register array
    per group in every task, and in small groups a single register
    collision already moves the estimate by several percent.)
    """
    # the sketch passes over empty strings, so that value is counted beside it
    sketch = F.hll_sketch_agg("placa", lg_config_k)
    empty = F.max(F.when(F.col("placa") == "", 1).otherwise(0))
    return (fct.where(F.col("fecha_auxilio").isNotNull() & F.col("placa").isNotNull())
               .groupBy(month_start("fecha_auxilio").alias("assistance_month"), "cedi")
               .agg((F.hll_sketch_estimate(sketch) + empty).cast("double").alias("distinct_plates"),
                    F.count(F.lit(1)).alias("total_records")))


def attention_time_quantiles_by_cedi(fct: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th-percentile minutes of resolved events per centre.

    Mergeable quantile sketches (Greenwald-Khanna) keep the rank error under
    1/``accuracy`` of the group size, and are exact for small groups, so a
    centre with a tenth of all rows needs no single task to sort it.
    """
    q = F.percentile_approx("tiempo_atencion", [0.5, 0.9], accuracy)
    return (fct.where((F.col("estado") == "resuelto") & F.col("tiempo_atencion").isNotNull())
               .groupBy("cedi")
               .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
               .select("cedi", "n", F.col("_q")[0].cast("long").alias("p50_minutes"),
                       F.col("_q")[1].cast("long").alias("p90_minutes")))


# ---------------------------------------------------------------------------
# Jobs over a folder of input tables
# ---------------------------------------------------------------------------

def rentals_by_month_territory_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rentals_by_month_territory(rentals_mart_from_tables(spark, tables_dir))


def rental_cost_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rental_cost_trend(rentals_mart_from_tables(spark, tables_dir))


def rental_cost_trend_by_territory_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rental_cost_trend_by_territory(rentals_mart_from_tables(spark, tables_dir))


def rentals_by_reason_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rentals_by_reason(rentals_mart_from_tables(spark, tables_dir))


def rentals_by_vehicle_type_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rentals_by_vehicle_type(rentals_mart_from_tables(spark, tables_dir))


def rental_cost_by_supplier_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rental_cost_by_supplier(rentals_mart_from_tables(spark, tables_dir))


def supplier_cost_anomalies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return supplier_cost_anomalies(rentals_mart_from_tables(spark, tables_dir))


def net_assistance_by_month_cedi_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return net_assistance_by_month_cedi(road_assistance_mart_from_tables(spark, tables_dir))


def top_plates_by_assistance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_plates_by_assistance(road_assistance_mart_from_tables(spark, tables_dir))


def attention_time_by_month_cedi_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attention_time_by_month_cedi(road_assistance_mart_from_tables(spark, tables_dir))


def cedi_weekly_delivery_scorecard_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cedi_weekly_delivery_scorecard(road_assistance_mart_from_tables(spark, tables_dir),
                                          read_table(spark, tables_dir, "road_assistance_landing"))


def approx_distinct_plates_by_month_cedi_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_plates_by_month_cedi(road_assistance_mart_from_tables(spark, tables_dir))


def attention_time_quantiles_by_cedi_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attention_time_quantiles_by_cedi(road_assistance_mart_from_tables(spark, tables_dir))
