"""Streaming counters over the landing tables, kept exact under resends.

Landing rows arrive as a stream (any micro-batch size). Per business id the
stream keeps the current version beside its checkpoint (:mod:`latest_version`);
version changes become signed rows, and each micro-batch folds its signed rows
into a small aggregate table stored as one version per epoch (:mod:`versions`).
The aggregate has one row per month and centre, so rewriting it per batch
costs little, while of the ids only changed ones are written.

After all rows, the aggregate equals the batch report over the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flotilla.functions.columns import normalize_code, trim_spaces
from flotilla.plans.fleet_models import LANDING_ORDER, stg_geo_distribution
from flotilla.schemas import NO_OPERATOR, NO_TERRITORY
from flotilla.streaming.latest_version import latest_version_deltas
from flotilla.streaming.versions import read_latest, write_version


def assistance_deltas(landing: DataFrame, root: str, epoch: int) -> DataFrame:
    """Signed (month, centre, status) rows as assistance ids change version."""
    rows = (landing.withColumn("_month", F.to_date(F.trunc("fecha_auxilio", "month")))
                   .withColumn("_cedi", normalize_code("cedi"))
                   .withColumn("_estado", trim_spaces("estado")))
    return latest_version_deltas(rows, trim_spaces("auxilio_id"), LANDING_ORDER, ["_month", "_cedi", "_estado"],
                                 root, epoch)


def rental_deltas(landing: DataFrame, root: str, epoch: int) -> DataFrame:
    """Signed (month, cost) rows as rental ids change version."""
    rows = (landing.withColumn("_month", F.to_date(F.trunc("fecha_inicio", "month")))
                   .withColumn("_costo", F.col("costo").cast("decimal(18,2)")))
    return latest_version_deltas(rows, trim_spaces("alquiler_id"), LANDING_ORDER, ["_month", "_costo"], root, epoch)


def fold_assistance(previous: DataFrame | None, deltas: DataFrame, geo_stg: DataFrame) -> DataFrame:
    """The net assistance aggregate after adding one batch of signed rows."""
    geo = geo_stg.where(F.col("cedi").isNotNull()).select(
        F.col("cedi").alias("_cedi"), "territory", "logistic_operator")
    estado = F.col("_estado")
    sign = F.col("sign").cast("long")
    batch = (deltas.where(F.col("_month").isNotNull())
             .join(geo, "_cedi", "left")
             .select(F.col("_month").alias("assistance_month"), F.col("_cedi").alias("cedi"),
                     F.coalesce("territory", F.lit(NO_TERRITORY)).alias("territory"),
                     F.coalesce("logistic_operator", F.lit(NO_OPERATOR)).alias("logistic_operator"),
                     F.when(estado.isNotNull() & (estado != "cancelado"), sign).otherwise(0)
                     .alias("net_road_assistance_count"),
                     F.when(estado == "cancelado", sign).otherwise(0).alias("cancelled_count"),
                     sign.alias("total_records")))
    combined = batch if previous is None else previous.unionByName(batch)
    keys = ["assistance_month", "cedi", "territory", "logistic_operator"]
    return (combined.groupBy(*keys)
                    .agg(*[F.sum(c).cast("long").alias(c) for c in
                           ["net_road_assistance_count", "cancelled_count", "total_records"]])
                    .where(F.col("total_records") != 0))


def fold_rental_cost(previous: DataFrame | None, deltas: DataFrame) -> DataFrame:
    """The monthly rental cost aggregate after adding one batch of signed rows.

    Keeps the signed sum and count of present costs, so a month whose costs
    are all NULL reads NULL, as an exact decimal sum would.
    """
    sign = F.col("sign")
    cost = F.col("_costo")
    batch = (deltas.where(F.col("_month").isNotNull())
             .select(F.col("_month").alias("rental_month"),
                     (cost * sign).cast("decimal(38,2)").alias("cost_sum"),
                     F.when(cost.isNotNull(), sign).otherwise(0).cast("long").alias("cost_rows"),
                     sign.cast("long").alias("total_rentals")))
    combined = batch if previous is None else previous.unionByName(batch)
    return (combined.groupBy("rental_month")
                    .agg(F.coalesce(F.sum("cost_sum"), F.lit(0)).cast("decimal(38,2)")
                         .alias("cost_sum"),
                         F.sum("cost_rows").cast("long").alias("cost_rows"),
                         F.sum("total_rentals").cast("long").alias("total_rentals"))
                    .where(F.col("total_rentals") != 0))


def rental_cost_result(agg: DataFrame) -> DataFrame:
    return agg.select("rental_month",
                      F.when(F.col("cost_rows") > 0, F.col("cost_sum")).cast("decimal(38,2)")
                      .alias("monthly_cost_cop"), "total_rentals")


def _start(landing_stream: DataFrame, deltas, fold, out_root: str, checkpoint: str, trigger: dict,
           name: str) -> StreamingQuery:
    spark = landing_stream.sparkSession

    def sink(batch: DataFrame, epoch: int) -> None:
        previous = read_latest(spark, out_root, before=epoch)
        changes = deltas(batch, f"{checkpoint.rstrip('/')}/id_versions", epoch)
        write_version(fold(previous, changes), out_root, epoch)

    return (landing_stream.writeStream.foreachBatch(sink)
                  .option("checkpointLocation", checkpoint).queryName(name)
                  .trigger(**trigger).start())


def start_net_assistance_stream(landing_stream: DataFrame, geo: DataFrame, out_root: str,
                                checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep net, cancelled and total assistance counts per month and centre current."""
    geo_stg = stg_geo_distribution(geo)
    return _start(landing_stream, assistance_deltas,
                  lambda prev, batch: fold_assistance(prev, batch, geo_stg),
                  out_root, checkpoint, trigger or {"availableNow": True}, "net_assistance")


def start_rental_cost_stream(landing_stream: DataFrame, out_root: str, checkpoint: str,
                             trigger: dict | None = None) -> StreamingQuery:
    """Keep monthly rental cost and count current as rental rows arrive."""
    return _start(landing_stream, rental_deltas, fold_rental_cost, out_root, checkpoint,
                  trigger or {"availableNow": True}, "rental_cost")


def read_net_assistance(spark: SparkSession, out_root: str) -> DataFrame:
    """The newest complete aggregate of the net assistance stream."""
    agg = read_latest(spark, out_root)
    return agg.select("assistance_month", "cedi", "territory", "logistic_operator",
                      "net_road_assistance_count", "cancelled_count", "total_records")


def read_rental_cost(spark: SparkSession, out_root: str) -> DataFrame:
    """The newest complete aggregate of the rental cost stream."""
    return rental_cost_result(read_latest(spark, out_root))
