"""The current version of each business id in a stream, kept in stored tables.

An id's current version is its greatest by the order columns, NULL lowest.
When a micro-batch brings a greater one, the values of the old version are
taken back (sign -1) and those of the new one added (sign +1); aggregates add
the signed rows, so a resend moves its counts instead of adding to them.

Each micro-batch finds its changes with one join on the id and stores only
them, in a table per epoch (:mod:`versions`). Every ``FULL_EPOCHS`` epochs one
holds the versions of all ids, so a batch never reads more tables than that.
A replayed epoch starts from the same tables and overwrites its own.

Rows with a NULL id are not versions of anything: each one counts once, is
never stored, and passes through with sign +1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flotilla.streaming.versions import complete_epochs, read_version, write_version

FULL_EPOCHS = 50


def _known_versions(spark: SparkSession, root: str, epoch: int) -> DataFrame | None:
    """All versions stored before ``epoch``; an id that changed has several."""
    epochs = [e for e in complete_epochs(spark, root) if e < epoch]
    if not epochs:
        if epoch:
            raise RuntimeError(f"{root} holds no versions before epoch {epoch}; start with a new checkpoint and output")
        return None
    first = max(e for e in epochs if e % FULL_EPOCHS == 0)
    return spark.read.parquet(*[f"{root}/epoch={e}" for e in epochs if e >= first])


def latest_version_deltas(batch: DataFrame, key: Column, order_cols: list[str], value_cols: list[str],
                          root: str, epoch: int) -> DataFrame:
    """Signed value rows (``value_cols`` plus ``sign``) for the ids whose version ``batch`` changes.

    The new versions are stored below ``root`` as those of ``epoch``.
    """
    spark = batch.sparkSession
    rows = batch.select(key.alias("id"), F.struct(*order_cols).alias("version"), F.struct(*value_cols).alias("value"))
    found = (rows.where(F.col("id").isNotNull())
                 .groupBy("id").agg(F.max(F.struct("version", "value")).alias("new")))
    known = _known_versions(spark, root, epoch)
    full = epoch % FULL_EPOCHS == 0
    if known is None:
        found = found.withColumn("old", F.when(F.lit(False), F.col("new")))
    else:
        found = (found.join(known.select("id", F.struct("version", "value").alias("old")), "id", "full" if full else "left")
                      .groupBy("id").agg(F.max("new").alias("new"), F.max("old").alias("old")))
    resent = F.col("old").isNotNull()
    changed = F.col("new").isNotNull() & (~resent | (F.col("new.version") > F.col("old.version")))
    found = found.withColumn("changed", F.coalesce(changed, F.lit(False)))
    current = F.when(F.col("changed"), F.col("new")).otherwise(F.col("old"))
    stored = found.select("id", current["version"].alias("version"), current["value"].alias("value"), "changed",
                          (F.col("changed") & resent).alias("resent"),
                          F.when(F.col("changed"), F.col("old.value")).alias("old_value"))
    write_version(stored if full else stored.where("changed"), root, epoch)
    stored = read_version(spark, root, epoch)

    def signed(some: DataFrame, value: str, sign: int) -> DataFrame:
        return some.select(*[F.col(f"{value}.{c}").alias(c) for c in value_cols], F.lit(sign).alias("sign"))

    return (signed(stored.where("changed"), "value", 1)
            .unionByName(signed(stored.where("resent"), "old_value", -1))
            .unionByName(signed(rows.where(F.col("id").isNull()), "value", 1)))
