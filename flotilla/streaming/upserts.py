"""Streams that keep stored tables current: inspection upserts and delivery ingest.

Both sinks are ``foreachBatch`` functions whose writes are keyed by the
micro-batch epoch or the file's batch id, so a batch replayed after a
failure rewrites what it wrote before instead of adding to it; the stream's
checkpoint records which input was processed, so a restart resumes after it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flotilla.operators.incremental import latest_change_per_key, merge_upsert
from flotilla.plans.fleet_ingest import ingest_deliveries
from flotilla.plans.inspections import CHANGE_ORDER, CHANGE_TIE_BREAK
from flotilla.schemas import INSPECTION_COLUMNS
from flotilla.session import utc_now
from flotilla.sources import delivery as dv
from flotilla.sources.tables import path_exists
from flotilla.streaming.versions import read_latest, write_version

STORED_COLUMNS = INSPECTION_COLUMNS + ["changed_at"]


def upsert_changes(current: DataFrame, changes: DataFrame) -> DataFrame:
    """The stored inspections after applying one batch of changes.

    The stored table keeps each row's ``changed_at`` (NULL for rows never
    changed), so a change older than the one already applied loses the
    comparison and leaves the row as it is.
    """
    batch = latest_change_per_key(changes.select(*STORED_COLUMNS), "inspection_id", CHANGE_ORDER,
                                  CHANGE_TIE_BREAK)
    touched = current.join(batch.select("inspection_id"), "inspection_id", "left_semi")
    winners = latest_change_per_key(touched.unionByName(batch), "inspection_id", CHANGE_ORDER,
                                    CHANGE_TIE_BREAK)
    return merge_upsert(current, winners, "inspection_id")


def start_inspection_upsert(changes_stream: DataFrame, target: DataFrame, out_root: str,
                            checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Apply the change feed to the inspections mart micro-batch by micro-batch.

    ``target`` is the mart before the first change; each epoch's table is
    written to ``out_root/epoch=N`` from the newest complete epoch before it.
    """
    spark = changes_stream.sparkSession
    base = target.select(*INSPECTION_COLUMNS,
                         F.lit(None).cast("timestamp_ntz").alias("changed_at"))

    def sink(batch: DataFrame, epoch: int) -> None:
        current = read_latest(spark, out_root, before=epoch)
        write_version(upsert_changes(base if current is None else current, batch), out_root, epoch)

    return (changes_stream.writeStream.foreachBatch(sink)
            .option("checkpointLocation", checkpoint).queryName("inspection_upsert")
            .trigger(**(trigger or {"availableNow": True})).start())


def read_inspections(spark: SparkSession, out_root: str) -> DataFrame:
    """The newest complete version of the upserted inspections mart."""
    return read_latest(spark, out_root).select(*INSPECTION_COLUMNS)


def start_delivery_ingest(files_stream: DataFrame, manifest: DataFrame, root: str,
                          checkpoint: str, as_of: dt.datetime | None = None,
                          trigger: dict | None = None) -> StreamingQuery:
    """Land delivery files as they arrive, keeping the manifest of every file.

    Each micro-batch is checked against the audit history (``manifest``) plus
    the manifest rows of earlier epochs of this stream, so bytes that arrived
    in an earlier batch make a file DUPLICATE. Landing, quarantine and
    manifest writes are keyed by batch id and epoch. Rows are stamped with
    ``as_of``, by default the time at which the stream starts.
    """
    spark = files_stream.sparkSession
    as_of = as_of or utc_now()
    own = f"{root}/stream_manifest"

    def sink(batch: DataFrame, epoch: int) -> None:
        history = manifest
        earlier = _earlier_manifest(spark, own, epoch)
        if earlier is not None:
            history = history.unionByName(dv.manifest_rows(earlier))
        load = ingest_deliveries(batch, history, root, as_of=as_of)
        (load.withColumn("epoch", F.lit(epoch)).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(own))

    return (files_stream.writeStream.foreachBatch(sink)
            .option("checkpointLocation", checkpoint).queryName("delivery_ingest")
            .trigger(**(trigger or {"availableNow": True})).start())


def _earlier_manifest(spark: SparkSession, path: str, epoch: int) -> DataFrame | None:
    if not path_exists(spark, path):
        return None
    return spark.read.parquet(path).where(F.col("epoch") < epoch).drop("epoch")


def read_stream_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Manifest rows the delivery stream wrote, one per file, with ``file_path``."""
    return spark.read.parquet(f"{root}/stream_manifest").drop("epoch")
