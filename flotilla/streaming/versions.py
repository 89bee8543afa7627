"""Tables kept as one folder per micro-batch epoch.

A ``foreachBatch`` sink writes epoch N's full result to ``<root>/epoch=N``
computed from the newest complete epoch before N. A replayed epoch
recomputes from the same predecessor and overwrites the same folder, so
replays and restarts never apply a batch twice, and readers always see the
newest complete epoch. Completeness is Spark's ``_SUCCESS`` marker.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def complete_epochs(spark: SparkSession, root: str) -> list[int]:
    """Epochs under ``root`` whose write finished, ascending."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        m = re.fullmatch(r"epoch=(\d+)", status.getPath().getName())
        if m and fs.exists(status.getPath().suffix("/_SUCCESS")):
            out.append(int(m.group(1)))
    return sorted(out)


def latest_epoch(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    epochs = [e for e in complete_epochs(spark, root) if before is None or e < before]
    return epochs[-1] if epochs else None


def read_version(spark: SparkSession, root: str, epoch: int) -> DataFrame:
    return spark.read.parquet(f"{root}/epoch={epoch}")


def read_latest(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    """The newest complete version (before epoch ``before`` if given), or None."""
    e = latest_epoch(spark, root, before)
    return None if e is None else read_version(spark, root, e)


def write_version(df: DataFrame, root: str, epoch: int) -> None:
    df.write.mode("overwrite").parquet(f"{root}/epoch={epoch}")
