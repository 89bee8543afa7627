"""Room on the executors' disks for jobs of many rounds."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Within this block Spark drops the shuffle files of each job at its end.

    Otherwise they stay until the driver collects garbage, and a loop of many
    rounds fills the disks. Only for jobs whose results are stored.
    """
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)
