"""Spark session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: wall-clock timestamps without a zone are read in
# UTC, adaptive execution re-plans joins and coalesces small shuffles, and
# skewed join partitions are split at run time.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


MIB = 1 << 20
# Target bytes of one scan split, and of one shuffle partition after adaptive coalescing.
ADVISORY_PARTITION_BYTES = 256 * MIB


def sizing_conf(input_bytes: int, total_cores: int) -> dict[str, str]:
    """Partition settings for a run that reads about ``input_bytes`` on ``total_cores`` cores.

    The largest shuffle of these jobs moves at most about as much as the
    scanned columns, so the initial shuffle partition count gives each
    partition about 256 MiB of input (at least two waves of tasks), rounded
    up to whole waves; adaptive execution then coalesces the small ones.
    Scan splits hold as much, whatever the input, so a 100 TB scan stays at a
    few hundred thousand tasks. A shuffle partition more
    than four times the advisory size (and over 1 GiB) counts as skewed and
    is split by the skew-join rule.
    """
    cores = max(1, int(total_cores))
    wanted = -(-max(0, int(input_bytes)) // ADVISORY_PARTITION_BYTES)
    partitions = max(2 * cores, -(-wanted // cores) * cores)
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(ADVISORY_PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(1024 * MIB),
        "spark.sql.files.maxPartitionBytes": str(ADVISORY_PARTITION_BYTES),
    }


def build_session(app_name: str = "flotilla", master: str | None = None,
                  conf: dict[str, str] | None = None, input_bytes: int | None = None,
                  total_cores: int | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume.

    On a cluster leave ``master`` unset so the launcher decides. The shared
    work folder must be given as ``spark.checkpoint.dir`` by the cluster.
    Given the input size and the cluster's cores, partitions are sized by
    :func:`sizing_conf`; ``conf`` overrides any setting.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    sized = sizing_conf(input_bytes, total_cores) if input_bytes and total_cores else {}
    for key, value in {**REQUIRED_CONF, **sized, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write stored tables, stream checkpoints and lineage cuts below it,
    so every executor can read what another wrote.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getCheckpointDir()
    if not root and sc.master.startswith("local"):
        # A single-machine session: its own disk is the shared folder.
        root = tempfile.mkdtemp(prefix="flotilla-")
        sc.setCheckpointDir(f"{root}/checkpoints")
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder that every executor can reach")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{root.rstrip('/')}/checkpoints")
    return root.rstrip("/")


def utc_now() -> dt.datetime:
    """The current time in UTC without a zone, as jobs stamp it unless they are given another."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder path under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/flotilla/{label}-{uuid.uuid4().hex[:12]}"
