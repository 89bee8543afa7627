"""Partition sizing of the session from the input size and the cluster's cores."""

from __future__ import annotations

from flotilla.session import ADVISORY_PARTITION_BYTES, MIB, sizing_conf

TIB = 1 << 40


def test_small_input_keeps_two_waves_of_tasks():
    conf = sizing_conf(50 * MIB, 8)
    assert conf["spark.sql.shuffle.partitions"] == "16"
    assert conf["spark.sql.files.maxPartitionBytes"] == str(256 * MIB)


def test_large_input_gives_whole_waves_of_advisory_sized_partitions():
    cores = 8000
    conf = sizing_conf(100 * TIB, cores)
    n = int(conf["spark.sql.shuffle.partitions"])
    assert n % cores == 0
    assert n * ADVISORY_PARTITION_BYTES >= 100 * TIB
    assert (n - cores) * ADVISORY_PARTITION_BYTES < 100 * TIB
    assert conf["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] == str(n)
    assert conf["spark.sql.files.maxPartitionBytes"] == str(256 * MIB)
