"""Cluster sizing: partition counts grow with the input, stay within bounds, and streams use RocksDB."""

from __future__ import annotations

from waypoint.session import ROCKSDB_PROVIDER, cluster_conf


def test_cluster_conf_scales_and_is_bounded():
    small = cluster_conf(10 * 2**30, 64)
    large = cluster_conf(100 * 2**40, 8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 128
    assert int(large["spark.sql.shuffle.partitions"]) == 102_400
    assert int(cluster_conf(100 * 2**40, 8000, 50_000)["spark.sql.shuffle.partitions"]) == 50_000
    assert int(cluster_conf(2**40, 100)["spark.sql.shuffle.partitions"]) == 1024
    assert large["spark.sql.streaming.stateStore.providerClass"] == ROCKSDB_PROVIDER
