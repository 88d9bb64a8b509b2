"""Cluster session settings scale with the input size."""

from __future__ import annotations

from tripwise.session import ADVISORY_PARTITION_BYTES, cluster_settings, shuffle_partitions_for


def test_shuffle_partitions_follow_input_size():
    assert shuffle_partitions_for(10 * 2**20) == 200
    assert shuffle_partitions_for(100 * 2**40) == 100 * 2**40 // ADVISORY_PARTITION_BYTES


def test_settings_enable_adaptive_skew_handling():
    settings = cluster_settings(100 * 2**40)
    assert settings["spark.sql.adaptive.enabled"] == "true"
    assert settings["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert int(settings["spark.sql.shuffle.partitions"]) == 409_600
    assert settings["spark.sql.streaming.stateStore.providerClass"].endswith("RocksDBStateStoreProvider")
