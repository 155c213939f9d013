"""Sizing helper for cluster sessions."""

from __future__ import annotations

from basketry.session import recommended_settings

MB = 1024 * 1024


def test_shuffle_partitions_follow_input_size():
    big = recommended_settings(100 * 1024 * 1024 * MB, total_cores=8000)  # 100 TB
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024 * 1024 // 256
    assert big["spark.sql.files.maxPartitionBytes"] == str(256 * MB)
    assert big["spark.sql.adaptive.enabled"] == "true" and big["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_small_inputs_still_use_every_core():
    small = recommended_settings(10 * MB, total_cores=8)
    assert int(small["spark.sql.shuffle.partitions"]) == 16
