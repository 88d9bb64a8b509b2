"""Session settings for running the jobs on a cluster.

The jobs never set session options themselves. These are the settings they
are designed for; apply them when building the session:

    builder = SparkSession.builder.appName("tripwise")
    for key, value in cluster_settings(input_bytes=100 * 2**40).items():
        builder = builder.config(key, value)
"""

from __future__ import annotations

ADVISORY_PARTITION_BYTES = 256 * 2**20


def shuffle_partitions_for(input_bytes: int, partition_bytes: int = ADVISORY_PARTITION_BYTES) -> int:
    """Initial shuffle partitions so that each holds about ``partition_bytes`` of input."""
    return max(200, -(-input_bytes // partition_bytes))


def cluster_settings(input_bytes: int) -> dict[str, str]:
    """Settings for a run reading about ``input_bytes`` of landed data.

    * adaptive execution coalesces small shuffle partitions, splits skewed
      join partitions and turns joins whose measured side is small into
      broadcasts at run time;
    * scans split files into 256 MiB tasks;
    * streaming state lives in RocksDB, so per-customer state may exceed
      executor memory.
    """
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(ADVISORY_PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(shuffle_partitions_for(input_bytes)),
        "spark.sql.files.maxPartitionBytes": str(ADVISORY_PARTITION_BYTES),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
