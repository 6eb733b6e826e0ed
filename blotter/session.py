"""Session settings for running the warehouse jobs on a cluster.

The plans rely on adaptive execution: it coalesces small shuffle
partitions, broadcasts dimensions once their size is known, and splits
skewed join partitions. The shuffle partition count is sized from the input
so each reduce task handles a bounded amount of data and nothing has to fit
in one executor's memory.
"""

from __future__ import annotations

MIB = 1024 * 1024


def cluster_settings(
    input_bytes: int,
    total_cores: int,
    target_partition_bytes: int = 256 * MIB,
    broadcast_bytes: int = 64 * MIB,
) -> dict[str, str]:
    """Spark settings for a run over ``input_bytes`` of raw extracts on
    ``total_cores`` executor cores: shuffle partitions so that each holds
    about ``target_partition_bytes`` (at least two per core), scan splits of
    the same size, adaptive execution with skew splitting, broadcasts up to
    ``broadcast_bytes`` decided at run time, and the RocksDB state store for
    the streaming refresh."""
    partitions = max(2 * total_cores, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(broadcast_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }


def apply(builder, settings: dict[str, str]):
    """A ``SparkSession.builder`` with ``settings`` applied."""
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder
