"""Session settings for running the warehouse on a large cluster.

The jobs rely on adaptive execution: it measures shuffle outputs, broadcasts a
dimension only when its measured size is below the threshold, splits skewed join
and rebalance partitions, and merges small ones. These settings size shuffles so
a task's share of a hot year or a hot entity still fits in executor memory.
"""

from __future__ import annotations

MIB = 1024 * 1024


def recommended_conf(input_bytes: int, total_cores: int, target_partition_mib: int = 128) -> dict[str, str]:
    """Settings for an input of ``input_bytes`` on ``total_cores`` executor cores.

    Shuffle partitions start at one per ``target_partition_mib`` of input (at least
    two waves of tasks); adaptive execution coalesces them when stages shrink.
    """
    partitions = max(2 * total_cores, -(-input_bytes // (target_partition_mib * MIB)))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": f"{target_partition_mib}m",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": f"{target_partition_mib}m",
        # Broadcast only what adaptive execution has measured to be small.
        "spark.sql.autoBroadcastJoinThreshold": "64m",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
        "spark.sql.parquet.filterPushdown": "true",
        "spark.sql.optimizer.dynamicPartitionPruning.enabled": "true",
        # The streaming state of the revision upsert and hourly counts.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
