"""Session settings sized for the input, for running the jobs at scale.

The jobs never hard-code partition counts: range partitioning, aggregations
and joins use ``spark.sql.shuffle.partitions`` and adaptive execution merges
partitions that turn out small. That count must therefore grow with the data;
``scale_settings`` derives it from the input size so that a partition holds
about ``target_partition_bytes`` before coalescing, and turns on the adaptive
features the plans rely on (runtime broadcast by measured size, skew-join
splitting) plus the RocksDB state store for streaming state that grows with
the number of customers.
"""

from __future__ import annotations

import math

MB = 1024 * 1024


def scale_settings(
    input_bytes: int,
    cores: int,
    target_partition_bytes: int = 512 * MB,
) -> dict[str, str]:
    """Spark settings for jobs over ``input_bytes`` of raw data on ``cores`` executor cores."""
    wanted = math.ceil(max(input_bytes, 1) / target_partition_bytes)
    partitions = max(2 * cores, wanted)
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(min(target_partition_bytes, 256 * MB)),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(min(target_partition_bytes, 256 * MB)),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * MB),
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }
