"""Session settings sized for the battle log a cluster reads.

The heaviest shuffle is the per-battle merge, which moves about the scanned
columns of the battle log once; later shuffles carry pre-aggregated counts.
The initial shuffle partition count is therefore sized from the log's bytes
so that each reducer gets about ``target_partition_bytes``; AQE then
coalesces small partitions and splits skewed ones at run time, so the count
only has to be high enough, never exact.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

MIB = 1024 * 1024
DEFAULT_TARGET_BYTES = 256 * MIB
# Never plan fewer shuffle partitions than this, so a small input still uses
# every core of a mid-sized cluster before AQE coalesces.
MIN_SHUFFLE_PARTITIONS = 200


def shuffle_partitions(input_bytes: int, target_partition_bytes: int = DEFAULT_TARGET_BYTES) -> int:
    """Initial shuffle partitions for an input of ``input_bytes``."""
    wanted = math.ceil(max(input_bytes, 0) / target_partition_bytes)
    return max(wanted, MIN_SHUFFLE_PARTITIONS)


def scale_settings(input_bytes: int, target_partition_bytes: int = DEFAULT_TARGET_BYTES) -> dict[str, str]:
    """SQL settings for reading ``input_bytes`` of battle log.

    All of them can be changed on a running session.
    """
    target = str(int(target_partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": target,
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(int(target_partition_bytes) * 4),
        "spark.sql.shuffle.partitions": str(shuffle_partitions(input_bytes, target_partition_bytes)),
        "spark.sql.files.maxPartitionBytes": target,
        "spark.sql.session.timeZone": "UTC",
    }


def apply_scale_settings(spark: SparkSession, input_bytes: int,
                         target_partition_bytes: int = DEFAULT_TARGET_BYTES) -> dict[str, str]:
    """Set ``scale_settings`` on the session and return them."""
    settings = scale_settings(input_bytes, target_partition_bytes)
    for key, value in settings.items():
        spark.conf.set(key, value)
    return settings
