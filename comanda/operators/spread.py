"""Hash partitioning by key with a bounded number of rows per partition.

Spark sizes partitions by compressed bytes, up to a fixed number of shuffle partitions. A sale
takes five bytes on disk and over a hundred in a hash table, so task memory grows with the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROWS_PER_TASK = 500_000

# Counting rows per hash bucket detects a hot key without shuffling every key.
_NUM_HASH_BUCKETS = 4096


def estimate_num_partitions(spark: SparkSession, count: int) -> int:
    """Return the partition count needed to stay within `ROWS_PER_TASK`, at least one per core."""
    return max(spark.sparkContext.defaultParallelism, -(-count // ROWS_PER_TASK))


def estimate_partitions_unless_skewed(
    rows: DataFrame, keys: Sequence[str]
) -> int | None:
    """Return the partition count for a shuffle by `keys`, or None if the keys are too skewed."""
    bucket_counts = rows.groupBy(
        F.pmod(F.xxhash64(*keys), F.lit(_NUM_HASH_BUCKETS))
    ).count()
    total_rows, max_bucket_rows = (
        n or 0 for n in bucket_counts.agg(F.sum("count"), F.max("count")).first()
    )
    if max_bucket_rows > 2 * total_rows / _NUM_HASH_BUCKETS + ROWS_PER_TASK:
        return None
    return estimate_num_partitions(rows.sparkSession, total_rows)


def repartition_unless_skewed(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition once for all downstream aggregations and windows whose keys include `keys`.

    This suits high-cardinality aggregations. Skewed input is returned unchanged, so that Spark
    can partially aggregate it before its own shuffle.
    """
    num_partitions = estimate_partitions_unless_skewed(rows, keys)
    return rows.repartition(num_partitions, *keys) if num_partitions else rows


def cluster_within_partitions(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Cluster rows by key within each partition to improve shuffle compression."""
    return rows.sortWithinPartitions(F.hash(*keys))
