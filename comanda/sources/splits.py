"""Parallelism for scans whose rows cost far more to process than to read."""

from __future__ import annotations

from pyspark.sql import DataFrame


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan of a few small files across all cores. Larger scans are unchanged.

    Text compresses so well that a single file split can take minutes to parse.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if (
        df.rdd.getNumPartitions() <= parallelism
        and len(df.inputFiles()) < parallelism / 2
    ):
        return df.repartition(parallelism)
    return df
