"""Exact medians of groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comanda.operators.joins import lookup_join
from comanda.storage.scratch import ScratchSpace, materialize

# Each log-scale bucket has a relative width of about 0.1%.
_BUCKETS_PER_LOG_UNIT = 1024


def compute_lower_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    scratch: ScratchSpace | None = None,
) -> DataFrame:
    """Return the exact lower median of `value_col` per non-null key. Values must be finite.

    A fine-grained histogram locates the bucket containing the median, and only the distinct
    values in that bucket are sorted. No task processes all values of a group.
    """
    value = F.col(value_col)
    bucket = F.signum(value) * F.floor(F.log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)
    value_counts = materialize(
        df.dropna(subset=[*keys, value_col])
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("_rows")),
        scratch,
    ).withColumn("_band", bucket.cast("bigint"))

    key_window = Window.partitionBy(*keys)
    median_rank = F.floor((F.sum("_rows").over(key_window) + 1) / 2)
    preceding_count = F.sum("_rows").over(key_window.orderBy("_band")) - F.col("_rows")
    median_buckets = (
        value_counts.groupBy(*keys, "_band")
        .agg(F.sum("_rows").alias("_rows"))
        .withColumn("_wanted", median_rank - preceding_count)
        .filter(F.col("_wanted").between(1, F.col("_rows")))
        .drop("_rows")
    )
    return (
        lookup_join(value_counts, median_buckets, [*keys, "_band"], "inner")
        .withColumn("_reached", F.sum("_rows").over(key_window.orderBy(value_col)))
        .filter(F.col("_reached") >= F.col("_wanted"))
        .groupBy(*keys)
        .agg(F.min(value_col).alias(output_col))
    )
