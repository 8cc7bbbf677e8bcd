"""Order-dependent operators that avoid a window over an entire table or key."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comanda.storage.scratch import ScratchSpace, materialize

PARTITION_ID_COL = "_slice"
POSITION_COL = "_place"
ROWS_PER_SORT_PARTITION = 2_000_000

# `monotonically_increasing_id` stores the row's position in its partition in the lower 33 bits.
_POSITION_MASK = (1 << 33) - 1


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key by `order_by` (nulls first); other columns break ties."""
    return _deduplicate_by_key(df, keys, order_by, F.min)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by `order_by` (nulls first); other columns break ties."""
    return _deduplicate_by_key(df, keys, order_by, F.max)


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func
) -> DataFrame:
    """Deduplicate with an aggregate, which, unlike a window, reduces hot keys before shuffling."""
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    deduplicated = df.groupBy(*keys).agg(
        agg_func(F.struct(*order_by, *other_cols)).alias("_chosen")
    )
    return deduplicated.select(*keys, "_chosen.*").select(*df.columns)


def get_first_page(
    df: DataFrame, order_by: Sequence[Column], page_size: int
) -> DataFrame:
    """Return the first page by `order_by`, with a 1-based `row_no`. Each task keeps one page."""
    row_no = F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
    return df.orderBy(*order_by).limit(page_size).select(row_no.alias("row_no"), "*")


def sort_into_partitions(
    df: DataFrame,
    order_by: Sequence[str],
    output_cols: Sequence[str] | None = None,
    scratch: ScratchSpace | None = None,
    expected_rows: int | None = None,
) -> DataFrame:
    """Sort rows into balanced range partitions, adding `PARTITION_ID_COL` and `POSITION_COL`.

    The input partition ID is the last range key, so even duplicates of a single row are spread
    across partitions. The result is materialized because the partition boundaries are sampled
    and would change on recomputation.

    Spark sizes partitions by compressed bytes, which makes those of a hot key slow to sort. Given
    `expected_rows`, they are sized by row count instead, with at least one partition per core.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    partition_args = (
        []
        if expected_rows is None
        else [max(cores, expected_rows // ROWS_PER_SORT_PARTITION)]
    )
    sorted_df = (
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*partition_args, *order_by, "_origin")
        .sortWithinPartitions(*order_by)
        .select(
            *(output_cols or df.columns),
            F.spark_partition_id().alias(PARTITION_ID_COL),
            F.monotonically_increasing_id()
            .bitwiseAND(_POSITION_MASK)
            .alias(POSITION_COL),
        )
    )
    return materialize(sorted_df, scratch)


def with_global_row_number(
    df: DataFrame,
    order_by: Sequence[str],
    row_number_col: str,
    start: int = 1,
    output_cols: Sequence[str] | None = None,
    scratch: ScratchSpace | None = None,
    expected_rows: int | None = None,
) -> DataFrame:
    """Add consecutive row numbers, ascending by `order_by` with nulls first.

    Only one count per partition is collected; their running total gives each partition's offset.
    """
    output_cols = list(output_cols or df.columns)
    sorted_df = sort_into_partitions(df, order_by, output_cols, scratch, expected_rows)
    row_counts = dict(sorted_df.groupBy(PARTITION_ID_COL).count().collect())
    offsets = accumulate(
        (row_counts.get(n, 0) for n in range(max(row_counts, default=0))), initial=start
    )
    offset_array = F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")
    row_number = F.get(offset_array, F.col(PARTITION_ID_COL)) + F.col(POSITION_COL)
    return sorted_df.select(row_number.alias(row_number_col), *output_cols)


def with_previous_row(
    sorted_df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add a `previous` struct with `columns` from the preceding row of the same key, or null.

    `sorted_df` must come from `sort_into_partitions` with `keys` as the leading sort columns, and
    may have been filtered since. Windows stay within a partition, and each partition's last row
    is carried over to the next.
    """
    values = F.struct(*columns)
    row_struct = F.struct(POSITION_COL, *keys, values.alias("_values"))
    boundary_rows = (
        sorted_df.groupBy(PARTITION_ID_COL)
        .agg(F.array(F.min(row_struct), F.max(row_struct)).alias("ends"))
        .select(PARTITION_ID_COL, F.posexplode("ends").alias("_end", "_row"))
        .select(PARTITION_ID_COL, "_end", "_row.*")
    )
    boundary_window = Window.partitionBy(*keys).orderBy(PARTITION_ID_COL, "_end")
    boundary_lags = (
        boundary_rows.withColumn("_handed", F.lag("_values").over(boundary_window))
        .filter(F.col("_end") == 0)
        .select(PARTITION_ID_COL, POSITION_COL, "_handed")
    )
    partition_window = Window.partitionBy(PARTITION_ID_COL, *keys).orderBy(POSITION_COL)
    # The broadcast holds one row per partition.
    return (
        sorted_df.join(
            F.broadcast(boundary_lags), [PARTITION_ID_COL, POSITION_COL], "left"
        )
        .withColumn(
            "previous", F.coalesce(F.lag(values).over(partition_window), "_handed")
        )
        .drop("_handed")
    )
