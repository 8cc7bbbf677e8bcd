"""Joins that preserve parallelism when join keys are skewed."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A Bloom filter has at most 2**20 words of 64 bits, and a key sets four bits of one word.
_WORD_INDEX_BITS = 20
_BITS_PER_KEY = 4


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to a lookup table that was aggregated by the join keys.

    Spark broadcasts `lookup_df` if it is small at runtime. Otherwise it can split a hot key of
    `df` across tasks, but only if both sides come directly from a shuffle. An aggregate already
    partitioned by the keys does not, so the rebalance hint adds that shuffle.
    """
    return df.join(lookup_df.hint("rebalance"), list(keys), how)


def null_safe_lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to `lookup_df` using null-safe equality on the join keys."""
    aliases = {key: f"_entry_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return df.join(lookup_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def with_bloom_filter_flag(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Flag all rows whose key appears in `lookup_df`, with some false positives.

    `df` is not shuffled. It is checked against a broadcast Bloom filter of bounded size, whose
    false positive rate rises once `lookup_df` reaches tens of millions of keys.
    """
    # Equal values have the same hash only if they have the same type.
    key_schema = df.select(*keys).union(lookup_df.select(*keys)).schema
    key_hash = F.xxhash64(
        *[F.col(field.name).cast(field.dataType) for field in key_schema]
    )
    one = F.lit(1).cast("bigint")
    bit_positions = [
        F.shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    ]
    bit_masks = [
        F.call_function("shiftleft", one, position) for position in bit_positions
    ]
    key_mask = reduce(lambda left, right: left.bitwiseOR(right), bit_masks)
    word_index = F.shiftrightunsigned(key_hash, 64 - _WORD_INDEX_BITS)
    bloom_filter = lookup_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(key_mask).alias("_bits")
    )
    return (
        df.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
        .withColumn(
            output_col, F.col("_bits").bitwiseAND(key_mask).eqNullSafe(key_mask)
        )
        .drop("_word", "_bits")
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
