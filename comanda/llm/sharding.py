"""Balance shards by bytes, tokens and rows simultaneously using vector bin packing.

Identical texts form a group with a (bytes, tokens, rows) size vector. In decreasing size order,
each group is assigned to the shard whose remaining capacity has the highest dot product with that
vector (Panigrahy et al., "Heuristics for Vector Bin Packing", 2011). Bytes are the hard constraint:
only shards with enough free bytes are candidates, falling back to the one with the most free bytes.

The heuristic is sequential, so it runs in two phases. The few large groups are assigned first. The
rest are hash-partitioned by `lane` into partitions of bounded size, each of which fills its share
of every shard's remaining capacity.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comanda.llm.batches import lengths_to_offsets
from comanda.llm.frames import join_as_struct, temp_column_name, store
from comanda.llm.words import WORD_PATTERN
from comanda.operators.ordering import with_global_row_number
from comanda.storage.scratch import ScratchSpace

# Bytes per row in addition to the text, accounting for the id.
ROW_OVERHEAD_BYTES = 8

# Target groups per shard in each partition. A group is large if this many copies fill a shard.
GROUPS_PER_SHARD = 256

_GROUP_KEYS = ["text_key", "piece"]
_SIZE_COLUMNS = ["size", "n_tokens", "n_rows"]


def plan_shards(
    docs: DataFrame,
    n_shards: int,
    n_tokens: Column | None = None,
    max_overfill: float = 2.0,
) -> DataFrame:
    """Assign each row a zero-based `shard` and a contiguous, zero-based `slot` within it.

    The plan includes `doc_id`, `size` in bytes, `n_tokens`, `text_crc32` and the group's
    `text_key`. Other input columns are dropped. The `n_tokens` expression defaults to the word
    count. Slots are ordered by a hash of the id, which shuffles each shard deterministically.

    Identical texts share a shard unless their total bytes exceed `max_overfill` times the average
    shard size, in which case they are split into `n_shards` subgroups. Null text is treated as
    empty, and duplicate rows and null ids each get their own slot. If there are fewer groups than
    shards, some shards stay empty.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    n_tokens = (
        F.regexp_count(_text_or_empty(), F.lit(WORD_PATTERN))
        if n_tokens is None
        else n_tokens
    )
    sizes_df = docs.select(
        "doc_id",
        (F.octet_length(_text_or_empty()).cast("bigint") + ROW_OVERHEAD_BYTES).alias(
            "size"
        ),
        F.coalesce(n_tokens.cast("bigint"), F.lit(0)).alias("n_tokens"),
        F.crc32(_text_or_empty().cast("binary")).alias("text_crc32"),
        F.xxhash64(_text_or_empty()).alias("text_key"),
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        df = store(sizes_df, scratch)
        capacity = (
            np.array(
                [max(total or 0, 1) for total in df.agg(*_size_aggregates()).first()]
            )
            / n_shards
        )
        df = _split_large_groups(
            df, max_overfill * float(capacity[0]), n_shards, scratch
        )
        groups_df = store(df.groupBy(*_GROUP_KEYS).agg(*_size_aggregates()), scratch)
        group_shards_df = _assign_groups_to_shards(
            groups_df, capacity, n_shards, scratch
        )
        shard_offsets = lengths_to_offsets(
            _compute_shard_loads(group_shards_df, n_shards)[:, -1]
        ).tolist()
        assigned_df = df.join(
            group_shards_df.select(*_GROUP_KEYS, "shard"), _GROUP_KEYS
        )
        assigned_df = store(
            assigned_df.withColumn("lot", F.xxhash64("doc_id")), scratch
        )
        columns = [*sizes_df.columns, "shard"]
        numbered_df = with_global_row_number(
            assigned_df, ["shard", "lot", "text_key"], "number", 0, columns
        )
    slot = F.col("number") - F.lit(shard_offsets)[F.col("shard")]
    return numbered_df.select(*columns, slot.alias("slot"))


def write_shards(docs: DataFrame, plan_df: DataFrame, output_dir: str) -> None:
    """Write documents to a new Parquet directory, partitioned by their shard in `plan_df`.

    Adds `shard` and `slot` columns. Large shards are written by multiple tasks, in slot order.
    Rows with the same id and text are written as copies of an arbitrary one of them.
    """
    row_col = temp_column_name()
    struct_col = temp_column_name()
    keyed_df = docs.select(
        "doc_id",
        F.xxhash64(_text_or_empty()).alias("text_key"),
        F.struct("*").alias(row_col),
    )
    join_keys = {key: F.col(key) for key in ("doc_id", "text_key")}
    joined_df = join_as_struct(
        plan_df,
        struct_col,
        keyed_df.dropDuplicates(list(join_keys)),
        join_keys,
        "inner",
    )
    doc_struct = F.col(struct_col)[row_col].dropFields("shard", "slot").alias(row_col)
    sharded_df = joined_df.select(doc_struct, "shard", "slot").select(
        f"{row_col}.*", "shard", "slot"
    )
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)


def pack_vectors(sizes: np.ndarray, free_space: np.ndarray) -> np.ndarray:
    """Greedily assign each vector to a bin, given each bin's free space. Ties go to the first."""
    free_space = free_space.copy()
    bins = np.zeros(len(sizes), np.int32)
    for i, size in enumerate(sizes):
        fits = free_space[:, 0] >= size[0]
        bins[i] = (
            np.where(fits, free_space @ size, -np.inf)
            if fits.any()
            else free_space[:, 0]
        ).argmax()
        free_space[bins[i]] -= size
    return bins


def _text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def _size_aggregates() -> list[Column]:
    sums = [F.sum("size"), F.sum("n_tokens"), F.count("*")]
    return [total.alias(name) for total, name in zip(sums, _SIZE_COLUMNS)]


def _split_large_groups(
    df: DataFrame, max_bytes: float, n_shards: int, scratch: ScratchSpace
) -> DataFrame:
    """Split groups larger than `max_bytes` into subgroups numbered by `piece`.

    The shard count bounds the number of oversized groups, so their keys are safe to collect.
    """
    sizes_df = df.groupBy("text_key").agg(F.sum("size").alias("size"))
    oversized_keys = [
        group.text_key for group in sizes_df.filter(F.col("size") > max_bytes).collect()
    ]
    unsplit_df = df.filter(~F.col("text_key").isin(oversized_keys)).withColumn(
        "piece", F.lit(0)
    )
    if not oversized_keys:
        return unsplit_df
    split_df = df.filter(F.col("text_key").isin(oversized_keys))
    split_df = with_global_row_number(
        split_df, ["text_key", "doc_id"], "piece", scratch=scratch
    )
    return unsplit_df.unionByName(
        split_df.withColumn("piece", (F.col("piece") % n_shards).cast("int"))
    )


def _assign_groups_to_shards(
    groups_df: DataFrame, capacity: np.ndarray, n_shards: int, scratch: ScratchSpace
) -> DataFrame:
    """Add `shard`, packing the large groups (at most `3 * GROUPS_PER_SHARD * n_shards`) first."""
    max_share = F.greatest(
        *[F.col(name) / limit for name, limit in zip(_SIZE_COLUMNS, capacity.tolist())]
    )
    is_large = max_share * GROUPS_PER_SHARD >= 1
    unit_capacity = np.ones((n_shards, len(_SIZE_COLUMNS)))
    large_df = store(
        _pack_lanes(groups_df.filter(is_large), 1, capacity, unit_capacity, fill=False),
        scratch,
    )

    small_df = groups_df.filter(~is_large)
    n_partitions = small_df.count() // (GROUPS_PER_SHARD * n_shards) + 1
    free_space = np.maximum(
        unit_capacity - _compute_shard_loads(large_df, n_shards) / capacity, 1e-12
    )
    return large_df.unionByName(
        store(
            _pack_lanes(small_df, n_partitions, capacity, free_space, fill=True),
            scratch,
        )
    )


def _pack_lanes(
    groups_df: DataFrame,
    n_partitions: int,
    capacity: np.ndarray,
    free_space: np.ndarray,
    fill: bool,
) -> DataFrame:
    """Hash-partition the groups and pack each partition (`lane`) into `free_space` independently.

    If `fill` is set, `free_space` is scaled to match the partition's total size.
    """

    def pack_partition(partition: pa.Table) -> pa.Table:
        sizes = (
            np.column_stack([partition[name].to_numpy() for name in _SIZE_COLUMNS])
            / capacity
        )
        order = np.lexsort(
            [*[partition[key].to_numpy() for key in _GROUP_KEYS], -sizes.sum(axis=1)]
        )
        sizes = sizes[order]
        quota = (
            free_space / free_space.sum(axis=0) * sizes.sum(axis=0)
            if fill
            else free_space
        )
        # Permute the shards per partition so that ties do not always go to the same shard.
        shard_order = np.random.default_rng(partition["lane"][0].as_py()).permutation(
            len(free_space)
        )
        shard_ids = shard_order[pack_vectors(sizes, quota[shard_order])].astype(
            np.int32
        )
        return partition.take(order).append_column("shard", pa.array(shard_ids))

    keyed_df = groups_df.withColumn(
        "lane", F.pmod(F.xxhash64(*_GROUP_KEYS), F.lit(n_partitions))
    )
    return keyed_df.groupBy("lane").applyInArrow(
        pack_partition, f"{keyed_df.schema.toDDL()}, shard int"
    )


def _compute_shard_loads(group_shards_df: DataFrame, n_shards: int) -> np.ndarray:
    """Return the total bytes, tokens and rows assigned to each shard."""
    loads = np.zeros((n_shards, len(_SIZE_COLUMNS)), np.int64)
    for shard, *sizes in group_shards_df.groupBy("shard").sum(*_SIZE_COLUMNS).collect():
        loads[shard] = sizes
    return loads
