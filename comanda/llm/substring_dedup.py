"""Substring deduplication across a corpus, using Rabin-Karp hashes of word windows.

A corpus has about as many windows as words, so shuffling them dominates the cost. Each task first
marks duplicates within each slice of its texts, leaving at most one unmarked occurrence per slice
of even the most frequent passage. The remaining windows are packed into blocks (about ten bytes
per window) and shuffled to buckets of bounded size, where all but the earliest are reported.

A large corpus has more buckets than a slice has windows, which would make packing ineffective. The
shuffle is then split into hops, as in a radix sort: each hop narrows a window's bucket range and
sends it to an intermediate bucket in that range. Every intermediate bucket marks its own
duplicates, so a frequent passage is deduplicated incrementally instead of skewing one bucket.

Two windows are considered equal if they have the same 64-bit hash and the same bucket, which comes
from a second, independent hash. Bucket size stays constant as the corpus grows, so the false match
probability per window stays near one in 10**13 for each hop.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import count, pairwise
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from comanda.llm.batches import slice_by_bytes, make_text_udf
from comanda.llm.frames import (
    join_as_struct,
    temp_column_name,
    store,
    compute_num_groups,
)
from comanda.llm.words import (
    Words,
    is_duplicated,
    rolling_hashes,
    find_run_starts,
    word_hashes,
)

WINDOW_WORDS = 20
TEXT_BYTES_PER_BUCKET = 6 << 20

# Maximum fan-out of a shuffle hop. One hop handles 48 GB of text, and two hops handle 384 TB.
MAX_FAN_OUT = 8192

_SLICE_BYTES = 4 << 20
_LAST_ID = (1 << 63) - 1
_WINDOW_BLOCK_TYPE = pa.struct(
    {
        "bucket": pa.int64(),
        "windows": pa.int64(),
        "hashes": pa.binary(),
        "routes": pa.binary(),
        "places": pa.binary(),
    }
)


class _Windows(NamedTuple):
    """Windows and their positions (`places`: rank, tie, start). A duplicate's hash is unused."""

    hashes: np.ndarray
    places: np.ndarray
    is_repeat: np.ndarray


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, max_fan_out: int = MAX_FAN_OUT
) -> DataFrame:
    """Remove from `text` every word covered by a word window that also occurs earlier.

    Earlier means a smaller `doc_id`, or a smaller offset in the same text; windows are compared on
    the original input. Words are split on ASCII whitespace, and the remaining text keeps its
    layout. Adds `n_words`, `n_removed` and `removed`, the merged word intervals (`start`,
    exclusive `end`).

    All rows are preserved, and null text stays null. Null ids sort last. Rows with the same id are
    ordered by a hash of their text, and identical rows count as one document with the same result.
    `max_fan_out` controls the number of shuffles and does not affect the result.
    """
    if window < 1 or max_fan_out < 2:
        raise ValueError(
            "a window needs at least one word, and a hop at least two ways"
        )
    intervals_col = temp_column_name()
    deduped_col = temp_column_name()
    num_rows, num_ids, total_bytes = docs.agg(
        F.count("*"), F.count_distinct("doc_id"), F.sum(F.octet_length("text"))
    ).first()
    # If ids are unique, a constant tie-breaker gives the same order and adds no shuffle bytes.
    sort_keys = {
        "rank": F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_LAST_ID)),
        "tie": (
            F.lit(0).cast("bigint")
            if num_ids == num_rows
            else F.xxhash64("doc_id", "text")
        ),
    }
    texts = docs.select(*[key.alias(name) for name, key in sort_keys.items()], "text")
    buckets = compute_num_groups(docs, total_bytes or 0, TEXT_BYTES_PER_BUCKET)
    intervals = store(
        _find_removal_intervals(texts, window, *plan_hops(buckets, max_fan_out))
    )

    removed = F.coalesce(F.col(intervals_col)["removed"], F.array())
    removal_udf = make_text_udf(_remove_intervals, "n_words bigint, text string")
    output_columns = {
        "text": F.coalesce(F.col(deduped_col)["text"], F.col("text")),
        "n_words": F.col(deduped_col)["n_words"],
        "n_removed": F.aggregate(
            removed,
            F.lit(0).cast("bigint"),
            lambda acc, span: acc + span["end"] - span["start"],
        ),
        "removed": removed,
    }
    joined = join_as_struct(docs, intervals_col, intervals, sort_keys).withColumn(
        deduped_col, removal_udf(F.col("text"), removed)
    )
    return joined.withColumns(output_columns).drop(intervals_col, deduped_col)


def plan_hops(buckets: int, max_fan_out: int = MAX_FAN_OUT) -> tuple[int, int]:
    """Return the minimum number of hops to address `buckets` buckets, and the fan-out per hop."""
    hops = next(n for n in count(1) if max_fan_out**n >= buckets)
    return hops, min(math.ceil(buckets ** (1 / hops)), max_fan_out)


def _find_removal_intervals(
    texts: DataFrame, window: int, hops: int, fan_out: int
) -> DataFrame:
    """Return the `removed` intervals of each document that has duplicate windows.

    Sorting ensures that the first occurrence in a slice is the earliest, and that a retried task
    produces the same slices.
    """
    first_hop, *later_hops = pairwise(
        fan_out**remaining for remaining in range(hops, -1, -1)
    )
    sorted_texts = texts.sortWithinPartitions("rank", "tie")
    blocks = sorted_texts.mapInArrow(
        partial(_partition_windows, window, *first_hop),
        from_arrow_type(_WINDOW_BLOCK_TYPE),
    )
    for reach, next_reach in later_hops:
        blocks = _shuffle_hop(blocks, reach, next_reach)
    return (
        blocks.groupBy("bucket")
        .applyInArrow(
            _find_duplicate_positions, "rank bigint, tie bigint, start bigint"
        )
        .groupBy("rank", "tie")
        .agg(F.sort_array(F.collect_set("start")).alias("starts"))
        .select("rank", "tie", _merge_windows(F.col("starts"), window).alias("removed"))
    )


def _shuffle_hop(blocks: DataFrame, reach: int, next_reach: int) -> DataFrame:
    """Repartition windows from ranges of `reach` buckets into ranges of `next_reach` buckets."""

    def repartition_bucket(bucket: pa.Table) -> pa.Table:
        windows, routes = _unpack_and_mark_duplicates(bucket)
        routes = np.frombuffer(routes, np.min_scalar_type(reach)).astype(np.int64)
        bucket_id = bucket["bucket"][0].as_py()
        targets = (
            bucket_id
            - bucket_id % reach
            + np.pad(routes, (0, len(windows.hashes) - len(routes)))
        )
        next_blocks = _pack_window_blocks(
            windows, np.where(windows.is_repeat, bucket_id, targets), next_reach
        )
        return pa.Table.from_struct_array(pa.array(next_blocks, _WINDOW_BLOCK_TYPE))

    return blocks.groupBy("bucket").applyInArrow(
        repartition_bucket, from_arrow_type(_WINDOW_BLOCK_TYPE)
    )


def _merge_windows(starts: Column, window: int) -> Column:
    """Merge overlapping or adjacent windows into intervals. `starts` must be ascending."""
    first_starts = F.filter(
        starts,
        lambda start, i: F.nvl(start - F.get(starts, i - 1) > window, F.lit(True)),
    )
    last_starts = F.filter(
        starts,
        lambda start, i: F.nvl(F.get(starts, i + 1) - start > window, F.lit(True)),
    )
    ends = F.transform(last_starts, lambda start: start + window)
    return F.arrays_zip(first_starts.alias("start"), ends.alias("end"))


def _partition_windows(
    window: int, buckets: int, reach: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        distinct_indices = find_run_starts(
            batch["rank"].to_numpy(), batch["tie"].to_numpy()
        )
        docs = (
            batch.take(distinct_indices)
            if len(distinct_indices) < len(batch)
            else batch
        )
        for row_slice in slice_by_bytes(docs["text"], _SLICE_BYTES):
            windows, partition_keys = _extract_windows(docs[row_slice], window)
            blocks = pa.array(
                _pack_window_blocks(windows, partition_keys % buckets, reach),
                _WINDOW_BLOCK_TYPE,
            )
            yield pa.RecordBatch.from_struct_array(blocks)


def _extract_windows(docs: pa.RecordBatch, window: int) -> tuple[_Windows, np.ndarray]:
    """Return a slice's windows and their partition keys. Duplicates are partitioned by document."""
    words = Words(docs["text"])
    codes, dictionary = words.encode()
    starts = words.window_starts(window)
    hashes, partition_keys = (
        rolling_hashes(h[codes], starts, window) for h in word_hashes(dictionary)
    )
    rows = words.rows[starts]
    ranks = docs["rank"].to_numpy()[rows]
    tie_breakers = docs["tie"].to_numpy()[rows]
    positions = np.stack([ranks, tie_breakers, starts - words.bounds[rows]])

    is_repeat = is_duplicated(hashes)
    dup_indices = np.flatnonzero(is_repeat)
    is_repeat[dup_indices[np.unique(hashes[dup_indices], return_index=True)[1]]] = False
    partition_keys = np.where(
        is_repeat, ranks ^ tie_breakers, (partition_keys >> 16).view(np.int64)
    )
    return _Windows(hashes, positions, is_repeat), partition_keys


def _pack_window_blocks(
    windows: _Windows, targets: np.ndarray, reach: int
) -> Iterator[tuple]:
    """Pack windows into blocks, grouped by the range of `reach` buckets containing their target.

    A checksum of each block's positions selects its bucket within the range, which balances load
    and is deterministic across task retries. Known duplicates can go to any bucket, so their
    hashes and routes are omitted.
    """
    block_ids = 2 * (targets // reach) + windows.is_repeat
    block_ids = block_ids.astype(np.min_scalar_type(block_ids.max(initial=0)))
    order = np.argsort(block_ids, kind="stable")
    route_type = np.min_scalar_type(reach)
    for start, end in pairwise([*find_run_starts(block_ids[order]), len(order)]):
        indices = order[start:end]
        hashes = None
        routes = None
        if not windows.is_repeat[indices[0]]:
            hashes = windows.hashes[indices].tobytes()
            routes = (
                (targets[indices] % reach).astype(route_type).tobytes()
                if reach > 1
                else None
            )
        positions = _compress_positions(windows.places.take(indices, axis=1))
        bucket_id = targets[indices[0]] // reach * reach + crc32(positions) % reach
        yield bucket_id, len(indices), hashes, routes, positions


def _unpack_and_mark_duplicates(bucket: pa.Table) -> tuple[_Windows, bytes]:
    """Unpack a bucket's windows and routes, marking all but the earliest per hash as duplicates.

    Windows with a hash come first. The output order is independent of the input order.
    """
    blocks = sorted(
        bucket.to_pylist(), key=lambda block: (block["hashes"] is None, block["places"])
    )
    positions = np.hstack(
        [_decompress_positions(block["places"], block["windows"]) for block in blocks]
    )
    hashes = np.frombuffer(
        b"".join(block["hashes"] or b"" for block in blocks), np.uint64
    )

    is_repeat = np.arange(positions.shape[1]) >= len(hashes)
    dup_indices = np.flatnonzero(is_duplicated(hashes))
    dup_indices = dup_indices[
        np.lexsort([*positions[::-1, dup_indices], hashes[dup_indices]])
    ]
    run_starts = find_run_starts(hashes[dup_indices])
    earliest = np.repeat(
        dup_indices[run_starts], np.diff(run_starts, append=len(dup_indices))
    )
    is_repeat[dup_indices] = (positions[:, dup_indices] != positions[:, earliest]).any(
        axis=0
    )
    windows = _Windows(
        np.pad(hashes, (0, len(is_repeat) - len(hashes))), positions, is_repeat
    )
    return windows, b"".join(block["routes"] or b"" for block in blocks)


def _find_duplicate_positions(bucket: pa.Table) -> pa.Table:
    """Return the positions of a bucket's windows, excluding the earliest for each hash."""
    windows, _ = _unpack_and_mark_duplicates(bucket)
    dup_positions = windows.places.compress(windows.is_repeat, axis=1)
    return pa.table(list(dup_positions), ["rank", "tie", "start"])


def _compress_positions(positions: np.ndarray) -> bytes:
    """Compress rows of slowly changing integers with delta encoding, byte shuffling and zstd."""
    deltas = np.ascontiguousarray(np.diff(positions, prepend=0))
    return pa.compress(
        deltas.view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True
    )


def _decompress_positions(compressed: bytes, num_windows: int) -> np.ndarray:
    byte_planes = np.frombuffer(
        pa.decompress(compressed, 3 * 8 * num_windows, "zstd"), np.uint8
    )
    deltas = np.ascontiguousarray(byte_planes.reshape(8, -1).T).view(np.int64)
    return np.cumsum(deltas.reshape(3, num_windows), axis=1)


def _remove_intervals(
    texts: pa.Array, removed: pa.Array
) -> list[tuple[int, str | None]]:
    """Return each text's original word count and its remaining text (None if unchanged)."""
    words = Words(texts)
    spans = (
        [(span["start"], span["end"]) for span in row] for row in removed.to_pylist()
    )
    remaining_texts = (
        words.text_without(row, row_spans) if row_spans else None
        for row, row_spans in enumerate(spans)
    )
    return list(zip(words.counts, remaining_texts))
