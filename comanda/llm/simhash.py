"""Near-duplicate detection using SimHash and pivot-based pruning.

By the triangle inequality, the Hamming distance between two fingerprints is at least the difference
of their distances to any pivot. A pair is pruned as soon as that difference exceeds the threshold
for one pivot, and the exact distance is computed only for the remaining candidates.

To avoid building one distance table for the whole corpus, fingerprints are first assigned to
overlapping buckets. The bits are split into more bands than the maximum distance, so a close pair
matches on all unaffected bands and shares a bucket. No step introduces false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from comanda.llm.batches import flatten_bytes, lengths_to_offsets, make_text_udf
from comanda.llm.frames import (
    join_as_struct,
    temp_column_name,
    store,
    compute_num_groups,
)
from comanda.llm.words import Words, find_run_starts
from comanda.operators.components import connected_components
from comanda.storage.scratch import ScratchSpace

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SHINGLE_SEED = 42
PIVOTS = 32

# Target maximum fingerprints per bucket. Buckets larger than TILE_ROWS are split into tiles.
BUCKET_ROWS = 128
TILE_ROWS = 4096

_TABLE_ROWS = 200_000
_PAIR_BATCH_SIZE = 1 << 19
_BUCKET_KEYS = ["mask", "bits"]


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash: the bits set in more than half of the shingles' XXH64 hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. Text shorter than `shingle_words` forms
    a single shingle. Null text and text without words have a fingerprint of zero.
    """
    return make_text_udf(partial(_compute_fingerprints, shingle_words), "bigint")(text)


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within `max_distance` bits.

    For each row, returns `doc_id`, `text_key` (the text hash), `fingerprint`, `component_id` (the
    group's smallest id) and `is_first`, which flags the group's first document by id, then text
    hash. Null ids sort last. Duplicate rows get identical results, and texts without words are
    linked like any others.
    """
    fingerprint = simhash(F.col("text"), shingle_words).alias("fingerprint")
    hashed_df = store(
        docs.select("doc_id", F.xxhash64("text").alias("text_key"), fingerprint)
    )
    sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    with ScratchSpace(docs.sparkSession) as scratch:
        distinct_df = store(
            hashed_df.groupBy("fingerprint").agg(F.min(sort_key).alias("first")),
            scratch,
        )
        edges_df = link_fingerprints(
            distinct_df.select("fingerprint"), max_distance, scratch=scratch
        )
        components_df = store(
            _with_roots(distinct_df, connected_components(edges_df, scratch)), scratch
        )
        canonical_df = store(
            components_df.groupBy("root").agg(F.min("first").alias("first")), scratch
        )
        groups_df = store(
            components_df.drop("first").join(canonical_df, "root").drop("root")
        )
    return hashed_df.join(groups_df, "fingerprint").select(
        *hashed_df.columns,
        F.col("first.doc_id").alias("component_id"),
        sort_key.eqNullSafe(F.col("first")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the first row of each group found by `group_near_duplicates`.

    Ties on id and text are broken arbitrarily. Only tied rows go through `dropDuplicates`.
    """
    hash_col = temp_column_name()
    struct_col = temp_column_name()
    groups_df = group_near_duplicates(docs, shingle_words, max_distance)
    canonical_df = store(
        groups_df.filter("is_first").groupBy("doc_id", "text_key").count()
    )
    keyed_df = docs.withColumn(hash_col, F.xxhash64("text"))
    join_keys = {"doc_id": F.col("doc_id"), "text_key": F.col(hash_col)}
    deduped_df = join_as_struct(
        keyed_df,
        struct_col,
        canonical_df.filter(F.col("count") == 1),
        join_keys,
        "left_semi",
    )
    tied_keys_df = canonical_df.filter(F.col("count") > 1)
    if not tied_keys_df.isEmpty():
        duplicates_df = join_as_struct(
            keyed_df, struct_col, store(tied_keys_df), join_keys, "left_semi"
        )
        deduped_df = deduped_df.union(
            duplicates_df.dropDuplicates(["doc_id", hash_col])
        )
    return deduped_df.drop(hash_col)


def link_fingerprints(
    fingerprints_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_rows: int = TILE_ROWS,
    scratch: ScratchSpace | None = None,
) -> DataFrame:
    """Return edges (`node`, `root`) connecting distinct fingerprints within `max_distance` bits.

    Oversized buckets are split into tiles, which are first searched independently. Each mask tiles
    differently, so this pass connects most of a dense near-duplicate cluster in linear time. Only
    fingerprints outside a bucket's largest component are then compared against other tiles. Each
    task returns a spanning forest, so dense groups produce no more edges than rows.
    """
    n_fingerprints = fingerprints_df.count()
    masks = choose_band_masks(n_fingerprints, max_distance)
    buckets_df = fingerprints_df.withColumn(
        "mask", F.explode(F.lit(masks).cast("array<bigint>"))
    )
    buckets_df = buckets_df.withColumn(
        "bits", F.col("fingerprint").bitwiseAND(F.col("mask"))
    )
    tile_counts_df = buckets_df.groupBy(*_BUCKET_KEYS).agg(
        F.ceil(F.count("*") / tile_rows).alias("tiles")
    )
    oversized_df = store(tile_counts_df.filter(F.col("tiles") > 1), scratch)

    tile = F.pmod(F.xxhash64("fingerprint", "mask"), F.coalesce("tiles", F.lit(1)))
    tiled_df = buckets_df.join(oversized_df, _BUCKET_KEYS, "left").select(
        "fingerprint",
        F.xxhash64(*_BUCKET_KEYS, tile).alias("cell"),
        F.lit(True).alias("seeks"),
    )
    edges_df = _search_buckets(tiled_df, n_fingerprints * len(masks), max_distance)
    if oversized_df.isEmpty():
        return edges_df

    roots_df = connected_components(edges_df, scratch)
    members_df = store(
        _with_roots(buckets_df.join(oversized_df, _BUCKET_KEYS, "left_semi"), roots_df),
        scratch,
    )
    tile_pairs_df = build_tile_pairs(members_df, tile_rows, scratch)
    return roots_df.unionByName(
        _search_buckets(tile_pairs_df, tile_pairs_df.count(), max_distance)
    )


def build_tile_pairs(
    members_df: DataFrame, tile_rows: int, scratch: ScratchSpace | None = None
) -> DataFrame:
    """Pair the tiles of each bucket (`mask`, `bits`), skipping pairs within its largest component.

    Rows with the most frequent `root` go into the `inner` tiles and all others into the `outer`
    tiles. Each outer tile is paired with every tile in a new bucket (`cell`), with `seeks` flagging
    the probe side. Inner tiles are already connected, so they are never paired with each other.
    """
    largest = F.max(F.struct("count", "root"))
    tiling_df = members_df.groupBy(*_BUCKET_KEYS, "root").count().groupBy(*_BUCKET_KEYS)
    tiling_df = tiling_df.agg(
        largest["root"].alias("crowd"),
        F.ceil(largest["count"] / tile_rows).alias("inner"),
        F.ceil((F.sum("count") - largest["count"]) / tile_rows).alias("outer"),
    )
    n_inner, n_outer, own_tile, other_tile = map(
        F.col, ("inner", "outer", "tile", "other")
    )
    in_largest = F.col("root") == F.col("crowd")
    row_hash = F.xxhash64("fingerprint")
    tile = F.when(in_largest, n_outer + F.pmod(row_hash, n_inner)).otherwise(
        F.pmod(row_hash, n_outer)
    )
    n_paired_tiles = F.when(in_largest, n_outer).otherwise(n_outer + n_inner)
    pair_key = F.xxhash64(
        *_BUCKET_KEYS, F.least(own_tile, other_tile), F.greatest(own_tile, other_tile)
    )
    return (
        members_df.join(store(tiling_df.filter(n_outer > 0), scratch), _BUCKET_KEYS)
        .withColumn("tile", tile)
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_paired_tiles - 1)))
        .select(
            "fingerprint",
            pair_key.alias("cell"),
            (own_tile <= other_tile).alias("seeks"),
        )
    )


def choose_band_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Return bitmasks such that any two fingerprints within `max_distance` match on at least one.

    More bands mean more masks but smaller buckets. Uses the fewest bands that keep buckets small.
    """
    if not 0 <= max_distance < 32:
        raise ValueError("the distance must be between 0 and 31 bits")
    n_bands = max_distance + 1
    while n_fingerprints > BUCKET_ROWS * 2 ** (64 * (n_bands - max_distance) / n_bands):
        n_bands += 1
    band_masks = [
        sum(1 << bit for bit in range(band, 64, n_bands)) for band in range(n_bands)
    ]
    masks = [sum(subset) for subset in combinations(band_masks, n_bands - max_distance)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _compute_fingerprints(width: int, texts: pa.Array) -> np.ndarray:
    words = Words(pc.ascii_lower(texts))
    space = pa.scalar(b" ", pa.large_binary())
    empty = pa.scalar(b"", pa.large_binary())
    buffer, offsets = flatten_bytes(
        pc.binary_join_element_wise(words.values(), space, empty)
    )
    majority = np.zeros((len(texts), 64), bool)
    for row in np.flatnonzero(words.counts):
        word_offsets = offsets[words.bounds[row] : words.bounds[row + 1] + 1]
        spans = zip(
            word_offsets.tolist(),
            (word_offsets[min(width, len(word_offsets) - 1) :] - 1).tolist(),
        )
        hashes = np.array(
            [xxh64_intdigest(buffer[start:end], SHINGLE_SEED) for start, end in spans],
            "<u8",
        )
        bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
        majority[row] = bits.sum(axis=0, dtype=np.uint32) > len(hashes) // 2
    return np.packbits(majority).view("<i8")


def _with_roots(df: DataFrame, roots_df: DataFrame) -> DataFrame:
    """Add each fingerprint's component `root`, which is itself if no smaller one is connected."""
    joined_df = df.join(
        roots_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return joined_df.withColumn("root", F.coalesce("root", "fingerprint"))


def _search_buckets(buckets_df: DataFrame, n_rows: int, max_distance: int) -> DataFrame:
    """Link each probe fingerprint (`seeks`) to all near duplicates in its bucket (`cell`)."""

    def find_edges(table: pa.Table) -> pa.Table:
        return _find_spanning_links(table, max_distance)

    group_id = F.pmod(
        "cell", F.lit(compute_num_groups(buckets_df, n_rows, _TABLE_ROWS))
    )
    grouped = buckets_df.withColumn("table", group_id).groupBy("table")
    return grouped.applyInArrow(find_edges, "node bigint, root bigint")


def _find_spanning_links(table: pa.Table, max_distance: int) -> pa.Table:
    """Return a spanning forest of the near-duplicate fingerprints in `table`.

    Pairs already connected or pruned by a pivot are skipped before the exact distance check.
    """
    pivots = np.random.default_rng(0).integers(1 << 64, size=PIVOTS, dtype=np.uint64)
    buckets = table["cell"].to_numpy()
    is_probe = table["seeks"].to_numpy()
    fingerprints = table["fingerprint"].to_numpy().view(np.uint64)
    order = np.lexsort([np.bitwise_count(fingerprints ^ pivots[0]), buckets])
    fingerprints = fingerprints[order]
    first_dists, *other_dists = (
        np.bitwise_count(fingerprints ^ pivot).view(np.int8) for pivot in pivots
    )

    nodes, node_of_row = np.unique(fingerprints.view(np.int64), return_inverse=True)
    roots = np.arange(len(nodes))
    for left, right in _iter_candidate_pairs(
        buckets[order], first_dists, is_probe[order], max_distance
    ):
        root_of_row = roots[node_of_row]
        disconnected = np.flatnonzero(root_of_row[left] != root_of_row[right])
        left = left[disconnected]
        right = right[disconnected]
        for dists in other_dists:
            candidates = np.flatnonzero(
                np.abs(dists[left] - dists[right]) <= max_distance
            )
            left, right = left[candidates], right[candidates]
        is_match = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
        )
        roots = _merge_components(
            roots, node_of_row[left[is_match]], node_of_row[right[is_match]]
        )
    has_parent = roots != np.arange(len(nodes))
    return pa.table({"node": nodes[has_parent], "root": nodes[roots[has_parent]]})


def _iter_candidate_pairs(
    buckets: np.ndarray,
    pivot_dists: np.ndarray,
    is_probe: np.ndarray,
    max_distance: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of same-bucket (probe, candidate) pairs that pass the first pivot.

    Rows must be sorted by bucket and distance to the first pivot, so each row's candidates form a
    contiguous range. If all rows are probes, each only needs to be paired with later rows.
    """
    bucket_starts = find_run_starts(buckets)
    n_rows = len(buckets)
    sort_keys = (
        128 * np.repeat(bucket_starts, np.diff(bucket_starts, append=n_rows))
        + pivot_dists
    )
    range_starts = (
        np.arange(1, n_rows + 1)
        if is_probe.all()
        else sort_keys.searchsorted(sort_keys - max_distance)
    )
    pair_counts = (
        sort_keys.searchsorted(sort_keys + max_distance, "right") - range_starts
    ) * is_probe
    pair_offsets = lengths_to_offsets(pair_counts)
    for start, end in pairwise(
        [*find_run_starts(pair_offsets[:-1] // _PAIR_BATCH_SIZE), n_rows]
    ):
        left = np.repeat(np.arange(start, end), pair_counts[start:end])
        shift = np.repeat(
            range_starts[start:end] - pair_offsets[start:end], pair_counts[start:end]
        )
        yield left, np.arange(pair_offsets[start], pair_offsets[end]) + shift


def _merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge components along the given edges and map each node to its smallest connected node."""
    while (disconnected := roots[left] != roots[right]).any():
        left = roots[left[disconnected]]
        right = roots[right[disconnected]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
