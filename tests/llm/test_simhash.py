"""Tests that SimHash fingerprints are exact and the pivot search finds all near-duplicates."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from comanda.llm.queries import simhash_groups
from comanda.llm.simhash import (
    choose_band_masks,
    drop_near_duplicates,
    link_fingerprints,
    simhash,
    build_tile_pairs,
)
from comanda.operators.components import connected_components
from tests.llm import brute_force
from tests.llm.corpora import (
    create_df,
    generate_prose,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows


def random_bit_mask(rng: random.Random, num_bits: int, among: int = 64) -> int:
    return sum(1 << bit for bit in rng.sample(range(among), num_bits))


def test_simhash_groups_matches_brute_force(spark, corpus):
    docs = read_stored_rows(corpus, "documents", "doc_id", "text")
    fingerprints = [(doc_id, brute_force.fingerprint(text)) for doc_id, text in docs]
    expected = []
    for group in brute_force.find_near_duplicate_groups(fp for _, fp in fingerprints):
        members = [(doc_id, fp) for doc_id, fp in fingerprints if fp in group]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        expected += [(doc_id, f"{fp:016x}", min_doc_id) for doc_id, fp in members]
    assert_rows(simhash_groups(spark, corpus), expected)


def test_single_shingle_simhash_matches_xxhash64(spark):
    docs_df = create_df(spark, [(1, "ONE\t Éa  three")])
    actual, expected = docs_df.select(
        simhash(F.col("text")), F.xxhash64(F.lit("one Éa three"))
    ).first()
    assert actual == expected


@pytest.mark.parametrize(
    ("max_distance", "tile_rows"), [(4, 4096), (4, 20), (2, 20), (0, 20)]
)
def test_components_match_brute_force_for_chains_and_skewed_buckets(
    spark, max_distance, tile_rows
):
    rng = random.Random(3)
    cluster_center, fingerprints = rng.getrandbits(64), [0]
    for _ in range(600):
        fingerprints.append(
            fingerprints[-1] ^ random_bit_mask(rng, rng.choice([1, 2, 3, 4, 4, 5]))
        )
    fingerprints += [
        cluster_center ^ random_bit_mask(rng, rng.randrange(9), among=28)
        for _ in range(900)
    ]

    signed_rows = [(fp - (fp >> 63 << 64),) for fp in set(fingerprints)]
    fingerprints_df = spark.createDataFrame(signed_rows, "fingerprint bigint")
    groups = defaultdict(set)
    for row in connected_components(
        link_fingerprints(fingerprints_df, max_distance, tile_rows)
    ).collect():
        groups[row.root] |= {fp % (1 << 64) for fp in row}
    expected = {
        group
        for group in brute_force.find_near_duplicate_groups(fingerprints, max_distance)
        if len(group) > 1
    }
    assert set(map(frozenset, groups.values())) == expected


def test_tile_pairs_cover_cross_component_pairs_and_skip_same_component_tiles(spark):
    members_df = spark.range(4000).selectExpr(
        "id AS fingerprint",
        "1L AS mask",
        "id % 2 AS bits",
        "if(id IN (1, 3), id, -1) AS root",
    )
    paired_rows = build_tile_pairs(members_df, tile_rows=20).collect()
    assert len(paired_rows) < 1.2 * 2000

    candidates = defaultdict(set)
    for probe in (row for row in paired_rows if row.seeks):
        candidates[probe.fingerprint] |= {
            row.fingerprint for row in paired_rows if row.cell == probe.cell
        }
    assert candidates == dict.fromkeys((1, 3), set(range(1, 4000, 2)))


def test_band_masks_scale_with_corpus_size_without_false_negatives():
    rng = random.Random(4)
    for num_fingerprints, expected_count in (10**5, 5), (10**8, 15), (10**10, 35):
        masks = choose_band_masks(num_fingerprints, 4)
        assert len(masks) == expected_count
        bit_diffs = [random_bit_mask(rng, 4) for _ in range(2000)]
        assert all(any(not mask & diff for mask in masks) for diff in bit_diffs)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = generate_prose(1, 3000)
    rows = [
        (5, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (None, text),
        (3, generate_prose(2)),
    ]
    rows += [(9, None), (8, " "), (None, generate_prose(3)), (None, generate_prose(3))]
    docs_df = with_conflicting_columns(create_df(spark, rows))
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    actual = sorted(((row.doc_id, row.text) for row in deduped_df.collect()), key=str)
    assert actual == sorted([rows[1], rows[4], rows[6], rows[7]], key=str)
