"""Tests that substring deduplication is exact regardless of input partitioning."""

from __future__ import annotations

import random

import pytest

from comanda.llm.queries import substring_dedup
from comanda.llm.substring_dedup import (
    MAX_FAN_OUT,
    TEXT_BYTES_PER_BUCKET,
    plan_hops,
    remove_repeated_passages,
)
from tests.llm import brute_force
from tests.llm.corpora import create_df, read_stored_rows, with_conflicting_columns
from tests.support import assert_rows, collect_rows


def test_substring_dedup_matches_brute_force(spark, corpus):
    docs = read_stored_rows(corpus, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            n_words,
            n_words - len(retained_words),
            brute_force.sha256(" ".join(retained_words)),
        )
        for doc_id, n_words, retained_words in brute_force.remove_repeated_spans(docs)
    ]
    assert_rows(substring_dedup(spark, corpus).drop("removed"), expected)


@pytest.mark.parametrize(
    ("partitions", "fan_out"), [(1, MAX_FAN_OUT), (7, MAX_FAN_OUT), (7, 6), (20, 3)]
)
def test_heavily_duplicated_input_matches_brute_force(spark, partitions, fan_out):
    rng = random.Random(5)
    ids = rng.sample(range(-500, 500), 150)
    docs = [(n, " ".join(rng.choices("abcd", k=rng.randrange(40)))) for n in ids]
    docs += docs[:20] * 3
    deduped_df = remove_repeated_passages(
        create_df(spark, docs).repartition(partitions), 6, fan_out
    )
    actual = [
        (row.doc_id, row.n_words, row.text.split()) for row in deduped_df.collect()
    ]
    assert sorted(actual) == sorted(brute_force.remove_repeated_spans(docs, 6))


def test_result_is_independent_of_shuffle_hop_count(spark, corpus):
    docs_df = spark.read.parquet(f"{corpus}/documents.parquet").repartition(5)
    single_hop_df, multi_hop_df = (
        remove_repeated_passages(docs_df, max_fan_out=fan_out).selectExpr(
            "doc_id", "to_json(removed)"
        )
        for fan_out in (MAX_FAN_OUT, 4)
    )
    assert_rows(multi_hop_df, collect_rows(single_hop_df))


@pytest.mark.parametrize(
    ("text_bytes", "expected"), [(10**7, 1), (30 * 10**9, 1), (10**14, 2)]
)
def test_plan_hops_covers_all_buckets_in_few_hops(text_bytes, expected):
    num_buckets = text_bytes // TEXT_BYTES_PER_BUCKET
    num_hops, fan_out = plan_hops(num_buckets)
    assert num_hops == expected and fan_out <= MAX_FAN_OUT
    assert num_buckets <= fan_out**num_hops <= 1.01 * num_buckets


def test_merges_adjacent_windows_and_preserves_remaining_whitespace(spark):
    rows = [(1, "a b c"), (2, "d e f"), (3, " x\n\na b c  d e f\ty\na b c"), (4, None)]
    docs_df = with_conflicting_columns(create_df(spark, rows))
    deduped_df = remove_repeated_passages(docs_df, window=3)
    first_row, _, third_row, null_row = deduped_df.orderBy("doc_id").collect()
    assert (first_row.text, third_row.text, null_row.text) == (
        "a b c",
        " x\n\ny\n",
        None,
    )
    assert (third_row.removed, third_row.n_removed, null_row.n_words) == (
        [(1, 7), (8, 11)],
        9,
        0,
    )
    assert deduped_df.columns == [*docs_df.columns, "n_removed"] and third_row.rank == {
        "rank": 1
    }


@pytest.mark.parametrize("doc_id", [1, None])
def test_keeps_one_occurrence_when_distinct_texts_share_doc_id(spark, doc_id):
    docs_df = create_df(spark, [(doc_id, f"a b c {n}") for n in range(9)]).repartition(
        3
    )
    deduped_df = remove_repeated_passages(docs_df, window=3)
    assert_rows(deduped_df.select("n_removed"), [(0,), *[(3,)] * 8])
