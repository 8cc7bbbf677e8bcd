"""Test exact matching of benchmark windows by the suffix automaton and removal of matched spans."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from comanda.llm.decontamination import OverlapLimits, decontaminate, find_overlap
from comanda.llm.queries import benchmark_overlap, read_table
from comanda.llm.suffix_automaton import SuffixAutomaton
from comanda.llm.window_filter import WindowFilter
from comanda.llm.words import Words
from tests.llm import brute_force
from tests.llm.corpora import (
    create_df,
    generate_prose,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, get_final_plan, collect_rows

TOKENS = st.integers(0, 2)
ITEMS = st.lists(
    st.tuples(st.lists(TOKENS, min_size=1, max_size=9), st.integers(1, 5)), max_size=5
)


@given(ITEMS, st.lists(TOKENS, max_size=40))
def test_automaton_matches_all_benchmark_windows(item_specs, stream):
    items = [
        (str(n), tokens, min(width, len(tokens)))
        for n, (tokens, width) in enumerate(item_specs)
    ]
    automaton = SuffixAutomaton(items)
    matches = [
        (end, label)
        for end, state, length in automaton.occurrences(stream)
        for label in automaton.windows[state][length]
    ]
    expected = [
        (start + width, label)
        for label, tokens, width in items
        for start, window in enumerate(brute_force.windows(stream, width))
        if window in brute_force.windows(tokens, width)
    ]
    assert sorted(matches) == sorted(expected)
    assert len(automaton.moves) <= 1 + 2 * sum(len(tokens) for tokens, _ in item_specs)


def test_benchmark_overlap_matches_brute_force(spark, corpus):
    docs = read_stored_rows(corpus, "documents", "doc_id", "text")
    items = read_stored_rows(corpus, "benchmark", "item_id", "text")
    expected = [
        (
            doc_id,
            n_words,
            len(positions),
            len(item_ids),
            brute_force.sha256(",".join(item_ids)),
            bool(positions),
        )
        for doc_id, n_words, positions, item_ids in brute_force.find_overlaps(
            docs, items
        )
    ]
    assert_rows(benchmark_overlap(spark, corpus).drop("spans"), expected)


@pytest.mark.parametrize("block_bytes", [100, 10_000])
def test_length_and_coverage_thresholds_apply_regardless_of_block_size(
    spark, block_bytes
):
    rng = random.Random(6)
    docs = [
        (n % 50, " ".join(rng.choices("abcdz", k=rng.randrange(60)))) for n in range(60)
    ] * 2
    items = [
        (n, " ".join(rng.choices("abcd", k=rng.randrange(3, 14)))) for n in range(15)
    ]
    limits = OverlapLimits(min_words=6, min_coverage=0.7, block_bytes=block_bytes)
    overlap_df = find_overlap(
        create_df(spark, docs), create_df(spark, items, "benchmark"), limits
    )
    actual = [
        (
            doc_id,
            overlap.n_words,
            [pos for span in overlap.spans for pos in range(*span)],
            overlap.item_ids,
        )
        for doc_id, overlap in overlap_df.select("doc_id", "overlap").collect()
    ]
    expected = brute_force.find_overlaps(docs, items, limits.window)
    assert sorted(actual) == sorted(
        (doc_id, n_words, sorted(positions), item_ids)
        for doc_id, n_words, positions, item_ids in expected
    )


@settings(deadline=None)
@given(
    *[st.lists(st.text("abc", max_size=12), max_size=6)] * 2, st.sampled_from([1, 4096])
)
def test_filter_has_no_false_negatives_and_is_exact_when_large(items, texts, size):
    def tokenize(rows: list[str]) -> Words:
        return Words(pa.array([" ".join(row) for row in rows], pa.string()))

    window_size_fn = OverlapLimits(min_words=4).window
    window_filter = WindowFilter(size)
    window_filter.add(tokenize(items), window_size_fn)
    ngrams = [
        item[start : start + 4]
        for item in items
        if item
        for start in range(max(len(item) - 3, 1))
    ]
    for text, passed in zip(texts, window_filter.passes(tokenize(texts)), strict=True):
        has_match = any(ngram in text for ngram in ngrams)
        assert passed == has_match or (passed and size == 1)


def test_multiple_blocks_match_single_block_with_two_corpus_scans(
    spark, awkward_folder
):
    docs_df, benchmark_df = (
        read_table(spark, awkward_folder, name) for name in ("documents", "benchmark")
    )
    benchmark_df = benchmark_df.union(
        create_df(
            spark, [(100 + n, generate_prose(n, 15)) for n in range(8)], "benchmark"
        )
    )
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    select_exprs = ["doc_id", "md5(to_json(overlap))"]
    single_block_df = find_overlap(docs_df, benchmark_df).selectExpr(*select_exprs)
    multi_block_df = find_overlap(
        docs_df.mapInArrow(count_rows, docs_df.schema),
        benchmark_df,
        OverlapLimits(block_bytes=200),
    )
    assert_rows(multi_block_df.selectExpr(*select_exprs), collect_rows(single_block_df))
    assert rows_read.value == 2 * docs_df.count()


def test_removes_spans_and_drops_benchmark_copies_without_shuffle(spark):
    rows = [
        (1, "Á b,\nWhat  IS it? c d"),
        (2, "so, what is it"),
        (3, " what is  that "),
        (4, None),
    ]
    docs_df = with_conflicting_columns(create_df(spark, rows))
    benchmark_df = with_conflicting_columns(
        create_df(spark, [(1, "What is it?")], "benchmark")
    )
    cleaned_df = decontaminate(docs_df, benchmark_df)
    assert cleaned_df.columns == docs_df.columns and "Exchange" not in get_final_plan(
        cleaned_df
    )
    assert_rows(cleaned_df.select("doc_id", "text"), [(1, "Á b,\nc d"), *rows[2:]])
