"""Tests for maximal scoring segments, toxic passage offsets and held-out accuracy."""

from __future__ import annotations

from itertools import combinations
from zlib import crc32

import pytest
from hypothesis import given
from hypothesis import strategies as st

from comanda.llm.queries import toxicity_scores
from comanda.llm.toxicity import fit_toxicity_model, find_maximal_segments
from tests.llm.corpora import (
    create_df,
    generate_prose,
    read_stored_rows,
    with_conflicting_columns,
    insert_insults,
)


def find_max_scoring_segments(scores: list[int], low: int, high: int) -> list[tuple]:
    """Select the highest-scoring segment (shortest on ties), then recurse on both sides."""
    spans = combinations(range(low, high + 1), 2)
    scored_spans = [
        (sum(scores[start:end]), start - end, start, end) for start, end in spans
    ]
    total, _, start, end = max(scored_spans, default=(0, 0, 0, 0))
    if total <= 0:
        return []
    return [
        *find_max_scoring_segments(scores, low, start),
        (start, end - 1, total),
        *find_max_scoring_segments(scores, end, high),
    ]


@given(st.lists(st.sampled_from([-2, -2, -2, 1, 2, 3, 7]), max_size=40))
def test_find_maximal_segments_matches_brute_force(scores):
    positions = [i for i, score in enumerate(scores) if score > 0]
    actual = find_maximal_segments(positions, [scores[i] for i in positions], -2)
    assert actual == find_max_scoring_segments(scores, 0, len(scores))


@pytest.fixture(scope="module")
def model(spark):
    docs = [
        (n, generate_prose(n) if n % 5 else insert_insults(generate_prose(n), n))
        for n in range(300)
    ]
    near_duplicates = [
        (n, f"{insert_insults(generate_prose(0), 0)} harmless {n}")
        for n in range(300, 600, 5)
    ]
    labels = [(n, None, int(n % 5 == 0)) for n in range(600)]
    docs = with_conflicting_columns(create_df(spark, docs + near_duplicates))
    return fit_toxicity_model(docs, create_df(spark, labels, "labels"))


def test_locates_all_toxic_passages_in_long_text(spark, model):
    # The insults are made up for the test.
    passages = ["Snurfle, you blorptag zwibbler", "GRÜNKSCHAFT of a snurfle blorptags"]
    text = f"😀 {generate_prose(1, 9000)} {passages[0]}! {generate_prose(2, 200_000)} {passages[1]}"
    docs_df = with_conflicting_columns(
        create_df(spark, [(1, text), (2, generate_prose(3, 200_000))])
    )
    toxic_row, clean_row = model.score(docs_df).orderBy("doc_id").collect()
    assert [
        text[passage.start : passage.end] for passage in toxic_row.passages
    ] == passages
    assert toxic_row.score > 0.5 > clean_row.score and not clean_row.passages
    assert list(toxic_row.asDict()) == docs_df.columns


def test_passage_p_value_increases_with_text_length(spark, model):
    texts = [
        None,
        "",
        *[
            f"snurfle zwibbler {generate_prose(1, num_words)}"
            for num_words in (20, 2000)
        ],
    ]
    null_row, empty_row, short_row, long_row = (
        model.score(create_df(spark, enumerate(texts))).sort("doc_id").collect()
    )
    assert null_row.score == empty_row.score < long_row.score < short_row.score
    assert long_row.passages[0].p_value / short_row.passages[
        0
    ].p_value == pytest.approx(91, rel=0.01)


def test_lexicon_excludes_benign_terms_from_near_duplicates(model):
    assert "snurfle" in model.lexicon.terms and "harmless" not in model.lexicon.terms
    assert model.lexicon.other < 0


def test_scores_every_row_and_meets_held_out_recall_threshold(spark, corpus):
    rows = toxicity_scores(spark, corpus).collect()
    assert len(rows) == len(read_stored_rows(corpus, "documents", "doc_id"))
    for doc_id, held_out, score, predicted, _ in rows:
        assert held_out == (doc_id is not None and crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.5)
    labels = dict(read_stored_rows(corpus, "labels", "doc_id", "toxic"))
    for label in (0, 1) if len(labels) > 100 else ():
        correct = [
            r.predicted == label
            for r in rows
            if r.held_out and labels.get(r.doc_id) == label
        ]
        assert sum(correct) >= 0.8 * len(correct) > 0
