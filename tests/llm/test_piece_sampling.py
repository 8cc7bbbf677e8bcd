"""Test that sampled segmentations are distinct, lossless, and follow the lattice distribution."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from comanda.llm.piece_sampling import SAMPLES, decode_pieces, sample_segmentations
from comanda.llm.queries import PIECE_MODEL, load_vocabulary, sampled_segmentations
from tests.llm.corpora import (
    create_df,
    generate_prose,
    read_stored_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def processor():
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    )


def enumerate_segmentations(
    text, processor, vocabulary, sharpness
) -> dict[tuple, float]:
    """Map every possible segmentation of the text to its probability."""

    @cache
    def segment(suffix: str) -> list[tuple]:
        if not suffix:
            return [()]
        pieces = [
            (processor.piece_to_id(suffix[:n]), n) for n in range(1, len(suffix) + 1)
        ]
        special_ids = (processor.unk_id(), processor.bos_id(), processor.eos_id())
        edges = [
            ((piece_id,), n) for piece_id, n in pieces if piece_id not in special_ids
        ]
        if pieces[0][0] == processor.unk_id():
            utf8_bytes = suffix[0].encode()
            edges.append(
                (
                    tuple(
                        processor.piece_to_id(f"<0x{byte:02X}>") for byte in utf8_bytes
                    ),
                    1,
                )
            )
        return [head + tail for head, n in edges for tail in segment(suffix[n:])]

    paths = segment(f" {text}".replace(" ", "▁"))
    weights = [
        math.exp(sharpness * vocabulary.log_probs[list(path)].sum()) for path in paths
    ]
    return {path: weight / sum(weights) for path, weight in zip(paths, weights)}


def test_samples_are_distinct_and_decode_with_sentencepiece(spark, corpus, processor):
    docs = read_stored_rows(corpus, "documents", "doc_id", "text")
    samples_by_doc = defaultdict(list)
    for row in sampled_segmentations(spark, corpus).toArrow().to_pylist():
        assert (
            row["lossless"]
            and row["log_prob"] <= 0
            and -math.inf < row["log_inclusion"] <= 0
        )
        samples_by_doc[row["doc_id"]].append(tuple(row["piece_ids"]))
    assert samples_by_doc.keys() == {doc_id for doc_id, _ in docs}
    for (doc_id, text), n_copies in Counter(docs).items():
        distinct_samples = set(samples_by_doc[doc_id])
        assert len(samples_by_doc[doc_id]) == n_copies * len(distinct_samples)
        assert len(distinct_samples) == SAMPLES or len(text or "") < 10
        assert {processor.decode(list(ids)) or "" for ids in distinct_samples} == {
            text or ""
        }


def test_returns_all_segmentations_when_sample_size_exceeds_total(
    spark, vocabulary, processor
):
    texts = ["the end", "a  é\n🦩", "<s>"]
    rows = sample_segmentations(
        create_df(spark, enumerate(texts)), vocabulary, samples=200
    ).collect()
    for doc_id, text in enumerate(texts):
        doc_rows = [row for row in rows if row.doc_id == doc_id]
        expected_probs = enumerate_segmentations(text, processor, vocabulary, 0.5)
        assert {
            tuple(row.piece_ids): math.exp(row.log_prob) for row in doc_rows
        } == pytest.approx(expected_probs)
        assert [row.log_inclusion for row in doc_rows] == [0] * len(expected_probs)
        assert tuple(processor.encode(text)) in expected_probs


def test_samples_without_replacement_with_unbiased_weights(
    spark, vocabulary, processor
):
    text, trials = "on it", 12_000
    docs_df = spark.range(trials).select(
        F.col("id").alias("doc_id"), F.lit(text).alias("text")
    )
    rows = sample_segmentations(docs_df, vocabulary, sharpness=0.1).collect()
    observed_counts = Counter((row.sample_no, tuple(row.piece_ids)) for row in rows)
    weights = defaultdict(float)
    for row in rows:
        weights[tuple(row.piece_ids)] += math.exp(row.log_prob - row.log_inclusion)

    expected_probs = enumerate_segmentations(text, processor, vocabulary, 0.1)
    for path, first_draw_prob in expected_probs.items():
        second_draw_prob = sum(
            p * first_draw_prob / (1 - p)
            for other, p in expected_probs.items()
            if other != path
        )
        for sample_no, prob in enumerate([first_draw_prob, second_draw_prob]):
            assert abs(
                observed_counts[sample_no, path] - trials * prob
            ) < 4.5 * math.sqrt(trials * prob)
        assert abs(weights[path] - trials * first_draw_prob) < 4.5 * math.sqrt(
            trials * first_draw_prob
        )


def test_sampling_depends_on_key_and_seed_but_not_partitioning(spark, vocabulary):
    def collect_samples(docs_df, seed=0):
        return sorted(sample_segmentations(docs_df, vocabulary, seed=seed).collect())

    docs_df = create_df(spark, [(n, generate_prose(n // 2)) for n in range(12)])
    baseline = collect_samples(docs_df.coalesce(1))
    assert (
        baseline
        == collect_samples(with_conflicting_columns(docs_df).repartition(5))
        != collect_samples(docs_df, seed=1)
    )
    assert baseline[0].piece_ids != baseline[SAMPLES].piece_ids


def test_decoding_handles_special_null_and_invalid_ids(spark, vocabulary, processor):
    text = f" {generate_prose(1)}  🦩"
    id_lists = [
        [1, *processor.encode(text), 2],
        None,
        [],
        [None, -1, 10**6],
        [3 + 0xFF],
    ]
    ids_df = spark.createDataFrame(
        [(ids,) for ids in id_lists], "ids array<int>"
    ).coalesce(1)
    decoded = [
        row[0]
        for row in ids_df.select(decode_pieces(F.col("ids"), vocabulary)).collect()
    ]
    assert decoded == [text, None, "", "⁇  ⁇  ⁇ ", "\ufffd"]
