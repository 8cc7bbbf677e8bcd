"""Test that the pipeline's output tokens reflect every stage. The secret is synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from comanda.llm.piece_sampling import decode_pieces
from comanda.llm.queries import load_vocabulary, read_table
from comanda.llm.secret_scan import MASK
from tests.llm.corpora import (
    generate_junk_text,
    generate_prose,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_rows


def test_removes_injected_content_and_preserves_clean_documents(spark, tmp_path):
    clean_docs = [(n, generate_prose(n, 60 + n)) for n in range(120)]
    benchmark_text = generate_prose(999, 20)
    dirty_docs = [
        *[(n, generate_junk_text(n)) for n in range(200, 248)],
        (300, clean_docs[5][1]),
        (301, clean_docs[6][1].replace(" ", "  ").replace("the", "The", 1)),
        (302, f"{generate_prose(302)} {benchmark_text} {generate_prose(303)}"),
        (304, f"{generate_prose(304, 150)} password: made-up-word"),
    ]
    labels = [(n, int(n < 200)) for n in [*range(100), *range(200, 240)]]
    corpus_dir = write_corpus(
        tmp_path,
        documents=clean_docs + dirty_docs,
        labels=labels,
        benchmark=[(1, benchmark_text)],
    )

    tokens_df = corpus_pipeline.run(spark, corpus_dir)
    decoded_df = tokens_df.select(
        "doc_id", decode_pieces(F.col("piece_ids"), load_vocabulary())
    ).distinct()
    sanitized_docs = [
        (302, f"{generate_prose(302)} {generate_prose(303)}"),
        (304, f"{generate_prose(304, 150)} password: {MASK}"),
    ]
    assert_rows(decoded_df, clean_docs + sanitized_docs)


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_cleaning_stage_handles_edge_cases_and_preserves_schema(
    spark, awkward_folder, stage
):
    docs_df = with_conflicting_columns(read_table(spark, awkward_folder, "documents"))
    docs_df = docs_df.withColumn("n_chars", F.length("text").cast("bigint"))
    result_df = stage(spark, docs_df, awkward_folder)
    rows = result_df.collect()
    assert result_df.dtypes == docs_df.dtypes and rows
    assert all(row.score == {"score": 1} for row in rows)
    assert all(
        row.n_chars == (None if row.text is None else len(row.text)) for row in rows
    )


def test_empty_corpus_produces_no_tokens(spark, empty_folder):
    assert corpus_pipeline.run(spark, empty_folder).isEmpty()


def test_failed_run_resumes_from_last_completed_stage(
    spark, tmp_path, monkeypatch, capsys
):
    executed_stages, failing_stages = [], {"second"}

    def make_filter_stage(name: str, excluded_id: int):
        def stage(spark, docs_df, corpus_dir):
            executed_stages.append(name)
            error_condition = F.raise_error(F.col("text")).isNull()
            return docs_df.filter(
                error_condition
                if name in failing_stages
                else F.col("doc_id") != excluded_id
            )

        return name, stage

    def run_pipeline(name: str, n_docs: int) -> list[list[str]]:
        if not (corpus_dir := tmp_path / name).exists():
            corpus_dir.mkdir()
            write_corpus(
                corpus_dir, documents=[(n, generate_prose(n)) for n in range(n_docs)]
            )
        corpus_pipeline.main([str(corpus_dir), str(tmp_path / "results")])
        return [line.split("\t")[:2] for line in capsys.readouterr().out.splitlines()]

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [make_filter_stage("first", 1), make_filter_stage("second", 2)],
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        run_pipeline("corpus", 5)
    failing_stages.clear()
    assert (
        run_pipeline("corpus", 5)
        == run_pipeline("corpus", 5)
        == [["first", "4"], ["second", "3"]]
    )
    assert executed_stages == ["first", "second", "second"]
    assert run_pipeline("another corpus", 9) == [["first", "8"], ["second", "7"]]
