"""Tests for the corpus jobs CLI. The secret and insults are synthetic."""

from __future__ import annotations

import pytest

from comanda.llm.cli import main
from tests.llm.corpora import (
    generate_junk_text,
    generate_prose,
    insert_insults,
    write_corpus,
)
from tests.support import assert_rows


def test_rescan_adds_no_ledger_entries(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path, documents=[(1, "secret=made-up"), (2, "none")])
    ledger_dir = tmp_path / "ledger"
    ledger_listings = []
    for output_dir in (str(tmp_path / "first"), str(tmp_path / "second")):
        main(["secret_findings", corpus_dir, output_dir, "--ledger", str(ledger_dir)])
        findings_df = spark.read.parquet(output_dir).select("doc_id", "spans")
        assert_rows(findings_df, [(1, "assign:0:14"), (2, "")])
        ledger_listings.append(set(ledger_dir.iterdir()))
    assert ledger_listings[0] == ledger_listings[1]


@pytest.mark.parametrize(
    ("job", "flagged"), [("quality_scores", [0, 2]), ("toxicity_scores", [2])]
)
def test_saved_model_scores_later_unlabeled_batch(spark, tmp_path, job, flagged):
    docs = [
        (
            n,
            [
                generate_prose(n),
                generate_junk_text(n),
                insert_insults(generate_prose(n), n),
            ][n % 3],
        )
        for n in range(240)
    ]
    labels = [(n, int(n % 3 != 1), int(n % 3 == 2)) for n in range(240)]
    scores, models_dir = [], str(tmp_path / "models")
    for name, batch_docs, batch_labels in ("first", docs, labels), (
        "later",
        docs[:3],
        [],
    ):
        (tmp_path / name).mkdir()
        corpus_dir = write_corpus(
            tmp_path / name, documents=batch_docs, labels=batch_labels
        )
        main([job, corpus_dir, f"{corpus_dir}/scores", "--models", models_dir])
        scores.append(
            spark.read.parquet(f"{corpus_dir}/scores").orderBy("doc_id").take(3)
        )
    assert scores[0] == scores[1]
    assert [row.doc_id for row in scores[1] if row.predicted] == flagged
