"""Tests for secret offsets and incremental scanning. All credentials are fake test data."""

from __future__ import annotations

from pyspark.sql import functions as F

from comanda.llm.queries import secret_findings
from comanda.llm.secret_scan import (
    BASE_RULES,
    SecretLedger,
    SecretRule,
    apply_bloom_filter,
)
from tests.llm import brute_force
from tests.llm.corpora import create_df, read_stored_rows, with_conflicting_columns
from tests.support import assert_rows, get_final_plan


def test_secret_findings_matches_brute_force(spark, corpus):
    expected = []
    for doc_id, text in read_stored_rows(corpus, "documents", "doc_id", "text"):
        spans = brute_force.find_base_secrets(text)
        counts = [sum(span[0] == rule.kind for span in spans) for rule in BASE_RULES]
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        expected.append((doc_id, *counts, brute_force.sha256(serialized), serialized))
    assert_rows(secret_findings(spark, corpus), expected)


def test_scans_only_new_blob_and_rule_version_pairs(spark, tmp_path):
    def create_history_df(*rows):
        return spark.createDataFrame(rows, "path string, commit int, text string")

    old = [("a", 1, "token=abcdef"), ("a", 2, "pin 1234"), ("copy", 1, "token=abcdef")]
    new = [*old, ("moved", 3, "pin 1234"), ("b", 3, None)]
    ledger = SecretLedger(spark, str(tmp_path), BASE_RULES)
    assert [ledger.update(create_history_df(*rows)) for rows in (old, old, new)] == [
        6,
        0,
        3,
    ]

    loose_rule, strict_rule = (
        SecretRule("pin", r"pin (\d+)", 1, min_length) for min_length in (4, 5)
    )
    extended_ledger = SecretLedger(spark, str(tmp_path), [*BASE_RULES, loose_rule])
    assert extended_ledger.update(create_history_df(*new)) == 3
    # Duplicate the ledger entries to simulate retrying an interrupted scan.
    extended_ledger.read().write.mode("append").parquet(str(tmp_path))
    findings_df = extended_ledger.find(create_history_df(*new)).select(
        "path", "commit", F.inline("secrets")
    )
    assign_findings = [(path, 1, "assign", 0, 6, 12) for path in ("a", "copy")]
    assert_rows(
        findings_df,
        [*assign_findings, ("a", 2, "pin", 0, 4, 8), ("moved", 3, "pin", 0, 4, 8)],
    )

    revised_ledger = SecretLedger(spark, str(tmp_path), [*BASE_RULES, strict_rule])
    assert_rows(
        revised_ledger.find(create_history_df(*new)).select(
            "path", "commit", F.inline("secrets")
        ),
        assign_findings,
    )


def test_bloom_filter_keeps_all_matches_with_few_false_positives_and_no_shuffle(spark):
    blobs_df = spark.range(20_000).selectExpr(
        "id", "unhex(sha2(string(id), 256)) AS blob"
    )
    target_df = blobs_df.filter("id < 2000")
    filtered_df = apply_bloom_filter(blobs_df, target_df, words=512)
    ids = [row.id for row in filtered_df.collect()]
    assert set(range(2000)) <= set(ids) and len(set(ids)) == len(ids) < 2400

    probe_side_plan = get_final_plan(filtered_df).split("BroadcastExchange")[0]
    assert "Exchange" not in probe_side_plan and probe_side_plan.count("sha2(") == 1
    assert apply_bloom_filter(blobs_df, target_df, words=1).count() == 20_000


def test_redacts_every_secret_type_without_python_udfs(spark, tmp_path):
    pem_boundary = "-----{} MADE UP PRIVATE KEY-----"
    cases = [
        (None, None),
        ("nothing here: token = ab", "nothing here: token = ab"),
        (f"\ufeff😀 token = '{'a1' * 20}'\ufeff é", "\ufeff😀 token = '#'\ufeff é"),
        (f"{'b' * 24}AKIA{'Z' * 16}", "#"),
        (
            f"k {pem_boundary.format('BEGIN')}\nQUJD\n{pem_boundary.format('END')}\nrest",
            "k #\nrest",
        ),
        (
            f"eyJ{'x' * 9}.eyJ{'y' * 9}.{'z' * 9} and Bearer {'Q' * 20}==.",
            "# and Bearer #.",
        ),
        ("db://user:not-real@db.example:5432/x", "db://user:#@db.example:5432/x"),
        (f"ghp_{'X' * 36}, xoxb-{'0' * 10}, AIza{'Y' * 35}", "#, #, #"),
        ("é secret=123456 " * 30_000, "é secret=# " * 30_000),
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, [(n, text) for n, (text, _) in enumerate(cases)])
    )
    redacted_df = SecretLedger(spark, str(tmp_path)).redact(docs_df, mask="#")
    assert redacted_df.columns == docs_df.columns
    assert [row.text for row in redacted_df.orderBy("doc_id").collect()] == [
        text for _, text in cases
    ]
    plan = get_final_plan(redacted_df)
    assert "Python" not in plan and "InArrow" not in plan
