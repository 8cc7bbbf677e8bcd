"""Test exact text counts, sketch merging, and adaptive thresholds per language and source."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from comanda.llm import quality_rules as rules
from comanda.llm.queries import quality_rule_verdicts
from comanda.llm.text_statistics import text_counts
from tests.llm import brute_force
from tests.llm.corpora import (
    create_df,
    generate_junk_text,
    generate_prose,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, collect_rows

# Symbol-heavy text is typical only for the "code" source.
DOCS = [
    *[(n, generate_prose(n), "en", "news") for n in range(100)],
    *[(n, generate_junk_text(4 * n + 2), "en", "code") for n in range(100, 160)],
    *[(n, generate_prose(n), None, None) for n in range(160, 400)],
    (400, generate_junk_text(2), "en", "news"),
    (401, generate_junk_text(2), "en", "code"),
    (402, generate_junk_text(2), None, None),
    (403, generate_junk_text(2), "xx", "rare"),
    (404, generate_prose(404), "xx", "rare"),
    (405, None, "en", "news"),
]


@pytest.fixture(scope="module")
def counted(spark):
    return (
        create_df(spark, DOCS)
        .withColumn("counts", text_counts(F.col("text")))
        .checkpoint()
    )


def test_counts_match_brute_force_and_verdicts_match_labels(spark, corpus):
    result_df = quality_rule_verdicts(spark, corpus)
    docs = read_stored_rows(corpus, "documents", "doc_id", "text")
    expected = [
        (doc_id, *brute_force.compute_base_quality_counts(text))
        for doc_id, text in docs
    ]
    assert_rows(result_df.drop("kept", "violations"), expected)

    rows = result_df.collect()
    labels = dict(read_stored_rows(corpus, "labels", "doc_id", "quality"))
    assert all(row.kept == (not row.base_failed and not row.violations) for row in rows)
    label_matches = [
        r.kept == labels[r.doc_id]
        for r in rows
        if r.doc_id in labels and not r.base_failed
    ]
    if len(labels) > 100:
        assert sum(label_matches) >= 0.99 * len(label_matches) > 0


def test_filter_uses_group_thresholds_with_corpus_wide_fallback(spark):
    docs_df = with_conflicting_columns(create_df(spark, DOCS))
    filtered_df = rules.filter_by_adaptive_limits(docs_df)
    assert filtered_df.columns == docs_df.columns
    dropped_ids = {doc[0] for doc in DOCS} - {
        row.doc_id for row in filtered_df.collect()
    }
    assert dropped_ids == {400, 402, 403, 405}


def test_merged_batch_sketches_match_full_dataset_sketch(counted):
    batch_sketches = [
        rules.sketch_statistics(counted.filter(F.col("doc_id") % 2 == n))
        for n in (0, 1)
    ]
    assert_rows(
        rules.merge_sketches(*batch_sketches),
        collect_rows(rules.sketch_statistics(counted)),
    )


def test_medians_are_within_one_bucket_and_unknown_groups_use_base_rules(counted):
    limits_df = rules.compute_adaptive_limits(rules.sketch_statistics(counted))
    news_limits = limits_df.filter(F.col("source") == "news").first().limits
    counts = [
        brute_force.compute_base_quality_counts(text)
        for _, text, _, source in DOCS
        if source == "news"
    ]
    exact_median = np.quantile(
        [c[1] / c[0] for c in counts if not c[-1]], 0.5, method="inverted_cdf"
    )
    assert (
        exact_median
        <= news_limits["mean_word_length"].median
        <= exact_median * rules.BUCKET_RATIO
    )

    unknown_group_df = rules.apply_quality_rules(
        counted.withColumn("lang", F.lit("new")), limits_df
    )
    assert_rows(unknown_group_df.filter(~F.col("kept")).select("doc_id"), [(405,)])
