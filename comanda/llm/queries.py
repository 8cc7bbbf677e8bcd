"""Named corpus jobs, each applying one operator to an entire table in a corpus directory.

The directory contains `documents.parquet` (doc_id, text, lang, source, n_chars), `labels.parquet`
(doc_id, quality, toxic), `benchmark.parquet` (item_id, text) and `pages.parquet` (page_id, url,
html). When an operator returns text or long lists, its job reports a digest instead.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comanda.llm.decontamination import find_overlap
from comanda.llm.frames import store
from comanda.llm.model_files import load_or_fit
from comanda.llm.piece_lattice import Vocabulary
from comanda.llm.piece_sampling import sample_segmentations
from comanda.llm.quality_classifier import RuleEnsemble, fit_rule_ensemble
from comanda.llm.quality_rules import (
    compute_adaptive_limits,
    apply_quality_rules,
    sketch_statistics,
)
from comanda.llm.secret_scan import BASE_RULES, SecretLedger
from comanda.llm.sharding import plan_shards
from comanda.llm.simhash import group_near_duplicates
from comanda.llm.substring_dedup import remove_repeated_passages
from comanda.llm.text_statistics import text_counts
from comanda.llm.toxicity import ToxicityModel, fit_toxicity_model
from comanda.llm.warc_captures import assemble_captures, header_value
from comanda.llm.warc_files import read_warc, write_warc
from comanda.sources.splits import repartition_small_scan
from comanda.storage.scratch import ScratchSpace

MIN_QUALITY = 0.7
MIN_TOXICITY = 0.5
SHARDS = 24

# File name of the default SentencePiece model, resolved under TOKENIZER_DIR.
PIECE_MODEL = "piece_bpe_32k.model"


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def get_quality_model(
    spark: SparkSession, docs: DataFrame, folder: str
) -> RuleEnsemble:
    """Fit the quality classifier on the documents, excluding the 25% holdout set."""
    return fit_rule_ensemble(
        docs, read_table(spark, folder, "labels").filter(~_is_quality_holdout())
    )


def create_temp_ledger(spark: SparkSession) -> SecretLedger:
    """Create an empty ledger scoped to the lifetime of the Spark application."""
    return SecretLedger(spark, ScratchSpace(spark).new_path("ledger"))


def load_vocabulary(model_file: str | None = None) -> Vocabulary:
    """Load the vocabulary from a model file, defaulting to `PIECE_MODEL`."""
    return Vocabulary(
        model_file or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    )


def quality_scores(
    spark: SparkSession, folder: str, models: str | None = None
) -> DataFrame:
    """Score document quality with a rule ensemble, flagging holdout rows for evaluation.

    If `models` is a persistent directory, only the first run fits the rules and needs labels.
    """
    docs = _read_documents(spark, folder)
    model = load_or_fit(
        spark, models, RuleEnsemble, lambda: get_quality_model(spark, docs, folder)
    )
    return model.score(docs).select(
        *_prediction_columns(_is_quality_holdout(), MIN_QUALITY)
    )


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Check each document against quality thresholds adapted to its language and source."""
    counts = text_counts(F.col("text")).alias("counts")
    counts_df = store(
        _read_documents(spark, folder).select("doc_id", "lang", "source", counts)
    )
    results_df = apply_quality_rules(
        counts_df, compute_adaptive_limits(sketch_statistics(counts_df))
    )
    metrics = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return results_df.select(
        "doc_id",
        *[f"counts.{name}" for name in metrics],
        "base_failed",
        "kept",
        "violations",
    )


def toxicity_scores(
    spark: SparkSession, folder: str, models: str | None = None
) -> DataFrame:
    """Score each document's toxicity and list its toxic passages, using a 20% holdout set.

    If `models` is a persistent directory, only the first run fits the lexicon and needs labels.
    """
    docs = _read_documents(spark, folder)
    is_holdout = _in_fold(0, of=5)

    def fit_model() -> ToxicityModel:
        return fit_toxicity_model(
            docs, read_table(spark, folder, "labels").filter(~is_holdout)
        )

    model = load_or_fit(spark, models, ToxicityModel, fit_model)
    return model.score(docs).select(
        *_prediction_columns(is_holdout, MIN_TOXICITY), "passages"
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate passages of 20+ words, keeping the first occurrence, and hash the result."""
    deduped_df = remove_repeated_passages(_read_documents(spark, folder))
    text = F.coalesce("text", F.lit(""))
    normalized_text = F.trim(
        F.regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    digest = F.sha2(normalized_text, 256).alias("kept_sha256")
    return deduped_df.select("doc_id", "n_words", "n_removed", digest, "removed")


def secret_findings(
    spark: SparkSession, folder: str, ledger: str | None = None
) -> DataFrame:
    """Report the spans of secrets in each document. A persistent `ledger` avoids rescanning."""
    scanner = SecretLedger(spark, ledger) if ledger else create_temp_ledger(spark)
    findings_df = scanner.find(read_table(spark, folder, "documents"))

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(spans, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return findings_df.select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def sampled_segmentations(
    spark: SparkSession, folder: str, model: str | None = None
) -> DataFrame:
    """Sample several distinct segmentations per document, decoding each as a round-trip check."""
    return sample_segmentations(_read_documents(spark, folder), load_vocabulary(model))


def balanced_shards(
    spark: SparkSession, folder: str, shards: int = SHARDS
) -> DataFrame:
    """Assign each document a shard and slot, colocating identical texts and balancing bytes.

    The `law` column identifies that guarantee. Adding shards requires a full repack, so
    `grown_shard` (the row's shard if one more were added) is always null.
    """
    return plan_shards(_read_documents(spark, folder), shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "n_tokens",
    )


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC files, read them back and return each capture's metadata."""
    archive_path = ScratchSpace(spark).new_path("archive")
    write_warc(repartition_small_scan(read_table(spark, folder, "pages")), archive_path)
    captures_df = assemble_captures(read_warc(spark, archive_path, payloads=False))
    resolved_response = F.coalesce("original.response", "response")
    return captures_df.select(
        header_value(F.col("metadata"), "page-id").cast("bigint").alias("page_id"),
        resolved_response["payload_bytes"].alias("payload_bytes"),
        resolved_response["payload_sha1"].alias("payload_digest"),
        "response.record_type",
        header_value(F.col("original.metadata"), "page-id")
        .cast("bigint")
        .alias("refers_to"),
        "response.target_uri",
        header_value(F.col("requests"), "host").alias("host"),
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    groups_df = group_near_duplicates(_read_documents(spark, folder))
    return groups_df.select("doc_id", fingerprint, "component_id")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's word overlap with the benchmark and the items it matches."""
    overlap_df = find_overlap(
        _read_documents(spark, folder), read_table(spark, folder, "benchmark")
    )
    return overlap_df.select("doc_id", "overlap.*").select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "spans",
    )


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, folder, "documents"))


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the id string's CRC-32 modulo `of` equals `fold`. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )


def _is_quality_holdout() -> Column:
    return _in_fold(2, of=4)


def _prediction_columns(is_holdout: Column, threshold: float) -> list[Column]:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return [F.col("doc_id"), is_holdout.alias("held_out"), F.col("score"), predicted]
