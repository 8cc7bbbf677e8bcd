"""Data quality checks exposed as named queries over a snapshot folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comanda.operators.joins import union_all
from comanda.quality import feeds
from comanda.quality.headers import audit_headers
from comanda.quality.spellings import cluster_store_names
from comanda.sources.snapshot import Snapshot
from comanda.tables import (
    BUCKET_FILES,
    DIM_STORE,
    DIMENSIONS,
    FEEDS,
    INVENTORY,
    SALES,
    SALES_FINAL,
    Feed,
)

Check = Callable[[DataFrame, Feed], DataFrame]


def _check_feeds(snapshot: Snapshot, check: Check) -> DataFrame:
    return union_all(
        check(snapshot.read(feed.raw), feed).select(F.lit(feed.name).alias("feed"), "*")
        for feed in FEEDS
    )


def _check_history_tables(snapshot: Snapshot, check: Check) -> DataFrame:
    return union_all(
        check(snapshot.read(feed.final), feed).select(
            F.lit(feed.final.name).alias("table_name"), "*"
        )
        for feed in FEEDS
    )


def csv_header_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each archived CSV file's header with its feed's expected columns."""
    return audit_headers(Snapshot(spark, folder).read(BUCKET_FILES))


def strict_date_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Load only uploads with no unparseable dates, and return each upload's validation result."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.warehouse()
    return _check_feeds(
        snapshot, lambda raw, feed: feeds.load_valid_uploads(warehouse, feed, raw)
    )


def sales_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw sales rows quarantined under the record rules, with rejection reasons."""
    return _quarantine(Snapshot(spark, folder), SALES)


def inventory_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw inventory rows quarantined under the record rules, with rejection reasons."""
    return _quarantine(Snapshot(spark, folder), INVENTORY)


def _quarantine(snapshot: Snapshot, feed: Feed) -> DataFrame:
    warehouse = snapshot.warehouse()
    feeds.quarantine_invalid_rows(warehouse, feed, snapshot.read(feed.raw))
    return warehouse.read(feeds.quarantine_table(feed))


def load_quality_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Count accepted and rejected rows per feed and day, and log days above the alert threshold."""
    snapshot = Snapshot(spark, folder)
    rejections = snapshot.scratch.materialize(
        _check_feeds(snapshot, feeds.daily_rejections)
    )
    feeds.log_alerts(rejections)
    return rejections


def sales_rule_set_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize by date the sales the daily load would lose under the stricter record rules."""
    return feeds.compare_rule_sets(Snapshot(spark, folder).read(SALES.raw))


def raw_feed_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the inferred value types in every column of both raw feeds."""
    return _check_feeds(Snapshot(spark, folder), feeds.profile_cells)


def upload_lateness_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the distribution of arrival delays, to help size the lookback window for merges."""
    return feeds.compute_upload_lateness(
        _check_feeds(Snapshot(spark, folder), lambda raw, _: raw)
    )


def store_name_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Map each store name to the canonical name proposed for its cluster of spelling variants."""
    snapshot = Snapshot(spark, folder)
    return cluster_store_names(snapshot.read(SALES_FINAL), snapshot.read(DIM_STORE))
