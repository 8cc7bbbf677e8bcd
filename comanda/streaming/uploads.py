"""Streaming jobs for sales and inventory files from `comanda.sources.csv_feeds.stream_feed`."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from comanda.plans.archive import skipped_table
from comanda.plans.history import apply_uploads
from comanda.quality.feed_rules import accepted, validate_rows
from comanda.reports.stock import DEMAND_DAYS
from comanda.session import bulk_settings
from comanda.sources.csv_feeds import FeedStream
from comanda.storage.scratch import ScratchSpace, materialize
from comanda.streaming.runner import MicroBatch, StreamRun
from comanda.tables import (
    INVENTORY,
    INVENTORY_STAGING,
    STORE_PRODUCT_COLUMNS,
    Feed,
    Table,
)

log = logging.getLogger(__name__)

LOW_STOCK_ALERTS = Table(
    "low_stock_alerts",
    {
        "upload_id": "bigint",
        "line_no": "bigint",
        **INVENTORY_STAGING.columns,
        "units_28d": "bigint",
    },
)


def merge_uploads(uploads: FeedStream, run: StreamRun, feed: Feed) -> StreamingQuery:
    """Upsert a feed's incoming files into its final table, keeping the latest valid row per key.

    Retrying a batch after a restart is idempotent: it writes the same values again.
    """
    run.warehouse.ensure(feed.final, skipped_table(feed.final))

    def process_batch(batch: MicroBatch) -> None:
        # Micro-batches run in a separate SparkSession.
        spark = run.warehouse.spark
        batch_session = batch.rows.sparkSession
        with bulk_settings(batch_session), ScratchSpace(spark) as scratch:
            raw_df = _parse_uploads(uploads, batch, feed.final, scratch)
            apply_uploads(run.warehouse, feed, raw_df, scratch=scratch)

    return run.start(uploads.lines, process_batch)


def alert_low_stock(
    uploads: FeedStream, run: StreamRun, demand_df: DataFrame, min_days: int = 2
) -> StreamingQuery:
    """Append stock counts that cover less than `min_days` of demand to `LOW_STOCK_ALERTS`.

    `demand_df` comes from `comanda.reports.stock.compute_recent_demand` and is materialized once
    at startup.
    """
    run.warehouse.ensure(LOW_STOCK_ALERTS, skipped_table(LOW_STOCK_ALERTS))
    demand_df = materialize(demand_df)
    is_low_stock = (
        F.try_multiply("stock", F.lit(DEMAND_DAYS)) < F.col("units_28d") * min_days
    )

    def process_batch(batch: MicroBatch) -> None:
        with ScratchSpace(run.warehouse.spark) as scratch:
            raw_df = _parse_uploads(uploads, batch, LOW_STOCK_ALERTS, scratch)
            stock_df = accepted(
                validate_rows(raw_df, INVENTORY), INVENTORY, "upload_id", "line_no"
            )
            batch.append(
                LOW_STOCK_ALERTS,
                stock_df.join(demand_df, STORE_PRODUCT_COLUMNS).filter(is_low_stock),
            )

    return run.start(uploads.lines, process_batch)


def _parse_uploads(
    uploads: FeedStream, batch: MicroBatch, target: Table, scratch: ScratchSpace
) -> DataFrame:
    """Parse a batch into raw rows; log files with no valid header in the target's skipped table."""
    raw_df, skipped_df = uploads.parse(batch.rows, scratch)
    if not skipped_df.isEmpty():
        report_table = skipped_table(target)
        batch.append(report_table, skipped_df)
        log.warning(
            "%s, batch %d: skipped files, see %s",
            target.name,
            batch.number,
            report_table.name,
        )
    return raw_df
