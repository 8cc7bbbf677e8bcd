"""Named queries that replay a snapshot's feed through a streaming job and return its output."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from comanda.plans.queries import prepare_daily_batch_inputs
from comanda.reports.stock import compute_recent_demand
from comanda.session import run_concurrently
from comanda.sources.replay import estimate_partitions_per_batch
from comanda.sources.snapshot import LAST_MERGED_DATE, RUN_DATE, Snapshot
from comanda.storage.warehouse import Warehouse
from comanda.streaming import deliveries, monitors, uploads
from comanda.streaming.runner import StreamRun, await_with_progress
from comanda.tables import (
    DELIVERIES,
    DELIVERY_MESSAGES,
    INVENTORY,
    SALES,
    SALES_FINAL,
    Feed,
)


def create_replay_run(
    snapshot: Snapshot, warehouse: Warehouse | None = None
) -> StreamRun:
    """Create a run in the given or a new warehouse, sizing state partitions for the snapshot."""
    num_partitions = estimate_partitions_per_batch(snapshot.read(DELIVERY_MESSAGES))
    return replace(_create_run(snapshot, warehouse), state_partitions=num_partitions)


def _create_run(snapshot: Snapshot, warehouse: Warehouse | None = None) -> StreamRun:
    return StreamRun(
        warehouse or snapshot.warehouse(), snapshot.scratch.new_path("checkpoint")
    )


def _replay(
    snapshot: Snapshot, job: Callable[..., StreamingQuery], *job_args
) -> Warehouse:
    """Run a job over all of the snapshot's messages and return the output warehouse."""
    run = create_replay_run(snapshot)
    await_with_progress(job(snapshot.message_stream(), run, *job_args))
    return run.warehouse


def delivery_ingest_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Return the response to each posted event: its rejection reason or the published JSON."""
    snapshot = Snapshot(spark, folder)
    output_path = snapshot.scratch.new_path("outgoing")
    return _replay(snapshot, deliveries.gate_requests, output_path).read(
        deliveries.REQUEST_LOG
    )


def delivery_stream_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return the deliveries written by keeping each order's first message, then validating it."""
    return _replay(Snapshot(spark, folder), deliveries.store_first_seen).read(
        DELIVERIES
    )


def delivery_stream_validate_only(spark: SparkSession, folder: str) -> DataFrame:
    """Return the deliveries written by keeping every valid message, including duplicates."""
    return _replay(Snapshot(spark, folder), deliveries.store_all_valid).read(DELIVERIES)


def delivery_stream_first_valid(spark: SparkSession, folder: str) -> DataFrame:
    """Return deliveries validated before deduplication, so bad messages cannot drop an order."""
    return _replay(Snapshot(spark, folder), deliveries.store_first_valid).read(
        DELIVERIES
    )


def delivery_stream_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first valid message per order and status, keeping changes but not retries."""
    table = deliveries.STATUS_HISTORY
    keys = ["pedido_id", "estado"]
    return _replay(
        Snapshot(spark, folder), deliveries.store_first_valid, table, keys
    ).read(table)


def delivery_stream_dedup_expiring(spark: SparkSession, folder: str) -> DataFrame:
    """Return deliveries deduplicated by order with a seven-day state TTL."""
    return _replay(Snapshot(spark, folder), deliveries.store_once_per_period).read(
        DELIVERIES
    )


def delivery_stream_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dead-letter messages with their rejection reasons."""
    warehouse = _replay(Snapshot(spark, folder), deliveries.store_with_dead_letters)
    return warehouse.read(deliveries.DEAD_LETTERS)


def delivery_stream_live_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return order counts and amounts per day and status from the deduplicated stream."""
    warehouse = _replay(Snapshot(spark, folder), monitors.keep_live_summary)
    return warehouse.view(monitors.LIVE_SUMMARY_VIEW)


def delivery_stream_current_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order's latest event by event time, regardless of arrival order."""
    warehouse = _replay(Snapshot(spark, folder), monitors.keep_current_status)
    return warehouse.read(monitors.CURRENT_STATUS).select(*DELIVERIES.columns)


def delivery_stream_window_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return event counts and amounts per status in one-hour windows sliding every 15 minutes."""
    warehouse = _replay(Snapshot(spark, folder), monitors.keep_window_totals)
    return warehouse.read(monitors.WINDOW_TOTALS).drop("window_date")


def delivery_stream_overdue_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the orders that were not closed within 90 minutes of first being seen."""
    warehouse = _replay(Snapshot(spark, folder), monitors.alert_overdue_orders)
    return warehouse.read(monitors.OVERDUE_ORDERS)


def approx_stream_active_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the approximate distinct order count per message arrival date."""
    warehouse = _replay(Snapshot(spark, folder), monitors.keep_active_orders)
    return warehouse.read(monitors.ACTIVE_ORDERS)


def pos_stream_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sales history after upserting POS files as they arrive."""
    return _merge_uploads(Snapshot(spark, folder), SALES)


def erp_stream_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Return the inventory history after upserting ERP files as they arrive."""
    return _merge_uploads(Snapshot(spark, folder), INVENTORY)


def _merge_uploads(snapshot: Snapshot, feed: Feed) -> DataFrame:
    warehouse, upload_stream = run_concurrently(
        snapshot.spark,
        partial(snapshot.warehouse, feed.final),
        partial(snapshot.upload_stream, feed),
    )
    await_with_progress(
        uploads.merge_uploads(upload_stream, _create_run(snapshot, warehouse), feed)
    )
    return warehouse.read(feed.final)


def erp_stream_low_stock_alerts(
    spark: SparkSession, folder: str, demand_until: date = LAST_MERGED_DATE
) -> DataFrame:
    """Return the incoming stock counts that cover less than two days of recent demand."""
    snapshot = Snapshot(spark, folder)
    run = _create_run(snapshot)
    demand_df = compute_recent_demand(snapshot.read(SALES_FINAL), demand_until)
    await_with_progress(
        uploads.alert_low_stock(snapshot.upload_stream(INVENTORY), run, demand_df)
    )
    return run.warehouse.read(uploads.LOW_STOCK_ALERTS)
