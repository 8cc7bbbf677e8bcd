"""Streaming jobs that maintain real-time metrics and alerts for delivery orders."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from comanda.functions.dates import seconds_between, utc_date
from comanda.functions.money import to_cents, mean_amount_sql
from comanda.operators.joins import union_all
from comanda.quality.message_rules import (
    TERMINAL_STATUSES,
    filter_valid_messages,
    parse_order_events,
    parse_order_messages,
)
from comanda.reports.estimates import REGISTER_BITS
from comanda.storage.scratch import ScratchSpace
from comanda.storage.upsert import replace_by_key
from comanda.streaming.deliveries import (
    parse_messages_with_metrics,
    start_deduplication_stream,
    write_valid_messages,
)
from comanda.streaming.runner import MicroBatch, StreamRun
from comanda.streaming.state import (
    CheckpointedBatchState,
    keep_first_per_key,
    deduplicate_messages,
    with_watermark,
)
from comanda.tables import ARRIVAL_ORDER, DELIVERIES, Table

LIVE_SUMMARY_VIEW = "vw_delivery_live"
SUMMARY_INCREMENTS = Table(
    "delivery_summary_increments",
    {"fecha": "date", "estado": "string", "orders": "bigint", "cents": "double"},
)
CURRENT_STATUS = Table(
    "delivery_current_status",
    {**DELIVERIES.columns, "first_seen_on": "date"},
    partitioned_by="first_seen_on",
)
WINDOW_TOTALS = Table(
    "delivery_window_totals",
    {
        "window_start": "timestamp",
        "estado": "string",
        "event_count": "bigint",
        "monto_total": "double",
        "window_date": "date",
    },
    partitioned_by="window_date",
)
ACTIVE_ORDERS = Table(
    "delivery_active_orders",
    {"arrival_date": "date", "message_rows": "bigint", "active_orders": "bigint"},
    partitioned_by="arrival_date",
)
_ORDER_DEADLINE_COLUMNS = {
    "pedido_id": "bigint",
    "opened_at": "timestamp",
    "deadline": "timestamp",
}
OVERDUE_ORDERS = Table(
    "delivery_overdue_orders", {**_ORDER_DEADLINE_COLUMNS, "last_estado": "string"}
)
OPEN_ORDERS = Table(
    "open_orders",
    {
        **_ORDER_DEADLINE_COLUMNS,
        "received_at": "timestamp",
        "message_id": "bigint",
        "estado": "string",
    },
)

WINDOW_DURATION = "1 hour"
SLIDE_DURATION = "15 minutes"
# How far event time may lead or lag arrival time.
MAX_CLOCK_SKEW = timedelta(minutes=5)
MAX_LATE = timedelta(hours=2)
MAX_OUT_OF_ORDERNESS = MAX_CLOCK_SKEW + MAX_LATE + timedelta(seconds=1)
ORDER_CLOSE_TIMEOUT = timedelta(minutes=90)


def keep_live_summary(
    messages: DataFrame, run: StreamRun, table: Table = DELIVERIES
) -> StreamingQuery:
    """Write first-seen orders and maintain their totals per day and status in `LIVE_SUMMARY_VIEW`.

    Each batch appends partial aggregates that the view sums. Writes are append-only, so the view
    is always safe to read, and an event counts toward its event date however late it arrives.
    """
    warehouse = run.warehouse
    warehouse.ensure(table, SUMMARY_INCREMENTS)
    warehouse.publish_view(
        LIVE_SUMMARY_VIEW,
        f"""
        SELECT fecha, estado, sum(orders) AS pedidos, sum(cents) / 100 AS monto_total,
               {mean_amount_sql("sum(cents)", "sum(orders)")} AS monto_promedio
        FROM {warehouse.qualified(SUMMARY_INCREMENTS.name)} GROUP BY fecha, estado
        """,
    )

    def process_batch(batch: MicroBatch) -> None:
        write_valid_messages(batch, table, batch.rows)
        daily_groups = filter_valid_messages(batch.rows).groupBy(
            utc_date("fecha_evento").alias("fecha"), "estado"
        )
        totals_df = daily_groups.agg(
            F.count("*").alias("orders"), F.sum(to_cents("monto")).alias("cents")
        )
        batch.append(SUMMARY_INCREMENTS, totals_df)

    return start_deduplication_stream(
        parse_messages_with_metrics(messages), run, table, process_batch
    )


def keep_current_status(messages: DataFrame, run: StreamRun) -> StreamingQuery:
    """Upsert each order's latest event, by event time, into `CURRENT_STATUS`.

    The state holds that event and the order's first-seen date. The table is partitioned by that
    date, so a batch rewrites a few recent partitions rather than the whole table.
    """
    run.warehouse.ensure(CURRENT_STATUS)
    current_status_df = (
        parse_order_events(messages)
        .withColumns(
            {"batch_time": F.current_timestamp(), "day": utc_date("received_at")}
        )
        .groupBy("pedido_id")
        .agg(
            F.max(F.struct("fecha_evento", *ARRIVAL_ORDER, "estado", "monto")).alias(
                "latest"
            ),
            F.min(F.struct("batch_time", "day"))["day"].alias("first_seen_on"),
        )
        .select("pedido_id", "first_seen_on", "latest.*")
        .withColumnRenamed("received_at", "created_at")
        .select(*CURRENT_STATUS.columns)
    )
    return _upsert_aggregate(current_status_df, run, CURRENT_STATUS, ["pedido_id"])


def keep_window_totals(messages: DataFrame, run: StreamRun) -> StreamingQuery:
    """Maintain event counts and amounts per status and one-hour sliding window in `WINDOW_TOTALS`.

    Events whose event time is too far from their arrival time are dropped, and each is counted
    once in the observed metrics. The watermark uses their arrival time instead, so clock skew
    cannot advance it. Its delay covers both limits, so a window closes only when no more valid
    events can arrive.
    """
    run.warehouse.ensure(WINDOW_TOTALS)
    delay = seconds_between("fecha_evento", "received_at")
    is_early = delay < -MAX_CLOCK_SKEW.total_seconds()
    is_late = delay > MAX_LATE.total_seconds()
    effective_time = F.when(is_early | is_late, F.col("received_at")).otherwise(
        F.col("fecha_evento")
    )
    events_df = parse_order_events(messages).withColumn("clock", effective_time)
    totals_df = (
        deduplicate_messages(with_watermark(events_df, "clock", MAX_OUT_OF_ORDERNESS))
        .observe(
            "clocks",
            F.count_if(is_early).alias("too_early"),
            F.count_if(is_late).alias("too_late"),
        )
        .filter(~is_early & ~is_late)
        .groupBy(F.window("clock", WINDOW_DURATION, SLIDE_DURATION), "estado")
        .agg(
            F.count("*").alias("event_count"),
            (F.sum(to_cents("monto")) / 100).alias("monto_total"),
        )
        .withColumn("window_start", F.col("window.start"))
        .withColumn("window_date", utc_date("window_start"))
        .select(*WINDOW_TOTALS.columns)
    )
    return _upsert_aggregate(totals_df, run, WINDOW_TOTALS, ["window_start", "estado"])


def keep_active_orders(messages: DataFrame, run: StreamRun) -> StreamingQuery:
    """Maintain daily distinct order estimates in `ACTIVE_ORDERS`, using a fixed-size HLL sketch."""
    run.warehouse.ensure(ACTIVE_ORDERS)
    sketch = F.hll_sketch_agg("pedido_id", REGISTER_BITS)
    daily_counts_df = (
        parse_order_messages(messages)
        .groupBy(utc_date("received_at").alias("arrival_date"))
        .agg(
            F.count("*").alias("message_rows"),
            F.hll_sketch_estimate(sketch).alias("active_orders"),
        )
    )
    return run.start(
        daily_counts_df,
        lambda batch: run.warehouse.rewrite_partitions(ACTIVE_ORDERS, batch.rows),
        "update",
    )


def _upsert_aggregate(
    rows: DataFrame, run: StreamRun, table: Table, keys: list[str]
) -> StreamingQuery:
    """Upsert an aggregate's changed rows. They hold full values, so retries are idempotent."""

    def process_batch(batch: MicroBatch) -> None:
        replace_by_key(run.warehouse, table, batch.rows, keys)

    return run.start(rows, process_batch, "update")


def alert_overdue_orders(
    messages: DataFrame, run: StreamRun, time_to_close: timedelta = ORDER_CLOSE_TIMEOUT
) -> StreamingQuery:
    """Append orders not closed within `time_to_close` of first being seen to `OVERDUE_ORDERS`.

    Stream time is the latest arrival time across all orders, so an order with no further events
    still triggers an alert. Deduplication state retains every order so that none opens twice,
    but the batch state holds only open orders that are still within their deadline.
    """
    run.warehouse.ensure(OVERDUE_ORDERS)
    state = CheckpointedBatchState(run, OPEN_ORDERS)
    events_df = parse_order_events(messages).select(
        "pedido_id", *ARRIVAL_ORDER, "estado"
    )
    # Both branches of the union reuse this shuffle, so each payload is parsed only once.
    shuffle_partitions = int(
        messages.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    events_df = events_df.repartition(run.state_partitions or shuffle_partitions)
    timeout_micros = time_to_close // timedelta(microseconds=1)
    new_orders_df = keep_first_per_key(events_df, ["pedido_id"]).withColumns(
        {
            "opened_at": F.col("received_at"),
            "deadline": F.timestamp_micros(
                F.unix_micros("received_at") + timeout_micros
            ),
        }
    )

    def process_batch(batch: MicroBatch) -> None:
        stream_time_micros = batch.rows.agg(
            F.max(F.unix_micros("received_at"))
        ).first()[0]
        tracked_orders_df = batch.rows.dropna(subset="deadline").unionByName(
            state.before(batch)
        )
        on_time_events_df = (
            batch.rows.select(*events_df.columns)
            .join(tracked_orders_df.select(*_ORDER_DEADLINE_COLUMNS), "pedido_id")
            .filter(F.col("received_at") <= F.col("deadline"))
        )
        open_orders_df = (
            union_all([tracked_orders_df, on_time_events_df])
            .groupBy(*_ORDER_DEADLINE_COLUMNS)
            .agg(
                F.bool_or(F.col("estado").isin(TERMINAL_STATUSES)).alias("closed"),
                F.max(F.struct(*ARRIVAL_ORDER, "estado")).alias("last"),
            )
            .filter(~F.col("closed"))
            .select(*_ORDER_DEADLINE_COLUMNS, "last.*")
        )
        with ScratchSpace(run.warehouse.spark) as scratch:
            open_orders_df = scratch.materialize(open_orders_df)
            is_overdue = F.unix_micros("deadline") < stream_time_micros
            alerts_df = open_orders_df.filter(is_overdue).withColumnRenamed(
                "estado", "last_estado"
            )
            batch.append(OVERDUE_ORDERS, alerts_df)
            state.save(batch, open_orders_df.filter(~is_overdue))

    return run.start(union_all([new_orders_df, events_df]), process_batch, "update")
