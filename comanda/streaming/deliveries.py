"""Streaming jobs that ingest delivery messages with different deduplication strategies.

Each takes a stream from `comanda.sources.messages`, creates its table if needed, and returns
the running query. Malformed messages never fail the query.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from comanda.operators.columns import with_literal_columns
from comanda.operators.joins import null_safe_lookup_join, union_all
from comanda.operators.ordering import first_per_key
from comanda.plans.backfill import get_backfill_log_table
from comanda.quality.message_rules import (
    REQUIRED_FIELDS,
    as_deliveries,
    validate_requests,
    filter_valid_messages,
    parse_messages,
)
from comanda.storage.scratch import ScratchSpace
from comanda.streaming.runner import MicroBatch, StreamRun, count_rows
from comanda.streaming.state import (
    CheckpointedBatchState,
    drop_redeliveries,
    keep_first_per_key,
    read_initial_state_stream,
)
from comanda.tables import ARRIVAL_ORDER, DELIVERIES, DELIVERY_MESSAGES, Table

log = logging.getLogger(__name__)

# The queue's message retention period, which bounds how late a redelivery can arrive.
QUEUE_RETENTION = timedelta(days=7)

STATUS_HISTORY = DELIVERIES.named("delivery_status_history")
DEAD_LETTERS = DELIVERY_MESSAGES.with_columns(reason="string").named(
    "delivery_dead_letters"
)
REQUEST_LOG = Table(
    "delivery_requests",
    {
        "message_id": "bigint",
        "accepted": "boolean",
        "error": "string",
        "created_at": "timestamp",
        "published": "string",
    },
)
RUNNING_PERIODS = Table(
    "running_periods", {"pedido_id": "bigint", "end_micros": "bigint"}
)


def parse_messages_with_metrics(
    messages: DataFrame, allow_null_id: bool = False
) -> DataFrame:
    """Parse messages, drop their payloads, and report per-batch counts as observed metrics."""
    return (
        parse_messages(messages, allow_null_id)
        .select(*ARRIVAL_ORDER, *REQUIRED_FIELDS, "reason")
        .observe(
            "messages", F.count("*").alias("read"), F.count("reason").alias("rejected")
        )
    )


def start_deduplication_stream(
    parsed_df: DataFrame,
    run: StreamRun,
    table: Table,
    process_batch: Callable[[MicroBatch], None],
    keys: Sequence[str] = ("pedido_id",),
    invalid_blocks: bool = True,
) -> StreamingQuery:
    """Start a stream that passes the first parsed message for each key to `process_batch`.

    A key counts as seen if it was in the table when the run first started, or if a backfill has
    written it since. With `invalid_blocks`, keys from a backfill's invalid messages also count.
    These keys seed the state once, with a null arrival time that sorts before every message.
    """
    warehouse, keys, backfill_log = (
        run.warehouse,
        list(keys),
        get_backfill_log_table(table),
    )
    warehouse.register(backfill_log)
    is_seen = F.col("stored") | F.lit(invalid_blocks)
    backfills = warehouse.spark.readStream.schema(backfill_log.schema)
    backfills = backfills.parquet(str(warehouse.location / backfill_log.name)).filter(
        is_seen
    )
    existing_keys_df = read_initial_state_stream(
        run, "stored_orders", warehouse.read(table).select(*keys)
    )
    sources = [
        parsed_df.dropna(subset="pedido_id"),
        backfills.select(*keys),
        existing_keys_df,
    ]
    deduplicated_df = keep_first_per_key(
        union_all(df for df in sources if df is not None), keys
    )
    count_by = "reason" if invalid_blocks else None
    may_be_retry = (warehouse.location / backfill_log.name).has_children()

    def process_new_keys(batch: MicroBatch) -> None:
        # A batch retried after a crash has its original input, which excludes later backfills.
        nonlocal may_be_retry
        if may_be_retry:
            backfilled_keys_df = (
                warehouse.read(backfill_log).filter(is_seen).select(*keys)
            )
            new_df = null_safe_lookup_join(
                batch.rows, backfilled_keys_df, keys, "left_anti"
            )
            batch = replace(batch, rows=new_df, counts=count_rows(new_df, count_by))
        may_be_retry = False
        process_batch(batch)

    return run.start(
        deduplicated_df.dropna(subset="received_at"),
        process_new_keys,
        "update",
        count_by,
    )


def write_valid_messages(batch: MicroBatch, table: Table, parsed_df: DataFrame) -> None:
    """Append a batch's valid messages to `table` and log its row counts by rejection reason."""
    batch.append(table, as_deliveries(filter_valid_messages(parsed_df)))
    rejected_counts = dict(batch.counts)
    written_count = rejected_counts.pop(None, 0)
    log.info(
        "%s, batch %d: wrote %d, rejected %s",
        table.name,
        batch.number,
        written_count,
        rejected_counts,
    )


def store_first_seen(
    messages: DataFrame, run: StreamRun, table: Table = DELIVERIES, **stamps: object
) -> StreamingQuery:
    """Write each new order's first message if valid; otherwise exclude the order permanently.

    Deduplication state never expires. `stamps` provides values for audit columns that trace
    each row to the stream execution that wrote it.
    """
    run.warehouse.ensure(table)

    def process_batch(batch: MicroBatch) -> None:
        write_valid_messages(batch, table, with_literal_columns(batch.rows, stamps))

    return start_deduplication_stream(
        parse_messages_with_metrics(messages), run, table, process_batch
    )


def store_first_valid(
    messages: DataFrame,
    run: StreamRun,
    table: Table = DELIVERIES,
    keys: Sequence[str] = ("pedido_id",),
) -> StreamingQuery:
    """Write the first valid message per new key. Add `estado` to `keys` to keep status changes."""
    run.warehouse.ensure(table)

    def process_batch(batch: MicroBatch) -> None:
        batch.append(table, as_deliveries(batch.rows))

    valid_df = filter_valid_messages(parse_messages_with_metrics(messages))
    return start_deduplication_stream(
        valid_df, run, table, process_batch, keys, invalid_blocks=False
    )


def store_all_valid(
    messages: DataFrame, run: StreamRun, table: Table = DELIVERIES
) -> StreamingQuery:
    """Write all valid messages, including duplicates. No key is needed, so the ID may be null."""
    run.warehouse.ensure(table)
    parsed_df = parse_messages_with_metrics(messages, allow_null_id=True)
    return run.start(
        parsed_df,
        lambda batch: write_valid_messages(batch, table, batch.rows),
        count_by="reason",
    )


def store_with_dead_letters(
    messages: DataFrame,
    run: StreamRun,
    table: Table = DELIVERIES,
    memory: timedelta | None = None,
) -> StreamingQuery:
    """Write each message once: parsed to `table` if valid, otherwise raw to `DEAD_LETTERS`.

    `memory` is the deduplication state TTL; see `drop_redeliveries`.
    """
    run.warehouse.ensure(table, DEAD_LETTERS)

    def process_batch(batch: MicroBatch) -> None:
        batch.append(DEAD_LETTERS, batch.rows.dropna(subset="reason"))
        write_valid_messages(batch, table, batch.rows)

    return run.start(
        parse_messages(drop_redeliveries(messages, memory)),
        process_batch,
        count_by="reason",
    )


def store_once_per_period(
    messages: DataFrame,
    run: StreamRun,
    table: Table = DELIVERIES,
    period: timedelta = QUEUE_RETENTION,
) -> StreamingQuery:
    """Write a valid message unless it arrived within `period` of its order's last written one.

    An order's state expires when its period ends. Spark's `dropDuplicatesWithinWatermark` only
    guarantees a minimum period, so its result would depend on the batch boundaries.
    """
    run.warehouse.ensure(table)
    state = CheckpointedBatchState(run, RUNNING_PERIODS)
    period_micros = period // timedelta(microseconds=1)
    arrival_micros = F.unix_micros("received_at")
    is_eligible = F.col("end_micros").isNull() | (arrival_micros >= F.col("end_micros"))

    def compute_period_ends(df: DataFrame) -> DataFrame:
        return df.select(
            "pedido_id", (arrival_micros + period_micros).alias("end_micros")
        )

    def process_batch(batch: MicroBatch) -> None:
        min_arrival, max_arrival = batch.rows.agg(
            F.min(arrival_micros), F.max(arrival_micros)
        ).first()
        active_periods_df = state.before(batch)
        with ScratchSpace(run.warehouse.spark) as scratch:
            # A batch that spans several periods can write an order once per period.
            period_dfs, candidates_df = [], batch.rows.join(
                active_periods_df, "pedido_id", "left"
            )
            for _ in range((max_arrival - min_arrival) // period_micros + 1):
                eligible_df = candidates_df.filter(is_eligible).drop("end_micros")
                period_dfs.append(
                    scratch.materialize(
                        first_per_key(eligible_df, ["pedido_id"], ARRIVAL_ORDER)
                    )
                )
                if period_dfs[-1].isEmpty():
                    break
                candidates_df = batch.rows.join(
                    compute_period_ends(period_dfs[-1]), "pedido_id"
                )
            output_df = union_all(period_dfs)
            batch.append(table, as_deliveries(output_df))
            all_periods_df = active_periods_df.unionByName(
                compute_period_ends(output_df)
            )
            state.save(batch, all_periods_df.filter(F.col("end_micros") > max_arrival))

    return run.start(
        filter_valid_messages(parse_messages_with_metrics(messages)), process_batch
    )


def gate_requests(
    requests: DataFrame, run: StreamRun, outgoing: str, memory: timedelta | None = None
) -> StreamingQuery:
    """Publish accepted requests to `outgoing` as JSON Lines; log all responses in `REQUEST_LOG`.

    `memory` is the deduplication state TTL; see `drop_redeliveries`.
    """
    run.warehouse.ensure(REQUEST_LOG)

    def process_batch(batch: MicroBatch) -> None:
        # Unescaped line breaks in valid JSON are only whitespace, so they are safe to replace.
        json_line = F.translate("published", "\r\n", "  ")
        batch.append_text(outgoing, batch.rows.filter("accepted").select(json_line))
        batch.append(REQUEST_LOG, batch.rows)

    return run.start(
        validate_requests(drop_redeliveries(requests, memory)), process_batch
    )
