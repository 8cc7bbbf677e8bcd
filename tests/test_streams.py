"""Test streaming jobs one micro-batch at a time, including restarts and crash recovery."""

from __future__ import annotations

import json
import logging
import os
from dataclasses import replace
from datetime import timedelta
from functools import partial
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from comanda.plans.backfill import backfill_deliveries
from comanda.sources.messages import from_kafka_records, stream_message_files
from comanda.sources.snapshot import Snapshot
from comanda.storage import files
from comanda.storage.files import SharedPath
from comanda.streaming import deliveries, duckdb_sql, monitors
from comanda.streaming.queries import delivery_ingest_gate
from comanda.streaming.runner import MicroBatch, await_with_progress
from comanda.streaming.state import CheckpointedBatchState
from comanda.tables import DELIVERIES, DELIVERY_MESSAGES, SALES, SALES_FINAL
from tests.support import (
    create_arrow_table,
    assert_matches_sql,
    assert_rows,
    list_data_files,
    day,
    create_df,
    timestamp_at,
    make_payload,
    collect_rows,
    run_sql,
)


@pytest.fixture
def feed(spark, run, tmp_path):
    """Return a helper that writes (arrival, payload) pairs to one file and runs a job until caught up."""
    input_dir = tmp_path / "inbox"
    message_ids = {}
    file_counter = count()
    input_dir.mkdir()

    def process_batch(job, *messages):
        rows = [
            (message_ids.setdefault(message, len(message_ids)), *message)
            for message in messages
        ]
        if rows:
            pq.write_table(
                create_arrow_table(DELIVERY_MESSAGES, rows),
                input_dir / f"{next(file_counter)}.parquet",
            )
        await_with_progress(job(stream_message_files(spark, str(input_dir)), run))

    return process_batch


@pytest.fixture
def crash_after(monkeypatch):
    """Return a helper that patches a function to raise once, after the original call completes."""

    def inject_failure(target, name):
        original = getattr(target, name)

        def call_then_raise(*args):
            original(*args)
            monkeypatch.setattr(target, name, original)
            raise OSError("made-up crash")

        monkeypatch.setattr(target, name, call_then_raise)
        return pytest.raises(StreamingQueryException, match="made-up crash")

    return inject_failure


def read_statuses(run, table=DELIVERIES):
    return run.warehouse.read(table).select("pedido_id", "estado")


def test_deduplication_state_survives_restarts_and_crash_after_write(
    feed, run, crash_after, caplog
):
    caplog.set_level(logging.INFO, "comanda")
    job = deliveries.store_first_seen
    first_batch = [
        (timestamp_at(minutes=1), make_payload(1, "EN_RUTA")),
        (timestamp_at(), make_payload(1)),
    ]
    feed(
        job,
        *first_batch,
        (timestamp_at(), make_payload(2, monto=-5)),
        (timestamp_at(), "{"),
    )
    assert "wrote 1, rejected {'negative_monto': 1}" in caplog.text

    later_messages = [
        (timestamp_at(days=400), make_payload(order_id, "COMPLETADO"))
        for order_id in (1, "2", 3)
    ]
    with crash_after(MicroBatch, "append"):
        feed(job, *first_batch, *later_messages)
    feed(job)
    assert_rows(read_statuses(run), [(1, "RECIBIDO"), (3, "COMPLETADO")])

    files_before = list_data_files(run.warehouse, DELIVERIES)
    feed(job)
    assert list_data_files(run.warehouse, DELIVERIES) == files_before


def test_deduplicates_against_orders_stored_before_first_run(spark, feed, run):
    existing_rows = [(order_id, "OLD", None, 1.0, None) for order_id in (1, 1, 2, None)]
    run.warehouse.append(DELIVERIES, create_df(spark, DELIVERIES, existing_rows))
    feed(
        deliveries.store_first_seen,
        (timestamp_at(), make_payload(1)),
        (timestamp_at(), make_payload(3)),
    )
    feed(
        deliveries.store_first_seen,
        *[(timestamp_at(days=1), make_payload(order_id)) for order_id in (2, 3, 4)],
    )
    assert_rows(
        read_statuses(run),
        [*(row[:2] for row in existing_rows), (3, "RECIBIDO"), (4, "RECIBIDO")],
    )


@pytest.mark.parametrize("stored", [[], [(9, "OLD")]], ids=["empty", "filled"])
@pytest.mark.parametrize(
    "job", [deliveries.store_first_seen, deliveries.store_first_valid]
)
def test_backfill_between_runs_does_not_duplicate_orders(spark, feed, run, job, stored):
    run.warehouse.append(DELIVERIES, create_df(spark, DELIVERIES, stored))
    feed(job, (timestamp_at(), make_payload(1)))
    payloads = [make_payload(1), make_payload(2), make_payload(3, monto=-1)]
    archive_df = create_df(
        spark, DELIVERY_MESSAGES, [(n, timestamp_at(), payloads[n]) for n in range(3)]
    )
    for _ in range(2):
        backfill_deliveries(run.warehouse, archive_df)
        feed(
            job,
            *[
                (timestamp_at(days=9), make_payload(order_id, "LATER"))
                for order_id in (1, 2, 3, 4, 9)
            ],
        )
    corrected_rows = [(3, "LATER")] if job is deliveries.store_first_valid else []
    expected = [
        (1, "RECIBIDO"),
        (2, "RECIBIDO"),
        (4, "LATER"),
        *(stored or [(9, "LATER")]),
    ]
    assert_rows(read_statuses(run), expected + corrected_rows)


@pytest.mark.parametrize(
    "crash", [(deliveries, "as_deliveries"), (files, "write_complete")]
)
def test_backfill_after_mid_batch_crash_does_not_duplicate_orders(
    spark, feed, run, crash_after, crash
):
    with crash_after(*crash):
        feed(
            deliveries.store_first_seen,
            (timestamp_at(), make_payload(1)),
            (timestamp_at(), make_payload(2)),
        )
    backfill_deliveries(
        run.warehouse,
        create_df(spark, DELIVERY_MESSAGES, [(0, timestamp_at(), make_payload(1))]),
    )
    feed(deliveries.store_first_seen, (timestamp_at(days=1), make_payload(1)))
    assert_rows(read_statuses(run), [(1, "RECIBIDO"), (2, "RECIBIDO")])


@pytest.mark.parametrize(("memory", "rows"), [(None, 1), (timedelta(0), 2)])
def test_deduplication_state_expires_only_with_bounded_retention(
    feed, run, memory, rows
):
    job = partial(deliveries.store_with_dead_letters, memory=memory)
    for order_id in (1, 2, 1):
        feed(job, (timestamp_at(), make_payload(order_id)))
    assert read_statuses(run).filter("pedido_id = 1").count() == rows


def test_replay_preserves_batches_when_mtime_cannot_be_set(
    spark, awkward, run, monkeypatch
):
    move_to = SharedPath.move_to
    set_modified = SharedPath.set_modified
    clock = count(10**12, 1000)

    def move_and_update_mtime(source, target):
        move_to(source, target)
        set_modified(target, next(clock))

    monkeypatch.setattr(SharedPath, "set_modified", lambda *_: False)
    monkeypatch.setattr(SharedPath, "move_to", move_and_update_mtime)
    query = deliveries.store_first_seen(Snapshot(spark, awkward).message_stream(3), run)
    await_with_progress(query)
    assert len(query.recentProgress) == 3
    assert_matches_sql(
        run.warehouse.read(DELIVERIES), awkward, duckdb_sql.FIRST_SEEN_DELIVERIES
    )


def test_earlier_arrival_in_later_batch_is_deduplicated(feed, run):
    job = deliveries.store_first_valid
    feed(
        job,
        (timestamp_at(hours=1), make_payload(1, "EN_RUTA")),
        (timestamp_at(), make_payload(2, monto=None)),
    )
    feed(
        job,
        (timestamp_at(), make_payload(1)),
        (timestamp_at(hours=2), make_payload(2, "EN_COCINA")),
    )
    assert_rows(read_statuses(run), [(1, "EN_RUTA"), (2, "EN_COCINA")])


def test_deduplication_periods_expire_at_boundary_and_are_evicted(
    spark, feed, run, crash_after
):
    job = deliveries.store_once_per_period
    period_end = timestamp_at(days=7)
    feed(job, (timestamp_at(), make_payload(1)), (timestamp_at(), make_payload(2)))
    with crash_after(CheckpointedBatchState, "save"):
        feed(
            job,
            (period_end - timedelta(microseconds=1), make_payload(1)),
            (period_end, make_payload(1)),
        )
    feed(job, (timestamp_at(days=13), make_payload(1)))

    written_df = run.warehouse.read(DELIVERIES).select("pedido_id", "created_at")
    assert_rows(written_df, [(1, timestamp_at()), (2, timestamp_at()), (1, period_end)])
    latest_state_dir = max(
        Path(run.checkpoint, deliveries.RUNNING_PERIODS.name).iterdir()
    )
    assert_rows(
        spark.read.parquet(str(latest_state_dir / "data")).select("pedido_id"), [(1,)]
    )


def test_dead_letter_job_processes_late_messages_and_skips_redeliveries(feed, run):
    job = deliveries.store_with_dead_letters
    latest_messages = [
        (timestamp_at(days=90), "[]"),
        (timestamp_at(days=90), make_payload(1)),
    ]
    feed(job, *latest_messages, *latest_messages)
    feed(job, *latest_messages)
    feed(job, (timestamp_at(), make_payload(None)), (timestamp_at(), make_payload(2)))
    reasons_df = run.warehouse.read(deliveries.DEAD_LETTERS).select("reason")
    assert_rows(reasons_df, [("not_json_object",), ("bad_pedido_id",)])
    assert_rows(read_statuses(run), [(1, "RECIBIDO"), (2, "RECIBIDO")])


def test_live_summary_updates_after_every_batch(feed, run):
    feed(monitors.keep_live_summary, (timestamp_at(), make_payload(1, monto=0.1)))
    summary_view = monitors.LIVE_SUMMARY_VIEW
    assert_rows(run.warehouse.view(summary_view), [(day(2), "RECIBIDO", 1, 0.1, 0.1)])
    late_messages = [
        (timestamp_at(days=60), make_payload(order_id, monto=0.15))
        for order_id in (1, 2)
    ]
    feed(monitors.keep_live_summary, *late_messages)
    assert_rows(run.warehouse.view(summary_view), [(day(2), "RECIBIDO", 2, 0.25, 0.13)])


def test_current_status_ignores_stale_events_and_replayed_batches(
    feed, run, crash_after
):
    job = monitors.keep_current_status
    feed(
        job,
        *[
            (timestamp_at(), make_payload(order_id, "EN_RUTA", timestamp_at(hours=1)))
            for order_id in (1, 2)
        ],
    )
    older_event = make_payload(1, "RECIBIDO")
    newer_event = make_payload(2, "COMPLETADO", timestamp_at(hours=2))
    with crash_after(monitors, "replace_by_key"):
        feed(
            job,
            (timestamp_at(days=3), older_event),
            (timestamp_at(days=3), newer_event),
        )
    feed(job)
    assert_rows(
        read_statuses(run, monitors.CURRENT_STATUS), [(1, "EN_RUTA"), (2, "COMPLETADO")]
    )


def test_future_dated_event_is_logged_and_does_not_close_windows(feed, run, caplog):
    caplog.set_level(logging.INFO, "comanda")
    job = monitors.keep_window_totals
    feed(
        job,
        (timestamp_at(), make_payload(1)),
        *[(timestamp_at(), make_payload(2, at=timestamp_at(days=4000)))] * 2,
    )
    feed(
        job,
        (
            timestamp_at(hours=2),
            make_payload(3, "EN_RUTA", timestamp_at(hours=2, minutes=5)),
        ),
    )
    feed(
        job,
        (timestamp_at(hours=2), make_payload(4)),
        (timestamp_at(hours=2, seconds=1), make_payload(5)),
    )

    totals_df = run.warehouse.read(monitors.WINDOW_TOTALS).filter("estado = 'RECIBIDO'")
    expected = [(timestamp_at(minutes=-15 * n), 2, 20.0) for n in range(4)]
    assert_rows(
        totals_df.select("window_start", "event_count", "monto_total"), expected
    )
    assert "{'too_early': 1, 'too_late': 0}" in caplog.text
    assert "{'too_early': 0, 'too_late': 1}" in caplog.text


def test_overdue_order_alerts_once_when_other_orders_advance_stream_time(
    feed, run, crash_after
):
    job = monitors.alert_overdue_orders
    deadline = timestamp_at(minutes=90)
    feed(
        job,
        (timestamp_at(), make_payload(1)),
        (timestamp_at(), make_payload(2)),
        (deadline, make_payload(1, "EN_RUTA")),
    )
    assert run.warehouse.read(monitors.OVERDUE_ORDERS).isEmpty()
    with crash_after(CheckpointedBatchState, "save"):
        feed(
            job,
            (deadline, make_payload(2, "ANULADO")),
            (timestamp_at(minutes=91), make_payload(3, "ANULADO")),
        )
    feed(
        job,
        (timestamp_at(hours=5), make_payload(1)),
        (timestamp_at(hours=9), make_payload(1, "COMPLETADO")),
    )
    assert_rows(
        run.warehouse.read(monitors.OVERDUE_ORDERS),
        [(1, timestamp_at(), deadline, "EN_RUTA")],
    )


@pytest.mark.parametrize("batches", [1, 6])
@pytest.mark.parametrize(
    ("job", "table", "statement"),
    [
        (
            deliveries.store_once_per_period,
            DELIVERIES,
            duckdb_sql.DEDUPLICATED_WITHIN_WEEK,
        ),
        (
            monitors.alert_overdue_orders,
            monitors.OVERDUE_ORDERS,
            duckdb_sql.OVERDUE_ORDERS,
        ),
    ],
    ids=["once_per_period", "overdue_orders"],
)
def test_results_are_independent_of_batch_boundaries(
    spark, awkward, run, job, table, statement, batches
):
    await_with_progress(job(Snapshot(spark, awkward).message_stream(batches), run))
    assert_matches_sql(run.warehouse.read(table), awkward, statement)


def test_ingest_validation_matches_python_json_parser(spark, awkward):
    def build_expected_response(payload, arrival_time):
        try:
            event = json.loads(payload or "")
        except ValueError:
            event = None
        if not isinstance(event, dict):
            return False, "Not a JSON object", None, None
        for field in ("pedido_id", "estado", "fecha_evento", "monto"):
            if field not in event:
                return False, f"Missing field: {field}", None, None
        return (
            True,
            None,
            arrival_time,
            event | {"created_at": arrival_time.isoformat("T", "microseconds")},
        )

    requests = collect_rows(
        run_sql(awkward, "SELECT DISTINCT * FROM delivery_messages")
    )
    responses = collect_rows(delivery_ingest_gate(spark, awkward))
    assert len(responses) == len(requests)
    assert {
        message_id: (*row, payload and json.loads(payload))
        for message_id, *row, payload in responses
    } == {
        message_id: build_expected_response(payload, arrival_time)
        for message_id, arrival_time, payload in requests
    }


def test_ingest_publishes_each_accepted_request_exactly_once(
    feed, tmp_path, crash_after
):
    def start_ingest(requests_df, run):
        return deliveries.gate_requests(requests_df, run, str(tmp_path / "outgoing"))

    event = {"pedido_id": "web-1", "estado": "añejo", "fecha_evento": None, "monto": -1}
    request = (timestamp_at(), json.dumps(event, indent=1, ensure_ascii=False))
    with crash_after(MicroBatch, "append_text"):
        feed(start_ingest, request, request, (timestamp_at(), "{}"))
    feed(start_ingest, request)

    file_contents = [
        file.read_text("utf-8") for file in (tmp_path / "outgoing").glob("*.txt")
    ]
    published = [json.loads(line) for line in "".join(file_contents).splitlines()]
    assert published == [event | {"created_at": "2026-03-02T00:00:00.000000+00:00"}]


def test_delivery_stream_consumes_ingest_output(spark, feed, run, tmp_path):
    output_dir = str(tmp_path / "outgoing")
    requests = [
        (
            timestamp_at(hours=2),
            make_payload(1, "EN_RUTA", created_at="2001-01-01T00:00:00"),
        )
    ]
    requests += [
        (timestamp_at(hours=1), make_payload(1)),
        (timestamp_at(), make_payload(2, monto=-1)),
    ]
    feed(partial(deliveries.gate_requests, outgoing=output_dir), *requests)

    published_df = stream_message_files(spark, output_dir, "text")
    await_with_progress(
        deliveries.store_first_seen(
            published_df, replace(run, checkpoint=str(tmp_path / "next"))
        )
    )
    assert_rows(
        run.warehouse.read(DELIVERIES),
        [(1, "RECIBIDO", timestamp_at(), 10.0, timestamp_at(hours=1))],
    )


def test_parses_kafka_records_and_rejects_invalid_utf8(spark):
    # The last value is deliberately invalid UTF-8.
    values = [
        make_payload(1).encode(),
        make_payload(2).encode(),
        make_payload(3).encode().replace(b"B", b"\xff"),
    ]
    kafka_df = spark.createDataFrame(
        [(n % 2, n // 2, timestamp_at(), value) for n, value in enumerate(values)],
        "partition int, offset bigint, timestamp timestamp, value binary",
    )
    parsed_df = deliveries.parse_messages_with_metrics(
        from_kafka_records(kafka_df)
    ).orderBy("message_id")
    expected = [(1, None), (2, None), (None, "not_json_object")]
    assert collect_rows(parsed_df.select("pedido_id", "reason")) == expected
