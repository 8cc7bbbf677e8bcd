"""Tests for the daily batch: multi-day runs, failures, restarts, and its star schema and views."""

from __future__ import annotations

import logging
from datetime import date

import pytest

from comanda.plans import star
from comanda.plans.backfill import backfill_deliveries
from comanda.plans.rebuild import Received, rebuild_warehouse
from comanda.sources.text_files import TextFolder
from comanda.tables import (
    DELIVERIES,
    DELIVERY_MESSAGES,
    DIM_PRODUCT,
    DIM_STORE,
    ERP_ROWS,
    INVENTORY_FINAL,
    POS_ROWS,
    SALES,
    SALES_FINAL,
)
from tests.support import (
    assert_rows,
    day,
    create_df,
    timestamp_at,
    make_payload,
    collect_rows,
    write_files,
)

SALES_HEADER = "fecha,tienda,producto,cantidad,total\n"
STOCK_FILE = (
    "fecha,tienda,producto,stock\n2026-03-02,Sur,Taco,30\n2026-03-02,Depot,Sal,5\n"
)


def test_date_dimension_starts_five_years_before_leap_day(spark):
    date_rows = collect_rows(star.build_date_dimension(spark, date(2028, 2, 29)))
    assert date_rows[0] == (date(2023, 2, 28), 2023, 2, 28, 3, 1, "February", False)
    assert date_rows[-1][0] == date(2029, 2, 28)
    assert all(
        row[7] == (row[4] in (1, 7)) == (row[0].weekday() >= 5) for row in date_rows
    )


def test_backfill_is_idempotent(spark, warehouse):
    existing_rows = [(1, "EN_RUTA", None, 1.0, None), (None, None, None, None, None)]
    warehouse.append(DELIVERIES, create_df(spark, DELIVERIES, existing_rows))
    messages_df = create_df(
        spark, DELIVERY_MESSAGES, [(n, timestamp_at(), make_payload(n)) for n in (1, 2)]
    )
    for _ in range(2):
        backfill_deliveries(warehouse, messages_df)
        inserted_row = (2, "RECIBIDO", timestamp_at(), 10.0, timestamp_at())
        assert_rows(warehouse.read(DELIVERIES), [*existing_rows, inserted_row])


def test_rebuild_drops_stale_rows_and_applies_corrections(spark, warehouse, tmp_path):
    def create_source(file_name, text, table, rows):
        source_dir = write_files(tmp_path / file_name, {file_name: text})
        return Received(TextFolder(source_dir), create_df(spark, table, rows))

    warehouse.append(
        SALES_FINAL, create_df(spark, SALES_FINAL, [(day(9), "Stale", "Taco", 1, 1.0)])
    )
    csv_lines = (
        "2026-03-01,Sur,Flan,9,9\n2026-03-01,Sur,Flan,2,2\n2026-03-01,Sur,Taco,9,9\n"
    )
    correction = (
        1,
        1,
        timestamp_at(days=30_000),
        "2026-03-01",
        "Sur",
        "Taco",
        "3",
        "3",
    )
    messages = [(n, timestamp_at(), make_payload(n, "EN_RUTA")) for n in (1, 2)]
    rebuild_warehouse(
        warehouse,
        create_source("sales.csv", SALES_HEADER + csv_lines, POS_ROWS, [correction]),
        create_source("stock.csv", STOCK_FILE, ERP_ROWS, []),
        create_source(
            "events.json", f"[{make_payload(1)}]", DELIVERY_MESSAGES, messages
        ),
        day(3),
    )
    assert_rows(warehouse.view("vw_sales_daily"), [(day(1), "Sur", 5.0, 5, 2, 2.5)])
    statuses_df = warehouse.read(DELIVERIES).select("pedido_id", "estado")
    assert_rows(statuses_df, [(1, "RECIBIDO"), (2, "EN_RUTA")])
