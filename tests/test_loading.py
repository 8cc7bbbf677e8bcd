"""Test validation rules, staging loads and archive imports with realistic input files."""

from __future__ import annotations

import os

import pytest
from comanda.quality import feeds
from comanda.quality.feed_rules import (
    upper_bound_rule,
    clean_rows,
    validate_rows,
    record_rules,
    scheduled_rules,
)
from comanda.quality.queries import load_quality_alerts
from comanda.session import session_settings
from comanda.sources.csv_feeds import read_feed
from comanda.sources.snapshot import Snapshot
from comanda.sources.text_files import TextFolder
from comanda.storage.scratch import ScratchSpace
from comanda.tables import POS_ROWS, SALES, SALES_STAGING
from tests.support import (
    assert_rows,
    day,
    create_df,
    timestamp_at,
    collect_rows,
    write_files,
)

HEADER = "fecha,tienda,producto,cantidad,total\n"
RECORD = {
    "fecha": "2026-03-01",
    "tienda": "Sur",
    "producto": "Taco",
    "cantidad": "1",
    "total": "9",
}
SALE = (day(1), "Sur", "Taco", 1, 9.0)
SINGLE_SALE_FILES = {"a.csv": HEADER + "2026-03-01,Sur,Taco,1,9\n"}


def test_rejection_reasons_for_scheduled_and_record_rules(spark):
    cases = [
        ({}, None, None),
        ({"total": "0"}, None, None),
        ({"total": "-100"}, "negative", "negative_total"),
        ({"cantidad": "0"}, None, "cantidad_not_positive"),
        ({"cantidad": "-1"}, None, "cantidad_not_positive"),
        ({"cantidad": "abc"}, "untypable", "bad_cantidad"),
        ({"fecha": "2026-02-30"}, "untypable", "bad_fecha"),
        ({"tienda": None}, "incomplete", "missing_tienda"),
        ({"producto": ""}, "incomplete", "missing_producto"),
        ({"producto": "\t"}, None, "missing_producto"),
        ({"fecha": "soon", "total": " "}, "untypable", "missing_total"),
    ]
    raw_df = create_df(
        spark,
        POS_ROWS,
        [(1, 1, timestamp_at(), *(RECORD | c).values()) for c, _, _ in cases],
    )
    for reason_index, rules in ((1, scheduled_rules(SALES)), (2, record_rules(SALES))):
        reasons = [row.reason for row in validate_rows(raw_df, SALES, rules).collect()]
        assert reasons == [case[reason_index] for case in cases]


def test_clean_rows_handles_typed_input_with_different_schemas(spark):
    df = create_df(spark, SALES_STAGING, [SALE, SALE, (*SALE[:4], float("nan"))])
    renamed_df = df.toDF("Fecha", "TIENDA", "Producto", "Cantidad", "Total")
    assert_rows(clean_rows(renamed_df.selectExpr("*", "1 AS x"), SALES), [SALE])
    assert clean_rows(df.limit(0), SALES).dtypes == list(SALES_STAGING.columns.items())
    assert (
        validate_rows(df.drop("tienda"), SALES, record_rules(SALES)).first().reason
        == "missing_tienda"
    )
    assert (
        clean_rows(
            df, SALES, [*scheduled_rules(SALES), upper_bound_rule("total", 9)]
        ).count()
        == 0
    )


def test_read_feed_preserves_line_numbers_and_quoted_newlines_across_splits(
    spark, tmp_path
):
    text = (
        "\n" * 3000 + HEADER + "".join(f',"a""\r\n\nb",,{n},\r\n' for n in range(900))
    )
    folder = TextFolder(
        write_files(tmp_path / "sales", {"a.csv": text}), multiline=True
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        feed_df, skipped_df = read_feed(spark, folder, SALES, ScratchSpace(spark))
    expected = [(3002 + 3 * n, 'a"\r\n\nb', str(n)) for n in range(900)]
    assert_rows(feed_df.select("line_no", "tienda", "cantidad"), expected)
    assert skipped_df.isEmpty()
    assert "LocalRelation" not in skipped_df._jdf.queryExecution().analyzed().toString()


def test_every_raw_row_is_either_accepted_or_quarantined(spark, warehouse, awkward):
    raw_df = Snapshot(spark, awkward).read(POS_ROWS)
    feeds.quarantine_invalid_rows(warehouse, SALES, raw_df)
    valid_df = raw_df.join(
        warehouse.read(feeds.quarantine_table(SALES)), feeds.LINE_KEYS, "left_anti"
    )
    accepted_df = warehouse.read(feeds.accepted_table(SALES))
    assert valid_df.count() == accepted_df.count() > 0
    assert_rows(accepted_df, collect_rows(clean_rows(valid_df, SALES)))


def test_malformed_date_rejects_entire_upload(spark, warehouse):
    lines = [
        (1, 1, "2026-03-01"),
        (1, 2, "01/03/2026"),
        (2, 1, "2026-03-01"),
        (2, 2, None),
    ]
    raw_rows = [
        (upload_id, line_no, timestamp_at(), fecha, "Sur", "Taco", "1", "9")
        for upload_id, line_no, fecha in lines
    ]
    feeds.load_valid_uploads(warehouse, SALES, create_df(spark, POS_ROWS, raw_rows))
    assert_rows(warehouse.read(feeds.accepted_uploads_table(SALES)), raw_rows[2:])


def test_each_quality_alert_is_logged(spark, awkward, caplog):
    alert_count = load_quality_alerts(spark, awkward).filter("alert").count()
    assert caplog.text.count("rows accepted") == alert_count > 0
