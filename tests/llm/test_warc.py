"""Tests for WARC round trips and for assembling captures from other crawlers' records."""

from __future__ import annotations

import gzip
import re
import zlib
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from comanda.llm.queries import warc_round_trip
from comanda.llm.warc_captures import assemble_captures, header_value
from comanda.llm.warc_files import read_warc, write_warc
from tests.llm import brute_force
from tests.llm.corpora import (
    create_df,
    generate_prose,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows


def make_warc_record(
    record_type: str,
    record_id: str,
    *concurrent_ids: str,
    block: bytes = b"",
    extra: str = "",
) -> bytes:
    """Build a synthetic WARC record as another crawler might write it."""
    link_headers = "".join(
        f"warc-concurrent-to:\r\n <{concurrent_id}>\r\n"
        for concurrent_id in concurrent_ids
    )
    header = f"WARC/1.0\r\nWARC-Type: {record_type}\r\nWARC-Record-ID: <{record_id}>\r\n{link_headers}{extra}"
    return (
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


def test_warc_round_trip_matches_brute_force(spark, corpus):
    pages = read_stored_rows(corpus, "pages", "page_id", "url", "html")
    result_df = warc_round_trip(spark, corpus)
    assert_rows(
        result_df.drop("target_uri", "host"),
        brute_force.expected_archive_records(pages),
    )
    assert result_df.filter(F.col("host").isNull()).isEmpty()


def test_written_files_follow_warc_spec_and_preserve_payloads(spark, tmp_path):
    output_dir = tmp_path / "an archive"
    warc_date = datetime(2026, 1, 2, tzinfo=UTC)
    pages = [
        (n, f"https://me@site.example/p {n}", generate_prose(n % 4, 300))
        for n in range(6)
    ]
    pages_df = with_conflicting_columns(create_df(spark, pages, "pages")).coalesce(1)
    files = write_warc(pages_df, str(output_dir), warc_date, file_bytes=3000).collect()
    assert (
        len(files) == len(list(output_dir.iterdir())) > 1
        and sum(row.pages for row in files) == 6
    )

    record_ids = []
    for data in (file.read_bytes() for file in output_dir.iterdir()):
        while data:
            decompressor = zlib.decompressobj(31)
            header, block = decompressor.decompress(data).split(b"\r\n\r\n", 1)
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and b"WARC-Date: 2026-01-02T00:00:00Z" in header
            )
            assert header.endswith(b"Content-Length: %d" % (len(block) - 4))
            record_ids += re.findall(
                rb"WARC-Record-ID: <urn:uuid:([-0-9a-f]{36})>", header
            )
            data = decompressor.unused_data
    assert len(set(record_ids)) == len(record_ids) == 3 * len(pages) + len(files)

    captures_df = assemble_captures(
        with_conflicting_columns(read_warc(spark, str(output_dir)), "payload")
    )
    round_trip_df = captures_df.select(
        header_value(F.col("metadata"), "page-id").cast("int"),
        header_value(F.col("requests"), "HOST"),
        F.coalesce("original.response.payload", "response.payload").cast("string"),
    )
    assert_rows(round_trip_df, [(n, "site.example", html) for n, _, html in pages])
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(output_dir))


def test_resolves_links_in_both_directions_and_reports_corrupt_records(spark, tmp_path):
    http_content_type = "Content-Type: application/http\r\n"
    (tmp_path / "plain.warc").write_bytes(
        make_warc_record("warcinfo", "info")
        + make_warc_record(
            "response",
            "r1",
            "q1",
            block=b"HTTP/1.0 200 OK\n\n\xff\r\n\r\n",
            extra=http_content_type,
        )
        + make_warc_record("metadata", "m2", "m1")
        + make_warc_record("request", "lonely", "missing")
        + make_warc_record("resource", "r2", "r3", block=b"raw")
        + make_warc_record("response", "cut", block=b"made-up damage")[:-9]
    )
    records_to_compress = (
        make_warc_record("request", "q1") * 2
        + make_warc_record("metadata", "m1", "q1")
        + make_warc_record("revisit", "r3", extra="WARC-Refers-To: <r1>\r\n")
        + make_warc_record("conversion", "c", "r2", "r3")
        + make_warc_record("revisit", "r4", extra="WARC-Refers-To: <elsewhere>\r\n")
    )
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(records_to_compress))
    (tmp_path / "broken.warc.gz").write_bytes(b"not gzip")
    (tmp_path / "notes.txt").write_text("ignored")

    captures_df = assemble_captures(read_warc(spark, str(tmp_path))).select(
        "response.record_id",
        F.array_join(F.concat("requests.record_id", "metadata.record_id"), ""),
        F.array_join("others.record_type", ""),
        F.coalesce("original.response.payload", "response.payload"),
    )
    expected = [
        ("<r1>", "<q1><m1><m2>", "", b"\xff\r\n\r\n"),
        ("<r2>", "", "conversion", b"raw"),
        ("<r3>", "", "conversion", b"\xff\r\n\r\n"),
        ("<r4>", "", "", b""),
        (None, "<lonely>", "", None),
        *[(None, "", "damaged", None)] * 2,
    ]
    assert_rows(captures_df, expected)


@pytest.mark.parametrize("shared", ["info", "missing", "note"])
def test_id_referenced_by_all_responses_does_not_merge_captures(
    spark, tmp_path, shared
):
    records = [
        make_warc_record("warcinfo", "info"),
        make_warc_record("metadata", "note", "r0"),
    ]
    for n in range(200):
        records.append(make_warc_record("response", f"r{n}", shared))
        records.append(make_warc_record("request", f"q{n}", f"r{n}", "info"))
    (tmp_path / "crawl.warc").write_bytes(b"".join(records))

    captures_df = assemble_captures(read_warc(spark, str(tmp_path))).select(
        "response.record_id", F.array_join("requests.record_id", ""), F.size("metadata")
    )
    expected = [
        (f"<r{n}>", f"<q{n}>", int(shared == "note" or n == 0)) for n in range(200)
    ]
    assert_rows(captures_df, expected)


@pytest.mark.parametrize("note_links", [[], ["r0"], ["r0", "r1"]])
def test_metadata_referenced_by_all_requests_does_not_merge_captures(
    spark, tmp_path, note_links
):
    records = [
        make_warc_record("metadata", "note", *note_links),
        make_warc_record("metadata", "remark", "note"),
    ]
    for n in range(200):
        records += [
            make_warc_record("response", f"r{n}"),
            make_warc_record("request", f"q{n}", f"r{n}", "note"),
        ]
    (tmp_path / "crawl.warc").write_bytes(b"".join(records))

    captures_df = assemble_captures(read_warc(spark, str(tmp_path))).select(
        "response.record_id",
        F.array_join(F.concat("requests.record_id", "metadata.record_id"), ""),
    )
    is_shared = len(note_links) != 1
    metadata_ids = "<note>" if is_shared else "<note><remark>"
    expected = [(None, "<remark>")] if is_shared else []
    for n in range(200):
        has_metadata = not note_links or f"r{n}" in note_links
        expected.append((f"<r{n}>", f"<q{n}>{metadata_ids if has_metadata else ''}"))
    assert_rows(captures_df, expected)
