"""Readers for the sales and inventory CSV feeds, resolving columns from each file's header.

Header names may appear in any case and order, and extra columns are allowed. A file is skipped
unless its header has each of the feed's columns exactly once. Fields are read as strings, because
a typed read would silently convert invalid values to null.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comanda.functions.csv_text import split_csv_line
from comanda.operators.columns import with_columns_evaluated_once
from comanda.quality.headers import parse_header_names, is_loadable
from comanda.sources.text_files import (
    TextFolder,
    as_text_folder,
    read_lines,
    list_possibly_empty_files,
    with_file_metadata,
)
from comanda.storage.scratch import ScratchSpace
from comanda.tables import Feed

_NO_HEADER = "no header"
_BLOCK_KEYS = ["file", "block"]


class ParsedFeed(NamedTuple):
    """The result of parsing a set of CSV files.

    `rows` has `file_name`, the raw `line`, and the columns of the feed's raw table. Unless the
    files provide them, upload_id is a hash of the file name and line_no is the physical line
    number. All fields are null if a line has malformed quoting or a different field count from
    its header. `skipped` has the `file_name` and `reason` for each skipped file.
    """

    rows: DataFrame
    skipped: DataFrame


class FeedStream(NamedTuple):
    """A stream of lines from a feed's files. All lines of a file arrive in one micro-batch."""

    lines: DataFrame
    folder: TextFolder
    feed: Feed

    def parse(self, batch: DataFrame, scratch: ScratchSpace) -> ParsedFeed:
        """Parse one micro-batch of `lines`."""
        return _parse_lines(batch, self.folder, self.feed, scratch)


def read_feed(
    spark: SparkSession, folder: TextFolder | str, feed: Feed, scratch: ScratchSpace
) -> ParsedFeed:
    """Read all of a feed's files as a single batch."""
    folder = as_text_folder(folder)
    rows, skipped = _parse_lines(read_lines(spark.read, folder), folder, feed, scratch)
    empty_files = list_possibly_empty_files(spark, folder).join(
        skipped, "file_name", "left_anti"
    )
    return ParsedFeed(
        rows, skipped.unionByName(empty_files.withColumn("reason", F.lit(_NO_HEADER)))
    )


def stream_feed(
    spark: SparkSession,
    folder: TextFolder | str,
    feed: Feed,
    files_per_batch: int | None = None,
) -> FeedStream:
    """Stream a feed's files from a folder, oldest file first."""
    folder = as_text_folder(folder)
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return FeedStream(read_lines(reader, folder), folder, feed)


def _parse_lines(
    lines: DataFrame, folder: TextFolder, feed: Feed, scratch: ScratchSpace
) -> ParsedFeed:
    """Parse lines into rows, joining headers by block so large files are spread across tasks."""
    lines = scratch.materialize(
        lines.withColumn("read_no", F.monotonically_increasing_id())
    )
    blocks = with_file_metadata(_build_block_metadata(lines, scratch), folder).drop(
        "modified_at"
    )
    header_error = F.concat(F.lit("unusable header: "), F.array_join("names", ","))
    skip_reason = F.when(F.isnull("header_no"), _NO_HEADER).when(
        ~is_loadable(F.col("names"), F.lit(feed.columns)), header_error
    )
    blocks = scratch.materialize(blocks.withColumn("reason", skip_reason))

    records = (
        lines.join(blocks.filter(F.isnull("reason")), _BLOCK_KEYS)
        .withColumn("line_no", F.col("read_no") + F.col("shift"))
        .filter(F.col("line_no") > F.col("header_no"))
        .select("file_name", "uploaded_at", "names", "line_no", "text")
    )
    records = _merge_multiline_records(records) if folder.multiline else records
    records = records.withColumn("line", _line_text()).filter(F.col("line") != "")

    def get_field(name: str) -> Column:
        index = F.array_position("names", name).cast("int") - 1
        return F.when(
            F.array_size("cells") == F.array_size("names"), F.get("cells", index)
        )

    lineage = {"upload_id": F.xxhash64("file_name")}
    lineage |= {name: F.col(name) for name in ("line_no", "uploaded_at")}
    if folder.with_origin:
        dtypes = feed.raw.columns
        lineage = {
            name: F.coalesce(get_field(name).try_cast(dtypes[name]), default)
            for name, default in lineage.items()
        }
    rows = with_columns_evaluated_once(
        records, cells=split_csv_line(F.col("line"))
    ).select(
        "file_name",
        "line",
        *[value.alias(name) for name, value in lineage.items()],
        *[get_field(name).alias(name) for name in feed.columns],
    )
    skipped = blocks.filter(F.col("block") == 0).select("file_name", "reason").dropna()
    return ParsedFeed(rows, skipped)


def _line_text() -> Column:
    """Return the line text without the trailing carriage return of a CRLF line ending."""
    text = F.col("text")
    return F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)


def _build_block_metadata(lines: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return each block's read_no-to-line_no offset (`shift`), file header and header line number."""
    first_non_empty = F.min(F.when(_line_text() != "", F.col("read_no")))
    block_stats = lines.groupBy(*_BLOCK_KEYS, "modified_at").agg(
        F.count("*").alias("lines"),
        F.min("read_no").alias("first_read_no"),
        F.coalesce(first_non_empty, F.min("read_no")).alias("read_no"),
    )
    file_window = Window.partitionBy("file")
    preceding_lines = F.sum("lines").over(file_window.orderBy("block")) - F.col("lines")
    header_candidate = F.struct((F.col("read_no") + F.col("shift")).alias("no"), "line")
    return (
        scratch.materialize(block_stats)
        .join(lines.select("read_no", _line_text().alias("line")), "read_no")
        .withColumn("shift", preceding_lines + 1 - F.col("first_read_no"))
        .withColumn(
            "header",
            F.min(F.when(F.col("line") != "", header_candidate)).over(file_window),
        )
        .select(
            *_BLOCK_KEYS,
            "modified_at",
            "shift",
            F.col("header.no").alias("header_no"),
            parse_header_names(F.col("header.line")).alias("names"),
        )
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge each line that starts inside a quoted field with the preceding line."""
    running_window = Window.partitionBy("file_name").orderBy("line_no")
    quote_count = F.regexp_count("text", F.lit('"'))
    is_record_start = (F.sum(quote_count).over(running_window) - quote_count) % 2 == 0
    record_lines = F.sort_array(F.collect_list(F.struct("line_no", "text")))["text"]
    return (
        lines.withColumn("begun_at", F.when(is_record_start, F.col("line_no")))
        .withColumn("begun_at", F.max("begun_at").over(running_window))
        .groupBy("file_name", "begun_at", "uploaded_at", "names")
        .agg(F.array_join(record_lines, "\n").alias("text"))
        .withColumnRenamed("begun_at", "line_no")
    )
