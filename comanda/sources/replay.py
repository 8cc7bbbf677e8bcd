"""Replay stored raw feeds in their original form, as files and streams.

Used to reprocess a recorded period through a job. Rows are passed through unchanged.
"""

from __future__ import annotations

import time
from collections.abc import Iterator, Sequence
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comanda.sources.csv_feeds import FeedStream, stream_feed
from comanda.sources.messages import stream_message_files
from comanda.sources.splits import repartition_small_scan
from comanda.sources.text_files import TextFolder
from comanda.storage.files import SharedPath
from comanda.tables import ARRIVAL_ORDER, UPLOAD_ORDER, Feed

ROWS_PER_TASK = 1_000_000

# File systems limit file name length, so longer labels are split across nested directories.
_LABEL_WIDTH = 200

_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def estimate_partitions_per_batch(df: DataFrame, num_batches: int = 1) -> int:
    """Return a per-batch partition count that bounds partition size and uses all cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return max(parallelism, df.count() // (num_batches * ROWS_PER_TASK) + 1)


def write_feed_files(
    raw_df: DataFrame, feed: Feed, folder: str, with_origin: bool
) -> TextFolder:
    """Write a raw feed to a new directory as CSV with headers and optional origin columns."""
    text_folder = _build_text_folder(raw_df, feed, folder, with_origin)
    _write_csv(repartition_small_scan(raw_df), feed, text_folder)
    return text_folder


def write_archive_files(files_df: DataFrame, folder: str) -> TextFolder:
    """Write each row's text to its own file, with the upload time and name encoded in the path.

    Spark's writers cannot set file names, so tasks write through PyArrow file systems. Task
    retries are idempotent. File names are percent-encoded to prevent path traversal.
    """
    target = SharedPath(files_df.sparkSession, folder)
    target.make_folder()
    uri, width = target.arrow_uri, _LABEL_WIDTH

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for batch in batches:
            for name, uploaded_micros, text in zip(*batch.to_pydict().values()):
                label = f"{uploaded_micros}+{quote(name, safe='')}"
                parts = [
                    f"@{label[i : i + width]}" for i in range(0, len(label), width)
                ]
                if len(parts) > 1:
                    fs.create_dir("/".join([root, *parts[:-1]]))
                with fs.open_output_stream(
                    "/".join([root, *parts]), compression=None
                ) as file:
                    file.write(text.encode())
            yield batch.select(["file_name"])

    archive_df = repartition_small_scan(files_df).select(
        "file_name", F.unix_micros("uploaded_at"), "file_text"
    )
    archive_df.mapInArrow(write_files, "file_name string").write.format("noop").mode(
        "append"
    ).save()
    return TextFolder(str(target), labelled=True)


def replay_messages(messages_df: DataFrame, folder: str, num_batches: int) -> DataFrame:
    """Stream stored messages in arrival order, in roughly `num_batches` micro-batches."""
    _range_partition(messages_df, ARRIVAL_ORDER, num_batches).write.parquet(folder)
    files_per_batch = _queue_files(
        SharedPath(messages_df.sparkSession, folder), num_batches
    )
    return stream_message_files(
        messages_df.sparkSession, folder, files_per_batch=files_per_batch
    )


def replay_uploads(
    raw_df: DataFrame, feed: Feed, folder: str, num_batches: int
) -> FeedStream:
    """Stream a raw feed as CSV files in upload order, in roughly `num_batches` micro-batches."""
    text_folder = _build_text_folder(raw_df, feed, folder, with_origin=True)
    _write_csv(_range_partition(raw_df, UPLOAD_ORDER, num_batches), feed, text_folder)
    files_per_batch = _queue_files(SharedPath(raw_df.sparkSession, folder), num_batches)
    return stream_feed(raw_df.sparkSession, text_folder, feed, files_per_batch)


def _build_text_folder(
    raw_df: DataFrame, feed: Feed, folder: str, with_origin: bool
) -> TextFolder:
    multiline_df = raw_df.filter(F.concat_ws("", *feed.columns).rlike("[\r\n]"))
    return TextFolder(
        folder, multiline=not multiline_df.isEmpty(), with_origin=with_origin
    )


def _write_csv(raw_df: DataFrame, feed: Feed, text_folder: TextFolder) -> None:
    output_df = raw_df.select(
        *(feed.raw.columns if text_folder.with_origin else feed.columns)
    )
    output_df.write.options(**_CSV_DIALECT, quoteAll=text_folder.multiline).csv(
        text_folder.path
    )


def _range_partition(
    df: DataFrame, order_by: Sequence[str], num_batches: int
) -> DataFrame:
    """Range-partition the rows, with one partition per task per batch."""
    num_partitions = num_batches * estimate_partitions_per_batch(df, num_batches)
    tagged_df = df.withColumn("_origin", F.spark_partition_id())
    return tagged_df.repartitionByRange(num_partitions, *order_by, "_origin").drop(
        "_origin"
    )


def _queue_files(folder: SharedPath, num_batches: int) -> int:
    """Set modification times in file name order and return the number of files per batch.

    File streams process the oldest files first. Object stores cannot set modification times, so
    files are renamed instead, which rewrites them with a new timestamp.
    """
    files = folder.children()
    start_seconds = int(time.time()) - len(files)
    if not all(
        file.set_modified((start_seconds + i) * 1000) for i, file in enumerate(files)
    ):
        for file in files:
            file.move_to(folder / f"queued-{file.name}")
        mtimes = [file.modified() for file in folder.children()]
        if mtimes != sorted(mtimes):
            raise OSError(
                f"the files in {folder} cannot be put into the order of their arrival"
            )
    return -(-len(files) // num_batches)
