"""Snapshots: directories with one `<table>.parquet` per raw feed and warehouse table.

Reports read a snapshot directly. Jobs that modify tables run on a copy in the shared scratch
directory, so they can be dry-run without writing to the snapshot. A warehouse location can also
be used as a snapshot of its tables.
"""

from __future__ import annotations

from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comanda.session import bulk_settings, run_concurrently
from comanda.sources import replay
from comanda.sources.csv_feeds import FeedStream
from comanda.sources.messages import read_message_files
from comanda.sources.text_files import TextFolder
from comanda.storage import working_copies
from comanda.storage.files import SharedPath
from comanda.storage.scratch import ScratchSpace
from comanda.storage.warehouse import Warehouse
from comanda.tables import BUCKET_FILES, DELIVERY_MESSAGES, Feed, Table

# Defaults for the named queries: the run date and the last date already merged.
RUN_DATE = date(2026, 3, 23)
LAST_MERGED_DATE = date(2026, 3, 1)

REPLAY_BATCHES = 3

# A working copy is shuffled by date only if its files would otherwise average fewer rows than this.
MIN_ROWS_PER_FILE = 10_000


class Snapshot:
    """Reads a snapshot directory and creates working copies of its data."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @cached_property
    def scratch(self) -> ScratchSpace:
        """The scratch space that holds the working copies."""
        return ScratchSpace(self.spark)

    def read(self, table: Table) -> DataFrame:
        """Read a table with its declared schema. Columns missing from the file are null."""
        df = self.spark.read.schema(table.schema).parquet(self._path(table))
        return df.select(*table.columns)

    def messages(self) -> DataFrame:
        """Read the stored delivery messages, ready for parsing."""
        return read_message_files(self.spark, self._path(DELIVERY_MESSAGES))

    def warehouse(self, *tables: Table) -> Warehouse:
        """Copy the tables to a new warehouse, with only the columns present in the snapshot."""
        warehouse = Warehouse(self.spark, self.scratch.new_path("warehouse"))
        working_copies.register_for_cleanup(warehouse)
        run_concurrently(
            self.spark, *[partial(self._copy, table, warehouse) for table in tables]
        )
        return warehouse

    def feed_files(self, feed: Feed, with_origin: bool = False) -> TextFolder:
        """Export a raw feed to a directory of CSV files."""
        folder = self.scratch.new_path(feed.name)
        return replay.write_feed_files(self.read(feed.raw), feed, folder, with_origin)

    def archive_files(self, prefix: str) -> TextFolder:
        """Export the archived files whose names start with `prefix` to a directory."""
        files_df = self.read(BUCKET_FILES).filter(F.col("file_name").startswith(prefix))
        return replay.write_archive_files(files_df, self.scratch.new_path("archive"))

    def upload_stream(
        self, feed: Feed, num_batches: int = REPLAY_BATCHES
    ) -> FeedStream:
        """Replay a raw feed as a stream in upload order."""
        folder = self.scratch.new_path("uploads")
        return replay.replay_uploads(self.read(feed.raw), feed, folder, num_batches)

    def message_stream(self, num_batches: int = REPLAY_BATCHES) -> DataFrame:
        """Replay the delivery messages as a stream in arrival order."""
        folder = self.scratch.new_path("messages")
        return replay.replay_messages(self.read(DELIVERY_MESSAGES), folder, num_batches)

    def _path(self, table: Table) -> str:
        export_path = f"{self.folder}/{table.name}.parquet"
        table_path = f"{self.folder}/{table.name}"
        return (
            table_path if SharedPath(self.spark, table_path).exists() else export_path
        )

    def _copy(self, table: Table, warehouse: Warehouse) -> None:
        source_columns = self.spark.read.parquet(self._path(table)).columns
        df = self.read(table)
        partition_column = table.partitioned_by
        with bulk_settings(self.spark):
            clustered = partition_column is not None and _avoids_small_files(
                df, partition_column
            )
            warehouse.append(table.limited_to(source_columns), df, clustered=clustered)


def _avoids_small_files(rows: DataFrame, partition_column: str) -> bool:
    """Return whether an unshuffled partitioned write averages at least `MIN_ROWS_PER_FILE`."""
    rows_per_file_df = rows.groupBy(F.spark_partition_id(), partition_column).count()
    return (rows_per_file_df.agg(F.avg("count")).first()[0] or 0) >= MIN_ROWS_PER_FILE
