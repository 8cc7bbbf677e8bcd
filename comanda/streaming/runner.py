"""Shared streaming utilities: run configuration, exactly-once output, and progress logging."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from comanda.session import session_settings
from comanda.storage.files import OwnedFolder, SharedPath, add_files_idempotently
from comanda.storage.warehouse import Warehouse
from comanda.tables import Table

log = logging.getLogger(__name__)

# Unbounded state outgrows the heap, so use RocksDB unless the session configures another state
# store. Tracking the state row count for metrics would cost a read for every write, and none of
# these jobs produce output in no-data micro-batches.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}
# On a mounted filesystem, renames are atomic and Hadoop keeps its own checksums. Spark's default
# checkpoint file manager would needlessly spawn several shell processes per file there.
_MOUNTED_FOLDER_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}
# Spark disables adaptive query execution (AQE) for stateful streams. Re-enable it inside
# foreachBatch, where it is needed to size output files and handle skewed joins.
_BATCH_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
_LOG_INTERVAL_SECONDS = 10


@dataclass
class MicroBatch:
    """A micro-batch of stream output whose writes are idempotent across restarts.

    `counts` holds the row count for each value of the stream's `count_by` column.
    """

    rows: DataFrame
    counts: dict[object, int]
    number: int
    warehouse: Warehouse
    load_id: str
    receipts: list[SharedPath]

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows to a table. Call at most once per table per batch."""
        rebalanced_df = df.select(*table.columns).hint("rebalance")
        self.receipts.append(
            self.warehouse.append_once(table, rebalanced_df, self.load_id)
        )

    def append_text(self, output_dir: str, lines_df: DataFrame) -> None:
        """Append a single string column to a directory as lines of UTF-8 text."""
        target = SharedPath(self.warehouse.spark, output_dir)
        write_fn = lines_df.hint("rebalance").write.text
        self.receipts.append(
            add_files_idempotently(target, target / "_loads", self.load_id, write_fn)
        )


@dataclass(frozen=True)
class StreamRun:
    """A streaming job's output warehouse, checkpoint location and trigger configuration.

    With an `interval` such as "5 minutes" the job runs until it is stopped. Without one it
    processes the available data and terminates. Either way it resumes from `checkpoint` on restart.
    `state_partitions` is fixed at the first start and defaults to `spark.sql.shuffle.partitions`.
    """

    warehouse: Warehouse
    checkpoint: str
    interval: str | None = None
    state_partitions: int | None = None

    def start(
        self,
        df: DataFrame,
        process_batch: Callable[[MicroBatch], None],
        output_mode: str = "append",
        count_by: str | None = None,
    ) -> StreamingQuery:
        """Start a query that passes each non-empty micro-batch of `df` to `process_batch`."""
        spark = df.sparkSession
        commit_markers: list[SharedPath] = []

        def on_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Spark has committed all earlier batches by now and will not retry them.
            while commit_markers:
                if isinstance(marker := commit_markers.pop(), OwnedFolder):
                    marker.remove()
            query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            batch_df.persist()
            try:
                # Counting consumes every partition, which makes Spark commit its state.
                if counts := count_rows(batch_df, count_by):
                    sink_args = (
                        self.warehouse,
                        f"{query_id}-{batch_id}",
                        commit_markers,
                    )
                    with session_settings(batch_df.sparkSession, _BATCH_SETTINGS):
                        process_batch(
                            MicroBatch(batch_df, counts, batch_id, *sink_args)
                        )
            finally:
                batch_df.unpersist()

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            df.writeStream.outputMode(output_mode)
            .trigger(**trigger)
            .foreachBatch(on_batch)
        )
        with session_settings(spark, self._settings(spark)):
            return writer.start(checkpointLocation=self.checkpoint)

    def _settings(self, spark: SparkSession) -> dict[str, str]:
        is_mounted = str(SharedPath(spark, self.checkpoint)).startswith("file:")
        defaults = {
            **_STATE_DEFAULTS,
            **(_MOUNTED_FOLDER_DEFAULTS if is_mounted else {}),
        }
        settings = {key: spark.conf.get(key, value) for key, value in defaults.items()}
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        return settings


def count_rows(df: DataFrame, group_col: str | None) -> dict[object, int]:
    """Count rows per value of `group_col`, or all under the key None if no column is given."""
    return dict(df.groupBy(group_col or F.lit(None).cast("int")).count().collect())


def await_with_progress(query: StreamingQuery) -> None:
    """Wait for a query to terminate, logging each batch's observed metrics; raise if it fails."""
    last_logged_id, terminated = -1, False
    try:
        while not terminated:
            terminated = query.awaitTermination(_LOG_INTERVAL_SECONDS)
            for progress in query.recentProgress:
                if progress.batchId > last_logged_id and progress.numInputRows:
                    last_logged_id = progress.batchId
                    for name, metrics in progress.observedMetrics.items():
                        log.info(
                            "batch %d, %s: %s", last_logged_id, name, metrics.asDict()
                        )
    finally:
        query.stop()
