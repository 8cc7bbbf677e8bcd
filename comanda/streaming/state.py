"""Stateful streaming operators that run in the JVM and pre-aggregate hot keys to limit skew."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comanda.storage.files import (
    DATA_DIR,
    OwnedFolder,
    SharedPath,
    list_completed_writes,
    write_complete,
)
from comanda.streaming.runner import MicroBatch, StreamRun
from comanda.tables import ARRIVAL_ORDER, Table

_NUM_SALT_BUCKETS = 64


def keep_first_per_key(messages: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit the first message for each key once. Requires update output mode.

    `dropDuplicates` would keep an arbitrary message within a batch and send all messages for a
    key to one task. An aggregation picks the earliest and is partially computed before the
    shuffle. In a stream, `current_timestamp` is the batch timestamp and is stable across
    restarts, so a key is new if and only if its first and last batch timestamps are equal.
    """
    value_cols = [
        name for name in messages.columns if name not in (*keys, *ARRIVAL_ORDER)
    ]
    timestamped_df = messages.withColumn("batch_time", F.current_timestamp())
    arrival_struct = F.struct("batch_time", *ARRIVAL_ORDER, *value_cols)
    # The cast makes all fields nullable, so the state schema is the same whichever sources
    # have rows in a batch.
    [(_, struct_type)] = timestamped_df.select(arrival_struct).dtypes
    return (
        timestamped_df.groupBy(*keys)
        .agg(
            F.min(arrival_struct.cast(struct_type)).alias("first"),
            F.max("batch_time").alias("last_batch_time"),
        )
        .filter(F.col("first.batch_time") == F.col("last_batch_time"))
        .select(*keys, "first.*")
        .select(*messages.columns)
    )


def read_initial_state_stream(
    run: StreamRun, name: str, df: DataFrame
) -> DataFrame | None:
    """Return a stream whose first batch is `df` as of the run's first start, or None if empty.

    The snapshot is saved with the checkpoint because a restarted query must have the same sources.
    """
    spark = df.sparkSession
    checkpoint = SharedPath(spark, run.checkpoint)
    snapshot_path = list_completed_writes(checkpoint, name).get(name)
    if not (snapshot_path or (checkpoint / "offsets").exists() or df.isEmpty()):
        snapshot_path = write_complete(checkpoint, name, df.write.parquet)
    return (
        spark.readStream.schema(df.schema).parquet(str(snapshot_path / DATA_DIR))
        if snapshot_path
        else None
    )


def with_watermark(df: DataFrame, timestamp_col: str, delay: timedelta) -> DataFrame:
    """Add a watermark on `timestamp_col` with the given delay."""
    return df.withWatermark(timestamp_col, f"{delay.total_seconds():.0f} seconds")


def deduplicate_messages(
    messages: DataFrame, within_watermark: bool = True
) -> DataFrame:
    """Deduplicate by `message_id`, retaining state for the watermark delay or indefinitely.

    A first pass deduplicates on a salted key, so that a heavily redelivered message does not
    overload a single task.
    """

    def deduplicate(df: DataFrame, *keys: str) -> DataFrame:
        drop_duplicates = (
            df.dropDuplicatesWithinWatermark if within_watermark else df.dropDuplicates
        )
        return drop_duplicates(list(keys))

    salted_df = messages.withColumn(
        "_salt", F.floor(F.rand(seed=0) * _NUM_SALT_BUCKETS)
    )
    return deduplicate(
        deduplicate(salted_df, "message_id", "_salt").drop("_salt"), "message_id"
    )


def drop_redeliveries(
    messages: DataFrame, memory: timedelta | None = None
) -> DataFrame:
    """Deduplicate by `message_id`, with an optional state TTL.

    `memory` is the TTL, measured from when a message is first read; None retains state forever.
    Setting it to the queue's retention period bounds the state. The watermark uses processing
    time rather than arrival time, so nothing in an out-of-order backlog is dropped as late.
    """
    if memory is None:
        return deduplicate_messages(messages, within_watermark=False)
    timestamped_df = messages.withColumn("_read_at", F.current_timestamp())
    return deduplicate_messages(
        with_watermark(timestamped_df, "_read_at", memory)
    ).drop("_read_at")


class CheckpointedBatchState:
    """State rows persisted between micro-batches in the stream's checkpoint directory.

    This suits state that expires at exact event times and is used in joins and aggregations.
    Each batch saves its own version, so a retried batch reads the same state as its first attempt.
    """

    def __init__(self, run: StreamRun, state_table: Table):
        self._folder = (
            SharedPath(run.warehouse.spark, run.checkpoint) / state_table.name
        )
        self._layout = state_table
        self._own_versions: list[OwnedFolder] = []

    def before(self, batch: MicroBatch) -> DataFrame:
        """Read the latest state version saved before this batch."""
        versions = {
            int(label): path
            for label, path in list_completed_writes(self._folder).items()
        }
        previous_id = max(
            (batch_id for batch_id in versions if batch_id < batch.number), default=None
        )
        paths = [] if previous_id is None else [str(versions[previous_id] / DATA_DIR)]
        return batch.rows.sparkSession.read.schema(self._layout.schema).parquet(*paths)

    def save(self, batch: MicroBatch, df: DataFrame) -> None:
        """Save state for the next batch and delete obsolete versions written by this run."""
        if not list_completed_writes(self._folder, str(batch.number)):
            write_fn = df.select(*self._layout.columns).write.parquet
            self._own_versions.append(
                write_complete(self._folder, str(batch.number), write_fn)
            )
        while len(self._own_versions) > 2:
            self._own_versions.pop(0).remove()
