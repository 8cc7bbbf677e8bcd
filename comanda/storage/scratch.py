"""Store intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from comanda.storage.files import OwnedFolder, SharedPath

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> SharedPath:
    """The folder named by `spark.checkpoint.dir`.

    A session on a single machine may leave it unset and gets the machine's temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return SharedPath(spark, checkpoint_dir)
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return SharedPath(spark, f"file://{tempfile.gettempdir()}")


class ScratchSpace:
    """A private temporary directory under the shared checkpoint directory.

    When used as a context manager, it is deleted on exit. Otherwise it lasts until the
    application ends, which suits lazily evaluated DataFrames that are returned to the caller.
    """

    def __init__(self, spark: SparkSession):
        self._folder = OwnedFolder(get_checkpoint_dir(spark), "comanda")
        self._folder.remove_at_exit()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *error: object) -> None:
        self._folder.remove()

    def new_path(self, prefix: str) -> str:
        """Return a unique, unused path in the scratch directory."""
        return f"{self._folder}/{prefix}-{uuid4().hex[:12]}"

    def materialize(self, rows: DataFrame) -> DataFrame:
        """Evaluate a DataFrame once by writing it to Parquet and reading it back.

        This truncates the lineage, makes sampled results stable, and gives Spark accurate size
        statistics, so it can choose a broadcast join before shuffling the other side.
        """
        path = self.new_path("rows")
        rows.write.parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, scratch: ScratchSpace | None = None) -> DataFrame:
    """Materialize a DataFrame in `scratch`, or in a new application-scoped scratch space."""
    return (scratch or ScratchSpace(rows.sparkSession)).materialize(rows)
