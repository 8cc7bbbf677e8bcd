"""Manage the Parquet tables and views of one database in the Spark catalog."""

from __future__ import annotations

import hashlib
import logging
from datetime import date
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comanda.session import run_concurrently
from comanda.storage.files import (
    COMPLETION_MARKER,
    DATA_DIR,
    SharedPath,
    add_files_idempotently,
    list_completed_writes,
    move_missing_files,
    write_complete,
)
from comanda.tables import Table

log = logging.getLogger(__name__)

DATABASE_PREFIX = "comanda_"

# Suffix of the directory where a rewrite stages its append-only files.
_ADDED_SUFFIX = "-added"

# Spark's placeholder for null in partition directory names.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Warehouse:
    """Tables stored under one location, each in a directory named after the table.

    The directories are the source of truth. A session without a metastore restores the catalog
    entries with `register`. Each table supports only one writer at a time.
    """

    def __init__(self, spark: SparkSession, location: str, database: str | None = None):
        """Open the warehouse, creating its database if it does not exist.

        If `database` is omitted, the name is derived from the location.
        """
        self.spark = spark
        self.location = SharedPath(spark, location)
        digest = hashlib.sha256(str(self.location).encode()).hexdigest()
        self.database = database or f"{DATABASE_PREFIX}{digest[:12]}"
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(self.database)} "
            f"LOCATION {_quote_literal(self.location)}"
        )
        db_location = SharedPath(
            spark, spark.catalog.getDatabase(self.database).locationUri
        )
        if unquote(str(db_location)) != unquote(str(self.location)):
            raise ValueError(
                f"database {self.database} is at {db_location}, not {self.location}"
            )

    def qualified(self, name: str) -> str:
        """Return the quoted, database-qualified name of a table or view."""
        return f"{_quote_identifier(self.database)}.{_quote_identifier(name)}"

    def register(self, table: Table) -> None:
        """Register a table in the catalog if missing. Safe to call while another job is writing."""
        name = self.qualified(table.name)
        if self.spark.catalog.tableExists(name):
            return
        table_dir = self.location / table.name
        table_dir.make_folder()
        partitioning = (
            f"PARTITIONED BY ({table.partitioned_by})" if table.partitioned_by else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({table.schema}) USING parquet {partitioning} "
            f"LOCATION {_quote_literal(table_dir)}"
        )
        if table.partitioned_by and table_dir.has_children():
            self.spark.catalog.recoverPartitions(name)

    def discover(self) -> None:
        """Register any other tables with data under the location, inferring their schemas."""
        for table_dir in self.location.children():
            name = self.qualified(table_dir.name)
            if (
                not self.spark.catalog.tableExists(name)
                and table_dir.has_parquet_files()
            ):
                self.spark.catalog.createTable(name, str(table_dir), "parquet")
                if any(
                    column.isPartition
                    for column in self.spark.catalog.listColumns(name)
                ):
                    self.spark.catalog.recoverPartitions(name)

    def ensure(self, *tables: Table) -> None:
        """Register tables, finish interrupted rewrites and add missing columns before a write.

        Added columns are null for existing rows.
        """
        for table in tables:
            self.register(table)
            self._finish_rewrites(table)
            name = self.qualified(table.name)
            missing = table.limited_to(
                set(table.columns) - set(self.spark.table(name).columns)
            )
            if missing.columns:
                self.spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({missing.schema})")

    def read(self, table: Table) -> DataFrame:
        """Read a table with its declared columns in order, followed by any extra columns."""
        df = self.spark.table(self.qualified(table.name))
        extra_columns = [name for name in df.columns if name not in table.columns]
        return df.select(*table.limited_to(df.columns).columns, *extra_columns)

    def append(self, table: Table, rows: DataFrame, *, clustered: bool = False) -> None:
        """Append rows to a table, creating it if needed. See `replace` for `clustered`."""
        self.ensure(table)
        rows = rows.select(*table.columns)
        self._insert(
            table, rows if clustered else _rebalance_by_partition(table, rows), "INTO"
        )

    def replace(
        self, table: Table, rows: DataFrame, *, clustered: bool = False
    ) -> None:
        """Overwrite a whole table with `rows`, creating it if needed.

        Existing data is deleted only after the new rows are fully written, so it survives a failed
        write. Pass `clustered` if the rows are already ordered by the partition column, to skip the
        shuffle that otherwise prevents every task from writing to every partition.
        """
        self.ensure(table)
        rows = rows.select(*table.columns)
        clustered_df = rows if clustered else _rebalance_by_partition(table, rows)
        if not (self.location / table.name).has_children():
            self._insert(table, clustered_df, "OVERWRITE")
        elif table.partitioned_by:
            self.overwrite_partitions(table, clustered_df)
            self.empty_partitions(table, self.read(table), keep=rows)
        else:
            self.rewrite_partitions(table, rows)

    def overwrite_partitions(self, table: Table, rows: DataFrame) -> None:
        """Write `rows` once using dynamic partition overwrite, without repartitioning.

        A crash during the commit can lose a partition, so use this only for recomputable data.
        """
        self._insert(table, rows, "OVERWRITE", partitions="dynamic")

    def replace_partition(
        self,
        table: Table,
        partition_date: date,
        rows: DataFrame,
        *,
        balanced: bool = False,
    ) -> None:
        """Overwrite one date partition with `rows`, truncating it if `rows` is empty.

        Pass `balanced` to skip the shuffle if the rows are already evenly distributed across tasks.
        """
        self.ensure(table)
        column = table.partitioned_by
        rows = rows.withColumn(column, F.lit(partition_date)).select(*table.columns)
        partition_existed = (
            self.location / f"{table.name}/{column}={partition_date}"
        ).exists()
        self.overwrite_partitions(table, rows if balanced else rows.hint("rebalance"))
        if partition_existed and rows.isEmpty():
            self._empty_partition(table, str(partition_date))

    def empty_partitions(
        self, table: Table, candidates_df: DataFrame, keep: DataFrame
    ) -> None:
        """Truncate the partitions present in `candidates_df` but not in `keep`."""
        column = table.partitioned_by
        stale_df = (
            candidates_df.select(column)
            .distinct()
            .subtract(keep.select(column).distinct())
        )
        for (value,) in stale_df.select(F.col(column).cast("string")).collect():
            self._empty_partition(table, value)

    def empty(self, table: Table) -> None:
        """Truncate a table, keeping its definition."""
        self.register(table)
        self._finish_rewrites(table)
        self._insert(table, self._no_rows(table), "OVERWRITE")

    def rewrite_partitions(
        self, table: Table, rows: DataFrame, append_df: DataFrame | None = None
    ) -> None:
        """Overwrite the partitions present in `rows`, which may be derived from the same table.

        Spark swaps partition directories one at a time, so a crash mid-commit could lose one.
        The new data is therefore fully staged first, and `ensure` uses it to finish an interrupted
        rewrite. An unpartitioned table is overwritten entirely.

        Rows in `append_df` must belong to other partitions. They are staged in the same step and
        their files moved into the table, so they are written once and a crash cannot duplicate
        them.
        """

        def stage_rows(path: str) -> None:
            writes = [partial(rows.write.parquet, path)]
            if append_df is not None:
                writer = _rebalance_by_partition(
                    table, append_df.to(self.read(table).schema)
                ).write
                writer = writer.partitionBy(table.partitioned_by)
                writes.append(partial(writer.parquet, path + _ADDED_SUFFIX))
            run_concurrently(self.spark, *writes)

        journal_entry = write_complete(self._journal(table), "rewrite", stage_rows)
        self._apply_rewrite(table, journal_entry)
        journal_entry.remove()

    def append_once(self, table: Table, rows: DataFrame, load_id: str) -> SharedPath:
        """Append to an unpartitioned table once per `load_id` and return the staging directory."""
        if table.partitioned_by:
            raise ValueError(f"{table.name} is partitioned; use rewrite_partitions")
        write_fn = rows.select(*table.columns).write.parquet
        staging_dir = add_files_idempotently(
            self.location / table.name, self._receipts(table), load_id, write_fn
        )
        self.spark.catalog.refreshTable(self.qualified(table.name))
        return staging_dir

    def finish_loads(self, table: Table) -> None:
        """Finish any `append_once` interrupted by a crash. Call only while its job is stopped."""
        for staging_dir in list_completed_writes(self._receipts(table)).values():
            move_missing_files(staging_dir / DATA_DIR, self.location / table.name)
        self.spark.catalog.refreshTable(self.qualified(table.name))

    def publish_view(self, name: str, query: str) -> None:
        """Create or replace a view. It is not materialized, so it reflects current table data."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {query}")

    def view(self, name: str) -> DataFrame:
        """Read a published view."""
        return self.spark.table(self.qualified(name))

    def _journal(self, table: Table) -> SharedPath:
        return self.location / f"_rewrites/{table.name}"

    def _finish_rewrites(self, table: Table) -> None:
        for journal_entry in list_completed_writes(self._journal(table)).values():
            log.warning(
                "%s: finishing the interrupted rewrite in %s", table.name, journal_entry
            )
            self._apply_rewrite(table, journal_entry)

    def _apply_rewrite(self, table: Table, journal_entry: SharedPath) -> None:
        self._move_in(table, (journal_entry / (DATA_DIR + _ADDED_SUFFIX)).children())
        df = self.spark.read.schema(self.read(table).schema).parquet(
            str(journal_entry / DATA_DIR)
        )
        self.overwrite_partitions(table, _rebalance_by_partition(table, df))
        (journal_entry / COMPLETION_MARKER).move_to(journal_entry / "_APPLIED")

    def _move_in(self, table: Table, partitions: list[SharedPath]) -> None:
        """Move staged partition files into the table and register any new partitions."""
        for staged_dir in partitions:
            move_missing_files(
                staged_dir, self.location / f"{table.name}/{staged_dir.name}"
            )
        values = [
            unquote(staged_dir.name.partition("=")[2]) for staged_dir in partitions
        ]
        if values:
            specs = " ".join(
                _partition_spec(table, None if v == _HIVE_DEFAULT_PARTITION else v)
                for v in values
            )
            self.spark.sql(
                f"ALTER TABLE {self.qualified(table.name)} ADD IF NOT EXISTS {specs}"
            )

    def _receipts(self, table: Table) -> SharedPath:
        return self.location / f"_loads/{table.name}"

    def _empty_partition(self, table: Table, value: str | None) -> None:
        empty_df = self._no_rows(table).drop(table.partitioned_by)
        self._insert(table, empty_df, "OVERWRITE", only=_partition_spec(table, value))

    def _no_rows(self, table: Table) -> DataFrame:
        schema = self.read(table).schema
        null_columns = [
            F.lit(None).cast(field.dataType).alias(field.name) for field in schema
        ]
        return self.spark.range(0).select(*null_columns)

    def _insert(
        self,
        table: Table,
        rows: DataFrame,
        mode: str,
        partitions: str = "static",
        only: str = "",
    ) -> None:
        rows.sparkSession.sql(
            f"INSERT {mode} {self.qualified(table.name)} "
            f"WITH (partitionOverwriteMode = '{partitions}') {only} BY NAME SELECT * FROM {{rows}}",
            rows=rows,
        )
        self.spark.catalog.refreshTable(self.qualified(table.name))


def _rebalance_by_partition(table: Table, rows: DataFrame) -> DataFrame:
    """Rebalance rows by the partition column. Unlike repartition, this splits skewed partitions."""
    return (
        rows.hint("rebalance", table.partitioned_by) if table.partitioned_by else rows
    )


def _partition_spec(table: Table, value: str | None) -> str:
    return f"PARTITION ({table.partitioned_by} = {'NULL' if value is None else _quote_literal(value)})"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(value: SharedPath | str) -> str:
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"
