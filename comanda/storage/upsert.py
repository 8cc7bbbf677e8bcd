"""Upsert into warehouse tables, touching only the partitions present in the source rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comanda.operators.joins import null_safe_lookup_join, union_all
from comanda.operators.merge import Merged, merge
from comanda.session import bulk_settings, run_concurrently
from comanda.storage.scratch import ScratchSpace
from comanda.storage.warehouse import Warehouse
from comanda.tables import Table


def build_partition_filter(df: DataFrame, column: str) -> Column:
    """Build a predicate matching a partition column's values in `df`, including null.

    The distinct values are collected to the driver so Spark can prune partitions at planning time.
    """
    values = [
        row[0] for row in df.select(F.col(column).cast("string")).distinct().collect()
    ]
    dtype = df.schema[column].dataType
    in_values = F.col(column).isin(
        [F.lit(v).cast(dtype) for v in values if v is not None]
    )
    return (
        in_values | F.isnull(column)
        if None in values
        else in_values & F.isnotnull(column)
    )


def upsert(
    warehouse: Warehouse,
    table: Table,
    source_df: DataFrame,
    keys: Sequence[str],
    rejected_table: Table | None = None,
    unique: bool = False,
) -> None:
    """Upsert rows into a partitioned table; see `comanda.operators.merge` for the merge rules.

    A partition is rewritten only if an existing row changes. Other partitions keep their files,
    and their new rows are written once and appended. If the source may contain duplicate keys,
    pass a `rejected_table`, which is overwritten with the rows rejected as ambiguous.
    """
    target_df = _read_affected_partitions(warehouse, table, source_df)
    with bulk_settings(warehouse.spark), ScratchSpace(warehouse.spark) as scratch:
        merged = merge(target_df, source_df, keys, scratch, unique)
        writes = [partial(_write_merge_result, warehouse, table, merged)]
        if rejected_table:
            writes.append(partial(warehouse.replace, rejected_table, merged.refused))
        run_concurrently(warehouse.spark, *writes)


def replace_by_key(
    warehouse: Warehouse, table: Table, source_df: DataFrame, keys: Sequence[str]
) -> None:
    """Upsert whole rows into a partitioned table with unique keys, using null-safe key matching."""
    target_df = _read_affected_partitions(warehouse, table, source_df)
    unmatched_df = null_safe_lookup_join(
        target_df, source_df.select(*keys), keys, "left_anti"
    )
    warehouse.rewrite_partitions(
        table, union_all([unmatched_df, source_df.select(*table.columns)])
    )


def _write_merge_result(warehouse: Warehouse, table: Table, merged: Merged) -> None:
    needs_rewrite = build_partition_filter(merged.changed, table.partitioned_by)
    warehouse.rewrite_partitions(
        table, merged.rows.filter(needs_rewrite), merged.inserted.filter(~needs_rewrite)
    )


def _read_affected_partitions(
    warehouse: Warehouse, table: Table, source_df: DataFrame
) -> DataFrame:
    warehouse.ensure(table)
    return warehouse.read(table).filter(
        build_partition_filter(source_df, table.partitioned_by)
    )
