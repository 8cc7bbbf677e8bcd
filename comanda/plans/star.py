"""Star schema with append-only dimensions and fact tables rebuilt from the final tables.

Store and product surrogate keys are stable once assigned. Fact ids are row numbers over the
history, so they shift when data for earlier dates arrives and should not be stored elsewhere.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import partial
from itertools import compress
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comanda.operators.joins import union_all
from comanda.operators.ordering import with_global_row_number
from comanda.operators.spread import cluster_within_partitions
from comanda.session import bulk_settings, run_concurrently
from comanda.storage.scratch import ScratchSpace, materialize
from comanda.storage.warehouse import Warehouse
from comanda.tables import (
    DIM_DATE,
    DIM_PRODUCT,
    DIM_STORE,
    FACT_INVENTORY,
    FACT_SALES,
    KEY_COLUMNS,
    Table,
)

# Range of the date dimension, relative to the run date.
YEARS_BACK = 5
YEARS_AHEAD = 1

# Size limit for broadcasting a dimension to sorted facts, and the estimated size of a dimension
# row excluding its name.
MAX_BROADCAST_BYTES = 32 << 20
_DIMENSION_ROW_OVERHEAD_BYTES = 64


class Dimension(NamedTuple):
    """A dimension table that maps each value of a final-table column to a surrogate key."""

    table: Table
    id_column: str
    name_column: str
    source_column: str


class Fact(NamedTuple):
    """A fact table. `measures` maps final-table columns to fact columns, in sort key order."""

    table: Table
    id_column: str
    measures: Mapping[str, str]


STORE_DIMENSION = Dimension(DIM_STORE, "store_id", "store_name", "tienda")
PRODUCT_DIMENSION = Dimension(DIM_PRODUCT, "product_id", "product_name", "producto")
SALES_FACT = Fact(
    FACT_SALES, "sale_id", {"total": "total_amount", "cantidad": "quantity"}
)
INVENTORY_FACT = Fact(FACT_INVENTORY, "inventory_id", {"stock": "stock"})


def find_new_member_names(
    dimension: Dimension, members: DataFrame, *sources: DataFrame
) -> DataFrame:
    """Return the distinct non-null names in `sources` that are missing from the dimension."""
    name = dimension.name_column
    source_names = union_all(
        df.select(F.col(dimension.source_column).alias(name)) for df in sources
    )
    # Avoid an anti join: Spark would push it below the aggregation and join every source row
    # instead of every distinct name.
    flagged = union_all(
        [source_names, members.select(name, F.lit(True).alias("known"))]
    )
    distinct_names = (
        flagged.dropna(subset=name).groupBy(name).agg(F.max("known").alias("known"))
    )
    return distinct_names.filter(F.col("known").isNull()).select(name)


def build_new_members(
    dimension: Dimension,
    members: DataFrame,
    *sources: DataFrame,
    scratch: ScratchSpace | None = None,
) -> DataFrame:
    """Build rows for new members, with ids assigned in name order after the current maximum."""
    new_names = find_new_member_names(dimension, members, *sources)
    next_id = _next_surrogate_key(dimension, members)
    return with_global_row_number(
        new_names, new_names.columns, dimension.id_column, next_id, scratch=scratch
    )


def with_new_members(
    dimension: Dimension, members: DataFrame, *sources: DataFrame
) -> DataFrame:
    """Return the dimension with new members from `sources`, without modifying the stored table.

    Intended for reports that do not expose ids. New members get unused ids in arbitrary order,
    which avoids a sort and a count.
    """
    key = dimension.id_column
    new_names = find_new_member_names(dimension, members, *sources).withColumn(
        key, F.monotonically_increasing_id()
    )
    new_members, next_id = run_concurrently(
        members.sparkSession,
        partial(materialize, new_names),
        partial(_next_surrogate_key, dimension, members),
    )
    return members.unionByName(new_members.withColumn(key, F.col(key) + next_id))


def _next_surrogate_key(dimension: Dimension, members: DataFrame) -> int:
    return (members.agg(F.max(dimension.id_column)).first()[0] or 0) + 1


def extend_dimension(
    warehouse: Warehouse, dimension: Dimension, *sources: DataFrame
) -> None:
    """Append new members from `sources` to the dimension table."""
    warehouse.ensure(dimension.table)
    with ScratchSpace(warehouse.spark) as scratch:
        new_members = build_new_members(
            dimension, warehouse.read(dimension.table), *sources, scratch=scratch
        )
        warehouse.append(dimension.table, new_members)


def build_date_dimension(spark: SparkSession, run_date: date) -> DataFrame:
    """Build one row per day, from five years before the run date to one year after it."""
    start_date, end_date = (
        F.add_months(F.lit(run_date), 12 * n) for n in (-YEARS_BACK, YEARS_AHEAD)
    )
    day = F.col("date_id")
    fields = {
        "date_id": day,
        "year": F.year(day),
        "month": F.month(day),
        "day": F.dayofmonth(day),
        "day_of_week": F.dayofweek(day),
        "quarter": F.quarter(day),
        "month_name": F.date_format(day, "MMMM"),
        "is_weekend": F.weekday(day) >= 5,
    }
    days = spark.tvf.explode(F.sequence(start_date, end_date)).toDF("date_id")
    return days.select(
        *[fields[n].cast(dtype).alias(n) for n, dtype in DIM_DATE.columns.items()]
    )


def extend_calendar(warehouse: Warehouse, run_date: date) -> None:
    """Append missing dates to the date dimension, leaving existing rows unchanged."""
    warehouse.ensure(DIM_DATE)
    days = build_date_dimension(warehouse.spark, run_date)
    warehouse.append(
        DIM_DATE, days.join(warehouse.read(DIM_DATE), "date_id", "left_anti")
    )


def with_surrogate_key(
    df: DataFrame, dimension: Dimension, members: DataFrame
) -> DataFrame:
    """Add the dimension's surrogate key to each row. Null or unmatched names get a null key.

    The store dimension grows with the data, so Spark decides whether to broadcast based on size.
    """
    join_key = F.col(dimension.name_column).alias(dimension.source_column)
    return df.join(
        members.select(join_key, dimension.id_column), dimension.source_column, "left"
    )


def to_fact_schema(df: DataFrame, fact: Fact) -> DataFrame:
    """Rename a final table's columns to match the fact table."""
    return df.withColumnsRenamed({"fecha": "date_id", **fact.measures})


def build_fact_rows(
    warehouse: Warehouse, fact: Fact, history: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Build one fact row per history row, sorted and numbered from 1.

    A sort reads its input twice, so broadcastable dimensions are joined after it. Larger dimensions
    are joined before it, because their shuffle would destroy the sort order.
    """
    dimensions = (STORE_DIMENSION, PRODUCT_DIMENSION)
    order_by = [*KEY_COLUMNS, *fact.measures]
    size_checks = [
        partial(_fits_broadcast, warehouse, dimension) for dimension in dimensions
    ]
    row_count, *can_broadcast = run_concurrently(
        warehouse.spark, history.count, *size_checks
    )
    broadcast_dimensions = list(compress(dimensions, can_broadcast))

    df = history.select(*order_by)
    for dimension in dimensions:
        if dimension not in broadcast_dimensions:
            df = with_surrogate_key(df, dimension, warehouse.read(dimension.table))
    df = cluster_within_partitions(df, [STORE_DIMENSION.source_column])
    df = with_global_row_number(
        df, order_by, fact.id_column, scratch=scratch, expected_rows=row_count
    )
    for dimension in broadcast_dimensions:
        df = with_surrogate_key(
            df, dimension, F.broadcast(warehouse.read(dimension.table))
        )
    return to_fact_schema(df, fact).select(*fact.table.columns)


def _fits_broadcast(warehouse: Warehouse, dimension: Dimension) -> bool:
    size_bytes = F.sum(
        F.octet_length(dimension.name_column) + _DIMENSION_ROW_OVERHEAD_BYTES
    )
    return (
        warehouse.read(dimension.table).agg(size_bytes).first()[0] or 0
    ) <= MAX_BROADCAST_BYTES


def rebuild_fact(warehouse: Warehouse, fact: Fact, history: DataFrame) -> None:
    """Overwrite a fact table with one numbered row per history row."""
    with bulk_settings(warehouse.spark), ScratchSpace(warehouse.spark) as scratch:
        facts = build_fact_rows(warehouse, fact, history, scratch)
        warehouse.replace(fact.table, facts, clustered=True)


def extend_name_dimensions(
    warehouse: Warehouse, sales: DataFrame, inventory: DataFrame
) -> None:
    """Add new stores and products. Inventory-only sites, such as depots, do not count as stores."""
    run_concurrently(
        warehouse.spark,
        partial(extend_dimension, warehouse, STORE_DIMENSION, sales),
        partial(extend_dimension, warehouse, PRODUCT_DIMENSION, sales, inventory),
    )


def populate_star(
    warehouse: Warehouse, sales: DataFrame, inventory: DataFrame, run_date: date
) -> None:
    """Extend the three dimensions, then rebuild both fact tables. This is idempotent."""
    run_concurrently(
        warehouse.spark,
        partial(extend_name_dimensions, warehouse, sales, inventory),
        partial(extend_calendar, warehouse, run_date),
    )
    run_concurrently(
        warehouse.spark,
        partial(rebuild_fact, warehouse, SALES_FACT, sales),
        partial(rebuild_fact, warehouse, INVENTORY_FACT, inventory),
    )
