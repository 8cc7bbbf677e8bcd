"""Materialized summary of sales per day and store, refreshed incrementally."""

from __future__ import annotations

from pyspark.sql import DataFrame

from comanda.operators.joins import null_safe_lookup_join
from comanda.reports.sales import aggregate_daily_store_sales
from comanda.storage.scratch import ScratchSpace
from comanda.storage.upsert import replace_by_key, build_partition_filter
from comanda.storage.warehouse import Warehouse
from comanda.tables import SALES_FINAL, Table

STORE_DAY_KEYS = ["fecha", "tienda"]
DAILY_SUMMARY = Table(
    "sales_daily_summary",
    {
        "fecha": "date",
        "tienda": "string",
        "venta_total": "double",
        "cantidad_vendida": "bigint",
        "transacciones": "bigint",
    },
    partitioned_by="fecha",
)


def build_summary(warehouse: Warehouse) -> None:
    """Rebuild the summary from the full sales history."""
    warehouse.replace(
        DAILY_SUMMARY, aggregate_daily_store_sales(warehouse.read(SALES_FINAL))
    )


def refresh_summary(warehouse: Warehouse, staged: DataFrame) -> None:
    """Recompute the affected store-days after `staged` is merged. Other dates are not read."""
    daily_sales = aggregate_daily_store_sales(
        warehouse.read(SALES_FINAL).filter(build_partition_filter(staged, "fecha"))
    )
    updates = null_safe_lookup_join(
        daily_sales, staged.select(*STORE_DAY_KEYS).distinct(), STORE_DAY_KEYS, "inner"
    )
    with ScratchSpace(warehouse.spark) as scratch:
        replace_by_key(
            warehouse, DAILY_SUMMARY, scratch.materialize(updates), STORE_DAY_KEYS
        )
