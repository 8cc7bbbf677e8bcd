"""Batch jobs exposed as named queries. Each runs on a copy of a snapshot and returns the result."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comanda.functions.money import sum_or_zero
from comanda.operators.joins import null_safe_lookup_join, union_all
from comanda.plans import daily_summary, star
from comanda.plans.backfill import backfill_deliveries
from comanda.plans.rebuild import Received, rebuild_warehouse
from comanda.quality.feed_rules import record_rules
from comanda.session import run_concurrently
from comanda.sources.snapshot import RUN_DATE, Snapshot
from comanda.sources.text_files import TextFolder
from comanda.storage.warehouse import Warehouse
from comanda.tables import (
    DELIVERIES,
    DELIVERY_ARCHIVE_PREFIX,
    DIM_DATE,
    DIM_PRODUCT,
    DIM_STORE,
    DIMENSIONS,
    FACT_INVENTORY,
    FACT_SALES,
    FEEDS,
    INVENTORY,
    INVENTORY_FINAL,
    KEY_COLUMNS,
    SALES,
    SALES_FINAL,
    SALES_STAGING,
    Feed,
)


def dim_store_extend(spark: SparkSession, folder: str) -> DataFrame:
    """Insert new stores from the sales history and return the store dimension."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.warehouse(DIM_STORE)
    star.extend_dimension(warehouse, star.STORE_DIMENSION, snapshot.read(SALES_FINAL))
    return warehouse.read(DIM_STORE)


def dim_product_extend(spark: SparkSession, folder: str) -> DataFrame:
    """Insert new products from both history tables and return the product dimension."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.warehouse(DIM_PRODUCT)
    star.extend_dimension(
        warehouse, star.PRODUCT_DIMENSION, *_read_history_tables(snapshot)
    )
    return warehouse.read(DIM_PRODUCT)


def dim_date_extend(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Insert missing dates in the range around the run date and return the date dimension."""
    warehouse = Snapshot(spark, folder).warehouse(DIM_DATE)
    star.extend_calendar(warehouse, run_date)
    return warehouse.read(DIM_DATE)


def fact_sales_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the sales fact table from the sales history and return it."""
    return _rebuild_fact(Snapshot(spark, folder), star.SALES_FACT, SALES)


def fact_inventory_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the inventory fact table from the inventory history and return it."""
    return _rebuild_fact(Snapshot(spark, folder), star.INVENTORY_FACT, INVENTORY)


def _read_history_tables(snapshot: Snapshot) -> tuple[DataFrame, DataFrame]:
    return snapshot.read(SALES_FINAL), snapshot.read(INVENTORY_FINAL)


def _rebuild_fact(snapshot: Snapshot, fact: star.Fact, feed: Feed) -> DataFrame:
    warehouse = snapshot.warehouse(DIM_STORE, DIM_PRODUCT)
    star.extend_name_dimensions(warehouse, *_read_history_tables(snapshot))
    star.rebuild_fact(warehouse, fact, snapshot.read(feed.final))
    return warehouse.read(fact.table)


def populate_star_schema(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Populate the star schema and return fact counts and lowest fact ids per store and product."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.warehouse(*DIMENSIONS)
    star.populate_star(warehouse, *_read_history_tables(snapshot), run_date)
    facts = union_all([warehouse.read(FACT_SALES), warehouse.read(FACT_INVENTORY)])
    return facts.groupBy("store_id", "product_id").agg(
        F.count("sale_id").alias("sales_rows"),
        F.count("inventory_id").alias("inventory_rows"),
        F.min("sale_id").alias("first_sale_id"),
        F.min("inventory_id").alias("first_inventory_id"),
    )


def prepare_daily_batch_inputs(
    snapshot: Snapshot, get_feed_files: Callable[[Feed], TextFolder] | None = None
) -> tuple[TextFolder, TextFolder, str]:
    """Return the sales folder, the inventory folder and the location of a warehouse copy.

    `get_feed_files` supplies each folder and defaults to the snapshot's raw feed files.
    """
    sales_files, inventory_files, warehouse = run_concurrently(
        snapshot.spark,
        *[partial(get_feed_files or snapshot.feed_files, feed) for feed in FEEDS],
        partial(
            snapshot.warehouse, SALES_FINAL, INVENTORY_FINAL, DELIVERIES, *DIMENSIONS
        ),
    )
    return sales_files, inventory_files, str(warehouse.location)


def delivery_backfill_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the delivery table from the stored messages and return it."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.warehouse(DELIVERIES)
    backfill_deliveries(warehouse, snapshot.messages())
    return warehouse.read(DELIVERIES)
