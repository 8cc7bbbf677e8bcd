"""Named report queries that run against a snapshot folder."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comanda.operators.joins import union_all
from comanda.operators.ordering import get_first_page
from comanda.plans import star
from comanda.reports import estimates, orders, sales, stock
from comanda.session import run_concurrently
from comanda.sources.snapshot import LAST_MERGED_DATE, Snapshot
from comanda.storage.upsert import build_partition_filter
from comanda.tables import (
    DELIVERIES,
    DIM_PRODUCT,
    DIM_STORE,
    FEEDS,
    INVENTORY_FINAL,
    SALES_FINAL,
)

PAGE_SIZE = 20


def _get_latest_page(rows: DataFrame, *desc_columns: str) -> DataFrame:
    """Return the first page by `desc_columns` descending; other columns break ties, nulls last."""
    tiebreakers = [
        F.asc_nulls_last(name) for name in rows.columns if name not in desc_columns
    ]
    return get_first_page(
        rows, [*map(F.desc_nulls_last, desc_columns), *tiebreakers], PAGE_SIZE
    )


def _filter_latest_dates(rows: DataFrame) -> DataFrame:
    """Filter to the dates that can appear on the first page, so other partitions are pruned."""
    dates = (
        rows.select("fecha")
        .distinct()
        .orderBy(F.desc_nulls_last("fecha"))
        .limit(PAGE_SIZE)
    )
    return rows.filter(build_partition_filter(dates, "fecha"))


def latest_sales_days_page(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dashboard's first page: the latest daily store sales, highest revenue first."""
    daily_sales = sales.aggregate_daily_store_sales(
        _filter_latest_dates(Snapshot(spark, folder).read(SALES_FINAL))
    )
    return _get_latest_page(daily_sales, "fecha", "venta_total")


def latest_deliveries_page(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most recently ingested delivery events, to check that the stream is running."""
    return _get_latest_page(Snapshot(spark, folder).read(DELIVERIES), "created_at")


def latest_history_page(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest rows of both final tables, to check merge progress."""
    snapshot = Snapshot(spark, folder)
    return union_all(
        _get_latest_page(
            _filter_latest_dates(snapshot.read(feed.final)), "fecha"
        ).select(F.lit(feed.final.name).alias("table_name"), "*")
        for feed in FEEDS
    )


def staging_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return an arbitrary page of rows from each staging table, to spot-check a load."""
    snapshot = Snapshot(spark, folder)
    return union_all(
        snapshot.read(feed.staging)
        .select(F.lit(feed.staging.name).alias("table_name"), "*")
        .limit(PAGE_SIZE)
        for feed in FEEDS
    )


def daily_channel_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily store and delivery revenue, without the consolidated view's double counting."""
    snapshot = Snapshot(spark, folder)
    return sales.compute_channel_totals(
        snapshot.read(SALES_FINAL), snapshot.read(DELIVERIES)
    )


def sales_calendar_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up sales by month, quarter, year and all time, per store and chain-wide."""
    return sales.compute_calendar_rollup(Snapshot(spark, folder).read(SALES_FINAL))


def weekday_sales_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each store's revenue by day of the week, for staff planning."""
    return sales.pivot_revenue_by_weekday(Snapshot(spark, folder).read(SALES_FINAL))


def store_sales_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily store revenue with rolling 7-day, month-to-date and week-over-week metrics."""
    return sales.compute_store_trend(Snapshot(spark, folder).read(SALES_FINAL))


def top_products_per_store_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five best-selling products per store and month."""
    return sales.rank_monthly_best_sellers(Snapshot(spark, folder).read(SALES_FINAL))


def product_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each store's products as A, B or C by cumulative revenue share."""
    return sales.assign_abc_classes(Snapshot(spark, folder).read(SALES_FINAL))


def stock_days_of_cover(
    spark: SparkSession, folder: str, report_date: date = LAST_MERGED_DATE
) -> DataFrame:
    """Return days of stock cover per store and product at the recent sales rate."""
    snapshot = Snapshot(spark, folder)
    inventory_df = snapshot.read(INVENTORY_FINAL)
    sales_df = snapshot.read(SALES_FINAL)
    return stock.compute_days_of_cover(inventory_df, sales_df, report_date)


def sales_with_stock_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily sales per store and product with the latest stock count before that day."""
    snapshot = Snapshot(spark, folder)
    sales_df = snapshot.read(SALES_FINAL)
    inventory_df = snapshot.read(INVENTORY_FINAL)
    return stock.sales_with_opening_stock(sales_df, inventory_df)


def stockout_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Return stockout periods and restock dates per store and product."""
    return stock.find_stockout_periods(Snapshot(spark, folder).read(INVENTORY_FINAL))


def stock_movement_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Infer goods received and unexplained losses from stock counts and sales."""
    snapshot = Snapshot(spark, folder)
    return stock.infer_stock_movements(
        snapshot.read(SALES_FINAL), snapshot.read(INVENTORY_FINAL)
    )


def month_end_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Return chain-wide closing stock per product and month."""
    return stock.compute_closing_stock(Snapshot(spark, folder).read(INVENTORY_FINAL))


def delivery_order_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Reconstruct each delivery order's lifecycle from its events."""
    return orders.compute_order_lifecycles(Snapshot(spark, folder).messages())


def delivery_status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count and median duration of each status transition."""
    return orders.compute_status_transitions(Snapshot(spark, folder).messages())


def approx_product_store_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Write sketches and use them to estimate distinct stores per product, monthly and overall."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.warehouse()
    estimates.write_reach_sketches(warehouse, snapshot.read(SALES_FINAL))
    return estimates.estimate_product_reach(warehouse.read(estimates.REACH_SKETCHES))


def approx_delivery_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate weekly order amount and latency percentiles, to set amount and lateness limits."""
    return estimates.estimate_delivery_quantiles(
        Snapshot(spark, folder).read(DELIVERIES)
    )


def approx_frequent_products(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate which products account for at least 1% of sales rows."""
    return estimates.estimate_frequent_products(
        Snapshot(spark, folder).read(SALES_FINAL)
    )
