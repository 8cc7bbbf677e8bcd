"""Reports on stock levels over time, per store and product.

Stock counts and sales are pre-aggregated to one row per store, product and day, so a window
partitioned by store and product holds at most one row per calendar day.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from comanda.functions.dates import is_in_trailing_days
from comanda.functions.money import sum_or_zero
from comanda.operators.joins import union_all
from comanda.operators.ordering import last_per_key
from comanda.operators.spread import repartition_unless_skewed
from comanda.tables import KEY_COLUMNS, STORE_PRODUCT_COLUMNS

DEMAND_DAYS = 28


def _store_product_window() -> WindowSpec:
    return Window.partitionBy(*STORE_PRODUCT_COLUMNS).orderBy("fecha")


def _drop_incomplete_counts(inventory: DataFrame) -> DataFrame:
    return inventory.select(*KEY_COLUMNS, "stock").dropna()


def _build_daily_ledger(sales: DataFrame, inventory: DataFrame) -> DataFrame:
    """Combine sales and counts into one row per store, product and day, keeping the max stock."""
    valid_sales = sales.dropna(subset=KEY_COLUMNS).select(
        *KEY_COLUMNS, "cantidad", F.lit(True).alias("has_sales")
    )
    return (
        repartition_unless_skewed(
            union_all([valid_sales, _drop_incomplete_counts(inventory)]),
            STORE_PRODUCT_COLUMNS,
        )
        .groupBy(*KEY_COLUMNS)
        .agg(
            F.sum("cantidad").alias("cantidad"),
            F.max("has_sales").alias("has_sales"),
            F.max("stock").alias("stock"),
        )
    )


def compute_recent_demand(sales: DataFrame, end_date: date) -> DataFrame:
    """Sum units sold per store and product over the 28 days ending on `end_date`."""
    return (
        sales.filter(
            is_in_trailing_days("fecha", end_date, DEMAND_DAYS)
            & (F.col("cantidad") > 0)
        )
        .dropna(subset=STORE_PRODUCT_COLUMNS)
        .groupBy(*STORE_PRODUCT_COLUMNS)
        .agg(F.sum("cantidad").alias("units_28d"))
    )


def compute_days_of_cover(
    inventory: DataFrame, sales: DataFrame, report_date: date
) -> DataFrame:
    """Compute days of cover from recent demand and the latest count on or before `report_date`."""
    stock_counts = _drop_incomplete_counts(inventory).filter(
        F.col("fecha") <= report_date
    )
    days_of_cover = F.try_divide(
        F.col("stock").cast("double") * DEMAND_DAYS, "units_28d"
    )
    return (
        last_per_key(stock_counts, STORE_PRODUCT_COLUMNS, ["fecha", "stock"])
        .join(compute_recent_demand(sales, report_date), STORE_PRODUCT_COLUMNS, "left")
        .fillna({"units_28d": 0})
        .withColumnRenamed("fecha", "counted_on")
        .select(
            *STORE_PRODUCT_COLUMNS,
            "counted_on",
            "stock",
            "units_28d",
            days_of_cover.alias("days_of_cover"),
        )
    )


def sales_with_opening_stock(sales: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return daily sales per store and product with the latest count strictly before that day.

    Stock counts are forward-filled in one ordered pass to avoid a date range join.
    """
    preceding_window = _store_product_window().rowsBetween(
        Window.unboundedPreceding, -1
    )
    count_date = F.when(F.col("stock").isNotNull(), F.col("fecha"))
    forward_filled = {
        "counted_on": F.last(count_date, ignorenulls=True).over(preceding_window),
        "opening_stock": F.last("stock", ignorenulls=True).over(preceding_window),
    }
    ledger = _build_daily_ledger(sales, inventory).withColumns(forward_filled)
    return ledger.filter("has_sales").select(*KEY_COLUMNS, "cantidad", *forward_filled)


def infer_stock_movements(sales: DataFrame, inventory: DataFrame) -> DataFrame:
    """Infer units received and lost per store and product from stock changes not due to sales."""
    stock_counts = (
        _build_daily_ledger(sales, inventory)
        .withColumn(
            "sold_so_far",
            F.coalesce(F.sum("cantidad").over(_store_product_window()), F.lit(0)),
        )
        .filter(F.col("stock").isNotNull())
    )
    units_sold = F.col("sold_so_far") - F.lag("sold_so_far").over(
        _store_product_window()
    )
    stock_delta = F.col("stock") - F.lag("stock").over(_store_product_window())
    unexplained_delta = F.col("growth") + F.col("sold")
    return (
        stock_counts.select(
            *STORE_PRODUCT_COLUMNS,
            units_sold.alias("sold"),
            stock_delta.alias("growth"),
        )
        .dropna(subset="growth")
        .groupBy(*STORE_PRODUCT_COLUMNS)
        .agg(
            F.count("*").alias("intervals"),
            F.sum("sold").alias("units_sold"),
            sum_or_zero(F.when(unexplained_delta > 0, unexplained_delta)).alias(
                "units_received"
            ),
            sum_or_zero(F.when(unexplained_delta < 0, -unexplained_delta)).alias(
                "units_lost"
            ),
        )
    )


def find_stockout_periods(inventory: DataFrame) -> DataFrame:
    """Find periods of consecutive out-of-stock counts and the restock date of each."""
    stock_status = (
        _drop_incomplete_counts(inventory)
        .groupBy(*KEY_COLUMNS)
        .agg((F.max("stock") > 0).alias("stocked"))
    )
    # All counts in a stockout period share the next in-stock date, so it serves as the group key.
    date_desc_window = Window.partitionBy(*STORE_PRODUCT_COLUMNS).orderBy(
        F.desc("fecha")
    )
    restocked_on = F.min(F.when(F.col("stocked"), F.col("fecha"))).over(
        date_desc_window
    )
    return (
        stock_status.withColumn("restocked_on", restocked_on)
        .filter(~F.col("stocked"))
        .groupBy(*STORE_PRODUCT_COLUMNS, "restocked_on")
        .agg(
            F.min("fecha").alias("first_day"),
            F.max("fecha").alias("last_day"),
            F.count("*").alias("empty_counts"),
        )
        .withColumn("days_out", F.datediff("restocked_on", "first_day").cast("bigint"))
        .select(
            *STORE_PRODUCT_COLUMNS,
            "first_day",
            "last_day",
            "empty_counts",
            "restocked_on",
            "days_out",
        )
    )


def compute_closing_stock(inventory: DataFrame) -> DataFrame:
    """Compute closing stock per product and month by summing each site's last count that month."""
    stock_counts = _drop_incomplete_counts(inventory).withColumn(
        "month_start", F.trunc("fecha", "month")
    )
    return (
        last_per_key(
            stock_counts, ["month_start", *STORE_PRODUCT_COLUMNS], ["fecha", "stock"]
        )
        .groupBy("month_start", "producto")
        .agg(
            F.sum("stock").alias("closing_stock"),
            F.count("*").alias("sites"),
            F.count_if(F.col("stock") <= 0).alias("empty_sites"),
        )
    )
