"""Reports on the sales history.

All window functions run on pre-aggregated rows, so partition size is bounded by the number of
dates or products, regardless of how many rows a store or product has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comanda.functions.dates import utc_date
from comanda.functions.money import to_cents, mean_amount, sum_or_zero
from comanda.operators.joins import union_all
from comanda.tables import KEY_COLUMNS, STORE_PRODUCT_COLUMNS

WEEKDAYS = [
    "sunday",
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
]

# A product qualifies for a class if higher-ranked products total less than this revenue percentage.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def aggregate_daily_store_sales(sales: DataFrame) -> DataFrame:
    """Aggregate the history into revenue, units, row count and average ticket per day and store."""
    return (
        sales.withColumn("cents", to_cents("total"))
        .groupBy("fecha", "tienda")
        .agg(
            (F.sum("cents") / 100).alias("venta_total"),
            F.sum("cantidad").alias("cantidad_vendida"),
            F.count("*").alias("transacciones"),
            mean_amount("sum(cents)", "count(*)").alias("ticket_promedio"),
        )
    )


def compute_channel_totals(sales: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Compute store and delivery revenue with one row per day, so the totals are additive."""
    store_totals = sales.groupBy("fecha", "tienda").agg(
        F.sum(to_cents("total")).alias("sold")
    )
    delivery_totals = deliveries.groupBy(utc_date("fecha_evento").alias("fecha")).agg(
        F.count("*").alias("orders"), F.sum(to_cents("monto")).alias("delivered")
    )
    store_cents = sum_or_zero("sold")
    delivery_cents = sum_or_zero("delivered")
    return (
        union_all([store_totals, delivery_totals])
        .groupBy("fecha")
        .agg(
            F.count("tienda").alias("stores"),
            (store_cents / 100).alias("venta_total"),
            sum_or_zero("orders").alias("delivery_pedidos"),
            (delivery_cents / 100).alias("delivery_monto"),
            F.try_divide(delivery_cents, store_cents + delivery_cents).alias(
                "delivery_share"
            ),
        )
    )


def compute_calendar_rollup(sales: DataFrame) -> DataFrame:
    """Roll up sales by month, quarter, year and all time, per store and chain-wide (null tienda).

    Rows are pre-aggregated by month, so only the aggregates expand into the eight grouping sets.
    """
    monthly_sales = (
        sales.dropna(subset=["fecha", "tienda"])
        .groupBy(F.trunc("fecha", "month").alias("start"), *STORE_PRODUCT_COLUMNS)
        .agg(
            F.sum(to_cents("total")).alias("cents"),
            F.sum("cantidad").alias("units"),
            F.count("*").alias("rows"),
        )
    )
    periods = {"year": F.year, "quarter": F.quarter, "month": F.month}
    with_periods = monthly_sales.withColumns(
        {name: extract("start").cast("bigint") for name, extract in periods.items()}
    )
    grouping_sets = [
        [*list(periods)[:depth], *store_keys]
        for depth in range(4)
        for store_keys in (["tienda"], [])
    ]
    return with_periods.groupingSets(grouping_sets, *periods, "tienda").agg(
        (F.sum("cents") / 100).alias("venta_total"),
        F.sum("units").alias("cantidad_vendida"),
        F.sum("rows").alias("transacciones"),
        F.count_distinct("producto").alias("productos"),
    )


def pivot_revenue_by_weekday(sales: DataFrame) -> DataFrame:
    """Pivot each store's revenue by day of the week and compute its weekend share."""
    weekday = F.dayofweek("fecha")
    amount = F.col("cents")
    weekday_totals = [
        sum_or_zero(F.when(weekday == index, amount)).alias(day)
        for index, day in enumerate(WEEKDAYS, 1)
    ]
    total_cents = sum(F.col(day) for day in WEEKDAYS)
    return (
        sales.dropna(subset=["fecha", "tienda"])
        .withColumn("cents", to_cents("total"))
        .groupBy("tienda")
        .agg(*weekday_totals)
        .select(
            "tienda",
            *[(F.col(day) / 100).alias(day) for day in WEEKDAYS],
            F.try_divide(F.col("saturday") + F.col("sunday"), total_cents).alias(
                "weekend_share"
            ),
        )
    )


def compute_store_trend(sales: DataFrame) -> DataFrame:
    """Compute daily store revenue with rolling 7-day, month-to-date and week-over-week metrics."""
    daily_sales = (
        sales.select("tienda", "fecha", to_cents("total").alias("cents"))
        .dropna()
        .groupBy("tienda", "fecha")
        .agg(F.sum("cents").alias("cents"))
    )
    epoch_day = F.unix_date("fecha")
    store_window = Window.partitionBy("tienda").orderBy(epoch_day)
    month_window = Window.partitionBy("tienda", F.trunc("fecha", "month")).orderBy(
        epoch_day
    )
    daily_cents = F.col("cents")
    week_ago_cents = F.col("week_ago")
    with_weekly_metrics = daily_sales.withColumns(
        {
            "week": F.sum(daily_cents).over(store_window.rangeBetween(-6, 0)),
            "week_ago": F.sum(daily_cents).over(store_window.rangeBetween(-7, -7)),
        }
    )
    return with_weekly_metrics.select(
        "tienda",
        "fecha",
        (daily_cents / 100).alias("venta_total"),
        (F.col("week") / 100).alias("total_7d"),
        (F.sum(daily_cents).over(month_window) / 100).alias("month_to_date"),
        (week_ago_cents / 100).alias("week_ago"),
        F.try_divide(daily_cents - week_ago_cents, week_ago_cents).alias("week_change"),
    )


def rank_monthly_best_sellers(sales: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `top_n` products by units sold per store and month."""
    rank_window = Window.partitionBy("tienda", "month_start").orderBy(
        F.desc("total_vendido"), "producto"
    )
    return (
        sales.dropna(subset=[*KEY_COLUMNS, "cantidad"])
        .groupBy("tienda", F.trunc("fecha", "month").alias("month_start"), "producto")
        .agg(
            F.sum("cantidad").alias("total_vendido"),
            (sum_or_zero(to_cents("total")) / 100).alias("ingreso_total"),
        )
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .withColumn("place", F.col("place").cast("bigint"))
        .select(
            "tienda",
            "month_start",
            "place",
            "producto",
            "total_vendido",
            "ingreso_total",
        )
    )


def assign_abc_classes(sales: DataFrame) -> DataFrame:
    """Classify each store's products as A, B or C by cumulative revenue share."""
    revenue = (
        sales.dropna(subset=STORE_PRODUCT_COLUMNS)
        .groupBy(*STORE_PRODUCT_COLUMNS)
        .agg(F.sum(to_cents("total")).alias("cents"))
        .filter(F.col("cents") > 0)
    )
    rank_window = Window.partitionBy("tienda").orderBy(F.desc("cents"), "producto")
    running_total = F.sum("cents").over(rank_window)
    store_total = F.sum("cents").over(
        rank_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    preceding_total = F.col("so_far") - F.col("cents")
    return revenue.withColumns({"so_far": running_total, "whole": store_total}).select(
        *STORE_PRODUCT_COLUMNS,
        (F.col("cents") / 100).alias("ingreso_total"),
        (F.col("so_far") / F.col("whole")).alias("cumulative_share"),
        F.when(preceding_total * 100 < F.col("whole") * CLASS_A_PERCENT, "A")
        .when(preceding_total * 100 < F.col("whole") * CLASS_B_PERCENT, "B")
        .otherwise("C")
        .alias("abc_class"),
    )
