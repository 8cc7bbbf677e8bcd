"""Two-week forecast of daily units per store and product, backtested against actual sales.

A single store-product series is too noisy to model alone, so the forecast is top-down:

    probability that the store is open x store units for that weekday x product share

A day without rows usually indicates a missing file rather than zero demand. It therefore lowers
only the probability of being open, and a store returns to its previous level immediately after
a gap. Each store's weekday seasonality is shrunk towards the chain-wide seasonality.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comanda.functions.dates import is_in_trailing_days
from comanda.functions.money import sum_or_zero
from comanda.operators.joins import lookup_join
from comanda.storage.scratch import ScratchSpace, materialize
from comanda.tables import KEY_COLUMNS, STORE_PRODUCT_COLUMNS

HORIZON_DAYS = 14
BASELINE_DAYS = 28
LEVEL_HALF_LIFE_DAYS = 28
SHARE_HALF_LIFE_DAYS = 56
# Half-life of the probability that a store is still open, in days since its last sale.
SILENCE_HALF_LIFE_DAYS = 3
# Prior weight of the chain-wide weekday seasonality, in weeks of a store's own data.
CHAIN_PATTERN_WEEKS = 4
# Pseudo-count of inactive days, so that a store name seen once is not treated as an active store.
DOUBT_DAYS = 2
# Gaps are down-weighted by the age of their start, so a date that is off by years adds no gap.
GAP_HALF_LIFE_DAYS = 56
# Daily units in the training data are capped at this multiple of the product's typical units.
SPIKE_FACTOR = 5


def backtest(sales: DataFrame, cutoff: date) -> DataFrame:
    """Return forecasts as of `cutoff` with a flat 28-day baseline and the actual units sold."""
    scratch = ScratchSpace(sales.sparkSession)
    horizon_end = cutoff + timedelta(days=HORIZON_DAYS)
    holdout_sales = sales.filter(
        is_in_trailing_days("fecha", horizon_end, HORIZON_DAYS)
    )
    actuals = _aggregate_daily_units(holdout_sales).withColumnRenamed(
        "units", "actual_units"
    )
    return scratch.materialize(
        forecast(sales, cutoff, scratch)
        .join(actuals, KEY_COLUMNS, "left")
        .fillna({"actual_units": 0})
        .select(
            *STORE_PRODUCT_COLUMNS,
            "fecha",
            "actual_units",
            "baseline_units",
            "forecast_units",
        )
    )


def compute_mean_squared_errors(backtest_df: DataFrame) -> DataFrame:
    """Return a backtest's mean squared errors in the `model` and `baseline` columns."""
    return backtest_df.agg(
        F.avg((F.col("forecast_units") - F.col("actual_units")) ** 2).alias("model"),
        F.avg((F.col("baseline_units") - F.col("actual_units")) ** 2).alias("baseline"),
    )


def forecast(
    sales: DataFrame, cutoff: date, scratch: ScratchSpace | None = None
) -> DataFrame:
    """Forecast the products each store sold in the last 28 days, using all sales up to `cutoff`."""
    training_sales = sales.filter(F.col("fecha") <= cutoff)
    history = materialize(_cap_spikes(_aggregate_daily_units(training_sales)), scratch)
    horizon_dates = F.sequence(
        F.lit(cutoff + timedelta(1)), F.lit(cutoff + timedelta(HORIZON_DAYS))
    )
    weekday_units = F.try_element_at("by_weekday", F.dayofweek("fecha"))
    return (
        lookup_join(
            _compute_product_shares(history, cutoff),
            _forecast_store_demand(history, cutoff),
            ["tienda"],
        )
        .withColumn("fecha", F.explode(horizon_dates))
        .withColumn(
            "forecast_units", F.col("share") * F.coalesce(weekday_units, "level")
        )
        .select(*KEY_COLUMNS, "baseline_units", "forecast_units")
    )


def _aggregate_daily_units(sales: DataFrame) -> DataFrame:
    positive_sales = sales.filter(F.col("cantidad") > 0)
    return (
        positive_sales.dropna(subset=KEY_COLUMNS)
        .groupBy(*KEY_COLUMNS)
        .agg(F.sum("cantidad").alias("units"))
    )


def _recency_weight(
    cutoff: date, half_life_days: int, date_col: Column | str = "fecha"
) -> Column:
    return F.pow(0.5, F.datediff(F.lit(cutoff), date_col) / half_life_days)


def _cap_spikes(history: DataFrame) -> DataFrame:
    """Add `steady`: units capped at a multiple of the geometric mean of the product's other days.

    The mean includes a pseudo-observation of two units, so a product sold only once is also capped.
    """
    window = Window.partitionBy(*STORE_PRODUCT_COLUMNS)
    log_units = F.log("units")
    geometric_mean = F.exp(
        (F.sum(log_units).over(window) - log_units + F.log(F.lit(2)))
        / F.count("*").over(window)
    )
    return history.withColumn("steady", F.least("units", SPIKE_FACTOR * geometric_mean))


def _compute_product_shares(history: DataFrame, cutoff: date) -> DataFrame:
    recent_units = F.when(
        is_in_trailing_days("fecha", cutoff, BASELINE_DAYS), F.col("units")
    )
    store_weight = F.sum("weight").over(Window.partitionBy("tienda"))
    return (
        history.groupBy(*STORE_PRODUCT_COLUMNS)
        .agg(
            F.sum(
                F.col("steady") * _recency_weight(cutoff, SHARE_HALF_LIFE_DAYS)
            ).alias("weight"),
            (sum_or_zero(recent_units) / BASELINE_DAYS).alias("baseline_units"),
        )
        .withColumn("share", F.try_divide("weight", store_weight))
        .filter(F.col("baseline_units") > 0)
    )


def _forecast_store_demand(history: DataFrame, cutoff: date) -> DataFrame:
    """Return each store's expected daily units on average (`level`) and in a `by_weekday` map."""
    store_window = Window.partitionBy("tienda")
    units = F.col("units")
    recency = _recency_weight(cutoff, LEVEL_HALF_LIFE_DAYS)
    prev_date = F.lag("fecha").over(store_window.orderBy("fecha"))
    weighted_gap_days = (F.datediff("fecha", prev_date) - 1) * _recency_weight(
        cutoff, GAP_HALF_LIFE_DAYS, prev_date
    )
    weekday_stats = (
        history.groupBy("tienda", "fecha")
        .agg(F.sum("steady").alias("units"))
        .withColumn("mean", F.avg(units).over(store_window))
        .withColumn("missed", weighted_gap_days)
        .groupBy("tienda", F.dayofweek("fecha").alias("weekday"))
        .agg(
            F.count("*").alias("days"),
            F.sum(units).alias("units"),
            F.max("mean").alias("mean"),
            F.sum(recency).alias("recent_days"),
            F.sum(recency * units).alias("recent_units"),
            sum_or_zero("missed").alias("missed"),
            F.max("fecha").alias("last_day"),
        )
    )
    chain_factor = F.sum(units) / F.sum(F.col("days") * F.col("mean"))
    chain_seasonality = weekday_stats.groupBy("weekday").agg(
        chain_factor.alias("chain_pattern")
    )
    store_factor = (
        units / F.col("mean") + CHAIN_PATTERN_WEEKS * F.col("chain_pattern")
    ) / (F.col("days") + CHAIN_PATTERN_WEEKS)
    effective_days = F.sum(F.col("recent_days") * F.col("pattern"))
    units_per_open_day = F.try_divide(F.sum("recent_units"), effective_days)
    lifetime_days = F.sum("days") + F.sum("missed")
    days_since_sale = F.datediff(F.lit(cutoff), F.max("last_day"))
    open_probability = (
        F.sum("days")
        / (lifetime_days + DOUBT_DAYS)
        * F.pow(0.5, days_since_sale / SILENCE_HALF_LIFE_DAYS)
    )
    weekday_factors = F.map_from_entries(F.collect_list(F.struct("weekday", "pattern")))
    # Both the broadcast and each collected list hold at most seven weekdays.
    return (
        weekday_stats.join(F.broadcast(chain_seasonality), "weekday")
        .withColumn("pattern", store_factor)
        .groupBy("tienda")
        .agg(
            (open_probability * units_per_open_day).alias("level"),
            weekday_factors.alias("patterns"),
        )
        .select(
            "tienda",
            "level",
            F.transform_values(
                "patterns", lambda _, factor: factor * F.col("level")
            ).alias("by_weekday"),
        )
    )
