"""Store demand models: exponential smoothing, store and day effects, and price elasticity."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comanda.functions.money import is_finite
from comanda.storage.scratch import ScratchSpace, materialize
from comanda.tables import STORE_PRODUCT_COLUMNS

LEVEL_WEIGHT = 0.3
TREND_WEIGHT = 0.1

# Below this sum of squared log-price deviations, a product's price is treated as constant.
MIN_PRICE_VARIATION = 0.001

# The fit converges when every day's log ratio of actual to expected units is within this tolerance.
FIT_TOLERANCE = 1e-5
# Above this log ratio, proportional scaling to each day's total gains more than a Newton step.
_NEWTON_RANGE = 0.5
_STORE_BATCH_SIZE = 256


def aggregate_daily_units(sales: DataFrame) -> DataFrame:
    """Sum positive units by store and day, omitting days without any."""
    valid_sales = sales.filter(F.col("cantidad") > 0).dropna(subset=["tienda", "fecha"])
    return valid_sales.groupBy("tienda", "fecha").agg(F.sum("cantidad").alias("units"))


def smooth_demand(sales: DataFrame, planning_date: date) -> DataFrame:
    """Estimate each store's level and trend with Holt's linear method, one step per day with sales.

    Each store's series is collected into one row; it has one value per day regardless of volume.
    """

    def update_state(state: Column, day: Column) -> Column:
        level = LEVEL_WEIGHT * day.units + (1 - LEVEL_WEIGHT) * (
            state.level + state.trend
        )
        trend = TREND_WEIGHT * (level - state.level) + (1 - TREND_WEIGHT) * state.trend
        return F.struct(level.alias("level"), trend.alias("trend"))

    days = F.col("days")
    day_count = F.array_size("days")
    initial_state = F.struct(
        days[0].units.cast("double").alias("level"), F.lit(0.0).alias("trend")
    )
    return (
        aggregate_daily_units(sales.filter(F.col("fecha") <= planning_date))
        .groupBy("tienda")
        .agg(F.sort_array(F.collect_list(F.struct("fecha", "units"))).alias("days"))
        .withColumn(
            "state",
            F.aggregate(F.slice(days, 2, day_count), initial_state, update_state),
        )
        .select("tienda", day_count.cast("bigint").alias("day_count"), "state.*")
        .withColumn("next_units", F.col("level") + F.col("trend"))
    )


def fit_store_and_day_factors(sales: DataFrame) -> DataFrame:
    """Model each store-day's units as a store factor times a day factor.

    Expected units sum to the actual totals for every store and every day. Store factors are derived
    from the day factors, so a pass over the stores gives a system of one equation per day. Only
    that system is collected to the driver, and its size depends only on the number of days.
    """
    spark = sales.sparkSession
    by_store = Window.partitionBy("tienda")
    daily = materialize(aggregate_daily_units(sales)).withColumn(
        "day", F.unix_date("fecha")
    )
    totals = (
        daily.groupBy("day").agg(F.sum("units"), F.count("*")).toArrow().sort_by("day")
    )
    days, units, store_counts = (column.to_numpy() for column in totals.columns)

    with ScratchSpace(spark) as scratch:
        agg_exprs = [F.sum("units").alias("units"), F.collect_list("day").alias("days")]
        stores = scratch.materialize(
            daily.groupBy("tienda").agg(*agg_exprs).drop("tienda")
        )
        log_factors = np.log(units / store_counts)
        while (
            step := _compute_fit_step(
                _compute_day_overlaps(stores, days, log_factors), units
            )
        ).any():
            log_factors += step

    centred = log_factors - (np.median(log_factors) if len(days) else 0)
    factors = spark.createDataFrame(
        pa.table({"day": days, "day_factor": np.exp(centred)})
    )
    return (
        daily.join(F.broadcast(factors), "day")
        .withColumn(
            "store_factor",
            F.sum("units").over(by_store) / F.sum("day_factor").over(by_store),
        )
        .withColumn("expected_units", F.col("store_factor") * F.col("day_factor"))
        .select(
            "tienda", "fecha", "units", "store_factor", "day_factor", "expected_units"
        )
    )


def _compute_day_overlaps(
    stores: DataFrame, days: np.ndarray, log_factors: np.ndarray
) -> np.ndarray:
    """Compute the overlap matrix for all pairs of days.

    Entry (i, j) is the sum over stores of total units times the expected shares of days i and j.
    Each row therefore sums to that day's expected units.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(days), len(days)))
        for batch in batches:
            for offset in range(0, len(batch), _STORE_BATCH_SIZE):
                units, store_days = batch[offset : offset + _STORE_BATCH_SIZE].columns
                day_idx = days.searchsorted(store_days.flatten().to_numpy())
                shares = np.zeros((len(units), len(days)))
                shares[store_days.value_parent_indices(), day_idx] = np.exp(
                    log_factors[day_idx]
                )
                shares /= shares.sum(axis=1, keepdims=True)
                sums += (shares.T * units.to_numpy()) @ shares
        rows, cols = sums.nonzero()
        yield pa.record_batch(
            {"first": rows, "second": cols, "overlap": sums[rows, cols]}
        )

    partials = stores.mapInArrow(
        aggregate_partition, "first bigint, second bigint, overlap double"
    )
    rows, cols, sums = (
        partials.groupBy("first", "second").sum("overlap").toArrow().columns
    )
    overlaps = np.zeros((len(days), len(days)))
    overlaps[rows.to_numpy(), cols.to_numpy()] = sums.to_numpy()
    return overlaps


def _compute_fit_step(overlaps: np.ndarray, units: np.ndarray) -> np.ndarray:
    """Return the update to the log day factors, or zeros once the fit has converged.

    Proportional scaling and Newton steps reduce the same convex loss, so the fit always converges.
    Scaling alone is slow when stores share few days. The Newton step is damped by the largest
    difference between the updates of any two overlapping days, so no line search is needed.
    """
    expected = overlaps.sum(axis=1)
    log_residuals = np.asarray_chkfinite(np.log(units / expected))
    max_residual = np.abs(log_residuals).max(initial=0)
    if max_residual < FIT_TOLERANCE:
        return np.zeros(len(units))
    if max_residual > _NEWTON_RANGE:
        return log_residuals
    # Add a ridge term, as factors in each connected component of days are only defined up to scale.
    scale = np.sqrt(expected)
    hessian = (1 + 1e-11) * np.eye(len(units)) - overlaps / np.outer(scale, scale)
    step = np.linalg.solve(hessian, (units - expected) / scale) / scale
    rows, cols = overlaps.nonzero()
    max_step_diff = np.abs(step[rows] - step[cols]).max()
    return step * np.log1p(max_step_diff) / max_step_diff


def estimate_price_elasticities(sales: DataFrame) -> DataFrame:
    """Regress log units on log price for each product, using within-store price variation.

    Within-store sums of squares are additive across stores, so a single pass is enough.
    """
    total, units = F.col("total"), F.col("cantidad")
    log_price = F.log(total) - F.log(units)
    log_units = F.log(units)
    variation = F.sum("sxx")
    return (
        sales.dropna(subset=STORE_PRODUCT_COLUMNS)
        .filter((units > 0) & (total > 0) & is_finite(total))
        .groupBy(*STORE_PRODUCT_COLUMNS)
        .agg(
            F.count("*").alias("rows"),
            F.regr_sxx(log_units, log_price).alias("sxx"),
            F.regr_sxy(log_units, log_price).alias("sxy"),
        )
        .groupBy("producto")
        .agg(
            F.sum("rows").alias("observations"),
            F.count("*").alias("stores"),
            F.when(variation >= MIN_PRICE_VARIATION, F.sum("sxy") / variation).alias(
                "elasticity"
            ),
        )
    )
