"""Named queries that run the planning models on a snapshot folder."""

from __future__ import annotations

import logging
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comanda.models import anomalies, assortment, cancellation, demand, forecast
from comanda.sources.snapshot import LAST_MERGED_DATE, RUN_DATE, Snapshot
from comanda.tables import SALES_FINAL

log = logging.getLogger(__name__)

# Models are trained on data up to these cutoffs and evaluated on the rest of the snapshot.
FORECAST_CUTOFF = LAST_MERGED_DATE - timedelta(days=forecast.HORIZON_DAYS)
RISK_CUTOFF = datetime.combine(RUN_DATE - timedelta(days=7), time(), UTC)


def store_demand_smoothing(
    spark: SparkSession, folder: str, planning_date: date = LAST_MERGED_DATE
) -> DataFrame:
    """Return each store's smoothed level and trend of daily units, and its next-day forecast."""
    return demand.smooth_demand(
        Snapshot(spark, folder).read(SALES_FINAL), planning_date
    )


def store_day_expected_units(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each store-day's units with those expected from store and chain-wide day factors."""
    return demand.fit_store_and_day_factors(Snapshot(spark, folder).read(SALES_FINAL))


def price_elasticity(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each product's percentage change in units for a one percent change in price."""
    return demand.estimate_price_elasticities(Snapshot(spark, folder).read(SALES_FINAL))


def forecast_product_demand(
    spark: SparkSession, folder: str, cutoff: date = FORECAST_CUTOFF
) -> DataFrame:
    """Return two weeks of forecast, baseline and actual units per store and product; log MSEs."""
    backtest_df = forecast.backtest(Snapshot(spark, folder).read(SALES_FINAL), cutoff)
    log.info(
        "mean squared errors: %s",
        forecast.compute_mean_squared_errors(backtest_df).first().asDict(),
    )
    return backtest_df


def store_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster stores into six segments by product mix."""
    return assortment.segment_stores(Snapshot(spark, folder).read(SALES_FINAL))


def recommend_store_products(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend ten new products for each larger store, evaluated on one held-out product."""
    return assortment.evaluate_holdout_recommendations(
        Snapshot(spark, folder).read(SALES_FINAL)
    )


def predict_order_cancellation(
    spark: SparkSession, folder: str, cutoff: datetime = RISK_CUTOFF
) -> DataFrame:
    """Return the cancellation risk and actual outcome of each order opened since the cutoff."""
    snapshot = Snapshot(spark, folder)
    model_path = snapshot.scratch.new_path("risk_model")
    orders = cancellation.get_opened_orders(snapshot.messages())
    orders = snapshot.scratch.materialize(orders)
    cancellation.train_risk_model(orders, cutoff, model_path)
    scored = cancellation.score_orders(
        orders.filter(F.col("received_at") >= cutoff), model_path
    )
    is_cancelled = F.col("cancelled_at").isNotNull().alias("cancelled")
    return scored.select("pedido_id", "monto", is_cancelled, "risk")


def unusual_store_days(spark: SparkSession, folder: str) -> DataFrame:
    """Score each store-day for anomalies against the store's history, with reasons for flags."""
    return anomalies.score_store_days(Snapshot(spark, folder).read(SALES_FINAL))
