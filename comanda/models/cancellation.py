"""Predict a delivery order's cancellation risk from its amount and time of receipt."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comanda.functions.dates import utc_date, utc_hour
from comanda.quality.message_rules import CANCELLED, RECEIVED, parse_order_events
from comanda.storage.scratch import ScratchSpace

# Amounts are clipped to this range so that data entry errors do not distort the coefficient.
AMOUNT_RANGE = (1.0, 1000.0)
CYCLES_PER_DAY = (1, 2)
REGULARISATION = 0.002


def get_opened_orders(messages: DataFrame) -> DataFrame:
    """Return orders whose first event is `RECEIVED`, with their earliest cancellation time."""
    cancelled_at = F.min(F.when(F.col("estado") == CANCELLED, F.col("received_at")))
    return (
        parse_order_events(messages)
        .groupBy("pedido_id")
        .agg(
            F.min(F.struct("received_at", "message_id", "estado", "monto")).alias(
                "first"
            ),
            cancelled_at.alias("cancelled_at"),
        )
        .filter(F.col("first.estado") == RECEIVED)
        .select("pedido_id", "first.received_at", "first.monto", "cancelled_at")
    )


def _build_features() -> Column:
    """Build the feature vector: log amount, a weekend flag, and Fourier terms for time of day.

    A few Fourier terms need far less training data than one-hot encoding the hour would.
    """
    min_amount, max_amount = AMOUNT_RANGE
    log_amount = F.log(
        F.least(F.greatest("monto", F.lit(min_amount)), F.lit(max_amount))
    )
    is_weekend = F.weekday(utc_date("received_at")) >= 5
    angle = utc_hour("received_at") / 24 * math.tau
    fourier_terms = [
        fn(angle * cycles) for cycles in CYCLES_PER_DAY for fn in (F.sin, F.cos)
    ]
    return array_to_vector(
        F.array(log_amount, is_weekend.cast("double"), *fourier_terms)
    )


def train_risk_model(orders: DataFrame, cutoff: datetime, model_path: str) -> None:
    """Fit a logistic regression on data received before `cutoff`, and save it to a new path."""
    cancelled_before_cutoff = F.coalesce(F.col("cancelled_at") < cutoff, F.lit(False))
    examples = orders.filter(F.col("received_at") < cutoff).select(
        "received_at", "monto", cancelled_before_cutoff.cast("double").alias("label")
    )
    # Add a synthetic order for any missing class so that the fit stays well defined.
    synthetic_orders = orders.sparkSession.range(2, numPartitions=1).select(
        F.lit(cutoff).alias("received_at"),
        F.lit(AMOUNT_RANGE[1] ** 0.5).alias("monto"),
        F.col("id").cast("double").alias("label"),
    )
    with ScratchSpace(orders.sparkSession) as scratch:
        examples = scratch.materialize(examples)
        seen_labels = [
            row.label for row in examples.select("label").distinct().collect()
        ]
        training = examples.unionByName(
            synthetic_orders.filter(~F.col("label").isin(seen_labels))
        )
        regression = LogisticRegression(regParam=REGULARISATION, maxIter=50)
        regression.fit(
            training.select(_build_features().alias("features"), "label")
        ).save(model_path)


def score_orders(orders: DataFrame, model_path: str) -> DataFrame:
    """Add a `risk` column using a saved model. Only `monto` and `received_at` are required."""
    model = LogisticRegressionModel.read().session(orders.sparkSession).load(model_path)
    scored = model.transform(orders.withColumn("features", _build_features()))
    return scored.select(
        *orders.columns, vector_to_array(F.col("probability"))[1].alias("risk")
    )
