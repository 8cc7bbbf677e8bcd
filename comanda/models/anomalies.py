"""Detect store-days whose units, revenue or product mix deviate from the store's baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comanda.functions.money import to_cents, sum_or_zero
from comanda.operators.joins import lookup_join
from comanda.operators.spread import repartition_unless_skewed
from comanda.storage.scratch import materialize
from comanda.tables import KEY_COLUMNS, STORE_PRODUCT_COLUMNS

THRESHOLD = 4.0
MIN_DAYS = 14
# Converts a median absolute deviation to a standard deviation for normally distributed data.
_MAD_TO_DEVIATION = 1.4826
# Floor on each signal's spread, so that low-variance stores do not alert on minor changes.
_MIN_SPREAD = {"units": 0.1, "revenue": 0.1, "mix": 0.05}
# Pseudo-count of stores that shrinks each day's chain-wide effect towards zero.
_NEUTRAL_STORES = 2


def score_store_days(sales: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Score every store-day on three signals, and flag it if any exceeds the threshold.

    * units: log units, minus the store's baseline and that day's chain-wide effect;
    * revenue: log revenue per unit, which catches data entry errors that do not affect units;
    * mix: the Hellinger distance between the day's product shares and the store's baseline shares.

    Scores are robust z-scores based on the store's median and MAD, to avoid outlier masking.
    A store with fewer than 14 days has null scores and is never flagged.
    Only positive units count, and a day without any is scored as if it had sold half a unit.
    """
    by_store = Window.partitionBy("tienda")
    log_units = F.log(F.greatest("units", F.lit(0.5)))
    daily = _compute_daily_signals(sales).withColumn(
        "usual", F.median(log_units).over(by_store)
    )
    daily = materialize(daily.withColumn("swing", log_units - F.col("usual")))
    clipped_deviation = F.greatest(F.least("swing", F.lit(1.0)), F.lit(-1.0))
    day_effects = daily.groupBy("fecha").agg(
        (F.sum(clipped_deviation) / (F.count("*") + _NEUTRAL_STORES)).alias(
            "chain_swing"
        )
    )
    daily = lookup_join(daily, day_effects, ["fecha"]).withColumns(
        {
            "units_score": F.col("swing") - F.col("chain_swing"),
            "expected_units": F.exp(F.col("usual") + F.col("chain_swing")),
        }
    )

    min_spreads = {f"{signal}_score": spread for signal, spread in _MIN_SPREAD.items()}
    centred = daily.withColumns(
        {c: F.col(c) - F.median(c).over(by_store) for c in min_spreads}
    )
    spreads = {
        c: F.greatest(
            F.median(F.abs(c)).over(by_store) * _MAD_TO_DEVIATION, F.lit(min_spread)
        )
        for c, min_spread in min_spreads.items()
    }
    has_min_days = F.count("*").over(by_store) >= MIN_DAYS
    scored = centred.withColumns(
        {c: F.when(has_min_days, F.col(c) / spreads[c]) for c in min_spreads}
    )

    # The mix test is one-sided: being unusually close to the baseline is not an anomaly.
    severities = {"units": F.abs("units_score"), "revenue": F.abs("revenue_score")}
    severities["mix"] = F.col("mix_score")
    reasons = F.concat_ws(
        ",", *[F.when(s > threshold, name) for name, s in severities.items()]
    )
    return scored.select(
        "tienda",
        "fecha",
        "units",
        "expected_units",
        "venta_total",
        *min_spreads,
        (reasons != "").alias("is_unusual"),
        F.nullif(reasons, F.lit("")).alias("reasons"),
    )


def _compute_daily_signals(sales: DataFrame) -> DataFrame:
    """Compute units, revenue, and the raw revenue and mix signals for each store-day.

    Rows with a null product count as one additional product. Every aggregation and window is
    keyed by store, so they can share a single shuffle.
    """
    amount = to_cents("total")
    units = F.when(F.col("cantidad") > 0, F.col("cantidad"))
    product_totals = (
        repartition_unless_skewed(sales.dropna(subset=["tienda", "fecha"]), ["tienda"])
        .groupBy(*KEY_COLUMNS)
        .agg(
            F.sum(units).alias("units"),
            F.sum(amount).alias("cents"),
            F.sum(F.when(units.isNotNull(), amount)).alias("priced_cents"),
            F.sum(F.when(amount.isNotNull(), units)).alias("priced_units"),
        )
    )
    # A product's baseline weight is median daily units times days sold, to be robust to outliers.
    by_store_product = Window.partitionBy(*STORE_PRODUCT_COLUMNS)
    weighted = product_totals.withColumn(
        "typical", F.median("units").over(by_store_product)
    ).withColumn("weight", F.col("typical") * F.count("units").over(by_store_product))
    daily = weighted.groupBy("tienda", "fecha").agg(
        sum_or_zero("units").alias("units"),
        (F.sum("cents") / 100).alias("venta_total"),
        F.try_divide(F.sum("priced_cents"), F.sum("priced_units")).alias(
            "cents_per_unit"
        ),
        F.sum(F.when(F.isnotnull("units"), F.col("typical"))).alias("typical"),
        F.sum(F.sqrt(F.col("units") * F.col("weight"))).alias("overlap"),
    )
    store_weight = F.sum("typical").over(Window.partitionBy("tienda"))
    affinity = F.try_divide("overlap", F.sqrt(F.col("units") * store_weight))
    return daily.select(
        "tienda",
        "fecha",
        "units",
        "venta_total",
        F.asinh("cents_per_unit").alias("revenue_score"),
        F.sqrt(F.greatest(1 - affinity, F.lit(0.0))).alias("mix_score"),
    )
