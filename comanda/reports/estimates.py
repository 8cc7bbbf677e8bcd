"""Sketch-based estimates: single pass, bounded memory per group and a small, known error."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comanda.functions.dates import seconds_between, utc_date, week_start
from comanda.functions.money import is_finite
from comanda.storage.warehouse import Warehouse
from comanda.tables import KEY_COLUMNS, Table

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
REGISTER_BITS = 14
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The frequency error is below 3.5 / ITEMS_TRACKED of the total row count.
ITEMS_TRACKED = 10_000
SKETCHES_PER_MERGE = 512

REACH_SKETCHES = Table(
    "product_reach_sketches",
    {
        "producto": "string",
        "month_start": "date",
        "sales_rows": "bigint",
        "sketch": "binary",
    },
)


def write_reach_sketches(warehouse: Warehouse, sales: DataFrame) -> None:
    """Write a HyperLogLog sketch of the stores that sold each product in each month."""
    # Hash first so that empty store names are counted; the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("tienda"), REGISTER_BITS)
    monthly_sketches = (
        sales.dropna(subset=KEY_COLUMNS)
        .filter(F.col("cantidad") > 0)
        .groupBy("producto", F.trunc("fecha", "month").alias("month_start"))
        .agg(F.count("*").alias("sales_rows"), sketch.alias("sketch"))
    )
    warehouse.replace(REACH_SKETCHES, monthly_sketches)


def estimate_product_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct stores per product from sketches, monthly and overall (null month)."""
    grouping_sets = [["producto", "month_start"], ["producto"]]
    return sketches.groupingSets(grouping_sets, "producto", "month_start").agg(
        F.sum("sales_rows").alias("sales_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("stores"),
    )


def estimate_delivery_quantiles(deliveries: DataFrame) -> DataFrame:
    """Estimate weekly percentiles of order amount and event-to-arrival latency."""
    measures = (
        deliveries.dropna(subset="created_at")
        .select(
            week_start(utc_date("created_at")).alias("week_start"),
            "monto",
            seconds_between("fecha_evento", "created_at").alias("delay_seconds"),
        )
        .unpivot("week_start", ["monto", "delay_seconds"], "measure", "value")
        .filter(is_finite(F.col("value")))
    )
    percentiles = F.percentile_approx(
        "value", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return measures.groupBy("week_start", "measure").agg(
        F.count("*").alias("value_count"),
        *[percentiles[index].alias(name) for index, name in enumerate(QUANTILES)],
    )


def estimate_frequent_products(sales: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Estimate which products account for at least `min_share` of all sales rows.

    The threshold is 90% of `min_share`, a margin that exceeds the sketch error for shares down
    to 0.4%. Sketches are merged in two stages, so no task receives one from every partition.
    """
    threshold = 0.9 * min_share
    partial_sketches = (
        sales.dropna(subset="producto")
        .select(
            "producto",
            F.floor(F.spark_partition_id() / SKETCHES_PER_MERGE).alias("part"),
        )
        .groupBy("part")
        .agg(
            F.expr(f"approx_top_k_accumulate(producto, {ITEMS_TRACKED})").alias(
                "sketch"
            ),
            F.count("*").alias("rows"),
        )
    )
    # Group by a constant so that empty input yields no rows; merging zero sketches would fail.
    merged = partial_sketches.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_combine(sketch, {ITEMS_TRACKED})").alias("sketch"),
        F.sum("rows").alias("total_rows"),
    )
    top_k = F.inline(F.expr(f"approx_top_k_estimate(sketch, {int(2 / threshold)})"))
    frequencies = merged.select(top_k.alias("producto", "estimated_rows"), "total_rows")
    return frequencies.filter(
        F.col("estimated_rows") >= threshold * F.col("total_rows")
    )
