"""Tests comparing approximate aggregates to exact results, and the preview to staging tables."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from comanda.duckdb_sql import DELIVERIES, MESSAGES
from comanda.reports import estimates
from comanda.reports import queries as reports
from comanda.streaming.queries import approx_stream_active_orders
from tests.support import collect_rows, run_sql


def assert_counts_close(estimated_df, exact_result):
    """Assert that the last column is within 5% or within 2, and all other columns match exactly."""
    expected = {
        row[:-1]: pytest.approx(row[-1], rel=0.05, abs=2)
        for row in collect_rows(exact_result)
    }
    actual = collect_rows(estimated_df)
    assert len(actual) == len(expected) > 0
    assert {row[:-1]: row[-1] for row in actual} == expected


def test_store_reach(spark, snapshot):
    exact_sql = """
        SELECT producto, month, count(*), count(DISTINCT tienda)
        FROM (SELECT *, CAST(date_trunc('month', fecha) AS DATE) AS month FROM sales_final)
        WHERE cantidad > 0 AND COLUMNS('fecha|tienda|producto') IS NOT NULL
        GROUP BY producto, ROLLUP (month)"""
    estimated_df = reports.approx_product_store_reach(spark, snapshot)
    assert_counts_close(estimated_df, run_sql(snapshot, exact_sql))


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark, warehouse):
    sales_df = spark.range(400_000).selectExpr(
        "date_add(DATE '2026-01-01', int(id % 59)) AS fecha",
        "string(id % 150000) AS tienda",
        "'Taco' AS producto",
        "1 AS cantidad",
    )
    estimates.write_reach_sketches(warehouse, sales_df)
    sketches_df = warehouse.read(estimates.REACH_SKETCHES)
    assert sketches_df.agg(F.max(F.length("sketch"))).first()[0] < 20_000
    all_time_row = (
        estimates.estimate_product_reach(sketches_df)
        .filter("month_start IS NULL")
        .first()
    )
    assert (all_time_row.sales_rows, all_time_row.stores) == (
        400_000,
        pytest.approx(150_000, rel=0.05),
    )


def test_active_orders(spark, snapshot):
    exact_sql = f"""
        SELECT CAST(received_at AS DATE), count(*), count(DISTINCT pedido_id)
        FROM {MESSAGES} WHERE pedido_id IS NOT NULL GROUP BY 1"""
    assert_counts_close(
        approx_stream_active_orders(spark, snapshot), run_sql(snapshot, exact_sql)
    )


def test_quantiles_are_observed_values_within_rank_tolerance(spark, snapshot):
    exact_sql = f"""
        SELECT CAST(date_trunc('week', created_at) AS DATE), measure, list(value ORDER BY value)
        FROM (SELECT created_at, unnest(['monto', 'delay_seconds']) AS measure,
                     unnest([monto, (epoch_us(created_at) - epoch_us(fecha_evento)) / 1e6]) AS value
              FROM {DELIVERIES})
        WHERE created_at IS NOT NULL AND isfinite(value) GROUP BY ALL"""
    groups = {
        (week, measure): values
        for week, measure, values in collect_rows(run_sql(snapshot, exact_sql))
    }
    for week, measure, count, *quantiles in collect_rows(
        reports.approx_delivery_quantiles(spark, snapshot)
    ):
        values = groups.pop((week, measure))
        assert count == len(values) and quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in values
            assert bisect_left(values, value) / count <= probability + 0.002
            assert bisect_right(values, value) / count >= probability - 0.002
    assert not groups


def test_frequent_products(spark, snapshot):
    exact_sql = "SELECT producto, count(*) FROM sales_final WHERE producto IS NOT NULL GROUP BY 1"
    exact_counts = dict(collect_rows(run_sql(snapshot, exact_sql)))
    total = sum(exact_counts.values())
    actual = collect_rows(reports.approx_frequent_products(spark, snapshot))
    assert {row[0] for row in actual} >= {
        product for product, n in exact_counts.items() if n >= total / 100
    }
    for product, estimate, reported_total in actual:
        assert reported_total == total and exact_counts[product] >= 0.008 * total
        assert abs(estimate - exact_counts[product]) <= 0.002 * total


def test_frequent_products_when_cardinality_exceeds_sketch_capacity(spark):
    product_expr = "CASE WHEN id % 100 = 0 THEN 'in' WHEN id % 130 = 1 THEN 'out' ELSE string(id) END"
    sales_df = spark.range(500_000, numPartitions=5).selectExpr(
        f"{product_expr} AS producto"
    )
    actual = collect_rows(estimates.estimate_frequent_products(sales_df))
    assert actual == [("in", pytest.approx(5000, abs=1000), 500_000)]


def test_frequent_products_is_empty_when_all_products_are_null(spark):
    null_products_df = spark.range(3).selectExpr(
        "nullif(string(id), string(id)) AS producto"
    )
    assert estimates.estimate_frequent_products(null_products_df).collect() == []


def test_preview_returns_twenty_source_rows_per_staging_table(spark, awkward):
    staging_sql = """
        SELECT 'sales_staging' AS name, * FROM sales_staging UNION ALL BY NAME
        SELECT 'inventory_staging' AS name, * FROM inventory_staging"""
    preview_rows = collect_rows(reports.staging_preview(spark, awkward))
    assert Counter(row[0] for row in preview_rows) == {
        "sales_staging": 20,
        "inventory_staging": 20,
    }
    assert Counter(preview_rows) <= Counter(collect_rows(run_sql(awkward, staging_sql)))
