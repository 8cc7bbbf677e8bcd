"""Test the models against exact formulas, synthetic patterns and holdout data."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from comanda.models import anomalies, assortment, demand, duckdb_sql, forecast, queries
from comanda.tables import SALES_FINAL
from tests.support import (
    day,
    create_df,
    timestamp_at,
    make_payload,
    collect_rows,
    run_sql,
    write_snapshot,
)


@pytest.fixture(params=["sf0.01", "sf0.1"])
def large(request, samples) -> str:
    """Return the path of a sample with enough stores and orders to measure model accuracy."""
    return str(samples / request.param)


def to_pandas(df):
    return df.toArrow().to_pandas()


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.store_demand_smoothing, duckdb_sql.SMOOTHED_DEMAND),
        (queries.price_elasticity, duckdb_sql.PRICE_ELASTICITIES),
    ],
    ids=["smoothing", "elasticity"],
)
def test_formulas_match_sql(spark, snapshot, query, statement):
    result_df = query(spark, snapshot)
    expected = run_sql(snapshot, statement)
    assert result_df.columns == expected.column_names
    for actual_row, expected_row in zip(
        sorted(collect_rows(result_df)), sorted(collect_rows(expected)), strict=True
    ):
        approx_row = [
            pytest.approx(v, 1e-9, 1e-9) if isinstance(v, float) else v
            for v in expected_row
        ]
        assert list(actual_row) == approx_row


def assert_factors_fit(fitted_df):
    fitted_pdf = to_pandas(fitted_df)
    assert np.allclose(
        fitted_pdf.expected_units, fitted_pdf.store_factor * fitted_pdf.day_factor
    )
    for key, factor_col in (("tienda", "store_factor"), ("fecha", "day_factor")):
        groups = fitted_pdf.groupby(key)
        assert (fitted_pdf[factor_col] > 0).all() and (
            groups[factor_col].nunique() == 1
        ).all()
        assert np.allclose(
            groups.expected_units.sum(), groups.units.sum(), rtol=1e-4, atol=0
        )


def test_store_and_day_factors_reproduce_marginal_totals(spark, snapshot):
    assert_factors_fit(queries.store_day_expected_units(spark, snapshot))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_factors_converge_for_stores_with_minimal_date_overlap(spark, seed):
    rng = random.Random(seed)
    store_days = [(store, store + offset) for store in range(140) for offset in (0, 1)]
    sales = [
        (day(n), f"S{store}", "Taco", rng.randrange(1, 500), 1.0)
        for store, n in store_days
    ]
    sales += [
        (day(-9), "Apart", "Taco", 10**9, 1.0),
        (day(-8), "Apart", "Taco", 1, 1.0),
    ]
    assert_factors_fit(
        demand.fit_store_and_day_factors(create_df(spark, SALES_FINAL, sales))
    )


def test_forecast_outperforms_flat_baseline(spark, large):
    backtest_df = queries.forecast_product_demand(spark, large)
    mse = forecast.compute_mean_squared_errors(backtest_df).first()
    assert mse.model < mse.baseline


def test_backtest_covers_every_recent_store_product_pair_on_every_day(spark, awkward):
    expected_sql = """
        WITH sold AS (
            FROM sales_final WHERE cantidad > 0 AND tienda IS NOT NULL AND producto IS NOT NULL
        ), pairs AS (
            SELECT tienda, producto, sum(cantidad) / 28 AS baseline FROM sold
            WHERE fecha BETWEEN '2026-01-19' AND '2026-02-15' GROUP BY ALL
        )
        SELECT tienda, producto, fecha, coalesce(sum(cantidad), 0), baseline
        FROM (SELECT *, DATE '2026-02-16' + CAST(unnest(range(14)) AS INT) AS fecha FROM pairs)
        LEFT JOIN sold USING (tienda, producto, fecha) GROUP BY ALL"""
    backtest_rows = collect_rows(queries.forecast_product_demand(spark, awkward))
    assert sorted(row[:5] for row in backtest_rows) == sorted(
        collect_rows(run_sql(awkward, expected_sql))
    )
    assert backtest_rows and all(0 <= row[5] < float("inf") for row in backtest_rows)


def baseline_units(date):
    return 30 if date.weekday() >= 5 else 10


STEADY_SALES = [
    (day(n), "Sur", "Taco", baseline_units(day(n)), 1.0) for n in range(-54, 2)
]


def get_forecasts_by_date(spark, sales):
    backtest_df = forecast.backtest(create_df(spark, SALES_FINAL, sales), day(1))
    return dict(collect_rows(backtest_df.select("fecha", "forecast_units")))


def test_forecast_learns_weekly_seasonality_without_data_leakage(spark):
    forecasts = get_forecasts_by_date(spark, STEADY_SALES)
    assert forecasts == {
        day(n): pytest.approx(baseline_units(day(n)), rel=0.05) for n in range(2, 16)
    }
    future_sale = (day(2), "Sur", "Taco", 9000, 1.0)
    assert get_forecasts_by_date(spark, [*STEADY_SALES, future_sale]) == pytest.approx(
        forecasts
    )


def test_forecast_distinguishes_missing_data_from_store_closure(spark):
    after_gap = get_forecasts_by_date(spark, STEADY_SALES[:-11] + STEADY_SALES[-1:])
    after_closure = get_forecasts_by_date(spark, STEADY_SALES[:-11])
    assert after_closure[day(2)] < 1 and after_gap[day(2)] > 7.5


def test_forecast_uses_full_history_and_tolerates_outlier_dates(spark):
    forecasts = get_forecasts_by_date(spark, STEADY_SALES)
    misdated_sales = [
        (day(-700_000), store, "Taco", 10, 1.0) for store in ("Sur", "Gone")
    ]
    assert get_forecasts_by_date(spark, STEADY_SALES + misdated_sales) == pytest.approx(
        forecasts, rel=0.1
    )
    flat_sales = [(day(n), "Sur", "Taco", 15, 1.0) for n in range(-400, -200)]
    flattened = get_forecasts_by_date(spark, STEADY_SALES + flat_sales)
    assert (
        flattened[day(7)] / flattened[day(2)]
        < 2
        < forecasts[day(7)] / forecasts[day(2)]
    )


@pytest.mark.parametrize("stores", [1, 3, 5])
def test_identical_menus_yield_one_segment_and_no_recommendations(spark, stores):
    daily_sales = [
        (f"S{store}", f"P{p}", p + 1, 1.0) for store in range(stores) for p in range(12)
    ]
    sales_df = create_df(
        spark, SALES_FINAL, [(day(n), *sale) for sale in daily_sales for n in range(14)]
    )
    segments_pdf = to_pandas(assortment.segment_stores(sales_df))
    assert (len(segments_pdf), segments_pdf.segment.nunique()) == (stores, 1)
    assert assortment.evaluate_holdout_recommendations(sales_df).isEmpty()


def test_product_features_do_not_collide_in_large_catalog(spark):
    store_products = [
        (f"S{n}", f"P{p:05d}") for n, p in enumerate([0, 1, 2, 3, 65_536])
    ] + [("All", "P00000")]
    sales_df = create_df(
        spark,
        SALES_FINAL,
        [(day(n), *pair, 1, 1.0) for pair in store_products for n in range(14)],
    )
    catalog_df = spark.range(65_537).selectExpr(
        "DATE '2026-03-01'", "'All'", "format_string('P%05d', id)", "1L", "1D"
    )
    assert (
        to_pandas(
            assortment.segment_stores(sales_df.union(catalog_df))
        ).segment.nunique()
        == 6
    )


def test_segments_are_compact_and_centroid_distances_are_exact(spark, large):
    units_sql = """
        SELECT tienda, producto, CAST(cantidad AS DOUBLE) AS units FROM sales_final
        WHERE cantidad > 0 AND COLUMNS('fecha|tienda|producto') IS NOT NULL
        QUALIFY count(DISTINCT fecha) OVER (PARTITION BY tienda) >= 14"""
    units_pdf = (
        run_sql(large, units_sql)
        .to_pandas()
        .pivot_table("units", "tienda", "producto", "sum", 0)
    )
    stores_pdf = (
        to_pandas(queries.store_segments(spark, large)).set_index("tienda").sort_index()
    )
    assert stores_pdf.units.to_dict() == units_pdf.sum(axis=1).to_dict()
    assert set(stores_pdf.segment) == {1, 2, 3, 4, 5, 6}

    shares_pdf = units_pdf.div(stores_pdf.units, axis=0)
    centroids = shares_pdf.groupby(stores_pdf.segment).mean().to_numpy()
    distances = np.linalg.norm(shares_pdf.to_numpy()[:, None] - centroids, axis=2)
    assert np.allclose(
        stores_pdf.distance,
        distances[np.arange(len(stores_pdf)), stores_pdf.segment - 1],
    )
    assert (distances.argmin(axis=1) + 1 == stores_pdf.segment).mean() >= 0.95
    assert (stores_pdf.distance**2).sum() <= 0.9 * (
        (shares_pdf - shares_pdf.mean()) ** 2
    ).to_numpy().sum()


@pytest.mark.parametrize("mixes", [2, 6])
def test_distinct_product_mixes_get_separate_segments_up_to_limit(spark, mixes):
    product_by_store = {f"S{n}": f"P{min(n, mixes - 1)}" for n in range(30)}
    sales = [
        (day(n), store, product, 1, 1.0)
        for store, product in product_by_store.items()
        for n in range(14)
    ]
    stores_pdf = to_pandas(
        assortment.segment_stores(create_df(spark, SALES_FINAL, sales))
    )
    assert (
        len(stores_pdf),
        stores_pdf.segment.nunique(),
        stores_pdf.distance.max(),
    ) == (30, mixes, 0)


def test_recommendations_outperform_popularity_baseline_on_holdout(spark, large):
    assortments_sql = """
        SELECT tienda, list(producto ORDER BY units DESC, producto)
        FROM (SELECT tienda, producto, sum(cantidad) AS units FROM sales_final
              WHERE cantidad > 0 AND tienda IS NOT NULL AND producto IS NOT NULL GROUP BY ALL)
        GROUP BY tienda"""
    assortments = dict(collect_rows(run_sql(large, assortments_sql)))
    holdout = {
        store: products.pop(4)
        for store, products in assortments.items()
        if len(products) >= 10
    }
    store_counts = Counter(
        product for products in assortments.values() for product in products
    )
    popular_products = sorted(
        store_counts, key=lambda product: (-store_counts[product], product)
    )
    baseline_hits = sum(
        product
        in [
            candidate
            for candidate in popular_products
            if candidate not in assortments[store]
        ][:10]
        for store, product in holdout.items()
    )

    recommendations = collect_rows(queries.recommend_store_products(spark, large))

    expected_ranks = [(store, rank) for store in holdout for rank in range(1, 11)]
    assert sorted(row[:2] for row in recommendations) == sorted(expected_ranks)
    assert len({(store, product) for store, _, product, _ in recommendations}) == len(
        recommendations
    )
    for store, _, product, is_holdout in recommendations:
        assert product in store_counts and product not in assortments[store]
        assert is_holdout == (product == holdout[store])
    assert sum(row[3] for row in recommendations) > baseline_hits


def test_cancellation_risk_meets_auc_threshold_on_holdout_week(spark, large):
    orders_pdf = to_pandas(queries.predict_order_cancellation(spark, large))
    num_positive = orders_pdf.cancelled.sum()
    num_negative = (~orders_pdf.cancelled).sum()
    u_statistic = (
        orders_pdf.risk.rank()[orders_pdf.cancelled].sum()
        - num_positive * (num_positive + 1) / 2
    )
    assert orders_pdf.risk.between(0, 1).all() and orders_pdf.pedido_id.is_unique
    assert u_statistic / (num_positive * num_negative) >= 0.62


def test_cancellation_risk_does_not_leak_future_messages(spark, tmp_path):
    def score_orders(snapshot_name, messages):
        snapshot_dir = write_snapshot(
            tmp_path / snapshot_name, {"delivery_messages": messages}
        )
        return collect_rows(
            queries.predict_order_cancellation(
                spark, snapshot_dir, timestamp_at(days=1)
            )
        )

    known_messages = [
        (n, timestamp_at(hours=n), make_payload(n, monto=5 * n)) for n in range(25)
    ]
    known_messages += [(30, timestamp_at(hours=23), make_payload(20, "ANULADO"))]
    known_messages += [(31, timestamp_at(days=1), make_payload(99, "EN_RUTA"))]
    future_messages = [
        (40 + n, timestamp_at(days=2), make_payload(n, "ANULADO")) for n in (1, 2, 24)
    ]
    [(order_id, monto, cancelled, risk)] = score_orders("known", known_messages)
    assert (order_id, monto, cancelled) == (24, 120.0, False)
    assert score_orders("later", known_messages + future_messages) == [
        (24, 120.0, True, pytest.approx(risk))
    ]


def test_flags_injected_anomalies_but_not_chain_wide_holiday(spark):
    rng, sales = random.Random(2), []
    for store in range(20):
        for n in range(1, 41):
            units = [rng.randint(mean * 9, mean * 11) for mean in (8, 4, 1)]
            factor = 6 if (store, n) == (0, 10) else 2 if n == 25 else 1
            price = 500.0 if (store, n) == (1, 11) else 5.0
            products = "CBA" if (store, n) == (2, 12) else "ABC"
            for product, quantity in zip(products, units):
                sales.append(
                    (
                        day(n),
                        f"S{store}",
                        product,
                        quantity * factor,
                        quantity * factor * price,
                    )
                )
    sales += [(day(n), "New", "A", 10**n, 1.0) for n in range(1, 5)]
    sales += [(day(41), "S3", "A", 0, 2.0), (day(41), "S3", None, None, 3.0)]

    scored_df = anomalies.score_store_days(create_df(spark, SALES_FINAL, sales))

    flagged = collect_rows(
        scored_df.where("is_unusual").select("tienda", "fecha", "reasons")
    )
    injected = [
        ("S0", day(10), "units"),
        ("S1", day(11), "revenue"),
        ("S2", day(12), "mix"),
    ]
    assert sorted(flagged) == [*injected, ("S3", day(41), "units")]
    assert collect_rows(scored_df.where("units = 0").select("venta_total")) == [(5.0,)]


def test_anomaly_rate_is_low_on_sample_data(spark, samples):
    scored_pdf = to_pandas(queries.unusual_store_days(spark, str(samples / "sf0.01")))
    store_days_sql = "SELECT DISTINCT tienda, fecha FROM sales_final WHERE COLUMNS('fecha|tienda') NOT NULL"
    store_days = collect_rows(run_sql(samples / "sf0.01", store_days_sql))
    assert sorted(zip(scored_pdf.tienda, scored_pdf.fecha)) == sorted(store_days)
    assert 0 < scored_pdf.is_unusual.mean() < 0.05
