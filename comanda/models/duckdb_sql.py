"""DuckDB reference queries that define the expected output of the closed-form models."""

SMOOTHED_DEMAND = """
    WITH RECURSIVE days AS (
        SELECT tienda, CAST(sum(cantidad) AS DOUBLE) AS units,
               row_number() OVER (PARTITION BY tienda ORDER BY fecha) AS step
        FROM sales_final WHERE tienda IS NOT NULL AND cantidad > 0 AND fecha <= DATE '2026-03-01'
        GROUP BY tienda, fecha
    ), smoothed (tienda, step, level, trend) AS (
        SELECT tienda, step, units, CAST(0 AS DOUBLE) FROM days WHERE step = 1
        UNION ALL
        SELECT d.tienda, d.step, 0.3 * units + 0.7 * (level + trend) AS new_level,
               0.1 * (new_level - level) + 0.9 * trend
        FROM smoothed s JOIN days d ON d.tienda = s.tienda AND d.step = s.step + 1
    )
    SELECT tienda, step AS day_count, level, trend, level + trend AS next_units
    FROM smoothed QUALIFY step = max(step) OVER (PARTITION BY tienda)"""

PRICE_ELASTICITIES = """
    SELECT producto, count(*) AS observations, count(DISTINCT tienda) AS stores,
           CASE WHEN sum(x * x) >= 0.001 THEN sum(x * y) / sum(x * x) END AS elasticity
    FROM (SELECT tienda, producto, ln(total / cantidad) - avg(ln(total / cantidad)) OVER pair AS x,
                 ln(cantidad) - avg(ln(cantidad)) OVER pair AS y
          FROM sales_final
          WHERE tienda IS NOT NULL AND producto IS NOT NULL AND cantidad > 0 AND total > 0
            AND isfinite(total)
          WINDOW pair AS (PARTITION BY tienda, producto))
    GROUP BY producto"""
