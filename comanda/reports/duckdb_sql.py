"""DuckDB reference queries that define the expected output of the reports."""

from __future__ import annotations

from comanda import duckdb_sql as shared
from comanda.duckdb_sql import DELIVERIES, EVENTS, KEY, SALES, to_cents, divide_rounded


def _first_page_sql(relation: str, order_by: str) -> str:
    nulls_last = ", ".join(f"{column} NULLS LAST" for column in order_by.split(", "))
    return f"""(
        SELECT row_number() OVER (ORDER BY {nulls_last}) AS row_no, * FROM {relation}
        QUALIFY row_no <= 20)"""


_STOCK_COUNTS = f"""(
    SELECT {KEY}, max(stock) AS stock FROM inventory_final
    WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL)"""
_WEEKDAYS = [
    "sunday",
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
]

STORE_DAYS = f"FROM {shared.aggregate_daily_sales('sales_final')}"
DELIVERY_DAYS = f"FROM {shared.aggregate_daily_deliveries(DELIVERIES)}"
CONSOLIDATED_SALES = shared.join_daily_sales_and_deliveries("sales_final", DELIVERIES)

PRODUCT_TOTALS = f"""
    SELECT * EXCLUDE (price), round(price + sign(price) * 1e-7) / 100 AS precio_promedio
    FROM (SELECT producto, CAST(sum(cantidad) AS BIGINT) AS total_vendido,
                 sum(cents) / 100 AS ingreso_total, avg(cents / nullif(cantidad, 0)) AS price
          FROM {SALES} GROUP BY producto)"""

STORE_TICKETS = f"""
    SELECT tienda, {divide_rounded("sum(cents)", "count(*)")} / 100 AS ticket_promedio,
           sum(cents) / 100 AS venta_total, count(*) AS transacciones
    FROM {SALES} GROUP BY tienda"""

CURRENT_STOCK = """
    SELECT store_name AS tienda, producto, stock, fecha
    FROM inventory_final
    LEFT JOIN (SELECT store_name FROM dim_store UNION SELECT tienda FROM sales_final)
        ON store_name = inventory_final.tienda
    QUALIFY row_number() OVER (
        PARTITION BY store_name, producto
        ORDER BY fecha DESC NULLS LAST, stock DESC NULLS LAST) = 1"""

LATEST_STORE_DAYS = "FROM " + _first_page_sql(
    shared.aggregate_daily_sales("sales_final"), "fecha DESC, venta_total DESC, tienda"
)
LATEST_DELIVERIES = "FROM " + _first_page_sql(
    DELIVERIES, "created_at DESC, pedido_id, estado, fecha_evento, monto"
)
LATEST_HISTORY = f"""
    SELECT 'sales_final' AS table_name, *
    FROM {_first_page_sql("sales_final", "fecha DESC, tienda, producto, cantidad, total")}
    UNION ALL BY NAME
    SELECT 'inventory_final' AS table_name, *
    FROM {_first_page_sql("inventory_final", "fecha DESC, tienda, producto, stock")}"""

CHANNEL_TOTALS = f"""
    SELECT fecha, count(DISTINCT tienda) AS stores, coalesce(sum(sold), 0) / 100 AS venta_total,
           count(is_order) AS delivery_pedidos, coalesce(sum(delivered), 0) / 100 AS delivery_monto,
           coalesce(sum(delivered), 0) / nullif(sum(coalesce(sold, delivered)), 0) AS delivery_share
    FROM (SELECT fecha, tienda, cents AS sold FROM {SALES}
          UNION ALL BY NAME
          SELECT CAST(fecha_evento AS DATE) AS fecha, true AS is_order,
                 {to_cents("monto")} AS delivered
          FROM {DELIVERIES})
    GROUP BY fecha"""

CALENDAR_TOTALS = f"""
    SELECT year, quarter, month, tienda, sum(cents) / 100 AS venta_total,
           CAST(sum(cantidad) AS BIGINT) AS cantidad_vendida, count(*) AS transacciones,
           count(DISTINCT producto) AS productos
    FROM (SELECT *, year(fecha) AS year, quarter(fecha) AS quarter, month(fecha) AS month
          FROM {SALES} WHERE fecha IS NOT NULL AND tienda IS NOT NULL)
    GROUP BY ROLLUP (year, quarter, month), ROLLUP (tienda) HAVING count(*) > 0"""

_BY_WEEKDAY = ", ".join(
    f"coalesce(sum(cents) FILTER (lower(dayname(fecha)) = '{day}'), 0) / 100 AS {day}"
    for day in _WEEKDAYS
)
WEEKDAY_REVENUE = f"""
    SELECT tienda, {_BY_WEEKDAY},
           coalesce(sum(cents) FILTER (isodow(fecha) >= 6), 0) / nullif(sum(cents), 0)
               AS weekend_share
    FROM {SALES} WHERE fecha IS NOT NULL AND tienda IS NOT NULL GROUP BY tienda"""

STORE_TRENDS = f"""
    WITH days AS (
        SELECT tienda, fecha, sum(cents) AS cents FROM {SALES}
        WHERE tienda IS NOT NULL AND fecha IS NOT NULL AND cents IS NOT NULL GROUP BY ALL
    ), compared AS (
        SELECT d.tienda, d.fecha, d.cents, sum(e.cents) FILTER (d.fecha - e.fecha < 7) AS week,
               sum(e.cents) FILTER (e.fecha >= date_trunc('month', d.fecha)) AS month,
               sum(e.cents) FILTER (d.fecha - e.fecha = 7) AS earlier
        FROM days d JOIN days e ON e.tienda = d.tienda AND e.fecha BETWEEN d.fecha - 31 AND d.fecha
        GROUP BY ALL
    )
    SELECT tienda, fecha, cents / 100 AS venta_total, week / 100 AS total_7d,
           month / 100 AS month_to_date, earlier / 100 AS week_ago,
           (cents - earlier) / nullif(earlier, 0) AS week_change
    FROM compared"""

MONTHLY_BEST_SELLERS = f"""
    SELECT tienda, month_start, row_number() OVER (
               PARTITION BY tienda, month_start ORDER BY sum(cantidad) DESC, producto) AS place,
           producto, CAST(sum(cantidad) AS BIGINT) AS total_vendido,
           coalesce(sum(cents), 0) / 100 AS ingreso_total
    FROM (SELECT *, CAST(date_trunc('month', fecha) AS DATE) AS month_start FROM {SALES}
          WHERE COLUMNS(['fecha', 'tienda', 'producto', 'cantidad']) IS NOT NULL)
    GROUP BY tienda, month_start, producto QUALIFY place <= 5"""

ABC_CLASSES = f"""
    SELECT tienda, producto, cents / 100 AS ingreso_total, so_far / whole AS cumulative_share,
           CASE WHEN (so_far - cents) * 100 < whole * 80 THEN 'A'
                WHEN (so_far - cents) * 100 < whole * 95 THEN 'B' ELSE 'C' END AS abc_class
    FROM (SELECT *, sum(cents) OVER (PARTITION BY tienda ORDER BY cents DESC, producto) AS so_far,
                 sum(cents) OVER (PARTITION BY tienda) AS whole
          FROM (SELECT tienda, producto, sum(cents) AS cents FROM {SALES} GROUP BY ALL)
          WHERE tienda IS NOT NULL AND producto IS NOT NULL AND cents > 0)"""

DAYS_OF_COVER = f"""
    SELECT tienda, producto, fecha AS counted_on, stock, coalesce(d.units_28d, 0) AS units_28d,
           CAST(stock AS DOUBLE) * 28 / d.units_28d AS days_of_cover
    FROM {_STOCK_COUNTS} LEFT JOIN {shared.RECENT_DEMAND} d USING (tienda, producto)
    WHERE fecha <= DATE '2026-03-01'
    QUALIFY row_number() OVER (PARTITION BY tienda, producto ORDER BY fecha DESC) = 1"""

SALES_WITH_OPENING_STOCK = f"""
    SELECT s.*, c.fecha AS counted_on, c.stock AS opening_stock
    FROM (SELECT {KEY}, CAST(sum(cantidad) AS BIGINT) AS cantidad FROM sales_final
          WHERE COLUMNS(['fecha', 'tienda', 'producto']) IS NOT NULL GROUP BY ALL) s
    ASOF LEFT JOIN {_STOCK_COUNTS} c
        ON c.tienda = s.tienda AND c.producto = s.producto AND s.fecha > c.fecha"""

STOCKOUT_PERIODS = f"""
    SELECT tienda, producto, min(fecha) AS first_day, max(fecha) AS last_day,
           count(*) AS empty_counts, arg_max_null(next_count, fecha) AS restocked_on,
           restocked_on - first_day AS days_out
    FROM (SELECT *, count(*) FILTER (stock > 0) OVER in_time AS spell,
                 lead(fecha) OVER in_time AS next_count
          FROM {_STOCK_COUNTS} WINDOW in_time AS (PARTITION BY tienda, producto ORDER BY fecha))
    WHERE stock <= 0 GROUP BY tienda, producto, spell"""

STOCK_MOVEMENTS = f"""
    WITH spans AS (
        SELECT *, lag(fecha) OVER in_time AS since, stock - lag(stock) OVER in_time AS growth
        FROM {_STOCK_COUNTS} WINDOW in_time AS (PARTITION BY tienda, producto ORDER BY fecha)
        QUALIFY since IS NOT NULL
    ), balances AS (
        SELECT i.tienda, i.producto, coalesce(sum(cantidad), 0) AS sold, growth + sold AS balance
        FROM spans i LEFT JOIN sales_final s ON s.tienda = i.tienda AND s.producto = i.producto
                                            AND s.fecha > since AND s.fecha <= i.fecha
        GROUP BY i.tienda, i.producto, i.fecha, growth
    )
    SELECT tienda, producto, count(*) AS intervals, CAST(sum(sold) AS BIGINT) AS units_sold,
           CAST(sum(greatest(balance, 0)) AS BIGINT) AS units_received,
           CAST(sum(greatest(-balance, 0)) AS BIGINT) AS units_lost
    FROM balances GROUP BY ALL"""

CLOSING_STOCK = f"""
    SELECT month_start, producto, CAST(sum(stock) AS BIGINT) AS closing_stock, count(*) AS sites,
           count(*) FILTER (stock <= 0) AS empty_sites
    FROM (SELECT CAST(date_trunc('month', fecha) AS DATE) AS month_start, tienda, producto,
                 arg_max(stock, fecha) AS stock
          FROM {_STOCK_COUNTS} GROUP BY ALL)
    GROUP BY ALL"""

ORDER_LIFECYCLES = f"""
    SELECT pedido_id, count(*) AS event_count, min(fecha_evento) AS opened_at,
           min(fecha_evento) FILTER (estado = 'EN_RUTA') AS dispatched_at,
           min(fecha_evento) FILTER (estado IN ('COMPLETADO', 'ANULADO')) AS closed_at,
           first(estado ORDER BY fecha_evento, estado)
               FILTER (estado IN ('COMPLETADO', 'ANULADO')) AS outcome,
           (epoch_us(closed_at) - epoch_us(opened_at)) / 1000000 AS seconds_to_close
    FROM {EVENTS} GROUP BY pedido_id"""

_EVENT_ORDER_WINDOW = (
    "(PARTITION BY pedido_id ORDER BY fecha_evento, received_at, message_id)"
)
STATUS_TRANSITIONS = f"""
    WITH changes AS (
        FROM {EVENTS} QUALIFY estado IS DISTINCT FROM lag(estado) OVER {_EVENT_ORDER_WINDOW}
    ), moves AS (
        SELECT pedido_id, lag(estado) OVER in_order AS from_estado, estado AS to_estado,
               (epoch_us(fecha_evento) - epoch_us(lag(fecha_evento) OVER in_order)) AS micros
        FROM changes WINDOW in_order AS {_EVENT_ORDER_WINDOW}
    )
    SELECT from_estado, to_estado, count(*) AS transitions,
           count(DISTINCT pedido_id) AS order_count,
           list_sort(list(micros))[(count(*) + 1) // 2] / 1000000 AS median_seconds
    FROM moves WHERE from_estado IS NOT NULL GROUP BY from_estado, to_estado"""
