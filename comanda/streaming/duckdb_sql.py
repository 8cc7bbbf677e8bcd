"""DuckDB reference queries for each stream's expected output after all input is processed."""

from __future__ import annotations

from comanda import duckdb_sql as shared
from comanda.duckdb_sql import DELIVERY_COLUMNS, EVENTS, KEY, MESSAGES, VALID_MESSAGES

FIRST_SEEN_DELIVERIES = f"FROM {shared.FIRST_SEEN}"
FIRST_SEEN_DAYS = f"FROM {shared.aggregate_daily_deliveries(shared.FIRST_SEEN)}"
FIRST_VALID_DELIVERIES = (
    f"SELECT {DELIVERY_COLUMNS} FROM {shared.select_earliest_messages(VALID_MESSAGES)}"
)
STATUS_HISTORY = f"""
    SELECT {DELIVERY_COLUMNS} FROM {shared.select_earliest_messages(VALID_MESSAGES, "pedido_id, estado")}"""

ALL_VALID_DELIVERIES = f"""
    SELECT {DELIVERY_COLUMNS} FROM {MESSAGES}
    WHERE absent IS NULL AND monto >= 0 AND (id_text IS NULL OR pedido_id IS NOT NULL)
      AND (time_text IS NULL OR fecha_evento IS NOT NULL)"""

DEAD_LETTERS = f"""
    SELECT DISTINCT message_id, received_at, payload, reason FROM {MESSAGES}
    WHERE reason IS NOT NULL"""

DEDUPLICATED_WITHIN_WEEK = f"""
    WITH RECURSIVE valid AS (
        SELECT *, row_number() OVER (ORDER BY received_at, message_id) AS arrival
        FROM {VALID_MESSAGES}
    ), written (pedido_id, arrival, since) AS (
        SELECT pedido_id, min(arrival), min(received_at) FROM valid GROUP BY pedido_id
        UNION ALL
        SELECT pedido_id, min(v.arrival), min(received_at)
        FROM written JOIN valid v USING (pedido_id)
        WHERE received_at >= since + INTERVAL 168 HOUR GROUP BY pedido_id
    )
    SELECT {DELIVERY_COLUMNS} FROM valid SEMI JOIN written USING (arrival)"""

CURRENT_STATUSES = f"""
    SELECT {DELIVERY_COLUMNS} FROM {EVENTS}
    QUALIFY row_number() OVER (
        PARTITION BY pedido_id ORDER BY fecha_evento DESC, received_at DESC, message_id DESC) = 1"""

WINDOW_TOTALS = f"""
    SELECT time_bucket(INTERVAL 15 MINUTE, fecha_evento) - to_minutes(back) AS window_start, estado,
           count(*) AS event_count, sum({shared.to_cents("monto")}) / 100 AS monto_total
    FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM {EVENTS})
    WHERE received_at BETWEEN fecha_evento - INTERVAL 5 MINUTE AND fecha_evento + INTERVAL 2 HOUR
    GROUP BY ALL"""

OVERDUE_ORDERS = f"""
    SELECT pedido_id, opened_at, deadline,
           last(estado ORDER BY received_at, message_id) AS last_estado
    FROM (SELECT *, min(received_at) OVER (PARTITION BY pedido_id) AS opened_at,
                 opened_at + INTERVAL 90 MINUTE AS deadline, max(received_at) OVER () AS clock
          FROM {EVENTS})
    WHERE received_at <= deadline AND deadline < clock
    GROUP BY ALL HAVING NOT bool_or(estado IN ('COMPLETADO', 'ANULADO'))"""

SALES_AFTER_UPLOADS = "FROM " + shared.merge_staged_rows(
    "sales_final",
    shared.select_latest_uploads(shared.filter_valid_sales("pos_rows")),
    "cantidad",
    "total",
)
INVENTORY_AFTER_UPLOADS = "FROM " + shared.merge_staged_rows(
    "inventory_final",
    shared.select_latest_uploads(shared.filter_valid_stock_counts("erp_rows")),
    "stock",
)

LOW_STOCK_COUNTS = f"""
    SELECT upload_id, line_no, {KEY}, stock, units_28d
    FROM {shared.filter_valid_stock_counts("erp_rows")} JOIN {shared.RECENT_DEMAND} USING (tienda, producto)
    WHERE CAST(stock AS HUGEINT) * 14 < units_28d"""

LIVE_CONSOLIDATED_SALES = shared.join_daily_sales_and_deliveries(
    shared.SALES_AFTER_BATCH, shared.CAUGHT_UP_DELIVERIES
)
