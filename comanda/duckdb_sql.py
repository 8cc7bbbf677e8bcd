"""Shared SQL fragments for the DuckDB reference queries that define expected results.

Every package has a `duckdb_sql` module alongside its queries. The SQL favours simplicity over
scalability, using global windows and exact decimals, for example; tests compare the Spark jobs
against it. The queries read snapshot tables by name and return timestamps in UTC.
"""

from __future__ import annotations


def to_cents(amount: str) -> str:
    """Convert an amount to whole cents using decimal rounding; null if it is not finite."""
    decimal_amount = f"CAST(CAST({amount} AS VARCHAR) AS DECIMAL(30, 2))"
    return (
        f"CASE WHEN isfinite({amount}) THEN CAST({decimal_amount} * 100 AS HUGEINT) END"
    )


def divide_rounded(total: str, count: str) -> str:
    """Divide an integer by a positive count, rounding half away from zero."""
    return f"(sign({total}) * ((2 * abs({total}) + {count}) // nullif(2 * {count}, 0)))"


def to_utc(timestamp: str) -> str:
    """Convert a timestamp to a timezone-naive timestamp in UTC."""
    return f"make_timestamp(epoch_us({timestamp}))"


def as_date(text: str) -> str:
    """Parse trimmed text as a yyyy-MM-dd date; null if invalid."""
    return (
        rf"CASE WHEN regexp_full_match({text}, ' *\d{{4}}-\d\d-\d\d *') "
        f"AND trim({text}) >= '0001' THEN TRY_CAST(trim({text}) AS DATE) END"
    )


def as_integer(text: str) -> str:
    """Parse trimmed text as a 64-bit integer; null if invalid."""
    matches_format = rf"regexp_full_match({text}, ' *[+-]?\d+ *')"
    return f"CASE WHEN {matches_format} THEN TRY_CAST({text} AS BIGINT) END"


def as_decimal(text: str) -> str:
    """Parse trimmed text as a finite double; null if invalid."""
    matches_format = (
        rf"regexp_full_match({text}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')"
    )
    number = f"TRY_CAST(trim({text}) AS DOUBLE)"
    return f"CASE WHEN {matches_format} AND isfinite({number}) THEN {number} END"


def is_blank(text: str) -> str:
    """Check whether text is null, empty or only whitespace."""
    return rf"coalesce(regexp_full_match({text}, '[\s\v\x85\pZ]*'), true)"


def cast_sales(raw_table: str) -> str:
    """Add typed `day`, `units` and `amount` columns to raw sales."""
    return f"""(
        SELECT *, {as_date("fecha")} AS day, {as_integer("cantidad")} AS units,
               {as_decimal("total")} AS amount
        FROM {raw_table})"""


def cast_stock_counts(raw_table: str) -> str:
    """Add typed `day` and `units` columns to raw stock counts."""
    return f"(SELECT *, {as_date('fecha')} AS day, {as_integer('stock')} AS units FROM {raw_table})"


def filter_valid_sales(raw_table: str) -> str:
    """Cast raw sales and keep the rows that pass the daily load's validation."""
    return f"""(
        SELECT * REPLACE (day AS fecha, units AS cantidad, amount AS total) FROM {cast_sales(raw_table)}
        WHERE day IS NOT NULL AND tienda <> '' AND producto <> '' AND units IS NOT NULL
          AND amount >= 0)"""


def filter_valid_stock_counts(raw_table: str) -> str:
    """Cast raw stock counts and keep the rows that pass the daily load's validation."""
    return f"""(
        SELECT * REPLACE (day AS fecha, units AS stock) FROM {cast_stock_counts(raw_table)}
        WHERE day IS NOT NULL AND tienda <> '' AND producto <> '' AND units >= 0)"""


def merge_staged_rows(final_table: str, staging_table: str, *measures: str) -> str:
    """Upsert staged rows into a final table, skipping updates for keys duplicated in staging."""
    measure_exprs = ", ".join(
        f"if(s.fecha IS NULL, f.{m}, s.{m}) AS {m}" for m in measures
    )
    return f"""(
        WITH staged AS (SELECT {KEY}, {", ".join(measures)} FROM {staging_table})
        SELECT f.fecha, f.tienda, f.producto, {measure_exprs}
        FROM {final_table} f
        LEFT JOIN (FROM staged QUALIFY count(*) OVER (PARTITION BY {KEY}) = 1) s USING ({KEY})
        UNION ALL
        SELECT * FROM staged ANTI JOIN {final_table} USING ({KEY}))"""


def select_latest_uploads(valid_rows: str) -> str:
    """Select the latest row per key, in upload order."""
    return f"""(
        FROM {valid_rows} QUALIFY row_number() OVER (
            PARTITION BY {KEY} ORDER BY uploaded_at DESC, upload_id DESC, line_no DESC) = 1)"""


def aggregate_daily_sales(sales: str) -> str:
    """Aggregate revenue, units, transaction count and average ticket by day and store."""
    return f"""(
        SELECT fecha, tienda, sum(cents) / 100 AS venta_total,
               CAST(sum(cantidad) AS BIGINT) AS cantidad_vendida, count(*) AS transacciones,
               {divide_rounded("sum(cents)", "count(*)")} / 100 AS ticket_promedio
        FROM (SELECT *, {to_cents("total")} AS cents FROM {sales}) GROUP BY fecha, tienda)"""


def aggregate_daily_deliveries(deliveries: str) -> str:
    """Aggregate order counts and amounts by day and status."""
    return f"""(
        SELECT CAST(fecha_evento AS DATE) AS fecha, estado, count(*) AS pedidos,
               sum(cents) / 100 AS monto_total,
               {divide_rounded("sum(cents)", "count(cents)")} / 100 AS monto_promedio
        FROM (SELECT *, {to_cents("monto")} AS cents FROM {deliveries}) GROUP BY 1, 2)"""


def join_daily_sales_and_deliveries(sales: str, deliveries: str) -> str:
    """Full outer join daily sales per store with daily deliveries per status, on date."""
    return f"""
        SELECT fecha, tienda, venta_total, cantidad_vendida, transacciones, ticket_promedio,
               pedidos AS delivery_pedidos, monto_total AS delivery_monto
        FROM {aggregate_daily_sales(sales)} FULL JOIN {aggregate_daily_deliveries(deliveries)} USING (fecha)"""


def parse_messages(messages: str) -> str:
    """Parse each payload into four typed fields and a rejection reason, null if valid."""
    datetime_pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?"
    offset_pattern = r"(Z|[+-](0\d|1[0-7]):[0-5]\d|[+-]18:00)"
    text_with_offset = f"""CASE WHEN regexp_full_match(time_text, '{datetime_pattern}') THEN time_text || 'Z'
                      WHEN regexp_full_match(time_text, '{datetime_pattern}{offset_pattern}') THEN time_text END"""
    return f"""(
        WITH objects AS (
            SELECT *, CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\\s*\\{{')
                           THEN payload END AS object
            FROM {messages}
        ), members AS (
            SELECT *, object ->> '$.pedido_id' AS id_text, object ->> '$.estado' AS estado,
                   object ->> '$.fecha_evento' AS time_text, object ->> '$.monto' AS amount_text,
                   list_filter(['pedido_id', 'estado', 'fecha_evento', 'monto'],
                               lambda name: NOT list_contains(json_keys(object), name))[1] AS absent
            FROM objects
        ), typed AS (
            SELECT *, {as_integer("id_text")} AS pedido_id, {as_decimal("amount_text")} AS monto,
                   {to_utc(f"TRY_CAST({text_with_offset} AS TIMESTAMPTZ)")} AS fecha_evento
            FROM members
        )
        SELECT *, CASE WHEN object IS NULL THEN 'not_json_object'
                       WHEN absent IS NOT NULL THEN 'missing_' || absent
                       WHEN monto IS NULL THEN 'bad_monto'
                       WHEN monto < 0 THEN 'negative_monto'
                       WHEN pedido_id IS NULL THEN 'bad_pedido_id'
                       WHEN time_text IS NOT NULL AND fecha_evento IS NULL THEN 'bad_fecha_evento'
                  END AS reason
        FROM typed)"""


def select_earliest_messages(messages: str, keys: str = "pedido_id") -> str:
    """Select the earliest received message per key."""
    return f"""(
        FROM {messages}
        QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY received_at, message_id) = 1)"""


def split_csv_line(line: str) -> str:
    """Split a CSV line into cells; null if its quoting is malformed."""
    cell_pattern = """("([^"]|"")*"|[^",]*)"""
    return f"""
        CASE WHEN regexp_full_match({line}, '{cell_pattern}(,{cell_pattern})*') THEN list_transform(
            regexp_extract_all(',' || {line}, ',{cell_pattern}', 1),
            lambda c: if(starts_with(c, '"'), replace(c[2:-2], '""', '"'), c)) END"""


KEY = "fecha, tienda, producto"
DELIVERY_COLUMNS = "pedido_id, estado, fecha_evento, monto, received_at AS created_at"

SALES = f"(SELECT *, {to_cents('total')} AS cents FROM sales_final)"
MERGED_SALES = merge_staged_rows("sales_final", "sales_staging", "cantidad", "total")
LOADED_SALES = (
    f"(SELECT DISTINCT {KEY}, cantidad, total FROM {filter_valid_sales('pos_rows')})"
)
LOADED_COUNTS = (
    f"(SELECT DISTINCT {KEY}, stock FROM {filter_valid_stock_counts('erp_rows')})"
)
SALES_AFTER_BATCH = merge_staged_rows("sales_final", LOADED_SALES, "cantidad", "total")
RECENT_DEMAND = """(
    SELECT tienda, producto, CAST(sum(cantidad) AS BIGINT) AS units_28d FROM sales_final
    WHERE cantidad > 0 AND fecha BETWEEN DATE '2026-03-01' - 27 AND DATE '2026-03-01'
    GROUP BY ALL)"""

DELIVERIES = f"""(
    SELECT pedido_id, estado, {to_utc("fecha_evento")} AS fecha_evento, monto,
           {to_utc("created_at")} AS created_at
    FROM delivery_realtime)"""
MESSAGES = parse_messages(
    f"(SELECT message_id, {to_utc('received_at')} AS received_at, payload FROM delivery_messages)"
)
VALID_MESSAGES = f"(FROM {MESSAGES} WHERE reason IS NULL)"
EVENTS = f"""(
    SELECT DISTINCT message_id, received_at, pedido_id, estado, fecha_evento, monto
    FROM {VALID_MESSAGES} WHERE estado IS NOT NULL AND fecha_evento IS NOT NULL)"""
FIRST_SEEN = f"(SELECT {DELIVERY_COLUMNS} FROM {select_earliest_messages(MESSAGES)} WHERE reason IS NULL)"
CAUGHT_UP_DELIVERIES = f"""(
    FROM {DELIVERIES} UNION ALL FROM {FIRST_SEEN} ANTI JOIN delivery_realtime USING (pedido_id))"""

CSV_FILES = rf"""(
    SELECT *, coalesce({split_csv_line("lower(lines[1])")}, []) AS names
    FROM (SELECT file_name, uploaded_at, list_filter(
                     string_split_regex(regexp_replace(file_text, '^\x{{FEFF}}', ''), '\r?\n'),
                     lambda line: line <> '') AS lines
          FROM bucket_files))"""
