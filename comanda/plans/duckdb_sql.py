"""DuckDB reference queries for the expected output of the batch jobs."""

from __future__ import annotations

from comanda import duckdb_sql as shared
from comanda.duckdb_sql import (
    KEY,
    to_cents,
    split_csv_line,
    select_latest_uploads,
    merge_staged_rows,
    aggregate_daily_sales,
    to_utc,
)


def _extended_dimension_sql(dimension: str, prefix: str, names_query: str) -> str:
    return f"""(
        FROM {dimension}
        UNION ALL
        SELECT row_number() OVER (ORDER BY name)
               + (SELECT coalesce(max({prefix}_id), 0) FROM {dimension}), name
        FROM ({names_query} EXCEPT SELECT {prefix}_name FROM {dimension}) AS seen (name)
        WHERE name IS NOT NULL)"""


def _row_number_sql(*columns: str) -> str:
    return (
        f"row_number() OVER (ORDER BY {', '.join(f'{c} NULLS FIRST' for c in columns)})"
    )


def _archived_rows_sql(prefix: str, *columns: str) -> str:
    has_valid_header = " AND ".join(
        f"len(list_filter(names, lambda n: n = '{c}')) = 1" for c in columns
    )
    select_list = ", ".join(
        f"cells[list_position(names, '{c}')] AS {c}" for c in columns
    )
    return f"""(
        SELECT file_name, uploaded_at, line_no, {select_list}
        FROM (SELECT *, {split_csv_line("line")} AS cells
              FROM (SELECT file_name, uploaded_at, names, unnest(lines[2:]) AS line,
                           generate_subscripts(lines[2:], 1) AS line_no
                    FROM {shared.CSV_FILES} WHERE starts_with(file_name, '{prefix}') AND {has_valid_header}))
        WHERE len(cells) = len(names))"""


def _non_null_counts_sql(table: str, schema: str, filled: str = "") -> str:
    fields = [field.split() for field in schema.split(", ")]
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{name}' AS column_name, '{data_type}' AS data_type, "
        + (
            f"count({name}) AS filled_rows FROM {table}"
            if name in filled.split()
            else "0::BIGINT"
        )
        for name, data_type in fields
    )


_KEY_COLUMNS = KEY.split(", ")
_STORES = _extended_dimension_sql(
    "dim_store", "store", "SELECT tienda FROM sales_final"
)
_PRODUCTS = _extended_dimension_sql(
    "dim_product",
    "product",
    "(SELECT producto FROM sales_final UNION SELECT producto FROM inventory_final)",
)
_DIMENSION_JOINS = f"""
    LEFT JOIN {_STORES} ON store_name = tienda LEFT JOIN {_PRODUCTS} ON product_name = producto"""
_SALE_ID = _row_number_sql(*_KEY_COLUMNS, "total", "cantidad")
_ARCHIVED_SALES = shared.filter_valid_sales(
    _archived_rows_sql("ventas/", *_KEY_COLUMNS, "cantidad", "total")
)
_ARCHIVED_INVENTORY = shared.filter_valid_stock_counts(
    _archived_rows_sql("inventario/", *_KEY_COLUMNS, "stock")
)

_SALES_SCHEMA = (
    "fecha date, tienda string, producto string, cantidad bigint, total double"
)
_INVENTORY_SCHEMA = "fecha date, tienda string, producto string, stock bigint"
_DIMENSION_KEYS_SCHEMA = "store_id bigint, product_id bigint, date_id date"
WAREHOUSE_COLUMNS = " UNION ALL ".join(
    [
        _non_null_counts_sql(
            "sales_final", _SALES_SCHEMA, filled="fecha tienda producto cantidad total"
        ),
        _non_null_counts_sql("sales_staging", _SALES_SCHEMA),
        _non_null_counts_sql("inventory_staging", _INVENTORY_SCHEMA),
        _non_null_counts_sql("inventory_final", _INVENTORY_SCHEMA),
        _non_null_counts_sql(
            "delivery_realtime",
            "pedido_id bigint, estado string, fecha_evento timestamp, monto double, "
            "created_at timestamp",
        ),
        _non_null_counts_sql("dim_store", "store_id bigint, store_name string"),
        _non_null_counts_sql("dim_product", "product_id bigint, product_name string"),
        _non_null_counts_sql(
            "dim_date",
            "date_id date, year bigint, month bigint, day bigint, day_of_week bigint, "
            "quarter bigint, month_name string, is_weekend boolean",
            filled="date_id year month day day_of_week",
        ),
        _non_null_counts_sql(
            "fact_sales",
            f"sale_id bigint, {_DIMENSION_KEYS_SCHEMA}, total_amount double, quantity bigint",
        ),
        _non_null_counts_sql(
            "fact_inventory",
            f"inventory_id bigint, {_DIMENSION_KEYS_SCHEMA}, stock bigint",
        ),
    ]
)

STAGED_SALES = f"FROM {shared.LOADED_SALES}"
STAGED_INVENTORY = f"FROM {shared.LOADED_COUNTS}"
APPENDED_SALES = f"""
    FROM sales_staging UNION ALL FROM {shared.LOADED_SALES}
    WHERE cantidad > 0 AND NOT {shared.is_blank("tienda")} AND NOT {shared.is_blank("producto")}"""

MERGED_SALES = f"FROM {shared.MERGED_SALES}"
MERGED_INVENTORY = (
    f"FROM {merge_staged_rows('inventory_final', 'inventory_staging', 'stock')}"
)
REPLAYED_INVENTORY = "FROM " + merge_staged_rows(
    "(SELECT *, NULL::BIGINT AS upload_id FROM inventory_final)",
    select_latest_uploads(shared.filter_valid_stock_counts("erp_rows")),
    "stock",
    "upload_id",
)

MERGE_EFFECTS = f"""
    WITH staged AS (
        SELECT *, coalesce({to_cents("total")}, 0) AS cents, row_number() OVER () AS row_no,
               count(*) OVER (PARTITION BY {KEY}) AS offers
        FROM sales_staging
    ), effects AS (
        SELECT s.fecha,
               CASE WHEN count(f.fecha) = 0 THEN 'inserted'
                    WHEN offers > 1 THEN 'ambiguous'
                    WHEN bool_and(s.cantidad IS NOT DISTINCT FROM f.cantidad
                                  AND s.total IS NOT DISTINCT FROM f.total) THEN 'unchanged'
                    ELSE 'updated' END AS effect,
               sum(s.cents - coalesce(f.cents, 0)) AS change
        FROM staged s LEFT JOIN {shared.SALES} f USING ({KEY}) GROUP BY row_no, s.fecha, offers
    )
    SELECT fecha, count(*) FILTER (effect = 'inserted') AS inserted,
           count(*) FILTER (effect = 'updated') AS updated,
           count(*) FILTER (effect = 'unchanged') AS unchanged,
           count(*) FILTER (effect = 'ambiguous') AS ambiguous,
           sum(if(effect = 'ambiguous', 0, change)) / 100 AS total_change
    FROM effects GROUP BY fecha"""

REFRESHED_STORE_DAYS = f"""
    SELECT * EXCLUDE (ticket_promedio), EXISTS (
               FROM sales_staging s
               WHERE s.fecha IS NOT DISTINCT FROM d.fecha AND s.tienda IS NOT DISTINCT FROM d.tienda
           ) AS refreshed
    FROM {aggregate_daily_sales(shared.MERGED_SALES)} d"""

EXTENDED_STORES = f"FROM {_STORES}"
EXTENDED_PRODUCTS = f"FROM {_PRODUCTS}"
EXTENDED_CALENDAR = """
    FROM dim_date
    UNION ALL BY NAME
    SELECT date_id, year(date_id) AS year, month(date_id) AS month, day(date_id) AS day,
           dayofweek(date_id) + 1 AS day_of_week, quarter(date_id) AS quarter,
           monthname(date_id) AS month_name, isodow(date_id) >= 6 AS is_weekend
    FROM (SELECT CAST(unnest(generate_series(
                     TIMESTAMP '2021-03-23', TIMESTAMP '2027-03-23', INTERVAL 1 DAY)) AS DATE)
         ) AS days (date_id)
    ANTI JOIN dim_date USING (date_id)"""

SALES_FACTS = f"""
    SELECT {_SALE_ID} AS sale_id, store_id, product_id, fecha AS date_id, total AS total_amount,
           cantidad AS quantity
    FROM sales_final {_DIMENSION_JOINS}"""
INVENTORY_FACTS = f"""
    SELECT {_row_number_sql(*_KEY_COLUMNS, "stock")} AS inventory_id, store_id, product_id,
           fecha AS date_id, stock
    FROM inventory_final {_DIMENSION_JOINS}"""
FACTS_PER_STORE_AND_PRODUCT = f"""
    SELECT store_id, product_id, count(sale_id) AS sales_rows,
           count(inventory_id) AS inventory_rows, min(sale_id) AS first_sale_id,
           min(inventory_id) AS first_inventory_id
    FROM (({SALES_FACTS}) UNION ALL BY NAME ({INVENTORY_FACTS})) GROUP BY ALL"""
FLAT_SALES = f"""
    SELECT {_SALE_ID} AS sale_id, {KEY}, cantidad, total, year, month, day_of_week
    FROM sales_final LEFT JOIN ({EXTENDED_CALENDAR}) ON date_id = fecha"""


def _view_row_counts_sql(
    sales: str, inventory: str, deliveries: str, stores: str
) -> str:
    views = {
        "vw_sales_daily": aggregate_daily_sales(sales),
        "vw_top_products": f"(SELECT DISTINCT producto FROM {sales})",
        "vw_ticket_promedio": f"(SELECT DISTINCT tienda FROM {sales})",
        "vw_delivery_summary": shared.aggregate_daily_deliveries(deliveries),
        "vw_inventory_current": f"""(
            SELECT DISTINCT store_name, producto FROM {inventory}
            LEFT JOIN {stores} ON store_name = tienda)""",
        "vw_consolidado": f"({shared.join_daily_sales_and_deliveries(sales, deliveries)})",
    }
    return " UNION ALL ".join(
        f"SELECT '{name}' AS view_name, count(*) AS row_count FROM {relation}"
        for name, relation in views.items()
    )


VIEW_ROW_COUNTS = _view_row_counts_sql(
    "sales_final", "inventory_final", shared.DELIVERIES, _STORES
)

STORE_DAYS_AFTER_BATCH = f"FROM {aggregate_daily_sales(shared.SALES_AFTER_BATCH)}"
FACT_DAYS_AFTER_BATCH = f"""
    SELECT fact_table, fecha AS date_id, count(*) AS row_count,
           CAST(coalesce(sum(units), 0) AS BIGINT) AS units, min(id) AS first_id
    FROM (SELECT 'fact_sales' AS fact_table, fecha, cantidad AS units, {_row_number_sql("fecha")} AS id
          FROM {shared.SALES_AFTER_BATCH}
          UNION ALL
          SELECT 'fact_inventory', fecha, stock, {_row_number_sql("fecha")}
          FROM {merge_staged_rows("inventory_final", shared.LOADED_COUNTS, "stock")})
    GROUP BY ALL"""


def _row_outcomes_sql(
    feed: str, relation: str, raw_cols: str, typed_cols: str, review_condition: str
) -> str:
    """Build SQL that classifies each feed row by its load outcome.

    `raw_cols` are the feed-specific string columns, and `typed_cols` their cast equivalents.
    """
    return f"""
        WITH checked AS (
            SELECT *, CASE WHEN list_bool_or([coalesce(c = '', true) FOR c IN [{KEY}, {raw_cols}]])
                                THEN 'incomplete'
                           WHEN day IS NULL OR list_count([{typed_cols}]) < len([{typed_cols}])
                                THEN 'untypable'
                           WHEN [{typed_cols}][-1] < 0 THEN 'negative'
                           WHEN row_number() OVER (PARTITION BY day, tienda, producto, {typed_cols}
                                                   ORDER BY upload_id, line_no) > 1 THEN 'duplicate'
                      END AS fault
            FROM {relation}
        ), settled AS (
            SELECT *, CASE WHEN fault IS NOT NULL THEN fault
                           WHEN NOT EXISTS (FROM {feed}_final f WHERE f.fecha = c.day
                                            AND f.tienda = c.tienda AND f.producto = c.producto)
                                THEN 'inserted'
                           WHEN count(*) OVER (PARTITION BY fault, day, tienda, producto) > 1
                                THEN 'ambiguous'
                           ELSE 'updated' END AS outcome
            FROM checked c
        )
        SELECT '{feed}' AS feed, upload_id, line_no, outcome,
               outcome IN ('inserted', 'updated') AND {review_condition} AS for_review
        FROM settled"""


_SALES_OUTCOMES = _row_outcomes_sql(
    "sales",
    shared.cast_sales("pos_rows"),
    "cantidad, total",
    "units, amount",
    "amount >= 999999.995",
)
_INVENTORY_OUTCOMES = _row_outcomes_sql(
    "inventory", shared.cast_stock_counts("erp_rows"), "stock", "units", "false"
)
ROW_OUTCOMES = f"({_SALES_OUTCOMES}) UNION ALL ({_INVENTORY_OUTCOMES})"

_DISTINCT_ARCHIVED_SALES = (
    f"(SELECT DISTINCT {KEY}, cantidad, total FROM {_ARCHIVED_SALES})"
)
_DISTINCT_ARCHIVED_INVENTORY = (
    f"(SELECT DISTINCT {KEY}, stock FROM {_ARCHIVED_INVENTORY})"
)
HISTORIES_WITH_ARCHIVES = f"""
    SELECT 'sales_final' AS table_name, *
    FROM {merge_staged_rows("sales_final", _DISTINCT_ARCHIVED_SALES, "cantidad", "total")}
    UNION ALL BY NAME
    SELECT 'inventory_final' AS table_name, *
    FROM {merge_staged_rows("inventory_final", _DISTINCT_ARCHIVED_INVENTORY, "stock")}"""

BACKFILLED_DELIVERIES = f"FROM {shared.CAUGHT_UP_DELIVERIES}"

ARCHIVED_SALES = (
    f"SELECT DISTINCT file_name, {KEY}, cantidad, total FROM {_ARCHIVED_SALES}"
)
ARCHIVED_INVENTORY = (
    f"SELECT DISTINCT file_name, {KEY}, stock FROM {_ARCHIVED_INVENTORY}"
)
_ELEMENTS = f"""(
    SELECT file_name, received_at, CAST(unnest(elements) AS VARCHAR) AS payload,
           generate_subscripts(elements, 1) AS element_no
    FROM (SELECT file_name, {to_utc("uploaded_at")} AS received_at,
                 json_extract(if(json_valid(file_text), file_text, NULL), '$[*]') AS elements
          FROM bucket_files WHERE starts_with(file_name, 'delivery/')))"""
ARCHIVED_DELIVERIES = f"""
    SELECT file_name, element_no, {shared.DELIVERY_COLUMNS}
    FROM {shared.parse_messages(_ELEMENTS)} WHERE reason IS NULL"""

_REBUILT_TABLES = {
    "sales_staging": "range(0)",
    "inventory_staging": "range(0)",
    "sales_final": "sales",
    "inventory_final": "counts",
    "delivery_realtime": "deliveries",
    "dim_store": "stores",
    "dim_product": "(SELECT producto FROM sales UNION SELECT producto FROM counts)",
    "dim_date": "range(DATE '2027-03-23' - DATE '2021-03-23' + 1)",
    "fact_sales": "sales",
    "fact_inventory": "counts",
}
_ALL_SALES = f"(FROM {_ARCHIVED_SALES} UNION ALL BY NAME FROM {shared.filter_valid_sales('pos_rows')})"
_ALL_INVENTORY = f"(FROM {_ARCHIVED_INVENTORY} UNION ALL BY NAME FROM {shared.filter_valid_stock_counts('erp_rows')})"
REBUILT_ROW_COUNTS = f"""
    WITH sales AS {select_latest_uploads(_ALL_SALES)},
    counts AS {select_latest_uploads(_ALL_INVENTORY)},
    stores AS (SELECT DISTINCT tienda AS store_name FROM sales),
    archived AS (
        SELECT * EXCLUDE (file_name, element_no) FROM ({ARCHIVED_DELIVERIES})
        QUALIFY row_number() OVER (
            PARTITION BY pedido_id ORDER BY created_at, file_name, element_no) = 1),
    deliveries AS (
        FROM archived UNION ALL FROM {shared.FIRST_SEEN} ANTI JOIN archived USING (pedido_id))
    SELECT 'view' AS kind, view_name AS name, row_count
    FROM ({_view_row_counts_sql("sales", "counts", "deliveries", "stores")})
""" + "".join(
    f" UNION ALL SELECT 'table', '{name}', count(*) FROM {relation}"
    for name, relation in _REBUILT_TABLES.items()
)
