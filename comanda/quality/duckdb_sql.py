"""DuckDB reference queries that define the expected results of the data quality checks."""

from __future__ import annotations

from comanda import duckdb_sql as shared
from comanda.duckdb_sql import (
    KEY,
    SALES,
    as_date,
    as_decimal,
    as_integer,
    to_cents,
    is_blank,
    to_utc,
)

_SALES_CELLS = ["fecha", "tienda", "producto", "cantidad", "total"]
_INVENTORY_CELLS = ["fecha", "tienda", "producto", "stock"]
_TYPED_SALES = shared.cast_sales("pos_rows")
_TYPED_INVENTORY = shared.cast_stock_counts("erp_rows")
_BOTH_FEEDS = f"""(
    SELECT 'sales' AS feed, *, [{", ".join(_SALES_CELLS)}] AS cells FROM {_TYPED_SALES}
    UNION ALL BY NAME
    SELECT 'inventory' AS feed, *, [{", ".join(_INVENTORY_CELLS)}] AS cells, units AS amount
    FROM {_TYPED_INVENTORY})"""
_BOTH_HISTORIES = """(
    SELECT 'sales_final' AS table_name, * FROM sales_final
    UNION ALL BY NAME
    SELECT 'inventory_final' AS table_name, * FROM inventory_final)"""


def _quarantine_sql(
    typed_relation: str, columns: list[str], measures: str, measure_rules: str
) -> str:
    missing_rules = " ".join(
        f"WHEN {is_blank(column)} THEN 'missing_{column}'" for column in columns
    )
    return f"""
        SELECT upload_id, line_no, {", ".join(columns)}, coalesce(broken, 'duplicate') AS reason
        FROM (SELECT *,
                     CASE {missing_rules} WHEN day IS NULL THEN 'bad_fecha' {measure_rules} END AS broken
              FROM {typed_relation})
        QUALIFY broken IS NOT NULL OR row_number() OVER (
            PARTITION BY broken, day, tienda, producto, {measures}
            ORDER BY upload_id, line_no) > 1"""


def _matching_names_sql(names: str, condition: str) -> str:
    matches = f"list_sort(list_distinct(list_filter({names}, lambda n: {condition})))"
    return f"coalesce(array_to_string({matches}, ','), '')"


QUARANTINED_SALES = _quarantine_sql(
    _TYPED_SALES,
    _SALES_CELLS,
    "units, amount",
    """WHEN units IS NULL THEN 'bad_cantidad' WHEN amount IS NULL THEN 'bad_total'
       WHEN units <= 0 THEN 'cantidad_not_positive' WHEN amount < 0 THEN 'negative_total'""",
)
QUARANTINED_INVENTORY = _quarantine_sql(
    _TYPED_INVENTORY,
    _INVENTORY_CELLS,
    "units",
    "WHEN units IS NULL THEN 'bad_stock' WHEN units < 0 THEN 'negative_stock'",
)

_NAME_OCCURRENCES = "len(list_filter(names, lambda other: other = n))"
HEADER_DEVIATIONS = f"""
    SELECT file_name, {_matching_names_sql("expected", f"{_NAME_OCCURRENCES} = 0")} AS missing_columns,
           {_matching_names_sql("names", "NOT list_contains(expected, n)")} AS extra_columns,
           {_matching_names_sql("names", f"{_NAME_OCCURRENCES} > 1")} AS repeated_columns,
           greatest(len(lines) - 1, 0) AS data_lines,
           len(list_filter(expected, lambda n: {_NAME_OCCURRENCES} <> 1)) = 0 AS loadable
    FROM (SELECT *, CASE WHEN starts_with(file_name, 'ventas/') THEN {_SALES_CELLS}
                         WHEN starts_with(file_name, 'inventario/') THEN {_INVENTORY_CELLS}
                    END AS expected
          FROM {shared.CSV_FILES})
    WHERE expected IS NOT NULL"""

DATE_VALIDATION_RESULTS = f"""
    SELECT feed, upload_id, count(*) AS row_count, count(*) FILTER (bad) AS bad_dates,
           min(line_no) FILTER (bad) AS first_bad_line,
           arg_min(fecha, line_no) FILTER (bad) AS first_bad_text, bad_dates = 0 AS accepted
    FROM (SELECT *, fecha <> '' AND day IS NULL AS bad FROM {_BOTH_FEEDS})
    GROUP BY feed, upload_id"""

DAILY_REJECTIONS = f"""
    SELECT feed, CAST({to_utc("uploaded_at")} AS DATE) AS upload_date, count(*) AS rows_read,
           count(*) FILTER (fate = 'incomplete') AS incomplete,
           count(*) FILTER (fate = 'untypable') AS untypable,
           count(*) FILTER (fate = 'negative') AS negative,
           count(*) FILTER (fate IS NULL) AS accepted,
           count(fate) / count(*) AS reject_rate, count(fate) * 20 > count(*) AS alert
    FROM (SELECT *, CASE WHEN len(list_filter(cells, lambda c: c <> '')) < len(cells)
                         THEN 'incomplete'
                         WHEN day IS NULL OR units IS NULL OR amount IS NULL THEN 'untypable'
                         WHEN amount < 0 THEN 'negative' END AS fate
          FROM {_BOTH_FEEDS})
    GROUP BY 1, 2"""

RULE_SET_COMPARISON = f"""
    SELECT fecha, count(*) AS accepted, count(*) FILTER (blank) AS lost_blank_name,
           count(*) FILTER (NOT blank AND cantidad <= 0) AS lost_cantidad,
           count(*) FILTER (NOT blank AND cantidad > 0) AS kept,
           coalesce(sum({to_cents("total")}) FILTER (blank OR cantidad <= 0), 0) / 100 AS lost_total
    FROM (SELECT *, {is_blank("tienda")} OR {is_blank("producto")} AS blank
          FROM {shared.LOADED_SALES})
    GROUP BY fecha"""

COLUMN_PROFILE = f"""
    SELECT feed, column_name, count(*) FILTER (kind = 'empty') AS empty_cells,
           count(*) FILTER (kind = 'date') AS date_cells,
           count(*) FILTER (kind = 'integer') AS integer_cells,
           count(*) FILTER (kind = 'decimal') AS decimal_cells,
           count(*) FILTER (kind = 'text') AS text_cells,
           count(DISTINCT nullif(cell, '')) AS distinct_values,
           coalesce(max(length(cell)), 0) AS max_length
    FROM (SELECT *, CASE WHEN coalesce(cell, '') = '' THEN 'empty'
                         WHEN {as_date("cell")} IS NOT NULL THEN 'date'
                         WHEN {as_integer("cell")} IS NOT NULL THEN 'integer'
                         WHEN {as_decimal("cell")} IS NOT NULL THEN 'decimal'
                         ELSE 'text' END AS kind
          FROM (SELECT feed, unnest(cells) AS cell,
                       unnest(if(feed = 'sales', {_SALES_CELLS}, {_INVENTORY_CELLS})) AS column_name
                FROM {_BOTH_FEEDS}))
    RIGHT JOIN (SELECT 'sales' AS feed, unnest({_SALES_CELLS}) AS column_name
                UNION ALL SELECT 'inventory', unnest({_INVENTORY_CELLS})) USING (feed, column_name)
    GROUP BY ALL"""

UPLOAD_LATENESS = f"""
    SELECT feed, days_late, count(*) AS row_count, count(DISTINCT upload_id) AS uploads,
           sum(count(*)) OVER (PARTITION BY feed ORDER BY days_late)
           / sum(count(*)) OVER (PARTITION BY feed) AS cumulative_share
    FROM (SELECT *, CAST({to_utc("uploaded_at")} AS DATE) - day AS days_late FROM {_BOTH_FEEDS})
    WHERE days_late IS NOT NULL GROUP BY feed, days_late"""

SALES_AT_CEILING = f"""
    SELECT tienda, count(*) AS rows_checked, count(*) FILTER (cents >= 1e8) AS rows_flagged,
           coalesce(sum(cents) FILTER (cents >= 1e8), 0) / 100 AS flagged_total,
           coalesce(sum(cents) FILTER (cents < 1e8), 0) / 100 AS clean_total,
           max(cents) / 100 AS largest_total
    FROM {SALES} GROUP BY tienda"""

KEY_VIOLATIONS = f"""
    SELECT table_name, {KEY},
           CASE WHEN null_key THEN 'null_key' WHEN versions = 1 THEN 'exact_copies'
                ELSE 'conflict' END AS problem, row_count, versions
    FROM (SELECT table_name, {KEY}, fecha IS NULL OR tienda IS NULL OR producto IS NULL AS null_key,
                 count(*) AS row_count, count(DISTINCT row(cantidad, total, stock)) AS versions
          FROM {_BOTH_HISTORIES} GROUP BY ALL)
    WHERE null_key OR row_count > 1"""

ORPHANS = " UNION ALL ".join(
    f"""
    SELECT table_name, '{dimension}' AS dimension, CAST({source_column} AS VARCHAR) AS missing_value,
           count(*) AS row_count
    FROM {_BOTH_HISTORIES} ANTI JOIN {dimension} ON {dimension_column} = {source_column} GROUP BY ALL"""
    for source_column, dimension, dimension_column in (
        ("tienda", "dim_store", "store_name"),
        ("producto", "dim_product", "product_name"),
        ("fecha", "dim_date", "date_id"),
    )
)

REPORTING_GAPS = """
    WITH reports AS (
        SELECT DISTINCT tienda, fecha FROM sales_final
        WHERE tienda IS NOT NULL AND fecha IS NOT NULL)
    SELECT tienda, last_seen, next_seen, count(*) AS missed_days
    FROM (SELECT tienda, fecha AS last_seen,
                 lead(fecha) OVER (PARTITION BY tienda ORDER BY fecha) AS next_seen
          FROM reports)
    JOIN (SELECT DISTINCT fecha FROM reports) ON fecha > last_seen AND fecha < next_seen
    GROUP BY ALL"""

PRICE_OUTLIERS = f"""
    WITH priced AS (
        SELECT *, {shared.divide_rounded("cents", "cantidad")} AS price FROM {SALES}
        WHERE cantidad > 0 AND cents > 0
    ), medians AS (
        SELECT producto, list_sort(list(price))[(count(*) + 1) // 2] AS usual
        FROM priced GROUP BY producto
    )
    SELECT {KEY}, cantidad, total, price / 100 AS unit_price, usual / 100 AS median_price
    FROM priced JOIN medians USING (producto) WHERE price > 3 * usual OR 3 * price < usual"""

DEDUP_LOSSES = f"""
    SELECT CAST(received_at AS DATE) AS arrival_date,
           count(*) FILTER (fate = 'redelivery') AS redeliveries,
           count(*) FILTER (fate = 'without_id') AS without_id,
           count(*) FILTER (fate = 'first_seen') AS first_seen,
           count(*) FILTER (fate = 'repeat') AS repeats,
           count(*) FILTER (fate = 'lost_change') AS lost_changes
    FROM (SELECT received_at, CASE
              WHEN row_number() OVER (PARTITION BY message_id) > 1 THEN 'redelivery'
              WHEN pedido_id IS NULL THEN 'without_id'
              WHEN rank() OVER (PARTITION BY pedido_id ORDER BY received_at, message_id) = 1
                  THEN 'first_seen'
              WHEN rank() OVER (PARTITION BY pedido_id, estado ORDER BY received_at, message_id) > 1
                  THEN 'repeat'
              ELSE 'lost_change' END AS fate
          FROM {shared.MESSAGES})
    GROUP BY ALL"""

STORE_NAME_CLUSTERS = r"""
    WITH RECURSIVE names AS (
        SELECT tienda, count(sold) AS sales_rows,
               trim(regexp_replace(strip_accents(lower(tienda)), '[\s\pZ]+', ' ', 'g')) AS plain
        FROM (SELECT tienda, true AS sold FROM sales_final
              UNION ALL SELECT store_name, NULL FROM dim_store)
        WHERE tienda IS NOT NULL GROUP BY tienda
    ), shortened AS (
        SELECT DISTINCT plain, cut, left(plain, cut) || substr(plain, cut + 2) AS rest
        FROM (SELECT plain, unnest(range(length(plain))) AS cut FROM names)
    ), links AS (
        SELECT a.plain AS one, b.plain AS other FROM shortened a JOIN shortened b USING (cut, rest)
        UNION SELECT a.plain, b.plain FROM shortened a JOIN names b ON a.rest = b.plain
        UNION SELECT b.plain, a.plain FROM shortened a JOIN names b ON a.rest = b.plain
    ), reached (plain, target) AS (
        SELECT plain, plain FROM names
        UNION SELECT plain, other FROM reached JOIN links ON one = target
    )
    SELECT n.tienda, n.sales_rows, first(m.tienda ORDER BY m.sales_rows DESC, m.tienda)
               AS canonical_name, count(*) AS group_size
    FROM names n JOIN reached USING (plain) JOIN names m ON m.plain = target GROUP BY ALL"""
