"""Batch backfill of the delivery table, using the same rules as the streaming job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comanda.operators.columns import with_literal_columns
from comanda.operators.ordering import first_per_key
from comanda.quality.message_rules import as_deliveries, parse_order_messages
from comanda.storage.scratch import ScratchSpace
from comanda.storage.warehouse import Warehouse
from comanda.tables import ARRIVAL_ORDER, DELIVERIES, Table


def get_backfill_log_table(table: Table) -> Table:
    """Return the log table of orders that backfills `stored` or whose first message was invalid.

    Streams writing to `table` read this log so that they do not treat these orders as new.
    """
    columns = {"pedido_id": "bigint", "estado": "string", "stored": "boolean"}
    return Table(f"{table.name}_backfilled", columns)


def insert_new_orders(
    warehouse: Warehouse, first_events: DataFrame, table: Table = DELIVERIES
) -> None:
    """Insert the first event of each unseen order, unless it has a rejection `reason`.

    Orders are logged before they are inserted, so a crash between the two writes creates no
    duplicates and the next run inserts them.
    """
    log_table = get_backfill_log_table(table)
    warehouse.ensure(table, log_table)
    warehouse.finish_loads(table)
    log_df = warehouse.read(log_table)
    rejected_ids = log_df.filter(~F.col("stored")).select("pedido_id")
    seen_ids = warehouse.read(table).select("pedido_id").union(rejected_ids).distinct()
    with ScratchSpace(warehouse.spark) as scratch:
        new_orders = first_events.join(seen_ids, "pedido_id", "left_anti").withColumn(
            "stored", F.isnull("reason")
        )
        new_orders = scratch.materialize(new_orders)
        warehouse.append(
            log_table, new_orders.join(log_df, ["pedido_id", "stored"], "left_anti")
        )
        warehouse.append(table, new_orders.filter("stored"))


def backfill_deliveries(
    warehouse: Warehouse,
    messages: DataFrame,
    table: Table = DELIVERIES,
    **literal_columns: object,
) -> None:
    """Idempotently insert the orders missed while the stream was stopped.

    `literal_columns` supplies constant values for additional columns of the table.
    """
    first_events = first_per_key(
        parse_order_messages(messages), ["pedido_id"], ARRIVAL_ORDER
    )
    insert_new_orders(
        warehouse,
        with_literal_columns(as_deliveries(first_events), literal_columns),
        table,
    )
