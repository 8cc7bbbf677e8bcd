"""Full rebuild of the warehouse from all historical source data."""

from __future__ import annotations

from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comanda.operators.joins import union_all
from comanda.operators.ordering import first_per_key
from comanda.plans.archive import archived_cells, import_json_files
from comanda.plans.backfill import insert_new_orders, backfill_deliveries
from comanda.plans.daily_batch import refresh_star
from comanda.plans.history import apply_uploads
from comanda.plans.maintenance import create_tables, reset
from comanda.reports.views import publish_views
from comanda.session import run_concurrently
from comanda.sources.text_files import TextFolder
from comanda.storage.files import SharedPath
from comanda.storage.scratch import ScratchSpace
from comanda.storage.warehouse import Warehouse
from comanda.tables import INVENTORY, SALES, UPLOAD_ORDER, Feed


class Received(NamedTuple):
    """Rebuild input for one dataset: an archive folder and optional stored raw rows or messages."""

    archive: TextFolder
    rows: DataFrame | None = None


def rebuild_warehouse(
    warehouse: Warehouse,
    sales: Received,
    inventory: Received,
    deliveries: Received,
    run_date: date,
) -> None:
    """Reset the warehouse, reload its tables and republish the views.

    Sales and inventory keep the latest uploaded valid row per key, so corrections take precedence.
    Deliveries keep the first event per order, preferring archived files over messages. Store and
    product ids are reassigned. The warehouse is only reset if all three archive folders exist.
    """
    for source in (sales, inventory, deliveries):
        if not SharedPath(warehouse.spark, source.archive.path).exists():
            raise FileNotFoundError(source.archive.path)
    reset(warehouse)
    create_tables(warehouse)
    run_concurrently(
        warehouse.spark,
        partial(_rebuild_history, warehouse, SALES, sales),
        partial(_rebuild_history, warehouse, INVENTORY, inventory),
        partial(_rebuild_deliveries, warehouse, deliveries),
    )
    refresh_star(warehouse, run_date)
    publish_views(warehouse)


def _rebuild_history(warehouse: Warehouse, feed: Feed, received: Received) -> None:
    with ScratchSpace(warehouse.spark) as scratch:
        archived = archived_cells(warehouse, feed, received.archive, scratch)
        uploads = (
            archived if received.rows is None else union_all([archived, received.rows])
        )
        apply_uploads(warehouse, feed, uploads, UPLOAD_ORDER, scratch)


def _rebuild_deliveries(warehouse: Warehouse, received: Received) -> None:
    archived = warehouse.read(import_json_files(warehouse, received.archive))
    order_by = ["created_at", "file_name", "element_no"]
    first_events = first_per_key(archived, ["pedido_id"], order_by)
    insert_new_orders(
        warehouse, first_events.withColumn("reason", F.lit(None).cast("string"))
    )
    if received.rows is not None:
        backfill_deliveries(warehouse, received.rows)
