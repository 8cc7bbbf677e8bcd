"""Clean up the catalog entries of temporary, application-scoped warehouses."""

from __future__ import annotations

import atexit
from urllib.parse import unquote

from pyspark.sql import SparkSession

from comanda.storage.files import SharedPath
from comanda.storage.scratch import get_checkpoint_dir
from comanda.storage.warehouse import DATABASE_PREFIX, Warehouse

_registered_databases: list[str] = []


def register_for_cleanup(warehouse: Warehouse) -> None:
    """Register a scratch warehouse to be dropped by `drop_registered_databases` or at exit.

    Cleanup cannot run if the application crashes or stops its session first, so the first
    registration also drops orphaned databases whose scratch directories no longer exist.
    """
    if not _registered_databases:
        _drop_orphaned_databases(warehouse.spark)
        atexit.register(_drop_at_exit, warehouse.spark)
    _registered_databases.append(warehouse.database)


def drop_registered_databases(spark: SparkSession) -> None:
    """Drop all registered databases and any whose names start with a registered name."""
    while _registered_databases:
        for database in spark.catalog.listDatabases(f"{_registered_databases.pop()}*"):
            spark.sql("DROP DATABASE IF EXISTS IDENTIFIER(?) CASCADE", [database.name])


def _drop_at_exit(spark: SparkSession) -> None:
    if SparkSession.getActiveSession() and _has_metastore(spark):
        drop_registered_databases(spark)


def _has_metastore(spark: SparkSession) -> bool:
    return spark.conf.get("spark.sql.catalogImplementation") != "in-memory"


def _drop_orphaned_databases(spark: SparkSession) -> None:
    scratch_root = f"{get_checkpoint_dir(spark)}/"
    for database in spark.catalog.listDatabases(f"{DATABASE_PREFIX}*"):
        location = SharedPath(spark, unquote(database.locationUri))
        if str(location).startswith(scratch_root) and not location.exists():
            spark.sql("DROP DATABASE IF EXISTS IDENTIFIER(?) CASCADE", [database.name])
