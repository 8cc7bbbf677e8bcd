"""The data model: raw feeds, staging and final tables, and the star schema.

Column names use the business's Spanish terms: fecha (date), tienda (store), producto (product),
cantidad (units), pedido (order), estado (status) and monto (amount).
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Table:
    """A table definition: name, columns with their SQL types, and optional partition column."""

    name: str
    columns: Mapping[str, str]
    partitioned_by: str | None = None

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.columns.items())

    def named(self, name: str) -> Table:
        """Return a copy of this definition with a different name."""
        return replace(self, name=name)

    def with_columns(self, **columns: str) -> Table:
        """Return a copy of this definition with the given columns appended."""
        return replace(self, columns={**self.columns, **columns})

    def limited_to(self, names: Collection[str]) -> Table:
        """Return a copy of this definition with only the given columns."""
        return replace(
            self, columns={n: dtype for n, dtype in self.columns.items() if n in names}
        )


_KEY_SCHEMA = {"fecha": "date", "tienda": "string", "producto": "string"}
_SALES_SCHEMA = {**_KEY_SCHEMA, "cantidad": "bigint", "total": "double"}
_INVENTORY_SCHEMA = {**_KEY_SCHEMA, "stock": "bigint"}
_UPLOAD_METADATA_SCHEMA = {
    "upload_id": "bigint",
    "line_no": "bigint",
    "uploaded_at": "timestamp",
}

KEY_COLUMNS = list(_KEY_SCHEMA)
STORE_PRODUCT_COLUMNS = ["tienda", "producto"]
UPLOAD_ORDER = ["uploaded_at", "upload_id", "line_no"]
ARRIVAL_ORDER = ["received_at", "message_id"]

POS_ROWS = Table(
    "pos_rows", {**_UPLOAD_METADATA_SCHEMA, **dict.fromkeys(_SALES_SCHEMA, "string")}
)
ERP_ROWS = Table(
    "erp_rows",
    {**_UPLOAD_METADATA_SCHEMA, **dict.fromkeys(_INVENTORY_SCHEMA, "string")},
)
BUCKET_FILES = Table(
    "bucket_files",
    {"file_name": "string", "uploaded_at": "timestamp", "file_text": "string"},
)
DELIVERY_MESSAGES = Table(
    "delivery_messages",
    {"message_id": "bigint", "received_at": "timestamp", "payload": "string"},
)

SALES_STAGING = Table("sales_staging", _SALES_SCHEMA)
INVENTORY_STAGING = Table("inventory_staging", _INVENTORY_SCHEMA)
SALES_FINAL = Table("sales_final", _SALES_SCHEMA, partitioned_by="fecha")
INVENTORY_FINAL = Table("inventory_final", _INVENTORY_SCHEMA, partitioned_by="fecha")
DELIVERIES = Table(
    "delivery_realtime",
    {
        "pedido_id": "bigint",
        "estado": "string",
        "fecha_evento": "timestamp",
        "monto": "double",
        "created_at": "timestamp",
    },
)

DIM_STORE = Table("dim_store", {"store_id": "bigint", "store_name": "string"})
DIM_PRODUCT = Table("dim_product", {"product_id": "bigint", "product_name": "string"})
DIM_DATE = Table(
    "dim_date",
    {
        "date_id": "date",
        "year": "bigint",
        "month": "bigint",
        "day": "bigint",
        "day_of_week": "bigint",
        "quarter": "bigint",
        "month_name": "string",
        "is_weekend": "boolean",
    },
)
_DIMENSION_IDS = {"store_id": "bigint", "product_id": "bigint", "date_id": "date"}
FACT_SALES = Table(
    "fact_sales",
    {
        "sale_id": "bigint",
        **_DIMENSION_IDS,
        "total_amount": "double",
        "quantity": "bigint",
    },
    partitioned_by="date_id",
)
FACT_INVENTORY = Table(
    "fact_inventory",
    {"inventory_id": "bigint", **_DIMENSION_IDS, "stock": "bigint"},
    partitioned_by="date_id",
)

DIMENSIONS = (DIM_STORE, DIM_PRODUCT, DIM_DATE)
WAREHOUSE_TABLES = (
    SALES_STAGING,
    INVENTORY_STAGING,
    SALES_FINAL,
    INVENTORY_FINAL,
    DELIVERIES,
    *DIMENSIONS,
    FACT_SALES,
    FACT_INVENTORY,
)


@dataclass(frozen=True)
class Feed:
    """A CSV feed and its raw, staging and final tables."""

    name: str
    raw: Table
    staging: Table
    final: Table
    never_negative: str
    archive_prefix: str

    @property
    def columns(self) -> list[str]:
        """The feed's CSV column names, in their default order."""
        return list(self.staging.columns)

    @property
    def measures(self) -> list[str]:
        """The non-key columns that an upsert overwrites."""
        return [name for name in self.columns if name not in KEY_COLUMNS]


SALES = Feed("sales", POS_ROWS, SALES_STAGING, SALES_FINAL, "total", "ventas/")
INVENTORY = Feed(
    "inventory", ERP_ROWS, INVENTORY_STAGING, INVENTORY_FINAL, "stock", "inventario/"
)
FEEDS = (SALES, INVENTORY)
DELIVERY_ARCHIVE_PREFIX = "delivery/"
