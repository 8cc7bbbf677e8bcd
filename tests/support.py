"""Helpers to build small tables and to compare results."""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from comanda import tables
from comanda.storage.warehouse import Warehouse
from comanda.tables import Table

LEGACY_DIM_DATE = tables.DIM_DATE.limited_to(
    ["date_id", "year", "month", "day", "day_of_week"]
)
SNAPSHOT_TABLES = (
    tables.POS_ROWS,
    tables.ERP_ROWS,
    tables.BUCKET_FILES,
    tables.DELIVERY_MESSAGES,
    tables.SALES_STAGING,
    tables.INVENTORY_STAGING,
    tables.SALES_FINAL,
    tables.INVENTORY_FINAL,
    tables.DELIVERIES,
    tables.DIM_STORE,
    tables.DIM_PRODUCT,
    LEGACY_DIM_DATE,
)
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def day(day_of_month: int) -> date:
    """Return a date in March 2026. Out-of-range days roll over into other months."""
    return date(2026, 3, 1) + timedelta(days=day_of_month - 1)


def timestamp_at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from 2026-03-02 00:00 UTC."""
    return datetime(2026, 3, 2, tzinfo=UTC) + timedelta(**offset)


def make_payload(
    order_id, status="RECIBIDO", at: datetime | None = None, monto=10.0, **extra_fields
) -> str:
    """Build the JSON payload for a delivery event."""
    event = {
        "pedido_id": order_id,
        "estado": status,
        "fecha_evento": (at or timestamp_at()).isoformat(),
    }
    return json.dumps({**event, "monto": monto, **extra_fields})


def create_arrow_table(table: Table, rows: Sequence[tuple]) -> pa.Table:
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in table.columns.items()]
    )
    return pa.Table.from_pylist([dict(zip(table.columns, row)) for row in rows], schema)


def create_df(spark: SparkSession, table: Table, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame from rows using the table's schema."""
    return spark.createDataFrame(create_arrow_table(table, rows))


def write_snapshot(
    snapshot_dir: Path, rows_by_table: Mapping[str, Sequence[tuple]]
) -> str:
    """Write a snapshot with the given rows by table name; other tables are empty."""
    snapshot_dir.mkdir(exist_ok=True)
    for table in SNAPSHOT_TABLES:
        arrow_table = create_arrow_table(table, rows_by_table.get(table.name, []))
        pq.write_table(arrow_table, snapshot_dir / f"{table.name}.parquet")
    return str(snapshot_dir)


def write_files(base_dir: Path, text_by_path: Mapping[str, str]) -> str:
    """Write text files at paths relative to ``base_dir``, preserving line endings."""
    for relative_path, text in text_by_path.items():
        (base_dir / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / relative_path).write_bytes(text.encode())
    return str(base_dir)


def list_data_files(warehouse: Warehouse, table: Table) -> set[Path]:
    """Return a table's Parquet files. Every write generates new file names."""
    return set(
        Path(str(warehouse.location).removeprefix("file:"), table.name).rglob(
            "*.parquet"
        )
    )


def run_sql(snapshot_dir: str | Path, statement: str) -> pa.Table:
    """Run a DuckDB statement over a snapshot."""
    with duckdb.connect() as connection:
        for table in SNAPSHOT_TABLES:
            connection.read_parquet(f"{snapshot_dir}/{table.name}.parquet").create_view(
                table.name
            )
        return connection.sql(statement).to_arrow_table()


def _normalize_value(value):
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return value


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, with timestamps in UTC and NaN as a string so it compares equal."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(
        zip(*[map(_normalize_value, column.to_pylist()) for column in table.columns])
    )


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that ``df`` has exactly the expected rows, including duplicates, in any order."""
    actual_counts = Counter(collect_rows(df))
    expected_counts = Counter(expected)
    assert not (actual_counts - expected_counts) and not (
        expected_counts - actual_counts
    ), f"unexpected: {list(actual_counts - expected_counts)[:5]}\nmissing: {list(expected_counts - actual_counts)[:5]}"


def assert_matches_sql(df: DataFrame, snapshot_dir: str | Path, statement: str) -> None:
    expected = run_sql(snapshot_dir, statement)
    assert df.columns == expected.column_names
    assert_rows(df, collect_rows(expected))


def get_final_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
