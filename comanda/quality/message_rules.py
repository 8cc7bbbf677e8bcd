"""Parsing and validation of delivery messages, shared by streaming and batch jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comanda.functions.cells import parse_as
from comanda.functions.json_text import (
    format_iso_timestamp,
    parse_json_object,
    add_json_field,
    drop_json_field,
)
from comanda.operators.columns import with_columns_evaluated_once
from comanda.operators.rules import ValidationRule, first_rejection_reason
from comanda.tables import ARRIVAL_ORDER, DELIVERIES

# JSON fields required in every event, in validation order.
REQUIRED_FIELDS = ["pedido_id", "estado", "fecha_evento", "monto"]

# Order lifecycle statuses.
RECEIVED = "RECIBIDO"
DISPATCHED = "EN_RUTA"
COMPLETED = "COMPLETADO"
CANCELLED = "ANULADO"
TERMINAL_STATUSES = [COMPLETED, CANCELLED]


def _raw_field(name: str) -> Column:
    return F.col(f"_text_{name}")


def _is_unparseable(name: str) -> Column:
    return _raw_field(name).isNotNull() & F.col(name).isNull()


def _with_payload_fields(messages: DataFrame) -> DataFrame:
    """Add `_members`, a map of payload fields, and `_absent`, the first missing required field."""
    rules = [
        ValidationRule(name, ~F.map_contains_key("_members", name))
        for name in REQUIRED_FIELDS
    ]
    parsed = with_columns_evaluated_once(
        messages, _members=parse_json_object(F.col("payload"))
    )
    return parsed.withColumn("_absent", first_rejection_reason(rules))


def parse_messages(messages: DataFrame, allow_null_id: bool = False) -> DataFrame:
    """Add the four required fields as typed columns, and a rejection `reason` (null if valid).

    Unparseable fields become null. Malformed payloads never raise an error.
    """
    raw_columns = {
        f"_text_{n}": F.try_element_at("_members", F.lit(n)) for n in REQUIRED_FIELDS
    }
    typed_columns = {
        name: parse_as(_raw_field(name), DELIVERIES.columns[name])
        for name in REQUIRED_FIELDS
    }
    parsed = with_columns_evaluated_once(
        _with_payload_fields(messages).withColumns(raw_columns), **typed_columns
    )
    has_invalid_id = (
        _is_unparseable("pedido_id") if allow_null_id else F.col("pedido_id").isNull()
    )
    rules = [
        ValidationRule("not_json_object", F.col("_members").isNull()),
        *[
            ValidationRule(f"missing_{name}", F.col("_absent") == name)
            for name in REQUIRED_FIELDS
        ],
        ValidationRule("bad_monto", F.col("monto").isNull()),
        ValidationRule("negative_monto", F.col("monto") < 0),
        ValidationRule("bad_pedido_id", has_invalid_id),
        ValidationRule("bad_fecha_evento", _is_unparseable("fecha_evento")),
    ]
    return parsed.withColumn("reason", first_rejection_reason(rules)).drop(
        "_members", "_absent", *raw_columns
    )


def parse_order_messages(messages: DataFrame) -> DataFrame:
    """Parse messages, keep those with an order id (valid or not) and drop the raw payload."""
    parsed = parse_messages(messages).filter(F.col("pedido_id").isNotNull())
    return parsed.select(*ARRIVAL_ORDER, *REQUIRED_FIELDS, "reason")


def filter_valid_messages(parsed: DataFrame) -> DataFrame:
    """Return the parsed messages that passed validation."""
    return parsed.filter(F.col("reason").isNull()).drop("reason")


def parse_order_events(messages: DataFrame) -> DataFrame:
    """Parse messages and return the valid ones that have both a status and an event time."""
    return filter_valid_messages(parse_order_messages(messages)).dropna(
        subset=["estado", "fecha_evento"]
    )


def as_deliveries(parsed: DataFrame) -> DataFrame:
    """Rename `received_at` to `created_at` to match the delivery table schema."""
    return parsed.withColumnRenamed("received_at", "created_at")


def validate_requests(requests: DataFrame) -> DataFrame:
    """Validate posted events, returning an `accepted` flag and an `error` or the JSON to publish.

    Only field presence is checked here; values are validated when they are stored. The
    `published` JSON has `created_at` set to the arrival time, replacing any client-supplied value.
    """
    rules = [
        ValidationRule("Not a JSON object", F.col("_members").isNull()),
        *[
            ValidationRule(f"Missing field: {name}", F.col("_absent") == name)
            for name in REQUIRED_FIELDS
        ],
    ]
    payload = F.col("payload")
    is_valid = F.col("error").isNull()
    has_created_at = F.map_contains_key("_members", "created_at")
    base_payload = F.when(
        has_created_at, drop_json_field(payload, "created_at")
    ).otherwise(payload)
    enriched_payload = add_json_field(
        base_payload, "created_at", format_iso_timestamp(F.col("received_at"))
    )
    return (
        _with_payload_fields(requests)
        .withColumn("error", first_rejection_reason(rules))
        .select(
            "message_id",
            is_valid.alias("accepted"),
            "error",
            F.when(is_valid, F.col("received_at")).alias("created_at"),
            F.when(is_valid, enriched_payload).alias("published"),
        )
    )
