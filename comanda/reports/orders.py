"""Delivery order lifecycle reports, built from the full message history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comanda.functions.dates import seconds_between
from comanda.operators.median import compute_lower_median
from comanda.operators.ordering import sort_into_partitions, with_previous_row
from comanda.quality.message_rules import (
    CANCELLED,
    COMPLETED,
    DISPATCHED,
    parse_order_events,
)
from comanda.storage.scratch import ScratchSpace
from comanda.tables import ARRIVAL_ORDER

TRANSITION_KEYS = ["from_estado", "to_estado"]


def compute_order_lifecycles(messages: DataFrame) -> DataFrame:
    """Compute each order's open, dispatch and close times and outcome; ties count as cancelled."""

    def first_event_time(status: str) -> Column:
        return F.min(F.when(F.col("estado") == status, F.col("fecha_evento")))

    closed_at = F.least(first_event_time(COMPLETED), first_event_time(CANCELLED))
    outcome = F.when(closed_at == first_event_time(CANCELLED), CANCELLED).when(
        closed_at.isNotNull(), COMPLETED
    )
    return (
        parse_order_events(messages)
        .select("message_id", "pedido_id", "estado", "fecha_evento")
        .distinct()
        .groupBy("pedido_id")
        .agg(
            F.count("*").alias("event_count"),
            F.min("fecha_evento").alias("opened_at"),
            first_event_time(DISPATCHED).alias("dispatched_at"),
            closed_at.alias("closed_at"),
            outcome.alias("outcome"),
        )
        .withColumn("seconds_to_close", seconds_between("opened_at", "closed_at"))
    )


def compute_status_transitions(messages: DataFrame) -> DataFrame:
    """Compute the count and median duration of each status transition.

    Clients without an order id send a placeholder, so the key can be heavily skewed. Events are
    therefore sorted into evenly sized partitions instead of using one window per order.
    """
    scratch = ScratchSpace(messages.sparkSession)
    events = parse_order_events(messages).drop("monto").distinct()
    sort_keys = ["pedido_id", "fecha_evento", *ARRIVAL_ORDER]
    sorted_events = sort_into_partitions(
        events, sort_keys, ["pedido_id", "estado", "fecha_evento"], scratch
    )
    status_changes = with_previous_row(sorted_events, ["pedido_id"], ["estado"]).filter(
        ~F.col("previous.estado").eqNullSafe(F.col("estado"))
    )
    transitions = scratch.materialize(
        with_previous_row(
            status_changes.drop("previous"), ["pedido_id"], ["estado", "fecha_evento"]
        )
        .filter(F.col("previous").isNotNull())
        .select(
            "pedido_id",
            F.col("previous.estado").alias("from_estado"),
            F.col("estado").alias("to_estado"),
            seconds_between("previous.fecha_evento", "fecha_evento").alias("seconds"),
        )
    )
    counts = transitions.groupBy(*TRANSITION_KEYS).agg(
        F.count("*").alias("transitions"),
        F.count_distinct("pedido_id").alias("order_count"),
    )
    return counts.join(
        compute_lower_median(
            transitions, TRANSITION_KEYS, "seconds", "median_seconds", scratch
        ),
        TRANSITION_KEYS,
    )
