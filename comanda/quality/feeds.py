"""Data quality checks for the raw CSV feeds: quarantine, upload validation, profiling and alerts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comanda.functions.cells import (
    is_blank,
    is_empty,
    parse_date,
    parse_decimal,
    parse_integer,
)
from comanda.functions.dates import utc_date
from comanda.functions.money import to_cents, sum_or_zero
from comanda.operators.columns import with_columns_evaluated_once
from comanda.operators.joins import union_all
from comanda.quality.feed_rules import accepted, clean_rows, validate_rows, record_rules
from comanda.storage.scratch import ScratchSpace, materialize
from comanda.storage.warehouse import Warehouse
from comanda.tables import SALES, Feed, Table

log = logging.getLogger(__name__)

LINE_KEYS = ["upload_id", "line_no"]

# Alert when a day's rejection rate exceeds 1 / REJECTION_THRESHOLD_DENOMINATOR.
REJECTION_THRESHOLD_DENOMINATOR = 20


def accepted_table(feed: Feed) -> Table:
    """Return the table for typed rows accepted by `quarantine_invalid_rows`."""
    return feed.staging.named(f"{feed.name}_accepted")


def quarantine_table(feed: Feed) -> Table:
    """Return the table for raw rows rejected by `quarantine_invalid_rows`, with their reasons."""
    raw_table = feed.raw.limited_to([*LINE_KEYS, *feed.columns])
    return raw_table.with_columns(reason="string").named(f"{feed.name}_quarantine")


def accepted_uploads_table(feed: Feed) -> Table:
    """Return the table for the raw rows of uploads accepted by `load_valid_uploads`."""
    return feed.raw.named(f"{feed.name}_gated")


def quarantine_invalid_rows(warehouse: Warehouse, feed: Feed, raw: DataFrame) -> None:
    """Apply the record rules and write each row to either the accepted or the quarantine table.

    Valid rows are deduplicated after type conversion: the first by upload id and line number is
    accepted and the rest are quarantined as 'duplicate'.
    """
    validated = validate_rows(raw, feed, record_rules(feed))
    typed_names = {name: f"typed_{name}" for name in feed.columns}
    with ScratchSpace(warehouse.spark) as scratch:
        deduplicated = scratch.materialize(
            accepted(validated, feed, *LINE_KEYS)
            .groupBy(*feed.columns)
            .agg(
                F.min(F.struct(*LINE_KEYS)).alias("original"),
                F.count("*").alias("copies"),
            )
        )
        warehouse.replace(accepted_table(feed), deduplicated)
        duplicate_groups = deduplicated.filter(F.col("copies") > 1).withColumnsRenamed(
            typed_names
        )
        duplicate_reason = F.when(F.struct(*LINE_KEYS) > F.col("original"), "duplicate")
        rejected = (
            validated.join(duplicate_groups, list(typed_names.values()), "left")
            .withColumn("reason", F.coalesce("reason", duplicate_reason))
            .dropna(subset="reason")
        )
        warehouse.replace(quarantine_table(feed), rejected)


def validate_upload_dates(raw: DataFrame) -> DataFrame:
    """Report unparseable dates per upload and mark uploads that have none as `accepted`.

    Missing dates do not count as unparseable.
    """
    raw_date = F.col("fecha")
    is_invalid = ~is_empty(raw_date) & parse_date(raw_date).isNull()
    first_invalid = F.min(F.when(F.col("bad"), F.struct("line_no", "fecha")))
    return (
        raw.withColumn("bad", is_invalid)
        .groupBy("upload_id")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if("bad").alias("bad_dates"),
            first_invalid["line_no"].alias("first_bad_line"),
            first_invalid["fecha"].alias("first_bad_text"),
        )
        .withColumn("accepted", F.col("bad_dates") == 0)
    )


def load_valid_uploads(warehouse: Warehouse, feed: Feed, raw: DataFrame) -> DataFrame:
    """Load only uploads with no unparseable dates, and return each upload's validation result.

    One invalid date suggests the POS date settings are wrong, so the file's other dates cannot
    be trusted either.
    """
    results = materialize(validate_upload_dates(raw))
    rejected = results.filter(~F.col("accepted"))
    warehouse.replace(
        accepted_uploads_table(feed), raw.join(rejected, "upload_id", "left_anti")
    )
    return results


def daily_rejections(raw: DataFrame, feed: Feed) -> DataFrame:
    """Compute rejection metrics and an `alert` flag per upload date, using the scheduled rules."""
    reason = F.col("reason")
    rejected_count = F.col("rows_read") - F.col("accepted")
    return (
        validate_rows(raw, feed)
        .groupBy(utc_date("uploaded_at").alias("upload_date"))
        .agg(
            F.count("*").alias("rows_read"),
            *[
                F.count_if(reason == r).alias(r)
                for r in ("incomplete", "untypable", "negative")
            ],
            F.count_if(reason.isNull()).alias("accepted"),
        )
        .withColumn("reject_rate", rejected_count / F.col("rows_read"))
        .withColumn(
            "alert",
            rejected_count * REJECTION_THRESHOLD_DENOMINATOR > F.col("rows_read"),
        )
    )


def log_alerts(rejections: DataFrame) -> None:
    """Log a warning for each alert in `daily_rejections` output. Requires an added `feed` column."""
    for row in rejections.filter("alert").toLocalIterator():
        log.warning(
            "%s uploads of %s: %d rows accepted, %d rejected",
            row.feed,
            row.upload_date,
            row.accepted,
            row.rows_read - row.accepted,
        )


def compare_rule_sets(raw_sales: DataFrame) -> DataFrame:
    """Summarize by date the sales that pass the scheduled rules but would fail the record rules."""
    has_blank_name = is_blank(F.col("tienda")) | is_blank(F.col("producto"))
    outcome = F.when(has_blank_name, "lost_blank_name").when(
        F.col("cantidad") <= 0, "lost_cantidad"
    )
    outcomes = ("lost_blank_name", "lost_cantidad", "kept")
    rejected_cents = F.when(F.col("fate") != "kept", to_cents("total"))
    return (
        clean_rows(raw_sales, SALES)
        .withColumn("fate", outcome.otherwise("kept"))
        .groupBy("fecha")
        .agg(
            F.count("*").alias("accepted"),
            *[F.count_if(F.col("fate") == name).alias(name) for name in outcomes],
            (sum_or_zero(rejected_cents) / 100).alias("lost_total"),
        )
    )


def profile_cells(raw: DataFrame, feed: Feed) -> DataFrame:
    """Profile each feed column: counts by inferred type, distinct count and maximum length.

    Values are grouped and counted first, so type inference runs once per distinct value.
    """
    cell = F.col("cell")
    grouped = raw.unpivot([], feed.columns, "column_name", "cell").groupBy(
        "column_name", "cell"
    )
    all_columns = raw.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(feed.columns)).alias("column_name")
    )
    inferred_type = (
        F.when(is_empty(cell), "empty")
        .when(parse_date(cell).isNotNull(), "date")
        .when(parse_integer(cell).isNotNull(), "integer")
        .when(parse_decimal(cell).isNotNull(), "decimal")
        .otherwise("text")
    )
    type_counts = [
        sum_or_zero(F.when(F.col("kind") == name, F.col("count"))).alias(
            f"{name}_cells"
        )
        for name in ("empty", "date", "integer", "decimal", "text")
    ]
    return (
        union_all([grouped.count().withColumn("kind", inferred_type), all_columns])
        .groupBy("column_name")
        .agg(
            *type_counts,
            F.count_if(F.col("kind") != "empty").alias("distinct_values"),
            F.coalesce(F.max(F.length(cell)), F.lit(0))
            .cast("bigint")
            .alias("max_length"),
        )
    )


def compute_upload_lateness(raw: DataFrame) -> DataFrame:
    """Count rows and uploads by `feed` and days late, with each feed's cumulative share of rows."""
    days_late = F.datediff(utc_date("uploaded_at"), parse_date(F.col("fecha"))).cast(
        "bigint"
    )
    feed_window = Window.partitionBy("feed")
    cumulative_rows = F.sum("row_count").over(feed_window.orderBy("days_late"))
    return (
        with_columns_evaluated_once(raw, days_late=days_late)
        .dropna(subset="days_late")
        .groupBy("feed", "days_late")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("upload_id").alias("uploads"),
        )
        .withColumn(
            "cumulative_share", cumulative_rows / F.sum("row_count").over(feed_window)
        )
    )
