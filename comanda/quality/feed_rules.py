"""Type conversion and validation of sales and inventory rows.

There are two rule sets. The scheduled rules apply to the daily load. The record rules are
stricter: they also reject blank names and sales with a non-positive quantity. Rules access the
raw string by column name and the parsed value through `typed_column`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comanda.functions.cells import is_blank, is_empty, parse_as
from comanda.operators.columns import (
    with_columns_evaluated_once,
    lowercase_column_names,
)
from comanda.operators.rules import ValidationRule, first_rejection_reason
from comanda.tables import Feed


def typed_column(name: str) -> Column:
    """Return the typed column that `validate_rows` adds for `name`; null where parsing failed."""
    return F.col(f"typed_{name}")


def scheduled_rules(feed: Feed) -> list[ValidationRule]:
    """Return rules requiring non-empty, parseable values and a non-negative total or stock."""
    return [
        *[ValidationRule("incomplete", is_empty(F.col(name))) for name in feed.columns],
        *[
            ValidationRule("untypable", typed_column(name).isNull())
            for name in feed.columns
        ],
        ValidationRule("negative", typed_column(feed.never_negative) < 0),
    ]


def record_rules(feed: Feed) -> list[ValidationRule]:
    """Return the stricter rule set.

    Values must be non-blank and parseable, the quantity sold must be positive, and the total or
    stock must be non-negative.
    """
    rules = [
        ValidationRule(f"missing_{name}", is_blank(F.col(name)))
        for name in feed.columns
    ]
    rules += [
        ValidationRule(f"bad_{name}", typed_column(name).isNull())
        for name in feed.columns
    ]
    if "cantidad" in feed.columns:
        rules.append(
            ValidationRule("cantidad_not_positive", typed_column("cantidad") <= 0)
        )
    return [
        *rules,
        ValidationRule(
            f"negative_{feed.never_negative}", typed_column(feed.never_negative) < 0
        ),
    ]


def upper_bound_rule(name: str, upper_bound: float) -> ValidationRule:
    """Return a rule, usable with either set, that rejects values at or above a business limit."""
    return ValidationRule(f"{name}_at_ceiling", typed_column(name) >= upper_bound)


def validate_rows(
    raw: DataFrame, feed: Feed, rules: Sequence[ValidationRule] | None = None
) -> DataFrame:
    """Add the typed columns and a rejection `reason`, which is null for valid rows.

    Column names are case-insensitive and missing columns are treated as null. `rules` defaults
    to the scheduled rules.
    """
    raw = lowercase_column_names(raw)
    normalized = raw.withColumns(
        {
            n: (F.col(n) if n in raw.columns else F.lit(None)).cast("string")
            for n in feed.columns
        }
    )
    typed_columns = {
        f"typed_{n}": parse_as(F.col(n), dtype)
        for n, dtype in feed.staging.columns.items()
    }
    reason = first_rejection_reason(scheduled_rules(feed) if rules is None else rules)
    return with_columns_evaluated_once(normalized, **typed_columns).withColumn(
        "reason", reason
    )


def accepted(validated: DataFrame, feed: Feed, *passthrough_columns: str) -> DataFrame:
    """Return the valid rows, with `passthrough_columns` followed by the feed's typed columns."""
    typed_columns = [typed_column(name).alias(name) for name in feed.columns]
    return validated.filter(F.col("reason").isNull()).select(
        *passthrough_columns, *typed_columns
    )


def clean_rows(
    raw: DataFrame, feed: Feed, rules: Sequence[ValidationRule] | None = None
) -> DataFrame:
    """Return the typed rows that pass validation, deduplicated after type conversion."""
    return accepted(validate_rows(raw, feed, rules), feed).distinct()
