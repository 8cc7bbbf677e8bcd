"""Money arithmetic in whole cents.

Floating-point sums depend on how rows are partitioned, so amounts are converted to whole cents
first. Cents are kept as doubles: integer sums are exact up to 2**53, where a double result could
not represent cents anyway, and beyond that they lose precision instead of overflowing. This also
keeps aggregations on primitive buffers, which is much cheaper than wide decimals.

The `_sql` variants are for the reporting views, which the catalog stores as SQL text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_cents_sql(amount_col: str) -> str:
    """Return SQL for `to_cents`. Only fractional cents incur the cost of decimal rounding."""
    scaled = f"rint({amount_col} * 100)"
    return (
        f"CASE WHEN abs({scaled}) < double('inf') THEN "
        f"if({scaled} / 100 = {amount_col}, {scaled}, rint(round({amount_col}, 2) * 100)) END"
    )


def to_cents(amount_col: str) -> Column:
    """Convert an amount to whole cents, rounding half away from zero; null if it is not finite."""
    return F.expr(to_cents_sql(amount_col))


def mean_amount_sql(total_cents: str, count: str) -> str:
    """Return SQL for `mean_amount`."""
    return f"round(try_divide({total_cents}, {count})) / 100"


def mean_amount(total_cents: str, count: str) -> Column:
    """Return the mean amount in currency units, rounded to cents; null if the count is zero."""
    return F.expr(mean_amount_sql(total_cents, count))


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning zero for a group with no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0))


def is_finite(number: Column) -> Column:
    """Check that a number is neither infinite nor NaN, which Spark orders above all numbers."""
    return F.abs(number) < float("inf")
