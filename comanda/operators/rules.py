"""Row-level validation as an ordered list of named rules."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class ValidationRule(NamedTuple):
    """A rejection reason and the condition that triggers it."""

    reason: str
    applies: Column


def first_rejection_reason(rules: Sequence[ValidationRule]) -> Column:
    """Return the rejection reason of the first matching rule, or null if none matches."""
    reasons = [F.when(rule.applies, rule.reason) for rule in rules]
    return F.coalesce(*reasons, F.lit(None).cast("string"))
