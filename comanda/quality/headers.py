"""Validation of CSV headers against a feed's expected columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comanda.functions.csv_text import split_csv_line, split_lines
from comanda.operators.columns import with_columns_evaluated_once
from comanda.tables import FEEDS


def parse_header_names(line: Column) -> Column:
    """Parse a header into lowercase, untrimmed names; empty if it is null or has invalid quoting."""
    return F.coalesce(split_csv_line(F.lower(line)), F.array().cast("array<string>"))


def find_duplicate_names(names: Column) -> Column:
    """Return the column names that appear more than once in a header."""
    return F.filter(names, lambda name, index: F.array_position(names, name) <= index)


def is_loadable(names: Column, expected: Column) -> Column:
    """Check whether a header contains every expected column exactly once."""
    non_duplicate_names = F.array_except(names, find_duplicate_names(names))
    return F.array_size(F.array_except(expected, non_duplicate_names)) == 0


def audit_headers(files: DataFrame) -> DataFrame:
    """Report missing, extra and duplicate header columns for each sales or inventory file.

    `files` must have `file_name` and `file_text` columns.
    """
    expected = F.coalesce(
        *[
            F.when(F.col("file_name").startswith(f.archive_prefix), F.lit(f.columns))
            for f in FEEDS
        ]
    )
    file_lines = with_columns_evaluated_once(
        files.filter(expected.isNotNull()), lines=split_lines(F.col("file_text"))
    )
    names = F.col("names")

    def format_names(values: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(values)), ",")

    return with_columns_evaluated_once(
        file_lines, names=parse_header_names(F.get("lines", 0))
    ).select(
        "file_name",
        format_names(F.array_except(expected, names)).alias("missing_columns"),
        format_names(F.array_except(names, expected)).alias("extra_columns"),
        format_names(find_duplicate_names(names)).alias("repeated_columns"),
        F.greatest(F.array_size("lines") - 1, F.lit(0))
        .cast("bigint")
        .alias("data_lines"),
        is_loadable(names, expected).alias("loadable"),
    )
