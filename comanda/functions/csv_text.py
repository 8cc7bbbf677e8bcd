"""Parsing of CSV text whose schema is unknown until its header has been read."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from comanda.functions.cells import is_full_match

_CELL = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def split_lines(text: Column) -> Column:
    """Split text on LF or CRLF, dropping empty lines and any leading byte-order mark."""
    lines = F.split(F.regexp_replace(text, r"\A\x{FEFF}", ""), r"\r?\n")
    return F.array_remove(lines, "")


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into cells; null if its quoting is malformed."""
    raw_cells = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_CELL})"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        is_full_match(line, f"{_CELL}(?:,{_CELL})*+"), F.transform(raw_cells, _unquote)
    )


def _unquote(cell: Column) -> Column:
    inner = F.substr(cell, F.lit(2), F.length(cell) - 2)
    return F.when(
        cell.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(cell)
