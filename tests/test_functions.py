"""Test column expressions against fixed cases and Python's standard library parsers."""

from __future__ import annotations

import csv
import io
import json
import random
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from comanda.functions import cells
from comanda.functions.csv_text import split_csv_line, split_lines
from comanda.functions.dates import utc_date, utc_hour
from comanda.functions.json_text import (
    format_iso_timestamp,
    parse_json_array,
    parse_json_object,
    drop_json_field,
)
from comanda.functions.money import to_cents, mean_amount
from comanda.functions.names import normalize_name
from comanda.session import session_settings
from comanda.tables import Table
from tests.support import create_df, collect_rows

fast_hypothesis_settings = settings(
    max_examples=12, deadline=None, database=None, derandomize=True
)


def evaluate(spark, expression, values, data_type="string") -> list:
    df = create_df(
        spark, Table("values", {"value": data_type}), [(value,) for value in values]
    )
    return [row[0] for row in collect_rows(df.select(expression))]


def utc_datetime(*fields) -> datetime:
    return datetime(*fields, tzinfo=UTC)


PARSEABLE_VALUES = {
    "date": {"2026-03-01": date(2026, 3, 1), " 2024-02-29  ": date(2024, 2, 29)},
    "bigint": {" 5": 5, "+3": 3, "007": 7, "-0": 0, "-9223372036854775808": -(2**63)},
    "double": {"90": 90.0, " -1.5 ": -1.5, "+.5": 0.5, "7.": 7.0, "4.65E+01": 46.5},
    "timestamp": {
        "2026-03-08T02:30:00": utc_datetime(2026, 3, 8, 2, 30),
        "2026-03-01T10:00:00.25Z": utc_datetime(2026, 3, 1, 10, 0, 0, 250_000),
        "2026-03-01T23:00:00.1234567-05:00": utc_datetime(2026, 3, 2, 4, 0, 0, 123_456),
    },
}
UNPARSEABLE_VALUES = {
    "date": [
        "2026-02-29",
        "2026-3-1",
        "2026-03",
        "01/03/2026",
        "2026-03-01\n",
        "0000-01-01",
    ],
    "bigint": ["3.0", "1e2", "1_000", "٣", "+", "5\t", "9223372036854775808"],
    "double": [
        "NaN",
        "inf",
        "Infinity",
        "1,5",
        "2_000",
        "7d",
        "1f",
        "0x1p3",
        "1e400",
        ".",
        "1e",
    ],
    "timestamp": [
        "2026-03-01",
        "2026-03-01 10:00:00",
        "2026-03-01T10:00",
        "2026-03-01T24:00:00",
    ],
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("kind", PARSEABLE_VALUES)
def test_parse_as_enforces_strict_formats(spark, kind, ansi):
    expected = PARSEABLE_VALUES[kind] | dict.fromkeys(
        [*UNPARSEABLE_VALUES[kind], None, "", " ", "word"]
    )
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        parsed = evaluate(spark, cells.parse_as(F.col("value"), kind), expected)
    assert dict(zip(expected, parsed)) == expected


def test_is_blank_matches_null_empty_and_whitespace(spark):
    texts = [None, "", " \t\r\n", "  ", " a ", "0"]
    assert (
        evaluate(spark, cells.is_blank(F.col("value")), texts)
        == [True] * 4 + [False] * 2
    )


def test_to_cents_matches_decimal_half_up_rounding(spark):
    rng = random.Random(1)
    amounts = [1.005, 2.675, -0.125, 0.004, 1e-300, 1e13 + 0.125]
    amounts += [
        rng.randrange(-(10**9), 10**9) / 10 ** rng.randrange(5) for _ in range(3000)
    ]
    expected = [(Decimal(repr(a)) * 100).quantize(1, ROUND_HALF_UP) for a in amounts]
    assert evaluate(spark, to_cents("value"), amounts, "double") == expected


def test_to_cents_handles_null_and_extreme_amounts(spark):
    amounts = [None, float("nan"), float("inf"), float("-inf"), 1e300]
    assert evaluate(spark, to_cents("value"), amounts, "double") == [
        *[None] * 4,
        pytest.approx(1e302),
    ]


def test_mean_amount_rounds_half_away_from_zero(spark):
    totals = [201.0, -201.0, 1.0, 0.0, None]
    means = evaluate(spark, mean_amount("value", "2"), totals, "double")
    assert means == [1.01, -1.01, 0.01, 0, None]
    assert evaluate(spark, mean_amount("value", "0"), [5.0], "double") == [None]


def test_timestamp_functions_use_utc(spark):
    timestamps = [utc_datetime(2026, 3, 2), utc_datetime(2026, 11, 1, 5, 30)]
    timestamps.append(utc_datetime(1969, 12, 31, 23, 59, 59, 5))
    assert evaluate(spark, utc_date("value"), timestamps, "timestamp") == [
        ts.date() for ts in timestamps
    ]
    assert evaluate(spark, utc_hour("value"), timestamps, "timestamp") == [0, 5, 23]
    formatted = evaluate(
        spark, format_iso_timestamp(F.col("value")), timestamps, "timestamp"
    )
    assert formatted == [ts.isoformat(timespec="microseconds") for ts in timestamps]


def test_parse_json_object_matches_python_parser(spark):
    def parse_keys(text):
        try:
            value = json.loads(text)
        except ValueError:
            return None
        return sorted(value) if isinstance(value, dict) else None

    # Synthetic corruption: replace, insert or delete one character of a valid payload.
    valid_json = '{"a": 10, "b": null, "c": {"d": [1.5, "}"]}, "e": "x\\"y"}'
    texts = [
        valid_json[:pos] + character + valid_json[pos + num_removed :]
        for pos in range(len(valid_json) + 1)
        for num_removed in (0, 1)
        for character in ["", *"{}[],:\"'\\0 \nx"]
    ]
    keys_col = F.sort_array(F.map_keys(parse_json_object(F.col("value"))))
    assert dict(zip(texts, evaluate(spark, keys_col, texts))) == {
        t: parse_keys(t) for t in texts
    }


def test_parse_json_object_distinguishes_null_from_missing_fields(spark):
    text = '{"a": null, "b": "7", "c": 3.0, "d": [1]}'
    [fields] = evaluate(spark, parse_json_object(F.col("value")), [text])
    assert dict(fields) == {"a": None, "b": "7", "c": "3.0", "d": "[1]"}


def test_json_parsers_reject_sentinel_injection(spark):
    # Synthetic injection attempts: each closes the parser's wrapper early with a guessed sentinel.
    sentinels = [
        "end-of-text",
        "#",
        sha256(b'{"a":1}').hexdigest(),
        sha256(b"[1]").hexdigest(),
    ]
    objects = [f'{{"a":1}},{{"{sentinel}":1}}] junk' for sentinel in sentinels]
    assert not any(evaluate(spark, parse_json_object(F.col("value")), objects))
    arrays = [f'[1],["{sentinel}"]' for sentinel in sentinels]
    assert not any(evaluate(spark, parse_json_array(F.col("value")), arrays))


def test_drop_json_field_preserves_other_fields_verbatim(spark):
    retained = [
        '"n": {"a":1,"a":2}',
        '"e":1e400',
        f'"i":{"9" * 43}',
        '"s":"😀,\\"x\\":}[\\\\"',
    ]
    retained += ['\n"deep" : [{"x":1}, ",", {"y":{"x":[]}}]', '"X":null']
    dropped = ['"x":1', ' "\\u0078" : {"x":[1,{"k":"}"}],"z":2} ', '"x":"a,b"']
    cases = [
        [*retained[:pos], field, *retained[pos:]]
        for pos in range(7)
        for field in dropped
    ]
    cases += [retained, [*dropped, *retained, *dropped]]
    texts = [f" {{{','.join(fields)}}}\r\n" for fields in cases]
    expected = f"{{{','.join(retained)}}}"
    assert evaluate(spark, drop_json_field(F.col("value"), "x"), texts) == [
        expected
    ] * len(texts)
    assert all(
        json.loads(text) | {"x": 0} == json.loads(expected) | {"x": 0} for text in texts
    )


def test_parse_json_array_does_not_treat_strings_as_objects(spark):
    texts = ['[{"a":"\\""}, "{\\"a\\":1}", 7, null]', '{"a":1}', "[1] [2]", "[1", "[]"]
    expected = [['{"a":"\\""}', None, "7", None], None, None, None, []]
    assert evaluate(spark, parse_json_array(F.col("value")), texts) == expected


@fast_hypothesis_settings
@given(st.lists(st.lists(st.text('ab ,"\\é'), min_size=1), min_size=20))
def test_split_csv_line_round_trips_csv_writer_output(spark, rows):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    assert (
        evaluate(spark, split_csv_line(F.col("value")), buffer.getvalue().splitlines())
        == rows
    )


def test_split_csv_line_returns_null_for_malformed_quoting(spark):
    lines = ['a,"b', '"a"b,c', 'a"b,c', ' "a"']
    assert evaluate(spark, split_csv_line(F.col("value")), lines) == [None] * 4


def test_split_csv_line_handles_very_long_lines(spark):
    row = ['x"' * 100_000, *["y"] * 50_000]
    line = ",".join('"' + cell.replace('"', '""') + '"' for cell in row)
    assert evaluate(spark, split_csv_line(F.col("value")), [line]) == [row]


def test_split_lines_splits_on_lf_and_crlf(spark):
    texts = ["﻿a\r\n\nb\rc\n", ""]
    assert evaluate(spark, split_lines(F.col("value")), texts) == [["a", "b\rc"], []]


def test_normalize_name_ignores_case_accents_and_spacing(spark):
    names = ["  PEÑÓN \t Alto ", "peñón alto", "", None]
    normalized = evaluate(spark, normalize_name(F.col("value")), names)
    assert normalized == ["penon alto", "penon alto", "", None]
