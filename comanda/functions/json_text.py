"""Strict JSON parsing that distinguishes missing fields from null values."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_STRING = r'"(?:[^"\\]++|\\.)*+"'
# Matches a key with its leading delimiter and colon, a string, non-structural text, or a delimiter.
_TOKEN = rf'[{{,]\s*+{_STRING}\s*+:|{_STRING}|[^"{{}}\[\],]++|.'


def _parse_strict(
    text: Column, sentinel: str, schema: str, contains: Callable[..., Column]
) -> Column:
    """Parse JSON, returning null if it has trailing content, which `from_json` would ignore.

    The text is parsed as the first element of an array, and is valid only if the second element
    is a sentinel. The sentinel includes the text's own hash, so the input cannot forge it.
    """
    digest = F.sha2(text, 256)
    wrapped = F.concat(
        F.lit("["), text, F.replace(F.lit(f",{sentinel}]"), F.lit("#"), digest)
    )
    parsed = F.from_json(
        F.when(F.is_valid_utf8(text), wrapped), f"array<{schema}>", _STRICT
    )
    return F.get(parsed, F.when(contains(F.get(parsed, 1), digest), 0))


def _parse_strict_array(text: Column) -> Column:
    return _parse_strict(text, '["#"]', "array<string>", F.array_contains)


def parse_json_object(text: Column) -> Column:
    """Parse a JSON object into a map of its top-level fields; null for any other input.

    Strings are unquoted, nulls are preserved, and other values are returned as JSON strings.
    """
    return _parse_strict(text, '{"#":null}', "map<string,string>", F.map_contains_key)


def parse_json_array(text: Column) -> Column:
    """Parse a JSON array into one JSON string per element; null for any other input.

    String elements are unquoted. Any that could then be mistaken for a non-empty object is null.
    """
    elements = _parse_strict_array(text)
    # Masking escape sequences removes the inner quotes from a string, but not from an object.
    masked_elements = _parse_strict_array(
        F.when(text.contains("\\"), F.regexp_replace(text, r"\\.", "_"))
    )
    return F.zip_with(
        elements,
        F.coalesce(masked_elements, elements),
        lambda element, masked: F.when(
            masked.contains('"') | ~element.contains('"'), element
        ),
    )


def drop_json_field(text: Column, field_name: str) -> Column:
    """Remove every occurrence of a top-level field from a well-formed JSON object string.

    Other fields are copied verbatim, since parsing and reserializing could change them.
    """

    def consume_token(state: Column, token: Column) -> Column:
        first_char = F.left(token, F.lit(1))
        position = state["at"]
        span_start = state["since"]
        depth = (
            state["depth"]
            + first_char.isin("{", "[").cast("int")
            - first_char.isin("}", "]").cast("int")
        )
        starts_field = (depth == 1) & first_char.isin("{", ",")
        ends_object = (depth == 0) & (first_char == "}")
        single_key_json = F.concat(F.lit("{"), F.substr(token, F.lit(2)), F.lit("0}"))
        ends_span = ends_object | (
            starts_field
            & F.array_contains(F.json_object_keys(single_key_json), field_name)
        )
        extended_text = F.concat_ws(
            "", state["kept"], F.substr(text, span_start, position - span_start)
        )
        return F.struct(
            (position + F.length(token)).alias("at"),
            depth.alias("depth"),
            F.when(
                ~ends_span, F.coalesce(span_start, F.when(starts_field, position))
            ).alias("since"),
            F.when(ends_span, extended_text).otherwise(state["kept"]).alias("kept"),
        )

    initial_state = F.expr(
        "struct(1 AS at, 0 AS depth, int(NULL) AS since, '' AS kept)"
    )
    retained_text = F.aggregate(
        F.regexp_extract_all(text, F.lit(_TOKEN), 0), initial_state, consume_token
    )["kept"]
    return F.concat(F.lit("{"), F.substr(retained_text, F.lit(2)), F.lit("}"))


def add_json_field(text: Column, field_name: str, value: Column) -> Column:
    """Append a field to a non-empty JSON object string, preserving existing fields verbatim."""
    prefix = F.regexp_replace(text, r"\}\s*\z", ",")
    return F.concat(
        prefix, F.substr(F.to_json(F.struct(value.alias(field_name))), F.lit(2))
    )


def format_iso_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as an ISO 8601 string in UTC with microsecond precision."""
    options = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"}
    return F.to_csv(F.struct(timestamp), options)
