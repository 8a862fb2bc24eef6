"""Strict decoding of message payloads and typed access to JSON fields.

A payload is valid when its bytes are UTF-8 and the text holds exactly one JSON value under
RFC 8259. Spark's JSON-to-variant parser already refuses NaN, Infinity, single quotes, trailing
commas, leading zeros, raw control characters and a byte-order mark, but it stops after the
first value and ignores what follows. Wrapping the text as ``[s]`` and as ``{"v":s}`` closes that
gap: both wrappers parse only when ``s`` is one value. Text such as ``1,2`` passes the array but
not the object; ``{"a":1}}`` or ``{"a":1},"b":2`` pass the object but not the array.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def payload_text(value: Column) -> Column:
    """The payload as a string, or null when the bytes are not valid UTF-8."""
    return F.try_validate_utf8(value.cast("string"))


def wrapped_value(text: Column) -> Column:
    """The parsed ``{"v": text}`` object, or null when it does not parse."""
    return F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))


def is_listed_value(text: Column) -> Column:
    """True when ``[text]`` parses. ``text`` is exactly one strict JSON value when :func:`wrapped_value` has a value too."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).isNotNull()


def top_level_kind(text: Column) -> Column:
    """Kind of an already validated JSON text, from its first non-blank character."""
    first = F.regexp_extract(text, r"^[ \t\n\r]*(.)", 1)
    return (
        F.when(first == "{", F.lit("object"))
        .when(first == "[", F.lit("array"))
        .when(first == '"', F.lit("string"))
        .when(first.isin("t", "f"), F.lit("boolean"))
        .when(first == "n", F.lit("null"))
        .otherwise(F.lit("number"))
    )


def _at(v: Column, path: str) -> Column:
    return F.variant_get(v, path, "variant")


def json_string(v: Column, path: str = "$") -> Column:
    """The string at ``path``; null when absent or of another JSON kind."""
    x = _at(v, path)
    return F.when(F.schema_of_variant(x) == "STRING", F.variant_get(x, "$", "string"))


def json_bigint(v: Column, path: str = "$") -> Column:
    """The integer at ``path``; null when absent, beyond 64 bits or another number (``1.0`` included).

    The parser stores every integer of 64 bits as an integral type, all other numbers as
    decimals or doubles.
    """
    x = _at(v, path)
    return F.when(F.schema_of_variant(x).isin(*INTEGER_TYPES), F.variant_get(x, "$", "bigint"))


def json_boolean(v: Column, path: str = "$") -> Column:
    """The boolean at ``path``; null when absent or of another kind (``"maybe"`` included)."""
    x = _at(v, path)
    return F.when(F.schema_of_variant(x) == "BOOLEAN", F.variant_get(x, "$", "boolean"))


def json_object(v: Column, path: str = "$") -> Column:
    """The variant at ``path`` when it is a JSON object, else null."""
    x = _at(v, path)
    return F.when(F.schema_of_variant(x).startswith("OBJECT"), x)


def json_references(v: Column, path: str = "$.referenced_tweets") -> Column:
    """``array<struct<type, id>>`` from an array of objects; null when not an array.

    Elements that are not objects, and fields of another kind, read as nulls.
    """
    items = F.try_variant_get(v, path, "array<variant>")
    return F.transform(
        items,
        lambda e: F.struct(json_string(e, "$.type").alias("type"), json_string(e, "$.id").alias("id")),
    )
