"""Decoding of flat JSON message bodies with built-in Spark expressions.

A message body is accepted when, after bare ``NaN`` tokens are read as JSON
``null``, it is exactly one JSON object. The body is parsed once into a
VARIANT; every field is then a cheap binary lookup in that value.

The body is parsed wrapped as ``[<body>,"<end marker>"]``: Spark's parser stops
after the first complete value, so trailing text after the object becomes a parse
error, a second value (``{..},{..}``) shifts the end marker out of ``$[1]``, and
text that closes the array early (``{..}]x``) leaves no end marker at all.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Text up to the next NaN outside a string; each match starts where the last one ended, so strings are passed whole.
NAN_TOKEN_PATTERN = r'(?s)(\G(?:[^"N]++|"(?:[^"\\]++|\\.)*+"|N(?!aN\b))*+)NaN\b'

# Keys that a VARIANT path can hold as they are; others are looked up in a map.
PLAIN_KEY = re.compile(r"\w(?:[\w -]*\w)?", re.ASCII)

# Marker appended after the body; a body is one value only if the marker is element 1.
END_MARKER = "\u241Eend-of-message\u241E"

# Reasons a message cannot become a record.
REASON_NULL = "null"
REASON_NOT_JSON = "not_json"
REASON_NOT_OBJECT = "not_object"


def keep_last_of_repeated_keys(spark: SparkSession) -> None:
    """Let objects that repeat a key parse, with the key's last value; Spark takes this from the session."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def clean_nan_tokens(text: Column) -> Column:
    """Rewrite bare NaN tokens (outside strings) as JSON null."""
    return F.when(F.instr(text, "NaN") > 0,
                  F.regexp_replace(text, NAN_TOKEN_PATTERN, "$1null")).otherwise(text)


def parse_wrapped(text: Column) -> Column:
    """VARIANT array holding the parsed body and the end marker, or null when it is not valid JSON."""
    return F.try_parse_json(clean_nan_tokens(F.concat(F.lit("["), text, F.lit(f',"{END_MARKER}"]'))))


def reject_reason(text: Column, wrapped: Column) -> Column:
    """Why a message is rejected, or null when it is one JSON object."""
    first = F.try_variant_get(wrapped, "$[0]", "variant")
    marker = F.try_variant_get(wrapped, "$[1]", "string")
    third = F.try_variant_get(wrapped, "$[2]", "variant")
    one_value = first.isNotNull() & (marker == F.lit(END_MARKER)) & third.isNull()
    return (F.when(text.isNull(), F.lit(REASON_NULL))
            .when(wrapped.isNull() | ~F.coalesce(one_value, F.lit(False)), F.lit(REASON_NOT_JSON))
            .when(~text.rlike(r"^[ \t\r\n]*\{"), F.lit(REASON_NOT_OBJECT)))


def field_variant(wrapped: Column, key: str, kind: str) -> Column:
    """One top-level key of the wrapped document, read as a Spark type."""
    if PLAIN_KEY.fullmatch(key):
        return F.try_variant_get(wrapped, f"$[0]['{key}']", kind)
    return F.try_variant_get(F.try_variant_get(wrapped, "$[0]", "map<string,variant>")[key], "$", kind)


def field_value(wrapped: Column, key: str, kind: str) -> Column:
    """Typed value of one key.

    Strings come back as sent (escapes decoded); numbers and numeric text
    convert; integer kinds truncate toward zero; anything else is null. NaN
    and absent keys give null.
    """
    if kind == "string":
        return field_variant(wrapped, key, "string")
    if kind == "double":
        v = field_variant(wrapped, key, "double")
        return F.when(~F.isnan(v), v)
    if kind in ("int", "bigint"):
        # decimal(38,18) reads numbers and numeric text exactly; the cast truncates.
        return field_variant(wrapped, key, "decimal(38,18)").try_cast(kind)
    raise ValueError(f"unknown field kind {kind!r}")


def object_keys(text: Column) -> Column:
    """Keys of a JSON object body in the order they are written, each once."""
    return F.array_distinct(F.json_object_keys(clean_nan_tokens(text)))
