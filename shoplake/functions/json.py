"""Reading open-ended JSON payloads through Spark's VARIANT type.

A landed body is parsed once per row (``try_parse_json``); fields are then read
by path with ``try_variant_get``.  Paths match key names exactly, so payloads
that carry both ``Operating_system`` and ``operating_system`` stay distinct.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON white space before the first token of a document.
_JSON_SPACE = " \t\n\r"
_INTEGER_TEXT = r"^[+-]?[0-9]+$"
_PADDED_INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"
_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
# Path of a text's own value in what ``parse_enclosed`` gives.
ENCLOSED = "$[0]"


def parse_enclosed(body: Column) -> Column:
    """VARIANT of an array that holds a JSON text's value and a 0; see ``only_value``.

    Spark's parser stops after the first value of a text.  Inside an array, what follows the
    value breaks the array or changes its length.
    """
    return F.try_parse_json(F.concat(F.lit("["), body, F.lit(",0]")))


def is_alone(enclosed: Column) -> Column:
    """True when the text held one JSON value and nothing else."""
    return F.try_variant_get(enclosed, "$[1]", "string").eqNullSafe("0") & F.try_variant_get(enclosed, "$[2]", "variant").isNull()


def only_value(enclosed: Column) -> Column:
    """The value of a text that holds one JSON value and nothing else; NULL for any other text."""
    return F.when(is_alone(enclosed), F.try_variant_get(enclosed, ENCLOSED, "variant"))


def _opens_object(body: Column) -> Column:
    return F.coalesce(F.ltrim(body, F.lit(_JSON_SPACE)).startswith("{"), F.lit(False))


def is_object(body: Column, parsed: Column) -> Column:
    """True when the text is valid JSON whose top value is an object (``{}`` included)."""
    return parsed.isNotNull() & _opens_object(body)


def encloses_object(body: Column, enclosed: Column) -> Column:
    """``is_object`` of a text and its ``parse_enclosed``, without taking the value out, which would copy all of it."""
    return _opens_object(body) & is_alone(enclosed)


def get(v: Column, path: str) -> Column:
    """The VARIANT at ``path``; NULL when missing."""
    return F.try_variant_get(v, path, "variant")


def text(v: Column, path: str = "$") -> Column:
    """JSON strings give their text, other values their compact JSON text, missing or null give NULL."""
    return F.try_variant_get(v, path, "string")


def is_nonempty_object(v: Column, path: str = "$") -> Column:
    """True when the value at ``path`` is an object with a key.  Only its keys are read, as values cast to an empty record are not copied."""
    return F.coalesce(F.size(F.try_variant_get(v, path, "map<string,struct<>>")) > 0, F.lit(False))


def unwrap_data(enclosed: Column, record: str) -> Column:
    """``data`` of an enclosed payload when it is a non-empty object, else the payload itself, read as the type ``record``.

    One cast to a record reads the same values as a look-up by path for each of its fields, but walks the
    payload once, and copies nothing but what the record holds.
    """
    return F.when(is_nonempty_object(enclosed, f"{ENCLOSED}.data"), F.try_variant_get(enclosed, f"{ENCLOSED}.data", record)).otherwise(
        F.try_variant_get(enclosed, ENCLOSED, record))


def data_or_null(enclosed: Column, record: str) -> Column:
    """``data`` of an enclosed payload as the type ``record`` when it is a non-empty object, else NULL."""
    return F.when(is_nonempty_object(enclosed, f"{ENCLOSED}.data"), F.try_variant_get(enclosed, f"{ENCLOSED}.data", record))


def integer_of_text(t: Column) -> Column:
    """The text of a JSON integer, or of a string of an optional sign and digits, as BIGINT; else NULL."""
    return F.when(t.rlike(_INTEGER_TEXT), t.try_cast("bigint"))


def let(value: Column, body) -> Column:
    """``body(v)`` with ``value`` evaluated once and bound to ``v`` (a one-element ``transform``).

    Keeps plans small where an intermediate value is used several times inside an expression
    that cannot be split into separate projections (for example inside an array lambda).
    """
    return F.transform(F.array(value), body).getItem(0)


def integer_from_parts(kind: Column, as_text: Column) -> Column:
    """``coerce_integer`` from a value's variant type name and its text (see below)."""
    numeric = kind.isin(*_INTEGER_TYPES) | kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT")
    return (
        F.when(kind == "STRING", F.when(as_text.rlike(_PADDED_INTEGER_TEXT), F.trim(as_text).try_cast("bigint")))
        .when(numeric, as_text.try_cast("decimal(38,18)").try_cast("bigint"))
    )


def integer_parts(v: Column) -> tuple[Column, Column]:
    """(variant type name, text) of a value: what ``integer_from_parts`` needs."""
    return F.schema_of_variant(v), F.try_variant_get(v, "$", "string")


def coerce_integer(x: Column) -> Column:
    """A JSON integer, a JSON fraction truncated toward zero, or a string of an optional sign
    and digits with surrounding white space, as BIGINT; anything else (and null) gives NULL."""

    def from_struct(r: Column) -> Column:
        return integer_from_parts(r["k"], r["t"])

    def parts(v: Column) -> Column:
        kind, as_text = integer_parts(v)
        return F.struct(kind.alias("k"), as_text.alias("t"))

    return let(x, lambda v: let(parts(v), from_struct))
