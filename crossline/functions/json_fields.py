"""Typed field extraction from company-information JSON payloads.

Payloads are parsed once into Spark's VARIANT type, so each field is read with
its JSON type known: a string field must be a JSON string, a capitalisation a
JSON number with an integral value that fits a long, a price any JSON number.
Parsing and extraction are built-in expressions that run inside whole-stage
code generation; no row reaches Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMERIC_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")
_LONG_MIN = -(2 ** 63)
_LONG_MAX = 2 ** 63 - 1


def parse_closed(payload: Column) -> Column:
    """VARIANT of an array that holds the payload and a closing mark, or null.

    The parser alone stops after the first value.  In an array, text that goes
    on behind the payload's value breaks the array or adds elements to it.
    """
    return F.try_parse_json(F.concat(F.lit("["), payload, F.lit(',"end"]')))


def single_value(parsed: Column) -> Column:
    """The payload's value, or null when its text is not a single JSON value."""
    single = F.try_variant_get(parsed, "$[1]", "string").eqNullSafe("end") & F.try_variant_get(parsed, "$[2]", "variant").isNull()
    return F.when(single, F.try_variant_get(parsed, "$[0]", "variant"))


def variant_kind(v: Column) -> Column:
    """Type name of a VARIANT value, e.g. ``OBJECT<...>``, ``STRING``, ``BIGINT``."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    return variant_kind(v).startswith("OBJECT")


def _field(v: Column, key: str) -> Column:
    return F.try_variant_get(v, f"$.{key}", "variant")


def _is_number(kind: Column) -> Column:
    return kind.isin(*_NUMERIC_TYPES) | kind.startswith("DECIMAL")


def string_field(v: Column, key: str) -> Column:
    """Value of ``key`` when it is a JSON string, else null; text kept as is."""
    f = _field(v, key)
    return F.when(variant_kind(f) == "STRING", F.try_variant_get(f, "$", "string"))


def double_field(v: Column, key: str) -> Column:
    """Value of ``key`` when it is a JSON number, as a double, else null."""
    f = _field(v, key)
    return F.when(_is_number(variant_kind(f)), F.try_variant_get(f, "$", "double"))


def long_field(v: Column, key: str) -> Column:
    """Value of ``key`` when it is an integral JSON number within the long range."""
    f = _field(v, key)
    exact = F.try_variant_get(f, "$", "decimal(38,18)")
    integral = exact == F.floor(exact)
    in_range = (exact >= F.lit(_LONG_MIN)) & (exact <= F.lit(_LONG_MAX))
    return F.when(_is_number(variant_kind(f)) & integral & in_range, exact.cast("long"))
