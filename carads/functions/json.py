"""Typed reads of JSON leaves held as Spark VARIANT values.

Payload fields are loose: an id may be a number, a string or missing, a flag may be
a boolean or the text ``"true"``, a price may be ``{}``. Parsing leaves as VARIANT
keeps the JSON type, so the rules below can tell the number 0 from the string "0"
and a JSON boolean from text, all inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGRAL = ["BIGINT", "INT", "SMALLINT", "TINYINT"]


def jtype(v: Column) -> Column:
    """JSON type name of a scalar leaf (``BIGINT``, ``STRING``, ``BOOLEAN``, ``VOID`` for null, ...)."""
    return F.schema_of_variant(v)


def absent(v: Column) -> Column:
    """True when the leaf is missing or JSON null."""
    return v.isNull() | F.is_variant_null(v)


def get(v: Column, path: str) -> Column:
    """The value at ``path`` as VARIANT, NULL when the path does not exist."""
    return F.try_variant_get(v, path, "variant")


def text(v: Column) -> Column:
    """Strings unchanged, numbers as decimal text, NULL for null or missing."""
    return F.when(~absent(v), F.try_variant_get(v, "$", "string"))


def boolean(v: Column) -> Column:
    """The value when it is a JSON boolean, else NULL (the text "true" is not a boolean)."""
    return F.when(jtype(v) == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))


def integer(v: Column) -> Column:
    """The value when it is a JSON integer that fits a bigint, else NULL."""
    return F.when(jtype(v).isin(_INTEGRAL), F.try_variant_get(v, "$", "bigint"))


def number(v: Column) -> Column:
    """The value as a double when it is any JSON number, else NULL."""
    t = jtype(v)
    return F.when(t.isin(_INTEGRAL) | t.isin("DOUBLE", "FLOAT") | t.startswith("DECIMAL"),
                  F.try_variant_get(v, "$", "double"))


def array(v: Column) -> Column:
    """The value as ``array<variant>`` when it is a JSON array, else NULL."""
    return F.try_variant_get(v, "$", "array<variant>")


def array_or_empty(v: Column) -> Column:
    """The value as ``array<variant>``; anything that is not an array counts as empty."""
    return F.coalesce(array(v), F.array().cast("array<variant>"))


def as_struct(v: Column, ddl: str) -> Column:
    """Cast a JSON object to a struct of the given fields; NULL when ``v`` is not an object.

    Fields missing from the object are SQL NULL, fields holding JSON null are variant nulls.
    """
    return F.try_variant_get(v, "$", ddl)


def falsy(v: Column) -> Column:
    """Python-style falsiness: null, missing, false, numeric zero, "", [] or {}."""
    t = jtype(v)
    numeric_zero = (t.isin(_INTEGRAL) | t.isin("DOUBLE", "FLOAT") | t.startswith("DECIMAL")) & (
        F.try_variant_get(v, "$", "double") == 0
    )
    return (
        absent(v)
        | ((t == "BOOLEAN") & ~F.try_variant_get(v, "$", "boolean"))
        | numeric_zero
        | ((t == "STRING") & (F.try_variant_get(v, "$", "string") == ""))
        | (t == "OBJECT<>")
        | (t.startswith("ARRAY") & (F.array_size(array(v)) == 0))
    )


def truthy(v: Column) -> Column:
    """Negation of :func:`falsy`, never NULL."""
    return ~falsy(v)


def first_truthy_text(*candidates: Column) -> Column:
    """Text of the first candidate that is not falsy, else the empty string."""
    expr = F.lit("")
    for c in reversed(candidates):
        expr = F.when(truthy(c), F.coalesce(text(c), F.to_json(c))).otherwise(expr)
    return expr
