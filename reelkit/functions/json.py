"""Strict JSON typing of event payloads.

Events arrive as JSON text.  Their schemas distinguish integers (a number
without a fraction, so ``1.0`` counts but ``"1"``, ``true``, ``null`` and
``1.5`` do not), numbers, strings, booleans and arrays of integers.
``from_json`` cannot make these distinctions (it coerces ``1`` to ``"1"`` and
cannot tell a missing key from null), so payloads are parsed once into a
VARIANT and each field is classified by ``schema_of_variant``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGRAL_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def parse(text: Column) -> Column:
    """VARIANT of ``text``, or null when it is not one valid JSON value.

    The parser ignores what follows a complete value.  The text is therefore
    parsed as an element of an array and as a member of an object: nothing that
    follows a value is allowed in both.
    """
    element = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    member = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return F.when(member.isNotNull(), F.try_variant_get(element, "$[0]", "variant"))


def is_object(doc: Column) -> Column:
    """True when ``doc`` holds a JSON object."""
    return doc.isNotNull() & F.coalesce(F.schema_of_variant(doc).startswith("OBJECT"), F.lit(False))


def field(doc: Column, name: str) -> Column:
    """The VARIANT value of top-level field ``name`` (null when absent)."""
    return F.try_variant_get(doc, f"$.{name}", "variant")


def kind(value: Column) -> Column:
    """Type name of a VARIANT value: BIGINT, DECIMAL(p,s), DOUBLE, STRING, BOOLEAN, VOID, OBJECT..., ARRAY..."""
    return F.schema_of_variant(value)


def _is_number_kind(k: Column) -> Column:
    return (
        k.isin(*_INTEGRAL_TYPES)
        | k.startswith("DECIMAL")
        | k.isin("DOUBLE", "FLOAT")
    )


def is_number(value: Column) -> Column:
    """True for a JSON number (booleans and text are not numbers)."""
    return value.isNotNull() & F.coalesce(_is_number_kind(kind(value)), F.lit(False))


def is_integer(value: Column) -> Column:
    """True for a JSON number without fraction that fits a 64-bit integer."""
    d = F.try_variant_get(value, "$", "double")
    whole = F.coalesce(d == F.floor(d), F.lit(False))
    fits = F.try_variant_get(value, "$", "bigint").isNotNull()
    return is_number(value) & whole & fits


def as_long(value: Column) -> Column:
    """The value as bigint when it is a JSON integer, else null."""
    return F.when(is_integer(value), F.try_variant_get(value, "$", "bigint"))


def as_double(value: Column) -> Column:
    """The value as double when it is a JSON number, else null."""
    return F.when(is_number(value), F.try_variant_get(value, "$", "double"))


def is_string(value: Column) -> Column:
    return value.isNotNull() & F.coalesce(kind(value) == "STRING", F.lit(False))


def as_string(value: Column) -> Column:
    """The value when it is a JSON string, else null."""
    return F.when(is_string(value), F.try_variant_get(value, "$", "string"))


def is_boolean(value: Column) -> Column:
    return value.isNotNull() & F.coalesce(kind(value) == "BOOLEAN", F.lit(False))


def as_boolean(value: Column) -> Column:
    return F.when(is_boolean(value), F.try_variant_get(value, "$", "boolean"))


def is_integer_array(value: Column) -> Column:
    """True for a JSON array whose every element is an integer (an empty array passes)."""
    items = F.try_variant_get(value, "$", "array<variant>")
    return (
        value.isNotNull()
        & F.coalesce(kind(value).startswith("ARRAY"), F.lit(False))
        & F.coalesce(F.forall(items, lambda x: is_integer(x)), F.lit(False))
    )


def as_long_array(value: Column) -> Column:
    """The array as array<bigint> when every element is an integer, else null."""
    items = F.try_variant_get(value, "$", "array<variant>")
    return F.when(is_integer_array(value), F.transform(items, lambda x: F.try_variant_get(x, "$", "bigint")))


def longs_in(value: Column) -> Column:
    """The integers of a JSON array in their order, without its other elements; null for other values."""
    items = F.when(kind(value).startswith("ARRAY"), F.try_variant_get(value, "$", "array<variant>"))
    return F.transform(F.filter(items, is_integer), lambda x: F.try_variant_get(x, "$", "bigint"))


def has(doc: Column, name: str) -> Column:
    """True when the object has key ``name`` (even with a null value)."""
    return field(doc, name).isNotNull()
