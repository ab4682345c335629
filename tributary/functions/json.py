"""Typed access to JSON change envelopes.

Envelopes are parsed once into Spark's VARIANT type.  VARIANT keeps JSON
numbers exact (integers as integers, decimals as decimals), so casting a
decimal such as ``30000123.0`` or ``-12.9`` to an integer truncates toward zero
and an out-of-range number gives NULL, without a detour through ``double``.
Only JSON numbers count as numbers: a JSON string ``"12"`` is not one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Variant scalar types that hold a JSON number, by their first three letters, which no other type shares.
_NUMBER_TYPES = [name[:3] for name in ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE", "DECIMAL")]


def value_text(value: Column) -> Column:
    """Broker value bytes as text (no validation)."""
    return value.cast("string")


#: Follows the value in an array, to show that the parser has read all of the text.
_END = "\u2403 end of value"


def parse_json_text(text: Column) -> Column:
    """Parse JSON text into a VARIANT; NULL when the text is not one JSON value.

    The parser stops after the first value, so the text is parsed as the first
    of two array elements: text behind the value puts the second one out of place.
    Repeated names in an object need ``spark.sql.variant.allowDuplicateKeys``.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))


def is_sole(pair: Column) -> Column:
    """True when the value that ``parse_json_text`` has read was all of the text."""
    return (F.try_variant_get(pair, "$[1]", "string") == _END) & F.try_variant_get(pair, "$[2]", "variant").isNull()


def sole_value(pair: Column) -> Column:
    """The value that ``parse_json_text`` has read; NULL if other text came with it."""
    return F.when(is_sole(pair), F.try_variant_get(pair, "$[0]", "variant"))


def sole_value_fields(pair: Column, key: str, names: list[str]) -> Column:
    """The named fields of the object under ``key`` in the value that ``parse_json_text`` has read.

    A struct of VARIANTs in the order of ``names``, taken from the text's parse in
    one pass; NULL if there is no such object or other text came with the value.
    """
    fields = ", ".join(f"`{name.replace('`', '``')}`: variant" for name in names)
    return F.when(is_sole(pair), F.try_variant_get(pair, json_path(key).replace("$", "$[0]", 1), f"struct<{fields}>"))


def is_json_object_text(text: Column, parsed: Column) -> Column:
    """True when ``text`` is valid UTF-8 whose JSON value is an object."""
    return (F.coalesce(F.is_valid_utf8(text), F.lit(False))
            & parsed.isNotNull()
            & F.coalesce(text.rlike(r"^[ \t\r\n]*\{"), F.lit(False)))


def get(v: Column, path: str) -> Column:
    """The sub-value at ``path``; SQL NULL when absent."""
    return F.try_variant_get(v, path, "variant")


def is_present(x: Column) -> Column:
    """Present and not JSON null."""
    return x.isNotNull() & ~F.is_variant_null(x)


def is_object(x: Column) -> Column:
    """A JSON object (possibly empty); reads none of its values, however large it is."""
    return F.try_variant_get(x, "$", "struct<>").isNotNull()


def is_number(x: Column) -> Column:
    return F.coalesce(F.substring(F.schema_of_variant(x), 1, 3).isin(_NUMBER_TYPES), F.lit(False))


def as_number(x: Column, spark_type: str) -> Column:
    """A JSON number cast to ``spark_type`` (integers truncate toward zero);
    NULL when absent, null, not a number or out of range."""
    return F.when(is_number(x), F.try_variant_get(x, "$", spark_type))


def as_text(x: Column) -> Column:
    """A JSON string unchanged; other scalars as their JSON text; NULL for null."""
    return F.try_variant_get(x, "$", "string")


def typed(x: Column, spark_type: str) -> Column:
    """Type a JSON value by the column type used in the tables."""
    if spark_type == "string":
        return as_text(x)
    return as_number(x, spark_type)


def number_fits(x: Column, spark_type: str) -> Column:
    """False when ``x`` is present and non-null but not a number of the type."""
    return ~is_present(x) | as_number(x, spark_type).isNotNull()


def first_present(values: list[Column]) -> Column:
    """The first of ``values`` that is present and not null."""
    if len(values) == 1:
        return values[0]
    expr = None
    for val in reversed(values):
        expr = val if expr is None else F.when(is_present(val), val).otherwise(expr)
    return expr


def json_path(*keys: str) -> str:
    """A variant path for nested object keys, quoting keys that need it."""
    parts = ["$"]
    for k in keys:
        if k.isidentifier():
            parts.append("." + k)
        else:
            parts.append("['" + k.replace("'", "\\'") + "']")
    return "".join(parts)
