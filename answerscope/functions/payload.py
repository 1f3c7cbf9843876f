"""Typed access to JSON message payloads.

Payloads are parsed once into a ``VARIANT`` with ``try_parse_json``, which
rejects single quotes and cut-short text. A payload counts as a JSON object
only when it parses to one object and nothing else stands behind it
(``try_parse_json`` alone would ignore trailing text).

Field readers follow JSON types, not Spark casts: an *integer* is a JSON
number without fraction or exponent, so ``3`` qualifies while ``3.0`` and
``"3"`` do not; ids additionally accept a string of digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = "BIGINT"
_STRING = "STRING"
_JSON_NULL = "VOID"


def _path(key: str) -> str:
    return f"$.{key}"


def _objects(payload: Column | str) -> Column:
    """An array with the one VARIANT of a payload, null unless it is a JSON object."""
    p = F.col(payload) if isinstance(payload, str) else payload
    # As the only element of an array: text behind the object then fails to parse or counts as another one.
    parsed = F.array(F.try_parse_json(F.concat(F.lit("["), p, F.lit("]"))))
    whole = p.rlike("^[ \\t\\n\\r]*[{]") & p.rlike("[}][ \\t\\n\\r]*$")

    def object_in(v: Column) -> Column:
        first = F.try_variant_get(v, "$[0]", "variant")
        alone = F.try_variant_get(v, "$[1]", "variant").isNull()
        return F.when(whole & alone & F.schema_of_variant(first).startswith("OBJECT"), first)
    return F.transform(parsed, object_in)


def parse(payload: Column | str) -> Column:
    """VARIANT of a payload that is a JSON object, else SQL null."""
    return F.get(_objects(payload), F.lit(0))


def parsed(payload: Column | str) -> Column:
    """The same as a column of a ``select``, parsed once for each row.

    Filters on fields of the payload would make Spark copy ``parse`` into
    every condition. It doesn't copy what a generator gives, so this is one.
    """
    return F.explode(_objects(payload))


def field(v: Column, key: str) -> Column:
    """The raw VARIANT value of ``key``; SQL null when the key is absent."""
    return F.try_variant_get(v, _path(key), "variant")


def has_key(v: Column, key: str) -> Column:
    """The key is present (its value may be JSON null)."""
    return field(v, key).isNotNull()


def json_type(v: Column, key: str) -> Column:
    """Type name of the value: BIGINT, STRING, DOUBLE, DECIMAL(p,s), VOID (null), ..."""
    return F.schema_of_variant(field(v, key))


def is_present(v: Column, key: str) -> Column:
    """The key is present and its value is not JSON null."""
    return has_key(v, key) & (json_type(v, key) != _JSON_NULL)


def json_string(v: Column, key: str) -> Column:
    """The value when it is a JSON string, else null."""
    return F.when(json_type(v, key) == _STRING, F.try_variant_get(v, _path(key), "string"))


def json_int(v: Column, key: str, sql_type: str = "int") -> Column:
    """The value when it is a JSON integer that fits ``sql_type``, else null."""
    return F.when(json_type(v, key) == _INTEGER, F.try_variant_get(v, _path(key), sql_type))


def json_number(v: Column, key: str) -> Column:
    """The value as a double when it is any JSON number, else null."""
    t = json_type(v, key)
    numeric = (t == _INTEGER) | (t == "DOUBLE") | (t == "FLOAT") | t.startswith("DECIMAL")
    return F.when(numeric, F.try_variant_get(v, _path(key), "double"))


def json_id(v: Column, key: str = "id") -> Column:
    """A question id: a JSON integer, or a JSON string of ASCII digits."""
    text = json_string(v, key)
    from_text = F.when(text.rlike("^[0-9]+$"), text.try_cast("bigint"))
    return F.coalesce(json_int(v, key, "bigint"), from_text)


def int_or(v: Column, key: str, default: int) -> Column:
    """Integer value, ``default`` when missing, null or not an integer."""
    return F.coalesce(json_int(v, key), F.lit(default))


def string_or(v: Column, key: str, default: str) -> Column:
    """String value, ``default`` when missing, null or not a string."""
    return F.coalesce(json_string(v, key), F.lit(default))
