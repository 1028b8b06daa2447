"""Typed fields from schemaless JSON text.

The text is parsed once into a ``variant`` (``try_parse_json``: malformed text gives
null instead of failing the job), and each field is read by name with an explicit
JSON-type check, so ``"5"`` and ``5`` stay different.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def parse(text: Column) -> Column:
    return F.try_parse_json(text)


def is_object(v: Column) -> Column:
    """True when the parsed value is a JSON object (false for arrays, scalars, bad text)."""
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def json_type(v: Column, field: str) -> Column:
    """The JSON type of ``field``: ``STRING``, ``BIGINT``, ``DECIMAL(p,s)``, ``DOUBLE``,
    ``BOOLEAN``, ``OBJECT<...>``, ``ARRAY<...>``, ``VOID`` (JSON null), or null when absent."""
    return F.schema_of_variant(F.try_variant_get(v, f"$.{field}", "variant"))


def has_field(v: Column, field: str) -> Column:
    t = json_type(v, field)
    return t.isNotNull() & (t != "VOID")


def string_field(v: Column, field: str) -> Column:
    """The field when it is a JSON string, else null."""
    return F.when(json_type(v, field) == "STRING", F.try_variant_get(v, f"$.{field}", "string"))


def is_integer(v: Column, field: str) -> Column:
    return F.coalesce(json_type(v, field).isin(*_INTEGER_TYPES), F.lit(False))


def is_number(v: Column, field: str) -> Column:
    t = json_type(v, field)
    return F.coalesce(t.isin(*_INTEGER_TYPES) | (t == "DOUBLE") | (t == "FLOAT") | t.startswith("DECIMAL"),
                      F.lit(False))


def integer_field(v: Column, field: str, type_: str = "bigint") -> Column:
    """The field when it is a JSON integer that fits ``type_``, else null."""
    return F.when(is_integer(v, field), F.try_variant_get(v, f"$.{field}", type_))


def number_field(v: Column, field: str) -> Column:
    """The field as a double when it is a JSON number, else null."""
    return F.when(is_number(v, field), F.try_variant_get(v, f"$.{field}", "double"))


def lenient_integer_field(v: Column, field: str, type_: str = "int") -> Column:
    """A JSON integer, or a JSON string holding only an integer; anything else is null."""
    s = string_field(v, field)
    from_string = F.when(s.rlike(r"^-?[0-9]+$"), s.try_cast(type_))
    return F.coalesce(integer_field(v, field, type_), from_string)
