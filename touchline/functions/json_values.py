"""Reading polymorphic JSON statistic values.

Payload values are JSON text whose shape varies by statistic: a bare number,
``{"total": n}``, location-keyed objects, period-keyed objects, player lists.
Values are parsed once into Spark's ``VARIANT`` type with ``try_parse_json``
and probed with ``try_variant_get``; malformed text becomes null instead of
failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def variant(text: str | Column) -> Column:
    return F.try_parse_json(F.col(text) if isinstance(text, str) else text)


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def is_number(v: Column) -> Column:
    s = F.schema_of_variant(v)
    return F.coalesce(s.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
                      | s.startswith("DECIMAL"), F.lit(False))


def as_double(v: Column, path: str = "$") -> Column:
    """Numeric value at ``path`` as double; non-numbers give null."""
    inner = F.try_variant_get(v, path, "variant")
    return F.when(is_number(inner), F.try_variant_get(inner, "$", "double"))


def number_or_total(text: str | Column) -> Column:
    """A bare JSON number as itself, an object's 'total' field, else null."""
    v = variant(text)
    return F.when(is_number(v), F.try_variant_get(v, "$", "double")) \
        .when(is_object(v), as_double(v, "$.total"))


def object_keys(v: Column) -> Column:
    """Top-level keys of a JSON object (null for other shapes)."""
    return F.when(is_object(v), F.json_object_keys(F.to_json(v)))
