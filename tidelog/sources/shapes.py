"""Which fields stored JSON text holds, and of what kind, without a declared schema.

The text is read as VARIANT values, whose common schema one aggregation finds, so no
file has to be listed or read twice.  A field that is an object in some
rows and something else in others has no common schema; only such fields are
looked into once more, among the rows in which they are objects.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTEGER, DOUBLE, STRING, BOOLEAN = "integer", "double", "string", "boolean"
# A quoted field name, or the start of an object in a printed VARIANT schema.
_OBJECT = re.compile(r"(`(?:[^`]|``)*`)|OBJECT<")


def parse_shape(printed: str) -> T.DataType:
    """A printed VARIANT schema as a data type; objects become structs."""
    return T.DataType.fromDDL(_OBJECT.sub(lambda found: found[1] or "STRUCT<", printed))


def _leaves(shape: T.DataType, path: tuple[str, ...]) -> list[tuple[tuple[str, ...], T.DataType]]:
    if isinstance(shape, T.StructType):
        return [leaf for field in shape.fields for leaf in _leaves(field.dataType, (*path, field.name))]
    return [(path, shape)]


def _kind(shape: T.DataType) -> str:
    if isinstance(shape, T.IntegralType):
        return INTEGER
    if isinstance(shape, (T.DecimalType, T.FractionalType)):
        return DOUBLE
    return BOOLEAN if isinstance(shape, T.BooleanType) else STRING


def _at(path: tuple[str, ...]) -> Column:
    """The value at a path of field names, whatever characters they hold."""
    steps = "".join("[" + json.dumps(name, ensure_ascii=False) + "]" for name in path)
    return F.try_variant_get("value", f"${steps}", "variant") if path else F.col("value")


def field_kinds(texts: DataFrame, column: str) -> dict[str, str]:
    """Dot-separated paths of all fields in the JSON objects of ``column``, with their kinds.

    Kinds are integer, double, string and boolean; values that disagree give the wider
    kind, at last string.  Fields that are always null, rows that aren't valid JSON and an
    empty table give nothing; an array counts as string.
    """
    values = texts.select(F.try_parse_json(column).alias("value"))
    found: dict[str, str] = {}
    mixed: list[tuple[str, ...]] = [()]
    while mixed:
        objects = [F.when(F.schema_of_variant(_at(path)).startswith("OBJECT<"), _at(path)) for path in mixed]
        shapes = values.agg(*[F.schema_of_variant_agg(o).alias(f"shape{i}") for i, o in enumerate(objects)]).first()
        leaves = [leaf for path, shape in zip(mixed, shapes, strict=True) for leaf in _leaves(parse_shape(shape), path)]
        found |= {".".join(path): _kind(shape) for path, shape in leaves if path and not isinstance(shape, T.NullType)}
        known = set(mixed)
        mixed = [path for path, shape in leaves if isinstance(shape, T.VariantType) and path not in known]
    return found
