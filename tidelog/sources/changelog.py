"""Reading landed change files directly.

:func:`scan_changelog` reads one table's landed files (exactly two folder
levels below its topic folder) with the declared envelope schema;
:func:`scan_inferred` reads them with an inferred schema instead, which shows
fields the declared schema does not know and can seed a stream's schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidelog.operators.envelope import parse_change_lines
from tidelog.sources.lines import scan_landing
from tidelog.spec import TableSpec

KINDS = {
    T.LongType: "integer",
    T.IntegerType: "integer",
    T.ShortType: "integer",
    T.ByteType: "integer",
    T.DoubleType: "double",
    T.FloatType: "double",
    T.DecimalType: "double",
    T.StringType: "string",
    T.BooleanType: "boolean",
}


def scan_changelog(spark: SparkSession, landing_root: str, spec: TableSpec, prefix: str = "cdc") -> DataFrame:
    """One table's landed lines, parsed with the declared envelope schema."""
    return parse_change_lines(scan_landing(spark, landing_root, (spec,), prefix), (spec,), prefix)


def scan_inferred(spark: SparkSession, landing_root: str, spec: TableSpec, prefix: str = "cdc") -> DataFrame:
    """One table's landed files read as JSON with an inferred schema."""
    return spark.read.json(scan_landing(spark, landing_root, (spec,), prefix).select("line").rdd.map(lambda r: r.line))


def leaf_kinds(schema: T.StructType, prefix: str = "") -> list[tuple[str, str]]:
    """Dot-separated leaf paths of a schema and their kind."""
    out = []
    for f in schema.fields:
        path = f"{prefix}{f.name}"
        if isinstance(f.dataType, T.StructType):
            out.extend(leaf_kinds(f.dataType, path + "."))
        else:
            kind = next((k for t, k in KINDS.items() if isinstance(f.dataType, t)), "string")
            out.append((path, kind))
    return out


def inferred_field_kinds(spark: SparkSession, landing_root: str, spec: TableSpec, prefix: str = "cdc") -> DataFrame:
    """Field paths and kinds that reading the landed files without a schema finds.

    Inference is a distributed pass over the files; only the resulting
    schema (a few dozen fields) comes back to describe.
    """
    schema = scan_inferred(spark, landing_root, spec, prefix).schema
    return spark.createDataFrame(leaf_kinds(schema), "path string, kind string")
