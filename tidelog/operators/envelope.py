"""Change envelopes: parse, classify and flatten.

A landed change line is ``{"value": ENVELOPE}`` where ENVELOPE is
``{before, after, source{..., ts_ms, snapshot, schema, table, txId, lsn}, op,
ts_ms, transaction}``.  :func:`parse_change_lines` reads the text of such lines
with a declared schema (never inference) and returns one flat row per line
with everything later operators need: the folder it landed in, whether it
can be read, the op, the log position and both row images.

Each line is parsed once: the parsed envelope is a column that filters and later
expressions read, and that the optimizer does not copy into them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidelog.functions.ops import CHANGE_OPS, change_rank, normalize_op
from tidelog.functions.timestamps import digits_to_ts, micros_to_ts, millis_to_ts
from tidelog.spec import SALES_TABLES, TableSpec, union_image_schema

SOURCE_SCHEMA = T.StructType(
    [
        T.StructField("version", T.StringType()),
        T.StructField("connector", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("snapshot", T.StringType()),
        T.StructField("db", T.StringType()),
        T.StructField("sequence", T.StringType()),
        T.StructField("schema", T.StringType()),
        T.StructField("table", T.StringType()),
        # 64 bits: transaction ids pass 2^31.
        T.StructField("txId", T.LongType()),
        T.StructField("lsn", T.LongType()),
        T.StructField("xmin", T.StringType()),
    ]
)

CORRUPT = "_corrupt_record"
JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}


def envelope_schema(image: T.StructType, raw_after: bool = False) -> T.StructType:
    """The envelope with typed ``after`` and ``before`` kept as JSON text.

    ``before`` is text because a delete may carry only the key, and some
    producers write the image as an escaped string; it is parsed on demand.
    With ``raw_after`` the after image is kept as JSON text too (field order
    and unknown fields preserved).
    """
    return T.StructType(
        [
            T.StructField("before", T.StringType()),
            T.StructField("after", T.StringType() if raw_after else image),
            T.StructField("source", SOURCE_SCHEMA),
            T.StructField("op", T.StringType()),
            T.StructField("ts_ms", T.LongType()),
            T.StructField("transaction", T.StringType()),
        ]
    )


def line_schema(image: T.StructType, raw_after: bool = False) -> T.StructType:
    """A landed line: the envelope under ``value``, plus the corrupt-record slot."""
    return T.StructType(
        [
            T.StructField("value", envelope_schema(image, raw_after)),
            T.StructField(CORRUPT, T.StringType()),
        ]
    )


def path_columns(file_path: Column, specs: tuple[TableSpec, ...], prefix: str) -> dict[str, Column]:
    """Folder facts of a landed file path ``<topic>/<date>/<hour>/<name>.json``."""
    parts = F.split(file_path, "/")
    segments = F.size(parts)
    topic = F.element_at(parts, 1)
    table = F.lit(None).cast("string")
    for s in reversed(specs):
        table = F.when(topic == F.lit(s.topic(prefix)), F.lit(s.name)).otherwise(table)
    depth_ok = (segments == 4) & file_path.endswith(".json")
    day = F.try_element_at(parts, F.lit(2)).try_cast("date")
    hour = F.try_element_at(parts, F.lit(3)).try_cast("int")
    landed_hour = F.when(
        depth_ok & hour.between(0, 23), F.timestamp_add("HOUR", hour, day.cast("timestamp_ntz"))
    )
    return {
        "segments": segments,
        "topic": topic,
        "table_name": table,
        "depth_ok": depth_ok,
        "in_scope": depth_ok & table.isNotNull(),
        "landed_hour": landed_hour,
    }


def holds_one_value(line: Column) -> Column:
    """Whether a line is exactly one JSON value: it is then the first of two in an array."""
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), line, F.lit(",0]"))) == 2, F.lit(False))


def parse_change_lines(
    lines: DataFrame,
    specs: tuple[TableSpec, ...] = SALES_TABLES,
    prefix: str = "cdc",
    raw_after: bool = False,
) -> DataFrame:
    """One flat row per landed line.

    ``lines`` needs ``file_path`` and ``line``; any other column (such as
    ``line_number``) is passed through.  Added columns:

    * folder facts: ``segments``, ``topic``, ``table_name`` (from the folder),
      ``depth_ok``, ``in_scope`` (a read file of a known table),
      ``landed_hour``;
    * ``is_corrupt`` (not exactly one JSON value) and ``is_null_record`` (valid, but no
      envelope: a null value, or no object at all);
    * envelope fields: ``op``, ``merge_op``, ``lsn``, ``tx_id``, ``source_ts_ms``,
      ``ts_ms``, ``snapshot``, ``source_table``, ``source_schema``, the whole
      ``source`` and ``transaction``;
    * images: ``after`` (struct, or text with ``raw_after``), ``before_json``
      (text) and ``before`` (struct), ``key_id`` (after.id, else before.id);
    * ``change_rank`` (1 for c/u/d, 0 for r) for tie-breaking on equal lsn.
    """
    image = union_image_schema(specs)
    # Filters are not pushed through an explode, which would repeat the parsing in each of them.
    parse = F.from_json(F.col("line"), line_schema(image, raw_after), JSON_OPTIONS)
    lines = lines.select("*", F.explode(F.array(F.struct(parse.alias("line"), holds_one_value(F.col("line")).alias("valid")))).alias("_parsed"))
    # The parser stops after a line's first value and also misses some other faults.
    # A field of another type than declared does not make a line corrupt.
    is_corrupt = ~F.col("_parsed.valid")
    v = F.when(F.col("_parsed.valid"), F.col("_parsed.line.value"))
    before_json = v["before"]
    before = F.from_json(before_json, image)
    after = F.from_json(v["after"], image) if raw_after else v["after"]
    cols = {
        **path_columns(F.col("file_path"), specs, prefix),
        "is_corrupt": is_corrupt,
        "is_null_record": v.isNull() & ~is_corrupt,
        "op": v["op"],
        "lsn": v["source"]["lsn"],
        "tx_id": v["source"]["txId"],
        "source_ts_ms": v["source"]["ts_ms"],
        "ts_ms": v["ts_ms"],
        "snapshot": v["source"]["snapshot"],
        "source_table": v["source"]["table"],
        "source_schema": v["source"]["schema"],
        "source": v["source"],
        "transaction": v["transaction"],
        "after": after,
        "before_json": before_json,
        "before": before,
    }
    if raw_after:
        cols["after_json"] = v["after"]
    return lines.withColumns(cols).drop("_parsed").withColumns(
        {
            "key_id": F.coalesce(F.col("after.id"), F.col("before.id")),
            "merge_op": normalize_op(F.col("op")),
            "change_rank": change_rank(F.col("op")),
        }
    )


def readable() -> Column:
    """In a read file, valid JSON and a non-null value."""
    return F.col("in_scope") & ~F.col("is_corrupt") & ~F.col("is_null_record")


def applicable() -> Column:
    """An event a merge can apply: readable, op r/c/u/d, key and lsn present."""
    return (
        readable()
        & F.col("op").isin(*CHANGE_OPS)
        & F.col("key_id").isNotNull()
        & F.col("lsn").isNotNull()
    )


def events_of(parsed: DataFrame, spec: TableSpec, prefix: str = "cdc") -> DataFrame:
    """Applicable events of one table (by landing folder).

    The folder prefix test is implied by the table test but, unlike it, is
    pushed down to the scan, where it can skip row groups of other topics.
    """
    in_folder = F.col("file_path").startswith(f"{spec.topic(prefix)}/")
    return parsed.where(in_folder & applicable() & (F.col("table_name") == F.lit(spec.name)))


def decode_image(image: Column, spec: TableSpec) -> list[Column]:
    """A row image's columns in table types: epoch timestamps decoded."""
    out = []
    for c in spec.columns:
        field = image[c.name]
        if c.name == "deleted_at":
            out.append(digits_to_ts(field).alias(c.name))
        elif isinstance(c.table_type, T.TimestampNTZType):
            out.append(micros_to_ts(field).alias(c.name))
        else:
            out.append(field.cast(c.table_type).alias(c.name))
    return out


def unwrap_envelope(parsed: DataFrame, spec: TableSpec) -> DataFrame:
    """Flat rows of one table's applicable events, plus merge op and sequence.

    Deletes take their row from ``before`` (a key-only image leaves the other
    columns null); all other events take it from ``after``.
    """
    image = F.when(F.col("op") == F.lit("d"), F.col("before")).otherwise(F.col("after"))
    key = spec.key[0]
    row = [F.col("key_id").alias(key) if c.name == key else d for c, d in zip(spec.columns, decode_image(image, spec))]
    return events_of(parsed, spec).select(
        *row,
        F.col("merge_op").alias("op"),
        F.col("lsn"),
        (F.col("snapshot") == F.lit("true")).alias("is_snapshot"),
        millis_to_ts(F.col("ts_ms")).alias("event_ts"),
    )


REJECT_REASONS = ("corrupt", "unknown_op", "null_key", "null_sequence")


def reject_reason() -> Column:
    """First reason a line in a read file cannot be applied, else null."""
    return (
        F.when(F.col("is_corrupt"), F.lit("corrupt"))
        .when(F.col("is_null_record"), F.lit(None))
        .when(~F.col("op").isin(*CHANGE_OPS) | F.col("op").isNull(), F.lit("unknown_op"))
        .when(F.col("key_id").isNull(), F.lit("null_key"))
        .when(F.col("lsn").isNull(), F.lit("null_sequence"))
    )


def envelope_rejects(parsed: DataFrame) -> DataFrame:
    """Lines of read files that cannot be applied, with the first reason."""
    return (
        parsed.where(F.col("in_scope"))
        .withColumn("reason", reject_reason())
        .where(F.col("reason").isNotNull())
        .select("table_name", "file_path", "reason", "line")
    )
