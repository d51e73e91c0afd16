"""Line de-duplication with a log-template tree of fixed depth.

Lines that differ only in variable fields are one template: license headers with
other versions, notices with other names.  Numbers are generalised first; the tree
then parses a line by its number of tokens and its leading tokens.  Below that,
the rest of the line is cut into four segments and a template may leave any one
of them open, so a line's paths are its exact form and one form for each open
segment.  A line too short for segments may have one token open after its first two,
or two neighbours from six tokens on, such as the name in a notice.  A template found
in several documents recurs, one of a short line with an open name only if it is found
in many; the first document that holds it keeps its line and all others drop theirs.
A template needs fixed words: in a line that is mostly numbers, such as a row of a
table, nothing is generalised, so only exact copies of it recur.

Everything is built-in DataFrame functions.  Only hashes of paths are shuffled,
counted on the map side first, so a line that a third of all documents share
costs one row for each task.

Defined results: null texts stay null; empty lines and lines of fewer than
``min_tokens`` tokens always stay; rows that repeat a document id are one
document; among equal ids the order of rows does not matter.  A document whose
lines all recur is left with an empty text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEADING = 3
SEGMENTS = 4
#: Shorter lines recur by chance.
MIN_TOKENS = 3
#: Shorter lines are too short to leave a segment open, and have a name open instead.
MIN_OPEN_TOKENS = 12
#: Tokens before an open name, and the length from which a name may have two tokens.
NAME_LEADING = 2
MIN_LONG_NAME_TOKENS = 6
#: Documents that a short line with an open name needs, counted as different ones of 64 groups of ids.
NAME_DOCUMENTS = 10


def _paths(line: Column) -> Column:
    """Hashes of the tree paths that a line can take.  Only paths with an open name are odd."""

    def general_or_exact(raw: Column, general: Column, tokens: Column) -> Column:
        worded = (general == raw) | (F.regexp_count(general, F.lit(r"\pL+")) * 2 > F.size(tokens))
        exact = F.when(F.size(tokens) >= MIN_TOKENS, F.array(F.xxhash64(F.lit(-2), raw).bitwiseAND(F.lit(-2))))
        return F.when(worded, of(tokens)).otherwise(F.coalesce(exact, F.array().cast("array<bigint>")))

    def of(tokens: Column) -> Column:
        n = F.size(tokens)
        name = F.when(n < MIN_LONG_NAME_TOKENS, 1).otherwise(2)
        named = F.transform(
            F.sequence(F.lit(NAME_LEADING), n - name),
            lambda i: F.xxhash64(i, n, F.slice(tokens, 1, i), F.slice(tokens, i + name + 1, n)).bitwiseOR(F.lit(1)),
        )
        exact = F.array(F.xxhash64(F.lit(-1), n, tokens).bitwiseAND(F.lit(-2)))
        width = F.ceil((n - LEADING) / SEGMENTS).cast("int")
        parts = [F.xxhash64(F.slice(tokens, F.lit(LEADING + 1) + width * i, width)) for i in range(SEGMENTS)]
        node = F.xxhash64(n, F.slice(tokens, 1, LEADING))
        return (
            F.when(n < MIN_TOKENS, F.array().cast("array<bigint>"))
            .when(n < MIN_OPEN_TOKENS, F.concat(exact, named))
            .otherwise(let(F.array(node, *parts), with_open_segments))
        )

    def with_open_segments(hashes: Column) -> Column:
        """The exact path and those with one segment open, from the hashes of the leading tokens and the segments."""
        return F.array(
            *(
                F.xxhash64(F.lit(i), *(hashes[j] for j in range(SEGMENTS + 1) if j != i + 1)).bitwiseAND(F.lit(-2))
                for i in range(SEGMENTS)
            ),
            F.xxhash64(F.lit(-1), *(hashes[j] for j in range(SEGMENTS + 1))).bitwiseAND(F.lit(-2)),
        )

    def let(value: Column, body: Callable[[Column], Column]) -> Column:
        return F.transform(F.array(value), body)[0]

    return let(
        F.trim(line),
        lambda raw: let(
            F.regexp_replace(raw, "[0-9][0-9.,:/-]*", "0"),
            lambda general: let(F.split(general, " +"), lambda tokens: general_or_exact(raw, general, tokens)),
        ),
    )


def _document_key() -> Column:
    return F.xxhash64(F.col("doc_id"), F.col("text"))


def recurring_lines(documents: DataFrame) -> DataFrame:
    """Lines to drop, as ``key`` (of a document's id and text) and the array ``dropped`` of line numbers from 0."""
    paths = (
        documents.where("text IS NOT NULL")
        .select(
            _document_key().alias("key"),
            F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("document"),
            F.posexplode(F.transform(F.split("text", "\n"), _paths)).alias("line", "paths"),
        )
        .select("key", "document", "line", F.explode("paths").alias("path"))
    )
    group = F.expr("shiftleft(1L, cast(pmod(xxhash64(document), 64) as int))")
    recurring = (
        paths.groupBy("path")
        .agg(F.min("document").alias("first"), F.max("document").alias("last"), F.bit_or(group).alias("groups"))
        .where("first < last")
        .where((F.col("path").bitwiseAND(F.lit(1)) == 0) | (F.bit_count("groups") >= NAME_DOCUMENTS))
    )
    return (
        paths.join(recurring.select("path", "first"), "path")
        .where("document > first")
        .groupBy("key")
        .agg(F.collect_set("line").alias("dropped"))
    )


def drop_recurring_lines(documents: DataFrame, counts: bool = False) -> DataFrame:
    """The documents without lines whose template an earlier document holds, all columns kept.

    With ``counts``, two columns follow: ``n_lines`` in the input and ``n_dropped``.
    """
    rows = documents.select(_document_key().alias("key"), F.expr("struct(*)").alias("document"))
    joined = rows.join(recurring_lines(documents), "key", "left")
    text = F.col("document.text")
    lines = F.split(text, "\n")
    kept = F.array_sort(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "dropped"))
    left = F.array_join(F.transform(F.arrays_zip(kept.alias("i")), lambda at: lines[at["i"]]), "\n")
    sizes = [
        F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).alias("n_dropped"),
    ]
    document = F.col("document").withField("text", F.when(F.col("dropped").isNull(), text).otherwise(left))
    return joined.select(document.alias("document"), *sizes[: 2 * counts]).select("document.*", *("n_lines", "n_dropped")[: 2 * counts])
