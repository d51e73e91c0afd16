"""Capture op codes.

The capture writes ``r`` (snapshot read), ``c`` (create), ``u`` (update) and
``d`` (delete).  The merge speaks ``I``, ``U`` and ``D``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Raw capture ops that a merge can apply.
CHANGE_OPS = ("r", "c", "u", "d")

# Capture op to merge op; merge ops map to themselves.
OP_MAPPING = {"r": "I", "c": "I", "u": "U", "d": "D", "I": "I", "U": "U", "D": "D"}


def normalize_op(op: Column | str, mapping: dict[str, str] | None = None) -> Column:
    """Map a raw op to its merge op; unknown codes and null give null."""
    op = F.col(op) if isinstance(op, str) else op
    table = F.create_map(*[F.lit(x) for kv in (mapping or OP_MAPPING).items() for x in kv])
    return F.when(op.isNotNull(), F.try_element_at(table, op))


def change_rank(op: Column | str) -> Column:
    """1 for a live change (c, u, d), 0 for a snapshot read.

    On equal log positions a change beats a snapshot row.
    """
    op = F.col(op) if isinstance(op, str) else op
    return F.when(op == F.lit("r"), F.lit(0)).otherwise(F.lit(1))
