"""Small document tables for the corpus tests; all texts are made up."""

from __future__ import annotations

import random

DOCUMENTS = "doc_id long, text string, lang string, n_words int"


def sentence(seed: int, length: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abcdefgh") for _ in range(pick.randint(2, 6))) for _ in range(length))


def documents(spark, texts: list[str | None], ids: list[int | None] | None = None):
    """A documents table whose extra column has a name that operators use themselves."""
    rows = [(i, t, "en", 7) for i, t in zip(ids or range(len(texts)), texts, strict=True)]
    return spark.createDataFrame(rows, DOCUMENTS)
