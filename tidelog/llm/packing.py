"""Packs tokenised documents into training sequences of several lengths.

Every document is cut into whole windows of the longest length; what remains is
routed to the shortest tier that holds it.  Each tier is packed from the longest
down: a sequence starts with a piece of its own tier, its gap is filled with the
largest pieces of shorter tiers that fit, and a last piece is cut to close it.
Sequences are therefore full.  The few tokens left at the end of a partition go
to sequences whose lengths are powers of two, which need no padding either.
Sequences of one tier are grouped into steps of equal numbers of tokens.

Packing needs no shuffle: each partition packs its own documents.  Defined
results: a null or empty text is one end-of-document token; rows that repeat are
packed as often as they occur.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from bisect import bisect_right, insort
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.llm.text import Batches, map_batches

TIERS = (256, 512, 1024, 2048)
STEP_TOKENS = 1 << 16
END_OF_DOCUMENT = 1
#: Documents packed together; more fill gaps no better.
_DOCUMENTS = 1_000

_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPECIAL = "<|endoftext|>"
#: The fast encoder's pattern fails on runs of white space of about a million characters.
_LONG_RUN = 500_000
_BLANKS = re.compile(rf"(?<!\s)\s{{{_LONG_RUN}}}")
_SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
    "tier int, step_group long"
)
#: (document, start in it, length)
Piece = tuple[int, int, int]


@lru_cache(maxsize=2)
def byte_level_encoder(folder: str) -> tiktoken.Encoding:
    """The byte-level vocabulary of 50,257 ids from its rank file; ids equal those of its JSON form."""
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})


@lru_cache(maxsize=2)
def full_tokenizer(folder: str) -> tokenizers.Tokenizer:
    """The same vocabulary with its special token: slower, but without a limit on runs of white space."""
    return tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))


def token_ids(text: str, folder: str) -> list[int]:
    """The text's ids, in which the special token has its own."""
    if _SPECIAL in text or len(text) >= _LONG_RUN and _BLANKS.search(text):
        return full_tokenizer(folder).encode(text, add_special_tokens=False).ids
    return byte_level_encoder(folder).encode_ordinary(text)


def pack(lengths: list[int], tiers: tuple[int, ...], last: bool) -> tuple[list[tuple[int, list[Piece]]], list[Piece]]:
    """Full sequences as (tier, pieces), and the pieces left over.

    With ``last``, nothing is left: what does not fill a tier goes to sequences
    whose lengths are powers of two.
    """
    longest = tiers[-1]
    done: list[tuple[int, list[Piece]]] = []
    waiting: list[tuple[int, int, int]] = []  # (length, document, start), sorted
    for document, length in enumerate(lengths):
        whole = length // longest * longest
        done += [(longest, [(document, start, longest)]) for start in range(0, whole, longest)]
        if length > whole:
            waiting.append((length - whole, document, whole))
    waiting.sort()
    total = sum(length for length, _, _ in waiting)

    def fill(size: int) -> list[Piece]:
        nonlocal total
        pieces, gap = [], size
        while gap:
            at = bisect_right(waiting, (gap + 1,)) - 1
            cut = at < 0
            length, document, start = waiting.pop(0 if cut else at)
            if cut:
                insort(waiting, (length - gap, document, start + gap))
                length = gap
            pieces.append((document, start, length))
            gap -= length
        total -= size
        return pieces

    for below, tier in sorted(zip((0, *tiers), tiers), reverse=True):
        while total >= tier and waiting[-1][0] > below:
            done.append((tier, fill(tier)))
    while total >= longest:
        done.append((longest, fill(longest)))
    while last and total:
        size = 1 << (total.bit_length() - 1)
        done.append((size, fill(size)))
    return done, [(document, start, length) for length, document, start in waiting]


def pack_documents(
    documents: DataFrame, tokenizer_dir: str, tiers: tuple[int, ...] = TIERS, step_tokens: int = STEP_TOKENS
) -> DataFrame:
    """One row per piece: which ids of a document lie where in which sequence."""

    def run(batches: Batches) -> Batches:
        partition = TaskContext.get().partitionId() << 32
        counted = {"sequences": 0, "new": 0}
        per_tier: dict[int, int] = {}
        groups: dict[tuple[int, int], int] = {}
        carried: list[tuple[int | None, int, int, np.ndarray]] = []  # (id, start, document's tokens, ids)

        def rows(last: bool) -> pa.RecordBatch:
            done, left = pack([len(ids) for *_, ids in carried], tiers, last)
            out: list[tuple] = []
            for tier, pieces in done:
                sequence = partition + counted["sequences"]
                counted["sequences"] += 1
                step = per_tier[tier] = per_tier.get(tier, -1) + 1
                group = groups.setdefault((tier, step * tier // step_tokens), partition + len(groups))
                offset = 0
                for document, start, length in pieces:
                    doc_id, first, tokens, ids = carried[document]
                    crc = zlib.crc32(ids[start : start + length].tobytes())
                    out.append((doc_id, first + start, length, crc, tokens, sequence, offset, tier, group))
                    offset += length
            carried[:] = [
                (carried[d][0], carried[d][1] + start, carried[d][2], carried[d][3][start : start + n])
                for d, start, n in left
            ]
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "tier", "step_group"]
            columns = list(zip(*out, strict=True)) or [()] * len(names)
            return pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int32() if n == "tier" else pa.int64()) for n, c in zip(names, columns, strict=True)], names
            )

        for batch in batches:
            ids_column, texts = batch.columns
            for at in range(batch.num_rows):
                ids = token_ids(texts[at].as_py() or "", tokenizer_dir)
                tokens = np.array([*ids, END_OF_DOCUMENT], "<u4")
                carried.append((ids_column[at].as_py(), 0, len(tokens), tokens))
                counted["new"] += 1
                if counted["new"] >= _DOCUMENTS:
                    counted["new"] = 0
                    yield rows(last=False)
        if carried:
            yield rows(last=True)

    return map_batches(documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), run, _SCHEMA)
