import os
import zlib
from collections import defaultdict

import numpy as np
import pytest

from tests.llm.corpus import documents, sentence
from tidelog.llm.packing import TIERS, byte_level_encoder, pack_documents

FOLDER = os.environ.get("TOKENIZER_DIR")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names the tokenizer files")


def test_every_token_lies_in_one_place(spark):
    tokenizers = pytest.importorskip("tokenizers")
    reference = tokenizers.Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    texts = [None, "", "é ½ 12\n\n  x's", "a" * 5000, sentence(1, 9000)] + [sentence(s, s * 3) for s in range(2, 130)]
    texts += ["", ""] * 700
    texts += ["<|endoftext|>", "one <|endoftext|>\n<|endoftext|>two", "a" + " " * 1_000_100 + "b", "\n\u3000" * 500_100 + "b"]
    rows = pack_documents(documents(spark, texts), FOLDER).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    assert sorted(pieces) == list(range(len(texts)))
    for doc, parts in pieces.items():
        ids = np.array(reference.encode(texts[doc] or "", add_special_tokens=False).ids + [1], "<u4")
        at = 0
        for r in sorted(parts, key=lambda r: r.start):
            assert r.start == at and r.doc_tokens == len(ids)
            assert r.ids_crc32 == zlib.crc32(ids[at : at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for parts in sequences.values():
        size = sum(r.length for r in parts)
        ends = sorted((r.offset, r.offset + r.length) for r in parts)
        assert [a for a, _ in ends] == [0, *(b for _, b in ends[:-1])]
        assert size & (size - 1) == 0 and size <= TIERS[-1] and {r.tier for r in parts} == {size}


def test_empty_table_and_equal_ids(spark):
    assert pack_documents(documents(spark, []), FOLDER).count() == 0
    assert byte_level_encoder(FOLDER).encode_ordinary("<|endoftext|>") != [50256]
