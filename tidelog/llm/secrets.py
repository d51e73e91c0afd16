"""Finds secrets: a keyword automaton first, anchored patterns near its hits, then checksums.

One Aho-Corasick pass over the lower-cased text finds all keywords.  Only there
are patterns tried, each anchored at its keyword, so text without keywords costs
a single pass.  Tokens that embed a checksum of themselves must agree with it.
Runs of hexadecimal digits have no keyword and are found by their length.

Defined results: null and empty texts hold no secret; rows that repeat give rows
that repeat.
"""

from __future__ import annotations

import re
import string
import zlib
from collections import defaultdict
from collections.abc import Callable

import ahocorasick
from pyspark.sql import DataFrame

from tidelog.llm.spans import Span, scan_spans

#: In the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "hosting", "package", "web_token", "private_key")
BASE_KINDS = KINDS[:3]

_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
_HEX = re.compile("[0-9a-f]{24,}")


def _long_value(found: re.Match) -> bool:
    return len(found[2]) >= 6


def _long_key(found: re.Match) -> bool:
    return len(found[0]) >= 20


def checksum_agrees(found: re.Match) -> bool:
    """The last six characters are the CRC-32 of the thirty before, in base 62."""
    body, check = found[1][:30], found[1][30:]
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = _BASE62[digit] + digits
    return digits == check


def _any(found: re.Match) -> bool:
    return True


# Kind, keywords (in lower case), pattern anchored at the keyword, and the test that a match must pass.
_RULES: tuple[tuple[str, tuple[str, ...], re.Pattern, Callable[[re.Match], bool]], ...] = (
    (
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            re.ASCII | re.IGNORECASE,
        ),
        _long_value,
    ),
    ("access", ("akia",), re.compile("AKIA[A-Z0-9]+"), _long_key),
    ("hosting", ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"), re.compile("gh[pousr]_([A-Za-z0-9]{36})(?![A-Za-z0-9])"), checksum_agrees),
    ("package", ("npm_",), re.compile("npm_([A-Za-z0-9]{36})(?![A-Za-z0-9])"), checksum_agrees),
    ("web_token", ("eyj",), re.compile(r"eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{16,}", re.ASCII), _any),
    ("private_key", ("-----begin",), re.compile("-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\\s]*"), _any),
)


def secret_scanner() -> Callable[[str], list[Span]]:
    """A function that lists the secrets of a text by start, then kind."""
    automaton = ahocorasick.Automaton()
    for rule, (_, keywords, _, _) in enumerate(_RULES):
        for keyword in keywords:
            automaton.add_word(keyword, (rule, len(keyword)))
    automaton.make_automaton()

    def scan(text: str) -> list[Span]:
        # Lower-casing A-Z alone keeps every position.
        lower = text.lower() if text.isascii() else text.encode().lower().decode()
        hits = defaultdict(list)
        for last, (rule, length) in automaton.iter(lower):
            hits[rule].append(last - length + 1)
        spans = [("hex", *m.span()) for m in _HEX.finditer(text)]
        for rule, starts in hits.items():
            kind, _, pattern, valid = _RULES[rule]
            free = 0
            for start in sorted(starts):
                if start >= free and (found := pattern.match(text, start)):
                    free = found.end()
                    if valid(found):
                        spans.append((kind, start, free))
        return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))

    return scan


def find_secrets(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the ``spans`` of secrets in every document."""
    return scan_spans(documents, secret_scanner)
