"""Finds personal data: exact formats, and candidates judged by boosted trees.

E-mail addresses, IP addresses, payment cards and international telephone numbers
have formats that can be checked; spans that pass are always reported.  Beside
them, generators of high recall propose overlapping spans: anything like a number
of seven digits and more, and anything like an address, written-out ones such as
``ann (at) mail (dot) org`` too.  Boosted trees score the proposals by format and
context.  They are fitted on the whole corpus, without seeing the checks: a proposal
that overlaps a checked span is a positive example, one known to be harmless (a date,
a version, an order number, digits of a longer code) a negative one.  All others,
such as national telephone numbers, are what the trees are to judge, and teach them
nothing.  The threshold is calibrated on examples kept out of the fit; proposals above
it are reported as ``likely``, the best first, unless they are harmless or overlap
another span.

Defined results: null and empty texts hold no personal data; rows that repeat give
rows that repeat; with too few examples to fit on, only exact formats are reported.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.llm.boosting import BoostedTrees
from tidelog.llm.spans import Span, scan_spans
from tidelog.llm.text import Batches, map_batches, slices

#: In the order in which spans that start together are listed.
KINDS = ("email", "ip", "card", "phone", "likely")
BASE_KINDS = KINDS[:4]
#: Share of right ones among the examples above the threshold.
PRECISION = 0.98
#: Steps of the score at which that share is measured.
SCORE_STEPS = 10_000

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Matches begin at the start of a run of digits, and never step back into one: long runs take linear time.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9]++(?:[ -][0-9]++)*+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")
_NUMBER = re.compile(r"(?<![0-9])[+(]?[0-9][0-9 ().-]{5,40}[0-9](?![0-9])")
_AT = re.compile(r"@|[(\[]at[)\]]| at (?=[A-Za-z0-9-]{1,40} ?(?:[(\[]dot[)\]]| dot ))")
_BEFORE = re.compile(r"[A-Za-z0-9._%+-]{1,64} ?$")
_AFTER = re.compile(r" ?[A-Za-z0-9-]{1,40}(?: ?(?:\.|[(\[]dot[)\]]| dot ) ?[A-Za-z0-9-]{1,40}){1,4}")
_CUES = re.compile(r"(?i)mail|phone|tel|call|contact|card|fax|mobile|address|write")
_YEAR, _PART = "(?:1[5-9]|20)[0-9]{2}", "[0-3]?[0-9]"
_DATE = re.compile(rf"(?:{_YEAR}([.-]){_PART}\1{_PART}|{_PART}([.-]){_PART}\2{_YEAR}|{_YEAR} ?- ?{_YEAR})(?: [0-2]?[0-9])?\.?")
_VERSION = re.compile(r"[0-9]+(?:\.[0-9]+)+(?:-[0-9]+)?")
_VERSION_CUE = re.compile(r"(?i)(?:\bv|\b(?:version|release|build)s?:? ?)$")
_ORDER_CUE = re.compile(r"(?i)\b(?:order|invoice|ticket|item|article|serial|tracking)(?: (?:number|no\.?|id))?:? ?#?$")
_CODE = re.compile("[A-Za-z0-9_]")


def _luhn(digits: str) -> bool:
    total = 0
    for i, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + i % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def _emails(text: str) -> list[Span]:
    spans, free = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (found := _DOMAIN.match(text, at + 1)):
            free = found.end()
            spans.append(("email", start, free))
        at = text.find("@", at + 1)
    return spans


def exact_spans(text: str) -> list[Span]:
    """Spans in checked formats, by start, then kind."""
    spans = _emails(text)
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
                spans.append(("ip", *m.span()))
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and _luhn(digits):
                spans.append(("card", *m.span()))
        for m in _PHONE.finditer(text):
            if 10 <= sum(c in "0123456789" for c in m[0]) <= 15:
                spans.append(("phone", *m.span()))
    return _in_order(spans)


def _in_order(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def proposals(text: str) -> list[tuple[int, int]]:
    """Spans that may be personal data; they may overlap."""
    spans = [m.span() for m in _NUMBER.finditer(text)] if _DIGIT.search(text) else []
    if "@" in text or "at" in text:
        for m in _AT.finditer(text):
            before = _BEFORE.search(text, max(0, m.start() - 65), m.start())
            after = _AFTER.match(text, m.end())
            if before and after:
                spans.append((before.start(), after.end()))
    return spans


def harmless(text: str, start: int, end: int) -> bool:
    """Whether a proposal that overlaps no checked span is known to be something else than personal data."""
    span, before = text[start:end], text[max(0, start - 24) : start]
    if not _DIGIT.match(span):
        return False
    if span.isdigit():
        # Too long for a telephone number, and a card would have passed its check.
        return bool(len(span) > 15 or _CODE.match(before[-1:]) or _CODE.match(text, end) or _ORDER_CUE.search(before))
    return bool(_DATE.fullmatch(span) or _VERSION.fullmatch(span) and _VERSION_CUE.search(before))


def _features(text: str, start: int, end: int) -> list[float]:
    """Format of the span and of what stands around it; no checksum, range or count that decides a format."""
    span, before, after = text[start:end], text[max(0, start - 24) : start], text[end : end + 24]
    digits = sum(map(str.isdigit, span))
    groups = re.findall("[0-9]+", span)
    return [
        len(span),
        digits / len(span),
        len(groups),
        max(map(len, groups), default=0),
        min(map(len, groups), default=0),
        span.count("."),
        span.count("-"),
        span.count(" "),
        span.count("(") + span.count("["),
        "@" in span,
        sum(map(str.isalpha, span)) / len(span),
        before[-1:].isalnum() or before[-1:] in tuple("_=#/"),
        after[:1].isalnum() or after[:1] in tuple("_=#/"),
        sum(map(str.isdigit, before + after)),
        bool(_CUES.search(before)),
    ]


def _examples(documents: DataFrame) -> DataFrame:
    """Checked and harmless proposals of every document; ``count`` tells how many are alike."""

    def run(batches: Batches) -> Batches:
        for batch in slices(batches):
            found = [[], [], []]
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                exact = exact_spans(text or "")
                for start, end in proposals(text or ""):
                    checked = _touches(exact, start, end)
                    if not checked and not harmless(text, start, end):
                        continue
                    found[0].append(zlib.crc32(f"{doc_id}:{start}".encode()) % 3 == 0)
                    found[1].append(checked)
                    found[2].append(_features(text, start, end))
            kinds = (pa.bool_(), pa.bool_(), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(found, kinds, strict=True)], ["kept_out", "label", "features"]
            )

    found = map_batches(documents.select("doc_id", "text"), run, "kept_out boolean, label boolean, features array<double>")
    return found.groupBy("kept_out", "label", "features").count()


def _threshold(model: BoostedTrees, examples: DataFrame) -> float:
    """The lowest score above which enough examples are right, even with one more wrong one; above one if there is none."""

    def run(batches: Batches) -> Batches:
        for batch in batches:
            if batch.num_rows:
                scores = model.probabilities(np.array(batch.column(0).to_pylist(), float))
                yield pa.RecordBatch.from_arrays([pa.array(scores), *batch.columns[1:]], ["score", "label", "count"])

    scored = map_batches(examples.select("features", "label", "count"), run, "score double, label boolean, count long")
    # One row for each step of the score, however many examples there are.
    steps = scored.groupBy(F.floor(F.col("score") * SCORE_STEPS).alias("step")).agg(
        F.min("score"), F.sum("count"), F.sum(F.col("label").cast("long") * F.col("count"))
    )
    _, lowest, total, right = np.array(steps.orderBy(F.desc("step")).collect(), float).T
    all_right, so_far = np.cumsum(right), np.cumsum(total)
    # Examples that score alike have no order: the first of them may be a wrong one.
    one_more = (all_right - right) / (so_far - total + 1)
    enough = np.flatnonzero(np.maximum(all_right / so_far, one_more) >= PRECISION)
    return float(lowest[enough[-1]]) if len(enough) else 2.0


def fit_proposal_trees(documents: DataFrame) -> tuple[BoostedTrees, float]:
    """The trees, fitted on all documents, and their threshold; above one, nothing is likely."""
    examples = _examples(documents).persist()
    sizes = {(r.kept_out, r.label): r.n for r in examples.groupBy("kept_out", "label").agg(F.sum("count").alias("n")).collect()}
    model, threshold = BoostedTrees(), 2.0
    if min(sizes.get((False, True), 0), sizes.get((False, False), 0)) >= 20 and (True, True) in sizes:
        model = BoostedTrees.fit(examples.where("NOT kept_out"))
        threshold = _threshold(model, examples.where("kept_out"))
    examples.unpersist()
    return model, threshold


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the ``spans`` of personal data in every document."""
    model, threshold = fit_proposal_trees(documents)

    def scanner() -> Callable[[str], list[Span]]:
        def scan(text: str) -> list[Span]:
            spans = exact_spans(text)
            proposed = proposals(text) if threshold <= 1 else []
            proposed = [p for p in proposed if not _touches(spans, *p) and not harmless(text, *p)]
            if proposed:
                scores = model.probabilities(np.array([_features(text, *p) for p in proposed], float))
                for i in np.argsort(-scores, kind="stable"):
                    if scores[i] >= threshold and not _touches(spans, *proposed[i]):
                        spans.append(("likely", *proposed[i]))
            return _in_order(spans)

        return scan

    return scan_spans(documents, scanner)


def _touches(spans: list[Span], start: int, end: int) -> bool:
    return any(a < end and start < b for _, a, b in spans)
