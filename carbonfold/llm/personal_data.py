"""Personal data in texts: exact patterns, and further spans from a learned tagger.

The patterns give e-mail and IP addresses, card and phone numbers. A
character-level tagger learns from labelled spans what such data looks like, and
adds spans that the patterns miss, such as a phone number without its plus sign
or a card number written with dots. What it marks must be a whole number that
passes the check of its kind, so parts of longer numbers, hashes and numbers with
a wrong check digit stay as they are.

Long texts are tagged in overlapping windows. Each position takes its tag from
the window whose middle is nearest, and runs of a tag are joined across windows.
All kinds hold a digit or an ``@``, so a window without either is plain text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbonfold.llm.tagger import PADDING, Tagger, encode
from carbonfold.llm.text import bounded_sample

KINDS = ("email", "ip", "card", "phone")
WINDOW, STRIDE = 64, 32
#: Bounds of the labelled sample: documents looked at, and windows taken from them.
SAMPLE_TEXTS, SAMPLE_WINDOWS = 20_000, 3_000

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_HINT = re.compile(r"[0-9@]")
#: Seven digits or more: without a pattern match around them, nobody knows what they are.
_UNSURE = re.compile(r"[0-9]([ ().+-]*[0-9]){6}")
_NOT_DIGIT = re.compile(r"[^0-9]+")
#: Digits that may be separated by a few other signs, and one such number without blanks.
_NUMBER = re.compile(r"[0-9]([ ()./-]{0,2}[0-9])*")
_UNSPACED = re.compile(r"[0-9][0-9./-]*[0-9]")


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    own = [int(d) for d in reversed(digits)]
    return (sum(own[::2]) + sum(d * 2 - 9 * (d > 4) for d in own[1::2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of the address pattern, found from each ``@`` so that long words cost no retries."""
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            last = domain.end()
            yield start, last
        at = text.find("@", max(at + 1, last))


def exact_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of every pattern match that passes its check, in order."""
    found = [(a, 0, b) for a, b in _emails(text)]
    if _HINT.search(text):
        for m in _IP.finditer(text):
            if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")):
                found.append((m.start(), 1, m.end()))
        for m in _CARD.finditer(text):
            digits = _NOT_DIGIT.sub("", m[0])
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((m.start(), 2, m.end()))
        for m in _PHONE.finditer(text):
            if 10 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def windows(text: str) -> list[int]:
    """Starts of the windows of ``text`` that hold a digit or an ``@``."""
    found: list[int] = []
    hint = _HINT.search(text)
    while hint:
        at = hint.start()
        first = max(0, -(-(at + 1 - WINDOW) // STRIDE)) * STRIDE
        found += [s for s in range(first, at + 1, STRIDE) if not found or s > found[-1]]
        hint = _HINT.search(text, found[-1] + STRIDE)
    return found


def tagged_spans(texts: list[str], tagger: Tagger) -> list[list[tuple[int, int, int]]]:
    """(start, kind number, end) of the runs that the tagger marks in each text."""
    places = [(i, s) for i, text in enumerate(texts) for s in windows(text)]
    out: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    margin = (WINDOW - STRIDE) // 2
    for at in range(0, len(places), 4096):
        part = places[at : at + 4096]
        codes = np.full((len(part), WINDOW), PADDING)
        for row, (i, s) in enumerate(part):
            own = encode(texts[i][s : s + WINDOW])
            codes[row, : len(own)] = own
        tags = tagger.decode(codes)
        tags[codes == PADDING] = 0
        for (i, s), own in zip(part, tags):
            low = 0 if s == 0 else margin
            high = WINDOW if s + WINDOW >= len(texts[i]) else WINDOW - margin
            mine = own[low:high]
            for a, b in zip(edges := np.flatnonzero(np.diff(mine, prepend=-1, append=-1)), edges[1:]):
                if kind := int(mine[a]):
                    span = (s + low + int(a), kind - 1, s + low + int(b))
                    if out[i] and out[i][-1][1:] == (kind - 1, span[0]):
                        span = (out[i].pop()[0], *span[1:])
                    out[i].append(span)
    return out


def _valid(text: str, kind: int, a: int, b: int) -> bool:
    """Whether ``text[a:b]`` is whole and passes the check of ``kind``, however it is separated."""
    if a and text[a - 1].isalnum() or b < len(text) and text[b].isalnum():
        return False
    if kind == 0:
        return "@" in text[a:b]
    digits = _NOT_DIGIT.sub("", text[a:b])
    if kind == 1:
        parts = _NOT_DIGIT.split(text[a:b])
        return len(parts) == 4 and all(p and len(p) <= 3 and int(p) <= 255 for p in parts)
    if kind == 2:
        return 14 <= len(digits) <= 19 and passes_luhn(digits)
    return 10 <= len(digits) <= 13  # longer ones could be cards with a wrong check digit


def checked(text: str, learned: tuple[int, int, int]) -> list[tuple[int, int, int]]:
    """The valid spans behind one that the tagger marked.

    Numbers are taken whole, or one by one if several touch. One that fails the check of the tagger's kind
    but passes that of cards or IP addresses is of that kind.
    """
    a, kind, b = learned
    while a < b and text[a].isspace():
        a += 1
    while a < b and text[b - 1].isspace():
        b -= 1
    if kind == 0:
        return [(a, kind, b)] if a < b and _valid(text, kind, a, b) else []

    def number(x: int, y: int) -> list[tuple[int, int, int]]:
        return [(x, k, y) for k in (kind, 2, 1) if x < b and y > a and _valid(text, k, x, y)][:1]

    out = []
    for m in _NUMBER.finditer(text, max(0, a - WINDOW)):
        if m.start() >= b:
            break
        if m.end() > a:
            parts = (number(*n.span()) for n in _UNSPACED.finditer(text, *m.span()))
            out += number(*m.span()) or [part for own in parts for part in own]
    return out


def all_spans(texts: list[str], tagger: Tagger) -> list[list[tuple[int, int, int, bool]]]:
    """Exact spans and, where they touch none, the tagger's; the flag marks the latter."""
    out = []
    for text, learned in zip(texts, tagged_spans(texts, tagger)):
        exact = exact_spans(text)
        more: list[tuple[int, int, int]] = []
        for a, kind, b in (s for span in learned for s in checked(text, span)):
            if all(b <= x or y <= a for x, _, y in exact + more):
                more.append((a, kind, b))
        out.append(sorted([(*s, False) for s in exact] + [(*s, True) for s in more]))
    return out


def _varied(text: str, spans: list[tuple[int, int, int]]) -> tuple[str, list[tuple[int, int, int]]]:
    """``text`` with phone and card numbers as people also write them.

    Phone numbers lose their plus sign, and some their other signs; cards get dots or slashes.
    """
    out, last, moved = [], 0, []
    size = 0
    for a, kind, b in spans:
        if a < last:
            continue
        own, digits = text[a:b], _NOT_DIGIT.sub("", text[a:b])
        if kind == 3:
            own = (own[1:], digits, re.sub("[ ()-]+", ".", own[1:]), re.sub("[ ()-]+", " ", own[1:]))[int(digits) % 4]
        elif kind == 2:
            own = "./"[int(digits) % 2].join(digits[i : i + 4] for i in range(0, len(digits), 4))
        out += [text[last:a], own]
        size += a - last
        moved.append((size, kind, size + len(own)))
        size, last = size + len(own), b
    return "".join([*out, text[last:]]), moved


def labelled_windows(docs: DataFrame, key: str, text: str) -> tuple[np.ndarray, np.ndarray]:
    """Codes and tags of windows around pattern matches and around other digits, from a bounded sample.

    Long numbers that no pattern explains are left out: they teach neither way.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, tags = [], []
            for own in batch["text"].to_pylist():
                if not own or not _HINT.search(own):
                    continue
                exact = exact_spans(own)
                for changed, spans in ((own, exact), _varied(own, exact)):
                    hints = [a for a, _, _ in spans] or [m.start() for m in list(_HINT.finditer(changed))[:1]]
                    for n, hint in enumerate(hints):
                        start = max(0, hint - (hint * 7 + n) % (WINDOW // 2))
                        part = changed[start : start + WINDOW]
                        marks = bytearray(len(part))
                        for a, kind, b in spans:
                            a, b = max(a - start, 0), min(b - start, len(part))
                            if a < b:
                                marks[a:b] = bytes([kind + 1]) * (b - a)
                        if not any(marks) and _UNSURE.search(part):
                            continue
                        texts.append(part)
                        tags.append(bytes(marks))
            yield pa.RecordBatch.from_pydict(
                {"part": pa.array(texts, pa.string()), "tags": pa.array(tags, pa.binary())}
            )

    sample = bounded_sample(docs.select(F.col(key).alias("id"), F.col(text).alias("text")), "id", SAMPLE_TEXTS)
    found = sample.select("text").mapInArrow(cut, "part string, tags binary")
    rows = found.orderBy(F.xxhash64("part"), "part").limit(SAMPLE_WINDOWS).collect()
    codes, tags = np.full((len(rows), WINDOW), PADDING), np.zeros((len(rows), WINDOW), np.int64)
    for i, r in enumerate(rows):
        codes[i, : len(r.part)] = encode(r.part)
        tags[i, : len(r.part)] = np.frombuffer(r.tags, np.uint8)
    return codes, tags


def learn(docs: DataFrame, key: str = "doc_id", text: str = "text") -> Tagger:
    """A tagger trained on the spans that the patterns find in a sample of ``docs``.

    Without any digit or ``@`` in the sample it learns that all text is plain.
    """
    codes, tags = labelled_windows(docs, key, text)
    tagger = Tagger(len(KINDS) + 1)
    if len(codes):
        tagger.train(codes, tags)
    else:
        tagger.weights["bias"][0] = 100
    return tagger


def find(docs: DataFrame, key: str = "doc_id", text: str = "text", tagger: Tagger | None = None) -> DataFrame:
    """(key, spans) of every row; a span has kind, start, end (code points, end exclusive) and learned.

    Spans go by start, then kind. NULL and empty texts have none; repeated texts have equal spans.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger or learn(docs, key, text))
    kind = dict(docs.dtypes)[key]
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("learned", pa.bool_())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = all_spans([t or "" for t in batch["text"].to_pylist()], shared.value)
            rows = [[{"kind": KINDS[k], "start": a, "end": b, "learned": m} for a, k, b, m in own] for own in found]
            yield pa.RecordBatch.from_pydict({key: batch["id"], "spans": pa.array(rows, pa.list_(span))})

    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(
        search, f"`{key}` {kind}, spans array<struct<kind: string, start: long, end: long, learned: boolean>>"
    )


def masked(text: str, spans: list[tuple[int, int, int, bool]]) -> str:
    """``text`` with each span replaced by its kind in angle brackets; overlapping spans become one."""
    out, last = [], 0
    for a, kind, b, _ in spans:
        if a >= last:
            out += [text[last:a], f"<{KINDS[kind].upper()}>"]
        last = max(last, b)
    return "".join([*out, text[last:]])


def without_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with personal data masked in ``text``; other columns, NULLs and clean texts stay as they are."""
    shared = docs.sparkSession.sparkContext.broadcast(learn(docs, key, text))

    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        found = all_spans([t or "" for t in texts], shared.value)
        return pd.Series([t if t is None else masked(t, s) for t, s in zip(texts, found)], dtype=object)

    return docs.withColumn(text, mask(F.col(text)))
