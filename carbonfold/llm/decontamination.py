"""Benchmark passages in documents, found despite small edits.

A passage within ``k`` edits of a benchmark item, cut into ``k + 1`` pieces, has
one piece unchanged. All pieces of all items are searched for at once; each hit
gives a place where the whole item may lie, and Myers' bit-parallel edit
distance decides there. So every passage within the budget is found, and
documents that merely share a phrase with an item are left alone. Items too short
to tell where a text comes from are reported where they stand as whole words,
unchanged, but no document is dropped for them.

Texts are compared in lower case with white space reduced to single blanks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: An item of n characters may differ from a passage by n // CHARS_PER_EDIT edits.
CHARS_PER_EDIT = 16
#: Shorter items, such as single words, say nothing about where a text comes from.
LEAST_CHARS = 24
#: Letters and digits of scripts that put blanks between words.
SPACED = re.compile(r"[^\W\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff]")
#: Characters of benchmark items that one pass over the documents looks for.
BLOCK_CHARS = 4_000_000


def plain(text: str | None) -> str:
    """Lower case, with runs of white space as one blank."""
    return " ".join((text or "").lower().split())


def closest(pattern: str, window: str) -> tuple[int, int]:
    """Least edit distance of ``pattern`` to any part of ``window``, and where that part ends."""
    if (at := window.find(pattern)) >= 0:
        return 0, at + len(pattern)
    m = len(pattern)
    full, top = (1 << m) - 1, 1 << (m - 1)
    equal: dict[str, int] = {}
    for i, c in enumerate(pattern):
        equal[c] = equal.get(c, 0) | 1 << i
    plus, minus, distance = full, 0, m
    best, end = m, 0
    for j, c in enumerate(window, 1):
        eq = equal.get(c, 0)
        x = (((eq & plus) + plus) ^ plus) | eq | minus
        up, down = minus | full & ~(x | plus), plus & x
        distance += bool(up & top) - bool(down & top)
        up, down = up << 1 & full, down << 1 & full
        v = eq | minus
        plus, minus = down | full & ~(v | up), up & v
        if distance < best:
            best, end = distance, j
    return best, end


def whole_words(text: str, start: int, end: int) -> bool:
    """Whether ``text[start:end]`` begins and ends with a word, not inside one."""
    return not any(0 < at < len(text) and SPACED.match(text[at - 1]) and SPACED.match(text[at]) for at in (start, end))


class Passages:
    """Searches texts for a block of benchmark items of at least ``least`` characters."""

    def __init__(self, items: list[tuple[object, str]], least: int = 1) -> None:
        self.items = [(i, t) for i, t in ((i, plain(t)) for i, t in items) if len(t) >= least]
        places: dict[str, list[tuple[int, int]]] = {}
        for n, (_, text) in enumerate(self.items):
            pieces = len(text) // CHARS_PER_EDIT + 1 if len(text) >= LEAST_CHARS else 1
            cuts = [len(text) * p // pieces for p in range(pieces + 1)]
            for a, b in zip(cuts, cuts[1:]):
                places.setdefault(text[a:b], []).append((n, b))
        self.pieces = ahocorasick.Automaton()
        for piece, where in places.items():
            self.pieces.add_word(piece, where)
        if places:
            self.pieces.make_automaton()

    def find(self, text: str | None, first: bool = False) -> list[tuple[object, int, int]]:
        """(item id, edits, end in the plain text) of the closest passage of each item found.

        With ``first``, stops at the first passage.
        """
        if not self.items:
            return []
        text = plain(text)
        tried: set[tuple[int, int]] = set()
        found: dict[int, tuple[int, int]] = {}
        for end, where in self.pieces.iter(text):
            for n, after in where:
                at = end + 1 - after  # where the item would begin
                if (n, at) in tried or found.get(n, (1,))[0] == 0:
                    continue
                tried.add((n, at))
                item = self.items[n][1]
                if len(item) < LEAST_CHARS:
                    if whole_words(text, at, end + 1):
                        found[n] = 0, end + 1
                    if first and n in found:
                        break
                    continue
                budget = len(item) // CHARS_PER_EDIT
                begin = max(0, at - budget)
                edits, stop = closest(item, text[begin : max(0, at + len(item) + budget)])
                if edits <= budget and edits < found.get(n, (budget + 1,))[0]:
                    found[n] = edits, begin + stop
                    if first:
                        break
            if first and found:
                break
        return [(self.items[n][0], edits, end) for n, (edits, end) in sorted(found.items())]


def _blocks(items: DataFrame, key: str, text: str) -> Iterator[list[tuple[object, str]]]:
    """The items in lists of about ``BLOCK_CHARS`` characters; one list for an ordinary benchmark."""
    known = items.filter(F.col(text).isNotNull()).select(F.col(key).alias("id"), F.col(text).alias("text"))
    count = 1 + (known.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS
    for b in range(count):
        own = known.filter(F.pmod(F.xxhash64("text"), F.lit(count)) == b)
        yield sorted(((r.id, r.text) for r in own.collect()), key=lambda r: (str(r[0]), r[1]))


def leaked_passages(
    docs: DataFrame,
    items: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """(key, item, edits, end) for every benchmark item that a document holds, with the closest passage.

    Items of fewer than ``LEAST_CHARS`` characters count only as unchanged whole words.
    ``end`` counts characters of the plain text. Documents without a passage, NULL and
    empty texts have no row; NULL items are skipped; items with equal texts are each reported.
    """
    kind, item_kind = dict(docs.dtypes)[key], dict(items.dtypes)[item_key]
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    found = None
    for block in _blocks(items, item_key, item_text):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            passages = Passages(shared.value)
            for batch in batches:
                hits = [(i, *hit) for i, t in enumerate(batch["text"].to_pylist()) for hit in passages.find(t)]
                yield pa.RecordBatch.from_pydict(
                    {
                        key: batch["id"].take(pa.array([h[0] for h in hits], pa.int64())),
                        "item": pa.array([h[1] for h in hits], item_type),
                        "edits": pa.array([h[2] for h in hits], pa.int32()),
                        "end": pa.array([h[3] for h in hits], pa.int64()),
                    }
                )

        item_type = {"bigint": pa.int64(), "int": pa.int32()}.get(item_kind, pa.string())
        part = rows.mapInArrow(search, f"`{key}` {kind}, item {item_kind}, edits int, end long")
        found = part if found is None else found.unionByName(part)
    return found


def _holds_passage(block: Broadcast):
    """A column function that tells which texts hold a passage of the block's items."""

    @F.pandas_udf("boolean")
    def holds(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        passages = Passages(block.value, LEAST_CHARS)
        for texts in batches:
            yield pd.Series([bool(passages.find(t, first=True)) for t in texts], dtype=bool)

    return holds


def without_leaks(docs: DataFrame, items: DataFrame, text: str = "text", item_text: str = "text") -> DataFrame:
    """``docs`` without the rows that hold a benchmark passage; columns unchanged.

    Items of fewer than ``LEAST_CHARS`` characters drop nothing.
    """
    for block in _blocks(items, item_text, item_text):
        docs = docs.filter(~_holds_passage(docs.sparkSession.sparkContext.broadcast(block))(F.col(text)))
    return docs
