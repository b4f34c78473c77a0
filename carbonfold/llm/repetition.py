"""Passages in which the same words come round again and again.

A run is a stretch of words that repeats with some period at least four times
over (and is six words long or more), and cannot be made longer on either side.
Each is found from a seed: two equal word sequences in one text, a period apart.

Periods are taken in ranges that double. A run of a period in [q, 2q) overlaps
itself, moved by that period, in at least 3q words, so sequences of that length
are indexed. Within a run such a sequence comes next exactly one smallest period
later, so only each occurrence and the next one need a look, however often it
occurs. A pair is extended along its lag in both directions, unless an earlier
extension with the same lag has already passed it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_WORDS = 6
LEAST_REPEATS = 4

RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _repeated(grams: np.ndarray, shift: int) -> np.ndarray:
    """Numbers of the sequences made of the grams at i and i + shift; -1 for those that occur once."""
    n = max(len(grams) - shift, 0)
    left, right = grams[:n], grams[shift:]
    at = np.flatnonzero((left >= 0) & (right >= 0))
    _, number, count = np.unique(left[at] * len(grams) + right[at], return_inverse=True, return_counts=True)
    out = np.full(n, -1)
    again = count[number] > 1
    out[at[again]] = number[again]
    return out


def _next_occurrences(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each place of a repeated sequence, in text order, and how far on the next one is."""
    at = np.flatnonzero(grams >= 0)
    at = at[np.argsort(grams[at], kind="stable")]
    pairs = np.flatnonzero(grams[at[1:]] == grams[at[:-1]])
    pairs = pairs[np.argsort(at[pairs])]
    return at[pairs], at[pairs + 1] - at[pairs]


def _matching(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading items of ``a`` and ``b`` are equal, compared in growing chunks."""
    n, done, size = min(len(a), len(b)), 0, 32
    while done < n:
        differ = a[done : min(done + size, n)] != b[done : min(done + size, n)]
        if differ.any():
            return done + int(differ.argmax())
        done, size = done + len(differ), size * 2
    return n


def runs(words: list) -> list[tuple[int, int, int]]:
    """(start, length, smallest period) of every run of ``words``, in order."""
    numbers: dict = {}
    text = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    found = []
    three = _repeated(_repeated(text, 1), 1)  # sequences of three words
    least, grams = 1, _repeated(three, 2)  # a run of period 1 overlaps itself in five words
    while (grams >= 0).any():
        covered: dict[int, int] = {}  # how far the extensions of each lag have come
        places, lags = _next_occurrences(grams)
        near = (lags >= least) & (lags < 2 * least)
        for i, lag in zip(places[near].tolist(), lags[near].tolist()):
            if covered.get(lag, 0) > i:
                continue
            start = i - _matching(text[:i][::-1], text[: i + lag][::-1])
            covered[lag] = i + _matching(text[i:], text[i + lag :])
            length = covered[lag] + lag - start
            if length >= max(LEAST_WORDS, LEAST_REPEATS * lag):
                found.append((start, length, lag))
        grams = _repeated(three, 3) if least == 1 else _repeated(grams, 3 * least)
        least *= 2
    return sorted(found, key=lambda r: (r[0], r[2]))


def without_repeats(words: list, found: list[tuple[int, int, int]]) -> list:
    """``words`` without those that a run holds after its first period."""
    if not found:
        return words
    depth = np.zeros(len(words) + 1, np.int64)
    for start, length, period in found:
        depth[start + period] += 1
        depth[start + length] -= 1
    return [w for w, inside in zip(words, np.cumsum(depth).tolist()) if not inside]


def periodic_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, words, runs, collapsed) of every row of ``docs``.

    Words are separated by ASCII white space. ``words`` counts them, ``runs`` lists the runs by word
    number, and ``collapsed`` is the text with every run cut to its first period, words joined by one
    space. NULL and blank texts have no words, no runs and an empty ``collapsed``. Repeated rows get
    equal results; other columns are left out.
    """
    kind = dict(docs.dtypes)[key]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, all_runs, collapsed = [], [], []
            for own in batch["text"].cast(pa.binary()):
                words = (own.as_py() or b"").split()
                found = runs(words)
                counts.append(len(words))
                all_runs.append([{"start": s, "length": n, "period": p} for s, n, p in found])
                collapsed.append(b" ".join(without_repeats(words, found)))
            columns = [
                batch["id"],
                pa.array(counts, pa.int64()),
                pa.array(all_runs, RUNS),
                pa.array(collapsed, pa.binary()).cast(pa.string()),
            ]
            yield pa.RecordBatch.from_arrays(columns, [key, "words", "runs", "collapsed"])

    schema = f"`{key}` {kind}, words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return docs.select(F.col(key).alias("id"), F.col(text).alias("text")).mapInArrow(search, schema)
