"""Document fingerprints made of the hashes of a text's word shingles.

A sketch holds every hash below ``2**64 / scale``, the same fixed fraction of the
shingles of every text. So the overlap of two sketches estimates the share of the
shorter text's shingles that the longer one contains, however unequal the texts,
and sketches of parts merge into the sketch of the whole by union. A text none of
whose hashes lies below the threshold keeps its smallest one. A text with fewer
words than a shingle is one shingle of its own, which no longer text has.

The estimate is the better the more shingles the shorter text has. With half of
the hashes it is off by 0.05 on average for texts of up to 120 words that share at
least 0.3 of their shingles; a ``scale`` of 1 keeps all hashes and is exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from carbonfold.llm.text import parts

SHINGLE_WORDS = 5
SCALE = 2

_BASE = 0x9E3779B97F4A7C15
_STEP = 0xD6E8FEB86659FD93
_tables: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """Powers of ``base`` modulo 2**64, at least ``n`` of them."""
    if len(_tables.get(base, ())) < n:
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        _tables[base] = np.cumprod(steps, dtype=np.uint64)
    return _tables[base]


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread hash values evenly over 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _sketch_part(texts: list[str], size: int, scale: int) -> list[np.ndarray]:
    encoded = [t.encode("utf-8", "surrogatepass") for t in texts]
    raw = np.frombuffer(b"\n".join(encoded) + b"\n", np.uint8)
    ends = np.cumsum([len(e) + 1 for e in encoded])
    inside = (raw > 32).astype(np.int8)
    turn = np.diff(inside, prepend=np.int8(0))
    start, stop = np.flatnonzero(turn == 1), np.flatnonzero(turn == -1)
    if not len(start):
        return [np.zeros(0, np.uint64)] * len(texts)
    rolling = np.cumsum(raw * _powers(_BASE, len(raw))[: len(raw)], dtype=np.uint64)
    rolling = np.concatenate([np.zeros(1, np.uint64), rolling])
    # Dividing by the power at its start makes a word's hash independent of its place.
    word = _mixed((rolling[stop] - rolling[start]) * _powers(pow(_BASE, -1, 2**64), len(raw))[start])
    doc = np.searchsorted(ends, start, side="right")
    n = len(word)
    hashes = word.copy()
    whole = np.ones(n, bool)
    weight = 1
    for k in range(1, size):
        weight = weight * _STEP % 2**64
        same = np.zeros(n, bool)
        same[: n - k] = doc[k:] == doc[: n - k]
        hashes[: n - k] += np.where(same[: n - k], word[k:] * np.uint64(weight), np.uint64(0))
        whole = same
    hashes = _mixed(hashes)
    first = np.r_[True, doc[1:] != doc[:-1]]
    short = np.bincount(doc, minlength=len(texts))[doc] < size
    shingle = whole | (first & short)  # a text of too few words is one shingle
    doc, hashes = doc[shingle], hashes[shingle]
    heads = np.flatnonzero(np.r_[True, doc[1:] != doc[:-1]])
    least = np.zeros(len(texts), np.uint64)
    least[doc[heads]] = np.minimum.reduceat(hashes, heads)
    kept = (hashes <= np.uint64((2**64 - 1) // scale)) | (hashes == least[doc])
    doc, hashes = doc[kept], hashes[kept]
    order = np.lexsort((hashes, doc))
    doc, hashes = doc[order], hashes[order]
    new = np.r_[True, (doc[1:] != doc[:-1]) | (hashes[1:] != hashes[:-1])]
    doc, hashes = doc[new], hashes[new]
    return np.split(hashes, np.searchsorted(doc, np.arange(1, len(texts))))


def sketches(texts: Iterable[str | None], size: int = SHINGLE_WORDS, scale: int = SCALE) -> list[np.ndarray]:
    """The sorted sketch of each text; empty for NULL and for texts without words."""
    return [s for part in parts(texts) for s in _sketch_part(part, size, scale)]


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Share of the smaller sketch's hashes that the other has; 1 for two empty sketches."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    return len(np.intersect1d(a, b, assume_unique=True)) / min(len(a), len(b))


def merged(a: np.ndarray, b: np.ndarray, scale: int = SCALE) -> np.ndarray:
    """The sketch of two texts' shingles taken together, from their sketches."""
    both = np.union1d(a, b)
    below = both[both <= np.uint64((2**64 - 1) // scale)]
    return below if len(below) else both[:1]


def to_text(sketch: np.ndarray) -> str:
    """A sketch as lower-case hex, 16 digits a hash."""
    return sketch.astype(">u8").tobytes().hex()


def from_text(text: str) -> np.ndarray:
    """The sketch that ``to_text`` wrote."""
    return np.frombuffer(bytes.fromhex(text), ">u8").astype(np.uint64)


def fingerprint_columns(
    df: DataFrame,
    keep: list[str],
    prints: dict[str, str],
    likeness: dict[str, tuple[str, str]],
    size: int = SHINGLE_WORDS,
    scale: int = SCALE,
) -> DataFrame:
    """Fingerprint text columns of ``df`` and measure containment between them, row by row.

    ``prints`` maps an output column to the text column it fingerprints; ``likeness``
    maps an output column to the two text columns it compares. Columns of ``keep``
    pass through; all others are left out.
    """
    texts = sorted({*prints.values(), *(c for pair in likeness.values() for c in pair)})
    kinds = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    schema = [f"`{c}` {kinds[c]}" for c in keep] + [f"`{c}` string" for c in prints] + [f"`{c}` double" for c in likeness]

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = {c: sketches(batch[c].to_pylist(), size, scale) for c in texts}
            out = {c: batch[c] for c in keep}
            out |= {c: pa.array([to_text(s) for s in own[t]], pa.string()) for c, t in prints.items()}
            out |= {
                c: pa.array([containment(a, b) for a, b in zip(own[x], own[y])], pa.float64())
                for c, (x, y) in likeness.items()
            }
            yield pa.RecordBatch.from_pydict(out)

    return df.select(*keep, *(c for c in texts if c not in keep)).mapInArrow(sketch, ", ".join(schema))
