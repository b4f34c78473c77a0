"""Near-duplicate groups by SimHash and a self-join over a binary trie.

A fingerprint holds one majority bit for each bit position of the hashes of a
text's word shingles. Two texts are linked if their fingerprints differ in at
most ``max_bits`` bits. Equal fingerprints are joined first, so a group of
copies costs one entry however large it is.

The 64 bits are cut into ``max_bits + 1`` blocks. Two linked fingerprints agree
in one block at least. The other bits are cut likewise, and one of those pieces
agrees too. Each fingerprint is sent to one subtrie per block and piece, whose bits
are the path to its root, so a block that very many fingerprints share is spread
by their pieces. There the trie is joined with itself: pairs of nodes descend
together, differing bits add up, and a pair is dropped once they exceed the
budget. Only a spanning forest of the links leaves a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbonfold.llm.components import components
from carbonfold.llm.text import saved

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
#: Node pairs of at most so many fingerprint pairs are compared directly.
LEAF_PAIRS = 16
#: Node pairs that descend together; bounds the memory of a traversal.
FRONTIER = 1 << 18


def simhash(text: str | None, size: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of the word shingles; A-Z lower-cased, ASCII white space separates words.

    A text of fewer than ``size`` words is one shingle; one without words, or NULL, has hash 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()]
    ends = (ends - 1).tolist()[min(size, len(words)) - 1 :]
    shingles = [joined[a:b] for a, b in zip(starts, ends)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, len(shingles))
    bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
    ones = bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(shingles)).tobytes(), "big")


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = SHINGLE_WORDS) -> DataFrame:
    """(key, fingerprint) for every row, the fingerprint as a signed 64-bit number."""

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, size) for t in texts], np.uint64).view(np.int64))

    return docs.select(key, fingerprint(F.col(text)).alias("fingerprint"))


def _union(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> bool:
    """Join the sets of i[k] and j[k] in ``root``, where a set's root is its least member."""
    changed = False
    while True:
        a, b = root[i], root[j]
        apart = a != b
        if not apart.any():
            return changed
        changed = True
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(up := root[root], root):
            root[:] = up


def trie_links(values: np.ndarray, group: np.ndarray, free_bits: int, max_bits: int) -> np.ndarray:
    """Root index of each value's linked set, joining the trie of every group with itself.

    ``values`` are distinct within a group and sorted by group and value; members of a
    group differ only in the lowest ``free_bits`` bits. Node pairs whose members are
    already in one set are skipped, which keeps dense groups from costing all their pairs.
    """
    n = len(values)
    root = np.arange(n)
    edge = np.flatnonzero(np.r_[True, group[1:] != group[:-1], True])
    lo, hi = edge[:-1], edge[1:]
    big = hi - lo > 1
    lo, hi = lo[big], hi[big]
    stack = [(free_bits, lo, hi, lo, hi, np.zeros(len(lo), np.int8))]
    mixed = np.arange(n)  # grows wherever neighbours lie in different sets
    while stack:
        bit, alo, ahi, blo, bhi, diff = stack.pop()
        if len(alo) > FRONTIER:
            half = len(alo) // 2
            stack += [(bit, *(x[k] for x in (alo, ahi, blo, bhi, diff))) for k in (slice(half, None), slice(half))]
            continue
        done = (mixed[ahi - 1] == mixed[alo]) & (mixed[bhi - 1] == mixed[blo]) & (root[alo] == root[blo])
        small = ((ahi - alo) * (bhi - blo) <= LEAF_PAIRS) | (bit == 0)
        leaf = small & ~done
        if leaf.any():
            width, pairs = (bhi - blo)[leaf], ((ahi - alo) * (bhi - blo))[leaf]
            at = np.arange(pairs.sum()) - np.repeat(np.cumsum(pairs) - pairs, pairs)
            i = np.repeat(alo[leaf], pairs) + at // np.repeat(width, pairs)
            j = np.repeat(blo[leaf], pairs) + at % np.repeat(width, pairs)
            near = np.bitwise_count(values[i] ^ values[j]) <= max_bits
            if _union(root, i[near], j[near]):
                mixed = np.cumsum(np.r_[0, root[1:] != root[:-1]])
        down = ~small & ~done
        if not down.any():
            continue
        alo, ahi, blo, bhi, diff = (x[down] for x in (alo, ahi, blo, bhi, diff))
        bit -= 1
        ones = np.r_[0, np.cumsum((values >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)]
        amid, bmid = ahi - (ones[ahi] - ones[alo]), bhi - (ones[bhi] - ones[blo])
        same = alo == blo
        children = [
            (alo, amid, blo, bmid, diff),
            (amid, ahi, bmid, bhi, diff),
            (alo, amid, bmid, bhi, diff + 1),
            tuple(x[~same] for x in (amid, ahi, blo, bmid, diff + 1)),
        ]
        alo, ahi, blo, bhi, diff = (np.concatenate(x) for x in zip(*children))
        keep = (ahi > alo) & (bhi > blo) & (diff <= max_bits)
        stack.append((bit, *(x[keep] for x in (alo, ahi, blo, bhi, diff))))
    return root


@dataclass(frozen=True)
class Cut:
    """One block of a fingerprint, and one piece of its other bits, as ranges counted from the highest bit."""

    block: tuple[int, int]
    piece: tuple[int, int]  # counted from the end of the block, around the fingerprint

    @staticmethod
    def all(max_bits: int) -> list[Cut]:
        """The cuts of which every two fingerprints within ``max_bits`` bits agree in one at least."""
        blocks = _ranges(64, max_bits + 1)
        return [Cut(block, piece) for block in blocks for piece in _ranges(64 - block[1] + block[0], max_bits + 1)]

    @property
    def other_bits(self) -> int:
        return 64 - self.block[1] + self.block[0]

    @property
    def free_bits(self) -> int:
        return self.other_bits - self.piece[1] + self.piece[0]

    @property
    def mask(self) -> int:
        """The bits of the block and the piece, as a signed number."""
        places = [*range(*self.block), *((self.block[1] + at) % 64 for at in range(*self.piece))]
        bits = sum(1 << (63 - at) for at in places)
        return bits - (1 << 64) if bits >> 63 else bits

    def first(self, values: np.ndarray) -> np.ndarray:
        """``values`` with their bits moved so that the block comes first and the piece second."""
        turned = _turned(values, self.block[0], 64)
        others = np.uint64((1 << self.other_bits) - 1)
        return (turned & ~others) | _turned(turned & others, self.piece[0], self.other_bits)


def _ranges(bits: int, parts: int) -> list[tuple[int, int]]:
    return [(bits * k // parts, bits * (k + 1) // parts) for k in range(parts)]


def _turned(values: np.ndarray, by: int, width: int) -> np.ndarray:
    """The lowest ``width`` bits of ``values``, which has no others, turned left."""
    if by == 0:
        return values
    return ((values << np.uint64(by)) | (values >> np.uint64(width - by))) & np.uint64((1 << width) - 1)


def links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Edges (a, b) that connect all distinct fingerprints within ``max_bits`` bits."""
    cuts = Cut.all(max_bits)

    def path(k: int, cut: Cut):
        return F.struct(F.lit(k).cast("short").alias("cut"), F.col("fingerprint").bitwiseAND(cut.mask).alias("path"))


    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = [(b["cut"].to_numpy(np.int16), b["fingerprint"].to_numpy(np.int64)) for b in batches]
        if not rows:
            return
        at, values = (np.concatenate(column) for column in zip(*rows))
        for k, cut in enumerate(cuts):
            mine = values[at == k]
            moved = cut.first(mine.view(np.uint64))
            order = np.argsort(moved)
            mine, moved = mine[order], moved[order]
            root = trie_links(moved, moved >> np.uint64(cut.free_bits), cut.free_bits, max_bits)
            linked = np.flatnonzero(root != np.arange(len(root)))
            yield pd.DataFrame({"a": mine[linked], "b": mine[root[linked]]})

    paths = F.array(*(path(k, cut) for k, cut in enumerate(cuts)))
    subtries = prints.select("fingerprint").distinct().select("fingerprint", F.inline(paths))
    return subtries.repartition("cut", "path").select("cut", "fingerprint").mapInPandas(join, "a long, b long")


def near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    size: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """(key, fingerprint as 16 hex digits, component_id) for every row of ``docs``.

    component_id is the least key reachable over links, the row's own included.
    Texts without words share fingerprint 0 and are linked like any others. Rows
    with a NULL key get a fingerprint, but never name a component.
    """
    prints = saved(fingerprints(docs, key, text, size))
    roots = components(links(prints, max_bits)).withColumnRenamed("node", "fingerprint")
    firsts = prints.groupBy("fingerprint").agg(F.min(key).alias("first"))
    sets = firsts.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    least = sets.groupBy("root").agg(F.min("first").alias("component_id"))
    named = sets.join(least, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        key, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def first_of_each_group(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the rows whose group has a row with a smaller key; columns unchanged."""
    dropped = near_duplicates(docs, key, text).filter(F.col(key) != F.col("component_id")).select(key)
    return docs.join(dropped, key, "left_anti").select(*docs.columns)
