"""Hard negatives for contrastive training: rows of other labels almost as close to an anchor as its positives.

Rows are searched through an inverted multi-index. Each half of the vectors has
a codebook of its own, and a row lies in the cell of its two nearest codewords.
For an anchor, a codeword bounds the half-score of its rows by the score of the
codeword plus the anchor's length times the codeword's radius. A heap yields the
cells by the sum of the two bounds, highest first, so a search ends as soon as
no cell left can change what it has found. Results are therefore exact; the
codebooks only decide how soon a search can end.

Rows and anchors are dealt into blocks of bounded size, and each block of rows
is searched for each block of anchors: no task holds more than one of each.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carbonfold.llm.text import bounded_sample


@dataclass(frozen=True)
class Settings:
    """``low`` and ``high`` bound a negative's score, in percent of the positive's.

    Components are compared as the whole numbers floor(``scale`` * x). ``sample`` bounds the rows that
    the ``codewords`` of each half are fitted on, ``block`` the rows or anchors in a block.
    """

    positives: int = 5
    negatives: int = 5
    low: int = 80
    high: int = 100
    scale: int = 256
    sample: int = 4_096
    codewords: int = 8
    block: int = 16_384


def codebook(points: np.ndarray, codewords: int, turns: int = 10) -> np.ndarray:
    """Centres of ``points`` by k-means, at most ``codewords`` of them."""
    centres = np.unique(points, axis=0)
    centres = centres[np.linspace(0, len(centres) - 1, min(codewords, len(centres))).astype(int)]
    for _ in range(turns):
        own = nearest(points, centres)
        for c in np.unique(own):
            centres[c] = points[own == c].mean(axis=0)
    return centres


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The number of the closest centre of each point."""
    return np.argmin((centres**2).sum(axis=1) - 2 * points @ centres.T, axis=1)


class Found:
    """The best ``k`` (score, id) pairs of those offered with a score from ``low`` to ``high``."""

    def __init__(self, k: int, low: float, high: float) -> None:
        self.k, self.floor, self.high = k, low, high
        self.scores, self.ids = np.zeros(0), np.zeros(0, np.int64)

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        fits = (scores >= self.floor) & (scores <= self.high)
        if not fits.any():
            return
        scores, ids = np.r_[self.scores, scores[fits]], np.r_[self.ids, ids[fits]]
        best = np.lexsort((ids, -scores))[: self.k]
        self.scores, self.ids = scores[best], ids[best]
        if len(best) == self.k:
            self.floor = self.scores[-1]


class MultiIndex:
    """One block of rows, in cells of two half-space codebooks."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, books: list[np.ndarray]) -> None:
        self.half = books[0].shape[1]
        self.books, own = books, []
        self.radius = []
        for points, centres in zip(self.halves(vectors), books):
            near = nearest(points, centres)
            radius = np.full(len(centres), -np.inf)
            np.maximum.at(radius, near, np.sqrt(((points - centres[near]) ** 2).sum(axis=1)))
            own.append(near)
            self.radius.append(radius)
        cell = own[0] * len(books[1]) + own[1]
        order = np.argsort(cell, kind="stable")
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.start = np.searchsorted(cell[order], np.arange(len(books[0]) * len(books[1]) + 1))

    def halves(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return x[..., : self.half], x[..., self.half :]

    def cells(self, query: np.ndarray) -> Iterator[tuple[float, slice]]:
        """The highest score that a cell's rows can have, and the rows: best cells first."""
        bounds, order = [], []
        for part, centres, radius in zip(self.halves(query), self.books, self.radius):
            bound = np.where(np.isfinite(radius), centres @ part + np.linalg.norm(part) * radius, -np.inf)
            best = np.argsort(-bound)[: np.isfinite(bound).sum()]
            bounds.append(bound[best].tolist())
            order.append(best.tolist())
        if not bounds[0]:
            return
        heap, seen = [(-bounds[0][0] - bounds[1][0], 0, 0)], {(0, 0)}
        while heap:
            bound, i, j = heapq.heappop(heap)
            cell = order[0][i] * len(self.books[1]) + order[1][j]
            if self.start[cell] < self.start[cell + 1]:
                yield 1e-3 - bound, slice(self.start[cell], self.start[cell + 1])  # scores are whole numbers
            for i, j in ((i + 1, j), (i, j + 1)):
                if i < len(bounds[0]) and j < len(bounds[1]) and (i, j) not in seen:
                    seen.add((i, j))
                    heapq.heappush(heap, (-bounds[0][i] - bounds[1][j], i, j))

    def search(self, query: np.ndarray, wanted, windows: list[Found]) -> None:
        """Fill ``windows`` from the rows for which ``wanted(ids, labels)`` holds."""
        floor = min((w.floor for w in windows), default=np.inf)
        for bound, rows in self.cells(query):
            if bound < floor:
                return  # every window is certain
            scores = self.vectors[rows] @ query
            fits = np.flatnonzero((scores >= floor) & wanted(self.ids[rows], self.labels[rows]))
            if len(fits):
                for w in windows:
                    w.offer(scores[fits], self.ids[rows][fits])
                floor = min(w.floor for w in windows)


def _arrays(table: pa.Table, dims: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and vectors (zeros after the end of a short one), one row for each id."""
    ids = table["id"].to_numpy()
    labels = table["label"].to_numpy()
    vectors = np.zeros((len(ids), dims))
    column = table["vector"].combine_chunks()
    length = np.asarray(column.value_lengths(), np.int64)
    vectors[np.arange(dims) < length[:, None]] = column.flatten().to_numpy()
    if len(np.unique(ids)) < len(ids):
        order = sorted(range(len(ids)), key=lambda i: (ids[i], labels[i], vectors[i].tolist()))
        order = np.array(order)[np.unique(ids[order], return_index=True)[1]]
        ids, labels, vectors = ids[order], labels[order], vectors[order]
    return ids, labels, vectors


def mine(
    rows: DataFrame,
    anchors: Column,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    settings: Settings = Settings(),
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows where ``anchors`` holds.

    An anchor's positives are the other rows of its label with the highest scores; a positive's negatives
    the highest-scoring rows of other labels within the score bounds. Ties go to the smaller id. Keys and
    labels are whole numbers, and a score is the inner product of two vectors, exact up to 2**53.

    Rows with a NULL key, label or vector, or with a NULL or non-finite component, take no part. Keys should be
    unique: of rows that share one, that with the least label and vector counts. A shorter vector is filled with
    zeros. Anchors without a positive, and positives without a negative, have no row.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * settings.scale).cast("double"))
    valid = rows.dropna(subset=[key, label, vector]).filter(finite).select(
        F.col(key).cast("long").alias("id"),
        F.col(label).cast("long").alias("label"),
        whole.alias("vector"),
        anchors.alias("anchor"),
    )
    total, asking, dims = valid.agg(F.count("*"), F.count_if("anchor"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    row_blocks, anchor_blocks = (-(-max(n, 1) // settings.block) for n in (total, asking))

    sample = bounded_sample(valid, "id", settings.sample).select("id", "label", "vector").toArrow()
    known = _arrays(sample, dims)[2] if total else np.zeros((1, dims))
    books = [codebook(part, settings.codewords) for part in (known[:, : dims // 2], known[:, dims // 2 :])]

    def in_block(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    def all_blocks(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    held = valid.select(
        "id", "label", "vector", in_block(row_blocks).alias("row_block"), all_blocks(anchor_blocks).alias("anchor_block")
    )
    asked = valid.filter("anchor").select(*(F.col(c).alias(c) for c in ("id", "label", "vector")))

    def in_pairs_of_blocks(queries: DataFrame, search, schema: str) -> DataFrame:
        queries = queries.select("*", in_block(anchor_blocks).alias("anchor_block"), all_blocks(row_blocks).alias("row_block"))
        pair = ["row_block", "anchor_block"]
        return held.groupBy(*pair).cogroup(queries.groupBy(*pair)).applyInArrow(search, schema)

    def closest_positives(block: pa.Table, queries: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if len(block) and len(queries):
            index = MultiIndex(*_arrays(block, dims), books)
            for own, kind, query in zip(*_arrays(queries, dims)):
                best = Found(settings.positives, -np.inf, np.inf)
                index.search(query, lambda ids, labels: (labels == kind) & (ids != own), [best])
                out += [(own, i, s) for i, s in zip(best.ids, best.scores)]
        return _table(out, ["anchor_id", "positive_id", "positive_score"])

    def window(positive_score: int) -> Found:
        low, high = -(-settings.low * positive_score // 100), settings.high * positive_score // 100
        return Found(settings.negatives, low, high)

    def closest_negatives(block: pa.Table, queries: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if len(block) and len(queries):
            index = MultiIndex(*_arrays(block, dims), books)
            positives = dict(zip(queries["id"].to_pylist(), queries["positives"].to_pylist()))
            for own, kind, query in zip(*_arrays(queries, dims)):
                windows = [(p["positive_id"], p["positive_score"], window(p["positive_score"])) for p in positives[own]]
                index.search(query, lambda ids, labels: labels != kind, [w for _, _, w in windows])
                out += [(own, p, s, i, n) for p, s, w in windows for i, n in zip(w.ids, w.scores)]
        return _table(out, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    found = in_pairs_of_blocks(asked, closest_positives, "anchor_id long, positive_id long, positive_score long")
    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    found = found.withColumn("place", F.row_number().over(best)).filter(F.col("place") <= settings.positives)
    found = found.groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")
    )
    negatives = in_pairs_of_blocks(
        asked.join(found, "id"),
        closest_negatives,
        "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long",
    )
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = negatives.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= settings.negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def _table(rows: list[tuple], names: list[str]) -> pa.Table:
    """A table of whole numbers."""
    columns = np.array(rows, np.int64).reshape(len(rows), len(names)).T
    return pa.table({name: pa.array(np.ascontiguousarray(c)) for name, c in zip(names, columns)})
