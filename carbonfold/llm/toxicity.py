"""Toxicity scores from the nearest labelled examples.

Examples and texts are TF-IDF vectors over all terms that examples share. A term
whose examples are toxic unusually often, or unusually seldom, weighs more, so that
texts are near each other for what tells the labels apart before what they are about.

The nearest examples by exact cosine are found in an inverted index. Terms that many
examples hold have a full row of weights there instead of a posting list, which is
faster to add up. Neighbours vote with their similarity, and the votes are
calibrated on the examples themselves, each scored without its own vote.

The labelled sample is bounded by ``Settings.examples``; document frequencies
come from the whole corpus.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carbonfold.llm.text import bounded_sample, saved

TERM = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class Settings:
    """``examples`` bounds the labelled sample, ``terms`` the vocabulary (the most frequent ones stay)."""

    examples: int = 4_000
    terms: int = 100_000
    least_examples: int = 5  # examples that must hold a term before their labels count
    neighbours: int = 15
    one_in: int = 8  # terms that more than one example in so many holds are frequent


def words_of(text: str | None) -> list[str]:
    """The runs of letters of a text, lower-cased."""
    return TERM.findall((text or "").lower())


def terms_of(text: str | None) -> Counter:
    """How often a text holds each lower-cased run of letters."""
    return Counter(words_of(text))


def frequencies(rows: DataFrame, known: dict[str, int] | None = None) -> DataFrame:
    """(term, n, n_toxic): rows that hold each term, and those with a label above 0, from (text, label) rows.

    With ``known``, only its terms are counted.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        all_texts, toxic = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist()):
                own = set(words_of(text))
                own = own if known is None else own & known.keys()
                all_texts.update(own)
                if label:
                    toxic.update(own)
        columns = [all_texts.keys(), all_texts.values(), [toxic[t] for t in all_texts]]
        kinds = [pa.string(), pa.int64(), pa.int64()]
        arrays = [pa.array(c, kind) for c, kind in zip(columns, kinds)]
        yield pa.RecordBatch.from_arrays(arrays, ["term", "n", "n_toxic"])

    counts = rows.select("text", "label").mapInArrow(count, "term string, n long, n_toxic long")
    return counts.groupBy("term").agg(F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic"))


def vector(counts: Counter, index: dict[str, int], weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of a text's known terms and their weights, of unit length; both empty without such a term."""
    own = [t for t in counts if t in index]
    at = np.array([index[t] for t in own], np.int64)
    weight = (1 + np.log(np.array([counts[t] for t in own], float))) * weights[at]
    return at, weight / (np.sqrt((weight**2).sum()) or 1)


def _spans(start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges [start, stop), one range after the other, and the range of each."""
    length = stop - start
    of = np.repeat(np.arange(len(start)), length)
    return np.arange(len(of)) + (start - np.cumsum(length) + length)[of], of


class Neighbours:
    """Exact nearest examples by cosine: full rows of weights for frequent terms, posting lists for the others."""

    def __init__(self, vectors: list[tuple[np.ndarray, np.ndarray]], n_terms: int, one_in: int) -> None:
        """A term that more than one example in ``one_in`` holds is frequent."""
        heaviest = [t[np.argsort(-w, kind="stable")[:3]].tolist() for t, w in vectors]
        self.order = np.array(sorted(range(len(vectors)), key=heaviest.__getitem__), np.int64)
        rows = np.repeat(np.arange(len(vectors)), [len(vectors[i][0]) for i in self.order])
        terms = np.concatenate([*(vectors[i][0] for i in self.order), np.zeros(0, np.int64)])
        weights = np.concatenate([*(vectors[i][1] for i in self.order), np.zeros(0)])
        frequent = np.bincount(terms, minlength=n_terms) * one_in > len(vectors)
        self.full_row = np.where(frequent, np.cumsum(frequent) - 1, -1)
        full = frequent[terms]
        self.full = np.zeros((frequent.sum(), len(vectors)))
        self.full[self.full_row[terms[full]], rows[full]] = weights[full]
        rows, terms, weights = rows[~full], terms[~full], weights[~full]
        by_term = np.lexsort((rows, terms))
        self.rows, self.weights = rows[by_term], weights[by_term]
        self.term_start = np.searchsorted(terms[by_term], np.arange(n_terms + 1))

    def nearest(self, query: tuple[np.ndarray, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples most similar to ``query`` (ties: in index order) and their similarities above 0."""
        terms, weights = query
        row = self.full_row[terms]
        full = row >= 0
        postings, of = _spans(self.term_start[terms], self.term_start[terms + 1])
        frequent = np.zeros(len(self.full))
        frequent[row[full]] = weights[full]
        similar = frequent @ self.full
        similar += np.bincount(self.rows[postings], weights[of] * self.weights[postings], len(similar))
        least = np.partition(similar, -k)[-k] if k < len(similar) else 0.0
        hit = np.flatnonzero((similar > 0) & (similar >= least - 1e-12))
        best = hit[np.lexsort((hit, -np.round(similar[hit], 12)))[:k]]
        return self.order[best], similar[best]


def monotone(raw: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Points of a non-decreasing curve from raw votes to observed shares of toxic examples."""
    levels, at = np.unique(raw, return_inverse=True)
    pools: list[list[float]] = []  # sum of labels, rows, sum of raw votes
    for hits, rows, x in zip(np.bincount(at, label), np.bincount(at), levels):
        pools.append([hits, rows, rows * x])
        while len(pools) > 1 and pools[-2][0] / pools[-2][1] >= pools[-1][0] / pools[-1][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    hits, rows, x = np.array(pools).T
    return x / rows, (hits + 0.5) / (rows + 1)


@dataclass
class ToxicityModel:
    """Everything a task needs to score a text."""

    terms: dict[str, int]
    weights: np.ndarray
    index: Neighbours
    labels: np.ndarray
    ids: list
    curve: tuple[np.ndarray, np.ndarray]
    prior: float  # share of toxic examples
    neighbours: int

    def vote(self, query: tuple[np.ndarray, np.ndarray], left_out: int = -1) -> tuple[float, np.ndarray, np.ndarray]:
        """Similarity-weighted share of toxic neighbours, and the neighbours with their similarities."""
        near, similar = self.index.nearest(query, self.neighbours + (left_out >= 0))
        if left_out >= 0:
            other = near != left_out
            near, similar = near[other][: self.neighbours], similar[other][: self.neighbours]
        share = float(similar @ self.labels[near])
        return (share + 0.1 * self.prior) / (similar.sum() + 0.1), near, similar

    def score(self, text: str | None) -> tuple[float, list, list[float]]:
        """Calibrated score with the ids and similarities of the examples behind it."""
        query = vector(terms_of(text), self.terms, self.weights)
        if not len(query[0]):
            return self.prior, [], []
        raw, near, similar = self.vote(query)
        return float(np.interp(raw, *self.curve)), [self.ids[i] for i in near], similar.tolist()


def fit(docs: DataFrame, examples: DataFrame, settings: Settings) -> ToxicityModel:
    """A model from (id, text, label) examples and the document frequencies of all of ``docs``.

    Examples with equal texts count once, with the greatest label and the least id.
    """
    examples = saved(examples.groupBy("text").agg(F.min("id").alias("id"), F.max("label").alias("label")))
    shared = frequencies(examples).filter("n > 1").orderBy(F.desc("n"), "term").limit(settings.terms).collect()
    terms = {r.term: i for i, r in enumerate(shared)}
    toxic_examples, total = examples.agg(F.count_if(F.col("label") > 0), F.count("*")).first()
    prior = (toxic_examples + 0.5) / (total + 1)

    held = np.zeros(len(terms))
    corpus = frequencies(docs.select("text", F.lit(0).alias("label")), terms)
    for term, n, _ in corpus.collect():
        held[terms[term]] = n
    n, toxic = np.array([(r.n, r.n_toxic) for r in shared], float).reshape(-1, 2).T
    errors = np.abs(toxic - n * prior) / np.sqrt(n * prior * (1 - prior))
    telling = np.where(n >= settings.least_examples, np.maximum(errors, 1), 1)
    weights = (np.log((1 + docs.count()) / (1 + held)) + 1) * telling

    # One example's text and terms are held at a time; only the vectors stay.
    rows = [(r.id, float(r.label > 0), vector(terms_of(r.text), terms, weights)) for r in examples.toLocalIterator()]
    rows.sort(key=lambda r: r[:2])
    labels = np.array([label for _, label, _ in rows])
    vectors = [v for _, _, v in rows]
    index = Neighbours(vectors, len(terms), settings.one_in)
    flat = np.array([0.0, 1.0]), np.array([0.0, 1.0])
    model = ToxicityModel(terms, weights, index, labels, [i for i, _, _ in rows], flat, prior, settings.neighbours)
    votes = [(model.vote(v, i)[0], labels[i]) for i, v in enumerate(vectors) if len(v[0])]
    if votes:
        model.curve = monotone(*np.array(votes).T)
    return model


def score(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    usable: Column | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """(key, score, neighbours, similarities) of every row of ``docs``.

    ``labels`` holds (key, label) rows; only those where ``usable`` holds teach
    the model. NULL keys and labels teach nothing. Texts without a term that
    examples share, empty ones included, get the share of toxic examples.
    Neighbours are the ids of the examples that voted, most similar first.
    Repeated rows each get the same score.
    """
    known = labels.filter(F.col(key).isNotNull() & F.col(label).isNotNull())
    if usable is not None:
        known = known.filter(usable)
    known = known.groupBy(F.col(key).alias("id")).agg(F.max(label).alias("label"))
    known = saved(bounded_sample(known, "id", settings.examples))  # ids and labels only
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    model = fit(texts, texts.join(F.broadcast(known), "id"), settings)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = dict(docs.dtypes)[key]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distinct = batch["text"].dictionary_encode()
            scored = [shared.value.score(t) for t in distinct.dictionary.to_pylist()]
            empty = shared.value.score(None)
            out = [empty if i is None else scored[i] for i in distinct.indices.to_pylist()]
            yield pa.RecordBatch.from_pydict(
                {
                    key: batch["id"],
                    "score": pa.array([s for s, _, _ in out], pa.float64()),
                    "neighbours": pa.array([n for _, n, _ in out], pa.list_(batch["id"].type)),
                    "similarities": pa.array([s for _, _, s in out], pa.list_(pa.float64())),
                }
            )

    return texts.mapInArrow(apply, f"`{key}` {kind}, score double, neighbours array<{kind}>, similarities array<double>")


def without_toxic(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the rows scored 0.5 or more; columns unchanged."""
    toxic = score(docs, labels, key, text).filter("score >= 0.5").select(key)
    return docs.join(toxic, key, "left_anti").select(*docs.columns)
