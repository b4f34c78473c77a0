"""Languages of the spans of mixed-language texts.

Each word is scored in every learned language by its letter trigrams. The
word's script leaves only languages written in it. A Viterbi pass over the
words with a penalty for switching then labels spans, so a foreign name does
not break a sentence while a quoted passage gets its own language.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carbonfold.llm.text import bounded_samples, code_points, parts
from carbonfold.llm.viterbi import best_labels

UNKNOWN = "und"
#: First code point of each range of letters with one script; 0 is any other.
SCRIPTS = {
    "latin": [(0x41, 0x24F), (0x1E00, 0x1EFF)],
    "greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x400, 0x52F)],
    "armenian": [(0x530, 0x58F)],
    "hebrew": [(0x590, 0x5FF)],
    "arabic": [(0x600, 0x77F)],
    "indic": [(0x900, 0xDFF)],
    "thai": [(0xE00, 0xE7F)],
    "hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "kana": [(0x3040, 0x30FF)],
    "han": [(0x3400, 0x9FFF), (0x20000, 0x3FFFF)],
}
BUCKETS = 1 << 16


@dataclass(frozen=True)
class Settings:
    """``texts`` bounds the labelled sample of each language; ``switch`` is the penalty for changing language, in nats."""

    texts: int = 4_000
    switch: float = 12.0
    least_share: float = 0.01  # of a language's letters that a script must have to count as its own


def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """By code point: its lower case, whether it is a letter, whether it is a mark, and its script."""
    if not _cached:
        lower = np.arange(0x110000, dtype=np.uint32)
        letter, mark = np.zeros(0x110000, bool), np.zeros(0x110000, bool)
        for c in [*range(0x32400), *range(0xE0100, 0xE01F0)]:
            kind = unicodedata.category(text := chr(c))[0]
            letter[c], mark[c] = kind == "L", kind == "M"
            if letter[c] and len(small := text.lower()) == 1:
                lower[c] = ord(small)
        script = np.zeros(0x110000, np.int8)
        for i, ranges in enumerate(SCRIPTS.values(), 1):
            for a, b in ranges:
                script[a : b + 1] = i
        _cached.extend((lower, letter, mark, script))
    return tuple(_cached)


_cached: list[np.ndarray] = []


@dataclass
class Words:
    """The words of a batch of texts: text number, start and end there, script and trigram buckets."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    script: np.ndarray
    grams: np.ndarray
    heads: np.ndarray  # where each word's trigrams begin


def words_of(texts: list[str]) -> Words:
    """Runs of letters and the marks on them, with a trigram around each; word ends count as blanks.

    Marks that follow no letter, such as those that colour an emoji, are no words.
    """
    lower, letter, mark, script = _tables()
    codes, bounds = code_points(texts)
    new = np.zeros(len(codes) + 1, bool)
    new[bounds] = True
    own = letter[codes]
    inside = own | mark[codes]
    # Letters seen before the latest place where a run may begin: a run's leading marks add none.
    seen = np.cumsum(own)
    before = np.maximum.accumulate(np.where(~inside | new[:-1], seen - own, 0)) if len(codes) else seen
    inside &= seen > before
    begins = inside & ~np.r_[False, inside[:-1]] | inside & new[:-1]
    finishes = inside & (~np.r_[inside[1:], False] | new[1:])
    start, end = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    at = np.flatnonzero(inside)
    low = lower[codes[at]].astype(np.uint32)
    first, last = begins[at], finishes[at]
    before = np.where(first, np.uint32(32), np.r_[np.uint32(32), low[:-1]]) if len(at) else low
    after = np.where(last, np.uint32(32), np.r_[low[1:], np.uint32(32)]) if len(at) else low
    mixed = (before * np.uint32(0x9E3779B1)) ^ (low * np.uint32(0x85EBCA77)) ^ (after * np.uint32(0xC2B2AE3D))
    grams = (mixed ^ (mixed >> np.uint32(15))) & np.uint32(BUCKETS - 1)
    text = np.searchsorted(bounds, start, side="right") - 1
    return Words(text, start - bounds[text], end - bounds[text], script[codes[start]], grams, np.flatnonzero(first))


@dataclass
class LanguageModel:
    """Trigram log-likelihoods of each language and the scripts it is written in."""

    languages: list[str]
    table: np.ndarray  # bucket, language
    scripts: np.ndarray  # script, language
    switch: float

    def spans(self, texts: list[str]) -> tuple[Words, np.ndarray]:
        """The words of ``texts`` and each one's language number."""
        words = words_of(texts)
        if not len(words.start):
            return words, np.zeros(0, np.int64)
        scores = np.add.reduceat(self.table[words.grams], words.heads, axis=0)
        allowed = self.scripts[words.script]
        scores = np.where(allowed | ~allowed.any(1, keepdims=True), scores, -1e6)
        first = np.r_[True, words.text[1:] != words.text[:-1]]
        return words, best_labels(scores, first, self.switch)


def train(texts: DataFrame, settings: Settings = Settings()) -> LanguageModel:
    """A model from (text, lang) rows; trigrams are counted on the executors."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch["lang"].to_pylist(), object)
            own = batch["text"].to_pylist()
            for lang in dict.fromkeys(langs):
                grams = np.zeros(BUCKETS, np.int64)
                scripts = np.zeros(len(SCRIPTS) + 1, np.int64)
                for part in parts(t for t, at in zip(own, langs == lang) if at):
                    words = words_of(part)
                    grams += np.bincount(words.grams, minlength=BUCKETS)
                    scripts += np.bincount(words.script, words.end - words.start, len(scripts)).astype(np.int64)
                yield pa.RecordBatch.from_pydict(
                    {
                        "lang": pa.array([lang]),
                        "grams": pa.array([grams], pa.list_(pa.int64())),
                        "scripts": pa.array([scripts], pa.list_(pa.int64())),
                    }
                )

    sums: dict[str, list[np.ndarray]] = {}
    counted = texts.select("lang", "text").mapInArrow(count, "lang string, grams array<long>, scripts array<long>")
    position = counted.select("lang", F.posexplode("grams").alias("at", "n")).filter("n > 0")
    for row in position.groupBy("lang", "at").agg(F.sum("n").alias("n")).groupBy("lang").agg(
        F.collect_list(F.struct("at", "n")).alias("cells")
    ).collect():
        grams = np.zeros(BUCKETS)
        cells = np.array(row.cells, np.int64).reshape(-1, 2)
        grams[cells[:, 0]] = cells[:, 1]
        sums[row.lang] = [grams, np.zeros(len(SCRIPTS) + 1)]
    shares = counted.select("lang", F.posexplode("scripts").alias("at", "n")).groupBy("lang", "at").agg(F.sum("n"))
    for lang, at, n in shares.collect():
        if lang in sums:
            sums[lang][1][at] = n
    languages = sorted(sums)
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros((len(SCRIPTS) + 1, 0), bool), 0.0)
    grams = np.array([sums[x][0] for x in languages]).T + 0.5
    scripts = np.array([sums[x][1] for x in languages]).T
    table = np.log(grams / grams.sum(0)).astype(np.float32)
    return LanguageModel(languages, table, scripts >= settings.least_share * scripts.sum(0), settings.switch)


def identify(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
    usable: Column | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """(key, lang_pred, score, spans) of every row of ``docs``.

    Rows with a known language where ``usable`` holds teach the model: about
    ``settings.texts`` of each language, and all of a language that has fewer, so
    rare languages are learned in a corpus of any size. ``spans``
    lists the stretches of one language by code points (end exclusive).
    ``lang_pred`` is the language of most letters and ``score`` its share of
    them; a text that is NULL or has no letter gets ``und`` and 0.
    """
    known = docs.filter(F.col(lang).isNotNull() & F.col(text).isNotNull())
    if usable is not None:
        known = known.filter(usable)
    sample = bounded_samples(known.select(key, text, lang), key, lang, settings.texts)
    model = train(sample.select(F.col(text).alias("text"), F.col(lang).alias("lang")), settings)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = dict(docs.dtypes)[key]
    span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())])

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = model.languages
        for batch in batches:
            best, share, spans = [], [], []
            for part in parts(batch["text"].to_pylist()):
                if not names:
                    best += [UNKNOWN] * len(part)
                    share += [0.0] * len(part)
                    spans += [[]] * len(part)
                    continue
                words, found = model.spans(part)
                cell = words.text * len(names) + found
                letters = np.bincount(cell, words.end - words.start, len(part) * len(names)).reshape(-1, len(names))
                total, top = letters.sum(1), letters.argmax(1)
                best += [names[k] if n else UNKNOWN for k, n in zip(top, total)]
                share += (letters[np.arange(len(part)), top] / np.maximum(total, 1)).tolist()
                new = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]]) if len(cell) else cell
                last = np.r_[new[1:], len(cell)] - 1 if len(cell) else cell
                own: list[list] = [[] for _ in part]
                for t, a, b, k in zip(
                    words.text[new].tolist(), words.start[new].tolist(), words.end[last].tolist(), found[new].tolist()
                ):
                    own[t].append({"start": a, "end": b, "lang": names[k]})
                spans += own
            yield pa.RecordBatch.from_pydict(
                {
                    key: batch["id"],
                    "lang_pred": pa.array(best, pa.string()),
                    "score": pa.array(share, pa.float64()),
                    "spans": pa.array(spans, pa.list_(span)),
                }
            )

    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(
        label,
        f"`{key}` {kind}, lang_pred string, score double, spans array<struct<start: int, end: int, lang: string>>",
    )
