"""The rule ensemble against plain evaluation, and its accuracy on held-out texts. All texts are made up for the tests."""

import math
import random

import pytest
from pyspark.sql import functions as F

from carbonfold.llm.quality_rules import Rule, probability, score, statistics

DOCS = "doc_id long, text string, score string, label int, variety int"


def prose(rng):
    line = lambda: " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(12)).capitalize() + "."
    return "\n".join(line() for _ in range(rng.randint(1, 6)))


def junk(rng):
    return rng.choice([lambda t: t.upper().replace(".", "!!"), lambda t: t.replace(" ", " ## "), lambda t: t[:5] * 60])(prose(rng))


def frame(spark, texts):
    """Documents with extra columns whose names clash with those of results and statistics."""
    return spark.createDataFrame([(i, t, "x", 1, 2) for i, t in enumerate(texts)], DOCS).repartition(3)


def test_statistics(spark):
    rows = [(0, "Ab c.\nAb c.\n\n1 d?! é"), (1, None), (2, " \n ")]
    got = spark.createDataFrame(rows, "i int, text string").select(
        "i", *(c.cast("double").alias(n) for n, c in statistics(F.col("text")).items())
    )
    first, null, blank = (r.asDict() for r in got.orderBy("i").collect())
    assert first == pytest.approx(
        {
            "i": 0, "log_chars": math.log(21), "word_chars": 13 / 7, "capitals": 2 / 20, "digits": 1 / 20,
            "punctuation": 4 / 20, "symbols": 0.0, "variety": math.log(6) / math.log(8), "repeated_lines": 1 / 3,
            "closed_lines": 2 / 3,
        }
    )
    assert not any(v for name, v in null.items() if name != "i")
    assert blank == pytest.approx({**null, "i": 2, "log_chars": math.log(4)})


def test_rules_compile_to_their_weighted_sum(spark):
    rules = [Rule((("a", True, 1.0), ("b", False, 2.0)), 1.5), Rule((("a", False, 3.0),), -0.5)]
    rows = [(a, b) for a in (0.0, 1.0, 2.0, 4.0) for b in (2.0, 2.5)]
    got = spark.createDataFrame(rows, "a double, b double").select("a", "b", probability(0.25, rules).alias("p")).collect()
    for r in got:
        total = 0.25 + 1.5 * (r.a > 1 and r.b <= 2) - 0.5 * (r.a <= 3)
        assert r.p == pytest.approx(1 / (1 + math.exp(-total)))
    assert str(rules[0]) == "a > 1 and b <= 2"


def test_held_out_texts_are_told_apart(spark):
    rng = random.Random(1)
    texts = [junk(rng) if i % 4 == 0 else prose(rng) for i in range(400)] + [None, "", "Word.", prose(rng)]
    texts += [texts[1]] * 30
    labels = spark.createDataFrame(
        [(i, int(i % 4 > 0)) for i in range(400)] + [(None, 1), (401, None)], "doc_id long, quality int"
    )
    got = {r.doc_id: r.score for r in score(frame(spark, texts), labels, usable=F.col("doc_id") < 300).collect()}
    assert set(got) == set(range(len(texts))) and all(0 <= s <= 1 for s in got.values())
    right = [(got[i] >= 0.5) == (i % 4 > 0) for i in range(300, 400)]
    assert sum(right) >= 97
    assert got[400] == got[401] and {got[i] for i in range(404, len(texts))} == {got[1]}


def test_missing_labels_and_empty_tables(spark):
    docs = frame(spark, ["One text.", "ANOTHER!!"])
    labels = spark.createDataFrame([(0, 1)], "doc_id long, quality int")
    assert {r.score for r in score(docs, labels.limit(0)).collect()} == {0.5}
    assert len({r.score for r in score(docs, labels).collect()}) == 1
    assert score(docs.limit(0), labels).count() == 0
