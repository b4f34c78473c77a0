"""Periodic runs against a plain search of every period. All texts are made up for the tests."""

import random

import pytest

from carbonfold.llm.repetition import periodic_runs, runs, without_repeats


def plain_runs(words):
    """Every stretch that repeats with its smallest period and cannot grow, by trying all periods."""
    found = {}
    for period in range(1, len(words)):
        start = None
        for i in range(len(words) - period + 1):
            same = i + period < len(words) and words[i] == words[i + period]
            if same and start is None:
                start = i
            if not same and start is not None:
                length = i + period - start
                if length >= max(6, 4 * period):
                    found.setdefault((start, length), period)
                start = None
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def repetitive(rng, n, letters):
    words = []
    while len(words) < n:
        block = rng.choices(letters, k=rng.randint(1, 9))
        words += block * rng.randint(1, 7) + block[: rng.randint(0, len(block))]
    return words


@pytest.mark.parametrize("letters", ["ab", "abc", "abcdefgh"])
def test_runs_equal_a_search_of_all_periods(letters):
    rng = random.Random(3)
    for n in [*range(12), *rng.choices(range(12, 150), k=150)]:
        words = repetitive(rng, n, letters)
        assert runs(words) == plain_runs(words), " ".join(words)


def test_nested_runs_are_all_found():
    inner = ["a"] * 7 + ["b"]
    assert runs(inner * 5) == plain_runs(inner * 5)
    assert (0, 40, 8) in runs(inner * 5) and (0, 7, 1) in runs(inner * 5)


def test_one_word_repeated_very_often_is_one_run():
    assert runs(["a"] * 300_000) == [(0, 300_000, 1)]


def test_collapsing_keeps_the_first_period():
    words = "x a b a b a b a b y".split()
    assert runs(words) == [(1, 8, 2)]
    assert without_repeats(words, runs(words)) == "x a b y".split()


def test_odd_rows(spark):
    texts = [None, "", " \t\n", "one", "a\x0ba\x0ca a\ra\na", "é é " * 6, "a b a b a b a b", "a b a b a b a b"]
    docs = spark.createDataFrame([(i, t, "x", 5) for i, t in enumerate(texts)], "doc_id long, text string, runs string, words int")
    got = {r.doc_id: r for r in periodic_runs(docs.repartition(3)).collect()}
    assert [got[i].words for i in range(8)] == [0, 0, 0, 1, 6, 6, 8, 8]
    assert [got[i].collapsed for i in range(8)] == ["", "", "", "one", "a", "é é", "a b", "a b"]
    assert [tuple(r) for r in got[4].runs] == [(0, 6, 1)] and got[6].runs == got[7].runs
    assert periodic_runs(docs.limit(0)).count() == 0
