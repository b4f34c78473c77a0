"""What the tagger adds to the patterns, measured on numbers made up for the test."""

import random

import pytest

from carbonfold.llm import personal_data
from carbonfold.llm.personal_data import KINDS, all_spans, passes_luhn
from tests.llm.test_operators import words


def card(rng, right=True):
    while True:
        digits = "4" + "".join(rng.choices("0123456789", k=15))
        if passes_luhn(digits) == right:
            return digits


def phone(rng):
    return f"+{rng.randint(1, 99)} ({rng.randint(100, 999)}) 555-{rng.randint(1000, 9999)}"


@pytest.fixture(scope="module")
def tagger(spark):
    rng = random.Random(3)
    make = (lambda: phone(rng), lambda: card(rng), lambda: f"{words(rng, 1)}@{words(rng, 1)}.example", lambda: str(rng.randint(1, 9999)))
    texts = [f"{words(rng, 12)} {make[i % 4]()} {words(rng, 12)}" for i in range(1200)]
    return personal_data.learn(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))


def test_recall_of_numbers_that_the_patterns_miss(tagger):
    rng = random.Random(4)
    missed = []
    for i in range(300):
        own, kind = phone(rng)[1:], "phone"
        if i % 3 == 1:
            own = own.replace(" ", ".").replace("(", "").replace(")", "").replace("-", ".")
        if i % 3 == 2:
            digits, kind = card(rng), "card"
            own = "./"[i % 2].join(digits[j : j + 4] for j in range(0, 16, 4))
        missed.append((f"{words(rng, 10)} {own} {words(rng, 10)}", own, kind))
    assert not any(personal_data.exact_spans(t) for t, _, _ in missed)
    got = all_spans([t for t, _, _ in missed], tagger)
    right = [[(t[a:b], KINDS[k]) for a, k, b, _ in spans] == [(own, kind)] for (t, own, kind), spans in zip(missed, got)]
    assert sum(right) >= 0.9 * len(missed)


def test_other_numbers_stay_unmarked(tagger):
    rng = random.Random(5)
    other = [card(rng, right=False) for _ in range(100)]
    other += ["".join(rng.choices("0123456789abcdef", k=40)) for _ in range(100)]
    other += [f"{rng.randint(1, 28)}.{rng.randint(1, 12)}.{rng.randint(1950, 2030)}" for _ in range(50)]
    other += [f"{rng.randint(1, 999)},{rng.randint(100, 999)}.{rng.randint(10, 99)}" for _ in range(50)]
    texts = [f"{words(rng, 10)} {own} {words(rng, 10)}" for own in other]
    marked = [t for t, spans in zip(texts, all_spans(texts, tagger)) if spans]
    assert not marked


def test_numbers_that_touch_are_marked_one_by_one():
    a, b = card(random.Random(6)), card(random.Random(7))
    text = f"x {a} {b} y"
    assert personal_data.checked(text, (10, 2, 30)) == [(2, 2, 18), (19, 2, 35)]
