"""Hard negatives against a search of all pairs. All vectors are made up for the tests."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from carbonfold.llm.hard_negatives import Settings, mine

ROWS = "vec_id long, embedding array<float>, label int, rank string, id int"


def plain_negatives(rows, is_anchor, s=Settings()):
    """(anchor, positive, rank, negative, positive score, negative score) by scoring every pair."""
    kept = [
        (i, [math.floor(s.scale * float(np.float32(x))) for x in v], label)
        for i, v, label in rows
        if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    ]
    out = set()
    for own, query, kind in kept:
        if not is_anchor(own):
            continue
        scores = sorted((-sum(a * b for a, b in zip(query, v)), i, label) for i, v, label in kept if i != own)
        for score, positive, _ in [x for x in scores if x[2] == kind][: s.positives]:
            near = [x for x in scores if x[2] != kind and s.low * -score <= 100 * -x[0] <= s.high * -score]
            out |= {(own, positive, r, i, -score, -n) for r, (n, i, _) in enumerate(near[: s.negatives], 1)}
    return out


def made_up(rng, n, dims=6, centres=5):
    middle = rng.normal(size=(centres, dims))
    rows = []
    for i in range(n):
        label = int(rng.integers(centres))
        rows.append((i, (middle[label] + rng.normal(size=dims) * 0.7).round(2).tolist(), int(label if i % 4 else i % centres)))
    return rows


def frame(spark, rows):
    """Rows with extra columns whose names clash with those of results."""
    return spark.createDataFrame([(*r, "x", 3) for r in rows], ROWS).repartition(3)


@pytest.mark.parametrize("settings", [Settings(), Settings(block=50, codewords=3, sample=40), Settings(block=7, negatives=2)])
def test_negatives_equal_a_search_of_all_pairs(spark, settings):
    rows = made_up(np.random.default_rng(4), 160)
    rows += [(200 + i, rows[3][1], i % 2) for i in range(40)]  # one vector many times over
    rows += [(300, None, 1), (301, [1.0, None, 0.0], 1), (302, [math.nan] * 6, 1), (303, [math.inf] * 6, 1)]
    rows += [(304, rows[0][1], None), (305, [], 2), (306, [0.0] * 6, 3), (307, [2.0, 1.0], 0)]
    got = mine(frame(spark, rows), F.col("vec_id") % 5 == 0, settings=settings).collect()
    assert len(got) > 100
    assert len(got) == len({tuple(r) for r in got})
    assert {tuple(r) for r in got} == plain_negatives(rows, lambda i: i % 5 == 0, settings)


def test_rows_that_share_a_key_count_once(spark):
    rows = made_up(np.random.default_rng(5), 60)
    got = mine(frame(spark, rows + rows[:30]), F.col("vec_id") % 5 == 0).collect()
    assert {tuple(r) for r in got} == plain_negatives(rows, lambda i: i % 5 == 0) and len(set(got)) == len(got)


def test_empty_tables_and_tables_without_anchors(spark):
    rows = frame(spark, made_up(np.random.default_rng(6), 9))
    assert mine(rows.limit(0), F.col("vec_id") % 5 == 0).count() == 0
    assert mine(rows, F.lit(False)).count() == 0
