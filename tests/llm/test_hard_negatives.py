"""Mined negatives equal a plain search over all rows."""

import math
import random

from rentwise.llm import hard_negatives
from rentwise.llm.hard_negatives import mine_hard_negatives


def plain_search(rows: dict, is_anchor) -> set:
    def score(a, b):
        return sum(math.floor(256 * x) * math.floor(256 * y) for x, y in zip(rows[a][1], rows[b][1]))

    found = set()
    for anchor in filter(is_anchor, rows):
        ranked = sorted((-score(anchor, other), other) for other in rows if other != anchor)
        positives = [(-s, i) for s, i in ranked if rows[i][0] == rows[anchor][0]][:5]
        for top, positive in positives:
            fits = [(-s, i) for s, i in ranked if rows[i][0] != rows[anchor][0] and 80 * top <= -100 * s <= 100 * top][:5]
            found |= {(anchor, positive, rank, i, top, s) for rank, (s, i) in enumerate(fits, 1)}
    return found


def test_equals_a_plain_search(spark, monkeypatch):
    """Several blocks on both sides, many equal vectors, unusable rows and repeated ones."""
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 60)
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", 9)
    rng = random.Random(5)
    same = [0.5, 0.25, -0.125]
    rows = {i: (rng.randrange(3), same if i % 4 == 0 else [rng.uniform(-1, 1) for _ in range(3)]) for i in range(-20, 230)}
    rows[7] = (1, [2.0, 2.0, 2.0])
    odd = [(1000, None, same), (1010, 1, None), (1020, 1, [0.1, None, 0.2]), (1030, 1, [float("nan"), 0.0, 0.0]),
           (1040, 2, [float("inf"), 0.0, 0.0]), (None, 1, same)]
    listed = [(i, *row) for i, row in rows.items()]
    frame = spark.createDataFrame([(*row, "x") for row in listed + listed[:30] + odd], "vec_id long, label int, embedding array<double>, id string")
    found = mine_hard_negatives(frame.repartition(4), "vec_id % 10 = 0").collect()
    expected = plain_search(rows, lambda i: i % 10 == 0)
    assert {tuple(row) for row in found} == expected and len(found) == len(expected) > 100


def test_large_components_and_no_rows(spark):
    rows = {0: (1, [1e10, 3.0]), 1: (1, [1.5e3, 1.0]), 2: (2, [1.4e3, 1.0]), 3: (2, [1.5e3, 0.5])}
    frame = spark.createDataFrame([(i, *row) for i, row in rows.items()], "vec_id long, label int, embedding array<double>")
    assert {tuple(row) for row in mine_hard_negatives(frame, "vec_id = 0").collect()} == plain_search(rows, lambda i: i == 0)
    assert mine_hard_negatives(frame.limit(0), "vec_id = 0").collect() == []
    assert mine_hard_negatives(frame, "vec_id = 9").collect() == []
