"""Ranking and version merging against brute-force answers."""

from __future__ import annotations

import random

import pytest

from rentwise.operators import argmax_with_ties, latest_versions, top_k, top_k_with_ties, top_k_with_ties_per_group


def brute_rank_keep(values, k):
    return sorted(i for i, v in values if v is not None and 1 + sum(1 for _, w in values
                                                                   if w is not None and w > v) <= k)


def test_rank_not_dense_rank(spark):
    df = spark.createDataFrame(list(enumerate([7, 7, 5, 5, 2])), "id int, m int")
    assert sorted(r.id for r in top_k_with_ties(df, "m", 3).collect()) == [0, 1, 2, 3]


@pytest.mark.parametrize("seed", range(6))
def test_top_k_with_ties_matches_brute_force(spark, seed):
    rng = random.Random(seed)
    values = [(i, rng.choice([None, *range(6)])) for i in range(rng.randint(0, 40))]
    df = spark.createDataFrame(values, "id int, m int").repartition(3)
    for k in (1, 2, 3, 50):
        assert sorted(r.id for r in top_k_with_ties(df, "m", k).collect()) == brute_rank_keep(values, k)
    best = [i for i, v in values if v is not None and v == max((w for _, w in values if w is not None), default=None)]
    assert sorted(r.id for r in argmax_with_ties(df, "m").collect()) == sorted(best)


def test_top_k_per_group_matches_brute_force(spark):
    rng = random.Random(3)
    rows = [(i, rng.randint(1, 3), rng.randint(0, 4)) for i in range(60)]
    df = spark.createDataFrame(rows, "id int, g int, m int").repartition(4)
    got = sorted(r.id for r in top_k_with_ties_per_group(df, "g", "m", 2).collect())
    want = []
    for g in {r[1] for r in rows}:
        want += brute_rank_keep([(i, m) for i, gg, m in rows if gg == g], 2)
    assert got == sorted(want)


def test_top_k_breaks_ties_by_id(spark):
    df = spark.createDataFrame([(3, 5), (1, 5), (2, 9), (4, 1)], "id int, m int")
    assert [r.id for r in top_k(df, "m", 3, ["id"]).collect()] == [2, 1, 3]


def test_latest_versions_independent_of_row_order(spark):
    rng = random.Random(5)
    rows = []
    for key in range(30):
        for version in rng.sample(range(10), rng.randint(1, 4)):
            rows.append((key, version, f"v{version}", None if version % 3 == 0 else version * 10))
    rows += rows[:5]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "k int, ver int, label string, amount int").repartition(5)
    got = {tuple(r) for r in latest_versions(df, "k", "ver").collect()}
    want = {}
    for row in rows:
        if row[0] not in want or row[1] > want[row[0]][1]:
            want[row[0]] = row
    assert got == set(want.values())
