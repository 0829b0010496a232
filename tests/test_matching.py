"""As-of joins, payments without a rental, the fact load, cohorts and films rented together, on made-up rows."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from rentwise.operators.asof import join_latest_before
from rentwise.plans.clean import current_rentals
from rentwise.plans.facts import load_rental_facts, unlinked_payment_match
from rentwise.plans.loyalty import films_rented_together, renter_cohort_retention
from tests.tiny_tables import LOADED, tiny_tables, ts


@pytest.mark.parametrize("width", [None, 1, 7, 1000])
def test_latest_before_equals_brute_force(spark, width):
    rng = random.Random(3)
    # Key 1 holds most rows, as a house account would; key 3 has no rows to match and None never matches.
    left = [(i, rng.choice([1, 1, 1, 1, 2, 3, None]), rng.choice([None, *range(-20, 60)])) for i in range(150)]
    right = [(rng.choice([1, 1, 1, 2, None]), rng.randrange(-10, 50), i) for i in range(60)]
    got = join_latest_before(spark.createDataFrame(left, "id long, k long, t long"), spark.createDataFrame(right, "k long, s long, r long"),
                             ["k"], "t", "s", ["r"], width).collect()
    assert len(got) == len(left)
    for row in got:
        fits = [(s, r) for k, s, r in right if k is not None and k == row.k and row.t is not None and s <= row.t]
        assert (row.match and tuple(row.match)) == (max(fits) if fits else None)


def test_a_busy_customer_is_sorted_in_several_tasks(spark):
    """The stretches of one customer's time go to different partitions."""
    left = spark.range(0, 4000, 10).selectExpr("1L AS k", "id AS t")
    right = spark.range(0, 4000, 7).selectExpr("1L AS k", "id AS s")
    joined = join_latest_before(left, right, ["k"], "t", "s", width=100)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        sizes = joined.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sum(sizes) == 400 and max(sizes) < 200
    assert all(row.match.s == row.t // 7 * 7 for row in joined.collect())


def test_facts_and_unlinked_payments_hold_all_money(spark, scratch):
    t = tiny_tables(spark)
    more = spark.createDataFrame([(90, 1, 1, None, Decimal("7.50"), ts("2024-01-02 00:00"), LOADED),
                                  (91, 2, 1, 777, Decimal("-1.25"), ts("2023-01-02 00:00"), LOADED),
                                  (91, 2, 1, 777, Decimal("-1.25"), ts("2023-01-02 00:00"), LOADED)], t["payment"].schema)
    payment, current = t["payment"].union(more), current_rentals(t["rental"])
    for _ in range(2):  # a second load leaves the same rows
        facts = {r.rental_id: r for r in load_rental_facts(current, payment, t["inventory"], t["film_category"], t["renter"],
                                                           t["address"], scratch).collect()}
    assert set(facts) == {1, 2, 3, 4, 5}
    assert (facts[1].film_id, facts[1].store_id, facts[1].category_ids, facts[1].city_id) == (2, 1, [2], 1)
    assert (facts[1].payment_count, facts[1].paid) == (2, Decimal("5.99"))
    assert (facts[5].return_date, facts[5].payment_count, facts[5].paid) == (None, 0, Decimal("0.00"))
    apart = spark.read.parquet(f"{scratch}/unlinked_payment").collect()
    assert sorted(r.payment_id for r in apart) == [90, 91]
    matched = {r.payment_id: r.matched_rental_id for r in unlinked_payment_match(payment, current).collect()}
    assert matched == {90: 1, 91: None}


def test_cohorts_keep_months_without_activity(spark):
    rows = [(1, ts("2024-01-31 23:59")), (1, ts("2024-04-01 00:00")), (2, ts("2024-01-05 00:00")), (2, ts("2024-01-06 00:00")),
            (3, ts("2024-03-05 00:00"))]
    got = renter_cohort_retention(spark.createDataFrame(rows, "customer_id long, rental_date timestamp"))
    assert sorted((str(r.cohort_month), *r[1:]) for r in got.collect()) == [
        ("2024-01-01", 0, 2, 2, 1.0), ("2024-01-01", 1, 2, 0, 0.0), ("2024-01-01", 2, 2, 0, 0.0), ("2024-01-01", 3, 2, 1, 0.5),
        ("2024-03-01", 0, 1, 1, 1.0), ("2024-03-01", 1, 1, 0, 0.0)]


@pytest.mark.parametrize("customers", [5, 40])
def test_films_rented_together_equals_brute_force(spark, customers):
    """With 5 customers all are kept apart as busy ones; with 40, eight rent nearly everything and the others little."""
    rng = random.Random(customers)
    rows = {(c, rng.randrange(30)) for c in range(customers) for _ in range(40 if c < 8 else 4)}
    both = defaultdict(Counter)
    for c, film in rows:
        for other in (f for d, f in rows if d == c and f != film):
            both[film][other] += 1
    current = spark.createDataFrame(sorted(rows), "customer_id long, inventory_id long")
    inventory = spark.createDataFrame([(i, i) for i in range(30)], "inventory_id long, film_id long")
    got = films_rented_together(current, inventory, k=6, least=2).collect()
    expected = {(film, other, n, place) for film, counts in both.items() for place, (n, other) in enumerate(
        [(n, o) for n, o in sorted(((n, o) for o, n in counts.items()), key=lambda p: (-p[0], p[1])) if n >= 2][:6], start=1)}
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)
