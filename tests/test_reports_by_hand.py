"""Reports over the tiny data set against results worked out by hand."""

from __future__ import annotations

from decimal import Decimal

import pytest

from rentwise.plans import catalog, clean, customers, popularity, rentals, revenue, segments
from tests.tiny_tables import tiny_tables
from tests.util import bag


@pytest.fixture(scope="module")
def t(spark):
    return tiny_tables(spark)


@pytest.fixture(scope="module")
def current(t):
    return clean.current_rentals(t["rental"])


def seg_inputs(t, current):
    return (current, t["renter"], t["address"], t["city"], t["inventory"], t["film_category"], t["film"],
            t["category"])


def test_films_per_category_in_order(t):
    got = [tuple(r) for r in catalog.films_per_category(t["film_category"], t["category"]).collect()]
    assert got == [(1, "Children", 3), (2, "Drama", 2)]


def test_actors_by_rentals_keeps_namesakes_and_null_names(t, current):
    got = [tuple(r) for r in popularity.actors_by_rentals(current, t["inventory"], t["film_actor"],
                                                          t["actor"]).collect()]
    assert got == [(1, "Ann Lee", 4), (2, "Bo Kim", 4), (4, "Ann Lee", 3), (3, "Cy Fox", 1), (5, None, 1)]


def test_actors_by_rentals_limit(t, current):
    got = [r.actor_id for r in popularity.actors_by_rentals(current, t["inventory"], t["film_actor"],
                                                            t["actor"], limit=2).collect()]
    assert got == [1, 2]


def test_top_revenue_category_is_exact_decimal(t, current):
    payments = clean.distinct_payments(t["payment"])
    got = [tuple(r) for r in revenue.top_revenue_category(payments, current, t["inventory"],
                                                          t["film_category"], t["category"]).collect()]
    assert got == [(1, "Children", Decimal("6.97"))]


def test_films_not_in_inventory_once_per_category(t):
    got = bag([tuple(r) for r in catalog.films_not_in_inventory(t["film_category"], t["film"],
                                                                t["inventory"]).collect()])
    assert got == [(4, "CHARLIE"), (4, "CHARLIE")]


def test_films_without_copies_includes_uncategorised(t):
    got = bag([tuple(r) for r in catalog.films_without_copies(t["film"], t["inventory"]).collect()])
    assert got == [(4, "CHARLIE"), (5, "DELTA")]


def test_top_actors_in_category_keeps_ties(t):
    got = bag([tuple(r) for r in catalog.top_actors_in_category(t["film_category"], t["category"],
                                                                t["film_actor"], t["actor"]).collect()])
    assert got == [(1, "Ann Lee", 3), (2, "Bo Kim", 2), (3, "Cy Fox", 2), (4, "Ann Lee", 2)]


def test_city_customers_by_flag(t):
    got = [tuple(r) for r in customers.city_customers_by_flag(t["renter"], t["address"], t["city"]).collect()]
    assert got[-1] == (2, "Port-Said", None, "inactive", 1)
    assert bag(got) == bag([(1, "Aden", 1, "active", 1), (2, "Port-Said", 1, "active", 1),
                            (2, "Port-Said", 0, "inactive", 1), (2, "Port-Said", 2, "inactive", 1),
                            (2, "Port-Said", None, "inactive", 1)])
    assert [r[2] for r in got][:2] == [0, 1]


def test_city_customers_by_label(t):
    got = [tuple(r) for r in customers.city_customers_by_label(t["renter"], t["address"], t["city"]).collect()]
    assert got[0] == (2, None, 1)
    assert got[-1] == (2, "inactive", 2)
    assert bag(got) == bag([(2, None, 1), (1, "active", 1), (2, "active", 1), (2, "inactive", 2)])


def test_city_active_inactive_counts(t):
    got = [tuple(r) for r in customers.city_active_inactive_counts(t["renter"], t["address"], t["city"]).collect()]
    assert got == [(2, "Port-Said", 1, 3), (1, "Aden", 1, 0)]


def test_top_category_whole_hours(t, current):
    got = bag([tuple(r) for r in segments.top_category_whole_hours(*seg_inputs(t, current)).collect()])
    assert got == bag([(1, "Children", 5, "title_prefix"), (2, "Drama", 5, "title_prefix"),
                       (1, "Children", 11, "city_contains")])


def test_top_category_fractional_hours(t, current):
    got = bag([tuple(r) for r in segments.top_category_fractional_hours(*seg_inputs(t, current)).collect()])
    assert got == bag([(1, "Children", 6.25, "title_prefix"), (1, "Children", 11.5, "city_contains")])


def test_segment_matching_nothing_ties_every_category_at_zero(t, current):
    got = segments.top_category_whole_hours(*seg_inputs(t, current), title_prefix="z").collect()
    title = bag([(r.category_id, r.hours) for r in got if r.segment == "title_prefix"])
    assert title == [(1, 0), (2, 0)]
    frac = segments.top_category_fractional_hours(*seg_inputs(t, current), title_prefix="Z").collect()
    assert [r.segment for r in frac] == ["city_contains"]


def test_hour_of_day_delta_is_not_a_duration(current):
    got = {r.rental_id: r.hour_delta for r in rentals.rental_hour_of_day_delta(current).collect()}
    assert got == {1: 5, 2: -22, 3: 10, 4: 4, 5: None}


def test_latest_version_keeps_rental_open(current):
    rows = {r.rental_id: r for r in current.collect()}
    assert len(rows) == 5 and current.count() == 5
    assert rows[5].return_date is None


def test_open_rentals_and_counts(current):
    assert [r.rental_id for r in rentals.open_rentals(current).collect()] == [5]
    counts = {r.customer_id: (r.rental_count, r.returned_count)
              for r in rentals.rentals_per_customer(current).collect()}
    assert counts == {1: (2, 2), 2: (2, 1), 3: (1, 1)}


def test_staff_payment_split(t):
    got = {r.staff_id: (r.charges, r.refunds)
           for r in revenue.staff_payment_split(clean.distinct_payments(t["payment"])).collect()}
    assert got == {1: (Decimal("8.98"), Decimal("0.00")), 2: (Decimal("3.98"), Decimal("0.00"))}


def test_category_rental_counts(t, current):
    got = bag([tuple(r) for r in popularity.category_rental_counts(current, t["inventory"], t["film_category"],
                                                                   t["category"]).collect()])
    assert got == [(1, "Children", 4), (2, "Drama", 1)]


def test_category_with_only_open_rentals_in_segment_is_null_and_never_wins(spark, t):
    from tests.tiny_tables import LOADED, ts
    # Made-up extra rows: film 6 'alpaca' in its own category, rented once and never returned.
    category = t["category"].union(spark.createDataFrame([(4, "Open", LOADED)], t["category"].schema))
    film = t["film"].union(spark.createDataFrame([(6, "alpaca")], t["film"].schema))
    film_category = t["film_category"].union(spark.createDataFrame([(6, 4, LOADED)], t["film_category"].schema))
    inventory = t["inventory"].union(spark.createDataFrame([(5, 6, 1)], t["inventory"].schema))
    rental = t["rental"].union(spark.createDataFrame(
        [(6, ts("2024-01-05 09:00"), 5, 1, None, 1, ts("2024-01-06 00:00"))], t["rental"].schema))
    args = (clean.current_rentals(rental), t["renter"], t["address"], t["city"], inventory, film_category, film,
            category)
    wide = {r.category_id: (r.title_hours, r.city_hours) for r in segments.category_segment_hours(*args).collect()}
    assert wide[4] == (None, 0)
    winners = bag([(r.category_id, r.segment) for r in segments.top_category_whole_hours(*args).collect()])
    assert winners == bag([(1, "title_prefix"), (2, "title_prefix"), (1, "city_contains")])


def test_extract_quality_checks_count_the_planted_defects(t):
    from rentwise.plans.quality import extract_quality_checks
    got = {r.check: r.row_count for r in extract_quality_checks(
        t["rental"], t["payment"], t["inventory"], t["film"], t["film_category"], t["film_actor"]).collect()}
    assert got == {"rental_exact_repeats": 1, "rental_older_versions": 1, "rental_open": 1,
                   "rental_negative_duration": 0, "rental_unknown_copy": 0, "payment_exact_repeats": 1,
                   "payment_without_rental": 0, "copy_unknown_film": 0, "film_without_copy": 2,
                   "film_category_repeats": 1, "film_actor_repeats": 1}


def test_overdue_rentals_by_hand(spark):
    from pyspark.sql import functions as F

    from tests.tiny_tables import ts
    # Made-up rows: one film rented for one day, three rentals of its only copy.
    film = spark.createDataFrame([(1, 1)], "film_id bigint, rental_duration int")
    inventory = spark.createDataFrame([(10, 1)], "inventory_id bigint, film_id bigint")
    current = spark.createDataFrame(
        [(1, 7, 10, ts("2024-01-01 10:00"), ts("2024-01-02 12:30")),
         (2, 7, 10, ts("2024-01-01 10:00"), ts("2024-01-02 09:59")),
         (3, 8, 10, ts("2024-01-01 10:00"), None)],
        "rental_id bigint, customer_id bigint, inventory_id bigint, rental_date timestamp, return_date timestamp")
    as_of = F.lit(ts("2024-01-05 10:00")).cast("timestamp")
    got = {r.rental_id: (r.overdue_hours, r.still_open)
           for r in rentals.overdue_rentals(current, inventory, film, as_of).collect()}
    assert got == {1: (2, False), 3: (72, True)}


def test_store_monthly_revenue_by_hand(t, current):
    import datetime as dt
    got = {(r.store_id, r.month): (r.revenue, r.payment_count)
           for r in revenue.store_monthly_revenue(t["payment"], current, t["inventory"]).collect()}
    month = dt.date(2024, 2, 1)
    assert got == {(1, month): (Decimal("8.98"), 3), (2, month): (Decimal("3.98"), 2)}
