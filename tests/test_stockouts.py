"""Periods out of stock and what is built on them, against a timeline that is walked hour by hour."""

from __future__ import annotations

import datetime as dt
import random

from rentwise.operators import intervals
from rentwise.plans.stockouts import film_stockout_periods, stock_feed_accuracy, stockout_transfer_options
from tests.tiny_tables import ts

START = ts("2024-03-01 00:00")
HOURS = 24 * 6


def at(hour: int | None) -> dt.datetime | None:
    return None if hour is None else START + dt.timedelta(hours=hour)


def made_up(spark, seed: int):
    """Six copies of two films in two stores, with rentals that touch, overlap, stay open or end before they start."""
    rng = random.Random(seed)
    copies = [(1, 1, 1), (2, 1, 1), (3, 1, 2), (4, 2, 1), (5, 2, 2), (6, 2, 2)]
    rentals = []
    for number in range(26):
        start = rng.randrange(HOURS - 30)
        end = None if rng.random() < 0.05 else start + rng.choice([-3, 0, 6, 12, 24, 30])
        rentals.append((number, rng.choice(copies + [(99, 9, 9)])[0], start, end))
    current = spark.createDataFrame([(n, copy, at(a), at(b)) for n, copy, a, b in rentals],
                                    "rental_id long, inventory_id long, rental_date timestamp, return_date timestamp")
    inventory = spark.createDataFrame(copies, "inventory_id long, film_id long, store_id long")
    return copies, rentals, current, inventory


def away(rentals, copy: int, hour: int) -> bool:
    return any(c == copy and a <= hour and (b is None or hour < b) for _, c, a, b in rentals)


def timeline(copies, rentals) -> dict:
    """Runs of hours, as (first, after the last or None), in which all copies of a (store, film) were out."""
    runs = {}
    for store, film in {(s, f) for _, f, s in copies}:
        held = [c for c, f, s in copies if (s, f) == (store, film)]
        full = [all(away(rentals, c, h) for c in held) for h in range(HOURS + 40)] + [False]
        starts = [h for h in range(len(full)) if full[h] and (h == 0 or not full[h - 1])]
        ends = [full.index(False, h) for h in starts]
        runs[store, film] = [(a, None if b == HOURS + 40 else b) for a, b in zip(starts, ends)]
    return runs


def test_periods_and_transfers_equal_the_timeline(spark):
    seen = 0
    for seed in range(4):
        copies, rentals, current, inventory = made_up(spark, seed)
        runs = timeline(copies, rentals)
        expected = {(s, f, at(a), at(b)) for (s, f), periods in runs.items() for a, b in periods}
        got = film_stockout_periods(current, inventory).collect()
        assert {(r.store_id, r.film_id, r.out_from.astimezone(dt.timezone.utc), r.out_until and r.out_until.astimezone(dt.timezone.utc))
                for r in got} == expected and len(got) == len(expected)
        options = set()
        for (store, film), periods in runs.items():
            for a, b in periods:
                hours = range(a, HOURS + 40 if b is None else b)
                for other in {1, 2} - {store}:
                    idle = sum(not any(away(rentals, c, h) for h in hours) for c, f, s in copies if (s, f) == (other, film))
                    options |= {(store, film, at(a), other, idle)} if idle else set()
        got = stockout_transfer_options(current, inventory).collect()
        assert {(r.store_id, r.film_id, r.out_from.astimezone(dt.timezone.utc), r.from_store_id, r.idle_copies) for r in got} == options
        seen += len(expected)
    assert seen > 10


def test_feed_accuracy_counts_every_report_once(spark):
    copies, rentals, current, inventory = made_up(spark, 1)
    runs = timeline(copies, rentals)
    body = '[{"product_id": 1}, {"product_id": "2"}, {"product_id": 2}, {"product_id": 77}, {"product_id": null}]'
    fetches = [(day * 10 + store, store, (START + dt.timedelta(days=day)).date(), START, 200, body) for day in range(8) for store in (1, 2, 3)]
    fetches += [(999, 1, START.date(), at(1), 503, None), (998, 2, START.date(), at(1), 200, "[]")]
    feed = spark.createDataFrame(fetches, "fetch_id long, store_id long, request_date date, fetched_at timestamp, status int, body string")
    rows = stock_feed_accuracy(feed, current, inventory).collect()
    assert len(rows) == 24
    for row in rows:
        day = (row.request_date - START.date()).days
        out = {film for (store, film), periods in runs.items() if store == row.store_id
               and any(a < (day + 1) * 24 and (b is None or b > day * 24) for a, b in periods)}
        reported = set() if (row.store_id, day) == (2, 0) else {1, 2, 77}
        held = {f for _, f, s in copies if s == row.store_id}
        assert row[2:] == (len(reported), len(reported & out), len(reported - held), len((reported & held) - out), len(out - reported))


def test_more_periods_are_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(intervals, "TASK_ROWS", 100)
    periods = spark.range(1000).selectExpr("id % 200 AS copy", "id AS a", "id + 1 AS b")
    merged = intervals.merge_periods(periods, ["copy"], "a", "b")
    assert merged.rdd.getNumPartitions() == 11 and merged.count() == 1000
