"""A tiny rental data set whose report results can be worked out by hand.

All rows are made up for the tests.  Besides the hand-checkable rows it
carries the raw-extract quirks the jobs must absorb: an exact repeated
rental row, an older version of rental 5 that still had a return date, an
exact repeated payment and a repeated bridge row.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

UTC = dt.timezone.utc
LOADED = dt.datetime(2024, 2, 1, tzinfo=UTC)


def ts(text: str | None) -> dt.datetime | None:
    return None if text is None else dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def tiny_tables(spark: SparkSession) -> dict:
    t = {}
    t["category"] = spark.createDataFrame(
        [(1, "Children", LOADED), (2, "Drama", LOADED), (3, "Empty", LOADED)],
        "category_id bigint, name string, last_update timestamp")
    t["film"] = spark.createDataFrame(
        [(1, "ALPHA"), (2, "apex"), (3, "BRAVO"), (4, "CHARLIE"), (5, "DELTA")], "film_id bigint, title string")
    t["film_category"] = spark.createDataFrame(
        [(1, 1, LOADED), (2, 2, LOADED), (3, 1, LOADED), (4, 1, LOADED), (4, 2, LOADED), (4, 2, LOADED)],
        "film_id bigint, category_id bigint, last_update timestamp")
    t["actor"] = spark.createDataFrame(
        [(1, "Ann", "Lee"), (2, "Bo", "Kim"), (3, "Cy", "Fox"), (4, "Ann", "Lee"), (5, "Di", None)],
        "actor_id bigint, first_name string, last_name string")
    t["film_actor"] = spark.createDataFrame(
        [(1, 1), (1, 3), (1, 4), (2, 1), (2, 3), (3, 3), (3, 4), (4, 1), (4, 4), (5, 2), (5, 4), (5, 4)],
        "actor_id bigint, film_id bigint")
    t["inventory"] = spark.createDataFrame([(1, 1, 1), (2, 2, 1), (3, 3, 2), (4, 1, 2)],
                                           "inventory_id bigint, film_id bigint, store_id bigint")
    rental_rows = [
        (1, ts("2024-01-01 10:00"), 2, 1, ts("2024-01-01 15:30"), 1, ts("2024-01-05 00:00")),
        (1, ts("2024-01-01 10:00"), 2, 1, ts("2024-01-01 15:30"), 1, ts("2024-01-05 00:00")),
        (2, ts("2024-01-01 23:30"), 1, 2, ts("2024-01-02 01:00"), 2, ts("2024-01-05 00:00")),
        (3, ts("2024-01-02 08:00"), 3, 3, ts("2024-01-02 18:00"), 2, ts("2024-01-05 00:00")),
        (4, ts("2024-01-03 09:00"), 4, 1, ts("2024-01-03 13:45"), 1, ts("2024-01-05 00:00")),
        (5, ts("2024-01-04 09:00"), 1, 2, None, 2, ts("2024-01-06 00:00")),
        (5, ts("2024-01-04 09:00"), 1, 2, ts("2024-01-04 12:00"), 2, ts("2024-01-04 12:00")),
    ]
    t["rental"] = spark.createDataFrame(
        rental_rows, "rental_id bigint, rental_date timestamp, inventory_id bigint, customer_id bigint, "
                     "return_date timestamp, staff_id bigint, last_update timestamp")
    pay = [(1, 1, 1, 1, "4.99"), (2, 1, 1, 1, "1.00"), (3, 2, 2, 2, "2.99"), (4, 3, 2, 3, "0.99"),
           (5, 1, 1, 4, "2.99"), (5, 1, 1, 4, "2.99")]
    t["payment"] = spark.createDataFrame(
        [(pid, cid, sid, rid, Decimal(a), LOADED, LOADED) for pid, cid, sid, rid, a in pay],
        "payment_id bigint, customer_id bigint, staff_id bigint, rental_id bigint, amount decimal(12,2), "
        "payment_date timestamp, last_update timestamp")
    t["renter"] = spark.createDataFrame(
        [(1, 1, 1), (2, 2, 1), (3, 2, 0), (4, 2, 2), (5, 2, None)],
        "customer_id bigint, address_id bigint, active int")
    t["address"] = spark.createDataFrame([(1, 1), (2, 2)], "address_id bigint, city_id bigint")
    t["city"] = spark.createDataFrame([(1, "Aden"), (2, "Port-Said")], "city_id bigint, city string")
    return t
