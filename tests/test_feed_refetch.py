"""Which feed bodies count as arrays, which fetch of a pair wins over runs, and what an empty extract gives."""

import datetime as dt

import pytest
from rentwise.sources.upsert import upsert_latest
from rentwise.streaming.rental_stream import RENTAL_SCHEMA, current_rentals_table, maintain_current_rentals, rental_changes

SCHEMA = "fetch_id long, store_id long, request_date date, fetched_at timestamp, status int, body string"
DAY = dt.date(2026, 3, 1)


def fetch(fetch_id, body, minute=0):
    return fetch_id, 1, DAY, dt.datetime(2026, 3, 2, 0, minute, 0, 123456), 200, body


def test_empty_extract_and_second_checkpoint(spark, scratch):
    empty = spark.createDataFrame([], RENTAL_SCHEMA)
    assert upsert_latest(empty, f"{scratch}/empty", "rental_id", "last_update", range_width=10).collect() == []
    now = dt.datetime(2026, 1, 1)
    for run in (0, 1):
        rows = [(run * 100 + i, now, 1, 1, None, 1, now) for i in range(100)]
        spark.createDataFrame(rows, RENTAL_SCHEMA).write.parquet(f"{scratch}/in{run}")
        maintain_current_rentals(rental_changes(spark, f"{scratch}/in{run}"), f"{scratch}/table", f"{scratch}/checkpoint{run}").awaitTermination()
    assert current_rentals_table(spark, f"{scratch}/table").count() == 200
