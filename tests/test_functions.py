"""Column expressions: durations, clock hours, names and labels."""

from __future__ import annotations

import datetime as dt


from rentwise.functions import (
    activity_label,
    activity_status,
    elapsed_seconds,
    epoch_seconds,
    fractional_hours,
    full_name,
    hour_delta,
    whole_hours,
)

UTC = dt.timezone.utc


def frame(spark, pairs):
    rows = [(i, s, e) for i, (s, e) in enumerate(pairs)]
    return spark.createDataFrame(rows, "id int, start timestamp, finish timestamp")


def test_durations_floor_toward_minus_infinity(spark):
    base = dt.datetime(2024, 3, 1, 12, 0, tzinfo=UTC)
    df = frame(spark, [
        (base, base - dt.timedelta(minutes=30)),
        (base, base + dt.timedelta(seconds=3599, microseconds=200000)),
        (base, base + dt.timedelta(hours=2)),
        (base, None),
        (base, base - dt.timedelta(hours=1)),
    ])
    got = df.orderBy("id").select(whole_hours("start", "finish").alias("h"),
                                  elapsed_seconds("start", "finish").alias("s")).collect()
    assert [r.h for r in got] == [-1, 0, 2, None, -1]
    assert [r.s for r in got] == [-1800.0, 3599.2, 7200.0, None, -3600.0]


def test_epoch_seconds_drop_fractions_and_fractional_hours(spark):
    start = dt.datetime(2024, 1, 1, 0, 0, 0, 900000, tzinfo=UTC)
    finish = dt.datetime(2024, 1, 1, 1, 30, 0, 100000, tzinfo=UTC)
    row = frame(spark, [(start, finish)]).select(
        epoch_seconds("start").alias("a"), fractional_hours("start", "finish").alias("h")).first()
    assert row.a == int(dt.datetime(2024, 1, 1, tzinfo=UTC).timestamp())
    assert row.h == 1.5


def test_hour_delta_uses_utc_whatever_the_session_zone(spark):
    start = dt.datetime(2024, 3, 10, 23, 30, tzinfo=UTC)
    finish = dt.datetime(2024, 3, 11, 1, 0, tzinfo=UTC)
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        value = frame(spark, [(start, finish)]).select(hour_delta("start", "finish")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert value == -22


def test_full_name_is_null_when_a_part_is_null_and_keeps_spaces(spark):
    df = spark.createDataFrame([("Ann ", "Lee"), ("Di", None), (None, "Fox")], "first_name string, last_name string")
    assert [r[0] for r in df.select(full_name()).collect()] == ["Ann  Lee", None, None]


def test_activity_label_and_status(spark):
    df = spark.createDataFrame([(1,), (0,), (2,), (None,)], "active int")
    got = df.select(activity_label("active"), activity_status("active")).collect()
    assert [tuple(r) for r in got] == [("active", "active"), ("inactive", "inactive"),
                                       ("inactive", "inactive"), ("inactive", None)]


def test_title_prefix_is_ascii_only(spark):
    from rentwise.plans.catalog import films_title_prefix_any_case, films_title_prefix_case_sensitive
    film = spark.createDataFrame([(1, "ALPHA"), (2, "apex"), (3, " ACE"), (4, "Ábaco"), (5, "áx"), (6, "Bay")],
                                 "film_id bigint, title string")
    assert sorted(r.film_id for r in films_title_prefix_any_case(film).collect()) == [1, 2]
    assert sorted(r.film_id for r in films_title_prefix_case_sensitive(film).collect()) == [1]


def test_zone_less_timestamps_are_accepted(spark):
    df = spark.sql("SELECT TIMESTAMP_NTZ'2024-01-01 10:00:00' AS start, TIMESTAMP_NTZ'2024-01-01 11:30:00.5' AS finish")
    row = df.select(whole_hours("start", "finish"), elapsed_seconds("start", "finish"),
                    hour_delta("start", "finish")).first()
    assert tuple(row) == (1, 5400.5, 1)
