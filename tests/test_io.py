"""CSV exports, feed landing, fetch protocol and keyed upserts."""

from __future__ import annotations

import datetime as dt
import functools
import json
import time
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from rentwise.sources.csv_export import export_table_set, read_csv_export, write_csv
from rentwise.sources.feed_fetch import FeedAuthError, fetch_by_date, get_token
from rentwise.sources.upsert import upsert_latest

TEXTS = [None, "", "a,b", 'say "hi"', "  padded  ", "line\nbreak", "back\\slash", "Кириллица", '"', "\\N"]


def test_csv_round_trip_keeps_null_empty_and_padding(spark, scratch):
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("s", T.StringType()),
                           T.StructField("at", T.TimestampType())])
    at = dt.datetime(2024, 5, 1, 10, 20, 30, 123456, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(i, s, at) for i, s in enumerate(TEXTS)], schema)
    assert write_csv(df, f"{scratch}/t") == len(TEXTS)
    read = read_csv_export(spark, f"{scratch}/t", schema)
    back = sorted(read.collect())
    assert [r.s for r in back] == TEXTS
    micros = {r[0] for r in read.select(F.unix_micros("at")).collect()}
    assert micros == {int(at.timestamp()) * 1_000_000 + at.microsecond}
    text = "".join(p.read_text() for p in sorted(Path(scratch, "t").glob("*.csv")))
    assert '"say ""hi"""' in text and "\n1,\"\"," in text


@pytest.mark.parametrize("texts", [TEXTS, [None], [None, None, "x"], ["\"" * 50_000, "a\r\nb\n\nc", None]])
def test_csv_of_one_column_keeps_nulls(spark, scratch, texts):
    df = spark.createDataFrame([(s,) for s in texts], "s string")
    assert write_csv(df, scratch) == len(texts)
    assert sorted((r.s for r in read_csv_export(spark, scratch, df.schema).collect()), key=str) == sorted(texts, key=str)


def test_csv_of_one_typed_column(spark, scratch):
    days = [dt.datetime(2024, 5, 1, 10, 20, 30, 123456), None]
    df = spark.createDataFrame([(d,) for d in days], "at timestamp")
    write_csv(df, scratch)
    back = read_csv_export(spark, scratch, df.schema)
    assert back.schema == df.schema and sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_csv_export_replaces_previous_and_writes_header_when_empty(spark, scratch):
    df = spark.createDataFrame([(1, "x")], "id bigint, s string")
    write_csv(df, f"{scratch}/t")
    assert write_csv(df.limit(0), f"{scratch}/t") == 0
    lines = [p.read_text() for p in Path(scratch, "t").glob("*.csv")]
    assert lines == ["id,s\n"]


def test_export_table_set_reports_rows(spark, scratch):
    tables = {"a": spark.createDataFrame([(1,), (1,)], "x int"), "b": spark.createDataFrame([], "y string")}
    got = {r.table_name: r.row_count for r in export_table_set(tables.__getitem__, {"a": None, "b": None},
                                                               scratch).collect()}
    assert got == {"a": 2, "b": 0}


FEED = "fetch_id bigint, store_id bigint, request_date date, fetched_at timestamp, status int, body string"
D1, D2 = dt.date(2026, 1, 1), dt.date(2026, 1, 2)


def at(hour):
    return dt.datetime(2026, 1, 3, hour, tzinfo=dt.timezone.utc)


def body(*ids):
    return json.dumps([{"date": "2026-01-01", "product_id": i} for i in ids])


class MadeUpFeed:
    """Answers in process with made-up credentials; opens no socket."""

    def __init__(self, auth_status=200):
        self.auth_status = auth_status

    def post_json(self, url, payload, timeout):
        if self.auth_status != 200:
            return self.auth_status, "{}"
        return 200, json.dumps({"access_token": "tok"})

    def get_json(self, url, payload, headers, timeout):
        assert headers == {"Authorization": "JWT tok"}
        assert url.startswith("https://feed.invalid/stores/") and url.endswith("/data")
        if payload["date"] == "2026-01-02":
            return 404, '{"error": "status 404"}'
        return 200, json.dumps([{"date": payload["date"], "product_id": 7}])


def test_fetch_reports_failures_as_rows(spark):
    transport = MadeUpFeed()
    token = get_token(transport, "https://feed.invalid/auth", "user", "secret")
    requests = spark.createDataFrame([(1, D1), (1, D2), (2, D1)], "store_id bigint, request_date date")
    got = sorted((r.store_id, str(r.request_date), r.status)
                 for r in fetch_by_date(requests, transport, "https://feed.invalid/stores/{store_id}/data", token, 2).collect())
    assert got == [(1, "2026-01-01", 200), (1, "2026-01-02", 404), (2, "2026-01-01", 200)]


class FlakyFeed(MadeUpFeed):
    """Made-up feed answering 503 to the first call for a date, then 200."""

    def __init__(self, marker_dir):
        super().__init__()
        self.marker_dir = marker_dir

    def get_json(self, url, payload, headers, timeout):
        from pathlib import Path
        marker = Path(self.marker_dir, payload["date"])
        if not marker.exists():
            marker.write_text("seen")
            return 503, "{}"
        return 200, "[]"


def test_fetch_retries_server_errors(spark, scratch):
    requests = spark.createDataFrame([(1, D1), (2, D2)], "store_id bigint, request_date date")
    got = fetch_by_date(requests, FlakyFeed(scratch), "https://feed.invalid/stores/{store_id}/data", "tok",
                        partitions=1, backoff=0.01).collect()
    assert sorted(r.status for r in got) == [200, 200]
    none = fetch_by_date(requests, FlakyFeed(f"{scratch}/x"), "https://feed.invalid/stores/{store_id}/data",
                         "tok", partitions=1, retries=0)
    Path(scratch, "x").mkdir()
    assert sorted(r.status for r in none.collect()) == [503, 503]


def test_failing_requests_do_not_hold_up_the_others(spark, scratch):
    """Every made-up request fails once; waiting for each in turn would take over 30 seconds."""
    requests = spark.createDataFrame([(1, D1 + dt.timedelta(days=i)) for i in range(60)], "store_id bigint, request_date date")
    before = time.monotonic()
    got = fetch_by_date(requests, FlakyFeed(scratch), "https://feed.invalid/stores/{store_id}/data", "tok", partitions=1, backoff=0.5).collect()
    assert time.monotonic() - before < 20
    assert [r.status for r in got] == [200] * 60 and len({r.request_date for r in got}) == 60


class ExpiringFeed(MadeUpFeed):
    """Made-up feed whose first token has expired, and which asks for a pause once per date."""

    def __init__(self, marker_dir):
        super().__init__()
        self.marker_dir = marker_dir

    def get_json(self, url, payload, headers, timeout):
        if headers["Authorization"] != "JWT tok":
            return 401, "{}"
        marker = Path(self.marker_dir, payload["date"])
        if not marker.exists():
            marker.write_text("seen")
            return 429, "{}"
        return 200, "[]"


def test_fetch_renews_an_expired_token(spark, scratch):
    feed, url = ExpiringFeed(scratch), "https://feed.invalid/stores/{store_id}/data"
    requests = spark.createDataFrame([(i, D1 if i % 2 else D2) for i in range(50)], "store_id bigint, request_date date")
    renew = functools.partial(get_token, feed, "https://feed.invalid/auth", "user", "secret")
    got = fetch_by_date(requests, feed, url, "old", partitions=2, backoff=0.01, renew=renew).collect()
    assert len(got) == 50 and {r.status for r in got} == {200}
    assert {r.status for r in fetch_by_date(requests, feed, url, "old", partitions=2).collect()} == {401}


def test_auth_failure_raises_before_any_job():
    with pytest.raises(FeedAuthError):
        get_token(MadeUpFeed(auth_status=401), "https://feed.invalid/auth", "user", "secret")


RENTAL = ("rental_id bigint, rental_date timestamp, inventory_id bigint, customer_id bigint, "
          "return_date timestamp, staff_id bigint, last_update timestamp")


def test_upsert_is_idempotent_and_never_goes_back(spark, scratch):
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    v1 = spark.createDataFrame([(1, t0, 1, 1, None, 1, at(1)), (2, t0, 1, 1, None, 1, at(1))], RENTAL)
    v2 = spark.createDataFrame([(1, t0, 1, 1, at(2), 1, at(2)), (2, t0, 9, 1, None, 1, at(0))], RENTAL)
    upsert_latest(v1, scratch, "rental_id", "last_update")
    table = upsert_latest(v2, scratch, "rental_id", "last_update")
    rows = {r.rental_id: r for r in table.collect()}
    assert rows[1].return_date is not None and rows[2].inventory_id == 1
    files = sorted(str(p) for p in Path(scratch).rglob("*.parquet"))
    upsert_latest(v2, scratch, "rental_id", "last_update").collect()
    assert sorted(str(p) for p in Path(scratch).rglob("*.parquet")) == files


class ScriptedFeed(MadeUpFeed):
    """Made-up feed whose failing date can be chosen per run."""

    def __init__(self, failing_day):
        super().__init__()
        self.failing_day = failing_day

    def get_json(self, url, payload, headers, timeout):
        if payload["date"] == self.failing_day:
            return 500, '{"error": "status 500"}'
        store = url.split("/stores/")[1].split("/")[0]
        return 200, json.dumps([{"date": payload["date"], "product_id": int(store) * 100 + 1}])
