"""Fetch the authenticated out-of-stock feed from executors.

Protocol: POST the credentials as JSON to the auth endpoint and read
``access_token``; then, per store and date, send a GET whose JSON body is
``{"date": "YYYY-MM-DD"}`` with the header ``Authorization: JWT <token>``.

The token is obtained once on the driver; an authentication failure raises
before any Spark job starts.  The requests run inside ``mapInPandas`` on the
executors, so the number of partitions caps concurrent requests.  Responses
are staged as rows (status, body, error) exactly as they came back; they are
written once and then validated and landed by :mod:`rentwise.plans.feed`, so a
retried task or a re-planned query does not fetch twice.
"""

from __future__ import annotations

import datetime as dt
import heapq
import itertools
import json
import time
import urllib.error
import urllib.request
import uuid
from collections.abc import Callable, Iterator
from typing import Protocol

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

RESPONSE_SCHEMA = T.StructType([
    T.StructField("store_id", T.LongType()),
    T.StructField("request_date", T.DateType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
])


GROUP = 20  # responses handed over at once, which bounds the bodies a task holds
MAX_WAITING = 1000  # requests of a task that wait to be sent again; with more, it sends no new ones


class Transport(Protocol):
    """What the fetch needs from an HTTP client; must be picklable."""

    def post_json(self, url: str, payload: dict, timeout: float) -> tuple[int, str]: ...

    def get_json(self, url: str, payload: dict, headers: dict, timeout: float) -> tuple[int, str]: ...


class UrllibTransport:
    """A standard-library HTTP client (GET requests may carry a JSON body)."""

    def _send(self, request: urllib.request.Request, timeout: float) -> tuple[int, str]:
        try:
            with urllib.request.urlopen(request, timeout=timeout) as response:
                return response.status, response.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace")

    def post_json(self, url: str, payload: dict, timeout: float) -> tuple[int, str]:
        data = json.dumps(payload).encode()
        request = urllib.request.Request(url, data=data, method="POST",
                                         headers={"Content-Type": "application/json"})
        return self._send(request, timeout)

    def get_json(self, url: str, payload: dict, headers: dict, timeout: float) -> tuple[int, str]:
        data = json.dumps(payload).encode()
        request = urllib.request.Request(url, data=data, method="GET",
                                         headers={"Content-Type": "application/json", **headers})
        return self._send(request, timeout)


class FeedAuthError(RuntimeError):
    """The feed refused the credentials; nothing was fetched."""


def get_token(transport: Transport, auth_url: str, username: str, password: str,
              timeout: float = 30.0) -> str:
    """Authenticate once and return the access token (never logged)."""
    status, text = transport.post_json(auth_url, {"username": username, "password": password}, timeout)
    if status != 200:
        raise FeedAuthError(f"authentication failed with HTTP status {status}")
    try:
        token = json.loads(text)["access_token"]
    except (ValueError, KeyError, TypeError) as err:
        raise FeedAuthError("authentication response has no access_token") from err
    if not isinstance(token, str):
        raise FeedAuthError("authentication response has no access_token")
    return token


def fetch_by_date(requests: DataFrame, transport: Transport, data_url: str, token: str,
                  partitions: int = 8, timeout: float = 30.0, retries: int = 2,
                  backoff: float = 1.0, renew: Callable[[], str] | None = None) -> DataFrame:
    """One staged response row per (store_id, request_date) row of ``requests``.

    ``data_url`` may contain ``{store_id}``, filled in per request, to address
    each store's feed.  A server error (5xx), a request to slow down (429) or a connection failure is retried
    up to ``retries`` times, waiting ``backoff`` seconds and doubling; the last
    answer is kept.  Other requests are sent meanwhile, unless the feed asked to slow down.  ``renew`` gets a new token (:func:`get_token` with its
    arguments bound, say) when the feed answers 401 because the token has
    expired; the request is then sent once more.  Connection errors and timeouts become rows with a NULL
    status and the error class, so every requested pair is accounted for.
    """
    def ask(url: str, day: dt.date, headers: dict[str, str]) -> tuple[int | None, str | None, str | None]:
        try:
            status, body = transport.get_json(url, {"date": day.isoformat()}, headers, timeout)
            if status == 401 and renew is not None:
                headers["Authorization"] = f"JWT {renew()}"
                status, body = transport.get_json(url, {"date": day.isoformat()}, headers, timeout)
            return status, body, None
        except Exception as err:  # network failures are reported as rows
            return None, None, type(err).__name__

    def answers(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        headers = {"Authorization": f"JWT {token}"}  # a renewed token serves the task's later requests
        waiting: list[tuple[float, int, int, dt.date]] = []  # when to ask again, retries used, store and date; the earliest first
        new = ((int(store_id), pd.Timestamp(day).date()) for batch in batches for store_id, day in zip(batch["store_id"], batch["request_date"]))
        while True:
            if waiting and (len(waiting) >= MAX_WAITING or waiting[0][0] <= time.monotonic()):
                request = None
            else:
                request = next(new, None)
            if request is not None:
                used, (store_id, day) = 0, request
            elif waiting:
                due, used, store_id, day = heapq.heappop(waiting)
                time.sleep(max(due - time.monotonic(), 0))
            else:
                return
            status, body, error = ask(data_url.format(store_id=store_id), day, headers)
            if used < retries and (status is None or status >= 500 or status == 429):
                wait = backoff * 2 ** used
                heapq.heappush(waiting, (time.monotonic() + wait, used + 1, store_id, day))
                if status == 429:
                    time.sleep(wait)
            else:
                yield store_id, day, dt.datetime.now(dt.timezone.utc), status, body, error

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = answers(batches)
        while out := list(itertools.islice(rows, GROUP)):
            yield pd.DataFrame(out, columns=[f.name for f in RESPONSE_SCHEMA.fields])

    pairs = requests.select(F.col("store_id").cast("bigint"), F.col("request_date").cast("date")).distinct()
    return pairs.repartition(partitions).mapInPandas(fetch, RESPONSE_SCHEMA)


def stage_responses(responses: DataFrame, path: str) -> DataFrame:
    """Write the raw responses once and return them read back from storage.

    Everything downstream reads the staged copy, so validation and landing can
    be re-run without repeating a single HTTP request.  Each response gets a
    ``fetch_id`` that no other run gives out.
    """
    run = F.lit(uuid.uuid4().hex)
    with_ids = responses.withColumn("fetch_id", F.shiftrightunsigned(F.xxhash64(run, "store_id", "request_date"), 1))
    with_ids.write.mode("overwrite").parquet(path)
    return responses.sparkSession.read.parquet(path)
