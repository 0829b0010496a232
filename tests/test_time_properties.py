"""Duration math against exact integer arithmetic on random instants."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from rentwise.functions import elapsed_seconds, epoch_seconds, fractional_hours, hour_delta, whole_hours

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
instants = st.integers(min_value=1_600_000_000_000_000, max_value=1_900_000_000_000_000)


def micros_to_ts(us: int) -> dt.datetime:
    return EPOCH + dt.timedelta(microseconds=us)


@settings(max_examples=5, deadline=None, derandomize=True)
@given(st.lists(st.tuples(instants, st.integers(min_value=-10**12, max_value=10**12)), min_size=40, max_size=40))
def test_durations_match_integer_arithmetic(spark, pairs):
    rows = [(i, micros_to_ts(a), micros_to_ts(a + d)) for i, (a, d) in enumerate(pairs)]
    df = spark.createDataFrame(rows, "id int, start timestamp, finish timestamp")
    got = df.orderBy("id").select(
        whole_hours("start", "finish"), elapsed_seconds("start", "finish"), epoch_seconds("start"),
        fractional_hours("start", "finish"), hour_delta("start", "finish")).collect()
    for (a, d), row in zip(pairs, got):
        b = a + d
        assert row[0] == d // 3_600_000_000
        assert abs(row[1] - d / 1e6) < 1e-6
        assert row[2] == a // 1_000_000
        assert abs(row[3] - (b // 1_000_000 - a // 1_000_000) / 3600) < 1e-9
        assert row[4] == (b // 3_600_000_000) % 24 - (a // 3_600_000_000) % 24
