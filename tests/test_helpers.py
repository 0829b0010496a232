"""Size-checked broadcast, upsert compaction and JDBC option checks."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
from pathlib import Path

import pytest

from rentwise.operators import bounded_broadcast
from rentwise.sources.jdbc import read_jdbc_table
from rentwise.sources.upsert import compact, read_latest, upsert_latest


def physical_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_bounded_broadcast_only_within_bound(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = spark.range(1000).withColumnRenamed("id", "k")
        small = spark.range(10).withColumnRenamed("id", "k")
        assert "BroadcastHashJoin" in physical_plan(big.join(bounded_broadcast(small, 10), "k"))
        assert "BroadcastHashJoin" not in physical_plan(big.join(bounded_broadcast(small, 9), "k"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_compaction_keeps_the_current_rows(spark, scratch):
    t = [dt.datetime(2024, 1, d, tzinfo=dt.timezone.utc) for d in range(1, 5)]
    schema = "k bigint, v string, ver timestamp"
    upsert_latest(spark.createDataFrame([(1, "a", t[0]), (2, "b", t[0])], schema), f"{scratch}/t", "k", "ver")
    upsert_latest(spark.createDataFrame([(1, "c", t[2]), (2, "old", t[0])], schema), f"{scratch}/t", "k", "ver")
    before = sorted(tuple(r) for r in read_latest(spark, f"{scratch}/t", "k", "ver").select("k", "v").collect())
    after = compact(spark, f"{scratch}/t", "k", "ver", f"{scratch}/c")
    assert sorted(tuple(r) for r in after.select("k", "v").collect()) == before == [(1, "c"), (2, "b")]


def test_jdbc_split_needs_bounds(spark):
    with pytest.raises(ValueError):
        read_jdbc_table(spark, "jdbc:none://unused", "rental", column="rental_id", lower=1)


def test_ranged_upsert_reads_only_the_batch_ranges(spark, scratch):
    t = [dt.datetime(2024, 1, d, tzinfo=dt.timezone.utc) for d in range(1, 5)]
    schema = "k bigint, v string, ver timestamp"
    first = spark.createDataFrame([(1, "a", t[0]), (15, "b", t[0]), (31, "c", t[0])], schema)
    upsert_latest(first, f"{scratch}/t", "k", "ver", range_width=10)
    ranges = sorted(p.name for p in Path(scratch, "t").iterdir() if p.is_dir())
    assert ranges == ["key_range=0", "key_range=1", "key_range=3"]
    # A deliberately unreadable file, made up for the test, in a range the next batch does not touch.
    bad = Path(scratch, "t", "key_range=3", "generation=1")
    bad.mkdir()
    bad.joinpath("part-0.parquet").write_text("not parquet")
    update = spark.createDataFrame([(15, "b2", t[1]), (16, "new", t[1]), (15, "old", t[0])], schema)
    upsert_latest(update, f"{scratch}/t", "k", "ver", range_width=10)
    written = sorted(p.parent.parent.name for p in Path(scratch, "t").rglob("*.parquet") if p.name != "part-0.parquet")
    assert written.count("key_range=1") == 2 and written.count("key_range=3") == 1
    rows = spark.read.parquet(f"{scratch}/t/key_range=1")
    assert sorted(r.v for r in rows.collect()) == ["b", "b2", "new"]


def test_compaction_keeps_key_ranges(spark, scratch):
    t = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    table = spark.createDataFrame([(1, "a", t), (15, "b", t)], "k bigint, v string, ver timestamp")
    upsert_latest(table, f"{scratch}/t", "k", "ver", range_width=10)
    after = compact(spark, f"{scratch}/t", "k", "ver", f"{scratch}/c")
    assert sorted(r.k for r in after.collect()) == [1, 15]
    assert sorted(p.name for p in Path(scratch, "c").iterdir() if p.is_dir()) == ["key_range=0", "key_range=1"]
