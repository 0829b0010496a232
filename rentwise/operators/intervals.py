"""Periods of time: merge overlapping ones, and find when many of them hold at once.

Times are microseconds since 1970 (long); a period includes its start and excludes its end, and a NULL end never comes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentwise.sources.tables import written

FOREVER = 2**63 - 1
TASK_ROWS = 500_000  # periods, or their starts and ends, that a task sorts


def _end_or_forever(end: str) -> Column:
    return F.coalesce(F.col(end), F.lit(FOREVER))


def _dealt(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``df`` written, and dealt by key to as many tasks as its rows need.

    Periods take some forty times the room in a task that they take in a shuffle, whose bytes say too little about it.
    """
    rows = written(df, "periods")
    return rows.repartition(rows.count() // TASK_ROWS + 1, *keys)


def merge_periods(df: DataFrame, keys: Sequence[str], start: str, end: str) -> DataFrame:
    """The longest unbroken periods per key: overlapping and touching periods become one.

    One sort per key: a period opens a new run when it starts after everything before it has ended.  Runs are numbered
    and reduced in the same partitioning, so the whole step costs a single shuffle of the written periods.  Periods must end after they start.
    """
    by_start = Window.partitionBy(*keys).orderBy(start, end)
    before = F.max(_end_or_forever(end)).over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    runs = (_dealt(df.select(*keys, start, end), keys)
              .withColumn("_opens", (before.isNull() | (F.col(start) > before)).cast("int"))
              .withColumn("_run", F.sum("_opens").over(by_start.rowsBetween(Window.unboundedPreceding, 0))))
    return (runs.groupBy(*keys, "_run")
                .agg(F.min(start).alias(start), F.max(_end_or_forever(end)).alias(end))
                .select(*keys, start, F.nullif(F.col(end), F.lit(FOREVER)).alias(end)))


def periods_with_all(df: DataFrame, keys: Sequence[str], start: str, end: str, needed: DataFrame, count: str) -> DataFrame:
    """The longest unbroken periods per key in which as many periods of ``df`` hold at once as ``needed[count]`` says.

    Every period counts up at its start and down at its end; a running sum in the order of time gives how many hold.
    Periods of one member must not overlap each other.  ``needed`` has one row per key; keys without one are ignored.
    """
    change = F.explode(F.array(F.struct(F.col(start).alias("at"), F.lit(1).alias("step")),
                               F.struct(F.col(end).alias("at"), F.lit(-1).alias("step"))))
    steps = (_dealt(df.select(*keys, change.alias("c")).select(*keys, "c.at", "c.step").where("at IS NOT NULL"), keys)
               .groupBy(*keys, "at").agg(F.sum("step").alias("step")))
    by_time = Window.partitionBy(*keys).orderBy("at")
    holding = F.sum("step").over(by_time.rowsBetween(Window.unboundedPreceding, 0))
    full = steps.join(needed.select(*keys, count), list(keys)).withColumn("_full", holding == F.col(count))
    turns = (full.withColumn("_before", F.lag("_full", 1, False).over(by_time)).where("_full != _before")
                 .withColumn(end, F.lead("at").over(by_time)))
    return turns.where("_full").select(*keys, F.col("at").alias(start), end, count)
