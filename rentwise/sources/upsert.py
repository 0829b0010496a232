"""Keyed upserts into a Parquet table without a table format.

The table is a folder partitioned by ``generation`` -- and, optionally,
first by ``key_range`` (the key divided by a fixed width).  An upsert
appends, as a new generation, only the incoming rows that are newer than the
table's current version of their key; readers take the latest version per
key over all generations.  Appending never rewrites existing files, so a
failed upsert leaves the table as it was, and running the same upsert again
appends nothing.  With key ranges, an upsert reads only the table's ranges
between the smallest and largest range of its batch, so a batch of recent
keys does not read the whole table.  :func:`compact` folds all generations
into one.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from rentwise.operators.versions import latest_versions

GENERATION = "generation"
KEY_RANGE = "key_range"


def read_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path`` as stored, or None if no rows were ever written there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in {"PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"}:  # no rows were ever written
            return None
        raise


def read_latest(spark: SparkSession, path: str, key: str, version: str) -> DataFrame:
    """The table's current rows: the latest version of every key."""
    table = spark.read.parquet(path).drop(GENERATION, KEY_RANGE)
    return latest_versions(table, key, version)


def upsert_latest(updates: DataFrame, path: str, key: str, version: str,
                  range_width: int | None = None) -> DataFrame:
    """Merge ``updates`` into the table at ``path``: per key the greatest ``version`` wins.

    Only (key, version) of the existing table is read to decide which incoming
    rows are newer: one anti-join on the key drops every incoming row for
    which the table already holds the same or a newer version.  With a
    numeric key and ``range_width`` the table is also partitioned by key range
    and only the ranges the batch spans are read (two bounds, from a min/max
    over the batch's key column).  Use the same width for every upsert into one table.
    Returns the table's current rows after the merge.
    """
    spark = updates.sparkSession
    incoming = latest_versions(updates, key, version)
    partitions = [GENERATION]
    if range_width:
        incoming = incoming.withColumn(KEY_RANGE, F.floor(F.col(key) / F.lit(range_width)).cast("bigint"))
        partitions = [KEY_RANGE, GENERATION]
    existing = read_table(spark, path)
    if existing is not None:
        if range_width and KEY_RANGE in existing.columns:
            low, high = updates.agg(F.min(key), F.max(key)).first()
            if low is None:
                return read_latest(spark, path, key, version).select(*updates.columns)
            existing = existing.filter(F.col(KEY_RANGE).between(low // range_width, high // range_width))
        known = existing.select(F.col(key).alias("_key"), F.col(version).alias("_version"))
        stale = (incoming[key] == known["_key"]) & (known["_version"] >= incoming[version])
        incoming = incoming.join(known, stale, "left_anti")
    generation = time.time_ns() // 1000
    if range_width:  # one task per key range, unless a range is large
        incoming = incoming.hint("rebalance", KEY_RANGE)
    (incoming.withColumn(GENERATION, F.lit(generation))
             .write.mode("append").partitionBy(*partitions).parquet(path))
    if read_table(spark, path) is None:  # nothing was ever written: no rows came in
        return updates.limit(0)
    return read_latest(spark, path, key, version).select(*updates.columns)


def write_generation(rows: DataFrame, path: str, generation: int) -> None:
    """Write ``rows`` as generation ``generation`` of the table, replacing that generation only.

    Writing the same generation again (a replayed micro-batch) replaces it
    with the same rows, so a replay never adds copies.
    """
    (rows.withColumn(GENERATION, F.lit(generation).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(GENERATION).parquet(path))


def read_touched(spark: SparkSession, path: str, key: str, generation: int) -> DataFrame | None:
    """Generation ``generation`` and the earlier rows in its range of ``key``, or None if it has no rows.

    In a table whose generations are sorted by ``key``, a batch of recent keys does not read what is known of old ones.
    """
    table = read_table(spark, path)
    if table is None:
        return None
    low, high = table.where(F.col(GENERATION) == generation).agg(F.min(key), F.max(key)).first()
    return None if low is None else table.where((F.col(GENERATION) <= generation) & F.col(key).between(low, high))


def compact(spark: SparkSession, path: str, key: str, version: str, out: str) -> DataFrame:
    """Write the current rows of the table at ``path`` as one generation at ``out``.

    A table partitioned by key range keeps its ranges, so later upserts with
    the same width can continue on the compacted copy.  So can a stream: let it
    end (or stop it), compact, and start it again with the same checkpoint on
    ``out``; its next generations have names of their own.  ``out`` must be new.
    """
    table = spark.read.parquet(path).drop(GENERATION)
    partitions = [KEY_RANGE, GENERATION] if KEY_RANGE in table.columns else [GENERATION]
    current = latest_versions(table, key, version)
    if KEY_RANGE in partitions:
        current = current.hint("rebalance", KEY_RANGE)
    current.withColumn(GENERATION, F.lit(0).cast("bigint")).write.partitionBy(*partitions).parquet(out)
    return read_latest(spark, out, key, version)
