"""Every version of every rental with the time it was valid, and what changed between two moments."""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentwise.operators.versions import latest_versions
from rentwise.sources.upsert import GENERATION, read_table

VERSION_KEY = ["rental_id", "valid_from"]
CONTENT = ("rental_date", "inventory_id", "customer_id", "return_date", "staff_id")
HISTORY_COLUMNS = ("rental_id", *CONTENT, "valid_from", "valid_to")


def _with_periods(versions: DataFrame) -> DataFrame:
    """Give each distinct version its end: the next version's start."""
    following = Window.partitionBy("rental_id").orderBy("valid_from")
    return versions.withColumn("valid_to", F.lead("valid_from").over(following)).select(*HISTORY_COLUMNS)


def rental_version_history(rental: DataFrame) -> DataFrame:
    """The change extract as a history: one row per version, valid from its last_update to that of the next version."""
    versions = rental.withColumnRenamed("last_update", "valid_from").dropDuplicates(VERSION_KEY)
    return _with_periods(versions).withColumn("is_current", F.col("valid_to").isNull())


RENTAL_VERSION_HISTORY_SQL = """SELECT rental_id, rental_date, inventory_id, customer_id, return_date, staff_id,
  last_update AS valid_from, lead(last_update) OVER w AS valid_to, lead(last_update) OVER w IS NULL AS is_current
FROM (SELECT DISTINCT * FROM rental) WINDOW w AS (PARTITION BY rental_id ORDER BY last_update)"""


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The maintained history at ``path``."""
    table = latest_versions(read_table(spark, path), VERSION_KEY, GENERATION)
    return table.select(*HISTORY_COLUMNS, F.col("valid_to").isNull().alias("is_current"))


def update_history(changes: DataFrame, path: str) -> DataFrame:
    """Bring the history at ``path`` up to date with a batch of changes, in whatever order batches arrive.

    Rows are only ever added: the batch's new versions, and a corrected copy of each earlier row whose period they
    shorten.  Readers take the newest copy of a version.  The rentals of the batch are worked out anew and compared with
    the table, so a batch that is run again adds nothing, and one that was cut off while it wrote is completed.
    Returns the history after the batch.
    """
    spark = changes.sparkSession
    incoming = changes.select("rental_id", *CONTENT, F.col("last_update").alias("valid_from")).dropDuplicates(VERSION_KEY)
    table = read_table(spark, path)
    if table is None:
        fresh = _with_periods(incoming)
    else:
        low, high = changes.agg(F.min("rental_id"), F.max("rental_id")).first()
        # Rows lie sorted by rental_id, so the bounds skip most of the table for a batch of recent rentals.
        near = table.where(F.col("rental_id").between(low, high)).join(changes.select("rental_id").distinct(), "rental_id", "left_semi")
        known = latest_versions(near, VERSION_KEY, GENERATION).select(*HISTORY_COLUMNS)
        wanted = _with_periods(known.drop("valid_to").unionByName(incoming).dropDuplicates(VERSION_KEY))
        same = known.select(*VERSION_KEY, F.col("valid_to").alias("_to"), F.lit(True).alias("_there"))
        fresh = (wanted.join(same, VERSION_KEY, "left")
                       .where(F.col("_there").isNull() | ~F.col("_to").eqNullSafe(F.col("valid_to"))).select(*HISTORY_COLUMNS))
    (fresh.withColumn(GENERATION, F.lit(time.time_ns() // 1000)).sortWithinPartitions("rental_id")
          .write.mode("append").partitionBy(GENERATION).parquet(path))
    if table is None and read_table(spark, path) is None:
        return rental_version_history(changes.limit(0))
    return read_history(spark, path)


def rental_changes_between(rental: DataFrame, since: dt.datetime, until: dt.datetime) -> DataFrame:
    """Rentals added or changed between two moments, with the columns that differ and their state at the later one.

    The states at both moments come from one pass: the newest version at or before ``until`` and, among the versions at
    or before ``since``, the newest of those.  Rentals whose content is the same at both moments are absent.
    """
    known = rental.where(F.col("last_update") <= F.lit(until))
    content = F.struct(*CONTENT, "last_update")
    old = F.col("last_update") <= F.lit(since)
    states = known.groupBy("rental_id").agg(F.max_by(content, "last_update").alias("now"),
                                            F.max_by(F.when(old, content), F.when(old, F.col("last_update"))).alias("then"))
    differing = F.array_compact(F.array(*(F.when(~F.col(f"now.{c}").eqNullSafe(F.col(f"then.{c}")), F.lit(c)) for c in CONTENT)))
    added = F.col("then").isNull()
    return (states.withColumn("changed_columns", F.when(added, F.array().cast("array<string>")).otherwise(differing))
                  .where(added | (F.size("changed_columns") > 0))
                  .select("rental_id", F.when(added, "added").otherwise("changed").alias("change"), "changed_columns", "now.*"))


def changes_between_sql(since: str, until: str) -> str:
    """DuckDB statement of rental_changes_between for two UTC moments."""
    differs = ", ".join(f"CASE WHEN n.{c} IS DISTINCT FROM t.{c} THEN '{c}' END" for c in CONTENT)
    state = ("SELECT * FROM rental WHERE last_update <= TIMESTAMPTZ '{} UTC' "
             "QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1")
    return f"""WITH n AS ({state.format(until)}), t AS ({state.format(since)}),
both_states AS (
  SELECT n.*, t.rental_id IS NULL AS added, list_filter([{differs}], lambda c: c IS NOT NULL) AS differing
  FROM n LEFT JOIN t USING (rental_id))
SELECT rental_id, CASE WHEN added THEN 'added' ELSE 'changed' END AS change, CASE WHEN added THEN [] ELSE differing END AS changed_columns,
  rental_date, inventory_id, customer_id, return_date, staff_id, last_update
FROM both_states WHERE added OR len(differing) > 0"""
