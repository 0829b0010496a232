"""Raise an alert for every rental kept too long, while changes to rentals keep arriving.

The clock is the newest last_update seen so far in any rental.  A rental can become overdue in two ways: a new version says
so, or the clock passes its due time while it is still out.  Every batch keeps its versions in a table sorted by rental, where
the versions before them are looked up.  It yields each changed rental with its due time before and after; these changes are
kept as a table sorted by due time.  When the clock moves on, only the changes whose due time it has passed are read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rentwise.operators.versions import latest_versions
from rentwise.plans.rentals import MICROS_PER_DAY, OVERDUE_RENTALS_SQL
from rentwise.sources.upsert import GENERATION, read_table, read_touched, write_generation

FIELDS = ("version", "customer_id", "film_id", "due", "returned")
STATE = ", ".join(f"{name} long" for name in FIELDS)
CHANGE = f"rental_id long, {STATE}, " + ", ".join(f"old_{name} long" for name in FIELDS)
EVENT = ("rental_id", "action", "customer_id", "film_id", "due", "returned")


def _changed_rentals(versions: DataFrame, batch_id: int) -> DataFrame:
    """Rentals of which the batch brought a newer version, with that version and the newest of earlier batches (``old_``)."""
    earlier = F.col(GENERATION) < batch_id
    newest = [F.max_by(name, "version").alias(name) for name in FIELDS]
    before = [F.max_by(F.when(earlier, F.col(name)), F.when(earlier, F.col("version"))).alias(f"old_{name}") for name in FIELDS]
    return versions.groupBy("rental_id").agg(*newest, *before).where("old_version IS NULL OR version > old_version")


def _overdue(due: str, returned: str, clock: int | None) -> Column:
    """Whether a version is overdue when the clock stands at ``clock``; a version that doesn't exist is not."""
    return F.coalesce(F.coalesce(F.col(returned), F.lit(clock).cast("long")) > F.col(due), F.lit(False))


def maintain_overdue_alerts(rentals: DataFrame, inventory: DataFrame, film: DataFrame, path: str,
                            available_now: bool = True) -> StreamingQuery:
    """Start the stream that records under ``path`` when alerts are raised, changed and withdrawn.

    ``path/events`` has one generation per batch, and each event stands in one of them however often a batch is run, so
    that a reader who remembers the last generation it handled misses and repeats nothing.
    """
    copies = inventory.select("inventory_id", "film_id").dropDuplicates(["inventory_id"])
    due = F.unix_micros("rental_date") + F.col("rental_duration").cast("long") * MICROS_PER_DAY
    versions = (rentals.join(copies, "inventory_id", "left").join(film.select("film_id", "rental_duration"), "film_id", "left")
                       .select("rental_id", F.unix_micros("last_update").alias("version"), "customer_id", "film_id", due.alias("due"),
                               F.unix_micros("return_date").alias("returned")))

    def judge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_generation(batch.sortWithinPartitions("rental_id"), f"{path}/versions", batch_id)
        versions = read_touched(spark, f"{path}/versions", "rental_id", batch_id)
        if versions is None:
            return
        write_generation(_changed_rentals(versions, batch_id).sortWithinPartitions("due"), f"{path}/changes", batch_id)
        table = read_table(spark, f"{path}/changes")
        if table is None:
            return
        changed = table.where(F.col(GENERATION) == batch_id)
        clocks = read_table(spark, f"{path}/clock")
        before = clocks.where(F.col(GENERATION) < batch_id).agg(F.max("clock")).first()[0] if clocks is not None else None
        clock = max((t for t in (before, changed.agg(F.max("version")).first()[0]) if t is not None), default=None)

        was, now = _overdue("old_due", "old_returned", before), _overdue("due", "returned", clock)
        same = F.struct(*EVENT[2:]).eqNullSafe(F.struct(*(F.col(f"old_{name}").alias(name) for name in EVENT[2:])))
        action = F.when(now & ~was, "raised").when(was & ~now, "withdrawn").when(was & now & ~same, "changed")
        events = changed.withColumn("action", action).where("action IS NOT NULL").select(*EVENT)
        if before is not None:
            # Rentals that are due since the last batch; a later change to one is found by the due time it replaced.
            passed = [F.col(name).between(before, clock - 1) for name in ("due", "old_due")]
            newest = latest_versions(table.where((F.col(GENERATION) <= batch_id) & (passed[0] | passed[1])), "rental_id", "version")
            silent = newest.where((F.col(GENERATION) < batch_id) & F.col("returned").isNull() & passed[0])
            events = events.unionByName(silent.withColumn("action", F.lit("raised")).select(*EVENT))
        write_generation(events, f"{path}/events", batch_id)
        write_generation(spark.createDataFrame([(clock,)], "clock long").coalesce(1), f"{path}/clock", batch_id)

    writer = versions.writeStream.foreachBatch(judge).option("checkpointLocation", f"{path}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def overdue_alerts(spark: SparkSession, path: str) -> DataFrame:
    """The alerts that stand: one row per rental whose last event did not withdraw it."""
    events = read_table(spark, f"{path}/events")
    if events is None:
        events = spark.createDataFrame([], f"{CHANGE}, action string, {GENERATION} long").select(*EVENT, GENERATION)
    standing = latest_versions(events, "rental_id", GENERATION).where("action != 'withdrawn'")
    return standing.select("rental_id", "customer_id", "film_id", F.timestamp_micros("due").alias("due_at"),
                           F.timestamp_micros("returned").alias("return_date"))


OVERDUE_ALERTS_SQL = f"SELECT rental_id, customer_id, film_id, due_date AS due_at, return_date FROM ({OVERDUE_RENTALS_SQL})"
