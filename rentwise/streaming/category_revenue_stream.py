"""Keep revenue per category up to date as payments and rental changes arrive.

Every batch keeps its payments and rental versions as a generation of a table sorted by rental.  From there, the rentals that
the batch names are looked up with what earlier batches knew of them.  A batch therefore yields only the amounts that it
adds to copies or takes back from them, for instance when a newer version names another copy.  These are summed per category
and added to the totals of the batch before, so payments of other rentals are never added up again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rentwise.plans.clean import film_category_pairs, rentals_with_film
from rentwise.plans.revenue import MONEY_SUM
from rentwise.sources.upsert import GENERATION, read_table, read_touched, write_generation


def _moved_amounts(facts: DataFrame, batch_id: int) -> DataFrame:
    """What a batch moves to and from copies: ``inventory_id``, ``cents`` and number of ``payments``, negative if taken back.

    ``facts`` holds all that is known of the rentals by the end of the batch.
    """
    earlier = F.col(GENERATION) < batch_id
    # Copies of a payment share its rental, so both steps work on one partitioning.  Versions have no payment_id.
    known = facts.repartition("rental_id").groupBy("rental_id", "payment_id").agg(
        F.max("cents").alias("cents"), F.min(GENERATION).alias("since"), F.max_by("inventory_id", "version").alias("copy"),
        F.max_by(F.when(earlier, F.col("inventory_id")), F.when(earlier, F.col("version"))).alias("old_copy"))
    paid, before = F.col("payment_id").isNotNull(), F.col("since") < batch_id
    rentals = known.groupBy("rental_id").agg(
        F.max("copy").alias("copy"), F.max("old_copy").alias("old_copy"),
        F.coalesce(F.sum("cents"), F.lit(0)).alias("cents"), F.count_if(paid).alias("payments"),
        F.coalesce(F.sum(F.when(before, F.col("cents"))), F.lit(0)).alias("old_cents"), F.count_if(paid & before).alias("old_payments"))
    changed = rentals.where("NOT (copy <=> old_copy) OR payments != old_payments")
    sides = F.array(F.struct(F.col("copy").alias("inventory_id"), "cents", "payments"),
                    F.struct(F.col("old_copy").alias("inventory_id"), (-F.col("old_cents")).alias("cents"), (-F.col("old_payments")).alias("payments")))
    return changed.select(F.inline(sides)).where("inventory_id IS NOT NULL AND payments != 0")


def maintain_category_revenue(payments: DataFrame, rentals: DataFrame, inventory: DataFrame, film_category: DataFrame,
                              path: str, available_now: bool = True) -> StreamingQuery:
    """Start the stream that keeps the totals at ``path`` from two streams of raw rows, in any order and batch split.

    Every batch writes the totals it leads to as a generation of its own, worked out from the generation before; a batch
    that is run again after a restart replaces its own generation.  The checkpoint lies beside the totals it belongs to.
    """
    def number(column: str):
        return F.col(column).cast("long").alias(column)

    paid = payments.where("rental_id IS NOT NULL").select(
        "rental_id", number("payment_id"), (F.col("amount") * 100).cast("long").alias("cents"))
    versions = rentals.select("rental_id", F.unix_micros("last_update").alias("version"), number("inventory_id"))
    nothing = F.lit(None).cast("long")
    events = (paid.withColumns({"version": nothing, "inventory_id": nothing})
                  .unionByName(versions.withColumns({"payment_id": nothing, "cents": nothing})))

    def add(batch: DataFrame, batch_id: int) -> None:
        write_generation(batch.sortWithinPartitions("rental_id"), f"{path}/_facts", batch_id)
        facts = read_touched(batch.sparkSession, f"{path}/_facts", "rental_id", batch_id)
        if facts is None:
            return
        per_copy = _moved_amounts(facts, batch_id).groupBy("inventory_id").agg(F.sum("cents").alias("cents"), F.sum("payments").alias("payments"))
        change = (rentals_with_film(per_copy, inventory).groupBy("film_id").agg(F.sum("cents").alias("cents"), F.sum("payments").alias("payments"))
                  .join(film_category_pairs(film_category), "film_id").select("category_id", "cents", "payments"))
        totals = _totals(batch.sparkSession, path, batch_id)
        rows = change if totals is None else change.unionByName(totals)
        summed = rows.groupBy("category_id").agg(F.sum("cents").alias("cents"), F.sum("payments").alias("payments"))
        write_generation(summed.coalesce(1), path, batch_id)

    writer = events.writeStream.foreachBatch(add).option("checkpointLocation", f"{path}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _totals(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """The newest generation, or the newest of those before one."""
    table = read_table(spark, path)
    if table is not None and before is not None:
        table = table.where(F.col(GENERATION) < before)
    newest = table.agg(F.max(GENERATION)).first()[0] if table is not None else None
    return None if newest is None else table.where(F.col(GENERATION) == newest).drop(GENERATION)


def category_revenue_table(spark: SparkSession, path: str, category: DataFrame) -> DataFrame:
    """Revenue of every category that a payment credits, as of the last batch."""
    totals = _totals(spark, path)
    if totals is None:
        totals = spark.createDataFrame([], "category_id long, cents long, payments long")
    return (totals.where("payments > 0").join(category.select("category_id", "name"), "category_id")
                  .select("category_id", "name", (F.col("cents").cast("decimal(20,0)") / 100).cast(MONEY_SUM).alias("revenue")))
