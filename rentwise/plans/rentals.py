"""Queries over current rentals: filters, durations, per-customer counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentwise.functions.time import (
    elapsed_seconds,
    epoch_seconds,
    fractional_hours,
    hour_delta,
    whole_hours,
)
from rentwise.operators.ranking import argmax_with_ties
from rentwise.plans.clean import CURRENT_RENTALS_SQL

_CUR = f"WITH cur AS ({CURRENT_RENTALS_SQL})\n"


def rentals_by_staff(current: DataFrame, staff: int = 2) -> DataFrame:
    """Current rentals handled by one staff member (a NULL staff never matches)."""
    return (current.filter(F.col("staff_id") == F.lit(staff))
                   .select("rental_id", "customer_id", "rental_date"))


RENTALS_BY_STAFF_SQL = _CUR + "SELECT rental_id, customer_id, rental_date FROM cur WHERE staff_id = 2"


def open_rentals(current: DataFrame) -> DataFrame:
    """Current rentals whose latest version has no return date."""
    return (current.filter(F.col("return_date").isNull())
                   .select("rental_id", "inventory_id", "customer_id", "rental_date"))


OPEN_RENTALS_SQL = _CUR + (
    "SELECT rental_id, inventory_id, customer_id, rental_date FROM cur WHERE return_date IS NULL")


def rental_duration_seconds(current: DataFrame) -> DataFrame:
    """Elapsed seconds of each rental with microsecond fractions; NULL if open."""
    return current.select("rental_id", elapsed_seconds("rental_date", "return_date").alias("seconds"))


RENTAL_DURATION_SECONDS_SQL = _CUR + (
    "SELECT rental_id, (epoch_us(return_date) - epoch_us(rental_date)) / 1e6 AS seconds FROM cur")


def rental_whole_hours(current: DataFrame) -> DataFrame:
    """Elapsed whole hours of each rental, rounded toward minus infinity."""
    return current.select("rental_id", whole_hours("rental_date", "return_date").alias("hours"))


RENTAL_WHOLE_HOURS_SQL = _CUR + (
    "SELECT rental_id, CAST(floor((epoch_us(return_date) - epoch_us(rental_date)) / 3600000000.0) AS BIGINT)"
    " AS hours FROM cur")


def rental_epoch_seconds(current: DataFrame) -> DataFrame:
    """Whole seconds since 1970 of each rental's start and return."""
    return current.select("rental_id",
                          epoch_seconds("rental_date").alias("rental_epoch"),
                          epoch_seconds("return_date").alias("return_epoch"))


RENTAL_EPOCH_SECONDS_SQL = _CUR + (
    "SELECT rental_id, CAST(floor(epoch_us(rental_date) / 1e6) AS BIGINT) AS rental_epoch,"
    " CAST(floor(epoch_us(return_date) / 1e6) AS BIGINT) AS return_epoch FROM cur")


def rental_fractional_hours(current: DataFrame) -> DataFrame:
    """Hours of each rental from whole-second timestamps, as a double."""
    return current.select("rental_id", fractional_hours("rental_date", "return_date").alias("hours"))


RENTAL_FRACTIONAL_HOURS_SQL = _CUR + (
    "SELECT rental_id, CAST(floor(epoch_us(return_date) / 1e6) - floor(epoch_us(rental_date) / 1e6) AS DOUBLE)"
    " / 3600.0 AS hours FROM cur")


def rental_hour_of_day_delta(current: DataFrame) -> DataFrame:
    """UTC clock hour of return minus clock hour of rental (not a duration)."""
    return current.select("rental_id", "return_date", "rental_date",
                          hour_delta("rental_date", "return_date").alias("hour_delta"))


RENTAL_HOUR_OF_DAY_DELTA_SQL = _CUR + (
    "SELECT rental_id, return_date, rental_date,"
    " CAST((floor(epoch_us(return_date) / 3600000000) % 24) - (floor(epoch_us(rental_date) / 3600000000) % 24)"
    " AS INTEGER) AS hour_delta FROM cur")


def rentals_per_customer(current: DataFrame) -> DataFrame:
    """Rentals and returned rentals per customer.

    The aggregate is partial per input partition, so a customer holding a
    large share of all rentals is pre-counted before the shuffle.
    """
    return current.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("rental_count"),
        F.count("return_date").alias("returned_count"))


RENTALS_PER_CUSTOMER_SQL = _CUR + (
    "SELECT customer_id, count(*) AS rental_count, count(return_date) AS returned_count"
    " FROM cur GROUP BY customer_id")


def customers_with_most_rentals(current: DataFrame) -> DataFrame:
    """Every customer holding the largest number of current rentals."""
    counts = current.groupBy("customer_id").agg(F.count(F.lit(1)).alias("rental_count"))
    return argmax_with_ties(counts, "rental_count")


CUSTOMERS_WITH_MOST_RENTALS_SQL = _CUR + """, c AS (SELECT customer_id, count(*) AS rental_count FROM cur GROUP BY 1)
SELECT customer_id, rental_count FROM c WHERE rental_count = (SELECT max(rental_count) FROM c)"""


def longest_rental_if_over(current: DataFrame, threshold: float = 4800.0) -> DataFrame:
    """One row with the longest returned rental in hours if it exceeds ``threshold``."""
    hours = elapsed_seconds("rental_date", "return_date") / F.lit(3600.0)
    return (current.filter(F.col("return_date").isNotNull())
                   .agg(F.max(hours).alias("max_hours"))
                   .filter(F.col("max_hours") > F.lit(float(threshold))))


LONGEST_RENTAL_IF_OVER_SQL = _CUR + """SELECT max_hours FROM (
  SELECT max((epoch_us(return_date) - epoch_us(rental_date)) / 3600000000.0) AS max_hours
  FROM cur WHERE return_date IS NOT NULL) WHERE max_hours > 4800"""


RENTAL_ORPHAN_COPIES_SQL = _CUR + """SELECT rental_id, inventory_id, customer_id, rental_date FROM cur
WHERE inventory_id NOT IN (SELECT inventory_id FROM inventory)"""


def validate_rentals(current: DataFrame, inventory: DataFrame, out_path: str) -> DataFrame:
    """Validate rentals against inventory and write valid and quarantined rows apart.

    One left join against the distinct copy ids flags every rental; the result
    is written once, partitioned by ``check`` ('valid' or 'quarantined'), so
    the two sets land in separate folders from a single pass.  Returns the
    quarantined rows read back from their folder (partition pruning reads only
    that folder).
    """
    copies = inventory.select("inventory_id").distinct().withColumn("_known", F.lit(True))
    checked = (current.join(copies, "inventory_id", "left")
                      .withColumn("check", F.when(F.col("_known"), F.lit("valid"))
                                            .otherwise(F.lit("quarantined")))
                      .select(*current.columns, "check"))
    # The whole output is replaced, even in sessions defaulting to dynamic overwrite.
    (checked.write.mode("overwrite").option("partitionOverwriteMode", "static")
            .partitionBy("check").parquet(out_path))
    landed = current.sparkSession.read.schema(checked.schema).parquet(out_path)
    return (landed.filter(F.col("check") == "quarantined")
                  .select("rental_id", "inventory_id", "customer_id", "rental_date"))


def renter_activity_union(current: DataFrame, payments: DataFrame) -> DataFrame:
    """Rentals and payments of every customer appended into one timeline.

    ``unionByName`` appends without removing duplicates and needs no shuffle.
    """
    rentals = current.select("customer_id", F.col("rental_date").alias("event_time"),
                             F.lit("rental").alias("kind"), F.col("rental_id").alias("ref_id"))
    paid = payments.select("customer_id", F.col("payment_date").alias("event_time"),
                           F.lit("payment").alias("kind"), F.col("payment_id").alias("ref_id"))
    return rentals.unionByName(paid)


RENTER_ACTIVITY_UNION_SQL = _CUR + """SELECT customer_id, rental_date AS event_time, 'rental' AS kind, rental_id AS ref_id FROM cur
UNION ALL
SELECT customer_id, payment_date, 'payment', payment_id FROM (SELECT DISTINCT * FROM payment)"""


MICROS_PER_DAY = 86_400 * 1_000_000


def overdue_rentals(current: DataFrame, inventory: DataFrame, film: DataFrame, as_of) -> DataFrame:
    """Rentals kept longer than their film's rental duration (in days).

    A returned rental is overdue when it came back after its due time; an
    open rental when the due time lies before ``as_of`` (a timestamp column or
    literal, e.g. the latest ``last_update`` of the extract).  overdue_hours
    are whole hours past due, rounded down.  Rentals of unknown copies or
    films drop.
    """
    films = film.select("film_id", "rental_duration")
    joined = current.join(inventory.select("inventory_id", "film_id"), "inventory_id").join(films, "film_id")
    due = F.unix_micros("rental_date") + F.col("rental_duration").cast("bigint") * F.lit(MICROS_PER_DAY)
    ended = F.unix_micros(F.coalesce(F.col("return_date"), as_of))
    late = ended - due
    per_hour = F.lit(3_600_000_000)
    return (joined.filter(late > 0)
                  .select("rental_id", "customer_id", "film_id",
                          F.timestamp_micros(due).alias("due_date"), "return_date",
                          ((late - F.pmod(late, per_hour)) / per_hour).cast("bigint").alias("overdue_hours"),
                          F.col("return_date").isNull().alias("still_open")))


OVERDUE_RENTALS_SQL = _CUR + """, as_of AS (SELECT max(last_update) AS t FROM rental),
j AS (
  SELECT r.rental_id, r.customer_id, i.film_id, r.return_date,
    epoch_us(r.rental_date) + CAST(f.rental_duration AS BIGINT) * 86400000000 AS due_us,
    epoch_us(coalesce(r.return_date, (SELECT t FROM as_of))) AS end_us
  FROM cur r JOIN inventory i ON i.inventory_id = r.inventory_id JOIN film f ON f.film_id = i.film_id)
SELECT rental_id, customer_id, film_id, make_timestamp(due_us) AS due_date, return_date,
  CAST(floor((end_us - due_us) / 3600000000.0) AS BIGINT) AS overdue_hours, return_date IS NULL AS still_open
FROM j WHERE end_us > due_us"""
