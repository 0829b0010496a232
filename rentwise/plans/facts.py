"""One clean row per rental for reports to read, and a home for payments that name no known rental."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentwise.operators.asof import join_latest_before
from rentwise.plans.clean import CURRENT_RENTALS_SQL, distinct_payments, film_category_pairs, rental_payments
from rentwise.plans.revenue import MONEY_SUM

# A customer's rentals and payments are sorted in stretches of 30 days, so a house account is spread over many tasks.
STRETCH_MICROS = 30 * 86_400_000_000


def rental_facts(current: DataFrame, payment: DataFrame, inventory: DataFrame, film_category: DataFrame,
                 renter: DataFrame, address: DataFrame) -> DataFrame:
    """Each current rental with its film, store, categories, customer's city, and the number and sum of its payments.

    Payments are summed in the partitioning by rental_id that the version merge leaves, and copies carry their film's
    categories before they meet the rentals, so the rentals themselves move once per lookup key.
    """
    paid = rental_payments(payment).groupBy("rental_id").agg(F.count(F.lit(1)).alias("payment_count"), F.sum("amount").alias("paid"))
    categories = film_category_pairs(film_category).groupBy("film_id").agg(F.sort_array(F.collect_set("category_id")).alias("category_ids"))
    copies = (inventory.select("inventory_id", "film_id", "store_id").dropDuplicates(["inventory_id"])
                       .join(categories, "film_id", "left"))
    cities = (renter.select("customer_id", "address_id").dropDuplicates(["customer_id"])
                    .join(address.select("address_id", "city_id").dropDuplicates(["address_id"]), "address_id")
                    .select("customer_id", "city_id"))
    facts = current.join(paid, "rental_id", "left").join(copies, "inventory_id", "left").join(cities, "customer_id", "left")
    return facts.select(
        "rental_id", "rental_date", "return_date", "customer_id", "inventory_id", "staff_id", "film_id", "store_id",
        F.coalesce("category_ids", F.array().cast("array<bigint>")).alias("category_ids"), "city_id",
        F.coalesce("payment_count", F.lit(0)).cast("bigint").alias("payment_count"),
        F.coalesce("paid", F.lit(0)).cast(MONEY_SUM).alias("paid"))


def unlinked_payments(payment: DataFrame, rental: DataFrame) -> DataFrame:
    """Distinct payments, unchanged, whose rental_id is NULL or names no rental."""
    return distinct_payments(payment).join(rental.select("rental_id").distinct(), "rental_id", "left_anti").select(*payment.columns)


def load_rental_facts(current: DataFrame, payment: DataFrame, inventory: DataFrame, film_category: DataFrame,
                      renter: DataFrame, address: DataFrame, out: str) -> DataFrame:
    """Write the facts under ``out/rental_fact`` and the payments set apart under ``out/unlinked_payment``.

    Both are replaced as a whole, so running again on the same input leaves the same rows.  The money in both adds up to
    that of all payments; a load for which it doesn't raises an error.  Returns the facts as written.
    """
    spark, fact_path, apart_path = current.sparkSession, f"{out}/rental_fact", f"{out}/unlinked_payment"
    for rows, path in ((rental_facts(current, payment, inventory, film_category, renter, address), fact_path),
                       (unlinked_payments(payment, current), apart_path)):
        rows.write.mode("overwrite").parquet(path)
    facts = spark.read.parquet(fact_path)
    loaded = facts.agg(F.sum("paid")).first()[0] or 0
    apart = spark.read.parquet(apart_path).agg(F.sum("amount")).first()[0] or 0
    total = distinct_payments(payment).agg(F.sum("amount")).first()[0] or 0
    if loaded + apart != total:
        raise ValueError(f"payments of {total} were loaded as {loaded} with rentals and {apart} without")
    return facts


RENTAL_FACT_LOAD_SQL = f"""WITH cur AS ({CURRENT_RENTALS_SQL}),
paid AS (SELECT rental_id, count(*) AS n, sum(amount) AS paid FROM (SELECT DISTINCT * FROM payment) GROUP BY rental_id),
copies AS (SELECT DISTINCT inventory_id, film_id, store_id FROM inventory),
cats AS (SELECT film_id, list_sort(list(DISTINCT category_id)) AS ids FROM film_category GROUP BY film_id)
SELECT r.rental_id, rental_date, return_date, r.customer_id, r.inventory_id, r.staff_id, c.film_id, c.store_id,
  coalesce(cats.ids, []) AS category_ids, a.city_id, coalesce(p.n, 0) AS payment_count,
  CAST(coalesce(p.paid, 0) AS DECIMAL(22,2)) AS paid
FROM cur r LEFT JOIN paid p USING (rental_id) LEFT JOIN copies c ON c.inventory_id = r.inventory_id
LEFT JOIN cats ON cats.film_id = c.film_id LEFT JOIN renter u ON u.customer_id = r.customer_id
LEFT JOIN address a ON a.address_id = u.address_id"""


def unlinked_payment_match(payment: DataFrame, current: DataFrame, stretch: int = STRETCH_MICROS) -> DataFrame:
    """Payments without a known rental, each with the customer's last rental at or before it (ties: greatest rental_id)."""
    unlinked = (unlinked_payments(payment, current).select("payment_id", "customer_id", "payment_date", "amount")
                .withColumn("paid_at", F.unix_micros("payment_date")))
    rentals = current.select("customer_id", F.unix_micros("rental_date").alias("rented_at"), "rental_id", "rental_date")
    matched = join_latest_before(unlinked, rentals, ["customer_id"], "paid_at", "rented_at", ["rental_id"], stretch)
    return matched.select("payment_id", "customer_id", "payment_date", "amount", F.col("match.rental_id").alias("matched_rental_id"),
                          F.col("match.rental_date").alias("matched_rental_date"))


UNLINKED_PAYMENT_MATCH_SQL = f"""WITH cur AS ({CURRENT_RENTALS_SQL})
SELECT p.payment_id, p.customer_id, p.payment_date, p.amount, r.rental_id AS matched_rental_id, r.rental_date AS matched_rental_date
FROM (SELECT DISTINCT * FROM payment WHERE rental_id IS NULL OR rental_id NOT IN (SELECT rental_id FROM rental)) p
LEFT JOIN cur r ON r.customer_id = p.customer_id AND r.rental_date <= p.payment_date
QUALIFY row_number() OVER (PARTITION BY p.payment_id ORDER BY r.rental_date DESC NULLS LAST, r.rental_id DESC) = 1"""
