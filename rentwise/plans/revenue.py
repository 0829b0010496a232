"""Money: payment lines, revenue per category and film, totals per customer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentwise.operators.ranking import top_k, top_k_with_ties
from rentwise.plans.clean import (
    CURRENT_RENTALS_SQL,
    film_category_pairs,
    rental_payments,
    rentals_with_film,
)

MONEY_SUM = "decimal(22,2)"

_CUR = f"WITH cur AS ({CURRENT_RENTALS_SQL}),\npay AS (SELECT DISTINCT * FROM payment)\n"
_FILM_REVENUE = _CUR + """, film_revenue AS (
  SELECT i.film_id, sum(p.amount) AS revenue
  FROM pay p JOIN cur r USING (rental_id) JOIN inventory i ON i.inventory_id = r.inventory_id
  GROUP BY i.film_id)
"""
_CATEGORY_REVENUE = _FILM_REVENUE + """, category_revenue AS (
  SELECT c.category_id, c.name, CAST(sum(f.revenue) AS DECIMAL(22,2)) AS revenue
  FROM film_revenue f JOIN (SELECT DISTINCT film_id, category_id FROM film_category) fc USING (film_id)
  JOIN category c USING (category_id) GROUP BY c.category_id, c.name)
"""


def revenue_per_film(payment: DataFrame, current: DataFrame, inventory: DataFrame) -> DataFrame:
    """Exact decimal revenue per film_id from payments that reach a known copy.

    ``payment`` is the raw extract.  Distinct payments are summed per rental
    and joined to the current rentals in the partitioning by rental_id they
    share, then summed per copy, so the copy lookup sees one row per paid copy.
    """
    per_rental = rental_payments(payment).groupBy("rental_id").agg(F.sum("amount").alias("revenue"))
    per_copy = (per_rental.join(current.select("rental_id", "inventory_id"), "rental_id")
                          .groupBy("inventory_id").agg(F.sum("revenue").alias("revenue")))
    return (rentals_with_film(per_copy, inventory)
            .groupBy("film_id").agg(F.sum("revenue").cast(MONEY_SUM).alias("revenue")))


def category_revenue_unsorted(payment: DataFrame, current: DataFrame, inventory: DataFrame,
                              film_category: DataFrame, category: DataFrame) -> DataFrame:
    """Revenue credited to each category; a film's full revenue goes to each of its categories.

    ``payment`` is the raw extract (repeats are removed here).
    """
    per_category = (revenue_per_film(payment, current, inventory)
                    .join(film_category_pairs(film_category), "film_id")
                    .groupBy("category_id").agg(F.sum("revenue").cast(MONEY_SUM).alias("revenue")))
    return (per_category.join(category.select("category_id", "name"), "category_id")
                        .select("category_id", "name", "revenue"))


def category_revenue(payment: DataFrame, current: DataFrame, inventory: DataFrame,
                     film_category: DataFrame, category: DataFrame) -> DataFrame:
    """Revenue of every credited category, highest first, then by category id."""
    return category_revenue_unsorted(payment, current, inventory, film_category, category).orderBy(
        F.col("revenue").desc_nulls_last(), F.col("category_id").asc())


CATEGORY_REVENUE_SQL = _CATEGORY_REVENUE + "SELECT * FROM category_revenue ORDER BY revenue DESC, category_id"


def top_revenue_category(payment: DataFrame, current: DataFrame, inventory: DataFrame,
                         film_category: DataFrame, category: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` categories with the greatest revenue, ties by smaller category id."""
    return top_k(category_revenue_unsorted(payment, current, inventory, film_category, category),
                 "revenue", k, ["category_id"])


TOP_REVENUE_CATEGORY_SQL = _CATEGORY_REVENUE + (
    "SELECT * FROM category_revenue ORDER BY revenue DESC, category_id LIMIT 1")


def payment_category_lines(payment: DataFrame, current: DataFrame, inventory: DataFrame,
                           film_category: DataFrame) -> DataFrame:
    """Each payment traced through rental, copy and film to every category it credits."""
    paid = (rental_payments(payment).select("payment_id", "rental_id", "amount")
            .join(current.select("rental_id", "inventory_id"), "rental_id"))
    return (rentals_with_film(paid, inventory)
            .join(film_category_pairs(film_category), "film_id")
            .select("payment_id", "rental_id", "film_id", "category_id", "amount"))


PAYMENT_CATEGORY_LINES_SQL = _CUR + """SELECT p.payment_id, p.rental_id, i.film_id, fc.category_id, p.amount
FROM pay p JOIN cur r USING (rental_id) JOIN inventory i ON i.inventory_id = r.inventory_id
JOIN (SELECT DISTINCT film_id, category_id FROM film_category) fc ON fc.film_id = i.film_id"""


def top_films_by_revenue_with_ties(payment: DataFrame, current: DataFrame, inventory: DataFrame,
                                   k: int = 3) -> DataFrame:
    """Films in the top ``k`` revenue ranks, every tie kept."""
    return top_k_with_ties(revenue_per_film(payment, current, inventory), "revenue", k)


TOP_FILMS_BY_REVENUE_WITH_TIES_SQL = _FILM_REVENUE + """SELECT film_id, CAST(revenue AS DECIMAL(22,2)) AS revenue FROM (
  SELECT *, rank() OVER (ORDER BY revenue DESC) AS r FROM film_revenue WHERE revenue IS NOT NULL) WHERE r <= 3"""


def payment_totals_per_customer(payments: DataFrame) -> DataFrame:
    """Exact total and number of payments per customer (refunds negative)."""
    return payments.groupBy("customer_id").agg(
        F.sum("amount").cast(MONEY_SUM).alias("total"),
        F.count(F.lit(1)).alias("payment_count"))


PAYMENT_TOTALS_PER_CUSTOMER_SQL = """SELECT customer_id, CAST(sum(amount) AS DECIMAL(22,2)) AS total, count(*) AS payment_count
FROM (SELECT DISTINCT * FROM payment) GROUP BY customer_id"""


def staff_payment_split(payments: DataFrame) -> DataFrame:
    """Charges (amounts > 0) and refunds (amounts < 0) per staff member in one pass."""
    zero = F.lit(0).cast("decimal(12,2)")
    amount = F.col("amount")
    return payments.groupBy("staff_id").agg(
        F.sum(F.when(amount > 0, amount).otherwise(zero)).cast(MONEY_SUM).alias("charges"),
        F.sum(F.when(amount < 0, amount).otherwise(zero)).cast(MONEY_SUM).alias("refunds"))


STAFF_PAYMENT_SPLIT_SQL = """SELECT staff_id,
  CAST(sum(CASE WHEN amount > 0 THEN amount ELSE 0 END) AS DECIMAL(22,2)) AS charges,
  CAST(sum(CASE WHEN amount < 0 THEN amount ELSE 0 END) AS DECIMAL(22,2)) AS refunds
FROM (SELECT DISTINCT * FROM payment) GROUP BY staff_id"""


def renters_sorted_by_city_and_spend(renter: DataFrame, address: DataFrame, city: DataFrame,
                                     payments: DataFrame) -> DataFrame:
    """Renters ordered by city name, then amount paid (highest first), then id.

    Totals are aggregated per customer before the join, so a customer with a
    large share of payments is reduced to one row early.
    """
    totals = payments.groupBy("customer_id").agg(F.sum("amount").cast(MONEY_SUM).alias("total"))
    located = (renter.select("customer_id", "address_id")
                     .join(address.select("address_id", "city_id"), "address_id")
                     .join(city.select("city_id", "city"), "city_id"))
    return (located.join(totals, "customer_id", "left")
                   .select("customer_id", "city",
                           F.coalesce(F.col("total"), F.lit(0).cast(MONEY_SUM)).alias("total"))
                   .orderBy(F.col("city").asc(), F.col("total").desc(), F.col("customer_id").asc()))


RENTERS_SORTED_BY_CITY_AND_SPEND_SQL = """WITH totals AS (
  SELECT customer_id, sum(amount) AS total FROM (SELECT DISTINCT * FROM payment) GROUP BY customer_id)
SELECT r.customer_id, c.city, CAST(coalesce(t.total, 0) AS DECIMAL(22,2)) AS total
FROM renter r JOIN address a USING (address_id) JOIN city c ON c.city_id = a.city_id
LEFT JOIN totals t ON t.customer_id = r.customer_id
ORDER BY c.city, total DESC, r.customer_id"""


def utc_month(ts: str) -> "F.Column":
    """First day of the UTC calendar month of a timestamp (independent of the session zone)."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts)) / F.lit(86_400)).cast("int"))
    return F.trunc(day, "month")


def store_monthly_revenue(payment: DataFrame, current: DataFrame, inventory: DataFrame) -> DataFrame:
    """Revenue and number of payments per store and UTC month.

    A payment belongs to the store holding the copy of its rental; payments
    without a rental or with an unknown rental or copy drop.  ``payment`` is
    the raw extract; it is partitioned once by rental_id for the repeat removal
    and the join with the current rentals.
    """
    paid = (rental_payments(payment).select("rental_id", "amount", utc_month("payment_date").alias("month"))
            .join(current.select("rental_id", "inventory_id"), "rental_id")
            .join(inventory.select("inventory_id", "store_id"), "inventory_id"))
    return paid.groupBy("store_id", "month").agg(F.sum("amount").cast(MONEY_SUM).alias("revenue"),
                                                 F.count(F.lit(1)).alias("payment_count"))


STORE_MONTHLY_REVENUE_SQL = _CUR + """SELECT i.store_id,
  CAST(date_trunc('month', CAST(p.payment_date AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS month,
  CAST(sum(p.amount) AS DECIMAL(22,2)) AS revenue, count(*) AS payment_count
FROM pay p JOIN cur r USING (rental_id) JOIN inventory i ON i.inventory_id = r.inventory_id
GROUP BY 1, 2"""
