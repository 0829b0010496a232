"""Clean views of the raw extracts: current rentals, distinct rows, bridges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentwise.operators.versions import distinct_on, latest_versions

RENTAL_COLUMNS = ("rental_id", "rental_date", "inventory_id", "customer_id",
                  "return_date", "staff_id", "last_update")


def current_rentals(rental: DataFrame) -> DataFrame:
    """The latest version of every rental: its row with the greatest last_update.

    Exact repeats collapse, an older version never wins whatever the row
    order, and a latest version without return_date keeps the rental open.
    """
    return latest_versions(rental, "rental_id", "last_update")


# DuckDB statement of current_rentals; other statements reuse it as a CTE.
CURRENT_RENTALS_SQL = """
SELECT rental_id, rental_date, inventory_id, customer_id, return_date, staff_id, last_update
FROM rental
QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1
"""

RENTAL_CURRENT_VERSIONS_SQL = CURRENT_RENTALS_SQL


def distinct_payments(payment: DataFrame) -> DataFrame:
    """Payments with exact repeats removed (rows sharing payment_id are copies)."""
    return payment.dropDuplicates(["payment_id"])


def payment_distinct_rows(payment: DataFrame) -> DataFrame:
    """Distinct rows of the payment extract; rows differing anywhere stay apart."""
    return payment.distinct()


PAYMENT_DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM payment"

DISTINCT_PAYMENTS_SQL = "SELECT DISTINCT * FROM payment"


def film_category_distinct(film_category: DataFrame) -> DataFrame:
    """The film-category bridge with exact repeated rows removed."""
    return film_category.select("film_id", "category_id", "last_update").distinct()


FILM_CATEGORY_DISTINCT_SQL = "SELECT DISTINCT film_id, category_id, last_update FROM film_category"


def film_category_pairs(film_category: DataFrame) -> DataFrame:
    """Distinct (film_id, category_id) pairs of the bridge."""
    return distinct_on(film_category, ["film_id", "category_id"])


def film_actor_pairs(film_actor: DataFrame) -> DataFrame:
    """Distinct (actor_id, film_id) pairs of the bridge."""
    return distinct_on(film_actor, ["actor_id", "film_id"])


def rentals_with_film(current: DataFrame, inventory: DataFrame) -> DataFrame:
    """Current rentals joined to their copy; rentals of unknown copies drop."""
    return current.join(inventory.select("inventory_id", "film_id"), "inventory_id")


def with_rental_id(payments: DataFrame) -> DataFrame:
    """Payments that name a rental."""
    return payments.filter(F.col("rental_id").isNotNull())


def rental_payments(payment: DataFrame) -> DataFrame:
    """Distinct payments that name a rental, hash-partitioned by rental_id.

    Copies of a payment share its rental_id, so once the extract is
    partitioned by rental_id the repeats can be removed -- and the payments of
    a rental summed, and joined to the current rentals, which the version
    merge already partitions by rental_id -- without any further exchange.  A
    rental has only a few payments, so the partitioning has no hot key.
    """
    return (with_rental_id(payment).repartition("rental_id")
            .dropDuplicates(["rental_id", "payment_id"]))
