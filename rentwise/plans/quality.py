"""Validation of the raw extracts: how many rows each known defect affects.

Every check is an ungrouped aggregate, so the report is a union of a handful of
rows however large the tables are.  Rentals are merged once for all their checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentwise.plans.catalog import stocked_film_ids
from rentwise.plans.clean import CURRENT_RENTALS_SQL, distinct_payments


def _repeats(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows beyond the first of every group of rows equal in ``columns``."""
    groups = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(F.sum(F.col("n") - 1).alias("row_count"))


def _rows(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def _rental_checks(rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """All checks of rentals, (check, row_count), from one merge of their versions."""
    versions = rental.groupBy(*rental.columns).agg(F.count(F.lit(1)).alias("n"))
    newest = [F.max_by(name, "last_update").alias(name) for name in ("rental_date", "return_date", "inventory_id")]
    current = versions.groupBy("rental_id").agg(F.sum(F.col("n") - 1).alias("repeats"),
                                                (F.count(F.lit(1)) - 1).alias("older"), *newest)
    copies = inventory.select("inventory_id", F.lit(True).alias("known")).distinct()
    checks = {
        "rental_exact_repeats": F.sum("repeats"),
        "rental_older_versions": F.sum("older"),
        "rental_open": F.count_if(F.col("return_date").isNull()),
        "rental_negative_duration": F.count_if(F.col("return_date") < F.col("rental_date")),
        "rental_unknown_copy": F.count_if(F.col("known").isNull()),
    }
    counts = current.join(copies, "inventory_id", "left").agg(*(total.alias(name) for name, total in checks.items()))
    rows = F.array(*(F.struct(F.lit(name).alias("check"), F.col(name).alias("row_count")) for name in checks))
    return counts.select(F.inline(rows))


def extract_quality_checks(rental: DataFrame, payment: DataFrame, inventory: DataFrame, film: DataFrame,
                           film_category: DataFrame, film_actor: DataFrame) -> DataFrame:
    """One row per check: (check, row_count), zero when the defect is absent."""
    checks = {
        "payment_exact_repeats": _repeats(payment, payment.columns),
        "payment_without_rental": _rows(distinct_payments(payment).filter(F.col("rental_id").isNull())),
        "copy_unknown_film": _rows(inventory.join(film.select("film_id"), "film_id", "left_anti")),
        "film_without_copy": _rows(film.join(stocked_film_ids(inventory), "film_id", "left_anti")),
        "film_category_repeats": _repeats(film_category, ["film_id", "category_id"]),
        "film_actor_repeats": _repeats(film_actor, ["actor_id", "film_id"]),
    }
    out = _rental_checks(rental, inventory)
    for name, df in checks.items():
        out = out.unionByName(df.select(F.lit(name).alias("check"), "row_count"))
    return out.select("check", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"))


EXTRACT_QUALITY_CHECKS_SQL = f"WITH cur AS ({CURRENT_RENTALS_SQL})" + """
SELECT 'rental_exact_repeats' AS "check", CAST((SELECT count(*) FROM rental) - (SELECT count(*) FROM (SELECT DISTINCT * FROM rental)) AS BIGINT) AS row_count
UNION ALL SELECT 'rental_older_versions', (SELECT count(*) FROM (SELECT DISTINCT * FROM rental)) - (SELECT count(DISTINCT rental_id) FROM rental)
UNION ALL SELECT 'rental_open', (SELECT count(*) FROM cur WHERE return_date IS NULL)
UNION ALL SELECT 'rental_negative_duration', (SELECT count(*) FROM cur WHERE return_date < rental_date)
UNION ALL SELECT 'rental_unknown_copy', (SELECT count(*) FROM cur WHERE inventory_id NOT IN (SELECT inventory_id FROM inventory))
UNION ALL SELECT 'payment_exact_repeats', (SELECT count(*) FROM payment) - (SELECT count(*) FROM (SELECT DISTINCT * FROM payment))
UNION ALL SELECT 'payment_without_rental', (SELECT count(*) FROM (SELECT DISTINCT * FROM payment) WHERE rental_id IS NULL)
UNION ALL SELECT 'copy_unknown_film', (SELECT count(*) FROM inventory WHERE film_id NOT IN (SELECT film_id FROM film))
UNION ALL SELECT 'film_without_copy', (SELECT count(*) FROM film WHERE film_id NOT IN (SELECT film_id FROM inventory))
UNION ALL SELECT 'film_category_repeats', (SELECT count(*) FROM film_category) - (SELECT count(*) FROM (SELECT DISTINCT film_id, category_id FROM film_category))
UNION ALL SELECT 'film_actor_repeats', (SELECT count(*) FROM film_actor) - (SELECT count(*) FROM (SELECT DISTINCT actor_id, film_id FROM film_actor))"""
