"""Spark SQL over the registered views gives the same report as the DataFrame job."""

from __future__ import annotations

from rentwise import jobs
from rentwise.sources.tables import register_views
from tests.util import bag, rows_of


def test_sql_over_views_matches_the_job(spark, data_dir):
    root = str(data_dir / "odd")
    names = register_views(spark, root)
    assert {"rental", "current_rental", "payment_distinct", "film_category_pair"} <= set(names)
    by_sql = spark.sql("""
        WITH per_film AS (
          SELECT i.film_id, count(*) AS rental_count
          FROM current_rental r JOIN inventory i ON i.inventory_id = r.inventory_id GROUP BY i.film_id)
        SELECT c.category_id, c.name, sum(p.rental_count) AS rental_count
        FROM per_film p JOIN film_category_pair fc ON fc.film_id = p.film_id
        JOIN category c ON c.category_id = fc.category_id
        GROUP BY c.category_id, c.name""")
    assert bag(rows_of(by_sql)) == bag(rows_of(jobs.category_rental_counts(spark, root)))
