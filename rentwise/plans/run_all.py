"""Run every rental report in one job and write each result to its own folder.

The cleaned inputs every report shares -- the current version of each rental
and the payments without repeats -- are computed once and written to the
output folder, which also cuts their lineage; all reports then read those
written tables instead of re-merging the raw extracts.  The current rentals
and the copies are written bucketed by inventory_id with the same bucket
count, so the rental-to-copy join that most reports start with reads both
sides already co-partitioned and shuffles neither.  Payments are bucketed by
rental_id, in which the revenue reports sum them.  Reports are independent
Spark jobs submitted from a few driver threads.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentwise.plans import catalog, clean, customers, popularity, quality, rentals, revenue, segments
from rentwise.sources.tables import RentalTables


def report_set(t: RentalTables, current: DataFrame,
               payments: DataFrame) -> dict[str, Callable[[], DataFrame]]:
    """Builders of the reports, keyed by the folder each is written to.

    Each report is built when its builder is called, so the planning of one
    report overlaps the execution of others when they run from several threads.
    """
    category, city = t.fixed("category"), t.fixed("city")
    as_of = t.rental.agg(F.max("last_update")).scalar()
    seg = (current, t.renter, t.address, city, t.inventory, t.film_category, t.film, category)
    fc, fa = t.film_category, t.film_actor
    return {
        "films_per_category": lambda: catalog.films_per_category(fc, category),
        "actors_by_rentals": lambda: popularity.actors_by_rentals(current, t.inventory, fa, t.actor),
        "top_revenue_category": lambda: revenue.top_revenue_category(payments, current, t.inventory, fc, category),
        "category_revenue": lambda: revenue.category_revenue(payments, current, t.inventory, fc, category),
        "films_not_in_inventory": lambda: catalog.films_not_in_inventory(fc, t.film, t.inventory),
        "films_without_copies": lambda: catalog.films_without_copies(t.film, t.inventory),
        "top_actors_in_category": lambda: catalog.top_actors_in_category(fc, category, fa, t.actor),
        "city_customers_by_flag": lambda: customers.city_customers_by_flag(t.renter, t.address, city),
        "city_customers_by_label": lambda: customers.city_customers_by_label(t.renter, t.address, city),
        "city_active_inactive_counts": lambda: customers.city_active_inactive_counts(t.renter, t.address, city),
        "top_category_whole_hours": lambda: segments.top_category_whole_hours(*seg),
        "top_category_fractional_hours": lambda: segments.top_category_fractional_hours(*seg),
        "rental_hour_of_day_delta": lambda: rentals.rental_hour_of_day_delta(current),
        "top_actors_per_category": lambda: catalog.top_actors_per_category(fc, category, fa, t.actor),
        "customers_per_city": lambda: customers.customers_per_city(current, t.renter, t.address, city),
        "category_segment_hours": lambda: segments.category_segment_hours(*seg),
        "store_monthly_revenue": lambda: revenue.store_monthly_revenue(payments, current, t.inventory),
        "overdue_rentals": lambda: rentals.overdue_rentals(current, t.inventory, t.film, as_of),
        "extract_quality_checks": lambda: quality.extract_quality_checks(t.rental, t.payment, t.inventory, t.film,
                                                                         fc, fa),
    }


def bucketed(df: DataFrame, name: str, path: str, column: str, buckets: int) -> DataFrame:
    """Write ``df`` at ``path`` as a table bucketed and sorted by ``column``; return it.

    Repartitioning by the bucket column with the same count first puts each
    bucket in one task, so the table has one file per bucket instead of one
    per bucket and writing task.
    """
    (df.repartition(buckets, column).write.mode("overwrite").bucketBy(buckets, column).sortBy(column)
       .option("path", path).format("parquet").saveAsTable(name))
    return df.sparkSession.table(name)


class _CopiesFirst(RentalTables):
    """The run's tables, with ``inventory`` replaced by its bucketed copy."""

    def __init__(self, spark: SparkSession, root: str, inventory: DataFrame):
        super().__init__(spark, root)
        self._frames["inventory"] = inventory


def run_rental_reports(spark: SparkSession, root: str, out: str, parallel: int = 4,
                       buckets: int | None = None) -> DataFrame:
    """Write every report under ``out/<report>/`` and return (report, row_count, path)."""
    out = out.rstrip("/")
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    run = uuid.uuid4().hex[:12]
    raw = RentalTables(spark, root)
    names = {table: f"rentwise_{table}_{run}" for table in ("current_rentals", "inventory", "payments")}

    def shared(table: str, df: DataFrame, column: str) -> DataFrame:
        return bucketed(df, names[table], f"{out}/_inputs/{table}", column, buckets)

    def write(name: str) -> tuple[str, int, str]:
        path = f"{out}/{name}"
        reports[name]().write.mode("overwrite").parquet(path)
        return name, spark.read.parquet(path).count(), path

    try:
        current = shared("current_rentals", clean.current_rentals(raw.rental), "inventory_id")
        inventory = shared("inventory", raw.inventory, "inventory_id")
        # The revenue reports use payments of a rental only.
        payments = shared("payments", clean.distinct_payments(raw.payment).where("rental_id IS NOT NULL"), "rental_id")
        reports = report_set(_CopiesFirst(spark, root, inventory), current, payments)
        with ThreadPoolExecutor(max_workers=parallel) as pool:
            done = list(pool.map(write, list(reports)))
    finally:
        # The bucketed inputs are external tables: dropping them removes only
        # their catalog entries; the files stay under ``out/_inputs``.
        for name in names.values():
            spark.sql(f"DROP TABLE IF EXISTS {name}")
    schema = T.StructType([T.StructField("report", T.StringType()), T.StructField("row_count", T.LongType()),
                           T.StructField("path", T.StringType())])
    return spark.createDataFrame(done, schema)
