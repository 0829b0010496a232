"""Access to the rental tables stored as one Parquet file (or folder) each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentwise.operators.broadcast import bounded_broadcast
from rentwise.session import job_dir

RENTAL_TABLES = (
    "category", "city", "film", "film_category", "actor", "film_actor",
    "inventory", "address", "renter", "rental", "payment", "stock_feed",
)

# Tables that stay the same size however large the business grows; they may
# be broadcast to every task once their size has been checked against these
# row bounds.
FIXED_TABLE_BOUNDS = {"category": 10_000, "city": 100_000}


class RentalTables:
    """Lazily opened tables under one folder: ``<root>/<name>.parquet``.

    Attribute access returns the table as a DataFrame; nothing is read until
    an action runs, and Spark prunes columns and pushes filters into the scan.
    ``fixed(name)`` returns a fixed-size table marked for broadcast after its
    row count was checked.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._frames: dict[str, DataFrame] = {}
        self._fixed: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self.spark.read.parquet(self.path(name))
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in RENTAL_TABLES:
            raise AttributeError(name)
        return self.table(name)

    def fixed(self, name: str) -> DataFrame:
        if name not in self._fixed:
            self._fixed[name] = bounded_broadcast(self.table(name), FIXED_TABLE_BOUNDS[name])
        return self._fixed[name]


def register_views(spark: SparkSession, root: str) -> list[str]:
    """Register the tables and their cleaned forms as temporary views for ``spark.sql``.

    Besides one view per table, ``current_rental`` (the newest version of
    every rental), ``payment_distinct`` (payments without repeats),
    ``film_category_pair`` and ``film_actor_pair`` (distinct bridge pairs) are
    registered.  Views are lazy: nothing is read until a query runs.
    Returns the view names.
    """
    from rentwise.plans.clean import current_rentals, distinct_payments, film_actor_pairs, film_category_pairs

    tables = RentalTables(spark, root)
    views = {name: tables.table(name) for name in RENTAL_TABLES}
    views["current_rental"] = current_rentals(tables.rental)
    views["payment_distinct"] = distinct_payments(tables.payment)
    views["film_category_pair"] = film_category_pairs(tables.film_category)
    views["film_actor_pair"] = film_actor_pairs(tables.film_actor)
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and return the written table.

    Cuts the lineage, survives lost executors, and gives joins a plain scan on that side, which adaptive
    execution can split when a key is hot.
    """
    spark = df.sparkSession
    path = job_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
