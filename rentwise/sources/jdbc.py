"""Whole-table snapshots from a database over JDBC.

Spark's JDBC reader takes the table's schema from the database.  Given a
numeric ``column`` with bounds and a partition count, it issues one range query
per partition; the bounds only decide where the ranges split (the first and
last ranges are open-ended), so rows outside the bounds are still read exactly
once.  ``fetchsize`` keeps drivers that buffer whole results (PostgreSQL's
does by default) streaming instead.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: Mapping[str, str] | None = None,
                    column: str | None = None, lower: int | None = None, upper: int | None = None,
                    num_partitions: int | None = None, fetchsize: int = 10_000) -> DataFrame:
    """Read a whole table, optionally in ``num_partitions`` parallel ranges of ``column``."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).option(
        "fetchsize", str(fetchsize))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if column is not None:
        if lower is None or upper is None or not num_partitions:
            raise ValueError("a partition column needs lower, upper and num_partitions")
        reader = (reader.option("partitionColumn", column).option("lowerBound", str(lower))
                        .option("upperBound", str(upper)).option("numPartitions", str(num_partitions)))
    return reader.load()


def snapshot_jdbc_table(spark: SparkSession, url: str, table: str, path: str,
                        properties: Mapping[str, str] | None = None, **split) -> DataFrame:
    """Land a whole table unchanged as Parquet at ``path`` and return the landed copy."""
    read_jdbc_table(spark, url, table, properties, **split).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
