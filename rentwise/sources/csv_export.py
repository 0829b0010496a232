"""CSV exports in PostgreSQL COPY style: header, doubled quotes, NULL as nothing.

Writing: NULL is an empty unquoted field, the empty string is ``""``, quotes
inside values are doubled and padding is kept.  Reading back with
:func:`read_csv_export` and the table's schema restores the rows exactly.
Each export is a folder of part files written in ``overwrite`` mode, so a
daily run replaces the previous export; an empty table still gets a header.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Timestamps keep microseconds and an explicit offset, so the text does not
# depend on the session time zone.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}

# On read, only an unquoted empty field is NULL.  The NUL character stands in
# as the reader's null token so that a quoted "" stays an empty string.
READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "nullValue": "\u0000", "mode": "FAILFAST"}


def write_csv(df: DataFrame, path: str, columns: Sequence[str] | None = None,
              single_file: bool = False) -> int:
    """Write ``df`` (or its listed columns, in that order) as CSV; return rows written.

    The rows are counted as they are written.  In an export of a single column,
    NULL is written as the reader's null token, as Spark leaves out empty lines.
    ``single_file`` coalesces to one part (only for small tables).
    """
    out = df.select(*columns) if columns else df
    if single_file:
        out = out.coalesce(1)
    written = Observation()
    writer = out.observe(written, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").options(**CSV_OPTIONS)
    if len(out.columns) == 1:  # a line with nothing on it would not be written
        writer = writer.option("nullValue", READ_OPTIONS["nullValue"])
    writer.csv(path)
    return written.get["rows"]


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an export written by :func:`write_csv` with the table's schema."""
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(path)


def export_table_set(read_table: Callable[[str], DataFrame], tables: Mapping[str, Sequence[str] | None],
                     root: str, parallel: int = 4) -> DataFrame:
    """Export several tables, one CSV folder each, and report rows written per table.

    ``tables`` maps a table name to its column list (``None`` for all columns
    in table order).  The exports are independent Spark jobs submitted from a
    few threads, so small tables do not wait on large ones.
    """
    def one(name: str) -> tuple[str, int]:
        return name, write_csv(read_table(name), f"{root.rstrip('/')}/{name}", tables[name])

    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(tables)))) as pool:
        counts = list(pool.map(one, list(tables)))
    spark = read_table(next(iter(tables))).sparkSession
    schema = T.StructType([T.StructField("table_name", T.StringType(), False),
                           T.StructField("row_count", T.LongType(), False)])
    return spark.createDataFrame(counts, schema)
