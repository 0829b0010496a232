"""Keep the current-rental table up to date from the change extract as a stream.

Each micro-batch is reduced to the newest version of every rental it holds
(``max_by`` per rental_id) and written as one generation of the table, named
by the checkpoint's own id and the batch id, so that a new checkpoint or a
compacted table never has a generation of the same name.  Readers take the newest version per rental across all
generations, so a late older version, written in a later batch, never wins,
and no streaming state is needed: a batch costs work in proportion to its
size, whatever the size of the table.  The checkpoint records the consumed
files; a replayed batch rewrites its own generation with the same rows, so a
restart neither loses nor doubles an update.
"""

from __future__ import annotations

import json
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import types as T

from rentwise.operators.versions import latest_versions
from rentwise.sources.upsert import read_latest, write_generation

RENTAL_SCHEMA = T.StructType([
    T.StructField("rental_id", T.LongType()),
    T.StructField("rental_date", T.TimestampType()),
    T.StructField("inventory_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("return_date", T.TimestampType()),
    T.StructField("staff_id", T.LongType()),
    T.StructField("last_update", T.TimestampType()),
])


def rental_changes(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The rental change extract as a stream of Parquet files arriving in ``source_dir``."""
    reader = spark.readStream.schema(RENTAL_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def first_generation(spark: SparkSession, checkpoint: str) -> int:
    """Where the generations of a checkpoint begin, from the id that Spark gives every new checkpoint."""
    query_id = json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]
    return (zlib.crc32(query_id.encode()) + 1) << 30


def maintain_current_rentals(changes: DataFrame, table_path: str, checkpoint: str,
                             available_now: bool = True) -> StreamingQuery:
    """Start the stream that keeps the latest version of every rental at ``table_path``."""
    def land(batch: DataFrame, batch_id: int) -> None:
        generation = first_generation(batch.sparkSession, checkpoint) + batch_id
        write_generation(latest_versions(batch, "rental_id", "last_update"), table_path, generation)

    writer = changes.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_rentals_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The maintained table: one row per rental_id, its latest version."""
    return read_latest(spark, table_path, "rental_id", "last_update").select(*RENTAL_SCHEMA.fieldNames())
