"""Session settings and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every session of this library should carry.  UTC keeps any
# session-dependent rendering of timestamps stable; the library itself
# computes clock hours and durations from epoch values, independent of it.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Broadcast only from sizes measured at run time, never from planner
    # estimates; fixed tables are broadcast explicitly after a row-count check.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    # Coalesce to the advisory partition size rather than keeping many tiny tasks.
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # JSON objects may repeat a key (valid JSON); the last value wins instead
    # of the whole document being rejected by the VARIANT parser.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def build_session(master: str = "local[*]", app_name: str = "rentwise",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    When neither is set and Spark runs in local mode, a fresh local folder is
    made and registered; on a cluster an unset folder is an error, because a
    machine-local folder would not be visible to the executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    try:
        context = spark.sparkContext
    except Exception as err:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster") from err
    root = context.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="rentwise-")
    context.setCheckpointDir(root)
    return root


def job_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder for one run of one job under the shared folder."""
    return f"{shared_dir(spark)}/rentwise/{job}/{run_id or uuid.uuid4().hex}"
