"""The shared working folder comes from the session's settings."""

from __future__ import annotations

from rentwise.jobs import default_out
from rentwise.session import RECOMMENDED_CONF, job_dir, shared_dir


def test_shared_dir_follows_the_session(spark):
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert shared_dir(spark) == configured.rstrip("/")
    assert job_dir(spark, "export", "run1") == f"{shared_dir(spark)}/rentwise/export/run1"


def test_default_out_is_stable_per_input_folder(spark):
    assert default_out(spark, "job", "/data/a") == default_out(spark, "job", "/data/a/")
    assert default_out(spark, "job", "/data/a") != default_out(spark, "job", "/data/b")


def test_recommended_settings_keep_broadcasts_measured():
    assert RECOMMENDED_CONF["spark.sql.autoBroadcastJoinThreshold"] == "-1"
    assert RECOMMENDED_CONF["spark.sql.adaptive.enabled"] == "true"
