"""Session set-up and the shared folder that jobs write their outputs into."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings every triage job relies on: UTC times, AQE with skew splitting, and
# the ANSI mode Spark 4 enables by default.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}


def build_session(master: str = "local[*]", app_name: str = "alertsmith", **conf: str) -> SparkSession:
    """Create (or reuse) a session configured for the triage jobs."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to storage every executor can reach. Only a
    local session without the setting gets a fresh temporary folder, which is
    then recorded in the session so later calls agree.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
        path = tempfile.mkdtemp(prefix="alertsmith-")
        spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def output_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for a job's sinks: ``alertsmith.output.dir`` or a sub-folder of the shared folder."""
    base = spark.conf.get("alertsmith.output.dir", None) or os.path.join(shared_dir(spark), "alertsmith")
    return os.path.join(base, *parts)
