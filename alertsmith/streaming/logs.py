"""SSH brute-force counts per source in hourly event-time windows over the log stream.

The stream's state holds, for every log_id, the copy received first, and is kept
in RocksDB on the executors and in the checkpoint. A micro-batch looks up only
the ids it brings. Where that changes which row counts, the batch publishes the
row's source and window, or that it no longer counts. Windows are then counted
over these few narrow columns; raw rows are neither stored nor read again.

A row counts however late it comes, a time far in the future has no effect on
other rows, and the counts are the same for any split into micro-batches.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertsmith import config
from alertsmith.operators.detection import brute_force_rows
from alertsmith.plans import sinks
from alertsmith.sources.logs import bind_logs, first_received
from alertsmith.sources.tables import table_stream
from alertsmith.streaming.state import run_keyed

_CHANGES = "log_id long, src_ip string, window_start timestamp, batch long"


def streaming_log_detection(spark: SparkSession, tables_dir: str, source: str | None = None,
                            rules: config.DetectionRules = config.DetectionRules(),
                            min_attempts: int | None = None) -> DataFrame:
    threshold = rules.brute_force_min_attempts if min_attempts is None else min_attempts
    root = os.path.join(sinks.dataset_folder(spark, tables_dir), "streams", "log_detection")
    changes = os.path.join(root, "changes")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        counts = brute_force_rows(rules) & F.col("event_time").isNotNull()
        rows = bind_logs(batch, "copies").withColumn("counts", F.coalesce(counts, F.lit(False)))
        # Only an id that has come before can have counted until now.
        changed = rows.filter("counts or copies > 1").select(
            "log_id", "src_ip", F.when(F.col("counts"), F.date_trunc("hour", "event_time")).alias("window_start"),
            F.lit(batch_id).cast("long").alias("batch"))
        sinks.publish_once(spark, os.path.join(changes, f"batch={batch_id:010d}"), lambda p: changed.write.parquet(p))

    run_keyed(first_received(table_stream(spark, tables_dir, "netlogs", source)), per_batch, os.path.join(root, "checkpoint-first-copies"))
    paths = sinks.published(spark, changes)
    rows = spark.read.schema(_CHANGES).parquet(*paths) if paths else spark.createDataFrame([], _CHANGES)
    return (rows.groupBy("log_id").agg(F.max_by(F.struct("src_ip", "window_start"), "batch").alias("now"))
            .select("log_id", "now.*").filter("window_start is not null")
            .groupBy("src_ip", "window_start")
            .agg(F.count(F.lit(1)).alias("attempts"), F.max("log_id").alias("last_log_id"))
            .filter(F.col("attempts") >= threshold))
