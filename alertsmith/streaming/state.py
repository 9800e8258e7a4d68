"""Streams whose state is looked up by key."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def run_keyed(aggregated: DataFrame, per_batch: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Take in all that has landed, and hand the groups that each micro-batch touches to ``per_batch``.

    The groups' state may be larger than memory: it lies in RocksDB, whose changes
    go to the checkpoint after every batch.
    """
    spark = aggregated.sparkSession
    before = spark.conf.get(_PROVIDER)
    spark.conf.set(_PROVIDER, _ROCKSDB)
    try:
        query = (aggregated.writeStream.outputMode("update").foreachBatch(per_batch)
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        query.awaitTermination()
    finally:
        spark.conf.set(_PROVIDER, before)
