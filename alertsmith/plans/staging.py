"""Tables that a job writes once and reads several times."""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from alertsmith.session import shared_dir

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"
_BATCH_DEFAULT = "10000"


@contextlib.contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let Spark drop the shuffle files of each query as soon as it has ended."""
    before = spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.unset(_CLEANUP) if before is None else spark.conf.set(_CLEANUP, before)


def small_batches(spark: SparkSession) -> None:
    """Hand texts to Python in batches that fit a worker's memory, unless the session has a size of its own."""
    if spark.conf.get(_BATCH, _BATCH_DEFAULT) == _BATCH_DEFAULT:
        spark.conf.set(_BATCH, "1000")


def _new_folder(spark: SparkSession, label: str) -> str:
    return f"{shared_dir(spark).rstrip('/')}/stages/{label}-{uuid.uuid4().hex}"


def _written(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    small_batches(spark)
    with short_lived_shuffles(spark):
        df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` into a new folder of the shared storage and return it read back.

    Later steps start from these files, so a lost executor costs one step and
    not the whole job. The table stays for the readers of the result.
    """
    return _written(df, _new_folder(df.sparkSession, label))


@contextlib.contextmanager
def briefly_stored(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """``stored`` for a table that nothing reads after the ``with`` block, which removes its folder again.

    What the block makes from the table must be written before it ends.
    """
    spark = df.sparkSession
    folder = _new_folder(spark, label)
    try:
        yield _written(df, folder)
    finally:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
