"""Turn a collection of documents into packed training sequences.

``STAGES`` names the steps in order. Each takes the session, the documents that
the step before it kept, and the folder of tables, and returns a DataFrame. All
but the last return documents with the columns they came with.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertsmith.llm.languages import UNKNOWN, identify, learn_prototypes
from alertsmith.llm.packing import pack
from alertsmith.llm.pseudonyms import pseudonymise, session_key
from alertsmith.llm.repeated_spans import drop_repeated_spans
from alertsmith.llm.simhash import simhash_groups
from alertsmith.plans.staging import stored


def _with_text(docs: DataFrame, columns: list[str]) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*columns)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Name each document's language; those without any letters have none and go."""
    found = identify(docs, learn_prototypes(docs)).where(F.col("lang_pred") != UNKNOWN)
    return found.withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies, keep one row: that with the smallest id, rows without an id last.

    Rows are told apart by their id and text, so rows that share an id, or have
    none, are grouped by their texts like all others. Of equal rows one stays.
    """
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), F.coalesce("doc_id", F.lit(0)).alias("id"),
                   F.xxhash64(F.coalesce("text", F.lit(""))).alias("text"))
    keyed = docs.withColumn("__row", key)
    first = stored(simhash_groups(keyed, id_col="__row").where("doc_id = component_id")
                   .groupBy(F.col("doc_id").alias("__row")).agg(F.count("*").alias("__copies")), "representatives")
    kept = keyed.join(first.where("__copies = 1"), "__row", "leftsemi")
    repeated = first.where("__copies > 1")
    if not repeated.isEmpty():
        kept = kept.union(keyed.join(repeated, "__row", "leftsemi").dropDuplicates(["__row"]))
    return kept.select(*docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; documents with nothing else go, untouched ones keep their layout."""
    cut = drop_repeated_spans(docs).where("n_removed = 0 or n_removed < n_words")
    return _with_text(cut.withColumn("text", F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))),
                      docs.columns)


def private(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put pseudonyms in the place of personal values."""
    return _with_text(pseudonymise(docs, session_key(spark)), docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of 1024 tokens."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", known_language),
    ("near copies", one_of_each_group),
    ("repeated passages", without_repeated_passages),
    ("personal data", private),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in the folder ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
