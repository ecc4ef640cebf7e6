"""From raw documents to packed training sequences.

Each stage works on all that the one before it kept: toxic documents go, then
those of bad quality, then near copies (one of each group stays), then documents
with benchmark passages; what is left is packed. A stage's result is written as
Parquet before the next one reads it, so a lost executor costs one stage at most.
Null texts count as empty, ids may be null or repeated, and empty tables give no rows.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, functions as F

from telemetry_spark.llm import decontamination, packing, quality_model, simhash, toxicity
from telemetry_spark.llm.queries import DISTANCE, SHINGLE, table, vocabulary
from telemetry_spark.session import shared_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return toxicity.remove_toxic(docs, toxicity.fit(docs, table(spark, sf_dir, "labels")))


def drop_bad(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return quality_model.remove_bad(docs, quality_model.fit(docs, table(spark, sf_dir, "labels")))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near copies; rows are told apart by number, whatever their ids."""
    rows = docs.select(F.struct("*").alias("own"), F.monotonically_increasing_id().alias("doc_id")).checkpoint()
    groups = simhash.near_duplicates(rows.select("doc_id", "own.text"), SHINGLE, DISTANCE)
    return rows.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select("own.*")


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return decontamination.remove_leaks(docs, table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packing.pack(docs, vocabulary("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality classifier", drop_bad),
    ("near copies", drop_copies),
    ("benchmark decontamination", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; their tables stay in a new folder of the shared storage."""
    docs, folder = table(spark, sf_dir, "documents"), shared_path(spark, "corpus_pipeline", uuid4().hex)
    for number, (_, stage) in enumerate(STAGES, start=1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
