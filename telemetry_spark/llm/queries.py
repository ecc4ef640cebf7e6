"""The corpus operators applied to the tables of a store folder.

Each function takes the session and the folder with ``documents``, ``labels``,
``benchmark`` and ``conversations`` as Parquet. The folder with the public
vocabularies is named by the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from telemetry_spark.llm import byte_tokens, decontamination, language_id, lexical_search, license_scan, packing, simhash, toxicity
from telemetry_spark.llm import quality_model, quality_rules as rules, token_counts as tokens

SHINGLE, DISTANCE = 3, 2


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(folds: int) -> Column:
    """A document's fold by a hash of its id, so that held-out rows stay the same in every run."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Base counts of every document, and whether it is kept by them and by its likeness to its language."""
    documents = table(spark, folder, "documents")
    return rules.score(documents, rules.fit(documents))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document by models of the labelled documents outside fold 2 of 4."""
    documents = table(spark, folder, "documents")
    found = language_id.predict(documents, language_id.fit(documents.where(fold(4) != 2)))
    return found.select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score", "cross_entropy", "unsure")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens, related ones together."""
    return packing.pack(table(spark, folder, "documents"), vocabulary("word_bpe_49k.json"))


def toxic_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected toxicity severity of every document, and whether it should go."""
    documents = table(spark, folder, "documents")
    return toxicity.score(documents, toxicity.fit(documents, table(spark, folder, "labels")))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages that documents contain, up to a few edits."""
    return decontamination.find_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document names."""
    return license_scan.scan(table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document by a network trained on labelled documents outside fold 0 of 5."""
    documents = table(spark, folder, "documents")
    network = quality_model.fit(documents, table(spark, folder, "labels"), fold(5) != 0)
    scored = quality_model.score(documents, network)
    return scored.select("doc_id", (fold(5) == 0).alias("held_out"), "score", F.col("good").cast("int").alias("predicted"))


def section_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every line of every document, from one encoding of each document."""
    return tokens.count_tokens(table(spark, folder, "documents"), vocabulary("byte_bpe_50k.tiktoken"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the group of near copies that it is in."""
    return simhash.near_duplicates(table(spark, folder, "documents"), SHINGLE, DISTANCE)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    tokenizer = vocabulary("byte_bpe_50k.json")
    encoded = byte_tokens.encode(table(spark, folder, "documents"), tokenizer).withColumn("ids_sha256", F.sha2("ids", 256))
    return byte_tokens.decode(encoded, tokenizer).select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return lexical_search.search(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
