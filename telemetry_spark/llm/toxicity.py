"""Toxicity severity by cumulative-link ordinal regression over sparse text features.

A text's features are its words and the first letters of its longer words, each
weighted by ``log(1 + count)``. One weight vector serves all ordered thresholds:
``P(grade > k) = sigmoid(w . x - threshold_k)``, and the expected severity is the
sum of these probabilities. Scores do not depend on a text's length, so a few
insults in a very long text count as much as in a short one.

The model is fitted on a bounded sample of labelled rows (``sample_rows``); every
text is scored whole. Null, empty and letterless texts have no features and get
the severity of the thresholds alone, far below the rejection level.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F, types as T

from telemetry_spark.llm import text

GRADES = 4
STEM = 4
REJECT_AT = 0.5


@dataclass(frozen=True)
class SeverityModel:
    features: list[str]
    weights: np.ndarray
    thresholds: np.ndarray

    def severity(self, score: np.ndarray) -> np.ndarray:
        return _above(score, self.thresholds).sum(axis=1)


def _above(score: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(np.clip(thresholds[None, :] - score[:, None], -30, 30)))


def _features(texts: pa.Array, chosen: pa.Array | None = None) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
    """Row, feature and count of all features (or only the chosen ones) of each text: rows, names, name numbers, counts."""
    lowered, _, _ = text.utf8(pc.utf8_lower(pc.fill_null(texts, "")), text.LETTERS_ONLY)
    flat, row = text.words(lowered)
    word, distinct = text.coded(flat)
    long = pc.greater(pc.utf8_length(distinct), STEM)
    stems = pc.binary_join_element_wise(pc.utf8_slice_codeunits(distinct.filter(long), 0, STEM), "", "*")
    number, names = text.coded(pa.concat_arrays([distinct, stems]))
    stem = np.full(len(distinct), -1)
    stem[long.to_numpy(zero_copy_only=False)] = number[len(distinct) :]
    if chosen is not None:
        at = pc.fill_null(pc.index_in(names, value_set=chosen), -1).to_numpy(zero_copy_only=False)
        number, stem, names = at[number], np.where(stem < 0, -1, at[stem]), chosen
    rows, found = np.concatenate([row, row]), np.concatenate([number[word], stem[word]]).astype(np.int64)
    used = found >= 0
    keys, counts = np.unique(rows[used] * (len(names) + 1) + found[used], return_counts=True)
    return keys // (len(names) + 1), names, keys % (len(names) + 1), counts


def _sample(documents: DataFrame, labels: DataFrame, sample_rows: int) -> DataFrame:
    """At most ``sample_rows`` labelled rows, chosen by a hash of the id, one of each group of copies.

    Texts that share the smallest hash of their three-word runs count as copies;
    otherwise the words of an often repeated text would look typical of its label.
    """
    rows = (
        labels.where("toxic is not null and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(sample_rows)
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text.slices(batches):
            yield batch.append_column("run", pa.array(text.smallest_run(batch.column("text"))))

    found = documents.select("doc_id", "text").join(rows, "doc_id")
    return (
        found.mapInArrow(run, T.StructType([*found.schema, T.StructField("run", T.LongType())]))
        .groupBy("run").agg(F.min_by(F.struct("text", "toxic"), F.struct("doc_id", "toxic")).alias("row"))
        .select("row.text", "row.toxic")
    )


def fit(documents: DataFrame, labels: DataFrame, sample_rows: int = 8_000, max_features: int = 600) -> SeverityModel:
    """Fit on labelled rows (``toxic`` 0 or 1; no labelled rows: a model that rejects nothing).

    The labels say only whether a text is toxic. Its grade comes from how many
    words that are typical of toxic texts it holds: toxic texts are dealt to
    the grades from 1 up in equal parts by that count.
    """
    sample = _sample(documents, labels, sample_rows).persist()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text.slices(batches):
            row, names, number, _ = _features(batch.column("text"))
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False)[row] > 0
            counts = [pa.array(np.bincount(x, minlength=len(names))) for x in (number, number[toxic])]
            yield pa.RecordBatch.from_arrays([names, *counts], ["feature", "texts", "toxic_texts"])

    totals = (
        sample.mapInArrow(count, "feature string, texts long, toxic_texts long")
        .groupBy("feature").agg(F.sum("texts").alias("texts"), F.sum("toxic_texts").alias("toxic_texts"))
    )
    size = sample.groupBy().agg(F.count("*").alias("n"), F.sum(F.expr("int(toxic > 0)")).alias("t")).first()
    if not size.n or not size.t or size.n == size.t:
        return SeverityModel([], np.zeros(0), np.full(GRADES - 1, 6.0))
    toxic, clean = F.col("toxic_texts"), F.col("texts") - F.col("toxic_texts")
    odds = F.log((toxic + 0.5) / (size.t - toxic + 0.5)) - F.log((clean + 0.5) / (size.n - size.t - clean + 0.5))
    error = F.sqrt(1 / (toxic + 0.5) + 1 / (clean + 0.5))
    best = (
        totals.where("texts >= 4").withColumn("odds", odds).withColumn("z", F.abs(odds / error))
        .orderBy(F.desc("z"), "feature").limit(max_features).select("feature", "odds").toPandas()
    )
    if best.empty:
        return SeverityModel([], np.zeros(0), np.full(GRADES - 1, 6.0))
    chosen = pa.array(best.feature, pa.string())

    def values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text.slices(batches):
            row, _, number, counts = _features(batch.column("text"), chosen)
            cuts = np.searchsorted(row, np.arange(len(batch) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic"), pa.ListArray.from_arrays(cuts, pa.array(number)), pa.ListArray.from_arrays(cuts, pa.array(counts))],
                ["toxic", "feature", "n"],
            )

    rows = sample.mapInArrow(values, "toxic int, feature array<long>, n array<long>").toPandas()
    sample.unpersist()
    x = np.zeros((len(rows), len(chosen)), np.float32)
    for i, (features, counts) in enumerate(zip(rows.feature, rows.n, strict=True)):
        x[i, np.asarray(features, np.int64)] = np.log1p(counts)
    typical = np.expm1(x[:, best.odds.to_numpy() > 3]).sum(axis=1)
    grade = np.zeros(len(rows), np.int64)
    is_toxic = rows.toxic.to_numpy() > 0
    order = pd.Series(typical[is_toxic]).rank(pct=True).to_numpy()
    grade[is_toxic] = np.clip(np.ceil(order * (GRADES - 1)), 1, GRADES - 1)
    weights, thresholds = fit_ordinal(x, grade)
    kept = np.abs(weights) > 1e-3
    return SeverityModel(list(best.feature[kept]), weights[kept], thresholds)


def fit_ordinal(x: np.ndarray, grade: np.ndarray, steps: int = 400, rate: float = 0.1, penalty: float = 0.02) -> tuple[np.ndarray, np.ndarray]:
    """Weights and increasing thresholds that maximise the likelihood of the grades (Adam, with a lasso step)."""
    levels = int(max(grade.max(), 1))
    above = (grade[:, None] > np.arange(levels)).astype(np.float64)
    weights = np.zeros(x.shape[1])
    free = np.r_[2.0, np.zeros(levels - 1)]  # first threshold, then logarithms of the gaps
    moments = [np.zeros(len(weights) + levels) for _ in range(2)]
    for step in range(1, steps + 1):
        gaps = np.exp(free[1:])
        thresholds = free[0] + np.r_[0.0, np.cumsum(gaps)]
        p = np.c_[np.ones(len(x)), _above(x @ weights.astype(x.dtype), thresholds), np.zeros(len(x))]
        hit = np.maximum(p[np.arange(len(x)), grade] - p[np.arange(len(x)), grade + 1], 1e-9)
        slope = p * (1 - p)
        # d log P(grade) / d (score - threshold_k), for the threshold below and the one above the grade
        pull = np.zeros((len(x), levels + 2))
        pull[np.arange(len(x)), grade] = slope[np.arange(len(x)), grade] / hit
        pull[np.arange(len(x)), grade + 1] -= slope[np.arange(len(x)), grade + 1] / hit
        pull = pull[:, 1:-1]
        by_threshold = -pull.mean(axis=0)
        gradient = np.r_[pull.sum(axis=1).astype(x.dtype) @ x / len(x), by_threshold.sum(), gaps * np.cumsum(by_threshold[::-1])[::-1][1:]]
        moments[0] = 0.9 * moments[0] + 0.1 * gradient
        moments[1] = 0.99 * moments[1] + 0.01 * gradient**2
        move = rate * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-6)
        weights, free = weights + move[: len(weights)], free + move[len(weights) :]
        weights = np.sign(weights) * np.maximum(np.abs(weights) - penalty, 0)
    return weights, free[0] + np.r_[0.0, np.cumsum(np.exp(free[1:]))]


def severities(texts: pa.Array, model: SeverityModel) -> np.ndarray:
    """Expected severity (0 to 3) of each text."""
    row, _, number, counts = _features(texts, pa.array(model.features, pa.string()))
    return model.severity(np.bincount(row, model.weights[number] * np.log1p(counts), minlength=len(texts)) if len(row) else np.zeros(len(texts)))


def score(documents: DataFrame, model: SeverityModel, reject_at: float = REJECT_AT) -> DataFrame:
    """One row per document: doc_id, expected ``severity`` (0 to 3), nearest ``grade`` and ``toxic`` (severity >= ``reject_at``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text.slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(severities(batch.column("text"), model))], ["doc_id", "severity"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, severity double").select(
        "doc_id", "severity", F.round("severity").cast("int").alias("grade"), (F.col("severity") >= reject_at).alias("toxic")
    )


def remove_toxic(documents: DataFrame, model: SeverityModel, reject_at: float = REJECT_AT) -> DataFrame:
    """The documents with a severity below ``reject_at``, with all their columns."""
    return text.keep_rows(documents, lambda texts: severities(texts, model) < reject_at)
