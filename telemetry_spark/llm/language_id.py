"""Language identification by character models with interpolated Kneser-Ney smoothing.

Each language gets a model of runs of four characters (lower-case letters;
everything between two letters is one blank). The language whose model gives a
text the lowest cross-entropy per character wins.

Runs are counted over all training texts. A run is packed into one 64-bit
number of 16 bits a character, and the models are sorted arrays of these
numbers beside log-probabilities. A run counts from ``RARE`` times the square root
of its language's characters on: below 400 million characters that is every run, and
beyond, what is kept grows with that root.

A text without letters, and a null or empty one, is ``und``; marks that join letters
(accents, or those of an emoji) are no letters on their own. Other texts get the nearest
language. ``unsure`` marks those whose cross-entropy is further above the usual one of
that language than it is for all but ``REJECTED`` of the training texts found to be in
it; shorter texts may be further off.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from telemetry_spark.llm import text

ORDER = 4
DISCOUNT = 0.75
RARE = 1e-4
REJECTED = 0.005
UNKNOWN = "und"


def _letters() -> np.ndarray:
    """For each code point its number in a run: 0 if it isn't a letter or mark; beyond 65,535 they share numbers."""
    table = np.zeros(0x110000, np.uint16)
    for point in range(sys.maxunicode + 1):
        if unicodedata.category(chr(point))[0] in "LM":
            table[point] = point if point < 65536 else 0xE000 + point % 4096
    return table


def _runs(texts: pa.Array, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed runs that end at each letter, mark or blank of the texts, and each run's text."""
    lowered = pc.utf8_lower(pc.fill_null(texts, ""))
    lengths = pc.utf8_length(lowered).to_numpy(zero_copy_only=False).astype(np.int64)
    points = np.frombuffer("".join(lowered.to_pylist()).encode("utf-32-le", "surrogatepass"), np.uint32)
    symbol = letters[points].astype(np.uint64)
    row = np.repeat(np.arange(len(texts), dtype=np.int32), lengths)
    before = np.r_[np.uint64(0), symbol[:-1]]
    new = np.r_[True, row[1:] != row[:-1]] if len(row) else np.zeros(0, bool)
    kept = (symbol > 0) | ((before > 0) & ~new)
    symbol, row = symbol[kept], row[kept]
    packed = symbol.copy()
    for back in range(1, ORDER):
        same = row[back:] == row[:-back]
        packed[back:] |= np.where(same, symbol[:-back], 0) << np.uint64(16 * back)
    return packed, row


@dataclass(frozen=True)
class Level:
    """Probabilities of the runs of one length: what is left after the discount, and the weight of shorter runs by context."""

    runs: np.ndarray
    own: np.ndarray
    contexts: np.ndarray
    rest: np.ndarray


@dataclass(frozen=True)
class LanguageModels:
    languages: list[str]
    letters: np.ndarray
    levels: list[Level]
    runs: np.ndarray
    log_probability: np.ndarray  # of ``runs``, by language
    usual: np.ndarray  # mean and standard deviation of the cross-entropy of a character, by language
    limit: np.ndarray  # how far above the usual a text may be, by language

    def excess(self, lowest: np.ndarray, best: np.ndarray, size: np.ndarray) -> np.ndarray:
        """How far texts of ``size`` characters are above the usual cross-entropy of their language, against what chance explains."""
        mean, spread = self.usual[:, best]
        return (lowest - mean) / np.maximum(spread * (0.5 + 4 / np.sqrt(size)), 1e-9)

    def of(self, packed: np.ndarray) -> np.ndarray:
        """Log-probabilities of the last character of each run, by language."""
        at = np.minimum(np.searchsorted(self.runs, packed), len(self.runs) - 1)
        out = self.log_probability[at]
        new = np.flatnonzero(self.runs[at] != packed)
        out[new] = np.log(probability(self.levels, packed[new]))
        return out


def _find(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: float) -> np.ndarray:
    if not len(keys):
        return np.full((len(wanted), values.shape[1]), missing)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where((keys[at] == wanted)[:, None], values[at], missing)


def probability(levels: list[Level], packed: np.ndarray) -> np.ndarray:
    """Interpolated Kneser-Ney probabilities, from single characters up to the longest runs."""
    found = np.full((len(packed), levels[0].own.shape[1]), 1 / 65536)
    for size, level in enumerate(levels, start=1):
        run = packed & np.uint64((1 << (16 * size)) - 1)
        found = _find(level.runs, level.own, run, 0.0) + _find(level.contexts, level.rest, run >> np.uint64(16), 1.0) * found
    return found


def _level(runs: np.ndarray, counts: np.ndarray) -> Level:
    """From counts (runs x languages); ``runs`` sorted."""
    context, of = np.unique(runs >> np.uint64(16), return_inverse=True)
    total, kinds = np.zeros((2, len(context), counts.shape[1]))
    np.add.at(total, of, counts)
    np.add.at(kinds, of, counts > 0)
    safe = np.maximum(total, 1)
    return Level(runs, np.maximum(counts - DISCOUNT, 0) / safe[of], context, np.where(total > 0, np.minimum(DISCOUNT * kinds / safe, 1), 1))


def build(languages: list[str], runs: np.ndarray, counts: np.ndarray, letters: np.ndarray) -> LanguageModels:
    """Models from the counts of the longest runs (runs x languages, ``runs`` sorted)."""
    levels, longest, now = [], counts, runs
    for size in range(ORDER, 0, -1):
        levels.insert(0, _level(now, longest))
        shorter, of = np.unique(now & np.uint64((1 << (16 * (size - 1))) - 1), return_inverse=True)
        kinds = np.zeros((len(shorter), counts.shape[1]))
        np.add.at(kinds, of, longest > 0)  # a shorter run counts once for each character seen before it
        now, longest = shorter, kinds
    logs = np.log(probability(levels, runs))
    share = counts / np.maximum(counts.sum(axis=0), 1)
    mean = -(share * logs).sum(axis=0)
    return LanguageModels(languages, letters, levels, runs, logs.astype(np.float32), np.stack([mean, np.sqrt(np.maximum((share * logs**2).sum(axis=0) - mean**2, 0))]), np.ones(len(languages)))


def fit(documents: DataFrame) -> LanguageModels:
    """Models of every ``lang`` (not null) of ``documents``, from all its texts."""
    letters = _letters()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text.slices(batches):
            lang, langs = text.coded(batch.column("lang"))
            packed, row = _runs(batch.column("text"), letters)
            for k, name in enumerate(langs.to_pylist()):
                runs, n = np.unique(packed[lang[row] == k], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(runs), pa.string()), pa.array(runs.view(np.int64)), pa.array(n)], ["lang", "run", "n"])

    counted = (
        documents.where("lang is not null").select("lang", "text").mapInArrow(count, "lang string, run long, n long")
        .groupBy("lang", "run").agg(F.sum("n").alias("n"))
    ).persist()
    totals = counted.groupBy("lang").agg(F.sum("n").alias("total"))
    found = counted.join(F.broadcast(totals), "lang").where(f"n >= {RARE} * sqrt(total)").select("lang", "run", "n").toPandas()
    counted.unpersist()
    languages = sorted(found.lang.unique())
    runs, at = np.unique(found.run.to_numpy().view(np.uint64), return_inverse=True)
    counts = np.zeros((len(runs), len(languages)))
    counts[at, found.lang.map(languages.index).to_numpy(dtype=int)] = found.n
    return _calibrated(documents, build(languages, runs, counts, letters))


def _calibrated(documents: DataFrame, models: LanguageModels) -> LanguageModels:
    """The models with the limits that all but ``REJECTED`` of the training texts keep."""
    found = predict(documents.where("lang is not null"), models).where("excess is not null")
    limits = found.groupBy("lang_pred").agg(F.percentile_approx("excess", 1 - REJECTED).alias("limit"))
    limit = {row.lang_pred: row.limit for row in limits.collect()}
    return replace(models, limit=np.array([limit.get(name, 1.0) for name in models.languages]))


def predict(documents: DataFrame, models: LanguageModels) -> DataFrame:
    """One row per document: doc_id, ``lang_pred``, ``score`` (0 to 1: how far it leads the other languages), ``cross_entropy``, its ``excess`` and ``unsure``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*models.languages, UNKNOWN], object)
        for batch in text.slices(batches):
            packed, row = _runs(batch.column("text"), models.letters)
            starts = np.searchsorted(row, np.arange(len(batch) + 1))
            size = np.maximum(np.diff(starts), 1)
            lettered = pc.fill_null(pc.match_substring_regex(batch.column("text"), r"\pL"), False).to_numpy(zero_copy_only=False)
            known = lettered & (len(models.languages) > 0)
            entropy = -text.sums(models.of(packed), starts) / size[:, None] if len(models.languages) else np.zeros((len(batch), 1))
            best = entropy.argmin(axis=1)
            lowest = entropy[np.arange(len(batch)), best]
            # texts of a few dozen characters can already be certain; longer ones aren't made more so
            share = 1 / np.exp((lowest[:, None] - entropy) * np.minimum(size, 50)[:, None]).sum(axis=1)
            excess = np.where(known, models.excess(lowest, best, size), np.nan) if len(models.languages) else np.full(len(batch), np.nan)
            unsure = ~known | (excess > (models.limit[best] if len(models.languages) else 0))
            columns = [
                pa.array(names[np.where(known, best, len(names) - 1)], pa.string()), pa.array(np.where(known, share, 0.0)),
                pa.array(np.where(known, lowest, np.nan), from_pandas=True), pa.array(excess, from_pandas=True), pa.array(unsure),
            ]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "lang_pred", "score", "cross_entropy", "excess", "unsure"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, lang_pred string, score double, cross_entropy double, excess double, unsure boolean")
