"""Near-duplicate documents by SimHash fingerprints and a generalised pigeonhole search.

The 64 bits of a fingerprint are split into parts, correlated bits together, and
each part gets a threshold of its own. If the thresholds (-1: part unused) add
up to ``distance - parts + 1``, two fingerprints within ``distance`` bits are
within the threshold of at least one part. So each distinct fingerprint looks up
the values near its own part by part, and the pairs found are verified on all
bits. The number of parts and the thresholds are those with the lowest estimated
count of lookups and candidates, which a small dynamic programme finds.

No pair is lost: a value of a part that more than ``crowd`` fingerprints share
is not expanded into pairs; these fingerprints meet again by what is left of
them without any ``distance`` bits, where at most ``2 ** distance`` can agree.

Copies have equal fingerprints and are handled as one. Null texts and texts
without words have the fingerprint 0.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from telemetry_spark.llm import text
from telemetry_spark.llm.components import components

BITS = 64
SEED = 42


def _fingerprints(texts: pa.Array, shingle: int) -> np.ndarray:
    word, row = text.words(text.utf8(texts, text.byte_map(lower=True))[0])
    joined = " ".join(word.to_pylist()).encode()
    ends = np.cumsum(text.pc.binary_length(word).to_numpy(zero_copy_only=False).astype(np.int64) + 1) - 1
    begins = np.r_[0, ends[:-1] + 1]
    cuts = np.searchsorted(row, np.arange(len(texts) + 1))
    out = np.zeros(len(texts), np.int64)
    digest = xxhash.xxh64_intdigest
    for i in np.flatnonzero(np.diff(cuts)):
        a, b = cuts[i], cuts[i + 1]
        last = max(a, b - shingle)
        spans = zip(begins[a : last + 1].tolist(), ends[min(b, a + shingle) - 1 : b].tolist(), strict=True)
        hashes = np.array([digest(joined[x:y], SEED) for x, y in spans], ">u8")
        set_bits = np.zeros(BITS, np.int64)
        for at in range(0, len(hashes), 1 << 16):
            set_bits += np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int32)
        out[i] = np.packbits(set_bits * 2 > len(hashes)).view(">i8")[0]
    return out


def fingerprints(documents: DataFrame, shingle: int) -> DataFrame:
    """doc_id and ``fingerprint`` (long): each bit is 1 if more than half of the hashes of the text's shingles have it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text.slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(_fingerprints(batch.column("text"), shingle))], ["doc_id", "fingerprint"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fingerprint long")


def _bit_counts(distinct: DataFrame) -> np.ndarray:
    """How many distinct fingerprints have both bit i and bit j."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS))
        for batch in batches:
            values = batch.column("fingerprint").to_numpy(zero_copy_only=False).astype("<i8")
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            total += bits.T @ bits
        i, j = np.divmod(np.arange(BITS * BITS), BITS)
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total.ravel().astype(np.int64))], ["i", "j", "n"])

    out = np.zeros((BITS, BITS))
    for row in distinct.select("fingerprint").mapInArrow(run, "i long, j long, n long").groupBy("i", "j").agg(F.sum("n").alias("n")).collect():
        out[row.i, row.j] = row.n
    return out


def group_bits(correlation: np.ndarray, parts: int) -> list[list[int]]:
    """Bits in ``parts`` groups of equal size; each group takes the bit that is most correlated with it."""
    left, groups = set(range(BITS)), []
    for part in range(parts):
        size = BITS * (part + 1) // parts - BITS * part // parts
        group = [min(left)]
        left.remove(group[0])
        while len(group) < size:
            best = max(sorted(left), key=lambda bit: correlation[bit, group].sum())
            group.append(best)
            left.remove(best)
        groups.append(sorted(group))
    return groups


def thresholds(costs: list[list[float]], total: int) -> tuple[float, list[int]]:
    """Thresholds from -1 up, one for each part, that sum to ``total`` at the lowest cost; ``costs[i][t + 1]`` is that of t in part i."""
    best = {0: (0.0, [])}
    for cost in costs:
        after: dict[int, tuple[float, list[int]]] = {}
        for done, (spent, chosen) in best.items():
            for t, more in enumerate(cost, start=-1):
                if done + t not in after or spent + more < after[done + t][0]:
                    after[done + t] = (spent + more, [*chosen, t])
        best = after
    return best[total]


def plan(distinct: DataFrame, distance: int) -> list[tuple[list[int], int]]:
    """Parts (their bits) and thresholds with the lowest estimated cost for these distinct fingerprints.

    The pairs that agree in a part are counted exactly. Those that differ in a
    few of its bits are estimated from them and from how often each bit differs.
    """
    size = max(distinct.count(), 1)
    counts = _bit_counts(distinct)
    share = np.diag(counts) / size
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    correlation = np.abs((counts / size - np.outer(share, share)) / np.outer(spread, spread))
    odds = np.minimum(2 * share * (1 - share), 0.5)
    odds = odds / (1 - odds)
    splits = [group_bits(correlation, parts) for parts in range(1, distance + 2)]
    flat = [bits for groups in splits for bits in groups]
    same = (
        distinct.select(F.explode(_values(flat)).alias("at")).groupBy("at").count()
        .groupBy("at.part").agg(F.sum(F.expr("count * (count - 1) / 2")).alias("pairs")).collect()
    )
    pairs = {row.part: row.pairs for row in same}
    options, part = [], 0
    for groups in splits:
        costs = []
        for bits in groups:
            more = np.r_[1.0, np.zeros(distance)]  # pairs that differ in so many bits of the part, for each that agrees
            for bit in bits:
                more = more + np.r_[0.0, more[:-1]] * odds[bit]
            lookups = np.cumsum([comb(len(bits), t) for t in range(distance + 1)])
            costs.append([0.0, *(size * lookups + pairs.get(part, 0) * np.cumsum(more))])
            part += 1
        options.append((*thresholds(costs, distance - len(groups) + 1), groups))
    _, chosen, groups = min(options, key=lambda option: option[0])
    return [(bits, t) for bits, t in zip(groups, chosen, strict=True) if t >= 0]


def _values(parts: list[list[int]]) -> Column:
    """The value of each part of a fingerprint."""
    return F.array(*[F.struct(F.lit(i).alias("part"), F.col("fingerprint").bitwiseAND(F.lit(_signed(bits)).cast("long")).alias("value")) for i, bits in enumerate(parts)])


def _signed(bits: tuple[int, ...] | list[int]) -> int:
    value = sum(1 << bit for bit in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def links(distinct: DataFrame, parts: list[tuple[list[int], int]], distance: int, crowd: int = 4_000) -> DataFrame:
    """Pairs ``a``, ``b`` of the ids of fingerprints that differ in at most ``distance`` bits (or a chain of such pairs)."""

    def flips(bits: list[int], most: int) -> Column:
        return F.from_json(F.lit(json.dumps([_signed(chosen) for n in range(most + 1) for chosen in combinations(bits, n)])), "array<long>")

    stored = distinct.select("id", "fingerprint", F.explode(_values([bits for bits, _ in parts])).alias("at"))
    stored = stored.select("id", "fingerprint", "at.part", "at.value")
    asked = stored
    if any(t for _, t in parts):
        near = F.element_at(F.array(*[flips(bits, t) for bits, t in parts]), F.col("part") + 1)
        asked = stored.withColumn("flip", F.explode(near)).withColumn("value", F.col("value").bitwiseXOR(F.col("flip"))).drop("flip")
    crowded = stored.groupBy("part", "value").count().where(F.col("count") > crowd).select("part", "value")
    sparse = stored.join(crowded, ["part", "value"], "left_anti")
    pairs = (
        asked.select("part", "value", F.col("id").alias("a"), F.col("fingerprint").alias("one"))
        .join(sparse.select("part", "value", F.col("id").alias("b"), F.col("fingerprint").alias("two")), ["part", "value"])
        .where((F.col("a") != F.col("b")) & (F.bit_count(F.col("one").bitwiseXOR(F.col("two"))) <= distance))
        .select("a", "b")
    )
    cut = asked.join(crowded, ["part", "value"], "left_semi").select("id", "fingerprint").distinct().withColumns({"mask": F.lit(0).cast("long"), "bit": F.lit(-1)})
    for n in range(distance):  # every choice of so many bits, in rising order
        cut = cut.withColumn("bit", F.explode(F.sequence(F.col("bit") + 1, F.lit(BITS - distance + n))))
        cut = cut.withColumn("mask", F.expr("mask | shiftleft(1L, bit)"))
    met = (
        cut.groupBy("mask", F.expr("fingerprint & ~mask").alias("rest")).agg(F.min("id").alias("a"), F.collect_list("id").alias("ids"))
        .where(F.size("ids") > 1).select("a", F.explode("ids").alias("b"))
    )
    return pairs.unionByName(met)


def near_duplicates(documents: DataFrame, shingle: int = 3, distance: int = 2, crowd: int = 4_000) -> DataFrame:
    """One row per document: doc_id, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest doc_id of those linked to it."""
    found = fingerprints(documents, shingle).checkpoint()
    distinct = found.groupBy("fingerprint").agg(F.min("doc_id").alias("id")).where("id is not null").checkpoint()
    groups = components(links(distinct, plan(distinct, distance), distance, crowd))
    named = distinct.join(groups, F.col("id") == F.col("node"), "left").select("fingerprint", F.coalesce("root", "id").alias("component_id"))
    return found.join(named, "fingerprint", "left").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
