"""Ranked search of all documents for each of many items, exact and by a tree of term vectors.

A document is reduced to the terms that some item asks for, each with its count,
the most frequent terms of the corpus first. Sorted by these vectors, the documents of
a slice are the leaves of a tree: documents that start with the same terms share a path, and
a node is a run of documents. A node knows the largest count of each term and the
smallest length norm below it, which bound the score of all its documents. For each
item the tree is searched depth first, the most promising branch first, and a
branch is left out if its bound is below the worst of the best documents so far.

Documents are read once: their vectors are kept in the shared checkpoint folder,
document frequencies are summed over all of them, and then each task searches its own
slices and hands on its best documents per item, from which Spark takes the best
of all. Items are taken in blocks of ``block_chars`` characters, so that what a task holds is
bounded for any number of items.

Terms are runs of ASCII letters and digits and of characters beyond ASCII; only A-Z
are lower-cased. A document's length norm is ``m = 50 + 50 n N div L``, for its n terms, N
documents with terms and L terms in all. A term held by df documents weighs
``floor(1000 ln((2 N + 2) / (2 df + 1)))``. The score is the sum over the item's distinct
terms of ``weight * (10^9 tf div (1000 tf + 20 m))``, in integers. Null and empty texts hold no terms
and are never found; an item without terms finds nothing. Equal scores are ordered
by doc_id, nulls last; repeated documents are ranked as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from telemetry_spark.llm import text

TERMS = text.byte_map(lower=True, spaces=bytes(b for b in range(128) if not chr(b).isalnum()))
LEAF = 64  # documents of a node that is scored without going further down
SLICE_BYTES = 16 << 20
DEPTH = 16  # terms of a path


class TermTree:
    """Documents as runs of ``terms`` (ascending, from ``starts`` on; none is empty) with their ``counts``, and their length ``norms``."""

    def __init__(self, terms: np.ndarray, counts: np.ndarray, starts: np.ndarray, norms: np.ndarray):
        place = np.arange(len(terms)) - np.repeat(starts[:-1], np.diff(starts))
        paths = np.full((len(norms), DEPTH), -1)
        paths[np.repeat(np.arange(len(norms)), np.diff(starts))[place < DEPTH], place[place < DEPTH]] = terms[place < DEPTH]
        self.order = np.lexsort(paths.T[::-1])
        self.terms, self.starts = text.runs(terms, starts, self.order)
        counts, norms = text.runs(counts, starts, self.order)[0], norms[self.order]
        self.parts = term_part(counts, np.repeat(norms, np.diff(self.starts)))
        self._grow(paths[self.order])
        self._bound(counts, norms)

    def _grow(self, paths: np.ndarray) -> None:
        """Split the documents term by term; neighbouring branches with few documents stay together."""
        self.nodes, self.below, parents, depths, i = [(0, len(paths))], [], [-1], [0], 0
        while i < len(self.nodes):
            (a, b), depth, cuts = self.nodes[i], depths[i], [0, 0]
            while b - a > LEAF and depth < DEPTH and len(cuts) == 2:
                ends = np.r_[a + 1 + np.flatnonzero(paths[a + 1 : b, depth] != paths[a : b - 1, depth]), b].tolist()
                cuts, last, depth = [a], a, depth + 1
                for end in ends:
                    if end - last >= LEAF and last > cuts[-1]:
                        cuts.append(last)
                    if end - cuts[-1] >= LEAF or end == b:
                        cuts.append(end)
                    last = end
            children = list(zip(cuts[:-1], cuts[1:], strict=True)) if len(cuts) > 2 else []
            self.below.append(range(len(self.nodes), len(self.nodes) + len(children)))
            self.nodes += children
            parents += [i] * len(children)
            depths += [depth] * len(children)
            i += 1
        self.parents = np.array(parents)

    def _bound(self, counts: np.ndarray, norms: np.ndarray) -> None:
        """Keep for each term the nodes that hold it, with the most that it can add to a score there."""
        leaves = [i for i, below in enumerate(self.below) if not below]
        owner = np.zeros(len(norms), np.int64)
        for i in leaves:
            owner[slice(*self.nodes[i])] = i
        keys, most, found = self.terms * len(self.nodes), counts, []
        node = np.repeat(owner, np.diff(self.starts))
        while len(keys):
            one, most = _largest(keys + node, most)
            found.append((one, most))
            keys, node = one // len(self.nodes) * len(self.nodes), self.parents[one % len(self.nodes)]
            keys, node, most = keys[node >= 0], node[node >= 0], most[node >= 0]
        keys, most = _largest(*(np.concatenate(column) for column in zip(*found, strict=True)))
        least = np.array([norms[a:b].min() for a, b in self.nodes])
        self.held, self.node = keys // len(self.nodes), keys % len(self.nodes)
        self.most = term_part(most, least[self.node])

    def search(self, terms: np.ndarray, weights: np.ndarray, worst: int, best: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores of all that can be among the ``best``, given that a score below ``worst`` can't; ``weights`` are 0 for other terms."""
        low, high = (np.searchsorted(self.held, terms, side=side) for side in ("left", "right"))
        at = np.repeat(low - np.r_[0, np.cumsum(high - low)[:-1]], high - low) + np.arange((high - low).sum())
        bounds = np.bincount(self.node[at], weights[self.held[at]] * self.most[at], minlength=len(self.nodes))
        rows, scores, top, stack = [], [], np.zeros(0, np.int64), [0]
        while stack:
            node = stack.pop()
            if bounds[node] < worst:
                continue
            if self.below[node]:
                stack += sorted(self.below[node], key=bounds.__getitem__)
                continue
            a, b = self.nodes[node]
            span = slice(self.starts[a], self.starts[b])
            own = np.add.reduceat(weights[self.terms[span]] * self.parts[span], self.starts[a:b] - self.starts[a])
            good = np.flatnonzero(own >= worst)
            if len(good):
                rows.append(self.order[a + good])
                scores.append(own[good])
                top = np.sort(np.concatenate([top, own[good]]))[-best:]
                worst = max(worst, int(top[0])) if len(top) == best else worst
        return (np.concatenate(rows), np.concatenate(scores)) if rows else (np.zeros(0, np.int64), top)


def term_part(counts: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """What a term adds to a score for each unit of its weight; more for higher counts and lower norms."""
    return 10**9 * counts // (1000 * counts + 20 * norms)


def _largest(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each distinct key and its largest value."""
    order = np.argsort(keys, kind="stable")
    keys, values = keys[order], values[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return keys[first], np.maximum.reduceat(values, first)


def _terms(texts: pa.Array, known: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Number of terms of each text; then text, term (its place in ``known``) and count of each distinct known term in it."""
    word, row = text.words(text.utf8(texts, TERMS)[0])
    code, distinct = text.coded(word)
    place = pc.fill_null(pc.index_in(distinct, value_set=known), -1).to_numpy(zero_copy_only=False).astype(np.int64)
    term = place[code] if len(code) else code
    keys, counts = np.unique(row[term >= 0] * max(len(known), 1) + term[term >= 0], return_counts=True)
    return np.bincount(row, minlength=len(texts)), keys // max(len(known), 1), keys % max(len(known), 1), counts


def _vectors(documents: DataFrame, known: pa.Array) -> DataFrame:
    """doc_id, number of terms, and the known terms with their counts, of each document with terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text.slices(batches, size=SLICE_BYTES):
            size, row, term, counts = _terms(batch.column("text"), known)
            ends = pa.py_buffer((4 * np.searchsorted(row, np.arange(len(batch) + 1))).astype(np.int32))
            packed = [pa.Array.from_buffers(pa.binary(), len(batch), [None, ends, pa.py_buffer(x.astype(np.int32))]) for x in (term, counts)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(size, pa.int64()), *packed], ["doc_id", "size", "terms", "counts"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(run, "doc_id long, size long, terms binary, counts binary").where("size > 0").checkpoint()


def _flat(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.int32).astype(np.int64)


def _frequencies(vectors: DataFrame, terms: int) -> np.ndarray:
    """How many documents hold each term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(terms, np.int64)
        for batch in batches:
            total += np.bincount(_flat(batch.column("terms")), minlength=terms)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["term", "documents"])

    found = vectors.select("terms").mapInArrow(run, "term long, documents long").groupBy("term").agg(F.sum("documents").alias("documents")).toPandas()
    out = np.zeros(terms, np.int64)
    out[found.term] = found.documents
    return out


def _search_block(documents: DataFrame, ids: pa.Array, texts: pa.Array, best: int, kind: str) -> DataFrame:
    known = text.words(text.utf8(texts, TERMS)[0])[0].unique()
    vectors = _vectors(documents, known)
    size, length = vectors.agg(F.count("*"), F.sum("size")).first()
    held = _frequencies(vectors, len(known))
    weights = np.floor(1000 * np.log((2.0 * size + 2) / (2.0 * held + 1))).astype(np.int64)
    number = np.empty(len(known), np.int64)  # the most frequent terms first
    number[np.argsort(-held, kind="stable")] = np.arange(len(known))
    weights = weights[np.argsort(number)]
    _, item, term, _ = _terms(texts, known)
    asked = [number[term[a:b]] for a, b in zip(*(np.searchsorted(item, np.arange(len(texts)), side=side) for side in ("left", "right")), strict=True)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [pd.DataFrame({"doc_id": pd.array([], "Int64"), "score": np.zeros(0, np.int64)})] * len(asked)
        worst, own = np.ones(len(asked), np.int64), np.zeros(len(known), np.int64)
        for batch in text.slices(batches, "terms"):
            batch = batch.filter(pc.greater(pc.binary_length(batch.column("terms")), 0))
            if not len(batch):
                continue
            sizes = pc.binary_length(batch.column("terms")).to_numpy() // 4
            row, term = np.repeat(np.arange(len(batch)), sizes), number[_flat(batch.column("terms"))]
            order = np.lexsort([term, row])
            norms = 50 + 50 * batch.column("size").to_numpy() * size // length
            tree = TermTree(term[order], _flat(batch.column("counts"))[order], np.r_[0, np.cumsum(sizes)], norms)
            names = batch.column("doc_id").to_pandas(types_mapper={pa.int64(): pd.Int64Dtype()}.get)
            for i, terms in enumerate(asked):
                own[terms] = weights[terms]
                rows, scores = tree.search(terms, own, worst[i], best)
                own[terms] = 0
                if len(rows):
                    both = pd.concat([found[i], pd.DataFrame({"doc_id": names.array[rows], "score": scores})])
                    found[i] = both.sort_values(["score", "doc_id"], ascending=[False, True]).head(best)
                    worst[i] = found[i].score.iloc[-1] if len(found[i]) == best else 1
        rows = pd.concat([*found, found[0][:0]] if found else []) if found else None
        if rows is not None and len(rows):
            item = np.repeat(np.arange(len(found)), [len(own) for own in found])
            columns = [pa.array(item), ids.take(pa.array(item)), pa.array(rows.doc_id), pa.array(rows.score)]
            yield pa.RecordBatch.from_arrays(columns, ["item", "item_id", "doc_id", "score"])

    local = vectors.select("doc_id", "size", "terms", "counts").mapInArrow(run, f"item long, item_id {kind}, doc_id long, score long")
    # first among some hundreds of tasks, then among all, so that no task takes the results of every other
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    some = Window.partitionBy("item", "part").orderBy(*order)
    some = local.withColumn("part", F.spark_partition_id() % 256).withColumn("rank", F.row_number().over(some)).where(F.col("rank") <= best)
    ranked = some.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(*order))).where(F.col("rank") <= best)
    return ranked.select("item_id", "rank", "doc_id", "score")


def search(documents: DataFrame, items: DataFrame, best: int = 50, block_chars: int = 1_000_000) -> DataFrame:
    """The ``best`` documents for the text of each item: item_id, ``rank`` from 1, doc_id (an integer) and ``score`` above 0."""
    kind = items.schema["item_id"].dataType.simpleString()
    return reduce(DataFrame.unionAll, [_search_block(documents, *block, best, kind) for block in text.item_blocks(items, block_chars)])
