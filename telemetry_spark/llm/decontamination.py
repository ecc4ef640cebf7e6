"""Passages of a benchmark inside documents, found up to a few edits.

A passage of m bytes that occurs with k edits shares at least ``m - q + 1 - k q``
of its q-grams with the document, on diagonals (place in the document less place
in the passage) at most k apart. So the q-grams that a document and a passage
share are counted in diagonal bands that overlap by half and are as wide as the
passage's own k asks for; bands below the bound are dropped, and the rest is
verified by an alignment around the band.

Texts are compared in lower case, with any white space as a blank; an edit
inserts, deletes or replaces one UTF-8 byte. Documents are read where they lie,
whole and without a shuffle. The benchmark is taken in blocks of ``block_chars``
characters, one pass over the documents each. Where a batch of documents shares very
many q-grams with the benchmark, the passages are taken in groups with about
``MAX_HITS`` shared places each, so that what a task holds is bounded for any benchmark. Null texts match nothing, nor do passages shorter than
one q-gram. Passages shorter than ``MIN_BYTES`` are found, but they are no evidence
of a leak, so no document is removed for them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from telemetry_spark.llm import text

Q = 8
MIN_BYTES = 32
PLAIN = text.byte_map(lower=True, spaces=text.ASCII_SPACE)
COST = np.int64(1 << 20)
MAX_HITS = 2_000_000


def edit_budget(length: np.ndarray, share: float) -> np.ndarray:
    """``share`` of the length, less where fewer than a quarter of the passage's q-grams would be sure to remain."""
    return np.minimum(length * share, (length - Q + 1) * 0.75 / Q).astype(np.int64)


def _grams(raw: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one number."""
    return np.ndarray((max(len(raw) - Q + 1, 0),), "<u8", raw.tobytes(), strides=(1,))


def _slot(grams: np.ndarray) -> np.ndarray:
    return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(42)


class Passages:
    """Index of the q-grams of some passages."""

    def __init__(self, texts: pa.Array, share: float):
        _, self.raw, self.starts = text.utf8(texts, PLAIN)
        self.lengths = np.diff(self.starts)
        self.budget = edit_budget(self.lengths, share)
        self.least = self.lengths - Q + 1 - self.budget * Q
        grams = _grams(self.raw)
        passage = np.repeat(np.arange(len(texts)), self.lengths)[: len(grams)]
        place = np.arange(len(grams)) - self.starts[passage]
        whole = place <= self.lengths[passage] - Q
        order = np.argsort(grams[whole], kind="stable")
        self.grams, self.passage, self.place = grams[whole][order], passage[whole][order], place[whole][order]
        # equal q-grams are in the order of their passages, so each has its place in one order of both
        number = np.cumsum(np.r_[False, self.grams[1:] != self.grams[:-1]])[: len(self.grams)]
        self.first_key = number * len(texts)
        self.keys = self.first_key + self.passage
        self.may_have = np.zeros(1 << 22, bool)
        self.may_have[_slot(self.grams)] = True
        self.band = self.budget + 1

    def find(self, raw: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """(text, passage, start, end, edits) of the best alignment in each band; places count from the text's start."""
        grams = _grams(raw)
        at = np.flatnonzero(self.may_have[_slot(grams)])
        low, high = (np.searchsorted(self.grams, grams[at], side=side) for side in ("left", "right"))
        at, low, high = (x[high > low] for x in (at, low, high))
        # how many places each passage shares with the texts
        shared = np.cumsum(np.bincount(low, minlength=len(self.grams) + 1) - np.bincount(high, minlength=len(self.grams) + 1))[:-1]
        group = np.cumsum(np.bincount(self.passage, shared, minlength=len(self.lengths))) // MAX_HITS
        cuts = np.r_[0, np.flatnonzero(np.diff(group)) + 1, len(self.lengths)]
        for first, last in zip(cuts[:-1], cuts[1:], strict=True):
            own = (low, high) if len(cuts) == 2 else (np.searchsorted(self.keys, self.first_key[low] + end) for end in (first, last))
            yield from self._find(raw, starts, at, *own)

    def _find(self, raw: np.ndarray, starts: np.ndarray, at: np.ndarray, low: np.ndarray, high: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """Matches from the places ``at`` of the texts, each with its run of equal q-grams in the index."""
        n = high - low
        hit = np.repeat(low - np.r_[0, np.cumsum(n)[:-1]], n) + np.arange(n.sum()) if len(n) else np.zeros(0, np.int64)
        at = np.repeat(at, n)
        passage, row = self.passage[hit], np.searchsorted(starts, at, side="right") - 1
        within = at + Q <= starts[row + 1]
        hit, at, passage, row = hit[within], at[within], passage[within], row[within]
        band = (at - starts[row] - self.place[hit] + self.lengths[passage]) // self.band[passage]
        pair, bands = row * len(self.lengths) + passage, int(band.max(initial=0)) + 2
        keys, n = np.unique(np.concatenate([pair * bands + band, pair * bands + band + 1]), return_counts=True)
        pair, band = keys // bands, keys % bands
        row, passage = pair // max(len(self.lengths), 1), pair % max(len(self.lengths), 1)
        enough = n >= self.least[passage]
        row, passage, band = row[enough], passage[enough], band[enough]
        first = starts[row] + (band - 1) * self.band[passage] - self.lengths[passage]
        scale = np.frexp(self.band[passage])[1]
        for alike in (scale == own for own in np.unique(scale)):  # so that short passages take no long one's time
            chosen = np.flatnonzero(alike)
            step = max(1, MAX_HITS // int(4 * self.band[passage[chosen]].max()))
            for part in (chosen[i : i + step] for i in range(0, len(chosen), step)):
                yield from self._align(raw, starts, row[part], passage[part], first[part])

    def _align(self, raw: np.ndarray, starts: np.ndarray, row: np.ndarray, passage: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """Align each passage to its text around two bands from diagonal ``first`` on."""
        band, longest = int(self.band[passage].max()), int(self.lengths[passage].max())
        width, first = 4 * band, first - band
        size = np.arange(width)
        now = np.broadcast_to(size.astype(np.int64), (len(passage), width)).copy()  # edits and, below, the diagonal of the start
        done = np.zeros(len(passage), np.int64)
        for i in range(longest):
            place = first[:, None] + i + size
            inside = (place >= starts[row][:, None]) & (place < starts[row + 1][:, None])
            letter = np.where(inside, raw[np.clip(place, 0, len(raw) - 1)], 0)
            own = self.raw[np.minimum(self.starts[passage] + i, len(self.raw) - 1)]
            kept = now + COST * (letter != own[:, None])
            kept[:, :-1] = np.minimum(kept[:, :-1], now[:, 1:] + COST)
            now = np.minimum.accumulate(kept - COST * size, axis=1) + COST * size
            ends = self.lengths[passage] == i + 1
            if ends.any():
                best = now[ends].argmin(axis=1)
                done[ends] = now[ends, best] * width + best
        edits, start, end = done // width // COST, done // width % COST, done % width
        for k in np.flatnonzero(edits <= self.budget[passage]):
            begin = int(first[k] + start[k] - starts[row[k]])
            stop = int(min(first[k] + end[k] + self.lengths[passage[k]], starts[row[k] + 1]) - starts[row[k]])
            yield int(row[k]), int(passage[k]), max(begin, 0), stop, int(edits[k])


def find_passages(documents: DataFrame, benchmark: DataFrame, edit_share: float = 0.1, block_chars: int = 4_000_000) -> DataFrame:
    """One row per document and passage in it: doc_id, item_id, ``start`` and ``end`` (characters) and ``edits`` of the best place."""
    kinds = [frame.schema[name].dataType.simpleString() for frame, name in ((documents, "doc_id"), (benchmark, "item_id"))]

    def matches(ids: pa.Array, texts: pa.Array) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            passages = Passages(texts, edit_share)
            for batch in text.slices(batches):
                _, raw, starts = text.utf8(batch.column("text"), PLAIN)
                best: dict[tuple[int, int], tuple[int, int, int]] = {}
                for row, passage, start, end, edits in passages.find(raw, starts):
                    best[row, passage] = min(best.get((row, passage), (edits, start, end)), (edits, start, end))
                letters = lambda row, place: int(np.count_nonzero((raw[starts[row] : starts[row] + place] & 0xC0) != 0x80))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(pa.array([row for row, _ in best], pa.int64())),
                        ids.take(pa.array([passage for _, passage in best], pa.int64())),
                        pa.array([letters(row, start) for (row, _), (_, start, _) in best.items()], pa.int64()),
                        pa.array([letters(row, end) for (row, _), (_, _, end) in best.items()], pa.int64()),
                        pa.array([edits for edits, _, _ in best.values()], pa.int32()),
                    ],
                    ["doc_id", "item_id", "start", "end", "edits"],
                )

        return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kinds[0]}, item_id {kinds[1]}, start long, end long, edits int")

    return reduce(DataFrame.unionAll, [matches(*block) for block in text.item_blocks(benchmark, block_chars, Q)])


def remove_leaks(documents: DataFrame, benchmark: DataFrame, edit_share: float = 0.1, block_chars: int = 4_000_000) -> DataFrame:
    """The documents without any passage of the benchmark, with all their columns."""

    def clean(passages: list[Passages], texts: pa.Array) -> Callable[[pa.Array], np.ndarray]:
        def chosen(batch: pa.Array) -> np.ndarray:
            if not passages:  # once in each task
                passages.append(Passages(texts, edit_share))
            _, raw, starts = text.utf8(batch, PLAIN)
            kept = np.ones(len(batch), bool)
            kept[[row for row, *_ in passages[0].find(raw, starts)]] = False
            return kept

        return chosen

    return reduce(lambda kept, block: text.keep_rows(kept, clean([], block[1])), text.item_blocks(benchmark, block_chars, MIN_BYTES), documents)
