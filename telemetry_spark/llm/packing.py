"""Packing of documents into token sequences, related documents together.

Documents are related by BM25 weights of their tokens, with document frequencies
and the mean length of the whole corpus. All tokens that documents share have one
random order in which rare ones tend to come first, and a document's path is its
first tokens in this order. Two documents start with the same token as often as
their rare tokens agree (a weighted MinHash). Documents are dealt to shards of
about ``shard_chars`` characters by the start of their path: while the documents
with one start are too many, the next token deals them further. So the chance
that related documents meet depends on what they share, not on the number of
shards. Only documents with the same whole path, mostly copies, are dealt by a
hash of their id.

Each shard gets an inverted index over its tokens. A sequence starts with the
first unused document, the seed. The unused documents that score best for the
seed's rarest tokens follow until the window is full, then those that share its
next rarest tokens; when no document shares any, the next unused one follows. A document that doesn't fit is cut, and the
rest of it is the next seed. So all sequences of a shard but the last are full,
and the last is cut into pieces whose lengths are powers of two, which need no
padding.

A document is its token ids and one end token. Null and empty texts are just the
end token. Rows are told apart by doc_id and tokens, so repeated rows are packed
as often as they occur. Texts are encoded once; their ids are kept compressed in
the shared checkpoint folder for the passes that follow.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from telemetry_spark.llm import text
from telemetry_spark.llm.word_tokens import WordTokenizer

WINDOW = 4096
QUERY_TOKENS = 24
K1, B = 1.2, 0.75
PATH = 6
TASK_SHARDS = 8
MAX_STARTS = 1 << 20
ENCODED_BYTES = 16 << 20  # each distinct word is encoded once in so much text
MIX = np.uint64(0x9E3779B97F4A7C15)

PIECE = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def _keys(documents: list[np.ndarray], width: int) -> np.ndarray:
    """``ids + i * width`` of the ids of each document i in a row, in the smallest type that holds them."""
    row = np.arange(len(documents), dtype=np.uint32 if len(documents) * width < 1 << 32 else np.int64)
    return np.concatenate(documents).astype(row.dtype) + np.repeat(row * width, [len(ids) for ids in documents])


def _counts(documents: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, token and count of each distinct token of each document, in this order."""
    width = int(max((ids.max() for ids in documents if len(ids)), default=0)) + 1
    keys, counts = np.unique(_keys(documents, width), return_counts=True)
    keys = keys.astype(np.int64)
    return keys // width, keys % width, counts


@dataclass
class Corpus:
    """What the weight of a token depends on besides its own document, and the place of each token in the order of paths (0: in no path)."""

    rarity: np.ndarray
    mean_length: float
    order: np.ndarray

    @classmethod
    def of(cls, frequency: np.ndarray, size: int, tokens: int) -> Corpus:
        """From the number of documents with each token, of all documents and of all their tokens."""
        rarity = np.log1p((size - frequency + 0.5) / (frequency + 0.5))
        drawn = np.random.default_rng(0).exponential(size=len(rarity)) / rarity**2
        order, shared = np.zeros(len(rarity), np.uint32), np.flatnonzero(frequency > 1)
        order[shared[np.argsort(drawn[shared])]] = np.arange(1, len(shared) + 1)
        return cls(rarity, tokens / max(size, 1), order)

    def weights(self, row: np.ndarray, token: np.ndarray, counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return self.rarity[token] * counts * (K1 + 1) / (counts + K1 * (1 - B + B * lengths[row] / self.mean_length))

    def paths(self, documents: list[np.ndarray]) -> np.ndarray:
        """A hash of each start of each document's path, from no token to ``PATH`` tokens."""
        width = len(self.order) + 1
        keys = np.sort(_keys([self.order[ids] for ids in documents], width))
        keys = keys[np.append(True, keys[1:] != keys[:-1])].astype(np.int64)
        keys = keys[keys % width > 0]
        row, token = keys // width, np.append(keys % width, 0)
        starts = np.searchsorted(row, np.arange(len(documents) + 1))
        hashes = np.zeros((len(documents), PATH + 1), np.uint64)
        for step in range(PATH):
            place = starts[:-1] + step
            own = np.where(place < starts[1:], token[np.minimum(place, len(row))], 0).astype(np.uint64)
            mixed = (hashes[:, step] + own + np.uint64(1)) * MIX
            hashes[:, step + 1] = mixed ^ (mixed >> np.uint64(32))
        return hashes.view(np.int64)


class Shards:
    """Numbers of the shards of every start of a path that has more than its share of characters."""

    def __init__(self, crowded: pd.DataFrame, shard_chars: int):
        """``crowded`` has the hash of each such start, that of the start before it, and its characters."""
        left = crowded.chars - crowded.start.map(crowded[crowded.start != crowded.before].groupby("before").chars.sum()).fillna(0)
        order = np.argsort(crowded.start.to_numpy())
        self.starts = crowded.start.to_numpy()[order]
        self.parts = 1 + (left.to_numpy()[order] // shard_chars).astype(np.int64)
        self.first = np.cumsum(self.parts) - self.parts

    def of(self, paths: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Shard of each document by its path, and by the hash of its id where the whole path is crowded."""
        depth = np.isin(paths, self.starts).cumprod(axis=1).sum(axis=1)
        each = np.arange(len(paths))
        place = np.searchsorted(self.starts, paths[each, depth - 1])
        further = np.column_stack([paths, ids])[each, depth].view(np.uint64) * MIX >> np.uint64(20)
        return self.first[place] + (further % self.parts[place].astype(np.uint64)).astype(np.int64)


class Index:
    """BM25 index of the documents of one shard: postings by token, sorted by token."""

    def __init__(self, documents: list[np.ndarray], corpus: Corpus | None = None):
        size = len(documents)
        lengths = np.array([len(ids) for ids in documents])
        row, token, counts = _counts(documents)
        frequency = np.bincount(token)
        corpus = corpus or Corpus.of(frequency, size, lengths.sum())
        self.rarity = corpus.rarity
        weight = corpus.weights(row, token, counts, lengths)
        order = np.argsort(token, kind="stable")
        self.row, self.weight, self.starts = row[order], weight[order], np.r_[0, np.cumsum(frequency)]
        self.cuts, self.token, self.size = np.searchsorted(row, np.arange(size + 1)), token, size

    def neighbours(self, seed: int) -> Iterator[int]:
        """All documents that share a token with the seed: the best first by its rarest tokens, then by the next rarest ones, and so on."""
        own = self.token[self.cuts[seed] : self.cuts[seed + 1]]
        own = own[self.starts[own + 1] - self.starts[own] > 1]
        own = own[np.argsort(-self.rarity[own], kind="stable")]
        new = np.arange(self.size) != seed
        for first in range(0, len(own), QUERY_TOKENS):
            spans = [slice(self.starts[t], self.starts[t + 1]) for t in own[first : first + QUERY_TOKENS]]
            scores = np.bincount(np.concatenate([self.row[s] for s in spans]), np.concatenate([self.weight[s] for s in spans]), minlength=self.size)
            found = np.flatnonzero(new & (scores > 0))
            yield from found[np.argsort(-scores[found], kind="stable")].tolist()
            new[found] = False
            if not new.any():
                return


def arrange(documents: list[np.ndarray], window: int = WINDOW, corpus: Corpus | None = None) -> Iterator[tuple[int, int, int, int, int]]:
    """Pieces of the documents (none is empty) as (document, start, length, sequence, offset); without ``corpus``, they are all of it."""
    index, used = Index(documents, corpus), np.zeros(len(documents), bool)
    left = sum(map(len, documents))
    ahead = sequence = filled = room = 0
    related: Iterator[int] = iter(())
    while left:
        current = next((i for i in related if not used[i]), None)
        if current is None:
            while used[ahead]:
                ahead += 1
            current = ahead
        used[current] = True
        start, size = 0, len(documents[current])
        while start < size:
            if not filled:
                room = window if left >= window else 1 << (left.bit_length() - 1)
            taken = min(size - start, room - filled)
            yield current, start, taken, sequence, filled
            start, filled, left = start + taken, filled + taken, left - taken
            if filled == taken and start == size:  # what opens a sequence is its seed
                related = index.neighbours(current)
            if filled == room:
                sequence, filled = sequence + 1, 0


def _unpacked(ids: pa.Array, sizes: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(pa.decompress(x.as_buffer(), 4 * n, "zstd"), "<u4") for x, n in zip(ids, sizes.to_pylist(), strict=True)]


def _encoded(documents: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Compressed ids of each document, with their number, the document's characters and a hash of its id."""
    with open(tokenizer, encoding="utf-8") as file:
        source = documents.sparkSession.sparkContext.broadcast({"json": file.read()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = text.once_per_worker(source, lambda given: WordTokenizer(given["json"]))
        for batch in text.slices(batches, size=ENCODED_BYTES):
            ids, starts = words.encode(batch.column("text"))
            ids, starts = np.insert(ids, starts[1:], end_id).astype("<u4"), starts + np.arange(len(starts))
            packed = [pa.compress(ids[a:b].tobytes(), "zstd", asbytes=True) for a, b in zip(starts[:-1], starts[1:], strict=True)]
            chars = pc.add(pc.fill_null(pc.utf8_length(batch.column("text")), 0), 20)
            columns = [batch.column("doc_id"), batch.column("mix"), chars.cast(pa.int64()), pa.array(np.diff(starts), pa.int64()), pa.array(packed, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "mix", "chars", "tokens", "ids"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    rows = documents.select("doc_id", "text", F.xxhash64("doc_id", F.length("text")).alias("mix"))
    return rows.mapInArrow(run, f"doc_id {kind}, mix long, chars long, tokens long, ids binary").checkpoint()


def _corpus(encoded: DataFrame) -> Corpus:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in text.slices(batches, "ids"):
            own = np.bincount(_counts(_unpacked(batch.column("ids"), batch.column("tokens")))[1], minlength=len(total))
            own[: len(total)] += total
            total = own
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["token", "documents"])

    counted = encoded.select("ids", "tokens").mapInArrow(run, "token long, documents long").groupBy("token").agg(F.sum("documents").alias("documents")).toPandas()
    size, tokens = encoded.agg(F.count("*"), F.sum("tokens")).first()
    return Corpus.of(np.bincount(counted.token, counted.documents), size, tokens or 0)


def _dealt(encoded: DataFrame, corpus: Corpus, shard_chars: int) -> DataFrame:
    """The encoded documents with their ``shard``."""

    def starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text.slices(batches, "ids"):
            paths = corpus.paths(_unpacked(batch.column("ids"), batch.column("tokens")))
            before = np.column_stack([paths[:, 0], paths[:, :-1]])
            chars = np.repeat(batch.column("chars").to_numpy(), PATH + 1)
            yield pa.RecordBatch.from_arrays([pa.array(paths.ravel()), pa.array(before.ravel()), pa.array(chars)], ["start", "before", "chars"])

    sizes = encoded.select("ids", "tokens", "chars").mapInArrow(starts, "start long, before long, chars long").groupBy("start", "before").agg(F.sum("chars").alias("chars"))
    # A start with a quarter of a shard gets its own, so that what the others share stays even; the empty start is always there.
    # Starts of one length share the corpus, so at most MAX_STARTS of them are collected for each length, whatever its size.
    total = encoded.agg(F.sum("chars")).first()[0] or 0
    own = max(shard_chars // 4, total // MAX_STARTS)
    shards = Shards(sizes.where((F.col("chars") > own) | (F.col("start") == 0)).toPandas(), shard_chars)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text.slices(batches, "ids"):
            paths = corpus.paths(_unpacked(batch.column("ids"), batch.column("tokens")))
            shard = shards.of(paths, batch.column("mix").to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(shard), *(batch.column(name) for name in ("doc_id", "tokens", "ids"))], ["shard", "doc_id", "tokens", "ids"])

    dealt = encoded.mapInArrow(deal, f"shard long, doc_id {encoded.schema['doc_id'].dataType.simpleString()}, tokens long, ids binary")
    count = int(shards.parts.sum())
    return dealt.repartition(max(1, min(count, 64), count // TASK_SHARDS), "shard")  # so that a task's share stays the same at any size


def pack(documents: DataFrame, tokenizer: str, end_id: int = 2, shard_chars: int = 4_000_000) -> DataFrame:
    """One row per piece of a document.

    ``tokenizer`` is the path of a JSON vocabulary on the driver. ``start`` and
    ``length`` say which of the document's ids the piece has, ``sequence_id``
    and ``offset`` where it lies, and ``ids_crc32`` is the CRC-32 of the ids as
    little-endian unsigned 32-bit numbers.
    """
    encoded = _encoded(documents, tokenizer, end_id)
    corpus = _corpus(encoded)

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "ids"], ignore_index=True)
        texts = _unpacked(pa.array(rows.ids, pa.binary()), pa.array(rows.tokens))
        found = np.array(list(arrange(texts, corpus=corpus)), np.int64).reshape(-1, 5)
        document, start, length = found[:, 0], found[:, 1], found[:, 2]
        return pd.DataFrame(
            {
                "doc_id": rows.doc_id.iloc[document].array, "start": start, "length": length,
                "ids_crc32": [zlib.crc32(texts[i][a : a + n].tobytes()) for i, a, n in zip(document, start, length, strict=True)],
                "doc_tokens": [len(texts[i]) for i in document],
                "sequence_id": found[:, 3] + (int(key[0]) << 32), "offset": found[:, 4],
            }
        )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return _dealt(encoded, corpus, shard_chars).groupBy("shard").applyInPandas(run, f"doc_id {kind}, {PIECE}")
