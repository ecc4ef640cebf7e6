"""Byte-pair encoding of whole texts, and decoding, for byte-level vocabularies.

The encoding of a text has one last token for each prefix, whatever follows it.
It is the only token that ends the prefix and is compatible with the last token of
what comes before: merging the bytes of both never joins a pair across their border.
An Aho-Corasick automaton over the vocabulary lists the tokens that end at each place,
so one pass over a piece of text finds the last token of all its prefixes, in time
that grows with its length alone, and the way back over them gives the ids.

Texts are cut into units of white space and what follows it, no piece of the
vocabulary's split pattern crosses their borders, and each distinct unit of a batch is
encoded once. Special tokens in a text become their ids. Null and empty texts have no
ids. Ids are kept as little-endian unsigned 32-bit numbers in a row.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator
from typing import Any

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, types as T

from telemetry_spark.llm import text
from telemetry_spark.llm.word_tokens import byte_letters

# The pattern by which byte-level vocabularies split texts before they merge bytes.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
SLICE_BYTES = 8 << 20  # each distinct unit is encoded once in so much text
DECODED_BYTES = 1 << 20  # of ids at a time; a token may stand for many bytes
KEPT = 300_000  # distinct pieces, or pairs of tokens, remembered from earlier batches


class ByteDecoder:
    """Decodes as the byte-level tokenizer in the JSON text ``source`` does."""

    def __init__(self, source: str):
        parsed, letters = json.loads(source), byte_letters()
        raw = {number: bytes(letters[c] for c in token) for token, number in parsed["model"]["vocab"].items()}
        raw |= {token["id"]: token["content"].encode() for token in parsed["added_tokens"]}
        tokens = [raw.get(i, b"") for i in range(max(raw) + 1)]
        self.bytes, self.starts = np.frombuffer(b"".join(tokens), np.uint8), np.r_[0, np.cumsum([len(t) for t in tokens])]

    def decode(self, ids: np.ndarray, starts: np.ndarray) -> list[str]:
        """The texts of runs of ids; bytes that are not UTF-8 become replacement characters."""
        raw, ends = text.runs(self.bytes, self.starts, ids)
        cuts, data = ends[starts], raw.tobytes()
        return [data[a:b].decode("utf-8", "replace") for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


class ByteTokenizer:
    """Encodes as the byte-level tokenizer in the JSON text ``source`` does."""

    def __init__(self, source: str):
        parsed = json.loads(source)
        vocabulary, letters = parsed["model"]["vocab"], byte_letters()
        merges = [merge if isinstance(merge, list) else merge.split(" ") for merge in parsed["model"]["merges"]]
        self.ranks = {(vocabulary[a], vocabulary[b]): rank for rank, (a, b) in enumerate(merges)}
        self.parts = {vocabulary[a + b]: (rank, vocabulary[a], vocabulary[b]) for rank, (a, b) in enumerate(merges)}
        self.letters = {b: c for c, b in letters.items()}
        self.ending = ahocorasick.Automaton()
        for token, number in vocabulary.items():
            self.ending.add_word(token, (len(token), number))
        self.ending.make_automaton()
        self.special = {token["content"]: token["id"] for token in parsed["added_tokens"]}
        self.known: dict[int, bool] = {}
        self.pieces: dict[str, list[int]] = {}

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """What stands at the left (1) or right (2) edge of a token while its bytes merge, each with the rank that ends it."""
        out, until = [(token, math.inf)], 0.0
        while token in self.parts:
            until, token = self.parts[token][0], self.parts[token][side]
            out.append((token, until))
        return out[::-1]

    def compatible(self, first: int, second: int) -> bool:
        """Whether the bytes of both tokens, merged together, give these two tokens."""
        return self._stay_apart(self._edge(first, 2), self._edge(second, 1))

    def _stay_apart(self, left: list[tuple[int, float]], right: list[tuple[int, float]]) -> bool:
        i = j = 0
        while True:
            (a, a_until), (b, b_until) = left[i], right[j]
            across = self.ranks.get((a, b), math.inf)
            # of equal pairs the leftmost is merged first
            if across < a_until and across <= b_until and across < math.inf:
                return False
            if a_until == b_until == math.inf:
                return True
            if a_until <= b_until:
                i += 1
            else:
                j += 1

    def piece(self, letters: str) -> list[int]:
        """Ids of a piece that the split pattern leaves whole, given as the letters of its bytes."""
        sizes, tokens, known = [0] * (len(letters) + 1), [-1] * (len(letters) + 1), self.known
        for end, (size, token) in self.ending.iter(letters):
            end += 1
            if tokens[end] < 0:
                if end > size:
                    pair = tokens[end - size] << 32 | token
                    if pair not in known:
                        known[pair] = self.compatible(tokens[end - size], token)
                    if not known[pair]:
                        continue
                sizes[end], tokens[end] = size, token
        ids, at = [], len(letters)
        while at:
            ids.append(tokens[at])
            at -= sizes[at]
        return ids[::-1]

    def _unit(self, unit: str) -> list[int]:
        if unit in self.special:
            return [self.special[unit]]
        ids: list[int] = []
        for piece in PIECE.findall(unit):
            if piece not in self.pieces:
                self.pieces[piece] = self.piece("".join([self.letters[b] for b in piece.encode()]))
            ids += self.pieces[piece]
        return ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's ids start."""
        texts, raw, starts = text.utf8(texts)
        cuts = unit_starts(raw, starts)
        if self.special:
            cuts = self._around_special(texts, starts, cuts)
        units = pa.StringArray.from_buffers(len(cuts), pa.py_buffer(np.r_[cuts, len(raw)].astype(np.int32)), pa.py_buffer(raw))
        code, distinct = text.coded(units)
        for memory in (self.pieces, self.known):
            if len(memory) > KEPT:
                memory.clear()
        found = [self._unit(unit) for unit in distinct.to_pylist()]
        ids = np.fromiter((i for unit in found for i in unit), np.int64)
        ids, ends = text.runs(ids, np.r_[0, np.cumsum([len(unit) for unit in found])].astype(np.int64), code)
        return ids, ends[np.searchsorted(cuts, starts)]

    def _around_special(self, texts: pa.StringArray, starts: np.ndarray, cuts: np.ndarray) -> np.ndarray:
        """The cuts, with each special token in a text as a unit of its own."""
        pattern = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))).encode())
        for i in np.flatnonzero(pc.match_substring_regex(texts, pattern.pattern.decode()).to_numpy(zero_copy_only=False)):
            for found in pattern.finditer(texts[i].as_buffer()):
                a, b = starts[i] + found.start(), starts[i] + found.end()
                cuts = np.r_[cuts[cuts < a], a, b, cuts[cuts > b]] if b < starts[i + 1] else np.r_[cuts[cuts < a], a, cuts[cuts >= b]]
        return cuts


def unit_starts(raw: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where units start: each text that isn't empty, and white space after something else.

    After characters of three bytes from the blocks that hold further white space,
    no unit starts, nor after the white space of two bytes.
    """
    space = text.byte_map(spaces=text.ASCII_SPACE)[raw] == 32
    at = np.flatnonzero(space[1:] & ~space[:-1]) + 1
    second, third = raw[np.maximum(at - 2, 0)], raw[np.maximum(at - 3, 0)]
    wide = (raw[at - 1] >= 0x80) & ((second == 0xC2) | ((third >= 0xE1) & (third <= 0xE3)))
    first = np.zeros(len(raw) + 1, bool)
    first[at[~wide]] = first[starts[:-1]] = True
    return np.flatnonzero(first[:-1])


def _replace(frame: DataFrame, column: str, size: int, tokenizer: str, make: type, schema: str, run: Callable[[Any, pa.Array], list[pa.Array]]) -> DataFrame:
    """The frame with what ``run`` makes of ``column``, about ``size`` bytes at a time, in its place; ``tokenizer`` is a path on the driver."""
    with open(tokenizer, encoding="utf-8") as file:
        source = frame.sparkSession.sparkContext.broadcast({"json": file.read()})
    rest, made = frame.drop(column).schema, T.StructType.fromDDL(schema)

    def batches_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = text.once_per_worker(source, lambda given: make(given["json"]))
        for batch in text.slices(batches, column, size):
            kept = [batch.column(name) for name in rest.names]
            yield pa.RecordBatch.from_arrays([*kept, *run(own, batch.column(column))], [*rest.names, *made.names])

    return frame.mapInArrow(batches_of, T.StructType(rest.fields + made.fields))


def encode(documents: DataFrame, tokenizer: str) -> DataFrame:
    """One row per document: doc_id, ``n_tokens`` and its ``ids``."""

    def run(own: ByteTokenizer, texts: pa.Array) -> list[pa.Array]:
        ids, starts = own.encode(texts)
        packed = pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer((4 * starts).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))])
        return [pa.array(np.diff(starts), pa.int64()), packed]

    return _replace(documents.select("doc_id", "text"), "text", SLICE_BYTES, tokenizer, ByteTokenizer, "n_tokens long, ids binary", run)


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """The rows of ``encoded`` with the ``text`` of their ``ids`` in place of these."""

    def run(own: ByteDecoder, ids: pa.Array) -> list[pa.Array]:
        sizes = pc.fill_null(pc.binary_length(ids), 0).to_numpy(zero_copy_only=False)
        flat = np.frombuffer(b"".join(x for x in ids.to_pylist() if x), "<u4").astype(np.int64)
        return [pa.array(own.decode(flat, np.r_[0, np.cumsum(sizes // 4)]), pa.string())]

    return _replace(encoded, "ids", DECODED_BYTES, tokenizer, ByteDecoder, "text string", run)
