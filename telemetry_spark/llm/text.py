"""Vectorised text helpers for Arrow batches inside tasks.

A null text counts as the empty text. All helpers take whole texts; batches are
only cut between texts, so that temporary arrays stay bounded however many rows
Spark puts in a batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, functions as F

ASCII_SPACE = b"\t\n\x0b\x0c\r "
SLICE_BYTES = 4 << 20


def byte_map(lower: bool = False, spaces: bytes = b"") -> np.ndarray:
    """A table that maps each byte to itself, A-Z to a-z if asked, and ``spaces`` to a blank."""
    table = np.arange(256, dtype=np.uint8)
    if lower:
        table[65:91] += 32
    table[np.frombuffer(spaces, np.uint8)] = 32
    return table


#: Lower-cases A-Z and blanks every ASCII character that is not a letter.
LETTERS_ONLY = byte_map(lower=True, spaces=bytes(b for b in range(128) if not chr(b).isalpha()))


def slices(batches: Iterator[pa.RecordBatch], column: str | int = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each has about ``size`` bytes of text, one row at least."""
    for batch in batches:
        texts = batch.column(column)
        ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < len(batch):
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + size, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def utf8(texts: pa.Array, table: np.ndarray | None = None) -> tuple[pa.StringArray, np.ndarray, np.ndarray]:
    """The texts with their bytes mapped by ``table``, those bytes in a row, and each text's start in them."""
    texts = pc.fill_null(texts, "")
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int32)
    raw = np.frombuffer(data, np.uint8)[starts[0] : starts[-1]] if data else np.zeros(0, np.uint8)
    if table is not None:
        raw = table[raw]
    starts = starts - starts[0]
    return pa.StringArray.from_buffers(len(texts), pa.py_buffer(starts), pa.py_buffer(raw)), raw, starts.astype(np.int64)


def words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words between ASCII white space of all texts, and the number of each word's text."""
    found = pc.ascii_split_whitespace(texts)
    flat = found.flatten()
    row = np.repeat(np.arange(len(texts)), found.value_lengths().to_numpy(zero_copy_only=False))
    full = pc.greater(pc.binary_length(flat), 0)
    return flat.filter(full), row[full.to_numpy(zero_copy_only=False)]


def sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of each run of ``values`` between successive ``starts`` (empty runs: 0)."""
    out = np.zeros((len(starts) - 1, *values.shape[1:]), np.float64 if values.dtype.kind == "f" else np.int64)
    full = starts[1:] > starts[:-1]
    if full.any():
        out[full] = np.add.reduceat(values, starts[:-1][full], axis=0, dtype=out.dtype)
    return out


def runs(values: np.ndarray, starts: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chosen runs of ``values`` (run i from ``starts[i]`` to ``starts[i + 1]``) in a row, and where each starts."""
    sizes = np.diff(starts)[chosen]
    ends = np.r_[0, np.cumsum(sizes)]
    return values[np.repeat(starts[:-1][chosen] - ends[:-1], sizes) + np.arange(ends[-1])], ends


def coded(values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """A number for each value, and the distinct values by number."""
    encoded = values.dictionary_encode()
    return encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64), encoded.dictionary


def ranks(keys: np.ndarray) -> np.ndarray:
    """Small equal numbers for equal keys."""
    return pd.factorize(keys)[0].astype(np.int64)


def smallest_run(texts: pa.Array, size: int = 3) -> np.ndarray:
    """Smallest hash of each text's runs of ``size`` words: mostly equal for near copies, rarely for other texts."""
    word, row = words(utf8(texts, LETTERS_ONLY)[0])
    code, distinct = coded(word)
    hashes = pd.util.hash_array(distinct.to_numpy(zero_copy_only=False), categorize=False)[code] if len(distinct) else np.zeros(0, np.uint64)
    mixed = hashes.copy()
    for step in range(1, size):
        mixed[:-step] = mixed[:-step] * np.uint64(0x9E3779B97F4A7C15) + hashes[step:] if len(hashes) > step else mixed[:-step]
    starts = np.searchsorted(row, np.arange(len(texts) + 1))
    out, full = np.zeros(len(texts), np.uint64), starts[1:] > starts[:-1]
    for i in np.flatnonzero(full):
        out[i] = mixed[starts[i] : max(starts[i] + 1, starts[i + 1] - size + 1)].min()
    return out.view(np.int64)


def keep_rows(documents: DataFrame, chosen: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """The rows whose ``text`` is chosen, with all their columns; rows stay where they are."""
    place = documents.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, place):
            yield batch.filter(pa.array(chosen(batch.column(place)), pa.bool_()))

    return documents.mapInArrow(run, documents.schema)


def item_blocks(items: DataFrame, block_chars: int, least: int = 1) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Ids and texts of the items of ``least`` bytes or more, in blocks of about ``block_chars`` characters."""
    items = items.where(F.octet_length("text") >= least).select("item_id", "text")
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        yield tuple(part.column(name).combine_chunks() for name in ("item_id", "text"))


def once_per_worker(shared: Broadcast, make: Callable[[Any], Any]) -> Any:
    """What ``make`` makes of the broadcast dictionary, kept in it for later tasks of the same Python worker."""
    if "made" not in shared.value:
        shared.value["made"] = make(shared.value)
    return shared.value["made"]
