"""Token counts of the sections of texts, from one encoding of each whole text.

A text's sections are its lines. Tokens are spans of the text; each is counted
in the section that holds it. A token that crosses a border (blank lines are
often one token) goes to one section by ``rule``: ``"first"``, that of its first
byte, or ``"most"``, the one with most of its bytes and the first of equal ones.
So the counts of a text's sections add up to the tokens of the whole text, which
separate encodings of the sections would not.

Null and empty texts have one empty section without tokens. Strings that look
like special tokens are ordinary text.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from telemetry_spark.llm import text

#: The split pattern that belongs to the byte-level vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def allocate(ends: np.ndarray, borders: np.ndarray, rule: str) -> np.ndarray:
    """The section of each token. Token i ends before ``ends[i]``, section j begins at ``borders[j]`` (the first at 0)."""
    begins = np.r_[0, ends[:-1]]
    first = np.searchsorted(borders, begins, side="right") - 1
    if rule == "first":
        return first
    last = np.searchsorted(borders, ends - 1, side="right") - 1
    for i in np.flatnonzero(last > first):
        cuts = np.r_[begins[i], borders[first[i] + 1 : last[i] + 1], ends[i]]
        first[i] += np.argmax(np.diff(cuts))
    return first


def count_tokens(documents: DataFrame, ranks: str, rule: str = "first") -> DataFrame:
    """One row per section: doc_id, ``section`` (from 0), ``start`` and ``end`` (characters, with the line end) and ``tokens``.

    ``ranks`` is the path of a vocabulary on the driver: lines of a token in
    base 64 and its rank.
    """
    if rule not in ("first", "most"):
        raise ValueError(f"unknown rule {rule!r}")
    with open(ranks, "rb") as file:
        found = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    vocabulary = documents.sparkSession.sparkContext.broadcast({"ranks": found})
    sizes = np.zeros(max(found.values()) + 1, np.int64)
    sizes[list(found.values())] = [len(token) for token in found]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = text.once_per_worker(vocabulary, lambda given: tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=given["ranks"], special_tokens={}))
        for batch in text.slices(batches):
            texts, raw, starts = text.utf8(batch.column("text"))
            letters = np.r_[0, np.cumsum((raw & 0xC0) != 0x80)]
            rows = []
            for i, value in enumerate(texts.to_pylist()):
                own = raw[starts[i] : starts[i + 1]]
                borders = np.r_[0, np.flatnonzero(own[:-1] == 10) + 1]
                ends = np.cumsum(sizes[encoding.encode_ordinary(value)])
                tokens = np.bincount(allocate(ends, borders, rule), minlength=len(borders)) if len(ends) else np.zeros(1, np.int64)
                places = letters[starts[i] + np.r_[borders, len(own)]] - letters[starts[i]]
                rows.append(np.stack([np.full(len(borders), i), np.arange(len(borders)), places[:-1], places[1:], tokens]))
            found = np.concatenate(rows, axis=1) if rows else np.zeros((5, 0), np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(found[0])), *map(pa.array, found[1:])], ["doc_id", "section", "start", "end", "tokens"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, section long, start long, end long, tokens long")
