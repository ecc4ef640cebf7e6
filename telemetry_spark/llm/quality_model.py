"""Text quality by a small convolutional network over bytes.

A text is cut into overlapping chunks that cover all of it. Learned filters run
over the bytes of each chunk; the strongest response of each filter in a chunk
is kept (max-pooling), and the mean and the maximum of these over all chunks
go through one logistic unit, which gives the text's probability of being good.

The network is trained on all chunks of a sample of labelled rows, which is bounded by
their number (``sample_rows``) and by their bytes together (``sample_bytes``). Blanks
between the texts of a batch keep their scores apart. Null and empty texts are scored
as one blank chunk; repeated rows are scored alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from telemetry_spark.llm import text

WIDTH = 5
FILTERS = 12
CHUNK = 128
STEP = 120
GOOD_AT = 0.3


@dataclass(frozen=True)
class ByteNetwork:
    filters: np.ndarray  # (WIDTH, 256, FILTERS): what each byte adds at each place of a filter
    bias: np.ndarray
    weights: np.ndarray  # of the mean and the maximum over chunks
    offset: float

    def probability(self, pooled: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(pooled @ self.weights + self.offset, -30, 30)))


def byte_pairs(filters: np.ndarray) -> list[np.ndarray]:
    """What two bytes in a row add, by ``first + 256 * second``: half as many lookups as byte by byte."""
    tables = [(filters[i][None, :, :] + filters[i + 1][:, None, :]).reshape(65536, -1) for i in range(0, WIDTH - 1, 2)]
    return tables + [filters[WIDTH - 1]] * (WIDTH % 2)


def _responses(tables: list[np.ndarray], raw: np.ndarray) -> np.ndarray:
    """Filter responses at each byte that has ``WIDTH`` bytes from it on."""
    size = len(raw) - WIDTH + 1
    two = raw[:-1].astype(np.int32) + 256 * raw[1:].astype(np.int32)
    out = tables[0].take(two[:size], axis=0)
    for i, table in enumerate(tables[1:], start=1):
        out += table.take((two if len(table) == 65536 else raw)[2 * i : 2 * i + size], axis=0)
    return out


def _pool(network: ByteNetwork, tables: list[np.ndarray], raw: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Mean and maximum over the chunks of each text, of each filter's largest response in a chunk."""
    lengths = np.diff(starts)
    # the last filters of a text reach into the blanks after it, not into the next text
    padded = np.maximum(-(-lengths // STEP), 1) * STEP + CHUNK - STEP + 8
    begins = np.r_[0, np.cumsum(padded)]
    data = np.full(begins[-1] + WIDTH, 32, np.uint8)
    data[np.arange(len(raw)) + np.repeat(begins[:-1] - starts[:-1], lengths)] = raw
    best = np.concatenate([_blocks(tables, data[at : at + (1 << 19) + WIDTH - 1]) for at in range(0, begins[-1], 1 << 19)])
    chunks = padded // STEP
    first = np.repeat(begins[:-1], chunks) + STEP * (np.arange(chunks.sum()) - np.repeat(np.r_[0, np.cumsum(chunks)[:-1]], chunks))
    # a chunk is CHUNK // 8 blocks of 8 bytes, and all chunks start at such a block
    blocks = best[first[:, None] // 8 + np.arange(CHUNK // 8)[None, :]].max(axis=1)
    active = np.maximum(blocks + network.bias, 0)
    cuts = np.r_[0, np.cumsum(chunks)[:-1]]
    return np.c_[np.add.reduceat(active, cuts, axis=0) / chunks[:, None], np.maximum.reduceat(active, cuts, axis=0)]


def _blocks(tables: list[np.ndarray], raw: np.ndarray) -> np.ndarray:
    """Largest responses in each block of 8 bytes."""
    found = _responses(tables, raw)
    found = found[: len(found) // 8 * 8]
    return found.reshape(-1, 8, found.shape[1]).max(axis=1)


def _peaks(filters: np.ndarray, raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where in each chunk each filter responds most, and this response."""
    size = CHUNK - WIDTH + 1
    seen = filters[0][raw[:, :size]]
    for i in range(1, WIDTH):
        seen += filters[i][raw[:, i : i + size]]
    at = seen.argmax(axis=1)
    return at, np.take_along_axis(seen, at[:, None, :], axis=1)[:, 0]


def train(chunks: np.ndarray, starts: np.ndarray, label: np.ndarray, epochs: int = 12, seed: int = 7) -> ByteNetwork:
    """Fit on texts given as rows of ``chunks`` (bytes), text i from ``starts[i]`` on; Adam on batches of 64 texts."""
    rng = np.random.default_rng(seed)
    params = {
        "filters": rng.normal(0, 0.15, (WIDTH, 256, FILTERS)).astype(np.float32), "bias": np.zeros(FILTERS, np.float32),
        "weights": rng.normal(0, 0.1, 2 * FILTERS).astype(np.float32), "offset": np.zeros(1, np.float32),
    }
    first, second = ({k: np.zeros_like(v) for k, v in params.items()} for _ in range(2))
    stops, step = np.r_[starts[1:], len(chunks)], 0
    for epoch in range(epochs):
        order = rng.permutation(len(label))
        for batch in np.array_split(order, max(1, len(order) // 64)):
            step += 1
            rows = np.concatenate([np.arange(starts[i], stops[i]) for i in batch])
            count = stops[batch] - starts[batch]
            cuts, text_of = np.r_[0, np.cumsum(count)[:-1]], np.repeat(np.arange(len(batch)), count)
            raw = chunks[rows]
            peaks = [_peaks(params["filters"], raw[i : i + 2048]) for i in range(0, len(raw), 2048)]
            at, best = (np.concatenate(part) for part in zip(*peaks, strict=True))
            active = np.maximum(best + params["bias"], 0)
            top = np.maximum.reduceat(active, cuts, axis=0)
            pooled = np.c_[np.add.reduceat(active, cuts, axis=0) / count[:, None], top]
            p = 1 / (1 + np.exp(-np.clip(pooled @ params["weights"] + params["offset"], -30, 30)))
            error = (p - label[batch]) / len(batch)
            down = error[:, None] * params["weights"][None, :]
            is_top = active == top[text_of]
            ties = np.add.reduceat(is_top, cuts, axis=0, dtype=np.float32)
            back = (down[:, :FILTERS] / count[:, None])[text_of] + is_top * (down[:, FILTERS:] / ties)[text_of]
            back = np.where(active > 0, back, 0).astype(np.float32)
            change = {"bias": back.sum(axis=0), "weights": pooled.T @ error, "offset": error.sum(keepdims=True), "filters": np.zeros_like(params["filters"])}
            for i in range(WIDTH):
                byte = np.take_along_axis(raw, at + i, axis=1)
                key = byte.astype(np.int64) * FILTERS + np.arange(FILTERS)
                change["filters"][i] = np.bincount(key.ravel(), back.ravel(), minlength=256 * FILTERS).reshape(256, FILTERS)
            for k, g in change.items():
                g = g + 1e-5 * params[k]
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g * g
                pace = 0.02 * (1 - epoch / epochs)
                params[k] = (params[k] - pace * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-7)).astype(np.float32)
    return ByteNetwork(params["filters"], params["bias"], params["weights"], float(params["offset"][0]))


def fit(documents: DataFrame, labels: DataFrame, usable: Column | None = None, sample_rows: int = 4_000, sample_bytes: int = 16 << 20) -> ByteNetwork:
    """Train on at most ``sample_rows`` rows with a ``quality`` of 0 or 1, in the order of a hash of the id, up to ``sample_bytes`` of text.

    ``usable`` restricts the labelled rows (a condition on doc_id). Where no
    rows are labelled, the network scores every text 0.5.
    """
    rows = labels.where("quality is not null and doc_id is not null").where(F.lit(True) if usable is None else usable)
    rows = rows.select("doc_id", F.col("quality").cast("int").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample_rows)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text.slices(batches):
            _, raw, starts = text.utf8(batch.column("text"))
            data = []
            for a, b in zip(starts[:-1], starts[1:], strict=True):
                data.append(b"".join(raw[a + i : min(b, a + i + CHUNK)].tobytes().ljust(CHUNK) for i in range(0, max(b - a, 1), STEP)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("quality"), pa.array(data)], ["doc_id", "quality", "data"])

    found = documents.select("doc_id", "text").join(rows, "doc_id").checkpoint()
    before = F.sum("size").over(Window.orderBy(F.xxhash64("doc_id"), "doc_id"))  # over the sampled rows only
    sizes = found.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).alias("size"))
    found = found.join(sizes.select("doc_id", before.alias("sum")).where(F.col("sum") <= sample_bytes).select("doc_id").distinct(), "doc_id", "left_semi")
    kind = found.schema["doc_id"].dataType.simpleString()
    sample = found.mapInArrow(cut, f"doc_id {kind}, quality int, data binary").toPandas().sort_values(["doc_id", "quality", "data"])
    if not len(sample):
        return ByteNetwork(np.zeros((WIDTH, 256, FILTERS), np.float32), np.zeros(FILTERS), np.zeros(2 * FILTERS), 0.0)
    sizes = sample.data.map(len).to_numpy() // CHUNK
    chunks = np.frombuffer(b"".join(sample.data), np.uint8).reshape(-1, CHUNK)
    return train(chunks, np.r_[0, np.cumsum(sizes)[:-1]], (sample.quality.to_numpy() > 0).astype(np.float32))


def probabilities(texts: pa.Array, network: ByteNetwork, tables: list[np.ndarray]) -> np.ndarray:
    """Probability of each text to be good; ``tables`` are the network's byte pairs."""
    _, raw, starts = text.utf8(texts)
    return network.probability(_pool(network, tables, raw, starts)).astype(np.float64) if len(texts) else np.zeros(0)


def score(documents: DataFrame, network: ByteNetwork, good_at: float = GOOD_AT) -> DataFrame:
    """One row per document: doc_id, ``score`` (0 to 1, higher is better) and ``good`` (score >= ``good_at``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = byte_pairs(network.filters)
        for batch in text.slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(probabilities(batch.column("text"), network, tables))], ["doc_id", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    scored = documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")
    return scored.withColumn("good", F.col("score") >= good_at)


def remove_bad(documents: DataFrame, network: ByteNetwork, good_at: float = GOOD_AT) -> DataFrame:
    """The documents with a score of ``good_at`` or more, with all their columns."""
    tables: list[np.ndarray] = []

    def good(texts: pa.Array) -> np.ndarray:
        if not tables:  # once in each task
            tables.extend(byte_pairs(network.filters))
        return probabilities(texts, network, tables) >= good_at

    return text.keep_rows(documents, good)
