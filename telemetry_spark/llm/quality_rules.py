"""Quality rules: base counts of a text, and its divergence from what is usual in its language.

The reference of a language holds the shares of ``CLASSES`` classes of bytes and
of the language's common words, over all its texts. A text is compared with the
nearest reference by the Jensen-Shannon distance (0: equal, 1: nothing in
common), for the characters if it has at least ``MIN_BYTES`` bytes and for the
words if it has at least ``MIN_WORDS`` words; a shorter text passes that check,
since its shares say little.

A null text counts as empty: all counts are 0 and it fails the base rules.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from telemetry_spark.llm import text

MIN_BYTES, MIN_WORDS = 200, 60
MAX_CHARS_DISTANCE, MAX_WORDS_DISTANCE = 0.3, 0.48
WINDOW = 8
#: A common word has this share of its language's words at least.
COMMON = 0.004

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
CLASSES = 7


def _classes() -> np.ndarray:
    """Classes of bytes: lower case, upper case, digits, white space, sentence marks, other symbols, beyond ASCII."""
    table = np.full(256, 5, np.uint8)
    for k, members in enumerate((range(97, 123), range(65, 91), range(48, 58), text.ASCII_SPACE, b".,;:!?'\"()-")):
        table[list(members)] = k
    table[128:] = 6
    return table


BYTE_CLASS = _classes()


@dataclass(frozen=True)
class References:
    classes: np.ndarray  # (languages, CLASSES): shares
    vocabulary: list[str]
    words: np.ndarray  # (languages, common words and the rest): shares


def _class_counts(raw: np.ndarray, starts: np.ndarray) -> np.ndarray:
    classes = BYTE_CLASS[raw]
    return np.stack([text.sums(classes == k, starts) for k in range(CLASSES)], axis=1)


def _plain(distinct: pa.Array) -> pa.Array:
    """Words as they are counted: lower case, without marks around them."""
    return pc.utf8_trim(pc.utf8_lower(distinct), ".,;:!?'\"()-")


def _word_counts(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Language, word and count of each distinct word of each language of a batch, and the words by number."""
    word, row = text.words(text.utf8(batch.column("text"))[0])
    code, distinct = text.coded(word)
    number, names = text.coded(_plain(distinct))
    pairs, n = np.unique(text.coded(batch.column("lang"))[0][row] * (len(names) + 1) + number[code], return_counts=True)
    return pairs // (len(names) + 1), pairs % (len(names) + 1), n, names


def _candidates(documents: DataFrame) -> pa.Array:
    """All words that can be common: what is common in a language is common in at least one of the batches that make it up."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text.slices(batches):
            of, word, n, names = _word_counts(batch)
            usual = n >= np.bincount(of, n)[of] * COMMON if len(n) else np.zeros(0, bool)
            yield pa.RecordBatch.from_arrays([names.take(pa.array(np.unique(word[usual])))], ["item"])

    found = documents.where("lang is not null").select("lang", "text").mapInArrow(run, "item string").distinct()
    return pa.array(sorted(row.item for row in found.collect()), pa.string())


def fit(documents: DataFrame) -> References:
    """References of all languages (``lang`` not null) over all their texts, counted in each batch before Spark adds them up."""
    candidates = _candidates(documents)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text.slices(batches):
            lang, langs = text.coded(batch.column("lang"))
            _, raw, starts = text.utf8(batch.column("text"))
            of, word, n, names = _word_counts(batch)
            total = np.bincount(of, n, minlength=len(langs))
            usual = pc.is_in(names, value_set=candidates).to_numpy(zero_copy_only=False)[word] if len(word) else np.zeros(0, bool)
            by_class = np.zeros((len(langs), CLASSES), np.int64)
            np.add.at(by_class, lang, _class_counts(raw, starts))
            l, k = np.divmod(np.arange(by_class.size), CLASSES)
            out_lang = np.concatenate([of[usual], np.arange(len(langs)), l])
            kind = np.concatenate([np.full(usual.sum(), "word"), np.full(len(langs), "words"), np.full(len(l), "class")])
            item = pa.concat_arrays([names.take(pa.array(word[usual])), pa.array([""] * len(langs), pa.string()), pa.array([str(x) for x in k], pa.string())])
            counts = np.concatenate([n[usual], total, by_class.ravel()]).astype(np.int64)
            yield pa.RecordBatch.from_arrays([langs.take(pa.array(out_lang)), pa.array(kind), item, pa.array(counts)], ["lang", "kind", "item", "n"])

    counted = (
        documents.where("lang is not null").select("lang", "text")
        .mapInArrow(count, "lang string, kind string, item string, n long")
        .groupBy("lang", "kind", "item").agg(F.sum("n").alias("n"))
    )
    totals = counted.where("kind = 'words'").select("lang", F.col("n").alias("words"))
    found = (
        counted.join(F.broadcast(totals), "lang").where(f"kind <> 'word' or (item <> '' and n >= {COMMON} * words)")
        .select("lang", "kind", "item", "n").orderBy("lang", "kind", "item").toPandas()
    )
    langs = sorted(found.lang.unique())
    vocabulary = sorted(found[found.kind == "word"].item.unique())
    classes, words = np.zeros((len(langs), CLASSES)), np.zeros((len(langs), len(vocabulary) + 1))
    for row in found.itertuples():
        i = langs.index(row.lang)
        if row.kind == "class":
            classes[i, int(row.item)] = row.n
        elif row.kind == "word":
            words[i, vocabulary.index(row.item)] = row.n
        else:
            words[i, -1] += row.n
    words[:, -1] -= words[:, :-1].sum(axis=1)
    return References(_shares(classes), vocabulary, _shares(words))


def _shares(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(axis=-1, keepdims=True), 1)


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance, base 2, of each row of ``p`` to the nearest row of ``q``."""
    nearest = np.ones(len(p))
    for reference in q:
        middle = (p + reference) / 2
        with np.errstate(divide="ignore", invalid="ignore"):
            one = np.where(p > 0, p * np.log2(p / middle), 0).sum(axis=1)
            two = np.where(reference > 0, reference * np.log2(reference / middle), 0).sum(axis=1)
        nearest = np.minimum(nearest, np.sqrt(np.clip((one + two) / 2, 0, 1)))
    return nearest


def repeated_words(code: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    """Words of each text that lie in a window of ``WINDOW`` words found twice or more in that text.

    Windows get equal numbers exactly if their words are equal: numbers of two
    halves make the number of a window twice as long.
    """
    size = len(code)
    if size < WINDOW:
        return np.zeros(rows, np.int64)
    window, length = code, 1
    while length < WINDOW:
        window = text.ranks(window[:-length] * (size + 1) + window[length:])
        length *= 2
    inside = np.flatnonzero(row[: size - WINDOW + 1] == row[WINDOW - 1 :])
    number = text.ranks(row[inside] * (size + 1) + window[inside])
    again = inside[np.bincount(number)[number] > 1] if len(inside) else inside
    edges = np.zeros(size + 1, np.int64)
    edges[again] += 1
    edges[again + WINDOW] -= 1
    return np.bincount(row[np.cumsum(edges[:-1]) > 0], minlength=rows)


def repeated_lines(texts: pa.Array) -> np.ndarray:
    """Lines of each text that have a word and equal an earlier line of it."""
    lines = pc.split_pattern(texts, "\n")
    flat = lines.flatten()
    row = np.repeat(np.arange(len(texts)), lines.value_lengths().to_numpy(zero_copy_only=False))
    full = pc.greater(pc.binary_length(pc.ascii_trim_whitespace(flat)), 0)
    row, (code, distinct) = row[full.to_numpy(zero_copy_only=False)], text.coded(flat.filter(full))
    keys = row * (len(distinct) + 1) + code
    first = np.unique(keys, return_index=True)[1]
    return np.bincount(row, minlength=len(texts)) - np.bincount(row[first], minlength=len(texts))


def score(documents: DataFrame, references: References) -> DataFrame:
    """One row per document: doc_id, the base counts, ``base_failed``, both distances (null where the text is too short) and ``kept``.

    A text fails the base rules with fewer than 20 words, or if more than 30% of
    its words are in repeated windows.
    """
    vocabulary = pa.array(references.vocabulary, pa.string())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text.slices(batches):
            texts, raw, starts = text.utf8(batch.column("text"))
            rows = len(batch)
            word, row = text.words(texts)
            code, distinct = text.coded(word)
            lengths = pc.utf8_length(distinct).to_numpy(zero_copy_only=False).astype(np.int64)
            n_words = np.bincount(row, minlength=rows)
            repeated = repeated_words(code, row, rows)
            failed = (n_words < 20) | (100 * repeated > 30 * n_words)
            at = pc.fill_null(pc.index_in(_plain(distinct), value_set=vocabulary), len(vocabulary)).to_numpy(zero_copy_only=False).astype(np.int64)
            width = len(vocabulary) + 1
            usual = np.bincount(row * width + at[code], minlength=rows * width).reshape(rows, width)
            chars = np.where(len(references.classes) and np.diff(starts) >= MIN_BYTES, distance(_shares(_class_counts(raw, starts)), references.classes), np.nan)
            words = np.where(len(references.words) and n_words >= MIN_WORDS, distance(_shares(usual), references.words), np.nan)
            kept = ~failed & ~(chars > MAX_CHARS_DISTANCE) & ~(words > MAX_WORDS_DISTANCE)
            counts = [n_words, np.bincount(row, lengths[code], minlength=rows).astype(np.int64), text.sums(SYMBOLS[raw], starts), repeated_lines(texts), repeated]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, counts), pa.array(failed), pa.array(kept), pa.array(chars, from_pandas=True), pa.array(words, from_pandas=True)],
                ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "chars_distance", "words_distance"],
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        run,
        f"doc_id {kind}, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, kept boolean, chars_distance double, words_distance double",
    )
