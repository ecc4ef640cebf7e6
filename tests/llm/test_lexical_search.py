"""Ranked search against scoring every document."""

import math
import re
from collections import Counter

import pytest

from telemetry_spark.llm import lexical_search

from .conftest import sentence

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(documents: list[tuple], items: list[tuple], best: int) -> list[tuple]:
    terms = [Counter(TERM.findall((text or "").translate(LOWER))) for _, text in documents]
    size, length = sum(map(bool, terms)), sum(own.total() for own in terms)
    held, out = Counter(term for own in terms for term in own), []
    for item, text in items:
        scores = []
        for (number, _), own in zip(documents, terms, strict=True):
            norm = 50 + 50 * own.total() * size // length
            score = sum(
                math.floor(1000 * math.log((2 * size + 2) / (2 * held[term] + 1))) * (10**9 * own[term] // (1000 * own[term] + 20 * norm))
                for term in set(TERM.findall((text or "").translate(LOWER))) if own[term]
            )
            if score:
                scores.append((-score, number is None, number or 0, number))
        out += [(item, rank, found[3], -found[0]) for rank, found in enumerate(sorted(scores)[:best], start=1)]
    return out


ITEMS = [(1, sentence(3, 12)), (2, sentence(3, 12)), (3, "The LUMIÈRE lumière, river's"), (4, None), (5, ""), (6, "unknown"), (7, "12 straße 日本語 𝒳"), (None, "stone stone")]


@pytest.mark.parametrize("block_chars", [1_000_000, 40])
def test_ranks_equal_those_of_scoring_every_document(spark, documents, odd_rows, block_chars):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    found = lexical_search.search(documents, items, 7, block_chars).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected([row[:2] for row in odd_rows], ITEMS, 7)))


def test_branches_left_out_hold_no_better_document(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "LEAF", 4)
    rows = [(i, sentence(i % 700, 3 + i % 40, "fr" if i % 4 == 0 else "en")) for i in range(1500)]
    found = lexical_search.search(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), spark.createDataFrame(ITEMS, "item_id long, text string"), 5).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected(rows, ITEMS, 5)))


def test_no_documents_or_items(spark, documents, nothing):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert lexical_search.search(nothing, items).count() == 0
    assert lexical_search.search(documents, items.limit(0)).count() == 0
