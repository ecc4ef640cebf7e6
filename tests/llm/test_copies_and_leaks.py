"""Near copies, benchmark passages and connected components against brute force."""

import random

import numpy as np
import xxhash

from telemetry_spark.llm import decontamination, simhash
from telemetry_spark.llm.components import components
from tests.llm.conftest import sentence


def smallest_reachable(pairs):
    root = {x: x for pair in pairs for x in pair}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components_of_chains_and_stars(spark):
    chosen = random.Random(5)
    pairs = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(200, 240)] + [(chosen.randrange(300, 400), chosen.randrange(300, 400)) for _ in range(70)]
    found = {r.node: r.root for r in components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert found == {node: root for node, root in smallest_reachable(pairs).items() if node != root}


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(run, 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups(prints, distance):
    pairs = [(a, b) for a, x in prints for b, y in prints if (x ^ y).bit_count() <= distance]
    return smallest_reachable(pairs)


def test_groups_of_near_copies(spark, documents, nothing, odd_rows):
    long = sentence(50, 900).split()
    near = [(500 + i, " ".join([*long[:i], "pebble", *long[i + 1 :]]).upper() if i % 2 else " ".join([*long[: 3 * i], "moss", *long[3 * i :]]), "en", "", "") for i in range(25)]
    rows = [row for row in odd_rows if row[0] is not None] + near
    wanted = {i: plain_fingerprint(text) for i, text, *_ in rows}
    root = groups(list(wanted.items()), 2)
    for crowd in (4_000, 2):
        found = simhash.near_duplicates(spark.createDataFrame(rows, documents.schema), 3, 2, crowd).collect()
        assert {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in found} == {i: (x, root[i]) for i, x in wanted.items()}
        assert len(found) == len(rows)
    assert simhash.near_duplicates(documents).count() == len(odd_rows)
    assert simhash.near_duplicates(nothing).count() == 0


def test_every_plan_finds_all_pairs(spark):
    chosen = random.Random(9)
    values = {chosen.getrandbits(64) for _ in range(60)}
    values |= {v ^ (1 << chosen.randrange(64)) ^ (1 << chosen.randrange(64)) for v in list(values)[:40] for _ in range(2)}
    values = sorted(values)
    signed = [(i, v - (1 << 64) if v >> 63 else v) for i, v in enumerate(values)]
    distinct = spark.createDataFrame(signed, "id long, fingerprint long")
    wanted = {(a, b) for a, x in enumerate(values) for b, y in enumerate(values) if a < b and (x ^ y).bit_count() <= 2}
    halves = [list(range(0, 64, 2)), list(range(1, 64, 2))]
    for parts in ([(halves[0], 1), (halves[1], 0)], [(list(range(64)), 2)], simhash.plan(distinct, 2)):
        found = {(min(r.a, r.b), max(r.a, r.b)) for r in simhash.links(distinct, parts, 2).collect()}
        assert found == wanted


def test_thresholds_take_the_cheapest_sum():
    costs = [[0, 5, 50, 500], [0, 1, 2, 400], [0, 9, 90, 900]]
    spent, chosen = simhash.thresholds(costs, 0)
    assert sum(chosen) == 0 and spent == min(costs[0][a + 1] + costs[1][b + 1] + costs[2][-a - b + 1] for a in range(-1, 3) for b in range(-1, 3) if -1 <= -a - b <= 2)


def test_passages_up_to_a_few_edits(spark, documents, nothing):
    passages = [(i, sentence(700 + i, 25)) for i in range(6)] + [(7, "short"), (8, None)]
    edited = passages[2][1][:20] + passages[2][1][21:60] + "q" + passages[2][1][60:]
    other = " ".join(reversed(passages[3][1].split()))
    texts = [(1, f"Before. {passages[0][1].upper()} after."), (2, passages[1][1].replace(" ", "\n", 4)), (3, "é" * 50 + edited), (4, other), (5, None), (6, ""), (7, passages[4][1] + " | " + passages[5][1])]
    rows = spark.createDataFrame(texts, "doc_id long, text string")
    benchmark = spark.createDataFrame(passages, "item_id long, text string")
    for block in (4_000_000, 300):
        found = {(r.doc_id, r.item_id): (r.start, r.end, r.edits) for r in decontamination.find_passages(rows, benchmark, block_chars=block).collect()}
        assert set(found) == {(1, 0), (2, 1), (3, 2), (7, 4), (7, 5)}
        assert found[1, 0] == (8, 8 + len(passages[0][1]), 0) and found[2, 1][2] == 0 and found[3, 2] == (50, 50 + len(edited), 2)
        assert {r.doc_id for r in decontamination.remove_leaks(rows, benchmark, block_chars=block).collect()} == {4, 5, 6}
    assert decontamination.remove_leaks(documents, nothing.selectExpr("doc_id as item_id", "text")).count() == documents.count()
    assert decontamination.find_passages(nothing, benchmark).count() == 0


def test_short_documents_beside_a_very_long_passage(spark):
    short, long = sentence(1, 18)[:100], sentence(2, 1000)[:5000]
    texts = [short if i % 2 else short + " " + sentence(100 + i, 60)[:199] for i in range(60)]
    rows = spark.createDataFrame(list(enumerate([*texts, long])), "doc_id long, text string").coalesce(1)
    benchmark = spark.createDataFrame([(1, short), (2, long)], "item_id long, text string")
    found = {(row.doc_id, row.item_id): (row.start, row.edits) for row in decontamination.find_passages(rows, benchmark).collect()}
    assert found == {(i, 1): (0, 0) for i in range(60)} | {(60, 2): (0, 0)}
    assert decontamination.remove_leaks(rows, benchmark).count() == 0


def test_short_passages_are_found_but_remove_nothing(spark):
    rows = spark.createDataFrame([(1, "He asked: who wrote\nHamlet? Nobody knew."), (2, "Who wrote Macbeth?"), (3, "Hamlet?")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "Who wrote Hamlet?"), (2, "Macbeth?")], "item_id long, text string")
    found = {tuple(row) for row in decontamination.find_passages(rows, benchmark).collect()}
    assert found == {(1, 1, 10, 27, 0), (2, 2, 10, 18, 0)}
    assert decontamination.remove_leaks(rows, benchmark).count() == 3


def edits_to_best_place(passage: str, document: str) -> int:
    """Fewest edits that turn some part of the document into the passage."""
    row = [0] * (len(document) + 1)
    for i, letter in enumerate(passage, start=1):
        before, row = row, [i]
        for j, other in enumerate(document, start=1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (letter != other)))
    return min(row)


def test_passages_equal_those_of_an_edit_distance_search_however_hits_are_grouped(spark, monkeypatch):
    passages = [sentence(i, 8) for i in range(12)]
    broken = lambda text, k: "".join("#" if k and i % (len(text) // k + 1) == 5 else c for i, c in enumerate(text))
    texts = [sentence(100 + i, 15) + " " + broken(passages[i % 12], i // 12) + " " + sentence(200 + i, 15) for i in range(48)]
    wanted = set()
    for i, text in enumerate(texts):
        for k, passage in enumerate(passages):
            edits = edits_to_best_place(passage, text)
            if edits <= decontamination.edit_budget(np.array([len(passage)]), 0.1)[0]:
                wanted.add((i, k, edits))
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(passages)), "item_id long, text string")
    for hits in (decontamination.MAX_HITS, 50):
        monkeypatch.setattr(decontamination, "MAX_HITS", hits)
        found = {(row.doc_id, row.item_id, row.edits) for row in decontamination.find_passages(documents, benchmark).collect()}
        assert found == wanted and len(wanted) >= 12
