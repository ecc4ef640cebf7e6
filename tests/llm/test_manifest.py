"""The manifest against a tree built row by row."""

import hashlib

import pytest
from pyspark.sql import functions as F

from telemetry_spark.llm import manifest

FIELDS = ["doc_id", "lang", "text"]


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    return digest(*("-" if value is None else f"{len(str(value).encode())}:{value}" for value in row))


def tree(leaves: list[str], fanout: int) -> tuple[str, list[list[str]]]:
    """Root and each leaf's siblings."""
    siblings, under, nodes = [[] for _ in leaves], [[i] for i in range(len(leaves))], leaves
    while len(nodes) > 1:
        runs = [range(at, min(at + fanout, len(nodes))) for at in range(0, len(nodes), fanout)]
        for run in runs:
            for own in run:
                for i in under[own]:
                    siblings[i] += [nodes[other] for other in run if other != own]
        nodes, under = [digest(*(nodes[i] for i in run)) for run in runs], [[i for own in run for i in under[own]] for run in runs]
    return nodes[0], siblings


def expected(rows: list[tuple], fanout: int) -> list[tuple]:
    groups: dict[str | None, list[tuple]] = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    ordered = [sorted(groups[name], key=lambda row: (row[0] is not None, row[0] or 0, leaf(row))) for name in names]
    trees = [tree([leaf(row) for row in group], fanout) for group in ordered]
    root, above = tree([subroot for subroot, _ in trees], fanout)
    return [
        (row[0], leaf(row), subroot, root, digest(*own, *upper))
        for group, (subroot, siblings), upper in zip(ordered, trees, above, strict=True)
        for row, own in zip(group, siblings, strict=True)
    ]


@pytest.mark.parametrize("fanout", [2, 3])
def test_audit_equals_a_tree_built_row_by_row(documents, odd_rows, fanout):
    altered = F.when(F.col("doc_id") % 5 == 0, F.concat("text", F.lit("!"))).otherwise(F.col("text"))
    found = manifest.audit(documents, [F.col("doc_id"), F.col("lang"), altered], "lang", "doc_id", FIELDS, fanout).collect()
    wanted = expected([(row[0], row[2], row[1]) for row in odd_rows], fanout)
    assert sorted(map(str, (tuple(row)[:5] for row in found))) == sorted(map(str, wanted))
    changed = {row[0] for row in odd_rows if row[0] is not None and row[0] % 5 == 0 and row[1] is not None}
    assert {row.doc_id for row in found if not row.verified} == changed
    assert all((row.folded_root == row.root) == row.verified for row in found)


def test_trees_of_several_rounds(spark, monkeypatch):
    monkeypatch.setattr(manifest, "HEIGHT", 2)
    rows = [(i, "a" if i % 3 else "b", str(i)) for i in range(150)]
    found = manifest.audit(spark.createDataFrame(rows, "doc_id long, lang string, text string").repartition(5), [F.col(name) for name in FIELDS], "lang", "doc_id", FIELDS).collect()
    assert sorted(tuple(row)[:5] for row in found) == sorted(expected(rows, 2))
    assert all(row.verified for row in found)


def test_no_rows(nothing):
    assert manifest.audit(nothing, [F.col(name) for name in FIELDS], "lang", "doc_id", FIELDS).count() == 0
