"""A Merkle manifest of a dataset: one digest for all of it, and a proof for each row.

Each row is a leaf, the digest of its fields. The leaves of a group (a language,
say) are put in order and form a tree: every ``fanout`` digests in a row are
hashed to one until a single digest is left, and the groups' digests form a tree
in the same way. Whoever has the root can check one row by its path, the digests
beside it on each level, without any other row.

On each level conditional aggregates spread the children of a parent into one
column per slot. The columns in a row give the parent's digest, and those beside a
child's own slot its step of the path. Up to ``HEIGHT`` levels need one shuffle: the
leaves below one ancestor lie in one partition, of which there are as many as the
data asks for. Leaves are numbered by a distributed sort, so no group is gathered
in a task, however large it is.

Digests are SHA-256 as lower-case hex text. Null groups come first, then groups in
the order of their UTF-8 bytes. Rows with one key are ordered by their digest, so
repeated rows are leaves of their own; a null key comes first. An empty table has
no rows and no root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

HEIGHT = 10
SMALL = 100_000  # rows of a table that may be broadcast


def row_digest(fields: list[Column]) -> Column:
    """Digest of a row: each field as its length in bytes, a colon and its value, or as ``-`` if it is null."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]), 256)


def path_digest(path: Column) -> Column:
    """Digest of all siblings on a path, level by level from the leaf, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to with the siblings on its path."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def _sized(frame: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(frame) if rows <= SMALL else frame


def _placed(nodes: DataFrame) -> tuple[DataFrame, int]:
    """The nodes with their ``place`` in their tree and its ``total`` of nodes, and the largest total."""
    order = ["tree", "key", "node"]
    rows = nodes.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = rows.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row")).checkpoint()
    runs = rows.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("size"))
    tree = Window.partitionBy("tree")
    before = F.sum("size").over(tree.orderBy("part")) - F.col("size")
    runs = runs.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("size").over(tree).alias("total"))
    count, largest = runs.agg(F.count("*"), F.max("total")).first()
    placed = rows.join(_sized(runs, count), ["tree", "part"])
    return placed.withColumn("place", F.col("row") + F.col("shift")).drop("part", "row", "shift", "key"), largest or 0


def _climb(nodes: DataFrame, fanout: int, height: int) -> DataFrame:
    """The nodes with the digest of their ancestor ``height`` levels up (or their root) as ``node`` and the ``path`` to it."""
    steps = "cast(array() as array<struct<left: string, right: string>>) as path"
    nodes = nodes.selectExpr("*", f"place div {fanout**height} as block", steps).repartition("tree", "block")
    others = [name for name in nodes.columns if name not in ("node", "path")]
    slots = [f"slot_{i}" for i in range(fanout)]
    for level in range(height):
        nodes = nodes.selectExpr("*", f"place div {fanout**level} % {fanout} as slot", f"place div {fanout ** (level + 1)} as parent")
        nodes = nodes.selectExpr("*", *[f"max(if(slot = {i}, node, null)) over (partition by tree, block, parent) as slot_{i}" for i in range(fanout)])
        left = ", ".join(f"if(slot > {i}, slot_{i}, null)" for i in range(fanout))
        right = ", ".join(f"if(slot < {i}, slot_{i}, null)" for i in range(fanout))
        more = f"total > {fanout**level}"
        nodes = nodes.selectExpr(
            *others,
            f"if({more}, sha2(concat_ws('', {', '.join(slots)}), 256), node) as node",
            f"if({more}, array_append(path, struct(concat_ws('', {left}) as left, concat_ws('', {right}) as right)), path) as path",
        )
    return nodes


def _to_root(nodes: DataFrame, largest: int, fanout: int) -> DataFrame:
    """The nodes with their tree's root as ``node`` and the whole ``path`` to it."""
    height = next((h for h in range(HEIGHT) if fanout**h >= largest), HEIGHT)
    climbed, below = _climb(nodes, fanout, height), fanout**height
    if largest <= below:
        return climbed.drop("block")
    blocks = climbed.where(F.expr(f"place % {below} = 0"))
    blocks = blocks.select("tree", F.col("block").alias("place"), F.expr(f"(total + {below - 1}) div {below}").alias("total"), "node")
    above = _to_root(blocks, -(-largest // below), fanout)
    above = above.select("tree", F.col("place").alias("block"), F.col("node").alias("root"), F.col("path").alias("above"))
    joined = climbed.join(above, ["tree", "block"]).withColumns({"node": F.col("root"), "path": F.concat("path", "above")})
    return joined.drop("block", "root", "above")


def build(rows: DataFrame, group: str, key: str, fields: list[str], carry: dict[str, Column] | None = None, fanout: int = 2) -> DataFrame:
    """One row per row: its ``key``, the columns to ``carry``, ``leaf``, ``subroot`` (of its group), ``root`` and ``path``.

    ``path`` holds for each level, from the leaf up, the digests to the ``left``
    and to the ``right`` of the row's own as one text each.
    """
    leaf = row_digest([F.col(name) for name in fields])
    kept = F.struct(key, leaf.alias("leaf"), *[column.alias(name) for name, column in (carry or {}).items()])
    leaves = rows.select(F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"), F.col(key).alias("key"), leaf.alias("node"), kept.alias("kept"))
    placed, largest = _placed(leaves)
    grown = _to_root(placed, largest, fanout)
    subroots = grown.where("place = 0").select(F.lit("").alias("tree"), F.col("tree").alias("key"), "node", F.struct("tree", F.col("node").alias("subroot")).alias("kept"))
    groups, count = _placed(subroots)
    groups = _to_root(groups, count, fanout).select("kept.*", F.col("node").alias("root"), F.col("path").alias("above"))
    return grown.join(_sized(groups, count), "tree").select("kept.*", "subroot", "root", F.concat("path", "above").alias("path"))


def audit(rows: DataFrame, received: list[Column], group: str, key: str, fields: list[str], fanout: int = 2) -> DataFrame:
    """Check each row as it was ``received`` (its fields) against the manifest of the original ``rows``.

    ``folded_root`` is the root that the received row leads to, and ``verified``
    says whether that is the manifest's. ``proof_sha256`` is the digest of all
    siblings on the row's path.
    """
    built = build(rows, group, key, fields, {"received": row_digest(received)}, fanout)
    checked = built.select(key, "leaf", "subroot", "root", path_digest(F.col("path")).alias("proof_sha256"), fold(F.col("received"), F.col("path")).alias("folded_root"))
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))
