"""A dataset manifest: a Merkle tree over rows, and a check of claimed row contents against its root.

Each row is a leaf. The leaves of a group (a language, say) form a tree of their own, whose root is one leaf of the top
tree. A parent keeps a copy of its hash state from before each child. To see what root a changed child leads to, hashing
resumes from the copy before it: only the new digest and the siblings to its right are read, on each level up.

Trees are cut into blocks of ``FAN ** LEVELS`` neighbouring nodes. A task grows one block at a time, so no group passes
through a single task, however large it is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomtext.llm.common import read, stored

#: Children of a parent, and the levels that are grown within one block.
FAN = 8
LEVELS = 4
BLOCK = FAN ** LEVELS
_NODE = "tree string, place bigint, total bigint, hash string"
_ABOVE = "tree string, place bigint, above array<string>"


class Parent:
    """A parent's digest, and its hash state before each child."""

    def __init__(self, children: list[bytes]):
        state, self.before, self.children = hashlib.sha256(), [], children
        for child in children:
            self.before.append(state.copy())
            state.update(child)
        self.digest = state.hexdigest().encode()

    def fold(self, slot: int, child: bytes) -> bytes:
        """The digest with another child in ``slot``."""
        return resume(self.before[slot], child, b"".join(self.children[slot + 1:]))

    def siblings(self, slot: int) -> tuple[bytes, bytes]:
        """The digests left and right of ``slot``."""
        return b"".join(self.children[:slot]), b"".join(self.children[slot + 1:])


def resume(before: hashlib._Hash, child: bytes, after: bytes) -> bytes:
    """The digest of a parent from its state before a child, the child and what follows."""
    state = before.copy()
    state.update(child + after)
    return state.hexdigest().encode()


def grow(nodes: list[bytes], total: int) -> list[list[Parent]]:
    """The parents above one block, level by level, in a tree with ``total`` nodes on the block's own level."""
    levels = []
    while total > 1 and len(levels) < LEVELS:
        levels.append([Parent(nodes[i:i + FAN]) for i in range(0, len(nodes), FAN)])
        nodes, total = [p.digest for p in levels[-1]], -(-total // FAN)
    return levels


def row_hash(columns: list[str]) -> Column:
    """SHA-256 of a row's values, each written as its UTF-8 byte count, a colon and the value, or ``-`` if null."""
    texts = [F.col(c).cast("string") for c in columns]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with each one's ``place`` in its ``tree``, from 0 in the given order, and the tree's ``total``.

    Rows are dealt in ranges and numbered there; only the counts of each range meet.
    """
    dealt = stored(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).withColumn(
        "row", F.monotonically_increasing_id()), "manifest-rows").withColumn("range", F.shiftright("row", 33))
    tree = Window.partitionBy("tree")
    ranges = dealt.groupBy("tree", "range").agg(F.min("row").alias("first"), F.count("*").alias("n")).select(
        "tree", "range", F.sum("n").over(tree).alias("total"),
        (F.sum("n").over(tree.orderBy("range")) - F.col("n") - F.col("first")).alias("shift"))
    return dealt.join(ranges, ["tree", "range"]).withColumn("place", F.col("row") + F.col("shift")).drop(
        "row", "range", "shift")


def _by_block(nodes: DataFrame, run: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("place") / BLOCK)).groupBy("tree", "block").applyInArrow(run, schema)


def _roots_of_blocks(table: pa.Table) -> pa.Table:
    table = table.sort_by("place")
    total, nodes = table["total"][0].as_py(), [x.encode() for x in table["hash"].to_pylist()]
    levels = grow(nodes, total)
    for _ in levels:
        total = -(-total // FAN)
    return pa.table({"tree": table["tree"][:1], "place": pa.array([table["block"][0].as_py()], pa.int64()),
                     "total": pa.array([total], pa.int64()),
                     "hash": [(levels[-1][0].digest if levels else nodes[0]).decode()]})


def _siblings_above(table: pa.Table) -> pa.Table:
    """For each node of a block the siblings on its way to the root: per level those to its left, a dot, the others."""
    table = table.sort_by("place")
    levels = grow([x.encode() for x in table["hash"].to_pylist()], table["total"][0].as_py())
    top, found = table["above"][0].as_py(), []
    for at in range(len(table)):
        way = []
        for parents in levels:
            way.append(b".".join(parents[at // FAN].siblings(at % FAN)).decode())
            at //= FAN
        found.append(way + top)
    return pa.table({"tree": table["tree"], "place": table["place"], "above": pa.array(found, pa.list_(pa.string()))})


def _tiers(nodes: DataFrame) -> list[DataFrame]:
    """``nodes``, then the roots of their blocks, and so on up to one node for each tree."""
    tiers = [nodes]
    largest = nodes.agg(F.max("total")).first()[0] or 0
    while largest > 1:
        tiers.append(stored(_by_block(tiers[-1].select("tree", "place", "total", "hash"), _roots_of_blocks, _NODE),
                            "manifest-nodes"))
        largest = -(-largest // BLOCK)
    return tiers


def _with_above(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """``nodes`` with the siblings above their block."""
    return nodes.withColumn("block", F.floor(F.col("place") / BLOCK)).join(
        above.withColumnRenamed("place", "block"), ["tree", "block"]).drop("block")


def _ways_down(tiers: list[DataFrame], above: DataFrame) -> DataFrame:
    """The siblings above each block of the lowest tier, from those above the trees (place 0)."""
    for nodes in reversed(tiers[1:]):
        above = stored(_by_block(_with_above(nodes, above), _siblings_above, _ABOVE), "manifest-siblings")
    return above


def check(rows: DataFrame, key: str = "doc_id") -> DataFrame:
    """Grow the manifest of ``rows`` and see which claimed contents lead to its root.

    ``rows`` has ``key``, ``tree`` (its group; null is a group too, the first), ``leaf`` (see :func:`row_hash`) and
    ``claimed``, the hash of what the row is said to hold, null if unchanged. Leaves stand in order of ``key``, nulls
    first, and of their hashes where keys repeat. The result has the key, ``leaf``, the group's ``subroot``, the
    ``root``, ``proof_sha256`` (a hash of all siblings on the way up), ``folded_root`` (the root that the claim leads to)
    and ``verified``. Repeated rows are leaves of their own. An empty table gives no rows.
    """
    kind = dict(rows.dtypes)[key]
    # Null sorts before every named group.
    leaves = _placed(stored(rows.select(
        F.col(key).alias("key"), F.coalesce(F.concat(F.lit("="), F.col("tree").cast("string")), F.lit("")).alias("tree"),
        F.col("leaf").alias("hash"), "claimed"), "manifest-leaves"), ["key", "hash"])
    tiers = _tiers(leaves)
    subroots = tiers[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "hash")
    top = _tiers(_placed(subroots, ["name"]))
    found = top[-1].select("hash").first()  # one digest, or nothing if there are no rows
    start = top[-1].select("tree", "place", F.array().cast("array<string>").alias("above"))
    above = _by_block(_with_above(top[0], _ways_down(top, start)), _siblings_above, _ABOVE)
    trees = stored(top[0].join(above, ["tree", "place"]).select(
        F.col("name").alias("tree"), F.col("hash").alias("subroot"), F.lit(found and found.hash).alias("root"), "above"),
        "manifest-trees")
    above = _ways_down(tiers, trees.select("tree", F.lit(0).cast("long").alias("place"), "above"))

    def fold(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        nodes = [x.encode() for x in table["hash"].to_pylist()]
        levels = grow(nodes, table["total"][0].as_py())
        sides = [way.encode().split(b".") for way in table["above"][0].as_py()]
        upper = [(hashlib.sha256(left), right) for left, right in sides]
        proofs = [b"".join(left + right for left, right in sides)]
        for parents in reversed(levels[1:]):
            proofs = [b"".join(p.siblings(slot)) + rest for p, rest in zip(parents, proofs, strict=True)
                      for slot in range(len(p.children))]
        proof, folded = [], []
        for at, claimed in enumerate(table["claimed"].to_pylist()):
            value = claimed.encode() if claimed else nodes[at]
            own = b"".join(levels[0][at // FAN].siblings(at % FAN)) if levels else b""
            proof.append(hashlib.sha256(own + proofs[at // FAN if levels else 0]).hexdigest())
            for parents in levels:
                value = parents[at // FAN].fold(at % FAN, value)
                at //= FAN
            for before, after in upper:
                value = resume(before, value, after)
            folded.append(value.decode())
        return pa.table({"key": table["key"], "tree": table["tree"], "leaf": table["hash"], "proof_sha256": proof,
                         "folded_root": folded})

    folded = _by_block(_with_above(leaves, above), fold,
                       f"key {kind}, tree string, leaf string, proof_sha256 string, folded_root string")
    return folded.join(trees.select("tree", "subroot", "root"), "tree").select(
        F.col("key").alias(key), "leaf", "subroot", "root", "proof_sha256", "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"))


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The manifest of all documents, a tree for each language, checked against a copy with a third of the texts altered.

    The altered texts have their letters A-Z in lower case, so those without such letters still verify.
    """
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    docs = read(spark, root, "documents").select(*columns)
    altered = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0, F.lit(False))
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    rows = docs.withColumn("leaf", row_hash(columns)).withColumn(
        "text", F.when(altered, F.translate("text", capitals, capitals.lower())))
    return check(rows.select("doc_id", F.col("lang").alias("tree"), "leaf",
                             F.when(altered, row_hash(columns)).alias("claimed")))
