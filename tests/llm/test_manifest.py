"""The dataset manifest against a plain recursive tree. All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from loomtext.llm import manifest

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def plain_tree(nodes):
    """The root, and each node's siblings on the way there."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            first = place // 8 * 8
            ways[i] += [("left", nodes[first:place]), ("right", nodes[place + 1:first + 8])]
            at[i] = place // 8
        nodes = [digest(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], ways


def up(value, way):
    for (_, left), (_, right) in zip(way[::2], way[1::2], strict=True):
        value = digest(*left, value, *right)
    return value


def made_rows(count):
    draw = random.Random(5)
    rows = [(i, draw.choice(["a", None]), draw.choice(["en"] * 30 + ["de", "é", None]), draw.choice([3, None]),
             draw.choice([None, "", "Some Text", "low", "日本 X"])) for i in range(count)]
    return [*rows, (3, "a", "en", 1, "again"), (3, "a", "en", 1, "again"), (None, None, None, None, None), (-5, "b", "xx", 1, "A")]


def test_manifest_equals_a_plain_tree(spark):
    rows = made_rows(700)
    trees = defaultdict(list)
    for row in rows:
        trees[row[2]].append(row)
    order = sorted(trees, key=lambda x: (x is not None, (x or "").encode()))
    want, subroots, ways = [], [], {}
    for name in order:
        trees[name].sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        subroot, ways[name] = plain_tree([leaf(r) for r in trees[name]])
        subroots.append(subroot)
    root, top = plain_tree(subroots)
    for name, subroot, above in zip(order, subroots, top, strict=True):
        for row, way in zip(trees[name], ways[name], strict=True):
            way = way + above
            changed = row[0] is not None and row[0] % 2 == 0
            claimed = leaf((*row[:4], row[4] and row[4].lower())) if changed else leaf(row)
            folded = up(claimed, way)
            want.append((row[0], leaf(row), subroot, root, digest(*[x for _, part in way for x in part]), folded,
                         folded == root))

    columns = SCHEMA.replace(" bigint", "").replace(" string", "").split(", ")
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    leaves = docs.withColumn("leaf", manifest.row_hash(columns)).withColumn("text", F.lower("text")).select(
        "doc_id", F.col("lang").alias("tree"), "leaf",
        F.when(F.col("doc_id") % 2 == 0, manifest.row_hash(columns)).alias("claimed"))
    got = [tuple(r) for r in manifest.check(leaves).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert {r[-1] for r in got} == {True, False}


def test_blocks_join_into_one_tree(spark):
    """More rows than a block holds: 4,097 leave a block with a single node."""
    nodes = [digest(str(i)) for i in range(4097)]
    root, ways = plain_tree(nodes)
    rows = spark.createDataFrame([(i, "a", n, digest("x") if i in (0, 4096) else None) for i, n in enumerate(nodes)],
                                 "doc_id bigint, tree string, leaf string, claimed string")
    for r in manifest.check(rows).collect():
        assert r.root == r.subroot == root
        assert r.proof_sha256 == digest(*[x for _, part in ways[r.doc_id] for x in part])
        assert r.folded_root == (up(digest("x"), ways[r.doc_id]) if r.doc_id in (0, 4096) else root)


@pytest.mark.parametrize("count", [0, 1])
def test_tiny_tables(spark, count):
    rows = spark.createDataFrame([(1, None, digest("a"), None)][:count],
                                 "doc_id bigint, tree string, leaf string, claimed string")
    got = manifest.check(rows).collect()
    assert [(r.root, r.proof_sha256, r.verified) for r in got] == [(digest("a"), digest(), True)][:count]
