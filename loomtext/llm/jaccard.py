"""Exact n-gram Jaccard join of a table with itself, as classes of documents that links connect.

Texts with equal shingle sets are one document from the start. Block keys then bring all possible partners together
(see :mod:`loomtext.llm.shingles`). Within such a neighbourhood a token-group matrix does the join: similar documents
form groups, the matrix holds each group's union of shingles, and a document's overlap with a union bounds its overlap
with every member. Only groups whose bound reaches the threshold are opened and compared exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomtext.llm.common import read, stored
from loomtext.llm.components import components
from loomtext.llm.shingles import block_keys, shingle_set

#: Documents in a group of the matrix.
GROUP = 32
#: A large neighbourhood is joined in blocks of about so many documents and shingles, each pair of blocks in a task.
BLOCK_DOCS = 2_000
BLOCK_SHINGLES = 1_000_000
#: Shingles that ``COMMON_IN`` of about so many drawn documents share make no keys. This affects speed alone.
COMMON_SAMPLE = 4_000
COMMON_IN = 3
#: Parts that the block keys are dealt into. A group of copies gives edges in each part, so more data makes no more parts.
BUCKETS = 256
#: The part of a block key that is compared. Unlike keys that agree in it only bring more documents together.
KEY_BITS = np.uint64(0xFFFFFFFFFFFF0000)


def common_shingles(docs: DataFrame, n: int) -> np.ndarray:
    """Shingles that many different texts share, found on a bounded sample."""
    total = docs.count()
    drawn = docs.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(
        1_000_000 * min(1.0, COMMON_SAMPLE / max(total, 1)))).select("text").distinct()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_set(x, n).view(np.int64) for x in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found))], ["s"])

    found = drawn.mapInArrow(run, "s bigint").groupBy("s").count().where(F.col("count") >= COMMON_IN).toArrow()
    return np.sort(found["s"].to_numpy().view(np.uint64))


def _sketch(docs: DataFrame, n: int) -> DataFrame:
    """Per row: id, set size and a digest of the set (null if empty)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests = [], []
            for value in batch.column(1):
                found = shingle_set(value.as_py(), n)
                sizes.append(len(found))
                digests.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary())],
                                             ["doc_id", "n_shingles", "digest"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run, "doc_id bigint, n_shingles bigint, digest binary")


def _packed(values: np.ndarray) -> bytes:
    """64-bit values with their first bytes side by side, then their second ones and so on: like bytes compress well."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(packed: list[bytes], kind: type) -> np.ndarray:
    return np.concatenate([np.ascontiguousarray(np.frombuffer(x, np.uint8).reshape(8, -1).T).view(kind).ravel() for x in packed])


def _stars(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links from ids to the smallest id with the same key, without repeats; and which rows hold those smallest ids."""
    order = np.lexsort((ids, keys))
    keys, ids = keys[order], ids[order]
    first = np.append(True, keys[1:] != keys[:-1]) if len(keys) else np.empty(0, bool)
    centre = ids[np.flatnonzero(first)][np.cumsum(first) - 1] if len(keys) else ids
    pairs = np.unique(np.stack([ids[~first], centre[~first]], axis=1), axis=0)
    return pairs[pairs[:, 0] != pairs[:, 1]], keys[first], ids[first]


def _forest(pairs: np.ndarray) -> np.ndarray:
    """Links from ids to the smallest id that ``pairs`` connect them with: fewer than the ids, however many pairs."""
    ids, at = np.unique(pairs, return_inverse=True)
    left, right = at.reshape(-1, 2).T
    least, before = np.arange(len(ids)), None
    while before is None or not np.array_equal(least, before):
        before, least = least, least.copy()
        found = np.minimum(before[left], before[right])
        for side in (left, right):
            np.minimum.at(least, before[side], found)
        least = least[least][before]
    moved = np.flatnonzero(least != np.arange(len(ids)))
    return np.stack([ids[moved], ids[least[moved]]], axis=1)


def _neighbours(docs: DataFrame, n: int, threshold_pct: int, common: np.ndarray, buckets: int = BUCKETS) -> DataFrame:
    """Edges (a, b) that connect all documents with a block key in common.

    Keys are far more than documents, so they are never stored, and travel packed in buckets. Those with the same key in
    one batch are linked there and send one row on, so a key that very many documents share stays small. A bucket sends on
    one edge for each document at most, however many keys a group of copies shares.
    """
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [block_keys(shingle_set(x, n), threshold_pct, shared.value) & KEY_BITS for x in batch.column(1).to_pylist()]
            ids = np.repeat(batch.column(0).to_numpy(), [len(x) for x in found])
            pairs, keys, ids = _stars(np.concatenate(found), ids)
            edges = np.searchsorted(keys, np.arange(buckets, dtype=np.uint64) * np.uint64(((1 << 64) - 1) // buckets))
            parts = list(zip(edges, [*edges[1:], len(keys)], strict=True))
            links = np.array_split(_forest(pairs), buckets)
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(buckets), pa.int32()), pa.array([_packed(keys[a:b]) for a, b in parts], pa.binary()),
                 pa.array([_packed(ids[a:b]) for a, b in parts], pa.binary()),
                 pa.array([x.tobytes() for x in links], pa.binary())], ["bucket", "keys", "ids", "links"])

    def meet(table: pa.Table) -> pa.Table:
        pairs, _, _ = _stars(_unpacked(table["keys"].to_pylist(), np.uint64), _unpacked(table["ids"].to_pylist(), np.int64))
        links = np.frombuffer(b"".join(table["links"].to_pylist()), np.int64).reshape(-1, 2)
        pairs = _forest(np.concatenate([pairs, links]))
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(
        deal, "bucket int, keys binary, ids binary, links binary").groupBy("bucket").applyInArrow(
            meet, "a bigint, b bigint")


class TokenGroups:
    """The token-group matrix of some shingle sets."""

    def __init__(self, sets: list[np.ndarray]):
        # Similar sets tend to share their smallest hash, which puts them side by side.
        self.order = sorted(range(len(sets)), key=lambda i: (sets[i][0], len(sets[i])))
        self.tokens = np.unique(np.concatenate(sets))
        self.sizes = np.array([len(sets[i]) for i in self.order])
        columns = [np.searchsorted(self.tokens, sets[i]) for i in self.order]
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.columns = np.concatenate(columns)
        self.firsts = np.arange(0, len(sets), GROUP)
        self.least = np.minimum.reduceat(self.sizes, self.firsts)
        self.union = np.zeros((len(self.firsts), len(self.tokens)), dtype=bool)
        for at, found in enumerate(columns):
            self.union[at // GROUP, found] = True
        self.mark = np.zeros(len(self.tokens), dtype=np.int32)

    def partners(self, query: np.ndarray, threshold_pct: int, skip: np.ndarray) -> list[int]:
        """Indexes of the sets that reach the threshold with ``query``, without those that ``skip`` marks."""
        at = np.minimum(np.searchsorted(self.tokens, query), len(self.tokens) - 1)
        at = at[self.tokens[at] == query]
        bound = np.count_nonzero(self.union[:, at], axis=1)
        open_groups = np.flatnonzero(bound * (100 + threshold_pct) >= threshold_pct * (len(query) + self.least))
        found = []
        self.mark[at] = 1
        for group in open_groups:
            members = np.arange(group * GROUP, min((group + 1) * GROUP, len(self.order)))
            members = members[~skip[members]]
            if not len(members):
                continue
            low, high = self.starts[members[0]], self.starts[members[-1]] + self.sizes[members[-1]]
            total = np.concatenate([[0], np.cumsum(self.mark[self.columns[low:high]])])
            both = total[self.starts[members] + self.sizes[members] - low] - total[self.starts[members] - low]
            union = len(query) + self.sizes[members] - both
            found.extend(members[100 * both >= threshold_pct * union].tolist())
        self.mark[at] = 0
        return found


def spanning_links(queries: list[np.ndarray], sets: list[np.ndarray] | None, threshold_pct: int
                   ) -> list[tuple[int, int]]:
    """Links (query, set) that connect all that any link connects; with ``sets`` None, among the queries themselves.

    Sets that are connected already are not compared again.
    """
    groups = TokenGroups(queries if sets is None else sets)
    place = np.empty(len(groups.order), dtype=np.int64)
    place[groups.order] = np.arange(len(groups.order))
    own = place if sets is None else np.arange(len(groups.order), len(groups.order) + len(queries))
    label = np.arange(len(groups.order) + (0 if sets is None else len(queries)))
    links = []
    for number, query in enumerate(queries):
        for member in groups.partners(query, threshold_pct, label[:len(groups.order)] == label[own[number]]):
            if label[member] != label[own[number]]:
                label[label == label[member]] = label[own[number]]
                links.append((number, groups.order[member]))
    return links


def similar_classes(docs: DataFrame, n: int = 5, threshold_pct: int = 80) -> DataFrame:
    """Per row: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links lead to.

    Documents link when the Jaccard similarity of their sets of ``n``-word shingles is ``threshold_pct`` per cent or
    more. A text without words has an empty set and links with nothing. Rows that repeat an id count as one document
    with all their texts' links. A row without an id gets the class of its equals, and null if it has none.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    sketches = stored(_sketch(docs, n), "shingle-sketches")
    equals = stored(sketches.where("digest is not null").groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("size")), "equal-sets")
    met = components(_neighbours(docs, n, threshold_pct, common_shingles(docs, n)))
    # One document stands for all with its set, and a neighbourhood of one needs no comparison.
    sized = met.join(equals.where("first_id is not null").groupBy(F.col("first_id").alias("node")).agg(
        F.sum("size").alias("size")), "node")
    several = sized.groupBy("component").agg(F.count("*").alias("nodes")).where("nodes > 1")
    near = stored(sized.join(several, "component", "left_semi").select("node", "component", "size"), "neighbourhoods")

    blocks = near.groupBy("component").agg(F.ceil(F.greatest(
        F.count("*") / BLOCK_DOCS, F.sum("size") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    placed = near.join(blocks, "component").select(
        F.col("node").alias("doc_id"), "component", "blocks",
        F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int").alias("block"))
    dealt = docs.join(placed, "doc_id").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block",
        "doc_id", "text")

    def link(table: pa.Table) -> pa.Table:
        ids, blocks = table["doc_id"].to_numpy(), table["block"].to_numpy()
        found = [shingle_set(x, n) for x in table["text"].to_pylist()]
        rows = [np.flatnonzero((blocks == b) & np.array([len(s) > 0 for s in found])) for b in np.unique(blocks)]
        if table["low"][0] != table["high"][0] and len(rows) < 2 or not all(map(len, rows)):
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        sides = [[found[i] for i in r] for r in rows]
        links = spanning_links(sides[0], sides[1] if len(sides) > 1 else None, threshold_pct)
        return pa.table({"a": pa.array([ids[rows[0][q]] for q, _ in links], pa.int64()),
                         "b": pa.array([ids[rows[-1][s]] for _, s in links], pa.int64())})

    links = dealt.groupBy("component", "low", "high").applyInArrow(link, "a bigint, b bigint")
    classes = components(links)
    named = equals.join(classes, F.col("first_id") == F.col("node"), "left").select(
        "digest", F.coalesce("component", "first_id").alias("component_id"))
    return sketches.select("doc_id", "n_shingles", "digest").join(named, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one(docs: DataFrame, n: int = 5, threshold_pct: int = 80) -> DataFrame:
    """One document of each class: the one with the smallest id.

    Rows without an id count as documents after all others, one for each different text. So do the further texts of an id
    that different texts share; each has its own class.
    """
    digest = F.xxhash64("text")
    shared = stored(docs.where("doc_id is not null").groupBy(F.col("doc_id").alias("shared__jaccard")).agg(
        F.min(digest).alias("first__jaccard"), F.max(digest).alias("last__jaccard")).where(
        "first__jaccard != last__jaccard").drop("last__jaccard"), "shared-ids")
    late = F.lit(1 << 62) + F.pmod(F.xxhash64("text", "doc_id"), F.lit(1 << 61))
    rows = docs.join(shared, F.col("doc_id") == F.col("shared__jaccard"), "left").withColumn(
        "id__jaccard", F.when(F.col("first__jaccard") != digest, late).otherwise(F.coalesce(F.col("doc_id"), late))).drop(
        "shared__jaccard", "first__jaccard")
    kept = similar_classes(rows.select(F.col("id__jaccard").alias("doc_id"), "text"), n, threshold_pct).where(
        "doc_id = component_id").select(F.col("doc_id").alias("id__jaccard")).distinct()
    return rows.join(kept, "id__jaccard", "left_semi").dropDuplicates(["id__jaccard"]).drop("id__jaccard")


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """Classes of all documents whose sets of three-word shingles are nine tenths alike."""
    return similar_classes(read(spark, root, "documents"), n=3, threshold_pct=90)
