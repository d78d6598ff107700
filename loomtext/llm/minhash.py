"""Near-duplicate texts by circulant MinHash: signatures, banding, and exact verification.

One permutation scatters a text's shingles over the places of a circle, a second one numbers the places. Turning the
numbers by one place gives the next coordinate, so the two permutations make a signature of any length: coordinate k is
the smallest number that any shingle sees after k turns. Texts whose signatures agree in a band are candidates, and only
their full shingle sets decide.

All texts that share a band key are neighbours of the smallest id among them. Each is compared with that centre first.
Most copies are settled by this, and only those that are not go on to be compared with the centre's other neighbours.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomtext.llm.common import read, stored
from loomtext.llm.components import components
from loomtext.llm.shingles import mix, shingle_set

#: Places on the circle, as a power of two.
CIRCLE_BITS = 20
#: Coordinates that must agree in a band. There are so many bands that a pair at the threshold is missed with this chance.
ROWS = 5
MISSED = 1e-7
#: Shingles whose numbers are looked up at once.
SLICE = 4096
#: Neighbours are compared in blocks of about so many texts and shingles.
BLOCK_TEXTS = 1000
BLOCK_SHINGLES = 1_000_000


def bands_for(threshold_pct: int) -> int:
    """Bands of a signature for a similarity threshold."""
    return math.ceil(math.log(MISSED) / math.log(1 - (threshold_pct / 100) ** ROWS))


@lru_cache(maxsize=4)
def _turns(length: int) -> np.ndarray:
    """For each place of the circle, the numbers that stand there after 0, 1, 2, ... turns."""
    numbers = np.argsort(mix(np.arange(1 << CIRCLE_BITS, dtype=np.uint64))).astype(np.int32)
    return np.lib.stride_tricks.sliding_window_view(np.concatenate([numbers, numbers[:length - 1]]), length)


def signature(shingles: np.ndarray, length: int) -> np.ndarray:
    """The signature of a set that is not empty."""
    places = (mix(shingles) >> np.uint64(64 - CIRCLE_BITS)).astype(np.int64)
    return np.min([_turns(length)[places[i:i + SLICE]].min(axis=0) for i in range(0, len(places), SLICE)], axis=0)


def band_keys(shingles: np.ndarray, bands: int) -> np.ndarray:
    """One key for each band of the signature; none for an empty set."""
    if not len(shingles):
        return np.empty(0, dtype=np.int64)
    keys = np.arange(bands, dtype=np.uint64)
    for row in signature(shingles, bands * ROWS).reshape(bands, ROWS).T.astype(np.uint64):
        keys = mix(keys + row)
    return keys.view(np.int64)


def _sketches(docs: DataFrame, n: int, bands: int) -> DataFrame:
    """Per row: id, set size, a digest of the set (null if empty) and its band keys."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, keys = [], [], []
            for value in batch.column(1):
                found = shingle_set(value.as_py(), n)
                sizes.append(len(found))
                digests.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
                keys.append(band_keys(found, bands))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(keys, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "digest", "keys"])

    return docs.mapInArrow(run, "doc_id bigint, n_shingles bigint, digest binary, keys array<bigint>")


class Postings:
    """The sets that hold each shingle, to count what a query shares with all of them at once."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        shingles = np.concatenate(sets)
        order = np.argsort(shingles, kind="stable")
        self.shingles, self.owners = shingles[order], np.repeat(np.arange(len(sets)), self.sizes)[order]

    def partners(self, query: np.ndarray, threshold_pct: int) -> np.ndarray:
        """Indexes of the sets whose Jaccard similarity with ``query`` reaches the threshold."""
        low, high = (np.searchsorted(self.shingles, query, side) for side in ("left", "right"))
        met = high - low
        at = np.repeat(low - np.cumsum(met) + met, met) + np.arange(met.sum())
        both = np.bincount(self.owners[at], minlength=len(self.sizes))
        return np.flatnonzero(100 * both >= threshold_pct * (len(query) + self.sizes - both))


def _pairs(found: list[tuple[int, int]]) -> pa.Table:
    a, b = zip(*found, strict=True) if found else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _block(blocks: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id"), blocks).cast("int")


def _counted_blocks(near: DataFrame, name: str) -> DataFrame:
    """Into how many blocks each centre's neighbours go."""
    return near.groupBy("centre").agg(F.ceil(F.greatest(
        F.count("*") / BLOCK_TEXTS, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias(name))


def _links_with_centres(near: DataFrame, n: int, threshold_pct: int) -> DataFrame:
    """Links between each centre and its neighbours, which are dealt over tasks; the centre goes to all of them."""
    def link(table: pa.Table) -> pa.Table:
        ids, centre = table["doc_id"].to_pylist(), table["centre"][0].as_py()
        sets = [shingle_set(x, n) for x in table["text"].to_pylist()]
        index = Postings(sets)
        return _pairs([(centre, ids[k]) for i, own in enumerate(ids) if own == centre
                       for k in index.partners(sets[i], threshold_pct) if ids[k] != centre])

    blocks = F.when(F.col("doc_id") == F.col("centre"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(
        F.array(_block(F.col("blocks"))))
    return near.join(_counted_blocks(near, "blocks"), "centre").withColumn("block", F.explode(blocks)).select(
        "centre", "block", "doc_id", "text").groupBy("centre", "block").applyInArrow(link, "a bigint, b bigint")


def _links_of_rest(near: DataFrame, n: int, threshold_pct: int) -> DataFrame:
    """Links of neighbours that are not connected with their centre yet (``label`` differs from ``main``).

    Each block of them meets each block of all the centre's neighbours.
    """
    def link(table: pa.Table) -> pa.Table:
        asks = np.array(table["asks"].to_pylist())
        ids, labels = table["doc_id"].to_pylist(), table["label"].to_numpy().copy()
        sets = [shingle_set(x, n) for x in table["text"].to_pylist()]
        others, found = np.flatnonzero(~asks), []
        if not len(others):
            return _pairs([])
        index = Postings([sets[i] for i in others])
        for i in np.flatnonzero(asks):
            if (labels[others] == labels[i]).all():
                continue
            for k in others[index.partners(sets[i], threshold_pct)]:
                if labels[k] != labels[i]:
                    labels[labels == labels[k]] = labels[i]
                    found.append((ids[i], ids[k]))
        return _pairs(found)

    loose = near.where("label != main")
    dealt = near.join(_counted_blocks(loose, "loose_blocks"), "centre").join(
        _counted_blocks(near, "blocks"), "centre")
    rows = ["centre", "loose_block", "block", "asks", "doc_id", "label", "text"]
    asking = dealt.where("label != main").withColumn("loose_block", _block(F.col("loose_blocks"))).withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumn("asks", F.lit(True)).select(*rows)
    asked = dealt.withColumn("block", _block(F.col("blocks"))).withColumn(
        "loose_block", F.explode(F.sequence(F.lit(0), F.col("loose_blocks") - 1))).withColumn(
        "asks", F.lit(False)).select(*rows)
    return asking.union(asked).groupBy("centre", "loose_block", "block").applyInArrow(link, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, n: int = 5, threshold_pct: int = 80) -> DataFrame:
    """Per row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id that links lead to) and ``kept``.

    Documents link when the Jaccard similarity of their sets of ``n``-word shingles is ``threshold_pct`` per cent or
    more. Equal sets always link; of other pairs at the threshold one in ten million is missed, of more similar ones
    fewer. A text without words has an empty set and links with nothing. Rows that repeat an id count as one document
    with all their texts' links. A row without an id gets the class of its equals, or null and is kept if it has none.
    Texts may be of any length; an empty table gives no rows.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    sketches = stored(_sketches(docs, n, bands_for(threshold_pct)), "minhash-sketches")
    equals = stored(sketches.where("digest is not null").groupBy("digest").agg(
        F.min("doc_id").alias("first_id")), "minhash-equals")
    first = equals.where("first_id is not null").select(F.col("first_id").alias("doc_id"), "digest")
    keys = sketches.join(first, ["doc_id", "digest"], "left_semi").select(
        "doc_id", "n_shingles", F.explode("keys").alias("key"))
    centres = keys.groupBy("key").agg(F.min("doc_id").alias("centre"), F.max("doc_id").alias("last")).where(
        "centre != last").select("key", "centre")
    members = keys.join(centres, "key").select("centre", "doc_id", "n_shingles").distinct()
    near = stored(docs.join(members, "doc_id"), "minhash-neighbours")

    direct = stored(_links_with_centres(near, n, threshold_pct), "minhash-links")
    labels = components(direct)
    label = near.join(labels, F.col("doc_id") == F.col("node"), "left").select(
        "centre", "doc_id", "n_shingles", "text", F.coalesce("component", "doc_id").alias("label"))
    main = near.where("doc_id = centre").select("centre").distinct().join(
        labels, F.col("centre") == F.col("node"), "left").select("centre", F.coalesce("component", "centre").alias("main"))
    rest = _links_of_rest(label.join(main, "centre"), n, threshold_pct)
    classes = components(direct.union(rest))

    named = equals.join(classes, F.col("first_id") == F.col("node"), "left").select(
        "digest", F.coalesce("component", "first_id").alias("class"))
    component = F.coalesce("class", "doc_id")
    return sketches.select("doc_id", "n_shingles", "digest").join(named, "digest", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def document_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate classes of all documents, at four fifths of their two-word shingles."""
    return near_duplicates(read(spark, root, "documents"), n=2, threshold_pct=80)
