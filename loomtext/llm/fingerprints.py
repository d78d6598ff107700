"""Fingerprints that keep edit distance: a randomised embedding, sampled, banded and verified.

All texts take the same random walk over their characters. At each step the walk writes down the character it stands on,
and a coin shared by all texts for this step and character says whether it moves on. Two walks over similar texts fall
out of step at an edit and soon meet again, so few edits leave most written steps equal: edit distance becomes Hamming
distance. A fingerprint samples the written steps. Texts whose fingerprints share a band are candidates, and the share
of equal places verifies them.
"""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomtext.llm.common import read, stored
from loomtext.llm.components import components
from loomtext.llm.shingles import mix

#: Sampled places of a fingerprint, two hexadecimal digits each, and how many of them make a band.
SLOTS = 64
BAND = 4
#: Texts that share a band are compared in blocks of about so many, each pair of blocks in a task.
BLOCK = 2_000
#: Walks left when it is faster to finish them one by one.
FEW = 12
_LOW = (1 << 64) - 1


@lru_cache(maxsize=8)
def _sampled(limit: int) -> dict[int, list[int]]:
    """The slots to set at each step below ``limit``.

    A slot keeps what was written at the last of its steps that a walk reaches. These steps are drawn so that it is any
    step of the walk with equal chance, however long the walk, and the same step for walks of about equal length.
    """
    found = defaultdict(list)
    for slot in range(SLOTS):
        step, draw = 1, 0
        while step < limit:
            found[step].append(slot)
            chance = (int(mix(np.array([slot * 1_000_003 + draw], np.uint64))[0]) + 1) / (1 << 64)
            step, draw = int(step / chance) + 1, draw + 1
    return dict(found)


def fingerprints(texts: list[str]) -> np.ndarray:
    """A row of ``SLOTS`` bytes for each text; zeros for an empty one."""
    raw = [np.frombuffer(t.encode("utf-32-le", "surrogatepass"), dtype=np.uint32) for t in texts]
    sizes = np.array([len(r) + 1 for r in raw])
    content = np.zeros(int(sizes.sum()), dtype=np.uint32)  # a 0 ends each text
    starts = np.cumsum(sizes) - sizes
    for start, r in zip(starts, raw, strict=True):
        content[start: start + len(r)] = r + 1
    out = np.zeros((len(texts), SLOTS), dtype=np.uint8)
    limit = 1 << (4 * int(sizes.max()) + 64).bit_length()
    sampled = _sampled(limit)
    rows, at = np.arange(len(texts)), starts.copy()
    last = np.zeros(len(texts), dtype=np.uint64)  # the last eight written characters
    step = 0
    while len(rows) > FEW:
        coins = mix(np.arange(step + 1, step + 129, dtype=np.uint64))
        for coin in coins:
            step += 1
            here = content[at].astype(np.uint64)
            last = (last << np.uint64(8)) | (here & np.uint64(255))
            if step in sampled:
                live = here > 0
                out[np.ix_(rows[live], sampled[step])] = (mix(last[live]) >> np.uint64(56)).astype(np.uint8)[:, None]
            at += ((coin >> (here & np.uint64(63))) & np.uint64(1)).astype(np.int64) * (here > 0)
        going = content[at] > 0
        rows, at, last = rows[going], at[going], last[going]
    for row, place, written in zip(rows.tolist(), at.tolist(), last.tolist(), strict=True):
        text, now, i = content[place: starts[row] + sizes[row]].tolist(), step, 0
        while text[i]:
            for coin in mix(np.arange(now + 1, now + 4097, dtype=np.uint64)).tolist():
                here = text[i]
                if not here:
                    break
                now += 1
                written = (written << 8 | here & 255) & _LOW
                if now in sampled:
                    out[row, sampled[now]] = int(mix(np.array([written], np.uint64))[0]) >> 56
                i += coin >> (here & 63) & 1
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The share of equal places of fingerprints, between 0 and 1."""
    return (a == b).mean(axis=-1)


def _in_order(docs: DataFrame, parts: int) -> DataFrame:
    """``docs`` (doc_id, text) dealt in ranges of ids; each range also holds the first row of the next, marked.

    The last range holds the first row of all. Only one row per range travels twice.
    """
    bounds = docs.agg(F.percentile_approx("doc_id", [i / parts for i in range(1, parts)], 10_000)).first()[0] or []

    def place(c: Column) -> Column:
        return sum((F.when(c > b, 1).otherwise(0) for b in sorted(set(bounds))), F.lit(0))

    firsts = docs.withColumn("part", place(F.col("doc_id"))).groupBy("part").agg(
        F.min(F.struct("doc_id", F.xxhash64("text").alias("h"))).alias("first")).orderBy("part").collect()
    if not firsts:
        return docs.select(F.lit(0).alias("part"), F.lit(False).alias("guest"), "doc_id", "text")
    before = docs.sparkSession.createDataFrame(
        [(r.first.doc_id, r.first.h, firsts[i - 1].part) for i, r in enumerate(firsts)],
        "first_id bigint, first_hash bigint, before int")
    own = docs.withColumn("part", place(F.col("doc_id"))).join(
        F.broadcast(before), F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.xxhash64("text") == F.col("first_hash")),
        "left")
    homes = F.when(F.col("before").isNull(), F.array(F.struct(F.col("part"), F.lit(False).alias("guest")))).otherwise(
        F.array(F.struct(F.col("part"), F.lit(False).alias("guest")),
                F.struct(F.col("before").alias("part"), F.lit(True).alias("guest"))))
    return own.select(F.explode(homes).alias("home"), "doc_id", "text").select("home.*", "doc_id", "text")


def edited_likeness(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text and of its edited copy, whose second half is the next document's beginning.

    The next document has the next larger ``doc_id``, the first one follows the last. Null ids come first; rows that
    repeat an id are ordered by a hash of their text. A null text counts as an empty one.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = _in_order(docs.select("doc_id", "text"), parts).repartition(parts, "part").sortWithinPartitions(
        "part", "guest", "doc_id", F.xxhash64("text"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the last row of a batch waits for its follower
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if held is None else pa.concat_tables([held, table])
            held = table.slice(len(table) - 1)
            if len(table) > 1:
                yield from compare(table)

    def compare(table: pa.Table) -> Iterator[pa.RecordBatch]:
        texts = [x or "" for x in table["text"].to_pylist()]
        guests = table["guest"].to_pylist()
        kept = [i for i in range(len(texts) - 1) if not guests[i]]
        if not kept:
            return
        edited = [texts[i][:len(texts[i]) - len(texts[i]) // 2] + texts[i + 1][:len(texts[i]) // 2] for i in kept]
        own, other = fingerprints(texts), fingerprints(edited)
        at = np.array(kept)
        yield pa.RecordBatch.from_arrays([
            table["doc_id"].combine_chunks().take(pa.array(kept)),
            pa.array([len(texts[i]) for i in kept], pa.int64()),
            pa.array([hashlib.sha256(x.encode("utf-8", "surrogatepass")).hexdigest() for x in edited]),
            pa.array([own[i].tobytes().hex() for i in kept]), pa.array([x.tobytes().hex() for x in other]),
            pa.array(likeness(own[at], other)), pa.array(likeness(own[at], own[at + 1]))],
            ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    return ordered.mapInArrow(
        rows, "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
              "near_edited double, near_next double")


def _equal_places(a: Column, b: Column) -> Column:
    return sum(((F.substring(a, i + 1, 1) == F.substring(b, i + 1, 1)).cast("int") for i in range(SLOTS)), F.lit(0))


def _missing_links(members: DataFrame, nodes: DataFrame, known: DataFrame, least: int) -> DataFrame:
    """Links (a, b) between texts that share a band and are not connected by ``known`` yet.

    ``members`` (band, node, size) holds each band's texts, whose links with the smallest of them are known.
    """
    joined = members.where("size > 2").join(known, "node", "left").select(
        "band", "node", "size", F.coalesce("component", "node").alias("component"))
    open_bands = joined.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where(
        "low != high").select("band")
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    dealt = joined.join(open_bands, "band").join(nodes.select("node", "print"), "node").withColumn(
        "block", F.pmod(F.xxhash64("node"), blocks).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), blocks - 1))).select(
        "band", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "node",
        "component", "print")

    def link(table: pa.Table) -> pa.Table:
        prints = np.frombuffer(b"".join(table["print"].to_pylist()), dtype=np.uint8).reshape(-1, SLOTS)
        nodes, label, blocks = (table[c].to_numpy().copy() for c in ("node", "component", "block"))
        low, high = table["low"][0].as_py(), table["high"][0].as_py()
        others, found = np.flatnonzero(blocks == high), []
        for row in np.flatnonzero(blocks == low):
            rest = others[(label[others] != label[row]) & ((others > row) | (low != high))]
            for other in rest[np.count_nonzero(prints[rest] == prints[row], axis=1) >= least]:
                if label[other] != label[row]:
                    label[label == label[other]] = label[row]
                    found.append((nodes[row], nodes[other]))
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    return dealt.groupBy("band", "low", "high").applyInArrow(link, "a bigint, b bigint")


def similar_texts(prints: DataFrame, least: float = 0.8) -> DataFrame:
    """``prints`` (doc_id, fingerprint and any others) with ``group_id``, the smallest id of the texts that links connect.

    Texts link when the share of equal places is ``least`` or more, which has to leave fewer unequal places than there
    are bands: then linked texts always have an equal band. In each band all are compared with the smallest first, and
    then those with each other that are not connected yet.
    """
    equal = math.ceil(least * SLOTS)
    needed = SLOTS - equal + 1  # so many bands cannot all hold an unequal place
    if needed > SLOTS // BAND:
        raise ValueError(f"bands do not find all texts that are {least} alike")
    prints = stored(prints, "fingerprints")
    nodes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).select(
        F.monotonically_increasing_id().alias("node"), F.unhex("fingerprint").alias("print"), "first_id"), "different")
    bands = F.array(*[F.conv(F.hex(F.substring("print", k * BAND + 1, BAND)), 16, 10).cast("bigint") + F.lit(k << 8 * BAND)
                      for k in range(needed)])
    banded = nodes.select("node", F.explode(bands).alias("band"))
    shared = banded.groupBy("band").agg(F.min("node").alias("centre"), F.count("*").alias("size")).where("size > 1")
    members = stored(banded.join(shared, "band"), "bands")
    stars = members.where("node != centre").select("node", "centre").distinct().join(
        nodes.select("node", "print"), "node").join(
        nodes.select(F.col("node").alias("centre"), F.col("print").alias("other")), "centre").where(
        _equal_places(F.col("print"), F.col("other")) >= equal)
    known = components(stars.select(F.col("node").alias("a"), F.col("centre").alias("b")))
    links = _missing_links(members, nodes, known, equal)
    groups = components(links.union(known.select("node", "component")))
    firsts = groups.join(nodes, "node").groupBy("component").agg(F.min("first_id").alias("group_id"))
    named = nodes.join(groups.join(firsts, "component"), "node", "left").select(
        F.hex("print").alias("fingerprint"), F.coalesce("group_id", "first_id").alias("group_id"))
    return prints.join(named.withColumn("fingerprint", F.lower("fingerprint")), "fingerprint").select(
        *prints.columns, "group_id")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents and of their edited copies, and the groups of documents that are alike."""
    return similar_texts(edited_likeness(read(spark, root, "documents")))
