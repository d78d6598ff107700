"""Contiguous shards of near-equal size that never part equal texts.

Texts are hashed into an ordered row of cells, so equal texts share a cell. The cells' sizes, of which there are at most
``CELLS`` whatever the table, decide the cuts: a binary search finds the smallest capacity at which a greedy pass fits
all cells into the wanted number of shards.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomtext.llm.common import read, stored

CELLS = 1 << 16
#: Rows of a shard are numbered in so many parts at once, dealt by document id.
PARTS = 4096


def minimax_cuts(sizes: list[int], shards: int) -> list[int]:
    """Indexes at which shards 1, 2, ... begin, so that the largest shard is as small as contiguous cuts allow.

    Among such cuts each shard ends as near as it can to an even share of what is left. ``sizes`` may be empty.
    """
    totals = [0, *accumulate(sizes)]
    end = len(sizes)

    def fits(start: int, parts: int, capacity: int) -> bool:
        for _ in range(parts):
            if start == end:
                return True
            start = bisect_right(totals, totals[start] + capacity) - 1
        return start == end

    low, high = max(sizes, default=0), totals[-1]
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(0, shards, middle) else (middle + 1, high)

    cuts, start = [], 0
    for left in range(shards, 1, -1):
        even = totals[start] + (totals[-1] - totals[start]) / left
        last = bisect_right(totals, totals[start] + low) - 1
        above = bisect_left(totals, even)
        near = sorted((min(max(i, start), last) for i in (above - 1, above)), key=lambda i: abs(totals[i] - even))
        start = next((i for i in near if fits(i, left - 1, low)), last)
        cuts.append(start)
    return cuts


def shard_documents(docs: DataFrame, shards: int = 16, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row's shard by size (``bytes`` law) and its gapless place (``slot``) there.

    A row weighs the UTF-8 bytes of its text plus one; a null text weighs one and goes with the empty texts. Repeated
    rows each get a place of their own. A null key is a key like any other. An empty table gives an empty result.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    sized = stored(docs.select(
        F.col(key),
        (F.octet_length(content) + 1).cast("long").alias("size"),
        F.crc32(content.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64(content), F.lit(CELLS)).cast("int").alias("cell"),
        F.pmod(F.xxhash64(F.col(key), F.lit(1)), F.lit(PARTS)).cast("int").alias("part"),
    ), "shard-sizes")
    cells = sized.groupBy("cell").agg(F.sum("size").alias("size")).orderBy("cell").collect()
    starts = [cells[i].cell if i < len(cells) else CELLS for i in minimax_cuts([c["size"] for c in cells], shards)]
    shard = sum((F.when(F.col("cell") >= start, 1).otherwise(0) for start in starts), F.lit(0))
    placed = sized.withColumn("shard", shard)
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # At most shards * PARTS rows, whatever the table.
    offsets = placed.groupBy("shard", "part").count().select(
        "shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first_slot"))
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy(key, "text_crc32", "size"))
    return placed.withColumn("place", place).join(F.broadcast(offsets), ["shard", "part"]).select(
        key, "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("first_slot") + F.col("place") - 1).alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 16 shards of near-equal bytes."""
    return shard_documents(read(spark, root, "documents"))
