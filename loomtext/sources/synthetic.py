"""A repeatable stand-in table in the sample-row layout.

Every value is a function of ``(seed, row_id, column)`` only, through
``xxhash64`` on the JVM, so reruns and any partitioning give identical rows.
Sentence words are drawn from a vocabulary table by a hashed index and
joined back; the Gaussian column uses the Box–Muller transform.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomtext.functions.arrays import explode_rows

COLUMNS = ["row_id", "TextColumn1", "TextColumn2", "IntegerColumn", "FloatColumn", "Category1", "Category2",
           "BinaryColumn", "SmallIntColumn", "ProbabilityColumn", "GaussianColumn"]


def uniform(seed: int, key: Column, name: str) -> Column:
    """A uniform double in [0, 1) from 53 hashed bits of (seed, key, name)."""
    bits = F.xxhash64(F.lit(seed), key, F.lit(name))
    return (F.shiftrightunsigned(bits, 11).cast("double")) / F.lit(float(1 << 53))


def vocabulary(sentences: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct lower-cased words of the given columns, numbered 0.. in code-point order."""
    words = None
    for c in cols:
        w = explode_rows(sentences, [], F.regexp_extract_all(F.lower(F.col(c)), F.lit(r"\p{L}+"), 0), "word")
        words = w if words is None else words.unionByName(w)
    distinct = words.distinct()
    return distinct.withColumn("idx", (F.row_number().over(Window.orderBy("word")) - 1).cast("long"))


def synthetic_rows(spark: SparkSession, vocab: DataFrame, n: int, seed: int = 7) -> DataFrame:
    v = vocab.count()
    if v == 0:
        raise ValueError("the vocabulary is empty")
    base = spark.range(n).withColumnRenamed("id", "row_id")

    def sentence(name: str, lo: int, hi: int) -> DataFrame:
        length = (F.floor(uniform(seed, F.col("row_id"), f"{name}.len") * (hi - lo + 1)) + lo).cast("int")
        slots = explode_rows(base, ["row_id"], F.sequence(F.lit(0), length - 1), "pos")
        picked = slots.withColumn("idx", F.floor(uniform(seed, F.col("row_id") * 64 + F.col("pos"), name) * v)
                                  .cast("long"))
        words = picked.join(vocab, "idx").select("row_id", "pos", "word")
        grouped = words.groupBy("row_id").agg(F.array_sort(F.collect_list(F.struct("pos", "word"))).alias("ws"))
        text = F.array_join(F.transform("ws", lambda x: x["word"]), " ")
        return grouped.select("row_id", F.concat(F.upper(F.substring(text, 1, 1)), F.substring(text, 2, 1 << 30),
                                                 F.lit(".")).alias(name))

    def u(name: str) -> Column:
        return uniform(seed, F.col("row_id"), name)

    u1 = F.greatest(u("GaussianColumn.u1"), F.lit(1e-300))
    gauss = F.sqrt(-2.0 * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u("GaussianColumn.u2"))
    numbers = base.select(
        "row_id",
        (F.floor(u("IntegerColumn") * 1000) + 1).cast("int").alias("IntegerColumn"),
        F.round(F.lit(10.5) + u("FloatColumn") * F.lit(89.4), 2).alias("FloatColumn"),
        F.element_at(F.array(*[F.lit(x) for x in "ABCD"]), (F.floor(u("Category1") * 4) + 1).cast("int")).alias("Category1"),
        F.element_at(F.array(*[F.lit(x) for x in "XYZ"]), (F.floor(u("Category2") * 3) + 1).cast("int")).alias("Category2"),
        F.floor(u("BinaryColumn") * 2).cast("int").alias("BinaryColumn"),
        F.floor(u("SmallIntColumn") * 100).cast("int").alias("SmallIntColumn"),
        F.round(u("ProbabilityColumn"), 3).alias("ProbabilityColumn"),
        F.round(F.lit(50.0) + F.lit(15.0) * gauss, 2).alias("GaussianColumn"),
    )
    out = numbers.join(sentence("TextColumn1", 3, 7), "row_id").join(sentence("TextColumn2", 6, 10), "row_id")
    return out.select(*COLUMNS)
