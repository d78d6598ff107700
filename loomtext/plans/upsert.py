"""A persistent table keyed by one column, merged batch by batch.

Merging keeps, per key, the row with the latest version column; a row with
an equal version is the same row. That merge is associative, commutative
and idempotent, so batches may arrive in any order and any number of
times. Each merge writes a complete new snapshot folder; a snapshot counts
only once Spark has committed it (its ``_SUCCESS`` marker exists), so a
stopped merge leaves nothing readable and the previous snapshot stays
current. Earlier snapshots are left in place for the operator to expire.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomtext.session import work_path
from loomtext.functions.times import utc_date


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p, jvm


def committed_folders(spark: SparkSession, pattern: str) -> list[str]:
    """The folders matching ``pattern`` whose write has finished. Errors of the storage are raised, not read as absence."""
    fs, marks, _ = _fs(spark, f"{pattern.rstrip('/')}/_SUCCESS")
    return sorted(s.getPath().getParent().toString() for s in fs.globStatus(marks) or [])


def committed_snapshots(spark: SparkSession, table: str) -> list[int]:
    fs, root, jvm = _fs(spark, table)
    if not fs.exists(root):
        return []
    versions = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("snapshot-") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            versions.append(int(name.split("-", 1)[1]))
    return sorted(versions)


def next_snapshot(spark: SparkSession, table: str) -> int:
    """A number after every snapshot folder there is, so one that a stopped merge left half-written blocks nothing."""
    fs, root, _ = _fs(spark, table)
    names = [s.getPath().getName() for s in fs.listStatus(root)] if fs.exists(root) else []
    return 1 + max([int(n.split("-", 1)[1]) for n in names if n.startswith("snapshot-")], default=0)


def read_current(spark: SparkSession, table: str, schema=None) -> DataFrame | None:
    versions = committed_snapshots(spark, table)
    if not versions:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{table.rstrip('/')}/snapshot-{versions[-1]:08d}")


def latest_per_key(rows: DataFrame, key: str, version: str) -> DataFrame:
    cols = [c for c in rows.columns if c != key]
    merged = rows.groupBy(key).agg(F.max_by(F.struct(*cols), F.col(version)).alias("r"))
    return merged.select(key, *[F.col(f"r.{c}").alias(c) for c in cols])


def merge_batch(spark: SparkSession, table: str, batch: DataFrame, key: str, version: str) -> int:
    """Merge ``batch`` into the keyed table; returns the new snapshot number."""
    current = read_current(spark, table, batch.schema)
    rows = batch if current is None else current.select(*batch.columns).unionByName(batch)
    merged = latest_per_key(rows, key, version)
    nxt = next_snapshot(spark, table)
    merged.write.mode("errorifexists").parquet(f"{table.rstrip('/')}/snapshot-{nxt:08d}")
    return nxt


def merge_batches_by_day(spark: SparkSession, reviews: DataFrame, table_dir: str | None = None,
                         groups: int = 2, replay: bool = True) -> DataFrame:
    """Apply the reviews, split by UTC ingestion day, to a keyed table, then replay one group.

    Days are applied in ``groups`` merges (each a set of whole days, which
    the order-free merge allows) and the first group is applied again to
    show that a replayed batch changes nothing.
    """
    table = table_dir or work_path(spark, "reviews-keyed")
    day = utc_date(F.col("ingested_at"))
    bucket = F.abs(F.hash(day)) % groups
    staged = reviews.withColumn("__group", bucket)
    for g in list(range(groups)) + ([0] if replay else []):
        merge_batch(spark, table, staged.filter(F.col("__group") == g).drop("__group"), "review_id", "ingested_at")
    return read_current(spark, table).select(*reviews.columns)


def snapshot_path(table: str, version: int) -> str:
    return os.path.join(table, f"snapshot-{version:08d}")
