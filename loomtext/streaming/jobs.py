"""Structured Streaming versions of the annotation, word-count, metrics and intake jobs.

Every job reads a folder of Parquet files as a stream, keeps its progress in
a checkpoint location, and writes through ``foreachBatch`` into a keyed
table (see :mod:`loomtext.plans.upsert`) whose merge is idempotent, so a
micro-batch replayed after a restart changes nothing. Restarting with the
same checkpoint resumes without loss or repeats.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loomtext.functions.arrays import explode_rows
from loomtext.functions.text import word_tokens
from loomtext.functions.times import date_of_epoch_seconds, epoch_micros
from loomtext.plans.upsert import committed_folders, latest_per_key, merge_batch, read_current


def _stream(spark: SparkSession, source: str, schema: StructType, files_per_batch: int = 1) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)


def _run(query_builder, checkpoint: str, stop_after_batches: int | None = None):
    """Start the stream, process what is available, stop. ``stop_after_batches`` simulates a stop."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    if stop_after_batches is None:
        q.awaitTermination()
    else:
        while q.lastProgress is None or q.lastProgress.get("batchId", -1) + 1 < stop_after_batches:
            if not q.isActive:
                break
            q.awaitTermination(0.2)
        q.stop()
    return q


def stream_review_lemmas(spark: SparkSession, source: str, schema: StructType, table: str, checkpoint: str,
                         annotate, stop_after_batches: int | None = None) -> DataFrame:
    """Annotate arriving reviews and upsert (review_id, lemmas, ingested_at) by latest ingestion.

    ``annotate(batch_df) -> DataFrame(review_id, lemmas)`` is applied to the
    latest version of each review within the micro-batch.
    """
    def per_batch(batch: DataFrame, _batch_id: int):
        latest = latest_per_key(batch.select("review_id", "content", "ingested_at"), "review_id", "ingested_at")
        lemmas = annotate(latest.select("review_id", "content"))
        rows = lemmas.join(latest.select("review_id", "ingested_at"), "review_id")
        merge_batch(batch.sparkSession, table, rows.select("review_id", "lemmas", "ingested_at"),
                    "review_id", "ingested_at")

    builder = _stream(spark, source, schema).writeStream.foreachBatch(per_batch)
    _run(builder, checkpoint, stop_after_batches)
    return read_current(spark, table)


def stream_daily_word_counts(spark: SparkSession, source: str, schema: StructType, table: str, closed: str,
                             checkpoint: str, late_days: int = 2) -> tuple[DataFrame, int]:
    """Per (review day, word) counts; rows later than ``late_days`` after their day are dropped.

    State holds, per review_id, the words of its accepted row with the
    latest ingestion, but only for days still open: once the stream has
    passed a day's end plus the lateness limit, that day's rows move to
    ``closed``, which batches never read. The final counts take each review's
    latest row from both, so a later version on another day replaces one
    whose day has closed.
    Returns the final counts and the number of dropped late rows, which is
    stored beside ``closed`` batch by batch and so outlives a restart.
    """
    late = f"{closed.rstrip('/')}-late"

    def per_batch(batch: DataFrame, _batch_id: int):
        s = batch.sparkSession
        day = date_of_epoch_seconds(F.col("unix_review_time"))
        limit = (F.unix_date(day).cast("long") + 1 + late_days) * 86_400_000_000
        tagged = batch.select("review_id", "ingested_at", "content", day.alias("day"),
                              (epoch_micros(F.col("ingested_at")) <= limit).alias("ok"))
        tagged.filter(~F.col("ok")).agg(F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(
            f"{late}/batch-{_batch_id:08d}")
        accepted = tagged.filter("ok").select("review_id", "ingested_at", "day",
                                              word_tokens(F.col("content"), "letter").alias("words"))
        merge_batch(s, table, accepted, "review_id", "ingested_at")
        state = read_current(s, table)
        horizon = batch.agg(F.max(epoch_micros(F.col("ingested_at")))).first()[0]
        if horizon is None or state is None:
            return
        open_until = (F.unix_date(F.col("day")).cast("long") + 1 + late_days) * 86_400_000_000
        finished = state.filter(open_until < F.lit(horizon))
        if finished.limit(1).count():
            # A replayed batch finds its rows committed and skips them; what a stopped write left behind is never read.
            target = f"{closed.rstrip('/')}/batch-{_batch_id:08d}"
            if not committed_folders(s, f"{target}-*"):
                finished.write.mode("errorifexists").parquet(f"{target}-{uuid.uuid4().hex[:12]}")
            keep = state.filter(open_until >= F.lit(horizon))
            merge_from_scratch(s, table, keep)

    builder = _stream(spark, source, schema).writeStream.foreachBatch(per_batch)
    _run(builder, checkpoint)
    rows = read_current(spark, table)
    if rows is None:
        return spark.createDataFrame([], "day date, word string, count bigint"), 0
    if folders := committed_folders(spark, f"{closed.rstrip('/')}/batch-*"):
        rows = rows.unionByName(spark.read.parquet(*folders))
    latest = latest_per_key(rows, "review_id", "ingested_at")
    dropped = spark.read.parquet(f"{late}/batch-*").agg(F.sum("rows")).first()[0]
    return explode_rows(latest, ["day"], F.col("words"), "word").groupBy("day", "word").agg(
        F.count(F.lit(1)).alias("count")), dropped


def merge_from_scratch(spark: SparkSession, table: str, rows: DataFrame) -> None:
    """Write ``rows`` as the next snapshot of the keyed state (days that closed are left out)."""
    from loomtext.plans.upsert import next_snapshot
    nxt = next_snapshot(spark, table)
    rows.write.mode("errorifexists").parquet(f"{table.rstrip('/')}/snapshot-{nxt:08d}")


def stream_stage_metrics(spark: SparkSession, source: str, schema: StructType, lines_table: str, checkpoint: str,
                         run_tag: str = "run") -> DataFrame:
    """Keep the unique event lines as they arrive; stage metrics are recomputed from them."""
    from loomtext.plans.events import stage_metrics

    def per_batch(batch: DataFrame, _batch_id: int):
        merge_batch(batch.sparkSession, lines_table, batch.dropDuplicates(["app_id", "line_no"])
                    .withColumn("__line", F.concat_ws(":", "app_id", F.col("line_no").cast("string"))),
                    "__line", "line_no")

    builder = _stream(spark, source, schema).writeStream.foreachBatch(per_batch)
    _run(builder, checkpoint)
    lines = read_current(spark, lines_table).drop("__line")
    return stage_metrics(lines, run_tag)


def stream_request_intake(spark: SparkSession, source: str, schema: StructType, specs: DataFrame, sink: str,
                          checkpoint: str) -> DataFrame:
    """Judge each request_id once on first arrival; append outcomes to a Parquet sink."""
    from loomtext.plans.requests import check_requests
    keys = specs.select("spec_key").distinct()
    # Copies are told apart from new requests by what the sink holds, however late they arrive.
    stream = _stream(spark, source, schema)

    def per_batch(batch: DataFrame, _batch_id: int):
        done = batch.sparkSession.read.parquet(sink).select("request_id") if committed_folders(
            batch.sparkSession, sink) else None
        fresh = batch if done is None else batch.join(done, "request_id", "left_anti")
        check_requests(fresh, keys).write.mode("append").parquet(sink)

    builder = stream.writeStream.foreachBatch(per_batch)
    _run(builder, checkpoint)
    return spark.read.parquet(sink)
