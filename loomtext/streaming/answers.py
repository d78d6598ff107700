"""Answering prompts as they arrive, with answers that are used again for a while.

Which answer a prompt takes is decided by state kept per distinct prompt: the last new answer and its time. Spark's state
store holds it, and drops it once the stream has passed the time in which the answer may be used again.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from loomtext.functions.times import epoch_micros
from loomtext.plans.upsert import committed_folders
from loomtext.session import stored
from loomtext.streaming.jobs import _run, _stream

#: ``text`` and ``max_new_tokens`` are given only where a new answer is due.
DECIDED = "prompt_id bigint, created bigint, answered_by bigint, text string, max_new_tokens int"
MICROS = 60_000_000


def answers_in_force(created: np.ndarray, ids: np.ndarray, reuse: int, last: tuple[int, int] | None) -> np.ndarray:
    """For prompts of one text in order of time: the prompt whose answer each takes.

    An answer serves for ``reuse`` microseconds after its own prompt; the first prompt after that gets a new one.
    ``last`` is the (prompt, time) of the newest answer so far.
    """
    taken = np.empty_like(ids)
    at = 0
    while True:
        if last is not None:
            end = max(at, int(np.searchsorted(created, last[1] + reuse, side="right")))
            taken[at:end] = last[0]
            at = end
        if at == len(ids):
            return taken
        last = int(ids[at]), int(created[at])


def _decide(reuse: int):
    def decide(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        rows = pd.concat([c[["created", "prompt_id"]] for c in chunks]).sort_values(["created", "prompt_id"])
        last = state.get if state.exists else None
        rows["answered_by"] = answers_in_force(rows["created"].to_numpy(), rows["prompt_id"].to_numpy(), reuse, last)
        new = rows["answered_by"] == rows["prompt_id"]
        if new.any():
            newest = rows[new].iloc[-1]
            last = int(newest["prompt_id"]), int(newest["created"])
            state.update(last)
        state.setTimeoutTimestamp(max((last[1] + reuse) // 1000, state.getCurrentWatermarkMs()) + 1)
        _, text, most = key
        rows["text"] = np.where(new, text, None)
        rows["max_new_tokens"] = pd.array([None if pd.isna(most) or not x else int(most) for x in new], dtype="Int32")
        yield rows[["prompt_id", "created", "answered_by", "text", "max_new_tokens"]]

    return decide


def stream_prompt_answers(spark: SparkSession, source: str, schema: StructType, table: str, checkpoint: str,
                          answer: Callable[[DataFrame], DataFrame], reuse_minutes: int = 60,
                          stop_after_batches: int | None = None) -> DataFrame:
    """(prompt_id, answered_by, generated) for each prompt of the stream, which must arrive in order of ``created_at``.

    A prompt with the kind, text and length limit of one that got a new answer at most ``reuse_minutes`` before takes that
    answer. ``answer`` gets only prompts that need a new one (prompt_id, text, max_new_tokens) and returns ``generated`` by
    prompt_id. Each batch is written once, in a folder of its own under ``table``; one that is replayed after a stop finds
    its folder and adds nothing. Prompts need an id and a time; those a minute or more behind the newest of earlier batches
    are left out.
    """
    reuse = reuse_minutes * MICROS
    base = table.rstrip("/")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        target = f"{base}/batch-{batch_id:08d}"
        earlier = committed_folders(s, f"{base}/batch-*")
        if any(folder.rsplit("/", 1)[1].startswith(f"batch-{batch_id:08d}-") for folder in earlier):
            return
        rows = stored(batch, "decided-prompts")  # the state may be read and changed only once a batch
        since = rows.agg(F.min("created")).first()[0]
        if since is None:
            return
        fresh = answer(rows.where("answered_by = prompt_id").select("prompt_id", "text", "max_new_tokens"))
        known = fresh.select(F.col("prompt_id").alias("answered_by"), "generated")
        if earlier:  # only answers still in force when the batch began
            known = known.unionByName(s.read.parquet(*earlier).where(
                (F.col("created") >= since - reuse) & (F.col("answered_by") == F.col("prompt_id"))).select(
                    "answered_by", "generated"))
        rows.select("prompt_id", "created", "answered_by").join(known, "answered_by", "left").write.parquet(
            f"{target}-{uuid.uuid4().hex[:12]}")

    created = epoch_micros(F.col("created_at"))
    prompts = _stream(spark, source, schema).select(
        "prompt_id", "kind", "text", "max_new_tokens", created.alias("created"),
        F.timestamp_micros(created).alias("at")).withWatermark("at", "1 minute")
    decided = prompts.groupBy("kind", "text", "max_new_tokens").applyInPandasWithState(
        _decide(reuse), DECIDED, "answered_by bigint, created bigint", "append", GroupStateTimeout.EventTimeTimeout)
    _run(decided.writeStream.outputMode("append").foreachBatch(per_batch), checkpoint, stop_after_batches)
    folders = committed_folders(spark, f"{base}/batch-*")
    if not folders:
        return spark.createDataFrame([], "prompt_id bigint, answered_by bigint, generated string")
    return spark.read.parquet(*folders).select("prompt_id", "answered_by", "generated")
