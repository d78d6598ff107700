"""Prompts that come again take the earlier answer for an hour, also across a stop. All rows are made up for the test."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from loomtext.streaming.answers import stream_prompt_answers

SCHEMA = "prompt_id bigint, kind string, text string, max_new_tokens int, created_at timestamp_ntz"


def expected(rows: list[tuple], minutes: int) -> dict[int, int]:
    newest, taken = {}, {}
    for prompt, kind, text, most, at in sorted(rows, key=lambda r: (r[4], r[0])):
        last = newest.get((kind, text, most))
        if last is None or at - last[1] > minutes * 60:
            last = newest[kind, text, most] = (prompt, at)
        taken[prompt] = last[0]
    return taken


def test_answers_are_used_again_for_an_hour(spark, tmp_path):
    draw = random.Random(5)
    rows = [(i, draw.choice(["a", "b"]), draw.choice(["x", "x ", "", "Y"]), draw.choice([None, 5]), draw.randrange(0, 720) * 60)
            for i in range(300)]
    rows += [(1000, "a", "once", None, 600), (1001, "a", "once", None, 4200), (1002, "a", "once", None, 4201)]
    staged = spark.createDataFrame(rows, "prompt_id bigint, kind string, text string, max_new_tokens int, s bigint").select(
        "prompt_id", "kind", "text", "max_new_tokens", "s", F.expr(
            "timestamp_ntz'2025-01-01' + make_dt_interval(0, 0, 0, s)").alias("created_at"))
    for k in range(5):
        staged.where(F.floor(F.col("s") / 8640) == k).drop("s").coalesce(1).write.parquet(str(tmp_path / "in" / f"s{k}"))
    asked = spark.sparkContext.accumulator(0)

    def answer(new):
        asked.add(new.count())
        return new.select("prompt_id", F.concat_ws("|", "prompt_id", "text", "max_new_tokens").alias("generated"))

    schema = spark.createDataFrame([], SCHEMA).schema
    args = (spark, str(tmp_path / "in" / "s*"), schema, str(tmp_path / "out"), str(tmp_path / "checkpoint"), answer)
    stream_prompt_answers(*args, stop_after_batches=2)
    got = stream_prompt_answers(*args).collect()
    want = expected(rows, 60)
    texts = {r[0]: "|".join(str(x) for x in (r[0], r[2], r[3]) if x is not None) for r in rows}
    assert len(got) == len(rows) and {r.prompt_id: r.answered_by for r in got} == want
    assert all(r.generated == texts[r.answered_by] for r in got)
    assert asked.value >= len(set(want.values()))
    again = stream_prompt_answers(*args)
    assert again.count() == len(rows)
