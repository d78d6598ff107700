"""How many tasks and executors each application kept busy at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomtext.functions.times import epoch_micros
from loomtext.plans.events import load_events

RUN = ["app_id", "stage_id", "stage_attempt", "task_id", "task_attempt"]


def levels(changes: DataFrame, keys: list[str]) -> DataFrame:
    """The running total of ``change`` per key in order of ``ts``: keys, ts, change, level and ``until``, the next moment.

    ``changes`` has the keys, ``ts`` and ``change``. Totals run within hours and over the hours' sums, so an application
    that goes on for months is not summed up in one task.
    """
    moments = changes.groupBy(*keys, "ts").agg(F.sum("change").alias("change")).withColumn(
        "hour", F.floor(epoch_micros(F.col("ts")) / 3_600_000_000))
    over_hours = Window.partitionBy(*keys).orderBy("hour")
    hours = moments.groupBy(*keys, "hour").agg(F.sum("change").alias("total"), F.min("ts").alias("first")).select(
        *keys, "hour", (F.sum("total").over(over_hours) - F.col("total")).alias("before"),
        F.lead("first").over(over_hours).alias("later"))
    within = Window.partitionBy(*keys, "hour").orderBy("ts")
    return moments.withColumn("own", F.sum("change").over(within)).withColumn("next", F.lead("ts").over(within)).join(
        hours, [*keys, "hour"]).select(*keys, "ts", "change", (F.col("before") + F.col("own")).alias("level"),
                                       F.coalesce("next", "later").alias("until"))


def _changes(runs: DataFrame, *keys: str) -> DataFrame:
    ends = F.array(F.struct(F.col("begun").alias("ts"), F.lit(1).alias("change")),
                   F.struct(F.col("ended").alias("ts"), F.lit(-1).alias("change")))
    return runs.select(*keys, F.explode(ends).alias("e")).select(*keys, "e.*")


def executor_use(events: DataFrame) -> DataFrame:
    """Per application: peak_tasks, peak_at (its first moment), peak_executors, busy_sec and mean_tasks.

    ``events`` are unique task lines. A run lasts from its earliest start up to its latest end; runs that lack either, or
    have no duration, are left out. Runs on an unknown executor count as tasks only.
    """
    started = F.col("event") == "SparkListenerTaskStart"
    runs = events.dropna(subset=RUN).groupBy(*RUN).agg(
        F.min(F.when(started, F.col("ts"))).alias("begun"), F.max(F.when(~started, F.col("ts"))).alias("ended"),
        F.min("executor_id").alias("executor_id")).where("begun < ended")
    tasks = levels(_changes(runs, "app_id"), ["app_id"])
    busy = F.when(F.col("level") > 0, epoch_micros(F.col("until")) - epoch_micros(F.col("ts")))
    # The weighted levels add up to the summed duration of all runs.
    use = tasks.groupBy("app_id").agg(
        F.max("level").alias("peak_tasks"), F.min_by("ts", F.struct(-F.col("level"), "ts")).alias("peak_at"),
        F.sum(busy).alias("busy"), F.sum(busy * F.col("level")).alias("work"))

    per_executor = levels(_changes(runs.where("executor_id is not null"), "app_id", "executor_id"), ["app_id", "executor_id"])
    was_busy = F.col("level") - F.col("change") > 0
    turns = per_executor.select("app_id", "ts", ((F.col("level") > 0).cast("int") - was_busy.cast("int")).alias("change"))
    executors = levels(turns, ["app_id"]).groupBy("app_id").agg(F.max("level").alias("peak_executors"))
    return use.join(executors, "app_id", "left").select(
        "app_id", "peak_tasks", "peak_at", F.coalesce("peak_executors", F.lit(0)).cast("bigint").alias("peak_executors"),
        (F.col("busy") / 1e6).alias("busy_sec"), (F.col("work") / F.col("busy")).alias("mean_tasks"))


def executor_use_report(spark: SparkSession, root: str) -> DataFrame:
    """How many executors each application could use, from its event log."""
    return executor_use(load_events(spark, root, ["TaskStart", "TaskEnd"]))


# Reference SQL (DuckDB, tables as views).
EXECUTOR_USE_SQL = """
WITH e AS (SELECT DISTINCT ON (app_id, line_no) * FROM spark_events
           WHERE event IN ('SparkListenerTaskStart', 'SparkListenerTaskEnd')),
r AS (SELECT app_id, min(ts) FILTER (WHERE event = 'SparkListenerTaskStart') AS b,
             max(ts) FILTER (WHERE event = 'SparkListenerTaskEnd') AS t, min(executor_id) AS x
      FROM e WHERE app_id IS NOT NULL AND stage_id IS NOT NULL AND stage_attempt IS NOT NULL
               AND task_id IS NOT NULL AND task_attempt IS NOT NULL
      GROUP BY app_id, stage_id, stage_attempt, task_id, task_attempt),
runs AS (SELECT * FROM r WHERE b < t),
moments AS (SELECT a.app_id, a.b AS ts, count(*) AS tasks, count(DISTINCT o.x) AS executors
            FROM (SELECT DISTINCT app_id, b FROM runs) a
            JOIN runs o ON o.app_id = a.app_id AND o.b <= a.b AND o.t > a.b GROUP BY 1, 2),
d AS (SELECT app_id, ts, sum(c) AS c FROM (SELECT app_id, b AS ts, 1 AS c FROM runs
      UNION ALL SELECT app_id, t, -1 FROM runs) GROUP BY 1, 2),
l AS (SELECT app_id, ts, sum(c) OVER w AS n, lead(ts) OVER w AS later FROM d WINDOW w AS (PARTITION BY app_id ORDER BY ts)),
busy AS (SELECT app_id, sum(epoch_us(later) - epoch_us(ts)) / 1e6 AS s FROM l WHERE n > 0 GROUP BY 1),
work AS (SELECT app_id, sum(epoch_us(t) - epoch_us(b)) / 1e6 AS s FROM runs GROUP BY 1)
SELECT app_id, max(tasks) AS peak_tasks, arg_min(ts, (-tasks, ts)) AS peak_at, max(executors) AS peak_executors,
       any_value(busy.s) AS busy_sec, any_value(work.s) / any_value(busy.s) AS mean_tasks
FROM moments JOIN busy USING (app_id) JOIN work USING (app_id) GROUP BY app_id
"""
