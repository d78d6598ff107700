"""Stopped merges, late requests, failed runs and texts that once went wrong. All rows are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loomtext.functions.text import sentence_spans
from loomtext.plans import upsert
from loomtext.plans.requests import check_requests
from loomtext.plans.specs import validate_specs
from loomtext.streaming.jobs import stream_daily_word_counts, stream_request_intake

REQUEST = ("request_id bigint, requested_at timestamp, session_id string, input_type string, input_data string, "
           "model_key string, num_partitions string, df_fraction string, output_save string, save_parquet_only string")


def test_half_written_snapshot_blocks_nothing(spark, tmp_path):
    table = str(tmp_path / "table")
    rows = spark.createDataFrame([(1, 1, "a")], "key int, version int, value string")
    upsert.merge_batch(spark, table, rows, "key", "version")
    (tmp_path / "table" / "snapshot-00000002").mkdir()  # a merge was stopped here
    upsert.merge_batch(spark, table, rows.select("key", F.lit(2).alias("version"), F.lit("b").alias("value")),
                       "key", "version")
    assert [r.value for r in upsert.read_current(spark, table).collect()] == ["b"]


def test_half_written_closed_day_blocks_no_restart(spark, tmp_path):
    reviews = spark.sql("""select id review_id, timestamp_ntz'2025-01-01' + make_dt_interval(cast(5 * id as int)) ingested_at,
        'word' content, unix_seconds(timestamp'2025-01-01') + 5 * 86400 * id unix_review_time from range(3)""")
    for i in range(3):
        reviews.where(f"review_id = {i}").coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
    for batch in range(3):  # an earlier run was stopped while it wrote these
        (tmp_path / "closed" / f"batch-{batch:08d}-stopped").mkdir(parents=True)
        (tmp_path / "closed" / f"batch-{batch:08d}-stopped" / "part-0.parquet").write_text("half")
    counts, dropped = stream_daily_word_counts(spark, str(tmp_path / "in"), reviews.schema, str(tmp_path / "state"),
                                               str(tmp_path / "closed"), str(tmp_path / "checkpoint"))
    assert sorted((r.day.day, r.word, r["count"]) for r in counts.collect()) == [(1, "word", 1), (6, "word", 1), (11, "word", 1)]
    assert dropped == 0


def test_late_requests_are_judged(spark, tmp_path):
    requests = spark.sql("""select id request_id, timestamp'2025-01-01' + make_interval(0, 0, 0, cast(-9 * id as int))
        requested_at, 's' session_id, 'file' input_type, 'd/a.csv' input_data, 'k' model_key, '2' num_partitions,
        '50' df_fraction, 'on' output_save, 'on' save_parquet_only from range(12)""")
    for i in range(4):  # each file holds older requests than the one before
        requests.where(f"request_id between {3 * i} and {3 * i + 2}").coalesce(1).write.mode("append").parquet(
            str(tmp_path / "in"))
    found = stream_request_intake(spark, str(tmp_path / "in"), requests.schema,
                                  spark.createDataFrame([("k",)], "spec_key string"), str(tmp_path / "out"),
                                  str(tmp_path / "checkpoint"))
    assert sorted(r.request_id for r in found.collect()) == list(range(12))


@pytest.mark.parametrize(("fraction", "status"), [
    ("50", "accepted"), (" 5e1 ", "accepted"), ("50d", "rejected"), ("5e1f", "rejected"), ("NaN", "rejected")])
def test_fraction_is_a_number(spark, fraction, status):
    one = spark.createDataFrame([(1, None, "s", "file", "d/a.csv", "k", "2", fraction, "on", None)], REQUEST)
    assert check_requests(one, spark.createDataFrame([("k",)], "spec_key string")).first().status == status


def test_sentence_ends_after_a_contraction(spark):
    df = spark.createDataFrame([("I can't. Then go. J. Smith left.",)], "t string")
    found = df.select(sentence_spans(F.col("t")).alias("s")).first().s
    assert [x.result for x in found] == ["I can't.", "Then go.", "J. Smith left."]


def test_a_control_character_ends_no_sentence(spark):
    df = spark.createDataFrame([("One\0two. Three.",)], "t string")
    found = df.select(sentence_spans(F.col("t")).alias("s")).select("s").collect()[0].s
    assert [(x.begin, x.end, x.result) for x in found] == [(0, 7, "One\0two."), (9, 14, "Three.")]


def test_other_names_of_stages_are_unknown(spark):
    specs = spark.sql("""select 'k' spec_key, 'p' pipeline_name, now() updated_at,
        array(named_struct('name', 'ner_dl_model', 'params', '{}')) stages""")
    assert not validate_specs(specs).first().valid
