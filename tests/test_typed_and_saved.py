"""Types of untyped files, cells and texts that formats could lose, and words corrected in place.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from loomtext.operators.porter import stem
from loomtext.plans import formats
from loomtext.plans.corpus_models import checked_texts
from loomtext.plans.text_queries import html_clean
from loomtext.sources import files, workbook
from loomtext.streaming.jobs import stream_daily_word_counts


def test_types_hold_all_values(spark, tmp_path):
    rows = [("1", "1", "1", "007", "\\N", None), ("-2", "3000000000", "2.5E-3", "12", "\\\\N", "a\nb")]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string, e string, f string")
    path = str(tmp_path / "t.csv")
    files.write(df, path)
    back = files.read(spark, path)
    assert [t for _, t in back.dtypes] == ["int", "bigint", "double", "string", "string", "string"]
    assert {tuple(r) for r in back.collect()} == {(1, 1, 1.0, "007", "\\N", None),
                                                 (-2, 3_000_000_000, 0.0025, "12", "\\\\N", "a\nb")}


def test_untyped_table_equals_its_source(spark, sf0001):
    source = spark.read.parquet(f"{sf0001}/wtext_rows.parquet")
    back = formats.csv_inferred_types(spark, sf0001)
    assert back.dtypes == source.dtypes
    assert back.exceptAll(source).isEmpty() and source.exceptAll(back).isEmpty()


def test_workbook_keeps_null_numbers_and_control_characters(spark, tmp_path):
    rows = [(1, "a\x01b"), (None, "_x0001_"), ((1 << 53) + 1, None)]
    df = spark.createDataFrame(rows, "n bigint, t string").coalesce(1)
    workbook.write_workbooks(df, str(tmp_path / "w.xlsx"))
    assert {tuple(r) for r in workbook.read_workbooks(spark, str(tmp_path / "w.xlsx"), df.schema).collect()} == set(rows)


def test_stem_of_a_long_run():
    assert stem("y" * 5_000).startswith("yyy")
    assert [stem(w) for w in ("happy", "sky", "playing", "syzygy")] == ["happi", "sky", "plai", "syzygi"]


def test_words_are_corrected_by_their_neighbours(spark):
    texts = [(k, "red cat sat") for k in range(3)] + [(k, "big car ran") for k in range(3, 7)] + [
        (7, "Red cax sat, big caq ran"), (8, None), (9, "")]
    found = {r.review_id: (r.checked, r.corrections) for r in checked_texts(
        spark.createDataFrame(texts, "review_id int, content string"), "review_id", "content").collect()}
    assert found[7] == (["Red", "cat", "sat", ",", "big", "car", "ran"], 2)
    assert found[0] == (["red", "cat", "sat"], 0)
    assert found[8] == found[9] == ([], 0)


def test_later_version_replaces_one_of_a_closed_day(spark, tmp_path):
    def day(n: int) -> dt.datetime:
        return dt.datetime(2025, 1, n, 12, tzinfo=dt.timezone.utc)

    # Versions of review 1 on days 1 and 9; review 2 closes the first day; review 3 is too late.
    rows = [(1, "apple", 1, 1), (2, "plum", 8, 8), (1, "pear", 9, 9), (3, "fig", 2, 9)]
    schema = "review_id int, content string, unix_review_time bigint, ingested_at timestamp"
    for i, (key, text, written, seen) in enumerate(rows):
        spark.createDataFrame([(key, text, int(day(written).timestamp()), day(seen))], schema).coalesce(1).write.parquet(
            str(tmp_path / "in" / f"s{i}"))
    source = spark.read.parquet(str(tmp_path / "in" / "s0"))
    args = [spark, str(tmp_path / "in" / "s*"), source.schema, *(str(tmp_path / x) for x in ("state", "closed", "cp"))]
    for _ in range(2):  # the second run finds nothing new and reports the same
        counts, dropped = stream_daily_word_counts(*args)
        assert Counter({r.word: r["count"] for r in counts.select("word", F.col("count")).collect()}) == {
            "plum": 1, "pear": 1}
        assert dropped == 1
