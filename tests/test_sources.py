"""Database settings, load-by-extension routing and keyed samples."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loomtext.functions.hashing import keyed_sample
from loomtext.sources import files, jdbc


def test_jdbc_options_per_dialect_and_fetch_limit():
    # Made-up connection settings for the test.
    base = {"database": {"type": "postgresql", "host": "db", "port": 5432, "dbname": "shop", "user": "u",
                         "password": "p"}, "query": {"sql": "SELECT id, text FROM t", "fetch_limit": 10}}
    opts = jdbc.jdbc_options(base)
    assert opts["url"] == "jdbc:postgresql://db:5432/shop" and opts["driver"] == "org.postgresql.Driver"
    assert opts["query"] == "SELECT * FROM (SELECT id, text FROM t) AS q LIMIT 10"
    mssql = dict(base, database=dict(base["database"], type="sqlserver"))
    assert jdbc.jdbc_options(mssql)["query"].startswith("SELECT TOP 10 *")
    mysql = dict(base, database=dict(base["database"], type="mysql", url="jdbc:mysql://other/x", driver="d"))
    assert jdbc.jdbc_options(mysql)["url"] == "jdbc:mysql://other/x"
    with pytest.raises(ValueError):
        jdbc.jdbc_options(dict(base, database={"type": "oracle"}))


def test_format_by_extension():
    assert files.format_of("/a/b/rows.TXT") == "csv"
    assert files.format_of("hdfs://nn/x/y.Parquet") == "parquet"
    with pytest.raises(files.UnsupportedFormatError):
        files.format_of("/a/b/noext")


def test_keyed_sample_is_stable_and_keeps_copies_together(spark):
    rows = [(i % 50, f"r{i}") for i in range(400)]
    df = spark.createDataFrame(rows, "review_id long, v string")
    a = {r.review_id for r in df.filter(keyed_sample(F.col("review_id"), 30, 42)).collect()}
    b = {r.review_id for r in df.repartition(7).filter(keyed_sample(F.col("review_id"), 30, 42)).collect()}
    assert a == b and 0 < len(a) < 50
    kept = df.filter(keyed_sample(F.col("review_id"), 30, 42))
    assert kept.count() == 8 * len(a)
    assert df.filter(keyed_sample(F.col("review_id"), 100, 42)).count() == 400
