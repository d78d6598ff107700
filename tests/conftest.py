"""Shared fixtures: one local Spark session and the folder of test tables.

TEST_DATA_DIR names the folder holding sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import os

import duckdb
import pytest

from loomtext.session import local_session

TABLES = ["reviews", "wtext_rows", "wiki_dump", "ner_sentences", "gazetteer", "lemma_forms", "parallel_pairs",
          "qa_items", "prompts", "pipeline_specs", "run_requests", "spark_events", "documents", "labels", "pages",
          "conversations"]


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores=8)
    yield s


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_dir(), "odd")


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def rows_equal(spark_df, duck_rows, cols, float_digits: int = 6):
    """Compare as multisets after rounding floats."""
    def norm(v):
        if isinstance(v, float):
            return round(v, float_digits)
        if hasattr(v, "item"):
            return v.item()
        return v
    a = sorted((tuple(norm(r[c]) for c in cols) for r in spark_df.collect()), key=repr)
    b = sorted((tuple(norm(x) for x in r) for r in duck_rows), key=repr)
    return a, b
