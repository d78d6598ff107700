"""Reading tables, stored intermediate results and tokenizer files, shared by the operators of this package."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from loomtext.session import ship_package, table_path, work_path


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` under ``root``, with this package importable in Python workers."""
    ship_package(spark)
    return spark.read.parquet(table_path(root, name))


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared work folder and read again: computed once, and safe when executors are lost."""
    path = work_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A tokenizer's vocabulary file from ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()
