"""Round trips of the input tables through every file format the runs use.

Each job writes a whole table into a fresh folder under the shared work
folder and reads it back with the table's own schema, so a reader can check
that nothing is lost: nulls, empty strings, line breaks, quotes, Unicode,
nested arrays and microsecond timestamps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomtext.session import read_table, work_path
from loomtext.sources import files
from loomtext.sources.synthetic import synthetic_rows, vocabulary


def round_trip(spark: SparkSession, df: DataFrame, fmt: str, label: str, delimiter: str = ",") -> DataFrame:
    folder = work_path(spark, label) + f".{fmt}"
    files.write(df, folder, fmt=fmt, delimiter=delimiter)
    back = files.read(spark, folder, df.schema, fmt=fmt, delimiter=delimiter)
    return back.select(*df.columns)


def csv_round_trip(spark: SparkSession, root: str, delimiter: str = ",") -> DataFrame:
    return round_trip(spark, read_table(spark, root, "reviews"), "csv", "reviews-csv", delimiter)


def txt_as_csv_scan(spark: SparkSession, root: str, delimiter: str = "|") -> DataFrame:
    """'.txt' inputs are delimited text with a header row, read by extension."""
    rows = read_table(spark, root, "wtext_rows")
    folder = work_path(spark, "wtext") + ".txt"
    files.write(rows, folder, delimiter=delimiter)
    return files.read(spark, folder, rows.schema, delimiter=delimiter)


def csv_inferred_types(spark: SparkSession, root: str, delimiter: str = ",") -> DataFrame:
    """Delimited files that carry no schema: each column is given the type that all its values have."""
    folder = work_path(spark, "wtext-untyped") + ".csv"
    files.write(read_table(spark, root, "wtext_rows"), folder, delimiter=delimiter)
    return files.read(spark, folder, delimiter=delimiter)


def json_round_trip(spark: SparkSession, root: str) -> DataFrame:
    return round_trip(spark, read_table(spark, root, "wiki_dump"), "json", "wiki-json")


def parquet_nested_round_trip(spark: SparkSession, root: str) -> DataFrame:
    return round_trip(spark, read_table(spark, root, "ner_sentences"), "parquet", "ner-parquet")


def avro_round_trip(spark: SparkSession, root: str) -> DataFrame:
    return round_trip(spark, read_table(spark, root, "reviews"), "avro", "reviews-avro")


def orc_round_trip(spark: SparkSession, root: str) -> DataFrame:
    return round_trip(spark, read_table(spark, root, "ner_sentences"), "orc", "ner-orc")


def workbook_round_trip(spark: SparkSession, root: str) -> DataFrame:
    return round_trip(spark, read_table(spark, root, "wtext_rows"), "xlsx", "wtext-xlsx")


def delta_sink_guard(spark: SparkSession, root: str) -> DataFrame:
    """Try to write current review rows as Delta; report whether the session allowed it."""
    reviews = read_table(spark, root, "reviews")
    target = work_path(spark, "reviews-delta")
    try:
        files.write_delta(reviews, target)
        written, error = True, None
    except RuntimeError as exc:
        written, error = False, str(exc)
    summary = reviews.agg(F.count(F.lit(1)).alias("input_rows"))
    return summary.select(F.lit("delta").alias("format"), F.lit(target).alias("path"),
                          F.lit(written).alias("written"), F.lit(error).cast("string").alias("error"),
                          F.col("input_rows").cast("bigint"))


def synthetic_text_table(spark: SparkSession, root: str, n: int | None = None, seed: int = 7) -> DataFrame:
    """As many synthetic rows as the sample table holds, words drawn from its sentences."""
    sample = read_table(spark, root, "wtext_rows")
    vocab = vocabulary(sample, ["TextColumn1", "TextColumn2"])
    rows = n if n is not None else sample.count()
    return synthetic_rows(spark, vocab, rows, seed)
