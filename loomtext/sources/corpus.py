"""Encyclopedia dump: JSON-lines files named ``wiki_*`` in nested folders.

The scan finds every ``wiki_*`` file under a root recursively, skips empty
files, and fails when none with data remain. The conversion keeps articles
whose text holds a long run of ASCII letters and writes one Parquet file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ARTICLE_SCHEMA = "id string, revid string, url string, title string, text string"
DEFAULT_RUN = 30


def dump_files(spark: SparkSession, root: str) -> list[str]:
    """Non-empty ``wiki_*`` files under ``root`` (only names and sizes reach the driver)."""
    listing = (spark.read.format("binaryFile").option("pathGlobFilter", "wiki_*")
               .option("recursiveFileLookup", "true").load(root).select("path", "length"))
    files = [r["path"] for r in listing.filter(F.col("length") > 0).collect()]
    if not files:
        raise FileNotFoundError(f"no non-empty wiki_* file under {root}")
    return sorted(files)


def read_dump(spark: SparkSession, root: str, schema: str = ARTICLE_SCHEMA) -> DataFrame:
    return spark.read.schema(schema).json(dump_files(spark, root))


def letter_run_filter(text_col: str = "text", run: int = DEFAULT_RUN):
    """Text is not null and holds ``run`` or more consecutive ASCII letters."""
    return F.col(text_col).isNotNull() & F.col(text_col).rlike(f"[A-Za-z]{{{run},}}")


def convert_dump(spark: SparkSession, root: str, target: str, run: int = DEFAULT_RUN) -> DataFrame:
    """Kept articles of the dump written as exactly one Parquet file at ``target``."""
    kept = read_dump(spark, root).filter(letter_run_filter("text", run))
    kept.repartition(1).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)
