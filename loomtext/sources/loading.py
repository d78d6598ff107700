"""Load many input paths, each by the format its extension names."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loomtext.sources import files


def load_by_extension(spark: SparkSession, path: str, schema: StructType, delimiter: str = ",") -> DataFrame:
    """One path read by its lower-cased extension; unknown extensions raise before reading."""
    ext = files.path_extension(path)
    files.format_of(path)
    return files.read(spark, path, schema, delimiter=delimiter).withColumn("source_ext", F.lit(ext))


def load_all_by_extension(spark: SparkSession, paths: list[str], schema: StructType):
    """Union of every readable path; refused paths are returned with their errors."""
    loaded, refused = [], []
    for p in paths:
        try:
            loaded.append(load_by_extension(spark, p, schema))
        except files.UnsupportedFormatError as exc:
            refused.append((p, str(exc)))
    if not loaded:
        raise files.UnsupportedFormatError(f"no readable path among {paths}")
    return reduce(DataFrame.unionByName, loaded), refused
