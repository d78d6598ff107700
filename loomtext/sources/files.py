"""File sources and sinks chosen by format or by a path's extension.

Every reader takes a declared schema, every writer a save mode. Delimited
text without a declared schema gets the types that all its values have. CSV
options are set for lossless text: records may span lines, quotes are
doubled, white space is never trimmed, and nulls are distinct from empty
strings and from text that looks like the null mark. Timestamps keep
microseconds in text formats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# Formats by lower-cased extension. 'txt' is delimited text with a header.
FORMAT_BY_EXTENSION = {
    "csv": "csv", "txt": "csv", "json": "json", "parquet": "parquet", "avro": "avro", "orc": "orc",
    "xlsx": "xlsx", "xls": "xls",
}
SAVE_MODES = ("overwrite", "append", "error", "errorifexists", "ignore")
AVRO_SOURCE = "org.apache.spark.sql.avro.AvroFileFormat"
MICROS_TS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
CSV_NULL = "\\N"
# Plain numbers: a leading zero, as in a postcode, makes a value text.
WHOLE_NUMBER = r"^(0|-?[1-9][0-9]*)\z"
NUMBER = r"^(-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?|NaN|-?Infinity)\z"


class UnsupportedFormatError(ValueError):
    """A path whose extension names no readable or writable format."""


def path_extension(path: str) -> str:
    name = path.rstrip("/").rsplit("/", 1)[-1]
    return name.rsplit(".", 1)[-1].lower() if "." in name else ""


def format_of(path: str, fmt: str | None = None) -> str:
    """The format for ``path``: the given one, else its lower-cased extension."""
    key = (fmt or path_extension(path)).lower()
    if key not in FORMAT_BY_EXTENSION:
        raise UnsupportedFormatError(f"unsupported format {key!r} for path {path!r}")
    return FORMAT_BY_EXTENSION[key]


def csv_options(delimiter: str = ",") -> dict:
    return {
        "header": "true", "sep": delimiter, "quote": '"', "escape": '"', "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
        "nullValue": CSV_NULL, "emptyValue": '""', "quoteAll": "true",
        "timestampFormat": MICROS_TS, "timestampNTZFormat": MICROS_TS, "encoding": "UTF-8",
        "mode": "FAILFAST", "unescapedQuoteHandling": "STOP_AT_CLOSING_QUOTE",
    }


def _each_text(df: DataFrame, change) -> DataFrame:
    return df.select(*[change(F.col(f"`{f.name}`")).alias(f.name) if isinstance(f.dataType, StringType)
                       else F.col(f"`{f.name}`") for f in df.schema.fields])


def _guard_null_mark(df: DataFrame) -> DataFrame:
    """Text that reads like the null mark gets one more backslash in the file."""
    return _each_text(df, lambda c: F.when(c.rlike(r"^\\+N\z"), F.concat(F.lit("\\"), c)).otherwise(c))


def _unguard_null_mark(df: DataFrame) -> DataFrame:
    return _each_text(df, lambda c: F.when(c.rlike(r"^\\\\+N\z"), F.substr(c, F.lit(2))).otherwise(c))


def with_found_types(df: DataFrame) -> DataFrame:
    """Columns of text cast to the first of int, bigint, double and string that holds all their values.

    One aggregation looks at every row. A column without values becomes int.
    """
    checks = []
    for i, name in enumerate(df.columns):
        c = F.col(f"`{name}`")
        whole = c.rlike(WHOLE_NUMBER)
        long_ok = whole & c.try_cast("bigint").isNotNull()
        for kind, holds in (("int", whole & c.try_cast("int").isNotNull()), ("bigint", long_ok),
                            ("double", c.rlike(NUMBER) & (~whole | long_ok))):
            checks.append(F.coalesce(F.bool_and(holds), F.lit(True)).alias(f"{i}:{kind}"))
    held = df.agg(*checks).first().asDict() if checks else {}
    kinds = [next((k for k in ("int", "bigint", "double") if held[f"{i}:{k}"]), "string")
             for i in range(len(df.columns))]
    return df.select(*[F.col(f"`{n}`").cast(k).alias(n) for n, k in zip(df.columns, kinds, strict=True)])


def read(spark: SparkSession, path: str, schema: StructType | str | None = None, fmt: str | None = None,
         delimiter: str = ",") -> DataFrame:
    """Read ``path`` in its format (checked before anything is read)."""
    kind = format_of(path, fmt)
    if kind == "xlsx":
        from loomtext.sources.workbook import read_workbooks
        if schema is None:
            raise ValueError("reading workbooks needs a declared schema")
        return read_workbooks(spark, path, schema)
    if kind == "xls":
        raise UnsupportedFormatError(f"'.xls' needs a spreadsheet connector on the classpath: {path!r}")
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if kind == "csv":
        opts = csv_options(delimiter)
        opts["emptyValue"] = ""
        found = _unguard_null_mark(reader.options(**opts).csv(path))
        return found if schema is not None else with_found_types(found)
    if kind == "json":
        return reader.option("timestampNTZFormat", MICROS_TS).option("timestampFormat", MICROS_TS).json(path)
    if kind == "avro":
        return reader.format(AVRO_SOURCE).load(path)
    return reader.format(kind).load(path)


def write(df: DataFrame, path: str, fmt: str | None = None, mode: str = "overwrite", delimiter: str = ",") -> str:
    """Write ``df`` to ``path`` in a format (default: the path's extension)."""
    if mode not in SAVE_MODES:
        raise ValueError(f"unknown save mode {mode!r}")
    kind = format_of(path, fmt)
    if kind == "xlsx":
        from loomtext.sources.workbook import write_workbooks
        write_workbooks(df, path, mode=mode)
        return path
    if kind == "xls":
        raise UnsupportedFormatError(f"'.xls' needs a spreadsheet connector on the classpath: {path!r}")
    writer = df.write.mode(mode)
    if kind == "csv":
        _guard_null_mark(df).write.mode(mode).options(**csv_options(delimiter)).csv(path)
    elif kind == "json":
        writer.option("timestampNTZFormat", MICROS_TS).option("timestampFormat", MICROS_TS).json(path)
    elif kind == "avro":
        writer.format(AVRO_SOURCE).save(path)
    else:
        writer.format(kind).save(path)
    return path


def delta_ready(spark: SparkSession) -> bool:
    extensions = spark.conf.get("spark.sql.extensions", "") or ""
    catalog = spark.conf.get("spark.sql.catalog.spark_catalog", "") or ""
    return ("io.delta.sql.DeltaSparkSessionExtension" in extensions.replace(" ", "").split(",")
            and catalog == "org.apache.spark.sql.delta.catalog.DeltaCatalog")


def write_delta(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Write a Delta table, only when the session has the Delta extension and catalog."""
    if not delta_ready(df.sparkSession):
        raise RuntimeError(
            "Delta output needs spark.sql.extensions=io.delta.sql.DeltaSparkSessionExtension and "
            "spark.sql.catalog.spark_catalog=org.apache.spark.sql.delta.catalog.DeltaCatalog")
    df.write.format("delta").mode(mode).save(path)
    return path


def compact(spark: SparkSession, source: str, target: str, n: int = 1, fmt: str | None = None,
            schema: StructType | None = None, delimiter: str = ",", mode: str = "overwrite") -> str:
    """Rewrite a folder of part files as exactly ``n`` files of the same format.

    A round-robin ``repartition(n)`` gives every output partition rows (when
    there are at least ``n``), and each partition writes one file; CSV files
    each carry their own header.
    """
    kind = fmt or format_of(source)
    df = read(spark, source, schema, fmt=kind, delimiter=delimiter)
    write(df.repartition(n), target, fmt=kind, mode=mode, delimiter=delimiter)
    return target
