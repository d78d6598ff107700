"""Run requests as typed into the run form: checking, routing and usage.

A request is judged before any of its input is read: type, spec key,
partitions, sample fraction and file format, in that order; the first
failure is the reason. Accepted file requests get their routed output name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomtext.functions.times import month_start, utc_date
from loomtext.session import read_table

# File formats a run can read, by lower-cased extension.
READABLE_EXTENSIONS = ("csv", "txt", "json", "parquet", "avro", "orc", "xls", "xlsx")


def file_name(path: Column) -> Column:
    return F.element_at(F.split(path, "/", -1), -1)


def extension(path: Column) -> Column:
    """Lower-cased text after the last dot of the file name; '' without a dot."""
    name = file_name(path)
    return F.when(F.instr(name, ".") > 0, F.lower(F.element_at(F.split(name, r"\.", -1), -1))).otherwise(F.lit(""))


#: A plain decimal number. A cast alone would also take Java's suffixes, as in "50d".
NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def check_requests(requests: DataFrame, spec_keys: DataFrame) -> DataFrame:
    """One outcome per distinct ``request_id`` (copies share it)."""
    reqs = requests.dropDuplicates(["request_id"])
    keys = spec_keys.select(F.col("spec_key").alias("_key")).distinct()
    joined = reqs.join(F.broadcast(keys), reqs["model_key"] == keys["_key"], "left")
    itype = F.lower(F.trim(F.col("input_type")))
    parts_text = F.trim(F.col("num_partitions"))
    parts = F.when(F.col("num_partitions").isNull(), F.lit(1)).otherwise(
        F.when(parts_text.rlike("^[0-9]+$"), parts_text.try_cast("int")))
    frac_text = F.trim(F.col("df_fraction"))
    frac = F.when(F.col("df_fraction").isNull(), F.lit(100.0)).otherwise(
        F.when(frac_text.rlike(NUMBER), frac_text.try_cast("double")))
    ext = extension(F.col("input_data"))
    reason = (
        F.when(~F.coalesce(itype.isin("file", "sql"), F.lit(False)), F.lit("bad_input_type"))
        .when(F.col("_key").isNull(), F.lit("unknown_model"))
        .when(~F.coalesce(parts.between(1, 1000), F.lit(False)), F.lit("bad_partitions"))
        .when(~F.coalesce((frac > 0) & (frac <= 100), F.lit(False)), F.lit("bad_fraction"))
        .when((itype == "file") & ~ext.isin(*READABLE_EXTENSIONS), F.lit("bad_format"))
    )
    checked = joined.select("request_id", "input_type", "model_key", "input_data", "output_save",
                            "save_parquet_only", itype.alias("itype"), parts.alias("parts"), frac.alias("frac"),
                            ext.alias("ext"), reason.alias("reason"))
    ok = F.col("reason").isNull()
    name = file_name(F.col("input_data"))
    parquet_name = F.concat(F.regexp_replace(name, r"\.[^.]*$", ""), F.lit(".parquet"))
    routed = F.concat(F.col("model_key"), F.lit("_processed_"),
                      F.when(F.col("save_parquet_only") == "on", parquet_name).otherwise(name))
    return checked.select(
        F.col("request_id").cast("bigint"),
        F.when(ok, F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
        "reason",
        F.when(ok, F.when(F.col("itype") == "sql", F.lit("sql")).otherwise(F.col("ext"))).alias("input_format"),
        F.when(ok, F.col("parts")).cast("int").alias("num_partitions"),
        F.when(ok, F.col("frac") / 100.0).cast("double").alias("fraction"),
        F.when(ok & (F.col("itype") == "file") & (F.col("output_save") == "on"), routed).alias("output_name"),
    )


def run_request_intake(spark: SparkSession, root: str) -> DataFrame:
    return check_requests(read_table(spark, root, "run_requests"), read_table(spark, root, "pipeline_specs"))


def run_request_usage(spark: SparkSession, root: str) -> DataFrame:
    reqs = read_table(spark, root, "run_requests").dropDuplicates(["request_id"])
    month = month_start(utc_date(F.col("requested_at")))
    agg = reqs.groupBy(month.alias("month"), "model_key").agg(
        F.count(F.lit(1)).alias("requests"),
        F.countDistinct("session_id").alias("sessions"),
        F.avg((F.coalesce(F.col("output_save") == "on", F.lit(False))).cast("double")).alias("save_share"),
    )
    return agg.select("month", "model_key", F.col("requests").cast("bigint"), F.col("sessions").cast("bigint"),
                      "save_share")


# Reference SQL (DuckDB) for the usage report.
RUN_REQUEST_USAGE_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM run_requests)
SELECT CAST(date_trunc('month', requested_at) AS DATE) AS month, model_key,
       count(*) AS requests, count(DISTINCT session_id) AS sessions,
       avg(CASE WHEN output_save = 'on' THEN 1.0 ELSE 0.0 END) AS save_share
FROM r GROUP BY 1, 2
"""

RUN_REQUEST_INTAKE_SQL = r"""
WITH r AS (SELECT DISTINCT ON (request_id) * FROM run_requests),
k AS (SELECT DISTINCT spec_key FROM pipeline_specs),
p AS (
  SELECT r.*, lower(trim(input_type)) AS itype,
         CASE WHEN num_partitions IS NULL THEN 1
              WHEN regexp_full_match(trim(num_partitions), '[0-9]+') THEN TRY_CAST(trim(num_partitions) AS INTEGER)
         END AS parts,
         CASE WHEN df_fraction IS NULL THEN 100.0 ELSE TRY_CAST(trim(df_fraction) AS DOUBLE) END AS frac,
         string_split(input_data, '/')[-1] AS fname,
         (SELECT count(*) FROM k WHERE k.spec_key = r.model_key) > 0 AS known
  FROM r),
q AS (
  SELECT *, CASE WHEN strpos(fname, '.') > 0 THEN lower(string_split(fname, '.')[-1]) ELSE '' END AS ext FROM p),
v AS (
  SELECT *, CASE
      WHEN itype IS NULL OR itype NOT IN ('file', 'sql') THEN 'bad_input_type'
      WHEN NOT known THEN 'unknown_model'
      WHEN parts IS NULL OR parts < 1 OR parts > 1000 THEN 'bad_partitions'
      WHEN frac IS NULL OR NOT (frac > 0 AND frac <= 100) THEN 'bad_fraction'
      WHEN itype = 'file' AND ext NOT IN ('csv', 'txt', 'json', 'parquet', 'avro', 'orc', 'xls', 'xlsx') THEN 'bad_format'
    END AS reason FROM q)
SELECT request_id, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reason,
       CASE WHEN reason IS NULL THEN CASE WHEN itype = 'sql' THEN 'sql' ELSE ext END END AS input_format,
       CASE WHEN reason IS NULL THEN parts END AS num_partitions,
       CASE WHEN reason IS NULL THEN frac / 100.0 END AS fraction,
       CASE WHEN reason IS NULL AND itype = 'file' AND output_save = 'on' THEN
            model_key || '_processed_' ||
            CASE WHEN save_parquet_only = 'on' THEN regexp_replace(fname, '\.[^.]*$', '') || '.parquet' ELSE fname END
       END AS output_name
FROM v
"""
