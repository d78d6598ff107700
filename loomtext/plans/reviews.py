"""Review table preparation and the review-level reports.

Exports arrive dirty: exact repeated rows, and later versions of a review
under the same ``review_id`` with a later ``ingested_at``. Every job that
works on *current* reviews starts from :func:`current_reviews`, one
shuffle on ``review_id`` whose partitioning later per-review stages reuse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomtext.functions.arrays import explode_rows
from loomtext.functions.hashing import keyed_sample
from loomtext.functions.times import date_of_epoch_seconds, epoch_micros, month_start
from loomtext.functions.text import TOKEN_PATTERN, is_blank, word_tokens
from loomtext.session import read_table

REVIEW_COLUMNS = [
    "review_id", "product_code", "reviewer_id", "reviewer_name", "polarity", "overall", "title",
    "content", "helpful_yes", "helpful_total", "unix_review_time", "review_time", "ingested_at",
]


def current_reviews(reviews: DataFrame) -> DataFrame:
    """Per ``review_id`` the row with the latest ``ingested_at``.

    Rows equal in ``(review_id, ingested_at)`` are copies, so ``max_by`` over a
    struct keyed by ``ingested_at`` picks one whole row. This is a hash
    aggregate with map-side partial aggregation: a hot product or a
    many-times-repeated review is combined before the shuffle.
    """
    cols = [c for c in reviews.columns if c != "review_id"]
    latest = reviews.groupBy("review_id").agg(
        F.max_by(F.struct(*cols), F.col("ingested_at")).alias("r"))
    return latest.select("review_id", *[F.col(f"r.{c}").alias(c) for c in cols])


def load_current_reviews(spark: SparkSession, root: str, columns=None) -> DataFrame:
    reviews = read_table(spark, root, "reviews")
    if columns is not None:
        keep = ["review_id", "ingested_at"] + [c for c in columns if c not in ("review_id", "ingested_at")]
        reviews = reviews.select(*keep)
    return current_reviews(reviews)


def review_sample(spark: SparkSession, root: str, percent: float = 100.0, seed: int = 42) -> DataFrame:
    """Repeatable keyed sample: a pure per-row filter, so no partitioning can change it."""
    reviews = read_table(spark, root, "reviews")
    if percent >= 100:
        return reviews
    return reviews.filter(keyed_sample(F.col("review_id"), percent, seed))


def bernoulli_sample(df: DataFrame, percent: float, seed: int | None = None) -> DataFrame:
    """Row-independent sample without replacement, as the run form asks for."""
    if percent >= 100:
        return df
    return df.sample(withReplacement=False, fraction=float(percent) / 100.0, seed=seed)


def approx_review_sample_rate(spark: SparkSession, root: str, percent: float = 50.0) -> DataFrame:
    return bernoulli_sample(read_table(spark, root, "reviews"), percent)


def review_duplicates_report(spark: SparkSession, root: str) -> DataFrame:
    """Reviews with more than one row: exact repeats versus edited versions.

    Rows equal in ``(review_id, ingested_at)`` are copies, so a version is one
    ``(review_id, ingested_at)`` group. Two aggregation levels, each with
    map-side partial aggregation, keep a heavily repeated review from
    landing on one task as raw rows.
    """
    reviews = read_table(spark, root, "reviews").select("review_id", "ingested_at", "content")
    versions = reviews.groupBy("review_id", "ingested_at").agg(
        F.count(F.lit(1)).alias("n"), F.first("content").alias("content"))
    agg = versions.groupBy("review_id").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("versions"),
        F.min("ingested_at").alias("first_ingested"),
        F.max("ingested_at").alias("last_ingested"),
        F.count("content").alias("non_null"),
        F.min("content").alias("lo"),
        F.max("content").alias("hi"),
    )
    changed = (F.col("lo") != F.col("hi")) | ((F.col("non_null") > 0) & (F.col("non_null") < F.col("versions")))
    return agg.filter(F.col("rows") > 1).select(
        "review_id",
        F.col("rows").cast("bigint").alias("rows"),
        F.col("versions").cast("bigint").alias("versions"),
        (F.col("rows") - F.col("versions")).cast("bigint").alias("exact_repeats"),
        "first_ingested", "last_ingested",
        F.coalesce(changed, F.lit(False)).alias("content_changed"),
    )


def late_arrivals_by_month(spark: SparkSession, root: str, limit_days: int = 30) -> DataFrame:
    """Per review month: reviews, those first arriving over ``limit_days`` late, worst lag."""
    reviews = read_table(spark, root, "reviews").select("review_id", "ingested_at", "unix_review_time")
    first = reviews.groupBy("review_id").agg(
        F.min("ingested_at").alias("arrival"),
        F.min_by("unix_review_time", "ingested_at").alias("reviewed"))
    lag = F.floor((epoch_micros(F.col("arrival")) - F.col("reviewed") * 1_000_000) / F.lit(86_400_000_000))
    month = month_start(date_of_epoch_seconds(F.col("reviewed")))
    per = first.select(month.alias("month"), lag.cast("int").alias("lag"))
    out = per.groupBy("month").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.sum((F.col("lag") > limit_days).cast("long")).alias("late"),
        F.max("lag").alias("max_lag_days"),
    )
    return out.select(
        "month", F.col("reviews").cast("bigint"), F.col("late").cast("bigint"),
        F.col("max_lag_days").cast("int"), (F.col("late") / F.col("reviews")).alias("late_share"))


def review_upsert_merge(spark: SparkSession, root: str, table_dir: str | None = None) -> DataFrame:
    """Merge the reviews, batch by ingestion day, into a table keyed by ``review_id``."""
    from loomtext.plans.upsert import merge_batches_by_day
    return merge_batches_by_day(spark, read_table(spark, root, "reviews"), table_dir)


def review_length_by_product(spark: SparkSession, root: str) -> DataFrame:
    cur = load_current_reviews(spark, root, ["product_code", "content"])
    length = F.when(is_blank(F.col("content")), F.lit(0)).otherwise(
        F.size(F.regexp_extract_all("content", F.lit(TOKEN_PATTERN), 0)))
    per = cur.select("product_code", length.alias("n"))
    out = per.groupBy("product_code").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.sum((F.col("n") == 0).cast("long")).alias("empty"),
        F.avg("n").alias("mean_tokens"),
        F.max("n").alias("max_tokens"),
    )
    return out.select(
        "product_code", F.col("reviews").cast("bigint"), F.col("empty").cast("bigint"),
        F.col("mean_tokens").cast("double"), F.col("max_tokens").cast("bigint"),
        (F.col("empty") / F.col("reviews")).alias("empty_share"))


def approx_length_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Per product p50/p90/p99 token lengths by ``percentile_approx`` (rank error 1/accuracy)."""
    cur = load_current_reviews(spark, root, ["product_code", "content"])
    length = F.when(is_blank(F.col("content")), F.lit(0)).otherwise(
        F.size(F.regexp_extract_all("content", F.lit(TOKEN_PATTERN), 0)))
    per = cur.select("product_code", length.cast("bigint").alias("n"))
    out = per.groupBy("product_code").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return out.select("product_code", F.col("n").cast("bigint"),
                      F.col("q")[0].cast("bigint").alias("p50"),
                      F.col("q")[1].cast("bigint").alias("p90"),
                      F.col("q")[2].cast("bigint").alias("p99"))


def approx_distinct_counts(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Per product: exact reviews, HyperLogLog++ estimates of reviewers and words."""
    cur = load_current_reviews(spark, root, ["product_code", "reviewer_id", "content"])
    reviewers = cur.groupBy("product_code").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.approx_count_distinct("reviewer_id", rsd).alias("reviewers"))
    words = (explode_rows(cur, ["product_code"], word_tokens(F.col("content"), "letter"), "w")
             .groupBy("product_code").agg(F.approx_count_distinct("w", rsd).alias("words")))
    return (reviewers.join(words, "product_code", "left")
            .select("product_code", F.col("reviews").cast("bigint"), F.col("reviewers").cast("bigint"),
                    F.coalesce(F.col("words"), F.lit(0)).cast("bigint").alias("words")))


# Reference SQL (DuckDB) for the review reports.
REVIEW_DUPLICATES_SQL = """
SELECT review_id, count(*) AS rows, count(DISTINCT ingested_at) AS versions,
       count(*) - count(DISTINCT ingested_at) AS exact_repeats,
       min(ingested_at) AS first_ingested, max(ingested_at) AS last_ingested,
       count(DISTINCT coalesce(content, chr(0) || 'null')) > 1 AS content_changed
FROM reviews GROUP BY review_id HAVING count(*) > 1
"""

LATE_ARRIVALS_SQL = """
WITH f AS (SELECT review_id, min(ingested_at) AS arrival, arg_min(unix_review_time, ingested_at) AS reviewed
           FROM reviews GROUP BY review_id),
l AS (SELECT CAST(date_trunc('month', to_timestamp(reviewed) AT TIME ZONE 'UTC') AS DATE) AS month,
             CAST(floor((epoch_us(arrival) - reviewed * 1000000) / 86400000000.0) AS INTEGER) AS lag FROM f)
SELECT month, count(*) AS reviews, count(*) FILTER (WHERE lag > 30) AS late, max(lag) AS max_lag_days,
       count(*) FILTER (WHERE lag > 30) / count(*) AS late_share
FROM l GROUP BY month
"""

REVIEW_LENGTH_SQL = r"""
WITH c AS (SELECT DISTINCT ON (review_id) review_id, product_code, content FROM reviews
           ORDER BY review_id, ingested_at DESC),
n AS (SELECT product_code,
             CASE WHEN content IS NULL OR trim(content, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) = ''
                  THEN 0
                  ELSE len(regexp_extract_all(content, '[\p{L}\p{N}]+(?:[''.-][\p{L}\p{N}]+)*|[^\s\p{L}\p{N}]'))
             END AS n FROM c)
SELECT product_code, count(*) AS reviews, count(*) FILTER (WHERE n = 0) AS empty, avg(n) AS mean_tokens,
       max(n) AS max_tokens, count(*) FILTER (WHERE n = 0) / count(*) AS empty_share
FROM n GROUP BY product_code
"""


def _misra_gries(k: int):
    """Per-partition Misra–Gries summary over Arrow batches (vectorised per batch)."""
    def summarise(batches):
        import pandas as pd
        summary = pd.Series(dtype="int64")
        total = 0
        for pdf in batches:
            words = pdf["w"]
            total += len(words)
            summary = summary.add(words.value_counts(), fill_value=0).astype("int64")
            if len(summary) > k:
                # Subtract the (k+1)-th largest count from all and drop the non-positive:
                # each word loses at most n/(k+1) over the whole partition.
                cut = summary.nlargest(k + 1).iloc[-1]
                summary = summary - cut
                summary = summary[summary > 0]
        out = pd.DataFrame({"w": summary.index.astype(str), "c": summary.values.astype("int64"),
                            "n": 0})
        yield pd.concat([out, pd.DataFrame({"w": [None], "c": [0], "n": [total]})], ignore_index=True)
    return summarise


def approx_top_words(spark: SparkSession, root: str, k: int = 4000, floor_share: float = 0.0005) -> DataFrame:
    """Heavy-hitter words with counts within T/(k+1) of the truth, in one pass over the words.

    Partitions each keep at most k counters (Misra–Gries); summaries are
    mergeable by summing, so the merged error stays at most T/(k+1). Words
    whose estimate reaches ``floor_share`` * T are reported.
    """
    cur = load_current_reviews(spark, root, ["content"])
    words = explode_rows(cur, [], word_tokens(F.col("content"), "letter"), "w")
    summaries = words.mapInPandas(_misra_gries(k), "w string, c long, n long")
    merged = summaries.groupBy("w").agg(F.sum("c").alias("c"), F.sum("n").alias("n")).cache()
    total = merged.filter(F.col("w").isNull()).select("n").first()
    total_words = int(total["n"]) if total else 0
    out = merged.filter(F.col("w").isNotNull() & (F.col("c") >= F.lit(floor_share * total_words)))
    return out.select(F.col("w").alias("word"), F.col("c").cast("bigint").alias("count"))
