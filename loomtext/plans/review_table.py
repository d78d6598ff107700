"""The full annotation table of reviews: language, mood, entities and lemmas, published by month."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomtext.functions.text import is_blank
from loomtext.functions.times import date_of_epoch_seconds, month_start
from loomtext.operators.language import detect
from loomtext.plans.corpus_models import gazetteer_mentions
from loomtext.plans.model_queries import fit_document_languages
from loomtext.plans.presets import sentiment_registry
from loomtext.plans.reviews import load_current_reviews
from loomtext.plans.runs import publish_atomically
from loomtext.plans.specs import DEFAULT_MODELS, apply_spec, load_spec
from loomtext.plans.text_queries import clean_lemma_registry
from loomtext.session import read_table, work_path

COLUMNS = ["review_id", "product_code", "month", "language", "mood", "entities", "lemmas"]


def annotated_reviews(spark: SparkSession, root: str) -> DataFrame:
    """One row per current review with all annotations; each model adds a column to the same rows.

    A review without text has no language, mood, entities or lemmas.
    """
    specs = read_table(spark, root, "pipeline_specs")
    rows = load_current_reviews(spark, root, ["content", "product_code", "unix_review_time"]).select(
        "review_id", "product_code", month_start(date_of_epoch_seconds(F.col("unix_review_time"))).alias("month"), "content")
    kept = rows.columns
    mood = F.when(~is_blank(F.col("content")), F.col("finished_sentiment")).alias("mood")
    rows = apply_spec(rows, load_spec(spark, specs, "review_mood"), sentiment_registry(spark, root)).select(*kept, mood)
    none = F.array().cast("array<string>")
    rows = apply_spec(rows, load_spec(spark, specs, "clean_tokens"), clean_lemma_registry(spark, root)).select(
        *kept, "mood", F.coalesce("lemmas", none).alias("lemmas"))
    languages = fit_document_languages(spark, root, DEFAULT_MODELS["language_detector"])
    rows = detect(languages.pipeline, rows, "content", [*kept, "mood", "lemmas"])
    mentions = gazetteer_mentions(rows.select("review_id", "content"), "review_id", "content",
                                  read_table(spark, root, "gazetteer")).groupBy("review_id").agg(
        F.array_sort(F.collect_list(F.struct("mention", "text")))["text"].alias("found"))
    return rows.join(mentions, "review_id", "left").withColumn("entities", F.coalesce("found", none)).select(*COLUMNS)


def review_annotation_table(spark: SparkSession, root: str, folder: str | None = None,
                            stop_hook: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Annotate all reviews and publish the table under ``folder``, a folder for each month.

    The run's record makes the new table current (see ``runs.read_published``), so a run that stops leaves the earlier
    table as it was, and running again on the same input leaves the same rows.
    """
    folder = folder or work_path(spark, "review-annotations")
    return publish_atomically(spark, lambda: annotated_reviews(spark, root), f"{folder}/table", f"{folder}/runs",
                              "review_annotation_table", stop_hook, "month").select(*COLUMNS)
