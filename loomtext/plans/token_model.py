"""How likely each token follows the two before it: an interpolated model that backs off to shorter contexts.

Counts of three tokens are discounted, and what that frees goes to the two-token model, and from there to the one-token
one. The shorter models count in how many different contexts a token occurs, not how often. Each table is partitioned by
its context, and any three tokens are looked up by joins, so no part of the model passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomtext.functions.arrays import explode_rows
from loomtext.functions.text import is_blank, word_tokens
from loomtext.operators.base import ModelStage
from loomtext.operators.persist import load_model, save_model
from loomtext.plans.reviews import load_current_reviews
from loomtext.session import work_path

START, END = "<s>", "</s>"
DISCOUNT = 0.75


class NextTokenModel(ModelStage):
    """The fitted counts; :meth:`probabilities` gives the probability of any three tokens."""

    kind = "next_token"

    def _transform(self, df: DataFrame) -> DataFrame:
        return self.probabilities(df)

    def probabilities(self, rows: DataFrame) -> DataFrame:
        """``rows`` (first, second, next and any others) with ``probability``: that ``next`` follows the other two."""
        t = self.tables
        found = rows.join(t["words"], "next", "left").join(t["pairs"], ["second", "next"], "left").join(
            t["pair_contexts"], "second", "left").join(t["triples"].withColumnRenamed("count", "c"),
                                                       ["first", "second", "next"], "left").join(
            t["triple_contexts"], ["first", "second"], "left")

        def discounted(count: str, total: str, kinds: str, shorter: F.Column) -> F.Column:
            kept = F.greatest(F.coalesce(count, F.lit(0)) - DISCOUNT, F.lit(0.0))
            return F.when(F.col(total).isNull(), shorter).otherwise((kept + DISCOUNT * F.col(kinds) * shorter) / F.col(total))

        one = F.coalesce("m", F.lit(0)) / F.lit(float(self.values["total"]))
        return found.withColumn("shorter", discounted("n", "pair_total", "pair_kinds", one)).withColumn(
            "probability", discounted("c", "triple_total", "triple_kinds", F.col("shorter"))).select(
            *rows.columns, "probability")


def fit_next_tokens(texts: DataFrame, text_col: str) -> NextTokenModel:
    """Count the lower-cased tokens of all non-blank texts, each after two start marks and before an end mark."""
    toks = texts.where(~is_blank(F.col(text_col))).select(F.concat(
        F.array(F.lit(START), F.lit(START)), word_tokens(F.col(text_col), "any"), F.array(F.lit(END))).alias("w"))
    size = F.size("w") - 2
    runs = explode_rows(toks, [], F.arrays_zip(
        F.slice("w", 1, size).alias("first"), F.slice("w", 2, size).alias("second"), F.slice("w", 3, size).alias("next")), "t")
    triples = runs.groupBy("t.first", "t.second", "t.next").agg(F.count("*").alias("count"))
    triples = triples.checkpoint()
    pairs = triples.groupBy("second", "next").agg(F.count("*").alias("n")).checkpoint()
    words = pairs.groupBy("next").agg(F.count("*").alias("m"))
    tables = {
        "triples": triples, "pairs": pairs, "words": words,
        "triple_contexts": triples.groupBy("first", "second").agg(
            F.sum("count").alias("triple_total"), F.count("*").alias("triple_kinds")),
        "pair_contexts": pairs.groupBy("second").agg(F.sum("n").alias("pair_total"), F.count("*").alias("pair_kinds")),
    }
    return NextTokenModel({}, tables, {"total": pairs.count()})


def next_token_model(spark: SparkSession, root: str, folder: str | None = None, name: str = "next_token") -> DataFrame:
    """Fit the model on current reviews, save it as ``name``, and give every triple found with its probability."""
    folder = folder or work_path(spark, "models")
    save_model(fit_next_tokens(load_current_reviews(spark, root, ["content"]), "content"), folder, name)
    model = load_model(spark, folder, name)
    return model.probabilities(model.tables["triples"]).select("first", "second", "next", "count", "probability")
