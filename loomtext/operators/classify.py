"""Document classifiers fitted with MLlib and scored as column expressions.

* :class:`SentimentModel` — two-class logistic regression on sentence
  vectors. Coefficients are kept as plain numbers; scoring is a dot product
  (``zip_with`` + ``aggregate``) and a sigmoid, so it runs inside whole-stage
  projections with no vector conversion. Below a confidence threshold the
  label is ``neutral``.
* :func:`fit_binary_text_classifier` — hashed term counts → IDF → logistic
  regression, an ordinary ``pyspark.ml`` pipeline.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomtext.functions.annotations import annotation, empty_annotations
from loomtext.functions.text import word_tokens
from loomtext.operators.base import ModelStage, PipelineStage

NEUTRAL_BELOW = 0.6


def dot(vec: Column, weights: list[float]) -> Column:
    w = F.array(*[F.lit(float(x)) for x in weights])
    return F.aggregate(F.zip_with(vec, w, lambda a, b: a.cast("double") * b), F.lit(0.0), lambda acc, v: acc + v)


class SentimentModel(ModelStage):
    """``sentence_embeddings`` annotations → one ``category`` annotation per document."""

    kind = "sentiment_dl_model"
    defaults = {"threshold": NEUTRAL_BELOW}

    def with_params(self, params: dict):
        conf = dict(self.conf)
        conf.update(params)
        return SentimentModel(conf, self.tables, self.values)

    def probability(self, vec: Column) -> Column:
        """P(positive) of an ``array<float>`` vector."""
        logit = dot(vec, self.values["coefficients"]) + F.lit(float(self.values["intercept"]))
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-logit))

    def label_and_confidence(self, vec: Column) -> tuple[Column, Column]:
        p = self.probability(vec)
        conf = F.greatest(p, F.lit(1.0) - p)
        pos, neg = self.values.get("labels", ["negative", "positive"])[1], self.values.get("labels", ["negative", "positive"])[0]
        raw = F.when(p > 0.5, F.lit(pos)).otherwise(F.lit(neg))
        label = F.when(conf < F.lit(float(self.p("threshold", NEUTRAL_BELOW))), F.lit("neutral")).otherwise(raw)
        return label, conf

    def _transform(self, df: DataFrame) -> DataFrame:
        src = self.input_col
        tmp = "__sent_p"
        vec = F.get(F.coalesce(F.col(src), empty_annotations()), 0)["embeddings"]
        df = df.withColumn(tmp, self.probability(vec))
        p = F.col(tmp)
        conf = F.greatest(p, F.lit(1.0) - p)
        labels = self.values.get("labels", ["negative", "positive"])
        raw = F.when(p > 0.5, F.lit(labels[1])).otherwise(F.lit(labels[0]))
        label = F.when(conf < F.lit(float(self.p("threshold", NEUTRAL_BELOW))), F.lit("neutral")).otherwise(raw)
        first = F.get(F.col(src), 0)
        anno = F.array(annotation("category", first["begin"], first["end"], label, F.create_map(
            F.lit("sentence"), F.lit("0"), F.lit("confidence"), conf.cast("string"),
            F.lit(labels[1]), p.cast("string"), F.lit(labels[0]), (F.lit(1.0) - p).cast("string"))))
        has = F.size(F.coalesce(F.col(src), empty_annotations())) > 0
        return df.withColumn(self.output_col, F.when(has, anno).otherwise(empty_annotations())).drop(tmp)


def fit_sentiment(train: DataFrame, vector_col: str, label_col: str, labels=("negative", "positive"),
                  reg: float = 0.001, max_iter: int = 200, params: dict | None = None) -> SentimentModel:
    """Fit on ``array<float>`` vectors with a 0/1 label column."""
    data = train.select(array_to_vector(F.col(vector_col)).alias("all"), F.col(label_col).cast("double").alias("label"))
    # The assembler stores vectors that are mostly zeros as sparse ones, which every step of the fit reads again.
    data = VectorAssembler(inputCols=["all"], outputCol="features").transform(data).select("features", "label")
    lr = LogisticRegression(maxIter=max_iter, regParam=reg, elasticNetParam=0.0, standardization=False)
    model = lr.fit(data)
    coefs = [float(x) for x in model.coefficients.toArray()]
    return SentimentModel(dict(params or {}), {}, {"coefficients": coefs, "intercept": float(model.intercept),
                                                   "labels": list(labels)})


def fit_binary_text_classifier(train: DataFrame, text_col: str, label_col: str, features: int = 1 << 16,
                               reg: float = 0.01, max_iter: int = 30):
    """Hashed term counts → IDF → logistic regression; returns a fitted ``PipelineModel``."""
    data = train.select(word_tokens(F.col(text_col), "alnum").alias("terms"),
                        F.col(label_col).cast("double").alias("label"))
    pipe = Pipeline(stages=[HashingTF(inputCol="terms", outputCol="tf", numFeatures=features),
                            IDF(inputCol="tf", outputCol="features"),
                            LogisticRegression(maxIter=max_iter, regParam=reg)])
    return pipe.fit(data)


def score_binary_text_classifier(model, df: DataFrame, text_col: str, keep: list[str], prefix: str) -> DataFrame:
    """Adds ``<prefix>_p`` (P(class 1)) and ``<prefix>_pred`` (1 when p > 0.5)."""
    data = df.select(*keep, word_tokens(F.col(text_col), "alnum").alias("terms"))
    scored = model.transform(data)
    p = vector_to_array("probability")[1]
    return scored.select(*keep, p.alias(f"{prefix}_p")).withColumn(
        f"{prefix}_pred", (F.col(f"{prefix}_p") > 0.5).cast("int"))


class SequenceClassifierModel(PipelineStage):
    """Documents and tokens → one ``category`` annotation per document, from a fitted naive Bayes pipeline.

    The MLlib pipeline (hashed token counts → multinomial naive Bayes) is
    applied to each row's token results; the label names travel with the model.
    """

    kind = "bert_classifier"

    def _transform(self, df: DataFrame) -> DataFrame:
        cols = self.input_cols
        doc_col, tok_col = cols[0], cols[-1]
        terms = F.transform(F.coalesce(F.col(tok_col), empty_annotations()), lambda a: F.lower(a["result"]))
        labels = self.values["labels"]
        scored = self.pipeline.transform(df.withColumn("__terms", terms))
        probs = vector_to_array("probability")
        best = F.col("prediction").cast("int")
        label = F.element_at(F.array(*[F.lit(x) for x in labels]), best + 1)
        first = F.get(F.coalesce(F.col(doc_col), empty_annotations()), 0)
        meta = F.map_from_arrays(F.array(*[F.lit(x) for x in labels]), F.transform(probs, lambda p: p.cast("string")))
        anno = F.array(annotation("category", first["begin"], first["end"], label,
                                  F.map_concat(F.create_map(F.lit("sentence"), F.lit("0")), meta)))
        has = F.size(F.coalesce(F.col(doc_col), empty_annotations())) > 0
        out = scored.withColumn(self.output_col, F.when(has, anno).otherwise(empty_annotations()))
        return out.drop("__terms", "__features", "rawPrediction", "probability", "prediction")


def fit_sequence_classifier(train: DataFrame, text_col: str, label_col: str, features: int = 1 << 16,
                            smoothing: float = 1.0, params: dict | None = None) -> SequenceClassifierModel:
    """Multinomial naive Bayes on hashed lower-cased token counts; label names sorted."""
    from pyspark.ml import PipelineModel
    from pyspark.ml.classification import NaiveBayes
    from pyspark.ml.feature import StringIndexer
    indexer = StringIndexer(inputCol=label_col, outputCol="__label", stringOrderType="alphabetAsc").fit(train)
    data = indexer.transform(train.select(word_tokens(F.col(text_col), "any").alias("__terms"), label_col))
    tf = HashingTF(inputCol="__terms", outputCol="__features", numFeatures=features)
    nb = NaiveBayes(featuresCol="__features", labelCol="__label", smoothing=smoothing, modelType="multinomial").fit(tf.transform(data))
    return SequenceClassifierModel(dict(params or {}), {}, {"labels": list(indexer.labels)},
                                   PipelineModel(stages=[tf, nb]))
