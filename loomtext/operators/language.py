"""Language identification from character n-gram profiles (Cavnar and Trenkle, 1994).

Texts are lower-cased, white space is collapsed and the text padded with one
space; overlapping 1- to 3-character grams are hashed into counts and a
multinomial naive Bayes model (MLlib) is fitted per language. Scoring is
MLlib's vectorised transform; nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomtext.functions.annotations import annotation, empty_annotations
from loomtext.functions.text import WHITE_SPACE, is_blank
from loomtext.operators.base import PipelineStage

GRAM_FEATURES = 1 << 18


def normalised(text: Column) -> Column:
    body = F.btrim(F.regexp_replace(F.lower(text), r"\s+", " "), F.lit(WHITE_SPACE))
    return F.concat(F.lit(" "), body, F.lit(" "))


def char_grams(text: Column) -> Column:
    t = normalised(text)
    grams = [F.regexp_extract_all(t, F.lit(f"(?=(.{{{n}}}))"), 1) for n in (1, 2, 3)]
    return F.coalesce(F.concat(*grams), F.array().cast("array<string>"))


def fit_language_model(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                       smoothing: float = 0.5) -> PipelineModel:
    data = docs.filter(~is_blank(F.col(text_col)) & F.col(lang_col).isNotNull()).select(
        char_grams(F.col(text_col)).alias("grams"), F.col(lang_col).alias("lang"))
    indexer = StringIndexer(inputCol="lang", outputCol="label", stringOrderType="alphabetAsc")
    pipe = Pipeline(stages=[indexer, HashingTF(inputCol="grams", outputCol="features", numFeatures=GRAM_FEATURES),
                            NaiveBayes(smoothing=smoothing, modelType="multinomial")])
    return pipe.fit(data)


def detect(model: PipelineModel, df: DataFrame, text_col: str, keep: list[str], out: str = "language") -> DataFrame:
    """Adds ``out``: a language code seen in training, null for null or blank text."""
    indexer = model.stages[0]
    labels = indexer.labels
    feats = PipelineModel(stages=model.stages[1:])
    data = df.select(*keep, F.col(text_col).alias("__text"), char_grams(F.col(text_col)).alias("grams"))
    scored = IndexToString(inputCol="prediction", outputCol="__lang", labels=labels).transform(feats.transform(data))
    return scored.select(*keep, F.when(is_blank(F.col("__text")), F.lit(None)).otherwise(F.col("__lang")).alias(out))


class LanguageModel(PipelineStage):
    """Documents → one ``language`` annotation holding the code; none for a row without text."""

    kind = "language_detector"

    def _transform(self, df: DataFrame) -> DataFrame:
        text, code = "__language_text", "__language_code"
        docs = F.coalesce(F.col(self.input_col), empty_annotations())
        df = df.withColumn(text, F.array_join(F.transform(docs, lambda a: a["result"]), " "))
        found = detect(self.pipeline, df, text, df.columns, code)
        label = F.array(annotation("language", F.lit(0), F.length(text) - 1, F.col(code),
                                   F.create_map(F.lit("sentence"), F.lit("0"))))
        return found.withColumn(self.output_col, F.when(F.col(code).isNull(), empty_annotations()).otherwise(
            label)).drop(text, code)
