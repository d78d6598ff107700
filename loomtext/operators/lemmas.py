"""Dictionary lemmatiser and Porter stemmer stages, and their vocabulary jobs."""

from __future__ import annotations

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loomtext.functions.vectorised import arrow_function, pandas_function
from loomtext.functions.lookup import DEFAULT_MAX_BROADCAST_ROWS, look_up, lookup_or_keep, unique_mapping
from loomtext.operators import porter
from loomtext.operators.base import ModelStage, Stage


def _stem_series(words: pd.Series) -> pd.Series:
    """Porter stems of a batch of words, each distinct word stemmed once."""
    uniq = {w: porter.stem(w) for w in pd.unique(words.dropna())}
    return words.map(uniq)


def _stem_lists(tokens: pa.Array) -> pa.Array:
    """Stems of every token list; each distinct token of the batch is stemmed once."""
    flat = tokens.flatten()
    uniq = pc.unique(flat)
    stems = pa.array([porter.stem(w) for w in uniq.to_pylist()], type=pa.string())
    looked = pc.take(stems, pc.index_in(flat, value_set=uniq))
    offsets = pc.subtract(tokens.offsets, tokens.offsets[0])
    return pa.ListArray.from_arrays(offsets, looked, mask=tokens.is_null())


porter_stem_udf = pandas_function(_stem_series, T.StringType())
porter_stem_tokens = arrow_function(_stem_lists, T.ArrayType(T.StringType()))


def stem_vocabulary(words: DataFrame, col: str = "word") -> DataFrame:
    """Add ``stem`` to a table of distinct words."""
    return words.withColumn("stem", porter_stem_udf(F.col(col)))


class Stemmer(Stage):
    """Token annotations → Porter stems, spans kept."""

    kind = "stemmer"

    def _transform(self, df: DataFrame) -> DataFrame:
        tmp = "__stems"
        annos = F.col(self.input_col)
        df = df.withColumn(tmp, porter_stem_tokens(F.transform(annos, lambda a: F.lower(a["result"]))))
        df = df.withColumn(self.output_col, F.zip_with(
            annos, F.col(tmp), lambda a, s: a.withField("result", s).withField("annotatorType", F.lit("token"))))
        return df.drop(tmp)


def lemma_dictionary(forms: DataFrame) -> DataFrame:
    """One lemma per exact form: the smallest in code-point order (repeats collapse)."""
    return unique_mapping(forms.select("form", "lemma"), "form", "lemma")


class LemmaModel(ModelStage):
    """A ``(form, lemma)`` dictionary applied to token annotations."""

    kind = "lemmatizer"

    def with_params(self, params: dict):
        merged = dict(self.conf)
        merged.update(params)
        return LemmaModel(merged, self.tables, self.values)

    def _transform(self, df: DataFrame) -> DataFrame:
        return Lemmatizer(self.conf, self)._transform(df)


class Lemmatizer(Stage):
    """Replace each token by its dictionary lemma, or keep it when none is listed."""

    kind = "lemmatizer"

    def __init__(self, params: dict | None = None, model: LemmaModel | None = None):
        super().__init__(params)
        self.model = model

    def copy(self, extra=None):
        return Lemmatizer(dict(self.conf), self.model)

    def _transform(self, df: DataFrame) -> DataFrame:
        tmp = "__lemmas"
        annos = F.col(self.input_col)
        tokens = F.transform(annos, lambda a: a["result"])
        df = look_up(df, tokens, self.model.tables["dictionary"], "form", "lemma", tmp,
                     int(self.p("maxBroadcastRows", DEFAULT_MAX_BROADCAST_ROWS)))
        df = df.withColumn(tmp, lookup_or_keep(tokens, F.col(tmp)))
        df = df.withColumn(self.output_col, F.zip_with(
            annos, F.col(tmp), lambda a, lem: a.withField("result", lem).withField("annotatorType", F.lit("token"))))
        return df.drop(tmp)


def fit_lemma_model(forms: DataFrame, name: str = "lemma_dict") -> LemmaModel:
    return LemmaModel({"model_name": name}, {"dictionary": lemma_dictionary(forms)})
