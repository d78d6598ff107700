"""Hashed TF-IDF sentence vectors, as a Spark job and as a fitted pipeline stage.

A term is a lower-cased token holding a letter or digit. Its slot is the
first 8 hex digits of md5(term) mod D; tf counts it in the unit (review or
sentence), df counts units containing it, idf = ln((N + 1) / (df + 1)).
The vector sums tf * idf per slot and is L2-normalised; no terms gives the
zero vector.

The job form is the fitted stage applied to its own units. Only the counts of
the terms are exchanged: a unit's terms are looked up and added up in its row.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loomtext.functions.arrays import explode_rows
from loomtext.functions.annotations import annotation, empty_annotations
from loomtext.functions.hashing import md5_prefix_int
from loomtext.functions.lookup import DEFAULT_MAX_BROADCAST_ROWS, look_up
from loomtext.functions.text import word_tokens
from loomtext.functions.topk import top_k
from loomtext.functions.vectorised import arrow_function
from loomtext.operators.base import ModelStage, StageEstimator
from loomtext.session import stored

DEFAULT_WIDTH = 256

#: Slots that are summed up at a time, in double precision.
SLOTS = 1 << 20


def _densify(width: int, weighting: str = "tfidf"):
    """Unit vectors of ``width`` slots from (slot, w) pairs, one per term occurrence or already summed."""
    def densify(pairs: pa.Array) -> pa.Array:
        n = len(pairs)
        offsets = pairs.offsets.to_numpy().astype(np.int64)
        offsets = offsets - offsets[0]
        flat = pairs.flatten()
        slots = flat.field("slot").to_numpy(zero_copy_only=False).astype(np.int64)
        weights = flat.field("w").to_numpy(zero_copy_only=False).astype(np.float64)
        dense = np.empty((n, width), dtype=np.float32)
        step = max(1, SLOTS // width)
        for low in range(0, n, step):
            ends = offsets[low:low + step + 1]
            size = len(ends) - 1
            at = np.repeat(np.arange(size), np.diff(ends)) * width + slots[ends[0]:ends[-1]]
            sums = np.bincount(at, weights[ends[0]:ends[-1]], size * width).reshape(size, width)
            if weighting != "tfidf":
                tf = np.maximum(np.bincount(at, minlength=size * width).reshape(size, width), 1)
                sums = sums / tf * (1.0 + np.log(tf) if weighting == "logtf" else 1.0)
            norms = np.sqrt((sums * sums).sum(axis=1))
            norms[norms == 0] = 1.0
            dense[low:low + size] = sums / norms[:, None]
        out_offsets = pa.array(np.arange(0, (n + 1) * width, width, dtype=np.int32))
        return pa.ListArray.from_arrays(out_offsets, pa.array(dense.reshape(-1)), mask=pairs.is_null())
    return arrow_function(densify, T.ArrayType(T.FloatType()))


def hashed_tfidf_vectors(units: DataFrame, keys: list[str], text_col: str, width: int = DEFAULT_WIDTH) -> DataFrame:
    """(keys..., vector) for every unit row of ``units``: L2-normalised hashed TF-IDF."""
    encoder = fit_encoder(units, text_col, width, least=2)
    return encoder.embed_text(units.select(*keys, text_col), F.col(text_col), "vector").select(*keys, "vector")


def term_slot(term: Column, width: int, own: int = 0) -> Column:
    """A slot from ``own`` up to ``width``."""
    return (md5_prefix_int(term) % (width - own) + own).cast("int")


class HashedTfidfEncoder(StageEstimator):
    """Fit the per-term idf table on a text column; the model embeds documents."""

    kind = "universal_sentence_encoder"
    defaults = {"width": 1024}

    def _fit(self, df: DataFrame):
        return fit_encoder(df, self.conf.get("textCol", "text"), int(self.p("width", 1024)), dict(self.conf))


def fit_encoder(df: DataFrame, text_col: str, width: int = 1024, params: dict | None = None,
                weighting: str = "tfidf", own: int = 0, least: int = 1) -> "HashedTfidfModel":
    """Fit the per-term table over all terms.

    With ``least`` 2, terms of a single unit are left out of the table. The model then weighs every other term like one of
    these, which is exact for the units of the fit.

    The ``own`` terms that most units hold (ties by term) get the first slots to themselves; md5 deals all others over
    the rest of ``width``, where those that meet count together. ``weighting`` is ``tfidf``, ``logtf`` (1 + ln tf,
    times idf) or ``binary`` (presence times idf).
    """
    terms = df.select(F.array_distinct(word_tokens(F.col(text_col), "alnum")).alias("t"))
    # The empty term, which no text has, counts the units in the same pass.
    df_ = stored(explode_rows(terms, [], F.array_append("t", F.lit("")), "term").groupBy("term").agg(
        F.count(F.lit(1)).alias("df")).where((F.col("df") >= least) | (F.col("term") == "")), "term-counts")
    n_units = next((r.df for r in df_.where("term = ''").collect()), 0)
    df_ = df_.where("term <> ''")
    slot = term_slot(F.col("term"), width, own)
    if own:
        common = top_k(df_, [F.col("df").desc(), F.col("term")], own, "rank").select("term", "rank")
        df_, slot = df_.join(common, "term", "left"), F.coalesce(F.col("rank") - 1, slot)
    table = df_.select("term", F.struct(
        slot.cast("int").alias("slot"),
        F.log(F.lit(float(n_units + 1)) / (F.col("df") + 1)).cast("double").alias("w")).alias("weight"))
    return HashedTfidfModel({**(params or {}), "width": width, "weighting": weighting, "own": own},
                            {"terms": stored(table, "term-weights") if own else table},
                            {"units": n_units, "unseen_df": least - 1})


class HashedTfidfModel(ModelStage):
    """Documents → one ``sentence_embeddings`` annotation holding the hashed TF-IDF vector.

    A term that is not in the table weighs like one that no unit holds, or as the fit says.
    """

    kind = "universal_sentence_encoder"

    def with_params(self, params: dict):
        conf = dict(self.conf)
        conf.update(params)
        return HashedTfidfModel(conf, self.tables, self.values)

    def embed_text(self, df: DataFrame, text: Column, out: str) -> DataFrame:
        width, terms = int(self.conf["width"]), f"{out}__terms"
        df = look_up(df.withColumn(terms, word_tokens(text, "alnum")), F.col(terms), self.tables["terms"], "term",
                     "weight", out, int(self.conf.get("maxBroadcastRows", DEFAULT_MAX_BROADCAST_ROWS)))
        unseen = F.lit(math.log((float(self.values["units"]) + 1.0) / (self.values.get("unseen_df", 0) + 1)))
        pairs = F.zip_with(terms, out, lambda t, found: F.coalesce(found, F.struct(
            term_slot(t, width, int(self.conf.get("own", 0))).alias("slot"), unseen.alias("w"))))
        return df.withColumn(out, _densify(width, self.conf.get("weighting", "tfidf"))(pairs)).drop(terms)

    def _transform(self, df: DataFrame) -> DataFrame:
        src = self.input_col
        tmp = "__doc_vec"
        text = F.array_join(F.transform(F.coalesce(F.col(src), F.array()), lambda a: a["result"]), " ")
        df = self.embed_text(df, text, tmp)
        has_text = F.size(F.coalesce(F.col(src), F.array())) > 0
        vec_anno = F.array(annotation("sentence_embeddings", F.lit(0), F.length(text) - 1, text,
                                      F.create_map(F.lit("sentence"), F.lit("0")), F.col(tmp)))
        return df.withColumn(self.output_col, F.when(has_text, vec_anno).otherwise(empty_annotations())).drop(tmp)
