"""Model stages that specs name: word translation, word vectors and contextual
vectors. Each is fitted by a Spark job elsewhere and applied here as a
lookup of each token.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loomtext.functions.annotations import annotation, empty_annotations
from loomtext.functions.lookup import DEFAULT_MAX_BROADCAST_ROWS, finder, look_up, lookup_or_keep
from loomtext.functions.vectorised import with_large_values
from loomtext.operators.base import ModelStage


class TranslationModel(ModelStage):
    """Sentences → translated ``document`` annotations, word by word.

    Words are cut as in the translation fit; each known source word becomes
    its most probable target word, unknown words are kept, so a non-empty
    sentence never translates to an empty one.
    """

    kind = "marian_transformer"

    def with_params(self, params: dict):
        conf = dict(self.conf)
        conf.update(params)
        return TranslationModel(conf, self.tables, self.values)

    def _transform(self, df: DataFrame) -> DataFrame:
        from loomtext.plans.corpus_models import ibm1_words
        src = F.coalesce(F.col(self.input_col), empty_annotations())
        words, flat, trans = "__tr_words", "__tr_flat", "__tr_out"
        df = df.withColumn(words, F.transform(src, lambda a: ibm1_words(a["result"])))
        df = df.withColumn(flat, F.flatten(F.col(words)))
        df = look_up(df, F.col(flat), self.tables["pairs"], "source_word", "target_word", trans,
                     int(self.conf.get("maxBroadcastRows", DEFAULT_MAX_BROADCAST_ROWS)))
        df = df.withColumn(trans, lookup_or_keep(F.col(flat), F.col(trans)))
        sizes = F.transform(F.col(words), F.size)

        def per_sentence(a, i):
            start = F.aggregate(F.slice(sizes, 1, i), F.lit(0), lambda acc, x: acc + x)
            text = F.array_join(F.slice(F.col(trans), start + 1, F.get(sizes, i)), " ")
            return annotation("document", F.lit(0), F.length(text) - 1, text,
                              F.create_map(F.lit("sentence"), i.cast("string")))

        df = df.withColumn(self.output_col, F.transform(src, per_sentence))
        return df.drop(words, flat, trans)


def fit_translation_model(t_best: DataFrame, lang: str, name: str) -> TranslationModel:
    pairs = t_best.filter(F.col("tgt_lang") == lang).select("source_word", "target_word")
    return TranslationModel({"model_name": name, "tgt_lang": lang}, {"pairs": pairs})


def _filled(dim: int, blend: bool):
    """Vectors of ``dim`` numbers for looked-up ones, zeros for null; blended with the neighbours in the sentence."""
    def fill(vectors: pa.Array, sentences: pa.Array) -> pa.Array:
        flat, offsets = vectors.flatten(), vectors.offsets.to_numpy().astype(np.int64)
        offsets = offsets - offsets[0]
        vecs = np.zeros((len(flat), dim), dtype=np.float32)
        vecs[flat.is_valid().to_numpy(zero_copy_only=False)] = flat.flatten().to_numpy(
            zero_copy_only=False).reshape(-1, dim)
        if blend and len(flat):
            sent = sentences.flatten().to_numpy(zero_copy_only=False)
            row = np.repeat(np.arange(len(vectors)), np.diff(offsets))
            with_prev = np.append(False, (row[1:] == row[:-1]) & (sent[1:] == sent[:-1]))
            with_next = np.append(with_prev[1:], False)
            total = 2 * vecs
            total[with_prev] += vecs[np.flatnonzero(with_prev) - 1]
            total[with_next] += vecs[np.flatnonzero(with_next) + 1]
            vecs = (total / (2.0 + with_prev + with_next)[:, None]).astype(np.float32)
        inner = pa.ListArray.from_arrays(pa.array(np.arange(0, (len(flat) + 1) * dim, dim, dtype=np.int32)),
                                         pa.array(vecs.reshape(-1), type=pa.float32()))
        return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), inner, mask=vectors.is_null())

    return fill


class WordVectorModel(ModelStage):
    """Tokens → ``word_embeddings`` annotations from a (word, vector) table; zeros when unknown."""

    kind = "word_embeddings"

    def with_params(self, params: dict):
        conf = dict(self.conf)
        conf.update(params)
        return WordVectorModel(conf, self.tables, self.values)

    def _transform(self, df: DataFrame) -> DataFrame:
        return _embed_tokens(self, df, blend=False)


class ContextualVectorModel(WordVectorModel):
    """Token vectors blended with their sentence neighbours: (v[i-1] + 2 v[i] + v[i+1]) / weight."""

    kind = "bert_embeddings"

    def with_params(self, params: dict):
        conf = dict(self.conf)
        conf.update(params)
        return ContextualVectorModel(conf, self.tables, self.values)

    def _transform(self, df: DataFrame) -> DataFrame:
        return _embed_tokens(self, df, blend=True)


def _embed_tokens(model: WordVectorModel, df: DataFrame, blend: bool) -> DataFrame:
    cols = model.input_cols
    tok_col = cols[-1] if len(cols) > 1 else cols[0]
    toks = F.coalesce(F.col(tok_col), empty_annotations())
    tmp = "__tok_vecs"
    words = F.transform(toks, lambda a: a["result"] if model.conf.get("caseSensitive") else F.lower(a["result"]))
    sentences = F.transform(toks, lambda a: F.coalesce(a["metadata"]["sentence"], F.lit("0")))
    table, most = model.tables["vectors"], int(model.conf.get("maxBroadcastRows", DEFAULT_MAX_BROADCAST_ROWS))
    fill, kind = _filled(int(model.values["dim"]), blend), T.ArrayType(T.ArrayType(T.FloatType()))
    if table.count() <= most:
        find = finder(table, "word", "vector")
        df = with_large_values(df, tmp, lambda w, s: fill(find(w), s), kind, words, sentences)
    else:
        df = look_up(df, words, table, "word", "vector", f"{tmp}_found", most)
        df = with_large_values(df, tmp, fill, kind, F.col(f"{tmp}_found"), sentences).drop(f"{tmp}_found")
    ref = model.conf.get("storageRef") or model.conf.get("model_name") or model.kind
    df = df.withColumn(model.output_col, F.zip_with(toks, F.col(tmp), lambda a, v: annotation(
        "word_embeddings", a["begin"], a["end"], a["result"],
        F.map_concat(a["metadata"], F.create_map(F.lit("storage_ref"), F.lit(ref))), v)))
    return df.drop(tmp)
