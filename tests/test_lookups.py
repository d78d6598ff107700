"""Lookups give the same above and below the size that is sent to the executors; fitted stages load by name."""

from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loomtext.functions.lookup import look_up
from loomtext.functions.vectorised import ITEMS, with_large_values
from loomtext.operators import text_stages as ts
from loomtext.operators.classify import fit_sequence_classifier
from loomtext.operators.lemmas import LemmaModel
from loomtext.operators.models import ContextualVectorModel, TranslationModel, WordVectorModel
from loomtext.operators.persist import load_model, save_model
from loomtext.operators.vectors import fit_encoder

ROWS = [(1, "The cats sat. Dogs ran."), (2, None), (3, ""), (4, "cats cats"), (4, "cats cats"), (5, "unknown words")]


@pytest.fixture(scope="module")
def tokens(spark):
    df = spark.createDataFrame(ROWS, "id int, content string")
    df = ts.DocumentAssembler({"inputCol": "content", "outputCol": "document"}).transform(df)
    df = ts.SentenceDetector({"inputCols": ["document"], "outputCol": "sentence"}).transform(df)
    return ts.Tokenizer({"inputCols": ["sentence"], "outputCol": "token"}).transform(df).checkpoint()


def test_values_of_tokens(spark):
    df = spark.createDataFrame([(1, ["b", "x", "a", "b"]), (2, []), (3, None)], "id int, toks array<string>")
    table = spark.createDataFrame([("a", [1.0]), ("b", [2.0])], "k string, v array<double>")
    for most in (0, 10):
        found = {r.id: r.out for r in look_up(df, F.col("toks"), table, "k", "v", "out", most).collect()}
        assert found == {1: [[2.0], None, [1.0], [2.0]], 2: [], 3: None}


def test_stages_do_not_depend_on_table_size(spark, tokens):
    words = spark.createDataFrame([("cats", "cat", [1.0, 0.0]), ("sat", "sit", [0.0, 2.0])],
                                  "form string, lemma string, vector array<float>")
    stages = {
        "lemmas": LemmaModel({"inputCols": ["token"], "outputCol": "out"}, {"dictionary": words}),
        "translation": TranslationModel({"inputCols": ["sentence"], "outputCol": "out"}, {"pairs": words.select(
            F.col("form").alias("source_word"), F.col("lemma").alias("target_word"))}),
        "vectors": ContextualVectorModel({"inputCols": ["sentence", "token"], "outputCol": "out"}, {
            "vectors": words.select(F.col("form").alias("word"), "vector")}, {"dim": 2}),
        "sentence vectors": fit_encoder(tokens, "content", 16, {"inputCols": ["document"], "outputCol": "out"}, own=2),
    }
    got = {}
    for name, stage in stages.items():
        small, large = [sorted(map(str, stage.with_params({"maxBroadcastRows": most}).transform(tokens).select(
            "id", "out.result", "out.embeddings").collect())) for most in (1000, 0)]
        assert small == large and len(small) == len(ROWS), name
        got[name] = small
    assert "'cat', 'sit'" in got["lemmas"][0] and "the cat sit" in got["translation"][0]
    # "cats" stands between "The" and "sat": (0 + 2 * cats + sat) / 4.
    assert "[0.5, 0.5]" in got["vectors"][0]


def test_large_values_leave_a_batch_in_parts(spark):
    """The size of a batch of vectors follows from its tokens, not from the rows that came in together."""
    df = spark.range(0, 50, 1, 1).select("id", F.when(F.col("id") != 7, F.array_repeat(F.col("id"), 1_000)).alias("items"))
    calls = with_large_values(df, "out", lambda x: pa.array([[len(x.flatten())]] * len(x), pa.list_(pa.int64())),
                              T.ArrayType(T.LongType()), F.col("items"))
    rows = calls.orderBy("id").collect()
    assert [r.id for r in rows] == list(range(50)) and rows[7]["items"] is None and rows[9]["items"] == [9] * 1_000
    assert max(r.out[0] for r in rows) == ITEMS
    one = with_large_values(df.select("id", F.array_repeat("id", ITEMS + 1).alias("items")).limit(2), "out",
                            lambda x: pa.array([[len(x.flatten())]] * len(x), pa.list_(pa.int64())),
                            T.ArrayType(T.LongType()), F.col("items")).collect()
    assert [r.out for r in one] == [[ITEMS + 1]] * 2


def test_finished_vectors(spark, tokens):
    vectors = spark.createDataFrame([("cats", [1.0, 0.5])], "word string, vector array<float>")
    found = WordVectorModel({"inputCols": ["document", "token"], "outputCol": "vec"}, {"vectors": vectors},
                            {"dim": 2}).transform(tokens.where("id = 4"))
    done = ts.Finisher({"inputCols": ["vec", "token"], "outputCols": ["v", "t"], "parseEmbeddingsVectors": True})
    assert {tuple(r) for r in done.transform(found).select("v", "t").collect()} == {("1.0#0.5@1.0#0.5", "cats@cats")}


def test_classifier_is_loaded_by_name(spark, tokens, tmp_path):
    train = spark.createDataFrame([("cats sat", "pets"), ("ships sail", "sea")] * 3, "text string, label string")
    model = fit_sequence_classifier(train, "text", "label", 64, params={
        "inputCols": ["document", "token"], "outputCol": "out"})
    save_model(model, str(tmp_path), "classes")
    read = load_model(spark, str(tmp_path), "classes")
    rows = [sorted(map(str, m.transform(tokens).select("id", "out.result", "out.metadata").collect())) for m in (model, read)]
    assert rows[0] == rows[1] and "pets" in rows[0][0]
