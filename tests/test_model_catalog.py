"""Models named by specs are prepared, load by name and give the results they gave before saving."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from loomtext.operators.persist import load_model, save_model
from loomtext.plans import generation


def made_specs(spark):
    def stage(name, **params):
        return (name, json.dumps(params))

    rows = [("a", [stage("word_embeddings"), stage("ner_dl"), stage("gpt2_x"), stage("bert_embeddings")], 2),
            ("a", [stage("lemmatizer", model_name="old")], 1),
            ("b", [stage("ner_dl", model_name="", lang="de"), stage("ner_dl"), stage("marian_transformer", model_name="m")], 1),
            ("bad", [stage("gpt2"), stage("nonsense")], 1),
            ("c", [stage("word_embeddings_2", pretrained_model="w", model_name="W"), stage("language_detector"),
                   stage("tokenizer", model_name="no model"), stage("llama")], 1)]
    return spark.createDataFrame([(k, k, s, t) for k, s, t in rows],
                                 "spec_key string, pipeline_name string, stages array<struct<name:string,params:string>>, "
                                 "updated_at int")


def test_a_stopped_save_leaves_the_earlier_version(spark, tmp_path):
    rows = spark.createDataFrame([("", "yes", 3), ("yes", "<eot>", 1)], "token string, next_token string, level int")
    save_model(generation.supplied_chat_model(rows, "first"), str(tmp_path), "chat")
    broken = generation.supplied_chat_model(rows.withColumn("level", F.raise_error(F.lit("stopped")).cast("int")), "second")
    with pytest.raises(Exception, match="stopped"):
        save_model(broken, str(tmp_path), "chat")
    assert load_model(spark, str(tmp_path), "chat").conf["model_name"] == "first"
    save_model(generation.supplied_chat_model(rows, "third"), str(tmp_path), "chat")
    assert load_model(spark, str(tmp_path), "chat").conf["model_name"] == "third"


@pytest.mark.parametrize("broadcast", [True, False])
def test_decoding_options(spark, monkeypatch, broadcast):
    """Both ways of decoding keep to the least length, the stop tokens and the no-repeat size."""
    if not broadcast:
        monkeypatch.setattr(generation, "MAX_BROADCAST_ROWS", -1)
    rows = [("", "a", 3), ("", "<eot>", 5), ("a", "b", 2), ("b", "a", 2), ("a", "<eot>", 1), ("b", "<eot>", 1)]
    table = generation.supplied_chat_model(spark.createDataFrame(rows, "token string, next_token string, level int"),
                                           "m").tables["next"]
    prompts = spark.createDataFrame([(1, "hello b")], "prompt_id int, text string")

    def text(**options):
        return generation.sample_continue(prompts, table, temperature=0.0, max_new=8, **options).first().generated

    stops = {"stop_tokens": ("<eot>",)}
    assert text(start="", no_repeat_ngram=0, **stops) == "hello b"
    assert text(start="", no_repeat_ngram=0, min_new=1, **stops) == "hello b a b a b a b a b"
    assert text(no_repeat_ngram=2, **stops) == "hello b a b"
    assert text(no_repeat_ngram=3, **stops) == "hello b a b a"
    assert text(no_repeat_ngram=1, **stops) == "hello b a"


def test_models_without_successors_reach_the_least_length(spark):
    texts = spark.createDataFrame([("one two three",), ("one two",)], "content string")
    table = generation.fit_continuation(texts, "content", "m").tables["next"]
    prompts = spark.createDataFrame([(1, "three")], "prompt_id int, text string")
    found = generation.sample_continue(prompts, table, temperature=0.0, max_new=9, min_new=2, no_repeat_ngram=2).first()
    assert (found.generated, found.new_tokens) == ("three two three", 2)
