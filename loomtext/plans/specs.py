"""Annotation specs: stored stage lists turned into ``pyspark.ml`` pipelines.

A spec is ``{pipeline_name, stages: [{name, params}]}``. Stage kinds are
matched by name: most by prefix (``tokenizer_chunk`` is a tokenizer), a few
exactly. Model stages resolve their fitted model through a
:class:`ModelRegistry`; a missing model is an error, never a silent stand-in.
"""

from __future__ import annotations

import json

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomtext.session import read_table

# Stage kinds recognised by name prefix.
PREFIX_KINDS = (
    "document_assembler", "sentence_detector", "tokenizer", "word_embeddings", "normalizer",
    "stopwords_cleaner", "stemmer", "lemmatizer", "language_detector", "chunk2doc", "spell_checker",
    "document_normalizer", "bert_embeddings", "marian_transformer", "llama", "gpt2", "roberta",
    "10dimensions_knowledge", "finisher",
)
# Stage kinds recognised only by their exact name.
EXACT_KINDS = (
    "universal_sentence_encoder", "sentiment_dl_model", "bert_for_sequence_classification",
    "bert_sequence_classifier", "bert_classifier", "ner_converter", "ner_dl",
)
# The model of a stage that names none; other model stages then go by their own name.
DEFAULT_MODELS = {"language_detector": "ld_wiki_229", "word_embeddings": "glove_100d", "lemmatizer": "lemma_antbnc",
                  "ner_dl": "ner_dl_bert", "spell_checker": "spellcheck_dl"}
# The language of a stage that names none, if it isn't English: models that serve several.
DEFAULT_LANGS = {"language_detector": "xx", "marian_transformer": "xx"}
# Alternative names accepted for the same kinds.
ALIASES = {"ner_dl_model": "ner_dl", "pretrained": "word_embeddings"}

MODEL_KINDS = {
    "word_embeddings", "bert_embeddings", "universal_sentence_encoder", "10dimensions_knowledge",
    "sentiment_dl_model", "bert_for_sequence_classification", "bert_sequence_classifier", "bert_classifier",
    "ner_dl", "roberta", "marian_transformer", "gpt2", "llama", "language_detector", "spell_checker",
    "lemmatizer", "stemmer",
}


def stage_kind(name: str | None) -> str | None:
    """The stage kind a stored name selects, or None when it is unknown."""
    if not name:
        return None
    name = ALIASES.get(name, name)
    if name in EXACT_KINDS:
        return name
    for prefix in PREFIX_KINDS:
        if name.startswith(prefix):
            return prefix
    return None


def current_specs(specs: DataFrame) -> DataFrame:
    """The latest revision (by ``updated_at``) of every ``spec_key``."""
    latest = specs.groupBy("spec_key").agg(
        F.max_by(F.struct("pipeline_name", "stages", "updated_at"), "updated_at").alias("s"))
    return latest.select("spec_key", "s.pipeline_name", "s.stages", "s.updated_at")


def _known_name(name_col):
    exact = F.lit(False)
    for k in EXACT_KINDS:
        exact = exact | (name_col == k)
    prefix = F.lit(False)
    for k in PREFIX_KINDS:
        prefix = prefix | name_col.startswith(k)
    return exact | prefix


def validate_specs(specs: DataFrame) -> DataFrame:
    """Per current spec: stage count, validity, the first problem and its stage."""
    cur = current_specs(specs)
    st = F.coalesce(F.col("stages"), F.array())
    n = F.size(st)

    def problem_at(i):
        s = st[i]
        name = s["name"]
        parsed = F.try_parse_json(s["params"])
        is_object = F.coalesce(F.schema_of_variant(parsed).startswith("OBJECT"), F.lit(False))
        return (F.when(name.isNull() | (F.length(name) == 0), F.lit("missing_name"))
                .when(~_known_name(name), F.lit("unknown_stage"))
                .when(s["params"].isNull() | ~is_object, F.lit("bad_params")))

    problems = F.transform(F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0))),
                           lambda i: F.struct(i.alias("i"), problem_at(i).alias("p")))
    first_bad = F.get(F.filter(problems, lambda x: x["p"].isNotNull()), 0)
    checked = cur.select(
        "spec_key", "updated_at", n.cast("int").alias("stage_count"),
        F.when(n == 0, F.struct(F.lit(None).cast("int").alias("i"), F.lit("no_stages").alias("p")))
        .otherwise(first_bad).alias("bad"))
    return checked.select(
        "spec_key", "updated_at", "stage_count",
        F.col("bad.p").isNull().alias("valid"),
        F.col("bad.p").alias("problem"),
        F.col("bad.i").cast("int").alias("bad_stage"))


def spec_validation(spark: SparkSession, root: str) -> DataFrame:
    return validate_specs(read_table(spark, root, "pipeline_specs"))


def load_spec(spark: SparkSession, specs: DataFrame, spec_key: str) -> dict:
    """Fetch one current spec as a plain dict (a handful of rows reach the driver)."""
    rows = current_specs(specs.filter(F.col("spec_key") == spec_key)).collect()
    if not rows:
        raise KeyError(f"unknown spec key: {spec_key}")
    row = rows[0]
    stages = []
    for s in row["stages"] or []:
        params = json.loads(s["params"]) if s["params"] else {}
        stages.append({"name": s["name"], "params": params})
    return {"spec_key": spec_key, "pipeline_name": row["pipeline_name"], "stages": stages}


class ModelRegistry:
    """Fitted model stages by ``(model_name, lang)``, plus a folder of saved ones."""

    def __init__(self, spark: SparkSession | None = None, root: str | None = None):
        self.spark = spark
        self.root = root
        self.models: dict[tuple[str, str], object] = {}

    def register(self, name: str, model, lang: str = "en"):
        self.models[(name, lang)] = model
        return model

    def get(self, name: str, lang: str = "en"):
        if (name, lang) in self.models:
            return self.models[(name, lang)]
        if self.root and self.spark is not None:
            from loomtext.operators.persist import load_model
            model = load_model(self.spark, self.root, name, lang)
            self.models[(name, lang)] = model
            return model
        raise KeyError(f"model {name!r} ({lang}) is not registered and no model folder holds it")


def _model_name(kind: str, name: str, params: dict) -> str:
    for key in ("model_name", "pretrained_model", "pretrained"):
        if params.get(key):
            return params[key]
    return DEFAULT_MODELS.get(kind, name)


def build_stage(name: str, params: dict, registry: ModelRegistry | None):
    from loomtext.operators import text_stages as ts
    from loomtext.operators.lemmas import Lemmatizer, Stemmer

    kind = stage_kind(name)
    if kind is None:
        raise ValueError(f"unknown stage name: {name!r}")
    simple = {
        "document_assembler": ts.DocumentAssembler, "sentence_detector": ts.SentenceDetector,
        "tokenizer": ts.Tokenizer, "normalizer": ts.Normalizer, "stopwords_cleaner": ts.StopWordsCleaner,
        "document_normalizer": ts.DocumentNormalizer, "ner_converter": ts.NerConverter,
        "chunk2doc": ts.Chunk2Doc, "finisher": ts.Finisher,
    }
    if kind in simple:
        return simple[kind](params)
    if kind == "stemmer":
        return Stemmer(params)
    model_name = _model_name(kind, name, params)
    lang = params.get("lang") or DEFAULT_LANGS.get(kind, "en")
    if registry is None:
        raise KeyError(f"stage {name!r} needs model {model_name!r} but no model registry was given")
    model = registry.get(model_name, lang)
    if kind == "lemmatizer" and not hasattr(model, "with_params"):
        return Lemmatizer(params, model)
    return model.with_params(params) if hasattr(model, "with_params") else model


def build_pipeline(spec: dict, registry: ModelRegistry | None = None) -> Pipeline:
    """A ``pyspark.ml.Pipeline`` of the spec's stages, in list order."""
    stages = spec.get("stages") or []
    if not stages:
        raise ValueError(f"spec {spec.get('spec_key')!r} has no stages")
    built = []
    for i, st in enumerate(stages):
        if not st.get("name"):
            raise ValueError(f"stage {i} of spec {spec.get('spec_key')!r} has no name")
        built.append(build_stage(st["name"], st.get("params") or {}, registry))
    return Pipeline(stages=built)


def apply_spec(df: DataFrame, spec: dict, registry: ModelRegistry | None = None) -> DataFrame:
    """Run the spec's stages over ``df``: same rows, columns added."""
    return build_pipeline(spec, registry).fit(df).transform(df)
