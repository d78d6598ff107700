"""Saving and loading fitted models by ``(name, lang)`` under a model folder.

A model lives at ``<root>/<name>/<lang>``, each version in a folder of its
own: tables as Parquet, parameters and plain values as one JSON line, all
written by Spark, so the folder may be on any Hadoop file system. Loading a
name or language that was never saved raises ``FileNotFoundError``.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

#: Which version of a model was saved when; the latest is current.
POINTER = "saved bigint, version string"


def model_path(root: str, name: str, lang: str = "en") -> str:
    return f"{root.rstrip('/')}/{name}/{lang}"


def _classes():
    from loomtext.operators.classify import SentimentModel, SequenceClassifierModel
    from loomtext.operators.language import LanguageModel
    from loomtext.operators.lemmas import LemmaModel
    from loomtext.operators.vectors import HashedTfidfModel
    from loomtext.operators.models import ContextualVectorModel, TranslationModel, WordVectorModel
    from loomtext.operators.spelling import SpellingModel
    from loomtext.operators.tagging import TokenTaggerModel
    from loomtext.plans.generation import ContinuationModel
    from loomtext.plans.token_model import NextTokenModel
    return {c.__name__: c for c in (SentimentModel, LemmaModel, HashedTfidfModel, ContextualVectorModel,
                                    TranslationModel, WordVectorModel, TokenTaggerModel, LanguageModel,
                                    SequenceClassifierModel, ContinuationModel, NextTokenModel,
                                    SpellingModel)}


def save_model(model, root: str, name: str, lang: str = "en") -> str:
    """Write a version of its own, then the line that makes it current. A save that stops leaves the earlier version.

    Returns the folder of the version.
    """
    base = model_path(root, name, lang)
    version = uuid.uuid4().hex[:12]
    model.save(f"{base}/{version}")
    spark = SparkSession.getActiveSession()
    spark.createDataFrame([(time.time_ns(), version)], POINTER).coalesce(1).write.mode("append").json(f"{base}/current")
    return f"{base}/{version}"


def load_model(spark: SparkSession, root: str, name: str, lang: str = "en"):
    """The current version of a model."""
    base = model_path(root, name, lang)
    try:
        saved = spark.read.schema(POINTER).json(f"{base}/current").orderBy(F.desc("saved")).first()
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        saved = None
    if saved is None:
        raise FileNotFoundError(f"no model {name!r} ({lang}) under {root}")
    path = f"{base}/{saved.version}"
    meta = json.loads(spark.read.text(f"{path}/metadata").first()[0])
    return _classes()[meta["class"]].load(spark, path)
