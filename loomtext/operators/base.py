"""Stage base class and parameter handling shared by all annotation stages.

A stage is a ``pyspark.ml`` Transformer configured from a JSON parameter
object, so specs build ordinary ``pyspark.ml.Pipeline`` objects. Parameter
spellings are lenient: ``inputCol`` and ``inputCols`` are interchangeable and
a list nested in a list is flattened.
"""

from __future__ import annotations

import json
import os

from pyspark.ml import Estimator, Model, PipelineModel, Transformer
from pyspark.sql import DataFrame


def flatten_names(value) -> list[str]:
    if value is None:
        return []
    if isinstance(value, str):
        return [value]
    out: list[str] = []
    for item in value:
        out.extend(flatten_names(item))
    return out


class StageParams:
    """Mixin holding a plain dict of stage parameters."""

    defaults: dict = {}

    def _init_params(self, params: dict | None):
        merged = dict(self.defaults)
        merged.update(params or {})
        self.conf = merged

    def p(self, name, default=None):
        return self.conf.get(name, default)

    @property
    def input_cols(self) -> list[str]:
        cols = flatten_names(self.conf.get("inputCols")) or flatten_names(self.conf.get("inputCol"))
        return cols

    @property
    def input_col(self) -> str:
        cols = self.input_cols
        if not cols:
            raise ValueError(f"{type(self).__name__}: no inputCol or inputCols given")
        return cols[0]

    @property
    def output_col(self) -> str:
        out = self.conf.get("outputCol") or flatten_names(self.conf.get("outputCols"))
        if isinstance(out, list):
            out = out[0] if out else None
        if not out:
            raise ValueError(f"{type(self).__name__}: no outputCol given")
        return out


class Stage(Transformer, StageParams):
    """A column-expression stage. Subclasses implement ``_transform``."""

    kind = "stage"

    def __init__(self, params: dict | None = None):
        super().__init__()
        self._init_params(params)

    def copy(self, extra=None):
        return type(self)(dict(self.conf))

    def describe(self) -> dict:
        return {"kind": self.kind, "params": self.conf}


class ModelStage(Model, StageParams):
    """A fitted stage whose state is a set of named DataFrames and plain values."""

    kind = "model"

    def __init__(self, params: dict | None = None, tables: dict | None = None, values: dict | None = None):
        super().__init__()
        self._init_params(params)
        self.tables: dict[str, DataFrame] = dict(tables or {})
        self.values: dict = dict(values or {})

    def copy(self, extra=None):
        return type(self)(dict(self.conf), dict(self.tables), dict(self.values))

    def save(self, path: str, mode: str = "overwrite"):
        """Write tables as Parquet and parameters as one JSON row, all through Spark."""
        spark = next(iter(self.tables.values())).sparkSession if self.tables else None
        if spark is None:
            from pyspark.sql import SparkSession
            spark = SparkSession.getActiveSession()
        meta = {"class": type(self).__name__, "kind": self.kind, "params": self.conf,
                "values": self.values, "tables": sorted(self.tables)}
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode(mode).text(
            os.path.join(path, "metadata"))
        for name, table in self.tables.items():
            table.write.mode(mode).parquet(os.path.join(path, "tables", name))

    @classmethod
    def load(cls, spark, path: str):
        try:
            meta_rows = spark.read.text(os.path.join(path, "metadata")).collect()
        except Exception as exc:
            raise FileNotFoundError(f"no saved model at {path}") from exc
        if not meta_rows:
            raise FileNotFoundError(f"no saved model at {path}")
        meta = json.loads(meta_rows[0][0])
        tables = {name: spark.read.parquet(os.path.join(path, "tables", name)) for name in meta["tables"]}
        return cls(meta["params"], tables, meta["values"])


class PipelineStage(ModelStage):
    """A fitted stage that applies a fitted MLlib pipeline, which is saved and loaded with it."""

    def __init__(self, params=None, tables=None, values=None, pipeline: PipelineModel | None = None):
        super().__init__(params, tables, values)
        self.pipeline = pipeline

    def copy(self, extra=None):
        return self.with_params({})

    def with_params(self, params: dict):
        return type(self)({**self.conf, **params}, dict(self.tables), dict(self.values), self.pipeline)

    def save(self, path: str, mode: str = "overwrite"):
        super().save(path, mode)
        self.pipeline.write().overwrite().save(os.path.join(path, "pipeline"))

    @classmethod
    def load(cls, spark, path: str):
        found = super().load(spark, path)
        found.pipeline = PipelineModel.load(os.path.join(path, "pipeline"))
        return found


class StageEstimator(Estimator, StageParams):
    kind = "estimator"

    def __init__(self, params: dict | None = None):
        super().__init__()
        self._init_params(params)

    def copy(self, extra=None):
        return type(self)(dict(self.conf))
