"""The annotation type: per row, an ordered array of labelled spans.

    array<struct<annotatorType: string, begin: int, end: int, result: string,
                 metadata: map<string,string>, embeddings: array<float>>>

Annotations stay nested in their row, so every text stage is a narrow
projection and no stage shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

ANNOTATION = T.StructType([
    T.StructField("annotatorType", T.StringType()),
    T.StructField("begin", T.IntegerType()),
    T.StructField("end", T.IntegerType()),
    T.StructField("result", T.StringType()),
    T.StructField("metadata", T.MapType(T.StringType(), T.StringType())),
    T.StructField("embeddings", T.ArrayType(T.FloatType())),
])
ANNOTATIONS = T.ArrayType(ANNOTATION)
ANNOTATIONS_DDL = ANNOTATIONS.simpleString()


def empty_vector() -> Column:
    return F.array().cast("array<float>")


def empty_annotations() -> Column:
    return F.array().cast(ANNOTATIONS)


def annotation(kind: str | Column, begin: Column, end: Column, result: Column,
               metadata: Column | None = None, embeddings: Column | None = None) -> Column:
    """One annotation struct with the canonical field order and types."""
    kind_col = F.lit(kind) if isinstance(kind, str) else kind
    meta = metadata if metadata is not None else F.create_map().cast("map<string,string>")
    vec = embeddings if embeddings is not None else empty_vector()
    return F.struct(
        kind_col.alias("annotatorType"),
        begin.cast("int").alias("begin"),
        end.cast("int").alias("end"),
        result.alias("result"),
        meta.cast("map<string,string>").alias("metadata"),
        vec.cast("array<float>").alias("embeddings"),
    )


def document(text: Column) -> Column:
    """One ``document`` annotation spanning the whole text; null or empty gives []."""
    one = F.array(annotation("document", F.lit(0), F.length(text) - 1, text,
                             F.create_map(F.lit("sentence"), F.lit("0"))))
    return F.when(text.isNull() | (F.length(text) == 0), empty_annotations()).otherwise(one)


def results(annotations: Column) -> Column:
    """The ``result`` strings of an annotation column."""
    return F.transform(annotations, lambda a: a["result"])
