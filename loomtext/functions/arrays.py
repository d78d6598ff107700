"""Exploding arrays into rows without duplicated work.

An inner ``explode`` lets Catalyst infer ``size(array) > 0`` and push it
below the projection that builds the array, which evaluates the whole array
expression (regexes, lambdas) a second time. The outer forms infer nothing;
the rows of empty arrays they add are dropped right after by position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def explode_rows(df: DataFrame, keep: list, array: Column, alias: str) -> DataFrame:
    """One row per element of ``array`` (none for null or empty arrays)."""
    pos = f"__pos_{alias}"
    out = df.select(*keep, F.posexplode_outer(array).alias(pos, alias))
    return out.filter(F.col(pos).isNotNull()).drop(pos)


def posexplode_rows(df: DataFrame, keep: list, array: Column, pos: str, alias: str) -> DataFrame:
    """One row per element with its 0-based position."""
    out = df.select(*keep, F.posexplode_outer(array).alias(pos, alias))
    return out.filter(F.col(pos).isNotNull())
