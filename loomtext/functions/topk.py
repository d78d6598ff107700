"""Exact top-k per group.

``rank``-filtered windows let Catalyst insert a partial ``WindowGroupLimit``
before the shuffle, so each map task sends at most k rows per group and a
hot group never reaches one task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group_cols: list[str], order: list[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Global top-k: per-partition top-k then one merge (TakeOrderedAndProject)."""
    rows = df.orderBy(*order).limit(k)
    return rows.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
