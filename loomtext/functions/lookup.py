"""Token lookups against a key/value table (lemmas, translations, vectors, term weights).

A table of at most ``most`` rows is sent once to each executor and looked up inside the row, without a shuffle. A larger
one is joined: the tokens are exploded with their place, joined on the key and put together again. Both give the same.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loomtext.functions.arrays import posexplode_rows
from loomtext.functions.vectorised import arrow_function
from loomtext.session import checkpoint_root

DEFAULT_MAX_BROADCAST_ROWS = 2_000_000


def unique_mapping(table: DataFrame, key: str, value: str) -> DataFrame:
    """One value per key: the smallest in code-point order (repeats collapse)."""
    return table.groupBy(key).agg(F.min(value).alias(value))


def look_up(df: DataFrame, tokens: Column, table: DataFrame, key: str, value: str, out: str,
            most: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` with ``out``: the value of each of the row's ``tokens``, null for a token without one.

    Keys of ``table`` must be unique. A row with null tokens gets null.
    """
    if table.count() <= most:
        return df.withColumn(out, arrow_function(finder(table, key, value), T.ArrayType(table.schema[value].dataType))(tokens))
    return _joined(df, tokens, table, key, value, out)


def finder(table: DataFrame, key: str, value: str) -> Callable[[pa.Array], pa.Array]:
    """A function for tasks from lists of tokens to lists of their values. The whole ``table`` goes to each executor."""
    rows = table.select(key, value).toArrow().combine_chunks()
    shared = table.sparkSession.sparkContext.broadcast(
        tuple(c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in rows.columns))

    def find(tokens: pa.Array) -> pa.Array:
        keys, values = shared.value
        found = pc.take(values, pc.index_in(tokens.flatten(), value_set=keys))
        return pa.ListArray.from_arrays(pc.subtract(tokens.offsets, tokens.offsets[0]), found, mask=tokens.is_null())

    return find


def _joined(df: DataFrame, tokens: Column, table: DataFrame, key: str, value: str, out: str) -> DataFrame:
    checkpoint_root(df.sparkSession)  # names the folder where the session has none
    # Row numbers may differ when a task runs again, so they are written down before anything refers to them.
    rows = df.withColumn("row__lookup", F.monotonically_increasing_id()).withColumn("tokens__lookup", tokens).checkpoint()
    single = posexplode_rows(rows, ["row__lookup"], F.col("tokens__lookup"), "pos", "token")
    found = single.join(table.select(F.col(key).alias("token"), F.col(value).alias("v")), "token", "left")
    lists = found.groupBy("row__lookup").agg(F.transform(
        F.sort_array(F.collect_list(F.struct("pos", "v"))), lambda x: x["v"]).alias("found__lookup"))
    none = F.array().cast(T.ArrayType(table.schema[value].dataType))
    return rows.join(lists, "row__lookup", "left").withColumn(
        out, F.when(F.col("tokens__lookup").isNotNull(), F.coalesce("found__lookup", none))).drop(
            "row__lookup", "tokens__lookup", "found__lookup")


def lookup_or_keep(tokens: Column, looked_up: Column) -> Column:
    """Each looked-up value, or the token itself where none was found."""
    return F.zip_with(tokens, looked_up, lambda t, v: F.coalesce(v, t))
