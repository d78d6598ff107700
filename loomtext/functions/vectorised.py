"""Arrow-batched Python helpers that Catalyst evaluates exactly once per row.

Every helper is registered as non-deterministic (its result is in fact
deterministic). That keeps the optimizer from copying the call into a lambda
body or an inferred filter of a later operator, places where a Python
function cannot run, and from evaluating it twice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: List items that :func:`with_large_values` computes at a time.
ITEMS = 20_000


def arrow_function(fn, return_type):
    """Register ``fn(pa.Array, ...) -> pa.Array`` as a once-per-row Arrow function."""
    return F.arrow_udf(fn, return_type).asNondeterministic()


def pandas_function(fn, return_type):
    """Register ``fn(pd.Series, ...) -> pd.Series`` as a once-per-row pandas function."""
    return F.pandas_udf(fn, return_type).asNondeterministic()


def _counted(lists: pa.Array) -> pa.Array:
    ends = lists.offsets.to_numpy().astype(np.int64)
    rows = np.repeat(np.arange(len(lists)), np.diff(ends))
    coded = lists.flatten().dictionary_encode()
    size = max(1, len(coded.dictionary))
    found, counts = np.unique(rows * size + coded.indices.to_numpy(), return_counts=True)
    starts = np.searchsorted(found, np.arange(len(lists) + 1) * size)
    return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.StructArray.from_arrays(
        [coded.dictionary.take(pa.array(found % size)), pa.array(counts, pa.int64())], ["word", "n"]))


def word_counts(words: Column) -> Column:
    """The distinct words of a list without nulls, each with how often it occurs: array<struct<word, n>>."""
    return arrow_function(_counted, T.ArrayType(T.StructType.fromDDL("word string, n bigint")))(words)


def with_large_values(df: DataFrame, out: str, fn: Callable[..., pa.Array], return_type: T.DataType,
                      *inputs: Column) -> DataFrame:
    """``df`` with ``out``: ``fn(pa.Array, ...) -> pa.Array`` of the ``inputs``, of which the first holds lists.

    For values far larger than their inputs. An Arrow function answers a batch of rows with one batch, however large; here
    the rows go on as soon as their lists hold ``ITEMS`` items, so memory does not depend on the rows in a batch.
    """
    kept = len(df.columns)
    names = [*df.columns, out]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends, low = batch.column(kept).offsets.to_numpy(), 0
            while low < len(batch):
                high = max(low + 1, int(np.searchsorted(ends, ends[low] + ITEMS, "right")) - 1)
                part = batch.slice(low, high - low).columns
                yield pa.RecordBatch.from_arrays([*part[:kept], fn(*part[kept:])], names)
                low = high

    rows = df.select("*", *[c.alias(f"{out}__{i}") for i, c in enumerate(inputs)])
    return rows.mapInArrow(run, T.StructType([*df.schema.fields, T.StructField(out, return_type)]))
