"""Shared utilities for operators that run Python code on executors."""

import pickle
import sys
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Serialize this package with each task so that executors need only the third-party dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__package__])

# With Spark's default limit of 64 MB, a batch of texts and its results can exceed worker memory.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "4m"

Batches = Iterator[pa.RecordBatch]


def _set_default_batch_size(spark: SparkSession) -> None:
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def make_row_udf(
    spark: SparkSession, func: Callable, schema: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on each row's values.

    Integer arrays are passed as NumPy arrays, and ``func`` may also return NumPy arrays.
    """
    _set_default_batch_size(spark)
    result_type = DataType.fromDDL(schema)
    arrow_type = to_arrow_type(result_type)

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(list(map(func, *map(_values, columns))), arrow_type)

    apply.__name__ = getattr(func, "func", func).__name__
    return F.arrow_udf(apply, result_type)


def _values(values: pa.Array) -> Iterable:
    if pa.types.is_list(values.type) and pa.types.is_integer(values.type.value_type):
        return (
            row.values.drop_null().to_numpy() if row.is_valid else None
            for row in values
        )
    return values.to_pylist()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``mapInArrow`` with a bounded batch size."""
    _set_default_batch_size(df.sparkSession)
    return df.mapInArrow(func, schema)


def rebatch_by_key(batches: Batches, key_col: str, target_rows: int) -> Batches:
    """Resize batches sorted by an integer key to about ``target_rows``, never splitting a key."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        while buffer.num_rows > target_rows:
            keys = buffer[key_col].to_numpy()
            end = np.searchsorted(keys, keys[target_rows - 1], "right")
            if end == len(keys):
                break
            yield buffer.slice(0, end)
            buffer = buffer.slice(end)
    if buffer is not None and buffer.num_rows:
        yield buffer


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into a single array."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


class _PickleByValue:
    """A wrapper that unpickles as the wrapped object, even if its class cannot be imported."""

    def __init__(self, value: Any):
        self.value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_model(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a model of bounded size, so each worker loads it once and reuses it across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


class Memo(dict):
    """A bounded cache of a function's results for recently seen short words."""

    GENERATION = 300_000
    LONGEST_WORD = 48

    def __init__(self, func: Callable[[str], Any]):
        self.function, self.older = func, {}

    def __missing__(self, word: str) -> Any:
        result = self.older.pop(word, None) or self.function(word)
        if len(word) <= self.LONGEST_WORD:
            if len(self) == self.GENERATION:
                self.older = self.copy()
                self.clear()
            self[word] = result
        return result
