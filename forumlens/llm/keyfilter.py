"""A bounded filter of the keys that occur more than once in a table."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Bits of a filter; 16 MiB however large the table is.
FILTER_BITS = 1 << 27
_CHUNK = 1 << 15


class KeyFilter:
    """Says of a 64-bit key whether it may be one of those put in.

    Keys that were put in always pass. Others pass by chance, the more often
    the fuller the filter is, so it only saves work and never decides a result.
    """

    def __init__(self, chunks: dict[int, bytes]):
        self.bits = np.zeros(FILTER_BITS // 8, np.uint8)
        for number, bits in chunks.items():
            self.bits[number * _CHUNK // 8:(number + 1) * _CHUNK // 8] = np.frombuffer(bits, np.uint8)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        at = keys.view(np.uint64) & np.uint64(FILTER_BITS - 1)
        return (self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def may_be_in(keys: KeyFilter):
    """A boolean function of a long column: whether the filter lets its value pass."""
    @F.arrow_udf(T.BooleanType())
    def passes(values: pa.Array) -> pa.Array:
        return pa.array(keys.may_hold(values.fill_null(-1).to_numpy()))
    return passes


def filter_of(keys: DataFrame) -> KeyFilter:
    """The filter that holds all keys of a frame with one long column."""
    at = keys.select(F.col(keys.columns[0]).bitwiseAND(F.lit(FILTER_BITS - 1)).alias("at"))
    chunks = at.groupBy(F.expr(f"cast(at div {_CHUNK} as int)").alias("number")).agg(
        F.bitmap_construct_agg(F.col("at") % _CHUNK).alias("bits"))
    return KeyFilter({r["number"]: bytes(r["bits"]) for r in chunks.collect()})


def repeated_keys(keys: DataFrame) -> DataFrame:
    """The keys that stand in more than one row of a frame with one column."""
    name = keys.columns[0]
    return keys.groupBy(name).agg(F.count("*").alias("_n")).where(F.col("_n") > 1).select(name)
