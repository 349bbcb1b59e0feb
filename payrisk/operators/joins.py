"""Joins whose strategy depends on a checked size.

A side is broadcast only when the optimizer's size estimate of it is below a
bound. For scans and aggregates of scans the estimate is the bytes read, an
upper bound of the rows that reach the join, so the check is conservative.
Above the bound the join shuffles both sides on the key; rows of keys known to
be hot instead join a broadcast of those few keys' rows, and adaptive
execution still splits any other skewed partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of ``df`` in bytes (no job is run)."""
    stats = df._jdf.queryExecution().optimizedPlan().stats()
    return int(str(stats.sizeInBytes()))


def lookup_join(
    fact: DataFrame,
    dim: DataFrame,
    on,
    how: str = "left",
    max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
    hot_keys: list | None = None,
) -> DataFrame:
    """Attach dimension columns to fact rows.

    The dimension is broadcast when its estimated size is within
    ``max_broadcast_bytes``. Otherwise the rows of ``hot_keys`` (keys known to
    hold very many fact rows; a short list) join a broadcast of just those
    keys' dimension rows, and all other rows are shuffled on the key, so no
    hot key lands in one shuffle partition.
    """
    if estimated_bytes(dim) <= max_broadcast_bytes:
        return fact.join(F.broadcast(dim), on, how)
    if not hot_keys or not isinstance(on, str) or how not in ("left", "inner", "left_semi", "left_anti"):
        return fact.join(dim, on, how)
    spark = fact.sparkSession
    key_type = fact.schema[on].dataType
    hot = spark.createDataFrame([(k,) for k in hot_keys], T.StructType([T.StructField(on, key_type)]))
    is_hot = fact.join(F.broadcast(hot), on, "left_semi")
    not_hot = fact.join(F.broadcast(hot), on, "left_anti")
    hot_dim = dim.join(F.broadcast(hot), on, "left_semi")
    return is_hot.join(F.broadcast(hot_dim), on, how).unionByName(not_hot.join(dim, on, how))


def small_join(df: DataFrame, small: DataFrame, on, how: str = "left", max_rows: int | None = None) -> DataFrame:
    """Join a side whose row count is bounded by construction (rules, cuts, vocabularies).

    ``max_rows`` documents and enforces the bound when given.
    """
    if max_rows is not None:
        n = small.count()
        if n > max_rows:
            raise ValueError(f"side expected to hold at most {max_rows} rows, has {n}")
    return df.join(F.broadcast(small), on, how)
