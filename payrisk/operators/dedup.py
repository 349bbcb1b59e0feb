"""Resolution of repeated keys.

An aggregation, so Spark combines rows map-side before the shuffle and a key
repeated on a third of all lines still reaches the reducer as one partial row
per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pick_per_key(df: DataFrame, key: str, order: list[Column], columns: list[str]) -> DataFrame:
    """Keep, for each key, the row that sorts first by ``order`` (all ascending).

    Implemented as ``min`` of a struct whose leading fields are the order
    expressions, so it is a partial aggregation rather than a window that
    would gather each key's rows in one task.
    """
    fields = [o.alias(f"_o{i}") for i, o in enumerate(order)] + [F.col(c).alias(c) for c in columns]
    best = F.min(F.struct(*fields)).alias("_best")
    return df.groupBy(key).agg(best).select(key, *[F.col(f"_best.{c}").alias(c) for c in columns])
