"""Keeping an intermediate result for several uses.

A frame read by several branches of a plan (a quantile's bracket and count
passes, the slice totals of a running sum) would otherwise be recomputed from
its inputs, shuffles included, once per branch.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame


def reuse(df: DataFrame) -> DataFrame:
    """Compute ``df`` once for all later uses.

    With a checkpoint folder configured (``spark.checkpoint.dir``, shared
    storage on a cluster) the rows are written there and the lineage is cut.
    Otherwise they are persisted in executor memory and local disk; blocks
    lost with an executor are recomputed from the lineage.
    """
    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)
