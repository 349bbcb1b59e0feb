"""Helpers shared by the corpus operators."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: A side of a join with at most so many (narrow) rows is broadcast.
BROADCAST_ROWS = 100_000


def shared_folder(spark: SparkSession) -> str:
    """Folder for intermediate results that all executors share.

    It lies in the session's ``spark.checkpoint.dir``. Only a local session may
    leave that unset; it then gets a fresh folder of its own.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder:
            if not context.master.startswith("local"):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            folder = tempfile.mkdtemp(prefix="checkpoints-")
        context.setCheckpointDir(folder)
    return context.getCheckpointDir()


def materialized(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared folder and cut its lineage."""
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def sized_join(df: DataFrame, narrow: DataFrame, on, how: str = "left") -> DataFrame:
    """Join ``narrow``, a materialized frame, after counting it.

    Up to ``BROADCAST_ROWS`` rows are broadcast. More are shuffled on the key,
    where adaptive execution splits the partitions of hot keys.
    """
    few = narrow.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    return df.join(F.broadcast(narrow) if few else narrow, on, how)
