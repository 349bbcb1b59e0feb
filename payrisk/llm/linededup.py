"""Removal of boilerplate lines that many distinct sites share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.llm.common import materialized, sized_join

#: Sketches of 2 ** 10 registers have a standard error of about 3 %.
SKETCH_BITS = 10
#: Lines whose estimate lies within this share of the threshold are counted exactly: five standard errors.
MARGIN = 0.17


def _line_key(line: Column) -> Column:
    """Key of a line in lower case without outer white space; null if nothing is left."""
    bare = F.lower(F.trim(F.translate(line, "\r\t", "  ")))
    return F.when(bare != "", F.xxhash64(bare))


def _row_key() -> Column:
    return F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))


def _keyed_lines(docs: DataFrame) -> DataFrame:
    """Each row's site and the keys of its distinct lines, computed once for all later steps."""
    keys = F.array_distinct(F.transform(F.split("text", "\n"), _line_key))
    return materialized(docs.select(_row_key().alias("row"), "source", F.array_compact(keys).alias("lines")))


def shared_lines(keyed: DataFrame, sites: int = 8) -> DataFrame:
    """Lines that occur on at least ``sites`` distinct sites, as ``line`` (a key) and ``spread``.

    A sketch of each line's sites merges over all tasks, so a line that every
    document holds costs a task one small row. Lines near the threshold have
    their distinct sites counted exactly; for the others ``spread`` is the
    sketch's estimate. ``keyed`` has ``source`` and the keys of its ``lines``.
    """
    found = keyed.where("source is not null").select("source", F.explode("lines").alias("line"))
    spread = materialized(
        found.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("source", SKETCH_BITS)).alias("spread"))
        .where(F.col("spread") >= sites * (1 - MARGIN))
    )
    near = spread.where(F.col("spread") <= sites * (1 + MARGIN)).select("line")
    exact = sized_join(found, near, "line", "left_semi").distinct().groupBy("line").agg(F.count(F.lit(1)).alias("spread"))
    return spread.where(F.col("spread") > sites * (1 + MARGIN)).unionByName(exact.where(F.col("spread") >= sites))


def remove_boilerplate(docs: DataFrame, sites: int = 8) -> DataFrame:
    """Take the lines out of all documents that occur on ``sites`` or more distinct sites.

    A document's site is its ``source``; those without one don't count towards
    a line's spread, but lose their boilerplate too. Lines are compared without
    case and outer white space, and blank lines stay. Returns every row of
    ``docs`` as ``doc_id``, ``text`` without these lines (empty if none is left,
    null if it was null) and ``removed``, their number.
    """
    keyed = _keyed_lines(docs)
    bad = materialized(shared_lines(keyed, sites).select("line"))
    lines = keyed.select("row", F.explode("lines").alias("line"))
    of_row = materialized(sized_join(lines, bad, "line", "inner").groupBy("row").agg(F.collect_set("line").alias("bad")))
    kept = F.filter(F.split("text", "\n"), lambda x: ~F.coalesce(F.array_contains("bad", _line_key(x)), F.lit(False)))
    return (
        docs.select(_row_key().alias("row"), "doc_id", "text").join(of_row, "row", "left")
        .select("doc_id", "text", F.when(F.col("bad").isNotNull(), kept).alias("kept"))
        .select(
            "doc_id", F.coalesce(F.array_join("kept", "\n"), "text").alias("text"),
            F.when(F.col("kept").isNull(), 0).otherwise(F.size(F.split("text", "\n")) - F.size("kept")).alias("removed"),
        )
    )
