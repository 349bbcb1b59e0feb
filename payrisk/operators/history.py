"""Running sums over each key's rows in a fixed order, safe against hot keys.

A plain window partitioned by the key sorts every row of a key in one task;
one client holding a third of all lines would then be a third of the data in a
single task. Here each key whose row count exceeds ``slice_rows`` is cut into
slices at quantiles of the order column. Each slice gets its own window (local
running sums); the slices' totals, a table bounded by the number of slices,
are summed in slice order and broadcast back as offsets. Keys below the
threshold form a single slice and skip the offset step.

This is the parallel prefix-sum: two passes over the rows, no self-join and
no task holding more than about ``slice_rows`` rows of one key.

Rows are shuffled and sorted as they come; the values to sum are computed
after that. Copies of a row lie side by side then, so they can be left out
without a shuffle of their own.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


SLICE = "_slice"
HOT = "_hot"


@dataclass(frozen=True)
class SlicePlan:
    """How the rows of each key are cut into slices.

    ``hot`` maps each hot key to its cuts in ascending order: the last order
    value of every slice but the last.
    """

    key: str
    order_col: str
    slice_rows: int
    hot: dict

    @property
    def slices(self) -> int:
        return sum(len(cuts) + 1 for cuts in self.hot.values())


def default_slice_rows(total_rows: int, parallelism: int) -> int:
    """Rows per slice: a share of an even split of the data over the tasks.

    A key holding more rows than a quarter of an even task share is cut;
    there can be at most ``4 * parallelism`` such keys.
    """
    return max(1000, math.ceil(total_rows / max(1, 4 * parallelism)))


def plan_slices(df: DataFrame, key: str, order_col: str, slice_rows: int | None = None) -> SlicePlan:
    """Find the hot keys of ``df`` and cut each at quantiles of its order values.

    The slices are about equally full, however unevenly the values lie. Only
    keys with more than ``slice_rows`` rows reach the driver, so there are at
    most ``2 * rows / slice_rows`` slices: by default eight for each task that
    can run at once, however large the data. Their offsets are safe to broadcast.
    """
    spark = df.sparkSession
    if slice_rows is None:
        total = df.count()
        slice_rows = default_slice_rows(total, spark.sparkContext.defaultParallelism)
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > slice_rows).collect()
    slices = {r[key]: math.ceil(r["n"] / slice_rows) for r in counts}
    if not slices:
        return SlicePlan(key, order_col, slice_rows, {})
    most = max(slices.values())
    steps = F.percentile_approx(order_col, [i / most for i in range(1, most)], max(10_000, 20 * most))
    wanted = F.broadcast(spark.createDataFrame([(k,) for k in slices], T.StructType([df.schema[key]])).withColumnRenamed(key, "_wanted"))
    found = df.join(wanted, F.col(key).eqNullSafe(F.col("_wanted")), "left_semi").groupBy(key).agg(steps.alias("steps")).collect()
    hot = {}
    for r in found:
        n = slices[r[key]]
        hot[r[key]] = sorted({int(r["steps"][math.ceil(i * most / n) - 1]) for i in range(1, n)})
    return SlicePlan(key, order_col, slice_rows, hot)


def _cuts_below(value: Column, most: int) -> Column:
    """How many of the sorted ``_cuts`` (at most ``most``) lie below ``value``, by binary search."""
    steps = F.array(*[F.lit(1 << b) for b in reversed(range(most.bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get("_cuts", at + step - 1) < value, at + step).otherwise(at))


def assign_slices(df: DataFrame, plan: SlicePlan) -> DataFrame:
    """Add ``_slice`` (0 for ordinary keys) and ``_hot`` to each row."""
    if not plan.hot:
        return df.withColumn(SLICE, F.lit(0)).withColumn(HOT, F.lit(False))
    schema = T.StructType([T.StructField("_key", df.schema[plan.key].dataType), T.StructField("_cuts", T.ArrayType(T.LongType()))])
    cuts = F.broadcast(df.sparkSession.createDataFrame(list(plan.hot.items()), schema))
    most = max(len(c) for c in plan.hot.values())
    place = _cuts_below(F.col(plan.order_col), most) if most else F.lit(0)
    return (
        df.join(cuts, F.col(plan.key).eqNullSafe(F.col("_key")), "left")
        .withColumn(HOT, F.col("_cuts").isNotNull())
        .withColumn(SLICE, F.when(F.col(HOT), place).otherwise(F.lit(0)))
        .drop("_key", "_cuts")
    )


def _without_copies(rows: DataFrame, key: str, order: list[str]) -> DataFrame:
    """One of all equal rows, found among the neighbours of the sorted rows of a slice."""
    at = [*order, "_line"]
    w = Window.partitionBy(key, SLICE).orderBy(*order)
    lines = rows.withColumn("_line", F.xxhash64(*rows.columns)).sortWithinPartitions(key, SLICE, *at)
    same = reduce(Column.__and__, [F.lag(c).over(w).eqNullSafe(F.col(c)) for c in at])
    return lines.withColumn("_copy", same).where(~F.col("_copy")).drop("_line", "_copy")


def running_sums(
    df: DataFrame,
    key: str,
    order: list[str],
    sums: dict[str, Column],
    inclusive: bool = False,
    hot: bool = True,
    repeats: bool = False,
    placed: bool = False,
) -> DataFrame:
    """Add one column per entry of ``sums``: the running sum of that value over
    the key's rows, before the row (``inclusive=False``) or up to and including
    it, in ``order``.

    ``df`` must carry ``_slice`` and ``_hot`` from :func:`assign_slices`;
    ``hot`` tells whether any key was cut into slices (else the offset step is
    skipped). Empty sums are 0 of the value's type. With ``repeats``, whole rows
    may repeat, and only one of them is summed and returned. ``placed`` tells
    that ``df`` comes from running sums with the same key and order.
    """
    names = list(sums)
    inc = {f"_inc_{n}": c for n, c in sums.items()}
    base = df.withColumns(inc)
    rows = df if placed else df.repartition(key, SLICE)
    if repeats:
        rows = _without_copies(rows, key, order)
    elif not placed:
        rows = rows.sortWithinPartitions(key, SLICE, *order)
    frame_end = Window.currentRow if inclusive else -1
    w = Window.partitionBy(key, SLICE).orderBy(*order).rowsBetween(Window.unboundedPreceding, frame_end)
    local = rows.withColumns(inc).withColumns({f"_loc_{n}": F.sum(f"_inc_{n}").over(w) for n in names})

    def zero(n):
        return F.lit(0).cast(base.schema[f"_inc_{n}"].dataType)

    if not hot:
        result = local.withColumns({n: F.coalesce(F.col(f"_loc_{n}"), zero(n)) for n in names})
        return result.drop(*[f"_inc_{n}" for n in names], *[f"_loc_{n}" for n in names])

    # slice totals come from the rows before the shuffle, so they are combined map-side
    of_hot = base.where(F.col(HOT))
    if repeats:
        of_hot = of_hot.select(key, SLICE, *order, F.xxhash64(*df.columns).alias("_line"), *inc).distinct()
    totals = (
        of_hot.groupBy(key, SLICE)
        .agg(*[F.sum(f"_inc_{n}").alias(f"_tot_{n}") for n in names])
    )
    sw = Window.partitionBy(key).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        F.col(key).alias("_okey"),
        F.col(SLICE).alias("_oslice"),
        *[F.sum(f"_tot_{n}").over(sw).alias(f"_off_{n}") for n in names],
    ).where(F.col("_oslice") > 0)
    cond = local[key].eqNullSafe(offsets["_okey"]) & (local[SLICE] == offsets["_oslice"])
    out = local.join(F.broadcast(offsets), cond, "left").drop("_okey", "_oslice")
    result = out.withColumns(
        {n: F.coalesce(F.col(f"_loc_{n}"), zero(n)) + F.coalesce(F.col(f"_off_{n}"), zero(n)) for n in names}
    )
    drop = [f"_inc_{n}" for n in names] + [f"_loc_{n}" for n in names] + [f"_off_{n}" for n in names]
    return result.drop(*drop)
