"""Exact quantiles without gathering a column in one task.

``percentile`` and ``percentile_disc`` keep every distinct value of a group in
one aggregation buffer. Here an approximate pass (``percentile_approx``, whose
rank error is at most n / accuracy) brackets each wanted rank; one counting
pass checks that the bracket holds the rank; then the distinct values inside
the bracket, at most about ``6 n / accuracy`` per quantile, are ranked by their
running counts, so repeated values cost one row. A bracket that misses
(possible only for tiny groups) falls back to the whole group.

Two rank rules are offered:

* ``discrete``: the value at ascending rank ceil(p * n) (rank 1 for p = 0);
* ``linear``: interpolation between the values at 0-based positions
  floor(p (n - 1)) and the next one.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payrisk.operators.persist import reuse

DEFAULT_ACCURACY = 10000


def _dec(p: float):
    return F.lit(Decimal(str(p))).cast("decimal(20,10)")


def quantiles(
    df: DataFrame,
    value: str,
    probs: list[float],
    by: list[str] | None = None,
    method: str = "linear",
    accuracy: int = DEFAULT_ACCURACY,
    stored: bool = False,
) -> DataFrame:
    """One row per group and probability: ``by``..., ``p``, ``q``, ``n``.

    Only non-NULL values count. Groups are expected to be few (codes, types,
    or none); the per-group summary is broadcast. ``stored`` tells that the
    rows of ``df`` are kept already.
    """
    by = list(by or [])
    x = F.col(value).cast("double")
    # read by the bracket, count and ranking passes
    data = df.select(*by, x.alias("_x")).where(F.col("_x").isNotNull() & ~F.isnan("_x"))
    data = data if stored else reuse(data)
    delta = 3.0 / accuracy
    lo_p = [max(0.0, p - delta) for p in probs]
    hi_p = [min(1.0, p + delta) for p in probs]

    # one sketch gives both ends of all brackets
    sketched = data.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("_x", lo_p + hi_p, accuracy).alias("_ends"))
    ends = [F.slice("_ends", at, len(probs)).alias(name) for at, name in ((1, "_lo"), (len(probs) + 1, "_hi"))]
    summary = reuse(sketched.select(*by, "n", *ends))
    # wanted ranks (1-based) per probability
    rank_cols = {}
    for i, p in enumerate(probs):
        n = F.col("n").cast("decimal(20,0)")
        if method == "discrete":
            k1 = F.greatest(F.ceil(_dec(p) * n), F.lit(1)).cast("long")
            k2 = k1
            frac = F.lit(0.0)
        elif method == "linear":
            pos = _dec(p) * (n - F.lit(1))
            k1 = (F.floor(pos) + F.lit(1)).cast("long")
            frac = (pos - F.floor(pos)).cast("double")
            k2 = F.least(k1 + F.lit(1), F.col("n"))
        else:
            raise ValueError(f"unknown method {method!r}")
        rank_cols[f"_k1_{i}"] = k1
        rank_cols[f"_k2_{i}"] = k2
        rank_cols[f"_f_{i}"] = frac
    summary = summary.withColumns(rank_cols)

    joined = data.join(F.broadcast(summary), by, "inner") if by else data.crossJoin(F.broadcast(summary))
    count_aggs = []
    for i in range(len(probs)):
        lo, hi = F.col("_lo")[i], F.col("_hi")[i]
        count_aggs.append(F.count_if(F.col("_x") < lo).alias(f"_below_{i}"))
        count_aggs.append(F.count_if((F.col("_x") >= lo) & (F.col("_x") <= hi)).alias(f"_in_{i}"))
    counts = joined.groupBy(*by).agg(*count_aggs)
    checked = summary.join(counts, by, "inner") if by else summary.crossJoin(counts)
    fix = {}
    for i in range(len(probs)):
        ok = (F.col(f"_below_{i}") < F.col(f"_k1_{i}")) & (
            F.col(f"_k2_{i}") <= F.col(f"_below_{i}") + F.col(f"_in_{i}")
        )
        fix[f"_full_{i}"] = ~ok
        fix[f"_base_{i}"] = F.when(ok, F.col(f"_below_{i}")).otherwise(F.lit(0))
    checked = reuse(checked.withColumns(fix))

    # rows inside each bracket, tagged with the probability index
    cand = data.join(F.broadcast(checked), by, "inner") if by else data.crossJoin(F.broadcast(checked))
    inside = []
    for i in range(len(probs)):
        lo, hi = F.col("_lo")[i], F.col("_hi")[i]
        inside.append(F.when(F.col(f"_full_{i}") | ((F.col("_x") >= lo) & (F.col("_x") <= hi)), F.lit(i)))
    tagged = cand.withColumn("_pi", F.explode(F.filter(F.array(*inside), lambda c: c.isNotNull())))

    def pick(name):
        return F.element_at(F.array(*[F.col(f"{name}_{i}") for i in range(len(probs))]), F.col("_pi") + 1)

    # each distinct value takes the ranks after those of the smaller ones, up to _upto
    values = tagged.groupBy(*by, "_pi", "_x").agg(
        F.count(F.lit(1)).alias("_count"),
        F.first("n").alias("n"),
        *[F.first(pick(c)).alias(c) for c in ("_base", "_k1", "_k2", "_f")],
    )
    w = Window.partitionBy(*by, "_pi").orderBy("_x")
    ranked = values.withColumn("_upto", F.sum("_count").over(w) + F.col("_base"))
    picked = ranked.groupBy(*by, "_pi").agg(
        F.first("n").alias("n"),
        F.min(F.when(F.col("_upto") >= F.col("_k1"), F.col("_x"))).alias("_v1"),
        F.min(F.when(F.col("_upto") >= F.col("_k2"), F.col("_x"))).alias("_v2"),
        F.first("_f").alias("_f"),
    )
    p_arr = F.array(*[F.lit(float(p)) for p in probs])
    q = F.when(F.col("_f") == 0, F.col("_v1")).otherwise(F.col("_v1") + F.col("_f") * (F.col("_v2") - F.col("_v1")))
    return picked.select(*by, F.element_at(p_arr, F.col("_pi") + 1).alias("p"), q.alias("q"), "n")


def quantile_row(df: DataFrame, value: str, probs: list[float], names: list[str], method: str = "linear", by=None, stored: bool = False):
    """Quantiles pivoted to one column per probability (per group)."""
    by = list(by or [])
    long = quantiles(df, value, probs, by=by, method=method, stored=stored)
    aggs = [F.max(F.when(F.col("p") == F.lit(float(p)), F.col("q"))).alias(nm) for p, nm in zip(probs, names)]
    return long.groupBy(*by).agg(F.first("n").alias("n"), *aggs)


def approx_cuts(df: DataFrame, value: str, probs: list[float], names: list[str], accuracy: int = DEFAULT_ACCURACY):
    """One row of approximate quantiles, rank error at most n / accuracy."""
    arr = F.percentile_approx(F.col(value).cast("double"), list(probs), accuracy)
    return df.where(F.col(value).isNotNull()).agg(arr.alias("_q")).select(
        *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)]
    )
