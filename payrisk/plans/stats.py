"""Significance tests, correlations, box-plot figures, histograms and smoothed
densities, each computed as Spark aggregations.

Only one-row results (a test statistic, a bin width) are finished with a
small numeric helper; no column is gathered in one place.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrisk.functions import is_default, round_half_even
from payrisk.functions.distributions import chi2_sf_col, t_two_sided_col
from payrisk.operators.persist import reuse
from payrisk.operators.quantiles import quantile_row

SIGNIFICANCE = 0.05


# -- tests ------------------------------------------------------------------------


def chi_square(cells: DataFrame, row: str, col: str, count: str) -> DataFrame:
    """Pearson's test of independence on a zero-filled contingency table.

    Yates' correction (|O - E| reduced by 0.5, not below 0) applies when
    dof = 1; dof = 0 gives statistic 0 and p 1.
    """
    rows = cells.groupBy(row).agg(F.sum(count).alias("_rt"))
    cols = cells.groupBy(col).agg(F.sum(count).alias("_ct"))
    shape = cells.agg(
        F.sum(count).alias("_n"),
        F.count_distinct(row).alias("_r"),
        F.count_distinct(col).alias("_c"),
    ).withColumn("_dof", ((F.col("_r") - 1) * (F.col("_c") - 1)).cast("int"))
    full = (
        cells.join(F.broadcast(rows), row)
        .join(F.broadcast(cols), col)
        .crossJoin(F.broadcast(shape))
        .withColumn("_e", F.col("_rt").cast("double") * F.col("_ct").cast("double") / F.col("_n").cast("double"))
    )
    diff = F.abs(F.col(count).cast("double") - F.col("_e"))
    diff = F.when(F.col("_dof") == 1, F.greatest(diff - F.lit(0.5), F.lit(0.0))).otherwise(diff)
    stat = full.agg(F.sum(F.try_divide(diff * diff, F.col("_e"))).alias("_s"), F.first("_dof").alias("dof"))
    stat = stat.withColumn("statistic", F.when(F.col("dof") > 0, F.coalesce("_s", F.lit(0.0))).otherwise(F.lit(0.0)))
    p = F.when(F.col("dof") > 0, chi2_sf_col(F.col("statistic"), F.col("dof").cast("double"))).otherwise(F.lit(1.0))
    return stat.select(
        "statistic", p.alias("p_value"), F.coalesce("dof", F.lit(0)).alias("dof")
    ).withColumn("significant", F.col("p_value") < F.lit(SIGNIFICANCE))


def pooled_t_test(values: DataFrame, value: str, group_a, group_b) -> DataFrame:
    """Two-sided pooled-variance t-test of ``value``, group a minus group b."""
    v = F.col(value).cast("double")
    agg = values.where(F.col(value).isNotNull()).agg(
        F.count(F.when(group_a, v)).alias("n_default"),
        F.count(F.when(group_b, v)).alias("n_payment"),
        F.avg(F.when(group_a, v)).alias("mean_default"),
        F.avg(F.when(group_b, v)).alias("mean_payment"),
        F.var_samp(F.when(group_a, v)).alias("_va"),
        F.var_samp(F.when(group_b, v)).alias("_vb"),
    )
    dof = F.col("n_default") + F.col("n_payment") - F.lit(2)
    na, nb = F.col("n_default").cast("double"), F.col("n_payment").cast("double")
    ss = (na - 1) * F.coalesce("_va", F.lit(0.0)) + (nb - 1) * F.coalesce("_vb", F.lit(0.0))
    s2 = F.try_divide(ss, dof.cast("double"))
    ok = (dof >= 1) & (s2 > 0) & (na > 0) & (nb > 0)
    t = F.when(ok, (F.col("mean_default") - F.col("mean_payment")) / F.sqrt(s2 * (F.lit(1.0) / na + F.lit(1.0) / nb)))
    out = agg.select("n_default", "n_payment", "mean_default", "mean_payment", dof.alias("dof"), t.alias("t_statistic"))
    p = F.when(F.col("t_statistic").isNotNull(), t_two_sided_col(F.col("t_statistic"), F.col("dof").cast("double")))
    return out.withColumn("p_value", p).withColumn(
        "significant", F.when(F.col("p_value").isNotNull(), F.col("p_value") < F.lit(SIGNIFICANCE))
    )


# -- correlation ------------------------------------------------------------------------


def _moment_partials(d: int):
    """Per partition, pairwise moments over rows where both values are present.

    Values are taken from the partition's first value of their column (``ai``, ``aj``).
    """

    def run(batches):
        import numpy as np
        import pandas as pd

        acc, start = None, np.full(d, np.nan)
        for pdf in batches:
            x = pdf.to_numpy(dtype="float64", na_value=np.nan)
            z = (~np.isnan(x)).astype("float64")
            if len(x):
                start = np.where(np.isnan(start), x[z.argmax(axis=0), np.arange(d)], start)
            x = np.where(z > 0, x - start, 0.0)
            part = np.stack([z.T @ z, x.T @ z, (x * x).T @ z, x.T @ x])
            acc = part if acc is None else acc + part
        if acc is None:
            return
        i, j = np.meshgrid(np.arange(d), np.arange(d), indexing="ij")
        yield pd.DataFrame(
            {
                "i": i.ravel().astype("int32"),
                "j": j.ravel().astype("int32"),
                "ai": start[i.ravel()],
                "aj": start[j.ravel()],
                "n": acc[0].ravel(),
                "sa": acc[1].ravel(),
                "sb": acc[1].T.ravel(),
                "saa": acc[2].ravel(),
                "sab": acc[3].ravel(),
            }
        )

    return run


def correlation_matrix(df: DataFrame, variables: dict[str, Column], decimals: int | None = None) -> DataFrame:
    """Pearson correlation of every ordered pair of variables, each pair over
    the rows where both are non-NULL; NULL for fewer than two such rows or a
    variable constant over them.

    The rows are read once. Each partition adds up its pairwise moment matrices
    with numpy, from its own first values; only these d x d partials are kept,
    moved to starting values that all share (exact for constants) and summed.
    The result is exactly symmetric with 1 on the defined diagonal.
    """
    names = list(variables)
    d = len(names)
    cols = [f"_v{i}" for i in range(d)]
    base = df.select(*[c.cast("double").alias(n) for n, c in zip(cols, variables.values())])
    base = base.select(*[F.when(~F.isnan(c), F.col(c)).alias(c) for c in cols])
    schema = "i int, j int, ai double, aj double, n double, sa double, sb double, saa double, sab double"
    parts = base.mapInPandas(_moment_partials(d), schema)

    def moved(start: str, variable: str) -> Column:
        """How far a partition's starting value lies above the smallest one."""
        known = F.when(F.col("n") > 0, F.col(start))
        return F.coalesce(known - F.min(known).over(Window.partitionBy(variable)), F.lit(0.0))

    n, a, b = F.col("n"), F.col("_da"), F.col("_db")
    sums = {
        "n": n,
        "sa": F.col("sa") + n * a,
        "saa": F.col("saa") + 2 * a * F.col("sa") + n * a * a,
        "sab": F.col("sab") + a * F.col("sb") + b * F.col("sa") + n * a * b,
    }
    placed = parts.withColumns({"_da": moved("ai", "i"), "_db": moved("aj", "j")})
    # d x d rows, read by several branches
    m = reuse(placed.groupBy("i", "j").agg(*[F.sum(c).alias(name) for name, c in sums.items()]))
    t = m.alias("t")
    u = m.alias("u")
    pair = t.join(u, (F.col("t.i") == F.col("u.j")) & (F.col("t.j") == F.col("u.i")))
    n = F.col("t.n")
    va = F.col("t.saa") - F.col("t.sa") * F.col("t.sa") / n
    vb = F.col("u.saa") - F.col("u.sa") * F.col("u.sa") / n
    cov = F.col("t.sab") - F.col("t.sa") * F.col("u.sa") / n
    tol = F.lit(1e-12)
    defined = (n >= 2) & (va > tol * F.col("t.saa") / n) & (vb > tol * F.col("u.saa") / n)
    r = F.least(F.lit(1.0), F.greatest(F.lit(-1.0), cov / F.sqrt(va * vb)))
    i, j = F.col("t.i"), F.col("t.j")
    lo, hi = F.least(i, j), F.greatest(i, j)
    value = F.when(defined, F.when(i == j, F.lit(1.0)).otherwise(r))
    names_arr = F.array(*[F.lit(x) for x in names])
    out = pair.select(
        F.element_at(names_arr, i + 1).alias("column_a"),
        F.element_at(names_arr, j + 1).alias("column_b"),
        lo.alias("_lo"),
        hi.alias("_hi"),
        value.alias("_r"),
    )
    # one value per unordered pair, so both orders agree bit for bit
    canon = out.groupBy("_lo", "_hi").agg(F.max("_r").alias("_c"))
    res = out.join(canon, ["_lo", "_hi"]).select("column_a", "column_b", F.col("_c").alias("correlation"))
    if decimals is not None:
        res = res.withColumn("correlation", round_half_even(F.col("correlation"), decimals))
    return res


# -- box plots ----------------------------------------------------------------------------


def box_summary(values: DataFrame, value: str, by: list[str]) -> DataFrame:
    """Per group: n, linear quartiles, whiskers at the furthest values within
    1.5 IQR of the quartiles, and the number of values beyond them."""
    v = reuse(values.where(F.col(value).isNotNull()).select(*by, F.col(value).cast("double").alias("_x")))
    q = reuse(quantile_row(v, "_x", [0.25, 0.5, 0.75], ["q1", "median", "q3"], by=by, stored=True))
    q = q.withColumn("_lo_f", F.col("q1") - F.lit(1.5) * (F.col("q3") - F.col("q1"))).withColumn(
        "_hi_f", F.col("q3") + F.lit(1.5) * (F.col("q3") - F.col("q1"))
    )
    low, high = F.col("_x") < F.col("_lo_f"), F.col("_x") > F.col("_hi_f")
    # the values beyond a whisker are those beyond its fence
    whiskers = v.join(F.broadcast(q), by).groupBy(*by).agg(
        F.min(F.when(~low, F.col("_x"))).alias("whisker_low"),
        F.max(F.when(~high, F.col("_x"))).alias("whisker_high"),
        F.count_if(low | high).alias("outliers"),
    )
    return q.join(whiskers, by).select(*by, "n", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers")


# -- histograms and densities ---------------------------------------------------------------


def histogram(values: DataFrame, value: str, bins: int, by: list[str] | None = None) -> DataFrame:
    """Equal-width bins from the minimum to the maximum, all bins listed.

    Bin i holds lower <= x < upper, the last bin also the maximum; equal
    minimum and maximum widen to +/- 0.5.
    """
    by = list(by or [])
    v = values.where(F.col(value).isNotNull()).select(*by, F.col(value).cast("double").alias("_x"))
    rng = v.groupBy(*by).agg(F.min("_x").alias("_mn"), F.max("_x").alias("_mx"))
    rng = rng.select(
        *by,
        F.when(F.col("_mn") == F.col("_mx"), F.col("_mn") - 0.5).otherwise(F.col("_mn")).alias("_lo"),
        F.when(F.col("_mn") == F.col("_mx"), F.col("_mx") + 0.5).otherwise(F.col("_mx")).alias("_hi"),
    ).withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins)))
    b = F.floor((F.col("_x") - F.col("_lo")) / F.col("_w")).cast("int") + F.lit(1)
    # the quotient can round across an edge; the listed edges decide
    b = b - (F.col("_x") < F.col("_lo") + (b - 1) * F.col("_w")).cast("int") + (F.col("_x") >= F.col("_lo") + b * F.col("_w")).cast("int")
    b = F.least(F.greatest(b, F.lit(1)), F.lit(bins))
    joined = v.join(F.broadcast(rng), by) if by else v.crossJoin(F.broadcast(rng))
    counts = joined.groupBy(*by, b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    all_bins = rng.withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
    out = all_bins.join(counts, by + ["bin"], "left")
    return out.select(
        *by,
        "bin",
        (F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias("lower"),
        (F.col("_lo") + F.col("bin") * F.col("_w")).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
    )


def density_curve(values: DataFrame, value: str, bins: int, points: int = 200, by: list[str] | None = None) -> DataFrame:
    """Gaussian kernel density on the histogram's count scale.

    Bandwidth h = s n^(-1/5) (Scott); the curve is evaluated at ``points``
    evenly spaced positions from the minimum to the maximum and multiplied by
    the histogram bin width. Values are first counted per distinct value;
    each distinct value then adds to the positions within 39 h of it. Further
    away a normal density is 0 in double precision, so nothing is left out.
    """
    by = list(by or [])
    v = values.where(F.col(value).isNotNull()).select(*by, F.col(value).cast("double").alias("_x"))
    summ = v.groupBy(*by).agg(
        F.count(F.lit(1)).alias("_n"),
        F.stddev_samp("_x").alias("_s"),
        F.min("_x").alias("_mn"),
        F.max("_x").alias("_mx"),
    )
    summ = summ.where((F.col("_n") >= 2) & (F.col("_s") > 0))
    lo = F.when(F.col("_mn") == F.col("_mx"), F.col("_mn") - 0.5).otherwise(F.col("_mn"))
    hi = F.when(F.col("_mn") == F.col("_mx"), F.col("_mx") + 0.5).otherwise(F.col("_mx"))
    summ = summ.withColumns(
        {
            "_h": F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2)),
            "_bw": (hi - lo) / F.lit(float(bins)),
            "_step": (F.col("_mx") - F.col("_mn")) / F.lit(float(points - 1)),
        }
    )
    distinct = v.groupBy(*by, "_x").agg(F.count(F.lit(1)).alias("_c"))
    joined = distinct.join(F.broadcast(summ), by) if by else distinct.crossJoin(F.broadcast(summ))
    reach = F.lit(39.0) * F.col("_h")
    first = F.greatest(F.lit(0), F.ceil((F.col("_x") - reach - F.col("_mn")) / F.col("_step")).cast("int"))
    last = F.least(F.lit(points - 1), F.floor((F.col("_x") + reach - F.col("_mn")) / F.col("_step")).cast("int"))
    near = joined.where(first <= last).withColumn("point", F.explode(F.sequence(first, last)))
    xj = F.col("_mn") + F.col("point") * F.col("_step")
    z = (xj - F.col("_x")) / F.col("_h")
    phi = F.exp(F.lit(-0.5) * z * z) / F.lit(math.sqrt(2.0 * math.pi))
    sums = near.groupBy(*by, "point").agg(F.sum(F.col("_c") * phi).alias("_k"))
    grid = summ.withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
    out = grid.join(sums, by + ["point"], "left")
    return out.select(
        *by,
        "point",
        (F.col("_mn") + F.col("point") * F.col("_step")).alias("x"),
        (F.col("_bw") / F.col("_h") * F.coalesce("_k", F.lit(0.0))).alias("value"),
    )


def code_groups():
    """Default and payment groups for two-sample tests (exact code match)."""
    return is_default(), F.coalesce(F.col("payment_code") == F.lit("PAYMENT"), F.lit(False))
