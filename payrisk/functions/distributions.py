"""Tail probabilities of the chi-square and Student t distributions.

The densities are integrated numerically from the test statistic outwards.
The helpers are applied to one-row test results through vectorized pandas UDFs.
"""

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _build():
    """The numeric helpers, built inside one function so that the UDFs that
    use them are shipped to Python workers by value."""
    import math

    import numpy as np

    nodes, weights = np.polynomial.legendre.leggauss(24)

    def area(log_density, start: float, end: float, width: float) -> float:
        """Integral from ``start`` to ``end`` of a density that falls all the way, as a share of its value at ``start``.

        The panels double in width, so they are fine where the density is high.
        """
        peak, total, way = log_density(np.array([start]))[0], 0.0, 1.0 if end > start else -1.0
        while start != end:
            stop = start + way * width
            stop = min(stop, end) if way > 0 else max(stop, end)
            half = (stop - start) / 2
            part = abs(half) * float(weights @ np.exp(log_density(start + half + half * nodes) - peak))
            total += part
            if part <= total * 1e-17:
                break
            start, width = stop, 2 * width
        return total

    def chi2_sf(stat: float, dof: float) -> float:
        """P(X > stat) for a chi-square variable with ``dof`` degrees of freedom."""
        if stat is None or dof is None or math.isnan(stat):
            return float("nan")
        if dof <= 0 or stat <= 0:
            return 1.0
        shape, x = dof / 2.0, stat / 2.0
        # in u = log x the density is smooth for every shape and has its top at log(shape)
        u = math.log(x)
        density = lambda v: shape * v - np.exp(v)
        scale = math.exp(shape * u - x - math.lgamma(shape))
        width = 0.25 / (abs(shape - x) + math.sqrt(shape) + 1.0)
        if x >= shape:
            return min(1.0, scale * area(density, u, u + 50.0, width))
        return max(0.0, 1.0 - scale * area(density, u, u - 800.0 / shape, width))

    def t_two_sided(t: float, dof: float) -> float:
        """P(|T| > |t|) for a Student t variable with ``dof`` degrees of freedom."""
        if t is None or dof is None or math.isnan(t) or dof <= 0:
            return float("nan")
        # with T = sqrt(dof) * sinh(v) the density is proportional to cosh(v) ** -dof
        v = math.asinh(abs(t) / math.sqrt(dof))
        density = lambda w: -dof * (np.abs(w) + np.log1p(np.exp(-2 * np.abs(w))) - math.log(2.0))
        log_whole = 0.5 * math.log(math.pi) + math.lgamma(dof / 2.0) - math.lgamma((dof + 1.0) / 2.0)
        width = 0.25 / (dof * math.tanh(v) + math.sqrt(dof))
        return min(1.0, 2.0 * math.exp(density(np.array([v]))[0] - log_whole) * area(density, v, v + 800.0 / dof + 1.0, width))

    def vectorize(fn):
        def run(a: pd.Series, b: pd.Series) -> pd.Series:
            out = [fn(float(x), float(y)) if pd.notna(x) and pd.notna(y) else np.nan for x, y in zip(a, b)]
            return pd.Series(out, dtype="float64")

        return run

    return chi2_sf, t_two_sided, vectorize(chi2_sf), vectorize(t_two_sided)


chi2_sf, t_two_sided, _chi2_vec, _t_vec = _build()
chi2_sf_col = F.pandas_udf(_chi2_vec, T.DoubleType())
t_two_sided_col = F.pandas_udf(_t_vec, T.DoubleType())
