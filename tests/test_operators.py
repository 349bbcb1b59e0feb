"""Operators against brute-force versions and known answers."""

from __future__ import annotations

import math
import random
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from payrisk.functions import mean_half_even
from payrisk.operators import  sampling
from payrisk.operators.quantiles import quantiles
from payrisk.plans import stats


def _np_linear(values, p):
    v = sorted(values)
    pos = p * (len(v) - 1)
    lo = math.floor(pos)
    hi = min(lo + 1, len(v) - 1)
    return v[lo] + (pos - lo) * (v[hi] - v[lo])


def _np_discrete(values, p):
    v = sorted(values)
    from fractions import Fraction

    k = max(1, math.ceil(Fraction(str(p)) * len(v)))
    return v[k - 1]


@pytest.mark.parametrize("n", [1, 2, 7, 20, 503])
def test_quantiles_match_sorting(spark, n):
    # random values with many ties, generated for the test
    rng = random.Random(n)
    vals = [float(rng.randint(0, max(1, n // 3))) for _ in range(n)] + [None, None]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    probs = [0.0, 0.25, 0.35, 0.5, 0.75, 0.9, 1.0]
    present = [v for v in vals if v is not None]
    lin = {r["p"]: r["q"] for r in quantiles(df, "x", probs, method="linear").collect()}
    dis = {r["p"]: r["q"] for r in quantiles(df, "x", probs, method="discrete").collect()}
    for p in probs:
        assert lin[p] == pytest.approx(_np_linear(present, p))
        assert dis[p] == _np_discrete(present, p)


def test_discrete_cuts_of_one_to_twenty(spark):
    df = spark.createDataFrame([(float(i),) for i in range(1, 21)], "x double")
    dis = {r["p"]: r["q"] for r in quantiles(df, "x", [0.35, 0.75, 0.9], method="discrete").collect()}
    lin = {r["p"]: r["q"] for r in quantiles(df, "x", [0.35, 0.75, 0.9], method="linear").collect()}
    assert [dis[p] for p in (0.35, 0.75, 0.9)] == [7.0, 15.0, 18.0]
    assert [lin[p] for p in (0.35, 0.75, 0.9)] == pytest.approx([7.65, 15.25, 18.1])


def test_grouped_quantiles(spark):
    rows = [("a", float(i)) for i in range(10)] + [("b", float(i * i)) for i in range(5)]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {(r["g"], r["p"]): r["q"] for r in quantiles(df, "x", [0.5], by=["g"]).collect()}
    assert got[("a", 0.5)] == pytest.approx(4.5)
    assert got[("b", 0.5)] == pytest.approx(4.0)


def test_exact_half_even_mean(spark):
    rows = [("2.01", 2), ("2.03", 2), ("-2.03", 2), ("1.00", 3), ("0.00", 0)]
    df = spark.createDataFrame(rows, "s string, n long").select(
        mean_half_even(F.col("s").cast("decimal(28,8)"), F.col("n"), 2).alias("m")
    )
    assert [r["m"] for r in df.collect()] == [1.0, 1.02, -1.02, 0.33, None]


def test_means_round_as_decimals_do(spark):
    rows = [(Decimal(i * i * 7919 % 100_003 - 50_000).scaleb(-2), i % 41 + 1) for i in range(4000)] + [(Decimal("-0.01"), 9)]
    df = spark.createDataFrame(rows, "s decimal(28,8), n long").select("s", "n", mean_half_even("s", "n", 2).alias("m"))
    for r in df.collect():
        wanted = Fraction(r["s"]) / r["n"] * 100
        assert r["m"] == round(wanted) / 100 and str(r["m"]) != "-0.0"


def test_first_rows_are_those_ranked_first(spark):
    df = spark.range(9000).select(F.col("id").alias("transaction_id"), (F.col("id") % 9 == 0).cast("int").alias("label"))
    ranked = sampling.hash_rank(df, "transaction_id", 42, "split", by=["label"])
    wanted = ranked.where(F.col(sampling.RANK) <= F.when(F.col("label") == 1, 200).otherwise(7000))
    wanted = {r["transaction_id"] for r in wanted.collect()}
    first = sampling.first_rows(df, "transaction_id", "label", 42, "split", {0: 7000, 1: 200})
    assert {r["transaction_id"] for r in df.where(first).collect()} == wanted
    assert not df.where(sampling.first_rows(df, "transaction_id", "label", 42, "split", {0: 0, 1: 0})).count()


def test_hash_rank_splits_are_exact_and_stable(spark):
    rows = [(i, 1 if i % 7 == 0 else 0) for i in range(1, 2001)]
    df = spark.createDataFrame(rows, "transaction_id long, label int")
    a = sampling.stratified_split(df.repartition(3), "transaction_id", "label", 42)
    b = sampling.stratified_split(df.repartition(7), "transaction_id", "label", 42)
    sa = {r["transaction_id"]: r["split"] for r in a.collect()}
    sb = {r["transaction_id"]: r["split"] for r in b.collect()}
    assert sa == sb
    assert sum(1 for v in sa.values() if v == "test") == math.ceil(0.2 * 2000)
    pos = [t for t, lab in rows if lab == 1]
    test_pos = sum(1 for t in pos if sa[t] == "test")
    assert abs(test_pos - 400 * len(pos) / 2000) < 1
    folds = sampling.stratified_folds(df, "transaction_id", "label", 42, 10).groupBy("label", "fold").count().collect()
    for lab in (0, 1):
        sizes = [r["count"] for r in folds if r["label"] == lab]
        assert max(sizes) - min(sizes) <= 1
    under = sampling.undersample(df, "transaction_id", "label", 42).groupBy("label").count().collect()
    assert {r["label"]: r["count"] for r in under} == {0: len(pos), 1: len(pos)}
    over = sampling.oversample(df, "transaction_id", "label", 42).groupBy("label").count().collect()
    assert {r["label"]: r["count"] for r in over} == {0: 2000 - len(pos), 1: 2000 - len(pos)}


def _labelled(spark, tp, fn, fp, tn):
    rows = [(1, 1)] * tp + [(1, 0)] * fn + [(0, 1)] * fp + [(0, 0)] * tn
    return spark.createDataFrame(rows, "label int, prediction int")


def test_quantiles_rank_repeated_values_by_their_counts(spark):
    df = spark.range(30_000).select(F.when(F.col("id") % 10 < 9, 16.0).otherwise(F.col("id").cast("double")).alias("x"))
    got = {r["p"]: r["q"] for r in quantiles(df, "x", [0.25, 0.5, 0.95], method="discrete").collect()}
    values = sorted(16.0 if i % 10 < 9 else float(i) for i in range(30_000))
    assert got == {p: _np_discrete(values, p) for p in (0.25, 0.5, 0.95)}


def test_chi_square_with_yates(spark):
    cells = spark.createDataFrame([("a", "x", 20), ("a", "y", 10), ("b", "x", 10), ("b", "y", 20)], "r string, c string, n long")
    out = stats.chi_square(cells, "r", "c", "n").collect()[0]
    assert out["dof"] == 1
    assert out["statistic"] == pytest.approx(5.4)
    assert out["p_value"] == pytest.approx(0.020137, abs=1e-5)
    assert out["significant"]


def test_pooled_t_test(spark):
    rows = [("D", 10.0), ("D", 12.0), ("D", 14.0), ("P", 9.0), ("P", 10.0), ("P", 11.0), ("P", 10.0)]
    df = spark.createDataFrame(rows, "code string, age double")
    out = stats.pooled_t_test(df, "age", F.col("code") == "D", F.col("code") == "P").collect()[0]
    assert out["dof"] == 5
    assert out["t_statistic"] == pytest.approx(1.851640, abs=1e-6)
    assert 0.1 < out["p_value"] < 0.15


def test_pairwise_correlation(spark):
    rows = [(1.0, 2.0, 5.0), (2.0, None, 5.0), (3.0, 5.0, 5.0), (7.0, 6.0, 5.0), (None, 9.0, 5.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    got = {(r["column_a"], r["column_b"]): r["correlation"] for r in stats.correlation_matrix(df, {"a": F.col("a"), "b": F.col("b"), "c": F.col("c")}).collect()}
    assert got[("a", "b")] == pytest.approx(0.891042, abs=1e-6)
    assert got[("a", "b")] == got[("b", "a")]
    assert got[("a", "a")] == 1.0
    assert got[("a", "c")] is None and got[("c", "c")] is None


def test_correlation_reads_rows_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def watched(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    rows = [(float(i), float(i * i % 17), 1e9 + i % 3, 4.1) for i in range(200)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double").repartition(5).mapInPandas(watched, "a double, b double, c double, d double")
    got = {(r[0], r[1]): r[2] for r in stats.correlation_matrix(df, {c: F.col(c) for c in "abcd"}).collect()}
    wanted = np.corrcoef(np.array(rows)[:, :3].T)
    for i, a in enumerate("abc"):
        assert got[(a, "d")] is None
        for j, b in enumerate("abc"):
            assert got[(a, b)] == pytest.approx(wanted[i, j], abs=1e-9)
    assert seen.value == 200


def test_box_and_histogram(spark):
    df = spark.createDataFrame([(v,) for v in [1.0, 2.0, 3.0, 4.0, 100.0]], "x double").withColumn("g", F.lit("k"))
    box = stats.box_summary(df, "x", ["g"]).collect()[0]
    assert (box["q1"], box["median"], box["q3"]) == (2.0, 3.0, 4.0)
    assert (box["whisker_low"], box["whisker_high"], box["outliers"]) == (1.0, 4.0, 1)
    h = spark.createDataFrame([(float(i),) for i in range(11)], "x double")
    counts = [r["count"] for r in stats.histogram(h, "x", 5).orderBy("bin").collect()]
    assert counts == [2, 2, 2, 2, 3]


def test_hot_keys_join_like_a_plain_join(spark):
    from payrisk.operators.joins import lookup_join

    # made-up facts: key 0 is hot, one key is NULL, one has no dimension row
    fact = spark.createDataFrame([(i % 5, i) for i in range(200)] + [(None, 999), (9, 1000)], "k long, v long")
    dim = spark.createDataFrame([(0, "a"), (1, "b"), (2, "c"), (7, "z")], "k long, name string")
    for how in ("left", "inner"):
        split = lookup_join(fact, dim, "k", how, max_broadcast_bytes=0, hot_keys=[0, 1])
        plain = fact.join(dim, "k", how)
        assert sorted(split.collect(), key=str) == sorted(plain.collect(), key=str)


def test_density_matches_direct_sum(spark):
    # random ages with repeats, generated for the test
    rng = np.random.default_rng(7)
    ages = rng.integers(5, 40, size=300).astype(float)
    df = spark.createDataFrame([(float(a),) for a in ages], "x double")
    got = {r["point"]: (r["x"], r["value"]) for r in stats.density_curve(df, "x", 30).collect()}
    n, s = len(ages), ages.std(ddof=1)
    h = s * n ** (-0.2)
    lo, hi = ages.min(), ages.max()
    w = (hi - lo) / 30
    assert sorted(got) == list(range(200))
    for j in (0, 17, 99, 150, 199):
        x = lo + j * (hi - lo) / 199
        z = (x - ages) / h
        want = w / h * np.sum(np.exp(-0.5 * z * z) / math.sqrt(2 * math.pi))
        assert got[j][0] == pytest.approx(x)
        assert got[j][1] == pytest.approx(want, rel=1e-9)
