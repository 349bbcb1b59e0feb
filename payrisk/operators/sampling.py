"""Exact, repeatable random sampling by hash rank.

Each row gets a 64-bit hash of (seed, purpose, key). Ordering rows by
(hash, key) is a random permutation that depends only on the seed and the
keys, never on partitioning or row order. The rank of a row in that order
is computed without sorting all rows in one task:

1. the hash's top bits name a bucket; rows are counted per (group, bucket);
2. running counts over buckets (a table of at most 2^bits rows per group,
   broadcast back) give each bucket's offset;
3. rows are ranked inside their bucket only.

Splits, folds and class balancing then compare ranks with exact targets
computed from group counts, the only values collected to the driver.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANK = "_rank"
MAX_BUCKET_BITS = 18


def hashed(key: str, seed: int, purpose: str):
    return F.xxhash64(F.lit(int(seed)), F.lit(purpose), F.col(key))


def _bits(n: int) -> int:
    return max(4, min(MAX_BUCKET_BITS, math.ceil(math.log2(max(2, n // 2000)))))


def hash_rank(df: DataFrame, key: str, seed: int, purpose: str, by: list[str] | None = None, rows: int | None = None) -> DataFrame:
    """Add ``_rank``: the 1-based position of each row within its group in
    (hash, key) order."""
    by = list(by or [])
    rows = rows if rows is not None else df.count()
    bits = _bits(rows)
    h = hashed(key, seed, purpose)
    tagged = df.withColumn("_h", h).withColumn("_b", F.shiftright(F.col("_h"), 64 - bits))
    counts = tagged.groupBy(*by, "_b").agg(F.count(F.lit(1)).alias("_bn"))
    wb = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*by, "_b", F.coalesce(F.sum("_bn").over(wb), F.lit(0)).alias("_off"))
    joined = tagged.join(F.broadcast(offsets), by + ["_b"])
    w = Window.partitionBy(*by, "_b").orderBy("_h", key)
    return joined.withColumn(RANK, F.col("_off") + F.row_number().over(w)).drop("_h", "_b", "_off")


def group_counts(df: DataFrame, by: str) -> dict:
    return {r[by]: int(r["n"]) for r in df.groupBy(by).agg(F.count(F.lit(1)).alias("n")).collect()}


def allocate(total: int, sizes: dict) -> dict:
    """Split ``total`` over groups in proportion to ``sizes`` (largest
    remainders), so each share is within 1 of its exact proportion."""
    n = sum(sizes.values())
    if n == 0:
        return {g: 0 for g in sizes}
    exact = {g: Fraction(total * s, n) for g, s in sizes.items()}
    out = {g: math.floor(v) for g, v in exact.items()}
    left = total - sum(out.values())
    order = sorted(sizes, key=lambda g: (-(exact[g] - out[g]), str(g)))
    for g in order[:left]:
        out[g] += 1
    return out


def _targets_column(by: str, targets: dict):
    expr = None
    for g, t in targets.items():
        cond = F.col(by).isNull() if g is None else F.col(by) == F.lit(g)
        expr = F.when(cond, F.lit(int(t))) if expr is None else expr.when(cond, F.lit(int(t)))
    return expr.otherwise(F.lit(0)) if expr is not None else F.lit(0)


def first_rows(df: DataFrame, key: str, label: str, seed: int, purpose: str, targets: dict) -> Column:
    """Condition for the first ``targets[g]`` rows of each label ``g`` in (hash, key) order.

    These are the rows that :func:`hash_rank` numbers up to the target, if no
    key repeats. Only the last such row's hash and key are looked up, so the
    condition picks rows of any frame with these columns without a join or a
    shuffle. ``df`` is read a few times.
    """
    bits = _bits(df.count())
    h = hashed(key, seed, purpose)
    bucket = F.shiftright(h, 64 - bits)
    counts = df.groupBy(label, bucket.alias("_b")).agg(F.count(F.lit(1)).alias("_bn"))
    upto = counts.withColumn("_upto", F.sum("_bn").over(Window.partitionBy(label).orderBy("_b")))
    target = _targets_column(label, targets)
    found = F.lit(False)
    for r in upto.where((F.col("_upto") >= target) & (F.col("_upto") - F.col("_bn") < target)).collect():
        place = targets[r[label]] - (r["_upto"] - r["_bn"])
        inside = df.where((F.col(label) == F.lit(r[label])) & (bucket == F.lit(r["_b"]))).select(h.alias("_h"), F.col(key).alias("_key"))
        last = inside.orderBy("_h", "_key").limit(place).collect()[-1]
        before = (h < F.lit(last["_h"])) | ((h == F.lit(last["_h"])) & (F.col(key) <= F.lit(last["_key"])))
        found = found | ((F.col(label) == F.lit(r[label])) & before)
    return found


def random_split(df: DataFrame, key: str, seed: int, test_fraction: float = 0.2) -> DataFrame:
    """Add ``split``: exactly ceil(test_fraction * n) rows are 'test'."""
    n = df.count()
    k = math.ceil(Fraction(str(test_fraction)) * n)
    ranked = hash_rank(df, key, seed, "split", rows=n)
    return ranked.withColumn("split", F.when(F.col(RANK) <= k, F.lit("test")).otherwise(F.lit("train"))).drop(RANK)


def stratified_split(df: DataFrame, key: str, label: str, seed: int, test_fraction: float = 0.2) -> DataFrame:
    """Add ``split`` with ceil(test_fraction * n) test rows shared over labels
    in proportion (each label within 1 of its exact share)."""
    sizes = group_counts(df, label)
    n = sum(sizes.values())
    k = math.ceil(Fraction(str(test_fraction)) * n)
    targets = allocate(k, sizes)
    ranked = hash_rank(df, key, seed, "split", by=[label], rows=n)
    test = F.col(RANK) <= _targets_column(label, targets)
    return ranked.withColumn("split", F.when(test, F.lit("test")).otherwise(F.lit("train"))).drop(RANK)


def stratified_folds(df: DataFrame, key: str, label: str, seed: int, k: int = 10) -> DataFrame:
    """Add ``fold`` 0..k-1; within each label fold sizes differ by at most 1."""
    ranked = hash_rank(df, key, seed, "fold", by=[label])
    return ranked.withColumn("fold", ((F.col(RANK) - 1) % F.lit(k)).cast("int")).drop(RANK)


def undersample(df: DataFrame, key: str, label: str, seed: int) -> DataFrame:
    """Every minority row plus exactly as many random majority rows."""
    sizes = group_counts(df, label)
    if len(sizes) < 2:
        return df
    m = min(sizes.values())
    ranked = hash_rank(df, key, seed, "undersample", by=[label], rows=sum(sizes.values()))
    return ranked.where(F.col(RANK) <= m).drop(RANK)


def undersample_approx(df: DataFrame, key: str, label: str, seed: int) -> DataFrame:
    """Every minority row, and each majority row with probability m / M."""
    sizes = group_counts(df, label)
    if len(sizes) < 2:
        return df
    minority = min(sizes, key=lambda g: (sizes[g], str(g)))
    m, big = sizes[minority], max(sizes.values())
    u = F.col("_u").bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(float(1 << 53))
    keep = (F.col(label) == F.lit(minority)) | (u < F.lit(m / big))
    return df.withColumn("_u", hashed(key, seed, "bernoulli")).where(keep).drop("_u")


def oversample(df: DataFrame, key: str, label: str, seed: int) -> DataFrame:
    """Repeat minority rows to the majority count; adds ``copy`` (1-based).

    Each minority row appears floor(M/m) times, and the first M mod m rows
    in hash order once more.
    """
    sizes = group_counts(df, label)
    if len(sizes) < 2:
        return df.withColumn("copy", F.lit(1))
    minority = min(sizes, key=lambda g: (sizes[g], str(g)))
    m, big = sizes[minority], max(sizes.values())
    ranked = hash_rank(df, key, seed, "oversample", by=[label], rows=sum(sizes.values()))
    is_min = F.col(label) == F.lit(minority)
    copies = F.when(
        is_min, F.lit(big // m) + F.when(F.col(RANK) <= F.lit(big % m), F.lit(1)).otherwise(F.lit(0))
    ).otherwise(F.lit(1))
    return ranked.withColumn("copy", F.explode(F.sequence(F.lit(1), copies))).drop(RANK)
