"""Compare a job's rows with its SQL statement run by DuckDB over the same files."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["payments", "client_entities", "risk_rules", "payment_deliveries", "scheduled_payments"]


def duckdb_rows(sql: str, folder: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [dict(zip(cols, r)) for r in cur.fetchall()]


def _same(a, b, rel=1e-9, abs_=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_same(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_matches(spark_df, sql: str, folder: str, key: list[str], ignore: tuple[str, ...] = ()):
    cols, expected = duckdb_rows(sql, folder)
    got = [r.asDict(recursive=True) for r in spark_df.collect()]
    assert sorted(spark_df.columns) == sorted(cols), (spark_df.columns, cols)

    def kf(r):
        return tuple(r[k] for k in key)

    exp = {kf(r): r for r in expected}
    act = {kf(r): r for r in got}
    assert len(exp) == len(expected), "oracle keys repeat"
    assert len(act) == len(got), "job keys repeat"
    missing = set(exp) - set(act)
    extra = set(act) - set(exp)
    assert not missing and not extra, (list(missing)[:5], list(extra)[:5])
    bad = []
    for k, e in exp.items():
        a = act[k]
        for c in cols:
            if c in ignore:
                continue
            if not _same(a[c], e[c]):
                bad.append((k, c, a[c], e[c]))
    assert not bad, f"{len(bad)} mismatches, first: {bad[:5]}"
