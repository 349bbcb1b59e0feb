"""Runs of missed repayments and versions of payments, row by row. All rows are made up."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from payrisk.operators.history import SLICE, assign_slices, plan_slices
from payrisk.plans.contracts import contract_slices, missed_payment_runs

PAYMENTS = "transaction_id long, contract_id long, payment_amt double, payment_code string"


def walk(rows):
    """Runs found by walking each contract's rows in order."""
    runs, open_runs = [], {}
    for t, contract, amount, code in sorted(rows):
        if contract is None or code is None:
            continue
        run = open_runs.get(contract)
        if code == "DEFAULT":
            if not run:
                run = open_runs[contract] = [contract, t, t, 0, 0.0, None]
                runs.append(run)
            run[2], run[3], run[4] = t, run[3] + 1, run[4] + (amount or 0.0)
        elif run:
            run[5] = t
            del open_runs[contract]
    return sorted((tuple(r) for r in runs), key=str)


@pytest.mark.parametrize("slice_rows", [10**9, 40])
def test_runs_equal_a_walk(spark, slice_rows):
    rng = random.Random(5)
    codes = ["DEFAULT", "DEFAULT", "DEFAULT", "PAYMENT", "default", None]
    rows = [(rng.randrange(10**6) * 2 + 1, rng.choice([1, 1, 1, 2, 3, None]), rng.choice([1.5, 20.25, None]), rng.choice(codes)) for _ in range(900)]
    rows = list({r[0]: r for r in rows}.values())
    # one run over several slices, with rows without a code inside, still open
    rows += [(3_000_000 + 2 * i, 4, 1.0, "DEFAULT" if i % 7 else None) for i in range(300)]
    payments = spark.createDataFrame(rows, PAYMENTS)
    plan = contract_slices(payments.where("contract_id is not null"), slice_rows)
    assert (len(plan.hot) > 2) == (slice_rows == 40)
    got = [tuple(r) for r in missed_payment_runs(payments, plan).collect()]
    assert sorted(got, key=str) == walk(rows)


@pytest.mark.parametrize("slice_rows", [10**9, 20])
def test_repeated_lines_make_no_longer_runs(spark, slice_rows):
    rng = random.Random(6)
    rows = [(i, i % 4, 2.5, rng.choice(["DEFAULT", "PAYMENT", "PAYMENT", None])) for i in range(400)]
    lines = spark.createDataFrame(rows + rows[::3], PAYMENTS).repartition(5)
    got = missed_payment_runs(lines, contract_slices(lines, slice_rows), repeats=True).collect()
    assert sorted((tuple(r) for r in got), key=str) == walk(rows)


def test_slices_stay_even_with_an_outlying_id(spark):
    ids = [(1, i) for i in range(20_000)] + [(1, 10**15)] + [(None, -i) for i in range(5_000)] + [(2, 7)]
    df = spark.createDataFrame(ids, "k long, i long")
    plan = plan_slices(df, "k", "i", 1_000)
    rows = assign_slices(df, plan)
    sizes = rows.groupBy("k", SLICE).agg(F.count("*").alias("n"), F.min("i").alias("lo"), F.max("i").alias("hi")).orderBy("k", SLICE).collect()
    assert max(r["n"] for r in sizes) < 2_000 and len(sizes) == 21 + 5 + 1
    for a, b in zip(sizes, sizes[1:]):
        assert a["k"] != b["k"] or a["hi"] < b["lo"]
