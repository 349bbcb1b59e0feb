"""Loads, the analysis CSV round trip, and history under hot-client slicing."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from payrisk.jobs.common import Job
from payrisk.plans.analysis import analysis_rows, read_analysis_csv, write_analysis_csv
from payrisk.plans.history import history_slices, payment_history, payment_history_as_written
from payrisk.sources import schemas
from payrisk.sources.files import MissingColumnsError, read_csv_by_name, read_payments
from payrisk.sources.warehouse import Warehouse


def test_load_if_absent_loads_once(spark, scratch):
    wh = Warehouse(spark, "load_once_check", os.path.join(scratch, "wh_load"))
    first = spark.createDataFrame([(1, "a")], "id long, v string")
    second = spark.createDataFrame([(2, "b"), (3, "c")], "id long, v string")
    assert wh.load_if_absent(first, "t") is True
    assert wh.load_if_absent(second, "t") is False
    assert [r["id"] for r in wh.table("t").collect()] == [1]
    # a new catalog entry is not needed to see the committed table
    spark.sql("DROP TABLE load_once_check.t")
    assert wh.load_if_absent(second, "t") is False
    assert [r["id"] for r in wh.table("t").collect()] == [1]


def test_analysis_csv_round_trip(spark, scratch):
    # made-up analysis rows with awkward text and doubles
    rows = [
        (1, 10, 100, 0.1 + 0.2, " default", dt.datetime(2017, 12, 31, 23, 59, 59), 1e-7, 1234.56, 0, 0, 0, 'Type, "quoted"', 2001, 24),
        (2, None, 100, None, "PAYMENT", None, 0.0, 0.0, 1, 1, 0, "Überseehandel  KG​", None, None),
        (3, 11, 101, 12345678.91, "REVERSAL", dt.datetime(2018, 1, 1, 0, 0, 0), 3.0, 1.5, 2, 1, 1, " lead and trail ", 2015, 10),
    ]
    df = spark.createDataFrame(rows, schemas.ANALYSIS)
    path = os.path.join(scratch, "analysis_csv")
    write_analysis_csv(df, path)
    back = read_analysis_csv(spark, path)
    assert back.schema == schemas.ANALYSIS
    assert sorted(back.collect()) == sorted(df.collect())


def test_csv_header_must_have_declared_columns(spark, scratch):
    path = os.path.join(scratch, "short_csv")
    spark.createDataFrame([(1, "x")], "transaction_id long, payment_code string").write.mode("overwrite").option(
        "header", True
    ).csv(path)
    with pytest.raises(MissingColumnsError):
        read_csv_by_name(spark, path, schemas.ANALYSIS)


def test_sliced_history_equals_unsliced(spark, sf001):
    job = Job(spark, sf001)
    payments = job.payments().cache()
    cols = ["transaction_id", "total_amount_paid_before", "avg_amount_per_transaction_before",
            "num_payments_before", "num_contracts_before", "num_defaults_before"]
    for build in (payment_history, payment_history_as_written):
        whole = build(payments, history_slices(payments, slice_rows=10**9)).select(*cols)
        sliced_plan = history_slices(payments, slice_rows=50)
        assert len(sliced_plan.hot) > 3 and sliced_plan.slices > 10
        sliced = build(payments, sliced_plan).select(*cols)
        assert sorted(whole.collect()) == sorted(sliced.collect())


@pytest.mark.parametrize("slice_rows", [10**9, 50])
def test_repeated_lines_count_once(spark, sf001, slice_rows):
    job = Job(spark, sf001)
    clean, lines = job.payments().cache(), job.payment_lines()
    lines = lines.unionByName(lines.where("transaction_id % 3 = 0")).repartition(7)
    plan = history_slices(clean, slice_rows)
    got = payment_history(lines, plan, repeats=True)
    assert sorted(got.collect(), key=str) == sorted(payment_history(clean, plan).collect(), key=str)


def test_stored_analysis_is_compressed(spark, sf001, scratch):
    path = os.path.join(scratch, "small_analysis")
    rows = analysis_rows(Job(spark, sf001).payments(), Job(spark, sf001).clients()).cache()
    write_analysis_csv(rows, path)
    assert all(f.endswith(".csv.gz") for f in os.listdir(path) if f.startswith("part-"))
    assert sorted(read_analysis_csv(spark, path).collect(), key=str) == sorted(rows.collect(), key=str)


def test_history_ignores_later_ids(spark, sf001):
    job = Job(spark, sf001)
    payments = job.payments().cache()
    cut = payments.agg(F.expr("percentile_disc(0.5) within group (order by transaction_id)")).collect()[0][0]
    full = payment_history(payments, history_slices(payments, 100)).where(F.col("transaction_id") <= cut)
    early = payments.where(F.col("transaction_id") <= cut)
    part = payment_history(early, history_slices(early, 100))
    assert sorted(full.collect()) == sorted(part.collect())


def test_broken_csv_records_are_read_or_refused(spark, scratch):
    path = os.path.join(scratch, "broken_csv")
    # a code with a line break, made up for the test
    rows = [(1, 10, 1, 1499040000, 100.0, "PAY\nMENT"), (2, 11, 1, 1501545600, 50.0, "DEFAULT")]
    spark.createDataFrame(rows, schemas.PAYMENTS).coalesce(1).write.option("header", True).csv(path)
    assert sorted(tuple(r) for r in read_payments(spark, path, "csv_multiline").collect()) == rows
    for query in (lambda df: df.collect(), lambda df: df.select("transaction_id").collect()):
        with pytest.raises(Exception, match="(?i)malformed"):
            query(read_payments(spark, path, "csv"))
