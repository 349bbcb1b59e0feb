"""Rows at the edges: missing codes, equal names, values on bin edges, distant values, tree depth."""

from __future__ import annotations

import math
import statistics

import pytest

from payrisk.functions.distributions import chi2_sf, t_two_sided
from payrisk.jobs.common import Job
from payrisk.jobs.sampling import labelled
from payrisk.plans import features, quality, reports, stats
from payrisk.sources import schemas


def test_null_code_is_quarantined(spark):
    raw = spark.createDataFrame([(1, 1, 1, 0, 5.0, None), (2, 1, 1, 0, 5.0, "PAYMENT")], schemas.PAYMENTS)
    clients = spark.createDataFrame([(1, "Hybrid Trust", 2000, 1)], schemas.CLIENTS)
    failed, passed = quality.validate_payments(raw, clients)
    assert [tuple(r) for r in failed.collect()] == [(1, 1, ["null_payment_code"])]
    assert [r["transaction_id"] for r in passed.collect()] == [2]


def test_pivot_keeps_types_apart_that_differ_in_case(spark, tmp_path):
    rows = spark.createDataFrame(
        [("Trust", 3, "DEFAULT"), ("trust", 3, "PAYMENT"), ("entity_age", 3, "PAYMENT")], "entity_type string, entity_age int, payment_code string"
    )
    out = reports.default_rate_pivot(rows)
    assert out.columns == ["entity_age", "Trust", "entity_age (2)", "trust (2)"]
    out.write.parquet(str(tmp_path / "pivot"))
    assert tuple(out.first()) == (3, 1.0, 0.0, 0.0)


def test_histogram_follows_its_edges(spark):
    values = list(range(-10, 37))
    bins = stats.histogram(spark.createDataFrame([(v,) for v in values], "x int"), "x", 30).orderBy("bin").collect()
    for b in bins:
        last = b["bin"] == 30
        assert b["count"] == sum(b["lower"] <= v and (v < b["upper"] or last) for v in values), b


def test_density_sums_over_all_values(spark):
    values = [0.0] * 500 + [1000.0]
    curve = stats.density_curve(spark.createDataFrame([(v,) for v in values], "x double"), "x", 10, points=5).orderBy("point").collect()
    h = statistics.stdev(values) * len(values) ** -0.2
    for r in curve:
        want = sum(math.exp(-0.5 * ((r["x"] - v) / h) ** 2) for v in values) / math.sqrt(2 * math.pi) * 100 / h
        assert r["value"] == pytest.approx(want, rel=1e-9)


def test_grid_is_zero_filled(spark):
    rows = spark.createDataFrame([("a", "x"), ("a", "x"), ("b", "y")], "entity_type string, payment_code string")
    got = {(r[0], r[1]): r[2] for r in reports.type_by_code_crosstab(rows).collect()}
    assert got == {("a", "x"): 2, ("a", "y"): 0, ("b", "x"): 0, ("b", "y"): 1}


def test_tail_probabilities():
    assert chi2_sf(3.841458820694124, 1) == pytest.approx(0.05, rel=1e-9)
    assert chi2_sf(0.5, 4) == pytest.approx(math.exp(-0.25) * 1.25, rel=1e-9)
    assert chi2_sf(1400.0, 2) == pytest.approx(math.exp(-700), rel=1e-9)
    assert t_two_sided(1.0, 1) == pytest.approx(0.5, rel=1e-9)
    assert t_two_sided(1.0, 2) == pytest.approx(1 - 1 / math.sqrt(3), rel=1e-9)


def test_profile_reads_each_column_by_itself(spark):
    raw = spark.createDataFrame([(1, 1, None, 0, float("nan"), "a"), (1, 2, None, 0, 5.0, "A"), (2, 2, None, 0, 5.0, None)], schemas.PAYMENTS)
    clients = spark.createDataFrame([], schemas.CLIENTS)
    out = quality.column_profile(raw, clients)
    assert "Expand" not in out._jdf.queryExecution().optimizedPlan().toString()
    got = {(r["table_name"], r["column_name"]): tuple(r)[3:] for r in out.collect()}
    assert [got["payments", c] for c in quality.PAYMENT_COLUMNS] == [(3, 0, 2), (3, 0, 2), (0, 3, 0), (3, 0, 1), (2, 1, 1), (2, 1, 2)]
    assert len(got) == 9 and got["client_entities", "client_id"] == (0, 0, 0)


def test_labels_carry_no_amounts(spark, sf001):
    assert "payment_amt" not in labelled(Job(spark, sf001))._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("summary", [
    lambda rows: stats.box_summary(rows, "payment_amt", ["code"]),
    lambda rows: features.zscore(rows, ["payment_amt"]),
])
def test_summaries_compute_their_rows_once(spark, summary):
    seen = spark.sparkContext.accumulator(0)

    def watch(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    rows = spark.range(200).selectExpr("id transaction_id", "id % 2 code", "double(id) payment_amt")
    summary(rows.mapInPandas(watch, rows.schema)).collect()
    assert seen.value == 200
