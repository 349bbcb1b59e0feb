"""Golden values of the warehouse models on the hand fixture."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from payrisk.jobs import warehouse as wj
from payrisk.jobs.common import INPUT_FORMAT
from tests.fixtures import write_tables


@pytest.fixture(scope="module")
def folder(spark, scratch):
    return write_tables(spark, os.path.join(scratch, "hand"))


def _by_id(df, key):
    return {r[key]: r for r in df.collect()}


def test_resolved_clients(spark, folder):
    rows = _by_id(wj.dim_clients(spark, folder), "client_id")
    assert len(rows) == 7
    assert rows[2]["entity_type"] == "Family Partnership"
    assert rows[3]["entity_type"] == "Hybrid Trust"
    assert rows[2]["entity_age"] == 2025 - 2011


def test_history_default_mode(spark, folder):
    rows = _by_id(wj.fct_payments(spark, folder), "transaction_id")

    def hist(t):
        return tuple(rows[t][c] for c in wj.FACT_COLUMNS[5:])

    for t in (1, 5, 7, 8, 9, 10, 11):
        assert hist(t) == (0.0, 0.0, 0, 0, 0)
    assert hist(2) == (100.0, 100.0, 1, 1, 0)
    assert hist(3) == (100.0, 100.0, 1, 1, 1)
    assert hist(4) == (300.0, 150.0, 2, 1, 1)
    assert hist(6) == (0.0, 0.0, 0, 0, 1)
    assert rows[1]["clients_payments_id"] == "d3457e8fe9c52dd18c6b2cfc947cb8e7"


def test_history_as_written(spark, folder):
    rows = _by_id(wj.fct_payments_as_written(spark, folder), "transaction_id")

    def hist(t):
        return tuple(rows[t][c] for c in wj.FACT_COLUMNS[5:])

    for t in (1, 5, 7, 8, 9, 10, 11):
        assert hist(t) == (0.0, 0.0, 1, 0, 1)
    assert hist(2) == (100.0, 50.0, 2, 1, 2)
    assert hist(3) == (200.0, 50.0, 4, 2, 4)
    t4 = hist(4)
    assert t4[0] == 500.0 and t4[1] == pytest.approx(71.428571, abs=1e-6) and t4[2:] == (7, 2, 7)
    assert hist(6) == (0.0, 0.0, 2, 1, 2)


def test_warehouse_risk(spark, folder):
    rows = _by_id(wj.fct_clients_risks(spark, folder), "client_id")
    expected = {
        1: (58.636876, "High"),
        2: (44.093970, "Medium"),
        3: (None, "Critical"),
        4: (24.182490, "Low"),
        5: (33.204209, "Low"),
        7: (46.585779, "Medium"),
        9: (29.778252, "Low"),
    }
    assert set(rows) == set(expected)
    for cid, (score, level) in expected.items():
        if score is None:
            assert rows[cid]["risk_score"] is None
        else:
            assert rows[cid]["risk_score"] == pytest.approx(score, abs=1e-6)
        assert rows[cid]["risk_level"] == level


def test_profile_risk(spark, folder):
    rows = _by_id(wj.client_risk_profiles(spark, folder), "client_id")
    expected = {
        1: (58.586906, "Critical"),
        2: (49.013970, "Medium"),
        3: (None, None),
        4: (24.182490, "Low"),
        5: (None, None),
        7: (46.585779, "Low"),
    }
    assert set(rows) == set(expected)
    for cid, (score, level) in expected.items():
        if score is None:
            assert rows[cid]["risk_score"] is None
        else:
            assert rows[cid]["risk_score"] == pytest.approx(score, abs=1e-6)
        assert rows[cid]["risk_level"] == level


@pytest.mark.parametrize("fmt", ["csv", "csv_multiline"])
def test_risks_of_csv_deliveries_equal_those_of_parquet(spark, folder, scratch, fmt):
    delivered = os.path.join(scratch, f"hand_{fmt}")
    for name in ("payments", "client_entities", "risk_rules"):
        table = spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
        lists = {c: F.to_json(c) for c, kind in table.dtypes if kind.startswith("array")}
        table.withColumns(lists).write.option("header", True).option("escape", '"').csv(os.path.join(delivered, f"{name}.csv"))
    expected = sorted(wj.fct_clients_risks(spark, folder).collect())
    spark.conf.set(INPUT_FORMAT, fmt)
    try:
        assert sorted(wj.fct_clients_risks(spark, delivered).collect()) == expected
    finally:
        spark.conf.unset(INPUT_FORMAT)
