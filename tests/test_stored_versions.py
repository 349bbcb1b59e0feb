"""Stored tables stay complete when jobs load at once, stop part-way or move rows between buckets."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from payrisk.jobs import warehouse
from payrisk.sources.warehouse import Warehouse, database_for
from tests.fixtures import write_tables


def test_two_first_loads_at_once(spark):
    wh = Warehouse(spark, "loads_at_once").ensure()
    rows = spark.range(0, 20_000, 1, 8)
    with ThreadPoolExecutor(2) as pool:
        list(pool.map(lambda _: wh.load_if_absent(rows, "numbers"), range(2)))
    assert wh.table("numbers").agg(F.count("id"), F.sum("id")).first() == (20_000, sum(range(20_000)))
    assert not wh.load_if_absent(rows, "numbers")


def test_stopped_rebuild_keeps_the_old_rows(spark):
    wh = Warehouse(spark, "stopped_rebuild")
    wh.replace_table(spark.range(10), "numbers")
    broken = spark.range(0, 100, 1, 4).select(F.when(F.col("id") < 80, F.col("id")).otherwise(F.raise_error(F.lit("stop"))).alias("id"))
    with pytest.raises(Exception, match="stop"):
        wh.replace_table(broken, "numbers")
    assert wh.table("numbers").count() == 10
    assert wh.replace_table(spark.range(3), "numbers").count() == 3


def test_database_of_a_uri_does_not_depend_on_the_working_folder(monkeypatch, tmp_path):
    before = database_for("s3://bucket/payments")
    monkeypatch.chdir(tmp_path)
    assert database_for("s3://bucket/payments") == before


def test_analysis_is_read_back_without_a_rewrite(spark, scratch):
    folder = write_tables(spark, os.path.join(scratch, "analysis_versions"))
    built = sorted(warehouse.analysis_table(spark, folder).collect())
    wh = Warehouse(spark, database_for(folder))
    version = wh.current_version("analysis_csv")
    assert sorted(warehouse.read_analysis_table(spark, folder).collect()) == built
    assert wh.current_version("analysis_csv") == version
