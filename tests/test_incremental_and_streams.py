"""Deliveries applied one at a time and streams fed in several batches with a
restart give the rows of the one-shot jobs."""

from __future__ import annotations

import os
import shutil

import pytest

from payrisk.jobs import streams
from payrisk.plans.cleaning import clean_payments
from payrisk.plans.risk import client_totals
from payrisk.sources.warehouse import database_for


def _copy_tables(src, dst, names):
    os.makedirs(dst, exist_ok=True)
    for n in names:
        shutil.copy(os.path.join(src, f"{n}.parquet"), os.path.join(dst, f"{n}.parquet"))


def test_restarted_alerts_and_upserts_repeat_nothing(spark, scratch, sf001):
    folder = os.path.join(scratch, "restarted")
    _copy_tables(sf001, folder, ["payments", "client_entities", "risk_rules", "payment_deliveries"])
    alerts = streams.risky_client_alerts(spark, folder).count()
    merged = streams.stream_delivery_upsert(spark, folder).collect()
    # the same lines are delivered again
    for name in ("payments", "payment_deliveries"):
        shutil.copy(os.path.join(folder, f"{name}.parquet"), os.path.join(folder, f"{name}-again.parquet"))
    again = streams.risky_client_alerts(spark, folder)
    assert again.count() == again.select("transaction_id").distinct().count() == alerts > 0
    assert sorted(streams.stream_delivery_upsert(spark, folder).collect(), key=str) == sorted(merged, key=str)
    database = database_for(folder, streams.STREAM_DATABASE)
    assert spark.table(f"{database}.risky_client_alerts").count() == alerts
    assert spark.table(f"{database}.payments_upserted").count() == len(merged)


def _arrive(rows, scratch, folder, name, at):
    """One more file of the stream, newer than the earlier ones."""
    part = os.path.join(scratch, f"part-{name}")
    rows.coalesce(1).write.parquet(part)
    file = next(f for f in os.listdir(part) if f.endswith(".parquet"))
    os.makedirs(folder, exist_ok=True)
    place = os.path.join(folder, f"{name}.parquet")
    shutil.copy(os.path.join(part, file), place)
    os.utime(place, (1_600_000_000 + 100 * at,) * 2)
