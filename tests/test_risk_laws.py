"""Laws of the risk tables at sf0.01."""

from __future__ import annotations

import datetime as dt
import math

from payrisk.jobs import warehouse
from payrisk.jobs.common import Job
from payrisk.plans import risk
from payrisk.plans.outlook import loss_forecast

ORDER = {"Low": 1, "Medium": 2, "High": 3, "Critical": 4}


def _monotone(rows, score, level):
    scored = sorted((r[score], ORDER[r[level]]) for r in rows if r[score] is not None and r[level] is not None)
    return all(a[1] <= b[1] for a, b in zip(scored, scored[1:]))


def test_warehouse_tiers_rise_with_score(spark, sf01):
    rows = warehouse.fct_clients_risks(spark, sf01).collect()
    assert _monotone(rows, "risk_score", "risk_level")
    assert all(r["risk_level"] == "Critical" for r in rows if r["risk_score"] is None)


def test_approximate_cuts_within_rank_bound(spark, sf01):
    rows = warehouse.fct_clients_risks_approx(spark, sf01).collect()
    scores = sorted(r["risk_score"] for r in rows if r["risk_score"] is not None)
    n = len(scores)
    cuts = {(r["cut_35"], r["cut_75"], r["cut_90"]) for r in rows}
    assert len(cuts) == 1
    c35, c75, c90 = cuts.pop()
    assert c35 <= c75 <= c90
    for p, cut in ((0.35, c35), (0.75, c75), (0.90, c90)):
        want = math.ceil(p * n)
        ranks = [i + 1 for i, s in enumerate(scores) if s == cut]
        assert ranks and min(abs(r - want) for r in ranks) <= 0.01 * n
    assert _monotone(rows, "risk_score", "risk_level")


def test_profile_tiers_rise_with_log_score(spark, sf01):
    rows = warehouse.client_risk_profiles(spark, sf01).collect()
    assert _monotone(rows, "log_risk_score", "risk_level")
    assert all(r["risk_level"] is None for r in rows if r["log_risk_score"] is None or r["log_risk_score"] <= 0)


def test_forecast_without_any_past(spark, sf001):
    job = Job(spark, sf001)
    none = job.payments().limit(0)
    due = spark.createDataFrame(
        [(None, None, None), (1, dt.datetime(2019, 1, 31, 23), 10.0)],
        "client_id long, transaction_datetime timestamp_ntz, payment_amt double")
    risks = risk.clients_risks(none, job.dim_clients(), job.rules())
    got = loss_forecast(due, none, risks).collect()
    assert {tuple(r) for r in got} == {
        (None, "Unscored", 1, 0.0, 0.0, 0.0), (dt.date(2019, 1, 1), "Unscored", 1, 10.0, 0.0, 0.0)}
