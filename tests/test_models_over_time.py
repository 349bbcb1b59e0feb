"""Walk-forward tests and feature drift. All values are made up."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from payrisk.jobs.common import Job
from payrisk.jobs.models import score_new_clients
from payrisk.jobs.warehouse import analysis, paying_types
from payrisk.plans.features import type_vocabulary


def plain_drift(past, new):
    past, new = sorted(x for x in past if x is not None), [x for x in new if x is not None]
    cuts = sorted({past[math.ceil(k * len(past) / 10) - 1] for k in range(1, 10)}) if past else []
    total = 0.0
    for b in range(len(cuts) + 1):
        count = lambda xs: sum(1 for x in xs if sum(c < x for c in cuts) == b)
        p, q = ((count(xs) + 1) / (len(xs) + len(cuts) + 1) for xs in (past, new))
        total += (q - p) * math.log(q / p)
    return total


def test_types_are_those_of_the_analysis_rows(spark, sf001):
    job = Job(spark, sf001)
    assert paying_types(job) == type_vocabulary(analysis(job))


def test_clients_scored_from_a_saved_model(spark, sf001):
    got = score_new_clients(spark, sf001).collect()
    job = Job(spark, sf001)
    model = {r["term"]: r["coefficient"] for r in job.warehouse.table("attribute_model").collect()}
    payers = {r[0] for r in job.raw_payments().select("client_id").distinct().collect()}
    everyone = {r[0] for r in job.clients().select("client_id").collect()}
    assert {r["client_id"] for r in got} == everyone - payers and len(got) == len(everyone - payers) > 0
    for r in got:
        if r["entity_age"] is None:
            assert r["probability"] is None and r["default_prone"] is None
            continue
        z = model["intercept"] + model["entity_age"] * r["entity_age"] + model.get(f"entity_type_{r['entity_type']}", 0.0)
        assert math.isclose(r["probability"], 1 / (1 + math.exp(-z))) and r["default_prone"] == (r["probability"] > model["default_share"])
