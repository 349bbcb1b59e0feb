"""Laws of the fitted models on the smallest tables."""

from __future__ import annotations

import math

from payrisk.jobs import models
from payrisk.jobs.common import Job
from payrisk.operators.persist import reuse
from payrisk.plans import features as feat
from payrisk.plans import reports


def test_logistic_regression_reaches_its_optimum(spark, sf001):
    coef = {r["term"]: r["coefficient"] for r in models.logistic_regression(spark, sf001).collect()}
    job = Job(spark, sf001)
    rows = reports.analysis_base(job.payments(), job.clients(), job.as_of.year)
    vocab = feat.type_vocabulary(rows)
    data = feat.complete(feat.feature_rows(rows, feat.attribute_columns(vocab))).collect()
    names = feat.attribute_names(vocab)
    assert set(coef) == {"intercept", *names}
    total_p = 0.0
    for r in data:
        z = coef["intercept"] + sum(coef[n] * x for n, x in zip(names, r["features"]))
        total_p += 1.0 / (1.0 + math.exp(-z))
    positives = sum(r["label"] for r in data)
    # at the optimum the intercept's gradient is zero
    assert abs(total_p - positives) < 1e-3 * max(1, positives)


def test_scheduled_scores_are_probabilities(spark, sf001):
    out = models.predict_defaults(spark, sf001)
    rows = out.collect()
    assert rows and all(0.0 <= r["probability"] <= 1.0 for r in rows)
    assert all(r["prediction"] == int(r["probability"] > 0.5) for r in rows)
    ids = [r["transaction_id"] for r in rows]
    assert len(ids) == len(set(ids))


def test_synthetic_rows_keep_no_majority_features(spark, sf001, monkeypatch):
    kept = []
    monkeypatch.setattr(models, "reuse", lambda df: kept.append(reuse(df)) or kept[-1])
    got = models.smote_oversample(spark, sf001)
    stored = [df for df in kept if "features" in df.columns]
    sizes = {r["label"]: r["count"] for r in stored[0].groupBy("label").count().collect()}
    assert [df.where("features is not null").count() for df in stored] == [min(sizes.values())]
    assert got.count() == max(sizes.values()) - min(sizes.values())
