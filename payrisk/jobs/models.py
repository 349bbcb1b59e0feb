"""Model jobs: training, tuning, comparing and deploying default classifiers."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.functions import epoch_to_ntz, is_default, is_paid, mean_half_even, money, round_half_even
from payrisk.jobs import sampling as sampling_jobs
from payrisk.jobs.common import Job
from payrisk.jobs.warehouse import analysis, paying_types
from payrisk.operators import knn, metrics, sampling
from payrisk.operators.joins import lookup_join
from payrisk.operators.persist import reuse
from payrisk.plans import drift
from payrisk.plans import features as feat
from payrisk.plans import models as M
from payrisk.plans import reports

SEED = M.SEED


class TransactionData:
    """Transaction feature rows of a run and their train and test parts.

    The parts are told by conditions on id and label. Only rows of a part that
    is asked for are kept for several uses.
    """

    def __init__(self, job: Job):
        self.job = job
        self.vocab = paying_types(job)
        self.names = feat.transaction_names(self.vocab)
        self.features = feat.complete(feat.feature_rows(analysis(job), feat.transaction_columns(self.vocab)))

    @cached_property
    def _labels(self) -> DataFrame:
        return reuse(sampling_jobs.labelled(self.job))

    @cached_property
    def split(self) -> tuple[Column, dict]:
        """Condition for the test rows, and the number of training rows of each label."""
        return sampling_jobs.test_condition(self._labels)

    @cached_property
    def conditions(self) -> tuple[Column, Column]:
        """Conditions for the test rows and for the balanced training rows."""
        test, sizes = self.split
        return test, sampling_jobs.balanced_condition(self._labels, test, sizes)

    @cached_property
    def _kept(self) -> DataFrame:
        test, balanced = self.conditions
        return reuse(self.features.where(test | balanced))

    @property
    def test(self) -> DataFrame:
        return self._kept.where(self.conditions[0])

    @property
    def train(self) -> DataFrame:
        return self._kept.where(self.conditions[1])

    @cached_property
    def train_all(self) -> DataFrame:
        return reuse(self.features.where(~self.split[0]))

    def folds(self, k: int) -> DataFrame:
        return sampling.stratified_folds(self.train, "transaction_id", "label", SEED, k)


class AttributeData:
    """Attribute feature rows with a random 80/20 split and balanced training rows."""

    def __init__(self, job: Job):
        rows = reports.analysis_base(job.payments(), job.clients(), job.as_of.year)
        self.vocab = feat.type_vocabulary(rows)
        self.names = feat.attribute_names(self.vocab)
        labelled = rows.select("transaction_id", F.when(is_default(), 1).otherwise(0).alias("label"))
        split = sampling.random_split(labelled, "transaction_id", SEED, sampling_jobs.TEST_FRACTION)
        self.features = feat.complete(feat.feature_rows(rows, feat.attribute_columns(self.vocab))).cache()
        train_ids = split.where(F.col("split") == "train").select("transaction_id", "label")
        balanced = sampling.undersample(train_ids, "transaction_id", "label", SEED).select("transaction_id")
        self.train = self.features.join(balanced, "transaction_id", "left_semi")
        self.test = self.features.join(split.where(F.col("split") == "test").select("transaction_id"), "transaction_id", "left_semi")
        self.test_rows = split.where(F.col("split") == "test").count()

    def folds(self, k: int) -> DataFrame:
        return sampling.stratified_folds(self.train, "transaction_id", "label", SEED, k)


# -- single models ------------------------------------------------------------------------

FOREST = M.Forest(n_estimators=100, max_depth=12, max_features="sqrt")
BOOSTING = M.Boosting(n_estimators=100, learning_rate=0.3, max_depth=6)
NEIGHBOURS = M.Neighbours(n_neighbors=5, weights="uniform", metric="euclidean")


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 100-tree forest trained on balanced rows, predicting test rows."""
    data = TransactionData(Job(spark, data_dir))
    return M.predict(M.fit(FOREST, data.train), data.test)


def boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees (100 rounds, rate 0.3, depth 6) predicting test rows."""
    data = TransactionData(Job(spark, data_dir))
    return M.predict(M.fit(BOOSTING, data.train), data.test)


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the L2 logistic regression on age and type indicators."""
    job = Job(spark, data_dir)
    rows = reports.analysis_base(job.payments(), job.clients(), job.as_of.year)
    vocab = feat.type_vocabulary(rows)
    data = feat.complete(feat.feature_rows(rows, feat.attribute_columns(vocab)))
    return M.logistic_coefficients(data, feat.attribute_names(vocab))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impurity importances of a 100-tree forest of the deepest trees MLlib
    grows, trained on all training rows (no balancing)."""
    data = TransactionData(Job(spark, data_dir))
    model = M.fit(M.Forest(100, M.DEEPEST_TREE, "sqrt"), data.train_all)
    return M.importances(model, data.names)


def stacking_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest and 5-neighbour votes stacked under boosted trees."""
    data = TransactionData(Job(spark, data_dir))
    folds = data.folds(5).cache()
    return M.stacking_predict(FOREST, NEIGHBOURS, BOOSTING, data.train, data.test, folds, 5)


# -- models over time ----------------------------------------------------------------------

TEST_MONTHS = [dt.date(2018, m, 1) for m in range(7, 13)]


def walk_forward(rows: DataFrame, months: list[dt.date], model=FOREST) -> DataFrame:
    """Quality of a model in each month when it learns from earlier months only.

    ``rows`` are analysis rows. Types that first occur later don't become
    features, and training rows are balanced by a hash of their ids, so later
    months change nothing. Months without rows are left out; a month
    before which only one label was seen has no model, and warns of nothing.
    """
    rows = reuse(rows.withColumn("_month", F.trunc("transaction_datetime", "month")))
    results = []
    for month in months:
        past, now = rows.where(F.col("_month") < F.lit(month)), rows.where(F.col("_month") == F.lit(month))
        columns = feat.transaction_columns(feat.type_vocabulary(past))
        train, test = (reuse(feat.complete(feat.feature_rows(part, columns))) for part in (past, now))
        sizes = sampling.group_counts(train, "label")
        if not test.take(1):
            continue
        if len(sizes) == 2:
            found = M.predict(M.fit(model, sampling.undersample(train, "transaction_id", "label", SEED)), test)
        else:
            found = test.select("transaction_id", "label", F.lit(0.0).alias("probability"), F.lit(0).alias("prediction"))
        found = reuse(found)
        quality = metrics.confusion_metrics(found).select("recall", "precision", "f1").first()
        ranked = metrics.average_precision(found, "probability").first()
        results.append((
            month, sum(sizes.values()), ranked["rows"], ranked["positives"] / ranked["rows"], *quality,
            ranked["average_precision"]))
    return rows.sparkSession.createDataFrame(results, (
        "month date, train_rows long, test_rows long, default_rate double, recall double, precision double, f1 double, average_precision double"))


def walk_forward_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transaction forest tested on each month of late 2018, learning from the months before."""
    return walk_forward(analysis(Job(spark, data_dir)), TEST_MONTHS)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift of the scheduled repayments' features from those of past transactions."""
    job = Job(spark, data_dir)
    return drift.feature_drift(analysis(job), scheduled_rows(job))


def warning_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warnings, caught and missed defaults of the forest at each threshold, and the one with the best F1."""
    return metrics.by_threshold(random_forest(spark, data_dir))


def score_new_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default probability of clients without payments, from their age and type.

    The logistic model is saved as the table ``attribute_model``: its
    coefficients, one for each type it knows, and the share of defaults it
    learned from. Scores come from that table.
    """
    job = Job(spark, data_dir)
    rows = reports.analysis_base(job.payments(), job.clients(), job.as_of.year)
    vocab = feat.type_vocabulary(rows)
    data = reuse(feat.complete(feat.feature_rows(rows, feat.attribute_columns(vocab))))
    share = data.agg(F.lit("default_share").alias("term"), F.avg("label").alias("coefficient"))
    fitted = M.logistic_coefficients(data, feat.attribute_names(vocab)).unionByName(share)
    model = job.warehouse.replace_table(fitted.coalesce(1), "attribute_model")
    new = job.dim_clients().join(job.raw_payments().select("client_id"), "client_id", "left_anti")
    return M.score_attributes(model, new)


# -- scheduled repayments -----------------------------------------------------------------


def scheduled_rows(job: Job) -> DataFrame:
    """Scheduled repayments of clients with analysis rows, with the columns of
    an analysis row: history over all of the client's payments, the client's
    attributes and the due time."""
    payments = job.payments()
    amt = F.col("payment_amt")
    paid = is_paid()
    hist = (
        payments.where(F.col("client_id").isNotNull())
        .groupBy("client_id")
        .agg(
            F.coalesce(F.sum(F.when(paid & amt.isNotNull(), money(amt))), F.lit(0).cast("decimal(38,8)")).alias("_s"),
            F.count(F.when(paid, amt)).alias("_n"),
            F.count_if(paid).alias("num_payments_before"),
            F.count_distinct(F.when(paid, F.col("contract_id"))).alias("num_contracts_before"),
            F.count_if(is_default()).alias("num_defaults_before"),
        )
        .select(
            "client_id",
            round_half_even(F.col("_s"), 2).alias("total_amount_paid_before"),
            F.coalesce(mean_half_even(F.col("_s"), F.col("_n"), 2), F.lit(0.0)).alias("avg_amount_per_transaction_before"),
            "num_payments_before",
            "num_contracts_before",
            "num_defaults_before",
        )
    )
    clients = job.clients().select(
        "client_id", "entity_type", (F.lit(job.as_of.year) - F.col("entity_year_established")).cast("int").alias("entity_age")
    )
    known = lookup_join(hist, clients, "client_id", "inner")
    due = job.tables.scheduled().select(
        "transaction_id", "contract_id", "client_id", "payment_amt", epoch_to_ntz("transaction_date").alias("transaction_datetime")
    )
    return lookup_join(due, known, "client_id", "inner")


def knn_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default share among the 5 nearest past transactions of each scheduled
    repayment (unscaled Euclidean distance, ties to the smaller id)."""
    job = Job(spark, data_dir)
    data = TransactionData(job)
    sched = feat.complete(
        scheduled_rows(job).select("transaction_id", F.array(*feat.transaction_columns(data.vocab)).alias("features"))
    )
    queries = sched.select(F.lit(0).cast("long").alias("group"), F.col("transaction_id").alias("qid"), "features")
    refs = data.features.select(F.lit(0).cast("long").alias("group"), F.col("transaction_id").alias("rid"), "features", "label")
    voted = knn.vote(knn.nearest(queries, refs, 5), 5, "uniform")
    return voted.select(F.col("qid").alias("transaction_id"), "probability", "prediction")


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def deployable_pipeline(vocab: list[str], model_stage) -> Pipeline:
    """Feature columns (with the type vocabulary written into the SQL), vector
    assembly and the classifier, as one pipeline saved and loaded whole."""
    cols = ["CAST(payment_amt AS DOUBLE) AS f_amt"]
    cols += [f"CAST({c} AS DOUBLE) AS f_{c}" for c in feat.HISTORY_FEATURES]
    cols += ["CAST(entity_age AS DOUBLE) AS f_age", "CAST(month(transaction_datetime) AS DOUBLE) AS f_month"]
    cols += [f"CAST(coalesce(entity_type = {_sql_text(v)}, false) AS DOUBLE) AS f_type_{i}" for i, v in enumerate(vocab)]
    cols += [
        "CAST(weekday(transaction_datetime) AS DOUBLE) AS f_dow",
        "CAST(weekofyear(transaction_datetime) AS DOUBLE) AS f_week",
    ]
    names = [c.rsplit(" AS ", 1)[1] for c in cols]
    sql = SQLTransformer(statement=f"SELECT *, {', '.join(cols)} FROM __THIS__")
    assemble = VectorAssembler(inputCols=names, outputCol="fvec", handleInvalid="skip")
    return Pipeline(stages=[sql, assemble, model_stage])


def predict_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the forest, save it with its vocabulary, load it back and score
    every scheduled repayment of a known client; scores go to a table."""
    job = Job(spark, data_dir)
    data = TransactionData(job)
    rows = analysis(job).withColumn("label", F.when(is_default(), 1.0).otherwise(0.0))
    complete = ~F.exists(F.array(*feat.transaction_columns(data.vocab)), lambda x: x.isNull())
    train = M.in_fixed_order(reuse(rows.where(data.conditions[1] & complete)))
    pipeline = deployable_pipeline(data.vocab, FOREST.estimator())
    model_path = job.warehouse.ensure().new_version("transaction_forest_model")
    pipeline.fit(train).save(model_path)
    kept = PipelineModel.load(model_path)
    sched = scheduled_rows(job)
    scored = kept.transform(sched)
    out = scored.select(
        "transaction_id",
        "client_id",
        "contract_id",
        F.col("transaction_datetime").alias("due_datetime"),
        M.vector_to_array("probability")[1].alias("probability"),
    ).withColumn("prediction", (F.col("probability") > 0.5).cast("int"))
    return job.warehouse.replace_table(out, "scheduled_payment_scores")


# -- searches -------------------------------------------------------------------------------


def _search_rows(results, fields):
    best = M.best_of(results)
    rows = [tuple(getattr(c, f) for f in fields) + (float(s), c is best) for c, s in results]
    return rows


def grid_search_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    data = TransactionData(Job(spark, data_dir))
    results = M.search(M.knn_grid(), data.folds(10), 10)
    fields = ["n_neighbors", "weights", "metric"]
    return spark.createDataFrame(
        _search_rows(results, fields),
        "n_neighbors int, weights string, metric string, mean_f1 double, is_best boolean",
    )


FOREST_FIELDS = ["n_estimators", "max_depth", "max_features", "min_samples_split", "min_samples_leaf"]
FOREST_SCHEMA = (
    "n_estimators int, max_depth int, max_features string, min_samples_split int, min_samples_leaf int, "
    "mean_f1 double, is_best boolean"
)
BOOST_FIELDS = ["n_estimators", "learning_rate", "max_depth"]
BOOST_SCHEMA = "n_estimators int, learning_rate double, max_depth int, mean_f1 double, is_best boolean"


def grid_search_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    data = TransactionData(Job(spark, data_dir))
    results = M.search(M.forest_grid(), data.folds(5), 5)
    return spark.createDataFrame(_search_rows(results, FOREST_FIELDS), FOREST_SCHEMA)


def grid_search_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    data = TransactionData(Job(spark, data_dir))
    results = M.search(M.boosting_grid(), data.folds(10), 10)
    return spark.createDataFrame(_search_rows(results, BOOST_FIELDS), BOOST_SCHEMA)


def random_search_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    data = AttributeData(Job(spark, data_dir))
    results = M.search(M.draw(M.forest_grid(), 10), data.folds(10), 10)
    return spark.createDataFrame(_search_rows(results, FOREST_FIELDS), FOREST_SCHEMA)


def boosting_settings(data: AttributeData) -> list[tuple]:
    """Ten settings of attribute-only boosted trees with their mean F1."""
    return M.search(M.draw(M.boosting_grid((3, 5, 7, 10)), 10), M.counted(data.folds(5)), 5, threads=8)


def random_search_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    data = AttributeData(Job(spark, data_dir))
    results = boosting_settings(data)
    return spark.createDataFrame(_search_rows(results, BOOST_FIELDS), BOOST_SCHEMA)


# -- comparisons --------------------------------------------------------------------------------


def _scores(name: str, pred: DataFrame, test_rows: int, with_ap: bool) -> DataFrame:
    m = metrics.confusion_metrics(pred)
    out = m.select(
        F.lit(name).alias("model"),
        F.lit(test_rows).cast("long").alias("test_rows"),
        "recall",
        "precision",
        "f1",
        "accuracy",
    )
    if with_ap:
        ap = metrics.average_precision(pred.withColumnRenamed("prediction", "score"), "score", "label")
        out = out.crossJoin(ap.select("average_precision"))
    return out


def attribute_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression, tuned forest and tuned boosted trees on attribute
    features, scored on a random 20% hold-out."""
    data = AttributeData(Job(spark, data_dir))
    n = data.train.count()
    from pyspark.ml.classification import LogisticRegression

    lr = LogisticRegression(
        featuresCol="fvec", labelCol="label", regParam=1.0 / max(n, 1), standardization=False, maxIter=1000, tol=1e-12
    )
    lr_model = lr.fit(M.vectors(data.train).select("fvec", F.col("label").cast("double").alias("label")))
    forest = M.best_of(M.search(M.draw(M.forest_grid(), 10), data.folds(10), 10))
    boost = M.best_of(boosting_settings(data))
    preds = [
        ("logistic_regression", M.predict(lr_model, data.test)),
        ("random_forest", M.predict(M.fit(forest, data.train), data.test)),
        ("boosted_trees", M.predict(M.fit(boost, data.train), data.test)),
    ]
    parts = [_scores(name, p, data.test_rows, True) for name, p in preds]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def transaction_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tuned neighbours, forest and boosted trees and their stack, scored on
    the stratified 20% hold-out."""
    job = Job(spark, data_dir)
    data = TransactionData(job)
    test_rows = sampling_jobs.split_rows(job).where(F.col("split") == "test").count()
    nb = M.best_of(M.search(M.knn_grid(), data.folds(10), 10))
    forest = M.best_of(M.search(M.forest_grid(), data.folds(5), 5))
    boost = M.best_of(M.search(M.boosting_grid(), data.folds(10), 10))
    folds5 = data.folds(5).cache()
    preds = [
        ("knn", M.knn_predict(nb, data.train, data.test)),
        ("random_forest", M.predict(M.fit(forest, data.train), data.test)),
        ("boosted_trees", M.predict(M.fit(boost, data.train), data.test)),
        ("stacking", M.stacking_predict(forest, nb, boost, data.train, data.test, folds5, 5)),
    ]
    parts = [_scores(name, p, test_rows, False) for name, p in preds]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- synthetic minority rows ------------------------------------------------------------------


def smote_oversample(spark: SparkSession, data_dir: str, neighbours: int = 5) -> DataFrame:
    """Synthetic minority rows a + u (b - a) up to the majority count, b one of
    a's nearest other minority rows (exact, unscaled Euclidean distance).

    Each minority row seeds floor((M - m) / m) rows, some one more, chosen by
    hash rank; the neighbour and u come from hashes of (seed, row, copy), so
    the output repeats for the same seed and rows.
    """
    data = TransactionData(Job(spark, data_dir))
    test, sizes = data.split
    train = data.features.where(~test)
    # of the majority only the labels count, so its features aren't kept
    rarer = F.col("label").isin(sorted(sizes, key=lambda g: (sizes[g], str(g)))[:1])
    kept = reuse(train.select("transaction_id", "label", F.when(rarer, F.col("features")).alias("features")))
    sizes = sampling.group_counts(kept, "label")
    if len(sizes) < 2:
        return spark.createDataFrame([], "source_id bigint, neighbour_id bigint, features array<double>, label int")
    minority = min(sizes, key=lambda g: (sizes[g], str(g)))
    m, big = sizes[minority], max(sizes.values())
    extra = big - m
    rows = kept.where(F.col("label") == minority).select("transaction_id", "features")
    if rows.where(F.col("features").isNull()).take(1):  # rows left out as incomplete made the other label the rarer one
        rows = reuse(train.where(F.col("label") == minority).select("transaction_id", "features"))
    q = rows.select(F.lit(0).cast("long").alias("group"), F.col("transaction_id").alias("qid"), "features")
    r = rows.select(
        F.lit(0).cast("long").alias("group"), F.col("transaction_id").alias("rid"), "features", F.lit(minority).cast("int").alias("label")
    )
    nb = knn.nearest(q, r, neighbours + 1).where(F.col("rid") != F.col("qid"))
    b = rows.select(F.col("transaction_id").alias("rid"), F.col("features").alias("b"))
    # a row's neighbours are gathered before it is copied, so no copy is shuffled
    near = nb.select("qid", "rank", "rid").join(b, "rid").groupBy("qid").agg(F.sort_array(F.collect_list(F.struct("rank", "rid", "b"))).alias("near"))
    near = near.withColumn("near", F.slice("near", 1, neighbours))
    ranked = sampling.hash_rank(rows, "transaction_id", SEED, "smote", rows=m)
    copies = F.lit(extra // m) + F.when(F.col(sampling.RANK) <= F.lit(extra % m), F.lit(1)).otherwise(F.lit(0))
    numbers = F.transform(F.array_repeat(F.lit(1), copies.cast("int")), lambda _, i: i + 1)
    seeds = ranked.select(F.col("transaction_id").alias("qid"), F.col("features").alias("a"), numbers.alias("numbers")).join(near, "qid")
    seeds = seeds.select("qid", "a", "near", F.explode("numbers").alias("copy"))
    place = F.pmod(F.xxhash64(F.lit(SEED), F.lit("neighbour"), "qid", "copy"), F.size("near").cast("long")).cast("int")
    u = F.xxhash64(F.lit(SEED), F.lit("gap"), "qid", "copy").bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(
        float((1 << 53) - 1)
    )
    out = seeds.select("qid", "a", F.get("near", place).alias("n"), u.alias("u"))
    synth = F.zip_with("a", "n.b", lambda x, y: x + F.col("u") * (y - x))
    return out.select(
        F.col("qid").alias("source_id"), F.col("n.rid").alias("neighbour_id"), synth.alias("features"), F.lit(minority).cast("int").alias("label")
    )
