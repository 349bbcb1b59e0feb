"""Jobs that split and balance transactions for model training."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.functions import default_label
from payrisk.jobs.common import Job
from payrisk.operators import sampling
from payrisk.operators.persist import reuse
from payrisk.plans import reports

SEED = 42
TEST_FRACTION = 0.2


def labelled(job: Job) -> DataFrame:
    """One row per analysis transaction with its default label."""
    # lines of one id are copies, so these columns tell them apart as the whole lines do
    lines = job.payment_lines().select("transaction_id", "client_id", default_label().alias("label")).distinct()
    return reports.analysis_base(lines, job.clients(), job.as_of.year).select("transaction_id", "label")


def split_rows(job: Job) -> DataFrame:
    return sampling.stratified_split(labelled(job), "transaction_id", "label", SEED, TEST_FRACTION)


def test_condition(labels: DataFrame) -> tuple[Column, dict]:
    """Condition for the test rows of the stratified split, and the number of training rows of each label."""
    sizes = sampling.group_counts(labels, "label")
    targets = sampling.allocate(math.ceil(Fraction(str(TEST_FRACTION)) * sum(sizes.values())), sizes)
    test = sampling.first_rows(labels, "transaction_id", "label", SEED, "split", targets)
    return test, {g: n - targets[g] for g, n in sizes.items() if n > targets[g]}


def balanced_condition(labels: DataFrame, test: Column, sizes: dict) -> Column:
    """Condition for the training rows that stay when the majority is cut to the minority's size."""
    if len(sizes) < 2:
        return ~test
    fewest = dict.fromkeys(sizes, min(sizes.values()))
    return ~test & sampling.first_rows(labels.where(~test), "transaction_id", "label", SEED, "undersample", fewest)


def train_rows(job: Job) -> DataFrame:
    labels = reuse(labelled(job))
    return labels.where(~test_condition(labels)[0])


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    out = sampling.random_split(labelled(Job(spark, data_dir)), "transaction_id", SEED, TEST_FRACTION)
    return out.select("transaction_id", "split", "label")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_rows(Job(spark, data_dir)).select("transaction_id", "split", "label")


def stratified_folds(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    out = sampling.stratified_folds(train_rows(Job(spark, data_dir)), "transaction_id", "label", SEED, k)
    return out.select("transaction_id", "fold", "label")


def undersample_majority(spark: SparkSession, data_dir: str) -> DataFrame:
    out = sampling.undersample(train_rows(Job(spark, data_dir)), "transaction_id", "label", SEED)
    return out.select("transaction_id", "label")


def undersample_majority_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    out = sampling.undersample_approx(train_rows(Job(spark, data_dir)), "transaction_id", "label", SEED)
    return out.select("transaction_id", "label")


def oversample_minority(spark: SparkSession, data_dir: str) -> DataFrame:
    out = sampling.oversample(train_rows(Job(spark, data_dir)), "transaction_id", "label", SEED)
    return out.select("transaction_id", "copy", "label")
