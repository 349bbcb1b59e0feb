"""Jobs that check the files and explore default patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.functions import default_label, is_default, ntz_to_epoch
from payrisk.jobs.common import Job
from payrisk.jobs.warehouse import analysis, paying_types, payment_facts
from payrisk.plans import features as feat
from payrisk.plans import quality, reports, risk, stats
from payrisk.plans.history import payment_history
from payrisk.operators import metrics


def _base(job: Job) -> DataFrame:
    """Analysis rows without history, for reports that do not need it."""
    return reports.analysis_base(job.payments(), job.clients(), job.as_of.year)


# -- checks of the files ------------------------------------------------------------------


def validate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine failing payment transactions with every reason; the others
    pass on, one line each."""
    job = Job(spark, data_dir)
    failed, passed = quality.validate_payments(job.raw_payments(), job.raw_clients())
    job.warehouse.replace_table(passed, "payments_validated")
    return job.warehouse.replace_table(failed, "payments_quarantine")


def validate_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine failing clients-file lines with every reason."""
    job = Job(spark, data_dir)
    failed = quality.validate_clients(job.raw_clients(), job.rules(), job.as_of.year)
    return job.warehouse.replace_table(failed, "clients_quarantine")


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    job = Job(spark, data_dir)
    return quality.column_profile(job.raw_payments(), job.raw_clients())


def payment_client_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    job = Job(spark, data_dir)
    return quality.payment_client_coverage(job.raw_payments(), job.raw_clients())


def duplicate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    job = Job(spark, data_dir)
    return quality.duplicate_counts(job.raw_payments(), job.raw_clients())


def duplicate_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_clients(Job(spark, data_dir).raw_clients())


def payments_of_duplicate_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    job = Job(spark, data_dir)
    return quality.payments_of_duplicate_clients(job.payments(), job.raw_clients())


def payment_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.payment_date_range(Job(spark, data_dir).raw_payments())


# -- descriptive reports --------------------------------------------------------------------


def describe_age_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.describe(Job(spark, data_dir).dim_clients(), "entity_age")


def describe_age_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.describe(_base(Job(spark, data_dir)), "entity_age")


def default_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.default_overview(_base(Job(spark, data_dir)))


def entity_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.entity_type_counts(_base(Job(spark, data_dir)))


def risk_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    job = Job(spark, data_dir)
    return reports.risk_level_counts(risk.risk_profiles(job.payments(), job.dim_clients(), job.rules(), job.as_of))


def history_means_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.history_means_by_code(analysis(Job(spark, data_dir)))


def type_by_code_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.type_by_code_crosstab(_base(Job(spark, data_dir)))


def clients_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.clients_per_type(_base(Job(spark, data_dir)))


def avg_default_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.avg_default_by_type(_base(Job(spark, data_dir)))


def defaults_per_client_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.defaults_per_client_by_type(_base(Job(spark, data_dir)))


def default_rate_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.default_rate_by(_base(Job(spark, data_dir)), ["entity_age"])


def default_rate_by_type_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.default_rate_by(_base(Job(spark, data_dir)), ["entity_type", "entity_age"])


def default_rate_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.default_rate_pivot(_base(Job(spark, data_dir)))


def monthly_defaults_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_defaults_by_type(_base(Job(spark, data_dir)))


def top_default_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_default_ages(default_rate_by_age(spark, data_dir))


def median_defaulted_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.median_defaulted_by_type(_base(Job(spark, data_dir)))


def client_month_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.client_month_defaults(Job(spark, data_dir).payments())


def contract_default_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default share and defaulted amount of every loan contract."""
    job = Job(spark, data_dir)
    return reports.contract_default_rates(job.payments(), job.clients())


def client_history_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    job = Job(spark, data_dir)
    return reports.client_history_rollup(payment_facts(payment_history(job.payment_lines(), job.slices(), repeats=True)))


# -- statistics --------------------------------------------------------------------------------


def chi_square_type_code(spark: SparkSession, data_dir: str) -> DataFrame:
    cells = reports.type_by_code_crosstab(_base(Job(spark, data_dir)))
    return stats.chi_square(cells, "entity_type", "payment_code", "transactions")


def t_test_age(spark: SparkSession, data_dir: str) -> DataFrame:
    d, p = stats.code_groups()
    return stats.pooled_t_test(_base(Job(spark, data_dir)), "entity_age", d, p)


def attribute_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _base(Job(spark, data_dir))
    vocab = feat.type_vocabulary(rows)
    variables = {"entity_age": F.col("entity_age")}
    variables.update(dict(zip(feat.indicator_names(vocab), feat.indicators(vocab))))
    variables["default"] = default_label()
    return stats.correlation_matrix(rows, variables)


def transaction_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    job = Job(spark, data_dir)
    vocab = paying_types(job)
    names = feat.transaction_names(vocab) + ["default"]
    cols = feat.transaction_columns(vocab) + [default_label()]
    return stats.correlation_matrix(analysis(job), dict(zip(names, cols)), decimals=2)


def age_box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _base(Job(spark, data_dir)).where(F.col("payment_code").isNotNull())
    return stats.box_summary(rows, "entity_age", ["payment_code"])


BOX_HISTORY = ["total_amount_paid_before", "num_payments_before", "num_contracts_before", "num_defaults_before"]


def history_box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = analysis(Job(spark, data_dir)).where(F.col("payment_code").isNotNull())
    long = rows.select(
        "payment_code",
        F.inline(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("_v")) for c in BOX_HISTORY])
        ),
    )
    return stats.box_summary(long, "_v", ["column_name", "payment_code"])


def _age_populations(rows: DataFrame) -> DataFrame:
    aged = rows.where(F.col("entity_age").isNotNull())
    pops = F.array(F.lit("all"), F.when(is_default(), F.lit("default")))
    return aged.select(F.explode(F.filter(pops, lambda x: x.isNotNull())).alias("population"), "entity_age")


def age_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.histogram(_age_populations(_base(Job(spark, data_dir))), "entity_age", 30, by=["population"])


def _default_times(job: Job) -> DataFrame:
    rows = _base(job).where(is_default() & F.col("transaction_datetime").isNotNull())
    return rows.select(ntz_to_epoch("transaction_datetime").cast("double").alias("t"))


def default_time_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.histogram(_default_times(Job(spark, data_dir)), "t", 30)


def log_score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    job = Job(spark, data_dir)
    prof = risk.risk_profiles(job.payments(), job.dim_clients(), job.rules(), job.as_of)
    return stats.histogram(prof, "log_risk_score", 20)


def age_density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    pops = _age_populations(_base(Job(spark, data_dir)))
    return stats.density_curve(pops, "entity_age", 30, by=["population"])


def default_time_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.density_curve(_default_times(Job(spark, data_dir)), "t", 30)


# -- features ------------------------------------------------------------------------------------


def attribute_features(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _base(Job(spark, data_dir))
    return feat.feature_rows(rows, feat.attribute_columns(feat.type_vocabulary(rows)))


def transaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    job = Job(spark, data_dir)
    return feat.feature_rows(analysis(job), feat.transaction_columns(paying_types(job)))


ZSCORE_COLUMNS = feat.HISTORY_FEATURES + ["entity_age"]


def zscore_scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.zscore(analysis(Job(spark, data_dir)), ZSCORE_COLUMNS)


# -- evaluation of the simplest warning rule ------------------------------------------------------


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = analysis(Job(spark, data_dir))
    scored = rows.select(default_label().alias("label"), (F.col("num_defaults_before") >= 1).cast("int").alias("prediction"))
    return metrics.confusion_metrics(scored)


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = analysis(Job(spark, data_dir))
    scored = rows.select(default_label().alias("label"), F.col("num_defaults_before").alias("score"))
    return metrics.average_precision(scored)
