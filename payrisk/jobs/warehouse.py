"""Warehouse jobs: loading the cleaned files and publishing the star schema."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.functions import surrogate_key
from payrisk.jobs.common import RUN_DATE, Job
from payrisk.plans import cleaning, history, risk
from payrisk.plans.analysis import analysis_rows, read_analysis_csv, write_analysis_csv
from payrisk.plans.features import type_vocabulary
from payrisk.plans.history import history_slices
from payrisk.sources.files import read_clients, read_payments
from payrisk.sources.warehouse import Warehouse

FACT_COLUMNS = [
    "clients_payments_id",
    "transaction_id",
    "contract_id",
    "client_id",
    "payment_amt",
    "total_amount_paid_before",
    "avg_amount_per_transaction_before",
    "num_payments_before",
    "num_contracts_before",
    "num_defaults_before",
]


def payment_facts(hist: DataFrame) -> DataFrame:
    """History rows in the fact table's layout, with the surrogate key."""
    return hist.withColumn("clients_payments_id", surrogate_key("transaction_id", "contract_id", "client_id")).select(
        *FACT_COLUMNS
    )


# -- loads ---------------------------------------------------------------------


def ingest_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the payments file and load ``raw_payments`` unless it exists."""
    job = Job(spark, data_dir)
    job.warehouse.load_if_absent(job.payments(), "raw_payments")
    return job.warehouse.table("raw_payments")


def ingest_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve repeated clients and load ``raw_clients`` unless it exists."""
    job = Job(spark, data_dir)
    job.warehouse.load_if_absent(job.clients(), "raw_clients")
    return job.warehouse.table("raw_clients")


# -- models ------------------------------------------------------------------------


def dim_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolved clients with their age at the run date, published as a view."""
    job = Job(spark, data_dir)
    job.warehouse.load_if_absent(job.clients(), "raw_clients")
    return publish_dim_clients(job.warehouse, job.as_of)


def dim_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment attributes without the amount, published as a view."""
    job = Job(spark, data_dir)
    job.warehouse.load_if_absent(job.payments(), "raw_payments")
    return publish_dim_payments(job.warehouse)


def dim_payments_w_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payment with its client's type and age; rebuilt as a table."""
    job = Job(spark, data_dir)
    hot = [k for k in job.slices().hot if k is not None]
    rows = cleaning.dim_payments_w_clients(cleaning.dim_payments(job.payments()), job.dim_clients(), hot)
    return job.warehouse.replace_table(rows, "dim_payments_w_clients")


def fct_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment facts with each payment's prior history; rebuilt as a table."""
    job = Job(spark, data_dir)
    rows = payment_facts(history.payment_history(job.payment_lines(), job.slices(), repeats=True))
    return job.warehouse.replace_table(rows, "fct_payments")


def fct_payments_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment facts with the history numbers of the self-pairing SQL."""
    job = Job(spark, data_dir)
    return payment_facts(history.payment_history_as_written(job.payments(), job.slices()))


def client_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime payment totals per client."""
    job = Job(spark, data_dir)
    return risk.client_totals(job.payments())


def fct_clients_risks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk score and tier of every client with payments; rebuilt as a table."""
    job = Job(spark, data_dir)
    rows = risk.clients_risks(job.payments(), job.dim_clients(), job.rules())
    return job.warehouse.replace_table(rows, "fct_clients_risks")


def risks_from_csv(spark: SparkSession, payments: str, clients: str, rules: DataFrame, as_of: dt.date = RUN_DATE) -> DataFrame:
    """The risk table straight from delivered CSV files, whose quoted fields may hold line breaks."""
    lines = read_payments(spark, payments, "csv_multiline")
    register = cleaning.resolve_clients(read_clients(spark, clients, "csv_multiline"))
    return risk.clients_risks(cleaning.clean_payments(lines), cleaning.dim_clients(register, as_of), rules)


def fct_clients_risks_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """The risk table with approximate percentile cuts, for very many clients."""
    job = Job(spark, data_dir)
    return risk.clients_risks_approx(job.payments(), job.dim_clients(), job.rules())


# -- star schema ---------------------------------------------------------------------


def publish_dim_clients(wh: Warehouse, as_of: dt.date) -> DataFrame:
    return wh.replace_view(
        "dim_clients",
        f"SELECT client_id, entity_type, CAST({as_of.year} - entity_year_established AS INT) AS entity_age "
        f"FROM {wh.name('raw_clients')}",
    )


def publish_dim_payments(wh: Warehouse) -> DataFrame:
    return wh.replace_view(
        "dim_payments",
        "SELECT transaction_id, contract_id, client_id, transaction_datetime, payment_code "
        f"FROM {wh.name('raw_payments')}",
    )


PUBLISHED = [
    ("dim_clients", "view"),
    ("dim_payments", "view"),
    ("dim_payments_w_clients", "table"),
    ("fct_payments", "table"),
    ("fct_clients_risks", "table"),
]


def publish_star_schema(wh: Warehouse, rules: DataFrame, as_of: dt.date, slice_rows: int | None = None) -> None:
    """Build every model from the loaded ``raw_payments`` and ``raw_clients``,
    each after the relations it reads."""
    dim_cli = publish_dim_clients(wh, as_of)
    dim_pay = publish_dim_payments(wh)
    payments = wh.table("raw_payments")
    plan = history_slices(payments, slice_rows)
    hot = [k for k in plan.hot if k is not None]
    wh.replace_table(cleaning.dim_payments_w_clients(dim_pay, dim_cli, hot), "dim_payments_w_clients")
    wh.replace_table(payment_facts(history.payment_history(payments, plan)), "fct_payments")
    wh.replace_table(risk.clients_risks(payments, dim_cli, rules), "fct_clients_risks")


def relation_counts(wh: Warehouse, relations: list[tuple[str, str]]) -> DataFrame:
    """One row per relation with its kind and current row count."""
    parts = [
        wh.table(name).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("relation"), F.lit(kind).alias("kind"), "rows"
        )
        for name, kind in relations
    ]
    return reduce(DataFrame.unionByName, parts)


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star schema over the loaded tables and count each relation."""
    job = Job(spark, data_dir)
    job.warehouse.load_if_absent(job.payments(), "raw_payments")
    job.warehouse.load_if_absent(job.clients(), "raw_clients")
    publish_star_schema(job.warehouse, job.rules(), job.as_of)
    return relation_counts(job.warehouse, PUBLISHED)


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole warehouse run: load both files if absent, then rebuild the
    star schema; counts of every relation."""
    job = Job(spark, data_dir)
    job.warehouse.load_if_absent(job.payments(), "raw_payments")
    job.warehouse.load_if_absent(job.clients(), "raw_clients")
    publish_star_schema(job.warehouse, job.rules(), job.as_of)
    return relation_counts(job.warehouse, [("raw_payments", "table"), ("raw_clients", "table")] + PUBLISHED)


# -- analysis table -----------------------------------------------------------------------


def analysis(job: Job) -> DataFrame:
    """The analysis rows of a run, computed (not read from CSV)."""
    return analysis_rows(job.payment_lines(), job.clients(), job.as_of, job.slices(), repeats=True)


def paying_types(job: Job) -> list[str]:
    """The business types of the analysis rows, in code point order.

    These are the types of the clients with payments, so no history is computed.
    """
    return type_vocabulary(job.clients().join(job.raw_payments().select("client_id"), "client_id", "left_semi"))


def store_analysis(job: Job) -> str:
    """Write the analysis rows as a new version of the CSV folder; returns its path."""
    path = job.warehouse.ensure().new_version("analysis_csv")
    write_analysis_csv(analysis(job), path)
    return path


def analysis_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the analysis rows, write them as a CSV folder and return the stored rows."""
    return read_analysis_csv(spark, store_analysis(Job(spark, data_dir)))


def read_analysis_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored analysis CSV folder by header name; it is built first if there is none."""
    job = Job(spark, data_dir)
    return read_analysis_csv(spark, job.warehouse.current_version("analysis_csv") or store_analysis(job))


# -- risk profile --------------------------------------------------------------------------


def client_risk_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analysts' client risk profile over known clients."""
    job = Job(spark, data_dir)
    return risk.risk_profiles(job.payments(), job.dim_clients(), job.rules(), job.as_of)


def risk_tiers_fixed_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile log scores tiered against fixed edges."""
    return risk.fixed_edge_tiers(client_risk_profiles(spark, data_dir))


__all__ = [
    "RUN_DATE",
    "analysis_table",
    "build_star_schema",
    "client_risk_profiles",
    "client_totals",
    "dim_clients",
    "dim_payments",
    "dim_payments_w_clients",
    "fct_clients_risks",
    "fct_clients_risks_approx",
    "fct_payments",
    "fct_payments_as_written",
    "ingest_clients",
    "ingest_payments",
    "read_analysis_table",
    "refresh_warehouse",
    "risk_tiers_fixed_edges",
]
