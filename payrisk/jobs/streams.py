"""Streaming jobs: each runs its query until every available line is
processed, then returns the sink table's rows. Rerunning resumes from the
checkpoint, so already processed lines are neither lost nor repeated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payrisk.jobs.common import Job
from payrisk.jobs.deliveries import range_width
from payrisk.plans import risk
from payrisk.sources import schemas
from payrisk.sources.warehouse import Warehouse, database_for
from payrisk.streaming import payments as S

STREAM_DATABASE = "payment_stream"


def _stream_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    return Warehouse(spark, database_for(data_dir, STREAM_DATABASE))


def _payment_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.line_stream(spark, data_dir, "payments*.parquet", schemas.PAYMENTS)


def stream_payment_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment lines ingested once per transaction into ``raw_payments``.

    Every file of the folder named ``payments*.parquet`` is a delivery of lines.
    """
    return S.ingest_stream(_payment_lines(spark, data_dir), _stream_warehouse(spark, data_dir))


def stream_delivery_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streamed deliveries applied to the payments, highest delivery winning."""
    job = Job(spark, data_dir)
    lines = S.line_stream(spark, data_dir, "payment_deliveries*.parquet", schemas.DELIVERIES)
    return S.delivery_upsert_stream(lines, job.payments(), _stream_warehouse(spark, data_dir), range_width(job.raw_payments()))


def stream_client_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client lifetime totals kept current as payment lines stream in."""
    return S.client_totals_stream(_payment_lines(spark, data_dir), _stream_warehouse(spark, data_dir))


def risky_client_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts for streamed defaults of clients tiered High or Critical."""
    job = Job(spark, data_dir)
    stored = job.warehouse.replace_table(risk.clients_risks(job.payments(), job.dim_clients(), job.rules()), "fct_clients_risks")
    return S.risky_alert_stream(_payment_lines(spark, data_dir), stored, _stream_warehouse(spark, data_dir))


def stream_monthly_defaults_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streamed default counts per business type and month."""
    job = Job(spark, data_dir)
    return S.monthly_defaults_stream(_payment_lines(spark, data_dir), job.dim_clients(), _stream_warehouse(spark, data_dir))
