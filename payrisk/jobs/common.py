"""What every job shares: its inputs, its warehouse and its run date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from payrisk.operators.history import SlicePlan
from payrisk.plans.cleaning import clean_payments, dim_clients, normalize_payments, resolve_clients
from payrisk.plans.history import history_slices
from payrisk.sources.files import Tables
from payrisk.sources.warehouse import Warehouse, database_for

# Run date of the scheduled jobs: ages are taken in its year and the risk
# profile flags its month.
RUN_DATE = dt.date(2025, 7, 15)


#: Session setting with the format of the delivered files, see :mod:`payrisk.sources.files`; Parquet by default.
INPUT_FORMAT = "payrisk.input.format"


class Job:
    """Inputs of one run over a folder of delivered tables."""

    def __init__(self, spark: SparkSession, data_dir: str, as_of: dt.date = RUN_DATE, database: str | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.as_of = as_of
        self.tables = Tables(spark, data_dir, spark.conf.get(INPUT_FORMAT, "parquet"))
        self.warehouse = Warehouse(spark, database or database_for(data_dir))
        self._plan = None

    def raw_payments(self) -> DataFrame:
        return self.tables.payments()

    def payment_lines(self) -> DataFrame:
        """Normalized payment lines, repeats included."""
        return normalize_payments(self.tables.payments())

    def payments(self) -> DataFrame:
        return clean_payments(self.tables.payments())

    def raw_clients(self) -> DataFrame:
        return self.tables.clients()

    def clients(self) -> DataFrame:
        return resolve_clients(self.tables.clients())

    def dim_clients(self) -> DataFrame:
        return dim_clients(self.clients(), self.as_of)

    def rules(self) -> DataFrame:
        return self.tables.risk_rules()

    def slices(self) -> SlicePlan:
        """Hot clients for the history scans, found from the raw lines."""
        if self._plan is None:
            self._plan = history_slices(self.raw_payments())
        return self._plan
