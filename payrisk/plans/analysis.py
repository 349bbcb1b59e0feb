"""The merged analysis table: each known client's payment with its prior
history and the client's attributes. Exploration and models start from it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.operators.history import SlicePlan
from payrisk.operators.joins import lookup_join
from payrisk.plans.cleaning import as_of_year
from payrisk.plans.history import history_slices, payment_history
from payrisk.sources.files import read_csv_by_name, write_csv_folder
from payrisk.sources.schemas import ANALYSIS

def analysis_rows(
    payments: DataFrame,
    clients: DataFrame,
    as_of: dt.date | None = None,
    plan: SlicePlan | None = None,
    repeats: bool = False,
) -> DataFrame:
    """History per payment joined (inner) to resolved clients.

    ``payments`` are clean (one row per id), or with ``repeats`` normalized
    lines that may repeat, and ``clients`` resolved (one row per client). Payments of NULL or unknown clients drop out.
    """
    plan = plan or history_slices(payments)
    hist = payment_history(payments, plan, repeats)
    year = as_of_year(as_of)
    attrs = clients.select(
        "client_id",
        "entity_type",
        "entity_year_established",
        (F.lit(year) - F.col("entity_year_established")).cast("int").alias("entity_age"),
    )
    hot = [k for k in plan.hot if k is not None]
    joined = lookup_join(hist, attrs, "client_id", "inner", hot_keys=hot)
    return joined.select(*[f.name for f in ANALYSIS.fields])


def write_analysis_csv(rows: DataFrame, path: str) -> None:
    """Write the rows as a new CSV folder with a header, in compressed files."""
    write_csv_folder(rows, path, "gzip")


def read_analysis_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the analysis CSV folder back by header name with declared types.

    Raises ``MissingColumnsError`` when the header lacks a declared column.
    """
    return read_csv_by_name(spark, path, ANALYSIS)
