"""Cleaning of the delivered files and the two dimensions built on them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.functions import epoch_to_ntz, nan_to_null
from payrisk.operators.dedup import pick_per_key
from payrisk.operators.joins import lookup_join

CLEAN_PAYMENT_COLUMNS = [
    "transaction_id",
    "contract_id",
    "client_id",
    "payment_amt",
    "payment_code",
    "transaction_datetime",
]


def as_of_year(as_of: dt.date | None) -> int:
    return (as_of or dt.date.today()).year


def normalize_payments(raw: DataFrame) -> DataFrame:
    """Payment lines with NaN amounts as NULL and epoch seconds as a zone-less
    timestamp; repeats are kept."""
    return raw.select(
        "transaction_id",
        "contract_id",
        "client_id",
        nan_to_null("payment_amt").alias("payment_amt"),
        "payment_code",
        epoch_to_ntz("transaction_date").alias("transaction_datetime"),
    )


def clean_payments(raw: DataFrame) -> DataFrame:
    """One row per transaction id.

    Repeated ids are exact copies of the whole line, so removing repeated
    lines leaves one line per id. Grouping on the whole line is a hash
    aggregation combined map-side, and every later branch that reads the
    clean payments shares its one shuffle. Codes are kept as delivered (no
    trimming or case folding).
    """
    return normalize_payments(raw).distinct()


def resolve_clients(raw: DataFrame) -> DataFrame:
    """One line per client: the greatest year established (NULL lowest), ties to
    the smallest ``source_line`` (the line first in the file).

    Values come unchanged from that one line. Applying it to its own output
    changes nothing.
    """
    year = F.col("entity_year_established")
    order = [
        F.when(year.isNull(), F.lit(1)).otherwise(F.lit(0)),
        F.coalesce(-year.cast("long"), F.lit(0)),
        F.col("source_line"),
    ]
    return pick_per_key(raw, "client_id", order, ["entity_type", "entity_year_established"])


def dim_clients(clients: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Resolved clients with their age in whole years at the run date.

    A year after the run date gives a negative age and a year 0 the run year;
    both are kept as computed.
    """
    year = as_of_year(as_of)
    return clients.select(
        "client_id",
        "entity_type",
        (F.lit(year) - F.col("entity_year_established")).cast("int").alias("entity_age"),
    )


def dim_payments(payments: DataFrame) -> DataFrame:
    """Payment attributes without the amount."""
    return payments.select("transaction_id", "contract_id", "client_id", "transaction_datetime", "payment_code")


def dim_payments_w_clients(dim_pay: DataFrame, dim_cli: DataFrame, hot_clients: list | None = None) -> DataFrame:
    """Each payment with its client's type and age; unknown clients keep NULLs.

    ``hot_clients`` (clients with very many payments) are joined by broadcast
    when the client table is too large to broadcast whole.
    """
    joined = lookup_join(dim_pay, dim_cli, "client_id", "left", hot_keys=hot_clients)
    return joined.select(
        "transaction_id",
        "contract_id",
        "client_id",
        "transaction_datetime",
        "entity_type",
        "entity_age",
        "payment_code",
    )
