"""Model features per transaction.

Business types become indicator columns over a vocabulary: the distinct
non-NULL types of the rows the model learns from, in ascending code point
order. The vocabulary is the one bounded result collected to the driver; it
is kept with a fitted model so that scoring uses the same columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.functions import day_of_week, default_label, iso_week
from payrisk.operators.persist import reuse

HISTORY_FEATURES = [
    "total_amount_paid_before",
    "avg_amount_per_transaction_before",
    "num_payments_before",
    "num_contracts_before",
    "num_defaults_before",
]
MAX_VOCABULARY = 10_000


def type_vocabulary(rows: DataFrame, column: str = "entity_type") -> list[str]:
    """Distinct non-NULL values in code point order."""
    distinct = rows.where(F.col(column).isNotNull()).select(column).distinct()
    values = [r[0] for r in distinct.limit(MAX_VOCABULARY + 1).collect()]
    if len(values) > MAX_VOCABULARY:
        raise ValueError(f"more than {MAX_VOCABULARY} distinct {column} values")
    return sorted(values)


def indicator_names(vocabulary: list[str]) -> list[str]:
    return [f"entity_type_{v}" for v in vocabulary]


def indicators(vocabulary: list[str], column: str = "entity_type") -> list[Column]:
    """1.0 where the value equals the vocabulary entry exactly, else 0.0 (NULL too)."""
    return [F.coalesce((F.col(column) == F.lit(v)).cast("double"), F.lit(0.0)) for v in vocabulary]


def attribute_names(vocabulary: list[str]) -> list[str]:
    return ["entity_age"] + indicator_names(vocabulary)


def attribute_columns(vocabulary: list[str]) -> list[Column]:
    return [F.col("entity_age").cast("double")] + indicators(vocabulary)


def transaction_names(vocabulary: list[str]) -> list[str]:
    return (
        ["payment_amt"] + HISTORY_FEATURES + ["entity_age", "month"] + indicator_names(vocabulary) + ["day_of_week", "week_of_year"]
    )


def transaction_columns(vocabulary: list[str]) -> list[Column]:
    ts = F.col("transaction_datetime")
    return (
        [F.col("payment_amt").cast("double")]
        + [F.col(c).cast("double") for c in HISTORY_FEATURES]
        + [F.col("entity_age").cast("double"), F.month(ts).cast("double")]
        + indicators(vocabulary)
        + [day_of_week(ts).cast("double"), iso_week(ts).cast("double")]
    )


def feature_rows(rows: DataFrame, columns: list[Column]) -> DataFrame:
    """``transaction_id``, ``features`` (array of doubles) and ``label``."""
    return rows.select("transaction_id", F.array(*columns).alias("features"), default_label().alias("label"))


def complete(features: DataFrame) -> DataFrame:
    """Rows whose feature array holds no NULL."""
    return features.where(~F.exists("features", lambda x: x.isNull()))


def zscore(rows: DataFrame, columns: list[str]) -> DataFrame:
    """(x - mean) / sample std per column over its non-NULL values; NULL for a
    NULL value or a std that is NULL or 0. One aggregation, broadcast back to the kept columns."""
    rows = reuse(rows.select("transaction_id", *columns))
    stats = rows.agg(
        *[F.avg(F.col(c).cast("double")).alias(f"_m_{c}") for c in columns],
        *[F.stddev_samp(F.col(c).cast("double")).alias(f"_s_{c}") for c in columns],
    )
    joined = rows.crossJoin(F.broadcast(stats))
    return joined.select(
        "transaction_id",
        *[
            F.when(F.col(f"_s_{c}") > 0, (F.col(c).cast("double") - F.col(f"_m_{c}")) / F.col(f"_s_{c}")).alias(c)
            for c in columns
        ],
    )
