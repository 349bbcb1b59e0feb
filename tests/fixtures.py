"""A hand-made fixture with ties, an orphan payment, an all-default client,
out-of-order dates and a payment across New Year. All rows are made up."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

from payrisk.sources import schemas

CLIENT_ROWS = [
    (1, "Australian Private Company", 2015, 1),
    (2, "Individual/Sole Trader", 2001, 2),
    (2, "Family Partnership", 2011, 3),
    (3, "Hybrid Trust", 2007, 4),
    (3, "Family Partnership", 2007, 5),
    (4, "Fixed Unit Trust", 2010, 6),
    (5, "Cooperative", 2012, 7),
    (6, "Australian Public Company", 2013, 8),
    (7, "Individual/Sole Trader", 2005, 9),
]

PAYMENT_ROWS = [
    (1, 10, 1, 1499040000, 100.00, "PAYMENT"),
    (2, 11, 1, 1501545600, 50.00, "DEFAULT"),
    (3, 10, 1, 1500508800, 200.00, "PAYMENT"),
    (4, 11, 1, 1514764800, 25.00, "PAYMENT"),
    (5, 20, 2, 1514764799, 80.00, "DEFAULT"),
    (6, 20, 2, 1517443200, 120.00, "PAYMENT"),
    (7, 30, 3, 1529020800, 450.00, "DEFAULT"),
    (8, 40, 4, 1519862400, 1000.00, "PAYMENT"),
    (9, 50, 5, 1522540800, 10.00, "PAYMENT"),
    (10, 90, 9, 1525132800, 60.00, "PAYMENT"),
    (11, 70, 7, 1523318400, 300.00, "PAYMENT"),
]

# The rule table of the ten known business types: risky months, risky ages
# and the type's weight.
RULE_ROWS = [
    ("Australian Private Company", [7], [10, 12, 17], 4),
    ("Australian Public Company", [2], [12, 13, 16], 2),
    ("Discretionary Investment Trust", [3, 7], [10], 4),
    ("Discretionary Trading Trust", [7], [12], 3),
    ("Family Partnership", [7], [14, 16], 2),
    ("Hybrid Trust", [6], [18], 1),
    ("Individual/Sole Trader", [4, 5, 7], [10, 11, 16, 17, 18], 3),
    ("Other Partnership", [8, 10, 11], [14], 1),
    ("Australian Proprietary Company", [], [], 0),
    ("Fixed Unit Trust", [], [], 0),
]


def write_tables(spark: SparkSession, folder: str, payments=None, clients=None, rules=None, deliveries=None, scheduled=None):
    """Write the fixture tables as Parquet into ``folder``; returns it."""
    os.makedirs(folder, exist_ok=True)
    spark.createDataFrame(payments or PAYMENT_ROWS, schemas.PAYMENTS).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(folder, "payments.parquet")
    )
    spark.createDataFrame(clients or CLIENT_ROWS, schemas.CLIENTS).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(folder, "client_entities.parquet")
    )
    spark.createDataFrame(rules or RULE_ROWS, schemas.RISK_RULES).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(folder, "risk_rules.parquet")
    )
    spark.createDataFrame(deliveries or [], schemas.DELIVERIES).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(folder, "payment_deliveries.parquet")
    )
    spark.createDataFrame(scheduled or [], schemas.SCHEDULED).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(folder, "scheduled_payments.parquet")
    )
    return folder
