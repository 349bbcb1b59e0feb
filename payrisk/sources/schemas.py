"""Declared schemas of the input files and of the analysis table.

Inputs are read with these schemas, never inferred, and columns are bound by
name.
"""

from __future__ import annotations

from pyspark.sql import types as T

PAYMENTS = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("contract_id", T.LongType()),
        T.StructField("client_id", T.LongType()),
        T.StructField("transaction_date", T.LongType()),
        T.StructField("payment_amt", T.DoubleType()),
        T.StructField("payment_code", T.StringType()),
    ]
)

CLIENTS = T.StructType(
    [
        T.StructField("client_id", T.LongType()),
        T.StructField("entity_type", T.StringType()),
        T.StructField("entity_year_established", T.IntegerType()),
        T.StructField("source_line", T.LongType()),
    ]
)

RISK_RULES = T.StructType(
    [
        T.StructField("entity_type", T.StringType()),
        T.StructField("risky_months", T.ArrayType(T.IntegerType())),
        T.StructField("risky_ages", T.ArrayType(T.IntegerType())),
        T.StructField("type_weight", T.IntegerType()),
    ]
)

DELIVERIES = T.StructType(list(PAYMENTS.fields) + [T.StructField("delivery_no", T.IntegerType())])

SCHEDULED = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("contract_id", T.LongType()),
        T.StructField("client_id", T.LongType()),
        T.StructField("transaction_date", T.LongType()),
        T.StructField("payment_amt", T.DoubleType()),
    ]
)

# Cleaned payments: the epoch column is replaced by a zone-less timestamp.
CLEAN_PAYMENTS = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("contract_id", T.LongType()),
        T.StructField("client_id", T.LongType()),
        T.StructField("payment_amt", T.DoubleType()),
        T.StructField("payment_code", T.StringType()),
        T.StructField("transaction_datetime", T.TimestampNTZType()),
    ]
)

ORDERED_PAYMENTS = T.StructType([T.StructField("position", T.LongType())] + CLEAN_PAYMENTS.fields)

HISTORY_COLUMNS = [
    "total_amount_paid_before",
    "avg_amount_per_transaction_before",
    "num_payments_before",
    "num_contracts_before",
    "num_defaults_before",
]

ANALYSIS = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("contract_id", T.LongType()),
        T.StructField("client_id", T.LongType()),
        T.StructField("payment_amt", T.DoubleType()),
        T.StructField("payment_code", T.StringType()),
        T.StructField("transaction_datetime", T.TimestampNTZType()),
        T.StructField("total_amount_paid_before", T.DoubleType()),
        T.StructField("avg_amount_per_transaction_before", T.DoubleType()),
        T.StructField("num_payments_before", T.LongType()),
        T.StructField("num_contracts_before", T.LongType()),
        T.StructField("num_defaults_before", T.LongType()),
        T.StructField("entity_type", T.StringType()),
        T.StructField("entity_year_established", T.IntegerType()),
        T.StructField("entity_age", T.IntegerType()),
    ]
)
