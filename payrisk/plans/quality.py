"""Checks of the delivered files: validation, profiles, coverage, duplicates.

Every check is an aggregation or a key lookup, so hot keys are combined
map-side and no line is gathered with all lines of its key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.functions import DEFAULT_CODE, PAYMENT_CODE, epoch_to_ntz, is_default, nan_to_null
from payrisk.operators.joins import lookup_join, small_join

PAYMENT_COLUMNS = ["transaction_id", "contract_id", "client_id", "transaction_date", "payment_amt", "payment_code"]
CLIENT_COLUMNS = ["client_id", "entity_type", "entity_year_established"]


def _reasons(*checks) -> F.Column:
    """The names of the checks that hold, sorted, as an array."""
    arr = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    return F.array_sort(F.array_distinct(F.filter(arr, lambda x: x.isNotNull())))


def validate_payments(raw: DataFrame, clients_raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Check each payment line against the data dictionary.

    Returns (failed, passed): ``failed`` has one row per transaction id with a
    reason (``transaction_id``, ``copies``, sorted ``reasons``); ``passed``
    has one line for every other transaction id.
    """
    # repeats of an id are exact copies of the whole line, so grouping on the
    # whole line gives one group per id (a hash aggregation, NaN equal to NaN)
    per_id = raw.groupBy(*PAYMENT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    known = clients_raw.select("client_id").distinct().withColumn("_known", F.lit(True))
    checked = lookup_join(per_id, known, "client_id", "left")
    amt = F.col("payment_amt")
    code = F.col("payment_code")
    reasons = _reasons(
        ("repeated", F.col("copies") > 1),
        ("null_contract_id", F.col("contract_id").isNull()),
        ("null_client_id", F.col("client_id").isNull()),
        ("null_transaction_date", F.col("transaction_date").isNull()),
        ("null_payment_amt", amt.isNull()),
        ("nan_payment_amt", F.isnan(amt)),
        ("negative_payment_amt", ~F.isnan(amt) & (amt < 0)),
        ("null_payment_code", code.isNull()),
        ("bad_payment_code", code.isNotNull() & ~code.isin(PAYMENT_CODE, DEFAULT_CODE)),
        ("unknown_client", F.col("client_id").isNotNull() & F.col("_known").isNull()),
    )
    with_reasons = checked.withColumn("reasons", reasons)
    failed = with_reasons.where(F.size("reasons") > 0).select("transaction_id", "copies", "reasons")
    passed = with_reasons.where(F.size("reasons") == 0).select(*PAYMENT_COLUMNS)
    return failed, passed


def validate_clients(raw: DataFrame, rules: DataFrame, as_of_year: int, min_year: int = 1800) -> DataFrame:
    """Clients-file lines with at least one reason: repeated client id, NULL or
    unknown type (exact match to the rule table), NULL year or a year outside
    [``min_year``, ``as_of_year``]."""
    repeats = raw.groupBy("client_id").agg(F.count(F.lit(1)).alias("_lines"))
    lines = lookup_join(raw, repeats, "client_id", "left")
    types = rules.select("entity_type").distinct().withColumn("_rule", F.lit(True))
    lines = small_join(lines, types, "entity_type", "left")
    year = F.col("entity_year_established")
    reasons = _reasons(
        ("repeated_client", F.col("_lines") > 1),
        ("null_entity_type", F.col("entity_type").isNull()),
        ("unknown_entity_type", F.col("entity_type").isNotNull() & F.col("_rule").isNull()),
        ("null_year", year.isNull()),
        ("year_out_of_range", (year < min_year) | (year > as_of_year)),
    )
    return (
        lines.withColumn("reasons", reasons)
        .where(F.size("reasons") > 0)
        .select("source_line", "client_id", "reasons")
    )


def _profile(df: DataFrame, table: str, column: str) -> DataFrame:
    """One row for a column, from its distinct values and their numbers.

    Each column is read and grouped by itself, so a task holds single values,
    not a row for every column of every line.
    """
    dtype = df.schema[column].dataType.simpleString()
    value = nan_to_null(column) if dtype in ("double", "float") else F.col(column)
    values = df.groupBy(value.alias("value")).agg(F.count(F.lit(1)).alias("lines"))
    null = F.col("value").isNull()

    def lines(condition):
        return F.coalesce(F.sum(F.when(condition, F.col("lines"))), F.lit(0))

    return values.agg(lines(~null).alias("non_null"), lines(null).alias("nulls"), F.count("value").alias("distinct_values")).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit(dtype).alias("data_type"), "non_null", "nulls", "distinct_values")


def column_profile(payments_raw: DataFrame, clients_raw: DataFrame) -> DataFrame:
    """Type, non-null, null and distinct non-null counts of every file column;
    every line counts, repeats included, and NaN counts as NULL."""
    parts = [_profile(payments_raw, "payments", c) for c in PAYMENT_COLUMNS]
    parts += [_profile(clients_raw, "client_entities", c) for c in CLIENT_COLUMNS]
    return reduce(DataFrame.unionByName, parts)


def payment_client_coverage(payments_raw: DataFrame, clients_raw: DataFrame) -> DataFrame:
    """One row comparing the clients seen in payments with the clients file."""
    pay = payments_raw.groupBy("client_id").agg(F.count_distinct("transaction_id").alias("_tx")).withColumn(
        "_in_p", F.lit(True)
    )
    file_ids = clients_raw.select("client_id").distinct().withColumn("_in_f", F.lit(True))
    both = pay.join(file_ids, "client_id", "full_outer")
    in_p = F.coalesce(F.col("_in_p"), F.lit(False))
    in_f = F.coalesce(F.col("_in_f"), F.lit(False))
    notnull = F.col("client_id").isNotNull()
    orphan = in_p & ~in_f & notnull
    return both.agg(
        F.count_if(in_p & notnull).alias("clients_with_payments"),
        F.count_if(in_f).alias("clients_in_file"),
        F.count_if(orphan).alias("payment_clients_not_in_file"),
        F.count_if(in_f & ~in_p).alias("file_clients_without_payments"),
        F.coalesce(F.sum(F.when(orphan, F.col("_tx"))), F.lit(0)).cast("long").alias("orphan_transactions"),
        F.coalesce(F.sum(F.when(in_p & ~notnull, F.col("_tx"))), F.lit(0)).cast("long").alias(
            "null_client_transactions"
        ),
    )


def _extra_lines(df: DataFrame, columns: list[str], name: str) -> DataFrame:
    groups = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("duplicates")).select(
        F.lit(name).alias("check_name"), "duplicates"
    )


def duplicate_counts(payments_raw: DataFrame, clients_raw: DataFrame) -> DataFrame:
    """Lines beyond the first in each group of equal lines (NULL equals NULL,
    NaN equals NaN), over whole lines and over keys."""
    parts = [
        _extra_lines(payments_raw, PAYMENT_COLUMNS, "payments_all_columns"),
        _extra_lines(payments_raw, ["transaction_id"], "payments_transaction_id"),
        _extra_lines(clients_raw, CLIENT_COLUMNS, "clients_all_columns"),
        _extra_lines(clients_raw, ["client_id"], "clients_client_id"),
    ]
    return reduce(DataFrame.unionByName, parts)


def _repeated_client_ids(clients_raw: DataFrame) -> DataFrame:
    return (
        clients_raw.groupBy("client_id")
        .agg(F.count(F.lit(1)).alias("lines"))
        .where((F.col("lines") > 1) & F.col("client_id").isNotNull())
    )


def duplicate_clients(clients_raw: DataFrame) -> DataFrame:
    """Every line of a client id that occurs on two or more lines."""
    rep = _repeated_client_ids(clients_raw)
    return lookup_join(clients_raw, rep, "client_id", "inner").select(
        "source_line", "client_id", "entity_type", "entity_year_established", "lines"
    )


def payments_of_duplicate_clients(payments: DataFrame, clients_raw: DataFrame) -> DataFrame:
    """Clean payments of client ids listed more than once in the clients file."""
    rep = _repeated_client_ids(clients_raw).select("client_id")
    return lookup_join(payments, rep, "client_id", "left_semi").select(
        "transaction_id",
        "contract_id",
        "client_id",
        "transaction_datetime",
        "payment_amt",
        "payment_code",
        is_default().alias("is_default"),
    )


def payment_date_range(payments_raw: DataFrame) -> DataFrame:
    """First and last payment time, and transactions with a date."""
    dated = payments_raw.where(F.col("transaction_date").isNotNull())
    ts = epoch_to_ntz("transaction_date")
    return dated.agg(
        F.min(ts).alias("first_payment"),
        F.max(ts).alias("last_payment"),
        F.count_distinct("transaction_id").alias("transactions"),
    )
