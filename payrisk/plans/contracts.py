"""Loan contracts over time: runs of missed repayments and cohorts by starting month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrisk.functions import is_default, is_paid, money
from payrisk.operators.history import HOT, SLICE, SlicePlan, assign_slices, plan_slices, running_sums


def _missed_amount() -> Column:
    """Exact sum of the defaults' amounts, 0 if there are none."""
    amount = F.when(is_default() & F.col("payment_amt").isNotNull(), money("payment_amt"))
    return F.coalesce(F.sum(amount), F.lit(0).cast("decimal(38,8)"))


def contract_slices(payments: DataFrame, slice_rows: int | None = None) -> SlicePlan:
    """Contracts with very many payments, and where to cut them."""
    return plan_slices(payments.select("contract_id", "transaction_id"), "contract_id", "transaction_id", slice_rows)


def _in_runs(counted: DataFrame) -> DataFrame:
    """Defaults, and the paid rows that may end a run: those after a default, or first in a later part of a long contract."""
    before = Window.partitionBy("contract_id", SLICE).orderBy("transaction_id").rowsBetween(Window.unboundedPreceding, -1)
    missed = F.last(F.when(is_default() | is_paid(), is_default()), ignorenulls=True).over(before)
    return counted.withColumn("_after_missed", F.coalesce(missed, F.col(HOT))).where(is_default() | (is_paid() & F.col("_after_missed")))


def missed_payment_runs(payments: DataFrame, plan: SlicePlan | None = None, repeats: bool = False) -> DataFrame:
    """Runs of consecutive defaults of each contract, in transaction-id order.

    With ``repeats``, ``payments`` are normalized lines that may repeat; each counts once.

    Only a paid row ends a run; rows without a code do neither. All rows after
    a contract's k-th paid row, up to and including the next one, share the
    count of paid rows before them. So a run is the defaults with one such
    count, and the paid row with the same count is the one that ends it. The
    count is a running sum that holds for sliced contracts too, and a run of any
    length is one group of an aggregation. Paid rows that end no run are left out
    before it, as they would be a group each.
    """
    known = payments.where(F.col("contract_id").isNotNull())
    plan = plan or contract_slices(known)
    rows = assign_slices(known.select("contract_id", "transaction_id", "payment_amt", "payment_code"), plan)
    counted = running_sums(rows, "contract_id", ["transaction_id"], {"_paid": is_paid().cast("long")}, hot=bool(plan.hot), repeats=repeats)
    missed = F.when(is_default(), F.col("transaction_id"))
    runs = _in_runs(counted).groupBy("contract_id", "_paid").agg(
        F.min(missed).alias("first_transaction_id"),
        F.max(missed).alias("last_transaction_id"),
        F.count(missed).alias("missed_payments"),
        _missed_amount().cast("double").alias("missed_amount"),
        F.max(F.when(is_paid(), F.col("transaction_id"))).alias("ended_by"),
    )
    return runs.where(F.col("missed_payments") > 0).drop("_paid")


def contract_vintages(payments: DataFrame) -> DataFrame:
    """Share of contracts that have defaulted at least once, by the month of
    their earliest payment and the months since.

    Payments are first summed per contract and month, so later steps see at
    most one row for each month of a contract. Months in which no contract of
    the vintage has a payment have no row; the others carry earlier defaults on.
    """
    when = F.col("transaction_datetime")
    known = payments.where(F.col("contract_id").isNotNull() & when.isNotNull())
    monthly = known.groupBy("contract_id", (F.year(when) * 12 + F.month(when) - 1).alias("_month")).agg(
        F.max(is_default()).alias("_missed"), _missed_amount().alias("_amount"))
    contract = Window.partitionBy("contract_id")
    placed = monthly.select(
        "_month", "_amount",
        F.min("_month").over(contract).alias("_start"),
        F.min(F.when(F.col("_missed"), F.col("_month"))).over(contract).alias("_first_missed"),
    )
    grouped = placed.groupBy("_start", (F.col("_month") - F.col("_start")).cast("int").alias("months_on_book")).agg(
        F.count(F.lit(1)).alias("_contracts"),
        F.count_if(F.col("_month") == F.col("_first_missed")).alias("_new"),
        F.sum("_amount").alias("_amount"),
    )
    so_far = Window.partitionBy("_start").orderBy("months_on_book").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # every contract has a row in its first month
    contracts, defaulted = F.first("_contracts").over(so_far), F.sum("_new").over(so_far)
    return grouped.select(
        F.make_date(F.floor(F.col("_start") / 12).cast("int"), F.col("_start") % 12 + 1, F.lit(1)).alias("vintage"),
        "months_on_book",
        contracts.alias("contracts"),
        defaulted.alias("defaulted_contracts"),
        (defaulted / contracts).alias("default_share"),
        F.sum("_amount").over(so_far).cast("double").alias("defaulted_amount"),
    )
