"""Each payment's prior history within its client.

Two definitions are offered:

* ``payment_history``: what the history columns mean. Over the same client's
  rows with a smaller transaction id (whatever their dates): the paid amount
  total and mean, the number of paid rows, of distinct contracts among paid
  rows and of defaults.
* ``payment_history_as_written``: the numbers the warehouse SQL model yields,
  which accumulates over a self-pairing of each row with all earlier rows.
  Its closed form needs two stacked running sums and no join.

Both are running sums from :mod:`payrisk.operators.history`, so no client's
rows are gathered in a single task. Distinct contracts are counted by adding
one event per (client, contract) at the contract's first qualifying id; the
event sorts after the row with that id, so it counts only for later rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.functions import is_default, is_paid, mean_half_even, money, round_half_even
from payrisk.operators.history import SLICE, SlicePlan, assign_slices, plan_slices, running_sums

KEY = "client_id"
ORDER = ["transaction_id", "_kind"]


def _first_contract_events(payments: DataFrame, condition) -> DataFrame:
    return (
        payments.where(condition & F.col("contract_id").isNotNull() & F.col(KEY).isNotNull())
        .groupBy(KEY, "contract_id")
        .agg(F.min("transaction_id").alias("transaction_id"))
        .select(KEY, "transaction_id", F.lit(1).alias("_kind"), F.lit(1).alias("_new_contract"))
    )


def _events(payments: DataFrame, contract_condition, payload: list[str]) -> DataFrame:
    rows = payments.select(*payload, F.lit(0).alias("_kind"), F.lit(0).alias("_new_contract"))
    return rows.unionByName(_first_contract_events(payments, contract_condition), allowMissingColumns=True)


def history_slices(payments: DataFrame, slice_rows: int | None = None) -> SlicePlan:
    """Hot clients of ``payments`` (any frame with client and transaction ids)."""
    return plan_slices(payments.select(KEY, "transaction_id"), KEY, "transaction_id", slice_rows)


def payment_history(payments: DataFrame, plan: SlicePlan | None = None, repeats: bool = False) -> DataFrame:
    """Clean payments plus the five history columns.

    With ``repeats``, ``payments`` are normalized lines that may repeat; each
    counts and is returned once. That saves the shuffle that cleans them before.

    Paid means a non-NULL code other than the exact default code; a NULL code
    is neither paid nor default. Amount total and mean are exact decimals
    rounded half-to-even to 2 decimals (0 when there are no paid amounts).
    Rows with a NULL client have no history.
    """
    plan = plan or history_slices(payments)
    amt = F.col("payment_amt")
    payload = list(payments.columns)
    # the events of first contracts have no code, so they are neither paid nor default
    ev = assign_slices(_events(payments, is_paid(), payload), plan)
    has_amt = is_paid() & amt.isNotNull()
    sums = {
        "_s_amt": F.when(has_amt, money(amt)).otherwise(F.lit(0).cast("decimal(28,8)")),
        "_s_amt_n": has_amt.cast("long"),
        "_s_paid": is_paid().cast("long"),
        "_s_dflt": is_default().cast("long"),
        "_s_contracts": F.col("_new_contract").cast("long"),
    }
    run = running_sums(ev, KEY, ORDER, sums, inclusive=False, hot=bool(plan.hot), repeats=repeats).where(F.col("_kind") == 0)
    known = F.col(KEY).isNotNull()

    def known_or(c, zero):
        return F.when(known, c).otherwise(zero)

    return run.select(
        *payload,
        known_or(round_half_even(F.col("_s_amt"), 2), F.lit(0.0)).alias("total_amount_paid_before"),
        known_or(F.coalesce(mean_half_even(F.col("_s_amt"), F.col("_s_amt_n"), 2), F.lit(0.0)), F.lit(0.0)).alias(
            "avg_amount_per_transaction_before"
        ),
        known_or(F.col("_s_paid"), F.lit(0).cast("long")).alias("num_payments_before"),
        known_or(F.col("_s_contracts"), F.lit(0).cast("long")).alias("num_contracts_before"),
        known_or(F.col("_s_dflt"), F.lit(0).cast("long")).alias("num_defaults_before"),
    )


def payment_history_as_written(payments: DataFrame, plan: SlicePlan | None = None) -> DataFrame:
    """Clean payments plus history as the self-pairing SQL produces it.

    With S(j) the paid amount total before a client's j-th row and k the
    row's position: total = S(1) + ... + S(k); pairs N = 1 + k(k - 1)/2;
    mean = total / (N - pairs whose partner is paid with a NULL amount);
    payments = defaults = N; contracts = distinct non-NULL contracts among
    all earlier rows. Rows with a NULL client pair with nobody: N = their
    position among NULL-client rows, all else 0. No rounding.
    """
    plan = plan or history_slices(payments)
    amt = F.col("payment_amt")
    payload = list(payments.columns)
    ev = _events(payments, F.lit(True), payload)
    row = F.col("_kind") == 0
    paid = is_paid() & row
    ev = assign_slices(ev, plan)
    first = {
        "_s_amt": F.when(paid & amt.isNotNull(), money(amt)).otherwise(F.lit(0).cast("decimal(28,8)")),
        "_s_pnull": (paid & amt.isNull()).cast("long"),
        "_s_contracts": F.col("_new_contract").cast("long"),
    }
    known = F.col(KEY).isNotNull()
    run1 = running_sums(ev, KEY, ORDER, first, inclusive=False, hot=bool(plan.hot))
    run1 = run1.withColumn("_s_amt", F.when(known, F.col("_s_amt")).otherwise(F.lit(0).cast("decimal(38,8)")))
    second = {
        "_t_amt": F.when(row, F.col("_s_amt")).otherwise(F.lit(0).cast("decimal(38,8)")),
        "_t_pnull": F.when(row & known, F.col("_s_pnull")).otherwise(F.lit(0).cast("long")),
        "_k": row.cast("long"),
    }
    run2 = running_sums(run1, KEY, ORDER, second, inclusive=True, hot=bool(plan.hot), placed=True).where(row)
    k = F.col("_k")
    pairs = F.when(known, F.lit(1) + F.shiftright(k * (k - F.lit(1)), 1)).otherwise(k).cast("long")
    denom = pairs - F.col("_t_pnull")
    total = F.col("_t_amt")
    return run2.select(
        *payload,
        total.cast("double").alias("total_amount_paid_before"),
        F.coalesce(F.try_divide(total.cast("double"), denom.cast("double")), F.lit(0.0)).alias(
            "avg_amount_per_transaction_before"
        ),
        pairs.alias("num_payments_before"),
        F.when(known, F.col("_s_contracts")).otherwise(F.lit(0).cast("long")).alias("num_contracts_before"),
        pairs.alias("num_defaults_before"),
    )


__all__ = ["SLICE", "history_slices", "payment_history", "payment_history_as_written"]
