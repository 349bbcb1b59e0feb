"""What the risk tiers are for: whom to warn, whom to call first, and whether the tiers hold."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.functions import is_default, money, nan_to_null, safe_div
from payrisk.operators.joins import lookup_join
from payrisk.operators.ranking import numbered
from payrisk.plans.reports import client_month_defaults
from payrisk.plans.risk import TIERS, clients_risks

# What staff do about a client of each tier.
ACTIONS = {
    "Low": "Maintain relationship",
    "Medium": "Preventive intervention",
    "High": "Immediate intervention",
    "Critical": "Immediate intervention",
}
UNSCORED = "Unscored"
# Transactions that a general default rate weighs against the ones seen in a month or of a client.
PRIOR_TRANSACTIONS = 20


def _sum_of(amount, condition=None):
    """Exact sum of the non-NULL amounts, 0 if there are none."""
    amount = amount if condition is None else F.when(condition, amount)
    return F.coalesce(F.sum(money(amount)), F.lit(0).cast("decimal(38,8)")).cast("double")


def early_warnings(due: DataFrame, payments: DataFrame, risks: DataFrame) -> DataFrame:
    """Scheduled repayments in a calendar month in which the client defaulted before.

    ``due`` has the columns of clean payments without the code. Each warning
    carries the client's tier and the action that it calls for.
    """
    earlier = client_month_defaults(payments).select("client_id", F.col("month").alias("_month"), F.col("defaults").alias("defaults_in_month"))
    tiers = risks.select("client_id", "risk_level")
    seasonal = lookup_join(earlier, tiers, "client_id", "inner")
    warned = lookup_join(due.withColumn("_month", F.month("transaction_datetime")), seasonal, ["client_id", "_month"], "inner")
    action = F.create_map(*[F.lit(x) for pair in ACTIONS.items() for x in pair])[F.col("risk_level")]
    return warned.select(
        "transaction_id", "contract_id", "client_id", F.col("transaction_datetime").alias("due_datetime"), "payment_amt",
        "defaults_in_month", "risk_level", action.alias("action"))


def ranked_clients(risks: DataFrame, due: DataFrame) -> DataFrame:
    """Clients from most to least risky, with their scheduled repayments.

    Scores are compared to 6 decimals; equal ones go by the smaller client id
    and missing ones come last.
    """
    coming = due.groupBy("client_id").agg(F.count(F.lit(1)).alias("due_payments"), _sum_of(nan_to_null("payment_amt")).alias("due_amount"))
    rows = lookup_join(risks.select("client_id", "risk_score", "risk_level"), coming, "client_id", "left")
    ranked = numbered(rows, [F.desc_nulls_last(F.round("risk_score", 6)), F.col("client_id")], "rank")
    return ranked.select(
        "rank", "client_id", "risk_score", "risk_level",
        F.coalesce("due_payments", F.lit(0)).alias("due_payments"), F.coalesce("due_amount", F.lit(0.0)).alias("due_amount")
    ).orderBy("rank")


def loss_forecast(due: DataFrame, payments: DataFrame, risks: DataFrame, prior: int = PRIOR_TRANSACTIONS) -> DataFrame:
    """Expected defaults and losses among scheduled repayments, by due month and tier.

    A repayment's default probability is its client's share of defaults so
    far, as if ``prior`` further transactions had defaulted at the rate of the
    due calendar month, which in turn leans on the rate of all payments.
    Clients without a tier, also missing ones, are 'Unscored'; missing amounts
    add nothing to the sums, and without any payments all probabilities are 0.
    """
    seen = [F.sum("_n").alias("_n"), F.sum("_d").alias("_d")]
    past = payments.groupBy("client_id", F.month("transaction_datetime").alias("_season")).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(is_default()).alias("_d"))
    rate = past.agg(F.coalesce(F.sum("_d") / F.sum("_n"), F.lit(0.0)).alias("_rate"))
    leaning = lambda towards: (F.coalesce("_d", F.lit(0)) + prior * F.col(towards)) / (F.coalesce("_n", F.lit(0)) + prior)
    # One row for each client and month, so that a busy or missing client is no large join key.
    coming = due.groupBy("client_id", F.trunc("transaction_datetime", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("payments_due"), F.coalesce(F.sum(money("payment_amt")), F.lit(0).cast("decimal(38,8)")).alias("_amount"))
    seasons = F.broadcast(past.groupBy("_season").agg(*seen))  # 12 months and a missing one
    seasonal = coming.withColumn("_season", F.month("month")).join(seasons, "_season", "left").crossJoin(F.broadcast(rate)).select(
        *coming.columns, leaning("_rate").alias("_seasonal"))
    clients = risks.select("client_id", "risk_level").join(past.groupBy("client_id").agg(*seen), "client_id")
    scored = lookup_join(seasonal, clients, "client_id", "left").withColumn("_p", leaning("_seasonal"))
    return scored.groupBy("month", F.coalesce("risk_level", F.lit(UNSCORED)).alias("risk_level")).agg(
        F.sum("payments_due").alias("payments_due"), F.sum("_amount").cast("double").alias("amount_due"),
        F.sum(F.col("_p") * F.col("payments_due")).alias("expected_defaults"),
        F.sum(F.col("_p") * F.col("_amount").cast("double")).alias("expected_loss"))


def backtest_tiers(payments: DataFrame, dim_clients: DataFrame, rules: DataFrame, cut_off: dt.datetime) -> DataFrame:
    """Defaults after ``cut_off`` by the tier that clients had from earlier payments alone.

    Clients without earlier payments count as 'Unscored'. Payments without a
    date are on neither side. All tiers appear, with zeros if they are empty.
    """
    when, start = F.col("transaction_datetime"), F.lit(cut_off.isoformat(" ")).cast("timestamp_ntz")
    tiers = clients_risks(payments.where(when < start), dim_clients, rules).select("client_id", "risk_level")
    later = payments.where((when >= start) & F.col("client_id").isNotNull())
    outcomes = later.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("transactions"), F.count_if(is_default()).alias("defaults"),
        F.coalesce(F.sum(F.when(is_default(), money("payment_amt"))), F.lit(0).cast("decimal(38,8)")).alias("_amount"))
    by_client = tiers.join(outcomes, "client_id", "full").select(
        F.coalesce("risk_level", F.lit(UNSCORED)).alias("risk_level"), F.lit(1).alias("clients"), "transactions", "defaults", "_amount")
    levels = payments.sparkSession.createDataFrame([(t,) for t in [*TIERS, UNSCORED]], "risk_level string")
    sums = by_client.groupBy("risk_level").agg(*[F.sum(c).alias(c) for c in ("clients", "transactions", "defaults", "_amount")])
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
    return levels.join(F.broadcast(sums), "risk_level", "left").select(
        "risk_level", count("clients"), count("transactions"), count("defaults"),
        F.coalesce(F.col("_amount").cast("double"), F.lit(0.0)).alias("defaulted_amount"), safe_div("defaults", "transactions").alias("default_rate"))


__all__ = ["ACTIONS", "UNSCORED", "backtest_tiers", "early_warnings", "loss_forecast", "ranked_clients"]
