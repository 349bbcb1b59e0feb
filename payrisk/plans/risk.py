"""Client totals, risk scores and risk tiers.

Two scoring models are kept side by side:

* the warehouse model (``fct_clients_risks``): every client with payments,
  known or not; a month flag from any transaction month; the defaulted
  amount / 1000 term; cuts at exact discrete percentiles of the raw score;
  a missing score falls through to 'Critical';
* the analysts' profile (``client_risk_profiles``): known clients only;
  totals rounded to cents; the month flag from the run month; a log score
  cut at interpolated percentiles; no tier for a missing or non-positive
  log score.

The score shared by both:
``5 (defaults + month flag + age flag + type weight) + 38
- ln(1 + paid) - ln(1 + mean paid) - ln(1 + defaulted)``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrisk.functions import is_default, is_paid, log1p_pos, mean_half_even, money, round_half_even
from payrisk.operators.joins import lookup_join
from payrisk.operators.persist import reuse
from payrisk.operators.quantiles import approx_cuts, quantile_row

TIERS = ["Low", "Medium", "High", "Critical"]
CUT_PROBS = [0.35, 0.75, 0.90]
# Offsets of the three log terms of the score: 8 for the paid total, 10 for
# the mean paid amount and 20 for the defaulted total.
SCORE_OFFSET = 8.0 + 10.0 + 20.0

TOTAL_COLUMNS = [
    "total_amount_paid",
    "avg_amount_per_transaction",
    "num_payments",
    "num_contracts",
    "num_defaults",
    "total_defaulted_amount",
]


def _paid_amount():
    return F.when(is_paid() & F.col("payment_amt").isNotNull(), money("payment_amt"))


def _default_amount():
    return F.when(is_default() & F.col("payment_amt").isNotNull(), money("payment_amt"))


def summable_aggregates() -> list[Column]:
    """Lifetime totals that can be added up over parts of the payments."""
    zero = F.lit(0).cast("decimal(38,8)")
    return [
        F.coalesce(F.sum(_paid_amount()), zero).alias("_paid_sum"),
        F.count(_paid_amount()).alias("_paid_n"),
        F.count_if(is_paid()).alias("num_payments"),
        F.count_if(is_default()).alias("num_defaults"),
        F.coalesce(F.sum(_default_amount()), zero).alias("_dflt_sum"),
    ]


SUMMABLE = ["_paid_sum", "_paid_n", "num_payments", "num_defaults", "_dflt_sum"]


def _finished_totals(agg: DataFrame) -> DataFrame:
    """Total columns from exact sums; further columns of ``agg`` follow."""
    mean = F.try_divide(F.col("_paid_sum").cast("double"), F.col("_paid_n").cast("double"))
    extra = [c for c in agg.columns if c not in {"client_id", "_paid_sum", "_paid_n", "_dflt_sum"} and c not in TOTAL_COLUMNS]
    return agg.select(
        "client_id",
        F.col("_paid_sum").cast("double").alias("total_amount_paid"),
        mean.alias("avg_amount_per_transaction"),
        "num_payments",
        "num_contracts",
        "num_defaults",
        F.col("_dflt_sum").cast("double").alias("total_defaulted_amount"),
        *extra,
    )


def client_totals(payments: DataFrame, extra_aggs: list[Column] | None = None) -> DataFrame:
    """Lifetime totals per non-NULL client, exact sums, no rounding.

    A single aggregation: partial sums are combined map-side, and the
    distinct-contract count is planned as a combine on (client, contract)
    first, so a client with a third of all lines is never one task's input.
    """
    contracts = F.count_distinct("contract_id").alias("num_contracts")
    known = payments.where(F.col("client_id").isNotNull())
    return _finished_totals(known.groupBy("client_id").agg(*summable_aggregates(), contracts, *(extra_aggs or [])))


def contract_totals(payments: DataFrame) -> DataFrame:
    """Exact sums per non-NULL client and contract, for :func:`sum_contracts`."""
    return payments.where(F.col("client_id").isNotNull()).groupBy("client_id", "contract_id").agg(*summable_aggregates())


def sum_contracts(contracts: DataFrame) -> DataFrame:
    """The totals of :func:`client_totals` from one row for each client and contract."""
    sums = [F.sum(c).alias(c) for c in SUMMABLE]
    return _finished_totals(contracts.groupBy("client_id").agg(*sums, F.count("contract_id").alias("num_contracts")))


def base_score(paid, mean, defaulted, defaults, month_flag, age_flag, weight) -> Column:
    """The shared score; NULL when a log argument is NULL or not positive."""
    logs = log1p_pos(paid) + log1p_pos(mean) + log1p_pos(defaulted)
    flags = defaults.cast("double") + month_flag + age_flag + weight
    return F.lit(5.0) * flags + F.lit(SCORE_OFFSET) - logs


def tier(score: Column, c1: Column, c2: Column, c3: Column, floor: Column | None = None) -> Column:
    """Right-closed tiers; the first matching tier wins.

    Without ``floor`` anything not at or below a cut (a NULL score too) is
    'Critical'. With ``floor`` a score must exceed it and a NULL score gets
    no tier.
    """
    t = (
        F.when(score <= c1, F.lit(TIERS[0]))
        .when(score <= c2, F.lit(TIERS[1]))
        .when(score <= c3, F.lit(TIERS[2]))
        .otherwise(F.lit(TIERS[3]))
    )
    if floor is None:
        return t
    return F.when(score.isNotNull() & (score > floor), t)


def _risk_inputs(payments: DataFrame, dim_cli: DataFrame, rules: DataFrame) -> DataFrame:
    months = F.collect_set(F.month("transaction_datetime")).alias("_months")
    return _with_score(client_totals(payments, extra_aggs=[months]), dim_cli, rules).select("client_id", *TOTAL_COLUMNS, "risk_score")


def _with_score(totals: DataFrame, dim_cli: DataFrame, rules: DataFrame) -> DataFrame:
    """Totals with the warehouse score; ``_months`` are the calendar months that the client paid in."""
    with_client = lookup_join(totals, dim_cli.select("client_id", "entity_type", "entity_age"), "client_id", "left")
    with_rule = lookup_join(with_client, rules, "entity_type", "left")
    month_flag = F.coalesce(F.arrays_overlap("_months", "risky_months"), F.lit(False)).cast("int")
    age_flag = F.coalesce(F.array_contains("risky_ages", F.col("entity_age")), F.lit(False)).cast("int")
    weight = F.coalesce(F.col("type_weight"), F.lit(0))
    score = base_score(
        F.col("total_amount_paid"),
        F.col("avg_amount_per_transaction"),
        F.col("total_defaulted_amount"),
        F.col("num_defaults"),
        month_flag,
        age_flag,
        weight,
    ) + F.col("total_defaulted_amount") / F.lit(1000.0)
    return with_rule.withColumn("risk_score", score)


def clients_risks(payments: DataFrame, dim_cli: DataFrame, rules: DataFrame) -> DataFrame:
    """The warehouse risk table with exact discrete cuts.

    Cuts c35, c75, c90 are the non-NULL scores at ascending rank ceil(p n);
    they form one row, broadcast to every client.
    """
    scored = reuse(_risk_inputs(payments, dim_cli, rules))
    cuts = quantile_row(scored, "risk_score", CUT_PROBS, ["_c1", "_c2", "_c3"], method="discrete")
    out = scored.crossJoin(F.broadcast(cuts.drop("n")))
    return out.select(
        "client_id",
        *TOTAL_COLUMNS,
        "risk_score",
        tier(F.col("risk_score"), F.col("_c1"), F.col("_c2"), F.col("_c3")).alias("risk_level"),
    )


def tier_history(payments: DataFrame, dim_cli: DataFrame, rules: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Runs of months in which a client's tier stayed the same.

    The tier of a month is the one of :func:`clients_risks` from the dated
    payments up to its end, with cuts of its own. Months run from ``first`` to
    ``last`` (first days of months) and start with a client's first payment.
    ``valid_to`` is NULL for the tier that a client holds in the last month.

    Payments are summed once for each client and month; totals and scores then
    run over at most one row a month for each client, however busy it is.
    """
    when = F.col("transaction_datetime")
    month = F.greatest(F.trunc(when, "month"), F.lit(first))
    monthly = payments.where(F.col("client_id").isNotNull() & when.isNotNull()).withColumn("_from", month).where(F.col("_from") <= F.lit(last))
    sums = monthly.groupBy("client_id", "_from").agg(*summable_aggregates(), F.collect_set(F.month(when)).alias("_months"))
    by_client = Window.partitionBy("client_id").orderBy("_from")
    so_far = by_client.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = {c: F.sum(c).over(so_far) for c in SUMMABLE} | {"_months": F.array_distinct(F.flatten(F.collect_list("_months").over(so_far)))}
    until = F.coalesce(F.add_months(F.lead("_from").over(by_client), -1), F.lit(last))
    totals = sums.select("client_id", "_from", until.alias("_until"), *[c.alias(name) for name, c in running.items()])
    scored = _with_score(_finished_totals(totals.withColumn("num_contracts", F.lit(None).cast("long"))), dim_cli, rules)
    each = F.explode(F.sequence("_from", "_until", F.expr("interval 1 month"))).alias("valid_from")
    months = reuse(scored.select("client_id", "risk_score", each))
    cuts = quantile_row(months, "risk_score", CUT_PROBS, ["_c1", "_c2", "_c3"], method="discrete", by=["valid_from"])
    tiers = months.join(F.broadcast(cuts), "valid_from", "left").select(
        "client_id", "valid_from", tier(F.col("risk_score"), F.col("_c1"), F.col("_c2"), F.col("_c3")).alias("risk_level"))
    order = Window.partitionBy("client_id").orderBy("valid_from")
    starts = tiers.withColumn("_before", F.lag("risk_level").over(order)).where(~F.col("risk_level").eqNullSafe(F.col("_before")))
    return starts.select("client_id", "valid_from", F.date_sub(F.lead("valid_from").over(order), 1).alias("valid_to"), "risk_level")


def clients_risks_approx(payments: DataFrame, dim_cli: DataFrame, rules: DataFrame, accuracy: int = 10000) -> DataFrame:
    """The warehouse risk table with cuts from ``percentile_approx``.

    One pass, rank error at most n / accuracy, for very many clients.
    """
    scored = reuse(_risk_inputs(payments, dim_cli, rules))
    cuts = approx_cuts(scored, "risk_score", CUT_PROBS, ["cut_35", "cut_75", "cut_90"], accuracy)
    out = scored.crossJoin(F.broadcast(cuts))
    return out.select(
        "client_id",
        *TOTAL_COLUMNS,
        "risk_score",
        "cut_35",
        "cut_75",
        "cut_90",
        tier(F.col("risk_score"), F.col("cut_35"), F.col("cut_75"), F.col("cut_90")).alias("risk_level"),
    )


def risk_profiles(
    payments: DataFrame,
    dim_cli: DataFrame,
    rules: DataFrame,
    as_of: dt.date | None = None,
) -> DataFrame:
    """The analysts' client risk profile over known clients.

    Totals are rounded half-to-even to cents before scoring; the month flag
    uses the run month; a type without a rule gives NULL flags and score.
    """
    run_month = (as_of or dt.date.today()).month
    zero = F.lit(0).cast("decimal(38,8)")
    agg = (
        payments.where(F.col("client_id").isNotNull())
        .groupBy("client_id")
        .agg(
            F.coalesce(F.sum(_paid_amount()), zero).alias("_paid_sum"),
            F.count(_paid_amount()).alias("_paid_n"),
            F.count_distinct("contract_id").alias("num_contracts"),
            F.count_if(is_default()).alias("num_defaults"),
            F.coalesce(F.sum(_default_amount()), zero).alias("_dflt_sum"),
        )
    )
    known = lookup_join(agg, dim_cli.select("client_id", "entity_type", "entity_age"), "client_id", "inner")
    with_rule = lookup_join(
        known, rules.withColumn("_has_rule", F.lit(True)), "entity_type", "left"
    )
    has_rule = F.coalesce(F.col("_has_rule"), F.lit(False))
    month_flag = F.when(has_rule, F.array_contains("risky_months", F.lit(run_month)).cast("int"))
    age_flag = F.when(has_rule, F.coalesce(F.array_contains("risky_ages", F.col("entity_age")), F.lit(False)).cast("int"))
    weight = F.when(has_rule, F.col("type_weight"))
    t = with_rule.select(
        "client_id",
        "entity_type",
        "entity_age",
        round_half_even(F.col("_paid_sum"), 2).alias("total_amount_paid"),
        mean_half_even(F.col("_paid_sum"), F.col("_paid_n"), 2).alias("avg_amount_per_transaction"),
        F.col("_paid_n").alias("num_payments"),
        "num_contracts",
        "num_defaults",
        round_half_even(F.col("_dflt_sum"), 2).alias("total_defaulted_amount"),
        month_flag.alias("in_risky_month"),
        age_flag.alias("in_risky_age"),
        weight.alias("risky_business_types"),
    )
    score = base_score(
        F.col("total_amount_paid"),
        F.col("avg_amount_per_transaction"),
        F.col("total_defaulted_amount"),
        F.col("num_defaults"),
        F.col("in_risky_month"),
        F.col("in_risky_age"),
        F.col("risky_business_types"),
    )
    scored = reuse(t.withColumn("risk_score", score).withColumn("log_risk_score", log1p_pos(F.col("risk_score"))))
    cuts = quantile_row(scored, "log_risk_score", CUT_PROBS, ["_q1", "_q2", "_q3"], method="linear")
    out = scored.crossJoin(F.broadcast(cuts.drop("n")))
    level = tier(F.col("log_risk_score"), F.col("_q1"), F.col("_q2"), F.col("_q3"), floor=F.lit(0.0))
    return out.select(*scored.columns, level.alias("risk_level"))


def fixed_edge_tiers(profiles: DataFrame, edges=(0.0, 20.0, 50.0, 100.0, 150.0)) -> DataFrame:
    """Tiers of the log score against fixed right-closed edges; beyond the
    last edge, at or below the first, or NULL gives no tier."""
    s = F.col("log_risk_score")
    e = [F.lit(float(x)) for x in edges]
    level = (
        F.when((s > e[0]) & (s <= e[1]), F.lit(TIERS[0]))
        .when((s > e[1]) & (s <= e[2]), F.lit(TIERS[1]))
        .when((s > e[2]) & (s <= e[3]), F.lit(TIERS[2]))
        .when((s > e[3]) & (s <= e[4]), F.lit(TIERS[3]))
    )
    return profiles.select("client_id", "log_risk_score", level.alias("risk_level"))
