"""Default patterns: rates, counts, pivots and summaries over analysis rows.

All reports are grouped aggregations (partial aggregation before the
shuffle). Zero-filled grids join counts onto the product of the observed
values of two columns, both taken from the counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payrisk.functions import default_label, is_default, mean_half_even, money, round_half_even
from payrisk.operators.joins import lookup_join
from payrisk.operators.persist import reuse
from payrisk.operators.quantiles import quantile_row
from payrisk.plans.risk import TIERS


def analysis_base(payments: DataFrame, clients: DataFrame, as_of_year: int) -> DataFrame:
    """Analysis rows without the history columns (cheaper when a report does
    not need them): clean payments of known clients with type, year and age."""
    attrs = clients.select(
        "client_id",
        "entity_type",
        "entity_year_established",
        (F.lit(as_of_year) - F.col("entity_year_established")).cast("int").alias("entity_age"),
    )
    return lookup_join(payments, attrs, "client_id", "inner")


def _zero_filled(counts: DataFrame, a: str, b: str, value: str) -> DataFrame:
    """Counts over every pair of the observed values of ``a`` and ``b``, 0 where there is none.

    The result has a row for each pair, so the product of the two value sets is
    no larger than what is returned. The counts are computed once.
    """
    counts = reuse(counts)
    grid = counts.select(a).distinct().crossJoin(counts.select(b).distinct())
    return grid.join(counts, [a, b], "left").select(a, b, F.coalesce(value, F.lit(0)).cast("long").alias(value))


def describe(values: DataFrame, column: str) -> DataFrame:
    """n, mean, sample std (NULL for n < 2), min, quartiles (linear), max."""
    v = F.col(column).cast("double")
    base = values.where(F.col(column).isNotNull()).agg(
        F.count(v).alias("n"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
    )
    q = quantile_row(values, column, [0.25, 0.5, 0.75], ["q25", "median", "q75"]).drop("n")
    return base.crossJoin(q).select(
        "n",
        "mean",
        F.when(F.col("n") >= 2, F.col("std")).alias("std"),
        "min",
        "q25",
        "median",
        "q75",
        "max",
    )


def default_overview(rows: DataFrame) -> DataFrame:
    """Defaulted money, cases and clients, each with its share."""
    amt = F.col("payment_amt")
    d = is_default()
    agg = rows.agg(
        F.sum(F.when(d & amt.isNotNull(), money(amt))).alias("_dsum"),
        F.sum(F.when(amt.isNotNull(), money(amt))).alias("_asum"),
        F.count_if(d & amt.isNotNull()).alias("num_defaults"),
        F.count_distinct("transaction_id").alias("_tx"),
        F.count_distinct(F.when(d, F.col("client_id"))).alias("default_clients"),
        F.count_distinct("client_id").alias("_clients"),
    )
    rounded = round_half_even(F.coalesce(F.col("_dsum"), F.lit(0).cast("decimal(38,8)")), 0)
    return agg.select(
        rounded.alias("defaulted_amount"),
        F.try_divide(rounded, F.col("_asum").cast("double")).alias("defaulted_amount_share"),
        "num_defaults",
        F.try_divide(F.col("num_defaults").cast("double"), F.col("_tx").cast("double")).alias("default_share"),
        "default_clients",
        F.try_divide(F.col("default_clients").cast("double"), F.col("_clients").cast("double")).alias(
            "default_client_share"
        ),
    )


def entity_type_counts(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("entity_type").isNotNull()).groupBy("entity_type").agg(
        F.count(F.lit(1)).alias("transactions")
    )


def risk_level_counts(profiles: DataFrame) -> DataFrame:
    """Clients per profile tier; all four tiers, zero when empty."""
    agg = profiles.agg(*[F.count_if(F.col("risk_level") == t).alias(f"_{i}") for i, t in enumerate(TIERS)])
    rows = F.array(
        *[
            F.struct(F.lit(t).alias("risk_level"), F.lit(i + 1).alias("tier_order"), F.col(f"_{i}").alias("clients"))
            for i, t in enumerate(TIERS)
        ]
    )
    return agg.select(F.inline(rows))


def history_means_by_code(rows: DataFrame) -> DataFrame:
    return (
        rows.where(F.col("payment_code").isNotNull())
        .groupBy("payment_code")
        .agg(
            F.avg("total_amount_paid_before").alias("total_amount_paid_before"),
            F.avg("avg_amount_per_transaction_before").alias("avg_amount_per_transaction_before"),
            F.avg("num_payments_before").alias("num_payments_before"),
            F.avg("num_contracts_before").alias("num_contracts_before"),
            F.avg("num_defaults_before").alias("total_num_defaults"),
            F.avg("entity_age").alias("entity_age"),
        )
    )


def type_by_code_crosstab(rows: DataFrame) -> DataFrame:
    """Transactions per (type, code) over the full product of observed values."""
    both = rows.where(F.col("entity_type").isNotNull() & F.col("payment_code").isNotNull())
    counts = both.groupBy("entity_type", "payment_code").agg(F.count(F.lit(1)).alias("transactions"))
    return _zero_filled(counts, "entity_type", "payment_code", "transactions")


def clients_per_type(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("entity_type").isNotNull()).groupBy("entity_type").agg(
        F.count_distinct("client_id").alias("clients")
    )


def avg_default_by_type(rows: DataFrame) -> DataFrame:
    sel = rows.where(F.col("entity_type").isNotNull() & is_default() & F.col("payment_amt").isNotNull())
    return sel.groupBy("entity_type").agg(F.avg(money("payment_amt")).cast("double").alias("avg_defaulted_amount"))


def defaults_per_client_by_type(rows: DataFrame) -> DataFrame:
    agg = rows.where(F.col("entity_type").isNotNull()).groupBy("entity_type").agg(
        F.count_if(is_default()).alias("defaults"), F.count_distinct("client_id").alias("clients")
    )
    return agg.withColumn(
        "defaults_per_client", F.try_divide(F.col("defaults").cast("double"), F.col("clients").cast("double"))
    )


def default_rate_by(rows: DataFrame, keys: list[str]) -> DataFrame:
    sel = rows
    for k in keys:
        sel = sel.where(F.col(k).isNotNull())
    agg = sel.groupBy(*keys).agg(F.count(F.lit(1)).alias("transactions"), F.count_if(is_default()).alias("defaults"))
    return agg.withColumn("default_rate", F.col("defaults").cast("double") / F.col("transactions").cast("double"))


def distinct_names(names: list[str], taken: list[str]) -> list[str]:
    """Column names that stay apart when case is ignored: a later equal one gets a number."""
    used, out = {t.lower() for t in taken}, []
    for name in names:
        n, new = 1, name
        while new.lower() in used:
            n += 1
            new = f"{name} ({n})"
        used.add(new.lower())
        out.append(new)
    return out


def default_rate_pivot(rows: DataFrame) -> DataFrame:
    """Default rate with one row per age and one column per type.

    Types that differ only in case have columns of their own; the later ones,
    in code point order, carry a number after their name.
    """
    sel = rows.where(F.col("entity_type").isNotNull() & F.col("entity_age").isNotNull())
    types = sorted(r[0] for r in sel.select("entity_type").distinct().collect())
    return (
        sel.withColumn("_label", default_label().cast("double"))
        .groupBy("entity_age")
        .pivot("entity_type", types)
        .agg(F.avg("_label"))
        .toDF("entity_age", *distinct_names(types, ["entity_age"]))
    )


def monthly_defaults_by_type(rows: DataFrame) -> DataFrame:
    """Default counts per (type, calendar month), years pooled, zero-filled over
    the types and months that have any default."""
    d = rows.where(is_default() & F.col("entity_type").isNotNull() & F.col("transaction_datetime").isNotNull())
    d = d.withColumn("month", F.month("transaction_datetime"))
    counts = d.groupBy("entity_type", "month").agg(F.count(F.lit(1)).alias("defaults"))
    return _zero_filled(counts, "entity_type", "month", "defaults")


def top_default_ages(rate_by_age: DataFrame, k: int = 5) -> DataFrame:
    """The k ages with the highest default rate, smaller age first on ties."""
    top = rate_by_age.orderBy(F.desc("default_rate"), F.asc("entity_age")).limit(k)
    w = Window.orderBy(F.desc("default_rate"), F.asc("entity_age"))
    return top.select(F.row_number().over(w).alias("rank"), "entity_age", "transactions", "default_rate")


def median_defaulted_by_type(rows: DataFrame) -> DataFrame:
    sel = rows.where(is_default() & F.col("payment_amt").isNotNull() & F.col("entity_type").isNotNull())
    med = quantile_row(sel, "payment_amt", [0.5], ["median_defaulted_amount"], by=["entity_type"])
    return med.select("entity_type", F.col("n").alias("defaults"), "median_defaulted_amount")


def client_month_defaults(payments: DataFrame) -> DataFrame:
    """Defaults per (client, calendar month) with the month's share of the
    client's defaults; at most twelve rows per client reach the window."""
    d = payments.where(is_default() & F.col("client_id").isNotNull() & F.col("transaction_datetime").isNotNull())
    agg = (
        d.withColumn("month", F.month("transaction_datetime"))
        .groupBy("client_id", "month")
        .agg(
            F.count(F.lit(1)).alias("defaults"),
            F.coalesce(F.sum(money("payment_amt")), F.lit(0).cast("decimal(38,8)")).cast("double").alias(
                "defaulted_amount"
            ),
        )
    )
    w = Window.partitionBy("client_id")
    return agg.withColumn(
        "share_of_client_defaults", F.col("defaults").cast("double") / F.sum("defaults").over(w).cast("double")
    )


def client_history_rollup(history: DataFrame) -> DataFrame:
    """Per-transaction history rolled up to one row per client: the number of
    transactions, the summed and averaged prior paid amounts, summed prior
    payment and contract counts, and the largest prior default count."""
    return (
        history.where(F.col("client_id").isNotNull())
        .groupBy("client_id")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            round_half_even(F.sum(money("total_amount_paid_before")), 2).alias("total_amount_paid"),
            mean_half_even(F.sum(money("avg_amount_per_transaction_before")), F.count("avg_amount_per_transaction_before"), 2).alias(
                "avg_amount_per_transaction"
            ),
            F.sum("num_payments_before").alias("payment_frequency"),
            F.sum("num_contracts_before").alias("num_contracts_before"),
            F.max("num_defaults_before").alias("max_num_defaults_before"),
        )
    )


def contract_default_rates(payments: DataFrame, clients: DataFrame) -> DataFrame:
    """Repayments, defaults, default share and defaulted amount per loan
    contract, with the contract's client and business type (NULL for unknown
    clients). Defaults cluster in some contracts; this finds them. One
    aggregation keyed by contract, then a lookup of the client's type."""
    amt = F.col("payment_amt")
    per = (
        payments.where(F.col("contract_id").isNotNull())
        .groupBy("contract_id")
        .agg(
            F.min("client_id").alias("client_id"),
            F.count(F.lit(1)).alias("repayments"),
            F.count_if(is_default()).alias("defaults"),
            F.coalesce(F.sum(F.when(is_default() & amt.isNotNull(), money(amt))), F.lit(0).cast("decimal(38,8)"))
            .cast("double")
            .alias("defaulted_amount"),
        )
        .withColumn("default_rate", F.col("defaults").cast("double") / F.col("repayments").cast("double"))
    )
    return lookup_join(per, clients.select("client_id", "entity_type"), "client_id", "left").select(
        "contract_id", "client_id", "entity_type", "repayments", "defaults", "default_rate", "defaulted_amount"
    )
