"""Where defaults concentrate, found in the data: new scoring rules and hotspots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrisk.functions import is_default

#: Fewer clients than this say nothing about a group.
LEAST_CLIENTS = 30
ATTRIBUTES = ["entity_type", "entity_age", "month", "defaulted_before"]


def _exact(count: str | Column) -> Column:
    return (F.col(count) if isinstance(count, str) else count).cast("decimal(38,0)")


def refit_rules(rows: DataFrame, rules: DataFrame, least_clients: int = LEAST_CLIENTS) -> DataFrame:
    """Scoring rules with the months and ages in which each type defaults unusually often.

    A month or age is risky if the share of defaults of its rows is more than
    1.25 times that of all the type's rows, compared in whole numbers, and at
    least ``least_clients`` clients have rows in it. Types and weights come
    from ``rules``, a short table; its months and ages don't matter.
    """
    types = F.broadcast(rules.select("entity_type", "type_weight"))
    one = lambda kind, value: F.struct(F.lit(kind).alias("kind"), value.cast("int").alias("value"))
    kinds = F.array(one("all", F.lit(0)), one("month", F.month("transaction_datetime")), one("age", F.col("entity_age")))
    # one row for each client of a group first, so that clients needn't be gathered to count them
    clients = (
        rows.join(types, "entity_type", "left_semi").select("entity_type", "client_id", is_default().alias("_missed"), F.inline(kinds))
        .where("value is not null").groupBy("entity_type", "kind", "value", "client_id")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if("_missed").alias("defaults"))
    )
    groups = clients.groupBy("entity_type", "kind", "value").agg(
        F.sum("rows").alias("rows"), F.sum("defaults").alias("defaults"), F.count("client_id").alias("clients"))
    whole = groups.where("kind = 'all'").select("entity_type", F.col("rows").alias("all_rows"), F.col("defaults").alias("all_defaults"))
    often = _exact("defaults") * _exact("all_rows") * 4 > _exact("all_defaults") * _exact("rows") * 5
    risky = groups.join(F.broadcast(whole), "entity_type").where(often & (F.col("clients") >= least_clients))
    values = lambda kind: F.sort_array(F.collect_set(F.when(F.col("kind") == kind, F.col("value"))))
    found = risky.groupBy("entity_type").agg(values("month").alias("risky_months"), values("age").alias("risky_ages"))
    none = F.array().cast("array<int>")
    return types.join(F.broadcast(found), "entity_type", "left").select(
        "entity_type", F.coalesce("risky_months", none).alias("risky_months"), F.coalesce("risky_ages", none).alias("risky_ages"), "type_weight")


def default_hotspots(rows: DataFrame, top: int = 20, least_clients: int = LEAST_CLIENTS) -> DataFrame:
    """The ``top`` groups of transactions with the highest default rates.

    A group fixes one to four of business type, age, calendar month and whether
    the client defaulted before; a free attribute is NULL. Rows are first
    summed per client and attributes, so the groups are formed from few rows.
    """
    named = rows.withColumns({"month": F.month("transaction_datetime"), "defaulted_before": (F.col("num_defaults_before") > 0).cast("int")})
    summed = named.groupBy(*ATTRIBUTES, "client_id").agg(F.count(F.lit(1)).alias("_rows"), F.count_if(is_default()).alias("_missed"))
    groups = summed.cube(*ATTRIBUTES).agg(
        F.sum("_rows").alias("transactions"), F.count_distinct("client_id").alias("clients"), F.sum("_missed").alias("defaults"),
        *[F.grouping(c).alias(f"_free_{c}") for c in ATTRIBUTES])
    fixed = [F.col(f"_free_{c}") == 0 for c in ATTRIBUTES]
    known = F.lit(False)
    for f in fixed:
        known = known | f
    for c, f in zip(ATTRIBUTES, fixed):
        known = known & (~f | F.col(c).isNotNull())
    rate = (F.col("defaults") / F.col("transactions")).alias("default_rate")
    order = [F.desc("default_rate"), F.desc("transactions"), *[F.asc_nulls_first(c) for c in ATTRIBUTES]]
    best = groups.where(known & (F.col("clients") >= least_clients)).select(*ATTRIBUTES, "transactions", "clients", "defaults", rate).orderBy(*order).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "*")
