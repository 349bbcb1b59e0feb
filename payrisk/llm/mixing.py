"""Mixing sources to target weights by budgets passed down a tree."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrisk.llm.common import materialized, sized_join

#: The hash order of a leaf's documents is cut into so many ranges; only one of them is sorted.
RANGES = 4096


def token_count(text: str = "text") -> Column:
    """Words of a text between white space; none for null."""
    return F.coalesce(F.size(F.filter(F.split(text, r"\s+"), lambda w: w != "")), F.lit(0)).cast("long")


def text_form(tokens: Column) -> Column:
    """The domain of a document by its form: note, article or book-length text."""
    return F.when(tokens < 150, "note").when(tokens < 2_000, "article").otherwise("book")


def _shared(nodes: DataFrame, parent: list[str]) -> DataFrame:
    """Divide each parent's ``budget`` among its nodes by ``weight``, none above its ``capacity``.

    Nodes fill up in the order of capacity to weight. What a full node can't
    take goes to its siblings; only when all are full does the parent's own
    capacity, and with it the parent's budget, fall short.
    """
    order = Window.partitionBy(*parent).orderBy(F.col("capacity") / F.col("weight"), "name")
    filled = F.coalesce(F.sum("capacity").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    rate = F.max("rate").over(Window.partitionBy(*parent))
    return (
        nodes.withColumn("rate", (F.col("budget") - filled) / left).withColumn("rate", F.greatest(rate, F.lit(0.0)))
        .withColumn("budget", F.least(F.col("capacity").cast("double"), F.col("weight") * F.col("rate"))).drop("rate")
    )


def leaf_budgets(
    leaves: DataFrame, levels: list[str], budget: float, weights: Mapping[str, Mapping[str, float]], max_epochs: float
) -> DataFrame:
    """Tokens to take from each leaf of the tree, as ``budget``, beside its ``available`` ones.

    ``leaves`` has one row for each path through ``levels``. ``weights`` gives,
    for a level, the relative weight of its values; the others weigh 1.
    """
    capacity = F.sum(F.col("available") * max_epochs).alias("capacity")
    shares = leaves.groupBy().agg(F.least(capacity, F.lit(float(budget))).alias("budget"))
    done: list[str] = []
    for level in levels:
        given = F.lit(1.0)
        for value, weight in weights.get(level, {}).items():
            if weight <= 0:
                raise ValueError("weights are positive; leave out what is not wanted")
            given = F.when(F.col(level) == value, float(weight)).otherwise(given)
        nodes = leaves.groupBy(*done, level).agg(capacity).withColumns({"weight": given, "name": F.col(level)})
        nodes = nodes.join(shares, done) if done else nodes.crossJoin(F.broadcast(shares))
        done = [*done, level]
        shares = _shared(nodes, done[:-1]).select(*done, "budget")
    return leaves.join(shares, levels)


def mix(
    docs: DataFrame, budget_share: float = 0.7, weights: Mapping[str, Mapping[str, float]] | None = None,
    max_epochs: float = 1.0, seed: int = 17, domain: Column | None = None,
) -> DataFrame:
    """Choose documents so that domains, languages and sources get their target shares of tokens.

    The budget is ``budget_share`` of all tokens. It passes down a tree of
    domain, language and source by ``weights`` (a value not named weighs 1). A
    branch holds at most ``max_epochs`` times its tokens; what it can't take
    goes to its siblings, and only what all of these can't take goes back up.
    ``domain`` is a column over ``docs``, by default the form of the text.

    Each leaf repeats its documents for whole epochs, then takes the longest
    prefix of one more epoch, in an order seeded for that epoch, that fits what
    is left. Returns a row for each document and ``epoch`` (from 0): the columns
    of ``docs``, with ``epoch`` last and replacing any column of that name.

    Null languages and sources are leaves of their own. Texts without words
    cost nothing and come with the first epoch. Repeated rows stand together in
    the order, so they are taken or left together.

    The documents themselves are never sorted or shuffled: per leaf, token sums
    of hash ranges give the range where the budget ends, and only that range's
    hashes are sorted to find where to cut.
    """
    levels = ["domain", "lang", "source"]
    named = docs.drop("epoch")
    named = named.select(
        F.struct("*").alias("doc"), token_count().alias("tokens"), (F.lit(None) if domain is None else domain).cast("string").alias("domain")
    )
    leaf = F.struct(
        F.coalesce("domain", text_form(F.col("tokens")) if domain is None else F.lit("")).alias("domain"),
        *(F.coalesce(f"doc.{c}", F.lit("")).alias(c) for c in levels[1:]),
    )
    named = named.select("doc", "tokens", leaf.alias("leaf"))
    rows = materialized(named.select("leaf", "doc.doc_id", "tokens"))
    leaves = materialized(rows.groupBy("leaf").agg(F.sum("tokens").alias("available")).select("leaf.*", "available"))
    total = leaves.agg(F.coalesce(F.sum("available"), F.lit(0))).first()[0]
    budgets = leaf_budgets(leaves, levels, total * budget_share, weights or {}, max_epochs)
    whole = F.when(F.col("available") > 0, F.floor(F.col("budget") / F.col("available") + 1e-9)).otherwise(0).cast("int")
    plan = materialized(
        budgets.select(F.struct(*levels).alias("leaf"), whole.alias("whole"), (F.col("budget") - whole * F.col("available")).alias("rest"))
    )
    place = F.xxhash64("doc_id", F.col("whole") + seed)
    ordered = sized_join(rows.where("tokens > 0"), plan, "leaf", "inner").select("leaf", "tokens", "rest", place.alias("place"))
    ranges = ordered.withColumn("range", F.shiftright("place", 52)).groupBy("leaf", "range").agg(
        F.sum("tokens").alias("tokens"), F.first("rest").alias("rest"))
    upto = F.sum("tokens").over(Window.partitionBy("leaf").orderBy("range"))
    ends = materialized(
        ranges.withColumn("upto", upto).where("upto > rest").groupBy("leaf")
        .agg(F.min_by(F.struct("range", (F.col("rest") - F.col("upto") + F.col("tokens")).alias("room")), "range").alias("end"))
    )
    inside = (
        sized_join(ordered, ends, "leaf", "inner").where(F.shiftright("place", 52) == F.col("end.range"))
        .groupBy("leaf", "place").agg(F.sum("tokens").alias("tokens"), F.first("end.room").alias("room"))
        .withColumn("upto", F.sum("tokens").over(Window.partitionBy("leaf").orderBy("place")))
    )
    first_out = inside.where("upto > room").groupBy("leaf").agg(F.min("place").alias("cut"))
    cuts = materialized(plan.select("leaf", "whole").join(first_out, "leaf", "left"))
    taken = F.col("cut").isNull() | (F.xxhash64("doc.doc_id", F.col("whole") + seed) < F.col("cut"))
    epochs = F.when(F.col("tokens") == 0, 1).otherwise(F.col("whole") + taken.cast("int"))
    return (
        sized_join(named, cuts, "leaf", "inner").withColumn("epochs", epochs).where("epochs > 0")
        .select("doc.*", F.explode(F.sequence(F.lit(0), F.col("epochs") - 1)).alias("epoch"))
    )
