"""Balanced shards from a k-d tree over document metadata."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrisk.llm.common import materialized, sized_join

#: A median is searched in so many bits of the key at a time.
STEP = 12
KEY_BITS = 62
#: A cut may be off by this share of a shard.
TOLERANCE = 0.002
#: Rows numbered in one sorted run of a shard.
RUN = 50_000


def text_bytes(text: str = "text") -> Column:
    """Bytes of a text in UTF-8 plus one for its end; 1 for null."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def _metadata() -> dict[str, Column]:
    """Dimensions of the tree: crawl order, text length, source and language."""
    return {
        "doc_id": F.col("doc_id").cast("double"), "length": F.log1p(text_bytes()),
        "source": F.crc32("source").cast("double"), "lang": F.crc32("lang").cast("double"),
    }


def _medians(cells: DataFrame, nodes: dict[int, dict]) -> None:
    """Set each node's ``cut``: the key of its dimension below which its left part of the weight lies.

    All nodes are searched together. A pass sums the weights of ``2 ** STEP``
    key ranges a node, and the range that holds the cut is searched next, so
    rows are neither sorted nor moved.
    """
    spark = cells.sparkSession
    for n in nodes.values():
        n.update(cut=0, below=0, done=False)
    for shift in range(KEY_BITS - STEP, -STEP, -STEP):
        shift = max(shift, 0)
        asked = [(i, n["dim"], n["cut"], float(n["goal"] - n["below"])) for i, n in nodes.items() if not n["done"]]
        if not asked:
            break
        wanted = spark.createDataFrame(asked, "node int, dim int, low long, goal double")
        key = F.element_at("keys", F.col("dim"))
        top = 1 << min(shift + STEP, KEY_BITS)
        bins = (
            cells.join(F.broadcast(wanted), "node").where((key >= F.col("low")) & (key - F.col("low") < top))
            .groupBy("node", "goal", F.shiftright(key - F.col("low"), shift).alias("bin")).agg(F.sum("weight").alias("weight"))
        )
        upto = F.sum("weight").over(Window.partitionBy("node").orderBy("bin"))
        found = (
            bins.withColumn("upto", upto).where("upto >= goal").groupBy("node")
            .agg(F.min_by(F.struct("bin", "weight", "upto"), "bin").alias("at")).collect()
        )
        for row in found:
            n, at = nodes[row["node"]], row["at"]
            before = at["upto"] - at["weight"]
            step = at["bin"] << shift
            if at["weight"] <= TOLERANCE * n["total"] / n["shards"] or shift == 0:
                over = n["below"] + at["upto"] - n["goal"] < n["goal"] - n["below"] - before
                n.update(cut=n["cut"] + step + (over << shift), below=n["below"] + (at["upto"] if over else before), done=True)
            else:
                n.update(cut=n["cut"] + step, below=n["below"] + before)


def shard_groups(docs: DataFrame, shards: int | None = None, target_bytes: int = 1 << 30) -> DataFrame:
    """Shard of each distinct text, as ``text_key`` (see :func:`text_key`) and ``shard``.

    Nodes of the tree split at the weighted median of their widest dimension,
    in proportion to the shards that each side gets, until every leaf is one
    shard. A text whose copies alone fill a shard is a leaf from the start.
    Nodes are few (one a shard); documents are never gathered.
    """
    dims = _metadata()
    rows = docs.select(text_key().alias("text_key"), text_bytes().alias("size"), *(c.alias(f"d{i}") for i, c in enumerate(dims.values())))
    groups = materialized(
        rows.groupBy("text_key").agg(F.sum("size").alias("weight"), *(F.min(f"d{i}").alias(f"d{i}") for i in range(len(dims))))
    )
    ends = groups.agg(F.sum("weight"), *(f(f"d{i}") for i in range(len(dims)) for f in (F.min, F.max))).first()
    total = ends[0] or 0
    left = shards or max(1, math.ceil(total / target_bytes))
    large: list[int] = []
    while left > 1:
        rest = groups.where(~F.col("text_key").isin(large)) if large else groups
        more = [(r["text_key"], r["weight"]) for r in rest.where(F.col("weight") * left >= total).orderBy(F.desc("weight"), "text_key").limit(left - 1).collect()]
        if not more:
            break
        large += [k for k, _ in more]
        left, total = left - len(more), total - sum(w for _, w in more)
    spark, alone = docs.sparkSession, len(large)
    own = spark.createDataFrame([(k, i) for i, k in enumerate(large)], "text_key long, shard int")
    half = KEY_BITS // 2

    def key(i: int) -> Column:
        low, high = ends[1 + 2 * i] or 0.0, ends[2 + 2 * i] or 0.0
        scaled = F.coalesce((F.col(f"d{i}") - low) / max(high - low, 1e-9), F.lit(0.0)) * ((1 << half) - 1)
        return F.shiftleft(F.least(scaled, F.lit(float((1 << half) - 1))).cast("long"), half) + F.col("text_key").bitwiseAND(F.lit((1 << half) - 1))

    cells = groups.join(F.broadcast(own.select("text_key")), "text_key", "left_anti").select(
        "text_key", "weight", F.array(*(key(i) for i in range(len(dims)))).alias("keys"), F.lit(alone).alias("node"))
    # a node is named after its first shard
    nodes = {alone: {"shards": left, "total": total}}
    while any(n["shards"] > 1 for n in nodes.values()):
        cells = materialized(cells)
        split = {i: n for i, n in nodes.items() if n["shards"] > 1}
        wide = cells.groupBy("node").agg(*(
            (F.max(F.element_at("keys", d + 1)) - F.min(F.element_at("keys", d + 1))).alias(f"w{d}") for d in range(len(dims))))
        widths = {r["node"]: list(r)[1:] for r in wide.collect()}
        for i, n in split.items():
            w = widths.get(i, [0])
            n.update(dim=w.index(max(w)) + 1, goal=n["total"] * (n["shards"] // 2) / n["shards"])
        _medians(cells, split)
        cuts = spark.createDataFrame([(i, n["dim"], n["cut"], i + n["shards"] // 2) for i, n in split.items()], "node int, dim int, cut long, right int")
        side = F.when(F.element_at("keys", F.col("dim")) >= F.col("cut"), F.col("right")).otherwise(F.col("node")).cast("int")
        cells = cells.join(F.broadcast(cuts), "node", "left").select("text_key", "weight", "keys", side.alias("node"))
        for i, n in split.items():
            few = n["shards"] // 2
            nodes[i] = {"shards": few, "total": n["below"]}
            nodes[i + few] = {"shards": n["shards"] - few, "total": n["total"] - n["below"]}
    return materialized(cells.select("text_key", F.col("node").alias("shard")).unionByName(own))


def text_key() -> Column:
    """64-bit key of a text; null texts share one."""
    return F.xxhash64("text")


def number_rows(rows: DataFrame, shards: int) -> DataFrame:
    """Add ``slot``, gapless from 0 within each ``shard``, without gathering a shard in one task."""
    runs = max(1, math.ceil(rows.count() / shards / RUN))
    rows = rows.withColumn("run", F.pmod(F.xxhash64("doc_id", "text_key"), F.lit(runs)))
    counts = rows.groupBy("shard", "run").count()
    starts = materialized(counts.select("shard", "run", (F.sum("count").over(Window.partitionBy("shard").orderBy("run")) - F.col("count")).alias("start")))
    place = F.row_number().over(Window.partitionBy("shard", "run").orderBy("doc_id", "text_key"))
    return sized_join(rows.withColumn("place", place), starts, ["shard", "run"]).withColumn(
        "slot", F.col("start") + F.col("place") - 1).drop("run", "place", "start")


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Shard and slot of every row of ``docs``, with shards of near-equal bytes.

    Returns ``doc_id``, ``size`` (UTF-8 bytes plus one), ``text_crc32``, ``law``
    (always ``bytes``), ``shard``, ``slot`` and ``grown_shard`` (always null:
    a tree is built anew for another number of shards). Equal texts, null ones
    too, stay in one shard; a text whose copies are heavier than a shard's share
    gets a shard of its own, and the others share the rest. An empty table gives
    no rows. Null metadata counts as the least value of its dimension.
    """
    groups = shard_groups(docs, shards)
    rows = docs.select("doc_id", text_bytes().alias("size"), F.crc32("text").alias("text_crc32"), text_key().alias("text_key"))
    placed = materialized(sized_join(rows, groups, "text_key", "inner"))
    return number_rows(placed, shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))
