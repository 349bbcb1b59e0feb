"""URL filters whose entries are valid for a time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrisk.llm.common import materialized, sized_join

ADDRESS = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#:]*)(?::[0-9]*)?([^?#]*)"


def validity(entries: DataFrame) -> DataFrame:
    """Turn dated list entries into validity intervals.

    ``entries`` has ``list``, ``key`` (a host or a host with a path), ``action``
    (``block``, ``allow`` or ``remove``) and ``at``. An entry holds from ``at``
    until the next one for the same list and key. Of entries of one moment the
    strictest counts: ``block`` before ``allow`` before ``remove``. Rows with a
    null key or time are void.
    """
    strict = F.array_position(F.array(F.lit("remove"), F.lit("allow"), F.lit("block")), F.col("action"))
    one = (
        entries.where("key is not null and at is not null").withColumn("key", F.lower(F.regexp_replace("key", "/+$", "")))
        .groupBy("list", "key", "at").agg(F.max_by("action", strict).alias("action"))
    )
    after = F.lead("at").over(Window.partitionBy("list", "key").orderBy("at"))
    return one.withColumn("until", after).where("action <> 'remove'").select("list", "key", "action", F.col("at").alias("since"), "until")


def url_keys(url: str) -> Column:
    """All keys that cover a URL: its host and each domain above it, and its host with each leading part of the path."""
    host = F.lower(F.regexp_extract(url, ADDRESS, 1))
    path = F.lower(F.regexp_replace(F.regexp_extract(url, ADDRESS, 2), "/+$", ""))
    labels, parts = F.split(host, r"\."), F.split(path, "/")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.array_join(F.slice(labels, n, F.size(labels)), "."))
    folders = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.concat(host, F.array_join(F.slice(parts, F.lit(1), n), "/")))
    return F.array_distinct(F.concat(domains, folders))


def filter_urls(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Judge every capture by the list entries that were active when it was fetched.

    ``captures`` has ``page_id``, ``url`` and ``fetched_at``. Every row comes
    back with ``blocked``, and with the ``list`` and ``key`` of the entry that
    decided (null if none covers it). The longest key decides, so ``allow``
    entries make exceptions to wider blocks; at equal length ``block`` wins.
    Letter case, port, query and fragment of a URL don't count. A null URL or
    time matches nothing and isn't blocked.
    """
    active = materialized(validity(entries))
    asked = captures.where("url is not null and fetched_at is not null").select("url", "fetched_at").distinct()
    on_list = sized_join(asked.select("url", "fetched_at", F.explode(url_keys("url")).alias("key")), active, "key", "inner")
    ruled = on_list.where("fetched_at >= since and (until is null or fetched_at < until)").groupBy("url", "fetched_at").agg(
        F.max(F.struct(F.length("key"), F.col("action") == "block", "list", "key", "action")).alias("entry"))
    return captures.select("page_id", "url", "fetched_at").join(ruled, ["url", "fetched_at"], "left").select(
        "page_id", "url", "fetched_at", F.coalesce(F.col("entry.action") == "block", F.lit(False)).alias("blocked"), "entry.list", "entry.key")
