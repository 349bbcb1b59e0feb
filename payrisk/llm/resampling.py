"""Choosing documents that read like a target collection, by the weight of their n-grams."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import islice
from zlib import crc32

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrisk.llm.common import materialized, sized_join

#: A-Z in lower case; everything else in ASCII but digits and letters separates words.
FOLDED = bytes(ord(chr(c).lower()) if c < 128 and chr(c).isalnum() else c if c > 127 else 32 for c in range(256))
#: A word and the two after it, as far as there are any. Matches overlap, so every word starts one.
NGRAMS = regex.compile(rb" ([^ ]+)( [^ ]+|)( [^ ]+|)(?![^ ])")
#: Matches of a long text are counted so many at a time.
PIECE = 1 << 18
BUCKETS = 10_000


def _buckets(text: bytes | None, buckets: int, piece_size: int = PIECE) -> Iterator[tuple[int, np.ndarray]]:
    """Number of words, and buckets of all runs of one to three words, for each piece of a text.

    A run's checksum goes on from that of the run one word shorter.
    """
    words = b" ".join((text or b"").translate(FOLDED).split())
    matches = NGRAMS.finditer(b" " + words, overlapped=True)
    while piece := [m.groups() for m in islice(matches, piece_size)]:
        sums = []
        for first, second, third in piece:
            sums.append(run := crc32(first))
            if second:
                sums.append(run := crc32(second, run))
                if third:
                    sums.append(crc32(third, run))
        yield len(piece), np.array(sums, np.uint32) % buckets


def feature_counts(docs: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Features of all texts by bucket. Each task sends one row a bucket."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch["text"]:
                for _, found in _buckets(text, buckets):
                    total += np.bincount(found, minlength=buckets)
        yield pd.DataFrame({"bucket": np.flatnonzero(total), "n": total[total > 0]})

    parts = docs.select(F.col("text").cast("binary").alias("text")).mapInPandas(count, "bucket int, n long")
    found = np.zeros(buckets, np.int64)
    for row in parts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        found[row["bucket"]] = row["n"]
    return found


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a feature of each bucket adds to a document's weight, in thousandths of a nat: its log ratio of target to source."""
    up, down = float(source.sum() + len(source)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1) * up / ((s + 1) * down))) for s, t in zip(source.tolist(), target.tolist())], np.int64)


def weigh(gains: np.ndarray):
    """A column function from text (binary) to a struct: ``words``, ``n_features`` and ``weight``."""

    @F.pandas_udf("words long, n_features long, weight long")
    def of(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            row = [0, 0, 0]
            for words, found in _buckets(text, len(gains)):
                row = [row[0] + words, row[1] + len(found), row[2] + int(gains[found].sum())]
            rows.append(row)
        return pd.DataFrame(rows, columns=["words", "n_features", "weight"])

    return of


def _noise(seed: int) -> Column:
    """Gumbel noise from a hash of the id, in thousandths: adding it to log weights and taking the highest draws without replacement."""
    start = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8)
    share = (F.conv(start, 16, 10).cast("long") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(share)))


def _places(rows: DataFrame, order: list[Column]) -> DataFrame:
    """Add ``place``, 1 for the first row in ``order``, from ranges of rows that are sorted side by side."""
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = materialized(sorted_rows.withColumn("at", F.monotonically_increasing_id()))
    part = F.shiftright("at", 33).alias("part")
    sizes = placed.groupBy(part).count()
    before = F.sum("count").over(Window.orderBy("part")) - F.col("count")
    starts = materialized(sizes.select("part", before.alias("before")))
    place = F.col("before") + F.col("at").bitwiseAND((1 << 33) - 1) + 1
    return sized_join(placed.withColumn("part", part), starts, "part").withColumn("place", place).drop("at", "part", "before")


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42, buckets: int = BUCKETS) -> DataFrame:
    """Draw ``percent`` of the documents so that their n-grams are distributed like those of ``target``.

    Features are all runs of one to three words, hashed to ``buckets``. A
    document weighs the more, the more of its features are commoner in
    ``target`` than in ``docs``; the draw is without replacement and follows
    these weights. Documents of fewer than ``min_words`` words are never drawn
    and don't count towards the share.

    Returns a row for each row of ``docs``: ``doc_id``, ``n_features``,
    ``weight``, ``score`` (the weight with the draw's noise), ``rank`` (1 for
    the highest score drawn; null if not drawn) and ``words``. Equal scores go
    by the smaller id. Null and empty texts have no features and weigh 0.
    Repeated rows get equal scores and ranks of their own; rows without an id
    share the noise of an empty one. Without target texts, common features
    weigh less. An empty table gives no rows.

    All texts are read twice, for the counts and for the weights; only ids and
    scores are sorted.
    """
    gains = bucket_gains(feature_counts(docs, buckets), feature_counts(target, buckets))
    weighed = docs.select("doc_id", weigh(gains)(F.col("text").cast("binary")).alias("w")).select("doc_id", "w.*")
    scored = materialized(weighed.withColumn("score", F.col("weight") + _noise(seed)))
    long_enough = F.col("words") >= min_words
    drawn = scored.where(long_enough).count() * percent // 100
    placed = _places(scored, [F.when(long_enough, 0).otherwise(1), F.desc("score"), F.col("doc_id")])
    return placed.select("doc_id", "n_features", "weight", "score", F.when(F.col("place") <= drawn, F.col("place")).alias("rank"), "words")
