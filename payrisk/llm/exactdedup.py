"""Exact duplicates by hash tables that compare whole texts, over partitions split until each fits."""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payrisk.llm.common import materialized, sized_join

#: Bytes of distinct texts dealt to one table; a table takes up to twice as many.
TABLE_BYTES = 64 << 20
#: What an entry takes besides its text.
ENTRY_BYTES = 500
COPIES = "text_sha256 string, text binary, keep_id long, group_size long"


class TextTable:
    """Open-addressing table of distinct texts within a bound of bytes.

    Each entry is a list: key, text, largest id, number of rows.
    """

    def __init__(self, limit: int):
        self.room, self.entries, self.slots = limit, [], [-1] * 1024

    def _slot(self, key: str, text: bytes) -> int:
        """The slot that holds the text, or the empty one where it belongs."""
        at = hash(key) % len(self.slots)
        while (held := self.slots[at]) >= 0 and not (self.entries[held][0] == key and self.entries[held][1] == text):
            at = (at + 1) % len(self.slots)
        return at

    def add(self, key: str, text: bytes, top: int | None, rows: int) -> bool:
        """Count rows of a text. False if the text is new and the table is full; from then on it takes no new ones."""
        at = self._slot(key, text)
        if (held := self.slots[at]) >= 0:
            entry = self.entries[held]
            entry[2] = max((i for i in (entry[2], top) if i is not None), default=None)
            entry[3] += rows
            return True
        if self.room <= 0:
            return False
        self.room -= len(text) + ENTRY_BYTES
        self.slots[at] = len(self.entries)
        self.entries.append([key, text, top, rows])
        if 2 * len(self.entries) > len(self.slots):
            self.slots = [-1] * (2 * len(self.slots))
            for i, (key, text, *_) in enumerate(self.entries):
                self.slots[self._slot(key, text)] = i
        return True


def _merge(limit: int, final: bool):
    """Merge a task's equal texts. Texts that didn't fit come out as they are.

    With ``final`` every row of a text is in this task, so the texts that did
    fit are done, and come out without their text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = TextTable(limit)
        names = ["text_sha256", "text", "keep_id", "group_size"]
        types = [pa.string(), pa.binary(), pa.int64(), pa.int64()]

        def batch_of(rows: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        for batch in batches:
            rows = zip(*(batch.column(n).to_pylist() for n in names))
            if left := [row for row in rows if not table.add(*row)]:
                yield batch_of(left)
        for at in range(0, len(table.entries), 1000):
            part = table.entries[at : at + 1000]
            yield batch_of([(k, None if final else t, i, n) for k, t, i, n in part])

    return run


@F.pandas_udf(T.StringType())
def text_digest(texts: pd.Series) -> pd.Series:
    """SHA-256 of a text (binary) with A-Z in lower case; null counts as empty."""
    return pd.Series([sha256((t or b"").lower()).hexdigest() for t in texts], dtype=object)


@F.pandas_udf(T.BinaryType())
def folded(texts: pd.Series) -> pd.Series:
    return pd.Series([(t or b"").lower() for t in texts], dtype=object)


def text_classes(texts: DataFrame, distinct_bytes: int, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """One row for each distinct text: ``text_sha256``, ``keep_id`` (its largest id) and ``group_size``.

    ``texts`` has the columns of ``COPIES``. Tasks first merge the copies that
    they read, so a text that fills a third of the table reaches its partition
    as one row a task. Then texts are dealt by hash to as many partitions as
    ``distinct_bytes`` ask for. What doesn't fit a partition's table is written
    out and dealt anew by another hash, until nothing is left.
    """
    rest, done, level = texts.mapInArrow(_merge(2 * table_bytes, final=False), COPIES), None, 0
    while True:
        parts = max(1, math.ceil(distinct_bytes / table_bytes), texts.sparkSession.sparkContext.defaultParallelism)
        dealt = rest.repartition(parts, F.xxhash64("text_sha256", F.lit(level)))
        merged = materialized(dealt.mapInArrow(_merge(2 * table_bytes, final=True), COPIES))
        fitted = merged.where("text is null").drop("text")
        done = fitted if done is None else done.unionByName(fitted)
        rest = merged.where("text is not null")
        distinct_bytes = rest.agg(F.sum(F.octet_length("text") + ENTRY_BYTES)).first()[0]
        if not distinct_bytes:
            return done
        level += 1


def exact_duplicates(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """Group documents whose texts are equal but for the case of A-Z.

    Returns a row for each row of ``docs``: ``doc_id``, ``keep_id`` (the
    largest id of its group), ``group_size`` in rows, ``kept`` (whether it is
    the one that stays) and ``text_sha256`` of the text in lower case. Null
    texts count as empty. Repeated rows that share the largest id all stay,
    as do rows without an id in a group where none has one. An empty table
    gives no rows.

    A first pass takes digests. A text whose digest occurs once is its own
    group; only the other texts are moved and compared.
    """
    text = F.col("text").cast("binary")
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + ENTRY_BYTES
    prints = materialized(docs.select("doc_id", text_digest(text).alias("text_sha256"), size.cast("long").alias("size")))
    repeated = materialized(
        prints.groupBy("text_sha256").agg(F.count(F.lit(1)).alias("n"), F.max("size").alias("size")).where("n > 1"))
    distinct_bytes = repeated.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    candidates = sized_join(docs.select("doc_id", "text", text_digest(text).alias("text_sha256")), repeated.select("text_sha256"), "text_sha256", "left_semi")
    rows = candidates.select("text_sha256", folded(text).alias("text"), F.col("doc_id").cast("long").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    classes = materialized(text_classes(rows, distinct_bytes, table_bytes))
    own = F.col("group_size").isNull()
    return sized_join(prints, classes, "text_sha256").select(
        "doc_id", F.when(own, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (own | F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"), "text_sha256")
