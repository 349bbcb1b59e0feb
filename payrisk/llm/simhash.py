"""SimHash near-duplicates: fingerprints a few bits apart."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.llm.common import materialized, sized_join
from payrisk.llm.components import connected_components

#: Bits of a segment. Its bit count is one coordinate of the embedding.
SEGMENT_BITS = 2
#: Fingerprints compared in one block; fuller grid cells are cut into blocks.
BLOCK = 4096
#: Shingles whose bits are counted at once, which bounds memory for long texts.
CHUNK = 65536


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of the word shingles of a text, as a signed 64-bit number.

    Words are runs of characters other than ASCII white space, with A-Z in
    lower case. A text shorter than a shingle is one shingle; a null text or
    one without words has fingerprint 0. A bit is set if it is set in over
    half of the shingles' hashes.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    size = min(shingle, len(words))
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - size + 1].tolist()
    hashed = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (hashed(line[i:j], 42) for i, j in zip(starts, ends[size - 1 :].tolist())), np.uint64, len(starts)
    )
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), CHUNK):
        bits = np.unpackbits(hashes[at : at + CHUNK].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``fp``, the fingerprint of each whole text."""

    @F.pandas_udf("long")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([fingerprint(t, shingle) for t in batch], dtype="int64")

    return docs.select("doc_id", of("text").alias("fp"))


def _cells(bits: int):
    """Grid cells of each fingerprint: the bit counts of its segments, band by band.

    Two fingerprints at most ``bits`` apart have segment counts at a Manhattan
    distance of at most ``bits``, so of ``bits + 1`` bands of segments one has
    equal counts. They share that band's cell.
    """
    value = F.col("fp")
    starts = range(0, 64, SEGMENT_BITS)
    mask = (1 << SEGMENT_BITS) - 1
    counts = [F.bit_count(F.shiftrightunsigned(value, s).bitwiseAND(F.lit(mask))) for s in starts]
    bands = np.array_split(np.arange(len(counts)), bits + 1)
    keys = [F.xxhash64(F.lit(n), *[counts[i] for i in band]) for n, band in enumerate(bands)]
    return F.explode(F.array(*keys)).alias("cell")


def _links_of(left: np.ndarray, right: np.ndarray, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of two blocks that are at most ``bits`` apart.

    The difference of two fingerprints' whole bit counts bounds their Manhattan
    distance from below, so each one meets only a range of the other block,
    sorted by bit count. The exact distance decides.
    """
    right = right[np.argsort(np.bitwise_count(right.view(np.uint64)), kind="stable")]
    ones, ones_left = (np.bitwise_count(x.view(np.uint64)).astype(np.int16) for x in (right, left))
    low, high = np.searchsorted(ones, ones_left - bits, "left"), np.searchsorted(ones, ones_left + bits, "right")
    for value, i, j in zip(left, low.tolist(), high.tolist()):
        near = right[i:j]
        near = near[np.bitwise_count((near ^ value).view(np.uint64)) <= bits]
        near = near[near != value]
        if len(near):
            yield np.full(len(near), value), near


def near_links(fps: DataFrame, bits: int = 2) -> DataFrame:
    """Links (``a``, ``b``) that join all distinct fingerprints up to ``bits`` bits apart.

    ``fps`` has the column ``fp``, once for each value. Each fingerprint goes
    to one grid cell for each band; a cell with more than ``BLOCK`` of them is
    cut into blocks, and pairs of blocks are compared in separate groups, so
    no cell is too large for a task and none is skipped.
    """
    cells = fps.select("fp", _cells(bits))
    full = materialized(
        cells.groupBy("cell").count().where(F.col("count") > BLOCK)
        .select("cell", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    )
    blocks = F.coalesce("blocks", F.lit(1))
    own = F.pmod(F.xxhash64("fp"), blocks).cast("int")
    placed = (
        sized_join(cells, full, "cell")
        .select("cell", "fp", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
        .withColumns({"x": F.least("own", "other"), "y": F.greatest("own", "other")})
        .groupBy("cell", "x", "y")
        .agg(F.collect_list(F.when(F.col("own") == F.col("x"), F.col("fp"))).alias("left"),
             F.collect_list(F.when(F.col("own") != F.col("x"), F.col("fp"))).alias("right"))
        .where(F.size("left") + F.size("right") > 1)
        .select((F.col("x") == F.col("y")).alias("same"), "left", "right")
    )

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for same, left, right in zip(batch["same"], batch["left"], batch["right"]):
                left = np.asarray(left, np.int64)
                found += _links_of(left, left if same else np.asarray(right, np.int64), bits)
            if found:
                a, b = (np.concatenate(x) for x in zip(*found))
                yield pd.DataFrame({"a": a, "b": b})

    return placed.mapInPandas(compare, "a long, b long")


def simhash_groups(docs: DataFrame, shingle: int = 3, bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked by at most ``bits`` differing bits.

    Returns one row for each row of ``docs``: ``doc_id``, ``fingerprint`` (16
    lower-case hex digits) and ``component_id``, the smallest ``doc_id`` that
    can be reached over links, the document's own included. Null and wordless
    texts share fingerprint 0. Equal fingerprints are compared once, however
    many documents share them. Other columns of ``docs`` are ignored; an empty
    table gives no rows.
    """
    prints = materialized(fingerprints(docs, shingle))
    distinct = materialized(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    groups = connected_components(near_links(distinct.select("fp"), bits)).withColumnRenamed("node", "fp")
    linked = distinct.join(groups, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    of_print = linked.join(smallest, "component").select("fp", "component_id")
    return prints.join(of_print, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )
