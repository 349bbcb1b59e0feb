"""Embedding near-duplicates by hashing to the nearest of random directions."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.llm.common import materialized, sized_join
from payrisk.llm.components import connected_components

#: Vectors compared in one block; fuller buckets are cut into blocks.
BLOCK = 1024
#: Unrelated vectors that may share a bucket, on average.
CROWD = 1024
#: Most directions that one hash chooses from, and so the slots (twice as many) it tells apart.
DIRECTIONS = 512
#: Bits of the sketch that stands for a vector until a near one is found.
SKETCH = 128


def collision(cosine: float, directions: int, pairs: int = 10_000) -> float:
    """Chance that two vectors are nearest to the same of ``directions`` random lines, on the same side.

    Their lengths along random lines are normal numbers correlated by the
    cosine, so the chance is the same in any dimension. It is counted over drawn
    pairs, less three standard errors.
    """
    rng = np.random.default_rng(directions)
    a = rng.standard_normal((pairs, directions))
    b = cosine * a + math.sqrt(max(1 - cosine * cosine, 0)) * rng.standard_normal((pairs, directions))
    share = float((_nearest(a) == _nearest(b)).mean())
    return min(max(share - 3 * math.sqrt(share * (1 - share) / pairs), 1e-3), 1 - 1e-9)


def table_plan(vectors: int, threshold: float, miss: float) -> tuple[int, int, int]:
    """Directions of each hash, hashes per table, and tables.

    More vectors get more slots, so buckets of unrelated vectors keep their
    size; tables are added until a pair right at the threshold is missed in all
    of them with a chance of at most ``miss``. Closer pairs are missed far more
    rarely.
    """
    slots = max(2, vectors / CROWD)
    hashes = math.ceil(math.log(slots) / math.log(2 * DIRECTIONS))
    directions = math.ceil(slots ** (1 / hashes) / 2)
    hit = collision(threshold, directions) ** hashes
    return directions, hashes, max(1, math.ceil(math.log(miss) / math.log1p(-hit)))


def _nearest(along: np.ndarray) -> np.ndarray:
    """Slot of the line along which each vector is longest, from its lengths on the last axis."""
    at = np.abs(along).argmax(axis=-1)
    return 2 * at + (np.take_along_axis(along, at[..., None], -1)[..., 0] > 0)


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Rows of length 1 in double precision; scaled first, so no square over- or underflows."""
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _roots(linked: np.ndarray) -> np.ndarray:
    """Smallest row that each row of a symmetric link matrix can reach."""
    root = np.arange(len(linked))
    a, b = np.nonzero(linked)
    while True:
        new = root.copy()
        np.minimum.at(new, a, root[b])
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _bucket_rows(vectors: DataFrame, plan: tuple[int, int, int], seed: int, sketched: bool) -> DataFrame:
    """Each vector once for each hash table, with its bucket there.

    ``sketched`` rows carry a short sketch for the vector. The others carry the
    vector and its slots in all tables, and only for the tables in ``turns``.
    """
    directions, hashes, tables = plan
    carried = ["node"] if sketched else ["node", "copies", "vector"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        drawn: dict[int, tuple] = {}
        for batch in batches:
            rows = batch.to_pandas()
            for (dim,), part in rows.groupby([rows["vector"].map(len)]):
                if dim not in drawn:
                    rng = np.random.default_rng([seed, dim])
                    drawn[dim] = rng.standard_normal((dim, tables * hashes * directions)), rng.standard_normal((dim, SKETCH))
                lines, planes = drawn[dim]
                for at in range(0, len(part), 512):
                    some = part.iloc[at : at + 512]
                    unit = _unit(np.stack(some["vector"].to_numpy()))
                    slots = _nearest((unit @ lines).reshape(len(some), tables, hashes, directions))
                    keys = (slots * (2 * DIRECTIONS) ** np.arange(hashes)).sum(axis=2)
                    if sketched:
                        row, turn = np.divmod(np.arange(len(some) * tables), tables)
                        more = {"sketch": [x.tobytes() for x in np.packbits(unit @ planes > 0, axis=1)]}
                    else:
                        row = np.arange(len(some)).repeat(some["turns"].map(len))
                        turn = np.concatenate(some["turns"].to_numpy())
                        more = {"keys": [k.tobytes() for k in keys]}
                    own = some[carried].assign(**more).iloc[row]
                    own = own.assign(turn=turn.astype(np.int32), bucket=keys[row, turn] ^ some["part"].to_numpy()[row])
                    yield pa.RecordBatch.from_pandas(own[schema.names], schema=schema, preserve_index=False)

    item = pa.float32() if dict(vectors.dtypes)["vector"] == "array<float>" else pa.float64()
    kind = "float" if item == pa.float32() else "double"
    fields, names = [("turn", pa.int32()), ("bucket", pa.int64()), ("node", pa.int64())], "turn int, bucket long, node long"
    if sketched:
        fields, names = [*fields, ("sketch", pa.binary())], f"{names}, sketch binary"
    else:
        fields += [("copies", pa.int64()), ("keys", pa.binary()), ("vector", pa.list_(item))]
        names += f", copies long, keys binary, vector array<{kind}>"
    schema = pa.schema(fields)
    return vectors.mapInArrow(place, names)


def _meetings(placed: DataFrame) -> DataFrame:
    """The rows of each bucket, or of each pair of its blocks if it has over ``BLOCK`` rows."""
    full = materialized(
        placed.groupBy("turn", "bucket").count().where(F.col("count") > BLOCK)
        .select("turn", "bucket", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    )
    carried = [c for c in placed.columns if c not in ("turn", "bucket")]
    blocks = F.coalesce("blocks", F.lit(1))
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    return (
        sized_join(placed, full, ["turn", "bucket"])
        .withColumns({"own": own, "other": F.explode(F.sequence(F.lit(0), blocks - 1))})
        .withColumns({"x": F.least("own", "other"), "y": F.greatest("own", "other")})
        .groupBy("turn", "bucket", "x", "y")
        .agg(F.collect_list(F.struct(*carried, (F.col("own") == F.col("x")).alias("first"))).alias("rows"))
        .where(F.size("rows") > 1)
        .select("turn", (F.col("x") == F.col("y")).alias("same"), "rows")
    )


def _may_link(threshold: float):
    """Vectors whose sketch is near another one's in the same block.

    Vectors at the threshold differ in a known share of the bits; five standard
    deviations more are let through.
    """
    share = math.acos(min(threshold, 1)) / math.pi
    differ = SKETCH * share + 5 * math.sqrt(SKETCH * share * (1 - share)) + 1

    def may_link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for turn, rows in zip(batch["turn"], batch["rows"]):
                bits = np.frombuffer(b"".join(r["sketch"] for r in rows), np.uint8).reshape(len(rows), -1)
                signs = np.unpackbits(bits, axis=1).astype(np.float32) * 2 - 1
                near = signs @ signs.T >= SKETCH - 2 * differ
                np.fill_diagonal(near, False)
                seen = np.flatnonzero(near.any(axis=1))
                yield pd.DataFrame({"node": np.array([r["node"] for r in rows])[seen], "turn": np.full(len(seen), turn)})

    return may_link


def _compare(threshold: float):
    """Links inside each block, as counts and a spanning star for each vector."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for turn, same, rows in zip(batch["turn"], batch["same"], batch["rows"]):
                unit = _unit(np.array([r["vector"] for r in rows]))
                node = np.array([r["node"] for r in rows])
                keys = np.frombuffer(b"".join(r["keys"] for r in rows), np.int64).reshape(len(rows), -1)
                copies = np.array([r["copies"] for r in rows])
                first = np.array([r["first"] for r in rows])
                linked = unit @ unit.T >= threshold
                np.fill_diagonal(linked, False)
                if not same:  # pairs of one block are compared where that block meets itself
                    linked &= first[:, None] != first[None, :]
                a, b = np.nonzero(linked)
                # a pair that shares an earlier table's bucket was counted there
                new = ~(keys[a, :turn] == keys[b, :turn]).any(axis=1)
                a, b = a[new], b[new]
                if len(a):
                    linked[:] = False
                    linked[a, b] = True
                    seen = np.unique(a)
                    links = np.bincount(a, copies[b], len(node)).astype(np.int64)
                    out.append(pd.DataFrame({"node": node[seen], "links": links[seen], "to": node[_roots(linked)[seen]]}))
            if out:
                yield pd.concat(out)

    return compare


def embedding_groups(
    vectors: DataFrame, threshold: float = 0.93, within: str | None = "label", miss: float = 1e-4, seed: int = 7
) -> DataFrame:
    """Link vectors of equal ``within`` whose cosine is at least ``threshold``.

    Returns one row for each row of ``vectors``: ``vec_id``, ``n_links`` (other
    vectors linked directly), ``component_id`` (smallest ``vec_id`` reachable,
    its own included) and ``kept`` (it is that smallest one).

    The nearest of random directions put each vector into a bucket of several
    tables. Short sketches tell which vectors may have a near one in a bucket;
    only those are sent there whole and compared exactly, in double precision. A
    pair at the threshold is missed with a chance of about ``miss``, so each
    cosine that counts is exact but recall is not certain.

    Equal vectors are compared once and counted by their number. A bucket of
    over ``BLOCK`` vectors is cut into blocks that meet in pairs, each pair in
    its own group. Tasks return counts and stars, never the links themselves.
    Vectors that are null, empty, zero, or hold a null or non-finite component,
    and all those with a null ``within``, link with nothing. Only vectors of
    equal length are compared. An empty table gives no rows.
    """
    group = F.col(within) if within else F.lit(0)
    valid = (
        group.isNotNull() & (F.size("embedding") > 0)
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0)
    )
    rows = vectors.select(
        "vec_id", F.when(valid, F.xxhash64(group, "embedding")).alias("node"),
        F.xxhash64(group, F.size("embedding")).alias("part"), F.col("embedding").alias("vector"),
    )
    classes = materialized(
        rows.where("node is not null").groupBy("node").agg(
            F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("first_id"),
            F.first("part").alias("part"), F.first("vector").alias("vector"))
    )
    plan = table_plan(classes.count(), threshold, miss)
    whole = classes.select("node", "copies", "part", "vector")
    near = _meetings(_bucket_rows(whole, plan, seed, sketched=True)).mapInPandas(_may_link(threshold), "node long, turn int")
    turns = materialized(near.groupBy("node").agg(F.sort_array(F.collect_set("turn")).alias("turns")))
    placed = _bucket_rows(sized_join(whole, turns, "node", "inner"), plan, seed, sketched=False)
    found = materialized(
        _meetings(placed).mapInPandas(_compare(threshold), "node long, links long, to long")
    )
    components = connected_components(found.select(F.col("node").alias("a"), F.col("to").alias("b")))
    linked = (
        classes.select("node", "copies", "first_id")
        .join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .join(components, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    answers = linked.join(smallest, "component").select(
        "node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"
    )
    return (
        rows.select("vec_id", "node").join(answers, "node", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )
