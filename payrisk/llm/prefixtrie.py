"""The tree of conversation beginnings: which conversations share their first turns, and what sharing them saves."""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.llm.common import materialized, sized_join

#: Turns of distinct conversations dealt to one shard of the tree.
SHARD_TURNS = 250_000
#: Ids of equal conversations are joined in ranges of 2 ** ID_BITS ids.
ID_BITS = 10
NO_ENDS = sha256(b"").hexdigest()
NODES = (
    "path binary, parent_path binary, conv_id long, depth long, parent_conv_id long, words long, n_convs long, "
    "n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
)
TYPES = [pa.binary(), pa.binary(), *[pa.int64()] * 8, pa.string()]


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in TYPES]
    names = [c.split()[0] for c in NODES.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, TYPES)], names)


class TernaryTree:
    """A ternary search tree over sequences of turn ids.

    Node 0 is the root, before any turn. The nodes after one turn are a binary
    search tree by id: ``low`` and ``high`` lead to siblings, ``next`` to the
    first node one turn further. Nodes come after their parents.
    """

    def __init__(self):
        self.low, self.high, self.next, self.turn = [0], [0], [0], [None]
        self.parent, self.depth, self.words = [0], [0], [0]
        self.members, self.first, self.ends = [0], [None], [None]

    def _node(self, parent: int, turn: int, words: int) -> int:
        for column, value in (
            (self.low, 0), (self.high, 0), (self.next, 0), (self.turn, turn), (self.parent, parent), (self.depth, self.depth[parent] + 1),
            (self.words, words), (self.members, 0), (self.first, None), (self.ends, None),
        ):
            column.append(value)
        return len(self.turn) - 1

    def insert(self, turns: list[int], words: list[int]) -> int:
        """The node that ends the sequence."""
        at = 0
        for turn, size in zip(turns, words):
            links, place = self.next, at
            while node := links[place]:
                if self.turn[node] == turn:
                    break
                links, place = self.low if turn < self.turn[node] else self.high, node
            else:
                node = links[place] = self._node(at, turn, size)
            at = node
        return at

    def paths(self, ends: set[int]) -> dict[int, bytes]:
        """Digests of the ways to these nodes and to all nodes on the way."""
        found = {0: b"root"}
        for node in ends:
            way = []
            while node not in found:
                way.append(node)
                node = self.parent[node]
            for below in reversed(way):
                found[below] = blake2b(found[self.parent[below]] + self.turn[below].to_bytes(8, "big"), digest_size=16).digest()
        return found


def _grow(sequences: list[tuple]) -> tuple[TernaryTree, dict[int, bytes]]:
    """Tree of sorted distinct sequences, and the paths of its first and last one, which other shards may share.

    Medians go in first, so that siblings form balanced search trees.
    """
    tree, edges, spans = TernaryTree(), set(), [(0, len(sequences))]
    while spans:
        start, stop = spans.pop()
        if start == stop:
            continue
        middle = (start + stop) // 2
        turns, words, rows, first, digest = sequences[middle]
        node = tree.insert(turns, words)
        tree.members[node], tree.first[node], tree.ends[node] = rows, first, digest
        if middle in (0, len(sequences) - 1):
            edges.add(node)
        spans += [(start, middle), (middle + 1, stop)]
    return tree, tree.paths(edges)


def _shard_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of one shard's conversations.

    Nodes on its first and last path carry that path, and only what lies
    beside these paths is summed up in them; the others are complete.
    """
    sequences, digest = [], None
    for batch in batches:
        for turns, words, rows, first, ids in zip(*(batch.column(i).to_pylist() for i in range(5))):
            if sequences and sequences[-1][0] == turns:
                digest.update(b"," + ids.encode())
                last = sequences[-1]
                sequences[-1] = (turns, words, last[2] + rows, min(last[3], first), digest)
            else:
                digest = sha256(ids.encode())
                sequences.append((turns, words, rows, first, digest))
    if not sequences:
        return
    tree, edges = _grow(sequences)
    size = len(tree.turn)
    children, leaves, saved = [0] * size, [0] * size, [0] * size
    for node in range(size - 1, -1, -1):
        above = tree.parent[node]
        if node not in edges:
            leaves[node] += not children[node]
            saved[node] += (tree.members[node] - 1) * tree.words[node]
            children[above] += 1
            leaves[above] += leaves[node]
            saved[above] += saved[node]
        if node:
            tree.members[above] += tree.members[node]
            tree.first[above] = min(i for i in (tree.first[above], tree.first[node]) if i is not None)
    rows = []
    for node in range(size):
        above, ends = tree.parent[node], tree.ends[node]
        rows.append((
            edges.get(node), edges.get(above) if node else None, tree.first[node], tree.depth[node], tree.first[above] if node else None,
            tree.words[node], tree.members[node], children[node], leaves[node], saved[node], ends.hexdigest() if ends else None,
        ))
        if len(rows) == 10_000:
            yield _rows(rows)
            rows = []
    yield _rows(rows)


def _join_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Complete the nodes that shards share: every one adds up to its parent, deepest first."""
    nodes = {}
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            nodes[row[0]] = list(row)
    for row in sorted(nodes.values(), key=lambda r: -r[3]):
        row[8] += not row[7]
        row[9] += (row[6] - 1) * row[5]
        if above := nodes.get(row[1]):
            row[4] = above[2]
            above[7] += 1
            above[8] += row[8]
            above[9] += row[9]
    yield _rows([tuple(r) for r in nodes.values()])


def encoded_turns(turns: DataFrame) -> DataFrame:
    """Turns with their texts replaced by ids from a dictionary of all distinct turns: ``conv_id``, ``turn``, ``id``, ``words``."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    content = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    short = materialized(turns.where("conv_id is not null").select("conv_id", "turn", content.alias("content"), words.alias("words")))
    dictionary = materialized(short.select("content").distinct().withColumn("id", F.monotonically_increasing_id()))
    return sized_join(short, dictionary, "content").drop("content")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """All distinct beginnings of conversations, as nodes of a tree.

    ``turns`` has ``conv_id``, ``turn`` (their order, null first), ``role`` and
    ``text``; null roles and texts are empty. ``conversations`` may name further
    ones by ``conv_id``, which have no turns. A node is a distinct sequence of
    first turns, from the root with none; conversations that begin with it are
    its members. A node has ``conv_id`` (its smallest member), ``depth``,
    ``parent_conv_id`` (that of the node one turn shorter), ``n_convs``,
    ``n_children``, ``n_leaves`` (nodes without children in its subtree),
    ``saved_tokens`` (words that needn't be computed again, over its subtree)
    and ``ends_sha256`` (of the ids of members that end here, in order, joined
    by commas).

    Turns without a conversation are left out. Equal places are ordered by
    content, so repeated rows stand side by side. No conversations, no nodes.

    Equal conversations are merged before anything is sorted. The distinct
    ones are dealt to shards by range, each with a tree of its own; the nodes
    on the borders of shards, at most two paths a shard, are joined at the end.
    One conversation's turn ids are held by one task.
    """
    turn = F.struct(F.col("turn").isNotNull().alias("placed"), "turn", "id", "words")
    convs = encoded_turns(turns).groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("t"))
    convs = convs.select("conv_id", F.col("t.id").alias("turns"), F.col("t.words").alias("words"))
    if conversations is not None:
        none = F.array().cast("array<long>")
        named = conversations.where("conv_id is not null").select("conv_id").distinct()
        silent = named.join(convs.select("conv_id"), "conv_id", "left_anti").select("conv_id", none.alias("turns"), none.alias("words"))
        convs = convs.unionByName(silent)
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    merged = materialized(
        convs.groupBy("turns", F.shiftright("conv_id", ID_BITS).alias("range"))
        .agg(F.first("words").alias("words"), F.count(F.lit(1)).alias("rows"), F.min("conv_id").alias("first"), ids.alias("ids")))
    size = merged.agg(F.coalesce(F.sum(F.size("turns") + 1), F.lit(0))).first()[0]
    parts = max(math.ceil(size / shard_turns), turns.sparkSession.sparkContext.defaultParallelism)
    shards = merged.repartitionByRange(parts, "turns").sortWithinPartitions("turns", "range")
    nodes = materialized(shards.select("turns", "words", "rows", "first", "ids").mapInArrow(_shard_nodes, NODES))
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    edges = nodes.where("path is not null").groupBy("path").agg(
        F.first("parent_path").alias("parent_path"), F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"),
        F.first("parent_conv_id").alias("parent_conv_id"), F.first("words").alias("words"), *sums, F.max("ends_sha256").alias("ends_sha256"))
    joined = materialized(edges.coalesce(1).mapInArrow(_join_edges, NODES))
    above = joined.select(F.col("path").alias("parent_path"), F.col("conv_id").alias("above"))
    inner = sized_join(nodes.where("path is null"), above, "parent_path").withColumn("parent_conv_id", F.coalesce("above", "parent_conv_id"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    return inner.select(*columns, "ends_sha256").unionByName(joined.select(*columns, "ends_sha256")).withColumn(
        "ends_sha256", F.coalesce("ends_sha256", F.lit(NO_ENDS)))
