"""Exact copies, prefix trees and importance samples against plain versions. All texts are made up."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from payrisk.llm.exactdedup import TextTable, exact_duplicates
from payrisk.llm.prefixtrie import prefix_tree
from payrisk.llm.resampling import _buckets, resample

LOWER = {c: c + 32 for c in range(65, 91)}
DOCS = "doc_id long, text string, rank string"


def odd_texts():
    rng = np.random.default_rng(3)
    words = "alpha beta Gamma delta Été ÉTÉ x1 42 zürich".split()
    texts = [None, "", " \n", "One", "one", "ONE two", "Été", "été", "ÉTÉ", "a\0b-c_d", "long " * 70_000, "LONG " * 70_000]
    texts += [" ".join(rng.choice(words, rng.integers(1, 60))) for _ in range(150)] + ["Copy of a text " * 9] * 120
    return [(1000 - 3 * i, t, "clash") for i, t in enumerate(texts)]


@pytest.mark.parametrize("table_bytes", [64 << 20, 900])
def test_exact_duplicates(spark, table_bytes):
    # small tables hold one or two texts each, so most are written out and dealt anew
    rows = odd_texts() + [(None, "one", "clash"), (None, "no id", "clash"), (7, "twice", "clash"), (7, "twice", "clash")]
    got = exact_duplicates(spark.createDataFrame(rows, DOCS).repartition(7), table_bytes).collect()
    groups = defaultdict(list)
    for i, text, _ in rows:
        groups[(text or "").translate(LOWER)].append(i)
    want = Counter()
    for text, ids in groups.items():
        top = max((i for i in ids if i is not None), default=None)
        for i in ids:
            want[i, top, len(ids), i == top, sha256(text.encode()).hexdigest()] += 1
    assert Counter(tuple(r) for r in got) == want
    assert exact_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_table_compares_whole_texts():
    table = TextTable(10_000)
    # equal keys, different texts
    assert all(table.add("same", b"text %d" % (i % 5), i, 1) for i in range(15))
    assert [e[1:] for e in table.entries] == [[b"text %d" % i, i + 10, 3] for i in range(5)]
    full = TextTable(1)
    assert full.add("a", b"a", None, 1) and not full.add("b", b"b", 1, 1) and full.add("a", b"a", 2, 1)
    assert full.entries == [["a", b"a", 2, 2]]


def plain_tree(convs):
    members = defaultdict(list)
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    done = {}
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        below = [done[c] for c in children[node]]
        done[node] = (sum(b[0] for b in below) or 1, sum(b[1] for b in below) + (len(members[node]) - 1) * words)
    return Counter(
        (min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children[node]), *done[node],
         sha256(",".join(str(c) for c in sorted(ids) if len(convs[c]) == len(node)).encode()).hexdigest())
        for node, ids in members.items())


@pytest.mark.parametrize("shard_turns", [250_000, 20])
def test_prefix_tree(spark, shard_turns):
    rng = np.random.default_rng(4)
    convs = {c: [(str(rng.choice(["user", ""])), " ".join(["hello"] * rng.integers(0, 3))) for _ in range(rng.integers(1, 6))] for c in range(150)}
    convs |= {c: [("user", "hot start"), ("assistant", "yes  it\tis")] for c in range(1000, 4000, 7)}
    convs |= {c: [("user", "hot start"), ("assistant", f"no {c}")] for c in range(5000, 5100)}
    convs[9000] = [("user", f"step {i}") for i in range(300)]
    rows = [(c, None if i == 0 else i, r or None, t or None, 0) for c, turns in convs.items() for i, (r, t) in enumerate(turns)]
    rows.append((None, 1, "user", "nobody's", 0))
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int").repartition(5)
    got = Counter(tuple(r) for r in prefix_tree(turns, shard_turns=shard_turns).collect())
    assert got == plain_tree(convs)
    silent = spark.createDataFrame([(3,), (20_000,), (20_001,)], "conv_id long")
    got = Counter(tuple(r) for r in prefix_tree(turns, silent, shard_turns).collect())
    assert got == plain_tree(convs | {20_000: [], 20_001: []})
    assert prefix_tree(turns.limit(0)).count() == 0


def plain_features(text):
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").translate(LOWER))
    return [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("piece", [1, 7, 100])
def test_pieces_of_a_text_make_up_the_whole(piece):
    text = "One, two\0three; Été 4 " * 9
    found = list(_buckets(text.encode(), 10_000, piece))
    assert sum(words for words, _ in found) == 45
    assert Counter(np.concatenate([b for _, b in found]).tolist()) == Counter(crc32(f.encode()) % 10_000 for f in plain_features(text))


def test_resampling(spark):
    rows = odd_texts() + [(5, "same " * 30, ""), (5, "same " * 30, "")]
    docs, target = spark.createDataFrame(rows, DOCS).repartition(6), ["Alpha, beta gamma; x1", None, "Copy été"]
    got = {}
    for r in resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent=10).collect():
        got.setdefault(r["doc_id"], []).append(tuple(r)[:5])
    bucket = lambda f: crc32(f.encode()) % 10_000
    source = Counter(bucket(f) for _, t, _ in rows for f in plain_features(t))
    wanted = Counter(bucket(f) for t in target for f in plain_features(t))
    s, t = sum(source.values()) + 10_000, sum(wanted.values()) + 10_000
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * s / ((source[b] + 1) * t)))
    scored = []
    for i, text, _ in rows:
        features = plain_features(text)
        weight = sum(gain(bucket(f)) for f in features)
        h = int(sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        scored.append([i, len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))])
    ranked = sorted((r for r in scored if r[1] >= 57), key=lambda r: (-r[3], r[0]))
    drawn = len(ranked) * 10 // 100
    want = {}
    for place, r in enumerate(ranked, 1):
        want.setdefault(r[0], []).append((*r, place if place <= drawn else None))
    for r in scored:
        if r[1] < 57:
            want.setdefault(r[0], []).append((*r, None))
    order = lambda found: {i: sorted(v, key=str) for i, v in found.items()}
    assert order(got) == order(want) and drawn > 5
    none = spark.createDataFrame([], DOCS)
    assert resample(none, none).count() == 0
    assert resample(docs, none, percent=10).where(F.col("rank").isNotNull()).count() == drawn
