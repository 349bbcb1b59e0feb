"""Near-duplicate operators against brute force, with odd rows. All texts and vectors are made up."""

from __future__ import annotations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from payrisk.llm import embeddings, simhash
from payrisk.llm.components import connected_components
from payrisk.llm.linededup import remove_boilerplate

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa".split()


def classes(links, nodes):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components(spark):
    rng = np.random.default_rng(1)
    links = [(int(a), int(b)) for a, b in rng.integers(0, 300, (180, 2))] + [(1000 + i, 1001 + i) for i in range(40)] + [(5, 5), (7, 9000)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = classes(links, {x for link in links for x in link})
    alone = {a for a, b in links if a == b} - {x for a, b in links if a != b for x in (a, b)}
    assert got == {n: r for n, r in want.items() if n not in alone}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def plain_fingerprint(text, size=3):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").translate(str.maketrans("\t\n\v\f\r", "     ")).split(" ")
    words = [w for w in words if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups(spark, monkeypatch):
    rng = np.random.default_rng(2)
    long = " ".join(rng.choice(WORDS, 3000))
    texts = [None, "", " \n\t", "One", "one TWO", "Été là ÉTÉ x", long, long, long + " omega", long.replace("alpha", "ALPHA", 5)]
    texts += [" ".join(rng.choice(WORDS, rng.integers(3, 6))) for _ in range(300)]
    rows = [(100 - i, t, "clash") for i, t in enumerate(texts)] + [(100, None, "clash"), (None, "One", "clash")]
    monkeypatch.setattr(simhash, "BLOCK", 7)  # cells are cut into blocks
    got = simhash.simhash_groups(spark.createDataFrame(rows, "doc_id long, text string, component_id string")).collect()
    assert len(got) == len(rows)
    prints = [plain_fingerprint(t) for _, t, _ in rows]
    first = {}
    for (doc, _, _), p in zip(rows, prints):
        first[p] = min(x for x in (doc, first.get(p)) if x is not None)
    root = classes([(a, b) for a in first for b in first if a < b and (a ^ b).bit_count() <= 2], first)
    smallest = {r: min(first[p] for p in first if root[p] == r) for r in set(root.values())}
    want = sorted((str(d), f"{p:016x}", smallest[root[p]]) for (d, _, _), p in zip(rows, prints))
    assert sorted((str(r["doc_id"]), r["fingerprint"], r["component_id"]) for r in got) == want
    assert simhash.simhash_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("block", [1024, 5])
def test_embedding_groups(spark, monkeypatch, block):
    monkeypatch.setattr(embeddings, "BLOCK", block)
    rng = np.random.default_rng(3)
    base = rng.standard_normal((40, 16))
    rows = [(i, (base[i % 40] + 0.09 * rng.standard_normal(16)).tolist(), i % 2) for i in range(200)]
    rows += [(200 + i, base[0].tolist(), 0) for i in range(30)]
    odd = [None, [], [0.0] * 16, [1.0] * 15 + [None], [1.0] * 15 + [float("nan")], [1.0] * 15 + [float("inf")], [1.0] * 3]
    rows += [(300 + i, v, 0) for i, v in enumerate(odd)] + [(400, base[0].tolist(), None), (401, base[0].tolist(), None)]
    rows += [(500, (base[1] * 1e-200).tolist(), 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("node", F.lit("clash"))
    got = {r["vec_id"]: r for r in embeddings.embedding_groups(df, 0.93).collect()}
    assert len(got) == len(rows)
    good = {i: (np.array(v), label) for i, v, label in rows if label is not None and (i < 300 or i == 500)}
    unit = {i: (v / np.abs(v).max() / np.linalg.norm(v / np.abs(v).max()), label) for i, (v, label) in good.items()}
    links = [(a, b) for a in unit for b in unit if a != b and unit[a][1] == unit[b][1] and unit[a][0] @ unit[b][0] >= 0.93]
    root = classes(links, got)
    for i, r in got.items():
        assert (r["n_links"], r["component_id"], r["kept"]) == (sum(a == i for a, _ in links), root[i], root[i] == i), i
    assert embeddings.embedding_groups(df.limit(0)).count() == 0


def test_hash_tables_hardly_grow_with_the_vectors():
    few, many = (embeddings.table_plan(n, 0.93, 1e-4)[2] for n in (10_000, 1_000_000))
    assert many <= 2 * few


def test_boilerplate_lines(spark):
    rows = [(i, f"Own line {i}\n  Subscribe NOW \r\n\nshared by few", f"site{i % 6}") for i in range(30)]
    rows = [(i, t if int(s[4:]) < 3 else t.replace("shared by few", "else"), s) for i, t, s in rows]
    rows += [(100, None, "site1"), (101, "", None), (None, "subscribe now", None), (102, "subscribe now\nkept", None), (102, "subscribe now\nkept", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("line", F.lit(1))
    got = remove_boilerplate(df, sites=4).collect()
    assert len(got) == len(rows)
    by_id = {r["doc_id"]: (r["text"], r["removed"]) for r in got}
    assert by_id[0] == ("Own line 0\n\nshared by few", 1)
    assert by_id[100] == (None, 0) and by_id[101] == ("", 0) and by_id[None] == ("", 1) and by_id[102] == ("kept", 1)
    assert remove_boilerplate(df.limit(0)).count() == 0
