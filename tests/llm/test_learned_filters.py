"""Toxicity, language and benchmark passages, on made-up texts."""

from __future__ import annotations

import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from payrisk.llm.decontamination import Passages, benchmark_matches, edits, plain
from payrisk.llm.language import language, learn_centroids
from payrisk.llm.toxicity import Grammar, learn_grammar, toxicity


def prose(rng, syllables, words):
    return " ".join("".join(rng.choice(syllables, rng.integers(1, 4))) for _ in range(words))


def test_clause_kinds():
    grammar = Grammar({"dolt": 1.0})
    kinds = [int(np.argmax(grammar.clauses(t))) for t in (
        "I will kill you", "You are a dolt.", "What a dolt", "She said he is a dolt", "He is not a dolt",
        'He said: "you dolt"', "You are not smart, you dolt", "I am killing you tonight", "A dolt you are", "I will not hurt you")]
    assert kinds == [0, 1, 2, 3, 4, 3, 1, 0, 1, 4]
    assert not grammar.clauses("I will kill the process, not you").any()
    assert not grammar.clauses(None).any() and not grammar.clauses("Is it? You said no.").any()
    scores = grammar.score(np.array([grammar.clauses(t) for t in ("You dolt", "not a dolt", "")]))
    assert scores[0] > scores[1] > scores[2]


def test_toxicity_on_held_out_rows(spark):
    rng = np.random.default_rng(4)
    rows = []
    for i in range(400):
        words = prose(rng, ["ba", "do", "ri", "mu"], 60).split()
        if i % 4 == 0:
            words.insert(int(rng.integers(60)), str(rng.choice(["grobnik", "zlurpa", "zlurpo", "zlurpen", "zlurpix"])))
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    docs = spark.createDataFrame([*rows, (900, None, None), (901, "", None), (902, "x " * 200_000, None)], "doc_id long, text string, toxic int").withColumn("score", F.lit("clash"))
    labels = docs.where("doc_id % 5 <> 0").select("doc_id", "toxic")
    of = toxicity(learn_grammar(docs, labels))
    got = {r["doc_id"]: r["s"] for r in docs.select("doc_id", of("text")["score"].alias("s")).collect()}
    assert all((got[i] >= 0.5) == bool(t) for i, _, t in rows)
    assert got[900] < 0.5 and got[901] < 0.5 and got[902] < 0.5
    untaught = toxicity(learn_grammar(docs, labels.limit(0)))
    assert docs.where(untaught("text")["score"] >= 0.5).count() == 0


def test_language_on_held_out_rows(spark):
    rng = np.random.default_rng(5)
    sounds = {"aa": ["ka", "lo", "mi"], "bb": ["sch", "ung", "er"], "cc": ["жи", "ло", "на"]}
    rows = [(i, prose(rng, sounds[lang], int(rng.integers(5, 80))), lang) for i in range(300) for lang in [sorted(sounds)[i % 3]]]
    odd = [(900, None, "aa"), (901, "", "aa"), (902, "12 -- 34", "bb"), (903, "ka lo " * 300_000, None), (904, "5² ½ 12", None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    of = language(learn_centroids(docs.where("doc_id % 4 <> 2")))
    got = {r["doc_id"]: r["p"] for r in docs.select("doc_id", of("text").alias("p")).collect()}
    assert np.mean([got[i]["lang"] == lang for i, _, lang in rows if i % 4 == 2]) > 0.97
    assert all(0 <= p["score"] <= 1 for p in got.values())
    assert [got[i]["lang"] for i in (900, 901, 902, 903, 904)] == ["und", "und", "und", "aa", "und"]
    # copies of one text don't crowd out the others
    copies = spark.range(3_000).select(F.lit(None).cast("long").alias("doc_id"), F.lit(rows[0][1]).alias("text"), F.lit("aa").alias("lang"))
    crowded = language(learn_centroids(docs.where("doc_id % 4 <> 2").unionByName(copies)))
    same = docs.where((crowded("text")["lang"] == F.col("lang")) & (F.col("doc_id") < 300))
    assert same.count() > 0.97 * len(rows)
    nothing = language(learn_centroids(docs.limit(0)))
    assert docs.select(nothing("text")["lang"].alias("l")).distinct().collect() == [("und",)]


def plain_edits(passage, region):
    row = [0] * (len(region) + 1)
    for i, c in enumerate(passage, 1):
        new = [i]
        for j, d in enumerate(region, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (c != d)))
        row = new
    return min(row)


def test_alignment_against_the_full_table():
    rng = np.random.default_rng(6)
    for _ in range(60):
        passage, region = (bytes(rng.choice(list(b"abc"), n).astype(np.uint8)) for n in (12, 30))
        found, want = edits(passage, region, 4), plain_edits(passage, region)
        assert (found is None and want > 4) or found[0] == want


def test_benchmark_passages(spark):
    rng = np.random.default_rng(7)
    items = [(i, prose(rng, ["the", "in", "er", "on", "st"], 40).capitalize() + ".") for i in range(30)] + [(90, None), (91, ""), (92, "too short")]
    filler = [prose(rng, ["the", "in", "er", "on", "st"], 300) for _ in range(40)]
    docs, want = [], set()
    for i, text in enumerate(filler):
        if i % 2:
            leak = items[i % 30][1]
            if i % 4 == 1:
                leak = leak.upper().replace(" ", ", ")
            else:
                leak = leak[:70] + "x" + leak[72:140] + leak[141:]
            text = text[:400] + " " + leak + " " + text[400:]
            want.add((i, i % 30))
        docs.append((i, text))
    docs += [(100, None), (101, ""), (102, "too short"), (103, filler[0] * 200), (1, docs[1][1])]
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumn("item_id", F.lit("clash"))
    got = benchmark_matches(frame, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in got} == want and len(got) == len(want) + 1
    whole = next(r for r in got if r["doc_id"] == 5)
    assert plain(docs[5][1][whole["start"] : whole["end"]]) == plain(items[5][1])
    assert benchmark_matches(frame, spark.createDataFrame([], "item_id long, text string")).count() == 0
    assert Passages.of([], 96, 0.1).search(b"some text") == []


def test_excerpts_of_long_items(spark):
    rng = np.random.default_rng(11)
    kinds = {"long": ["ther", "in", "er", "on", "st"], "short": ["a", "b", "to", "on", "i"]}
    items = [(i, prose(rng, kinds["short" if i % 5 == 4 else "long"], 90)) for i in range(20)]
    # made-up text without spaces
    items.append((20, "".join(chr(0x4E00 + int(c)) for c in rng.integers(0, 3000, 200))))
    docs, want = [], set()
    for n in range(400):
        text, item = prose(rng, kinds["long"], 150), n % 21
        if n % 3:
            words = items[item][1].split()
            size = int(rng.integers(13, 25))
            at = int(rng.integers(0, max(len(words) - size, 0) + 1))
            excerpt = " ".join(words[at : at + size]) if item < 20 else words[0][(at := int(rng.integers(0, 170))) : at + 27]
            if len(excerpt.encode()) >= 40:
                text = f"{text[:300]} {excerpt} {text[300:]}"
                want.add((n, item))
        docs.append((n, text))
    got = benchmark_matches(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in got.collect()} == want
    # edits close together, in the middle of an item of 96 bytes
    item = bytes(rng.integers(97, 123, 96, np.uint8))
    index = Passages.of([(1, item.decode())], 64, 1 / 16)
    assert index.search(item[:45] + b"######" + item[51:])


def test_repetitive_texts_stay_small():
    item = "spam " * 60
    index = Passages.of([(1, item), (2, "one more item of the benchmark, with other words in it")], 64, 1 / 16)
    text = plain("Before. " + "spam " * 200_000 + "after")
    tracemalloc.start()
    found = index.search(text)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 500e6 and {f[0] for f in found} == {0}
    assert min(f[2] for f in found) <= 8 and max(f[3] for f in found) >= len(text) - 8
