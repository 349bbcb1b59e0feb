"""Mixing, sharding, licences, URL filters and the pipeline, on small made-up tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from payrisk.llm.licenses import scan_licenses
from payrisk.llm.mixing import leaf_budgets, mix
from payrisk.llm.sharding import shard_documents, shard_groups
from payrisk.llm.urlfilter import filter_urls

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark):
    rows = [(i, f"word{i} " * (5 + i % 50), ["en", "de", None][i % 3], ["hot", "hot", "a", None][i % 4], 1) for i in range(400)]
    rows += [(1000 + i, "copy " * 40, "en", "hot", 1) for i in range(120)]
    return spark.createDataFrame([*rows, (2000, None, "en", "a", None), (2001, "", None, None, 0), (2002, "long " * 6_000, "de", "a", 1), (3, rows[3][1], *rows[3][2:])], DOCS)


def test_shortage_goes_to_siblings_first(spark):
    leaves = spark.createDataFrame(
        [("x", "en", "s1", 10), ("x", "en", "s2", 500), ("x", "de", "s3", 500), ("y", "en", "s4", 20)],
        "domain string, lang string, source string, available long")
    got = {r["source"]: r["budget"] for r in leaf_budgets(leaves, ["domain", "lang", "source"], 200, {"domain": {"x": 3}}, 1.0).collect()}
    # y can give 20 of its 50, so x gets 180, which its languages share; s1 can give 10 of 45, and its sibling the rest
    assert got == pytest.approx({"s1": 10, "s2": 80, "s3": 90, "s4": 20})


@pytest.mark.parametrize("share, epochs", [(0.5, 1.0), (1.7, 2.5)])
def test_mixture(spark, share, epochs):
    # a text longer than its leaf's budget would be left out whole
    docs = documents(spark).where("doc_id <> 2002").withColumns({"tokens": F.lit("clash"), "leaf": F.lit(1)})
    size = {r["doc_id"]: len((r["text"] or "").split()) for r in docs.collect()}
    got = mix(docs, share, {"lang": {"en": 2}}, max_epochs=epochs).select("doc_id", "epoch", "tokens").collect()
    total = sum(size[r["doc_id"]] for r in docs.collect())
    assert 0.85 * share * total <= sum(size[r["doc_id"]] for r in got) <= share * total
    times = Counter((r["doc_id"], r["epoch"]) for r in got)
    assert all(n == 1 or doc == 3 and n == 2 for (doc, _), n in times.items())
    assert max(r["epoch"] for r in got) <= epochs
    again = mix(docs.repartition(5), share, {"lang": {"en": 2}}, max_epochs=epochs).select("doc_id", "epoch", "tokens").collect()
    assert sorted(map(str, got)) == sorted(map(str, again))
    assert mix(docs.limit(0)).count() == 0


def test_shards(spark):
    docs = documents(spark).withColumn("shard", F.lit("clash"))
    got = shard_documents(docs, 8).collect()
    assert len(got) == docs.count()
    bytes_of, texts, slots = Counter(), {}, {}
    for r in got:
        bytes_of[r["shard"]] += r["size"]
        texts.setdefault(r["text_crc32"], set()).add(r["shard"])
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert sorted(bytes_of) == list(range(8)) and all(len(s) == 1 for s in texts.values())
    # the copies and the long text weigh more than a shard's share, so they stand alone
    rest = sorted(bytes_of.values())[:6]
    assert max(rest) - min(rest) < 1000
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert shard_documents(docs.limit(0)).count() == 0
    assert shard_groups(docs.limit(9), target_bytes=1 << 30).select("shard").distinct().count() == 1


def test_licenses(spark):
    rows = [
        ("r/LICENSE", "Released under the MIT License."), ("r/a.py", "x = 1"), ("r/s/b.py", None), ("r/s/c.py", "# Licensed under the Apache License, Version 2.0.\ny"),
        ("r/s/t/COPYING.txt", "This work is licensed under the GNU General Public License, version 3."), ("r/s/t/u/d.py", ""), ("q/e.py", "a license to cook"),
        ("top.py", "z"), (None, "Licensed under CC BY-NC 4.0."), ("r/a.py", "x = 1"),
    ]
    got = {r["path"]: (r["license"], r["origin"], r["license_dir"]) for r in scan_licenses(spark.createDataFrame(rows, "path string, text string").withColumn("license", F.lit(0))).collect()}
    assert got == {
        "r/LICENSE": ("MIT", "own", None), "r/a.py": ("MIT", "inherited", "r"), "r/s/b.py": ("MIT", "inherited", "r"), "r/s/c.py": ("Apache-2.0", "own", None),
        "r/s/t/COPYING.txt": ("GPL-3.0", "own", None), "r/s/t/u/d.py": ("GPL-3.0", "inherited", "r/s/t"), "q/e.py": (None, "none", None), "top.py": (None, "none", None),
        None: ("CC-BY-NC-4.0", "own", None),
    }
    assert scan_licenses(spark.createDataFrame([], "path string, text string")).count() == 0


def test_license_headers(spark):
    # made-up files with the usual headers
    gnu = "/* This {0} is free software; you can redistribute it and/or modify\n * it under the terms of the GNU {1}General Public License as published by\n * the Free Software Foundation; either version {2} of the License, or\n * (at your option) any later version. */\nint x;"
    want = {
        "GPL-2.0": gnu.format("program", "", 2), "GPL-3.0": gnu.format("program", "", 3), "AGPL-3.0": gnu.format("program", "Affero ", 3),
        "LGPL-2.1": gnu.format("library", "Lesser ", 2.1), "LGPL-3.0": gnu.format("library", "Lesser ", 3),
        "ISC": "# Permission to use, copy, modify, and/or distribute this software for any\n# purpose with or without fee is hereby granted, provided that the above\n# copyright notice and this permission notice appear in all copies.",
        "Unlicense": "This is free and unencumbered software released into the public domain.",
        "CC0-1.0": "To the extent possible under law, the author has waived all copyright\nand related or neighboring rights to this work.",
        "BSD-2-Clause": "// Copyright A. All rights reserved.\n// SPDX-License-Identifier: BSD-2-Clause\n", "(MIT OR Apache-2.0)": "/* SPDX-License-Identifier: (MIT OR Apache-2.0) */",
    }
    files = spark.createDataFrame([(f"{i}/a.c", text) for i, text in enumerate(want.values())], "path string, text string")
    got = {int(r["path"].split("/")[0]): r["license"] for r in scan_licenses(files).collect()}
    assert [got[i] for i in range(len(want))] == list(want)


def test_url_filter(spark):
    day = lambda n: dt.date(2024, 1, n)
    entries = spark.createDataFrame([
        ("l", "bad.org", "block", day(5)), ("l", "bad.org", "remove", day(20)), ("l", "bad.org", "remove", day(5)), ("l", "bad.org/ok/", "allow", day(8)),
        ("l", "x.net/a", "block", day(1)), ("l", None, "block", day(1)),
    ], "list string, key string, action string, at date")
    asked = [
        ("http://www.BAD.org:80/p?q=1", 4, False), ("http://www.bad.org/p", 5, True), ("bad.org/ok/deep#f", 9, False), ("https://u@bad.org/okay", 9, True), ("http://bad.org/", 20, False),
        ("http://x.net/a/b", 2, True), ("http://x.net/ab", 2, False), ("http://notbad.org", 6, False), (None, 6, False), ("", 6, False), ("http://www.bad.org/p", 5, True),
    ]
    pages = spark.createDataFrame([(i, u, day(n)) for i, (u, n, _) in enumerate(asked)], "page_id long, url string, fetched_at date").withColumn("key", F.lit("clash"))
    got = {r["page_id"]: r["blocked"] for r in filter_urls(pages, entries).collect()}
    assert got == {i: b for i, (_, _, b) in enumerate(asked)}
    assert filter_urls(pages, entries.limit(0)).where("blocked").count() == 0 and filter_urls(pages.limit(0), entries).count() == 0


def test_pipeline(spark, tmp_path):
    folder = str(tmp_path)
    docs = documents(spark)
    docs.write.parquet(f"{folder}/documents.parquet")
    leak = " ".join(f"question{i}" for i in range(30))
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES[:4]:
        assert stage(spark, docs, folder).columns == docs.columns
    assert corpus_pipeline.drop_near_copies(spark, docs, folder).where("text like 'copy %'").count() == 1
    assert corpus_pipeline.drop_near_copies(spark, docs, folder).where("doc_id = 3").count() == 1
    one, two, three = (" ".join(f"{w}{i}" for i in range(30)) for w in ("one", "two", "three"))
    mixed = spark.createDataFrame([(4, one), (5, one), (5, two), (5, two), (None, one), (None, three), (None, three.upper())], "doc_id long, text string")
    kept = sorted((r["doc_id"] or 0, r["text"].lower()) for r in corpus_pipeline.drop_near_copies(spark, mixed, folder).collect())
    assert kept == [(0, three), (4, one), (5, two)]
    leaky = spark.createDataFrame([(None, leak), (7, leak), (7, "clean"), (8, None)], "doc_id long, text string")
    assert {tuple(r) for r in corpus_pipeline.drop_benchmark_leaks(spark, leaky, folder).collect()} == {(7, "clean"), (8, None)}
    out = corpus_pipeline.run(spark, folder)
    assert out.columns == [*docs.columns, "shard"] and out.count() > 100
    empty = str(tmp_path / "empty")
    for name, table in (("documents", docs), ("labels", spark.read.parquet(f"{folder}/labels.parquet")), ("benchmark", spark.read.parquet(f"{folder}/benchmark.parquet"))):
        table.limit(0).write.parquet(f"{empty}/{name}.parquet")
    assert corpus_pipeline.run(spark, empty).count() == 0


def test_slots_do_not_depend_on_the_order_of_rows(spark):
    # several texts under one id, null and empty ones too, made up for the test
    rows = [(i % 5, None if i % 11 == 0 else "x" * (i % 7) + str(i % 13)) for i in range(120)]
    results = []
    for order, parts in ((rows, 1), (rows[::-1], 5)):
        docs = spark.createDataFrame(order, "doc_id long, text string").withColumns({"source": F.lit("s"), "lang": F.lit(None).cast("string")})
        placed = shard_documents(docs.repartition(parts), 3).select("doc_id", "text_crc32", "shard", "slot").collect()
        results.append(sorted(placed, key=lambda r: (r["shard"], r["slot"])))
    assert results[0] == results[1]
    for shard in {r["shard"] for r in results[0]}:
        slots = [r["slot"] for r in results[0] if r["shard"] == shard]
        assert slots == list(range(len(slots)))
