"""Licence of every file: from its own notices, or from the nearest directory above."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.llm.common import materialized, sized_join

# Usual notices and passages of common licences, by SPDX identifier. A licence counts as found if all sentences of one
# of its entries are.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met. "
     "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License, either version 3 of the License, or any later version."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("LGPL-3.0", "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("CC0-1.0", "CC0 1.0 Universal public domain dedication"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0."),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
]
# Free licences carry this line too, so it only counts where no licence is found.
RESERVED = ("proprietary", "All rights reserved.")
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice|copyright)([._-][^/]*)?$"
NOTICE = r"(?i)licen[cs]e|copyright|all rights reserved|permission is hereby|permission to use|hereby granted|redistribut|free software|public domain|endorse or promote"
_NAME = r"\(*[a-z0-9][a-z0-9.+-]*\)*"
#: A tag that names the licence; only closing marks of a comment may follow on its line.
TAG = rf"(?im)SPDX-License-Identifier:[ \t]*({_NAME}(?:[ \t]+(?:and|or|with)[ \t]+{_NAME})*)[ \t]*(?:\*/|-->)?[ \t\r]*$"


#: Marks of comments and lists at the start of a line, and of comments at its end.
MARKS = r"(?m)^[ \t]*(?:(?:/\*+|\*+/|\*+|//+|#+|--+|;+|%+|<!--|=+$)[ \t]*)*|[ \t]*(?:\*+/|-->)?[ \t\r]*$"


def license_templates(spark: SparkSession) -> DataFrame:
    """The built-in notices as ``license``, ``text`` and ``weak`` (counts only if nothing else does)."""
    return spark.createDataFrame([(*t, False) for t in TEMPLATES] + [(*RESERVED, True)], "license string, text string, weak boolean")


def _sentences(text: Column) -> Column:
    """Sentences of a text, put together over broken lines; empty lines end them too."""
    parts = F.split(text, r"\n\s*\n|(?<=[.!?]|[.!?][\"')])\s+")
    return F.filter(F.transform(parts, lambda x: F.btrim(F.regexp_replace(x, r"\s+", " "))), lambda x: x != "")


def _terms(text: str) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}0-9]+(?:\.[0-9]+)*"), F.lit(0))


def _directory(path: str) -> Column:
    """Directory of a path; empty at the top."""
    return F.regexp_replace(path, r"/?[^/]*$", "")


def score_notices(notices: DataFrame, passages: DataFrame, least: float) -> DataFrame:
    """Passages that each notice resembles: ``notice``, ``passage`` and ``score`` (the cosine, ``least`` or more).

    Vectors are sparse: one row for each term of a text. Terms are weighted by
    their rarity among all notices, as often as each occurs, and the passages.
    ``notices`` has ``notice`` (a key), ``text`` and ``files`` (how many have
    it); ``passages`` has ``passage`` (a key) and ``text``.
    """
    texts = passages.select(F.lit(True).alias("known"), F.col("passage").alias("id"), "text", F.lit(1).cast("long").alias("files")).unionByName(
        notices.select(F.lit(False).alias("known"), F.col("notice").alias("id"), "text", "files"))
    terms = materialized(
        texts.select("known", "id", "files", F.explode(_terms("text")).alias("term"))
        .groupBy("known", "id", "term").agg(F.count(F.lit(1)).alias("times"), F.first("files").alias("files"))
    )
    count = texts.agg(F.sum("files")).first()[0] or 0
    rarity = materialized(terms.groupBy("term").agg(F.log1p(F.lit(float(count)) / F.sum("files")).alias("idf")))
    weighted = sized_join(terms, rarity, "term", "inner").withColumn("w", (1 + F.log("times")) * F.col("idf"))
    norms = weighted.groupBy("known", "id").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
    unit = materialized(weighted.join(norms, ["known", "id"]).select("known", "id", "term", (F.col("w") / F.col("norm")).alias("w")))
    ours = unit.where("known").select("term", F.col("id").alias("passage"), F.col("w").alias("v"))
    cosine = sized_join(unit.where("not known"), ours, "term", "inner").groupBy(F.col("id").alias("notice"), "passage").agg(
        F.sum(F.col("w") * F.col("v")).alias("score"))
    return cosine.where(F.col("score") >= least)


def scan_licenses(files: DataFrame, templates: DataFrame | None = None, least: float = 0.6) -> DataFrame:
    """Licence of every row of ``files`` (``path`` with ``/`` between directories, and ``text``).

    Sentences of a file that read like a licence notice are compared with
    those of the templates by TF-IDF cosine. They are put together over broken
    lines, without the marks of comments; a line counts by itself too. Equal
    notices are compared once. A template is found in a file if all its
    sentences are, at ``least`` or more each. Of several, the one with the most
    and the most similar sentences wins, and of equal ones the last by name;
    ``weak`` templates only count where there is no other. An SPDX tag
    comes first. A file without a licence inherits from the licence files
    (``LICENSE``, ``COPYING`` and the like) of the nearest directory above it,
    its own directory first; the best match wins where a directory has several.

    Returns ``path``, ``license``, ``score``, ``origin`` (``own``, ``inherited``
    or ``none``) and ``license_dir``, the directory inherited from. Null and
    empty texts have no notice of their own. A null path inherits nothing.
    """
    templates = templates or license_templates(files.sparkSession)
    weak = F.col("weak") if "weak" in templates.columns else F.lit(False)
    sentences = templates.where("text is not null").distinct().select(
        F.xxhash64("license", "text").alias("template"), "license", weak.alias("weak"), _sentences(F.col("text")).alias("parts"))
    known = materialized(
        sentences.select("template", "license", "weak", F.size("parts").alias("parts"), F.explode("parts").alias("text"))
        .withColumn("passage", F.md5(F.col("text").cast("binary"))))

    files = files.select("path", "text", F.coalesce("path", F.concat(F.lit("\n"), F.xxhash64("text"))).alias("file"))
    named = F.coalesce(F.col("path").rlike(LICENCE_FILE), F.lit(False))
    marked = files.where(F.col("text").rlike(NOTICE)).select(
        "file", named.alias("named"), F.regexp_extract("text", TAG, 1).alias("tag"), F.regexp_replace("text", MARKS, "").alias("text"))
    lines = F.transform(F.split("text", "\n"), lambda x: F.btrim(x))
    notices = F.filter(F.array_union(_sentences(F.col("text")), lines), lambda x: x.rlike(NOTICE))
    found = materialized(
        marked.select("file", "named", "tag", F.explode_outer(notices).alias("text"))
        .withColumn("notice", F.md5(F.col("text").cast("binary"))))
    texts = found.where("tag = '' and text is not null").groupBy("notice").agg(F.first("text").alias("text"), F.count(F.lit(1)).alias("files"))
    alike = score_notices(materialized(texts), known.select("passage", "text").distinct(), least)
    scored = materialized(alike.join(F.broadcast(known.drop("text")), "passage").select("notice", "passage", "template", "license", "weak", "parts", "score"))
    matched = (
        sized_join(found.where("tag = ''").select("file", "named", "notice"), scored, "notice", "inner")
        .groupBy("file", "named", "template", "passage").agg(F.max("score").alias("score"), *(F.first(c).alias(c) for c in ("license", "weak", "parts")))
        .groupBy("file", "named", "template").agg(F.sum("score").alias("sum"), F.count(F.lit(1)).alias("n"), *(F.first(c).alias(c) for c in ("license", "weak", "parts")))
        .where("n = parts")
    )
    rank = lambda tagged, firm, total, score: F.struct(tagged.alias("tagged"), firm.alias("firm"), total.alias("sum"), score.alias("score"), F.col("license"))
    candidates = matched.select("file", "named", rank(F.lit(False), ~F.col("weak"), F.round("sum", 6), F.col("sum") / F.col("n")).alias("own")).unionByName(
        found.where("tag <> ''").select("file", "named", F.col("tag").alias("license"))
        .select("file", "named", rank(F.lit(True), F.lit(True), F.lit(1.0), F.lit(1.0)).alias("own")))
    own = materialized(candidates.groupBy("file", "named").agg(F.max("own").alias("own")))
    above = materialized(
        own.where("named").groupBy(_directory("file").alias("above")).agg(F.max("own").alias("given"))
    )
    directory = files.where("path is not null").select(_directory("path").alias("dir")).distinct()
    parts = F.split("dir", "/")
    depths = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(parts, F.lit(1), n), "/").alias("above")))
    nearest = materialized(
        sized_join(directory.select("dir", F.inline(depths)), above, "above", "inner")
        .groupBy("dir").agg(F.max(F.struct("depth", "above", "given")).alias("near"))
    )
    result = sized_join(files.select("path", "file", _directory("path").alias("dir")), own.select("file", "own"), "file")
    result = sized_join(result, nearest, "dir")
    inherits = F.col("own").isNull() & F.col("near").isNotNull()
    return result.select(
        "path", F.coalesce("own.license", "near.given.license").alias("license"), F.coalesce("own.score", "near.given.score").alias("score"),
        F.when(F.col("own").isNotNull(), "own").when(inherits, "inherited").otherwise("none").alias("origin"),
        F.when(inherits, F.col("near.above")).alias("license_dir"),
    )
