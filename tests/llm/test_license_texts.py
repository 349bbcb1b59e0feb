"""Licence files and wrapped headers of common licences. Projects and holders are made up."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from payrisk.llm.licenses import scan_licenses, score_notices

MIT = """MIT License

Copyright (c) 2020 A. Holder. All rights reserved.

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND."""
BSD2 = """Copyright (c) 2020, A. Holder
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
BSD3 = BSD2 + """3. Neither the name of Example Inc. nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
GNU = """                    GNU {0}GENERAL PUBLIC LICENSE
                       Version {1}

 Copyright (C) Free Software Foundation, Inc.
 Everyone is permitted to copy and distribute verbatim copies
 of this license document, but changing it is not allowed.

  13. Use with the GNU Affero General Public License.
"""
TEXTS = {
    "MIT": MIT, "BSD-2-Clause": BSD2, "BSD-3-Clause": BSD3, "GPL-3.0": GNU.format("", "3, 29 June 2007"), "GPL-2.0": GNU.format("", "2, June 1991"),
    "LGPL-2.1": GNU.format("LESSER ", "2.1, February 1999"), "AGPL-3.0": GNU.format("AFFERO ", "3, 19 November 2007"),
    "Apache-2.0": "                                 Apache License\n                           Version 2.0, January 2004\n                        http://www.apache.org/licenses/\n\n"
                  "   TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION\n",
}
GNU_HEADER = "This program is free software{0} you can redistribute it and/or\nmodify it under the terms of the GNU {1}General Public\nLicense as published by the Free Software Foundation{2} either\nversion {3} of the License, or (at your option) any\nlater version."
HEADERS = {
    "MIT": MIT, "BSD-2-Clause": BSD2, "BSD-3-Clause": BSD3,
    "Apache-2.0": 'Copyright 2020 A. Holder. All rights reserved.\n\nLicensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file except in compliance with the License.\nYou may obtain a copy of the License at',
    "GPL-3.0": GNU_HEADER.format(":", "", ",", 3), "GPL-2.0": GNU_HEADER.format(";", "", ";", 2), "AGPL-3.0": GNU_HEADER.format(":", "Affero ", ",", 3),
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla\nPublic License, v. 2.0. If a copy of the MPL was not distributed with this\nfile, You can obtain one at http://mozilla.org/MPL/2.0/.",
}


def found(spark, rows):
    return {r["path"]: (r["license"], r["origin"]) for r in scan_licenses(spark.createDataFrame(rows, "path string, text string")).collect()}


def test_licence_files_and_what_they_cover(spark):
    rows = [(f"{i}/LICENSE", text) for i, text in TEXTS.items()] + [(f"{i}/src/a.py", "x = 1") for i in TEXTS]
    rows += [("own/LICENSE", "Copyright A. Holder. All rights reserved."), ("long/COPYING", "Some words of a long history.\n" * 20_000 + MIT)]
    got = found(spark, rows)
    for i in TEXTS:
        assert got[f"{i}/LICENSE"] == (i, "own") and got[f"{i}/src/a.py"] == (i, "inherited")
    assert got["own/LICENSE"] == ("proprietary", "own") and got["long/COPYING"] == ("MIT", "own")


@pytest.mark.parametrize("start, mark, end", [("/*\n", " * ", "\n */"), ("", "# ", ""), ("", "// ", "")])
def test_wrapped_headers(spark, start, mark, end):
    header = lambda text: start + "\n".join((mark + line).rstrip() for line in text.split("\n")) + end + "\nint x = 1;\n"
    rows = [(f"{i}/a.c", header(text)) for i, text in HEADERS.items()]
    rows.append(("style/a.go", header("Copyright A. Holder. All rights reserved.\nUse of this source code is governed by a BSD-style\nlicense that can be found in the LICENSE file.")))
    got = found(spark, rows)
    assert {i: got[f"{i}/a.c"] for i in HEADERS} == {i: (i, "own") for i in HEADERS}
    assert got["style/a.go"] == ("BSD-3-Clause", "own")


def test_cosine_equals_dense_vectors(spark):
    notices = {"a": ("free software for all", 3), "b": ("all rights reserved all", 1), "c": ("version 2.0 of the licence", 2)}
    passages = {"p": "all free software", "q": "licence version 2.0"}
    got = {(r["notice"], r["passage"]): r["score"] for r in score_notices(
        spark.createDataFrame([(k, *v) for k, v in notices.items()], "notice string, text string, files long"),
        spark.createDataFrame(list(passages.items()), "passage string, text string"), 0.01).collect()}
    terms = lambda text: Counter(re.findall(r"\w+(?:\.\d+)*", text))
    texts = [(terms(t), n) for t, n in notices.values()] + [(terms(t), 1) for t in passages.values()]
    idf = lambda term: math.log1p(sum(n for _, n in texts) / sum(n for t, n in texts if term in t))
    vector = lambda text: {t: (1 + math.log(n)) * idf(t) for t, n in terms(text).items()}
    size = lambda v: math.sqrt(sum(x * x for x in v.values()))
    want = {}
    for n, (text, _) in notices.items():
        for p, other in passages.items():
            a, b = vector(text), vector(other)
            cosine = sum(a[t] * b.get(t, 0) for t in a) / size(a) / size(b)
            if cosine >= 0.01:
                want[n, p] = cosine
    assert got == pytest.approx(want)
