"""Web archive revisits and licence scans on small made-up inputs."""

from __future__ import annotations

import datetime as dt
import math
import re
from collections import Counter

from olapkit.llm import licenses, revisits


def test_revisits_take_the_latest_earlier_response(spark):
    day = dt.datetime(2024, 5, 1, 12, tzinfo=dt.timezone.utc)
    def at(hours):
        return day + dt.timedelta(hours=hours)
    rows = [(1, "http://Www.a.test:80/x/?b=2&a=1", at(0), "response", {"ETag": '"1"', "Age": "0", "Content-Type": "t"}, "one"),
            (2, "https://a.test/x?a=1&b=2#top", at(50), "response", {"etag": '"2"'}, "two"),
            (3, "a.test/x?a=1&b=2", at(40), "revisit", {"ETag": 'W/"1"', "Age": "9", "Content-Type": "u"}, None),
            (4, "a.test/x?a=1&b=2", at(51), "revisit", {"ETag": '"1"'}, None),
            (5, "a.test/x?a=1&b=2", at(50), "revisit", None, None),
            (6, "a.test/none", at(50), "revisit", {}, None), (7, None, None, "revisit", {}, None)]
    kind = "record_id long, url string, captured_at timestamp, kind string, headers map<string,string>, body string"
    rows.append((None, "a.test/x", at(50), "revisit", {}, None))
    result = revisits.resolve_revisits(spark.createDataFrame(rows + rows, kind)).collect()
    found = {r["record_id"]: r for r in result}
    assert len(result) == len(found)
    assert revisits.resolve_revisits(spark.createDataFrame([], kind)).count() == 0
    assert {i: (r["outcome"], r["original_id"], r["body"]) for i, r in found.items()} == {
        3: ("resolved", 1, "one"), 4: ("changed", 2, None), 5: ("resolved", 1, "one"),
        6: ("missing", None, None), 7: ("missing", None, None)}
    assert found[3]["headers"] == {"etag": 'W/"1"', "age": "9", "content-type": "t"}


def test_files_inherit_the_nearest_licence(spark):
    files = [("r/LICENSE", "Released under the MIT License."), ("r/a/COPYING", "x\nLicensed under the Apache License, Version 2.0"),
             ("r/a/b/one.py", "code"), ("r/c/two.py", None), ("r/a/three.py", "# Licensed under CC BY-NC 4.0.\ncode"),
             ("other/four.py", "nothing here"), ("r/c/two.py", None), (None, "x")]
    found = licenses.scan_licences(spark.createDataFrame(files, "path string, text string"), licenses.templates(spark))
    assert {r["path"]: (r["licence"], r["origin"], r["stated_in"]) for r in found.collect()} == {
        "r/LICENSE": ("MIT", "own", "r/LICENSE"), "r/a/COPYING": ("Apache-2.0", "own", "r/a/COPYING"),
        "r/a/b/one.py": ("Apache-2.0", "inherited", "r/a/COPYING"), "r/c/two.py": ("MIT", "inherited", "r/LICENSE"),
        "r/a/three.py": ("CC-BY-NC-4.0", "own", "r/a/three.py"), "other/four.py": (None, None, None)}


def test_licence_headers_titles_and_whole_texts(spark):
    """Each text, as a source file or as a licence file, with the licence it names."""
    mit, bsd = dict(licenses.WHOLE)["MIT"], dict(licenses.WHOLE)["BSD-3-Clause"]
    expected = {
        "// SPDX-License-Identifier: MIT": "MIT", "# SPDX-License-Identifier: GPL-2.0-or-later": "GPL-2.0",
        "SPDX-License-Identifier: Other-9.0": None, "code\nlicensed under GPLv3\ncode": "GPL-3.0",
        "   GNU GENERAL PUBLIC LICENSE\n      Version 2, June 1991\n\nEveryone may copy": "GPL-2.0",
        "GNU LESSER GENERAL PUBLIC LICENSE\n  Version 2.1, February 1999": "LGPL-2.1",
        "GNU General Public License, version 7": None, "Mozilla Public License Version 2.0": "MPL-2.0",
        "# it under the terms of the GNU General Public License as published by\n"
        "# the Free Software Foundation; either version 2 of the License, or": "GPL-2.0",
        f"Copyright (c) 2021 Some Body\n\n{mit}": "MIT", f"Copyright 2021\nAll rights reserved.\n\n{bsd}": "BSD-3-Clause",
        "he lost his driving license in May": None, "": None, "word " * 200_000 + "license": None}
    rows = [(f"{i}/LICENSE", text) for i, text in enumerate(expected)]
    found = licenses.scan_licences(spark.createDataFrame(rows, "path string, text string"), licenses.templates(spark))
    assert {r["path"]: r["licence"] for r in found.collect()} == {
        path: expected[text] for path, text in rows}
    assert licenses.scan_licences(spark.createDataFrame([], "path string, text string"), licenses.templates(spark)).count() == 0


def test_similarity_equals_a_cosine_by_hand(spark):
    known = [("A", "red green green"), ("B", "red blue version 2"), ("C", "blue")]
    texts = ["red green", "blue blue yellow", "red version 2.0", "red version 3"]
    rare = Counter(t for _, text in known for t in set(text.split()))

    def vector(text):
        return {t: n * math.log(1 + 3 / rare.get(t, 1)) for t, n in Counter(text.split()).items()}

    expected = {}
    for i, text in enumerate(texts):
        own = vector(re.sub(r"\.0$", "", text))
        for name, template in known:
            other = vector(template)
            product = sum(w * other.get(t, 0) for t, w in own.items())
            if product and all(t in own for t in other if t.isdigit()):
                size = math.sqrt(sum(w * w for w in own.values()) * sum(w * w for w in other.values()))
                expected[i, name] = product / size
    found = licenses.match_statements(
        spark.createDataFrame(list(enumerate(texts)), "statement int, text string"),
        spark.createDataFrame(known, "licence string, text string"))
    found = {(r["statement"], r["licence"]): r["similarity"] for r in found.collect()}
    assert found.keys() == expected.keys() and all(abs(found[k] - expected[k]) < 1e-5 for k in found)
