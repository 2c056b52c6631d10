"""Licences of source files: what a file says itself, else what its nearest directory says.

Licence statements are compared with templates by the cosine of their TF-IDF vectors, held as rows
of (statement, term, weight).  A file without a statement of its own takes the licence of the
licence file in the nearest directory above it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from olapkit.session import ensure_checkpoint_dir

#: Said of files under any licence, so it counts only where nothing else is said.
PROPRIETARY = "Proprietary"
#: Usual short notices of common licences.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license (BSD 3-Clause)"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file"),
    ("CC-BY-4.0", "This work is licensed under CC BY 4.0, Creative Commons Attribution 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0, Creative Commons Attribution NonCommercial 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("MIT", "Released under the MIT License"),
    ("MPL-2.0", "Subject to the terms of the Mozilla Public License, v. 2.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL"),
    (PROPRIETARY, "All rights reserved"),
]
#: First lines of licence files.
TITLES = [
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("Artistic-1.0", "The Artistic License"),
    ("Artistic-2.0", "The Artistic License 2.0"),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("BSL-1.0", "Boost Software License - Version 1.0 - August 17th, 2003"),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International Public License"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International Public License"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International Public License"),
    ("CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal"),
    ("EPL-2.0", "Eclipse Public License - v 2.0"),
    ("GFDL-1.2", "GNU Free Documentation License Version 1.2, November 2002"),
    ("GFDL-1.3", "GNU Free Documentation License Version 1.3, 3 November 2008"),
    ("GPL-1.0", "GNU General Public License Version 1, February 1989"),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("ISC", "ISC License"),
    ("LGPL-2.0", "GNU Library General Public License Version 2, June 1991"),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("MIT", "MIT License"),
    ("MPL-1.1", "Mozilla Public License Version 1.1"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
]
#: Licences whose notices differ in the name and version only.
GNU = [("GPL-1.0", "General", "1"), ("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"),
       ("LGPL-2.1", "Lesser General", "2.1"), ("LGPL-3.0", "Lesser General", "3"),
       ("AGPL-3.0", "Affero General", "3")]
GNU_NOTICES = [
    "This work is licensed under the GNU {} Public License, version {}",
    "Licensed under the GNU {} Public License, version {}",
    "under the terms of the GNU {} Public License as published by the Free Software Foundation, "
    "either version {} of the License, or (at your option) any later version",
]
#: Identifiers in use besides those of the lists above.
IDENTIFIERS = ["0BSD", "CDDL-1.0", "EUPL-1.2", "MS-PL", "Unlicense", "Zlib"]

#: Licences that are short enough to be compared whole.
WARRANTY = """{} "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES
OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING,
BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS
INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING
NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF
SUCH DAMAGE.""".format("THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS")
BSD_TERMS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: Redistributions of source code must retain the above copyright notice, this list
of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution. """
BSD_NAMES = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission. """
WHOLE = [
    ("BSD-2-Clause", BSD_TERMS + WARRANTY),
    ("BSD-3-Clause", BSD_TERMS + BSD_NAMES + WARRANTY),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS
PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL
DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission
notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT
WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A
PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
]
#: Every statement names one of these; all lines of a text are searched.
MARKERS = r"(?i)licen[cs]|rights reserved|SPDX|creative commons"
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying)[^/]*$"


def templates(spark: SparkSession) -> DataFrame:
    """Notices, titles, identifier lines and short licences: ``licence`` and ``text``."""
    rows = NOTICES + TITLES + WHOLE + [(name, notice.format(kind, version))
                                       for name, kind, version in GNU for notice in GNU_NOTICES]
    rows += [(name, f"Licensed under the {name.split('-')[0]} version {version}") for name, _, version in GNU]
    named = {name for name, _ in rows} - {PROPRIETARY} | set(IDENTIFIERS)
    for name in sorted(named):
        endings = ["", "-only", "-or-later"] if "GPL" in name else [""]
        rows += [(name, f"SPDX-License-Identifier: {name}{ending}") for ending in endings]
    return spark.createDataFrame(rows, "licence string, text string")


def terms(text: Column) -> Column:
    """Lower-case words and numbers.  ``v2``, ``2.0`` and the end of ``GPLv2`` all give the term ``2``."""
    spaced = F.regexp_replace(F.lower(text), r"(?<=\p{L}|\b)v(?=\p{N})", " ")
    words = F.split(spaced, r"[^\p{L}\p{N}.]+|\.(?!\p{N})|(?<=\p{N})\.0(?!\.?\p{N})")
    return F.filter(words, lambda t: t != "")


def match_statements(statements: DataFrame, known: DataFrame) -> DataFrame:
    """Cosine between every statement (``statement``, its key, and ``text``) and every template that
    shares a term with it.  Rare terms among the templates weigh most; terms that no template has
    weigh as much as the rarest.  A template with numbers, such as a version, matches only statements
    that hold all of them."""
    known = known.withColumn("template", F.xxhash64("licence", "text"))
    total = F.lit(known.count())
    number = F.col("term").rlike(r"^\p{N}").cast("int")
    own = known.select("template", "licence", F.explode(terms(F.col("text"))).alias("term"))
    own = own.groupBy("template", "licence", "term").agg(F.count("*").alias("tf"))
    rarity = own.groupBy("term").agg(F.log(1 + total / F.count("*")).alias("idf"))
    own = own.join(rarity, "term").withColumn("weight", F.col("tf") * F.col("idf"))
    size = own.groupBy("template").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("template_size"),
                                       F.sum(number).alias("numbers"))
    own = own.join(size, "template").select("template", "licence", "term", "numbers",
                                            (F.col("weight") / F.col("template_size")).alias("share"))
    words = (statements.select("statement", F.explode(terms(F.col("text"))).alias("term"))
             .groupBy("statement", "term").agg(F.count("*").alias("tf"))
             .join(rarity, "term", "left")
             .withColumn("weight", F.col("tf") * F.coalesce("idf", F.log(1 + total))))
    length = words.groupBy("statement").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("length"))
    return (words.join(own, "term").groupBy("statement", "template", "licence", "numbers")
            .agg(F.sum(F.col("weight") * F.col("share")).alias("product"), F.sum(number).alias("shared"))
            .where("shared = numbers").join(length, "statement")
            .select("statement", "licence", F.round(F.col("product") / F.col("length"), 6).alias("similarity")))


def scan_licences(files: DataFrame, known: DataFrame, least: float = 0.6,
                   least_whole: float = 0.8) -> DataFrame:
    """One row per distinct path: ``path``, ``licence``, ``similarity``, ``origin`` (own, inherited
    or null) and ``stated_in``, the file that names the licence.

    ``files`` has ``path`` and ``text``.  Every line that names a licence is compared with the
    templates, alone and together with the line after it, as titles and notices often take two.
    Licence files are compared whole as well.  The most similar template counts if its cosine is
    ``least`` or more (``least_whole`` for whole files, which share many common words); ties go to the
    name that sorts first.  A null or empty text states nothing;
    rows without a path are left out.  Equal statements are compared once, however many files have
    them."""
    files = files.select("path", "text").where("path is not null")
    lines = F.split("text", r"\R\s*")
    pairs = F.arrays_zip(F.col("lines").alias("line"), F.slice("lines", F.lit(2), F.size("lines")).alias("after"))
    named = (files.where(F.col("text").rlike(MARKERS)).select("path", lines.alias("lines"))
             .select("path", F.explode(pairs.cast("array<struct<line:string,after:string>>")).alias("p"))
             .where(F.col("p.line").rlike(MARKERS) | F.col("p.after").rlike(MARKERS))
             .select("path", F.explode(F.array("p.line", F.concat_ws(" ", "p.line", "p.after"))).alias("text"),
                     F.lit(least).alias("least")).where(F.col("text").rlike(MARKERS)))
    whole = files.where(F.col("path").rlike(LICENCE_FILE) & F.col("text").isNotNull())
    stated = named.union(whole.withColumn("least", F.lit(least_whole))).withColumn("statement", F.md5("text"))
    found = match_statements(stated.select("statement", "text").dropDuplicates(["statement"]), known)
    best = F.min(F.struct((F.col("licence") == PROPRIETARY).alias("vague"), (-F.col("similarity")).alias("distance"),
                          "licence"))
    found = found.where(F.col("similarity") >= min(least, least_whole))
    own = (stated.select("path", "statement", "least").distinct().join(found, "statement")
           .where("similarity >= least").groupBy("path").agg(best.alias("best"))
           .select("path", "best.licence", (-F.col("best.distance")).alias("similarity")))
    # Read by three joins below: one short row a file is kept, so texts are searched once for all.
    ensure_checkpoint_dir(files.sparkSession)
    own = own.checkpoint()
    parent = F.regexp_replace("path", "/?[^/]*$", "")
    paths = files.select("path").distinct().withColumn("folder", parent)
    stated = (own.where(F.col("path").rlike(LICENCE_FILE)).withColumn("above", parent)
              .groupBy("above").agg(F.min(F.struct("path", "licence", "similarity")).alias("from")))
    steps = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    inherited = (paths.select("folder").distinct().select("folder", F.explode(F.array_distinct(above)).alias("above"))
                 .join(stated, "above").groupBy("folder").agg(F.max_by("from", F.length("above")).alias("from")))
    return (paths.join(own, "path", "left").join(inherited, "folder", "left")
            .select("path", F.coalesce("licence", "from.licence").alias("licence"),
                    F.coalesce("similarity", "from.similarity").alias("similarity"),
                    F.when(F.col("licence").isNotNull(), "own").when(F.col("from").isNotNull(), "inherited")
                    .alias("origin"),
                    F.when(F.col("licence").isNotNull(), F.col("path")).otherwise(F.col("from.path"))
                    .alias("stated_in")))
