"""Licence notices and licence texts, by their likeness to templates.

Texts are cut into pieces, at line breaks and behind sentences. Runs of neighbouring pieces are
compared with the templates by the Dice coefficient over distinct word bigrams: twice the common
ones over the sum of both counts. So a notice is found when it is wrapped over lines, when it
shares its line with other sentences, and when it is a whole licence.

A run can only reach a coefficient of d if it has no more than (2 - d) / d times a template's n
bigrams, and holds d / (2 - d) * n of them. Any set of the others and one more then has a bigram in
the run. The longest ones, which are rare in common prose, decide which texts are looked at.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cdnpulse.llm.common import stage, table
from cdnpulse.llm.contamination import words

# SPDX identifier (or a plain name) and the wording of short notices.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("all-rights-reserved", "All rights reserved."),
]

# Wording that several licences share.
_BSD_START = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."
_BSD_NAMES = "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."
_BSD_END = "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
_MIT_GRANT = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"
_MIT_END = "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."

# Whole licences, and the notices that longer ones ask to put into each file.
TEMPLATES += [
    ("MIT", _MIT_GRANT),
    ("MIT", f"{_MIT_GRANT} {_MIT_END}"),
    ("BSD-2-Clause", f"{_BSD_START} {_BSD_END}"),
    ("BSD-3-Clause", f"{_BSD_START} {_BSD_NAMES} {_BSD_END}"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License."),
    ("GPL-2.0-or-later", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("GPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
]
LEAST = 0.8
SENTENCE_END = r"(?<=[.!?:;])[\x20\t]+"
STEPS = 10_000  # the longest run of any template has so many steps


def _pairs(words: Column) -> Column:
    """The pairs of neighbouring words, in order."""
    return F.array_compact(F.zip_with(words, F.slice(words, 2, F.size(words)), lambda a, b: F.concat(a, F.lit(" "), b)))


def _pieces(text: Column) -> Column:
    """Lines and the sentences within them, in order: their line (from 0) and words."""

    def sentences(line: Column, number: Column) -> Column:
        return F.transform(F.split(line, SENTENCE_END), lambda x: F.struct(number.alias("line"), words(x).alias("words")))

    return F.filter(F.flatten(F.transform(F.split(text, r"\R"), sentences)), lambda x: F.size(x.words) > 0)


def _wanted(templates: DataFrame, least: float) -> DataFrame:
    """template (a number), licence, its distinct `pairs`, the `needed` number of them, the `longest` run in words, and `rare` pairs."""
    rows = templates.select("licence", F.array_distinct(_pairs(words(F.col("template")))).alias("pairs")).where("size(pairs) > 0")
    share, n = least / (2 - least), F.size("pairs")
    rows = rows.withColumn("needed", F.ceil(share * n - 1e-9).cast("int"))
    by_length = F.transform(F.sort_array(F.transform("pairs", lambda x: F.struct(-F.length(x), x.alias("pair")))), lambda x: x.pair)
    return rows.select(
        F.xxhash64("licence", "pairs").alias("template"), "licence", "pairs", "needed",
        (F.floor(n / share + 1e-9) + 1).alias("longest"),
        F.slice(by_length, 1, n - F.col("needed") + 1).alias("rare"),
    ).distinct()


def licence_notices(
    docs: DataFrame, templates: DataFrame, least: float = LEAST, id_column: str = "row", text_column: str = "text"
) -> DataFrame:
    """row, line and last_line (from 0), licence and dice of each passage that is like a template.

    A passage is a run of whole sentences or lines, no longer than the size bound allows. It counts
    if it reaches `least` and no better one overlaps it; of equally good ones the one with more of its
    template's bigrams is better, then the shorter, the earlier, and the first licence by name.
    `templates` (licence, template) is a short list that every executor holds. Null and empty texts, and texts of
    one word, have no bigrams and match nothing. `id_column` has to tell all rows apart.
    """
    wanted = stage(_wanted(templates, least), "licence-templates")
    rare = sorted({pair for r in wanted.select("rare").collect() for pair in r.rare})
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.col(id_column).alias("row"), text.alias("text"))
    rows = rows.select("row", "text", F.explode(F.array(words(F.col("text")))).alias("words"))
    known = F.lit(rare) if rare else F.array().cast("array<string>")
    rows = stage(rows.where(F.arrays_overlap(_pairs(F.col("words")), known)).select("row", _pieces(F.col("text")).alias("pieces")), "licence-texts")

    # Where so many bigrams of a template stand close enough together, a run may begin.
    placed = F.flatten(F.transform("pieces", lambda x, i: F.transform(x.words, lambda w: F.struct(i.alias("piece"), w.alias("word")))))
    placed = rows.select("row", F.explode(F.array(placed)).alias("words"))
    pair = lambda a, b: F.struct(a.piece.alias("first"), b.piece.alias("last"), F.concat(a.word, F.lit(" "), b.word).alias("pair"))
    placed = placed.select("row", F.posexplode(F.zip_with("words", F.slice("words", 2, F.size("words")), pair)).alias("place", "at"))
    listed = wanted.select("template", "needed", "longest", F.explode("pairs").alias("pair"))
    hits = placed.select("row", "place", "at.*").join(F.broadcast(listed), "pair")
    hits = hits.withColumn("step", F.floor(F.col("place").cast("long") * STEPS / F.col("longest")))
    ahead = Window.partitionBy("row", "template").orderBy("step").rangeBetween(0, STEPS)
    starts = hits.select("row", "template", "needed", "first", F.count(F.lit(1)).over(ahead).alias("near"), F.max("last").over(ahead).alias("last"))
    starts = starts.where("near >= needed").groupBy("row", "template", "first").agg(F.max("last").alias("last"))
    runs = starts.groupBy("row").agg(F.collect_list(F.struct("template", "first", "last")).alias("runs"))

    def run_words(x: Column) -> Column:
        """Each run from the first piece on, with its words."""
        inside = lambda last: F.flatten(F.transform(F.slice("pieces", x.first + 1, last - x.first + 1), lambda p: p.words))
        return F.transform(F.sequence(x.first, x.last), lambda last: F.struct(x.template.alias("template"), x.first.alias("first"), last.alias("last"), inside(last).alias("words")))

    lines = lambda at: F.get(F.col("pieces.line"), F.col(at))
    runs = rows.join(runs, "row").select("row", "pieces", F.explode("runs").alias("run"))
    runs = runs.select("row", "pieces", F.explode(run_words(F.col("run"))).alias("run")).select("row", "pieces", "run.*")
    runs = runs.select("row", "template", "first", "last", lines("first").alias("line"), lines("last").alias("last_line"), "words")
    runs = runs.join(F.broadcast(wanted), "template").where(F.size("words") <= F.col("longest"))
    held = F.explode(F.array(F.array_distinct(_pairs(F.col("words"))))).alias("held")
    runs = runs.select("row", "first", "last", "line", "last_line", "licence", "pairs", held)
    runs = runs.withColumn("common", F.size(F.array_intersect("held", "pairs")))
    runs = runs.withColumn("dice", 2 * F.col("common") / (F.size("held") + F.size("pairs"))).where(F.col("dice") >= least)

    order = F.struct(-F.col("dice"), -F.col("common"), F.col("last") - F.col("first"), "first", "licence")
    runs = stage(runs.select("row", "first", "last", "line", "last_line", "licence", "dice", order.alias("order")), "like-templates")
    pieces = runs.withColumn("piece", F.explode(F.sequence("first", "last")))
    pieces = pieces.withColumn("best", F.min("order").over(Window.partitionBy("row", "piece")) == F.col("order"))
    found = pieces.groupBy("row", "first", "last", "line", "last_line", "licence", "dice").agg(F.min("best").alias("best"))
    return found.where("best").select("row", "line", "last_line", "licence", "dice")


def documents_with_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the number of licence notices, the licences they name, and each notice's lines and likeness."""
    docs = table(spark, folder, "documents").select("doc_id", "text").withColumn("row", F.monotonically_increasing_id())
    templates = spark.createDataFrame(TEMPLATES, "licence string, template string")
    notices = F.sort_array(F.collect_list(F.struct("line", "last_line", "licence", "dice"))).alias("notices")
    found = stage(licence_notices(docs, templates).groupBy("row").agg(notices), "licence-notices")
    return docs.select("doc_id", "row").join(found, "row", "left").select(
        "doc_id",
        F.coalesce(F.size("notices"), F.lit(0)).cast("long").alias("n_notices"),
        F.array_join(F.sort_array(F.array_distinct("notices.licence")), ",").alias("licences"),
        "notices",
    )
