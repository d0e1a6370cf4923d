"""Licence scan of files, in DataFrame expressions.

Texts are compared with templates by the cosine of their TF-IDF vectors, at
three scales: the whole text with whole licences, stretches of a standard
header's length with that header, and single lines and stretches with short
notices and titles. A stretch runs over line ends, and may begin or end within a
line. What covers more decides: a whole licence before a header before a notice.
A file without a notice of its own inherits from the nearest directory above it
that holds a licence file.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickhouse.llm.frames import stored

SIMILARITY = 0.7
LICENCE_FILE_NAME = r"(?i)^(licen[cs]e|copying|notice)([.-].*)?$"

# Notices and titles as authors write them, by SPDX identifier.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("Apache-2.0", "Version 2.0, January 2004"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "The MIT License (MIT)"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "GNU General Public License, Version 3"),
    ("GPL-3.0", "Version 3, 29 June 2007"),
    ("GPL-2.0", "This program is licensed under the GNU General Public License, version 2"),
    ("GPL-2.0", "GNU General Public License, Version 2"),
    ("GPL-2.0", "Version 2, June 1991"),
    ("LGPL-3.0", "GNU Lesser General Public License, Version 3"),
    ("LGPL-2.1", "GNU Lesser General Public License, Version 2.1"),
    ("AGPL-3.0", "GNU Affero General Public License, Version 3"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International License"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"),
    *((spdx, f"SPDX-License-Identifier: {spdx}") for spdx in (
        "Apache-2.0", "MIT", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0", "MPL-2.0",
        "CC-BY-4.0", "CC-BY-SA-4.0", "CC-BY-NC-4.0", "CC0-1.0")),
    ("LicenseRef-Proprietary", "All rights reserved"),
)
# A notice that differs from a template in one of these words names another licence.
NAMES = "apache mit bsd mozilla mpl gpl lgpl agpl lesser affero cc cc0 nc noncommercial sa sharealike nd noderivatives".split()
# Whole licences, and in its folder "headers" the standard file headers, named by SPDX identifier.
TEXTS = Path(__file__).with_name("licence_texts")
# Texts are searched in passages of twice this many words, one beginning every so many. No header is longer.
STEP = 256
# What is compared, and how much a match of a template counts.
LINE, PASSAGE, WHOLE = 0, 1, 2
_RIGHTS, _NOTICE, _HEADER, _LICENCE = range(4)


def _words(text: Column) -> Column:
    """The lower-case words and version numbers of a text, in order."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+(?:\.\p{N}+)*"), F.lit(0))


def _templates() -> list[tuple[int, str, list[str]]]:
    """``(rank, licence, words)`` of all templates."""
    texts = [(_RIGHTS if licence.startswith("LicenseRef") else _NOTICE, licence, notice) for licence, notice in TEMPLATES]
    for rank, folder in ((_HEADER, TEXTS / "headers"), (_LICENCE, TEXTS)):
        texts += [(rank, path.stem, path.read_text("utf-8")) for path in sorted(folder.glob("*.txt"))]
    return [(rank, licence, re.findall(r"[^\W_]+(?:\.\d+)*", text.lower())) for rank, licence, text in texts]


def _array(words: Iterable[str]) -> Column:
    return F.expr("array(" + ", ".join(f"'{w}'" for w in words) + ")")


def _needed(words: list[str], weights: dict[str, float]) -> tuple[float, int, list[str]]:
    """A template's squared length, how many of its words a match has at least, and words of which it has one at least.

    At a cosine of ``SIMILARITY``, the common words make up its square of the template's squared length.
    """
    heaviest = sorted(set(words), key=lambda w: (-weights[w], w))
    norm = sum(weights[w] for w in heaviest)
    total, least, some = 0.0, 0, []
    for word in heaviest:
        if total < SIMILARITY**2 * norm * (1 - 1e-9):
            least += 1
        if total <= (1 - SIMILARITY**2) * norm * (1 + 1e-9):
            some.append(word)
        total += weights[word]
    return norm, least, some


def notices(files: DataFrame, file_id: str = "file_id", text: str = "text") -> DataFrame:
    """``(file_id, licence, score, whole)`` of each file in which something is like a template.

    Weights are inverse word frequencies over all files; a word of no template
    weighs as much as the rarest. ``whole`` tells whether the
    file as a whole is like a whole licence. Ties go to the earlier match, then
    the earlier template.
    """
    spark = files.sparkSession
    templates = _templates()
    vocabulary = spark.createDataFrame([(w,) for w in sorted({w for t in templates for w in t[2]})], "known string")
    # Behind a generator, the words are extracted once and not again in each expression.
    read = files.select(F.col(file_id).alias("file"), F.col(text).alias("text"), F.inline(F.array(F.struct(_words(F.col(text)).alias("words")))))
    counts = {r["known"]: r["count"] for r in read.select(F.explode("words").alias("word")).join(
        F.broadcast(vocabulary), F.col("word") == F.col("known"), "left").groupBy("known").count().collect()}
    everything = sum(counts.values()) + 3
    # Squared, and the most frequent first, as a map is searched from its start.
    weights = {w: math.log(everything / (counts.get(w, 1) + 1)) ** 2
               for w in sorted({w for t in templates for w in t[2]}, key=lambda w: (-counts.get(w, 0), w))}
    weight = F.expr("map(" + ", ".join(f"'{w}', {x!r}D" for w, x in weights.items()) + ")")
    rarest = math.log(everything / 2) ** 2

    seeds, wanted, some = [], [], {LINE: set(), PASSAGE: set(), WHOLE: set()}
    for i, (rank, licence, words) in enumerate(templates):
        norm, least, anchors = _needed(words, weights)
        wanted.append((i, rank, licence, len(words), norm, least, sorted(set(words))))
        for kind in {_HEADER: (PASSAGE,), _LICENCE: (WHOLE,)}.get(rank, (LINE, PASSAGE)):
            some[kind].update(anchors)
            seeds += [(kind, "", 0, i)] if kind == WHOLE else [(kind, w, at, i) for at, w in enumerate(words) if w in anchors]
    seeds = spark.createDataFrame(seeds, "kind int, word string, place int, template int")
    wanted = spark.createDataFrame(wanted, "template int, rank int, licence string, n int, norm double, least int, wanted array<string>")

    def part(kind: int, at: Column, words: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), at.cast("int").alias("at"), words.alias("words"))

    lines = F.transform(F.split("text", r"\R"), lambda line, i: part(LINE, i, _words(line)))
    passages = F.transform(F.sequence(F.lit(0), F.size("words") - 1, F.lit(STEP)), lambda i: part(PASSAGE, i, F.slice("words", i + 1, 2 * STEP)))
    longest = max(len(words) for rank, _, words in templates if rank <= _NOTICE)
    parts = (read.where(F.arrays_overlap("words", _array(sorted(set().union(*some.values())))))
             .select("file", F.inline(F.concat(lines, passages, F.array(part(WHOLE, F.lit(0), F.col("words"))))))
             # A notice in a longer line is found in its passage.
             .where((F.col("kind") != LINE) | (F.size("words") <= longest))
             .where(F.when(F.col("kind") == WHOLE, F.arrays_overlap("words", _array(sorted(some[WHOLE]))))
                    .otherwise(F.arrays_overlap("words", _array(sorted(some[PASSAGE]))))))
    # Each word that a passage shares with a template shows where the template would begin.
    begin = F.col("pos") - F.col("place")
    begin = F.when(F.col("at") == 0, F.greatest(begin, F.lit(0))).otherwise(begin)
    found = (parts.select("*", F.posexplode(F.when(F.col("kind") == WHOLE, F.array(F.lit(""))).otherwise(F.col("words"))).alias("pos", "word"))
             .join(F.broadcast(seeds.join(wanted, "template")), ["kind", "word"])
             .withColumn("begin", F.when(F.col("kind") == PASSAGE, begin).otherwise(0))
             .where(F.col("begin").between(0, STEP - 1) & ((F.col("kind") != LINE) | (F.size("words") <= F.col("n"))))
             .withColumn("words", F.when(F.col("kind") == PASSAGE, F.slice("words", F.greatest("begin", F.lit(0)) + 1, F.col("n"))).otherwise(F.col("words")))
             .withColumn("words", F.array_distinct("words"))
             .where(F.size(F.array_intersect("words", "wanted")) >= F.col("least"))
             .where((F.col("rank") > _NOTICE) | ~F.arrays_overlap(
                 F.concat(F.array_except("words", "wanted"), F.array_except("wanted", "words")), _array(NAMES)))
             .withColumn("at", F.col("at") + F.col("begin")).dropDuplicates(["file", "kind", "at", "template"]))

    def length(words: Column) -> Column:
        return F.aggregate(words, F.lit(0.0), lambda total, w: total + F.coalesce(weight[w], F.lit(rarest)))

    score = length(F.array_intersect("words", "wanted")) / F.sqrt(F.col("norm") * length(F.col("words")))
    best = F.struct("rank", "score", (-F.col("at")).alias("up"), (-F.col("template")).alias("first"), "licence", (F.col("kind") == WHOLE).alias("whole"))
    return (found.withColumn("score", F.least(score, F.lit(1.0))).where(F.col("score") >= SIMILARITY)
            .groupBy("file").agg(F.max(best).alias("b")).select(F.col("file").alias(file_id), "b.licence", "b.score", "b.whole"))


def scan_licences(files: DataFrame, file_id: str = "file_id", directory: str = "directory", name: str | None = None, text: str = "text") -> DataFrame:
    """``(file_id, licence, score, licensed_by)``: one row per file.

    ``directory`` is a path with ``/`` between its parts. A file is a licence
    file if its name says so, or without names if it is as a whole like a licence's text. ``licensed_by`` is
    ``file`` for a notice of its own and the path of the directory that a
    licence is inherited from; without either, the three columns are null. Of
    several licence files in a directory the one most like its template counts,
    then the first by identifier. A null or empty text has no notice, and a null
    directory is the root. Ids must be unique; other columns are ignored.
    """
    places = files.select(F.col(file_id).alias("file"), F.coalesce(directory, F.lit("")).alias("directory"),
                          (F.col(name).rlike(LICENCE_FILE_NAME) if name else F.lit(None).cast("boolean")).alias("named"))
    own = stored(notices(files.select(F.col(file_id).alias("file"), F.col(text).alias("text")), "file"), "notices")
    marked = places.join(own, "file", "left")
    holders = (marked.where(F.col("licence").isNotNull() & (F.col("named") if name else F.col("whole")))
               .groupBy("directory").agg(F.max_by(F.struct("licence", "score"), F.struct("score", F.col("licence"))).alias("held")))
    # Directories, not files, look for their ancestors, so a full directory costs no more than an empty one.
    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(parts, 1, n), "/").alias("ancestor")))
    nearest = (places.select("directory").distinct().select("directory", F.inline(above))
               .join(holders.withColumnRenamed("directory", "ancestor"), "ancestor")
               .groupBy("directory").agg(F.max_by(F.struct("held", "ancestor"), "depth").alias("from")))
    return marked.join(nearest, "directory", "left").select(
        F.col("file").alias(file_id), F.coalesce("licence", "from.held.licence").alias("licence"),
        F.coalesce("score", "from.held.score").alias("score"),
        F.when(F.col("licence").isNotNull(), "file").otherwise(F.col("from.ancestor")).alias("licensed_by"))
