"""The licence of every file: from its own notice, else from the nearest directory above.

An SPDX identifier names the licence outright.  Otherwise whole licence files,
then comments and paragraphs that speak of a licence, then single lines are
compared with full licence texts, standard headers and usual notices, by the
cosine of TF-IDF vectors.  Term weights come from those known texts, so a file's
licence does not depend on the other files.  A licence file speaks for its
directory, and files without a notice of their own inherit from the nearest
ancestor that has one.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from importlib.resources import files as package_files

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skein.functions.sizing import broadcast_if_small
from skein.llm.storage import written

_GNU_HEADER = """This {what} is free software: you can redistribute it and/or modify it under the terms of the
GNU {name} as published by the Free Software Foundation, either version {version} of the License, or
(at your option) any later version."""
_GNU_WARRANTY = """
This {what} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details.
You should have received a copy of the GNU {name} along with this {what}. If not, see <https://www.gnu.org/licenses/>."""
_GNU = [
    ("GPL-2.0", "program", "General Public License", "2", "June 1991"),
    ("GPL-3.0", "program", "General Public License", "3", "29 June 2007"),
    ("AGPL-3.0", "program", "Affero General Public License", "3", "19 November 2007"),
    ("LGPL-2.1", "library", "Lesser General Public License", "2.1", "February 1999"),
    ("LGPL-3.0", "library", "Lesser General Public License", "3", "29 June 2007"),
]
# Usual notices, titles and standard headers of common licences.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("Apache-2.0", "This project is licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the License is
        distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
        See the License for the specific language governing permissions and limitations under the License.""",
    ),
    ("MIT", "Released under the MIT License."),
    ("MIT", "MIT License"),
    ("MIT", "This project is licensed under the MIT License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL", "GNU General Public License"),
    ("LGPL", "GNU Lesser General Public License"),
    ("AGPL-3.0", "GNU Affero General Public License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms are permitted under the BSD 3-Clause License."),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("ISC", "ISC License"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    (
        "MPL-2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    ),
    *[(licence, f"GNU {name} version {version}") for licence, _, name, version, _ in _GNU],
    *[(licence, f"GNU {name} version {version}, {date}") for licence, _, name, version, date in _GNU],
    *[
        (licence, header.format(what=what, name=name, version=version))
        for licence, what, name, version, _ in _GNU
        for header in (_GNU_HEADER, _GNU_HEADER + _GNU_WARRANTY)
    ],
]
NOTICE = r"(?i)licen[cs]e|copyright|public domain|permission is hereby granted|redistribution and use"
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|unlicen[cs]e)[^/]*$"
BLANK_LINES = r"\n[ \t\r]*\n"
COMMENT = r"/\*[\s\S]*?\*/|<!--[\s\S]*?-->"
COPYRIGHT_LINE = r"(?im)^.*\bcopyright\s*(\(c\)|©|<|\[|\d{4}|the ).*$"
_ID = r"\(*\w+(?:[.:-]\w+)*\+?\)*"
SPDX = rf"SPDX-License-Identifier:[ \t]*({_ID}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_ID})*)"
MIN_COSINE = 0.7


def _derived_texts(full: dict[str, str]) -> list[tuple[str, str]]:
    """Stand-ins for licences that differ from a known one in names and a few clauses.

    They serve for comparison only and are not the licences' wording.
    """
    gpl, attribution = (" ".join(full[name].lower().split()) for name in ("GPL-3.0", "CC-BY-4.0"))
    # Each of the two GNU licences names the other in one section.
    names = {"gnu general public": "gnu affero general public", "gnu affero general public": "gnu general public"}
    affero = re.sub("|".join(names), lambda found: names[found[0]], gpl)
    limits = {
        "attribution 4.0": "attribution-noncommercial 4.0",
        "in whole or in part": "in whole or in part, for noncommercial purposes only",
        "share adapted material.": "share adapted material for noncommercial purposes only.",
    }
    noncommercial = re.sub("|".join(map(re.escape, limits)), lambda found: limits[found[0]], attribution)
    return [("AGPL-3.0", f"{affero} remote network interaction"), ("CC-BY-NC-4.0", noncommercial)]


def known_texts() -> list[tuple[str, str]]:
    """(licence, text) of all templates: full licence texts, two derived ones and ``NOTICES``."""
    folder = package_files("skein.llm") / "licence_texts"
    full = [(f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in folder.iterdir() if f.name.endswith(".txt")]
    full = [(licence, re.sub(COPYRIGHT_LINE, "", text)) for licence, text in sorted(full)]
    return full + _derived_texts(dict(full)) + NOTICES


def _terms(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{Nd}]+"), "")


def _vectors(texts: list[str]) -> tuple[dict[str, float], list[dict[str, float]]]:
    """Term weights over ``texts``, and the vector of length one of each text."""
    counts = [Counter(re.findall(r"[^\W_]+", text.lower())) for text in texts]
    found = Counter(term for count in counts for term in count)
    idf = {term: math.log(1 + len(texts) / n) for term, n in found.items()}
    vectors = []
    for count in counts:
        vector = {term: (1 + math.log(n)) * idf[term] for term, n in count.items()}
        norm = math.hypot(*vector.values())
        vectors.append({term: weight / norm for term, weight in vector.items()})
    return idf, vectors


def _closest(parts: DataFrame, templates: list[tuple[str, str]]) -> DataFrame:
    """(key, licence, score) of the ``parts`` (key, part) that are close to a template, ties by name."""
    idf, vectors = _vectors([text for _, text in templates])
    rows = [(term, weight, [v.get(term, 0.0) for v in vectors]) for term, weight in idf.items()]
    known = parts.sparkSession.createDataFrame(rows, "term string, idf double, known array<double>")
    counts = parts.select("key", F.explode(_terms(F.col("part"))).alias("term")).groupBy("key", "term").count()
    # A term of no template weighs as much as one of a single template.
    weight = (1 + F.log("count")) * F.coalesce("idf", F.lit(math.log(1 + len(templates))))
    weighted = counts.join(F.broadcast(known), "term", "left").withColumn("weight", weight)
    products = [F.coalesce(F.sum(F.col("weight") * F.col("known")[i]), F.lit(0.0)) for i in range(len(templates))]
    scored = weighted.groupBy("key").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"), F.array(*products).alias("products"))
    names = F.array(*[F.lit(licence) for licence, _ in templates])
    matches = F.zip_with("products", names, lambda p, name: F.struct((-F.round(p / F.col("norm"), 9)).alias("below"), name.alias("licence")))
    best = scored.select("key", F.array_min(matches).alias("best"))
    return best.select("key", "best.licence", (-F.col("best.below")).alias("score")).where(F.col("score") >= MIN_COSINE)


def own_licences(files: DataFrame, templates: list[tuple[str, str]] | None = None) -> DataFrame:
    """(path, licence, score) of files with a recognised notice anywhere in their text.

    Equal parts are compared once.  Of several matches in a file the one of the
    largest kind of part wins, then the closest, ties by name.  Several SPDX
    identifiers in a file hold together.
    """
    text = F.col("text")
    speaks = files.where(text.rlike(NOTICE) | F.col("path").rlike(LICENCE_FILE)).where("text is not null")
    ids = F.array_sort(F.array_distinct(F.regexp_extract_all("text", F.lit(SPDX), F.lit(1))))
    bracketed = F.transform(ids, lambda i: F.when(i.contains(" OR "), F.concat(F.lit("("), i, F.lit(")"))).otherwise(i))
    grouped = F.when(F.size(ids) > 1, bracketed).otherwise(ids)

    def parts(kind: int, found: Column) -> Column:
        return F.transform(found, lambda part: F.struct(F.lit(kind).alias("kind"), part.alias("part")))

    def notices(found: Column) -> Column:
        return F.filter(found, lambda part: part.rlike(NOTICE))

    def unsigned(found: Column) -> Column:
        return F.transform(found, lambda part: F.regexp_replace(part, COPYRIGHT_LINE, ""))

    whole = F.when(F.col("path").rlike(LICENCE_FILE), F.array(text)).otherwise(F.array().cast("array<string>"))
    blocks = F.concat(F.split(text, BLANK_LINES), F.regexp_extract_all("text", F.lit(COMMENT), F.lit(0)))
    found = speaks.select(
        "path",
        F.explode(
            F.concat(
                parts(0, F.when(F.size(ids) > 0, F.array(F.array_join(grouped, " AND "))).otherwise(F.array().cast("array<string>"))),
                parts(1, unsigned(whole)),
                parts(2, unsigned(notices(blocks))),
                parts(3, notices(F.split(text, "\n"))),
            )
        ).alias("found"),
    )
    found = written(found.select("path", "found.*", F.md5("found.part").alias("key")).distinct(), "licence-notices")
    compared = found.where("kind > 0")
    best = _closest(compared.select("key", "part").dropDuplicates(["key"]), templates or known_texts())
    # Few notices match, however many files hold them, so a very common one does not meet in one task.
    best = broadcast_if_small(written(best, "known-notices"))
    matches = compared.select("path", "kind", "key").join(best, "key").select("path", "kind", "score", "licence")
    named = found.where("kind = 0").select("path", "kind", F.lit(1.0).alias("score"), F.col("part").alias("licence"))
    return (
        matches.union(named)
        .groupBy("path")
        .agg(F.min(F.struct("kind", (-F.col("score")).alias("below"), "licence")).alias("best"))
        .select("path", "best.licence", (-F.col("best.below")).alias("score"))
    )


def file_licences(files: DataFrame, templates: list[tuple[str, str]] | None = None) -> DataFrame:
    """(path, licence, score, origin) of every path in ``files`` (path, text).

    ``origin`` is the path whose notice decided: the file itself or the licence
    file of the nearest ancestor directory; null with a null licence where there
    is none.  Null paths are left out and repeated paths count as one file.
    """
    files = files.where("path is not null")
    own = written(own_licences(files, templates), "own-licences")
    directory = F.regexp_replace("path", r"/?[^/]*$", "")
    speaking = own.where(F.col("path").rlike(LICENCE_FILE)).withColumn("directory", directory)
    speaking = speaking.groupBy("directory").agg(F.min(F.struct("path", "licence", "score")).alias("from"))
    silent = files.select("path").distinct().join(own.select("path"), "path", "left_anti")
    above = F.transform(F.sequence(F.lit(0), F.size("steps")), lambda n: F.struct(n.alias("depth"), F.array_join(F.slice("steps", 1, n), "/").alias("directory")))
    # Directories are few beside files: each is resolved once, then joined to its files.
    folders = silent.select(directory.alias("folder")).distinct().withColumn("steps", F.split("folder", "/"))
    nearest = (
        folders.select("folder", F.explode(above).alias("up"))
        .select("folder", "up.depth", "up.directory")
        .join(speaking, "directory")
        .groupBy("folder")
        .agg(F.max(F.struct("depth", "from")).alias("near"))
    )
    inherited = (
        silent.withColumn("folder", directory)
        .join(nearest, "folder", "left")
        .select("path", "near.from.licence", "near.from.score", F.col("near.from.path").alias("origin"))
    )
    return own.select("path", "licence", "score", F.col("path").alias("origin")).union(inherited)
