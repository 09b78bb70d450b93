"""Licences of source files: headers and licence files against templates, then inheritance by folder.

Texts that speak of a licence are compared with two sets of templates by the cosine
of TF-IDF vectors: the whole text and its leading comment with full licence texts,
and every line, run of up to three lines and sentence with the names of licences.
The vectors are sparse: a text's words meet the templates' words in an equi-join.  A
file without a licence of its own takes that of the licence file in its nearest
ancestor folder.  DataFrame operations only.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Names under which notices, titles and SPDX tags refer to a licence, by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License Version 2.0, January 2004", "Apache 2.0", "Apache-2.0"],
    "MIT": ["MIT", "MIT/Expat", "Expat"],
    "ISC": ["ISC"],
    "GPL-1.0-or-later": ["GNU General Public License", "GNU GPL", "GPL", "GPL-1.0-or-later"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "GNU Affero General Public License Version 3, 19 November 2007",
                 "GNU AGPL v3", "AGPLv3", "AGPL-3.0", "AGPL-3.0-only", "AGPL-3.0-or-later"],
    "MPL-1.1": ["Mozilla Public License, version 1.1", "MPL 1.1", "MPL-1.1"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License, v. 2.0", "MPL 2.0", "MPL-2.0"],
    "BSD-2-Clause": ["BSD 2-Clause", "Simplified BSD", "BSD-2-Clause"],
    "BSD-3-Clause": ["BSD 3-Clause", "New BSD", "BSD-3-Clause",
                     "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
                     "products derived from this software without specific prior written permission"],
    "CC0-1.0": ["CC0 1.0", "CC0", "CC0-1.0", "Creative Commons Zero 1.0 Universal", "CC0 1.0 Universal"],
}
for _id, _name, _version, _date in [
        ("GPL-1.0", "General", "1", "February 1989"), ("GPL-2.0", "General", "2", "June 1991"), ("GPL-3.0", "General", "3", "29 June 2007"),
        ("LGPL-2.0", "Library General", "2", "June 1991"), ("LGPL-2.1", "Lesser General", "2.1", "February 1999"),
        ("LGPL-3.0", "Lesser General", "3", "29 June 2007")]:
    _short = _id.split("-")[0]
    TEMPLATES[_id] = [f"GNU {_name} Public License, version {_version}", f"GNU {_name} Public License Version {_version}, {_date}",
                      f"GNU {_short} v{_version}", f"GNU {_short} version {_version}", f"{_short} {_version}", f"{_short}v{_version}",
                      _id, f"{_id}-only"] + [f"{_id}-or-later"] * (_id != "GPL-1.0")
for _id, _name in [("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
                   ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                   ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]:
    TEMPLATES[f"CC-{_id}-4.0"] = [f"CC {_id} 4.0", f"CC-{_id}-4.0", f"Creative Commons {_name} 4.0 International", f"{_name} 4.0 International"]

#: Words with which any licence is announced; they don't tell which one it is.
USUAL = """this the a an and all is are as at by of in on to or under with for from see be that can found which it its you may use used
not except compliance file files work works project program software library package module code source content license licensed
licenses released distributed available published provided made dedicated public-domain subject governed terms conditions
style spdx-license-identifier details full text copy information more either any later your option"""
_WORD = r"[a-z0-9]+(?:[.-][a-z0-9]+)*"
#: Spellings made equal; the Library GPL keeps its name apart from the usual word.
_SPELLED = {r"licence": "license", r"library\s+general": "library-general"}
#: What a text must contain to match a template.
_SPEAKS = r"(?i)licen[cs]e|public domain|redistribut|permission to use|creative commons|attribution|endorse or promote"
_LICENSE_FILE = r"(?i)(^|/)(licen[cs]e|copying)(\.[^/]*)?$"
_PROGRAM = r"(?i)\.(py|js|jsx|ts|tsx|java|kt|scala|c|cc|cpp|h|hpp|cs|go|rs|rb|php|pl|sh|swift|json|ya?ml|xml|css|svg|png)$"


def full_texts() -> dict[str, list[str]]:
    """The full licence texts at hand, by SPDX identifier."""
    return {p.stem: [p.read_text()] for p in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))}


def template_weights(templates: dict[str, str | list[str]], usual: str = "") -> list[tuple[str, int, str, float, float]]:
    """Rows (word, template, licence, template weight, inverse document frequency); each template has length 1.

    A word's frequency is the number of licences that have it.  ``usual`` words weigh nothing.
    """
    texts = [(name, t.lower()) for name, given in templates.items() for t in ([given] if isinstance(given, str) else given)]
    for old, new in _SPELLED.items():
        texts = [(name, re.sub(old, new, t)) for name, t in texts]
    counts = [(name, Counter(re.findall(_WORD, t))) for name, t in texts]
    found_in = Counter(word for name in templates for word in {w for n, c in counts if n == name for w in c})
    idf = {word: math.log((1 + len(templates)) / n) for word, n in found_in.items()} | dict.fromkeys(usual.split(), 0.0)
    rows = [(word, -1, "", 0.0, 0.0) for word in usual.split()]
    for i, (name, c) in enumerate(counts):
        norm = math.sqrt(sum((n * idf[word]) ** 2 for word, n in c.items())) or 1.0
        rows += [(word, i, name, n * idf[word] / norm, idf[word]) for word, n in c.items() if idf[word]]
    return rows


def parent(path: Column) -> Column:
    """The folder of a path, empty at the top."""
    return F.regexp_replace(path, "/?[^/]*$", "")


def _matches(pieces: DataFrame, rows: list[tuple[str, int, str, float, float]], least_cosine: float) -> DataFrame:
    """``file_id, rank, license, cosine`` of each piece's templates with a cosine of ``least_cosine`` or more.

    A word that no template has counts with the largest inverse document frequency, so
    that a licence named in passing in a long line does not match.
    """
    by_word: dict[str, tuple[float, list]] = {}
    for word, i, name, weight, idf in rows:
        by_word.setdefault(word, (idf, []))[1].append((i, name, weight))
    # template -2 collects the squared length of the piece itself
    table = F.broadcast(pieces.sparkSession.createDataFrame(
        [(w, idf, [*(t for t in found if t[0] >= 0), (-2, "", idf)]) for w, (idf, found) in by_word.items()],
        "word string, idf double, found array<struct<template int, license string, weight double>>"))
    rare = max(r[4] for r in rows)
    unknown = F.array(F.struct(F.lit(-2).alias("template"), F.lit("").alias("license"), F.lit(rare).alias("weight")))
    spelled = F.lower("piece")
    for old, new in _SPELLED.items():
        spelled = F.regexp_replace(spelled, old, new)
    words = F.regexp_extract_all(spelled, F.lit(_WORD), 0)
    key = ["file_id", "rank", "piece_id"]
    terms = (pieces.select("file_id", "rank", F.xxhash64("piece").alias("piece_id"), words.alias("words")).distinct()
             .select(*key, F.explode("words").alias("word")).groupBy(*key, "word").count().join(table, "word", "left")
             .select(*key, (F.col("count") * F.coalesce("idf", F.lit(rare))).alias("tfidf"), "count",
                     F.explode(F.coalesce("found", unknown)).alias("t")))
    times = F.when(F.col("t.template") == -2, F.col("count")).otherwise(1)
    sums = (terms.groupBy(*key, "t.template", "t.license").agg(F.sum(F.col("tfidf") * F.col("t.weight") * times).alias("total"))
            .groupBy(*key).agg(F.sqrt(F.max(F.when(F.col("template") == -2, F.col("total")))).alias("norm"),
                               F.collect_list(F.when(F.col("template") >= 0, F.struct("license", "total"))).alias("found")))
    return (sums.select("file_id", "rank", "norm", F.inline("found"))
            .select("file_id", "rank", "license", F.round(F.col("total") / F.col("norm"), 9).alias("cosine"))
            .filter(F.col("cosine") >= least_cosine))


def own_licenses(files: DataFrame, templates: dict[str, str | list[str]] = TEMPLATES, least_cosine: float = 0.8) -> DataFrame:
    """The best template of each file that has a part with a cosine of ``least_cosine`` or more.

    Returns ``file_id, license, cosine``.  A title of two lines decides first, as some
    licences differ in little else, then the full text, then notices, longer ones
    first.  Equal cosines go to the first name.
    """
    files = files.select("file_id", "text").filter(F.col("text").rlike(_SPEAKS))

    def pieces(*found: tuple[int, Column]) -> DataFrame:
        every = F.array(*[F.struct(F.lit(rank).alias("rank"), column.alias("pieces")) for rank, column in found])
        return (files.select("file_id", F.inline(every)).select("file_id", "rank", F.explode("pieces").alias("piece"))
                .filter(F.col("piece").rlike(_SPEAKS)))

    # lines that name the holder differ from copy to copy
    text = F.regexp_replace("text", r"(?im)^.*copyright.{0,5}(\(c\)|©|\d{4}).*$", "")
    block = F.regexp_extract(text, r"^\s*(/\*[\s\S]*?\*/|<!--[\s\S]*?-->|\"\"\"[\s\S]*?\"\"\")", 1)
    comment = F.split(F.concat(F.lit("\n"), text), r"(?m)^(?=[ \t]*+[^\s#/*;%-])", 2)[0]
    whole = pieces((1, F.array(text, block, comment)))

    def lines(n: int) -> Column:
        return F.regexp_extract_all("text", F.lit(r"(?m)^(?=(.*" + r"\R.*" * (n - 1) + "))"), 1)

    title = F.regexp_extract_all("text", F.lit(r"\A[^\p{L}\p{N}]*(.*\R[^\p{L}\p{N}]*.*)"), 1)
    sentences = F.split("text", r"[.;!?]\s|\n[^\p{L}\p{N}\n]*\n")
    notices = pieces((0, title), (2, lines(3)), (3, lines(2)), (4, sentences), (5, lines(1)))
    found = (_matches(whole, template_weights(full_texts()), least_cosine)
             .unionByName(_matches(notices, template_weights(templates, USUAL), least_cosine)))
    best = F.min(F.struct("rank", (-F.col("cosine")).alias("below"), "license"))
    return found.groupBy("file_id").agg(best.alias("best")).select("file_id", "best.license", (-F.col("best.below")).alias("cosine"))


def scan_licenses(files: DataFrame, templates: dict[str, str | list[str]] = TEMPLATES, least_cosine: float = 0.8) -> DataFrame:
    """Each file's licence and where it comes from.

    ``files`` needs ``file_id, path, text``; other columns are ignored.  Returns one
    row per input row: ``file_id, license, cosine, origin``.  ``origin`` is ``own`` for
    a licence in the file itself, ``folder`` for the licence file of the nearest ancestor
    folder (its own folder first), and ``none``, with null licence and cosine.  Licence
    files are named LICENSE, LICENCE or COPYING, with any ending.  Of several in one
    folder, the best match counts.  If none of them is recognised, the folder's licence
    is ``unknown``, with null cosine, and not that of a folder further up; program files
    such as ``license.py`` don't count for this.  A null text or path counts as empty.
    """
    files = files.select("file_id", F.coalesce("path", F.lit("")).alias("path"), F.coalesce("text", F.lit("")).alias("text"))
    own = own_licenses(files, templates, least_cosine)
    placed = files.select("file_id", "path").withColumn("folder", parent("path")).join(own, "file_id", "left")
    best = F.min(F.struct(F.coalesce(-F.col("cosine"), F.lit(0.0)).alias("below"), F.coalesce("license", F.lit("unknown")).alias("license")))
    holders = (placed.filter(F.col("path").rlike(_LICENSE_FILE) & (F.col("license").isNotNull() | ~F.col("path").rlike(_PROGRAM)))
               .groupBy("folder").agg(best.alias("best")).select(F.col("folder").alias("ancestor"), "best"))
    # every folder once, with each of its ancestors: the longest one that holds a licence is the nearest
    depth = F.size(F.split("folder", "/"))
    ancestors = F.concat(F.array(F.lit("")), F.transform(F.sequence(F.lit(1), depth),
                                                          lambda n: F.array_join(F.slice(F.split("folder", "/"), 1, n), "/")))
    inherited = (placed.select("folder").distinct().select("folder", F.explode(F.array_distinct(ancestors)).alias("ancestor"))
                 .join(holders, "ancestor").groupBy("folder").agg(F.max_by("best", F.length("ancestor")).alias("above")))
    has = F.col("license").isNotNull()
    return (placed.join(inherited, "folder", "left")
            .select("file_id", F.coalesce("license", "above.license").alias("license"),
                    F.coalesce("cosine", F.when(F.col("above.below") < 0, -F.col("above.below"))).alias("cosine"),
                    F.when(has, "own").when(F.col("above").isNotNull(), "folder").otherwise("none").alias("origin")))
