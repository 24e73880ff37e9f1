"""Licence texts and notices found by the digest of their canonical form.

The canonical form has no case, punctuation, white space or copyright lines, and one spelling of words that
have several. Whole documents and single lines are hashed and joined to the digests of known licences,
so a match means that the entire text or line is the licence's, up to these differences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PERMISSION = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
    " documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the"
    " rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit"
    " persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and"
    " this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED"
    " \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF"
    " MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS"
    " BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,"
    " OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
)
_ISC_GRANT = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
_ISC_END = (
    " THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL"
    " IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT,"
    " OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF"
    " CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."
)
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following"
    " conditions are met:",
    " Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    " Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following"
    " disclaimer in the documentation and/or other materials provided with the distribution.",
    " Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products"
    " derived from this software without specific prior written permission.",
    " THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES,"
    " INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE"
    " DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,"
    " EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,"
    " DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT"
    " LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF"
    " THE POSSIBILITY OF SUCH DAMAGE.",
)


def _bsd(clauses: int, numbered: bool) -> str:
    """The BSD text with two or three clauses, which start with numbers or with bullets."""
    marked = [f" {k}.{clause}" if numbered else clause for k, clause in enumerate(_BSD[1 : clauses + 1], 1)]
    return "".join([_BSD[0], *marked, _BSD[-1]])


#: Full texts of short licences, without title and copyright lines.
TEXTS = {
    "MIT": _PERMISSION,
    "ISC": f"{_ISC_GRANT}, provided that the above copyright notice and this permission notice appear in all copies.{_ISC_END}",
    "0BSD": f"{_ISC_GRANT}.{_ISC_END}",
    "BSD-2-Clause": _bsd(2, True),
    "BSD-3-Clause": _bsd(3, True),
}
#: SHA-256 of the canonical form of long licences: whole, and up to the end of their terms with and without the line that says so.
DIGESTS = {
    "7f01b5c5a6f1313d84dcc69200fddb49761bc32697840688f3efa623778bf175": "Apache-2.0",
    "10b2a1ed5a6d251d9ac51dc2ec21676b2ecd06c4992a0d6df932d58850598e23": "Apache-2.0",
    "815594b9014e6134858299f63618d345af6b6a6f8985786c01c67e2636a20198": "Apache-2.0",
    "891968ade68c0a40cc2b1974e64ce18e87b058a90c18b0d9449bbd898d172b1d": "CC0-1.0",
    "e390c1dfd2eb05d6031d675ce5eea9d124887764f58c73216b5cc536bfb9f451": "GPL-2.0",
    "8fca74341977f457e4d85e6c3caa95aba964f5a430eb9de55e765cb0f61999e3": "GPL-2.0",
    "3a4ecab283fc8a08f342af15563b59e4d37598f15c293d5d71f0b6fc3250252e": "GPL-2.0",
    "130360f8fb11c95e32d4e20fe64f4aba38d9eba8fe4726a1ec7545e37565de85": "GPL-3.0",
    "388a643e6fbbd1f8b6c82d2a64f55e79e7a471223e299e683ae03b569bfcbdc4": "GPL-3.0",
    "847fb0dcacf5f99b4b6a5328fb532e563bf310aaf8e689f21b94b321c35b5c76": "GPL-3.0",
    "beebb7d0f5ba0a4a1dea2ce270edee98c9ec8508ff67599a990066f5942a9d18": "LGPL-2.1",
    "761cc340754722dfbd440ecaa7b20b64853cefe4359cc5f5ead18ecba8979dc2": "LGPL-2.1",
    "db030a5a9401cb57eee47a46d91019328998efbbe5916bf90ce9bb41b4a3296e": "LGPL-2.1",
    "dd538d15d532339d4a394323937d54825be6b2224b8e1985cf9c9e707c966d9c": "LGPL-3.0",
    "6fedd8db6adb0e102fc0f69b9e1501d2edaf25940e34910831cab46f9f5d4e4d": "MPL-2.0",
    "075fcdf87448c49dbad8c5f7963f0eb6907a3d8eae1b431ba2988508499ec0de": "MPL-2.0",
}
#: Names under which notices mention licences.
NAMES = {
    "MIT": ["MIT License", "MIT"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache-2.0"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU GPL v2", "GPL-2.0"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU GPL v3", "GPL-3.0"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "GNU LGPL v3", "LGPL-3.0"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "GNU AGPL v3", "AGPL-3.0"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL-2.0"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "BSD-3-Clause"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC0-1.0": ["CC0 1.0", "CC0"],
}
#: How notices begin.
OPENINGS = [
    f"{thing}{verb} under {article}"
    for thing in ("", "This work is ", "This software is ", "This file is ", "This project is ", "This document is ")
    for verb in ("licensed", "released", "distributed", "published", "available")
    for article in ("the ", "a ", "")
] + ["SPDX-License-Identifier: ", "License: "]
#: Spellings that count as one, on text that is already lower-case words.
SPELLINGS = [
    ("licenc", "licens"),
    ("non commercial", "noncommercial"),
    ("share alike", "sharealike"),
    ("sub licens", "sublicens"),
    ("non infringement", "noninfringement"),
    ("merchantibility", "merchantability"),
    ("copyright owner", "copyright holder"),
    ("and or", "or"),
]


def canonical(text: Column) -> Column:
    """The canonical form of a text; null stays null."""
    text = F.regexp_replace(F.lower(text), r"(?m)^\W*(?:copyright\s*(?:\(c\)|©)|(?:copyright|\(c\)|©)[^\n]*\d{4})[^\n]*$|^[^\n]*\ball rights reserved\b[^\n]*$", "")
    text = F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "))
    for spelling, usual in SPELLINGS:
        text = F.replace(text, F.lit(spelling), F.lit(usual))
    return text


def known_licenses(spark) -> DataFrame:
    """Digests (digest, license, kind) of all known texts and notices: a fixed list of some thousand rows."""
    texts = [*TEXTS.items(), ("BSD-2-Clause", _bsd(2, False)), ("BSD-3-Clause", _bsd(3, False))]
    titles = ["", *(f"{the}{{0}} License{short}\n" for the in ("", "The ") for short in ("", " ({0})"))]
    rows = [(name, title.format(name) + text, "text") for name, text in texts for title in titles]
    rows += [(name, o + n + end, "notice") for name, names in NAMES.items() for n in names for o in OPENINGS for end in ("", " (the License)")]
    rows = spark.createDataFrame(rows, "license string, text string, kind string")
    rows = rows.select("license", "kind", F.sha2(canonical(F.col("text")), 256).alias("digest"))
    long = spark.createDataFrame([(name, "text", digest) for digest, name in DIGESTS.items()], rows.schema)
    return rows.unionByName(long).groupBy("digest").agg(
        F.min("license").alias("license"), F.max("kind").alias("kind")
    )


def find_licenses(docs: DataFrame, more: DataFrame | None = None) -> DataFrame:
    """One row (doc_id, digest, text_license, notices) for every row of ``docs(doc_id, text)``.

    ``digest`` is that of the whole text, ``text_license`` the licence that the whole text is (null if none), and
    ``notices`` the distinct licences that single lines name, in order. A null text has null, null and no
    notices; a blank one has the digest of nothing. Rows that share an id share their notices; rows without an
    id have none. Other columns are ignored. ``more(license, text)`` adds whole texts or lines to the known ones,
    which win where both know a text.
    """
    known = F.broadcast(known_licenses(docs.sparkSession))
    if more is not None:
        added = more.where("text is not null").groupBy(F.sha2(canonical(F.col("text")), 256).alias("digest")).agg(F.min("license").alias("license"))
        known = known.select("digest", "license").unionByName(added.join(known, "digest", "left_anti"))
    whole = docs.select("doc_id", F.sha2(canonical(F.col("text")), 256).alias("digest"))
    whole = whole.join(known.select("digest", F.col("license").alias("text_license")), "digest", "left")
    lines = docs.select("doc_id", F.explode(F.split("text", "\n")).alias("line")).where(F.lower("line").rlike("licen[cs]|under"))
    lines = lines.select("doc_id", F.sha2(canonical(F.col("line")), 256).alias("digest")).join(known, "digest")
    notices = lines.groupBy("doc_id").agg(F.array_sort(F.collect_set("license")).alias("notices"))
    none = F.array().cast("array<string>")
    return whole.join(notices, "doc_id", "left").select("doc_id", "digest", "text_license", F.coalesce("notices", none).alias("notices"))
