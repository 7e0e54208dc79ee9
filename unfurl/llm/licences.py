"""Licence scans: whole texts looked up by the digest of their canonical form.

Texts that differ only in case, punctuation, white space, title, copyright lines
or equivalent spellings have the same canonical form, so one hash join against
the digests of known licences finds them. A document is looked up whole, and so
is each of its lines, because licence notices often stand as one line in a
longer text.
"""

from __future__ import annotations

from functools import reduce
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from unfurl.sources.tables import read_table

_AS_IS = """
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR
ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE,
DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN
CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

_BSD_START = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_END = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY
DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO,
PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR
OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE."""

#: Short licence texts and notices by SPDX identifier; the longer texts are files in ``licence_texts``.
KNOWN = [
    ("MIT", """MIT License
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following
conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions
of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED
TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER
DEALINGS IN THE SOFTWARE."""),
    ("ISC", """ISC License
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.""" + _AS_IS),
    ("0BSD", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted.""" + _AS_IS),
    ("BSD-2-Clause", _BSD_START + _BSD_END),
    ("BSD-3-Clause", _BSD_START + """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.""" + _BSD_END),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    *((name, f"SPDX-License-Identifier: {name}") for name in (
        "MIT", "ISC", "0BSD", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0", "GPL-3.0-only", "GPL-2.0-only",
        "CC-BY-4.0", "CC-BY-SA-4.0", "CC-BY-NC-4.0")),
]

#: Spellings that mean the same in a licence, as they stand after lower-casing.
SPELLINGS = [
    ("licence", "license"), ("copyright owner", "copyright holder"), ("per cent", "percent"),
    ("sub-license", "sublicense"), ("non-infringement", "noninfringement"), ("non-commercial", "noncommercial"),
    ("https://", "http://"), ("merchantibility", "merchantability"), ("&", "and"),
]

_COPYRIGHT_LINE = (
    r"(?m)^[^\p{L}\n]*(copyright\b|\(c\)|©).*(\d{4}|\(c\)|©|[\[{<]y).*$"
    r"|^[^\p{L}\p{N}\n]*all rights reserved[^\p{L}\p{N}\n]*$"
)
#: First lines that only name the licence, its version and its address. A text of one line has no title.
_TITLE = (
    r"\A[^\p{L}\p{N}]*(?:creative commons legal code\s+)?(?:cc0 1\.0 universal|[^\n]{0,60}\blicense\b"
    r"(?:[^\p{L}\p{N}(]*(?:\([^()\n]*\)|version\b[^\n]{0,30}))?)[^\p{L}\n]*\n[^\p{L}\p{N}]*(?:http://\S*\s+)?(?=[\p{L}\p{N}])"
)
#: What follows this line only tells how to apply the licence, and is often left out.
_TERMS_END = "end of terms and conditions"


def canonical(text: Column) -> Column:
    """Lower case, one spelling, no title or copyright lines, and words parted by one space."""
    plain = F.regexp_replace(F.lower(text), _COPYRIGHT_LINE, "")
    plain = reduce(lambda t, pair: F.replace(t, F.lit(pair[0]), F.lit(pair[1])), SPELLINGS, plain)
    return F.trim(F.regexp_replace(F.regexp_replace(plain, _TITLE, ""), r"[^\p{L}\p{N}]+", " "))


def known_licences(spark: SparkSession) -> DataFrame:
    """(licence, text) of the common licences and their notices."""
    files = sorted(resources.files("unfurl.llm").joinpath("licence_texts").iterdir(), key=lambda f: f.name)
    texts = [(f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in files if f.name.endswith(".txt")]
    return spark.createDataFrame(KNOWN + texts, "licence string, text string")


def known_digests(known: DataFrame) -> DataFrame:
    """(digest, licence) of every known text, with and without what follows its terms."""
    whole = known.select("licence", canonical(F.col("text")).alias("t"))
    terms = F.substring_index("t", _TERMS_END, 1)
    forms = whole.select("licence", F.explode(F.array("t", F.trim(terms), F.when(terms != F.col("t"), F.concat(terms, F.lit(_TERMS_END))))).alias("t"))
    return forms.where("t <> ''").groupBy(F.sha2("t", 256).alias("digest")).agg(F.min("licence").alias("licence"))


def scan_licences(df: DataFrame, text: str = "text", id: str = "doc_id", known: DataFrame | None = None) -> DataFrame:
    """(id, licence, notices) per distinct id.

    ``licence`` names the licence whose text the whole document is, or is null.
    ``notices`` lists, sorted and without repeats, the licences that single lines
    state. ``known`` has the ``licence`` and ``text`` of the texts to find; without
    it, these are the common licences and notices. Null, empty and wordless texts match nothing. Rows that share an id
    give one result together, a null id included. An empty table gives an empty
    result.
    """
    known = known_licences(df.sparkSession) if known is None else known
    rows = df.select(F.col(f"`{id}`").alias("id"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("t"))
    lines = F.split("t", "\n")
    # The whole text comes first, then its lines; a text of one line is both.
    units = rows.select("id", F.posexplode(F.concat(F.array("t"), lines)).alias("at", "unit"))
    digests = units.select("id", (F.col("at") == 0).alias("whole"), F.sha2(canonical(F.col("unit")), 256).alias("digest"))
    found = digests.join(F.broadcast(known_digests(known)), "digest", "left")
    return found.groupBy("id").agg(
        F.min(F.when(F.col("whole"), F.col("licence"))).alias("licence"),
        F.sort_array(F.collect_set(F.when(~F.col("whole"), F.col("licence")))).alias("notices"),
    ).withColumnRenamed("id", id)


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the licence it is the text of, and the licences its lines state."""
    return scan_licences(read_table(spark, folder, "documents"))
