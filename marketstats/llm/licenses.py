"""Licence notices in texts: Dice coefficient over word bigrams against licence templates.

A notice is any run of words, across lines and paragraphs, whose set of bigrams is similar enough
to a template's. Comparison is on lower-case letters and digits only. With c bigrams in common
out of n and m, a Dice coefficient of t means c - t/2 n = t/2 m. So the best run is the one with
the largest sum when each bigram of the template counts 1 - t/2 and any other one -t/2, and one
pass over the words finds it, whatever the length of the template or the text around it.

By the same rule a match has at least t/(2-t) of a template's bigrams. A text that has none of a
few long words that stand in more of them than may be missing cannot match, and is passed over at
the cost of a substring search; so is, for the templates that are whole licence texts, one that
never says "licen(s|c)e". Texts with fewer of the template's bigrams than that are not searched.

Built from Spark's own functions, so scanning stays in the JVM and shuffles nothing. A null or
empty text has no notices. Of matches that lie on each other, the one with most in common with its
template counts (of equals, the first by name); a notice repeated in a document is reported once, and
repeated rows are each reported.
"""

from __future__ import annotations

import re
import zlib
from functools import reduce
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIMILARITY = 0.8
NAMED = "licen"  # stands in every copy of a whole licence text

_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list "
    "of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution. "
)
_BSD_DISCLAIMER = (
    "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED "
    "WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR "
    "PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, "
    "INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE "
    "GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF "
    "LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY "
    "OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)


def _gnu_header(name: str, version: str, work: str = "program") -> str:
    return (
        f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} "
        f"Public License as published by the Free Software Foundation, either version {version} of the License, or (at "
        "your option) any later version."
    )


# Whole licence texts by SPDX identifier.
FULL_TEXTS = {
    f"{path.stem} (text)": path.read_text(encoding="utf-8")
    for path in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))
}

# Notices by SPDX identifier, as projects commonly print them.
TEMPLATES = FULL_TEXTS | {
    "AGPL-3.0 (header)": _gnu_header("Affero General", "3"),
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0 (header)": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
        "software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR "
        "CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing "
        "permissions and limitations under the License."
    ),
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    "BSD-2-Clause (text)": _BSD_CONDITIONS + _BSD_DISCLAIMER,
    "BSD-3-Clause (text)": (
        f"{_BSD_CONDITIONS}3. Neither the name of the copyright holder nor the names of its contributors may be used to "
        "endorse or promote products derived from this software without specific prior written permission. "
        f"{_BSD_DISCLAIMER}"
    ),
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-2.0 (header)": _gnu_header("General", "2"),
    "GPL-3.0 (header)": _gnu_header("General", "3"),
    "ISC (text)": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE "
        "IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED "
        "WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, "
        "INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER "
        "IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR "
        "PERFORMANCE OF THIS SOFTWARE."
    ),
    "LGPL-2.1 (header)": _gnu_header("Lesser General", "2.1", "library"),
    "LGPL-3.0 (header)": _gnu_header("Lesser General", "3"),
    "MIT": "Released under the MIT License.",
    "MIT (text)": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions: The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software. THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, "
        "EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR "
        "PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, "
        "DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN "
        "CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
    ),
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}

_MATCHES = "array<struct<weight: double, dice: double, license: string, first: int, last: int>>"


def template_bigrams(text: str) -> list[str]:
    words = re.findall(r"[^\W_]+", text.lower())
    return sorted({f"{a} {b}" for a, b in zip(words[:-1], words[1:], strict=True)})


def anchors(bigrams: list[str], similarity: float) -> set[str]:
    """Words of which every passage that matches a template has at least one."""
    left, missing, found = set(bigrams), (1 - similarity / (2 - similarity)) * len(bigrams), set()
    for word in sorted({w for b in bigrams for w in b.split()}, key=lambda w: (-len(w), w)):
        if len(bigrams) - len(left) > missing:
            break
        found.add(word)
        left = {b for b in left if word not in b.split()}
    return found


def _runs(hits: Column, size: Column, similarity: float) -> Column:
    """The runs of pairs, as ``first`` and ``last`` place, in which ``hits`` on a template prevail.

    A run ends where its sum would fall to nothing, or when it has as many hits as the template has
    pairs: what follows its best end is then the next copy, whose sum is kept in ``next`` until then.
    """
    cost, run = similarity / 2, "struct<first: int, hits: int, sum: double>"
    none = F.lit(None).cast("struct<first: int, last: int>")
    start = F.struct(
        F.struct(F.lit(0).alias("first"), F.lit(0).alias("hits"), F.lit(0.0).alias("sum")).cast(run).alias("own"),
        F.struct(F.lit(0).alias("first"), F.lit(0).alias("hits"), F.lit(0.0).alias("sum")).cast(run).alias("next"),
        F.lit(0.0).alias("best"),
        F.lit(-1).alias("end"),
        F.lit(-1).alias("seen"),
        F.array().cast("array<struct<first: int, last: int>>").alias("found"),
    )

    def longer(old: Column, lost: Column, at: Column) -> Column:
        """``old`` with one more hit, or a new run where nothing of it is left."""
        on = old["sum"] > lost
        return F.struct(
            F.when(on, old["first"]).otherwise(at).alias("first"),
            F.when(on, old["hits"] + 1).otherwise(F.lit(1)).alias("hits"),
            (F.when(on, old["sum"] - lost).otherwise(F.lit(0.0)) + F.lit(1 - cost)).alias("sum"),
        ).cast(run)

    def closed(state: Column) -> Column:
        ended = F.struct(state["own"]["first"].alias("first"), state["end"].alias("last"))
        return F.concat(state["found"], F.array(F.when(state["end"] >= 0, ended).otherwise(none)))

    def step(state: Column, at: Column) -> Column:
        lost = (at - state["seen"] - 1) * F.lit(cost)
        over = (state["own"]["hits"] >= size) | (state["own"]["sum"] <= lost)
        own, following = longer(state["own"], lost, at), longer(state["next"], lost, at)
        better = over | (own["sum"] > state["best"])
        chosen = F.when(over, following).otherwise(own)
        return F.struct(
            chosen.alias("own"),
            F.when(better, start["next"]).otherwise(following).alias("next"),
            F.when(better, chosen["sum"]).otherwise(state["best"]).alias("best"),
            F.when(better, at).otherwise(state["end"]).alias("end"),
            at.alias("seen"),
            F.when(over, closed(state)).otherwise(state["found"]).alias("found"),
        )

    return F.filter(F.aggregate(hits, start, step, closed), lambda r: r.isNotNull())


def _template(name: str, text: str) -> Column:
    """A template's name, its bigrams and their number, that of its pairs, and the bigrams by checksum."""
    bigrams, size = template_bigrams(text), len(re.findall(r"[^\W_]+", text)) - 1
    table = ["|"] * len(bigrams)
    for bigram in bigrams:
        table[zlib.crc32(bigram.encode()) % len(bigrams)] += f"{bigram}|"
    return F.struct(
        F.lit(name).alias("license"),
        F.split(F.lit("|".join(bigrams)), "[|]").alias("bigrams"),
        F.lit(len(bigrams)).alias("n"),
        F.lit(size).alias("size"),
        F.split(F.lit("\n".join(table)), "\n").alias("table"),
    )


def _matches(template: Column, similarity: float) -> Column:
    """Where ``pairs`` match a template, with the Dice coefficient and its product with the pairs in common."""
    least, end = template["n"] * F.lit(similarity / (2 - similarity)), F.size("pairs") - 1

    def place(pair: Column, i: Column) -> Column:
        among = F.get(template["table"], (F.crc32(pair.cast("binary")) % template["n"]).cast("int"))
        return F.when(F.contains(among, F.concat(F.lit("|"), pair, F.lit("|"))), i)

    def measured(run: Column) -> Column:
        own = F.array_distinct(F.slice("pairs", run["first"] + 1, run["last"] - run["first"] + 1))
        common = F.size(F.array_intersect(own, template["bigrams"]))
        dice = 2.0 * common / (F.size(own) + template["n"])
        return F.struct(
            (dice * common).alias("weight"),
            dice.alias("dice"),
            template["license"].alias("license"),
            run["first"].alias("first"),
            run["last"].alias("last"),
        )

    def searched(hits: Column) -> Column:
        # Of two copies close to each other, the one read first may take some words of the other.
        back = _runs(F.reverse(F.transform(hits, lambda i: end - i)), template["size"], similarity)
        back = F.transform(back, lambda r: F.struct((end - r["last"]).alias("first"), (end - r["first"]).alias("last")))
        runs = F.array_union(_runs(hits, template["size"], similarity), back)
        long_enough = F.filter(runs, lambda r: r["last"] - r["first"] + 1 >= least)
        return F.filter(F.transform(long_enough, measured), lambda m: m["dice"] >= similarity)

    hits = F.filter(F.transform("pairs", place), lambda i: i.isNotNull())
    enough = (F.size("pairs") >= least) & (F.size(F.array_intersect("pairs", template["bigrams"])) >= least)
    return F.when(enough, F.flatten(F.transform(F.array(hits), searched))).otherwise(F.array().cast(_MATCHES))


def _apart(matches: Column) -> Column:
    """The matches of which no more than half lies in a weightier one that is kept."""

    def add(kept: Column, match: Column) -> Column:
        half = (match["last"] - match["first"] + 1) / 2

        def hidden(other: Column) -> Column:
            return F.least(other["last"], match["last"]) - F.greatest(other["first"], match["first"]) + 1 > half

        clash = F.exists(kept, hidden)
        return F.when(clash, kept).otherwise(F.concat(kept, F.array(match)))

    def order(a: Column, b: Column) -> Column:
        before = (a["weight"] > b["weight"]) | ((a["weight"] == b["weight"]) & (a["license"] < b["license"]))
        after = (a["weight"] < b["weight"]) | ((a["weight"] == b["weight"]) & (a["license"] > b["license"]))
        return F.when(before, -1).when(after, 1).otherwise(F.signum(a["first"] - b["first"]).cast("int"))

    return F.aggregate(F.array_sort(matches, order), F.array().cast(_MATCHES), add)


def notices(
    documents: DataFrame, templates: dict[str, str] | None = None, similarity: float = SIMILARITY
) -> DataFrame:
    """``doc_id``, ``license``, ``dice`` and ``notice``, the normalised passage, of every notice found."""
    wanted = dict(sorted((templates or TEMPLATES).items()))
    words = {NAMED} | {
        word
        for name, text in wanted.items()
        if FULL_TEXTS.get(name) != text
        for word in anchors(template_bigrams(text), similarity)
    }
    # A word that contains another one is found wherever the shorter one is looked for.
    words = sorted(w for w in words if not any(v != w and v in w for v in words))
    lower = documents.select("doc_id", F.lower("text").alias("lower"))
    likely = lower.where(reduce(lambda a, b: a | b, [F.contains("lower", F.lit(w)) for w in words]))
    plain = F.trim(F.regexp_replace("lower", r"[^\p{L}\p{N}]+", " "))
    split = likely.select("doc_id", F.split(plain, " ").alias("words")).where(F.size("words") > 1)
    pairs = F.zip_with(
        F.expr("slice(words, 1, size(words) - 1)"),
        F.expr("slice(words, 2, size(words) - 1)"),
        lambda a, b: F.concat_ws(" ", a, b),
    )
    known = F.array(*[_template(name, text) for name, text in wanted.items()])
    matches = F.flatten(F.transform(known, lambda t: _matches(t, similarity)))
    found = split.withColumn("pairs", pairs).select("doc_id", "words", matches.alias("matches"))
    passages = F.transform(
        _apart(F.col("matches")),
        lambda m: F.struct(
            m["license"].alias("license"),
            m["dice"].alias("dice"),
            F.array_join(F.slice("words", m["first"] + 1, m["last"] - m["first"] + 2), " ").alias("notice"),
        ),
    )
    # The outer form keeps Spark from searching each text once more to see whether it has matches.
    return found.select("doc_id", F.inline_outer(F.array_distinct(passages))).where(F.col("license").isNotNull())
