"""Licence recognition from known sentences and ordered rules.

A text is cut into sentences, which are normalised to lower-case words and digits and looked
up among known licence sentences.  The identifiers found, in the text's order, are matched
against rules: sequences of identifiers that together make a licence, longest first.  A rule
takes the identifiers it matches, so that a part of one licence is not read as another.
Identifiers that no rule takes are reported as they are.

A sentence ends at punctuation and at lines without words, such as the empty lines of a
comment.  It also ends where a long known sentence begins, so that a notice is found right
after a heading or a copyright line, and in texts that have lost their line breaks.

Everything is a row-wise expression of built-in functions: one scan and no shuffle.  Null and
empty texts have no licence.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# GNU licences: their names, short names and versions.
GNU = {"GPL": (["gnu general public license"], ["gnu gpl", "gpl"], ["1.0", "2.0", "3.0"]),
       "LGPL": (["gnu lesser general public license", "gnu library general public license"], ["gnu lgpl", "lgpl"], ["2.0", "2.1", "3.0"]),
       "AGPL": (["gnu affero general public license"], ["gnu agpl", "agpl"], ["3.0"])}


def _versions(version: str) -> list[str]:
    """Ways to write a version, normalised: 3.0 is also 3."""
    return [version.replace(".", " "), *([version[:-2]] if version.endswith(".0") else [])]


def _names() -> dict[str, list[str]]:
    """Names by licence, as they follow "licensed under the"."""
    found = {
        "MIT": ["mit", "mit license", "expat license"],
        "ISC": ["isc", "isc license"],
        "Apache-2.0": ["apache 2 0", "apache 2 0 license", "apache license 2 0", "apache license 2 0 the license"],
        "MPL-2.0": ["mpl 2 0", "mozilla public license 2 0"],
        "BSD": ["bsd", "bsd license", "bsd style license"],
        "BSD-2-Clause": ["bsd 2 clause", "bsd 2 clause license", "2 clause bsd license", "simplified bsd license", "freebsd license"],
        "BSD-3-Clause": ["bsd 3 clause", "bsd 3 clause license", "3 clause bsd license", "new bsd license", "modified bsd license", "revised bsd license"],
        "BSD-4-Clause": ["bsd 4 clause", "bsd 4 clause license", "4 clause bsd license", "original bsd license"],
    }
    for short, long in (("by", "attribution"), ("by sa", "attribution sharealike"), ("by nc", "attribution noncommercial")):
        found[f"CC-{short.upper().replace(' ', '-')}-4.0"] = [f"cc {short} 4 0", f"creative commons {long} 4 0 international license"]
    for family, (names, short, versions) in GNU.items():
        # Without a version, the licence leaves the choice among all that were published.
        found.setdefault(f"{family}-{versions[0]}-or-later", []).extend([*names, *short])
        for version in versions:
            plain = [f"{name} {n}" for name in [*names, *short] for n in _versions(version)]
            found.setdefault(f"{family}-{version}-or-later", []).extend(f"{p}{end}" for p in plain for end in (" or later", " or any later version", " or at your option any later version"))
            found[f"{family}-{version}-only"] = [f"{p}{end}" for p in plain for end in ("", " only")]
    return found


def _sentences() -> dict[str, list[str]]:
    """Sentences as they are cut and normalised, by identifier."""
    modify, published = "you can redistribute it and or modify it under the terms of the", "as published by the free software foundation"
    found = {
        "apache-2.0-named": ["the asf licenses this file to you under the apache license version 2 0 the license"],
        "apache-condition": ["you may not use this file except in compliance with the license"],
        "apache-copy": [f"you may obtain a copy of the license at{url}" for url in
                        ("", " http www apache org licenses license 2 0", " https www apache org licenses license 2 0")],
        "apache-as-is": ["unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis without warranties or conditions of any kind either express or implied"],
        "apache-see": ["see the license for the specific language governing permissions and limitations under the license"],
        "gnu-free": [f"this {what} is free software" for what in ("program", "library", "file", "software")],
        "gnu-hope": [f"this {what} is distributed in the hope that it will be useful but without any warranty" for what in ("program", "library", "file", "software")]
                    + ["without even the implied warranty of merchantability or fitness for a particular purpose"],
        "mpl-terms": ["this source code form is subject to the terms of the mozilla public license v 2 0"],
        "mit-permission": ["permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions"],
        "mit-notice": [f"the above copyright notice and this permission notice{next_one} shall be included in all copies or substantial portions of the software"
                       for next_one in ("", " including the next paragraph")],
        "mit-as-is": ["the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement"],
        "isc-permission": [f"permission to use copy modify and {either}distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies"
                           for either in ("or ", "")],
        "bsd-permission": ["redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"],
        "bsd-source": ["redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer"],
        "bsd-binary": ["redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution"],
        "bsd-advertising": ["all advertising materials mentioning features or use of this software must display the following acknowledgement"],
        # The name of the copyright holder stands before it.
        "bsd-names": [f"nor the names of {whose}contributors may be used to endorse or promote products derived from this software without specific prior written permission"
                      for whose in ("its ", "their ", "any ", "")],
        "reserved": ["all rights reserved"],
    }
    for family, (names, _, versions) in GNU.items():
        found[f"{family.lower()}-modify"] = [f"{modify} {name} {published}" for name in names]
        found[f"{family.lower()}-details"] = [f"see the {name} for more details" for name in names]
        for version in versions:
            found[f"{family.lower()}-{version}-modify"] = [s for name in names for n in _versions(version) for s in (
                f"{modify} {name} version {n} {published}", f"{modify} {name} {published} version {n} of the license", f"{modify} {name} {published} version {n}")]
            found[f"version-{version}"] = [f"version {n} of the license" for n in _versions(version)]
            found[f"version-{version}-later"] = [f"{either}version {n}{of} or at your option any later version"
                                                 for n in _versions(version) for of in ("", " of the license") for either in ("either ", "")]
    for licence, names in _names().items():
        found.setdefault(f"{licence.lower()}-named", []).extend(f"licensed under {name}" for name in names)
    return found


SENTENCES = _sentences()

# Licence and the identifiers that make it, longest first.
RULES = [
    ("Apache-2.0", ["apache-2.0-named", "apache-condition", "apache-copy", "apache-as-is", "apache-see"]),
    ("BSD-4-Clause", ["bsd-permission", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-names"]),
    ("BSD-3-Clause", ["bsd-permission", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["bsd-permission", "bsd-source", "bsd-binary"]),
    ("MIT", ["mit-permission", "mit-notice", "mit-as-is"]),
    ("MIT", ["mit-permission", "mit-notice"]),
    *((f"{family}-{v}-{end}", [f"{family.lower()}-modify", f"version-{v}{later}"])
      for family, (_, _, versions) in GNU.items() for v in versions for end, later in (("or-later", "-later"), ("only", ""))),
    *((f"{family}-{v}-only", [f"{family.lower()}-{v}-modify"]) for family, (_, _, versions) in GNU.items() for v in versions),
    ("ISC", ["isc-permission"]),
    ("MPL-2.0", ["mpl-terms"]),
    *((licence, [f"{licence.lower()}-named"]) for licence in _names()),
    ("proprietary", ["reserved"]),
]

# Every known sentence has one of these; the others are not normalised.
HINTS = r"licen|warrant|software|permission|redistribut|copyright|rights\W+reserved|any\W+later\W+version|(?:released|distributed|available|published)\W+under"
# Ways to say that something has a licence; they count as "licensed under".
NAMED = (r"^(?:(?:this|the|all) (?:\p{L}+ ){0,3}(?:is|are) )?(?:licensed|released|distributed|available|published) under (?:the |an? )?(?:terms of the )?"
         r"|^spdx license identifier ")
# "version 3", "v3" and "v. 3" are "3".
VERSION = r"(?: version| v|(?<=gpl)v) ?(?=[0-9])"
GAP = r"[^\p{L}0-9]++"
OPENING_WORDS = 9


def _sentence_end() -> str:
    """Pattern of what stands between two sentences of a lower-case text."""
    long = [s.split(" ")[:OPENING_WORDS] for said in SENTENCES.values() for s in said if s.count(" ") >= OPENING_WORDS - 1 and not s.startswith("licensed under")]
    long.append("licensed under the apache license version 2 0 the license".split(" "))
    openings = "|".join(sorted({GAP.join(words) for words in long}))
    return "|".join([
        r"(?:(?<!identifier):|(?<!\bv)\.|[;!?])+(?=\s|$)",
        r"\n[^\p{L}0-9\n]*+(?=\n)",
        rf"(?<=[\p{{L}}0-9]){GAP}(?={openings})",
        r"\n(?=[^\p{L}0-9\n]*+(?:licensed|released) under\b)",
    ])


SENTENCE_END = _sentence_end()


def normalised(sentence: Column) -> Column:
    """Words and numbers of a lower-case sentence with single spaces; "3+" is "3 or later"."""
    plain = F.trim(F.regexp_replace(F.regexp_replace(sentence, r"(?<=[0-9])\+", " or later"), r"[^\p{L}0-9]+", " "))
    return F.regexp_replace(F.regexp_replace(plain, NAMED, "licensed under "), VERSION, " ")


def sentence_ids(text: Column) -> Column:
    """Identifiers of the known sentences of a text, in order."""
    said = {re.sub(VERSION, " ", s): name for name, sentences in SENTENCES.items() for s in sentences}
    known = F.create_map(*[F.lit(x) for pair in said.items() for x in pair])
    look_up = lambda parts: F.filter(F.transform(F.filter(parts, lambda s: s.rlike(HINTS)), lambda s: known[normalised(s)]), lambda i: i.isNotNull())
    # A line break ends a sentence only between lines that each stand alone, so try both readings.
    parts = F.filter(F.split(F.lower(text), SENTENCE_END), lambda s: s.rlike(HINTS))
    whole = F.transform(parts, lambda s: F.struct(s.alias("part"), known[normalised(s)].alias("id")))
    found = F.flatten(F.transform(whole, lambda w: F.when(w["id"].isNotNull(), F.array(w["id"])).otherwise(look_up(F.split(w["part"], "\n")))))
    return F.when(F.lower(text).rlike(HINTS), found).otherwise(F.array().cast("array<string>"))


def licences_of(ids: Column) -> Column:
    """Apply the rules in order to a list of identifiers; returns (licences, unmatched).

    "All rights reserved" right before a licence belongs to its copyright line and is taken with it.
    """
    rules = F.array(*[F.struct(F.lit(name).alias("licence"), F.lit("".join(f"<{i}>" for i in seq)).alias("ids")) for name, seq in RULES])
    start = F.struct(F.array().cast("array<string>").alias("licences"), F.concat(F.lit(""), F.array_join(F.transform(ids, lambda i: F.concat(F.lit("<"), i, F.lit(">"))), "")).alias("rest"))
    return F.aggregate(rules, start, lambda state, rule: F.when(F.contains(state["rest"], rule["ids"]), F.struct(
        F.array_union(state["licences"], F.array(rule["licence"])).alias("licences"),
        F.replace(F.replace(state["rest"], F.concat(F.lit("<reserved>"), rule["ids"]), F.lit("|")), rule["ids"], F.lit("|")).alias("rest"))).otherwise(state))


def licence_scan(docs: DataFrame, text: str = "text") -> DataFrame:
    """Append ``sentence_ids`` and ``licences``; columns with these names are replaced."""
    found = docs.withColumn("sentence_ids", F.coalesce(sentence_ids(F.col(text)), F.array().cast("array<string>")))
    return found.withColumn("licences", F.when(F.size("sentence_ids") > 0, licences_of(F.col("sentence_ids"))["licences"])
                            .otherwise(F.array().cast("array<string>")))
