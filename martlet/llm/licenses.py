"""Licence scans by sentence rules.

Known licence sentences have identifiers, and a licence is an ordered rule over such identifiers. A
document's sentences are normalised (lower case, letters and digits only) and looked up; the
identifiers found, in order, are matched against the rules. Sentences may run over several lines, with
or without comment marks, and a line of its own may be one. The tables are small constants, so the
lookup is a broadcast join and only sentences that are known pass through the one shuffle.

Null, empty and blank texts hold no licence. Repeated rows get the same verdict each. Columns other
than the id and the text are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _notices(*names: str) -> list[str]:
    """Short notices that name a licence."""
    subjects = ("", "this work is ", "this project is ", "this software is ", "this program is ", "this file is ", "this code is ")
    return [f"{who}{verb} under {the}{name}" for name in names for who in subjects for verb in ("licensed", "released", "distributed") for the in ("", "the ", "a ")]


def _gnu(name: str, version: str, dated: str) -> list[str]:
    """Notices, title and one-sentence grants of a GNU licence in one version."""
    grant = f"you can redistribute it and or modify it under the terms of the {name}"
    published = f"{grant} as published by the free software foundation"
    return [
        *_notices(f"{name} version {version}", f"{name} v{version}"), f"{name} version {version} {dated}",
        f"{grant} version {version}", f"this program is free software {grant} version {version}",
        f"{published} either version {version} of the license or at your option any later version",
        f"{published} version {version} of the license", f"{published} version {version}",
    ]


_GPL, _LGPL, _AGPL = "gnu general public license", "gnu lesser general public license", "gnu affero general public license"
_PUBLISHED = "you can redistribute it and or modify it under the terms of the {} as published by the free software foundation"
_CC = "creative commons attribution"

#: Licence sentences by identifier, as normalised by :func:`normalised`. Public licence and header texts.
SENTENCES = {
    "mit-name": ["the mit license", "mit license", "the mit license mit", *_notices("mit license")],
    "mit-grant": [
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction" + rest
        for rest in ("", " including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions")
    ],
    "mit-notice": ["the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"],
    "as-is": [
        "the software is provided as is without warranty of any kind express or implied" + rest
        for rest in ("", " including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement")
    ],
    "isc-name": ["isc license", "the isc license", *_notices("isc license")],
    "isc-grant": [
        f"permission to use copy modify {also} distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies"
        for also in ("and or", "and")
    ],
    "apache2-name": [
        *_notices("apache license version 2 0", "apache license version 2", "apache license 2 0"), "licensed under the apache license version 2 0 the license",
        "apache license version 2 0 january 2004", "apache license version 2 0 january 2004 http www apache org licenses",
    ],
    "apache2-use": ["you may not use this file except in compliance with the license"],
    "mpl2-name": [
        "this source code form is subject to the terms of the mozilla public license v", "this source code form is subject to the terms of the mozilla public license v 2 0",
        "mozilla public license version 2 0", *_notices("mozilla public license version 2 0", "mozilla public license 2 0"),
    ],
    "gpl2-name": _gnu(_GPL, "2", "june 1991"),
    "gpl3-name": _gnu(_GPL, "3", "29 june 2007"),
    "lgpl2.1-name": _gnu(_LGPL, "2 1", "february 1999"),
    "lgpl3-name": _gnu(_LGPL, "3", "29 june 2007"),
    "agpl3-name": _gnu(_AGPL, "3", "19 november 2007"),
    # With a semicolon before the version, the version is a sentence of its own.
    "gpl-terms": [_PUBLISHED.format(_GPL)],
    "lgpl-terms": [_PUBLISHED.format(_LGPL)],
    "agpl-terms": [_PUBLISHED.format(_AGPL)],
    **{
        f"version-{v}": [f"either version {n} of the license or at your option any later version", f"version {n} of the license", f"version {n}"]
        for v, n in (("2", "2"), ("2.1", "2 1"), ("3", "3"))
    },
    "gpl-hope": [
        f"this {what} is distributed in the hope that it will be useful but without any warranty" for what in ("program", "library")
    ],
    "bsd-grant": ["redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"],
    "bsd-ads": ["all advertising materials mentioning features or use of this software must display the following acknowledgement"],
    # The name in this sentence may end in a mark, as "Inc." does.
    "bsd-names": [
        f"{who}nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission"
        for who in ("neither the name of the copyright holder ", "")
    ],
    "cc-by-nc4-name": [*_notices("cc by nc 4 0", "cc by nc 4", f"{_CC} noncommercial 4 0 international license")],
    "cc-by-sa4-name": [*_notices("cc by sa 4 0", "cc by sa 4", f"{_CC} sharealike 4 0 international license")],
    "cc-by4-name": [*_notices("cc by 4 0", "cc by 4", f"{_CC} 4 0 international license")],
    "reserved": ["all rights reserved"],
}

#: (licence, kind, identifiers that must follow one another in this order). Of the rules for one licence, and of those that start
#: at the same sentence, the first one counts.
RULES = [
    ("MIT", "permissive", ["mit-grant", "mit-notice", "as-is"]),
    ("MIT", "permissive", ["mit-grant", "as-is"]),
    ("MIT", "permissive", ["mit-grant"]),
    ("MIT", "permissive", ["mit-name"]),
    ("ISC", "permissive", ["isc-grant"]),
    ("ISC", "permissive", ["isc-name"]),
    ("Apache-2.0", "permissive", ["apache2-name", "apache2-use"]),
    ("Apache-2.0", "permissive", ["apache2-name"]),
    ("MPL-2.0", "copyleft", ["mpl2-name"]),
    *[
        (name, "copyleft", ids)
        for name, key, version in (
            ("GPL-2.0", "gpl", "2"), ("GPL-3.0", "gpl", "3"), ("LGPL-2.1", "lgpl", "2.1"), ("LGPL-3.0", "lgpl", "3"), ("AGPL-3.0", "agpl", "3")
        )
        for ids in (
            [f"{key}{version}-name", "gpl-hope"], [f"{key}{version}-name"],
            [f"{key}-terms", f"version-{version}", "gpl-hope"], [f"{key}-terms", f"version-{version}"],
        )
    ],
    ("BSD-4-Clause", "permissive", ["bsd-grant", "bsd-ads"]),
    ("BSD-3-Clause", "permissive", ["bsd-grant", "bsd-names"]),
    ("BSD-2-Clause", "permissive", ["bsd-grant"]),
    ("CC-BY-NC-4.0", "non-commercial", ["cc-by-nc4-name"]),
    ("CC-BY-SA-4.0", "copyleft", ["cc-by-sa4-name"]),
    ("CC-BY-4.0", "permissive", ["cc-by4-name"]),
    ("Proprietary", "reserved", ["reserved"]),
]


def normalised(sentence: Column) -> Column:
    """Lower case, with every run of other characters than letters and digits as one space."""
    return F.btrim(F.regexp_replace(F.lower(sentence), "[^\\p{L}\\p{N}]+", " "))


def _lines(sentence: Column) -> Column:
    """The lines of a sentence; the first one with text also holds the whole sentence if that has more lines."""
    lines = F.split(sentence, "\n")
    start = F.when(F.rlike(lines[0], F.lit("[\\p{L}\\p{N}]")), 0).otherwise(1)
    return F.transform(lines, lambda line, i: F.struct(line.alias("line"), F.when((i == start) & (F.size(lines) > start + 1), sentence).alias("whole")))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per licence found in a document: doc_id, license, kind, sentence_ids and its first sentence's number.

    Documents without a licence sentence give no row.
    """
    spark = docs.sparkSession
    known = spark.createDataFrame([(s, k) for k, ss in SENTENCES.items() for s in ss], "sentence string, sentence_id string")
    # A sentence ends at a mark that white space follows, or at a line without letters and digits. Its lines are numbered.
    ends = "\\n(?=[^\\p{L}\\p{N}\\n]*(?:\\n|$))|(?<=[.!?;:])\\s+"
    rows = docs.where(F.col("text").isNotNull()).select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    numbered = F.flatten(F.transform(F.split("text", ends), lambda s: _lines(s)))
    sentences = rows.select("doc_id", "row", F.posexplode(numbered).alias("place", "found"))
    sentences = sentences.select("doc_id", "row", "place", F.explode(F.array("found.line", "found.whole")).alias("raw")).where("raw IS NOT NULL")
    hits = (
        sentences.select("doc_id", "row", "place", normalised(F.col("raw")).alias("sentence"))
        .withColumn("sentence", F.regexp_replace("sentence", "^neither the name of .+ nor the names of", "neither the name of the copyright holder nor the names of"))
        .join(F.broadcast(known), "sentence")
        .groupBy("row", "doc_id")
        .agg(F.sort_array(F.collect_set(F.struct("place", "sentence_id"))).alias("hits"))
    )
    # Rights reserved right above a licence belong to its copyright line.
    above = lambda h, i: (h["sentence_id"] == "reserved") & F.coalesce(
        (F.get("hits", i + 1)["sentence_id"] != "reserved") & (F.get("hits", i + 1)["place"] <= h["place"] + 3), F.lit(False)
    )
    hits = hits.withColumn("hits", F.filter("hits", lambda h, i: ~above(h, i)))
    path = F.concat(F.lit("|"), F.array_join(F.col("hits.sentence_id"), "|"), F.lit("|"))
    # The number of known sentences before the first place where a rule's identifiers stand in a row.
    before = lambda ids: F.regexp_count(F.substring_index(path, f"|{'|'.join(ids)}|", 1), F.lit("\\|"))
    found = F.array(*[
        F.when(
            F.contains(path, F.lit(f"|{'|'.join(ids)}|")),
            F.struct(
                F.lit(name).alias("license"), F.lit(kind).alias("kind"), F.array(*map(F.lit, ids)).alias("sentence_ids"),
                F.get(F.col("hits.place"), before(ids)).alias("sentence"),
            ),
        )
        for name, kind, ids in RULES
    ])
    matches = hits.select("row", "doc_id", F.filter(found, lambda m: m.isNotNull()).alias("found"))
    for same in ("sentence", "license"):
        matches = matches.withColumn("found", F.filter("found", lambda m, i: F.array_position(f"found.{same}", m[same]) == i + 1))
    return matches.select("doc_id", F.inline("found"))
