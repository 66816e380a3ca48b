"""Find licences in documents: by the phrases that name them and by the wording of their notices.

An index holds where the rarest words of each phrase and notice stand in it;
how rare a word is follows from all documents. A document's own rare words are
looked up there. Subtracting the two places gives the place where the phrase or
notice would begin. A phrase must then stand there word by word. A notice may be
edited: many of its rare words must agree on one place, give or take a few
words, and its key phrases must stand there too.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.common import read_documents
from larder.llm.decontaminate import words
from larder.session import cut_lineage

#: Phrases that name a licence, with its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


@dataclass(frozen=True)
class Notice:
    """Wording by which a licence is granted; ``keys`` are phrases of it that must not be missing."""

    label: str
    text: str
    keys: tuple[str, ...]


NOTICES = (
    Notice(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
        ("permission is hereby granted free of charge", "to deal in the software without restriction"),
    ),
    Notice(
        "apache",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0. Unless required by applicable law or agreed to in writing, software "
        "distributed under the License is distributed on an \"AS IS\" BASIS",
        ("you may not use this file except in compliance with the license", "apache org licenses license 2 0"),
    ),
    Notice(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
        ("redistribute it and or modify it under the terms of the gnu general public license",),
    ),
    Notice(
        "lgpl",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
        "License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version",
        ("redistribute it and or modify it under the terms of the gnu lesser general public license",),
    ),
    Notice(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer",
        ("redistribution and use in source and binary forms", "must retain the above copyright notice"),
    ),
    Notice(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies",
        ("distribute this software for any purpose with or without fee is hereby granted",),
    ),
    Notice(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/",
        ("subject to the terms of the mozilla public license",),
    ),
    Notice(
        "cc-by",
        "This work is licensed under a Creative Commons Attribution 4.0 International License. To view a copy of this license, "
        "visit http://creativecommons.org/licenses/by/4.0/",
        ("creative commons attribution 4 0",),
    ),
)
#: Rare words of a notice that are indexed, the share of their weight that must be found, and words by which they may be off.
RARE, LEAST_SHARE, DRIFT = 12, 0.6, 6


def _split(text: str) -> list[str]:
    return re.findall("[0-9a-z]+", text.lower())


def _rarity(documents: DataFrame, terms: list[str]) -> dict[str, float]:
    """Inverse document frequency of ``terms`` over all documents."""
    own = F.array_intersect(words(F.col("text")), F.array(*map(F.lit, terms)))
    found = {row.term: row["count"] for row in documents.select(F.explode(own).alias("term")).groupBy("term").count().collect()}
    n = documents.count()
    return {term: math.log((n + 2) / (found.get(term, 0) + 1)) for term in terms}


def _starts(phrase: str, rarity: dict[str, float]) -> Column:
    """Places of ``phrase`` in ``own``, looked up by its rarest word among ``rare``."""
    parts = phrase.split()
    at = max(range(len(parts)), key=lambda k: rarity[parts[k]])
    there = lambda r: (r.term == parts[at]) & (r.at >= at) & (F.slice("own", F.greatest(r.at - at, F.lit(0)) + 1, len(parts)) == F.array(*map(F.lit, parts)))
    return F.transform(F.filter("rare", there), lambda r: F.struct(F.lit(phrase).alias("term"), (r.at - at).alias("at")))


def find_licences(documents: DataFrame, phrases: dict[str, str] = PHRASES, notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """Licences of every document.

    Returns ``doc_id``, ``n_words``, ``named`` (structs ``term`` and ``at``: every place
    where one of ``phrases`` stands, by its first word), ``noticed`` (sorted labels of
    the ``notices`` found) and ``score``: 1 if a phrase is found, else the largest share
    of a notice's rare words that stand together, weighted by rarity. Null and
    empty texts have no words and a score of 0. Repeated rows are judged each by
    itself. Other columns are ignored.
    """
    spark, texts = documents.sparkSession, [_split(notice.text) for notice in notices]
    keys = sorted({key for notice in notices for key in notice.keys})
    rarity = _rarity(documents, sorted({term for text in [*texts, *map(str.split, [*phrases, *keys])] for term in text}))
    index = []
    for n, (notice, text) in enumerate(zip(notices, texts)):
        rare = sorted(range(len(text)), key=lambda k: (-rarity[text[k]], k))[:RARE]
        total = sum(rarity[text[k]] for k in rare)
        index += [(text[k], n, k, rarity[text[k]] / total, 0) for k in rare]
        for key in notice.keys:
            size = len(key.split())
            index += [(key, n, k, 0.0, 1) for k in range(len(text)) if text[k : k + size] == key.split()]
    rare = {term for term, *_ in index if " " not in term} | {max(p.split(), key=rarity.get) for p in [*phrases, *keys]}

    placed = F.transform("own", lambda word, at: F.when(word.isin(sorted(rare)), F.struct(word.alias("term"), at.alias("at"))))
    looked = documents.select("doc_id", words(F.col("text")).alias("own")).withColumn("rare", F.array_compact(placed))
    looked = cut_lineage(looked.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.size("own").cast("long").alias("n_words"),
        F.concat(*(_starts(phrase, rarity) for phrase in phrases)).alias("named"),
        F.concat("rare", *(_starts(key, rarity) for key in keys)).alias("found"),
    ))

    # The index is as large as the notices, whatever the documents.
    table = F.broadcast(spark.createDataFrame(index, "term string, notice int, place int, weight double, key int"))
    shifts = looked.select("row", F.inline("found")).join(table, "term").withColumn("cell", F.floor((F.col("at") - F.col("place")) / DRIFT))
    # Cells overlap by half, so that words a few places off share one.
    shifts = shifts.withColumn("cell", F.explode(F.array(F.col("cell"), F.col("cell") + 1)))
    places = shifts.groupBy("row", "notice", "cell", "place", "key").agg(F.first("weight").alias("weight"))
    together = places.groupBy("row", "notice", "cell").agg(F.sum("weight").alias("share"), F.sum("key").alias("keys"))
    needed = F.array(*(F.lit(len(notice.keys)) for notice in notices))[F.col("notice")]
    label = F.array(*(F.lit(notice.label) for notice in notices))[F.col("notice")]
    fits = (F.col("share") >= LEAST_SHARE) & (F.col("keys") >= needed)
    noticed = together.groupBy("row").agg(F.array_sort(F.collect_set(F.when(fits, label))).alias("noticed"), F.max("share").alias("share"))
    return looked.join(noticed, "row", "left").select(
        "doc_id", "n_words", "named",
        F.coalesce("noticed", F.array().cast("array<string>")).alias("noticed"),
        F.when(F.size("named") > 0, 1.0).otherwise(F.least(F.coalesce("share", F.lit(0.0)), F.lit(1.0))).alias("score"),
    )


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the licences of every document in a folder's ``documents``."""
    found = find_licences(read_documents(spark, folder))
    labels = F.create_map(*(F.lit(x) for pair in PHRASES.items() for x in pair))
    base = F.array_distinct(F.transform("named", lambda p: labels[p.term]))
    listed = lambda labels: F.concat_ws(",", F.array_sort(labels))
    return found.select(
        "doc_id", "n_words", F.size("named").cast("long").alias("n_base"),
        F.array_min("named.at").cast("long").alias("first_word"), F.array_max("named.at").cast("long").alias("last_word"),
        listed(base).alias("base_labels"), listed(F.array_union(base, "noticed")).alias("labels"), "score",
    )
