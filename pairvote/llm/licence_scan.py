"""Finding licence notices in texts and naming their licence family.

Lines are joined to paragraphs, as notices are often wrapped, and paragraphs are cut where a
sentence or a family's name ends, so that a part names one family at most. A logistic regression
over word n-grams judges each part that shares a telling term with any notice. It is trained on
pieces of well-known notices and, as the class 'unknown', on sentences that use the same words
otherwise, on pieces that several families' notices have, and on notices whose words are out of
order. Held-out 'unknown' paragraphs set the probability above which a family is believed,
between 0.5 and 0.9, and it is reported only if the paragraph shares enough word pairs with one
of that family's notices.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate, groupby

import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.functions import pandas_udf

from pairvote.llm.tables import numbered, text_or_empty

UNKNOWN = "unknown"

#: Notices by licence family, as they appear in files and on pages, without version numbers.
NOTICES = {
    "AGPL": (
        "Licensed under the GNU Affero General Public License", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Affero General Public License",
    ),
    "Apache": (
        "Licensed under the Apache License, Version", "you may not use this file except in compliance with the License", "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE",
        'Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS',
        "See the License for the specific language governing permissions and limitations under the License", "Released under the Apache License",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met", "Released under the BSD License", "Licensed under the BSD License",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software",
    ),
    "Boost": (
        "Distributed under the Boost Software License, Version", "Licensed under the Boost Software License",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license",
    ),
    "CC BY": ("Licensed under CC BY", "This work is licensed under a Creative Commons Attribution International License", "Creative Commons Attribution License"),
    "CC BY-NC": ("Licensed under CC BY-NC", "This work is licensed under a Creative Commons Attribution-NonCommercial International License", "Creative Commons Attribution-NonCommercial License"),
    "CC BY-NC-ND": ("Licensed under CC BY-NC-ND", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives International License", "Creative Commons Attribution-NonCommercial-NoDerivatives License"),
    "CC BY-NC-SA": ("Licensed under CC BY-NC-SA", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike International License", "Creative Commons Attribution-NonCommercial-ShareAlike License"),
    "CC BY-ND": ("Licensed under CC BY-ND", "This work is licensed under a Creative Commons Attribution-NoDerivatives International License", "Creative Commons Attribution-NoDerivatives License"),
    "CC BY-SA": ("Licensed under CC BY-SA", "This work is licensed under a Creative Commons Attribution-ShareAlike International License", "Creative Commons Attribution-ShareAlike License"),
    "CC0": (
        "Licensed under CC0 Universal", "This work is marked with CC0", "Creative Commons CC0 Universal Public Domain Dedication", "Released under CC0",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work",
    ),
    "EPL": (
        "Licensed under the Eclipse Public License", "This program and the accompanying materials are made available under the terms of the Eclipse Public License",
        "Released under the Eclipse Public License",
    ),
    "GPL": (
        "Licensed under the GNU General Public License, version", "This work is licensed under the GNU General Public License, version", "Released under the GNU General Public License",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License",
    ),
    "ISC": ("Released under the ISC License", "Licensed under the ISC License", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    "LGPL": (
        "Licensed under the GNU Lesser General Public License", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation", 
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
    ),
    "MIT": (
        "Released under the MIT License", "Licensed under the MIT License", "This project is licensed under the MIT License", 
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    ),
    "MPL": ("This Source Code Form is subject to the terms of the Mozilla Public License", "Licensed under the Mozilla Public License"),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain", "Released under the Unlicense", "For more information, please refer to https://unlicense.org",
        "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means",
    ),
    "zlib": (
        "Released under the zlib License", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software",
        "The origin of this software must not be misrepresented; you must not claim that you wrote the original software",
    ),
}

#: Short names of the families. The first group says enough by itself, the second only within a phrase.
SHORT_NAMES = {
    "AGPL": ("AGPL", "AGPLv", "GNU AGPL"), "GPL": ("GPL", "GPLv", "GNU GPL"), "LGPL": ("LGPL", "LGPLv", "GNU LGPL"), "MPL": ("MPL", "MPLv", "Mozilla Public License"),
    "EPL": ("EPL", "EPLv", "Eclipse Public License"), "Unlicense": ("Unlicense",), "CC0": ("CC0",),
    "CC BY": ("CC BY",), "CC BY-NC": ("CC BY-NC",), "CC BY-NC-ND": ("CC BY-NC-ND",), "CC BY-NC-SA": ("CC BY-NC-SA",), "CC BY-ND": ("CC BY-ND",), "CC BY-SA": ("CC BY-SA",),
}
NAMES_IN_PHRASES = {"Apache": ("Apache",), "BSD": ("BSD", "BSD Clause"), "Boost": ("BSL", "Boost", "Boost Software"), "ISC": ("ISC",), "MIT": ("MIT",), "zlib": ("zlib",)}
PHRASES = ("SPDX-License-Identifier: {}", "{} License", "{} licensed", "License: {}", "Licence: {}", "Dual licensing: {}", "Licensed under {}", "Distributed under the {}", "Released under the {}", "under the terms of the {}", "under the {} license", "or {} license")

#: Sentences with the same words that grant nothing.
OTHER_SENTENCES = (
    "She renewed her driving licence last week", "The city issued a license to sell food at the market", "All rights reserved", "Copyright of the photographs belongs to the museum",
    "The licence fee was raised again this year", "He was given permission to leave the building", "The software is free for students", "Please read the terms and conditions before you buy",
    "A new public library opened under the bridge", "The court found that the copyright had expired", "The general public was invited to the work", "Version two of the program was released under pressure",
    "The pilot lost his license after the accident", "Permission to use the hall must be obtained in writing", "The restaurant was licensed under an old law", "This notice is subject to change without warning",
    "The source of the river lies under the mountain", "Creative people need common ground", "Redistribution of wealth was the subject of the debate", "They study and work at the MIT campus in Massachusetts",
    "Please send a cc by mail to everyone in the office", "The eclipse was seen by the general public", "The new software gave sales a boost", "The photographs are in the public domain", "The archive is unpacked with zlib",
)

#: Names of families that name something else, as far as a part of a sentence shows them.
OTHER_MENTIONS = ("the {}", "at the {}", "of the {}", "by {}", "with {}", "They met the {}", "It was built by the {}")

#: Words that say nothing about licences, not even in pairs.
FUNCTION_WORDS = frozenset("a all an and any are as at be by for from in is it may must not of on or other that the their this to under with you".split())

#: Letters make a word; only in CC0 does a digit belong to the name.
WORD = "cc0|[a-z]+"

#: Where a part of a paragraph ends: after a sentence, or after a family's name and what belongs to it.
PART_END = re.compile(
    r"[.!?](?=\s)|\b(?:GNU\s+(?:(?:Lesser|Library|Affero)\s+)?General\s+Public|(?:Mozilla|Eclipse)\s+Public|Boost\s+Software|Creative\s+Commons\s+Attribution(?:\W+(?:NonCommercial|ShareAlike|NoDerivatives|NoDerivs))*"
    r"|(?-i:CC)\W+BY(?:\W+(?:NC|SA|ND)\b)*|CC0|[AL]?GPL|[EM]PL|Apache|BS[DL]|MIT|ISC|zlib|Unlicense)(?:v?[\d.]*\d\+?)?(?:\W+(?:(?:v|version\s+)?\d[\d.]*\b|International|Unported|Software(?=\s+Licen)|Clause|Licen[sc]ed?\b))*",
    re.IGNORECASE,
)

#: Identifiers after the first of an expression such as 'MIT OR Apache-2.0' are read as if the tag stood before each.
IDENTIFIER_TAG = "SPDX-License-Identifier:"
NEXT_IDENTIFIER = re.compile(r"[\s)]+(?:OR|AND)[\s(]+")

#: At most so many words are judged together. A window begins at least every half of that.
WINDOW = 60

#: A window of the last words of a part sees a name without what comes long before it.
LAST_WORDS = 10


def phrased_names() -> list[tuple[str, str]]:
    """(family, notice) for the short names, alone and in phrases."""
    alone = [(family, name) for family, names in SHORT_NAMES.items() for name in names]
    return alone + [(family, phrase.format(name)) for family, names in (SHORT_NAMES | NAMES_IN_PHRASES).items() for name in names for phrase in PHRASES]


def all_notices() -> list[tuple[str, str]]:
    """(family, notice) of all notices, long and short."""
    return [(family, notice) for family, notices in NOTICES.items() for notice in notices] + phrased_names()


def telling_terms() -> str:
    """A pattern for the word pairs and single-word names of all notices, but for pairs of function words.

    Parts without a match have at most phrases such as 'under the' in common with a notice. The
    terms are grouped by their first letter, so that few are tried at each word.
    """
    followers: dict[str, set[str]] = {}
    alone = set()
    for _, notice in all_notices():
        parts = re.findall(WORD, notice.lower())
        alone.update(parts if len(parts) == 1 else ())
        for first, second in zip(parts, parts[1:]):
            if not {first, second} <= FUNCTION_WORDS:
                followers.setdefault(first, set()).add(second)
    pairs = (f"{first}[^a-zA-Z]++(?:{'|'.join(sorted(seconds))})" for first, seconds in followers.items())
    by_letter = groupby(sorted([*alone, *pairs]), lambda term: term[0])
    terms = (f"[{letter}{letter.upper()}](?:{'|'.join(term[1:] for term in found)})" for letter, found in by_letter)
    return f"(?i)(?<![a-zA-Z])(?:{'|'.join(terms)})(?![a-zA-Z])"


def windows(text: str) -> Iterator[tuple[int, int, str]]:
    """(part, line, paragraph): windows over the parts of all paragraphs, with the line where each begins.

    A notice can follow other words without a full stop, so every line of a part begins a
    window. Of windows with the same number ``part``, the first that is a notice is the whole one.

    Lines without letters or digits, such as the bare comment signs in a file's header, end a
    paragraph. A heading like 'License' belongs to the paragraph that follows.
    """
    part = 0
    heading: list[tuple[int, str]] = []
    for has_words, lines in groupby(enumerate(re.split(r"\r\n?|\n", text)), lambda line: re.search(r"[^\W_]", line[1]) is not None):
        if not has_words:
            continue
        paragraph = heading + list(lines)
        if not heading and len(paragraph) == 1 and re.fullmatch(r"\W*(?:\w+\W+)?licen[sc](?:e|es|ing)\W*", paragraph[0][1], re.IGNORECASE):
            heading = paragraph
            continue
        heading = []
        joined = " ".join(line for _, line in paragraph)
        starts = [0, *accumulate(len(line) + 1 for _, line in paragraph)]
        begin, tagged = 0, False
        for end in [*(match.end() for match in PART_END.finditer(joined)), len(joined)]:
            following = NEXT_IDENTIFIER.match(joined, begin, end) if tagged else None
            tagged = following is not None or IDENTIFIER_TAG in joined[begin:end]
            tag, begin = (f"{IDENTIFIER_TAG} ", following.end()) if following else ("", begin)
            found = [(match.start() + begin, match.end() + begin) for match in re.finditer(WORD, joined[begin:end], re.IGNORECASE)]
            line_of = [bisect_right(starts, first) - 1 for first, _ in found]
            new_lines = (k for k in range(1, len(found)) if line_of[k] != line_of[k - 1])
            for k in sorted({*range(0, len(found), WINDOW // 2), *new_lines, max(len(found) - LAST_WORDS, 0)}) if found else ():
                yield part + k // WINDOW, paragraph[line_of[k]][0], tag + joined[found[k][0] : found[min(k + WINDOW, len(found)) - 1][1]]
            part += len(found) // WINDOW + 1
            begin = end


def text_windows(text: str) -> Column:
    """The result of :func:`windows` for each text of a column."""

    def cut(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: [{"part": part, "line": line, "paragraph": words} for part, line, words in windows(text)])

    return pandas_udf(cut, "array<struct<part:int,line:int,paragraph:string>>")(text)


def words(text: Column) -> Column:
    """Lower-case words; numbers and punctuation only separate them."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def sequences(words: Column, length: int) -> Column:
    """All runs of ``length`` words."""
    return F.when(F.size(words) < length, F.array().cast("array<string>")).otherwise(
        F.transform(F.sequence(F.lit(1), F.greatest(F.size(words) - length + 1, F.lit(1))), lambda at: F.array_join(F.slice(words, at, length), " "))
    )


def features(paragraphs: DataFrame) -> DataFrame:
    """Adds to rows with ``paragraph``: its words, and as ``terms`` all its single words, pairs and triples."""
    counted = paragraphs.withColumn("words", words(F.col("paragraph")))
    return counted.withColumn("terms", F.concat("words", sequences(F.col("words"), 2), sequences(F.col("words"), 3)))


def training_paragraphs(seed: int = 5, pieces: int = 12) -> list[tuple[str, str, bool]]:
    """(paragraph, family, held_out): notices whole and in pieces, and what is to be told apart from them."""
    draw = random.Random(seed)
    rows = [(notice, family, False) for family, notice in phrased_names()] * 4
    plain = lambda text: f" {' '.join(re.findall(WORD, text.lower()))} "
    known = {family: [plain(notice) for notice in notices] for family, notices in NOTICES.items()}
    whole = [plain(notice) for _, notice in all_notices()]
    for family, notices in NOTICES.items():
        for notice in notices:
            parts = notice.split()
            rows += [(notice, family, False)] * 4
            for k in range(pieces):
                kept = draw.randint(min(len(parts), 5), len(parts))
                start = draw.randint(0, len(parts) - kept)
                piece = notice if len(parts) < 6 or family.startswith("CC BY") else " ".join(parts[start : start + kept])
                shared = piece != notice and any(plain(piece) in other for name, others in known.items() if name != family for other in others)
                rows.append((piece, UNKNOWN if shared else family, k % 4 == 0))
                mixed = " ".join(draw.sample(parts, len(parts)))
                if not any(notice in plain(mixed) for notice in whole):
                    rows.append((mixed, UNKNOWN, k % 4 == 0))
    rows += [(mention.format(name), UNKNOWN, False) for mention in OTHER_MENTIONS for names in NAMES_IN_PHRASES.values() for name in names] * 4
    for sentence in OTHER_SENTENCES:
        parts = sentence.split()
        rows += [(" ".join(parts[draw.randint(0, 2) :] + draw.choice(OTHER_SENTENCES).split()), UNKNOWN, k % 4 == 0) for k in range(pieces)] + [(sentence, UNKNOWN, False)] * 4
    return rows


def train(spark: SparkSession) -> tuple[PipelineModel, list[str], float]:
    """The fitted model, its class names, and the least probability at which a family is believed."""
    names = [*NOTICES, UNKNOWN]
    labelled = features(spark.createDataFrame([(text, float(names.index(family)), held) for text, family, held in training_paragraphs()], "paragraph string, label double, held_out boolean").coalesce(1)).cache()
    steps = [CountVectorizer(inputCol="terms", outputCol="features", binary=True), LogisticRegression(family="multinomial", regParam=0.001, elasticNetParam=0.5, maxIter=60)]
    model = Pipeline(stages=steps).fit(labelled.where("not held_out"))
    judged = model.transform(labelled.where("held_out and label = %d" % names.index(UNKNOWN)))
    sure = judged.agg(F.max(F.array_max(F.slice(vector_to_array("probability"), 1, len(NOTICES))))).first()[0]
    labelled.unpersist()
    return model, names, min(max(sure, 0.5), 0.9)


def find_licences(docs: DataFrame, least_shared: float = 0.6) -> DataFrame:
    """(doc_id, licences, notices) for every row, from its whole text.

    ``licences`` has the families found, sorted; ``notices`` has (line, family, probability,
    shared) in order, where ``line`` is the one in which the notice begins and ``shared`` is the
    part of the paragraph's word pairs that occur in
    notices of the family, or of a notice's pairs that occur in the paragraph. Both are empty where nothing is found, as in null and empty texts.
    Repeated rows and null ids keep rows of their own; columns other than ``doc_id`` and
    ``text`` are ignored.
    """
    model, names, sure = train(docs.sparkSession)
    texts = numbered(docs.select("doc_id", text_or_empty().alias("text")), "row")
    telling = telling_terms()
    cut = texts.where(F.col("text").rlike(telling)).select("row", F.inline(text_windows("text")))
    judged = model.transform(features(cut.where(F.col("paragraph").rlike(telling))))
    family = F.element_at(F.array(*map(F.lit, names)), (F.col("prediction") + 1).cast("int"))
    found = judged.select("row", "part", "line", F.length("paragraph").alias("size"), family.alias("family"), F.array_max(vector_to_array("probability")).alias("probability"), sequences(F.col("words"), 2).alias("pairs"), "words")
    templates = features(docs.sparkSession.createDataFrame(all_notices(), "family string, paragraph string")).select(
        "family", F.when(F.size("words") == 1, F.col("words")).otherwise(sequences(F.col("words"), 2)).alias("notice")
    )
    common = F.size(F.array_intersect(F.concat("words", "pairs"), "notice"))
    shared = common / F.greatest(F.least(F.size(F.array_distinct("pairs")), F.size(F.array_distinct("notice"))), F.lit(1))
    confirmed = (
        found.where((F.col("family") != UNKNOWN) & (F.col("probability") > sure)).join(F.broadcast(templates), "family")
        .groupBy("row", "part", "line", "size", "family", "probability").agg(F.max(shared).alias("shared")).where(F.col("shared") >= least_shared)
        .groupBy("row", "part").agg(F.min(F.struct("line", -F.col("size"), "family", "probability", "shared")).alias("whole")).select("row", "whole.*")
    )
    by_row = confirmed.groupBy("row").agg(
        F.array_sort(F.collect_set("family")).alias("licences"), F.array_sort(F.collect_list(F.struct("line", "family", "probability", "shared"))).alias("notices")
    )
    none = lambda name: F.coalesce(F.col(name), F.array().cast(by_row.schema[name].dataType)).alias(name)
    return texts.select("doc_id", "row").join(by_row, "row", "left").select("doc_id", none("licences"), none("notices"))
