"""Finding licence notices by a positional index of rare words.

A template is a name or a passage of a public licence with a key phrase that
must stand word for word. The index has postings (word, template, offset) of
the two rarest words of every key phrase, by how many documents of the
collection have them. A file looks up only those of its own words that can
belong to a whole key phrase; each posting votes for the word at which the
template would start. Where both rare words vote for one place, the key phrase
is verified there. Every verified phrase is kept; its score is the share of the
template's words that stand in their places. All this happens inside the
file's row, without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termsim.llm.tables import free_name, other_columns

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_MATCHES = "array<struct<label:string,start:bigint,score:double>>"


@dataclass(frozen=True)
class Template:
    """A passage of a licence; the key phrase (two words or more) defaults to all of it."""

    label: str
    text: str
    key_phrase: str = ""

    @property
    def words(self) -> list[str]:
        return re.findall(WORD, self.text.lower())

    @property
    def key_words(self) -> list[str]:
        return re.findall(WORD, (self.key_phrase or self.text).lower())

    @property
    def key_offset(self) -> int:
        words, key = self.words, self.key_words
        return next(i for i in range(len(words)) if words[i : i + len(key)] == key)


# Names of licences, as files mention them.
NAMES = (
    Template("gpl", "gnu general public license"),
    Template("apache", "apache license"),
    Template("cc-by", "cc by"),
    Template("mit", "mit license"),
)
# Passages of the licences' own texts and of the notices they recommend.
NOTICES = (
    Template("all-rights-reserved", "All rights reserved"),
    Template(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at",
        "Apache License, Version 2.0",
    ),
    Template(
        "gpl-3.0",
        "Licensed under the GNU General Public License, version 3",
        "GNU General Public License, version 3",
    ),
    Template(
        "gpl-notice",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
        "later version.",
        "under the terms of the GNU General Public License as published by the Free Software Foundation",
    ),
    Template("lgpl", "GNU Lesser General Public License"),
    Template("agpl", "GNU Affero General Public License"),
    Template("cc-by-nc", "Licensed under CC BY-NC 4.0", "CC BY-NC"),
    Template("cc-by-sa", "Licensed under CC BY-SA 4.0", "CC BY-SA"),
    Template(
        "creative-commons",
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
        "Creative Commons Attribution",
    ),
    Template(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Mozilla Public License",
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer.",
        "Redistribution and use in source and binary forms",
    ),
    Template(
        "bsd-3-clause",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission.",
        "may be used to endorse or promote products derived from this software",
    ),
    Template(
        "mit-text",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction, including without limitation the "
        "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
        "Permission is hereby granted, free of charge, to any person obtaining a copy",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
        "distribute this software for any purpose with or without fee is hereby granted",
    ),
    Template(
        "zlib",
        "This software is provided as-is, without any express or implied warranty. In no event will the authors be held "
        "liable for any damages arising from the use of this software.",
        "In no event will the authors be held liable for any damages",
    ),
    Template(
        "boost",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
        "accompanying documentation covered by this license",
        "to any person or organization obtaining a copy of the software",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, "
        "use, compile, sell, or distribute this software",
        "free and unencumbered software",
    ),
    Template("public-domain", "released into the public domain", "public domain"),
)


def words_of(text: Column) -> Column:
    """Lower-case words of a text; null counts as empty."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))


def document_frequencies(docs: DataFrame, text: str, vocabulary: list[str]) -> dict[str, int]:
    """In how many documents each word of a short vocabulary occurs."""
    present = F.array_intersect(words_of(F.col(text)), F.array(*map(F.lit, vocabulary)))
    counts = docs.select(F.explode_outer(present).alias("word")).groupBy("word").count()
    return {row["word"]: row["count"] for row in counts.collect() if row["word"]}  # at most one row per vocabulary word


def _word_list(words: list[str]) -> Column:
    return F.split(F.lit(" ".join(words)), " ")


def _index(templates: tuple[Template, ...], frequency: dict[str, int]) -> Column:
    """One entry per template: its words and key phrase, and the postings of the phrase's two rarest words."""
    entries = []
    for number, template in enumerate(templates):
        key = template.key_words
        first, second = sorted(range(len(key)), key=lambda i: (frequency.get(key[i], 0), i))[:2]
        entries.append(F.struct(
            F.lit(number).cast("bigint").alias("number"),
            F.lit(template.label).alias("label"),
            _word_list(template.words).alias("words"),
            _word_list(key).alias("key"),
            F.lit(template.key_offset).alias("key_offset"),
            F.lit(key[first]).alias("first"),
            F.lit(first).alias("first_offset"),
            F.lit(key[second]).alias("second"),
            F.lit(second).alias("second_offset"),
        ))
    return F.array(*entries)


def _votes(places: Column, possible: Column, rare: str) -> Column:
    """``template number * 2^32 + start`` for every place of a template's first or second rare word."""

    def of(template: Column) -> Column:
        own = F.filter(places, lambda p: (p["word"] == template[rare]) & (p["at"] >= template[f"{rare}_offset"]))
        return F.transform(own, lambda p: F.shiftleft(template["number"], 32) + p["at"] - template[f"{rare}_offset"])

    return F.flatten(F.transform(possible, of))


def _verified(words: Column, index: Column, votes: Column) -> Column:
    """``label, start, score`` of the votes at which the template's key phrase stands."""

    def match(vote: Column) -> Column:
        template = F.get(index, F.shiftright(vote, 32).cast("int"))
        start = vote.bitwiseAND(F.lit((1 << 32) - 1)).cast("int")

        def in_place(word: Column, i: Column) -> Column:
            return F.coalesce(F.get(words, start - template["key_offset"] + i) == word, F.lit(False))

        return F.when(F.slice(words, start + 1, F.size(template["key"])) == template["key"], F.struct(
            template["label"].alias("label"),
            start.cast("bigint").alias("start"),
            (F.size(F.filter(template["words"], in_place)) / F.size(template["words"])).alias("score"),
        ))

    return F.filter(F.transform(votes, match), F.isnotnull)


def scan_licences(docs: DataFrame, text: str = "text", templates: tuple[Template, ...] = NAMES + NOTICES) -> DataFrame:
    """`docs` with ``n_words`` and ``licences``: label, first word of the key phrase (from 0) and score of every match.

    Null and empty texts have no words and no matches. Columns of `docs` that
    are already called ``n_words`` or ``licences`` are replaced.
    """
    vocabulary = sorted({word for template in templates for word in template.key_words})
    index = _index(templates, document_frequencies(docs, text, vocabulary))

    def look_up(words: Column, possible: Column) -> Column:
        rare = F.concat(F.transform(possible, lambda t: t["first"]), F.transform(possible, lambda t: t["second"]))

        def located(rare_words: Column) -> Column:
            placed = F.transform(words, lambda word, i: F.when(
                F.array_contains(rare_words, word), F.struct(word.alias("word"), i.alias("at"))
            ))
            return F.filter(placed, F.isnotnull)

        def matched(places: Column) -> Column:
            return _verified(words, index, F.array_intersect(_votes(places, possible, "first"), _votes(places, possible, "second")))

        return _bound(_bound(F.array_distinct(rare), located), matched)

    def found(words: Column) -> Column:
        own = F.array_intersect(words, _word_list(vocabulary))
        possible = _bound(own, lambda known: F.filter(index, lambda t: F.size(F.array_except(t["key"], known)) == 0))
        matches = _bound(possible, lambda some: F.when(F.size(some) > 0, look_up(words, some)))
        return F.struct(
            F.size(words).cast("bigint").alias("n_words"), F.coalesce(matches, F.array().cast(_MATCHES)).alias("licences")
        )

    scan = free_name(docs, "_scan")
    scanned = docs.withColumn(scan, _bound(words_of(F.col(text)), found))
    return scanned.select(*other_columns(docs, "n_words", "licences"), f"{scan}.n_words", f"{scan}.licences")


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))
