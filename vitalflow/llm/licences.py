"""Licence notices in texts, found with a positional index of rare words.

The index holds licence templates: base phrases, whose every place is reported, and
whole notices. Document frequencies over the corpus say which words of a template are
its rarest; only those have postings ``(template, position)``. A text's words are looked
up there, each hit proposes the place where its template would start, and a place
counts if the template's other rare words lie at the same relative positions and its
mandatory phrase stands there word by word. A base phrase is its own mandatory phrase,
so base places are exact.

Everything is an expression over one row: no text is shuffled, and the index is a
constant of some hundred words. Null and empty texts have no words and no places.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalflow.llm.columns import column, free_name

# Labels and the phrases whose every place counts.
BASE_PHRASES = {
    "gpl": "gnu general public license",
    "apache": "apache license",
    "cc-by": "cc by",
    "mit": "mit license",
}

# Further labels: the wording of a notice, and the part of it that must be present.
NOTICES = (
    ("agpl-3.0", "gnu affero general public license version 3", "affero general public license version 3"),
    ("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    (
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted provided that",
        "source and binary forms with or without modification",
    ),
    ("cc-by-4.0", "licensed under cc by 4 0", "cc by 4 0"),
    ("cc-by-nc-4.0", "licensed under cc by nc 4 0", "cc by nc 4 0"),
    ("cc-by-sa-4.0", "licensed under cc by sa 4 0", "cc by sa 4 0"),
    ("gpl-2.0", "licensed under the gnu general public license version 2", "gnu general public license version 2"),
    ("gpl-3.0", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    (
        "isc",
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
        "distribute this software for any purpose",
    ),
    ("lgpl", "gnu lesser general public license", "lesser general public license"),
    (
        "mit-grant",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
        "free of charge to any person obtaining a copy",
    ),
    ("mit-notice", "released under the mit license", "under the mit license"),
    ("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license v 2 0"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
)

# File headers of the GNU licences name the version after the publisher: label, licence and version.
GNU_HEADERS = (
    ("agpl-3.0", "affero general public license", "3"),
    ("gpl-2.0", "general public license", "2"),
    ("gpl-3.0", "general public license", "3"),
    ("lgpl-2.1", "lesser general public license", "2.1"),
    ("lgpl-3.0", "lesser general public license", "3"),
)

# Creative Commons licences by their full names, for versions 3.0 and 4.0.
CREATIVE_COMMONS = {
    "cc-by": "attribution",
    "cc-by-nc": "attribution noncommercial",
    "cc-by-nc-nd": "attribution noncommercial noderivatives",
    "cc-by-nc-sa": "attribution noncommercial sharealike",
    "cc-by-nd": "attribution noderivatives",
    "cc-by-sa": "attribution sharealike",
}

# Identifiers that follow "SPDX-License-Identifier:". A longer one, such as GPL-3.0-or-later, begins with its licence's.
SPDX_NAMES = (
    "AGPL-3.0", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "BSL-1.0", "CC-BY-4.0", "CC-BY-SA-4.0", "CC0-1.0", "EPL-2.0",
    "GPL-2.0", "GPL-3.0", "ISC", "LGPL-2.1", "LGPL-3.0", "MIT", "MPL-2.0", "Unlicense", "Zlib",
)

RARE = 3  # words of a notice with postings
_WORD_BREAKS = "".join(map(chr, [*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_PLACE = 1 << 40  # template number * _PLACE + place of its first word


@dataclass(frozen=True)
class Template:
    label: str
    words: list[str]
    phrase: list[str]
    base: bool

    @property
    def phrase_at(self) -> int:
        n = len(self.phrase)
        return next(i for i in range(len(self.words)) if self.words[i : i + n] == self.phrase)


def _plain(name: str) -> str:
    return name.lower().replace("-", " ").replace(".", " ")


def templates() -> list[Template]:
    """The base phrases and all notices. Short notices must be present as a whole."""
    base = [Template(label, p.split(), p.split(), True) for label, p in BASE_PHRASES.items()]
    whole = [
        (label, f"gnu {name} as published by the free software foundation either version {_plain(version)} of the license")
        for label, name, version in GNU_HEADERS
    ]
    whole += [(f"{label}-{v}", f"creative commons {name} {_plain(v)}") for label, name in CREATIVE_COMMONS.items() for v in ("3.0", "4.0")]
    whole += [(name.lower(), f"spdx license identifier {_plain(name)}") for name in SPDX_NAMES]
    notices = [*NOTICES, *[(label, words, words) for label, words in whole]]
    return base + [Template(label, w.split(), p.split(), False) for label, w, p in notices]


def words_of(text: Column) -> Column:
    """Words in order: A-Z lower-cased, everything in ASCII but letters and digits separates."""
    plain = F.translate(
        F.coalesce(text, F.lit("")), _CAPITALS + _WORD_BREAKS, _CAPITALS.lower() + " " * len(_WORD_BREAKS)
    )
    return F.array_remove(F.split(plain, " "), "")


def word_rarity(docs: DataFrame, text: str = "text") -> dict[str, float]:
    """Inverse document frequency, over all of ``docs``, of every word in a template."""
    vocabulary = sorted({w for t in templates() for w in t.words})
    known = F.array_intersect(words_of(column(docs, text)), F.array(*map(F.lit, vocabulary)))
    # The empty word stands for the document itself.
    found = docs.select(F.explode(F.concat(known, F.array(F.lit("")))).alias("word")).groupBy("word").count()
    seen = {r["word"]: r["count"] for r in found.collect()}
    return {w: math.log((1 + seen.get("", 0)) / (1 + seen.get(w, 0))) + 1e-9 for w in vocabulary}


def _longs(values: list[int]) -> Column:
    return F.array(*[F.lit(v).cast("long") for v in values])


def licence_scan(
    docs: DataFrame, rarity: dict[str, float], doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_words``, the number and the first and last
    place of base phrases, ``base_labels``, all ``labels``, ``score`` (the largest
    share of a found template's rarity that the text repeats word by word at its place;
    0 if none is found) and ``places``, each as label, first word and score."""
    index = templates()
    rare: list[list[int]] = []
    for t in index:
        order = sorted(range(len(t.words)), key=lambda i: (-rarity[t.words[i]], i))
        rare.append(sorted(order[: 1 if t.base else RARE]))
    postings: dict[str, list[int]] = {}
    for number, (t, at) in enumerate(zip(index, rare, strict=True)):
        for i in at:
            postings.setdefault(t.words[i], []).append(number * _PLACE - i)
    weights = [[rarity[w] for w in t.words] for t in index]
    table = F.array(
        *[
            F.struct(
                F.lit(t.label).alias("label"),
                F.lit(t.base).alias("base"),
                F.array(*map(F.lit, t.words)).alias("words"),
                F.array(*[F.lit(w / sum(own)) for w in own]).alias("weights"),
                F.array(*map(F.lit, at)).alias("rare"),
                F.array(*map(F.lit, t.phrase)).alias("phrase"),
                F.lit(t.phrase_at).alias("phrase_at"),
            )
            for t, own, at in zip(index, weights, rare, strict=True)
        ]
    )
    listed = F.array(*[F.struct(F.lit(w).alias("word"), _longs(p).alias("starts")) for w, p in sorted(postings.items())])

    words, spots, found = (free_name(docs, n) for n in ("scan_words", "scan_spots", "scan_found"))
    read = docs.select(column(docs, doc_id).alias("doc_id"), words_of(column(docs, text)).alias(words))
    word = lambda i: F.get(F.col(words), i)
    hits = F.filter(F.sequence(F.lit(0), F.size(words) - 1), lambda i: word(i).isin(*sorted(postings)))
    hits = F.when(F.size(words) > 0, hits).otherwise(F.array().cast("array<int>"))
    read = read.withColumn(spots, hits)

    def starts(i: Column) -> Column:
        own = F.filter(listed, lambda p: p["word"] == word(i))
        return F.transform(F.get(own, F.lit(0))["starts"], lambda s: s + i)

    def place(code: Column) -> Column:
        # A start before the text's first word makes the remainder large and the phrase check fail.
        number, start = F.floor(code / _PLACE).cast("int"), F.pmod(code, F.lit(_PLACE))
        t = F.get(table, number)
        return F.struct(t.alias("template"), start.alias("start"))

    def stands(p: Column) -> Column:
        t, start = p["template"], p["start"]
        return (
            (start < F.size(words))
            & F.forall(t["rare"], lambda i: F.coalesce(word((start + i).cast("int")) == F.get(t["words"], i), F.lit(False)))
            & (F.slice(F.col(words), (start + t["phrase_at"] + 1).cast("int"), F.size(t["phrase"])) == t["phrase"])
        )

    def scored(p: Column) -> Column:
        t, start = p["template"], p["start"]
        matched = F.transform(
            t["words"], lambda w, i: F.when(word((start + i).cast("int")) == w, F.get(t["weights"], i)).otherwise(0.0)
        )
        score = F.least(F.lit(1.0), F.aggregate(matched, F.lit(0.0), lambda a, x: a + x))
        return F.struct(start.alias("word"), t["label"].alias("label"), t["base"].alias("base"), score.alias("score"))

    candidates = F.array_distinct(F.flatten(F.transform(F.col(spots), starts)))
    places = F.transform(F.filter(F.transform(candidates, place), stands), scored)
    read = read.withColumn(found, F.when(F.size(spots) > 0, F.array_sort(places)).otherwise(F.lit(None)))
    base = F.coalesce(F.filter(F.col(found), lambda p: p["base"]), F.array().cast(_PLACES))
    all_found = F.coalesce(F.col(found), F.array().cast(_PLACES))
    labels = lambda p: F.array_join(F.array_sort(F.array_distinct(p["label"])), ",")
    return read.select(
        "doc_id",
        F.size(words).cast("long").alias("n_words"),
        F.size(base).cast("long").alias("n_base"),
        F.array_min(base["word"]).alias("first_word"),
        F.array_max(base["word"]).alias("last_word"),
        labels(base).alias("base_labels"),
        labels(all_found).alias("labels"),
        F.coalesce(F.array_max(all_found["score"]), F.lit(0.0)).alias("score"),
        all_found.alias("places"),
    )


_PLACES = "array<struct<word: bigint, label: string, base: boolean, score: double>>"
