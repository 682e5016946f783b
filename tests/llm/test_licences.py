import random
import re

from pyspark.sql import functions as F

from tests.llm.rows import frame, odd_texts, prose
from vitalflow.llm.licences import BASE_PHRASES, licence_scan, word_rarity

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def expected(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = WORD.findall(lower)
    places = [
        (i, label)
        for label, phrase in BASE_PHRASES.items()
        for i in range(len(words))
        if words[i : i + len(phrase.split())] == phrase.split()
    ]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))


def sample():
    rng = random.Random(2)
    notices = [
        "Licensed under CC BY-NC 4.0.", "GNU General Public License", "gnu general public", "MIT  license, mit\nLICENSE",
        "Apache License Apache License", "license", "by cc by", "CC.BY", "The Apache-License, Version 2.0",
        "Released under the MIT License.", "This work is licensed under the GNU General Public License, version 3.",
        "mit_license", "mİt license", "cc by " * 3000,
    ]
    texts = odd_texts(rng) + notices + [prose(rng, 30) + " " + rng.choice(notices[:-1]) + " " + prose(rng, 9) for _ in range(60)]
    return [(i, t, "s") for i, t in enumerate(texts)]


def test_base_phrases_match_a_plain_search(spark):
    rows = sample()
    docs = frame(spark, rows).withColumn("scan_words", F.lit(0))
    got = licence_scan(docs, word_rarity(docs)).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == expected(rows[r.doc_id][1]), rows[r.doc_id][1][:80]
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))
        assert 0 <= r.score <= 1 and (r.score > 0) == (r.labels != "")


def test_notices_add_their_labels(spark):
    texts = {
        "Licensed under CC BY-NC 4.0.": "cc-by,cc-by-nc-4.0",
        "Licensed under the Apache License, Version 2.0": "apache,apache-2.0",
        "Released under the MIT License.": "mit,mit-notice",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": "mit-grant",
        "licensed under the gnu general public license version 3": "gpl,gpl-3.0",
        "the license was general": "",
    }
    docs = frame(spark, [(i, t, "s") for i, t in enumerate(texts)])
    got = {r.doc_id: r.labels for r in licence_scan(docs, word_rarity(docs)).collect()}
    assert got == dict(enumerate(texts.values()))


def test_file_headers_and_full_names(spark):
    gnu = (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License"
        " as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
    )
    texts = {
        gnu.format("", "3"): "gpl,gpl-3.0",
        gnu.format("", "2").replace("Foundation,", "Foundation;"): "gpl,gpl-2.0",
        gnu.format("Lesser ", "2.1"): "lgpl,lgpl-2.1",
        gnu.format("Affero ", "3"): "agpl-3.0",
        gnu.format("", "7"): "gpl",
        "// SPDX-License-Identifier: MIT": "mit",
        "# SPDX-License-Identifier: GPL-3.0-or-later": "gpl-3.0",
        "/* SPDX-License-Identifier: BSD-3-Clause */": "bsd-3-clause",
        "SPDX-License-Identifier: none": "",
        "This work is under a Creative Commons Attribution 4.0 International License.": "cc-by-4.0",
        "Creative Commons Attribution-NonCommercial-ShareAlike 3.0 Unported": "cc-by-nc-sa-3.0",
        "creative commons and attribution 4.0": "",
    }
    docs = frame(spark, [(i, t, "s") for i, t in enumerate(texts)])
    got = {r.doc_id: r.labels for r in licence_scan(docs, word_rarity(docs)).collect()}
    assert got == dict(enumerate(texts.values()))


def test_empty_table(spark):
    docs = frame(spark, [])
    assert licence_scan(docs, word_rarity(docs)).count() == 0
