"""Small document tables for the corpus operators. All texts are made up for the tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = "ba be bi bo bu da de di do du ka ke ki ko ku la le li lo lu ma me mi mo mu ra re ri ro ru".split()


def prose(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(words))


def frame(spark, rows):
    """Documents from (doc_id, text, source) or (doc_id, text, source, lang)."""
    full = [(r[0], r[1], r[3] if len(r) > 3 else "en", r[2], None if r[1] is None else len(r[1])) for r in rows]
    return spark.createDataFrame(full, SCHEMA)


def odd_texts(rng: random.Random) -> list[str | None]:
    """Null, empty and blank texts, one word, one very long word, a long text, odd characters."""
    return [
        None, None, "", "", " \t\n\x0b\x0c\r ", "word", "word", "x" * 50_000, prose(rng, 20_000),
        "café — naïve résumé", "\U0001f600 \U0001f600\U0001f600", "ä ä", "nul\x00byte",
    ]
