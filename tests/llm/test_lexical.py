import math
import random
import re

import pytest

from tests.llm.rows import frame, odd_texts, prose
from vitalflow.llm.lexical import ranked_search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return TERM.findall((text or "").translate(FOLD))


def full_search(docs, items, k):
    words = [(i, terms(t)) for i, t in docs]
    n, total = sum(bool(w) for _, w in words), sum(len(w) for _, w in words)
    merged = {}
    for i, t in items:
        merged.setdefault(i, set()).update(terms(t))
    out = []
    for item, asked in merged.items():
        weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in w for _, w in words) + 1))) for t in asked}
        scored = []
        for i, w in words:
            m = 10 + 90 * len(w) * n // max(total, 1)
            score = sum(weight[t] * (10**9 * w.count(t) // (1000 * w.count(t) + 8 * m)) for t in asked if t in w)
            if score > 0:
                scored.append((-score, i is not None, i or 0))
        out += [(item, r + 1, i if known else None, -s) for r, (s, known, i) in enumerate(sorted(scored)[:k])]
    return sorted(out, key=repr)


def tables(rng):
    common = ["the", "The", "of", "été", "2024", "don't", "snake_case"]
    texts = [" ".join(rng.choices(common, k=rng.randint(0, 12)) + [prose(rng, rng.randint(0, 9))]) for _ in range(1500)]
    texts = [*texts, *[texts[3]] * 40, *(t[:3000] if t else t for t in odd_texts(rng)), "the " * 700]
    docs = [(5 * i - 70, t) for i, t in enumerate(texts)] + [(None, "The of")]
    items = [(i, " ".join(rng.choices(common, k=4) + rng.choice(texts[:1500]).split()[:20])) for i in range(25)]
    return docs, [*items, (90, None), (91, "..."), (92, "nowhere"), (3, "second row of an item"), (None, "of no item"), (93, texts[3])]


@pytest.mark.parametrize(("k", "shard", "query_bytes"), [(10, 100, 1 << 20), (3, 1 << 14, 1 << 20), (10, 300, 500)])
def test_matches_a_full_search(spark, k, shard, query_bytes):
    docs, items = tables(random.Random(6))
    table = frame(spark, [(i, t, "web") for i, t in docs]).repartition(3)
    asked = spark.createDataFrame([(i, t, "x") for i, t in items], "item_id int, text string, rank string")
    got = ranked_search(spark, table, asked, k, query_bytes=query_bytes, shard=shard)
    assert sorted(map(tuple, got.collect()), key=repr) == full_search(docs, items, k)


def test_empty_tables(spark):
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search(spark, frame(spark, []), items).count() == 0
    assert ranked_search(spark, frame(spark, [(1, "a", None)]), items.limit(0)).count() == 0
