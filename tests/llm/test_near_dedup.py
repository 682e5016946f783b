import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.rows import frame, odd_texts, prose
from vitalflow.llm.components import connected
from vitalflow.llm.near_dedup import chunks_for, drop_near_duplicates, near_duplicates, signature_keys


def shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def expected(rows, n, percent):
    sets = {r[0]: shingles(r[1], n) for r in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1 :]:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: (i, len(sets[i]), find(i), find(i) == i) for i in sets}


def edited(rng, text, share):
    words = text.split()
    for _ in range(max(1, int(len(words) * share))):
        words[rng.randrange(len(words))] = prose(rng, 1)
    return " ".join(words)


def sample():
    rng = random.Random(12)
    texts = odd_texts(rng) + ["one two", "ONE  two", "one two three", "one"]
    for _ in range(25):
        own = prose(rng, rng.randint(15, 200))
        texts += [own, own.upper()] + [edited(rng, own, rng.choice([0.01, 0.02, 0.04, 0.08])) for _ in range(rng.randint(0, 5))]
    group = prose(rng, 120)
    texts += [edited(rng, group, 0.015) for _ in range(150)]
    passage = prose(rng, 40)
    texts += [f"{prose(rng, 20)} {passage} {prose(rng, 9)}" for _ in range(60)]
    drift = prose(rng, 150)
    for _ in range(12):  # a chain: each is near the one before only
        drift = edited(rng, drift, 0.02)
        texts.append(drift)
    rng.shuffle(texts)
    return [(i, t, "s") for i, t in enumerate(texts)]


@pytest.mark.parametrize(("n", "percent"), [(3, 85), (5, 80)])
def test_matches_comparing_all_pairs(spark, n, percent):
    rows = sample()
    docs = frame(spark, rows).withColumn("keys", F.lit(1)).withColumn("size", F.lit("x"))
    got = {r.doc_id: tuple(r) for r in near_duplicates(spark, docs, words=n, percent=percent).collect()}
    assert got == expected(rows, n, percent)


def test_dropping_keeps_one_of_each_group(spark):
    rows = sample()[:120]
    got = drop_near_duplicates(spark, frame(spark, rows))
    assert sorted(r.doc_id for r in got.collect()) == sorted(i for i, r in expected(rows, 5, 80).items() if r[3])


@pytest.mark.parametrize(("percent", "common", "own"), [(80, 40, 5), (85, 34, 3)])
def test_pairs_at_the_threshold_share_a_key(percent, common, own):
    rng, pairs = np.random.default_rng(3), 30_000
    shared = rng.integers(0, 2**40, (pairs, common), dtype=np.uint64)
    keys = []
    for _ in range(2):
        sets = np.hstack([shared, rng.integers(0, 2**40, (pairs, own), dtype=np.uint64)])
        keys.append(signature_keys(sets.ravel(), np.arange(pairs) * (common + own), chunks_for(percent))[0])
    assert (keys[0] == keys[1]).any(1).sum() >= pairs - 1


def test_empty_table(spark):
    assert near_duplicates(spark, frame(spark, [])).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(900, 901), (902, 901), (5, 5)], "a long, b long")
    got = {r.id: r.component for r in connected(spark, links).collect()}
    assert got == {i: 0 for i in range(301)} | {900: 900, 901: 900, 902: 900}
