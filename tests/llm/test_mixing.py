import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.rows import frame, odd_texts, prose
from vitalflow.llm.mixing import mix_sources, take_mix


def targets(sizes, weights=(3, 1, 2), share=1.5, cap=2.0):
    """Share out step by step: cut what is above the cap, give the excess to the others by weight."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_, out = share * sum(sizes.values()), set(order), {}
    while open_:
        total = sum(weight[s] for s in open_)
        full = {s for s in open_ if left * weight[s] / total >= cap * sizes[s]}
        if not full:
            return out | {s: left * weight[s] / total for s in open_}
        for s in full:
            out[s] = cap * sizes[s]
        left -= sum(out[s] for s in full)
        open_ -= full
    return out


def sample(n=900):
    rng = random.Random(3)
    rows = [(i, prose(rng, rng.randint(1, 80)), rng.choice(["a", "a", "a", "b", "c", "d", None])) for i in range(n)]
    return rows + [(n + i, t, "odd") for i, t in enumerate(odd_texts(rng))]


def test_sources_meet_their_targets(spark):
    got = mix_sources(spark, frame(spark, sample()), fan=8).collect()
    sizes, taken, largest, target = defaultdict(int), defaultdict(int), defaultdict(int), {}
    for r in got:
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        largest[r.source] = max(largest[r.source], r["size"])
        target[r.source] = r.target
        assert r.taken == r["size"] * r.copies <= 2 * r["size"]
    assert len(got) == len(sample())
    want = targets(sizes)
    for s in sizes:
        assert target[s] == pytest.approx(want[s])
        assert abs(taken[s] - target[s]) <= largest[s]
    again = mix_sources(spark, frame(spark, sample()).repartition(7), fan=8).collect()
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, again), key=str)


def test_every_document_keeps_its_chance(spark):
    """In many sources alike, the document at each position is taken 1.5 times on average."""
    rows = [(8 * s + i, "w " * (1 + i % 5), f"s{s}") for s in range(600) for i in range(8)]
    seen = defaultdict(list)
    for r in mix_sources(spark, frame(spark, rows), weights=(1,), fan=4).collect():
        seen[r.doc_id % 8].append(r.copies)
    for copies in seen.values():
        assert set(copies) == {1, 2} and abs(sum(copies) / len(copies) - 1.5) < 0.1


def test_taking_repeats_and_drops_rows(spark):
    docs = frame(spark, sample(60)).withColumn("mix_copies", F.lit("kept"))
    mix = mix_sources(spark, docs).cache()
    out = take_mix(docs, mix)
    assert out.columns == docs.columns
    counts = {r.doc_id: r["count"] for r in out.groupBy("doc_id").count().collect()}
    assert counts == {r.doc_id: r.copies for r in mix.collect() if r.copies}


def test_empty_table(spark):
    assert mix_sources(spark, frame(spark, [])).count() == 0
