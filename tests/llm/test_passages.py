import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from tests.llm.rows import frame, odd_texts, prose
from vitalflow.llm.passages import remove_repeated_passages


def expected(rows, window):
    words = {r[0]: re.findall(r"[^\x20\x09-\x0D]+", r[1] or "") for r in rows}
    seen, out = set(), {}
    for i in sorted(words):
        own = words[i]
        gone = set()
        for k in range(len(own) - window + 1):
            key = tuple(own[k : k + window])
            if key in seen:
                gone.update(range(k, k + window))
            seen.add(key)
        kept = " ".join(w for k, w in enumerate(own) if k not in gone)
        out[i] = (i, len(own), len(gone), hashlib.sha256(kept.encode()).hexdigest(), kept)
    return out


def sample():
    rng = random.Random(21)
    shared = [prose(rng, n) for n in (19, 20, 21, 35, 60, 200)]
    texts = odd_texts(rng) + ["a " * 45, "a " * 19, "a b " * 30, shared[4] + " " + shared[4]]
    for _ in range(120):
        texts.append(f"{prose(rng, rng.randint(0, 30))} {rng.choice(shared)} {prose(rng, rng.randint(0, 30))}")
    texts += [prose(rng, rng.randint(0, 80)) for _ in range(60)]
    rng.shuffle(texts)
    return [(i * 3, t, "s") for i, t in enumerate(texts)]


@pytest.mark.parametrize("crowd", [1000, 8])
def test_matches_a_scan_in_order(spark, crowd):
    rows = sample()
    docs = frame(spark, rows).withColumn("start", F.lit("x")).withColumn("spans", F.lit(1))
    got = {r.doc_id: tuple(r) for r in remove_repeated_passages(spark, docs, crowd=crowd).collect()}
    assert got == expected(rows, 20)


@pytest.mark.parametrize("crowd", [1000, 3])
def test_repeated_rows_are_not_earlier_than_themselves(spark, crowd):
    rng = random.Random(5)
    shared = prose(rng, 50)
    rows = [(i, f"{prose(rng, 9)} {shared} {prose(rng, i % 4)}", "s") for i in range(40)]
    got = remove_repeated_passages(spark, frame(spark, rows + rows), crowd=crowd).collect()
    assert len(got) == 80
    assert {tuple(r) for r in got} == set(expected(rows, 20).values())


def test_empty_table(spark):
    assert remove_repeated_passages(spark, frame(spark, [])).count() == 0
