import math
import random

import numpy as np
from pyspark.sql import functions as F

from vitalflow.llm.topk import top_k

SCHEMA = "vec_id long, embedding array<float>, score string"


def rows(n=400):
    rng = random.Random(8)
    out = [(i, [rng.choice([0.0, rng.gauss(0, 1), 0.5]) for _ in range(12)], None) for i in range(n)]
    out += [(n + i, list(out[5][1]), "a copy") for i in range(60)]
    bad = [None, [None] * 12, [math.nan] + [1.0] * 11, [math.inf] * 12, [], [1.0], [3e6] * 12]
    return out + [(1000 + 20 * i, v, "odd") for i, v in enumerate(bad)]


def expected(table, k):
    whole = {}
    for i, v, _ in table:
        if v is not None and all(x is not None and math.isfinite(x) for x in v):
            whole[i] = [math.floor(64 * x) for x in v]
    out = []
    for q in whole:
        if q % 20 == 0:
            scored = [(-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q]
            out += [(q, r + 1, i, -s) for r, (s, i) in enumerate(sorted(scored)[:k])]
    return sorted(out)


def test_matches_a_full_search(spark):
    table = [(i, None if v is None else [None if x is None else float(np.float32(x)) for x in v], s) for i, v, s in rows()]
    df = spark.createDataFrame(table, SCHEMA)
    for k, size in ((20, 8192), (7, 50), (1000, 100)):
        got = top_k(spark, df, F.col("vec_id") % 20 == 0, k, candidates=size, queries=9)
        assert sorted(map(tuple, got.collect())) == expected(table, k)


def test_empty_table(spark):
    assert top_k(spark, spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
