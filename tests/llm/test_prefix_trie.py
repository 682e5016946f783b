import hashlib
import random
from collections import defaultdict

import pytest

from vitalflow.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string"


def chats():
    """Made-up conversations: shared beginnings, one very deep, copies, null turns, roles and texts."""
    rng = random.Random(4)
    out = {c: [(rng.choice("ua"), rng.choice(["hi", "ho", ""])) for _ in range(rng.randint(1, 6))] for c in range(60)}
    out[70] = [("u", "hi")] * 40
    out[71] = out[70][:33] + [("a", "é" * 5000)]
    out |= {c: [("u", "same"), ("a", "same")] for c in range(5000, 5300)}
    out[-3] = [(None, None), ("u", None)]
    out[9000] = [("u1:", "x")]
    out[9001] = [("u", "1:x")]
    return out


def expected(convs):
    convs = {c: tuple((r or "", t or "") for r, t in turns) for c, turns in convs.items()}
    members = defaultdict(list)
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    out = []
    for node, of in members.items():
        below = [n for n in members if n[: len(node)] == node]
        parents = {n[:-1] for n in members if n}
        ends = ",".join(map(str, sorted(c for c in of if convs[c] == node)))
        out.append((
            min(of), len(node), min(members[node[:-1]]) if node else None, len(of),
            sum(len(n) == len(node) + 1 for n in below), sum(n not in parents for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n), hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(out, key=repr)


@pytest.mark.parametrize("band", [2, 4, 64])
def test_matches_plain_loops(spark, band):
    convs = chats()
    rows = [(c, i or None, r, t, "extra") for c, turns in convs.items() for i, (r, t) in enumerate(turns)]
    rows.append((None, 0, "u", "of no conversation", ""))
    ids = spark.createDataFrame([(c,) for c in [*convs, 99999, 99999, None]], "conv_id long")
    got = prefix_trie(spark, spark.createDataFrame(rows, SCHEMA).repartition(5), ids, band=band)
    assert sorted(map(tuple, got.collect()), key=repr) == expected({**convs, 99999: []})


def test_tied_turns_have_a_fixed_order(spark):
    rows = [(c, 1, "u", t, None) for c in (1, 2) for t in ("a", "b", "c")]
    got = [prefix_trie(spark, spark.createDataFrame(r, SCHEMA)).collect() for r in (rows, rows[::-1])]
    assert sorted(got[0]) == sorted(got[1]) and len(got[0]) == 4


def test_without_turns(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert prefix_trie(spark, nothing).count() == 0
    row = prefix_trie(spark, nothing, spark.createDataFrame([(5,)], "conv_id long")).first()
    assert tuple(row) == (5, 0, None, 1, 0, 1, 0, hashlib.sha256(b"5").hexdigest())
