import random

import pytest

from vitalflow.llm.fixity import audit_replicas

SCHEMA = "file string, offset long, record_id long, payload binary"


def archive(n=600):
    """Made-up archive records, one of them null and one empty."""
    rng = random.Random(1)
    offsets, rows = {"a": 0, "b": 0, None: 0}, []
    for i in range(n):
        file, body = rng.choice(["a", "a", "b", None]), rng.randbytes(rng.randint(1, 90))
        rows.append((file, offsets[file], i, [body, body, None, b""][i % 4 if i < 4 else 0]))
        offsets[file] += len(body)
    return rows


def damaged(rows):
    """A copy with deliberately corrupted, lost and added records, and what is wrong with it."""
    out, want = [], []
    for r in rows:
        if r[2] % 97 == 3:
            out.append((*r[:3], b"?" + (r[3] or b"")[1:] + b"!"))
            want.append((*r[:3], "altered"))
        elif r[2] % 89 == 5:
            want.append((*r[:3], "missing"))
        else:
            out.append(r)
    extra = ("b", 10**6, 5000, b"new")
    return [*out, extra], [*want, (*extra[:3], "extra")]


@pytest.mark.parametrize(("leaf", "fan"), [(1 << 20, 16), (256, 4)])
def test_finds_every_damaged_record(spark, leaf, fan):
    rows = archive()
    other, want = damaged(rows)
    got = audit_replicas(spark, spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(other, SCHEMA), leaf, fan)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_records_that_share_an_offset(spark):
    """Made-up records, deliberately damaged in the replica."""
    rows = [("a", None, 1, b"x"), ("a", None, 2, b"y"), ("a", 0, 3, b""), ("a", 0, 4, b"z"), ("a", 9, None, b"q"), ("a", 9, None, b"q")]
    other = [("a", None, 1, b"?"), ("a", None, 2, b"y"), ("a", 0, 4, b"z"), ("a", 0, 5, b""), ("a", 9, None, b"q")]
    got = audit_replicas(spark, spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(other, SCHEMA))
    want = [("a", None, 1, "altered"), ("a", 0, 3, "missing"), ("a", 0, 5, "extra"), ("a", 9, None, "missing")]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_equal_and_empty_replicas(spark):
    rows, none = spark.createDataFrame(archive(50), SCHEMA), spark.createDataFrame([], SCHEMA)
    assert audit_replicas(spark, rows, rows.repartition(5)).count() == 0
    assert audit_replicas(spark, none, none).count() == 0
    assert {r.damage for r in audit_replicas(spark, rows, none).collect()} == {"missing"}
