import hashlib
import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from tests.llm.rows import frame, odd_texts, prose
from vitalflow.llm.exact_dedup import drop_exact_duplicates, exact_duplicates


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id))
    out = {}
    for body, members in groups.items():
        keep = min(members)[1]
        for _, doc_id in members:
            out[doc_id] = (doc_id, keep, len(members), doc_id == keep, hashlib.sha256(body.encode()).hexdigest())
    return out


def sample():
    rng = random.Random(5)
    texts = odd_texts(rng) + [prose(rng, rng.randint(1, 60)) for _ in range(60)]
    texts += [t.replace(" ", rng.choice(["  ", "\n", ""])) for t in texts[20:50]] + texts[30:60]
    texts += ["one copied text"] * 150
    rng.shuffle(texts)
    return [(i, t, f"s{i % 3}") for i, t in enumerate(texts)]


def test_matches_grouping_by_text(spark):
    rows = sample()
    want = expected(rows)
    for cells in (1 << 29, 32768):  # a filter too small only sends more rows through the shuffle
        got = exact_duplicates(spark, frame(spark, rows), max_cells=cells).collect()
        assert {r.doc_id: tuple(r) for r in got} == want


def test_dropping_keeps_columns_and_one_row_of_each_text(spark):
    rows = sample()
    docs = frame(spark, rows + rows[:3]).withColumn("text_digest", F.lit(1)).withColumn("Kept", F.lit(None).cast("int"))
    got = drop_exact_duplicates(spark, docs)
    assert got.columns == docs.columns
    assert sorted(r.doc_id for r in got.collect()) == sorted({r[1] for r in expected(rows).values()} | {
        r[0] for r in rows[:3] if expected(rows)[r[0]][3]
    })


def test_empty_table(spark):
    assert exact_duplicates(spark, frame(spark, [])).count() == 0
    assert drop_exact_duplicates(spark, frame(spark, [])).count() == 0


def test_unique_rows_are_not_shuffled(spark):
    got = exact_duplicates(spark, frame(spark, sample()))
    plan = got._jdf.queryExecution().executedPlan().toString()
    single = plan[plan.index("Union") :].split("SortMergeJoin")[0].split("ShuffledHashJoin")[0]
    assert "hashpartitioning(digest" not in single.split("Filter")[0]
