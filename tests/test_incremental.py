"""Incremental and streaming rollups end equal to the batch rollup, survive
replays and restarts, and the intent model generalises to held-out labels."""

import os
import tempfile

from pyspark.sql import functions as F

from tests.helpers import assert_same, spark_rows
from vitalflow.operators import intents
from vitalflow.operators.normalize import health_records
from vitalflow.plans import jobs
from vitalflow.plans.ingested import Ingested
from vitalflow.plans.requests import answer_requests
from vitalflow.sources.tables import read_table
from vitalflow.streaming.daily import run_daily_stream
from vitalflow.streaming.requests import run_request_stream


def split_files(df, folder, n, seed):
    df.repartition(n, F.rand(seed)).write.parquet(folder)
    return sorted(os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".parquet"))


def test_daily_stream_restarts_without_loss_or_double_count(spark, odd):
    work = tempfile.mkdtemp(prefix="stream-")
    parts = split_files(read_table(spark, odd, "export_records"), os.path.join(work, "all"), 6, 3)
    src = os.path.join(work, "src")
    os.makedirs(src)
    zones = read_table(spark, odd, "zone_settings")
    store_root, ckpt = os.path.join(work, "store"), os.path.join(work, "ckpt")
    for p in parts[:3]:
        os.link(p, os.path.join(src, os.path.basename(p)))
    run_daily_stream(spark, src, zones, store_root, ckpt)
    for p in parts[3:]:
        os.link(p, os.path.join(src, os.path.basename(p)))
    final = run_daily_stream(spark, src, zones, store_root, ckpt)
    # A third start with nothing new changes nothing.
    final = run_daily_stream(spark, src, zones, store_root, ckpt)
    assert_same(spark_rows(final), spark_rows(jobs.daily_summaries(spark, odd)), "stream")


def test_request_stream_answers_each_request_once(spark, odd):
    work = tempfile.mkdtemp(prefix="req-stream-")
    reqs = read_table(spark, odd, "health_requests")
    parts = split_files(reqs.unionByName(reqs), os.path.join(work, "all"), 4, 5)
    src = os.path.join(work, "src")
    os.makedirs(src)
    ing = Ingested.load(spark, odd)
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    for p in parts[:2]:
        os.link(p, os.path.join(src, os.path.basename(p)))
    run_request_stream(spark, src, ing, out, ckpt)
    for p in parts[2:]:
        os.link(p, os.path.join(src, os.path.basename(p)))
    got = run_request_stream(spark, src, ing, out, ckpt)
    assert got.count() == reqs.select("request_id").distinct().count()
    assert_same(spark_rows(got), spark_rows(answer_requests(reqs, ing)), "request stream")


def test_intent_model_held_out_accuracy(spark, sf001):
    m = read_table(spark, sf001, "messages")
    labels = read_table(spark, sf001, "intent_labels")
    acc = intents.cross_fitted_accuracy(m, labels).first()
    assert acc.total == labels.join(m.select("message_id").distinct(), "message_id").count()
    assert acc.accuracy_pct >= 85.0
    preds = intents.predict_intents(m, labels)
    assert preds.count() == m.select("message_id").distinct().count()
    same_text = preds.join(m.dropDuplicates(["message_id"]).select("message_id", "text"), "message_id")
    assert same_text.groupBy("text").agg(F.countDistinct("predicted_intent").alias("k")).where("k > 1").count() == 0
