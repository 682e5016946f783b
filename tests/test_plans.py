"""Plan shape: JVM-only expressions, pruned scans, group limits before shuffles,
results independent of partitioning, and the JSON-lines writers."""

import json
import os
import tempfile

import pytest

from tests.helpers import assert_same, spark_rows
from vitalflow.plans import jobs

CORE = ["health_records", "daily_summaries", "steps_summary", "sleep_summary", "recent_workouts", "ingest_counts",
        "answer_requests", "record_samples", "extract_tool_calls", "coach_message_context"]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", CORE)
def test_no_python_evaluation(spark, sf001, name):
    plan = plan_of(getattr(jobs, name)(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan, (name, node)


@pytest.mark.parametrize("name", ["record_samples", "workout_statistics", "latest_step_days", "recent_workout_list"])
def test_top_k_is_limited_before_the_shuffle(spark, sf001, name):
    assert plan_of(getattr(jobs, name)(spark, sf001)).count("WindowGroupLimit") >= 2


def test_scan_reads_only_needed_columns_and_pushes_type_filter(spark, sf001):
    plan = getattr(jobs, "daily_summaries")(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "export_records.parquet" in line][0]
    assert "metadata" not in scan and "device" not in scan
    assert "PushedFilters: [In(record_type" in scan or "In(record_type" in scan


def test_results_do_not_depend_on_partitioning(spark, sf001):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = spark_rows(jobs.daily_summaries(spark, sf001))
        b = spark_rows(jobs.category_top_types(spark, sf001))
        spark.conf.set("spark.sql.shuffle.partitions", "31")
        assert_same(a, spark_rows(jobs.daily_summaries(spark, sf001)), "daily")
        assert_same(b, spark_rows(jobs.category_top_types(spark, sf001)), "top types")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_json_lines_writers(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="json-out-"), "reports")
    jobs.write_reports_json(spark, sf001, out)
    back = spark.read.text(out)
    assert back.count() == jobs.reports_to_json(spark, sf001).count()
    assert sorted(r.report for r in back.select("report").distinct().collect()) == sorted(
        ["activity", "heart_rate", "sleep", "steps", "weight", "workouts"]
    )
    first = json.loads(back.first().value)
    assert "period" in first or "total_workouts" in first
    out2 = os.path.join(tempfile.mkdtemp(prefix="json-out-"), "answers")
    jobs.write_request_answers(spark, sf001, out2)
    rows = [json.loads(r.value) for r in spark.read.text(out2).collect()]
    assert {"request_id", "user_id", "metric", "status", "payload_json"} <= set(rows[0])


def test_daily_totals_add_up_to_raw_sums(spark, odd):
    from pyspark.sql import functions as F

    from vitalflow.constants import QUANTITY_PREFIX

    metrics = jobs.health_records(spark, odd).where(F.col("date").isNotNull())
    daily = jobs.daily_summaries(spark, odd)
    raw = {r.record_type: (r.s, r.n) for r in metrics.groupBy("record_type").agg(F.sum("value").alias("s"), F.countDistinct("user_id", "date").alias("n")).collect()}
    for suffix, column in (("StepCount", "steps"), ("ActiveEnergyBurned", "active_energy_burned"),
                           ("DistanceWalkingRunning", "distance_walking_km")):
        total, days = daily.agg(F.sum(column), F.count(column)).first()
        s, n = raw[QUANTITY_PREFIX + suffix]
        assert abs(total - s) <= 1e-6 * max(1.0, abs(s)) and days == n
    assert daily.count() == metrics.select("user_id", "date").distinct().count()
