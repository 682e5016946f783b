"""Values and restarts that once gave wrong results."""

import datetime as dt
import re
import zipfile

from pyspark.sql import functions as F

from vitalflow.functions.columns import number_or_null
from vitalflow.operators.normalize import STORED_OFFSET_PATTERN, sleep_signals
from vitalflow.operators.profiling import sleep_signal_stats
from vitalflow.operators.text import extract_tool_calls
from vitalflow.session import new_work_dir
from vitalflow.sources.store import read_tables, write_table
from vitalflow.sources.tables import read_table
from vitalflow.streaming.daily import run_daily_stream


def test_numbers_too_large_for_a_double_are_rejected(spark):
    rows = spark.createDataFrame([("1e400",), ("-1e400",), ("5e24",), (" 7 ",)], "v string")
    assert [r[0] for r in rows.select(number_or_null("v")).collect()] == [None, None, 5e24, 7.0]


def test_stored_offset_is_exact(spark):
    rows = spark.createDataFrame([("-0800",), ("-0800\n",)], "v string")
    assert [r[0] for r in rows.select(F.col("v").rlike(STORED_OFFSET_PATTERN)).collect()] == [True, False]


def test_one_month_is_written_by_several_tasks(spark):
    path = new_work_dir(spark, "months")
    days = spark.range(4000).select(F.col("id").alias("user_id"), F.lit(dt.date(2024, 1, 5)).alias("date"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_table(days, path, True)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    written = spark.read.parquet(path)
    assert written.count() == 4000 and len(written.inputFiles()) > 1


def test_new_checkpoint_on_an_existing_store_adds_its_rows(spark, sf001):
    records = read_table(spark, sf001, "export_records").where("record_type = 'HKQuantityTypeIdentifierStepCount'").limit(60)
    records = spark.createDataFrame(records.collect(), records.schema)
    zones = read_table(spark, sf001, "zone_settings")
    store, both = new_work_dir(spark, "store"), new_work_dir(spark, "source")
    for part in (0, 1):
        source = new_work_dir(spark, "source")
        half = records.where(F.col("seq") % 2 == part)
        half.coalesce(1).write.parquet(source)
        half.coalesce(1).write.mode("append").parquet(both)
        checkpoint = new_work_dir(spark, "checkpoint")
        run_daily_stream(spark, source, zones, store, checkpoint)
        got = run_daily_stream(spark, source, zones, store, checkpoint)  # a restart adds nothing
    whole = run_daily_stream(spark, both, zones, new_work_dir(spark, "store"), new_work_dir(spark, "checkpoint"), max_files_per_trigger=9)
    total = lambda df: df.agg(F.sum("steps")).first()[0]
    assert total(got) == total(whole)


def test_signal_statistics_take_values_of_any_size(spark):
    values = [(1, "1.52"), (1, "1.53"), (2, "5e24"), (2, "5e24"), (3, "1e300"), (4, "x")]
    signals = spark.createDataFrame(values, "user_id long, value string").withColumn("signal", F.lit("wrist_temperature"))
    got = {r.user_id: (r.value_count, r.mean_value, r.max_value) for r in sleep_signal_stats(signals).collect()}
    assert got == {1: (2, 1.52, 1.53), 2: (2, 5e24, 5e24), 3: (1, 1e300, 1e300), 4: (0, None, None)}


def test_signal_statistics_are_those_of_exact_decimals(spark):
    cases = [
        ("1.5250000000001",), ("1e27", "-1e27", "6.1"), ("6.1", "1e27", "-1e27"), ("1.52", "1.53"), ("1.53", "1.54"), ("-0.001",),
        ("1e-400000000", " 2. ", "+.5"), ("1" * 300, "1", "-" + "1" * 300),
    ]
    rows = [(i, v) for i, values in enumerate(cases) for v in values]
    signals = spark.createDataFrame(rows, "user_id long, value string").withColumn("signal", F.lit("wrist_temperature"))
    got = {r.user_id: (r.mean_value, r.min_value) for r in sleep_signal_stats(signals.repartition(5)).collect()}
    assert got == {
        0: (1.53, 1.53), 1: (2.03, -1e27), 2: (2.03, -1e27), 3: (1.52, 1.52), 4: (1.54, 1.53), 5: (0.0, 0.0),
        6: (0.83, 0.0), 7: (0.33, -float("1" * 300)),
    }


def test_a_search_without_digits_covers_a_week(spark):
    inputs = ["weight, lately", "workouts,", "steps, 12 days", "weight"]
    rows = [(i, 1, None, None, f"TOOL: search_health_data\nINPUT: {text}") for i, text in enumerate(inputs)]
    rows += [(9, 1, None, None, "TOOL: get_weight_progress\nINPUT:"), (10, 1, None, None, "TOOL: get_recent_workouts\nINPUT: few")]
    replies = spark.createDataFrame(rows, "message_id long, user_id long, replied_at timestamp, intent_text string, tool_text string")
    got = {r.message_id: (r.status, r.days_back) for r in extract_tool_calls(replies).collect()}
    assert got == {0: ("ok", 7), 1: ("ok", 7), 2: ("ok", 12), 3: ("bad_input", None), 9: ("ok", 30), 10: ("ok", 10)}


def test_sleep_signals_are_filtered_in_the_scan(spark, sf001):
    found = sleep_signals(read_table(spark, sf001, "export_records"), read_table(spark, sf001, "zone_settings"))
    assert re.search(r"PushedFilters: \[[^\]]*In\(record_type", found._jdf.queryExecution().toString())
