"""Merged exports, nights and correlations with values worked out by hand. All samples are made up."""

import datetime as dt
import math

import pytest

from vitalflow import schemas
from vitalflow.constants import DAILY_MEASURES
from vitalflow.operators.correlations import measure_correlations
from vitalflow.operators.history import merge_samples
from vitalflow.operators.nights import sleep_nights

SLEEP = "HKCategoryTypeIdentifierSleepAnalysis"
STAGE = "HKCategoryValueSleepAnalysis"
ZONE = [(1, "UTC-8", None, None, None)]


def records(spark, rows):
    """From (export_id, seq, type, value, start, end, source)."""
    full = [(e, s, 1, t, v, "u", a, b, None, src, f"version {e}", None, []) for e, s, t, v, a, b, src in rows]
    return spark.createDataFrame(full, schemas.EXPORT_RECORDS)


def zones(spark):
    return spark.createDataFrame(ZONE, schemas.ZONE_SETTINGS)


def test_one_row_per_sample(spark):
    a = "2024-01-09 09:00:00"
    rows = [
        (5, 9, "Steps", "10", f"{a} -0800", None, "Watch"),
        (5, 2, "Steps", "10", "2024-01-09 17:00:00 +0000", None, "Watch"),  # the same instant
        (4, 3, "Steps", "10", a, None, "Watch"),  # the user's wall time
        (4, 4, "Steps", "10", f"{a} -0800", None, "Phone"),
        (4, 5, "Steps", "10", f"{a} -0800", "junk", "Watch"),
        (6, 1, "Steps", "10", f"{a} -0800", "junk", "Watch"),
        (6, 2, "Steps", "10", f"{a} -0800", "Junk", "Watch"),
        (6, 3, "Steps", None, None, None, None),
        (7, 3, "Steps", None, None, None, None),
        (7, 4, "Steps", " 10", f"{a} -0800", None, "Watch"),
    ]
    got = merge_samples(records(spark, rows), zones(spark)).orderBy("export_id", "seq").collect()
    assert [(r.export_id, r.seq, r.copies, r.exports) for r in got] == [(4, 3, 3, 2), (4, 4, 1, 1), (4, 5, 2, 2), (6, 2, 1, 1), (6, 3, 2, 2), (7, 4, 1, 1)]
    assert got[0].start_utc == dt.datetime(2024, 1, 9, 17) and got[2].end_utc is None


def test_two_devices_on_one_night_count_once(spark):
    def at(text):  # hours and minutes on the 9th, or after midnight on the 10th
        return f"2024-01-{'09' if text > '11' else '10'} {text}:00 -0800"

    segments = [
        ("InBed", "22:00", "06:00", "Phone"), ("AsleepCore", "22:30", "23:30", "Watch"), ("AsleepCore", "22:30", "23:00", "Phone"),
        ("Asleep", "23:30", "23:45", "Phone"), ("AsleepDeep", "00:30", "02:00", "Watch"), ("AsleepREM", "01:00", "02:30", "Phone"),
        ("Awake", "05:50", "06:10", "Watch"), ("AsleepREM", "03:00", "03:00", "Watch"), ("Standing", "21:00", "23:00", "Watch"),
        ("AsleepDeep", "11:59", "12:30", "Couch"), ("AsleepDeep", "12:00", "12:30", "Couch"),
    ]
    rows = [(1, i, SLEEP, STAGE + v, at(a), at(b), s) for i, (v, a, b, s) in enumerate(segments)]
    rows[9] = (1, 9, SLEEP, STAGE + "AsleepDeep", "2024-01-10 11:59:00 -0800", "2024-01-10 12:30:00 -0800", "Couch")
    rows[10] = (1, 10, SLEEP, STAGE + "AsleepDeep", "2024-01-10 12:00:00 -0800", "2024-01-10 12:30:00 -0800", "Couch")
    breathing, heat = "HKQuantityTypeIdentifierAppleSleepingBreathingDisturbances", "AppleSleepingWristTemperature"
    rows += [(1, 20 + i, breathing, v, at("23:00"), None, "Watch") for i, v in enumerate(["1", "2.5", "x", None])]
    rows += [(1, 30, heat, "35", "2024-01-10 13:00:00 -0800", None, "Watch"), (1, 31, heat, "9", "2024-01-20 13:00:00 -0800", None, "Watch")]
    first, second = sleep_nights(records(spark, rows), zones(spark)).orderBy("sleep_date").collect()
    day = dt.datetime(2024, 1, 9)
    assert first.sleep_date == dt.date(2024, 1, 10)
    # In bed from 22:00 to 06:10, and from 11:59 to 12:30 of the next day.
    assert (first.bedtime, first.wake_time) == (day.replace(hour=22), day.replace(day=10, hour=12, minute=30))
    assert (first.sleep_start, first.sleep_end) == (day.replace(hour=22, minute=30), day.replace(day=10, hour=12, minute=30))
    assert first.time_in_bed == 490 + 31
    assert first.time_asleep == 75 + 120 + 31  # 22:30-23:45, 00:30-02:30, 11:59-12:30
    assert (first.deep_sleep_minutes, first.rem_sleep_minutes, first.light_sleep_minutes) == (90 + 31, 90, 60)
    assert first.time_awake == first.time_in_bed - first.time_asleep
    assert first.sleep_efficiency == pytest.approx(226 / 521)
    assert (first.wake_up_count, first.avg_breathing_disturbances, first.avg_wrist_temperature) == (2, 1.75, None)
    assert (second.sleep_date, second.time_asleep, second.wake_up_count, second.avg_wrist_temperature) == (dt.date(2024, 1, 11), 30, 0, 35)


def test_night_awake_has_no_sleep(spark):
    rows = [(1, 1, SLEEP, STAGE + "Awake", "2024-01-09 23:00:00", "2024-01-09 23:30:00", "Watch")]
    (night,) = sleep_nights(records(spark, rows), zones(spark)).collect()
    assert (night.sleep_start, night.time_in_bed, night.time_asleep, night.sleep_efficiency, night.wake_up_count) == (None, 30, 0, 0, 0)


def pearson(a, b):
    x, y = sum(a) / len(a), sum(b) / len(b)
    parts = [math.fsum((p - x) * (q - y) for p, q in zip(u, v)) for u, v in ((a, b), (a, a), (b, b))]
    return parts[0] / math.sqrt(parts[1] * parts[2])


def test_correlations_take_common_days_only(spark):
    steps = {1: 1e9 + 10.0, 2: 1e9 + 300.0, 3: 1e9 + 20.0, 5: 1e9 + 999.0}
    heart = {1: 60.0, 2: 71.0, 3: 55.0, 4: 80.0}
    weight = {1: 80.0, 2: 80.0 + 1e-12, 5: 81.0}
    slept = {1: 400.0, 2: 380.0, 3: 500.0, 9: 1.0}
    weight_name = next(m for m in DAILY_MEASURES if "mass" in m and "fat" not in m and "lean" not in m)
    names = ("steps", "avg_heart_rate", weight_name)
    days = [
        (1, dt.date(2024, 1, d), *[dict(zip(names, (steps.get(d), heart.get(d), weight.get(d)))).get(m) for m in DAILY_MEASURES])
        for d in range(1, 6)
    ]
    daily = spark.createDataFrame(days, "user_id long, date date, " + ", ".join(f"{m} double" for m in DAILY_MEASURES))
    nights = spark.createDataFrame([(1, dt.date(2024, 1, d), v) for d, v in slept.items()], "user_id long, sleep_date date, time_asleep double")
    got = {(r.measure_a, r.measure_b): (r.days, r.correlation) for r in measure_correlations(daily.repartition(4), nights).collect()}
    assert len(got) == 6
    assert got["avg_heart_rate", "steps"] == (3, pytest.approx(pearson([60, 71, 55], [10, 300, 20]), abs=1e-9))
    assert got["avg_heart_rate", "time_asleep"] == (3, pytest.approx(pearson([60, 71, 55], [400, 380, 500]), abs=1e-9))
    assert got["avg_heart_rate", weight_name] == (2, None)
    assert got[min("steps", weight_name), max("steps", weight_name)][0] == 3


def test_constant_measures_have_no_correlation(spark):
    names = ", ".join(f"{m} double" for m in DAILY_MEASURES)
    measures = [[70.0 if m == "body_mass_kg" else float(d) if m == "steps" else None for m in DAILY_MEASURES] for d in range(3)]
    daily = spark.createDataFrame([(1, dt.date(2024, 1, 1 + d), *m) for d, m in enumerate(measures)], f"user_id long, date date, {names}")
    nights = spark.createDataFrame([], "user_id long, sleep_date date, time_asleep double")
    got = measure_correlations(daily.coalesce(1), nights).collect()
    assert [(r.measure_a, r.measure_b, r.days, r.correlation) for r in got] == [("body_mass_kg", "steps", 3, None)]
