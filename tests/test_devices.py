"""Samples of several devices counted once, against a walk through every second. All samples are made up."""

import datetime as dt
import random

import pytest

from vitalflow import schemas, session
from vitalflow.operators import devices

Q = "HKQuantityTypeIdentifier"
MIDNIGHT = dt.datetime(2024, 1, 10)
SOURCES = ("Ann's Watch", "Old Watch", "iPhone", "Pedometer", "", None)


def rank(source):
    place = 3 if source is None else 0 if "Watch" in source else 1 if "iPhone" in source else 2
    return place, source or ""


def text(second):
    return None if second is None else f"{MIDNIGHT + dt.timedelta(seconds=second):%Y-%m-%d %H:%M:%S} +0000"


def records(spark, samples):
    """From (user_id, type, value, unit, start, end, source), times in seconds after midnight."""
    rows = [(1, i, u, Q + t, v, unit, text(a), text(b), None, s, None, None, []) for i, (u, t, v, unit, a, b, s) in enumerate(samples)]
    return spark.createDataFrame(rows, schemas.EXPORT_RECORDS)


def zones(spark):
    return spark.createDataFrame([], schemas.ZONE_SETTINGS)


def counted(sample, others, first=None, last=None):
    """What a sample adds between two seconds, found by looking at each of its seconds; None if it has none there."""
    user, kind, value, _, start, end, source = sample
    better = [(a, b) for u, k, _, _, a, b, s in others if (u, k) == (user, kind) and b is not None and rank(s) < rank(source)]
    seconds = [start] if end is None or end <= start else range(start, end)
    within = [t for t in seconds if first is None or first <= t < last]
    free = [t for t in within if not any(a <= t < b for a, b in better)]
    return float(value) * len(free) / len(seconds) if within else None


@pytest.fixture(scope="module")
def samples():
    rng, out = random.Random(5), []
    for _ in range(150):
        start = rng.randrange(-60, 60)
        end = rng.choice([None, start - 5, start, *[start + rng.randrange(1, 50)] * 5])
        kind = rng.choice(["StepCount", "ActiveEnergyBurned"])
        out.append((rng.randrange(2), kind, str(rng.randrange(1, 99)), "u", start, end, rng.choice(SOURCES)))
    return list(dict.fromkeys(out))


def test_days_count_the_best_source_at_a_time(spark, samples):
    table = devices.distinct_samples(records(spark, samples + samples[:40]), zones(spark))
    got = {(r.user_id, r.date): r for r in devices.reconciled_days(table).collect()}
    want = {}
    for s in samples:
        day = (MIDNIGHT + dt.timedelta(seconds=s[4])).date()
        of = want.setdefault((s[0], day), {})
        of[s[1]] = of.get(s[1], 0) + counted(s, samples)
    assert got.keys() == want.keys()
    for key, of in want.items():
        assert (got[key].steps, got[key].active_energy_burned) == (pytest.approx(of["StepCount"]), pytest.approx(of["ActiveEnergyBurned"]))
        assert got[key].basal_energy_burned is None


def test_workouts_take_the_part_during_them(spark, samples):
    beats = [(0, "HeartRate", "60", "u", 0, 90, "iPhone"), (0, "HeartRate", "90", "u", 29, None, "Watch"), (0, "HeartRate", "200", "u", 30, None, "Watch")]
    table = devices.distinct_samples(records(spark, samples + beats + beats), zones(spark))
    spans = [(0, -20, 20), (0, 0, 30), (1, -60, -55), (1, 500, 600), (0, 10, None), (0, 10, 10), (0, 0, 30)]
    rows = [(1, 900 + i, u, None, "1", "min", None, None, None, None, None, None, None, text(a), text(b), []) for i, (u, a, b) in enumerate(spans)]
    workouts = spark.createDataFrame(rows, schemas.EXPORT_WORKOUTS)
    got = devices.measured_workouts(workouts, zones(spark), table).orderBy("seq").collect()
    assert [r.seq for r in got] == list(range(900, 907))
    for r, (user, first, last) in zip(got, spans):
        for kind, value in (("StepCount", r.steps), ("ActiveEnergyBurned", r.active_energy_burned)):
            parts = [counted(s, samples, first, last or first) for s in samples if (s[0], s[1]) == (user, kind)]
            parts = [p for p in parts if p is not None]
            assert value == (pytest.approx(sum(parts)) if parts else None)
        assert r.distance_walking_km is None
    assert (got[1].heart_rate_readings, got[1].avg_heart_rate, got[1].min_heart_rate, got[1].max_heart_rate) == (2, 75, 60, 90)
    assert (got[3].heart_rate_readings, got[3].avg_heart_rate, got[3].steps) == (0, None, None)


def test_units_and_samples_left_out(spark):
    rows = [
        (1, "DistanceWalkingRunning", "2", "mi", 0, 10, "Watch"), (1, "DistanceWalkingRunning", "1", "km", 2, 4, "iPhone"),
        (1, "BodyMass", "100", "lb", 0, None, "Scale"), (1, "BodyMass", "80", "kg", 1, None, "Scale"), (1, "StepCount", None, "u", 5, 5, "iPhone"),
        (2, "StepCount", "7", "u", 86_395, 86_410, "Watch"), (2, "StepCount", "9", "u", 86_400, 86_402, "iPhone"),
    ]
    got = devices.reconciled_days(devices.distinct_samples(records(spark, rows), zones(spark))).orderBy("user_id", "date").collect()
    assert (got[0].distance_walking_km, got[0].steps) == (pytest.approx(3.218688), 0)
    assert got[0].body_mass_kg == pytest.approx((45.359237 + 80) / 2)
    # Past midnight the watch still holds the time: the phone's steps are left out, not unknown.
    assert [(r.user_id, r.steps) for r in got[1:]] == [(2, 7), (2, 0)]


def test_no_samples(spark):
    table = devices.distinct_samples(records(spark, []), zones(spark))
    assert devices.reconciled_days(table).count() == 0


def test_more_samples_make_more_tasks(spark, samples, monkeypatch):
    table = devices.distinct_samples(records(spark, samples), zones(spark)).cache()
    monkeypatch.setattr(session, "TASK_ROWS", 3)
    tasks = session.tasks_for(table)
    assert tasks > spark.sparkContext.defaultParallelism
    plan = devices.reconciled_days(table)._jdf.queryExecution().executedPlan().toString()
    assert plan.count(f", {tasks}), REPARTITION_BY_NUM") >= 4
