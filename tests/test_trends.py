"""Monthly trends and unusual days with values worked out by hand. All readings are made up."""

import datetime as dt
import statistics

import pytest

from vitalflow import schemas
from vitalflow.constants import DAILY_MEASURES
from vitalflow.operators import trends

Q = "HKQuantityTypeIdentifier"
NIGHTS = "user_id long, sleep_date date, sleep_start timestamp_ntz, time_asleep double, sleep_efficiency double"


def records(spark, rows):
    """From (type, value, unit, start)."""
    full = [(1, i, 1, t, v, u, a, None, None, "Ring", None, None, []) for i, (t, v, u, a) in enumerate(rows)]
    return spark.createDataFrame(full, schemas.EXPORT_RECORDS)


def zones(spark):
    return spark.createDataFrame([(1, "UTC-8", None, None, None)], schemas.ZONE_SETTINGS)


def test_months_follow_each_other(spark):
    water = Q + "DietaryWater"
    rows = [
        (water, "1", "l", "2024-01-05 10:00:00"), (water, "2", "l", "2024-01-05 20:00:00"), (water, "3", "l", "2024-01-31 20:00:00"),
        (water, "5", "l", "2024-02-01 07:00:00 +0000"),  # still January at the user's place
        (water, "4", "l", "2024-02-02 10:00:00"), (water, "4", "ml", "2024-02-02 10:00:00"), (water, "6", "l", "2024-04-02 10:00:00"),
        (water, None, "l", "2024-02-02 10:00:00"), (water, "x", "l", "2024-02-02 10:00:00"), (water, "9", "l", "soon"),
        (None, "8", None, "2024-02-02 10:00:00"),
    ]
    start = dt.datetime(2024, 2, 1, 23)
    nights = spark.createDataFrame([(1, dt.date(2024, 2, 2), start, 400.0, 0.8), (1, dt.date(2024, 2, 3), None, 0.0, 0.0)], NIGHTS)
    got = {(r.measure, r.unit, r.month.month): tuple(r)[4:] for r in trends.monthly_health_trends(records(spark, rows), zones(spark), nights).collect()}
    assert got == {
        ("DietaryWater", "l", 1): (4, 2, 2.75, 5.5, None, None),
        ("DietaryWater", "l", 2): (1, 1, 4, 4, 1.25, -1.5),
        ("DietaryWater", "l", 4): (1, 1, 6, 6, None, None),
        ("DietaryWater", "ml", 2): (1, 1, 4, 4, None, None),
        ("Unknown", "", 2): (1, 1, 8, 8, None, None),
        ("time_asleep", "min", 2): (1, 1, 400, 400, None, None),
        ("sleep_efficiency", "", 2): (1, 1, 0.8, 0.8, None, None),
    }


def test_days_off_the_usual(spark):
    first = dt.date(2024, 1, 1)
    steps = {0: 10.0, 1: 12.0, 2: 11.0, 4: 10.0, 5: 30.0, 6: 12.0, 12: 0.0}
    mass = {d: 80.1 for d in range(6)} | {5: 80.1 + 1e-12, 6: 80.0}
    days = [(1, first + dt.timedelta(d), *[{"steps": steps, "body_mass_kg": mass}.get(m, {}).get(d) for m in DAILY_MEASURES]) for d in range(13)]
    daily = spark.createDataFrame(days, "user_id long, date date, " + ", ".join(f"{m} double" for m in DAILY_MEASURES))
    nights = spark.createDataFrame([], NIGHTS)
    beats = [(Q + "RestingHeartRate", v, "bpm", f"2024-01-{d:02d} 10:00:00") for d, v in ((1, "50"), (1, "52"), (2, "51"), (3, "51"), (4, "70"))]
    resting = trends.resting_heart_rates(records(spark, beats), zones(spark))
    found = trends.unusual_days(daily, nights, resting, days_back=5, min_days=3, deviations=3).collect()
    got = {(r.measure, (r.date - first).days): r for r in found}
    # The 13th has no day with steps in the five dates before it.
    assert got.keys() == {("steps", 5), ("body_mass_kg", 6), ("resting_heart_rate", 3)}
    high = got["steps", 5]
    usual = [10.0, 12.0, 11.0, 10.0]
    assert (high.value, high.baseline_days, high.direction) == (30, 4, "high")
    assert (high.baseline_mean, high.baseline_deviation) == (pytest.approx(statistics.mean(usual)), pytest.approx(statistics.stdev(usual)))
    assert got["body_mass_kg", 6].direction == "low"
    assert (got["resting_heart_rate", 3].baseline_mean, got["resting_heart_rate", 3].baseline_deviation) == (51, 0)
