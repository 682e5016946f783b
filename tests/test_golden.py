"""A one-user export whose report numbers were worked out by hand from the rules."""

import pytest

from tests.fixtures import golden_tables
from vitalflow.operators import reports, rollups
from vitalflow.plans.ingested import Ingested

AS_OF = "2024-01-10 20:00:00"


@pytest.fixture(scope="module", params=["local", "utc"])
def ing(spark, request):
    return Ingested(golden_tables(spark), request.param)


def one(df):
    rows = df.collect()
    assert len(rows) == 1, rows
    return rows[0].asDict()


def window(ing, days):
    return reports.tag_window(reports.trailing_window(ing.daily, ing.raw.zones, AS_OF, days), days)


def test_ingest_counts(ing):
    c = one(ing.counts)
    assert (c["records_seen"], c["metrics_accepted"], c["sleep_accepted"], c["workouts_accepted"]) == (21, 13, 4, 3)
    assert (c["records_rejected"], c["workouts_rejected"]) == (1, 0)


def test_dataset_summary(ing):
    s = one(rollups.dataset_summary(ing.counts, ing.metrics, ing.daily, ing.workouts, ing.sleep))
    days = {"local": 6, "utc": 7}[ing.day_basis]
    last = {"local": "2024-01-09", "utc": "2024-01-10"}[ing.day_basis]
    assert (s["metric_types"], s["daily_summary_count"]) == (3, days)
    assert (str(s["first_date"]), str(s["last_date"])) == ("2024-01-02", last)


def test_steps(ing):
    s = one(reports.steps_summary(window(ing, 7)))
    expected = {"local": (2801.0, 3, 934.0), "utc": (2801.0, 4, 700.0)}[ing.day_basis]
    assert (s["total_steps"], s["days_with_data"], s["average_steps"]) == expected
    assert s["period"] == "Last 7 days"


def test_heart_rate(ing):
    s = one(reports.heart_rate_summary(window(ing, 7)))
    assert (s["average_heart_rate"], s["lowest_heart_rate"], s["highest_heart_rate"], s["days_with_data"]) == (85, 60, 100, 2)


def test_workouts(ing):
    s = one(reports.recent_workouts(ing.workouts, 10))
    assert (s["total_workouts"], s["total_energy_burned"], s["total_duration_minutes"], s["total_distance_km"]) == (3, 700, 90, 25.0)
    s = one(reports.recent_workouts(ing.workouts, 1))
    assert (s["total_workouts"], s["total_energy_burned"], s["total_duration_minutes"], s["total_distance_km"]) == (1, 400, 60, 20.0)


def test_weight(ing):
    s = one(reports.weight_progress(window(ing, 30)))
    assert (s["current_weight"], s["weight_change"], s["measurements_count"]) == (79.5, -1.0, 2)


def test_activity(ing):
    s = one(reports.activity_summary(window(ing, 7)))
    expected = {"local": (2801.0, 5, 560.0), "utc": (2801.0, 6, 467.0)}[ing.day_basis]
    assert (s["total_steps"], s["days_with_data"], s["average_daily_steps"]) == expected


def test_sleep(ing):
    rows = reports.sleep_in_window(ing.sleep, ing.raw.zones, AS_OF, 7)
    days = {str(r["date"]): (r["data_source"], r["total_sleep_hours"]) for r in reports.daily_sleep(rows).collect()}
    s = one(reports.sleep_summary(rows))
    if ing.day_basis == "local":
        assert days == {"2024-01-05": ("iPhone", 8.0), "2024-01-06": ("Apple Watch", 2.2)}
        got = (s["total_sleep_hours"], s["average_sleep_hours"], s["apple_watch_days"], s["iphone_days"], s["raw_records_count"])
        assert got == (10.2, 5.1, 1, 1, 4)
    else:
        assert days == {"2024-01-06": ("iPhone", 8.0)}
        got = (s["total_sleep_hours"], s["average_sleep_hours"], s["apple_watch_days"], s["iphone_days"], s["raw_records_count"])
        assert got == (8.0, 8.0, 0, 1, 4)
