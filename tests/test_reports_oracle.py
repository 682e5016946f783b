"""Report jobs against independent DuckDB statements."""

import pytest

from tests.helpers import assert_same, duck_rows, spark_rows
from vitalflow.operators import reports_sql as sql
from vitalflow.plans import jobs

CASES = [
    ("trailing_window", sql.TRAILING_WINDOW_SQL),
    ("steps_summary", sql.STEPS_SUMMARY_SQL),
    ("steps_breakdown", sql.STEPS_BREAKDOWN_SQL),
    ("heart_rate_summary", sql.HEART_RATE_SUMMARY_SQL),
    ("heart_rate_breakdown", sql.HEART_RATE_BREAKDOWN_SQL),
    ("weight_progress", sql.WEIGHT_PROGRESS_SQL),
    ("weight_measurements", sql.WEIGHT_MEASUREMENTS_SQL),
    ("activity_summary", sql.ACTIVITY_SUMMARY_SQL),
    ("activity_breakdown", sql.ACTIVITY_BREAKDOWN_SQL),
    ("recent_workouts", sql.RECENT_WORKOUTS_SQL),
    ("recent_workout_list", sql.RECENT_WORKOUT_LIST_SQL),
    ("daily_sleep", sql.DAILY_SLEEP_SQL),
    ("sleep_summary", sql.SLEEP_SUMMARY_SQL),
    ("latest_step_days", sql.LATEST_STEP_DAYS_SQL),
    ("dataset_summary", sql.DATASET_SUMMARY_SQL),
    ("rolling_step_totals", sql.ROLLING_STEP_TOTALS_SQL),
    ("weekly_step_trend", sql.WEEKLY_STEP_TREND_SQL),
    ("year_comparison", sql.YEAR_COMPARISON_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
@pytest.mark.parametrize("name,statement", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, request, folder_name, name, statement):
    folder = request.getfixturevalue(folder_name)
    df = getattr(jobs, name)(spark, folder)
    assert_same(spark_rows(df), duck_rows(statement, folder, df.columns), name)
