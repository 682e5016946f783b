"""Normalisation and rollup jobs against independent DuckDB statements."""

import pytest

from tests.helpers import assert_same, duck_rows, spark_rows
from vitalflow.operators import normalize_sql as sql
from vitalflow.plans import jobs

CASES = [
    ("resolve_timezones", sql.RESOLVE_TIMEZONES_SQL),
    ("localize_timestamps", sql.LOCALIZE_TIMESTAMPS_SQL),
    ("health_records", sql.HEALTH_RECORDS_SQL),
    ("normalize_workouts", sql.NORMALIZE_WORKOUTS_SQL),
    ("sleep_records", sql.SLEEP_RECORDS_SQL),
    ("quarantine_records", sql.QUARANTINE_RECORDS_SQL),
    ("daily_summaries", sql.DAILY_SUMMARIES_SQL),
    ("ingest_counts", sql.INGEST_COUNTS_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
@pytest.mark.parametrize("name,statement", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, request, folder_name, name, statement):
    folder = request.getfixturevalue(folder_name)
    df = getattr(jobs, name)(spark, folder)
    assert_same(spark_rows(df), duck_rows(statement, folder, df.columns), name)
