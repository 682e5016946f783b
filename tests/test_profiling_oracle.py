"""Profiling jobs against independent DuckDB statements."""

import pytest

from tests.helpers import assert_same, duck_rows, spark_rows
from vitalflow.operators import profiling_sql as sql
from vitalflow.plans import jobs

CASES = [
    ("record_type_census", sql.RECORD_TYPE_CENSUS_SQL),
    ("record_samples", sql.RECORD_SAMPLES_SQL),
    ("export_overview", sql.EXPORT_OVERVIEW_SQL),
    ("sleep_type_discovery", sql.SLEEP_TYPE_DISCOVERY_SQL),
    ("record_categories", sql.RECORD_CATEGORIES_SQL),
    ("category_top_types", sql.CATEGORY_TOP_TYPES_SQL),
    ("workout_type_ranking", sql.WORKOUT_TYPE_RANKING_SQL),
    ("source_ranking", sql.SOURCE_RANKING_SQL),
    ("metric_coverage", sql.METRIC_COVERAGE_SQL),
    ("unparsed_type_ranking", sql.UNPARSED_TYPE_RANKING_SQL),
    ("sleep_value_frequency", sql.SLEEP_VALUE_FREQUENCY_SQL),
    ("sleep_signal_stats", sql.SLEEP_SIGNAL_STATS_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
@pytest.mark.parametrize("name,statement", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, request, folder_name, name, statement):
    folder = request.getfixturevalue(folder_name)
    df = getattr(jobs, name)(spark, folder)
    assert_same(spark_rows(df), duck_rows(statement, folder, df.columns), name)
