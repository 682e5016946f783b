"""Text and chat-log jobs against independent DuckDB statements."""

import pytest

from tests.helpers import assert_same, duck_rows, spark_rows
from vitalflow.operators import text_sql as sql
from vitalflow.plans import jobs

CASES = [
    ("extract_profiles", sql.EXTRACT_PROFILES_SQL),
    ("plan_status", sql.PLAN_STATUS_SQL),
    ("attach_plan_context", sql.ATTACH_PLAN_CONTEXT_SQL),
    ("extract_tool_calls", sql.EXTRACT_TOOL_CALLS_SQL),
    ("intent_results", sql.INTENT_RESULTS_SQL),
    ("score_intents", sql.SCORE_INTENTS_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
@pytest.mark.parametrize("name,statement", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, request, folder_name, name, statement):
    folder = request.getfixturevalue(folder_name)
    df = getattr(jobs, name)(spark, folder)
    assert_same(spark_rows(df), duck_rows(statement, folder, df.columns), name)
