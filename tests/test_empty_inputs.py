"""Jobs over tables and folders without rows give empty results with their usual columns."""

import os

import pytest

from vitalflow import schemas
from vitalflow.operators.intents import predict_intents
from vitalflow.sources.store import TABLES, read_tables

MESSAGES = "message_id long, user_id long, sent_at timestamp, text string"
LABELS = "message_id long, expected string"


@pytest.fixture
def zones(spark):
    return spark.createDataFrame([], schemas.ZONE_SETTINGS)


def test_messages_without_labels(spark):
    # Made-up questions.
    messages = spark.createDataFrame([(1, 1, None, "how did I sleep"), (2, 1, None, "which stretches help")], MESSAGES)
    none = spark.createDataFrame([], LABELS)
    assert sorted(map(tuple, predict_intents(messages, none).collect())) == [(1, 1, None), (2, 1, None)]
    assert predict_intents(messages.limit(0), none).count() == 0
