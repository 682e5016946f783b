"""Identity of a stream's checkpoint."""

from __future__ import annotations

import json

from pyspark.sql import SparkSession


def checkpoint_id(spark: SparkSession, checkpoint: str) -> str:
    """The id Spark gave the stream when it first wrote ``checkpoint``. It outlives restarts,
    while batch numbers begin at 0 again under a new checkpoint."""
    return json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]
