"""One history out of a user's repeated exports.

Every export holds a user's whole history again, written in the zone the phone is in by then. A
sample is recognised by what was measured, by which source and when, as an instant; not by the
export, its place there, or details that change between exports (versions, device, metadata).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalflow.functions.times import with_parsed_times
from vitalflow.operators.normalize import with_user_offset

SAMPLE = ("user_id", "record_type", "value", "unit", "source_name")


def merge_samples(records: DataFrame, zones: DataFrame) -> DataFrame:
    """One row per sample, with the place of its first row, how many ``copies`` there are, and
    in how many ``exports``.

    Start and end compare as UTC instants; a text that gives none compares as it stands. Other
    text is compared exactly, and null equals null. Copies are combined before they are
    shuffled, so a sample that was exported very often is no hot spot.
    """
    timed = with_parsed_times(with_user_offset(records, zones), ("start", "end"), "_offset")

    def as_written(name: str) -> Column:
        return F.when(F.col(f"{name}_utc").isNull(), F.col(f"{name}_text")).alias(f"_{name}")

    rows = timed.select("export_id", "seq", *SAMPLE, "start_utc", "end_utc", as_written("start"), as_written("end"))
    key = (*SAMPLE, "start_utc", "end_utc", "_start", "_end")
    of_export = rows.groupBy(*key, "export_id").agg(F.min("seq").alias("seq"), F.count("*").alias("copies"))
    merged = of_export.groupBy(*key).agg(
        F.min(F.struct("export_id", "seq")).alias("first"), F.sum("copies").alias("copies"), F.count("*").alias("exports")
    )
    return merged.select(
        "first.export_id", "first.seq", "user_id", "record_type", "value", "unit", "source_name", "start_utc", "end_utc", "copies", "exports"
    )
