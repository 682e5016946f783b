"""Nights: sleep of one user from noon to noon, with overlapping devices counted once.

A watch and a phone often record the same night, and exports repeat segments. Time is therefore
measured as what is covered by at least one segment: segments are walked through in order of their
start, and each adds what lies beyond the latest end so far. Copies are combined before the shuffle,
and the walk is a running window over one user's night.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalflow.constants import SLEEP_VALUE_PREFIX
from vitalflow.functions.columns import number_or_null
from vitalflow.functions.times import duration_seconds
from vitalflow.operators.normalize import sleep_signals

# Sleep values and the kinds of time they count as.
KINDS = (
    ("InBed", ("in_bed",)),
    ("Awake", ("in_bed",)),
    ("Asleep", ("in_bed", "asleep")),
    ("AsleepUnspecified", ("in_bed", "asleep")),
    ("AsleepCore", ("in_bed", "asleep", "light")),
    ("AsleepREM", ("in_bed", "asleep", "rem")),
    ("AsleepDeep", ("in_bed", "asleep", "deep")),
)
# Signals that are averaged over a night, and their columns.
NIGHTLY_MEANS = (("breathing_disturbances", "avg_breathing_disturbances"), ("wrist_temperature", "avg_wrist_temperature"))


def night_of(start_local: Column) -> Column:
    """The day on which the night of a local time ends; nights change at noon."""
    return F.date_add((start_local - F.expr("INTERVAL 12 HOURS")).cast("date"), 1)


def covered_time(segments: DataFrame, by: list[str]) -> DataFrame:
    """Per group: ``seconds`` covered by at least one segment (``start``, ``end``), ``stretches`` without a
    gap, first start and last end."""
    longest = segments.groupBy(*by, "start").agg(F.max("end").alias("end"))
    before = Window.partitionBy(*by).orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    so_far = longest.withColumn("until", F.max("end").over(before))
    new = F.greatest(duration_seconds(F.greatest("start", "until"), F.col("end")), F.lit(0))
    apart = F.col("until").isNull() | (F.col("start") > F.col("until"))
    return so_far.groupBy(*by).agg(
        F.sum(new).alias("seconds"), F.count_if(apart).alias("stretches"), F.min("start").alias("start"), F.max("end").alias("end")
    )


def sleep_nights(records: DataFrame, zones: DataFrame) -> DataFrame:
    """One row per user and night in which a segment in bed or asleep starts.

    Durations are minutes. ``wake_up_count`` counts the gaps between stretches of sleep. The means are those
    of numeric breathing and temperature values that start in the night, null without any.
    """
    signals = sleep_signals(records, zones).where(F.col("start_local").isNotNull())
    signals = signals.withColumn("sleep_date", night_of(F.col("start_local")))
    kinds = F.create_map(*[F.lit(x) for value, of in KINDS for x in (SLEEP_VALUE_PREFIX + value, list(of))])
    segments = signals.where((F.col("signal") == "sleep_analysis") & (F.col("start_utc") < F.col("end_utc")))
    segments = segments.select(
        "user_id", "sleep_date", F.explode(F.try_element_at(kinds, F.col("value"))).alias("kind"),
        F.col("start_local").alias("start"), F.col("end_local").alias("end"),
    )
    time = covered_time(segments, ["user_id", "sleep_date", "kind"])

    def of(kind: str, column: str) -> Column:
        return F.max(F.when(F.col("kind") == kind, F.col(column)))

    def minutes(kind: str) -> Column:
        return F.coalesce(of(kind, "seconds"), F.lit(0)) / F.lit(60.0)

    nights = time.groupBy("user_id", "sleep_date").agg(
        of("in_bed", "start").alias("bedtime"), of("asleep", "start").alias("sleep_start"),
        of("asleep", "end").alias("sleep_end"), of("in_bed", "end").alias("wake_time"),
        minutes("in_bed").alias("time_in_bed"), minutes("asleep").alias("time_asleep"),
        minutes("deep").alias("deep_sleep_minutes"), minutes("rem").alias("rem_sleep_minutes"), minutes("light").alias("light_sleep_minutes"),
        (F.coalesce(of("asleep", "stretches"), F.lit(1)) - 1).cast("bigint").alias("wake_up_count"),
    )
    value = number_or_null("value")
    means = signals.where(F.col("signal").isin(*[s for s, _ in NIGHTLY_MEANS])).groupBy("user_id", "sleep_date").agg(
        *[F.avg(F.when(F.col("signal") == signal, value)).alias(column) for signal, column in NIGHTLY_MEANS]
    )
    return nights.join(means, ["user_id", "sleep_date"], "left").select(
        "user_id", "sleep_date", "bedtime", "sleep_start", "sleep_end", "wake_time", "time_in_bed", "time_asleep",
        (F.col("time_in_bed") - F.col("time_asleep")).alias("time_awake"),
        "deep_sleep_minutes", "rem_sleep_minutes", "light_sleep_minutes",
        (F.col("time_asleep") / F.col("time_in_bed")).alias("sleep_efficiency"), "wake_up_count", *[c for _, c in NIGHTLY_MEANS],
    )
