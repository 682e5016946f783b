"""Steps, energy and distance counted once when several devices record them at the same time.

A watch and a phone both count the steps of one walk. Each moment therefore belongs to the best source
that has a sample then: a sample's value is spread evenly over its time, and what falls into time held by
a better source is left out. Time is worked through a day at a time, so that no user's history has to fit
into one task, and in order of time, so that samples are never compared in pairs. More samples make more
tasks, not larger ones.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalflow.constants import METRICS, QUANTITY_PREFIX
from vitalflow.functions.times import duration_seconds
from vitalflow.operators.normalize import health_records, normalize_workouts
from vitalflow.operators.rollups import daily_summaries
from vitalflow.session import tasks_for

SUMMED_TYPES = tuple(QUANTITY_PREFIX + suffix for suffix, _, how in METRICS if how == "sum")
HEART_RATE = QUANTITY_PREFIX + "HeartRate"
# Record type, unit, and what one of it is in the unit of the daily column.
CONVERSIONS = (
    (QUANTITY_PREFIX + "DistanceWalkingRunning", "mi", 1.609344),
    (QUANTITY_PREFIX + "BodyMass", "lb", 0.45359237),
)
# What is measured during a workout besides the heart rate.
WORKOUT_MEASURES = tuple((QUANTITY_PREFIX + s, c) for s, c, _ in METRICS if c in ("steps", "active_energy_burned", "distance_walking_km"))
DAY = 86_400  # seconds
EPOCH = _dt.datetime(1970, 1, 1)


def source_order(name: Column) -> Column:
    """Text that sorts better sources first: watches, phones, others by name, and rows without a source."""
    place = F.when(name.contains("Watch"), F.lit("0")).when(name.contains("iPhone"), F.lit("1")).otherwise(F.lit("2"))
    return F.coalesce(F.concat(place, name), F.lit("3"))


def _seconds(time: Column) -> Column:
    return duration_seconds(F.lit(EPOCH).cast("timestamp_ntz"), time)


def distinct_samples(records: DataFrame, zones: DataFrame, day_basis: str = "local") -> DataFrame:
    """The metric facts that have a time, each sample once however often it was exported, in the units of the
    daily table.

    ``start`` and ``end`` are seconds; they are equal if no end after the start is known. ``date`` is that of
    the sample's first row.
    """
    written = F.struct("value", "end_text").alias("written")
    rows = health_records(records.select("*", written), zones, day_basis, keep=("written",)).where("start_utc is not null")
    key = ("user_id", "record_type", "unit", "source_name", "start_utc", "end_utc")
    end_text = F.when(F.col("end_utc").isNull(), F.col("written.end_text"))
    rows = rows.repartition(tasks_for(records), "user_id", "record_type", "start_utc")
    once = rows.groupBy(*key, F.col("written.value").alias("text"), end_text.alias("end_text")).agg(
        F.min(F.struct("export_id", "seq", "date", "value")).alias("first")
    )
    value = F.col("first.value")
    for record_type, unit, factor in CONVERSIONS:
        value = F.when((F.col("record_type") == record_type) & (F.col("unit") == unit), F.col("first.value") * factor).otherwise(value)
    start = _seconds(F.col("start_utc"))
    return once.select(
        "user_id", "record_type", source_order(F.col("source_name")).alias("source"),
        start.alias("start"), F.greatest(start, _seconds(F.col("end_utc"))).alias("end"), "first.date", value.alias("value"),
    )


def _by_day(spans: DataFrame) -> DataFrame:
    """Each span cut at midnight: ``day`` and the part ``since`` to ``until`` in it."""
    day = F.explode(F.sequence(F.floor(F.col("start") / DAY), F.floor(F.col("end") / DAY))).alias("day")
    return spans.select("*", day).withColumns(
        {"since": F.greatest("start", F.col("day") * DAY), "until": F.least("end", (F.col("day") + 1) * DAY)}
    )


def count_once(spans: DataFrame, samples: DataFrame) -> DataFrame:
    """``spans`` with the part of each ``amount`` that falls into time without a sample of a better source.

    Both have ``user_id``, ``record_type``, ``source``, ``start`` and ``end``; spans that agree in all columns but
    ``amount`` are added up. A span without length keeps all, or nothing if a better source has a sample then.
    """
    keys = [c for c in spans.columns if c != "amount"]
    tasks = tasks_for(samples)
    pieces = _by_day(spans.repartition(tasks, *keys).groupBy(*keys).agg(F.sum("amount").alias("amount")))
    place = ["user_id", "record_type", "day"]
    held = _by_day(samples.where("start < end").select("user_id", "record_type", "source", "start", "end").repartition(tasks, "user_id", "record_type", "start").distinct())
    behind = pieces.select(*place, F.col("source").alias("behind")).distinct()
    better = held.repartition(tasks, *place).join(behind, place).where(F.col("source") < F.col("behind"))

    def ends(first: int, last: int) -> Column:
        pair = [F.struct(F.col(c).alias("at"), F.lit(n).alias("n")) for c, n in (("since", first), ("until", last))]
        return F.inline(F.array(*pair))

    changes = better.select(*place, F.col("behind").alias("source"), ends(1, -1)).groupBy(*place, "source", "at").agg(F.sum("n").alias("change"))
    asked = pieces.select(*keys, "day", "amount", ends(-1, 1)).withColumn("change", F.lit(0))
    in_time = Window.partitionBy(*place, "source").orderBy("at")
    events = asked.unionByName(changes, allowMissingColumns=True).repartition(tasks, *place, "source")
    events = events.withColumn("holders", F.sum("change").over(in_time))
    since_last = F.when(F.lag("holders").over(in_time) > 0, F.col("at") - F.lag("at").over(in_time)).otherwise(F.lit(0))
    events = events.withColumn("step", since_last).withColumn("held", F.sum("step").over(in_time))
    # Time held until a span's end less that until its start is what it loses.
    lost = events.where(F.col("n").isNotNull()).repartition(tasks, *keys).groupBy(*keys).agg(
        F.sum(F.col("n") * F.col("held")).alias("lost"), F.max(F.col("holders") > 0).alias("hidden"), F.first("amount").alias("amount")
    )
    length = F.col("end") - F.col("start")
    share = F.when(length > 0, (length - F.col("lost")) / F.nullif(length, F.lit(0))).otherwise(F.when(F.col("hidden"), 0.0).otherwise(1.0))
    return lost.select(*keys, (F.col("amount") * share).alias("amount"))


def reconciled_days(samples: DataFrame) -> DataFrame:
    """The daily table over ``distinct_samples``, with one source at a time in the five summed measures.

    A value belongs to the day its sample starts on. A measure whose samples are all left out is 0.
    """
    summed = F.col("record_type").isin(*SUMMED_TYPES)
    spans = samples.where(summed).withColumnRenamed("value", "amount")
    counted = count_once(spans, samples.where(summed)).withColumnRenamed("amount", "value")
    return daily_summaries(counted.unionByName(samples.where(~summed)))


def measured_workouts(workouts: DataFrame, zones: DataFrame, samples: DataFrame) -> DataFrame:
    """What ``distinct_samples`` hold for the time of every workout.

    Heart rates count if they start during the workout; of steps, energy and distance the part during
    it counts, one source at a time. Without any sample in that time a measure is null. A workout without an end after
    its start has no time. Workouts that overlap each get the full amount.
    """
    timed = normalize_workouts(workouts, zones).withColumns({"start": _seconds(F.col("start_utc")), "end": _seconds(F.col("end_utc"))})
    window = ["user_id", "first", "last"]
    windows = timed.where("start < end").select("user_id", "start", "end").distinct()
    windows = _by_day(windows).select(
        "user_id", "day", F.col("start").alias("first"), F.col("end").alias("last"), F.col("since").alias("open"), F.col("until").alias("close")
    )

    def during(rows: DataFrame) -> DataFrame:
        """The parts of ``rows`` in each window."""
        both = _by_day(rows).join(windows, ["user_id", "day"])
        point = F.col("start") == F.col("end")
        both = both.withColumns({"since": F.when(point, F.col("start")).otherwise(F.greatest("since", "open")), "until": F.least("until", "close")})
        return both.where(F.when(point, (F.col("start") >= F.col("open")) & (F.col("start") < F.col("close"))).otherwise(F.col("since") < F.col("until")))

    beats = during(samples.where(F.col("record_type") == HEART_RATE).withColumn("end", F.col("start")))
    heart = beats.groupBy(*window).agg(
        F.count("*").alias("heart_rate_readings"), F.avg("value").alias("avg_heart_rate"),
        (F.min("value") + 0.0).alias("min_heart_rate"), (F.max("value") + 0.0).alias("max_heart_rate"),
    )
    moved = samples.where(F.col("record_type").isin(*[t for t, _ in WORKOUT_MEASURES]))
    length = F.col("end") - F.col("start")
    part = F.when(length > 0, (F.col("until") - F.col("since")) / F.nullif(length, F.lit(0))).otherwise(1.0)
    spans = during(moved).select(
        *window, "record_type", "source", F.col("since").alias("start"), F.col("until").alias("end"), (F.col("value") * part).alias("amount")
    )
    amounts = count_once(spans, moved).groupBy(*window).agg(
        *[F.sum(F.when(F.col("record_type") == t, F.col("amount"))).alias(c) for t, c in WORKOUT_MEASURES]
    )
    found = heart.join(amounts, window, "full").withColumnsRenamed({"first": "start", "last": "end"})
    return timed.join(found, ["user_id", "start", "end"], "left").select(
        "export_id", "seq", "user_id", "workout_type", F.coalesce("heart_rate_readings", F.lit(0)).cast("bigint").alias("heart_rate_readings"),
        "avg_heart_rate", "min_heart_rate", "max_heart_rate", *[c for _, c in WORKOUT_MEASURES],
    )
