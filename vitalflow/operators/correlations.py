"""How a user's daily measures move together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalflow.constants import DAILY_MEASURES

STEADY = 1e-9  # a measure whose values differ relatively by less than this does not vary


def _varies(c: str) -> Column:
    return F.max(c) - F.min(c) > STEADY * F.greatest(F.abs(F.max(c)), F.abs(F.min(c)))


def measure_correlations(daily: DataFrame, nights: DataFrame) -> DataFrame:
    """Pearson's correlation of every pair of daily measures, and of each with the night before.

    A pair is taken over the days on which both are known; a missing value is not 0. Days are paired
    up row by row, and Spark's centred co-moments are merged before the shuffle, so a long history costs one
    partial row per task and pair. ``correlation`` is null if either measure does not vary on those days.
    """
    slept = nights.select("user_id", F.col("sleep_date").alias("date"), "time_asleep")
    days = daily.join(slept, ["user_id", "date"], "full")
    names = sorted([*DAILY_MEASURES, "time_asleep"])
    known = F.filter(F.array(*[F.struct(F.lit(n).alias("name"), F.col(n).alias("value")) for n in names]), lambda m: m["value"].isNotNull())

    def with_later(first: Column, place: Column) -> Column:
        return F.transform(F.slice("known", place + 2, len(names)), lambda second: F.struct(first.alias("a"), second.alias("b")))

    pairs = days.select("user_id", known.alias("known")).select("user_id", F.explode(F.flatten(F.transform("known", with_later))).alias("pair"))
    pairs = pairs.select(
        "user_id", F.col("pair.a.name").alias("measure_a"), F.col("pair.b.name").alias("measure_b"), F.col("pair.a.value").alias("a"), F.col("pair.b.value").alias("b")
    )
    both = _varies("a") & _varies("b")
    # Not F.corr: it divides by zero, an error in ANSI mode, before a condition around it is looked at.
    ratio = F.try_divide(F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a")), F.stddev_pop("b"))
    coefficient = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), ratio))
    return pairs.groupBy("user_id", "measure_a", "measure_b").agg(F.count("*").alias("days"), F.when(both, coefficient).alias("correlation"))
