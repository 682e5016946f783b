"""How measures change over a user's history: month by month, and on days that stand out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalflow.constants import DAILY_MEASURES, QUANTITY_PREFIX
from vitalflow.functions.columns import short_type_name
from vitalflow.operators.normalize import health_records

RESTING_HEART_RATE = QUANTITY_PREFIX + "RestingHeartRate"
NIGHTLY_READINGS = (("time_asleep", "min"), ("sleep_efficiency", ""))
NOISE = 1e-9  # values that differ relatively by less than this are the same


def monthly_health_trends(records: DataFrame, zones: DataFrame, nights: DataFrame, day_basis: str = "local") -> DataFrame:
    """Every measure of the exports by user, unit and calendar month, with the change from the month before.

    All record types with numbers count, and two readings a night with sleep. ``mean_reading`` suits measures such as
    oxygen, ``mean_daily_total`` those that add up, such as diet. Units are never converted. A change is null if
    the month before has no reading.
    """
    values = health_records(records.withColumn("_known", F.col("value").isNotNull()), zones, day_basis, types=None, keep=("_known",))
    readings = values.where(F.col("_known") & F.col("date").isNotNull()).select(
        "user_id", F.coalesce(short_type_name("record_type"), F.lit("Unknown")).alias("measure"),
        F.coalesce("unit", F.lit("")).alias("unit"), "date", "value",
    )
    slept = F.inline(F.array(*[F.struct(F.lit(n).alias("measure"), F.lit(u).alias("unit"), F.col(n).alias("value")) for n, u in NIGHTLY_READINGS]))
    nightly = nights.where("sleep_start is not null").select("user_id", F.col("sleep_date").alias("date"), slept)
    series = ["user_id", "measure", "unit"]
    days = readings.unionByName(nightly).groupBy(*series, "date").agg(F.count("*").alias("readings"), F.sum("value").alias("total"))
    months = days.groupBy(*series, F.trunc("date", "month").alias("month")).agg(
        F.sum("readings").alias("readings"), F.count("*").alias("days"), F.sum("total").alias("total")
    )
    means = months.select(
        *series, "month", "readings", "days",
        (F.col("total") / F.col("readings")).alias("mean_reading"), (F.col("total") / F.col("days")).alias("mean_daily_total"),
    )
    before = Window.partitionBy(*series).orderBy("month")
    follows = F.lag("month").over(before) == F.add_months("month", -1)
    return means.select(
        "*", *[F.when(follows, F.col(c) - F.lag(c).over(before)).alias(n) for c, n in (("mean_reading", "reading_change"), ("mean_daily_total", "total_change"))]
    )


def resting_heart_rates(records: DataFrame, zones: DataFrame, day_basis: str = "local") -> DataFrame:
    """Each user's mean resting heart rate by day."""
    values = health_records(records, zones, day_basis, types=(RESTING_HEART_RATE,)).where("date is not null")
    return values.groupBy("user_id", "date").agg(F.avg("value").alias("resting_heart_rate"))


def unusual_days(
    daily: DataFrame, nights: DataFrame, resting: DataFrame, days_back: int = 28, min_days: int = 7, deviations: float = 3
) -> DataFrame:
    """Daily values that lie more than ``deviations`` standard deviations from the mean of the ``days_back`` dates before.

    Days without a value are left out, and at least ``min_days`` with one are needed. If those do not vary,
    any other value is unusual. Unusual days stay in the baselines of later ones.
    """
    def values(table: DataFrame, names) -> DataFrame:
        each = F.inline(F.array(*[F.struct(F.lit(n).alias("measure"), F.col(n).alias("value")) for n in names]))
        return table.select("user_id", "date", each).where(F.col("value").isNotNull())

    slept = nights.where("sleep_start is not null").withColumnRenamed("sleep_date", "date")
    known = values(daily, DAILY_MEASURES).unionByName(values(slept, ["time_asleep"])).unionByName(values(resting, ["resting_heart_rate"]))
    before = Window.partitionBy("user_id", "measure").orderBy(F.unix_date("date")).rangeBetween(-days_back, -1)
    rated = known.withColumns(
        {
            "baseline_days": F.count("value").over(before),
            "baseline_mean": F.avg("value").over(before),
            "baseline_deviation": F.stddev_samp("value").over(before),
        }
    )
    off = F.abs(F.col("value") - F.col("baseline_mean")) - deviations * F.coalesce("baseline_deviation", F.lit(0.0))
    return rated.where((F.col("baseline_days") >= min_days) & (off > NOISE * F.abs("value"))).select(
        "user_id", "date", "measure", "value", "baseline_days", "baseline_mean", "baseline_deviation",
        F.when(F.col("value") > F.col("baseline_mean"), "high").otherwise("low").alias("direction"),
    )
