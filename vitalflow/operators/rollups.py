"""Daily rollup and post-load checks.

The daily pivot is one hash aggregate keyed by (user_id, date): each map task
combines its rows before the shuffle, so a very active user costs one partial row
per task and day, not one row per sample.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalflow.constants import DAILY_MEASURES, METRICS, QUANTITY_PREFIX


def daily_summaries(metrics: DataFrame) -> DataFrame:
    """One row per user and day with the eleven daily measures.

    Sums for counts and energy, mean/min/max for heart rate, means for body metrics.
    A measure with no rows that day is null; empty days get no row.
    """
    aggs = []
    for suffix, column, how in METRICS:
        v = F.when(F.col("record_type") == F.lit(QUANTITY_PREFIX + suffix), F.col("value"))
        if how == "sum":
            aggs.append(F.sum(v).alias(column))
        elif how == "avg":
            aggs.append(F.avg(v).alias(column))
        else:
            # Adding 0.0 turns -0.0 into 0.0: min/max over equal zeros would otherwise
            # return whichever sign arrived first.
            aggs += [
                F.avg(v).alias("avg_heart_rate"),
                (F.min(v) + F.lit(0.0)).alias("min_heart_rate"),
                (F.max(v) + F.lit(0.0)).alias("max_heart_rate"),
            ]
    out = metrics.where(F.col("date").isNotNull()).groupBy("user_id", "date").agg(*aggs)
    return out.select("user_id", "date", *[F.col(c).cast("double").alias(c) for c in DAILY_MEASURES])


def _count_by_user(df: DataFrame, name: str, cond=None) -> DataFrame:
    c = F.count(F.lit(1)) if cond is None else F.count_if(cond)
    return df.groupBy("user_id").agg(c.alias(name))


def ingest_counts(
    records: DataFrame,
    workouts: DataFrame,
    metrics: DataFrame,
    sleep: DataFrame,
    workout_table: DataFrame,
    quarantine: DataFrame,
) -> DataFrame:
    """Per-user load check: elements seen, rows accepted per table, rows rejected.

    Each count is a partial aggregate per table; the small per-user results are
    outer-joined on user_id, and missing counts become 0.
    """
    parts = [
        _count_by_user(records, "records_seen"),
        _count_by_user(metrics, "metrics_accepted"),
        _count_by_user(sleep, "sleep_accepted"),
        _count_by_user(workout_table, "workouts_accepted"),
        quarantine.groupBy("user_id").agg(
            F.count_if(F.col("element") == "Record").alias("records_rejected"),
            F.count_if(F.col("element") == "Workout").alias("workouts_rejected"),
        ),
        workouts.select("user_id").distinct(),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.join(p, "user_id", "full")
    cols = ["records_seen", "metrics_accepted", "sleep_accepted", "workouts_accepted", "records_rejected", "workouts_rejected"]
    return out.where(F.col("user_id").isNotNull()).select(
        "user_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols]
    )


def dataset_summary(
    users: DataFrame,
    metrics: DataFrame,
    daily: DataFrame,
    workout_table: DataFrame,
    sleep: DataFrame,
) -> DataFrame:
    """Per user: row counts of the loaded tables, distinct metric types and the first
    and last rollup date. ``users`` is the user list of the load check."""
    m = metrics.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("health_record_count"),
        F.count_distinct("record_type").alias("metric_types"),
    )
    d = daily.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("daily_summary_count"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    w = _count_by_user(workout_table, "workout_count")
    s = _count_by_user(sleep, "sleep_record_count")
    out = users.select("user_id").join(m, "user_id", "left").join(d, "user_id", "left")
    out = out.join(w, "user_id", "left").join(s, "user_id", "left")

    def z(c: str):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)

    return out.select(
        "user_id",
        z("health_record_count"),
        z("daily_summary_count"),
        z("workout_count"),
        z("sleep_record_count"),
        z("metric_types"),
        "first_date",
        "last_date",
    )


def latest_step_days(daily: DataFrame, k: int = 3) -> DataFrame:
    """Each user's ``k`` latest days with steps; energy and mean heart rate show null
    as 0. ``row_number() <= k`` lets Spark apply a per-task group limit before the
    shuffle, so a long history never travels whole."""
    w = Window.partitionBy("user_id").orderBy(F.col("date").desc())
    ranked = daily.where(F.col("steps").isNotNull()).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        "user_id",
        F.col("rank").cast("int").alias("rank"),
        "date",
        "steps",
        F.coalesce("active_energy_burned", F.lit(0.0)).alias("active_energy_burned"),
        F.coalesce("avg_heart_rate", F.lit(0.0)).alias("avg_heart_rate"),
    )
