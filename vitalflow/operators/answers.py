"""Answer many report questions at once, each with its own window.

An *ask* is ``(key, user_id, metric, days_back)``: a per-user report request
(key = report name), a logged request (key = request_id) or a tool call (key =
message_id). Every ask is answered with the same aggregates as the per-user
reports in ``vitalflow.operators.reports``, grouped by the ask key.

Windows are expanded, not range-joined: each windowed ask becomes one row per date
of its window, clamped to the dates the user actually has, and is then equi-joined
to the day tables on ``(user_id, date)``. The join key is high-cardinality, so a
user with many asks and a long history is spread over many tasks instead of one,
and the expanded rows are exactly the rows the answer needs. Workout asks expand to
ranks ``1..min(limit, workouts)`` and join the ranked workout list on
``(user_id, rank)`` in the same way.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalflow.constants import DEFAULT_AS_OF
from vitalflow.operators import reports as R

WINDOWED = ("steps", "heart_rate", "weight", "activity", "sleep")
JSON_OPTIONS = {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss"}

# Per report: the flat summary columns (besides keys), the list name and its fields.
LIST_FIELDS = {
    "steps": ("daily_breakdown", ("date", "steps")),
    "heart_rate": ("daily_breakdown", ("date", "avg_heart_rate", "min_heart_rate", "max_heart_rate")),
    "activity": (
        "daily_breakdown",
        ("date", "steps", "active_energy_burned", "exercise_time_minutes", "distance_walking_km"),
    ),
    "sleep": (
        "daily_breakdown",
        ("date", "total_sleep_hours", "time_in_bed_hours", "core_hours", "rem_hours", "deep_hours", "data_source", "sources"),
    ),
    "workouts": (
        "recent_workouts",
        ("rank", "workout_type", "start_local", "duration_minutes", "total_energy_burned", "total_distance_km"),
    ),
    "weight": ("recent_measurements", ("rank", "date", "body_mass_kg", "body_fat_percentage")),
}
SUMMARY_FIELDS = {
    "steps": ("period", "total_steps", "average_steps", "days_with_data"),
    "heart_rate": ("period", "average_heart_rate", "lowest_heart_rate", "highest_heart_rate", "days_with_data"),
    "workouts": ("total_workouts", "total_energy_burned", "total_duration_minutes", "total_distance_km"),
    "weight": ("period", "current_weight", "weight_change", "measurements_count"),
    "activity": (
        "period", "total_steps", "average_daily_steps", "total_active_energy", "total_exercise_minutes",
        "total_distance_km", "days_with_data",
    ),
    "sleep": (
        "period", "total_sleep_hours", "average_sleep_hours", "days_with_data", "apple_watch_days", "iphone_days",
        "raw_records_count",
    ),
}


def nest(summary: DataFrame, listed: DataFrame, keys: list[str], report: str, newest_first: bool) -> DataFrame:
    """(keys..., payload_json): the summary object plus its list of row objects."""
    list_name, fields = LIST_FIELDS[report]
    lists = listed.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct(*fields)), asc=not newest_first).alias(list_name)
    )
    out = summary.join(lists, keys, "left")
    empty = F.array().cast(lists.schema[list_name].dataType)
    obj = F.struct(*[F.col(c) for c in SUMMARY_FIELDS[report]], F.coalesce(F.col(list_name), empty).alias(list_name))
    return out.select(*keys, F.to_json(obj, JSON_OPTIONS).alias("payload_json"))


def _window_dates(asks: DataFrame, spans: DataFrame, zones: DataFrame, as_of) -> DataFrame:
    """One row per (ask, date) of the ask's window, within the user's data span."""
    a = R.with_today(asks, zones, as_of).join(spans, "user_id", "inner")
    back = F.least(F.col("days_back"), F.datediff(F.col("today"), F.col("_first")))
    lo = F.date_sub(F.col("today"), back)
    hi = F.least(F.col("today"), F.col("_last"))
    dates = F.when((back >= 0) & (lo <= hi), F.sequence(lo, hi)).otherwise(F.array().cast("array<date>"))
    return a.select(*[c for c in asks.columns], F.explode(dates).alias("date"))


def _spans(days: DataFrame) -> DataFrame:
    return days.groupBy("user_id").agg(F.min("date").alias("_first"), F.max("date").alias("_last"))


def _day_reports(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Steps, heart-rate, weight and activity answers in one aggregate.

    Each ask has one metric, so its rows are first filtered by that metric's rule
    (days with steps, with a mean heart rate, with a weight, or every day); one
    grouped aggregate then computes every figure any of the four reports needs, plus
    one list of the day rows, and the JSON object is built for the ask's metric.
    """
    metric = F.col("metric")
    keep = (
        F.when(metric == "steps", F.col("steps").isNotNull())
        .when(metric == "heart_rate", F.col("avg_heart_rate").isNotNull())
        .when(metric == "weight", F.col("body_mass_kg").isNotNull())
        .otherwise(F.lit(True))
    )

    def z(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0.0))

    day = F.struct(
        "date", "steps", "active_energy_burned", "exercise_time_minutes", "distance_walking_km",
        "avg_heart_rate", "min_heart_rate", "max_heart_rate", "body_mass_kg", "body_fat_percentage",
    )
    g = rows.where(keep).groupBy(*keys, "metric", "days_back").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("steps").alias("_steps"),
        F.sum(z("steps")).alias("_steps0"),
        F.sum(z("active_energy_burned")).alias("_energy0"),
        F.sum(z("exercise_time_minutes")).alias("_exercise0"),
        F.sum(z("distance_walking_km")).alias("_distance0"),
        F.avg("avg_heart_rate").alias("_hr_mean"),
        F.min("min_heart_rate").alias("_hr_low"),
        F.max("max_heart_rate").alias("_hr_high"),
        F.max_by("body_mass_kg", "date").alias("_latest"),
        F.min_by("body_mass_kg", "date").alias("_earliest"),
        F.sort_array(F.collect_list(day), asc=False).alias("_days"),
    )
    n = F.col("_n").cast("bigint")
    period = R.period_label(F.col("days_back"))
    days = F.col("_days")

    def listed(*fields: str) -> Column:
        return F.transform(days, lambda d: F.struct(*[d[f].alias(f) for f in fields]))

    steps = F.struct(
        period.alias("period"),
        F.col("_steps").cast("double").alias("total_steps"),
        R.round_half_even(F.col("_steps") / n, 0).alias("average_steps"),
        n.alias("days_with_data"),
        listed(*LIST_FIELDS["steps"][1]).alias("daily_breakdown"),
    )
    heart = F.struct(
        period.alias("period"),
        R.round_half_even(F.col("_hr_mean"), 0).alias("average_heart_rate"),
        F.col("_hr_low").alias("lowest_heart_rate"),
        F.col("_hr_high").alias("highest_heart_rate"),
        n.alias("days_with_data"),
        listed(*LIST_FIELDS["heart_rate"][1]).alias("daily_breakdown"),
    )
    weight = F.struct(
        period.alias("period"),
        R.round_half_even(F.col("_latest"), 1).alias("current_weight"),
        R.round_half_even(F.col("_latest") - F.col("_earliest"), 1).alias("weight_change"),
        n.alias("measurements_count"),
        F.transform(
            F.slice(days, 1, 5),
            lambda d, i: F.struct(
                (i + 1).cast("int").alias("rank"), d["date"].alias("date"),
                d["body_mass_kg"].alias("body_mass_kg"), d["body_fat_percentage"].alias("body_fat_percentage"),
            ),
        ).alias("recent_measurements"),
    )
    activity = F.struct(
        period.alias("period"),
        F.col("_steps0").cast("double").alias("total_steps"),
        R.round_half_even(F.col("_steps0") / n, 0).alias("average_daily_steps"),
        R.round_half_even(F.col("_energy0"), 0).alias("total_active_energy"),
        R.round_half_even(F.col("_exercise0"), 0).alias("total_exercise_minutes"),
        R.round_half_even(F.col("_distance0"), 2).alias("total_distance_km"),
        n.alias("days_with_data"),
        listed(*LIST_FIELDS["activity"][1]).alias("daily_breakdown"),
    )
    payload = (
        F.when(metric == "steps", F.to_json(steps, JSON_OPTIONS))
        .when(metric == "heart_rate", F.to_json(heart, JSON_OPTIONS))
        .when(metric == "weight", F.to_json(weight, JSON_OPTIONS))
        .otherwise(F.to_json(activity, JSON_OPTIONS))
    )
    return g.select(*keys, "metric", payload.alias("payload_json"))


def answer_asks(
    asks: DataFrame,
    key: str,
    daily: DataFrame,
    sleep: DataFrame,
    workouts: DataFrame,
    zones: DataFrame,
    as_of: _dt.datetime | str = DEFAULT_AS_OF,
    max_limit: int | None = None,
) -> DataFrame:
    """(key, user_id, metric, payload_json) for every ask whose report has a row.

    ``asks`` holds ``key, user_id, metric, days_back`` with a non-null int days_back
    (for workouts, the row limit). ``max_limit`` bounds the workout ranking; when
    None it is read from the asks. The day tables are each read by two branches
    (their date span and the join), so callers should pass stored or checkpointed
    tables.
    """
    keys = [key, "user_id"]
    asks = asks.select(key, "user_id", "metric", F.col("days_back").cast("int").alias("days_back"))
    out = []

    win = asks.where(F.col("metric").isin(*WINDOWED))
    day_asks = _window_dates(win.where(F.col("metric") != "sleep"), _spans(daily), zones, as_of)
    rows = day_asks.join(daily, ["user_id", "date"], "inner")
    out.append(_day_reports(rows, keys))

    per_day = R.sleep_days(sleep, ["user_id"])
    sleep_asks = _window_dates(win.where(F.col("metric") == "sleep"), _spans(per_day), zones, as_of)
    s_rows = sleep_asks.join(per_day, ["user_id", "date"], "inner")
    daily_sleep = R.daily_sleep_from_days(s_rows, keys)
    j = nest(R.sleep_summary_from_daily(daily_sleep, keys), daily_sleep, keys, "sleep", True)
    out.append(j.withColumn("metric", F.lit("sleep")))

    wk = asks.where(F.col("metric") == "workouts")
    if max_limit is None:
        max_limit = wk.agg(F.max("days_back")).first()[0] or 0
    ranked = R.rank_workouts(workouts, max(int(max_limit), 1))
    counts = ranked.groupBy("user_id").agg(F.max("rank").alias("_n"))
    n = F.least(F.col("days_back"), F.col("_n"))
    wk_ranks = wk.join(counts, "user_id", "inner").select(
        key, "user_id", F.explode(F.when(n >= 1, F.sequence(F.lit(1), n)).otherwise(F.array().cast("array<int>"))).alias("rank")
    )
    listed = wk_ranks.join(ranked, ["user_id", "rank"], "inner").select(
        *keys, F.col("rank").cast("int").alias("rank"), "workout_type", "start_local", "duration_minutes",
        "total_energy_burned", "total_distance_km",
    )
    j = nest(R.recent_workouts_from_list(listed, keys), listed, keys, "workouts", False)
    out.append(j.withColumn("metric", F.lit("workouts")))

    result = out[0].select(key, "user_id", "metric", "payload_json")
    for part in out[1:]:
        result = result.unionByName(part.select(key, "user_id", "metric", "payload_json"))
    return result


# Default window per report for the per-user report set.
REPORT_DEFAULTS = (("steps", 7), ("heart_rate", 7), ("workouts", 10), ("weight", 30), ("activity", 7), ("sleep", 7))


def user_report_asks(users: DataFrame) -> DataFrame:
    """Each user's six default report asks, keyed by report name."""
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.lit(d).alias("days_back")) for m, d in REPORT_DEFAULTS])
    return users.select("user_id", F.explode(pairs).alias("_a")).select(
        "user_id", F.col("_a.metric").alias("metric"), F.col("_a.days_back").alias("days_back"),
        F.col("_a.metric").alias("report"),
    )
