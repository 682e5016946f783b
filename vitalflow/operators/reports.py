"""Trailing-window reports over the daily rollup, workout and sleep tables.

A report is an aggregate over *window rows*: daily rows tagged with the grouping
keys of the question being answered. For the per-user reports the key is
``user_id`` and each user has one window ending on the user's local "today". For
request tables the key is the request id and each request has its own window
(see ``vitalflow.plans.requests``). Both paths share the aggregate functions here,
so a request answer is exactly the per-user report computed with that window.

Every window row carries ``days_back`` so that the ``period`` label can be built
per group.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalflow.constants import DAILY_MEASURES, DEFAULT_AS_OF, MAX_OFFSET_MINUTES
from vitalflow.functions.rounding import round_half_even
from vitalflow.functions.times import shift_minutes
from vitalflow.operators.normalize import user_zones

Keys = Sequence[str]


def _as_of_lit(as_of: _dt.datetime | str) -> Column:
    if isinstance(as_of, str):
        as_of = _dt.datetime.fromisoformat(as_of)
    return F.lit(as_of.replace(tzinfo=None)).cast("timestamp_ntz")


def _as_of_date(as_of: _dt.datetime | str) -> _dt.date:
    if isinstance(as_of, str):
        as_of = _dt.datetime.fromisoformat(as_of)
    return as_of.date()


# A user's "today" lies within this many days of the as_of date.
TODAY_MARGIN_DAYS = -(-MAX_OFFSET_MINUTES // 1440)


def window_bounds(as_of, days_back: int) -> tuple[_dt.date, _dt.date]:
    """Literal dates enclosing every user's window: [today - days_back, today] for
    any zone."""
    d0 = _as_of_date(as_of)
    return d0 - _dt.timedelta(days=days_back + TODAY_MARGIN_DAYS), d0 + _dt.timedelta(days=TODAY_MARGIN_DAYS)


def period_label(days_back: Column) -> Column:
    return F.concat(F.lit("Last "), days_back.cast("string"), F.lit(" days"))


def user_today(zones: DataFrame, as_of: _dt.datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """(user_id, today) for configured users: the as_of instant shifted by the user's
    offset, as a date. ``zones`` is either the raw zone settings or the resolved
    settings table (with ``offset_minutes``). Users without a row use UTC."""
    z = zones if "offset_minutes" in zones.columns else user_zones(zones)
    return z.select("user_id", shift_minutes(_as_of_lit(as_of), F.col("offset_minutes")).cast("date").alias("today"))


def with_today(df: DataFrame, zones: DataFrame, as_of: _dt.datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """Attach ``today`` (user-local date of as_of) by user_id; default zone is UTC."""
    t = user_today(zones, as_of)
    out = df.join(t, "user_id", "left")
    return out.withColumn("today", F.coalesce(F.col("today"), _as_of_lit(as_of).cast("date")))


def trailing_window(
    daily: DataFrame,
    zones: DataFrame,
    as_of: _dt.datetime | str = DEFAULT_AS_OF,
    days_back: int = 7,
) -> DataFrame:
    """Daily rows from today - days_back through today (both ends inclusive), today
    being the as_of date in each user's zone.

    Every user's window lies inside a literal date range (``window_bounds``); that
    bound is applied first so a date-sorted or partitioned store can skip files and
    row groups.
    """
    lo, hi = window_bounds(as_of, days_back)
    pruned = daily.where((F.col("date") >= F.lit(lo)) & (F.col("date") <= F.lit(hi)))
    rows = with_today(pruned, zones, as_of)
    rows = rows.where(
        (F.col("date") >= F.date_sub(F.col("today"), days_back)) & (F.col("date") <= F.col("today"))
    )
    return rows.select("user_id", "date", *DAILY_MEASURES)


def tag_window(rows: DataFrame, days_back: int) -> DataFrame:
    """Window rows of a single per-user window: add the days_back column."""
    return rows.withColumn("days_back", F.lit(days_back).cast("int"))


# ---------------------------------------------------------------- steps


def steps_breakdown(rows: DataFrame, keys: Keys = ("user_id",)) -> DataFrame:
    extra = [k for k in keys if k != "user_id"]
    return rows.where(F.col("steps").isNotNull()).select(*extra, "user_id", "date", "steps")


def steps_summary(rows: DataFrame, keys: Keys = ("user_id",)) -> DataFrame:
    """Total steps, days with steps and the average per such day (0 dp, half even)."""
    g = rows.where(F.col("steps").isNotNull()).groupBy(*keys, "days_back").agg(
        F.sum("steps").alias("total_steps"), F.count(F.lit(1)).alias("days_with_data")
    )
    return g.select(
        *keys,
        period_label(F.col("days_back")).alias("period"),
        F.col("total_steps").cast("double").alias("total_steps"),
        round_half_even(F.col("total_steps") / F.col("days_with_data"), 0).alias("average_steps"),
        F.col("days_with_data").cast("bigint").alias("days_with_data"),
    )


# ---------------------------------------------------------------- heart rate


def heart_rate_breakdown(rows: DataFrame, keys: Keys = ("user_id",)) -> DataFrame:
    extra = [k for k in keys if k != "user_id"]
    return rows.where(F.col("avg_heart_rate").isNotNull()).select(
        *extra, "user_id", "date", "avg_heart_rate", "min_heart_rate", "max_heart_rate"
    )


def heart_rate_summary(rows: DataFrame, keys: Keys = ("user_id",)) -> DataFrame:
    """Unweighted mean of daily means (0 dp), lowest and highest reading, days."""
    g = rows.where(F.col("avg_heart_rate").isNotNull()).groupBy(*keys, "days_back").agg(
        F.avg("avg_heart_rate").alias("_mean"),
        F.min("min_heart_rate").alias("lowest_heart_rate"),
        F.max("max_heart_rate").alias("highest_heart_rate"),
        F.count(F.lit(1)).alias("days_with_data"),
    )
    return g.select(
        *keys,
        period_label(F.col("days_back")).alias("period"),
        round_half_even(F.col("_mean"), 0).alias("average_heart_rate"),
        "lowest_heart_rate",
        "highest_heart_rate",
        F.col("days_with_data").cast("bigint").alias("days_with_data"),
    )


# ---------------------------------------------------------------- weight


def weight_measurements(rows: DataFrame, keys: Keys = ("user_id",), k: int = 5) -> DataFrame:
    """The ``k`` latest weighed days of each window, rank 1 latest."""
    extra = [c for c in keys if c != "user_id"]
    w = Window.partitionBy(*keys).orderBy(F.col("date").desc())
    ranked = rows.where(F.col("body_mass_kg").isNotNull()).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        *extra, "user_id", F.col("rank").cast("int").alias("rank"), "date", "body_mass_kg", "body_fat_percentage"
    )


def weight_progress(rows: DataFrame, keys: Keys = ("user_id",)) -> DataFrame:
    """Latest day's weight (1 dp), change since the earliest day (1 dp), days weighed."""
    g = rows.where(F.col("body_mass_kg").isNotNull()).groupBy(*keys, "days_back").agg(
        F.max_by("body_mass_kg", "date").alias("_latest"),
        F.min_by("body_mass_kg", "date").alias("_earliest"),
        F.count(F.lit(1)).alias("measurements_count"),
    )
    return g.select(
        *keys,
        period_label(F.col("days_back")).alias("period"),
        round_half_even(F.col("_latest"), 1).alias("current_weight"),
        round_half_even(F.col("_latest") - F.col("_earliest"), 1).alias("weight_change"),
        F.col("measurements_count").cast("bigint").alias("measurements_count"),
    )


# ---------------------------------------------------------------- activity


def activity_breakdown(rows: DataFrame, keys: Keys = ("user_id",)) -> DataFrame:
    extra = [k for k in keys if k != "user_id"]
    return rows.select(
        *extra, "user_id", "date", "steps", "active_energy_burned", "exercise_time_minutes", "distance_walking_km"
    )


def activity_summary(rows: DataFrame, keys: Keys = ("user_id",)) -> DataFrame:
    """Totals over every day of the window with nulls as 0; the average divides by all
    days that have any metric."""

    def z(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0.0))

    g = rows.groupBy(*keys, "days_back").agg(
        F.sum(z("steps")).alias("total_steps"),
        F.sum(z("active_energy_burned")).alias("_energy"),
        F.sum(z("exercise_time_minutes")).alias("_exercise"),
        F.sum(z("distance_walking_km")).alias("_distance"),
        F.count(F.lit(1)).alias("days_with_data"),
    )
    return g.select(
        *keys,
        period_label(F.col("days_back")).alias("period"),
        F.col("total_steps").cast("double").alias("total_steps"),
        round_half_even(F.col("total_steps") / F.col("days_with_data"), 0).alias("average_daily_steps"),
        round_half_even(F.col("_energy"), 0).alias("total_active_energy"),
        round_half_even(F.col("_exercise"), 0).alias("total_exercise_minutes"),
        round_half_even(F.col("_distance"), 2).alias("total_distance_km"),
        F.col("days_with_data").cast("bigint").alias("days_with_data"),
    )


# ---------------------------------------------------------------- workouts


def rank_workouts(workouts: DataFrame, limit: int) -> DataFrame:
    """Per user, workouts newest first (null starts last, ties by export_id then seq
    descending); rows with rank <= limit. The filter on ``row_number`` lets Spark
    keep only the top rows per task before the shuffle."""
    w = Window.partitionBy("user_id").orderBy(
        F.col("start_utc").desc_nulls_last(), F.col("export_id").desc(), F.col("seq").desc()
    )
    ranked = workouts.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= limit)


def recent_workout_list(workouts: DataFrame, limit: int = 10) -> DataFrame:
    ranked = rank_workouts(workouts, limit)
    return ranked.select(
        "user_id",
        F.col("rank").cast("int").alias("rank"),
        "workout_type",
        "start_local",
        "duration_minutes",
        "total_energy_burned",
        "total_distance_km",
    )


def recent_workouts_from_list(listed: DataFrame, keys: Keys = ("user_id",)) -> DataFrame:
    """Totals over the listed (already limited) workouts of each group."""
    g = listed.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_workouts"),
        F.sum("total_energy_burned").alias("_energy"),
        F.sum("duration_minutes").alias("_minutes"),
        F.sum("total_distance_km").alias("_distance"),
    )
    return g.select(
        *keys,
        F.col("total_workouts").cast("bigint").alias("total_workouts"),
        round_half_even(F.col("_energy"), 0).alias("total_energy_burned"),
        round_half_even(F.col("_minutes"), 0).alias("total_duration_minutes"),
        round_half_even(F.col("_distance"), 2).alias("total_distance_km"),
    )


def recent_workouts(workouts: DataFrame, limit: int = 10) -> DataFrame:
    return recent_workouts_from_list(recent_workout_list(workouts, limit))


# ---------------------------------------------------------------- sleep


def sleep_days(sleep: DataFrame, keys: Keys = ("user_id",)) -> DataFrame:
    """Per group and start day: unrounded stage seconds, the data type of the day's
    earliest segment (ties by lowest export_id, then seq), distinct sources and the
    number of segments. ``sleep`` rows must already carry the grouping keys; a
    ``days_back`` column, when present, is carried along."""
    def stage_secs(stage: str) -> Column:
        return F.sum(F.when(F.col("sleep_stage") == stage, F.col("duration_seconds")).otherwise(F.lit(0)))

    group = [*keys, "date"] + (["days_back"] if "days_back" in sleep.columns else [])
    return sleep.groupBy(*group).agg(
        stage_secs("InBed").alias("_in_bed_s"),
        stage_secs("Core").alias("_core_s"),
        stage_secs("REM").alias("_rem_s"),
        stage_secs("Deep").alias("_deep_s"),
        F.min_by("data_type", F.struct("start_utc", "export_id", "seq")).alias("_first_type"),
        F.sort_array(F.collect_set("source_name")).alias("sources"),
        F.count(F.lit(1)).alias("_segments"),
    )


def daily_sleep_from_days(days: DataFrame, keys: Keys = ("user_id",)) -> DataFrame:
    extra = [k for k in keys if k != "user_id"]

    def hours(c: str) -> Column:
        return F.col(c) / F.lit(3600.0)

    iphone = F.col("_first_type") == "total_time_in_bed"
    total = F.when(iphone, hours("_in_bed_s")).otherwise(
        (F.col("_core_s") + F.col("_rem_s") + F.col("_deep_s")) / F.lit(3600.0)
    )
    return days.select(
        *extra,
        "user_id",
        "date",
        round_half_even(total, 1).alias("total_sleep_hours"),
        round_half_even(hours("_in_bed_s"), 1).alias("time_in_bed_hours"),
        round_half_even(hours("_core_s"), 1).alias("core_hours"),
        round_half_even(hours("_rem_s"), 1).alias("rem_hours"),
        round_half_even(hours("_deep_s"), 1).alias("deep_hours"),
        F.when(iphone, F.lit("iPhone")).otherwise(F.lit("Apple Watch")).alias("data_source"),
        "sources",
        "_segments",
        "days_back",
    )


DAILY_SLEEP_COLUMNS = (
    "user_id", "date", "total_sleep_hours", "time_in_bed_hours", "core_hours", "rem_hours", "deep_hours",
    "data_source", "sources",
)


def sleep_summary_from_daily(daily_sleep: DataFrame, keys: Keys = ("user_id",)) -> DataFrame:
    """Totals from the rounded daily rows. Rounded hours are summed as integer tenths,
    so the sum is exact before the final rounding."""
    tenths = F.round(F.col("total_sleep_hours") * 10).cast("bigint")
    g = daily_sleep.groupBy(*keys, "days_back").agg(
        F.sum(tenths).alias("_tenths"),
        F.count(F.lit(1)).alias("days_with_data"),
        F.count_if(F.col("data_source") == "Apple Watch").alias("apple_watch_days"),
        F.count_if(F.col("data_source") == "iPhone").alias("iphone_days"),
        F.sum("_segments").alias("raw_records_count"),
    )
    total = F.col("_tenths") / F.lit(10.0)
    return g.select(
        *keys,
        period_label(F.col("days_back")).alias("period"),
        round_half_even(total, 1).alias("total_sleep_hours"),
        round_half_even(total / F.col("days_with_data"), 1).alias("average_sleep_hours"),
        F.col("days_with_data").cast("bigint").alias("days_with_data"),
        F.col("apple_watch_days").cast("bigint").alias("apple_watch_days"),
        F.col("iphone_days").cast("bigint").alias("iphone_days"),
        F.col("raw_records_count").cast("bigint").alias("raw_records_count"),
    )


def sleep_in_window(
    sleep: DataFrame, zones: DataFrame, as_of: _dt.datetime | str = DEFAULT_AS_OF, days_back: int = 7
) -> DataFrame:
    """Sleep segments whose day lies in each user's trailing window, tagged with days_back."""
    lo, hi = window_bounds(as_of, days_back)
    pruned = sleep.where((F.col("date") >= F.lit(lo)) & (F.col("date") <= F.lit(hi)))
    rows = with_today(pruned, zones, as_of)
    rows = rows.where((F.col("date") >= F.date_sub(F.col("today"), days_back)) & (F.col("date") <= F.col("today")))
    return rows.drop("today").withColumn("days_back", F.lit(days_back).cast("int"))


def daily_sleep(sleep_rows: DataFrame, keys: Keys = ("user_id",)) -> DataFrame:
    return daily_sleep_from_days(sleep_days(sleep_rows, keys), keys)


def sleep_summary(sleep_rows: DataFrame, keys: Keys = ("user_id",)) -> DataFrame:
    return sleep_summary_from_daily(daily_sleep(sleep_rows, keys), keys)


# ---------------------------------------------------------------- history


def rolling_step_totals(daily: DataFrame, days_back: int = 7) -> DataFrame:
    """For every day with steps, the step report as if that day were today: a range
    window over the user's earlier days (by day number, so gaps are respected)."""
    rows = daily.where(F.col("steps").isNotNull()).withColumn("_day", F.unix_date("date"))
    w = Window.partitionBy("user_id").orderBy("_day").rangeBetween(-days_back, 0)
    out = rows.select(
        "user_id",
        "date",
        F.sum("steps").over(w).alias("total_steps"),
        F.count(F.lit(1)).over(w).alias("days_with_data"),
    )
    return out.select(
        "user_id",
        "date",
        F.col("total_steps").cast("double").alias("total_steps"),
        F.col("days_with_data").cast("bigint").alias("days_with_data"),
        round_half_even(F.col("total_steps") / F.col("days_with_data"), 0).alias("average_steps"),
    )


# ---------------------------------------------------------------- trends


def weekly_step_trend(daily: DataFrame) -> DataFrame:
    """Steps per user and ISO week (Monday to Sunday) with the change from the calendar
    week just before, null when that week has no steps. Weeks without steps give no row."""
    monday = F.date_sub(F.next_day("date", "Mon"), 7)
    days = daily.where(F.col("steps").isNotNull()).withColumn("week_start", monday)
    weeks = days.groupBy("user_id", "week_start").agg(
        F.sum("steps").alias("total_steps"), F.count(F.lit(1)).alias("days_with_data")
    )
    earlier = Window.partitionBy("user_id").orderBy("week_start")
    follows = F.lag("week_start").over(earlier) == F.date_sub("week_start", 7)
    return weeks.select(
        "user_id",
        "week_start",
        F.extract(F.lit("YEAROFWEEK"), F.col("week_start")).cast("int").alias("iso_year"),
        F.weekofyear("week_start").cast("int").alias("iso_week"),
        "total_steps",
        "days_with_data",
        F.when(follows, F.col("total_steps") - F.lag("total_steps").over(earlier)).alias("change"),
    )


TWO_YEARS = 731  # days from 1 January of the year before to any day of this year, at most


def year_comparison(daily: DataFrame, zones: DataFrame, as_of: _dt.datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """Per user and daily measure, the days with a value and their mean this year so far
    and over the same dates of the year before. A measure without a value in either span
    gives no row."""
    lo, hi = window_bounds(as_of, TWO_YEARS)
    rows = with_today(daily.where(F.col("date").between(F.lit(lo), F.lit(hi))), zones, as_of)
    start = F.trunc("today", "year")
    # Twelve months before 29 February is 28 February.
    this_year = F.col("date").between(start, F.col("today"))
    last_year = F.col("date").between(F.add_months(start, -12), F.add_months("today", -12))
    rows = rows.select("user_id", this_year.alias("this_year"), last_year.alias("last_year"), *DAILY_MEASURES)
    values = rows.unpivot(["user_id", "this_year", "last_year"], list(DAILY_MEASURES), "measure", "value")
    values = values.where("value IS NOT NULL AND (this_year OR last_year)")
    now, before = (F.when(F.col(span), F.col("value")) for span in ("this_year", "last_year"))
    out = values.groupBy("user_id", "measure").agg(
        F.count(now).alias("this_year_days"),
        F.count(before).alias("last_year_days"),
        F.avg(now).alias("this_year_mean"),
        F.avg(before).alias("last_year_mean"),
    )
    return out.withColumn("change", F.col("this_year_mean") - F.col("last_year_mean"))
