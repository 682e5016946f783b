"""Answer tables of questions: logged data requests, logged tool calls, and every
user's default report set, each answer a JSON object."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalflow.constants import DEFAULT_AS_OF, REQUEST_METRICS
from vitalflow.functions.columns import strip_ws
from vitalflow.operators import answers, normalize, reports, text
from vitalflow.plans.ingested import Ingested

MAX_REQUEST_DAYS = 365


def _answer(ing: Ingested, asks: DataFrame, key: str, as_of, max_limit=None) -> DataFrame:
    return answers.answer_asks(asks, key, ing.daily, ing.sleep, ing.workouts, ing.raw.zones, as_of, max_limit)


def request_status(requests: DataFrame) -> DataFrame:
    """One row per request_id with the normalised metric, effective days and a
    pre-answer status (unknown_metric, bad_days or None)."""
    r = requests.dropDuplicates(["request_id"])
    metric = F.lower(strip_ws(F.col("metric_type")))
    days = F.coalesce(F.col("days_back"), F.lit(7))
    status = (
        F.when(metric.isNull() | ~metric.isin(*REQUEST_METRICS), F.lit("unknown_metric"))
        .when((days < 1) | (days > MAX_REQUEST_DAYS), F.lit("bad_days"))
    )
    return r.select("request_id", "user_id", metric.alias("metric"), days.cast("int").alias("days_back"), status.alias("_status"))


def answer_requests(
    requests: DataFrame, ing: Ingested, as_of: _dt.datetime | str = DEFAULT_AS_OF
) -> DataFrame:
    """(request_id, user_id, metric, status, payload_json) for each distinct request."""
    reqs = request_status(requests)
    valid = reqs.where(F.col("_status").isNull())
    payloads = _answer(ing, valid, "request_id", as_of, max_limit=MAX_REQUEST_DAYS).select("request_id", "payload_json")
    out = reqs.join(payloads, "request_id", "left")
    status = F.coalesce(
        F.col("_status"), F.when(F.col("payload_json").isNull(), F.lit("no_data")).otherwise(F.lit("ok"))
    )
    return out.select(
        "request_id", "user_id", "metric", status.alias("status"),
        F.when(status == "ok", F.col("payload_json")).alias("payload_json"),
    )


def answer_tool_calls(replies: DataFrame, ing: Ingested, as_of: _dt.datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """Execute the data requests found in logged model replies."""
    calls = text.extract_tool_calls(replies)
    metric = F.lower(strip_ws(F.col("metric_type")))
    ok = F.col("status") == "ok"
    c = calls.withColumn("metric", F.when(ok, metric)).withColumn(
        "_status",
        F.when(~ok, F.col("status")).when(
            (F.col("tool") == "search_health_data") & ~F.col("metric").isin(*REQUEST_METRICS), F.lit("unknown_metric")
        ),
    )
    asks = c.where(F.col("_status").isNull() & (F.col("metric") != "timezone"))
    payloads = _answer(ing, asks, "message_id", as_of).select("message_id", "payload_json")
    if "offset_minutes" in ing.raw.zones.columns:
        zones = ing.settings
    else:
        zones = normalize.resolve_timezones(ing.raw.zones, ing.raw.records, ing.raw.workouts)
    zone_json = zones.select(
        "user_id",
        F.to_json(F.struct("timezone_name", "timezone_offset", "offset_minutes"), answers.JSON_OPTIONS).alias("_zone_json"),
    )
    out = c.join(payloads, "message_id", "left").join(zone_json, "user_id", "left")
    payload = F.when(F.col("metric") == "timezone", F.col("_zone_json")).otherwise(F.col("payload_json"))
    status = F.coalesce(F.col("_status"), F.when(payload.isNull(), F.lit("no_data")).otherwise(F.lit("ok")))
    return out.select(
        "message_id", "user_id", "tool", "metric_type", "days_back", status.alias("status"),
        F.when(status == "ok", payload).alias("payload_json"),
    )


def reports_to_json(ing: Ingested, as_of: _dt.datetime | str = DEFAULT_AS_OF, users: DataFrame | None = None) -> DataFrame:
    """(user_id, report, json) for every user and report that has a row. ``users`` are those of the
    load unless given."""
    if users is None:
        users = ing.settings.select("user_id") if "offset_minutes" in ing.raw.zones.columns else ing.counts.select("user_id")
    asks = answers.user_report_asks(users).withColumn("_key", F.concat_ws(":", F.col("user_id").cast("string"), "report"))
    out = _answer(ing, asks.drop("report"), "_key", as_of, max_limit=10)
    return out.select("user_id", F.col("metric").alias("report"), F.col("payload_json").alias("json"))


def user_report_card(ing: Ingested, as_of: _dt.datetime | str = DEFAULT_AS_OF, users: DataFrame | None = None) -> DataFrame:
    """One row per user with the headline figure of every report (null when the
    report has no row for the user). ``users`` are those of the load unless given."""
    if users is None:
        users = ing.counts.select("user_id")

    def window(days: int) -> DataFrame:
        return reports.tag_window(reports.trailing_window(ing.daily, ing.raw.zones, as_of, days), days)

    w7 = window(7)
    steps = reports.steps_summary(w7).select("user_id", "total_steps", "average_steps")
    hr = reports.heart_rate_summary(w7).select("user_id", "average_heart_rate")
    weight = reports.weight_progress(window(30)).select("user_id", "current_weight", "weight_change")
    act = reports.activity_summary(w7).select("user_id", "average_daily_steps", "total_active_energy")
    sleep = reports.sleep_summary(reports.sleep_in_window(ing.sleep, ing.raw.zones, as_of, 7)).select(
        "user_id", "total_sleep_hours", "average_sleep_hours"
    )
    wk = reports.recent_workouts(ing.workouts, 10).select(
        "user_id", "total_workouts", F.col("total_duration_minutes").alias("total_workout_minutes")
    )
    out = users
    for part in (steps, hr, weight, act, sleep, wk):
        out = out.join(part, "user_id", "left")
    return out.select(
        "user_id", "total_steps", "average_steps", "average_heart_rate", "current_weight", "weight_change",
        "average_daily_steps", "total_active_energy", "total_sleep_hours", "average_sleep_hours",
        "total_workouts", "total_workout_minutes",
    )
