"""Edge cases of the column rules, on small rows built here (all values made up)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vitalflow import schemas
from vitalflow.functions.columns import number_or_null, parse_number, strip_ws
from vitalflow.functions.times import parse_time_text
from vitalflow.operators import normalize, text


def test_zone_overrides(spark):
    rows = [
        (1, "UTC-8", None, None, None),
        (2, "UTC+5:30", None, None, None),
        (3, "UTC", "Europe/Berlin", "+0100", None),
        (4, " UTC+1", None, None, None),
        (5, "UTC-12abc", None, None, None),
        (6, "UTC+5:3", None, None, None),
        (7, "UTC+99", "UTC-5", "-0500", None),
        (8, "utc-5", None, None, None),
        (9, "America/Chicago", "CST", "-06:00", None),
        (10, None, "UTC-3:30", "-0330", None),
        (11, "UTC-3:30", None, None, None),
        (12, "", None, "+0200", None),
    ]
    zones = spark.createDataFrame(rows, schemas.ZONE_SETTINGS)
    got = {r.user_id: (r.timezone_name, r.timezone_offset, r.offset_minutes, r.zone_source) for r in normalize.user_zones(zones).collect()}
    assert got[1] == ("UTC-8", "-0800", -480, "override")
    assert got[2] == ("UTC+5:30", "+0530", 330, "override")
    assert got[3] == ("Europe/Berlin", "+0100", 60, "stored")
    assert got[4] == ("UTC+1", "+0100", 60, "override")
    assert got[5] == ("UTC-12", "-1200", -720, "override")
    assert got[6] == ("UTC+5", "+0500", 300, "override")
    assert got[7] == ("UTC-5", "-0500", -300, "stored")
    assert got[8] == ("UTC", "+0000", 0, "default")
    assert got[9] == ("UTC", "+0000", 0, "default")
    assert got[10] == ("UTC-3:30", "-0330", -210, "stored")
    assert got[11] == ("UTC-3:30", "-0330", -210, "override")
    assert got[12] == ("UTC", "+0000", 0, "default")


@pytest.mark.parametrize(
    "text_value,status,utc",
    [
        ("2024-01-09 09:00:00 -0800", "offset", dt.datetime(2024, 1, 9, 17, 0)),
        ("  2024-01-09 09:00:00 +0530 ", "offset", dt.datetime(2024, 1, 9, 3, 30)),
        ("2024-01-09 09:00:00", "plain", dt.datetime(2024, 1, 9, 11, 0)),
        ("2024-01-09T09:00:00", "plain", dt.datetime(2024, 1, 9, 11, 0)),
        ("2024-02-30 09:00:00 -0800", "unparseable", None),
        ("2024-01-09 09:00:00 +2400", "unparseable", None),
        ("01/09/2024 09:00", "unparseable", None),
        ("   ", "missing", None),
        (None, "missing", None),
    ],
)
def test_time_forms(spark, text_value, status, utc):
    df = spark.createDataFrame([(text_value, -120)], "t string, off int")
    p = parse_time_text(F.col("t"), F.col("off"))
    r = df.select(p["status"].alias("s"), p["utc"].alias("u"), p["local"].alias("l")).first()
    assert r.s == status
    assert r.u == utc
    if utc is not None:
        assert r.l == utc - dt.timedelta(minutes=120)


def test_durations_ignore_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = spark.createDataFrame([("2024-03-10 02:30:00", "2024-03-10 04:00:00")], "a string, b string")
        from vitalflow.functions.times import duration_seconds

        got = df.select(duration_seconds(F.col("a").cast("timestamp_ntz"), F.col("b").cast("timestamp_ntz"))).first()[0]
        assert got == 5400
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


@pytest.mark.parametrize(
    "raw,expected",
    [
        ("55", 55.0), (" 55 ", 55.0), ("1e3", 1000.0), ("-0", 0.0), ("+.5", 0.5), ("5.", 5.0),
        ("NaN", None), ("Infinity", None), ("", None), ("abc", None), ("1,5", None), ("12.5.1", None),
        ("١٢", None), ("1d", None), ("1_000", None), ("0x10", None),
    ],
)
def test_number_rule(spark, raw, expected):
    df = spark.createDataFrame([(raw,)], "v string")
    assert df.select(number_or_null("v")).first()[0] == expected


def test_missing_number_is_zero(spark):
    df = spark.createDataFrame([(None,)], "v string")
    assert df.select(parse_number("v")).first()[0] == 0.0


def test_strip_unicode_space(spark):
    df = spark.createDataFrame([(" 　 x \r\t ",)], "v string")
    assert df.select(strip_ws("v")).first()[0] == "x"


def test_metadata_last_value_wins(spark):
    meta = [("a", "1"), ("b", "2"), ("a", "3"), (None, "dropped")]
    df = spark.createDataFrame([(meta,)], "m array<struct<key:string,value:string>>")
    assert df.select(normalize.metadata_map(F.col("m"))).first()[0] == {"a": "3", "b": "2"}


def test_profile_fields_do_not_cross_lines(spark):
    # A made-up profile: blank Name, CRLF line ends, a lower-cased label, a repeated label.
    doc = "# My Profile\r\n- **Name**: \r\n- **age**: 50\r\n- **Age**: 41 \r\n- **Age**: 99\n- **Location**: park　\n"
    profiles = spark.createDataFrame([(1, doc), (2, "- **Name**: [Your Name]\n- **Age**: 30\n")], "user_id bigint, text string")
    users = spark.createDataFrame([(1,), (2,), (3,)], "user_id bigint")
    got = {r.user_id: r for r in text.extract_profiles(profiles, users).collect()}
    assert got[1].name == "" and got[1].age == "41" and got[1].location == "park"
    assert got[1].profile_status == "TEMPLATE_NOT_FILLED" and got[1].display_name == ""
    assert got[2].profile_status == "FILLED" and got[2].display_name == ""
    assert got[3].profile_status == "NO_PROFILE_FILE" and got[3].name == ""


def test_plan_status(spark):
    long_plan = "- Monday: run 5k easy\n- Wednesday: intervals 6 x 400 m\n- Saturday: long run"
    plans = spark.createDataFrame(
        [(1, "# Workout Plan\n\n*Add your workout plan here: days, exercises*\n" + long_plan), (2, "  run 3x  "), (3, long_plan)],
        "user_id bigint, text string",
    )
    users = spark.createDataFrame([(1,), (2,), (3,), (4,)], "user_id bigint")
    got = {r.user_id: (r.plan_status, r.plan_chars) for r in text.plan_status(plans, users).collect()}
    assert got[1][0] == "EMPTY" and got[2] == ("EMPTY", 6) and got[3][0] == "HAS_PLAN" and got[4] == ("NO_FILE", None)


def test_tool_calls(spark):
    # Made-up logged model replies.
    replies = [
        (1, "TOOL: get_daily_steps\nINPUT: 14"),
        (2, "Sure.\nTOOL:get_weight_progress\nINPUT:'last month'"),
        (3, "TOOL: search_health_data\nINPUT: heart_rate, 21 days"),
        (4, "TOOL: search_health_data\nINPUT: sleep"),
        (5, "TOOL: get_step_count\nINPUT: 7"),
        (6, "TOOL: get_recent_workouts"),
        (7, None),
        (8, "TOOL: get_user_timezone\nINPUT: none"),
        (9, "TOOL: get_recent_workouts\nINPUT:"),
        (10, "tool: get_daily_steps\ninput: 3"),
    ]
    df = spark.createDataFrame(
        [(m, 1, "health", t) for m, t in replies] + [(1, 1, "health", replies[0][1])],
        "message_id bigint, user_id bigint, intent_text string, tool_text string",
    )
    got = {r.message_id: (r.tool, r.argument, r.status, r.metric_type, r.days_back) for r in text.extract_tool_calls(df).collect()}
    assert len(got) == 10
    assert got[1] == ("get_daily_steps", "14", "ok", "steps", 14)
    assert got[2] == ("get_weight_progress", "'last month'", "ok", "weight", 30)
    assert got[3] == ("search_health_data", "heart_rate, 21 days", "ok", "heart_rate", 21)
    assert got[4][2] == "bad_input" and got[4][3] is None
    assert got[5][2] == "unknown_tool"
    assert got[6][2] == "unparsed" and got[7][2] == "unparsed" and got[10][2] == "unparsed"
    assert got[8] == ("get_user_timezone", "none", "ok", "timezone", None)
    assert got[9] == ("get_recent_workouts", "", "ok", "workouts", 10)


def test_intent_labels(spark):
    replies = spark.createDataFrame(
        [(1, 1, " Health\n", None), (2, 1, "HEALTH.", None), (3, 1, "The intent is health", None), (4, 1, "", None), (4, 1, "", None)],
        "message_id bigint, user_id bigint, intent_text string, tool_text string",
    )
    labels = spark.createDataFrame([(1, "health"), (2, "health"), (3, "fitness"), (4, "fitness"), (5, "health")], "message_id bigint, expected string")
    s = text.score_intents(replies, labels).first()
    assert (s.correct, s.total, s.accuracy_pct) == (3, 4, 75.0)


def test_window_with_largest_offsets(spark):
    import datetime as dt

    from vitalflow.functions.times import parse_time_text
    from vitalflow.operators import reports

    # Made-up zones: a stored offset of +90 h and one of -90 h.
    zones = spark.createDataFrame(
        [(1, None, "far east", "+9000", None), (2, None, "far west", "-9000", None)], schemas.ZONE_SETTINGS
    )
    days = [dt.date(2024, 6, 30) + dt.timedelta(days=k) for k in range(-20, 21)]
    daily = spark.createDataFrame(
        [(u, d, 1.0) for u in (1, 2) for d in days], "user_id bigint, date date, steps double"
    )
    for c in ("active_energy_burned", "basal_energy_burned", "exercise_time_minutes", "distance_walking_km",
              "avg_heart_rate", "min_heart_rate", "max_heart_rate", "body_mass_kg", "body_mass_index",
              "body_fat_percentage"):
        daily = daily.withColumn(c, F.lit(None).cast("double"))
    rows = reports.trailing_window(daily, zones, "2024-06-30 20:00:00", 7).collect()
    got = {u: sorted(r.date for r in rows if r.user_id == u) for u in (1, 2)}
    # 20:00 UTC + 90 h is 2024-07-04 14:00; 20:00 UTC - 90 h is 2024-06-27 02:00.
    assert got[1] == [dt.date(2024, 6, 27) + dt.timedelta(days=k) for k in range(8)]
    assert got[2] == [dt.date(2024, 6, 20) + dt.timedelta(days=k) for k in range(8)]
    recs = spark.createDataFrame([("2024-07-04 02:00:00 -2300", 5400)], "t string, off int")
    p = parse_time_text(F.col("t"), F.col("off"))
    assert recs.select(p["local"].cast("date")).first()[0] == dt.date(2024, 7, 8)


def test_default_zone_is_a_parameter(spark):
    zones = spark.createDataFrame([(1, "UTC+2", None, None, None), (2, "junk", None, None, None)], schemas.ZONE_SETTINGS)
    recs = spark.createDataFrame([(9, 1, 3)], "export_id bigint, seq bigint, user_id bigint")
    wks = spark.createDataFrame([], "export_id bigint, seq bigint, user_id bigint")
    got = {r.user_id: (r.timezone_name, r.timezone_offset, r.offset_minutes, r.zone_source)
           for r in normalize.resolve_timezones(zones, recs, wks, "UTC-5", -300).collect()}
    assert got == {1: ("UTC+2", "+0200", 120, "override"), 2: ("UTC-5", "-0500", -300, "default"),
                   3: ("UTC-5", "-0500", -300, "default")}
    plain = normalize.resolve_timezones(zones, recs, wks).collect()
    assert {r.user_id: r.offset_minutes for r in plain} == {1: 120, 2: 0, 3: 0}
