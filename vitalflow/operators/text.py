"""Coaching documents and logged chat traffic as tables.

Profiles and plans are one document per user; messages and model replies are logs
with at-least-once delivery, so each is first reduced to one row per message_id.
All parsing is built-in string and regex expressions evaluated inside the scan
stage; the only shuffles are the de-duplication and the joins on user_id or
message_id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalflow.constants import (
    PLAN_CONTEXT_HEADER,
    PLAN_MIN_CHARS,
    PLAN_PHRASES,
    PLAN_PLACEHOLDER,
    PROFILE_FIELDS,
    PROFILE_NAME_PLACEHOLDER,
    TOOLS,
)
from vitalflow.functions.columns import strip_ws
from vitalflow.operators.normalize import known_users


def _quote(s: str) -> str:
    return r"\Q" + s + r"\E"


def profile_field(text: Column, label: str) -> Column:
    """Text after the first ``**label**:`` on the first line holding it, stripped.
    The match never crosses a newline, so a blank field stays blank."""
    return strip_ws(F.regexp_extract(text, _quote(f"**{label}**:") + r"([^\n]*)", 1))


def extract_profiles(profiles: DataFrame, users: DataFrame) -> DataFrame:
    """Twelve profile fields, a completeness status and a display name per user.
    ``users`` lists every user to report (those without a profile included)."""
    fields = [profile_field(F.col("text"), label).alias(col) for label, col in PROFILE_FIELDS]
    parsed = profiles.select("user_id", F.lit(True).alias("_has"), *fields)
    out = users.select("user_id").distinct().join(parsed, "user_id", "left")
    cols = [F.coalesce(F.col(c), F.lit("")).alias(c) for _, c in PROFILE_FIELDS]
    out = out.select("user_id", "_has", *cols)
    filled = (F.col("name") != "") & (F.col("age") != "")
    status = (
        F.when(F.col("_has").isNull(), F.lit("NO_PROFILE_FILE"))
        .when(filled, F.lit("FILLED"))
        .otherwise(F.lit("TEMPLATE_NOT_FILLED"))
    )
    out = out.withColumn("profile_status", status)
    display = F.when(
        (F.col("profile_status") == "FILLED") & (F.col("name") != PROFILE_NAME_PLACEHOLDER), F.col("name")
    ).otherwise(F.lit(""))
    return out.select("user_id", *[c for _, c in PROFILE_FIELDS], "profile_status", display.alias("display_name"))


def plan_status(plans: DataFrame, users: DataFrame) -> DataFrame:
    """NO_FILE, EMPTY (placeholder or under 50 characters once stripped) or HAS_PLAN,
    with the stripped length in characters."""
    p = plans.select(
        "user_id",
        F.lit(True).alias("_has"),
        F.col("text").contains(PLAN_PLACEHOLDER).alias("_placeholder"),
        F.char_length(strip_ws("text")).cast("bigint").alias("plan_chars"),
        F.col("text").alias("plan_text"),
    )
    out = users.select("user_id").distinct().join(p, "user_id", "left")
    status = (
        F.when(F.col("_has").isNull(), F.lit("NO_FILE"))
        .when(F.col("_placeholder") | (F.col("plan_chars") < PLAN_MIN_CHARS), F.lit("EMPTY"))
        .otherwise(F.lit("HAS_PLAN"))
    )
    return out.select("user_id", status.alias("plan_status"), "plan_chars", "plan_text")


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per message_id (logged copies are identical)."""
    return messages.dropDuplicates(["message_id"])


def mentions_plan(text: Column) -> Column:
    low = F.lower(text)
    cond = None
    for phrase in PLAN_PHRASES:
        c = low.contains(phrase)
        cond = c if cond is None else (cond | c)
    return cond


def attach_plan_context(messages: DataFrame, plans: DataFrame) -> DataFrame:
    """Flag questions about the user's plan and append the plan when there is one."""
    msgs = distinct_messages(messages).select("message_id", "user_id", "text")
    status = plan_status(plans, plans.select("user_id")).select("user_id", "plan_status", "plan_text")
    out = msgs.join(status, "user_id", "left")
    flag = F.coalesce(mentions_plan(F.col("text")), F.lit(False))
    ctx = F.when(
        flag & (F.col("plan_status") == "HAS_PLAN"),
        F.concat(F.col("text"), F.lit(PLAN_CONTEXT_HEADER), F.col("plan_text")),
    ).otherwise(F.col("text"))
    return out.select("message_id", "user_id", flag.alias("mentions_plan"), ctx.alias("context"))


# ---------------------------------------------------------------- tool calls

_TOOL_NAMES = [t for t, _, _ in TOOLS]


def _tool_lookup(c: Column, index: int) -> Column:
    expr = None
    for row in TOOLS:
        cond = c == F.lit(row[0])
        value = F.lit(row[index])
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def first_digits(c: Column) -> Column:
    """The first run of ASCII digits as an int, null when there is none. A run too
    large for an int saturates at the int maximum (a window over all history)."""
    digits = F.regexp_extract(c, r"([0-9]+)", 1)
    return F.when(digits != "", F.coalesce(digits.try_cast("int"), F.lit(2147483647)))


def extract_tool_calls(replies: DataFrame) -> DataFrame:
    """Logged ``TOOL:``/``INPUT:`` replies as typed requests with a parse status."""
    r = replies.dropDuplicates(["message_id"]).select("message_id", "user_id", "tool_text")
    t = F.col("tool_text")
    has_tool = F.coalesce(F.instr(t, "TOOL:") > 0, F.lit(False))
    has_input = F.coalesce(F.instr(t, "INPUT:") > 0, F.lit(False))
    after_tool = F.expr("substr(tool_text, instr(tool_text, 'TOOL:') + 5)")
    tool = F.regexp_extract(after_tool, r"(?U)^\s*(\w*)", 1)
    after_input = F.expr("substr(tool_text, instr(tool_text, 'INPUT:') + 6)")
    argument = strip_ws(F.regexp_extract(after_input, r"^([^\n]*)", 1))
    parsed = r.select(
        "message_id",
        "user_id",
        F.when(has_tool, tool).alias("tool"),
        F.when(has_input, argument).alias("argument"),
        (has_tool & has_input).alias("_parsed"),
    )
    arg = F.col("argument")
    parts = F.split(arg, ",", -1)
    is_search = F.col("tool") == "search_health_data"
    two_parts = F.size(parts) == 2
    status = (
        F.when(~F.col("_parsed"), F.lit("unparsed"))
        .when(~F.col("tool").isin(*_TOOL_NAMES), F.lit("unknown_tool"))
        .when(is_search & ~two_parts, F.lit("bad_input"))
        .otherwise(F.lit("ok"))
    )
    metric = F.when(is_search, strip_ws(F.element_at(parts, 1))).otherwise(_tool_lookup(F.col("tool"), 1))
    # Without digits the tool decides; a search has 7 days whatever its metric.
    default_days = _tool_lookup(F.col("tool"), 2)
    days = F.when(
        F.col("tool") == "get_user_timezone", F.lit(None).cast("int")
    ).when(
        is_search, F.coalesce(first_digits(F.element_at(parts, 2)), default_days)
    ).otherwise(F.coalesce(first_digits(arg), default_days))
    out = parsed.withColumn("status", status)
    ok = F.col("status") == "ok"
    return out.select(
        "message_id",
        "user_id",
        "tool",
        "argument",
        "status",
        F.when(ok, metric).alias("metric_type"),
        F.when(ok, days).cast("int").alias("days_back"),
    )


# ---------------------------------------------------------------- intents


def normalized_intent(c: Column) -> Column:
    """Logged label: exactly ``health`` once stripped and lower-cased, else fitness."""
    return F.when(F.lower(strip_ws(c)) == "health", F.lit("health")).otherwise(F.lit("fitness"))


def intent_results(replies: DataFrame, labels: DataFrame) -> DataFrame:
    r = replies.dropDuplicates(["message_id"]).select("message_id", "user_id", normalized_intent(F.col("intent_text")).alias("logged"))
    out = r.join(labels.select("message_id", "expected"), "message_id", "inner")
    return out.select("message_id", "user_id", "logged", "expected", (F.col("logged") == F.col("expected")).alias("correct"))


def score_intents(replies: DataFrame, labels: DataFrame) -> DataFrame:
    res = intent_results(replies, labels)
    g = res.agg(F.count_if("correct").alias("correct"), F.count(F.lit(1)).alias("total"))
    return g.select(
        F.col("correct").cast("bigint").alias("correct"),
        F.col("total").cast("bigint").alias("total"),
        F.when(F.col("total") > 0, F.lit(100.0) * F.col("correct") / F.col("total")).alias("accuracy_pct"),
    )


def coach_message_context(
    messages: DataFrame,
    replies: DataFrame,
    profiles: DataFrame,
    plans: DataFrame,
) -> DataFrame:
    """Per message: routed intent, the user's profile status and display name, plan
    status, and the plan-augmented text."""
    ctx = attach_plan_context(messages, plans)
    intents = replies.dropDuplicates(["message_id"]).select(
        "message_id", normalized_intent(F.col("intent_text")).alias("intent")
    )
    users = ctx.select("user_id").distinct()
    prof = extract_profiles(profiles, users).select("user_id", "profile_status", "display_name")
    plan = plan_status(plans, users).select("user_id", "plan_status")
    out = ctx.join(intents, "message_id", "left").join(prof, "user_id", "left").join(plan, "user_id", "left")
    return out.select(
        "message_id", "user_id", "intent", "profile_status", "display_name", "plan_status", "mentions_plan", "context"
    )


def text_users(doc: DataFrame, records: DataFrame, workouts: DataFrame, zones: DataFrame, messages: DataFrame) -> DataFrame:
    return known_users(doc, records, workouts, zones, messages)
