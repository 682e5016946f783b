"""DuckDB statements of the text and chat-log jobs, used to cross-check the Spark
plans."""

from vitalflow.constants import PROFILE_FIELDS
from vitalflow.operators.normalize_sql import WS


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WS}+|{WS}+$', '', 'g')"


_USERS = """users AS (
  SELECT user_id FROM {doc} UNION SELECT user_id FROM export_records UNION SELECT user_id FROM export_workouts
  UNION SELECT user_id FROM zone_settings UNION SELECT user_id FROM messages
)"""

def _field(label: str, col: str) -> str:
    """Text after the first **label**: on its line, stripped; '' when absent."""
    pattern = r"\*\*" + label + r"\*\*:([^\n]*)"
    extracted = f"regexp_extract(p.text, '{pattern}', 1)"
    return f"coalesce({_strip(extracted)}, '') AS {col}"


_FIELDS = ",\n    ".join(_field(label, col) for label, col in PROFILE_FIELDS)

EXTRACT_PROFILES_SQL = f"""
WITH {_USERS.format(doc="profiles")},
f AS (
  SELECT u.user_id, p.user_id IS NOT NULL AS has,
    {_FIELDS}
  FROM users u LEFT JOIN profiles p USING (user_id) WHERE u.user_id IS NOT NULL
)
SELECT user_id, {", ".join(c for _, c in PROFILE_FIELDS)},
  CASE WHEN NOT has THEN 'NO_PROFILE_FILE' WHEN name <> '' AND age <> '' THEN 'FILLED' ELSE 'TEMPLATE_NOT_FILLED' END
    AS profile_status,
  CASE WHEN has AND name <> '' AND age <> '' AND name <> '[Your Name]' THEN name ELSE '' END AS display_name
FROM f
"""

PLAN_STATUS_SQL = f"""
WITH {_USERS.format(doc="plans")}
SELECT u.user_id,
  CASE WHEN p.user_id IS NULL THEN 'NO_FILE'
       WHEN contains(p.text, '*Add your workout plan here') OR length({_strip('p.text')}) < 50 THEN 'EMPTY'
       ELSE 'HAS_PLAN' END AS plan_status,
  CAST(length({_strip('p.text')}) AS BIGINT) AS plan_chars
FROM users u LEFT JOIN plans p USING (user_id) WHERE u.user_id IS NOT NULL
"""

_MENTIONS = " OR ".join(
    f"contains(lower(m.text), '{p}')"
    for p in ("workout plan", "current plan", "my plan", "training plan", "exercise plan", "routine")
)

ATTACH_PLAN_CONTEXT_SQL = f"""
WITH m AS (SELECT DISTINCT ON (message_id) message_id, user_id, text FROM messages),
ps AS (
  SELECT user_id, text AS plan_text,
    NOT (contains(text, '*Add your workout plan here') OR length({_strip('text')}) < 50) AS has_plan
  FROM plans
)
SELECT m.message_id, m.user_id, coalesce({_MENTIONS}, false) AS mentions_plan,
  CASE WHEN coalesce({_MENTIONS}, false) AND coalesce(ps.has_plan, false)
       THEN m.text || chr(10) || chr(10) || 'CURRENT WORKOUT PLAN:' || chr(10) || ps.plan_text ELSE m.text END AS context
FROM m LEFT JOIN ps USING (user_id)
"""

_TOOLS = (
    "('get_daily_steps', 'steps', 7), ('get_heart_rate_summary', 'heart_rate', 7), "
    "('get_recent_workouts', 'workouts', 10), ('get_weight_progress', 'weight', 30), "
    "('get_activity_summary', 'activity', 7), ('get_sleep_data', 'sleep', 7), "
    "('search_health_data', NULL, 7), ('get_user_timezone', 'timezone', NULL)"
)

EXTRACT_TOOL_CALLS_SQL = f"""
WITH r AS (SELECT DISTINCT ON (message_id) message_id, user_id, tool_text FROM model_replies),
p AS (
  SELECT message_id, user_id,
    CASE WHEN strpos(tool_text, 'TOOL:') > 0
         THEN regexp_extract(substr(tool_text, strpos(tool_text, 'TOOL:') + 5), '^[\\s]*([\\p{{L}}\\p{{N}}_]*)', 1) END AS tool,
    CASE WHEN strpos(tool_text, 'INPUT:') > 0
         THEN {_strip("regexp_extract(substr(tool_text, strpos(tool_text, 'INPUT:') + 6), '^([^\\n]*)', 1)")} END AS argument,
    coalesce(strpos(tool_text, 'TOOL:') > 0 AND strpos(tool_text, 'INPUT:') > 0, false) AS parsed
  FROM r
),
tools(name, metric, default_days) AS (VALUES {_TOOLS}),
s AS (
  SELECT p.*, tools.metric AS tool_metric, tools.default_days,
    CASE WHEN NOT parsed THEN 'unparsed' WHEN tools.name IS NULL THEN 'unknown_tool'
         WHEN tool = 'search_health_data' AND len(string_split(argument, ',')) <> 2 THEN 'bad_input' ELSE 'ok' END AS status
  FROM p LEFT JOIN tools ON tools.name = p.tool
)
SELECT message_id, user_id, tool, argument, status,
  CASE WHEN status <> 'ok' THEN NULL WHEN tool = 'search_health_data'
       THEN {_strip("string_split(argument, ',')[1]")} ELSE tool_metric END AS metric_type,
  CAST(CASE WHEN status <> 'ok' OR tool = 'get_user_timezone' THEN NULL
       WHEN tool = 'search_health_data'
         THEN coalesce(TRY_CAST(nullif(regexp_extract(string_split(argument, ',')[2], '([0-9]+)', 1), '') AS INT), 7)
       ELSE coalesce(TRY_CAST(nullif(regexp_extract(argument, '([0-9]+)', 1), '') AS INT), default_days) END AS INT) AS days_back
FROM s
"""

_LOGGED = f"CASE WHEN lower({_strip('intent_text')}) = 'health' THEN 'health' ELSE 'fitness' END"

INTENT_RESULTS_SQL = f"""
WITH r AS (SELECT DISTINCT ON (message_id) message_id, user_id, intent_text FROM model_replies)
SELECT r.message_id, r.user_id, {_LOGGED} AS logged, l.expected, {_LOGGED} = l.expected AS correct
FROM r JOIN intent_labels l USING (message_id)
"""

SCORE_INTENTS_SQL = f"""
WITH res AS ({INTENT_RESULTS_SQL})
SELECT CAST(count(*) FILTER (WHERE correct) AS BIGINT) AS correct, CAST(count(*) AS BIGINT) AS total,
  CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE correct) / count(*) END AS accuracy_pct
FROM res
"""
