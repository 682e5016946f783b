"""DuckDB statements of the export profiling jobs, used to cross-check the Spark
plans. Ties in rankings break by name (code point order)."""

from vitalflow.operators.normalize_sql import METRIC_LIST, NUMBER, WS

_TYPE = "coalesce(record_type, 'Unknown')"
_WTYPE = "coalesce(replace(activity_type, 'HKWorkoutActivityType', ''), 'Unknown')"

# Category keywords in match order (first match wins).
_CATEGORY = """CASE
  WHEN regexp_matches(lower(t), 'sleep|bed|rest') THEN 'Sleep & Rest'
  WHEN regexp_matches(lower(t), 'heart|blood|pressure|pulse') THEN 'Heart & Cardiovascular'
  WHEN regexp_matches(lower(t), 'step|distance|energy|exercise|workout|active') THEN 'Activity & Fitness'
  WHEN regexp_matches(lower(t), 'body|weight|height|mass|fat|lean') THEN 'Body Measurements'
  WHEN regexp_matches(lower(t), 'dietary|nutrition|vitamin|mineral|protein|carb|fat') THEN 'Nutrition'
  WHEN regexp_matches(lower(t), 'respiratory|oxygen|breathing|lung') THEN 'Respiratory'
  WHEN regexp_matches(lower(t), 'audio|noise|environment|uv') THEN 'Environmental'
  WHEN regexp_matches(lower(t), 'menstrual|ovulation|pregnancy') THEN 'Reproductive Health'
  WHEN regexp_matches(lower(t), 'mindful|mood|anxiety') THEN 'Mental Health'
  WHEN regexp_matches(lower(t), 'cholesterol|glucose|insulin|hemoglobin') THEN 'Lab Results'
  ELSE 'Uncategorized' END"""

RECORD_TYPE_CENSUS_SQL = f"""
SELECT user_id, {_TYPE} AS record_type, CAST(count(*) AS BIGINT) AS record_count,
  coalesce(list_sort(list_distinct(list(unit) FILTER (WHERE unit IS NOT NULL AND unit <> ''))), []) AS units
FROM export_records GROUP BY user_id, {_TYPE}
"""

RECORD_SAMPLES_SQL = f"""
SELECT user_id, rt AS record_type, CAST(rank AS INT) AS rank, value, unit, source_name, start_text, end_text FROM (
  SELECT user_id, {_TYPE} AS rt, value, unit, source_name, start_text, end_text,
    row_number() OVER (PARTITION BY user_id, {_TYPE} ORDER BY export_id, seq) AS rank
  FROM export_records
) WHERE rank <= 3
"""

EXPORT_OVERVIEW_SQL = f"""
WITH users AS (SELECT user_id FROM export_records UNION SELECT user_id FROM export_workouts),
r AS (
  SELECT user_id, count(*) AS n, count(DISTINCT {_TYPE}) AS types,
    count(DISTINCT source_name) FILTER (WHERE source_name <> '') AS sources
  FROM export_records GROUP BY user_id
),
w AS (SELECT user_id, count(*) AS n, count(DISTINCT {_WTYPE}) AS types FROM export_workouts GROUP BY user_id)
SELECT u.user_id, CAST(coalesce(r.n, 0) AS BIGINT) AS total_records, CAST(coalesce(w.n, 0) AS BIGINT) AS total_workouts,
  CAST(coalesce(r.types, 0) AS BIGINT) AS record_types, CAST(coalesce(w.types, 0) AS BIGINT) AS workout_types,
  CAST(coalesce(r.sources, 0) AS BIGINT) AS sources
FROM users u LEFT JOIN r USING (user_id) LEFT JOIN w USING (user_id)
"""

SLEEP_TYPE_DISCOVERY_SQL = f"""
SELECT user_id, {_TYPE} AS record_type, CAST(count(*) AS BIGINT) AS record_count,
  arg_min({{'v': value, 'u': unit, 's': start_text}}, (export_id, seq)).v AS sample_value,
  arg_min({{'v': value, 'u': unit, 's': start_text}}, (export_id, seq)).u AS sample_unit,
  arg_min({{'v': value, 'u': unit, 's': start_text}}, (export_id, seq)).s AS sample_start_text
FROM export_records WHERE regexp_matches(lower({_TYPE}), 'sleep|bed')
GROUP BY user_id, {_TYPE}
"""

_TYPE_COUNTS = f"""
tc AS (
  SELECT user_id, t, count(*) AS record_count, {_CATEGORY} AS category,
    regexp_replace(t, '^(HKQuantityTypeIdentifier|HKCategoryTypeIdentifier)', '') AS short_name
  FROM (SELECT user_id, {_TYPE} AS t FROM export_records) GROUP BY user_id, t
)"""

RECORD_CATEGORIES_SQL = f"""
WITH {_TYPE_COUNTS}
SELECT user_id, category, CAST(count(*) AS BIGINT) AS type_count, CAST(sum(record_count) AS BIGINT) AS record_count
FROM tc GROUP BY user_id, category
"""

CATEGORY_TOP_TYPES_SQL = f"""
WITH {_TYPE_COUNTS},
r AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, category ORDER BY record_count DESC, short_name, t) AS rank,
    count(*) OVER (PARTITION BY user_id, category) AS n,
    CASE WHEN category = 'Uncategorized' THEN 10 ELSE 5 END AS k
  FROM tc
)
SELECT user_id, category, CAST(rank AS INT) AS rank, short_name, CAST(record_count AS BIGINT) AS record_count,
  CAST(greatest(n - k, 0) AS BIGINT) AS remaining
FROM r WHERE rank <= k
"""

WORKOUT_TYPE_RANKING_SQL = f"""
WITH c AS (SELECT user_id, {_WTYPE} AS workout_type, count(*) AS workout_count FROM export_workouts GROUP BY ALL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY workout_count DESC, workout_type) AS rank,
    count(*) OVER (PARTITION BY user_id) AS n FROM c
)
SELECT user_id, CAST(rank AS INT) AS rank, workout_type, CAST(workout_count AS BIGINT) AS workout_count,
  CAST(greatest(n - 10, 0) AS BIGINT) AS remaining
FROM r WHERE rank <= 10
"""

SOURCE_RANKING_SQL = """
WITH c AS (
  SELECT user_id, source_name, count(*) AS record_count FROM export_records
  WHERE source_name IS NOT NULL AND source_name <> '' GROUP BY ALL
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY record_count DESC, source_name) AS rank,
    count(*) OVER (PARTITION BY user_id) AS n FROM c
)
SELECT user_id, CAST(rank AS INT) AS rank, source_name, CAST(record_count AS BIGINT) AS record_count,
  CAST(n AS BIGINT) AS source_count
FROM r WHERE rank <= 10
"""

METRIC_COVERAGE_SQL = f"""
WITH users AS (SELECT user_id FROM export_records UNION SELECT user_id FROM export_workouts),
types AS (SELECT unnest([{METRIC_LIST}]) AS record_type),
c AS (SELECT user_id, record_type, count(*) AS n FROM export_records GROUP BY ALL)
SELECT u.user_id, t.record_type, CAST(coalesce(c.n, 0) AS BIGINT) AS record_count
FROM users u CROSS JOIN types t LEFT JOIN c ON c.user_id = u.user_id AND c.record_type = t.record_type
WHERE u.user_id IS NOT NULL
"""

UNPARSED_TYPE_RANKING_SQL = f"""
WITH c AS (
  SELECT user_id, {_TYPE} AS record_type, count(*) AS record_count FROM export_records
  WHERE {_TYPE} NOT IN ({METRIC_LIST}, 'HKCategoryTypeIdentifierSleepAnalysis') GROUP BY ALL
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY record_count DESC, record_type) AS rank,
    count(*) OVER (PARTITION BY user_id) AS n FROM c
)
SELECT user_id, CAST(rank AS INT) AS rank, record_type, CAST(record_count AS BIGINT) AS record_count,
  CAST(n AS BIGINT) AS unparsed_type_count
FROM r WHERE rank <= 15
"""

_SIGNAL = """CASE regexp_replace(record_type, '^(HKQuantityTypeIdentifier|HKCategoryTypeIdentifier)', '')
  WHEN 'SleepAnalysis' THEN 'sleep_analysis'
  WHEN 'AppleSleepingBreathingDisturbances' THEN 'breathing_disturbances'
  WHEN 'AppleSleepingWristTemperature' THEN 'wrist_temperature' END"""

SLEEP_VALUE_FREQUENCY_SQL = f"""
SELECT user_id, value, CAST(count(*) AS BIGINT) AS record_count
FROM export_records WHERE {_SIGNAL} = 'sleep_analysis' GROUP BY user_id, value
"""

_STRIPPED = f"regexp_replace(value, '^{WS}+|{WS}+$', '', 'g')"
_VALUE = f"CASE WHEN regexp_matches({_STRIPPED}, '{NUMBER}') THEN TRY_CAST({_STRIPPED} AS DOUBLE) END"

# Mean to 2 decimals, half to even, in exact integer arithmetic:
# num / den = |sum| * 100 / count, with the sum scaled to an integer.
_NUM = "(abs(CAST(sum(CAST(v AS DECIMAL(38, 12))) * 1000000000000 AS HUGEINT)) * 100)"
_DEN = "(CAST(count(v) AS HUGEINT) * 1000000000000)"
_Q = f"({_NUM} // {_DEN})"
_R = f"({_NUM} - {_Q} * {_DEN})"
_EXACT_MEAN_2DP = (
    f"CASE WHEN count(v) = 0 THEN NULL ELSE sign(sum(v)) * CAST({_Q} + CASE WHEN 2 * {_R} > {_DEN} THEN 1 "
    f"WHEN 2 * {_R} = {_DEN} AND {_Q} % 2 = 1 THEN 1 ELSE 0 END AS DOUBLE) / 100.0 + 0.0 END"
)

SLEEP_SIGNAL_STATS_SQL = f"""
SELECT user_id, signal, CAST(count(v) AS BIGINT) AS value_count,
  {_EXACT_MEAN_2DP} AS mean_value, round_even(min(v), 2) + 0.0 AS min_value, round_even(max(v), 2) + 0.0 AS max_value
FROM (SELECT user_id, {_SIGNAL} AS signal, {_VALUE} AS v FROM export_records)
WHERE signal IN ('breathing_disturbances', 'wrist_temperature')
GROUP BY user_id, signal
"""
