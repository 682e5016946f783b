"""DuckDB statements of the normalisation and rollup jobs over the landed tables
(views export_records, export_workouts, zone_settings), used to cross-check the
Spark plans. Defaults: day basis local."""

# White space removed by the strip rule: Unicode separators, ASCII controls
# \t\n\v\f\r, the separator controls \x1c-\x1f and NEL.
WS = r"[\t\n\x0B\f\r\x{1c}-\x{1f}\x{85}\p{Z}]"
OFFSET_FORM = r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}) ([+-])(\d{2})(\d{2})$"
PLAIN_FORM = r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})$"
NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
OVERRIDE = r"^UTC([+-])([0-9]{1,2})(:([0-9]{2}))?"

METRIC_LIST = ", ".join(
    f"'HKQuantityTypeIdentifier{s}'"
    for s in (
        "StepCount", "ActiveEnergyBurned", "BasalEnergyBurned", "AppleExerciseTime", "DistanceWalkingRunning",
        "HeartRate", "BodyMass", "BodyMassIndex", "BodyFatPercentage",
    )
)
SLEEP_KEPT = ", ".join(
    f"'HKCategoryValueSleepAnalysis{s}'" for s in ("InBed", "AsleepCore", "AsleepREM", "AsleepDeep")
)


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WS}+|{WS}+$', '', 'g')"


def _number(expr: str) -> str:
    s = _strip(expr)
    return f"CASE WHEN regexp_matches({s}, '{NUMBER}') THEN TRY_CAST({s} AS DOUBLE) END"


# zone_settings row -> offset in minutes, name and source.
ZONES_CTE = f"""
zs AS (
  SELECT user_id, stored_tz_name, stored_tz_offset, {_strip('tz_override')} AS ov FROM zone_settings
),
zp AS (
  SELECT *,
    CASE WHEN regexp_matches(ov, '{OVERRIDE}') THEN
      (CASE WHEN regexp_extract(ov, '{OVERRIDE}', 1) = '-' THEN -1 ELSE 1 END)
      * (CAST(regexp_extract(ov, '{OVERRIDE}', 2) AS INT) * 60
         + coalesce(TRY_CAST(nullif(regexp_extract(ov, '{OVERRIDE}', 4), '') AS INT), 0))
    END AS ov_min,
    stored_tz_name IS NOT NULL AND regexp_full_match(coalesce(stored_tz_offset, ''), '[+-][0-9]{{4}}') AS st_ok
  FROM zs
),
uz AS (
  SELECT user_id,
    CASE WHEN ov_min IS NOT NULL AND abs(ov_min) < 1440 THEN 'override'
         WHEN st_ok THEN 'stored' ELSE 'default' END AS zone_source,
    CASE WHEN ov_min IS NOT NULL AND abs(ov_min) < 1440 THEN
           'UTC' || regexp_extract(ov, '{OVERRIDE}', 1) || CAST(CAST(regexp_extract(ov, '{OVERRIDE}', 2) AS INT) AS VARCHAR)
           || CASE WHEN coalesce(TRY_CAST(nullif(regexp_extract(ov, '{OVERRIDE}', 4), '') AS INT), 0) <> 0
                   THEN ':' || lpad(CAST(TRY_CAST(regexp_extract(ov, '{OVERRIDE}', 4) AS INT) AS VARCHAR), 2, '0') ELSE '' END
         WHEN st_ok THEN stored_tz_name ELSE 'UTC' END AS timezone_name,
    CAST(CASE WHEN ov_min IS NOT NULL AND abs(ov_min) < 1440 THEN ov_min
         WHEN st_ok THEN (CASE WHEN substr(stored_tz_offset, 1, 1) = '-' THEN -1 ELSE 1 END)
              * (CAST(substr(stored_tz_offset, 2, 2) AS INT) * 60 + CAST(substr(stored_tz_offset, 4, 2) AS INT))
         ELSE 0 END AS INT) AS offset_minutes
  FROM zp
)"""


def _fmt_offset(m: str) -> str:
    return (
        f"(CASE WHEN {m} < 0 THEN '-' ELSE '+' END || lpad(CAST(abs({m}) // 60 AS VARCHAR), 2, '0')"
        f" || lpad(CAST(abs({m}) % 60 AS VARCHAR), 2, '0'))"
    )


RESOLVE_TIMEZONES_SQL = f"""
WITH {ZONES_CTE},
users AS (
  SELECT user_id FROM export_records UNION SELECT user_id FROM export_workouts UNION SELECT user_id FROM zone_settings
)
SELECT u.user_id,
  coalesce(z.timezone_name, 'UTC') AS timezone_name,
  {_fmt_offset('coalesce(z.offset_minutes, 0)')} AS timezone_offset,
  CAST(coalesce(z.offset_minutes, 0) AS INT) AS offset_minutes,
  coalesce(z.zone_source, 'default') AS zone_source
FROM users u LEFT JOIN uz z USING (user_id)
WHERE u.user_id IS NOT NULL
"""


def _parsed(col: str, alias: str) -> str:
    """Columns {alias}_utc, {alias}_wall, {alias}_status, {alias}_is_offset."""
    t = _strip(col)
    off_wall = f"try_strptime(regexp_extract({t}, '{OFFSET_FORM}', 1), '%Y-%m-%d %H:%M:%S')"
    off_min = (
        f"((CASE WHEN regexp_extract({t}, '{OFFSET_FORM}', 2) = '-' THEN -1 ELSE 1 END) * "
        f"(TRY_CAST(regexp_extract({t}, '{OFFSET_FORM}', 3) AS INT) * 60 + TRY_CAST(regexp_extract({t}, '{OFFSET_FORM}', 4) AS INT)))"
    )
    is_off = f"(regexp_matches({t}, '{OFFSET_FORM}') AND {off_wall} IS NOT NULL AND abs({off_min}) < 1440)"
    plain_wall = (
        f"try_strptime(regexp_extract({t}, '{PLAIN_FORM}', 1) || ' ' || regexp_extract({t}, '{PLAIN_FORM}', 2), '%Y-%m-%d %H:%M:%S')"
    )
    is_plain = f"(regexp_matches({t}, '{PLAIN_FORM}') AND {plain_wall} IS NOT NULL)"
    return f"""
    CASE WHEN coalesce({is_off}, false) THEN {off_wall} - to_minutes(CAST({off_min} AS BIGINT))
         WHEN coalesce({is_plain}, false) THEN {plain_wall} - to_minutes(CAST(_off AS BIGINT)) END AS {alias}_utc,
    CASE WHEN coalesce({is_off}, false) THEN {off_wall} WHEN coalesce({is_plain}, false) THEN {plain_wall} END AS {alias}_wall,
    CASE WHEN {col} IS NULL OR {t} = '' THEN 'missing' WHEN coalesce({is_off}, false) THEN 'offset'
         WHEN coalesce({is_plain}, false) THEN 'plain' ELSE 'unparseable' END AS {alias}_status,
    coalesce({is_off}, false) AS {alias}_is_offset"""


def _localized(source: str) -> str:
    return f"""
WITH {ZONES_CTE},
src AS (SELECT s.*, CAST(coalesce(z.offset_minutes, 0) AS INT) AS _off FROM {source} s LEFT JOIN uz z USING (user_id)),
loc AS (
  SELECT src.*, {_parsed('start_text', 's')}, {_parsed('end_text', 'e')}, {_parsed('creation_text', 'c')} FROM src
),
timed AS (
  SELECT loc.*,
    s_utc + to_minutes(CAST(_off AS BIGINT)) AS start_local,
    e_utc + to_minutes(CAST(_off AS BIGINT)) AS end_local,
    CAST(s_utc + to_minutes(CAST(_off AS BIGINT)) AS DATE) AS date
  FROM loc
)"""


LOCALIZE_TIMESTAMPS_SQL = _localized("export_records") + """
SELECT export_id, seq, user_id, s_utc AS start_utc, start_local, e_utc AS end_utc, end_local, c_utc AS creation_utc,
  s_status AS start_status, date
FROM timed
"""

HEALTH_RECORDS_SQL = _localized("export_records") + f"""
SELECT export_id, seq, user_id, record_type,
  CASE WHEN value IS NULL THEN 0.0 ELSE {_number('value')} END AS value,
  unit, s_utc AS start_utc, start_local, e_utc AS end_utc, end_local, date, source_name
FROM timed
WHERE record_type IN ({METRIC_LIST})
  AND s_status <> 'missing'
  AND (value IS NULL OR {_number('value')} IS NOT NULL)
"""

NORMALIZE_WORKOUTS_SQL = _localized("export_workouts") + f"""
, stats AS (
  SELECT export_id, seq,
    list_filter(statistics, lambda x: x.type = 'HKQuantityTypeIdentifierActiveEnergyBurned') AS en,
    list_filter(statistics, lambda x: x.type IN ('HKQuantityTypeIdentifierDistanceWalkingRunning',
                                            'HKQuantityTypeIdentifierDistanceCycling')) AS di
  FROM export_workouts
)
SELECT t.export_id, t.seq, t.user_id,
  coalesce(replace(activity_type, 'HKWorkoutActivityType', ''), '') AS workout_type,
  s_utc AS start_utc, start_local, e_utc AS end_utc, end_local, date,
  coalesce(CASE WHEN duration IS NULL THEN 0.0 ELSE {_number('duration')} END, 0.0) AS duration_minutes,
  coalesce(CASE WHEN len(en) = 0 THEN 0.0 WHEN en[len(en)].sum IS NULL THEN 0.0 ELSE {_number('en[len(en)].sum')} END, 0.0)
    AS total_energy_burned,
  coalesce(CASE WHEN len(di) = 0 THEN 0.0 WHEN di[len(di)].sum IS NULL THEN 0.0 ELSE {_number('di[len(di)].sum')} END, 0.0)
    AS total_distance_km
FROM timed t JOIN stats USING (export_id, seq)
WHERE s_status <> 'missing'
"""

SLEEP_RECORDS_SQL = _localized("export_records") + f"""
SELECT export_id, seq, user_id,
  CASE value WHEN 'HKCategoryValueSleepAnalysisInBed' THEN 'InBed' WHEN 'HKCategoryValueSleepAnalysisAsleepCore' THEN 'Core'
             WHEN 'HKCategoryValueSleepAnalysisAsleepREM' THEN 'REM' ELSE 'Deep' END AS sleep_stage,
  CASE WHEN value = 'HKCategoryValueSleepAnalysisInBed' THEN 'total_time_in_bed' ELSE 'sleep_stage' END AS data_type,
  CAST(coalesce(date_diff('second', s_utc, e_utc), 0) AS BIGINT) AS duration_seconds,
  coalesce(date_diff('second', s_utc, e_utc), 0) / 3600.0 AS hours,
  'hours' AS unit, s_utc AS start_utc, start_local, e_utc AS end_utc, end_local, date,
  coalesce(source_name, '') AS source_name
FROM timed
WHERE record_type = 'HKCategoryTypeIdentifierSleepAnalysis' AND value IN ({SLEEP_KEPT}) AND s_status <> 'missing'
"""

QUARANTINE_RECORDS_SQL = f"""
SELECT export_id, seq, user_id, 'Record' AS element, record_type, value AS raw_value,
  CASE WHEN start_text IS NULL OR {_strip('start_text')} = '' THEN 'missing_start' ELSE 'bad_value' END AS reason
FROM export_records
WHERE (record_type IN ({METRIC_LIST}) OR (record_type = 'HKCategoryTypeIdentifierSleepAnalysis' AND value IN ({SLEEP_KEPT})))
  AND (start_text IS NULL OR {_strip('start_text')} = ''
       OR (record_type IN ({METRIC_LIST}) AND value IS NOT NULL AND {_number('value')} IS NULL))
UNION ALL
SELECT export_id, seq, user_id, 'Workout', activity_type, NULL, 'missing_start'
FROM export_workouts WHERE start_text IS NULL OR {_strip('start_text')} = ''
"""

DAILY_SUMMARIES_SQL = f"""
WITH hr AS ({HEALTH_RECORDS_SQL})
SELECT user_id, date,
  sum(value) FILTER (WHERE record_type = 'HKQuantityTypeIdentifierStepCount') AS steps,
  sum(value) FILTER (WHERE record_type = 'HKQuantityTypeIdentifierActiveEnergyBurned') AS active_energy_burned,
  sum(value) FILTER (WHERE record_type = 'HKQuantityTypeIdentifierBasalEnergyBurned') AS basal_energy_burned,
  sum(value) FILTER (WHERE record_type = 'HKQuantityTypeIdentifierAppleExerciseTime') AS exercise_time_minutes,
  sum(value) FILTER (WHERE record_type = 'HKQuantityTypeIdentifierDistanceWalkingRunning') AS distance_walking_km,
  avg(value) FILTER (WHERE record_type = 'HKQuantityTypeIdentifierHeartRate') AS avg_heart_rate,
  min(value) FILTER (WHERE record_type = 'HKQuantityTypeIdentifierHeartRate') + 0.0 AS min_heart_rate,
  max(value) FILTER (WHERE record_type = 'HKQuantityTypeIdentifierHeartRate') + 0.0 AS max_heart_rate,
  avg(value) FILTER (WHERE record_type = 'HKQuantityTypeIdentifierBodyMass') AS body_mass_kg,
  avg(value) FILTER (WHERE record_type = 'HKQuantityTypeIdentifierBodyMassIndex') AS body_mass_index,
  avg(value) FILTER (WHERE record_type = 'HKQuantityTypeIdentifierBodyFatPercentage') AS body_fat_percentage
FROM hr WHERE date IS NOT NULL
GROUP BY user_id, date
"""

INGEST_COUNTS_SQL = f"""
WITH hr AS ({HEALTH_RECORDS_SQL}),
sl AS ({SLEEP_RECORDS_SQL}),
wk AS ({NORMALIZE_WORKOUTS_SQL}),
q AS ({QUARANTINE_RECORDS_SQL}),
users AS (SELECT user_id FROM export_records UNION SELECT user_id FROM export_workouts)
SELECT u.user_id,
  CAST((SELECT count(*) FROM export_records r WHERE r.user_id = u.user_id) AS BIGINT) AS records_seen,
  CAST((SELECT count(*) FROM hr WHERE hr.user_id = u.user_id) AS BIGINT) AS metrics_accepted,
  CAST((SELECT count(*) FROM sl WHERE sl.user_id = u.user_id) AS BIGINT) AS sleep_accepted,
  CAST((SELECT count(*) FROM wk WHERE wk.user_id = u.user_id) AS BIGINT) AS workouts_accepted,
  CAST((SELECT count(*) FROM q WHERE q.user_id = u.user_id AND element = 'Record') AS BIGINT) AS records_rejected,
  CAST((SELECT count(*) FROM q WHERE q.user_id = u.user_id AND element = 'Workout') AS BIGINT) AS workouts_rejected
FROM users u WHERE u.user_id IS NOT NULL
"""
