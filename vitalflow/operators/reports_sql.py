"""DuckDB statements of the report jobs (as_of 2024-06-30 20:00:00 UTC, local day
basis, default windows), used to cross-check the Spark plans."""

from vitalflow.operators.normalize_sql import (
    DAILY_SUMMARIES_SQL,
    HEALTH_RECORDS_SQL,
    NORMALIZE_WORKOUTS_SQL,
    SLEEP_RECORDS_SQL,
    ZONES_CTE,
    INGEST_COUNTS_SQL,
)

AS_OF = "TIMESTAMP '2024-06-30 20:00:00'"


def _window(days: int, source: str = "daily") -> str:
    return f"""
WITH {ZONES_CTE},
daily AS ({DAILY_SUMMARIES_SQL}),
sleep AS ({SLEEP_RECORDS_SQL}),
today AS (
  SELECT u.user_id, CAST({AS_OF} + to_minutes(CAST(coalesce(z.offset_minutes, 0) AS BIGINT)) AS DATE) AS today
  FROM (SELECT DISTINCT user_id FROM {source}) u LEFT JOIN uz z USING (user_id)
),
win AS (
  SELECT d.* FROM {source} d JOIN today t USING (user_id)
  WHERE d.date BETWEEN t.today - INTERVAL {days} DAY AND t.today
)"""


TRAILING_WINDOW_SQL = _window(7) + "\nSELECT * FROM win"

STEPS_SUMMARY_SQL = _window(7) + """
SELECT user_id, 'Last 7 days' AS period, sum(steps) AS total_steps,
  round_even(sum(steps) / count(*), 0) + 0.0 AS average_steps, CAST(count(*) AS BIGINT) AS days_with_data
FROM win WHERE steps IS NOT NULL GROUP BY user_id
"""

STEPS_BREAKDOWN_SQL = _window(7) + "\nSELECT user_id, date, steps FROM win WHERE steps IS NOT NULL"

HEART_RATE_SUMMARY_SQL = _window(7) + """
SELECT user_id, 'Last 7 days' AS period, round_even(avg(avg_heart_rate), 0) + 0.0 AS average_heart_rate,
  min(min_heart_rate) AS lowest_heart_rate, max(max_heart_rate) AS highest_heart_rate,
  CAST(count(*) AS BIGINT) AS days_with_data
FROM win WHERE avg_heart_rate IS NOT NULL GROUP BY user_id
"""

HEART_RATE_BREAKDOWN_SQL = _window(7) + """
SELECT user_id, date, avg_heart_rate, min_heart_rate, max_heart_rate FROM win WHERE avg_heart_rate IS NOT NULL
"""

WEIGHT_PROGRESS_SQL = _window(30) + """
SELECT user_id, 'Last 30 days' AS period,
  round_even(arg_max(body_mass_kg, date), 1) + 0.0 AS current_weight,
  round_even(arg_max(body_mass_kg, date) - arg_min(body_mass_kg, date), 1) + 0.0 AS weight_change,
  CAST(count(*) AS BIGINT) AS measurements_count
FROM win WHERE body_mass_kg IS NOT NULL GROUP BY user_id
"""

WEIGHT_MEASUREMENTS_SQL = _window(30) + """
SELECT user_id, CAST(rank AS INT) AS rank, date, body_mass_kg, body_fat_percentage FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY date DESC) AS rank FROM win WHERE body_mass_kg IS NOT NULL
) WHERE rank <= 5
"""

ACTIVITY_SUMMARY_SQL = _window(7) + """
SELECT user_id, 'Last 7 days' AS period, sum(coalesce(steps, 0)) AS total_steps,
  round_even(sum(coalesce(steps, 0)) / count(*), 0) + 0.0 AS average_daily_steps,
  round_even(sum(coalesce(active_energy_burned, 0)), 0) + 0.0 AS total_active_energy,
  round_even(sum(coalesce(exercise_time_minutes, 0)), 0) + 0.0 AS total_exercise_minutes,
  round_even(sum(coalesce(distance_walking_km, 0)), 2) + 0.0 AS total_distance_km,
  CAST(count(*) AS BIGINT) AS days_with_data
FROM win GROUP BY user_id
"""

ACTIVITY_BREAKDOWN_SQL = _window(7) + """
SELECT user_id, date, steps, active_energy_burned, exercise_time_minutes, distance_walking_km FROM win
"""

_RANKED_WORKOUTS = f"""
WITH wk AS ({NORMALIZE_WORKOUTS_SQL}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY start_utc DESC NULLS LAST, export_id DESC, seq DESC) AS rank
  FROM wk
)"""

RECENT_WORKOUT_LIST_SQL = _RANKED_WORKOUTS + """
SELECT user_id, CAST(rank AS INT) AS rank, workout_type, start_local, duration_minutes, total_energy_burned, total_distance_km
FROM ranked WHERE rank <= 10
"""

RECENT_WORKOUTS_SQL = _RANKED_WORKOUTS + """
SELECT user_id, CAST(count(*) AS BIGINT) AS total_workouts,
  round_even(sum(total_energy_burned), 0) + 0.0 AS total_energy_burned,
  round_even(sum(duration_minutes), 0) + 0.0 AS total_duration_minutes,
  round_even(sum(total_distance_km), 2) + 0.0 AS total_distance_km
FROM ranked WHERE rank <= 10 GROUP BY user_id
"""

_DAILY_SLEEP = _window(7, "sleep") + """,
days AS (
  SELECT user_id, date,
    sum(duration_seconds) FILTER (WHERE sleep_stage = 'InBed') AS bed_s,
    sum(duration_seconds) FILTER (WHERE sleep_stage = 'Core') AS core_s,
    sum(duration_seconds) FILTER (WHERE sleep_stage = 'REM') AS rem_s,
    sum(duration_seconds) FILTER (WHERE sleep_stage = 'Deep') AS deep_s,
    arg_min(data_type, (start_utc, export_id, seq)) AS first_type,
    list_sort(list_distinct(list(source_name))) AS sources,
    count(*) AS segments
  FROM win GROUP BY user_id, date
),
ds AS (
  SELECT user_id, date,
    round_even(CASE WHEN first_type = 'total_time_in_bed' THEN coalesce(bed_s, 0)
                    ELSE coalesce(core_s, 0) + coalesce(rem_s, 0) + coalesce(deep_s, 0) END / 3600.0, 1) + 0.0
      AS total_sleep_hours,
    round_even(coalesce(bed_s, 0) / 3600.0, 1) + 0.0 AS time_in_bed_hours,
    round_even(coalesce(core_s, 0) / 3600.0, 1) + 0.0 AS core_hours,
    round_even(coalesce(rem_s, 0) / 3600.0, 1) + 0.0 AS rem_hours,
    round_even(coalesce(deep_s, 0) / 3600.0, 1) + 0.0 AS deep_hours,
    CASE WHEN first_type = 'total_time_in_bed' THEN 'iPhone' ELSE 'Apple Watch' END AS data_source,
    sources, segments
  FROM days
)"""

DAILY_SLEEP_SQL = _DAILY_SLEEP + """
SELECT user_id, date, total_sleep_hours, time_in_bed_hours, core_hours, rem_hours, deep_hours, data_source, sources FROM ds
"""

SLEEP_SUMMARY_SQL = _DAILY_SLEEP + """
SELECT user_id, 'Last 7 days' AS period,
  round_even(sum(CAST(round(total_sleep_hours * 10) AS BIGINT)) / 10.0, 1) + 0.0 AS total_sleep_hours,
  round_even(sum(CAST(round(total_sleep_hours * 10) AS BIGINT)) / 10.0 / count(*), 1) + 0.0 AS average_sleep_hours,
  CAST(count(*) AS BIGINT) AS days_with_data,
  CAST(count(*) FILTER (WHERE data_source = 'Apple Watch') AS BIGINT) AS apple_watch_days,
  CAST(count(*) FILTER (WHERE data_source = 'iPhone') AS BIGINT) AS iphone_days,
  CAST(sum(segments) AS BIGINT) AS raw_records_count
FROM ds GROUP BY user_id
"""

LATEST_STEP_DAYS_SQL = f"""
WITH daily AS ({DAILY_SUMMARIES_SQL})
SELECT user_id, CAST(rank AS INT) AS rank, date, steps, coalesce(active_energy_burned, 0.0) AS active_energy_burned,
  coalesce(avg_heart_rate, 0.0) AS avg_heart_rate
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY date DESC) AS rank FROM daily WHERE steps IS NOT NULL)
WHERE rank <= 3
"""

DATASET_SUMMARY_SQL = f"""
WITH counts AS ({INGEST_COUNTS_SQL}),
hr AS ({HEALTH_RECORDS_SQL}),
daily AS ({DAILY_SUMMARIES_SQL}),
wk AS ({NORMALIZE_WORKOUTS_SQL}),
sl AS ({SLEEP_RECORDS_SQL})
SELECT c.user_id,
  CAST((SELECT count(*) FROM hr WHERE hr.user_id = c.user_id) AS BIGINT) AS health_record_count,
  CAST((SELECT count(*) FROM daily d WHERE d.user_id = c.user_id) AS BIGINT) AS daily_summary_count,
  CAST((SELECT count(*) FROM wk WHERE wk.user_id = c.user_id) AS BIGINT) AS workout_count,
  CAST((SELECT count(*) FROM sl WHERE sl.user_id = c.user_id) AS BIGINT) AS sleep_record_count,
  CAST((SELECT count(DISTINCT record_type) FROM hr WHERE hr.user_id = c.user_id) AS BIGINT) AS metric_types,
  (SELECT min(date) FROM daily d WHERE d.user_id = c.user_id) AS first_date,
  (SELECT max(date) FROM daily d WHERE d.user_id = c.user_id) AS last_date
FROM counts c
"""

ROLLING_STEP_TOTALS_SQL = f"""
WITH daily AS ({DAILY_SUMMARIES_SQL})
SELECT a.user_id, a.date, sum(b.steps) AS total_steps, CAST(count(*) AS BIGINT) AS days_with_data,
  round_even(sum(b.steps) / count(*), 0) + 0.0 AS average_steps
FROM daily a JOIN daily b ON a.user_id = b.user_id AND b.date BETWEEN a.date - INTERVAL 7 DAY AND a.date
WHERE a.steps IS NOT NULL AND b.steps IS NOT NULL
GROUP BY a.user_id, a.date
"""

WEEKLY_STEP_TREND_SQL = f"""
WITH daily AS ({DAILY_SUMMARIES_SQL}),
weeks AS (
  SELECT user_id, CAST(date_trunc('week', date) AS DATE) AS week_start, sum(steps) AS total_steps, count(*) AS days
  FROM daily WHERE steps IS NOT NULL GROUP BY ALL
)
SELECT w.user_id, w.week_start, CAST(isoyear(w.week_start) AS INT) AS iso_year, CAST(week(w.week_start) AS INT) AS iso_week,
  w.total_steps, CAST(w.days AS BIGINT) AS days_with_data, w.total_steps - b.total_steps AS change
FROM weeks w LEFT JOIN weeks b ON b.user_id = w.user_id AND b.week_start = w.week_start - INTERVAL 7 DAY
"""

YEAR_COMPARISON_SQL = _window(0) + """,
spans AS (
  SELECT d.* EXCLUDE (date), d.date BETWEEN date_trunc('year', t.today) AND t.today AS this_year,
    d.date BETWEEN date_trunc('year', t.today) - INTERVAL 1 YEAR AND t.today - INTERVAL 1 YEAR AS last_year
  FROM daily d JOIN today t USING (user_id)
),
long AS (UNPIVOT spans ON COLUMNS(* EXCLUDE (user_id, this_year, last_year)) INTO NAME measure VALUE value)
SELECT user_id, measure, CAST(count(*) FILTER (this_year) AS BIGINT) AS this_year_days,
  CAST(count(*) FILTER (last_year) AS BIGINT) AS last_year_days,
  avg(value) FILTER (this_year) AS this_year_mean, avg(value) FILTER (last_year) AS last_year_mean,
  avg(value) FILTER (this_year) - avg(value) FILTER (last_year) AS change
FROM long WHERE this_year OR last_year GROUP BY user_id, measure
"""
