"""Fixed vocabularies of the health-export data model."""

from __future__ import annotations

import datetime as _dt

# Reports are computed as of this instant (UTC) unless a caller passes another.
DEFAULT_AS_OF = _dt.datetime(2024, 6, 30, 20, 0, 0)

# Largest offset a zone can state: a stored ``±HHMM`` offset reaches 99 h 99 min
# (overrides stay under 24 h). Window pruning margins are derived from it.
MAX_OFFSET_MINUTES = 99 * 60 + 99

# "local": a row's day is the user-local calendar day of its start.
# "utc": the UTC day of an offset-bearing start, the wall day of an offset-free one.
DAY_BASES = ("local", "utc")

QUANTITY_PREFIX = "HKQuantityTypeIdentifier"
CATEGORY_PREFIX = "HKCategoryTypeIdentifier"
WORKOUT_PREFIX = "HKWorkoutActivityType"
SLEEP_VALUE_PREFIX = "HKCategoryValueSleepAnalysis"

SLEEP_TYPE = CATEGORY_PREFIX + "SleepAnalysis"

# The nine ingested metric types (suffix after HKQuantityTypeIdentifier), with the
# daily rollup column each feeds and how the day is aggregated.
METRICS = (
    ("StepCount", "steps", "sum"),
    ("ActiveEnergyBurned", "active_energy_burned", "sum"),
    ("BasalEnergyBurned", "basal_energy_burned", "sum"),
    ("AppleExerciseTime", "exercise_time_minutes", "sum"),
    ("DistanceWalkingRunning", "distance_walking_km", "sum"),
    ("HeartRate", "heart_rate", "avg_min_max"),
    ("BodyMass", "body_mass_kg", "avg"),
    ("BodyMassIndex", "body_mass_index", "avg"),
    ("BodyFatPercentage", "body_fat_percentage", "avg"),
)
METRIC_TYPES = tuple(QUANTITY_PREFIX + suffix for suffix, _, _ in METRICS)

# Daily rollup measure columns, in table order.
DAILY_MEASURES = (
    "steps",
    "active_energy_burned",
    "basal_energy_burned",
    "exercise_time_minutes",
    "distance_walking_km",
    "avg_heart_rate",
    "min_heart_rate",
    "max_heart_rate",
    "body_mass_kg",
    "body_mass_index",
    "body_fat_percentage",
)

# Sleep analysis values kept by the sleep table: value suffix -> (stage, data_type).
SLEEP_STAGES = (
    ("InBed", "InBed", "total_time_in_bed"),
    ("AsleepCore", "Core", "sleep_stage"),
    ("AsleepREM", "REM", "sleep_stage"),
    ("AsleepDeep", "Deep", "sleep_stage"),
)

# Sleep-related signals, by short type name.
SLEEP_SIGNALS = (
    ("SleepAnalysis", "sleep_analysis"),
    ("AppleSleepingBreathingDisturbances", "breathing_disturbances"),
    ("AppleSleepingWristTemperature", "wrist_temperature"),
)

# Workout statistic types that carry a workout's energy and distance.
ENERGY_STAT = QUANTITY_PREFIX + "ActiveEnergyBurned"
DISTANCE_STATS = (QUANTITY_PREFIX + "DistanceWalkingRunning", QUANTITY_PREFIX + "DistanceCycling")

# Record-type categories, in match order: the first category with a keyword that is a
# substring of the lower-cased type wins.
CATEGORIES = (
    ("Sleep & Rest", ("sleep", "bed", "rest")),
    ("Heart & Cardiovascular", ("heart", "blood", "pressure", "pulse")),
    ("Activity & Fitness", ("step", "distance", "energy", "exercise", "workout", "active")),
    ("Body Measurements", ("body", "weight", "height", "mass", "fat", "lean")),
    ("Nutrition", ("dietary", "nutrition", "vitamin", "mineral", "protein", "carb", "fat")),
    ("Respiratory", ("respiratory", "oxygen", "breathing", "lung")),
    ("Environmental", ("audio", "noise", "environment", "uv")),
    ("Reproductive Health", ("menstrual", "ovulation", "pregnancy")),
    ("Mental Health", ("mindful", "mood", "anxiety")),
    ("Lab Results", ("cholesterol", "glucose", "insulin", "hemoglobin")),
)
UNCATEGORIZED = "Uncategorized"

# Report metrics a data request may ask for.
REQUEST_METRICS = ("steps", "heart_rate", "workouts", "weight", "activity", "sleep")

# Logged tool names, the report each answers and the default numeric argument.
TOOLS = (
    ("get_daily_steps", "steps", 7),
    ("get_heart_rate_summary", "heart_rate", 7),
    ("get_recent_workouts", "workouts", 10),
    ("get_weight_progress", "weight", 30),
    ("get_activity_summary", "activity", 7),
    ("get_sleep_data", "sleep", 7),
    ("search_health_data", None, 7),
    ("get_user_timezone", "timezone", None),
)

# Profile labels (as written between ** and **:) and the column each fills.
PROFILE_FIELDS = (
    ("Name", "name"),
    ("Age", "age"),
    ("Gender", "gender"),
    ("Experience", "experience"),
    ("Current Activity", "activity"),
    ("Primary Goal", "goal"),
    ("Timeline", "timeline"),
    ("Injuries/Conditions", "injuries"),
    ("Physical Limitations", "limitations"),
    ("Available Days per Week", "days"),
    ("Workout Duration", "duration"),
    ("Location", "location"),
)
PROFILE_NAME_PLACEHOLDER = "[Your Name]"

# Workout plan template marker and the shortest text that counts as a plan.
PLAN_PLACEHOLDER = "*Add your workout plan here"
PLAN_MIN_CHARS = 50

# Phrases that make a chat message a question about the user's plan.
PLAN_PHRASES = ("workout plan", "current plan", "my plan", "training plan", "exercise plan", "routine")
PLAN_CONTEXT_HEADER = "\n\nCURRENT WORKOUT PLAN:\n"
