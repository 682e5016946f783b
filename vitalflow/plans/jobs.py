"""Every job as a function of (spark, folder): read the landed tables in ``folder``
and return the job's result DataFrame. Parameters default to the report defaults."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalflow.constants import DEFAULT_AS_OF
from vitalflow.functions.columns import strip_ws
from vitalflow.operators import answers, correlations, devices, history, intents, nights, normalize, profiling, reports, rollups, text, trends
from vitalflow.session import new_work_dir, stage_table
from vitalflow.plans import requests
from vitalflow.plans.ingested import Ingested
from vitalflow.sources import store
from vitalflow.sources.tables import ExportTables, read_table

AsOf = _dt.datetime | str


# ---------------------------------------------------------------- normalisation


def resolve_timezones(spark: SparkSession, folder: str) -> DataFrame:
    raw = ExportTables.load(spark, folder)
    return normalize.resolve_timezones(raw.zones, raw.records, raw.workouts)


def localize_timestamps(spark: SparkSession, folder: str, day_basis: str = "local") -> DataFrame:
    raw = ExportTables.load(spark, folder)
    return normalize.localize_timestamps(raw.records, raw.zones, day_basis)


def health_records(spark: SparkSession, folder: str, day_basis: str = "local") -> DataFrame:
    return Ingested.load(spark, folder, day_basis).metrics


def normalize_workouts(spark: SparkSession, folder: str, day_basis: str = "local") -> DataFrame:
    return Ingested.load(spark, folder, day_basis).workouts


def sleep_records(spark: SparkSession, folder: str, day_basis: str = "local") -> DataFrame:
    return Ingested.load(spark, folder, day_basis).sleep


def sleep_signals(spark: SparkSession, folder: str) -> DataFrame:
    raw = ExportTables.load(spark, folder)
    return normalize.sleep_signals(raw.records, raw.zones).select(*normalize.SLEEP_SIGNAL_COLUMNS)


def quarantine_records(spark: SparkSession, folder: str) -> DataFrame:
    raw = ExportTables.load(spark, folder)
    return normalize.quarantine_records(raw.records, raw.workouts)


# ---------------------------------------------------------------- rollups


def daily_summaries(spark: SparkSession, folder: str, day_basis: str = "local") -> DataFrame:
    return Ingested.load(spark, folder, day_basis).daily


def ingest_counts(spark: SparkSession, folder: str) -> DataFrame:
    return Ingested.load(spark, folder).counts


def dataset_summary(spark: SparkSession, folder: str, day_basis: str = "local") -> DataFrame:
    ing = Ingested.load(spark, folder, day_basis)
    return rollups.dataset_summary(ing.counts, ing.metrics, ing.daily, ing.workouts, ing.sleep)


def latest_step_days(spark: SparkSession, folder: str, day_basis: str = "local") -> DataFrame:
    return rollups.latest_step_days(Ingested.load(spark, folder, day_basis).daily)


# ---------------------------------------------------------------- reports


def _near(spark, folder, day_basis: str, as_of: AsOf, days_back: int) -> Ingested:
    """The load restricted to records that can fall in the report window."""
    raw = ExportTables.load(spark, folder)
    lo, hi = reports.window_bounds(as_of, days_back)
    near = ExportTables(normalize.near_dates(raw.records, lo, hi), raw.workouts, raw.zones)
    return Ingested(near, day_basis)


def _window(ing: Ingested, as_of: AsOf, days_back: int) -> DataFrame:
    rows = reports.trailing_window(ing.daily, ing.raw.zones, as_of, days_back)
    return reports.tag_window(rows, days_back)


def trailing_window(
    spark: SparkSession, folder: str, as_of: AsOf = DEFAULT_AS_OF, days_back: int = 7, day_basis: str = "local"
) -> DataFrame:
    ing = _near(spark, folder, day_basis, as_of, days_back)
    return reports.trailing_window(ing.daily, ing.raw.zones, as_of, days_back)


def steps_summary(spark, folder, as_of: AsOf = DEFAULT_AS_OF, days_back: int = 7, day_basis: str = "local"):
    return reports.steps_summary(_window(_near(spark, folder, day_basis, as_of, days_back), as_of, days_back))


def steps_breakdown(spark, folder, as_of: AsOf = DEFAULT_AS_OF, days_back: int = 7, day_basis: str = "local"):
    return reports.steps_breakdown(_window(_near(spark, folder, day_basis, as_of, days_back), as_of, days_back))


def heart_rate_summary(spark, folder, as_of: AsOf = DEFAULT_AS_OF, days_back: int = 7, day_basis: str = "local"):
    return reports.heart_rate_summary(_window(_near(spark, folder, day_basis, as_of, days_back), as_of, days_back))


def heart_rate_breakdown(spark, folder, as_of: AsOf = DEFAULT_AS_OF, days_back: int = 7, day_basis: str = "local"):
    return reports.heart_rate_breakdown(_window(_near(spark, folder, day_basis, as_of, days_back), as_of, days_back))


def weight_progress(spark, folder, as_of: AsOf = DEFAULT_AS_OF, days_back: int = 30, day_basis: str = "local"):
    return reports.weight_progress(_window(_near(spark, folder, day_basis, as_of, days_back), as_of, days_back))


def weight_measurements(spark, folder, as_of: AsOf = DEFAULT_AS_OF, days_back: int = 30, day_basis: str = "local"):
    return reports.weight_measurements(_window(_near(spark, folder, day_basis, as_of, days_back), as_of, days_back))


def activity_summary(spark, folder, as_of: AsOf = DEFAULT_AS_OF, days_back: int = 7, day_basis: str = "local"):
    return reports.activity_summary(_window(_near(spark, folder, day_basis, as_of, days_back), as_of, days_back))


def activity_breakdown(spark, folder, as_of: AsOf = DEFAULT_AS_OF, days_back: int = 7, day_basis: str = "local"):
    return reports.activity_breakdown(_window(_near(spark, folder, day_basis, as_of, days_back), as_of, days_back))


def recent_workouts(spark, folder, limit: int = 10, day_basis: str = "local"):
    return reports.recent_workouts(Ingested.load(spark, folder, day_basis).workouts, limit)


def recent_workout_list(spark, folder, limit: int = 10, day_basis: str = "local"):
    return reports.recent_workout_list(Ingested.load(spark, folder, day_basis).workouts, limit)


def _sleep_rows(ing: Ingested, as_of: AsOf, days_back: int) -> DataFrame:
    return reports.sleep_in_window(ing.sleep, ing.raw.zones, as_of, days_back)


def daily_sleep(spark, folder, as_of: AsOf = DEFAULT_AS_OF, days_back: int = 7, day_basis: str = "local"):
    rows = _sleep_rows(_near(spark, folder, day_basis, as_of, days_back), as_of, days_back)
    return reports.daily_sleep(rows).select(*reports.DAILY_SLEEP_COLUMNS)


def sleep_summary(spark, folder, as_of: AsOf = DEFAULT_AS_OF, days_back: int = 7, day_basis: str = "local"):
    return reports.sleep_summary(_sleep_rows(_near(spark, folder, day_basis, as_of, days_back), as_of, days_back))


def rolling_step_totals(spark, folder, days_back: int = 7, day_basis: str = "local"):
    return reports.rolling_step_totals(Ingested.load(spark, folder, day_basis).daily, days_back)


def weekly_step_trend(spark, folder, day_basis: str = "local"):
    return reports.weekly_step_trend(Ingested.load(spark, folder, day_basis).daily)


def year_comparison(spark, folder, as_of: AsOf = DEFAULT_AS_OF, day_basis: str = "local"):
    near = _near(spark, folder, day_basis, as_of, reports.TWO_YEARS)
    return reports.year_comparison(near.daily, near.raw.zones, as_of)


# ---------------------------------------------------------------- profiling


def _raw(spark: SparkSession, folder: str) -> ExportTables:
    return ExportTables.load(spark, folder)


def record_type_census(spark, folder):
    return profiling.record_type_census(_raw(spark, folder).records)


def record_samples(spark, folder):
    return profiling.record_samples(_raw(spark, folder).records)


def export_overview(spark, folder):
    raw = _raw(spark, folder)
    return profiling.export_overview(raw.records, raw.workouts)


def export_overview_approx(spark, folder):
    raw = _raw(spark, folder)
    return profiling.export_overview_approx(raw.records, raw.workouts)


def sleep_type_discovery(spark, folder):
    return profiling.sleep_type_discovery(_raw(spark, folder).records)


def record_categories(spark, folder):
    return profiling.record_categories(_raw(spark, folder).records)


def category_top_types(spark, folder):
    return profiling.category_top_types(_raw(spark, folder).records)


def workout_type_ranking(spark, folder):
    return profiling.workout_type_ranking(_raw(spark, folder).workouts)


def workout_statistics(spark, folder):
    return profiling.workout_statistics(_raw(spark, folder).workouts)


def source_ranking(spark, folder):
    return profiling.source_ranking(_raw(spark, folder).records)


def metric_coverage(spark, folder):
    raw = _raw(spark, folder)
    return profiling.metric_coverage(raw.records, raw.workouts)


def unparsed_type_ranking(spark, folder):
    return profiling.unparsed_type_ranking(_raw(spark, folder).records)


def _signals(spark, folder) -> DataFrame:
    raw = _raw(spark, folder)
    return normalize.sleep_signals(raw.records, raw.zones)


def sleep_value_frequency(spark, folder):
    return profiling.sleep_value_frequency(_signals(spark, folder))


def sleep_signal_coverage(spark, folder):
    return profiling.sleep_signal_coverage(_signals(spark, folder))


def sleep_signal_stats(spark, folder):
    return profiling.sleep_signal_stats(_signals(spark, folder))


def sleep_signal_samples(spark, folder):
    return profiling.sleep_signal_samples(_signals(spark, folder))


# ---------------------------------------------------------------- text and chat logs


def _text_users(spark, folder, doc_table: str) -> DataFrame:
    raw = _raw(spark, folder)
    return text.text_users(
        read_table(spark, folder, doc_table), raw.records, raw.workouts, raw.zones, read_table(spark, folder, "messages")
    )


def extract_profiles(spark, folder):
    users = _text_users(spark, folder, "profiles")
    return text.extract_profiles(read_table(spark, folder, "profiles"), users)


def plan_status(spark, folder):
    users = _text_users(spark, folder, "plans")
    return text.plan_status(read_table(spark, folder, "plans"), users).drop("plan_text")


def attach_plan_context(spark, folder):
    return text.attach_plan_context(read_table(spark, folder, "messages"), read_table(spark, folder, "plans"))


def extract_tool_calls(spark, folder):
    return text.extract_tool_calls(read_table(spark, folder, "model_replies"))


def score_intents(spark, folder):
    return text.score_intents(read_table(spark, folder, "model_replies"), read_table(spark, folder, "intent_labels"))


def intent_results(spark, folder):
    return text.intent_results(read_table(spark, folder, "model_replies"), read_table(spark, folder, "intent_labels"))


def coach_message_context(spark, folder):
    return text.coach_message_context(
        read_table(spark, folder, "messages"),
        read_table(spark, folder, "model_replies"),
        read_table(spark, folder, "profiles"),
        read_table(spark, folder, "plans"),
    )


def predict_intents(spark, folder, model_path: str | None = None):
    if model_path is None:
        model_path = new_work_dir(spark, "intent-model")
    return intents.predict_intents(
        read_table(spark, folder, "messages"), read_table(spark, folder, "intent_labels"), model_path
    )


# ---------------------------------------------------------------- answers


# The answer jobs read the daily, sleep and workout tables from several branches; they are
# written once (as a stored load would be read) instead of being re-derived from the raw rows
# by every branch. Only rows that an answer can need get that far: those of users who ask, near
# the dates they ask for.

LONGEST_WINDOW = 36_500  # days; a wider one takes all history


def _for_asks(spark, folder, asks: DataFrame, as_of: AsOf, day_basis: str) -> Ingested:
    """The load as far as ``asks`` (``user_id``, ``metric``, ``days_back``) need it."""
    raw = ExportTables.load(spark, folder)
    users = asks.select("user_id").distinct()
    own = ExportTables(raw.records.join(users, "user_id", "left_semi"), raw.workouts.join(users, "user_id", "left_semi"), raw.zones)
    widest = asks.where("metric <> 'workouts'").agg(F.max("days_back")).first()[0] or 1
    near = own.records
    if widest <= LONGEST_WINDOW:
        near = normalize.near_dates(near, *reports.window_bounds(as_of, widest))
    out = Ingested(ExportTables(near, own.workouts, own.zones), day_basis).pinned()
    out.raw = own  # zones are those of all rows
    return out


def _for_reports(spark, folder, as_of: AsOf, day_basis: str) -> tuple[Ingested, DataFrame]:
    """The load as far as every user's default reports need it, and all users with export rows."""
    raw = ExportTables.load(spark, folder)
    longest = max(days for metric, days in answers.REPORT_DEFAULTS if metric != "workouts")
    return _near(spark, folder, day_basis, as_of, longest).pinned(), normalize.known_users(raw.records, raw.workouts)


def reports_to_json(spark, folder, as_of: AsOf = DEFAULT_AS_OF, day_basis: str = "local"):
    ing, users = _for_reports(spark, folder, as_of, day_basis)
    return requests.reports_to_json(ing, as_of, users)


def user_report_card(spark, folder, as_of: AsOf = DEFAULT_AS_OF, day_basis: str = "local"):
    ing, users = _for_reports(spark, folder, as_of, day_basis)
    return requests.user_report_card(ing, as_of, users)


def answer_requests(spark, folder, as_of: AsOf = DEFAULT_AS_OF, day_basis: str = "local"):
    asked = read_table(spark, folder, "health_requests")
    valid = requests.request_status(asked).where("_status is null")
    return requests.answer_requests(asked, _for_asks(spark, folder, valid, as_of, day_basis), as_of)


def answer_tool_calls(spark, folder, as_of: AsOf = DEFAULT_AS_OF, day_basis: str = "local"):
    replies = read_table(spark, folder, "model_replies")
    calls = text.extract_tool_calls(replies).where("status = 'ok'").withColumn("metric", F.lower(strip_ws("metric_type")))
    return requests.answer_tool_calls(replies, _for_asks(spark, folder, calls, as_of, day_basis), as_of)


# ---------------------------------------------------------------- incremental


def upsert_daily_summaries(spark, folder, root: str | None = None, day_basis: str = "local", batch_by: str = "day"):
    """Replay every landed export in arrival order into an incremental daily store."""
    from vitalflow.plans import upsert

    root = root or new_work_dir(spark, "daily-store")
    raw = _raw(spark, folder)
    return upsert.upsert_exports(
        spark, root, raw.records, read_table(spark, folder, "export_files"), raw.zones, day_basis, batch_by
    )


# ---------------------------------------------------------------- stored histories


def _stored(spark, root: str | None, name: str, table: DataFrame) -> DataFrame:
    """``table`` written as a new version of a table of its own, and read back."""
    root = root or new_work_dir(spark, name.replace("_", "-"))
    version = store.write_version(spark, root, {name: table})
    return store.read_tables(spark, root, (name,), version)[name]


def merge_exports(spark, folder, root: str | None = None):
    """Writes one history of all exports, in which every sample stands once."""
    raw = ExportTables.load(spark, folder)
    return write_history(spark, raw.records, raw.zones, root)


def write_history(spark, records: DataFrame, zones: DataFrame, root: str | None = None):
    return _stored(spark, root, "sample_history", history.merge_samples(records, zones))


def sleep_nights(spark, folder, root: str | None = None):
    """Writes the nightly sleep table."""
    raw = ExportTables.load(spark, folder)
    return _stored(spark, root, "sleep_nights", nights.sleep_nights(raw.records, raw.zones))


def measure_correlations(spark, folder, day_basis: str = "local"):
    """Correlations between each user's daily measures, sleep included."""
    ing = Ingested.load(spark, folder, day_basis)
    return correlations.measure_correlations(ing.daily, nights.sleep_nights(ing.raw.records, ing.raw.zones))


def monthly_health_trends(spark, folder, day_basis: str = "local"):
    """Every measure of the exports month by month, sleep included."""
    raw = ExportTables.load(spark, folder)
    return trends.monthly_health_trends(raw.records, raw.zones, nights.sleep_nights(raw.records, raw.zones), day_basis)


def unusual_days(spark, folder, day_basis: str = "local", days_back: int = 28, min_days: int = 7, deviations: float = 3):
    """Days that depart from what was usual for the user in the weeks before."""
    ing = Ingested.load(spark, folder, day_basis)
    resting = trends.resting_heart_rates(ing.raw.records, ing.raw.zones, day_basis)
    return trends.unusual_days(ing.daily, nights.sleep_nights(ing.raw.records, ing.raw.zones), resting, days_back, min_days, deviations)


# Samples are read as values and as the time that their source holds, so they are written once.


def reconcile_devices(spark, folder, root: str | None = None, day_basis: str = "local"):
    """Writes a daily table in which watch and phone together count once."""
    raw = ExportTables.load(spark, folder)
    samples = stage_table(spark, devices.distinct_samples(raw.records, raw.zones, day_basis), "samples")
    return _stored(spark, root, "daily_summaries", devices.reconciled_days(samples))


def measured_workouts(spark, folder):
    """What the sensors recorded during each workout."""
    raw = ExportTables.load(spark, folder)
    samples = stage_table(spark, devices.distinct_samples(raw.records, raw.zones), "samples")
    return devices.measured_workouts(raw.workouts, raw.zones, samples)


# ---------------------------------------------------------------- one-job reports


def export_exploration_report(spark, folder):
    from vitalflow.plans import explore

    raw = _raw(spark, folder)
    return explore.export_exploration_report(raw.records, raw.workouts)


def sleep_analysis_report(spark, folder):
    from vitalflow.plans import explore

    raw = _raw(spark, folder)
    return explore.sleep_analysis_report(raw.records, raw.zones)


# ---------------------------------------------------------------- writers


def write_reports_json(spark, folder, out: str, as_of: AsOf = DEFAULT_AS_OF, day_basis: str = "local") -> str:
    """Every user's report objects as JSON lines under ``out/report=<name>/``."""
    from vitalflow.sources.sinks import write_json_lines

    return write_json_lines(reports_to_json(spark, folder, as_of, day_basis), out, "json", ["report"])


def write_request_answers(spark, folder, out: str, as_of: AsOf = DEFAULT_AS_OF, day_basis: str = "local") -> str:
    """Answers to the logged data requests as JSON lines, one object per request."""
    from vitalflow.sources.sinks import write_json_lines

    answers = answer_requests(spark, folder, as_of, day_basis)
    obj = F.to_json(
        F.struct("request_id", "user_id", "metric", "status", F.col("payload_json")),
        {"ignoreNullFields": "false"},
    )
    return write_json_lines(answers.select(obj.alias("json")), out, "json")
