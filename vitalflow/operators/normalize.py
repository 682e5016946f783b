"""Normalisation: zones, timestamps and the three stored fact tables.

All operators are per-row projections and filters over the landed export tables,
plus one join to the per-user zone table, so they pipeline inside one stage per
input split. The zone table has one small row per configured user; Spark's
size-checked broadcast (``spark.sql.autoBroadcastJoinThreshold``) ships it to every
task when it is small, and falls back to a shuffle join (with adaptive skew
splitting for very active users) when it is not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalflow.constants import (
    CATEGORY_PREFIX,
    DAY_BASES,
    MAX_OFFSET_MINUTES,
    DISTANCE_STATS,
    ENERGY_STAT,
    METRIC_TYPES,
    QUANTITY_PREFIX,
    SLEEP_SIGNALS,
    SLEEP_STAGES,
    SLEEP_TYPE,
    SLEEP_VALUE_PREFIX,
    WORKOUT_PREFIX,
)
from vitalflow.functions.columns import is_blank, parse_number, strip_ws
from vitalflow.functions.times import duration_seconds, with_parsed_times

OVERRIDE_PATTERN = r"^UTC([+-])([0-9]{1,2})(:([0-9]{2}))?"
STORED_OFFSET_PATTERN = r"^([+-])([0-9]{2})([0-9]{2})\z"


def _check_day_basis(day_basis: str) -> None:
    if day_basis not in DAY_BASES:
        raise ValueError(f"day_basis must be one of {DAY_BASES}, got {day_basis!r}")


def format_offset(minutes: Column) -> Column:
    """``±HHMM`` of an offset in minutes: -210 gives -0330, 0 gives +0000."""
    a = F.abs(minutes)
    return F.format_string(
        "%s%02d%02d",
        F.when(minutes < 0, F.lit("-")).otherwise(F.lit("+")),
        (a / 60).cast("int"),
        (a % 60).cast("int"),
    )


def user_zones(zones: DataFrame) -> DataFrame:
    """Resolve each zone_settings row: a valid ``UTC±H[H][:MM]`` override first, then
    the stored zone, else UTC. One row per configured user."""
    ov = strip_ws("tz_override")
    ov_sign = F.when(F.regexp_extract(ov, OVERRIDE_PATTERN, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    ov_h = F.regexp_extract(ov, OVERRIDE_PATTERN, 2).try_cast("int")
    ov_m = F.coalesce(F.nullif(F.regexp_extract(ov, OVERRIDE_PATTERN, 4), F.lit("")).try_cast("int"), F.lit(0))
    ov_minutes = ov_sign * (ov_h * 60 + ov_m)
    ov_valid = F.col("tz_override").isNotNull() & ov.rlike(OVERRIDE_PATTERN) & (F.abs(ov_minutes) < 1440)
    ov_name = F.concat(
        F.lit("UTC"),
        F.regexp_extract(ov, OVERRIDE_PATTERN, 1),
        ov_h.cast("string"),
        F.when(ov_m != 0, F.format_string(":%02d", ov_m)).otherwise(F.lit("")),
    )

    st = F.col("stored_tz_offset")
    st_valid = F.col("stored_tz_name").isNotNull() & st.isNotNull() & st.rlike(STORED_OFFSET_PATTERN)
    st_sign = F.when(F.regexp_extract(st, STORED_OFFSET_PATTERN, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    st_minutes = st_sign * (
        F.regexp_extract(st, STORED_OFFSET_PATTERN, 2).try_cast("int") * 60
        + F.regexp_extract(st, STORED_OFFSET_PATTERN, 3).try_cast("int")
    )

    resolved = zones.select(
        "user_id",
        F.when(ov_valid, F.lit("override")).when(st_valid, F.lit("stored")).otherwise(F.lit("default")).alias("zone_source"),
        F.when(ov_valid, ov_name).when(st_valid, F.col("stored_tz_name")).otherwise(F.lit("UTC")).alias("timezone_name"),
        F.when(ov_valid, ov_minutes).when(st_valid, st_minutes).otherwise(F.lit(0)).cast("int").alias("offset_minutes"),
    )
    return resolved.select(
        "user_id",
        "timezone_name",
        format_offset(F.col("offset_minutes")).alias("timezone_offset"),
        "offset_minutes",
        "zone_source",
    )


def known_users(*frames: DataFrame) -> DataFrame:
    """Distinct user_id over several tables (partial aggregation before the shuffle)."""
    users = None
    for frame in frames:
        part = frame.select("user_id").where(F.col("user_id").isNotNull()).distinct()
        users = part if users is None else users.unionByName(part)
    return users.distinct()


def resolve_timezones(
    zones: DataFrame,
    records: DataFrame,
    workouts: DataFrame,
    default_name: str = "UTC",
    default_offset_minutes: int = 0,
) -> DataFrame:
    """One settings row per user found in any input. Users without a valid override
    or stored zone (or without a zone row) get the default zone, UTC unless given."""
    users = known_users(zones, records, workouts)
    z = user_zones(zones)
    out = users.join(z, "user_id", "left")
    is_default = F.col("zone_source").isNull() | (F.col("zone_source") == "default")
    offset = F.when(is_default, F.lit(default_offset_minutes)).otherwise(F.col("offset_minutes")).cast("int")
    return out.select(
        "user_id",
        F.when(is_default, F.lit(default_name)).otherwise(F.col("timezone_name")).alias("timezone_name"),
        format_offset(offset).alias("timezone_offset"),
        offset.alias("offset_minutes"),
        F.coalesce("zone_source", F.lit("default")).alias("zone_source"),
    )


def with_user_offset(df: DataFrame, zones: DataFrame, default_offset_minutes: int = 0) -> DataFrame:
    """Attach ``_offset`` (the user's offset in minutes; the default zone's offset,
    0 unless given, for users without a valid zone)."""
    z = user_zones(zones).select(
        "user_id",
        F.when(F.col("zone_source") == "default", F.lit(default_offset_minutes))
        .otherwise(F.col("offset_minutes"))
        .alias("_offset"),
    )
    return df.join(z, "user_id", "left").withColumn("_offset", F.coalesce("_offset", F.lit(default_offset_minutes)))


def _localize(df: DataFrame, day_basis: str, names=("start", "end", "creation")) -> DataFrame:
    """Add parsed-time columns ({n}_utc, {n}_local, ...) and ``date``, using the
    ``_offset`` column."""
    _check_day_basis(day_basis)
    out = with_parsed_times(df, names, "_offset")
    if day_basis == "local":
        day = F.col("start_local").cast("date")
    else:
        day = F.when(F.col("start_is_offset"), F.col("start_utc")).otherwise(F.col("start_wall")).cast("date")
    return out.withColumn("date", day)


def _pick(df: DataFrame, *names: str) -> list[Column]:
    return [df[n] for n in names]


TIME_COLUMNS = ("start_utc", "start_local", "end_utc", "end_local", "date")
# Whether a time was written without an offset, so that its instant depends on the user's zone. Kept
# in stored tables on request: with it, a table can follow a change of zone without its raw rows.
FORM_COLUMNS = ("start_floating", "end_floating")


def _forms(df: DataFrame, keep: bool) -> list[Column]:
    names = [c.removesuffix("_floating") for c in FORM_COLUMNS] if keep else []
    return [(df[f"{n}_utc"].isNotNull() & ~df[f"{n}_is_offset"]).alias(f"{n}_floating") for n in names]


def localize_timestamps(records: DataFrame, zones: DataFrame, day_basis: str = "local") -> DataFrame:
    """UTC and user-local instants of every record's start, end and creation, plus the
    start's parse status and calendar day."""
    df = _localize(with_user_offset(records, zones), day_basis)
    return df.select(
        "export_id", "seq", "user_id",
        "start_utc", "start_local", "end_utc", "end_local", "creation_utc", "start_status", "date",
    )


def health_records(
    records: DataFrame,
    zones: DataFrame,
    day_basis: str = "local",
    keep_forms: bool = False,
    types: tuple[str, ...] | None = METRIC_TYPES,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """The metric fact table: nine metric types with numeric values and parsed times.

    A null value counts as 0; text that is not a decimal number drops the row, as does
    a missing start. An unparseable start keeps the row with null times and day.
    Other ``types`` can be taken by the same rules (None: all), and ``keep`` names further
    columns of ``records`` to pass on.
    """
    base = records if types is None else records.where(F.col("record_type").isin(*types))
    base = base.where(~is_blank("start_text"))
    base = base.withColumn("_value", parse_number("value")).where(F.col("_value").isNotNull())
    df = _localize(with_user_offset(base, zones), day_basis, names=("start", "end"))
    return df.select(
        "export_id",
        "seq",
        "user_id",
        "record_type",
        F.col("_value").alias("value"),
        "unit",
        *TIME_COLUMNS,
        "source_name",
        *_forms(df, keep_forms),
        *keep,
    )


def normalize_workouts(workouts: DataFrame, zones: DataFrame, day_basis: str = "local", keep_forms: bool = False) -> DataFrame:
    """The workout table: clean type, duration, and energy and distance taken from the
    last matching statistic child (later statistics overwrite earlier ones)."""
    base = workouts.where(~is_blank("start_text"))
    stats = F.col("statistics")
    last_energy = F.try_element_at(F.filter(stats, lambda s: s["type"] == F.lit(ENERGY_STAT)), F.lit(-1))
    last_distance = F.try_element_at(
        F.filter(stats, lambda s: s["type"].isin(*DISTANCE_STATS)), F.lit(-1)
    )
    df = _localize(with_user_offset(base, zones), day_basis, names=("start", "end"))
    return df.select(
        "export_id",
        "seq",
        "user_id",
        F.coalesce(F.replace(F.col("activity_type"), F.lit(WORKOUT_PREFIX), F.lit("")), F.lit("")).alias("workout_type"),
        *TIME_COLUMNS,
        F.coalesce(parse_number("duration"), F.lit(0.0)).alias("duration_minutes"),
        F.coalesce(parse_number(last_energy["sum"]), F.lit(0.0)).alias("total_energy_burned"),
        F.coalesce(parse_number(last_distance["sum"]), F.lit(0.0)).alias("total_distance_km"),
        *_forms(df, keep_forms),
    )


def _sleep_stage_expr(value: Column, index: int) -> Column:
    expr = None
    for suffix, stage, data_type in SLEEP_STAGES:
        target = (stage, data_type)[index]
        cond = value == F.lit(SLEEP_VALUE_PREFIX + suffix)
        expr = F.when(cond, F.lit(target)) if expr is None else expr.when(cond, F.lit(target))
    return expr


def sleep_records(records: DataFrame, zones: DataFrame, day_basis: str = "local", keep_forms: bool = False) -> DataFrame:
    """The sleep table: in-bed and Core/REM/Deep segments with their duration in hours
    (negative when the end precedes the start, 0 when either time is unknown)."""
    kept_values = [SLEEP_VALUE_PREFIX + s for s, _, _ in SLEEP_STAGES]
    base = (
        records.where(F.col("record_type") == F.lit(SLEEP_TYPE))
        .where(F.col("value").isin(*kept_values))
        .where(~is_blank("start_text"))
    )
    df = _localize(with_user_offset(base, zones), day_basis, names=("start", "end"))
    df = df.select(
        "export_id",
        "seq",
        "user_id",
        _sleep_stage_expr(F.col("value"), 0).alias("sleep_stage"),
        _sleep_stage_expr(F.col("value"), 1).alias("data_type"),
        *TIME_COLUMNS,
        F.coalesce("source_name", F.lit("")).alias("source_name"),
        *_forms(df, keep_forms),
    )
    secs = F.coalesce(duration_seconds(F.col("start_utc"), F.col("end_utc")), F.lit(0)).cast("bigint")
    return df.select(
        "export_id",
        "seq",
        "user_id",
        "sleep_stage",
        "data_type",
        secs.alias("duration_seconds"),
        (secs / F.lit(3600.0)).alias("hours"),
        F.lit("hours").alias("unit"),
        "start_utc",
        "start_local",
        "end_utc",
        "end_local",
        "date",
        "source_name",
        *(FORM_COLUMNS if keep_forms else ()),
    )


def metadata_map(metadata: Column) -> Column:
    """Metadata entries as a map; a key repeated within a row keeps its last value.
    Entries with a null key cannot be map keys and are left out."""
    def later_same_key(e: Column, i: Column) -> Column:
        rest = F.slice(metadata, i + 2, F.greatest(F.size(metadata), F.lit(1)))
        return F.exists(rest, lambda x: x["key"].eqNullSafe(e["key"]))

    kept = F.filter(metadata, lambda e, i: e["key"].isNotNull() & ~later_same_key(e, i))
    return F.map_from_entries(kept)


def sleep_signals(records: DataFrame, zones: DataFrame) -> DataFrame:
    """Every sleep analysis, breathing disturbance and wrist temperature record,
    prefixed or not, with raw text, parsed start and end, and a metadata map.

    The types are matched by their exact spellings, so the filter reaches the scan."""
    spellings = {label: [p + name for p in ("", QUANTITY_PREFIX, CATEGORY_PREFIX)] for name, label in SLEEP_SIGNALS}
    base = records.where(F.col("record_type").isin(*[s for found in spellings.values() for s in found]))
    signal = F.coalesce(*[F.when(F.col("record_type").isin(*found), F.lit(label)) for label, found in spellings.items()])
    base = base.withColumn("signal", signal)
    df = with_parsed_times(with_user_offset(base, zones), ("start", "end"), "_offset")
    return df.select(
        "export_id",
        "seq",
        "user_id",
        "signal",
        "record_type",
        "value",
        "unit",
        "start_utc",
        "end_utc",
        "source_name",
        "source_version",
        "device",
        metadata_map(F.col("metadata")).alias("metadata"),
        # Raw texts and local times serve samples and nights; dropped by the public projection.
        "start_text",
        "end_text",
        "start_local",
        "end_local",
    )


SLEEP_SIGNAL_COLUMNS = (
    "export_id", "seq", "user_id", "signal", "record_type", "value", "unit", "start_utc", "end_utc",
    "source_name", "source_version", "device", "metadata",
)


# A row's day differs from the date written at the start of its start text by less
# than one day (the text's own offset) plus the largest zone offset.
DAY_SHIFT_MARGIN_DAYS = 1 + -(-MAX_OFFSET_MINUTES // 1440)


def near_dates(df: DataFrame, lo, hi) -> DataFrame:
    """Rows whose start can fall on a day in [lo, hi], chosen from the written date
    alone (the first ten characters once stripped), before any time is parsed.

    Exact: a dropped row either has no parseable start, so no day, or a day outside
    [lo, hi]. Reports over a trailing window use it to parse only the rows near
    their window.
    """
    import datetime as _dt

    lo_s = (lo - _dt.timedelta(days=DAY_SHIFT_MARGIN_DAYS)).isoformat()
    hi_s = (hi + _dt.timedelta(days=DAY_SHIFT_MARGIN_DAYS)).isoformat()
    written = F.substring(strip_ws("start_text"), 1, 10)
    return df.where((written >= F.lit(lo_s)) & (written <= F.lit(hi_s)))


def quarantine_records(records: DataFrame, workouts: DataFrame) -> DataFrame:
    """Every record or workout the ingest rejects, with the reason.

    Metric and kept-sleep records without a start are ``missing_start``; metric
    records whose value fails the number rule are ``bad_value``; workouts without a
    start are ``missing_start``.
    """
    kept_sleep = [SLEEP_VALUE_PREFIX + s for s, _, _ in SLEEP_STAGES]
    is_metric = F.col("record_type").isin(*METRIC_TYPES)
    is_sleep = (F.col("record_type") == F.lit(SLEEP_TYPE)) & F.col("value").isin(*kept_sleep)
    missing = is_blank("start_text")
    bad_value = is_metric & parse_number("value").isNull()
    reason = F.when(missing, F.lit("missing_start")).when(bad_value, F.lit("bad_value"))
    recs = (
        records.where(is_metric | is_sleep)
        .select(
            "export_id", "seq", "user_id",
            F.lit("Record").alias("element"),
            "record_type",
            F.col("value").alias("raw_value"),
            reason.alias("reason"),
        )
        .where(F.col("reason").isNotNull())
    )
    wks = workouts.where(is_blank("start_text")).select(
        "export_id", "seq", "user_id",
        F.lit("Workout").alias("element"),
        F.col("activity_type").alias("record_type"),
        F.lit(None).cast("string").alias("raw_value"),
        F.lit("missing_start").alias("reason"),
    )
    return recs.unionByName(wks)
