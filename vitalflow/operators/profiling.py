"""Export profiling: what types, units, sources and workouts an export holds.

These read raw export rows before any type filter. Counting is a partial hash
aggregate per (user, key); top-k lists use ``row_number() <= k``, which Spark turns
into a per-task group limit ahead of the shuffle, and exact distinct counts are
two-level aggregates (distinct pairs first, then a count), so a very large export
never has to fit one task's memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalflow.constants import CATEGORIES, METRIC_TYPES, SLEEP_TYPE, UNCATEGORIZED, WORKOUT_PREFIX
from vitalflow.functions.columns import short_type_name
from vitalflow.functions.rounding import round_half_even
from vitalflow.functions.times import duration_seconds
from vitalflow.operators.exact_stats import exact_stats


def type_or_unknown(c: str = "record_type") -> Column:
    return F.coalesce(F.col(c), F.lit("Unknown"))


def workout_type_or_unknown(c: str = "activity_type") -> Column:
    return F.coalesce(F.replace(F.col(c), F.lit(WORKOUT_PREFIX), F.lit("")), F.lit("Unknown"))


def _doc_order(*partition: str) -> Window:
    return Window.partitionBy(*partition).orderBy("export_id", "seq")


def record_type_census(records: DataFrame) -> DataFrame:
    """Per user and exact type (null as Unknown): row count and sorted distinct units."""
    r = records.select("user_id", type_or_unknown().alias("record_type"), "unit")
    counts = r.groupBy("user_id", "record_type").agg(F.count(F.lit(1)).alias("record_count"))
    units = (
        r.where(F.col("unit").isNotNull() & (F.col("unit") != ""))
        .select("user_id", "record_type", "unit")
        .distinct()
        .groupBy("user_id", "record_type")
        .agg(F.sort_array(F.collect_list("unit")).alias("units"))
    )
    out = counts.join(units, ["user_id", "record_type"], "left")
    return out.select(
        "user_id",
        "record_type",
        F.col("record_count").cast("bigint").alias("record_count"),
        F.coalesce(F.col("units"), F.array().cast("array<string>")).alias("units"),
    )


def record_samples(records: DataFrame, k: int = 3) -> DataFrame:
    """First ``k`` raw records of each type per user in document order."""
    r = records.withColumn("record_type", type_or_unknown())
    ranked = r.withColumn("rank", F.row_number().over(_doc_order("user_id", "record_type")))
    return ranked.where(F.col("rank") <= k).select(
        "user_id", "record_type", F.col("rank").cast("int").alias("rank"),
        "value", "unit", "source_name", "start_text", "end_text",
    )


def _distinct_count(df: DataFrame, value: Column, name: str) -> DataFrame:
    return (
        df.select("user_id", value.alias("_v"))
        .where(F.col("_v").isNotNull())
        .distinct()
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias(name))
    )


def export_overview(records: DataFrame, workouts: DataFrame) -> DataFrame:
    """Per user: total records and workouts, distinct record types, workout types and
    non-empty sources (exact text)."""
    rec = records.groupBy("user_id").agg(F.count(F.lit(1)).alias("total_records"))
    wk = workouts.groupBy("user_id").agg(F.count(F.lit(1)).alias("total_workouts"))
    types = _distinct_count(records, type_or_unknown(), "record_types")
    wtypes = _distinct_count(workouts, workout_type_or_unknown(), "workout_types")
    src = _distinct_count(records.where(F.col("source_name") != ""), F.col("source_name"), "sources")
    out = rec.join(wk, "user_id", "full")
    for p in (types, wtypes, src):
        out = out.join(p, "user_id", "left")
    cols = ["total_records", "total_workouts", "record_types", "workout_types", "sources"]
    return out.where(F.col("user_id").isNotNull()).select(
        "user_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols]
    )


def export_overview_approx(records: DataFrame, workouts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Like ``export_overview`` but with HyperLogLog++ distinct estimates: one pass,
    fixed-size sketches per user, merged map-side. ``rsd`` is the target relative
    standard deviation; small counts come out exact."""
    rec = records.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_records"),
        F.approx_count_distinct(type_or_unknown(), rsd).alias("record_types"),
        F.approx_count_distinct(F.when(F.col("source_name") != "", F.col("source_name")), rsd).alias("sources"),
    )
    wk = workouts.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_workouts"),
        F.approx_count_distinct(workout_type_or_unknown(), rsd).alias("workout_types"),
    )
    out = rec.join(wk, "user_id", "full")
    cols = ["total_records", "total_workouts", "record_types", "workout_types", "sources"]
    return out.where(F.col("user_id").isNotNull()).select(
        "user_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols]
    )


def sleep_type_discovery(records: DataFrame) -> DataFrame:
    """Types whose lower-cased name contains "sleep" or "bed", with count and the first
    sample in document order."""
    r = records.withColumn("record_type", type_or_unknown()).where(F.lower("record_type").rlike("sleep|bed"))
    first = F.min_by(F.struct("value", "unit", "start_text"), F.struct("export_id", "seq"))
    g = r.groupBy("user_id", "record_type").agg(F.count(F.lit(1)).alias("record_count"), first.alias("_s"))
    return g.select(
        "user_id", "record_type", F.col("record_count").cast("bigint").alias("record_count"),
        F.col("_s.value").alias("sample_value"), F.col("_s.unit").alias("sample_unit"),
        F.col("_s.start_text").alias("sample_start_text"),
    )


def category_of(type_col: Column) -> Column:
    """First keyword category whose keyword is a substring of the lower-cased type."""
    low = F.lower(type_col)
    expr = None
    for name, words in CATEGORIES:
        cond = None
        for w in words:
            c = low.contains(w)
            cond = c if cond is None else (cond | c)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(UNCATEGORIZED))


def type_counts(records: DataFrame) -> DataFrame:
    """(user_id, record_type, record_count, category) with null types as Unknown."""
    g = records.groupBy("user_id", type_or_unknown().alias("record_type")).agg(F.count(F.lit(1)).alias("record_count"))
    return g.withColumn("category", category_of(F.col("record_type")))


def record_categories(records: DataFrame) -> DataFrame:
    g = type_counts(records).groupBy("user_id", "category").agg(
        F.count(F.lit(1)).alias("type_count"), F.sum("record_count").alias("record_count")
    )
    return g.select(
        "user_id", "category", F.col("type_count").cast("bigint").alias("type_count"),
        F.col("record_count").cast("bigint").alias("record_count"),
    )


def category_top_types(records: DataFrame) -> DataFrame:
    """Top five short names per category (ten for Uncategorized) and how many remain."""
    t = type_counts(records).withColumn("short_name", short_type_name("record_type"))
    part = Window.partitionBy("user_id", "category")
    ranked = t.withColumn(
        "rank", F.row_number().over(part.orderBy(F.col("record_count").desc(), F.col("short_name"), F.col("record_type")))
    ).withColumn("_n", F.count(F.lit(1)).over(part))
    keep = F.when(F.col("category") == UNCATEGORIZED, F.lit(10)).otherwise(F.lit(5))
    return ranked.where(F.col("rank") <= keep).select(
        "user_id", "category", F.col("rank").cast("int").alias("rank"), "short_name",
        F.col("record_count").cast("bigint").alias("record_count"),
        F.greatest(F.col("_n") - keep, F.lit(0)).cast("bigint").alias("remaining"),
    )


def _ranked_with_rest(counts: DataFrame, name: str, count_col: str, k: int, total_name: str | None = None):
    part = Window.partitionBy("user_id")
    ranked = counts.withColumn(
        "rank", F.row_number().over(part.orderBy(F.col(count_col).desc(), F.col(name)))
    ).withColumn("_n", F.count(F.lit(1)).over(part))
    return ranked.where(F.col("rank") <= k)


def workout_type_ranking(workouts: DataFrame, k: int = 10) -> DataFrame:
    c = workouts.groupBy("user_id", workout_type_or_unknown().alias("workout_type")).agg(
        F.count(F.lit(1)).alias("workout_count")
    )
    r = _ranked_with_rest(c, "workout_type", "workout_count", k)
    return r.select(
        "user_id", F.col("rank").cast("int").alias("rank"), "workout_type",
        F.col("workout_count").cast("bigint").alias("workout_count"),
        F.greatest(F.col("_n") - k, F.lit(0)).cast("bigint").alias("remaining"),
    )


def workout_statistics(workouts: DataFrame, k: int = 5) -> DataFrame:
    """First ``k`` workouts per user in document order, one row per statistic child
    (stat_index from 1), or one row with stat_index 0 when there are none."""
    ranked = workouts.withColumn("workout_rank", F.row_number().over(_doc_order("user_id")))
    top = ranked.where(F.col("workout_rank") <= k)
    exploded = top.select("*", F.posexplode_outer("statistics").alias("_pos", "_st"))
    return exploded.select(
        "user_id",
        F.col("workout_rank").cast("int").alias("workout_rank"),
        F.when(F.col("_st").isNull(), F.lit(0)).otherwise(F.col("_pos") + 1).cast("int").alias("stat_index"),
        "activity_type", "duration", "duration_unit", "start_text", "end_text", "source_name",
        F.col("_st.type").alias("stat_type"),
        F.col("_st.start_text").alias("stat_start_text"),
        F.col("_st.end_text").alias("stat_end_text"),
        F.col("_st.average").alias("stat_average"),
        F.col("_st.minimum").alias("stat_minimum"),
        F.col("_st.maximum").alias("stat_maximum"),
        F.col("_st.sum").alias("stat_sum"),
        F.col("_st.unit").alias("stat_unit"),
    )


def source_ranking(records: DataFrame, k: int = 10) -> DataFrame:
    r = records.where(F.col("source_name").isNotNull() & (F.col("source_name") != ""))
    c = r.groupBy("user_id", "source_name").agg(F.count(F.lit(1)).alias("record_count"))
    ranked = _ranked_with_rest(c, "source_name", "record_count", k)
    return ranked.select(
        "user_id", F.col("rank").cast("int").alias("rank"), "source_name",
        F.col("record_count").cast("bigint").alias("record_count"),
        F.col("_n").cast("bigint").alias("source_count"),
    )


def metric_coverage(records: DataFrame, workouts: DataFrame) -> DataFrame:
    """Nine rows per user: raw record count of each ingested metric type, 0 when absent.

    The user list times the nine types is built by exploding a literal array, so no
    cross join is planned.
    """
    users = (
        records.select("user_id").unionByName(workouts.select("user_id")).where(F.col("user_id").isNotNull()).distinct()
    )
    grid = users.select("user_id", F.explode(F.array(*[F.lit(t) for t in METRIC_TYPES])).alias("record_type"))
    counts = (
        records.where(F.col("record_type").isin(*METRIC_TYPES))
        .groupBy("user_id", "record_type")
        .agg(F.count(F.lit(1)).alias("record_count"))
    )
    out = grid.join(counts, ["user_id", "record_type"], "left")
    return out.select("user_id", "record_type", F.coalesce("record_count", F.lit(0)).cast("bigint").alias("record_count"))


def unparsed_type_ranking(records: DataFrame, k: int = 15) -> DataFrame:
    """Most frequent types the ingest does not load (exact text) and how many exist."""
    loaded = list(METRIC_TYPES) + [SLEEP_TYPE]
    c = type_counts(records).where(~F.col("record_type").isin(*loaded))
    ranked = _ranked_with_rest(c, "record_type", "record_count", k)
    return ranked.select(
        "user_id", F.col("rank").cast("int").alias("rank"), "record_type",
        F.col("record_count").cast("bigint").alias("record_count"),
        F.col("_n").cast("bigint").alias("unparsed_type_count"),
    )


# ---------------------------------------------------------------- sleep signals


def sleep_value_frequency(signals: DataFrame) -> DataFrame:
    s = signals.where(F.col("signal") == "sleep_analysis")
    g = s.groupBy("user_id", "value").agg(F.count(F.lit(1)).alias("record_count"))
    return g.select("user_id", "value", F.col("record_count").cast("bigint").alias("record_count"))


def sleep_signal_coverage(signals: DataFrame) -> DataFrame:
    """Counts and first/last parsed start per (user, signal) and per (user, signal,
    source), as one grouping-sets aggregate."""
    s = signals.select(
        "user_id", "signal", F.coalesce("source_name", F.lit("")).alias("_src"), "start_utc"
    )
    g = s.groupingSets([["user_id", "signal"], ["user_id", "signal", "_src"]], "user_id", "signal", "_src").agg(
        F.grouping("_src").alias("_g"),
        F.count(F.lit(1)).alias("record_count"),
        F.min("start_utc").alias("earliest_start_utc"),
        F.max("start_utc").alias("latest_start_utc"),
    )
    g = g.select(
        "*",
        F.when(F.col("_g") == 1, F.lit("signal")).otherwise(F.lit("source")).alias("level"),
        F.when(F.col("_g") == 1, F.lit(None).cast("string")).otherwise(F.col("_src")).alias("source_name"),
    )
    return g.select(
        "user_id", "signal", "level", "source_name", F.col("record_count").cast("bigint").alias("record_count"),
        "earliest_start_utc", "latest_start_utc",
    )


def sleep_signal_stats(signals: DataFrame) -> DataFrame:
    """Statistics of the numeric breathing and temperature values, by exact decimal arithmetic."""
    return exact_stats(signals.where(F.col("signal").isin("breathing_disturbances", "wrist_temperature")), ["user_id", "signal"])


def sleep_signal_samples(signals_with_text: DataFrame, k: int = 3) -> DataFrame:
    """First ``k`` records per user and signal, with hours for sleep segments.
    Input must carry start_text and end_text (see ``normalize.sleep_signals``)."""
    ranked = signals_with_text.withColumn("rank", F.row_number().over(_doc_order("user_id", "signal")))
    hours = duration_seconds(F.col("start_utc"), F.col("end_utc")) / F.lit(3600.0)
    return ranked.where(F.col("rank") <= k).select(
        "user_id", "signal", F.col("rank").cast("int").alias("rank"), "record_type", "value", "unit",
        "start_text", "end_text", "source_name", "metadata",
        F.when(F.col("signal") == "sleep_analysis", round_half_even(hours, 1)).alias("hours"),
    )
