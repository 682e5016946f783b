"""The export explorer and the sleep analysis as single jobs: one row per user,
each profiling section nested as an ordered list.

Every section is computed by its own operator in ``vitalflow.operators.profiling``
and folded to one list per user; the lists are bounded by the sections' top-k
limits or by the user's number of distinct record types, so no unbounded group is
collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalflow.operators import normalize, profiling


def _nested(df: DataFrame, name: str, order: list[str]) -> DataFrame:
    fields = [c for c in df.columns if c != "user_id"]
    ordered = order + [c for c in fields if c not in order]
    return df.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct(*ordered))).alias(name))


def _join_all(base: DataFrame, parts: list[DataFrame]) -> DataFrame:
    out = base
    for p in parts:
        out = out.join(p, "user_id", "left")
    return out


def export_exploration_report(records: DataFrame, workouts: DataFrame) -> DataFrame:
    overview = profiling.export_overview(records, workouts)
    base = overview.select(
        "user_id",
        F.struct(*[c for c in overview.columns if c != "user_id"]).alias("overview"),
    )
    sections = [
        _nested(profiling.record_type_census(records), "record_types", ["record_type"]),
        _nested(profiling.record_samples(records), "record_samples", ["record_type", "rank"]),
        _nested(profiling.record_categories(records), "categories", ["category"]),
        _nested(profiling.category_top_types(records), "category_top_types", ["category", "rank"]),
        _nested(profiling.sleep_type_discovery(records), "sleep_types", ["record_type"]),
        _nested(profiling.workout_type_ranking(workouts), "workout_types", ["rank"]),
        _nested(profiling.workout_statistics(workouts), "workout_structure", ["workout_rank", "stat_index"]),
        _nested(profiling.source_ranking(records), "sources", ["rank"]),
        _nested(profiling.metric_coverage(records, workouts), "metric_coverage", ["record_type"]),
        _nested(profiling.unparsed_type_ranking(records), "unparsed_types", ["rank"]),
    ]
    return _join_all(base, sections)


def sleep_analysis_report(records: DataFrame, zones: DataFrame) -> DataFrame:
    signals = normalize.sleep_signals(records, zones)
    users = signals.select("user_id").distinct()
    counts = signals.groupBy("user_id").agg(
        F.count_if(F.col("signal") == "sleep_analysis").alias("sleep_analysis_records"),
        F.count_if(F.col("signal") == "breathing_disturbances").alias("breathing_disturbance_records"),
        F.count_if(F.col("signal") == "wrist_temperature").alias("wrist_temperature_records"),
    )
    base = users.join(counts, "user_id", "left")
    sections = [
        _nested(profiling.sleep_value_frequency(signals), "sleep_values", ["value"]),
        _nested(profiling.sleep_signal_coverage(signals), "coverage", ["signal", "level", "source_name"]),
        _nested(profiling.sleep_signal_stats(signals), "value_stats", ["signal"]),
        _nested(profiling.sleep_signal_samples(signals).drop("metadata"), "samples", ["signal", "rank"]),
    ]
    return _join_all(base, sections)
