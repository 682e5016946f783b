"""Schemas of the landed tables (every export attribute is a string)."""

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()

METADATA = T.ArrayType(T.StructType([T.StructField("key", S), T.StructField("value", S)]))
STATISTICS = T.ArrayType(
    T.StructType([T.StructField(n, S) for n in ("type", "start_text", "end_text", "average", "minimum", "maximum", "sum", "unit")])
)

EXPORT_RECORDS = T.StructType(
    [T.StructField("export_id", L), T.StructField("seq", L), T.StructField("user_id", L)]
    + [T.StructField(n, S) for n in (
        "record_type", "value", "unit", "start_text", "end_text", "creation_text", "source_name", "source_version", "device",
    )]
    + [T.StructField("metadata", METADATA)]
)

EXPORT_WORKOUTS = T.StructType(
    [T.StructField("export_id", L), T.StructField("seq", L), T.StructField("user_id", L)]
    + [T.StructField(n, S) for n in (
        "activity_type", "duration", "duration_unit", "total_distance", "total_distance_unit", "total_energy_burned",
        "total_energy_burned_unit", "source_name", "source_version", "creation_text", "start_text", "end_text",
    )]
    + [T.StructField("statistics", STATISTICS)]
)

ZONE_SETTINGS = T.StructType(
    [T.StructField("user_id", L), T.StructField("tz_override", S), T.StructField("stored_tz_name", S),
     T.StructField("stored_tz_offset", S), T.StructField("updated_at", T.TimestampType())]
)

EXPORT_FILES = T.StructType(
    [T.StructField("export_id", L), T.StructField("user_id", L), T.StructField("file_name", S),
     T.StructField("member_names", T.ArrayType(S)), T.StructField("file_bytes", L),
     T.StructField("export_date_text", S), T.StructField("landed_at", T.TimestampType())]
)
