"""Small hand-built inputs. All people, sources and values are made up for the tests."""

from __future__ import annotations

from vitalflow import schemas
from vitalflow.sources.tables import ExportTables

Q = "HKQuantityTypeIdentifier"
C = "HKCategoryTypeIdentifier"
SV = "HKCategoryValueSleepAnalysis"


def t(md_hm: str) -> str:
    """'01-09 09:00' -> '2024-01-09 09:00:00 -0800'."""
    return f"2024-{md_hm}:00 -0800"


# seq, type, value, start, end, source (None = attribute absent)
GOLDEN_RECORDS = [
    (1, Q + "StepCount", "1000", t("01-09 09:00"), None, "Phone"),
    (2, Q + "StepCount", "1000", t("01-09 09:00"), None, "Watch"),
    (3, Q + "StepCount", "501", t("01-09 20:00"), None, "Phone"),
    (4, Q + "StepCount", "300", t("01-03 08:00"), None, "Phone"),
    (5, Q + "StepCount", "999", t("01-02 08:00"), None, "Phone"),
    (6, Q + "StepCount", "abc", t("01-09 10:00"), None, "Phone"),
    (7, Q + "StepCount", None, t("01-08 10:00"), None, "Phone"),
    (8, Q + "StepCount", "50", "junk", None, "Phone"),
    (9, Q + "HeartRate", "60", t("01-09 08:00"), None, "Watch"),
    (10, Q + "HeartRate", "80", t("01-09 09:00"), None, "Watch"),
    (11, Q + "HeartRate", "100", t("01-07 09:00"), None, "Watch"),
    (12, Q + "BodyMass", "80", t("01-04 07:00"), None, "Scale"),
    (13, Q + "BodyMass", "81", t("01-04 08:00"), None, "Scale"),
    (14, Q + "BodyMass", "79.5", t("01-09 07:00"), None, "Scale"),
    (15, Q + "RestingHeartRate", "55", t("01-09 07:00"), None, "Watch"),
    (16, C + "SleepAnalysis", SV + "InBed", t("01-05 22:00"), t("01-06 06:00"), "Phone"),
    (17, C + "SleepAnalysis", SV + "AsleepCore", t("01-05 22:30"), t("01-05 23:30"), "Watch"),
    (18, C + "SleepAnalysis", SV + "AsleepDeep", t("01-06 00:30"), t("01-06 02:00"), "Watch"),
    (19, C + "SleepAnalysis", SV + "AsleepREM", t("01-06 02:00"), t("01-06 02:45"), "Watch"),
    (20, C + "SleepAnalysis", SV + "Awake", t("01-06 03:00"), t("01-06 03:10"), "Watch"),
    (21, Q + "AppleSleepingWristTemperature", "35.5", t("01-06 00:00"), None, "Watch"),
]


def stat(kind: str, total: str):
    return (Q + kind, None, None, None, None, None, total, None)


GOLDEN_WORKOUTS = [
    (22, "HKWorkoutActivityTypeRunning", "30.5", t("01-08 07:00"), [stat("ActiveEnergyBurned", "300"), stat("DistanceWalkingRunning", "5")]),
    (23, "HKWorkoutActivityTypeCycling", "60", t("01-09 17:00"),
     [stat("ActiveEnergyBurned", "400.5"), stat("DistanceWalkingRunning", "1"), stat("DistanceCycling", "20")]),
    (24, "HKWorkoutActivityTypeYoga", "x", t("01-01 07:00"), []),
]

USER = 7


def golden_tables(spark, export_id: int = 500) -> ExportTables:
    recs = [
        (export_id, seq, USER, typ, val, None, start, end, None, src, None, None, [])
        for seq, typ, val, start, end, src in GOLDEN_RECORDS
    ]
    wks = [
        (export_id, seq, USER, act, dur, "min", None, None, None, None, "Watch", None, None, start, None, stats)
        for seq, act, dur, start, stats in GOLDEN_WORKOUTS
    ]
    zones = [(USER, "UTC-8", None, None, None)]
    return ExportTables(
        records=spark.createDataFrame(recs, schemas.EXPORT_RECORDS),
        workouts=spark.createDataFrame(wks, schemas.EXPORT_WORKOUTS),
        zones=spark.createDataFrame(zones, schemas.ZONE_SETTINGS),
    )
