"""Export documents, archives and the table store, on files written here."""

import datetime as dt
import os
import tempfile
import zipfile

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from vitalflow.sources import  store

# A made-up export: DTD, a Correlation with its own metadata around two records,
# entities, empty and absent attributes, repeated metadata keys, workouts with and
# without statistics.
DOC = """<?xml version="1.0" encoding="UTF-8"?>
<!DOCTYPE HealthData [
<!ELEMENT HealthData (ExportDate,Me,(Record|Correlation|Workout)*)>
<!ATTLIST Record type CDATA #REQUIRED unit CDATA #IMPLIED>
]>
<HealthData locale="en_US">
 <ExportDate value="2024-06-30 20:00:00 -0700"/>
 <Me HKCharacteristicTypeIdentifierBiologicalSex="HKBiologicalSexFemale"/>
 <Record type="HKQuantityTypeIdentifierStepCount" sourceName="Ann&apos;s Phone &amp; Co" unit="count" value=" 55 " startDate="2024-01-09 09:00:00 -0800" endDate="2024-01-09 09:05:00 -0800">
  <MetadataEntry key="HKTimeZone" value="America/Los_Angeles"/>
  <MetadataEntry key="HKTimeZone" value="UTC"/>
 </Record>
 <Correlation type="HKCorrelationTypeIdentifierBloodPressure" sourceName="Cuff">
  <MetadataEntry key="CorrelationOnly" value="x"/>
  <Record type="HKQuantityTypeIdentifierBloodPressureSystolic" unit="mmHg" value="120" startDate="2024-01-09 10:00:00 -0800"/>
  <Record type="HKQuantityTypeIdentifierBloodPressureDiastolic" unit="mmHg" value="80" startDate="2024-01-09 10:00:00 -0800"/>
 </Correlation>
 <Workout workoutActivityType="HKWorkoutActivityTypeRunning" duration="30.5" durationUnit="min" sourceName="Watch" startDate="2024-01-08 07:00:00 -0800" endDate="2024-01-08 07:30:30 -0800">
  <WorkoutEvent type="HKWorkoutEventTypeSegment" date="2024-01-08 07:10:00 -0800"/>
  <WorkoutStatistics type="HKQuantityTypeIdentifierActiveEnergyBurned" sum="300" unit="Cal"/>
  <WorkoutStatistics type="HKQuantityTypeIdentifierActiveEnergyBurned" sum="n/a" unit="Cal"/>
  <WorkoutRoute sourceName="Watch"><MetadataEntry key="HKMetadataKeySyncVersion" value="2"/></WorkoutRoute>
 </Workout>
 <Record type="HKCategoryTypeIdentifierSleepAnalysis" value="HKCategoryValueSleepAnalysisInBed" unit="" device="&lt;&lt;HKDevice: 0x1&gt;, name:Watch&gt;" startDate="2024-01-09 22:00:00 -0800"/>
 <Workout workoutActivityType="HKWorkoutActivityTypeYoga" duration="x" startDate="2024-01-01 07:00:00 -0800"/>
</HealthData>
"""

EXPECTED_RECORDS = [
    (1, "HKQuantityTypeIdentifierStepCount", " 55 ", "count", "Ann's Phone & Co", None,
     [("HKTimeZone", "America/Los_Angeles"), ("HKTimeZone", "UTC")]),
    (2, "HKQuantityTypeIdentifierBloodPressureSystolic", "120", "mmHg", None, None, []),
    (3, "HKQuantityTypeIdentifierBloodPressureDiastolic", "80", "mmHg", None, None, []),
    (5, "HKCategoryTypeIdentifierSleepAnalysis", "HKCategoryValueSleepAnalysisInBed", "", None,
     "<<HKDevice: 0x1>, name:Watch>", []),
]


def write_docs(root: str, copies: int = 3) -> str:
    for i in range(copies):
        folder = os.path.join(root, f"user_id={10 + i}", f"export_id={100 + i}")
        os.makedirs(folder)
        with open(os.path.join(folder, "export.xml"), "w", encoding="utf-8") as f:
            f.write(DOC)
    return root


def check_records(df, export_id=100, user_id=10):
    rows = {r.seq: r for r in df.where(F.col("export_id") == export_id).collect()}
    assert sorted(rows) == [1, 2, 3, 5]
    for seq, typ, value, unit, source, device, meta in EXPECTED_RECORDS:
        r = rows[seq]
        assert (r.user_id, r.record_type, r.value, r.unit, r.source_name, r.device) == (user_id, typ, value, unit, source, device)
        assert [(m.key, m.value) for m in r.metadata] == meta
        assert r.end_text is None or seq == 1


def check_workouts(df, export_id=100):
    rows = {r.seq: r for r in df.where(F.col("export_id") == export_id).collect()}
    assert sorted(rows) == [4, 6]
    run = rows[4]
    assert (run.activity_type, run.duration, run.duration_unit, run.total_distance) == (
        "HKWorkoutActivityTypeRunning", "30.5", "min", None)
    assert [(s.type, s.sum, s.unit) for s in run.statistics] == [
        ("HKQuantityTypeIdentifierActiveEnergyBurned", "300", "Cal"),
        ("HKQuantityTypeIdentifierActiveEnergyBurned", "n/a", "Cal"),
    ]
    assert rows[6].statistics == [] and rows[6].duration == "x"


@pytest.fixture(scope="module")
def docs():
    return write_docs(tempfile.mkdtemp(prefix="vitalflow-docs-"))


def test_only_the_months_asked_for_are_read(spark):
    root = tempfile.mkdtemp(prefix="vitalflow-store-")
    days = spark.range(200).select(F.col("id").alias("user_id"), F.date_add(F.lit("2024-01-01").cast("date"), F.col("id").cast("int")).alias("date"))
    store.write_version(spark, root, {name: days for name in store.TABLES})
    first, last = dt.date(2024, 3, 30), dt.date(2024, 4, 2)
    near = store.read_tables(spark, root, days=(first, last))["health_records"]
    assert sorted(r.date for r in near.collect()) == [first + dt.timedelta(n) for n in range(4)]
    plan = near._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan


def test_store_publishes_all_or_nothing(spark):
    root = tempfile.mkdtemp(prefix="vitalflow-store-")
    with pytest.raises(store.MissingTablesError):
        store.read_tables(spark, root)
    a = spark.createDataFrame([(1, "2024-01-01")], "user_id bigint, d string").select("user_id", F.to_date("d").alias("date"))
    tables = {name: a for name in store.TABLES}
    v1 = store.write_version(spark, root, tables)
    assert store.read_tables(spark, root)["daily_summaries"].count() == 1
    # A load that dies before publishing leaves the previous version visible.
    b = a.union(a)
    for name in store.TABLES[:3]:
        store.write_table(b, f"{root}/v=99999999999999999999-dead/{name}", name in store.MONTH_PARTITIONED)
    assert store.current_version(spark, root) == v1
    assert store.read_tables(spark, root)["health_records"].count() == 1
    v2 = store.write_version(spark, root, {name: b for name in store.TABLES})
    assert store.current_version(spark, root) == v2
    assert store.read_tables(spark, root)["daily_summaries"].count() == 2
    partial = store.new_version()
    store.write_table(a, f"{root}/v={partial}/user_settings", False)
    store.publish(spark, root, partial)
    with pytest.raises(store.MissingTablesError, match="health_records"):
        store.read_tables(spark, root)
