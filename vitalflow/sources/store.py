"""Versioned Parquet table store with all-or-nothing publication.

Each load writes its tables into a new version folder ``root/v=<version>/<table>``
and, only after every table is written, a ``root/v=<version>/published`` marker.
Readers open the newest published version, so they never see a partial refresh,
and a load that fails midway leaves the previous version in place. Old versions
are left for the operator's retention policy; nothing here deletes data. A version that
changes only some tables names the versions that hold the others in its marker, so a
version must be kept as long as a later one names it.

Fact tables are partitioned by ``month`` (derived from ``date``) and sorted by
``user_id, date`` within files, so trailing-window queries prune partitions and
row groups.
"""

from __future__ import annotations

import datetime as _dt
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLES = ("user_settings", "health_records", "workouts", "sleep_records", "daily_summaries", "quarantine")
# Tables in month folders, and the column that gives the month.
MONTH_PARTITIONED = {
    "health_records": "date", "workouts": "date", "sleep_records": "date", "daily_summaries": "date",
    "sleep_nights": "sleep_date", "sample_history": "start_utc",
}
MARKER = "published"


class MissingTablesError(RuntimeError):
    pass


# Tasks that share the rows of one month; adaptive execution joins small ones.
USER_BUCKETS = 32


def new_version() -> str:
    return _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def write_table(df: DataFrame, path: str, partition_by_month: bool, day: str = "date") -> None:
    """Writes a table, in folders for the months of ``day`` if asked."""
    if partition_by_month:
        df = df.withColumn("month", F.date_format(day, "yyyy-MM"))
        (
            df.repartition("month", F.pmod(F.xxhash64("user_id"), F.lit(USER_BUCKETS)))
            .sortWithinPartitions("user_id", day)
            .write.mode("errorifexists")
            .partitionBy("month")
            .parquet(path)
        )
    else:
        df.write.mode("errorifexists").parquet(path)


def publish(spark: SparkSession, root: str, version: str, kept: dict[str, str] | None = None) -> None:
    lines = [version, *(f"{name} {home}" for name, home in (kept or {}).items())]
    marker = spark.createDataFrame(pa.table({"line": lines}))
    marker.coalesce(1).write.mode("errorifexists").text(f"{root}/v={version}/{MARKER}")


def write_version(
    spark: SparkSession, root: str, tables: dict[str, DataFrame], version: str | None = None, kept: dict[str, str] | None = None
) -> str:
    """Write every table of one load into a new version and publish it last. ``kept`` names
    unchanged tables and the versions whose files serve them (see ``table_homes``)."""
    version = version or new_version()
    for name, df in tables.items():
        path = f"{root}/v={version}/{name}"
        write_table(df, path, name in MONTH_PARTITIONED, MONTH_PARTITIONED.get(name, "date"))
        if name in MONTH_PARTITIONED:
            # A table without rows has no month: an empty file keeps its columns.
            df.limit(0).write.mode("append").parquet(f"{path}/month=__HIVE_DEFAULT_PARTITION__")
    publish(spark, root, version, kept)
    return version


def published(spark: SparkSession, root: str) -> DataFrame | None:
    """One row (``version``) per published version under ``root``; None before the
    first publication."""
    try:
        markers = spark.read.text(f"{root}/v=*/{MARKER}")
    except Exception as exc:  # the glob matches nothing before the first load
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise
    return markers.where(~F.contains("value", F.lit(" "))).select(F.col("value").alias("version")).distinct()


def table_homes(spark: SparkSession, root: str, version: str) -> dict[str, str]:
    """The version that holds each table of a published ``version``."""
    lines = spark.read.text(f"{root}/v={version}/{MARKER}").where(F.contains("value", F.lit(" "))).collect()
    return dict.fromkeys(TABLES, version) | dict(r.value.split(" ") for r in lines)


def current_version(spark: SparkSession, root: str) -> str | None:
    """The newest published version (versions sort by their timestamp prefix)."""
    versions = published(spark, root)
    if versions is None:
        return None
    return versions.agg(F.max("version")).first()[0]


def read_tables(
    spark: SparkSession,
    root: str,
    names: tuple[str, ...] = TABLES,
    version: str | None = None,
    days: tuple[_dt.date, _dt.date] | None = None,
) -> dict[str, DataFrame]:
    """Open the tables of the newest published version (or ``version``). With ``days``, tables in month
    folders have only the rows of those days, the first and last included, and other months are not read.

    Raises ``MissingTablesError`` naming every requested table that is absent.
    """
    version = version or current_version(spark, root)
    if version is None:
        raise MissingTablesError(f"no published tables under {root}; missing: {', '.join(names)}")
    out, missing = {}, []
    try:
        homes = table_homes(spark, root, version)
    except Exception as exc:  # a version that has not been published holds all its tables
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        homes = {}
    for name in names:
        path = f"{root}/v={homes.get(name, version)}/{name}"
        try:
            df = spark.read.parquet(path)
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
                missing.append(name)
                continue
            raise
        if name in MONTH_PARTITIONED:
            if days:
                first, last = days
                df = df.where(F.col("month").between(f"{first:%Y-%m}", f"{last:%Y-%m}"))
                df = df.where(F.col(MONTH_PARTITIONED[name]).cast("date").between(F.lit(first), F.lit(last)))
            df = df.drop("month")
        out[name] = df
    if missing:
        raise MissingTablesError(f"tables missing from {root} version {version}: {', '.join(missing)}")
    return out
