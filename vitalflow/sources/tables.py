"""Landed raw tables, read from a folder of Parquet files named ``{table}.parquet``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One landed table. Parquet carries its own schema, so nothing is inferred."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class ExportTables:
    """The three inputs every ingest job needs."""

    records: DataFrame
    workouts: DataFrame
    zones: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ExportTables":
        return cls(
            records=read_table(spark, folder, "export_records"),
            workouts=read_table(spark, folder, "export_workouts"),
            zones=read_table(spark, folder, "zone_settings"),
        )
