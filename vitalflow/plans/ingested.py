"""The stored tables of one load, built lazily from the landed export tables."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from vitalflow.operators import normalize, rollups
from vitalflow.sources.tables import ExportTables


@dataclass
class Ingested:
    """Lazily derived tables of one load. Nothing runs until a result is used."""

    raw: ExportTables
    day_basis: str = "local"
    _cache: dict = field(default_factory=dict, repr=False)
    keep_forms: bool = False  # facts also say which times were written without an offset

    @classmethod
    def load(cls, spark: SparkSession, folder: str, day_basis: str = "local") -> "Ingested":
        return cls(ExportTables.load(spark, folder), day_basis)

    @classmethod
    def from_store(cls, spark: SparkSession, root: str, version: str | None = None, days=None) -> "Ingested":
        """The tables of a published load, for reports and answers served from the
        store; with ``days`` (first, last) only the months they need are read (raw export rows are not kept there, so load counts are unavailable)."""
        from vitalflow.sources import store

        version = version or store.current_version(spark, root)
        t = store.read_tables(spark, root, version=version, days=days)
        if days:  # the latest workouts may be older than any window
            t |= store.read_tables(spark, root, ("workouts",), version)
        settings = t["user_settings"]
        raw = ExportTables(records=t["health_records"], workouts=t["workouts"], zones=settings)
        out = cls(raw, "stored")
        out.__dict__.update(
            settings=settings, metrics=t["health_records"], workouts=t["workouts"], sleep=t["sleep_records"],
            daily=t["daily_summaries"], quarantine=t["quarantine"],
        )
        return out

    def pinned(self, names=("daily", "sleep", "workouts")) -> "Ingested":
        """A copy whose named tables are written once to the shared checkpoint
        folder and read back, for jobs that read them many times (several report
        branches, or once per stream micro-batch)."""
        from vitalflow.session import stage_table

        spark = self.raw.records.sparkSession
        out = Ingested(self.raw, self.day_basis)
        for name in names:
            out.__dict__[name] = stage_table(spark, getattr(self, name), f"pinned-{name}")
        return out

    @cached_property
    def settings(self) -> DataFrame:
        return normalize.resolve_timezones(self.raw.zones, self.raw.records, self.raw.workouts)

    @cached_property
    def metrics(self) -> DataFrame:
        return normalize.health_records(self.raw.records, self.raw.zones, self.day_basis, self.keep_forms)

    @cached_property
    def workouts(self) -> DataFrame:
        return normalize.normalize_workouts(self.raw.workouts, self.raw.zones, self.day_basis, self.keep_forms)

    @cached_property
    def sleep(self) -> DataFrame:
        return normalize.sleep_records(self.raw.records, self.raw.zones, self.day_basis, self.keep_forms)

    @cached_property
    def quarantine(self) -> DataFrame:
        return normalize.quarantine_records(self.raw.records, self.raw.workouts)

    @cached_property
    def daily(self) -> DataFrame:
        return rollups.daily_summaries(self.metrics)

    @cached_property
    def counts(self) -> DataFrame:
        return rollups.ingest_counts(
            self.raw.records, self.raw.workouts, self.metrics, self.sleep, self.workouts, self.quarantine
        )
