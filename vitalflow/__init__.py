"""vitalflow: many-user wearable health-export analytics on Apache Spark.

Raw export elements (records, workouts), per-user zone settings, coaching
documents and logged chat traffic go in as DataFrames; normalised fact tables,
daily rollups, trailing-window reports, export profiles and text extractions
come out as DataFrames. Every job runs for all users in one Spark plan.
"""

__all__ = ["DEFAULT_AS_OF", "DAY_BASES"]

from vitalflow.constants import DAY_BASES, DEFAULT_AS_OF
