"""Writers for job results."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_json_lines(df: DataFrame, path: str, column: str, partition_by: list[str] | None = None) -> str:
    """Write the JSON text in ``column`` as files of one object per line.

    ``partition_by`` columns (for example ``report``) become folders, so readers can
    pick one report type without scanning the others.
    """
    cols = [column] + list(partition_by or [])
    writer = df.select(*cols).write.mode("errorifexists").option("compression", "gzip")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(path)
    return path
