"""Keep the daily rollup current while export records arrive as a stream.

Records are read with Structured Streaming, normalised with the same expressions as
the batch ingest (a stream-static join to the zone table), and each micro-batch's
partial aggregates are merged into the incremental daily store keyed by the
micro-batch id. There is no watermark: a record for any old day updates that day.
The streaming checkpoint records source progress; the store records applied batch
ids, so a micro-batch replayed after a restart is skipped rather than counted
twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from vitalflow.operators.normalize import health_records
from vitalflow.plans.upsert import DailyStore, partial_aggregates
from vitalflow.streaming.checkpoint import checkpoint_id


def start_daily_stream(
    spark: SparkSession,
    source: DataFrame,
    zones: DataFrame,
    store_root: str,
    checkpoint: str,
    day_basis: str = "local",
    available_now: bool = True,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start the stream over ``source`` (a streaming DataFrame of export records)."""
    daily_store = DailyStore(spark, store_root)
    metrics = health_records(source, zones, day_basis)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        daily_store.merge(partial_aggregates(batch), [f"{checkpoint_id(spark, checkpoint)}-{batch_id}"])

    writer = metrics.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def run_daily_stream(
    spark: SparkSession,
    source_dir: str,
    zones: DataFrame,
    store_root: str,
    checkpoint: str,
    day_basis: str = "local",
    max_files_per_trigger: int = 1,
) -> DataFrame:
    """Process every file now in ``source_dir`` (Parquet export records) and return
    the daily table. Re-running with the same checkpoint resumes where it stopped."""
    schema = spark.read.parquet(source_dir).schema
    source = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir)
    query = start_daily_stream(spark, source, zones, store_root, checkpoint, day_basis)
    query.awaitTermination()
    return DailyStore(spark, store_root).daily()
