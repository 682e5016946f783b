"""Answer metric requests continuously as they arrive, each request once.

Requests are read with Structured Streaming and de-duplicated by request_id in
streaming state (kept in the checkpoint, so a retried copy arriving after a
restart is still dropped). Each micro-batch is answered against report tables that
are checkpointed once before the stream starts, and written to its own output
folder named by batch id with overwrite, so a replayed batch rewrites the same
answers instead of adding copies.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from vitalflow.constants import DEFAULT_AS_OF
from vitalflow.plans.ingested import Ingested
from vitalflow.plans.requests import answer_requests
from vitalflow.streaming.checkpoint import checkpoint_id


def start_request_stream(
    spark: SparkSession,
    source: DataFrame,
    ing: Ingested,
    out_dir: str,
    checkpoint: str,
    as_of: _dt.datetime | str = DEFAULT_AS_OF,
    available_now: bool = True,
) -> StreamingQuery:
    pinned = ing.pinned()
    deduped = source.dropDuplicates(["request_id"])

    def answer_batch(batch: DataFrame, batch_id: int) -> None:
        answers = answer_requests(batch, pinned, as_of)
        answers.write.mode("overwrite").parquet(f"{out_dir}/batch={checkpoint_id(spark, checkpoint)}-{batch_id}")

    writer = deduped.writeStream.foreachBatch(answer_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def run_request_stream(
    spark: SparkSession,
    source_dir: str,
    ing: Ingested,
    out_dir: str,
    checkpoint: str,
    as_of: _dt.datetime | str = DEFAULT_AS_OF,
    max_files_per_trigger: int = 1,
) -> DataFrame:
    """Answer every request file now in ``source_dir`` and return all answers."""
    schema = spark.read.parquet(source_dir).schema
    source = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir)
    start_request_stream(spark, source, ing, out_dir, checkpoint, as_of).awaitTermination()
    return spark.read.parquet(out_dir).drop("batch").dropDuplicates(["request_id"])
