"""Spark session settings for the health jobs and the shared scratch location."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: a fixed session zone (all times are TIMESTAMP_NTZ,
# but display and JSON stay stable), adaptive execution for partition coalescing
# and skewed joins, and no web UI.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}

# Only applies when this process starts the JVM (local runs); a cluster sets its own.
LOCAL_CONF = {
    "spark.driver.memory": "8g",
}


def build_session(master: str | None = None, app_name: str = "vitalflow", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the job settings applied."""
    builder = SparkSession.builder.appName(app_name)
    settings = dict(JOB_CONF)
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            settings.update(LOCAL_CONF)
    for key, value in {**settings, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint directory). Only
    a local session may go without: a fresh local folder is then created and
    registered. On a cluster that folder would be a different one on every machine,
    so a missing setting is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise ValueError(
                f"spark.checkpoint.dir is not set and the master is {master}: staged tables need a folder "
                "that every executor shares"
            )
        root = tempfile.mkdtemp(prefix="vitalflow-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the shared checkpoint folder. A scheme such as
    ``file:`` or ``hdfs:`` is kept, so the path never falls to the default file system."""
    return f"{shared_dir(spark).rstrip('/')}/vitalflow-{label}-{uuid.uuid4().hex[:12]}"


def stage_table(spark: SparkSession, df, label: str):
    """Write ``df`` once as Parquet to a new folder under the shared checkpoint
    folder and return it read back: the lineage is cut and later readers scan the
    columnar copy. Unlike an RDD checkpoint, the plan runs only once."""
    path = new_work_dir(spark, label)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


TASK_ROWS = 250_000


def tasks_for(*tables) -> int:
    """How many tasks should share the rows of ``tables``, so that each has about as many however large they are."""
    rows = sum(t.count() for t in tables)
    return max(tables[0].sparkSession.sparkContext.defaultParallelism, -(-rows // TASK_ROWS))


BATCH_RECORDS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def limit_batches(spark: SparkSession, rows: int = 2000) -> None:
    """Sends at most ``rows`` at once to Python. Spark's own number suits short rows: with whole texts, each
    task and its worker would hold several copies of tens of megabytes. A smaller number stays."""
    given = int(spark.conf.get(BATCH_RECORDS))
    if not 0 < given <= rows:
        spark.conf.set(BATCH_RECORDS, str(rows))
