"""Fixity audit of archive replicas with Merkle trees.

Records are hashed, the records of each range of offsets are hashed in order to a leaf,
and every ``fan`` neighbouring nodes to one above, up to a file's root. Two replicas with
equal roots are equal. Where roots differ, only the children of differing nodes are
compared, level by level, down to the damaged records. The archives' bytes are read once
each and never travel: all later steps handle digests.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalflow.session import stage_table

RANGE = 1 << 20  # bytes of a leaf
FAN = 16


def _digest(parts: Column) -> Column:
    return F.unhex(F.sha2(F.array_join(F.transform(F.array_sort(parts), lambda p: F.to_json(p)), "\n").cast("binary"), 256))


def record_digests(spark: SparkSession, records: DataFrame) -> DataFrame:
    """``(file, offset, record_id, length, digest)`` of ``(file, offset, record_id, payload)``. A null payload
    is a record of its own kind, not an empty one."""
    digest = F.sha2(F.col("payload"), 256)
    return stage_table(
        spark, records.select("file", "offset", "record_id", F.octet_length("payload").alias("length"), digest.alias("digest")), "records"
    )


def _levels(spark: SparkSession, digests: DataFrame, height: int, leaf: int, fan: int) -> list[DataFrame]:
    """Tables ``(file, node, digest)``, the leaves first and the roots last."""
    row = F.struct("offset", "length", "record_id", "digest")
    node = F.floor(F.coalesce("offset", F.lit(0)) / leaf)
    levels = [digests.groupBy("file", node.alias("node")).agg(_digest(F.collect_list(row)).alias("digest"))]
    levels[0] = stage_table(spark, levels[0], "leaves")
    for _ in range(height):
        row = F.struct("node", F.hex("digest").alias("digest"))
        above = levels[-1].groupBy("file", F.floor(F.col("node") / fan).alias("above")).agg(_digest(F.collect_list(row)).alias("digest"))
        levels.append(stage_table(spark, above.withColumnRenamed("above", "node"), "nodes"))
    return levels


def _paired(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of both sides side by side: ``keys``, ``left`` and ``right``, null where one is missing."""
    sides = [d.select(*keys, F.struct(*[c for c in d.columns if c not in keys]).alias(n)) for d, n in ((left, "left"), (right, "right"))]
    both = sides[0].withColumn("right", F.lit(None).cast(sides[1].schema["right"].dataType)).unionByName(
        sides[1].withColumn("left", F.lit(None).cast(sides[0].schema["left"].dataType))
    )
    # Null keys group together; a join would never match them.
    return both.groupBy(*keys).agg(F.max("left").alias("left"), F.max("right").alias("right"))


def audit_replicas(
    spark: SparkSession, original: DataFrame, replica: DataFrame, leaf: int = RANGE, fan: int = FAN
) -> DataFrame:
    """Damaged records of ``replica``, both tables being ``(file, offset, record_id, payload)``: ``file``,
    ``offset``, ``record_id`` and ``damage``, which is ``altered``, ``missing`` or ``extra``. Equal replicas
    give no rows. Records may share a file and an offset, and even an id: each one that differs, or is
    there more often on one side, has a row. One whose id changed is missing under the old id and
    extra under the new one.
    """
    sides = [record_digests(spark, original), record_digests(spark, replica)]
    last = max(d.agg(F.max("offset")).first()[0] or 0 for d in sides)
    leaves = last // leaf + 1
    height = math.ceil(math.log(leaves, fan) - 1e-9) if leaves > 1 else 0
    trees = [_levels(spark, d, height, leaf, fan) for d in sides]
    suspects = None
    for level in reversed(range(height + 1)):
        nodes = [t[level] for t in trees]
        if suspects is not None:
            nodes = [_under(n, suspects, F.floor(F.col("node") / fan)) for n in nodes]
        pairs = _paired(*nodes, ["file", "node"])
        suspects = stage_table(spark, pairs.where(~F.col("left").eqNullSafe(F.col("right"))).select("file", "node"), "suspects")
    records = [_under(d, suspects, F.floor(F.coalesce("offset", F.lit(0)) / leaf)) for d in sides]
    both = records[0].withColumn("more", F.lit(1)).unionByName(records[1].withColumn("more", F.lit(-1)))
    uneven = both.groupBy("file", "offset", "record_id", "length", "digest").agg(F.sum("more").alias("more"))
    lost, new = F.sum(F.greatest("more", F.lit(0))), F.sum(F.greatest(-F.col("more"), F.lit(0)))
    places = uneven.where("more <> 0").groupBy("file", "offset", "record_id").agg(lost.alias("lost"), new.alias("new"))
    counts = {"altered": F.least("lost", "new"), "missing": F.col("lost") - F.col("new"), "extra": F.col("new") - F.col("lost")}
    damage = F.concat(*[F.array_repeat(F.lit(name), F.greatest(n, F.lit(0)).cast("int")) for name, n in counts.items()])
    return places.select("file", "offset", "record_id", F.explode(damage).alias("damage"))


def _under(rows: DataFrame, suspects: DataFrame, above: Column) -> DataFrame:
    """The rows below a suspect node."""
    near = suspects.select(F.col("file").alias("of_file"), F.col("node").alias("of_node"))
    return rows.join(near, F.col("file").eqNullSafe(F.col("of_file")) & (above == F.col("of_node")), "left_semi")
