"""The trie of conversations that begin with the same turns.

A node is a distinct sequence of first turns. What its subtree holds is summed in bands of
``band`` depths: within a band every node explodes to its ancestors there. The sums of whole
bands stand at their top nodes, which form a trie of their own, ``band`` times shallower, that is
completed in the same way; then each top's total goes to the ancestors in the band above. So a
node has at most ``band`` receivers, and the number of rounds is the logarithm of the depth.

Nodes are told apart by 128 bits that the turns before and at them determine. Texts are not
shuffled: a turn travels as its digest and length. Counts are pre-aggregated before they move,
so first turns that very many conversations share are no hot spot.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalflow.llm.columns import column
from vitalflow.session import stage_table

BAND = 4
ROOT = "named_struct('a', 0L, 'b', 0L)"
_CHUNK_BITS = 12  # conversations whose ids agree but for their last bits are listed together


def _hashes(*parts: Column) -> Column:
    return F.struct(F.xxhash64(F.lit(1), *parts).alias("a"), F.xxhash64(F.lit(2), *parts).alias("b"))


def _before(band: int, order: str) -> Column:
    """Keys of up to ``band`` nodes above, the root included, in order of depth."""
    above = F.collect_list("key").over(Window.partitionBy("conv").orderBy(order).rowsBetween(-band, -1))
    return F.when(F.size(above) < band, F.concat(F.array(F.expr(ROOT)), above)).otherwise(above)


def conversation_paths(turns: DataFrame, conv_id: str, turn: str, role: str, text: str, band: int) -> DataFrame:
    """The node that every turn leads to: ``conv``, ``depth``, ``key``, ``above``, ``chars``, ``last``."""
    said, by = (F.coalesce(column(turns, c).cast("string"), F.lit("")) for c in (text, role))
    digest = F.sha2(F.concat(F.octet_length(by).cast("string"), F.lit(":"), by, said), 256)
    rows = turns.select(
        column(turns, conv_id).alias("conv"), column(turns, turn).alias("turn"), _hashes(digest).alias("said"),
        F.length(said).cast("long").alias("chars"),
    )
    order = Window.partitionBy("conv").orderBy(F.col("turn").asc_nulls_first(), "said", "chars")
    rows = rows.withColumn("depth", F.row_number().over(order).cast("long"))
    by_depth = Window.partitionBy("conv").orderBy("depth")
    own = rows.withColumn("own", _hashes("said", "depth"))
    so_far = by_depth.rowsBetween(Window.unboundedPreceding, 0)
    key = F.struct(F.bit_xor("own.a").over(so_far).alias("a"), F.bit_xor("own.b").over(so_far).alias("b"))
    paths = own.select("conv", "depth", "chars", key.alias("key"), F.lead("depth").over(by_depth).isNull().alias("last"))
    return paths.withColumn("above", _before(band, "depth"))


def _own_band(depth: Column, band: int) -> Column:
    """How many of the nodes above receive from a node: those in its band, or the whole band above a top."""
    return F.when(depth == 0, 0).when(depth % band == 0, band).otherwise(depth % band).cast("int")


def subtree_sums(spark: SparkSession, paths: DataFrame, nodes: DataFrame, deepest: int, band: int, sums: list[str]) -> DataFrame:
    """``nodes`` (``key``, ``depth``, ``above`` and the columns ``sums``) with the totals of their subtrees
    in place of their own values, sent to ``key``, once for every node below: add them up by key."""
    banded = deepest >= band
    top = F.when(F.col("depth") % band == 0, F.col("key")).otherwise(F.element_at("above", -_own_band(F.col("depth"), band)))
    if banded:
        whole = nodes.groupBy(top.alias("key")).agg(*[F.sum(s).alias(s) for s in sums])
        tops = paths.where(F.col("depth") % band == 0).select("conv", (F.col("depth") / band).cast("long").alias("depth"), "key")
        tops = stage_table(spark, tops.withColumn("above", _before(band, "depth")), "band-tops")
        places = tops.groupBy("key").agg(F.any_value("depth").alias("depth"), F.any_value("above").alias("above"))
        root = spark.range(1).select(F.expr(ROOT).alias("key"), F.lit(0).cast("long").alias("depth"), F.array(F.expr(ROOT)).alias("above"))
        upper = stage_table(spark, places.unionByName(root).join(whole, "key"), "bands")
        sent = subtree_sums(spark, tops, upper, deepest // band, band, sums)
        done = sent.groupBy("key").agg(*[F.sum(s).alias(s) for s in sums])
        at_top = nodes.where(F.col("depth") % band == 0).drop(*sums).join(done, "key")
        nodes = nodes.where(F.col("depth") % band != 0).unionByName(at_top)
    others = [c for c in nodes.columns if c not in ("key", "depth", "above", *sums)]
    count = _own_band(F.col("depth"), band)
    receivers = F.when(count == 0, F.array("key")).otherwise(F.concat(F.slice("above", -F.greatest(count, F.lit(1)), count), F.array("key")))
    sent = nodes.select(F.posexplode(receivers).alias("place", "to"), "*")
    counted = F.lit(banded) & (F.col("place") == 0) & (F.col("depth") > 0)  # a completed top holds all below it
    return sent.select("depth", "above", *others, F.col("key").alias("from"), F.col("to").alias("key"), *[F.when(counted, 0).otherwise(F.col(s)).alias(s) for s in sums])


def _digest_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of every key's lists, which come in order, as if joined by commas."""
    key, state = None, None
    for batch in batches:
        done = []
        for a, b, ids in zip(*(batch[c].to_pylist() for c in ("a", "b", "ids")), strict=True):
            if key == (a, b):
                state.update(b"," + ids.encode())
                continue
            if key is not None:
                done.append((*key, state.hexdigest()))
            key, state = (a, b), hashlib.sha256(ids.encode())
        yield _digests(done)
    if key is not None:
        yield _digests([(*key, state.hexdigest())])


def _digests(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    a, b, sha = zip(*rows, strict=True) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(sha, pa.string())], names=["a", "b", "ends_sha256"])


def ends_digests(ends: DataFrame) -> DataFrame:
    """``key`` and ``ends_sha256`` of (``key``, ``conv``). Lists are made in pieces of bounded length, and
    a key's pieces pass through the hash one after the other."""
    listed = F.array_join(F.transform(F.sort_array(F.collect_list("conv")), lambda c: c.cast("string")), ",")
    pieces = ends.groupBy("key", F.shiftright("conv", _CHUNK_BITS).alias("piece")).agg(listed.alias("ids"))
    pieces = pieces.select("key.a", "key.b", "piece", "ids").repartition("a", "b").sortWithinPartitions("a", "b", "piece")
    hashed = pieces.drop("piece").mapInArrow(_digest_lists, "a long, b long, ends_sha256 string")
    return hashed.select(F.struct("a", "b").alias("key"), "ends_sha256")


def prefix_trie(
    spark: SparkSession,
    turns: DataFrame,
    members: DataFrame | None = None,
    conv_id: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    band: int = BAND,
) -> DataFrame:
    """One row per node, the root (``depth`` 0) included: ``conv_id`` (smallest conversation that begins
    so), ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (nodes without children in
    the subtree), ``saved_tokens`` (characters in the subtree's turns that a shared prefix cache need not
    read again) and ``ends_sha256`` (of the ascending, comma-joined ids of conversations that end there).

    ``members`` lists the ids of all conversations, if some have no turns; they end at the root. Turns are
    taken in order of ``turn``, null first; turns that tie have a fixed order. A null role or text counts as
    empty, and rows without a conversation id take no part. No conversations give no nodes.
    """
    paths = conversation_paths(turns.where(column(turns, conv_id).isNotNull()), conv_id, turn, role, text, band)
    paths = stage_table(spark, paths, "conversation-paths")
    everyone = paths.where("depth = 1").select("conv")
    idle = None
    if members is not None:
        known = members.select(column(members, conv_id).alias("conv")).where("conv is not null").distinct()
        idle = known.join(everyone, "conv", "left_anti")
        everyone = everyone.unionByName(idle)
    root = everyone.agg(F.min("conv").alias("conv"), F.count("*").alias("n_convs")).where("n_convs > 0")
    shared = paths.groupBy("key").agg(
        F.min("conv").alias("conv"), F.count("*").alias("n_convs"), F.count_if("last").alias("n_ends"),
        *[F.any_value(c).alias(c) for c in ("depth", "chars", "above")],
    )
    root = root.select(
        F.expr(ROOT).alias("key"), "conv", "n_convs", F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("chars"),
        F.array(F.expr(ROOT)).alias("above"),
    )
    leaf = (F.col("n_ends") == F.col("n_convs")).cast("long")
    nodes = shared.select("*", leaf.alias("leaves")).drop("n_ends").unionByName(root.withColumn("leaves", F.lit(0).cast("long")))
    nodes = stage_table(spark, nodes.withColumn("saved", (F.col("n_convs") - 1) * F.col("chars")), "trie-nodes")
    deepest = nodes.agg(F.max("depth")).first()[0] or 0

    sent = subtree_sums(spark, paths, nodes, deepest, band, ["leaves", "saved"])
    itself = F.col("from") == F.col("key")
    child = (F.element_at("above", -1) == F.col("key")) & ~itself
    about = ["conv", "depth", "n_convs"]
    parts = [
        sent.select(
            "key", "leaves", "saved", child.cast("long").alias("children"), F.lit(None).cast("string").alias("ends_sha256"),
            *[F.when(itself, F.col(c)).alias(c) for c in about], F.when(itself & (F.col("depth") > 0), F.element_at("above", -1)).alias("parent"),
        )
    ]
    ends = paths.where("last").select("key", "conv")
    ends = ends if idle is None else ends.unionByName(idle.select(F.expr(ROOT).alias("key"), "conv"))
    parts.append(ends_digests(ends))
    rows = reduce(lambda x, y: x.unionByName(y, allowMissingColumns=True), parts)
    whole = rows.groupBy("key").agg(
        *[F.sum(c).alias(c) for c in ("leaves", "saved", "children")], *[F.max(c).alias(c) for c in (*about, "parent", "ends_sha256")]
    )
    # A root without children is a leaf, and has no node below that says so.
    parents = nodes.select(F.col("key").alias("parent"), F.col("conv").alias("parent_conv_id"))
    return whole.join(parents, "parent", "left").select(
        F.col("conv").alias("conv_id"), "depth", "parent_conv_id", "n_convs", F.col("children").alias("n_children"),
        F.greatest("leaves", F.lit(1)).alias("n_leaves"), F.col("saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"),
    )
