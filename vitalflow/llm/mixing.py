"""Mix sources to target weights with pivotal dependent rounding.

Every source gets a target number of words. A document is taken ``target / source
size`` times, which is rarely whole: its whole part is certain and the fraction is
rounded at random, but not independently. Two documents meet, words move from one to
the other until one of the fractions is 0 or 1, and the other goes on to meet the
next. The sum of words never changes on the way, so a source ends within one document
of its target, and every document keeps its own expected number of copies.

The meetings form a reduction tree: documents are dealt by hash to groups of about
``fan`` within their source, each group is one fold of built-in expressions, and the
one open fraction it leaves meets those of ``fan`` neighbouring groups at the next
level. A source with a third of all rows is just more groups. Draws are hashes of the
two documents that meet, so a rerun gives the same mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalflow.llm.columns import column, free_name, uniform, word_count
from vitalflow.session import stage_table

FAN = 64


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, cap: float) -> DataFrame:
    """``(source, source_size, docs, target)`` from ``(source, size)``.

    Sources in code-point order, null last, take the weights in turn and share
    ``share`` times all sizes. No target exceeds ``cap`` times its source's size; what
    is cut off goes to the others by weight. With sources ordered by the level at which
    they reach their cap, that is one running sum (a row per source, not per document).
    """
    per = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int"))
    per = per.withColumn("weight", weight).withColumn("most", cap * F.col("source_size").cast("double"))
    everything = Window.partitionBy()
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    total = share * F.sum("source_size").over(everything).cast("double")
    left = total - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    per = per.withColumn("level", left / weight_left)
    full = F.col("level") * F.col("weight") >= F.col("most")
    level = F.max(F.when(~full, F.col("level"))).over(everything)
    target = F.when(full | level.isNull(), F.col("most")).otherwise(level * F.col("weight"))
    return per.select("source", "source_size", "docs", target.alias("target"))


def _meet(state: Column, unit: Column, seed: int) -> Column:
    """One meeting: the open unit of ``state`` and the next one."""
    a, b = state["open"], unit
    rise = F.least((1 - a["part"]) * a["size"], b["part"] * b["size"])
    fall = F.least(a["part"] * a["size"], (1 - b["part"]) * b["size"])
    up = uniform(F.lit(seed), a["id"], b["id"]) * (rise + fall) < fall
    # Words move to a (up) or to b; whichever fraction becomes whole is settled.
    a_whole = F.when(up, (1 - a["part"]) * a["size"] <= b["part"] * b["size"]).otherwise(
        a["part"] * a["size"] <= (1 - b["part"]) * b["size"]
    )
    moved = F.when(up, rise).otherwise(-fall)
    a_part = F.greatest(F.lit(0.0), F.least(F.lit(1.0), a["part"] + moved / a["size"]))
    b_part = F.greatest(F.lit(0.0), F.least(F.lit(1.0), b["part"] - moved / b["size"]))
    settled = F.when(a_whole, _settled(a, up.cast("int"))).otherwise(_settled(b, (~up).cast("int")))
    still = F.when(a_whole, _unit(b["id"], b["size"], b_part)).otherwise(_unit(a["id"], a["size"], a_part))
    return F.struct(still.alias("open"), F.array_append(state["done"], settled).alias("done"))


def _unit(doc_id: Column, size: Column, part: Column) -> Column:
    return F.struct(doc_id.alias("id"), size.alias("size"), part.alias("part"))


def _settled(unit: Column, extra: Column) -> Column:
    return F.struct(unit["id"].alias("id"), unit["size"].alias("size"), extra.alias("extra"))


def mix_sources(
    spark: SparkSession,
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    cap: float = 2.0,
    seed: int = 0,
    fan: int = FAN,
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``source``, ``size`` (words), ``source_size``,
    ``target`` (of its source), ``copies`` and ``taken`` (words taken, repeats counted).

    A null or blank text has size 0 and is taken 0 times; null is a source of its own.
    """
    sizes = docs.select(
        column(docs, doc_id).alias("id"), column(docs, source).alias("source"), word_count(column(docs, text)).alias("size")
    )
    sizes = stage_table(spark, sizes, "mix-sizes")
    targets = source_targets(sizes, weights, share, cap).withColumnRenamed("source", "of_source")
    rate = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    units = sizes.join(targets, sizes["source"].eqNullSafe(targets["of_source"])).drop("of_source")
    units = units.withColumn("rate", rate).withColumn("whole", F.floor("rate"))
    units = units.withColumn("part", F.col("rate") - F.col("whole"))
    keys = ["source", "source_size", "target"]
    whole = units.where("part = 0").select(*keys, "id", "size", F.lit(0).alias("extra"))
    groups = F.ceil(F.col("docs") / fan)
    level = units.where("part > 0").select(
        *keys,
        F.pmod(F.xxhash64(F.lit(seed), "id"), groups).alias("node"),
        _unit(F.col("id"), F.col("size").cast("double"), F.col("part")).alias("unit"),
    )
    nodes = -(-(targets.agg(F.max("docs")).first()[0] or 0) // fan)
    settled = [whole]
    while True:
        units_of = F.sort_array(F.collect_list("unit"))
        first = F.struct(F.get("units", F.lit(0)).alias("open"), F.expr(
            "cast(array() as array<struct<id: {0}, size: double, extra: int>>)".format(sizes.schema["id"].dataType.simpleString())
        ).alias("done"))
        folded = level.groupBy(*keys, "node").agg(units_of.alias("units")).select(
            *keys,
            "node",
            F.aggregate(F.slice("units", F.lit(2), F.size("units")), first, lambda s, u: _meet(s, u, seed)).alias("state"),
        )
        folded = stage_table(spark, folded, "mix-level")
        done = folded.select(*keys, F.explode("state.done").alias("unit"))
        settled.append(done.select(*keys, "unit.id", F.col("unit.size").cast("long").alias("size"), "unit.extra"))
        if nodes <= 1:
            break
        nodes = -(-nodes // fan)
        level = folded.select(*keys, F.floor(F.col("node") / fan).alias("node"), F.col("state.open").alias("unit"))
    last = folded.select(
        *keys,
        "state.open.id",
        F.col("state.open.size").cast("long").alias("size"),
        (uniform(F.lit(seed), F.col("state.open.id")) < F.col("state.open.part")).cast("int").alias("extra"),
    )
    out = last
    for part in settled:
        out = out.unionByName(part)
    copies = F.when(F.col("size") > 0, F.floor(F.col("target") / F.col("source_size")) + F.col("extra")).otherwise(F.lit(0))
    return out.withColumn("copies", copies.cast("int")).select(
        F.col("id").alias("doc_id"),
        "source",
        "size",
        "source_size",
        "target",
        "copies",
        (F.col("size") * F.col("copies")).alias("taken"),
    )


def take_mix(docs: DataFrame, mix: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with every row repeated as often as the mix takes it. Rows that share an
    id share the larger of their decisions."""
    copies, mixed = free_name(docs, "mix_copies"), free_name(docs, "mix_id")
    taken = mix.where("copies > 0").groupBy(F.col("doc_id").alias(mixed)).agg(F.max("copies").alias(copies))
    joined = docs.join(taken, column(docs, doc_id).eqNullSafe(taken[mixed]))
    repeated = F.explode(F.sequence(F.lit(1), F.col(copies)))
    return joined.withColumn(copies, repeated).drop(copies, mixed)
