"""Connected components of links between rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalflow.session import stage_table


def connected(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``(id, component)`` of every id in the two columns of ``links``; the component is its
    smallest id.

    Each round, every id moves to the neighbour (or itself) that a hash of the round puts
    first, and links between ids that moved together vanish. The hash makes long chains
    shrink by a constant factor, so rounds grow with the logarithm of the chain. Only the
    ids that are still linked take part in a round.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    edges = links.select(F.explode(F.array(F.struct(a.alias("a"), b.alias("b")), F.struct(b.alias("a"), a.alias("b")))).alias("e"))
    edges = stage_table(spark, edges.select("e.a", "e.b").where("a <> b").distinct(), "edges")
    moves: list[DataFrame] = []
    while not edges.isEmpty():
        turn = F.lit(len(moves))
        ranked = lambda c: F.struct(F.xxhash64(turn, c).alias("order"), F.col(c).alias("to"))
        first = edges.groupBy("a").agg(F.min(ranked("b")).alias("near")).select("a", F.least("near", ranked("a"))["to"].alias("to"))
        first = stage_table(spark, first, "moves")
        moves.append(first)
        left = first.select(F.col("a").alias("x"), F.col("to").alias("a2"))
        right = first.select(F.col("a").alias("y"), F.col("to").alias("b2"))
        moved = edges.join(left, F.col("a") == F.col("x")).join(right, F.col("b") == F.col("y")).where("a2 <> b2")
        edges = stage_table(spark, moved.select(F.col("a2").alias("a"), F.col("b2").alias("b")).distinct(), "edges")
    if not moves:
        return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    roots = moves[0].select(F.col("a").alias("id"), F.col("to").alias("root"))
    for move in moves[1:]:
        move = move.select(F.col("a").alias("x"), F.col("to").alias("next"))
        roots = roots.join(move, F.col("root") == F.col("x"), "left").select("id", F.coalesce("next", "root").alias("root"))
    roots = stage_table(spark, roots, "roots")
    least = roots.groupBy("root").agg(F.min("id").alias("component")).withColumnRenamed("root", "of")
    return stage_table(spark, roots.join(least, F.col("root") == F.col("of")).select("id", "component"), "components")
