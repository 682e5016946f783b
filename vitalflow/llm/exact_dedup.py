"""Exact duplicates: texts that are equal once ASCII white space is deleted.

Two passes over digests. The first fills a filter of possibly repeated digests
(:mod:`vitalflow.llm.repeated`); in the second, a row whose bit is clear is unique and
goes straight through, and only the others are shuffled and grouped.

Of equal texts, the one with the most characters stays, then the smallest id. A null
text counts as empty, so null, empty and blank texts are copies of each other. Rows
that share id and text share one decision; dropping copies leaves one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalflow.llm.columns import column, free_name, without_spaces
from vitalflow.llm.repeated import MAX_CELLS, cells_for, flag_repeated, repeated_bits
from vitalflow.session import stage_table


def text_digests(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, chars, digest)``: characters of the original text, and the SHA-256 of
    the text without white space."""
    body = column(docs, text)
    return docs.select(
        column(docs, doc_id).alias("doc_id"),
        F.coalesce(F.length(body), F.lit(0)).alias("chars"),
        F.unhex(F.sha2(without_spaces(body).cast("binary"), 256)).alias("digest"),
    )


def _copies(digests: DataFrame, limit: int) -> tuple[DataFrame, DataFrame, int]:
    """The digests with ``again`` (may repeat), the filter's bits and its cells."""
    cells = cells_for(digests.count(), limit)
    bits = repeated_bits(digests.select(F.xxhash64("digest")), cells)
    return flag_repeated(digests, F.xxhash64("digest"), bits, cells, "again"), bits, cells


def _groups(again: DataFrame) -> DataFrame:
    best = F.min(F.struct((-F.col("chars")).alias("order"), F.col("doc_id").alias("keep_id")))
    return again.groupBy("digest").agg(best.alias("best"), F.count("*").alias("group_size"))


def exact_duplicates(
    spark: SparkSession, docs: DataFrame, doc_id: str = "doc_id", text: str = "text", max_cells: int = MAX_CELLS
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``keep_id`` (the row of its group that
    stays), ``group_size``, ``kept`` and ``text_sha256``."""
    digests = stage_table(spark, text_digests(docs, doc_id, text), "digests")
    flagged, _, _ = _copies(digests, max_cells)
    single = flagged.where(~F.col("again")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "digest"
    )
    again = flagged.where("again")
    # A written table has a shuffle of its own, so that adaptive execution can split the
    # rows of a digest with very many copies.
    groups = stage_table(spark, _groups(again), "digest-groups")
    grouped = again.join(groups, "digest").select(
        "doc_id", F.col("best.keep_id").alias("keep_id"), "group_size", "digest"
    )
    return single.unionByName(grouped).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, doc_id: str = "doc_id", text: str = "text", max_cells: int = MAX_CELLS
) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns. Texts that occur once are
    not shuffled."""
    digests = stage_table(spark, text_digests(docs, doc_id, text), "digests")
    flagged, bits, cells = _copies(digests, max_cells)
    stay = _groups(flagged.where("again")).select(F.col("digest").alias("stay_digest"), "best.keep_id")
    name = free_name(docs, "text_digest")
    again = free_name(docs, "text_again")
    body = F.unhex(F.sha2(without_spaces(column(docs, text)).cast("binary"), 256))
    marked = flag_repeated(docs.withColumn(name, body), F.xxhash64(F.col(name)), bits, cells, again)
    shuffled = marked.where(F.col(again))
    kept = shuffled.join(
        stay,
        (shuffled[name] == stay["stay_digest"]) & column(shuffled, doc_id).eqNullSafe(stay["keep_id"]),
        "left_semi",
    ).dropDuplicates([name, doc_id])
    return marked.where(~F.col(again)).unionByName(kept).drop(name, again)
