"""From raw documents to training sequences, in five stages that follow each other.

Every stage takes ``(spark, docs, folder)`` and works on all documents that the stage
before kept. Its result is written as Parquet and read again as the next one's ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitalflow.llm.exact_dedup import drop_exact_duplicates
from vitalflow.llm.language import drop_unidentified, fit_languages
from vitalflow.llm.mixing import mix_sources, take_mix
from vitalflow.llm.near_dedup import drop_near_duplicates
from vitalflow.llm.packing import pack_documents
from vitalflow.llm.queries import word_vocabulary
from vitalflow.session import limit_batches, stage_table
from vitalflow.sources.tables import read_table


def language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops texts in no language at all: null, or without a letter."""
    limit_batches(spark)
    return drop_unidentified(docs, fit_languages(docs))


def exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves one of all texts that are equal but for white space."""
    return drop_exact_duplicates(spark, docs)


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves one of each group that shares 80 percent of its five-word shingles."""
    limit_batches(spark)
    return drop_near_duplicates(spark, docs)


def mixture(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats and drops documents until every source has its target number of words."""
    return take_mix(docs, mix_sources(spark, docs))


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs the mix into sequences of 4096 tokens that keep its proportions."""
    limit_batches(spark)
    return pack_documents(spark, docs, word_vocabulary(), with_ids=False)


STAGES = [
    ("language identification", language),
    ("exact duplicates", exact_copies),
    ("near duplicates", near_copies),
    ("source mix", mixture),
    ("packing", sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed sequences of the ``documents`` table in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stage_table(spark, stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
