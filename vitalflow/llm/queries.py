"""The corpus operators over a folder of landed tables, as functions of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalflow.llm import exact_dedup, language, lexical, licences, mixing, near_dedup, packing, passages, token_files, topk, wordpieces
from vitalflow.session import new_work_dir, stage_table
from vitalflow.sources.tables import read_table


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the copy that stays of all texts equal but for white space."""
    return exact_dedup.exact_duplicates(spark, read_table(spark, folder, "documents"))


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    docs = read_table(spark, folder, "documents")
    return licences.licence_scan(docs, licences.word_rarity(docs)).drop("places")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix takes that brings each source to its target."""
    return mixing.mix_sources(spark, read_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of at most 4096 tokens, sources in even proportions."""
    docs = read_table(spark, folder, "documents")
    return packing.pack_documents(spark, docs, word_vocabulary(), with_ids=False)


def word_vocabulary() -> str:
    """The word-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of them; the others are held out."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language.fit_languages(docs.where(~held_out))
    found = language.identify_languages(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best other vectors for every vector whose id is divisible by 20."""
    return topk.top_k(spark, read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 percent of their three-word shingles."""
    return near_dedup.near_duplicates(spark, read_table(spark, folder, "documents"), words=3, percent=85)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that repeat an earlier passage of 20 words or more."""
    return passages.remove_repeated_passages(spark, read_table(spark, folder, "documents"), with_text=False)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Greedy word-piece counts of every document."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return wordpieces.token_counts(read_table(spark, folder, "documents"), model)


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the token ids of all documents to compressed files, and says what can be read from them."""
    path = new_work_dir(spark, "token-files")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_token_files(read_table(spark, folder, "documents"), path, vocabulary)
    read = stage_table(spark, token_files.read_token_files(spark, path, with_ids=False), "stored-documents")
    return token_files.document_starts(read).select("doc_id", "start", "n_tokens", "ids_crc32")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, by rare terms."""
    return lexical.ranked_search(spark, read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
