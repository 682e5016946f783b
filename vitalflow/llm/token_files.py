"""Token ids of a corpus in compressed binary files, in the order of the documents' ids.

A file holds the documents of one range of ids. It is a row of records, each for a block of up to
4096 ids that is coded on its own (see ``idcoder``), and each followed by one line feed:

    4 bytes   IDS1
    7 x u32   file number, ids, CRC-32 of the ids, size of the vocabulary, coded words, documents, zero
    documents x (u32 place of its first id in the block, u32 1 if it has an id, i64 that id)
    words x u32

Numbers are little-endian; a CRC-32 is that of the ids as unsigned 32-bit numbers. A document ends
where the next one or the file does. Every document has at least its end id. Spark writes the files
by its text format, which passes bytes on as they are, so a lost task leaves no half file behind.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalflow.llm import idcoder
from vitalflow.llm.bytetokens import byte_word_ids
from vitalflow.llm.columns import column
from vitalflow.llm.textbytes import chunks

MAGIC = b"IDS1"
HEAD = struct.Struct("<4s7I")
DOCUMENT = np.dtype([("place", "<u4"), ("has_id", "<u4"), ("doc_id", "<i8")])
FILE_BYTES = 64 << 20  # text in a file, about


def records(file: int, ids: np.ndarray, vocabulary: int, docs: np.ndarray) -> Iterator[bytes]:
    """The records of consecutive ids. ``docs`` has the documents that begin there, placed from their start."""
    for i, words in enumerate(idcoder.encode(ids, vocabulary)):
        own = ids[i * idcoder.BLOCK : (i + 1) * idcoder.BLOCK].astype("<u4")
        first, last = np.searchsorted(docs["place"], [i * idcoder.BLOCK, (i + 1) * idcoder.BLOCK])
        here = docs[first:last].copy()
        here["place"] -= i * idcoder.BLOCK
        head = HEAD.pack(MAGIC, file, len(own), zlib.crc32(own), vocabulary, len(words), len(here), 0)
        yield head + here.tobytes() + words.astype("<u4").tobytes()


def read_file(content: bytes) -> tuple[int, np.ndarray, np.ndarray]:
    """File number, all ids, and the documents, placed from the start of the file. Damage is an error."""
    at, blocks, docs, heads = 0, [], [], []
    while at < len(content):
        magic, *head = HEAD.unpack_from(content, at)
        _, _, _, _, words, known, _ = head
        at += HEAD.size
        end = at + known * DOCUMENT.itemsize + words * 4
        if magic != MAGIC or content[end : end + 1] != b"\n":
            raise ValueError(f"no record of token ids before byte {end}")
        docs.append(np.frombuffer(content, DOCUMENT, known, at).copy())
        blocks.append(np.frombuffer(content, "<u4", words, end - words * 4))
        heads.append(head)
        at = end + 1
    file, vocabulary = heads[0][0], heads[0][3]
    # Blocks are full but for the last one of each run that was coded together.
    short = [i + 1 for i, h in enumerate(heads) if h[1] < idcoder.BLOCK or (i + 1) % idcoder.LANES == 0]
    cuts = sorted({0, *short, len(heads)})
    ids = np.concatenate([idcoder.decode(blocks[a:b], sum(h[1] for h in heads[a:b]), vocabulary) for a, b in zip(cuts, cuts[1:])])
    begin = 0
    for head, here in zip(heads, docs, strict=True):
        if zlib.crc32(ids[begin : begin + head[1]].astype("<u4")) != head[2]:
            raise ValueError(f"the ids from {begin} on differ from their checksum")
        here["place"] += begin
        begin += head[1]
    return file, ids, np.concatenate(docs)


def write_token_files(
    docs: DataFrame,
    path: str,
    vocabulary: str,
    doc_id: str = "doc_id",
    text: str = "text",
    end_id: int = 2,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Writes the ids of every whole text, each with ``end_id`` behind it, to new files in ``path``.

    Documents are in ascending order of their id (a whole number), null first; those that share one are in
    a fixed order. A null text counts as empty.
    """
    rows = docs.select(column(docs, doc_id).cast("long").alias("doc_id"), column(docs, text).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    order = F.col("doc_id").asc_nulls_first(), F.xxhash64("text"), F.col("text")
    ranged = rows.repartitionByRange(max(1, -(-size // file_bytes)), *order[:2]).sortWithinPartitions(*order)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, file = byte_word_ids(vocabulary), TaskContext.get().partitionId()
        most = idcoder.BLOCK * idcoder.LANES
        ids, docs, have = [], [], 0

        def flush(part: int) -> Iterator[pa.RecordBatch]:
            nonlocal ids, docs, have
            flat, starts = np.concatenate(ids), np.concatenate(docs)
            last = np.searchsorted(starts["place"], part)
            rest = starts[last:].copy()
            rest["place"] -= part
            # What has been joined is not kept a second time while it is coded.
            ids, docs, have = [flat[part:].copy()], [rest], len(flat) - part
            for record in records(file, flat[:part], known.size, starts[:last]):
                yield pa.RecordBatch.from_arrays([pa.array([record], pa.binary())], names=["record"])

        for batch in batches:
            for first, data, offsets in chunks(batch["text"]):
                own, count = known.text_ids(data, offsets, end_id)
                keys = batch["doc_id"].slice(first, len(count))
                starts = np.zeros(len(count), DOCUMENT)
                starts["place"] = have + np.cumsum(count) - count
                starts["has_id"], starts["doc_id"] = keys.is_valid(), keys.fill_null(0)
                ids.append(own)
                docs.append(starts)
                have += len(own)
                while have >= most:
                    yield from flush(most)
        if have:
            yield from flush(have)

    ranged.mapInArrow(write, "record binary").select(F.col("record").cast("string")).write.text(path, lineSep="\n")


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """One row per document: ``doc_id``, ``file``, ``place`` (ids before it in the file), ``n_tokens``,
    ``ids_crc32`` and, unless left out, ``ids``."""
    schema = "doc_id long, file long, place long, n_tokens long, ids_crc32 long" + (", ids array<int>" if with_ids else "")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                if not len(content.as_buffer()):
                    continue
                file, ids, docs = read_file(content.as_py())
                edges = np.append(docs["place"], len(ids)).astype(np.int64)
                crc = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(edges, edges[1:])]
                columns = [
                    pa.array(docs["doc_id"], mask=docs["has_id"] == 0), pa.array(np.full(len(docs), file, np.int64)),
                    pa.array(edges[:-1]), pa.array(np.diff(edges)), pa.array(crc, pa.int64()),
                ]
                names = ["doc_id", "file", "place", "n_tokens", "ids_crc32"]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), pa.array(ids.astype(np.int32))))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(read, schema)


def document_starts(docs: DataFrame) -> DataFrame:
    """Adds ``start``, the ids of all documents before each one, to documents read from files."""
    sizes = docs.groupBy("file").agg(F.sum("n_tokens").alias("size"))
    before = F.sum("size").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1))
    files = sizes.select("file", F.coalesce(before, F.lit(0)).alias("before"))
    return docs.join(files, "file").withColumn("start", F.col("before") + F.col("place")).drop("before")
