"""Pack documents into training sequences that hold the sources in target proportions.

Deficit round-robin: every source is a queue of documents. In each round, which is one
window of ``window`` tokens, a source earns its share of the window and sends as many
tokens as it can pay for, cutting a document where its share ends. A source that earns
less than ``piece`` tokens a round saves up, so that documents are not cut any smaller.
What the rounds send follows without a gap and is cut where a window ends. A window
therefore differs from the target by some ``piece`` tokens a source at most.

The rounds need no loop: a token goes out in the first round in which its source has
earned all tokens up to it. Documents are dealt by hash to blocks of
about ``windows`` windows, which are packed in parallel. What a source is owed when a
block begins follows from the sums of the blocks before, so deficits carry over
between blocks just as they do between windows; the few windows at the ends of a block pay
for them and can differ more.

A block ends with less than a window; that rest is cut into sequences whose lengths are
powers of two, so nothing is padded. A null text counts as empty and has the end token
alone. Rows that share an id are packed as separate documents.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from vitalflow.llm.columns import column
from vitalflow.llm.tokens import tokenise
from vitalflow.session import stage_table

WINDOWS = 1024
PIECE = 128


def sequence_edges(total: int, window: int) -> np.ndarray:
    """Where sequences begin, and the end: full windows, then falling powers of two."""
    full = total - total % window
    rest = [1 << i for i in reversed(range((total % window).bit_length())) if total % window >> i & 1]
    return np.concatenate([np.arange(0, full, window), full + np.cumsum([0, *rest])]).astype(np.int64)


def sent_parts(
    source: np.ndarray, size: np.ndarray, share: np.ndarray, owed: np.ndarray, window: int, piece: int
) -> tuple[np.ndarray, np.ndarray]:
    """The parts of documents in the order in which round-robin sends them, as first and last
    places in the row of all their tokens. Documents are sorted by source; ``share`` and
    ``owed`` (tokens a source has earned before, and not had) are given per document."""
    edges = np.concatenate([[0], np.cumsum(size)])
    queues = np.flatnonzero(np.diff(source, prepend=source[0] - 1, append=source[-1] + 1))
    starts, turns, ranks = [], [], []
    for first, last in zip(queues[:-1], queues[1:], strict=True):
        begin, end = edges[first], edges[last]
        if earned := share[first] * window:
            rounds = np.ceil(piece / earned)  # between two times that the source sends
            turn = np.ceil((np.arange(1, end - begin + 1) - owed[first]) / (earned * rounds)) * rounds
            turn = np.maximum(turn, 1)
        else:
            turn = np.full(end - begin, np.inf)
        cut = np.union1d(np.flatnonzero(turn[1:] != turn[:-1]) + 1, edges[first:last] - begin)
        starts.append(cut + begin)
        turns.append(turn[cut])
        ranks.append(np.full(len(cut), first))
    start = np.concatenate(starts)
    stop = np.append(start[1:], edges[-1])
    order = np.lexsort((start, np.concatenate(ranks), np.concatenate(turns)))
    start, stop = start[order], stop[order]
    # Parts of one document that follow each other after all are one part.
    apart = (start[1:] != stop[:-1]) | np.isin(start[1:], edges)
    return start[np.append(True, apart)], stop[np.append(apart, True)]


def pack_documents(
    spark: SparkSession,
    docs: DataFrame,
    vocabulary: str,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    shares: dict[str | None, float] | None = None,
    window: int = 4096,
    windows: int = WINDOWS,
    piece: int = PIECE,
    end_id: int = 2,
    with_ids: bool = True,
) -> DataFrame:
    """One row per piece of a document: ``doc_id``, ``start`` (tokens of the document before
    it), ``length``, ``ids_crc32`` (of its ids as little-endian unsigned 32-bit numbers),
    ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence, and, unless left out,
    ``ids``.

    ``shares`` gives sources their proportions; without it every source has its share of
    all tokens, so that all queues end together. A source without a share waits until
    the others are done.
    """
    named = docs.select(column(docs, doc_id).alias("doc_id"), column(docs, source).alias("source"), column(docs, text).alias("text"))
    tokens = stage_table(spark, tokenise(named, vocabulary, end_id), "tokens")
    total = tokens.agg(F.sum("doc_tokens")).first()[0] or 0
    blocks = max(1, round(total / (window * windows)))
    tokens = tokens.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)))

    sums = tokens.groupBy("block", "source").agg(F.sum("doc_tokens").alias("had"))
    by_source = Window.partitionBy("source")
    until = by_source.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    per_block = sums.groupBy("block").agg(F.sum("had").alias("block_had"))
    before = F.sum("block_had").over(Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    per_block = per_block.select(F.col("block").alias("of_block"), F.coalesce(before, F.lit(0)).alias("earned"))
    share = F.sum("had").over(by_source) / F.lit(float(max(total, 1)))
    if shares is not None:
        whole = sum(shares.values())
        share = F.lit(0.0)
        for name, part in shares.items():
            share = F.when(F.col("source").eqNullSafe(F.lit(name)), part / whole).otherwise(share)
    owed = F.col("earned") * F.col("share") - F.coalesce(F.sum("had").over(until), F.lit(0))
    queues = sums.withColumn("share", share).join(per_block, F.col("block") == F.col("of_block"))
    queues = stage_table(spark, queues.select("block", "source", "share", owed.alias("owed")), "queues")

    id_type = named.schema["doc_id"].dataType
    names = ["start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    schema = StructType([StructField("doc_id", id_type), *[StructField(n, LongType()) for n in names]])
    if with_ids:
        schema = schema.add("ids", ArrayType(IntegerType()))

    def pack(table: pa.Table, owing: pa.Table) -> pa.Table:
        table = table.sort_by([(c, "ascending") for c in ("source", "doc_id", "doc_tokens", "ids")]).combine_chunks()
        size = table["doc_tokens"].to_numpy()
        queue = {s: i for i, s in enumerate(owing["source"].to_pylist())}
        own = np.array([queue[s] for s in table["source"].to_pylist()], np.int64)
        rank = np.cumsum(np.diff(own, prepend=own[:1]) != 0)  # sources in the order of the rows
        ids = np.frombuffer(b"".join(table["ids"].to_pylist()), "<u4")
        start, stop = sent_parts(rank, size, owing["share"].to_numpy()[own], owing["owed"].to_numpy()[own], window, piece)
        placed = np.cumsum(stop - start) - (stop - start)
        edges = sequence_edges(len(ids), window)
        cuts = np.union1d(placed, edges)
        at, length = cuts[:-1], np.diff(cuts)
        part, sequence = np.searchsorted(placed, at, "right") - 1, np.searchsorted(edges, at, "right") - 1
        came = start[part] + at - placed[part]  # the piece's place before it was sent
        begin = np.cumsum(size) - size
        doc = np.searchsorted(begin, came, "right") - 1
        pieces = [ids[a : a + n] for a, n in zip(came, length, strict=True)]
        block = table["block"][0].as_py()
        columns = [
            table["doc_id"].take(pa.array(doc)),
            pa.array(came - begin[doc]),
            pa.array(length),
            pa.array(np.array([zlib.crc32(p) for p in pieces], np.int64)),
            pa.array(size[doc]),
            pa.array((block << 32) + sequence),
            pa.array(at - edges[sequence]),
        ]
        if with_ids:
            columns.append(pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.array(np.concatenate(pieces).astype(np.int32))))
        return pa.Table.from_arrays(columns, names=schema.names)

    return tokens.groupBy("block").cogroup(queues.groupBy("block")).applyInArrow(pack, schema)


def padding(pieces: DataFrame, window: int = 4096) -> DataFrame:
    """One row: ``tokens`` and ``padded`` tokens of all sequences. A sequence is padded to the
    window, unless its length is a power of two."""
    length = pieces.groupBy("sequence_id").agg(F.sum("length").alias("length"))
    waste = F.when(F.bit_count("length") == 1, 0).otherwise(window - F.col("length"))
    return length.agg(F.sum("length").alias("tokens"), F.sum(waste).alias("padded"))
