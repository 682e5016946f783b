"""Ranked lexical search: the best documents for every query, by Block-Max MaxScore.

Documents lie in shards. A shard has a list of postings for every term that a query asks for, in
packed blocks that state the largest part a document in them can add to a score. Every task keeps
the best documents so far of each query while it goes from shard to shard. Once a query has ``k``,
its terms with small bounds are no longer essential: together they can't lift a document to the
k-th best score. Only documents of essential lists are candidates; in the other lists, block maxima
reject candidates before a block is unpacked. Tasks' lists are merged in the end. Bounds only ever
reject what can't be among the best, so the result is that of a full search.

Terms are told apart by 64-bit hashes. Queries are worked on in groups of bounded size.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalflow.llm.columns import column
from vitalflow.llm.textbytes import FOLDED, chunks, hash_words, runs
from vitalflow.session import stage_table

IN_TERM = np.zeros(256, bool)
IN_TERM[[*b"0123456789", *range(65, 91), *range(97, 123), *range(128, 256)]] = True

BLOCK = 128  # postings in a block
SHARD = 1 << 14  # documents in a shard, about
QUERY_BYTES = 16 << 20  # text of the queries that are worked on together
_NO_ID = np.iinfo(np.int64).min

SHARD_SCHEMA = (
    "doc_ids binary, penalties binary, terms array<int>, sizes array<int>, bounds array<long>, "
    "firsts binary, maxima binary, widths binary, postings binary"
)


def term_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every term."""
    starts, ends = runs(IN_TERM[data])
    return starts, hash_words(data, starts, ends, FOLDED)


def corpus_size(docs: DataFrame, text: str) -> tuple[int, int]:
    """Documents with a term, and all terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            some = terms = 0
            for _, data, offsets in chunks(batch["text"]):
                starts, _ = runs(IN_TERM[data])
                some += len(np.unique(np.searchsorted(offsets, starts, "right")))
                terms += len(starts)
            yield pa.RecordBatch.from_arrays([pa.array([some]), pa.array([terms])], names=["docs", "terms"])

    row = docs.select(column(docs, text).alias("text")).mapInArrow(run, "docs long, terms long").agg(F.sum("docs"), F.sum("terms")).first()
    return row[0] or 0, row[1] or 0


def impact(count: np.ndarray, penalty: np.ndarray) -> np.ndarray:
    """What a term adds to a document's score, for a weight of 1."""
    return 1_000_000_000 * count // (1000 * count + 8 * penalty)


def penalties(length: np.ndarray, docs: int, terms: int) -> np.ndarray:
    """100 for documents of average length, more for longer ones."""
    return 100 - 90 + 90 * length * docs // max(terms, 1)


def _narrowest(most: int) -> int:
    return 1 if most < 1 << 8 else 2 if most < 1 << 16 else 4


def pack_shard(doc_ids: np.ndarray, penalty: np.ndarray, term: np.ndarray, doc: np.ndarray, count: np.ndarray) -> list:
    """A shard's row from its postings, sorted by term and document."""
    part = impact(count, penalty[doc])
    terms, begin = np.unique(term, return_index=True)
    sizes = np.diff(np.append(begin, len(term)))
    bounds = np.maximum.reduceat(part, begin) if len(begin) else np.zeros(0, np.int64)
    firsts, maxima, widths, packed = [], [], [], []
    for at, size in zip(begin.tolist(), sizes.tolist(), strict=True):
        for a in range(at, at + size, BLOCK):
            b = min(a + BLOCK, at + size)
            gaps = np.diff(doc[a:b])
            width = _narrowest(int(gaps.max(initial=0))), _narrowest(int(count[a:b].max()))
            firsts.append(doc[a])
            maxima.append(part[a:b].max())
            widths.append(width)
            packed += [gaps.astype(f"<u{width[0]}").tobytes(), count[a:b].astype(f"<u{width[1]}").tobytes()]
    arrays = [(doc_ids, "<i8"), (penalty, "<i8")], [(firsts, "<u4"), (maxima, "<i8"), (widths, "u1")]
    head, tail = ([np.array(a).astype(t).tobytes() for a, t in part] for part in arrays)
    return [*head, terms.tolist(), sizes.tolist(), bounds.tolist(), *tail, b"".join(packed)]


def index_shards(docs: DataFrame, asked: np.ndarray, size: tuple[int, int], shard: int) -> DataFrame:
    """Shards of (``doc_id``, ``text``) with the postings of the ``asked`` terms, given as sorted hashes."""
    names = [f.split()[0] for f in SHARD_SCHEMA.split(", ")]
    types = [pa.list_(pa.int32()), pa.list_(pa.int32()), pa.list_(pa.int64())]
    types = [pa.binary(), pa.binary(), *types, *[pa.binary()] * 4]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, have = [], 0

        def flush() -> pa.RecordBatch:
            doc_ids, length, key, count = (np.concatenate(p) for p in zip(*parts, strict=True))
            order = np.argsort(key, kind="stable")
            row = pack_shard(doc_ids, penalties(length, *size), key[order] >> 32, key[order] & 0xFFFFFFFF, count[order])
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types, strict=True)], names=names)

        for batch in batches:
            ids = batch["doc_id"].fill_null(_NO_ID).to_numpy()
            for first, data, offsets in chunks(batch["text"]):
                starts, hashes = term_hashes(data)
                doc = np.searchsorted(offsets, starts, "right") - 1
                at = np.minimum(np.searchsorted(asked, hashes), len(asked) - 1)
                found = asked[at] == hashes
                key, count = np.unique((at[found] << 32) + doc[found] + have, return_counts=True)
                n = len(offsets) - 1
                parts.append((ids[first : first + n], np.bincount(doc, minlength=n), key, count))
                have += n
                if have >= shard:
                    yield flush()
                    parts, have = [], 0
        if have:
            yield flush()

    return docs.mapInArrow(run, SHARD_SCHEMA)


class Shard:
    """A shard's row, whose blocks are unpacked when they are first needed."""

    def __init__(self, row: dict) -> None:
        self.doc_ids, self.penalty = np.frombuffer(row["doc_ids"], "<i8"), np.frombuffer(row["penalties"], "<i8")
        self.first = np.frombuffer(row["firsts"], "<u4").astype(np.int64)
        self.most = np.frombuffer(row["maxima"], "<i8")
        sizes = np.array(row["sizes"], np.int64)
        blocks = -(-sizes // BLOCK)
        until = np.cumsum(blocks)
        self.blocks = {t: slice(e - n, e) for t, n, e in zip(row["terms"], blocks.tolist(), until.tolist(), strict=True)}
        self.size = np.full(len(self.first), BLOCK)
        if len(until):
            self.size[until - 1] = sizes - (blocks - 1) * BLOCK
        self.width = np.frombuffer(row["widths"], "u1").reshape(-1, 2).astype(np.int64)
        taken = (self.size - 1) * self.width[:, 0] + self.size * self.width[:, 1]
        self.begin = np.cumsum(taken) - taken
        self.postings = row["postings"]
        self.unpacked: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def block(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents of a block and what its term adds to each, for a weight of 1."""
        if i not in self.unpacked:
            size, (gap, wide), begin = self.size[i], self.width[i], self.begin[i]
            docs = np.full(size, self.first[i])
            docs[1:] += np.cumsum(np.frombuffer(self.postings, f"<u{gap}", size - 1, begin), dtype=np.int64)
            count = np.frombuffer(self.postings, f"<u{wide}", size, begin + (size - 1) * gap).astype(np.int64)
            self.unpacked[i] = docs, impact(count, self.penalty[docs])
        return self.unpacked[i]


def search_shard(shard: Shard, terms: list[int], weight: list[int], bound: list[int], least: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents (as places in the shard) that may reach a score of ``least``, and their scores. Terms
    come with rising bounds."""
    within = np.cumsum(bound)  # the most that a term and all before it can add
    essential = int(np.searchsorted(within, least))
    scores = np.zeros(len(shard.doc_ids), np.int64)

    def add(blocks: list[int] | range, weight: int) -> None:
        for i in blocks:
            docs, part = shard.block(i)
            scores[docs] += weight * part

    for t, w in zip(terms[essential:], weight[essential:], strict=True):
        if t in shard.blocks:
            add(range(shard.blocks[t].start, shard.blocks[t].stop), w)
    found = np.flatnonzero(scores)
    for j in reversed(range(essential)):
        found = found[scores[found] + within[j] >= least]
        own = shard.blocks.get(terms[j])
        if not len(found) or own is None:
            continue
        block = np.searchsorted(shard.first[own], found, "right") - 1
        most = np.where(block >= 0, shard.most[own][block] * weight[j], 0)
        stays = scores[found] + most + (within[j] - bound[j]) >= least
        found, block = found[stays], block[stays]
        add((np.unique(block[block >= 0]) + own.start).tolist(), weight[j])
    return found, scores[found]


def _search(spark: SparkSession, docs: DataFrame, items: dict, id_type: pa.DataType, size: tuple[int, int], k: int, shard: int) -> DataFrame:
    asked = np.unique(np.concatenate([*items.values(), np.zeros(1, np.uint64)]))
    shards = stage_table(spark, index_shards(docs, asked, size, shard), "shards")
    lists = shards.select(F.explode(F.arrays_zip("terms", "sizes", "bounds")).alias("l"))
    known = lists.groupBy("l.terms").agg(F.sum("l.sizes").alias("docs"), F.max("l.bounds").alias("bound")).collect()
    weight = {r["terms"]: math.floor(1000 * math.log((2 * size[0] + 2) / (2 * r["docs"] + 1))) for r in known}
    bound = {r["terms"]: r["bound"] * weight[r["terms"]] for r in known}
    queries = []
    for hashes in items.values():
        terms = sorted((t for t in np.searchsorted(asked, hashes).tolist() if weight.get(t)), key=bound.get)
        queries.append((terms, [weight[t] for t in terms], [bound[t] for t in terms]))
    item_ids = pa.array(list(items), id_type)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)
        for batch in batches:
            for row in batch.to_pylist():
                part = Shard(row)
                for q, (terms, weights, bounds) in enumerate(queries):
                    ids, scores = best[q]
                    found, new = search_shard(part, terms, weights, bounds, int(scores[-1]) if len(scores) == k else 1)
                    if len(found):
                        ids, scores = np.concatenate([ids, part.doc_ids[found]]), np.concatenate([scores, new])
                        order = np.lexsort((ids, -scores))[:k]
                        best[q] = ids[order], scores[order]
        for q, (ids, scores) in enumerate(best):
            own = item_ids.take(pa.array(np.full(len(ids), q)))
            yield pa.RecordBatch.from_arrays([own, pa.array(ids, mask=ids == _NO_ID), pa.array(scores)], names=["item_id", "doc_id", "score"])

    schema = spark.createDataFrame(pa.table({"item_id": item_ids[:0]})).schema.add("doc_id", "long").add("score", "long")
    return shards.mapInArrow(run, schema)


def ranked_search(
    spark: SparkSession,
    docs: DataFrame,
    items: DataFrame,
    k: int = 10,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    query_bytes: int = QUERY_BYTES,
    shard: int = SHARD,
) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for every item (all, if there are fewer):
    ``item_id``, ``rank`` from 1, ``doc_id`` (a whole number), ``score``. Equal scores rank by document
    id, null first. Texts that are null or hold no term find nothing and aren't found. Rows that share
    an item id ask as one item with all their terms; rows that share a document id are found separately.
    """
    named = docs.select(column(docs, doc_id).cast("long").alias("doc_id"), column(docs, text).alias("text"))
    asked = items.select(column(items, item_id).alias("item_id"), column(items, item_text).alias("text"))
    size = corpus_size(named, "text")
    length = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = max(1, -(-length // query_bytes))
    found = []
    for group in range(groups):
        rows = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group).toArrow()
        terms = defaultdict(lambda: np.zeros(0, np.uint64))
        for first, data, offsets in chunks(rows["text"]):
            starts, hashes = term_hashes(data)
            own = np.split(hashes, np.searchsorted(starts, offsets[1:-1]))
            for key, new in zip(rows["item_id"].slice(first, len(own)).to_pylist(), own, strict=True):
                terms[key] = np.union1d(terms[key], new)
        found.append(_search(spark, named, dict(terms), rows.schema.field("item_id").type, size, k, shard))
    order = Window.partitionBy("item_id").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_first())
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
