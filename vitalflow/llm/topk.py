"""Exact top-k search by inner product.

Vectors are sparse rows of whole numbers. Candidates lie in blocks, each an index with a
postings list per component. A query adds its components one after the other: every
posting's weight, times the query's value, goes to that candidate's place in a dense
array of scores. The best k of a block are selected from that array, and blocks' lists
are merged.

Queries are blocked as well. Each block of queries meets each block of candidates in one
join on the query block's number, which Spark broadcasts only if the queries are small.
Scores are exact for every k, ties go to the smaller id. Vectors that are null or hold
a null or non-finite component take no part; a missing component counts as 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalflow.llm.columns import column
from vitalflow.session import stage_table

CANDIDATES, QUERIES = 8192, 1024  # vectors in a block, about


def whole_vectors(rows: DataFrame, vec_id: str, embedding: str, scale: float) -> DataFrame:
    """``(id, values)``: every component x as floor(scale * x)."""
    vector = column(rows, embedding).cast("array<double>")
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    kept = rows.where(finite & column(rows, vec_id).isNotNull())
    values = F.transform(vector, lambda x: F.floor(x * scale).cast("double"))
    return kept.select(column(rows, vec_id).cast("long").alias("id"), values.alias("values"))


def _blocks(vectors: DataFrame, rows: int, size: int, name: str) -> tuple[DataFrame, int]:
    count = max(1, -(-rows // size))
    block = F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")
    packed = vectors.groupBy(block.alias(f"{name}_block")).agg(F.collect_list(F.struct("id", "values")).alias(name))
    return packed, count


def _matrix(rows: pa.StructScalar | pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
    """Ids in order, and a row of components for each."""
    ids = rows.values.field("id").to_numpy(zero_copy_only=False)
    lists = rows.values.field("values")
    size = lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(ids), size.max(initial=0)))
    out[np.arange(out.shape[1]) < size[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    order = np.lexsort((*out.T[::-1], ids)) if len(set(ids.tolist())) < len(ids) else np.argsort(ids)
    return ids[order], out[order]


def accumulate(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Scores of all candidates for each query, a component at a time."""
    terms = min(queries.shape[1], candidates.shape[1])
    most = float(np.abs(queries).max(initial=0) * np.abs(candidates).max(initial=0) * terms)
    # The narrowest kind of number that holds every sum exactly.
    kind = np.float32 if most < 2**24 else np.float64 if most < 2**53 else np.int64
    queries, candidates = queries.astype(kind), candidates.astype(kind)
    scores = np.zeros((len(queries), len(candidates)), kind)
    for t in range(terms):
        asking, posted = np.flatnonzero(queries[:, t]), np.flatnonzero(candidates[:, t])
        weights = candidates[posted, t]
        if len(posted) == len(candidates):
            posted = slice(None)
        for q in asking:
            scores[q, posted] += queries[q, t] * weights
    return scores


def best(scores: np.ndarray, own: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Query numbers and candidate numbers of the k largest scores of every query, but for
    the query's own row. Candidates are sorted by id, which settles ties."""
    scores = scores.astype(np.int64)
    floor = -np.iinfo(np.int64).max
    scores[own[:, None] == ids[None, :]] = floor
    k = min(k, scores.shape[1])
    edge = -np.partition(-scores, k - 1, axis=1)[:, k - 1 : k]
    above, level = scores > edge, (scores == edge) & (scores > floor)
    take = above | level & (np.cumsum(level, axis=1) <= k - above.sum(1, keepdims=True))
    return np.nonzero(take)


def top_k(
    spark: SparkSession,
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    scale: float = 64.0,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    candidates: int = CANDIDATES,
    queries: int = QUERIES,
) -> DataFrame:
    """For every row on which ``is_query`` holds, its ``k`` best other rows (all, if there are
    fewer): ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``."""
    everything = stage_table(spark, whole_vectors(vectors, vec_id, embedding, scale), "vectors")
    asked = stage_table(spark, whole_vectors(vectors.where(is_query), vec_id, embedding, scale), "query-vectors")
    left, blocks = _blocks(asked, asked.count(), queries, "asked")
    right, _ = _blocks(everything, everything.count(), candidates, "known")
    right = right.withColumn("of_asked", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    pairs = left.join(right, F.col("asked_block") == F.col("of_asked")).select("asked", "known")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for asked_rows, known_rows in zip(batch["asked"], batch["known"], strict=True):
                query_ids, query_rows = _matrix(asked_rows)
                ids, rows = _matrix(known_rows)
                for i in range(0, len(query_ids), 64):
                    own = query_ids[i : i + 64]
                    scores = accumulate(query_rows[i : i + 64], rows)
                    q, c = best(scores, own, ids, k)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(own[q]), pa.array(ids[c]), pa.array(scores[q, c].astype(np.int64))],
                        names=["query_id", "vec_id", "score"],
                    )

    found = pairs.mapInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
