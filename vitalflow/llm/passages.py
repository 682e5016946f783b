"""Repeated passages: words covered by a window that also starts earlier in the corpus.

A window is ``window`` consecutive words of one document. Of all runs of ``SEED`` words in
it, the one with the smallest hash is its minimiser, so equal windows have equal
minimisers, and neighbouring windows mostly share theirs. Such neighbours travel as one
packed run of words, a super-k-mer, to the bucket of their minimiser, where sorting
brings equal windows together.

Most minimisers occur once and prove that their windows do, too: a first pass over the
minimisers alone finds which may repeat (:mod:`vitalflow.llm.repeated`), and only
their runs are shuffled.

A minimiser with more than ``crowd`` runs, as of a passage in a third of all documents, has
no bucket. Of its equal runs only the first goes on: the others repeat it as a whole. If too
many different ones are left, each is cut in two by where the minimiser stands in the
window. All windows of a half share more words around the minimiser, and these deal the
halves out anew. Equal windows always meet, and a run that differs from all others around
its minimiser drops out early. After a few cuts a half is one window, of which no two
different ones share a key.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from vitalflow.llm.columns import column
from vitalflow.llm.repeated import cells_for, flag_repeated, repeated_bits
from vitalflow.llm.textbytes import SPACE, chunks, hash_words, mix64, runs
from vitalflow.session import stage_table

SEED = 8  # words in a minimiser
CROWD = 1000  # runs of one minimiser that are sorted in one bucket
BUCKET = 20_000  # runs in a bucket, about

_PLACE = np.uint64((1 << 24) - 1)  # the low bits of a seed's hash make room for its place
_FACTOR = np.random.default_rng(11).integers(1, 2**62, (2, 256), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _combined(hashes: np.ndarray, length: int, row: int) -> np.ndarray:
    """A hash of every ``length`` consecutive values."""
    out = np.zeros(max(0, len(hashes) - length + 1), np.uint64)
    for k in range(length):
        out += hashes[k : k + len(out)] * _FACTOR[row, k % 256] + np.uint64(k)
    return mix64(out)


def _sliding_least(values: np.ndarray, length: int) -> np.ndarray:
    """The smallest of every ``length`` consecutive values, by doubling."""
    reach = 1
    while 2 * reach <= length:
        values, reach = np.minimum(values[:-reach], values[reach:]), 2 * reach
    rest = length - reach
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def packed_runs(docs: DataFrame, window: int, with_words: bool) -> DataFrame:
    """``minimiser`` and, if asked for, ``doc_id``, ``start`` (word number), ``pivot`` (words before the
    minimiser) and ``words`` (64-bit hashes) of every run of windows of ``(doc_id, text)`` that
    share a minimiser."""
    schema = StructType([StructField("minimiser", LongType())])
    if with_words:
        places = [StructField(n, LongType()) for n in ("start", "pivot")]
        schema = StructType([*schema, docs.schema["doc_id"], *places, StructField("words", BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in chunks(batch["text"]):
                starts, ends = runs(~SPACE[data])
                if len(starts) < window:
                    continue
                hashes = hash_words(data, starts, ends)
                text = np.searchsorted(offsets, starts, "right") - 1
                # Among equal seeds the first counts. A run ends where the minimiser's place changes, so
                # windows of one text that equal each other lie in different runs.
                seeds = _combined(hashes, SEED, 0)
                place = np.arange(len(seeds), dtype=np.uint64)
                least = _sliding_least(seeds & ~_PLACE | place & _PLACE, window - SEED + 1)
                place = place[: len(least)] + (least - place[: len(least)] & _PLACE)
                least = seeds[place.astype(np.int64)]
                whole = text[: len(least)] == text[window - 1 :]
                fresh = np.diff(place, prepend=~place[:1]) != 0
                fresh |= np.diff(text[: len(least)], prepend=-1) != 0
                at = np.flatnonzero(whole & fresh)
                if not len(at):
                    continue
                # A run ends before the next one, or with its text's last window.
                count = np.bincount(text)
                begin = np.cumsum(count) - count
                last = (begin + count)[text[at]] - window + 1
                to = np.minimum(np.append(at[1:], len(least)), last)
                columns = [pa.array(least[at].view(np.int64))]
                if with_words:
                    length = to - at + window - 1
                    edge = np.concatenate([[0], np.cumsum(length)])
                    words = hashes[np.repeat(at - edge[:-1], length) + np.arange(edge[-1])]
                    packed = pa.Array.from_buffers(
                        pa.large_binary(), len(at), [None, pa.py_buffer(edge * 8), pa.py_buffer(words)]
                    )
                    own = batch["doc_id"].take(pa.array(row + text[at]))
                    pivot = place[at].astype(np.int64) - at
                    columns += [own, pa.array(at - begin[text[at]]), pa.array(pivot), packed.cast(pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.mapInArrow(run, schema)


def _windows(table: pa.Table, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of all windows in packed runs: the run's row, the first word's number, and two hashes."""
    words = np.frombuffer(b"".join(table["words"].to_pylist()), np.uint64)
    length = table["words"].combine_chunks()
    length = np.diff(np.frombuffer(length.buffers()[1], np.int32)[length.offset : length.offset + len(length) + 1]) // 8
    row = np.repeat(np.arange(len(length)), length)
    place = np.arange(len(words)) - (np.cumsum(length) - length)[row]
    inside = (place + window <= length[row])[: max(0, len(words) - window + 1)]
    row, place = row[: len(inside)][inside], place[: len(inside)][inside]
    start = table["start"].to_numpy()[row] + place
    return row, start, _combined(words, window, 0)[inside], _combined(words, window, 1)[inside]


def _spans(row: np.ndarray, start: np.ndarray, ids: pa.ChunkedArray, window: int) -> pa.Table:
    """Windows, in order within their row, as spans of covered words."""
    fresh = (np.diff(row, prepend=-1) != 0) | (np.diff(start, prepend=-2) != 1)
    first = np.flatnonzero(fresh)
    last = np.append(first[1:], len(row)) - 1 if len(first) else first
    return pa.table({"doc_id": ids.take(pa.array(row[first])), "start": start[first], "end": start[last] + window})


def _halves(runs: DataFrame, window: int) -> DataFrame:
    """Packed runs cut in two. ``low`` and ``high`` bound the words that a run's windows have before
    the minimiser; ``key`` is a hash of the words that all windows between these bounds share."""
    middle = F.floor((F.col("low") + F.col("high")) / 2)
    halves = F.array(F.struct("low", middle.alias("high")), F.struct((middle + 1).alias("low"), "high"))
    cut = runs.withColumn("half", F.explode(halves)).withColumns({"low": F.col("half.low"), "high": F.col("half.high")})
    last = F.length("words") / 8 - window
    cut = cut.withColumns(
        {"from": F.greatest(F.lit(0), F.col("pivot") - F.col("high")), "to": F.least(last, F.col("pivot") - F.col("low")).cast("long")}
    ).where("from <= to")
    some = lambda first, length: F.substring("words", (first * 8 + 1).cast("int"), (length * 8).cast("int"))
    cut = cut.withColumns(
        {
            "words": some(F.col("from"), F.col("to") - F.col("from") + window),
            "start": F.col("start") + F.col("from"),
            "pivot": F.col("pivot") - F.col("from"),
        }
    )
    shared = some(F.col("pivot") - F.col("low"), window - F.col("high") + F.col("low"))
    return cut.withColumn("key", F.xxhash64("key", "low", shared)).drop("half", "from", "to")


def _thinned(spark: SparkSession, runs: DataFrame, window: int, crowd: int) -> tuple[list[DataFrame], list[DataFrame]]:
    """For runs of crowded minimisers, the spans of those that repeat another as a whole, and the
    runs that are left to compare, at most ``crowd`` with one key."""
    spans, calm = [], []
    bounds = {"low": F.lit(0).cast("long"), "high": F.lit(window - SEED).cast("long")}
    runs = stage_table(spark, runs.withColumnRenamed("minimiser", "key").withColumns(bounds), "crowded-runs")
    while not runs.isEmpty():
        digest = F.xxhash64("words")
        # A null id comes last: it is not before any other.
        row = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "start", "pivot", "low", "high", "words")
        first = runs.groupBy(F.col("key").alias("of_key"), digest.alias("digest")).agg(F.min(row).alias("first"), F.count("*").alias("n"))
        first = stage_table(spark, first, "first-runs")
        repeated = first.where("n > 1").select("of_key", "digest", "first.doc_id", "first.start").toDF("of_key", "digest", "of_doc", "of_start")
        later = runs.join(repeated, (F.col("key") == F.col("of_key")) & (digest == F.col("digest")))
        later = later.where(~(F.col("doc_id").eqNullSafe(F.col("of_doc")) & (F.col("start") == F.col("of_start"))))
        spans.append(later.select("doc_id", "start", (F.col("start") + F.length("words") / 8).cast("long").alias("end")))
        many = first.groupBy("of_key").count().where("count > 1").toDF("many_key", "many")
        left = first.select(F.col("of_key").alias("key"), "first.*").drop("unnamed")
        left = left.join(stage_table(spark, many, "crowded-keys"), F.col("key") == F.col("many_key")).drop("many_key")
        left = stage_table(spark, left, "distinct-runs")
        again = (F.col("many") > crowd) & (F.col("low") < F.col("high"))
        calm.append(left.where(~again).select("key", "doc_id", "start", "words"))
        runs = stage_table(spark, _halves(left.where(again).drop("many"), window), "crowded-runs")
    return spans, calm


def repeated_spans(spark: SparkSession, texts: DataFrame, window: int, crowd: int = CROWD) -> DataFrame:
    """``(doc_id, start, end)``: word ranges of ``(doc_id, text)`` that repeat an earlier passage. A
    document may have several, which may overlap."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    cells = cells_for(size // 40)  # a run starts every 40 bytes or so
    bits = repeated_bits(packed_runs(texts, window, False), cells)
    moving = flag_repeated(packed_runs(texts, window, True), F.col("minimiser"), bits, cells, "again")
    moving = stage_table(spark, moving.where("again").drop("again"), "packed-runs")
    crowds = moving.groupBy("minimiser").count().where(F.col("count") > crowd).select(F.col("minimiser").alias("crowded"))
    crowds = stage_table(spark, crowds, "crowds")
    buckets = max(1, moving.count() // BUCKET)
    schema = StructType([texts.schema["doc_id"], StructField("start", LongType()), StructField("end", LongType())])

    def sort_bucket(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        row, start, a, b = _windows(table, window)
        order = np.lexsort((np.arange(len(a)), b, a))
        fresh = np.ones(len(a), bool)
        fresh[1:] = (a[order][1:] != a[order][:-1]) | (b[order][1:] != b[order][:-1])
        first = order[np.maximum.accumulate(np.where(fresh, np.arange(len(a)), 0))]
        # A row that is there twice is not earlier than itself.
        own = table["doc_id"].combine_chunks().dictionary_encode().indices.fill_null(-1).to_numpy()[row]
        later = np.sort(order[(own[order] != own[first]) | (start[order] != start[first])])
        return _spans(row[later], start[later], table["doc_id"], window)

    loud = moving.join(crowds, moving["minimiser"] == crowds["crowded"], "left_semi")
    quiet = moving.join(crowds, moving["minimiser"] == crowds["crowded"], "left_anti")
    quiet = quiet.select(F.col("minimiser").alias("key"), "doc_id", "start", "words")
    spans, calm = ([], []) if crowds.isEmpty() else _thinned(spark, loud, window, crowd)
    bucket = F.pmod(F.xxhash64("key"), F.lit(buckets))
    sorted_spans = functools.reduce(DataFrame.unionByName, calm, quiet).groupBy(bucket.alias("bucket")).applyInArrow(sort_bucket, schema)
    return functools.reduce(DataFrame.unionByName, spans, sorted_spans)


def remove_repeated_passages(
    spark: SparkSession,
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    window: int = 20,
    crowd: int = CROWD,
    with_text: bool = True,
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256`` and, unless left
    out, ``kept``, the words that stay, joined by one space.

    Words are runs without ASCII white space, compared as they are. Earlier means a smaller
    id, or an earlier place in the same document; all windows are judged on the input.
    Null counts as a text without words. Rows that share an id and a text count as one
    document, whose own copy is not an earlier place.
    """
    texts = docs.select(column(docs, doc_id).alias("doc_id"), column(docs, text).alias("text"))
    spans = stage_table(spark, repeated_spans(spark, texts, window, crowd), "spans")
    # Adjacent windows give many spans; a document's covered words are one list.
    covered = spans.groupBy(F.col("doc_id").alias("of_doc")).agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    covered = stage_table(spark, covered, "covered")
    cells = cells_for(covered.count())
    bits = repeated_bits(covered.select(F.xxhash64("of_doc")), cells, least=1)
    flagged = flag_repeated(texts, F.xxhash64("doc_id"), bits, cells, "touched")
    touched = flagged.where("touched").join(covered, F.col("doc_id") == F.col("of_doc"), "left").select("doc_id", "text", "spans")
    untouched = flagged.where("not touched").select("doc_id", "text", F.lit(None).cast(covered.schema["spans"].dataType).alias("spans"))

    names = ["n_words", "n_removed"]
    schema = StructType([texts.schema["doc_id"], *[StructField(n, LongType()) for n in names], StructField("kept_sha256", StringType())])
    if with_text:
        schema = StructType([*schema, StructField("kept", StringType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, digests, kept = [], [], [], []
            for body, spans in zip(batch["text"].cast(pa.large_binary()), batch["spans"], strict=True):
                words = (body.as_py() or b"").split()
                counts.append(len(words))
                if spans.is_valid:
                    stays = np.ones(len(words), bool)
                    for start, end in zip(*(spans.values.field(i).to_numpy() for i in range(2)), strict=True):
                        stays[start:end] = False
                    words = list(compress(words, stays.tolist()))
                removed.append(counts[-1] - len(words))
                kept.append(b" ".join(words))
                digests.append(hashlib.sha256(kept[-1]).hexdigest())
            columns = [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(digests, pa.string())]
            if with_text:
                columns.append(pa.array(kept, pa.binary()).cast(pa.string()))
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return untouched.unionByName(touched).mapInArrow(cut, schema)
