"""Near duplicates: documents whose sets of word shingles are almost the same.

Every set has a signature of minimum hashes, of which only some bits are kept. The
signature is cut into chunks; two signatures that differ in fewer than ``2 * chunks``
places have a chunk in which they differ in one place at most (pigeonhole). Leaving out
each place of each chunk in turn gives keys of which such a pair shares one, so an
equality join on keys finds every pair within that distance, and most pairs beyond it.

Pairs that meet are compared by two bits of each of the signature's minimum hashes, inside
the join, and those within the distance are proposals: a link needs the full sets.

Copies with the same set count once. Of the others, a large group is not spelled out pair
by pair. First the members of a key meet the one that shares most keys with others, then
one chosen by the key, and documents that are already connected meet no more. What is
then left outside a key's largest component meets all the key's members, so no link
between components is lost. Before that, the few holders of each rare shingle meet. All other
pairs can share frequent shingles only, and counting these rules out most pairs of a group
of edited copies that are alike, but not alike enough.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from vitalflow.llm.columns import column
from vitalflow.llm.components import connected
from vitalflow.llm.repeated import cells_for, flag_repeated, repeated_bits
from vitalflow.llm.textbytes import FOLDED, SPACE, TEXT_BITS, chunks, hash_words, mix64, runs
from vitalflow.session import stage_table

CHUNKS, PLACES = 8, 6  # chunks of a signature, at least, and places of a chunk
MISSED = 7e-6  # of the pairs that are just similar enough may share no key
BITS = 16  # of a minimum hash that go into a key
RARE = 8  # documents that have a rare shingle, at most
MARKS = 3  # numbers that hold two bits each of 32 minimum hashes

_MARKS = [f"mark_{i}" for i in range(MARKS)]
_HASH_BITS = np.uint64(64 - TEXT_BITS)
_rng = np.random.default_rng(7)
_TURN = _rng.integers(1, 2**63, 32 * MARKS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFT = _rng.integers(1, 2**63, 32 * MARKS, dtype=np.uint64)
_WEIGHT = _rng.integers(1, 2**63, 32 * MARKS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For consecutive texts, the hashes of each one's distinct shingles in order, and how many
    each has. A text with fewer words than a shingle has its whole sequence as one."""
    for _, data, offsets in chunks(texts):
        starts, ends = runs(~SPACE[data])
        hashes = hash_words(data, starts, ends, FOLDED)
        text = np.searchsorted(offsets, starts, "right") - 1
        count = np.bincount(text, minlength=len(offsets) - 1)
        begin = np.cumsum(count) - count
        rolled, whole = np.zeros(len(hashes), np.uint64), np.zeros(len(hashes), bool)
        for k in range(words):
            ahead = np.concatenate([hashes[k:], np.zeros(min(k, len(hashes)), np.uint64)])
            within = np.arange(len(hashes)) + k < (begin + count)[text]
            rolled += np.where(within, ahead, np.uint64(k)) * _TURN[k]
            whole |= ~within
        first = np.arange(len(hashes)) == begin[text]
        keep = ~whole | first & (count[text] < words)
        text, rolled = text[keep], mix64(rolled[keep])
        # One sort of numbers that begin with the text's number brings equal shingles together.
        packed = np.sort(text.astype(np.uint64) << _HASH_BITS | rolled >> np.uint64(TEXT_BITS))
        packed = packed[np.diff(packed, prepend=~packed[:1]) != 0]
        size = np.bincount((packed >> _HASH_BITS).astype(np.int64), minlength=len(count))
        yield packed & ((np.uint64(1) << _HASH_BITS) - np.uint64(1)), size


def most_differing_bits(percent: int) -> int:
    """Bits in which the marks of two sets with this similarity differ at most: the mean and
    almost five standard deviations."""
    places, apart = 32 * MARKS, 1 - percent / 100
    return math.ceil(places * apart + 4.8 * math.sqrt(places * apart * (1 - apart) + places * apart / 2))


def chunks_for(percent: int) -> int:
    """Chunks with which at most ``MISSED`` of the pairs with this similarity share no key. There are
    minimum hashes for 16, which is enough from 75 percent on; below that, more pairs are missed."""
    same = percent / 100
    apart = 1 - same**PLACES - PLACES * same ** (PLACES - 1) * (1 - same)  # in two places of a chunk or more
    most = len(_TURN) // PLACES
    return next((n for n in range(CHUNKS, most) if apart**n <= MISSED), most)


def signature_keys(sets: np.ndarray, begin: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """A row of keys, from ``count`` chunks, and a row of marks for each set."""
    base = mix64(sets)
    places = [mix64(np.minimum.reduceat(base * t + s, begin)) for t, s in zip(_TURN, _SHIFT, strict=True)]
    marks = np.zeros((len(begin), MARKS), np.uint64)
    for i, place in enumerate(places):
        marks[:, i // 32] |= (place & np.uint64(3)) << np.uint64(2 * (i % 32))
    keys = []
    for c in range(0, count * PLACES, PLACES):
        parts = [(places[i] >> np.uint64(64 - BITS)) * _WEIGHT[i] for i in range(c, c + PLACES)]
        total = sum(parts[1:], parts[0])
        keys += [mix64(total - part + _SHIFT[c + i]) for i, part in enumerate(parts)]
    return np.stack(keys, 1), marks


def _longs(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def signatures(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``doc_id``, ``size``, two halves of the set's digest, the marks and ``keys`` of
    ``(doc_id, text)``. A text without words has size 0 and no keys."""
    names = ["size", "digest_a", "digest_b", *_MARKS]
    schema = StructType([docs.schema["doc_id"], *[StructField(n, LongType()) for n in names], StructField("keys", ArrayType(LongType()))])
    count = chunks_for(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for sets, size in shingle_sets(batch["text"], words):
                full = size > 0
                begin = (np.cumsum(size) - size)[full]
                halves = np.zeros((2, len(size)), np.uint64)
                keys, marks = np.zeros((0, count * PLACES), np.uint64), np.zeros((len(size), MARKS), np.uint64)
                if len(begin):
                    for i, salt in enumerate(_SHIFT[:2]):
                        halves[i, full] = np.add.reduceat(mix64(sets ^ salt), begin)
                    keys, marks[full] = signature_keys(sets, begin, count)
                ends = np.concatenate([[0], np.cumsum(full * keys.shape[1])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(first, len(size)),
                        pa.array(size),
                        _longs(halves[0]),
                        _longs(halves[1]),
                        *[_longs(np.ascontiguousarray(m)) for m in marks.T],
                        pa.ListArray.from_arrays(pa.array(ends), _longs(np.ascontiguousarray(keys).ravel())),
                    ],
                    names=schema.names,
                )
                first += len(size)

    return docs.mapInArrow(run, schema)


def full_sets(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id`` and ``shingles`` (hashes of the distinct ones) of ``(doc_id, text)``."""
    schema = StructType([docs.schema["doc_id"], StructField("shingles", ArrayType(LongType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for sets, size in shingle_sets(batch["text"], words):
                ends = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), _longs(sets))
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(first, len(size)), lists], names=schema.names)
                first += len(size)

    return docs.mapInArrow(run, schema)


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The rows of ``pairs`` whose ``a`` and ``b`` have ``100 * intersection >= percent * union`` of their sets."""
    left = sets.select(F.col("doc_id").alias("of_a"), F.col("shingles").alias("set_a"))
    right = sets.select(F.col("doc_id").alias("of_b"), F.col("shingles").alias("set_b"))
    both = pairs.join(left, F.col("a") == F.col("of_a")).join(right, F.col("b") == F.col("of_b"))
    common = F.size(F.array_intersect("set_a", "set_b")).cast("long")
    union = F.size("set_a") + F.size("set_b") - common
    return both.where(100 * common >= percent * union).select(*pairs.columns)


def _meetings(members: DataFrame, hosts: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs of a key's ``hosts`` and its other ``members`` that are in different
    components and near enough in size and signature to be linked, with these components.
    ``common`` is the most shingles that a document can share."""
    hosts = hosts.select(*[F.col(c).alias(f"host_{c}") for c in ("key", "doc_id", "size", "common", "component", *_MARKS)])
    apart = sum((F.bit_count(F.col(m).bitwiseXOR(F.col(f"host_{m}"))) for m in _MARKS), F.lit(0))
    common = F.least("common", "host_common")
    near = (100 * common >= percent * (F.col("size") + F.col("host_size") - common)) & (apart <= most_differing_bits(percent))
    met = members.join(hosts, (F.col("key") == F.col("host_key")) & (F.col("component") != F.col("host_component")) & near)
    host = F.struct(F.col("host_doc_id").alias("doc_id"), F.col("host_component").alias("component"))
    pair = F.array_sort(F.array(F.struct("doc_id", "component"), host))
    return met.select(pair[0].alias("a"), pair[1].alias("b")).select("a.*", "b.*").toDF("a", "of", "b", "to").distinct()


def _by_rarity(spark: SparkSession, members: DataFrame, sets: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Members of rare shingles, with the shingle as key; and ``members`` with ``common`` lowered to
    their frequent shingles, without those that have too few of them for any link."""
    docs = members.drop("key").distinct()
    each = sets.join(docs, "doc_id", "left_semi").select("doc_id", F.explode("shingles").alias("key"))
    few = each.groupBy(F.col("key").alias("few_key")).agg(F.count("*").alias("holders")).where(F.col("holders") <= RARE)
    rare = stage_table(spark, each.join(few, F.col("key") == F.col("few_key")).drop("few_key"), "rare-shingles")
    own = rare.groupBy(F.col("doc_id").alias("of_rare")).agg(F.count("*").alias("rare"))
    rest = members.join(own, F.col("doc_id") == F.col("of_rare"), "left")
    rest = rest.withColumn("common", F.col("size") - F.coalesce("rare", F.lit(0))).drop("of_rare", "rare")
    rest = rest.where(100 * F.col("common") >= percent * F.col("size"))
    return rare.where("holders > 1").drop("holders").join(docs, "doc_id"), stage_table(spark, rest, "last-keys")


def near_duplicates(
    spark: SparkSession,
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    words: int = 5,
    percent: int = 80,
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_shingles`` (distinct ones), ``component_id`` (the
    smallest id that links lead to, its own included) and ``kept`` (whether that is its own).

    Words are runs without ASCII white space, A-Z lower-cased. A text without words is
    linked with nothing. Rows that share an id count as one document.
    """
    texts = docs.select(column(docs, doc_id).alias("doc_id"), column(docs, text).alias("text"))
    signed = stage_table(spark, signatures(texts, words, percent), "signatures")
    full = signed.where("size > 0")
    classes = full.groupBy("digest_a", "digest_b").agg(F.min("doc_id").alias("chosen"))
    classes = stage_table(spark, classes.withColumnRenamed("digest_a", "of_a").withColumnRenamed("digest_b", "of_b"), "classes")
    chosen = full.join(classes.select("chosen"), F.col("doc_id") == F.col("chosen"), "left_semi")
    keyed = chosen.select("doc_id", "size", *_MARKS, F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").count().where("count > 1").select(F.col("key").alias("shared_key"), "count")
    members = keyed.join(shared, F.col("key") == F.col("shared_key")).drop("shared_key")
    members = stage_table(spark, members, "members")
    central = members.groupBy("doc_id").agg(F.sum("count").alias("central")).withColumnRenamed("doc_id", "of_central")
    members = members.join(central, F.col("doc_id") == F.col("of_central")).drop("of_central", "count")

    # Only the texts that share a key are read again for their full sets.
    wanted = members.select("doc_id").distinct()
    cells = cells_for(signed.count())
    bits = repeated_bits(wanted.select(F.xxhash64("doc_id")), cells, least=1)
    needed = flag_repeated(texts, F.xxhash64("doc_id"), bits, cells, "wanted").where("wanted").drop("wanted")
    needed = needed.join(wanted, "doc_id", "left_semi")
    sets = stage_table(spark, full_sets(needed, words), "sets").dropDuplicates(["doc_id"])

    # Each turn merges the components of the turn before, so only links between these are left to follow.
    now, merges = members.withColumns({"component": F.col("doc_id"), "common": F.col("size")}), []
    for choose in (_most_central, _own_of_key, _outside_largest):
        now = stage_table(spark, now, "open-keys")
        if choose is _outside_largest:
            rare, now = _by_rarity(spark, now, sets, percent)
            met = _meetings(rare, rare, percent).unionByName(_meetings(now, choose(now), percent)).distinct()
        else:
            met = _meetings(now, choose(now), percent)
        links = stage_table(spark, confirmed(met, sets, percent), "links")
        merges.append(connected(spark, links.select("of", "to")))
        now = _still_open(_merged(now, merges[-1]))

    own = F.when(F.col("size") > 0, F.col("component")).otherwise(F.col("doc_id"))
    of_class = functools.reduce(_merged, merges, classes.withColumn("component", F.col("chosen")))
    of_class = stage_table(spark, of_class, "class-components")
    joined = signed.join(of_class, (F.col("digest_a") == F.col("of_a")) & (F.col("digest_b") == F.col("of_b")), "left")
    out = joined.select("doc_id", F.col("size").alias("n_shingles"), own.alias("component_id"))
    return out.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def _merged(rows: DataFrame, merges: DataFrame) -> DataFrame:
    """``rows`` with the component that theirs is now part of."""
    merges = merges.toDF("merged", "into")
    joined = rows.join(merges, F.col("component") == F.col("merged"), "left")
    return joined.withColumn("component", F.coalesce("into", "component")).drop("merged", "into")


def _still_open(now: DataFrame) -> DataFrame:
    """The members of keys that have more than one component."""
    keys = now.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    keys = keys.where("low <> high").select(F.col("key").alias("open_key"))
    return now.join(keys, F.col("key") == F.col("open_key"), "left_semi")


def _first_of_key(members: DataFrame, *order: Column) -> DataFrame:
    row = F.struct(*[c.alias(f"order_{i}") for i, c in enumerate(order)], *members.columns)
    return members.groupBy(F.col("key").alias("of_key")).agg(F.min(row).alias("first")).select("first.*")


def _most_central(members: DataFrame) -> DataFrame:
    return _first_of_key(members, -F.col("central"), F.xxhash64("doc_id"))


def _own_of_key(members: DataFrame) -> DataFrame:
    return _first_of_key(members, F.xxhash64("key", "doc_id"))


def _outside_largest(members: DataFrame) -> DataFrame:
    sizes = members.groupBy("key", "component").count()
    largest = sizes.groupBy(F.col("key").alias("of_key")).agg(F.max(F.struct("count", "component"))["component"].alias("largest"))
    joined = members.join(largest, F.col("key") == F.col("of_key"))
    return joined.where("component <> largest").select(*members.columns)


def drop_near_duplicates(
    spark: SparkSession,
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    words: int = 5,
    percent: int = 80,
) -> DataFrame:
    """``docs`` with one document of each group of near duplicates."""
    found = near_duplicates(spark, docs, doc_id, text, words, percent)
    dropped = found.where(~F.col("kept")).select(F.col("doc_id").alias("dropped_id"))
    return docs.join(dropped, column(docs, doc_id) == dropped["dropped_id"], "left_anti")
