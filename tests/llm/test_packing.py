import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.rows import frame, odd_texts, prose
from vitalflow.llm.packing import pack_documents, padding, sent_parts, sequence_edges
from vitalflow.llm.tokens import WordIds
from vitalflow.llm.textbytes import chunks

ODD_WORDS = [
    "Don't!", "it's", "'s", "!'s", "x'll.", "áb", "≠ =", "é.", "É!é", "—!", "!—a", "10,000", "a1b2", "ﬁ", "İI",
    " x", " ", "\x1f", "<|endoftext|>", "Å", "×a÷", "\x00", "a\x00b", "...e", "ÿ.ÿ", "日本語!", "\U0001f600!a",
    "<|startoftext|>", "a<|endoftext|>'t", "<|EndOfText|>", "<|endoftext|><|endoftext|>\u0338", "<<|startoftext|>>", "<|endoftext|",
]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def whole(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def test_word_memory_gives_the_tokenizers_ids(vocabulary):
    rng = random.Random(1)
    texts = [*odd_texts(rng), *ODD_WORDS, *["".join(rng.choices([*ODD_WORDS, " ", "\n", "ab", "Q", "."], k=12)) for _ in range(3000)]]
    want, known = whole(vocabulary), WordIds(vocabulary)
    for _ in range(2):
        for first, data, offsets in chunks(pa.array(texts), 5000):
            ids, count = known.text_ids(data, offsets, 2)
            for i, own in enumerate(np.split(ids, np.cumsum(count)[:-1])):
                assert own.tolist() == want(texts[first + i]), repr(texts[first + i][:80])


def test_special_tokens_have_one_id(vocabulary):
    for first, data, offsets in chunks(pa.array(["<|endoftext|>", None, "<|startoftext|> <|endoftext|>"])):
        ids, count = WordIds(vocabulary).text_ids(data, offsets, 2)
        assert (ids.tolist(), count.tolist()) == ([49407, 2, 2, 49406, 49407, 2], [2, 1, 3])


def test_round_trip_and_no_padding(spark, vocabulary):
    rng = random.Random(4)
    texts = odd_texts(rng) + ODD_WORDS + [prose(rng, rng.randint(0, 300)) for _ in range(150)]
    rows = [(i, t, rng.choice(["a", "a", "b", None])) for i, t in enumerate(texts)]
    docs = frame(spark, rows).withColumn("ids", F.lit(1)).withColumn("block", F.lit("x"))
    pieces = pack_documents(spark, docs, vocabulary, window=64, windows=16)
    got = pieces.collect()
    want, by_doc, by_sequence = whole(vocabulary), defaultdict(list), defaultdict(list)
    for r in got:
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) and r.length == len(r.ids)
        by_doc[r.doc_id].append((r.start, r.ids, r.doc_tokens))
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for doc_id, text, _ in rows:
        ids = [x for _, part, _ in sorted(by_doc[doc_id]) for x in part]
        assert ids == want(text) and len(ids) == by_doc[doc_id][0][2]
    for parts in by_sequence.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at == 64 or at < 64 and at & (at - 1) == 0
    assert padding(pieces, 64).first().padded == 0


def test_windows_hold_the_target_shares(spark, vocabulary):
    rng = random.Random(6)
    rows = [(i, prose(rng, rng.randint(5, 60)), "aaab"[i % 4]) for i in range(2000)]
    got = pack_documents(spark, frame(spark, rows), vocabulary, window=2048, windows=8, with_ids=False).collect()
    own, total = defaultdict(int), defaultdict(int)
    for r in got:
        total[r.sequence_id] += r.length
        own[r.sequence_id] += r.length * ("aaab"[r.doc_id % 4] == "b")
    share = sum(own.values()) / sum(total.values())
    within = [abs(own[s] / 2048 - share) < 0.2 for s in total if total[s] == 2048]
    assert sum(within) > 0.9 * len(within)


def test_windows_hold_many_sources_and_long_documents(spark, vocabulary):
    """Twenty sources, of which some have few, very long documents: full windows are near the target."""
    rng = random.Random(8)
    names = [f"s{i}" for i in range(20)]
    rows = [(i, prose(rng, 6000 if i % 20 < 5 and i < 20 else rng.randint(5, 300)), names[i % 20]) for i in range(900)]
    got = pack_documents(spark, frame(spark, rows), vocabulary, window=2048, windows=1 << 20, piece=32, with_ids=False).collect()
    own, total, whole_source = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in got:
        total[r.sequence_id] += r.length
        own[r.sequence_id, r.doc_id % 20] += r.length
        whole_source[r.doc_id % 20] += r.length
    full = [s for s in total if total[s] == 2048]
    assert len(full) > 50
    for s in full:
        for i in range(20):
            assert abs(own[s, i] - 2048 * whole_source[i] / sum(total.values())) <= 2 * 32 + 2


def test_order_is_that_of_deficit_round_robin():
    """Against the loop: a source is paid each round and sends the tokens it can pay for, ``piece`` at least."""
    rng = np.random.default_rng(0)
    source = np.sort(rng.integers(0, 4, 200))
    size = rng.integers(1, 90, 200)
    share, owed = np.array([0.5, 0.25, 0.125, 0.125]), np.array([0.0, 12.0, -30.0, 0.0])
    place = np.split(np.arange(size.sum()), np.cumsum([size[source == s].sum() for s in range(3)]))
    want, sent, turn = [], [0] * 4, 0
    while len(want) < size.sum():
        turn += 1
        for s in range(4):
            rounds = -(-16 // int(share[s] * 64))
            if turn % rounds == 0:
                due = int(owed[s] + share[s] * 64 * turn)
                want.extend(place[s][sent[s] : max(due, sent[s])])
                sent[s] = max(due, sent[s])
    start, stop = sent_parts(source, size, share[source], owed[source], 64, 16)
    assert np.concatenate([np.arange(a, b) for a, b in zip(start, stop)]).tolist() == want
    assert set(np.cumsum(size)[:-1]) <= set(start)  # no part reaches into another document


def test_sources_without_a_share_wait(spark, vocabulary):
    rows = [(i, "some words of a text " * 9, "ab"[i % 2]) for i in range(40)]
    got = pack_documents(spark, frame(spark, rows), vocabulary, shares={"a": 1.0}, window=64).orderBy("sequence_id", "offset").collect()
    turns = [r.doc_id % 2 for r in got]
    assert turns == sorted(turns)


def test_edges():
    assert sequence_edges(0, 64).tolist() == [0]
    assert np.diff(sequence_edges(64 * 2 + 37, 64)).tolist() == [64, 64, 32, 4, 1]


def test_empty_table(spark, vocabulary):
    assert pack_documents(spark, frame(spark, []), vocabulary).count() == 0
