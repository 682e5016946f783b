import os
import random

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tests.llm.rows import frame, odd_texts, prose
from vitalflow.llm.wordpieces import token_counts


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def greedy(model):
    known = SentencePieceProcessor(model_file=model)
    vocabulary = {
        known.id_to_piece(i).encode() for i in range(known.get_piece_size())
        if not (known.is_control(i) or known.is_unknown(i) or known.is_byte(i))
    }

    def count(word: bytes) -> int:
        text, at, n = "▁".encode() + word, 0, 0
        while at < len(text):
            ends = (e for e in range(min(len(text), at + 60), at, -1) if text[at:e] in vocabulary)
            at, n = next(ends, at + 1), n + 1
        return n

    return count


def test_matches_building_the_pieces(spark, model):
    rng = random.Random(9)
    texts = odd_texts(rng) + ["The international tokenization, don't!", "日本語 テキスト", "▁▁ ▁a"]
    texts += ["".join(rng.choices("etaoinshr dlcé▁Ü.", k=200)) for _ in range(100)] + [prose(rng, 40) for _ in range(20)]
    count = greedy(model)
    got = token_counts(frame(spark, [(i, t, "s") for i, t in enumerate(texts)]).withColumn("n_words", F.lit(1)), model).collect()
    assert len(got) == len(texts)
    for r in got:
        words = (texts[r.doc_id] or "").encode().split()
        assert (r.n_words, r.n_tokens) == (len(words), sum(map(count, words))), repr(texts[r.doc_id])[:80]


def test_empty_table(spark, model):
    assert token_counts(frame(spark, []), model).count() == 0
