import os
import random

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tests.llm.rows import odd_texts
from vitalflow.llm.bytetokens import ByteWordIds
from vitalflow.llm.textbytes import chunks

BITS = [
    " ", "  ", "\n", "\r\n", "\t", "\x0b", "\x1c", "\x85", " ", " ", "　", " ", "a", "B.", "'s", "don't", "12", "(", "-x", "'", ",", "é", "ß.",
    "日本", "\U0001f600", "\x00", "<|endoftext|>", "<|endof", "text|>", "<|", "÷", "ա", "ا", "...", "﻿", "́",
]


def test_word_memory_gives_the_tokenizers_ids():
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = random.Random(3)
    texts = [*odd_texts(rng), *BITS, *["".join(rng.choices(BITS, k=rng.randint(1, 14))) for _ in range(6000)]]
    tokenizer, known = Tokenizer.from_file(vocabulary), ByteWordIds(vocabulary)
    for _ in range(2):
        for first, data, offsets in chunks(pa.array(texts), 5000):
            ids, count = known.text_ids(data, offsets, 2)
            for i, own in enumerate(np.split(ids, np.cumsum(count)[:-1])):
                text = texts[first + i] or ""
                assert own.tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 2], repr(text[:80])


def test_marks_behind_a_word_do_not_make_it_a_new_one():
    known = ByteWordIds(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for _, data, offsets in chunks(pa.array([" ".join(["", "bakilo", *(f"bakilo{m}" for m in ",.;:!?)%7")])])):
        known.text_ids(data, offsets, 2)
    assert len(known.hashes) == 10  # the word and nine marks
