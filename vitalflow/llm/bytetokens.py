"""Token ids of whole texts with a byte-level BPE vocabulary.

The tokenizer never merges across the place where white space follows other characters, nor from a
letter to a digit or a punctuation mark, so a text's ids are those of the words between such places in
a row, each with the white space before it. Each worker keeps the ids of the words it has met. New words
go to the tokenizer in one text; as the ids' bytes add up to that text, they show where each word ends.
"""

from __future__ import annotations

import json
import re

import numpy as np

from vitalflow.llm.textbytes import EXACT, SPACE, distinct, hash_words
from vitalflow.llm.tokens import MOST_WORDS, WordIds

# A cut is made behind visible ASCII, or a letter of two bytes: white space beyond ASCII would join the blanks after it.
_VISIBLE = np.zeros(256, bool)
_VISIBLE[0x21:0x7F] = True
_TWO_BYTES = np.zeros(256, bool)
_TWO_BYTES[0xC3:0xE0] = True
# Classes of bytes: white space, ASCII letters, and other visible ASCII but the apostrophe, which may belong to
# the letters around it.
_BLANK, _LETTER, _MARK = 1, 2, 3
_CLASS = bytes(
    _BLANK if SPACE[i] else _LETTER if i < 128 and chr(i).isalpha() else _MARK if _VISIBLE[i] and i != 0x27 else 0 for i in range(256)
)


def words(data: np.ndarray, offsets: np.ndarray, special: list[tuple[int, int]] = ()) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words of all texts. The line end after each text belongs to none.
    The ``special`` spans are not cut."""
    kind = np.frombuffer(data.tobytes().translate(_CLASS), np.uint8)
    cut = kind == _MARK
    cut[1:] &= kind[:-1] == _LETTER
    for start, end in special:
        cut[start + 1 : end] = False
    space = np.flatnonzero(kind == _BLANK)
    cut[space[_VISIBLE[data[space - 1]] | _TWO_BYTES[data[space - 2]]]] = True
    cut[offsets[:-1]] = cut[offsets[1:] - 1] = True
    starts = np.flatnonzero(cut)
    ends = np.append(starts[1:], len(data))
    own = np.ones(len(starts), bool)
    own[np.searchsorted(starts, offsets[1:] - 1)] = False
    return starts[own], ends[own]


class ByteWordIds(WordIds):
    """Ids of words by their hash, for a byte-level vocabulary."""

    def __init__(self, vocabulary: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(vocabulary)
        added = {i: t.content.encode() for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        special = {i: len(t) for i, t in added.items()}
        longest_first = sorted(added.values(), key=len, reverse=True)
        self.find_special = re.compile(b"|".join(map(re.escape, longest_first)) or rb"(?!)").finditer
        with open(vocabulary, encoding="utf-8") as file:
            pieces = json.load(file)["model"]["vocab"]
        self.size = max([*pieces.values(), *special]) + 1
        self.width = np.zeros(self.size, np.int64)  # the vocabulary writes every byte as one character
        self.width[list(pieces.values())] = [len(p) for p in pieces]
        self.width[list(special)] = list(special.values())
        self.forget()

    def learn(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> None:
        """Adds the words among these, sorted by hash and each given once, that are new."""
        if len(self.hashes) > MOST_WORDS:
            self.forget()
        at = np.searchsorted(self.hashes, hashes)
        new = np.append(self.hashes, np.uint64(0))[at] != hashes
        new |= at == len(self.hashes)
        if not new.any():
            return
        # Words that begin with white space and end with a visible character keep their ids in any company.
        joined = SPACE[data[starts]] & _VISIBLE[data[ends - 1]]
        together, alone = (new & joined).nonzero()[0], (new & ~joined).nonzero()[0]
        ids, count = self.encode_together(data, starts[together], ends[together])
        raw = data.tobytes()
        own = self.tokenizer.encode_batch_fast([raw[starts[i] : ends[i]].decode() for i in alone], add_special_tokens=False)
        own = [np.array(e.ids, np.uint32) for e in own]
        count = np.concatenate([count, np.array([len(i) for i in own], np.int64)])
        first = len(self.ids) + np.cumsum(count) - count
        self.ids = np.concatenate([self.ids, ids, *own])
        order = np.concatenate([together, alone])
        back = np.argsort(order)
        order = order[back]
        self.hashes = np.insert(self.hashes, at[order], hashes[order])
        self.first = np.insert(self.first, at[order], first[back])
        self.count = np.insert(self.count, at[order], count[back])

    def encode_together(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and how many each word has."""
        size = ends - starts
        until = np.cumsum(size)
        text = data[np.repeat(starts - (until - size), size) + np.arange(size.sum())].tobytes()
        cuts = [0, *until[511::512].tolist(), len(text)]
        got = self.tokenizer.encode_batch_fast([text[a:b].decode() for a, b in zip(cuts, cuts[1:])], add_special_tokens=False)
        ids = np.concatenate([np.array(g.ids, np.uint32) for g in got])
        return ids, np.diff(np.searchsorted(np.cumsum(self.width[ids]), until, "right"), prepend=0)

    def text_ids(self, data: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the texts in a row, each followed by ``end_id``, and how many each has."""
        starts, ends = words(data, offsets, [m.span() for m in self.find_special(data)])
        hashes, one, which = distinct(hash_words(data, starts, ends, EXACT))
        self.learn(data, starts[one], ends[one], hashes)
        at = np.searchsorted(self.hashes, hashes)
        first, count = self.first[at][which], self.count[at][which]
        behind = np.searchsorted(starts, offsets[1:] - 1)
        first, count = np.insert(first, behind, -1), np.insert(count, behind, 1)
        done = np.cumsum(count)
        spot = np.repeat(first - (done - count), count) + np.arange(done[-1])
        ids = self.ids[np.maximum(spot, 0)] if len(self.ids) else np.zeros(len(spot), np.uint32)
        last = done[behind + np.arange(len(behind))]
        ids[last - 1] = end_id
        return ids, np.diff(last, prepend=0)


_word_ids: dict[str, ByteWordIds] = {}


def byte_word_ids(vocabulary: str) -> ByteWordIds:
    """This worker's memory of a vocabulary."""
    if vocabulary not in _word_ids:
        _word_ids[vocabulary] = ByteWordIds(vocabulary)
    return _word_ids[vocabulary]
