"""Token ids of whole texts with a word-level BPE vocabulary.

The tokenizer splits at white space and between letters and punctuation before it
merges anything, so a text's ids are those of its words in a row. Each worker keeps the
ids of the words it has met and only asks the tokenizer for new ones. The vocabulary's
special tokens, written out in a text, have one id each and part the words around them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vitalflow.llm.textbytes import FOLDED, SPACE, chunks, hash_words

MOST_WORDS = 4_000_000  # words a worker remembers before it starts anew
_BREAK = "\x00"  # stands between words that are sent to the tokenizer together
_LETTER, _MARK, _OTHER = 1, 2, 4

# Classes of bytes. Only boundaries between a plain letter and plain punctuation are cut:
# there the tokenizer always splits. An apostrophe may belong to the letters after it.
_CLASS = np.full(256, _OTHER, np.uint8)
_CLASS[SPACE] = 0
_CLASS[[*range(65, 91), *range(97, 123)]] = _LETTER
_CLASS[[c for c in range(0x21, 0x7F) if not chr(c).isalnum() and c != 0x27]] = _MARK


def pieces(data: np.ndarray, special: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the parts of a text that can be tokenised on their own, without the
    ``special`` spans."""
    kind = _CLASS[data]
    lead = np.flatnonzero(data == 0xC3)  # U+00C0 to U+00FF are letters, but for two signs
    after = data[lead + 1]
    lead = lead[(after >= 0x80) & (after != 0x97) & (after != 0xB7)]
    kind[lead] = kind[lead + 1] = _LETTER
    for start, end in special:
        kind[start:end] = 0
    before = np.concatenate([[np.uint8(0)], kind[:-1]])
    cut = (kind ^ before) == (_LETTER | _MARK)
    return np.flatnonzero((kind != 0) & ((before == 0) | cut)), np.flatnonzero((before != 0) & ((kind == 0) | cut))


class WordIds:
    """Ids of words by the words' hash, filled as words are met."""

    def __init__(self, vocabulary: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(vocabulary)
        self.special = {t.content.encode(): i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        longest_first = sorted(self.special, key=len, reverse=True)
        self.find_special = re.compile(b"|".join(map(re.escape, longest_first)) or rb"(?!)").finditer
        self.stop = self.tokenizer.encode(_BREAK, add_special_tokens=False).ids[0]
        self.forget()

    def forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.first = np.zeros(0, np.int64)
        self.count = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and how many each word has."""
        parts = [words[i : i + 256] for i in range(0, len(words), 256)]
        between = f" {_BREAK} "
        sent = self.tokenizer.encode_batch_fast([between.join([*p, ""]) for p in parts], add_special_tokens=False)
        ids, counts = [], []
        for part, got in zip(parts, sent, strict=True):
            own = np.array(got.ids, np.uint32)
            stops = np.flatnonzero(own == self.stop)
            if len(stops) != len(part):  # a word holds the break itself
                each = [self.tokenizer.encode(w, add_special_tokens=False).ids for w in part]
                counts.append(np.array([len(x) for x in each], np.int64))
                ids.append(np.array([y for x in each for y in x], np.uint32))
            else:
                counts.append(np.diff(stops, prepend=-1) - 1)
                ids.append(np.delete(own, stops))
        return np.concatenate(ids), np.concatenate(counts)

    def learn(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> None:
        """Adds the words among these, sorted by hash and each given once, that are new."""
        if len(self.hashes) > MOST_WORDS:
            self.forget()
        at = np.searchsorted(self.hashes, hashes)
        known = np.zeros(len(hashes), bool)
        inner = at < len(self.hashes)
        known[inner] = self.hashes[at[inner]] == hashes[inner]
        if known.all():
            return
        raw = data.tobytes()
        new = np.flatnonzero(~known)
        ids, count = self.encode([raw[starts[i] : ends[i]].decode() for i in new])
        first = len(self.ids) + np.cumsum(count) - count
        self.ids = np.concatenate([self.ids, ids])
        self.hashes = np.insert(self.hashes, at[new], hashes[new])
        self.first = np.insert(self.first, at[new], first)
        self.count = np.insert(self.count, at[new], count)

    def text_ids(self, data: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the texts in a row, each followed by ``end_id``, and how many each has."""
        special = [(m.start(), m.end(), self.special[m[0]]) for m in self.find_special(data)]
        starts, ends = pieces(data, [s[:2] for s in special])
        hashes, one, which = np.unique(hash_words(data, starts, ends, FOLDED), return_index=True, return_inverse=True)
        self.learn(data, starts[one], ends[one], hashes)
        at = np.searchsorted(self.hashes, hashes)
        first, count = self.first[at][which], self.count[at][which]
        # Special tokens are words of one id at their places, and so is the end token at each text's line end.
        place = np.concatenate([offsets[1:] - 1, np.array([s[0] for s in special], np.int64)])
        single = np.concatenate([np.full(len(offsets) - 1, end_id), np.array([s[2] for s in special], np.int64)])
        order = np.argsort(place)
        behind = np.searchsorted(starts, place[order])
        first, count = np.insert(first, behind, -1), np.insert(count, behind, 1)
        done = np.cumsum(count)
        spot = np.repeat(first - (done - count), count) + np.arange(done[-1] if len(done) else 0)
        ids = self.ids[np.maximum(spot, 0)] if len(self.ids) else np.zeros(len(spot), np.uint32)
        last = done[behind + np.arange(len(behind))]
        ids[last - 1] = single[order]
        return ids, np.diff(last[order < len(offsets) - 1], prepend=0)


_word_ids: dict[str, WordIds] = {}


def word_ids(vocabulary: str) -> WordIds:
    """This worker's memory of a vocabulary."""
    if vocabulary not in _word_ids:
        _word_ids[vocabulary] = WordIds(vocabulary)
    return _word_ids[vocabulary]


def tokenise(docs: DataFrame, vocabulary: str, end_id: int) -> DataFrame:
    """``doc_id``, ``source``, ``doc_tokens`` and ``ids`` (little-endian unsigned 32-bit numbers)
    of ``(doc_id, source, text)``. Null counts as empty."""
    schema = docs.select("doc_id", "source").schema.add("doc_tokens", "long").add("ids", "binary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = word_ids(vocabulary)
        for batch in batches:
            for first, data, offsets in chunks(batch["text"]):
                ids, count = known.text_ids(data, offsets, end_id)
                ends = np.concatenate([[0], np.cumsum(count)]) * 4
                column = pa.Array.from_buffers(pa.large_binary(), len(count), [None, pa.py_buffer(ends), pa.py_buffer(ids)])
                rows = batch.slice(first, len(count))
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], rows["source"], pa.array(count), column.cast(pa.binary())], names=schema.names
                )

    return docs.mapInArrow(run, schema)
