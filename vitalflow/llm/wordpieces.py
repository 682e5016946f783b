"""Token counts by greedy longest match, without building the tokens.

The vocabulary is a trie whose states also have failure links. Where no longer match is
possible, the state's link leads to the state of what is left after its tokens are popped,
and their number was counted when the automaton was built. Every byte is read once, so a
word takes time in proportion to its length, whatever the vocabulary.

All distinct words of a chunk of text walk through the automaton together, one byte at a
time. Single bytes are tokens too, so no word is unknown.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from vitalflow.llm.columns import column
from vitalflow.llm.textbytes import SPACE, chunks, hash_words, runs

WORD_START = "▁"  # stands before every word, and begins the tokens that can begin a word


class LongestMatch:
    """``child`` has a row of 256 next states for each state, -1 where there is none; ``link`` and
    ``popped`` are each state's failure link and the tokens popped on the way."""

    def __init__(self, tokens: Iterable[bytes]) -> None:
        tree: list[dict[int, int]] = [{}]
        ends = [False]
        for token in [*({bytes([i]) for i in range(256)} | set(tokens)) - {b""}]:
            state = 0
            for byte in token:
                if byte not in tree[state]:
                    tree[state][byte] = len(tree)
                    tree.append({})
                    ends.append(False)
                state = tree[state][byte]
            ends[state] = True
        self.link, self.popped = np.zeros(len(tree), np.int32), np.zeros(len(tree), np.int32)
        self.child = np.full((len(tree), 256), -1, np.int32)
        queue = [0]
        for state in queue:
            for byte, after in tree[state].items():
                self.child[state, byte] = after
                if ends[after]:
                    self.popped[after] = 1
                else:
                    back, popped = int(self.link[state]), int(self.popped[state])
                    while byte not in tree[back]:
                        back, popped = int(self.link[back]), popped + int(self.popped[back])
                    self.link[after], self.popped[after] = tree[back][byte], popped
                queue.append(after)
        self.start = 0
        for byte in WORD_START.encode():
            self.start = tree[self.start].get(byte, 0)

    def count(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Tokens of every word, the longest word first."""
        state = np.full(len(starts), self.start, np.int32)
        tokens = np.zeros(len(starts), np.int64)
        length = ends - starts
        for i in range(int(length.max(initial=0))):
            live = np.searchsorted(-length, -i, "left")
            byte = data[starts[:live] + i]
            after = self.child[state[:live], byte]
            lost = np.flatnonzero(after < 0)
            while len(lost):
                tokens[lost] += self.popped[state[lost]]
                state[lost] = self.link[state[lost]]
                after[lost] = self.child[state[lost], byte[lost]]
                lost = lost[after[lost] < 0]
            state[:live] = after
        while state.any():
            tokens += self.popped[state]
            state = self.link[state]
        return tokens


_automata: dict[str, LongestMatch] = {}


def automaton(model: str) -> LongestMatch:
    """This worker's automaton of a sentencepiece model's vocabulary."""
    if model not in _automata:
        from sentencepiece import SentencePieceProcessor

        known = SentencePieceProcessor(model_file=model)
        plain = [i for i in range(known.get_piece_size()) if not (known.is_control(i) or known.is_unknown(i) or known.is_byte(i))]
        _automata[model] = LongestMatch([WORD_START.encode(), *(known.id_to_piece(i).encode() for i in plain)])
    return _automata[model]


def token_counts(docs: DataFrame, model: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_words`` (runs without ASCII white space) and
    ``n_tokens``. Null and empty texts have none."""
    asked = docs.select(column(docs, doc_id).alias("doc_id"), column(docs, text).alias("text"))
    schema = StructType([asked.schema["doc_id"], *[StructField(n, LongType()) for n in ("n_words", "n_tokens")]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = automaton(model)
        for batch in batches:
            for first, data, offsets in chunks(batch["text"]):
                starts, ends = runs(~SPACE[data])
                _, one, which = np.unique(hash_words(data, starts, ends), return_index=True, return_inverse=True)
                order = np.argsort(starts[one] - ends[one], kind="stable")
                tokens = np.empty(len(one), np.int64)
                tokens[order] = known.count(data, starts[one][order], ends[one][order])
                total = np.concatenate([[0], np.cumsum(tokens[which])])
                upto = np.searchsorted(starts, offsets)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, len(offsets) - 1), pa.array(np.diff(upto)), pa.array(np.diff(total[upto]))],
                    names=schema.names,
                )

    return asked.mapInArrow(run, schema)
