"""Words of Arrow text columns as NumPy arrays.

Texts stay one run of UTF-8 bytes; words are pairs of positions in it and 64-bit hashes,
so that a task handles millions of words without making a Python object of each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK = 1 << 21  # bytes of text that are worked on at once; a longer text is a chunk of its own
TEXT_BITS = 12  # a chunk has at most 2**12 texts

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

_rng = np.random.default_rng(20240101)
#: A random number for every byte; in FOLDED, A-Z have those of a-z.
EXACT = _rng.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
FOLDED = EXACT.copy()
FOLDED[65:91] = EXACT[97:123]
_BASE = 0x9E3779B97F4A7C15
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


_LINE_END = pa.scalar("", pa.large_string()), pa.scalar("\n", pa.large_string())


def chunks(texts: pa.Array | pa.ChunkedArray, limit: int = CHUNK) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, bytes, offsets)`` of consecutive texts of about ``limit`` bytes. Every
    text ends with a line feed, so that none runs into the next; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False) + 1)
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        last = max(first + 1, min(first + (1 << TEXT_BITS), int(np.searchsorted(ends, before + limit, "right"))))
        part = pc.binary_join_element_wise(texts[first:last], *_LINE_END)
        part = pa.concat_arrays([part]) if part.offset else part
        offsets = np.frombuffer(part.buffers()[1], np.int64, len(part) + 1)
        yield first, np.frombuffer(part.buffers()[2], np.uint8, offsets[-1]), offsets
        first = last


def runs(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true."""
    edge = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    return edge[::2], edge[1::2]


def mix64(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of a 64-bit number over all of it."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64."""
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(max(n, 1 << 20), base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray = EXACT) -> np.ndarray:
    """A 64-bit hash of the bytes of every word, by running sums over blocks of words."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        low = int(starts[i])
        j = max(i + 1, int(np.searchsorted(ends, low + (1 << 18), "right")))
        span = int(ends[j - 1]) - low
        powers, inverse = _powers_to(span + 1)
        sums = np.zeros(span + 1, np.uint64)
        np.cumsum(codes[data[low : low + span]] * powers[:span], out=sums[1:])
        s, e = starts[i:j] - low, ends[i:j] - low
        out[i:j] = (sums[e] - sums[s]) * inverse[s]
        i = j
    return mix64(out)


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct hashes in order, where each one stands first, and which of them every hash is. Only the
    distinct ones are sorted."""
    coded = pa.array(hashes).dictionary_encode()
    found, which = coded.dictionary.to_numpy(), coded.indices.to_numpy()
    one = np.flatnonzero(np.diff(np.maximum.accumulate(which), prepend=-1))
    order = np.argsort(found)
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    return found[order], one[order], place[which]
