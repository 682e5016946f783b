"""A range coder for token ids whose model adapts while it codes.

Ids are cut into blocks that start anew, so that each can be read on its own. Within a block, two
tables say which id followed the last id (order 1) and the last two (order 2), and the ids met so
far are counted (order 0). The three predictions and an even spread over the vocabulary are mixed
into one distribution, in which each has the share that it has earned so far.
The coder narrows its range by the id's part of that distribution.

All blocks of a call advance together, one id a step, as lanes of NumPy arrays. Everything is whole
numbers, so every machine reads what another one wrote.
"""

from __future__ import annotations

import numpy as np

BLOCK = 4096  # ids in a block
LANES = 2048  # blocks that are coded together
_ID_BITS = 18
MOST_IDS = (1 << _ID_BITS) - BLOCK  # size of the largest vocabulary
_TOTAL_BITS, _SLOT_BITS = 26, 8
_TOTAL, _SLOTS = 1 << _TOTAL_BITS, 1 << _SLOT_BITS
_ONE = 1 << 16  # shares are 16-bit fractions
_LEAST, _MOST = _ONE // 64, _ONE * 15 // 16
_WORD = np.uint64(32)
_LOW = np.uint64(0xFFFFFFFF)


class Forecast:
    """Which id came last after a context, and the share that such forecasts have earned in each lane."""

    def __init__(self, lanes: int) -> None:
        self.known = np.full(lanes * _SLOTS, -1, np.int32)
        self.first = np.arange(lanes) * _SLOTS
        self.earned = np.full(lanes, _ONE // 4)

    def look_up(self, context: np.ndarray) -> None:
        n = len(context)
        self.slot = self.first[:n] + ((context * 0x9E3779B1 >> 15) & (_SLOTS - 1))
        self.id = self.known.take(self.slot)
        self.share = self.earned[:n]

    def learn(self, ids: np.ndarray, right: np.ndarray) -> None:
        earned = self.earned[: len(ids)]
        earned += right * (_MOST - _LEAST) + _LEAST - earned >> 5
        self.known[self.slot] = ids


class Mixture:
    """The distribution of the next id in every lane. Its parts follow each other: the order-2 forecast up
    to ``a``, the order-1 forecast up to ``b``, the ids counted so far up to ``c``, and the whole vocabulary."""

    def __init__(self, lanes: int, vocabulary: int) -> None:
        self.vocabulary = vocabulary
        self.two, self.one = Forecast(lanes), Forecast(lanes)
        self.last, self.before = np.zeros(lanes, np.int64), np.zeros(lanes, np.int64)
        self.familiar = np.full(lanes, _ONE // 2)
        self.lane = np.arange(lanes, dtype=np.int64)
        self.upper = (self.lane << _ID_BITS).astype(np.uint32)
        self.history = np.zeros((BLOCK, lanes), np.uint32)
        self.step = 0
        self.doublings = -1  # ids that are counted, as a power of two

    def count(self, n: int) -> bool:
        """Counts the ids so far anew whenever the past has doubled."""
        if self.step < 32 or self.step & (self.step - 1):
            return False
        past = np.ascontiguousarray(self.history[: self.step, :n].T)  # the lane is in the upper bits
        past.sort(axis=1)
        past = past.reshape(-1)
        change = np.diff(past, prepend=past[:1] + np.uint32(1)) != 0
        begin = change.nonzero()[0]
        self.seen, self.until = past[begin], np.append(begin, len(past)).astype(np.int32)
        self.nth = np.cumsum(change, dtype=np.int32) - np.int32(1)
        self.doublings = self.step.bit_length() - 1
        return True

    def find(self, ahead: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of coming steps, a row for every lane, stand among the counted ones, and which do not."""
        places, fresh = np.empty(ahead.T.shape, np.int32), np.empty(ahead.T.shape, bool)
        for i in range(0, len(ahead), 64):  # a few lanes at a time take little memory
            some = slice(i, i + 64)
            upper = self.upper[: len(ahead)][some]
            keys = upper[:, None] + ahead[some].astype(np.uint32)
            first, last = np.searchsorted(self.seen, [upper[0], upper[-1] + np.uint32((1 << _ID_BITS) - 1)])
            own = self.seen[first:last]  # of these lanes only, which is found faster
            at = np.minimum(np.searchsorted(own, keys), len(own) - 1)
            places[:, some], fresh[:, some] = (at + first).T, (own[at] != keys).T
        return places, fresh

    def forecast(self, n: int) -> None:
        last = self.last[:n]
        self.two.look_up(last * 0x2545F + self.before[:n] + 1)
        self.one.look_up(last)
        self.a = self.two.share << (_TOTAL_BITS - 16)
        self.b = self.a + ((_TOTAL - self.a) * self.one.share >> 16) * (self.one.id != self.two.id)
        self.c = self.b
        if self.doublings > 0:
            rest = _TOTAL - self.b
            self.c = self.b + np.minimum(rest * self.familiar[:n] >> 16, rest - self.vocabulary)

    def part_of(self, ids: np.ndarray, at: np.ndarray | None, fresh: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of the ids' parts. ``fresh`` says which have not been counted."""
        self.ids = ids32 = ids.astype(np.int32)
        if self.doublings > 0:
            offset, span = self.lane[: len(ids)] << self.doublings, self.c - self.b
            start = self.b + (span * (self.until.take(at) - offset) >> self.doublings)
            end = self.b + (span * (self.until.take(at + 1) - offset) >> self.doublings)
            self.fresh, new = fresh, fresh.nonzero()[0]
        else:
            start, end, new = np.empty_like(ids), np.empty_like(ids), slice(None)
        base, span, low = self.c[new], _TOTAL - self.c[new], ids[new]
        start[new], end[new] = base + low * span // self.vocabulary, base + (low + 1) * span // self.vocabulary
        self.is_two, self.is_one = self.two.id == ids32, self.one.id == ids32
        guessed = self.is_one.nonzero()[0]
        start[guessed], end[guessed] = self.a[guessed], self.b[guessed]
        guessed = self.is_two.nonzero()[0]
        start[guessed], end[guessed] = 0, self.a[guessed]
        return start, end

    def id_at(self, point: np.ndarray) -> tuple[np.ndarray, np.ndarray | None, np.ndarray | None]:
        """The ids in whose parts the points lie, their places among the counted ones, and which are fresh.
        Quotients of numbers this small are exact as floats, and faster."""
        at = fresh = None
        if self.doublings > 0:
            rank = ((((point - self.b + 1) << self.doublings) - 1) / np.maximum(self.c - self.b, 1)).astype(np.int64)
            rank = np.minimum(np.maximum(rank, 0), (1 << self.doublings) - 1)
            at = self.nth.take((self.lane[: len(point)] << self.doublings) + rank)
            ids = (self.seen.take(at) & np.uint32((1 << _ID_BITS) - 1)).astype(np.int64)
            fresh = point >= self.c
            new = fresh.nonzero()[0]
        else:
            ids, new = np.empty_like(point), slice(None)
        ids[new] = ((point[new] - self.c[new] + 1) * self.vocabulary - 1) / (_TOTAL - self.c[new])
        guessed = (point < self.b).nonzero()[0]
        ids[guessed] = self.one.id[guessed]
        guessed = (point < self.a).nonzero()[0]
        ids[guessed] = self.two.id[guessed]
        return ids, at, fresh

    def learn(self, ids: np.ndarray) -> None:
        n = len(ids)
        self.two.learn(self.ids, self.is_two)
        self.one.learn(self.ids, self.is_one)
        if self.doublings > 0:
            plain = (~(self.is_two | self.is_one)).nonzero()[0]
            old = self.familiar[plain]
            self.familiar[plain] = old + ((_MOST - self.fresh[plain] * (_MOST - _LEAST) - old) >> 5)
        np.add(self.upper[:n], self.ids.view(np.uint32), out=self.history[self.step, :n])
        self.before[:n], self.last[:n] = self.last[:n], ids
        self.step += 1


def _narrow(low: np.ndarray, width: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
    """The new range, which lanes are to shift out a word, and those words."""
    unit = width >> np.uint64(_TOTAL_BITS)
    low, width = low + unit * start.astype(np.uint64), unit * (end - start).astype(np.uint64)
    shift = (width <= _LOW).nonzero()[0]
    out = low[shift]
    # A range that straddles two words is cut at the border.
    width[shift] = np.minimum(width[shift], np.uint64(1 << 32) - (out & _LOW)) << _WORD
    low[shift] = out << _WORD
    return low, width, shift, out >> _WORD


def _lengths(total: int) -> np.ndarray:
    return np.diff(np.append(np.arange(0, total, BLOCK), total))


def encode(ids: np.ndarray, vocabulary: int) -> list[np.ndarray]:
    """The coded 32-bit words of every block of ``ids``, all of which are below ``vocabulary``."""
    if vocabulary > MOST_IDS:
        raise ValueError(f"the vocabulary has {vocabulary} ids, more than {MOST_IDS}")
    size = _lengths(len(ids))
    lanes = len(size)
    if not lanes:
        return []
    rows = np.zeros(lanes * BLOCK, np.int32)
    rows[: len(ids)] = ids
    rows = np.ascontiguousarray(rows.reshape(lanes, BLOCK).T)
    model = Mixture(lanes, vocabulary)
    low, width = np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64)
    lane, words = [], []
    counted, places = 0, (None, None)
    for t in range(size[0]):
        n = lanes - (t >= size[-1])
        if model.count(n):
            counted, places = t, model.find(rows[t : 2 * t, :n].T)
        model.forecast(n)
        own = rows[t, :n].astype(np.int64)
        start, end = model.part_of(own, *(p if p is None else p[t - counted, :n] for p in places))
        low[:n], width[:n], shift, out = _narrow(low[:n], width[:n], start, end)
        lane.append(shift.astype(np.int16))
        words.append(out.astype(np.uint32))
        model.learn(own)
    lane = np.concatenate([*lane, np.arange(lanes), np.arange(lanes)])
    words = np.concatenate([*words, low >> _WORD, low & _LOW]).astype(np.uint32)
    return np.split(words[np.argsort(lane, kind="stable")], np.cumsum(np.bincount(lane))[:-1])


def decode(blocks: list[np.ndarray], total: int, vocabulary: int) -> np.ndarray:
    """The ``total`` ids of consecutive blocks, of which only the last may be short."""
    size = _lengths(total)
    lanes = len(size)
    if not lanes:
        return np.zeros(0, np.uint32)
    words = np.concatenate(blocks).astype(np.uint64)
    next_word = np.cumsum([0, *(len(b) for b in blocks[:-1])])
    code = (words[next_word] << _WORD) | words[next_word + 1]
    next_word = next_word + 2
    model = Mixture(lanes, vocabulary)
    low, width = np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64)
    rows = np.zeros((BLOCK, lanes), np.uint32)
    for t in range(size[0]):
        n = lanes - (t >= size[-1])
        model.count(n)
        model.forecast(n)
        unit = width[:n] >> np.uint64(_TOTAL_BITS)
        point = np.minimum((code[:n] - low[:n]) // unit, np.uint64(_TOTAL - 1)).astype(np.int64)
        ids, at, fresh = model.id_at(point)
        start, end = model.part_of(ids, at, fresh)
        low[:n], width[:n], shift, _ = _narrow(low[:n], width[:n], start, end)
        code[shift] = (code[shift] << _WORD) | words[next_word[shift]]
        next_word[shift] += 1
        rows[t, :n] = ids
        model.learn(ids)
    return rows.T.reshape(-1)[:total]
