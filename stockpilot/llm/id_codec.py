"""Lossless coding of token ids: mixed predictions driving a range coder.

A block's ids are cut into lanes of equal length that are coded in step, as numpy
arrays, with one shared model. The model starts empty in every block and learns
from each step:

* order 0: how often each id came, as cumulative frequencies;
* order 1 and 2: the id that last followed the previous one or two ids, with a
  confidence of 0 to 3.

How often such predictions came true at each pair of confidences gives the
weights with which the three are mixed into one distribution for the range coder.
A block ends with nothing carried over, and its header holds a checksum of the ids.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

STEPS = 256
_MAGIC = b"CMR1"
_HEADER = "<4sIIII"  # magic, ids, vocabulary, lanes, CRC-32 of the ids as <u4
_UNITS = 128  # mixing weights add up to this
_LOW_BITS, _WORD_BITS = 32, 16
_CONTEXTS = 1 << 18
_RENEW_EVERY = 16


class _Model:
    """Predictions shared by all lanes of a block; coder and decoder keep equal copies."""

    def __init__(self, vocabulary: int, lanes: int) -> None:
        self.vocabulary = vocabulary
        self.slots = 1 << max(12, (2 * vocabulary - 1).bit_length())
        self.shift = np.uint64((self.slots * _UNITS).bit_length() - 1)
        self.seen = np.zeros(vocabulary, dtype=np.int64)
        self.after_one = np.zeros(vocabulary + 1, dtype=np.int32)  # id * 4 + confidence
        self.after_two = np.zeros(_CONTEXTS, dtype=np.int32)
        self.outcomes = np.zeros((32, 4), dtype=np.int64)  # by confidences; hits of neither, one, two, both
        self.recent: list[np.ndarray] = []
        self.steps = 0
        self.last = np.full(lanes, vocabulary, dtype=np.int32)
        self.before = self.last
        self._renew()

    def _renew(self) -> None:
        """Turn the counts so far into frequencies and weights."""
        if self.recent:
            self.seen += np.bincount(np.concatenate(self.recent), minlength=self.vocabulary)
            self.recent = []
        total = int(self.seen.sum())
        spare = self.slots - self.vocabulary  # every id keeps one slot
        share = self.seen * spare // total if total else np.zeros_like(self.seen)
        frequency = share + 1
        frequency[int(share.argmax())] += self.slots - int(frequency.sum())
        self.below = np.concatenate([[0], np.cumsum(frequency)]).astype(np.int32)
        self.by_slot = np.repeat(np.arange(self.vocabulary, dtype=np.int32), frequency)
        tried = self.outcomes.sum(axis=1) + 2
        one = (self.outcomes[:, 1] + self.outcomes[:, 3]) * (_UNITS - 2) // tried
        two = self.outcomes[:, 2] * (_UNITS - 2) // tried
        self.weight_one, self.weight_two = one.astype(np.int32), two.astype(np.int32)
        self.weight_zero = _UNITS - self.weight_one - self.weight_two

    def predict(self) -> None:
        """Set each lane's predicted ids and scaled weights for the next id."""
        self.context = (self.last * np.int32(40503) ^ self.before * np.int32(30011)) & np.int32(_CONTEXTS - 1)
        self.slot_one, self.slot_two = self.after_one[self.last], self.after_two[self.context]
        self.one, self.two = self.slot_one >> 2, self.slot_two >> 2
        self.kind = (self.slot_one & 3) * 4 + (self.slot_two & 3) + 16 * (self.one == self.two)
        self.zero = self.weight_zero[self.kind]
        self.extra_one = self.weight_one[self.kind] * np.int32(self.slots)
        self.extra_two = self.weight_two[self.kind] * np.int32(self.slots)

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and width of each lane's id in the mixed distribution."""
        below = self.below[ids]
        start = self.zero * below + self.extra_one * (ids > self.one) + self.extra_two * (ids > self.two)
        width = self.zero * (self.below[ids + 1] - below) + self.extra_one * (ids == self.one) + self.extra_two * (ids == self.two)
        return start, width

    def find(self, value: np.ndarray) -> np.ndarray:
        """The id whose interval holds ``value``: take out the extra width of either
        prediction, the smaller id's first, and look up what is left by order 0."""
        one_first = self.one <= self.two
        for ids, extra in (
            (np.where(one_first, self.one, self.two), np.where(one_first, self.extra_one, self.extra_two)),
            (np.where(one_first, self.two, self.one), np.where(one_first, self.extra_two, self.extra_one)),
        ):
            value = value - np.minimum(np.maximum(value - self.zero * self.below[ids + 1] + 1, 0), extra)
        return self.by_slot[(value / self.zero).astype(np.int32)]  # exact: both are far below 2**53

    def learn(self, ids: np.ndarray) -> None:
        hit_one, hit_two = ids == self.one, ids == self.two
        self.outcomes += np.bincount(self.kind * 4 + hit_one + 2 * hit_two, minlength=128).reshape(32, 4)
        fresh = ids << 2
        for table, at, slot, hit in ((self.after_one, self.last, self.slot_one, hit_one), (self.after_two, self.context, self.slot_two, hit_two)):
            sure = slot & 3
            table[at] = np.where(hit, slot + (sure < 3), np.where(sure > 0, slot - 1, fresh))
        self.recent.append(ids)
        self.before, self.last = self.last, ids
        self.steps += 1
        if self.steps % _RENEW_EVERY == 0 or self.steps & (self.steps - 1) == 0:
            self._renew()


def encode_ids(ids: np.ndarray) -> bytes:
    """One self-contained block of any number of ids below 2**20."""
    ids = np.ascontiguousarray(ids, dtype="<u4")
    n, checksum = len(ids), zlib.crc32(ids.tobytes())
    if not n:
        return struct.pack(_HEADER, _MAGIC, 0, 0, 0, checksum)
    vocabulary, lanes = int(ids.max()) + 1, -(-n // STEPS)
    if vocabulary > 1 << 20:
        raise ValueError("token ids must be below 2**20")
    padded = np.zeros(lanes * STEPS, dtype=np.int32)
    padded[:n] = ids
    columns = np.ascontiguousarray(padded.reshape(lanes, STEPS).T)
    model = _Model(vocabulary, lanes)
    low = np.zeros(lanes, dtype=np.uint64)
    width = np.full(lanes, (1 << (_LOW_BITS + _WORD_BITS)) - 1, dtype=np.uint64)
    floor, keep = np.uint64(1 << _LOW_BITS), np.uint64((1 << _LOW_BITS) - 1)
    low_bits, word_bits = np.uint64(_LOW_BITS), np.uint64(_WORD_BITS)
    owners, words = [], []

    def put(where: np.ndarray) -> None:
        value = low[where]
        owners.append(where)
        words.append((value >> low_bits).astype(np.uint32))
        low[where] = (value & keep) << word_bits

    for column in columns:
        model.predict()
        start, size = model.interval(column)
        unit = width >> model.shift
        low += unit * start.astype(np.uint64)
        width = unit * size.astype(np.uint64)
        while len(where := np.flatnonzero(width < floor)):
            put(where)
            width[where] <<= word_bits
        model.learn(column)
    for _ in range(3):
        put(np.arange(lanes))
    owner, word = np.concatenate(owners), np.concatenate(words)
    # Numbers of 16 bits sort much faster, and blocks seldom have more lanes.
    word = word[np.argsort(owner.astype(np.uint16) if lanes <= 1 << 16 else owner, kind="stable")]
    while (over := word >> np.uint32(_WORD_BITS)).any():  # carries go to the word before
        word &= np.uint32(0xFFFF)
        word[:-1] += over[1:]
    lengths = np.bincount(owner, minlength=lanes).astype("<u4")
    return struct.pack(_HEADER, _MAGIC, n, vocabulary, lanes, checksum) + lengths.tobytes() + word.astype("<u2").tobytes()


def decode_ids(block: bytes) -> np.ndarray:
    """The ids of a block; raises ``ValueError`` where it is damaged."""
    magic, n, vocabulary, lanes, checksum = struct.unpack_from(_HEADER, block)
    if magic != _MAGIC:
        raise ValueError("not a block of token ids")
    out = np.zeros((STEPS, lanes), dtype=np.int32)
    if n:
        lengths = np.frombuffer(block, "<u4", lanes, struct.calcsize(_HEADER)).astype(np.int64)
        words = np.frombuffer(block, "<u2", offset=struct.calcsize(_HEADER) + 4 * lanes).astype(np.uint64)
        if int(lengths.sum()) != len(words):
            raise ValueError("a block of token ids is cut short")
        words = np.append(words, np.zeros(1, np.uint64))
        at = np.cumsum(lengths) - lengths
        last = len(words) - 1
        word_bits = np.uint64(_WORD_BITS)
        code = (words[at] << np.uint64(32)) | (words[at + 1] << word_bits) | words[at + 2]
        at += 3
        model = _Model(vocabulary, lanes)
        width = np.full(lanes, (1 << (_LOW_BITS + _WORD_BITS)) - 1, dtype=np.uint64)
        floor, top = np.uint64(1 << _LOW_BITS), np.uint64(model.slots * _UNITS - 1)
        for step in range(STEPS):
            model.predict()
            unit = width >> model.shift
            ids = model.find(np.minimum(code // unit, top).astype(np.int32))
            start, size = model.interval(ids)
            code -= unit * start.astype(np.uint64)
            width = unit * size.astype(np.uint64)
            while len(where := np.flatnonzero(width < floor)):
                width[where] <<= word_bits
                code[where] = (code[where] << word_bits) | words[np.minimum(at[where], last)]
                at[where] += 1
            model.learn(ids)
            out[step] = ids
    ids = np.ascontiguousarray(out.T).reshape(-1)[:n].astype("<u4")
    if zlib.crc32(ids.tobytes()) != checksum:
        raise ValueError("a block of token ids does not match its checksum")
    return ids
