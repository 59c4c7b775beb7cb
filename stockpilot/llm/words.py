"""Word and shingle hashes of Arrow text batches, computed with numpy.

A word's hash is a polynomial over its bytes, taken from one running sum over
the batch, so no Python object is made per word. Hashes have 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# White space that separates words: space, and tab to carriage return.
_SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
_WINDOW = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_SHINGLE_BASE = 0xD6E8FEB86659FD93


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class _Tables:
    """Constants of the byte polynomial, built once per Python worker."""

    def __init__(self) -> None:
        codes = mix(np.arange(1, 257, dtype=np.uint64))
        self.exact = codes.copy()
        for upper in range(ord("A"), ord("Z") + 1):  # A-Z count as a-z
            codes[upper] = codes[upper + 32]
        self.codes = codes
        self.space = np.zeros(256, dtype=bool)
        self.space[list(_SPACES)] = True
        self.mark = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])
        self.power = _powers(_BASE, _WINDOW + 1)
        self.inverse = _powers(pow(_BASE, -1, 1 << 64), _WINDOW + 1)


_tables: _Tables | None = None


def _constants() -> _Tables:
    global _tables
    if _tables is None:
        _tables = _Tables()
    return _tables


def _hash_window(data: np.ndarray, t: _Tables, breaks: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and hashes of the words in at most ``_WINDOW`` bytes."""
    space = np.ones(len(data) + 2, dtype=bool)
    space[1:-1] = breaks[data]
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(codes[data] * t.power[: len(data)], dtype=np.uint64, out=sums[1:])
    return starts, ends, mix((sums[ends] - sums[starts]) * t.inverse[starts])


def _hash_long_word(data: np.ndarray, t: _Tables, codes: np.ndarray) -> np.ndarray:
    """Hash of one word longer than a window: its pieces' hashes, folded."""
    h = np.zeros(1, dtype=np.uint64)
    for at in range(0, len(data), _WINDOW):
        piece = data[at : at + _WINDOW]
        h = mix(h + np.sum(codes[piece] * t.power[: len(piece)], dtype=np.uint64))
    return h


def word_hashes(data: np.ndarray, plain: bool = False, breaks: np.ndarray | None = None, fold: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts, byte ends and hashes of all words of a text of any length.

    Words are what white space separates or, if ``plain``, what any ASCII
    character other than a letter or digit separates. ``breaks`` flags other
    separating bytes. Without ``fold``, A-Z differ from a-z.
    """
    t = _constants()
    codes = t.codes if fold else t.exact
    if breaks is None:
        breaks = t.mark if plain else t.space
    if len(data) <= _WINDOW:
        return _hash_window(data, t, breaks, codes)
    parts, at = [], 0
    while at < len(data):
        stop = min(len(data), at + _WINDOW)
        if stop < len(data):  # end the window after its last break
            found = np.flatnonzero(breaks[data[at:stop]])
            if len(found):
                stop = at + int(found[-1]) + 1
            else:
                while stop < len(data) and not breaks[data[stop]]:
                    ahead = np.flatnonzero(breaks[data[stop : stop + _WINDOW]])
                    stop = stop + int(ahead[0]) if len(ahead) else min(len(data), stop + _WINDOW)
                parts.append((np.array([at]), np.array([stop]), _hash_long_word(data[at:stop], t, codes)))
                at = stop
                continue
        s, e, h = _hash_window(data[at:stop], t, breaks, codes)
        parts.append((s + at, e + at, h))
        at = stop
    s, e, h = zip(*parts, strict=True)
    return np.concatenate(s), np.concatenate(e), np.concatenate(h)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each row's byte offsets; null is empty."""
    column = column.fill_null("") if column.null_count else column
    wide = column.cast(pa.large_string())
    offsets = np.frombuffer(wide.buffers()[1], dtype=np.int64)[wide.offset : wide.offset + len(wide) + 1]
    data = wide.buffers()[2]
    return (np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)), offsets


def text_chunks(column: pa.Array, most: int = 1 << 22) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first row, last row + 1, bytes, starts)`` of neighbouring rows, joined by line breaks.

    ``starts`` holds each row's first byte and one more for the end. A chunk has
    at most ``most`` bytes of text, or one row. Null is empty.
    """
    column = column.fill_null("") if column.null_count else column
    _, offsets = text_bytes(column)
    row, n = 0, len(column)
    while row < n:
        last = min(n, max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, side="right")) - 1))
        rows = column.slice(row, last - row)
        joined = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows), "\n")[0].as_py()
        yield row, last, np.frombuffer(joined.encode(), np.uint8), offsets[row : last + 1] - offsets[row] + np.arange(last - row + 1)
        row = last
    pa.default_memory_pool().release_unused()  # workers live on between tasks


def hashed_texts(column: pa.Array, plain: bool = False) -> Iterator[tuple[int, np.ndarray]]:
    """``(row, word hashes)`` of every row; neighbouring short rows are hashed together."""
    data, offsets = text_bytes(column)
    row, n = 0, len(offsets) - 1
    while row < n:
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + _WINDOW, side="right")) - 1)
        last = min(last, n)
        base = int(offsets[row])
        if last == row + 1:
            yield row, word_hashes(data[base : int(offsets[last])], plain)[2]
        else:
            yield from _hashed_together(data, offsets, row, last, plain)
        row = last
    pa.default_memory_pool().release_unused()


def _hashed_together(data: np.ndarray, offsets: np.ndarray, row: int, last: int, plain: bool) -> Iterator[tuple[int, np.ndarray]]:
    """Hash rows in one window, with a white space put between neighbours."""
    lengths = np.diff(offsets[row : last + 1])
    joined = np.full(int(lengths.sum()) + len(lengths), _SPACES[0], dtype=np.uint8)
    target = np.arange(int(lengths.sum())) + np.repeat(np.arange(len(lengths)), lengths)
    joined[target] = data[int(offsets[row]) : int(offsets[last])]
    starts, _, hashes = word_hashes(joined, plain)
    begins = offsets[row : last + 1] - offsets[row] + np.arange(len(lengths) + 1)
    cuts = np.searchsorted(starts, begins)
    for i in range(len(lengths)):
        yield row + i, hashes[cuts[i] : cuts[i + 1]]


def ngrams(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; a shorter text is one run of all its words."""
    if len(words) == 0:
        return words
    size = min(size, len(words))
    factors = _powers(_SHINGLE_BASE, size + 1)[1:]
    total = words[: len(words) - size + 1] * factors[0]
    for k in range(1, size):
        total = total + words[k : len(words) - size + 1 + k] * factors[k]
    return mix(total + np.uint64(size))


def ngram_set(words: np.ndarray, size: int) -> np.ndarray:
    """The distinct shingles of a text, ascending."""
    return np.unique(ngrams(words, size))
