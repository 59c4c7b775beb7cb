"""Numbers packed into binary cells, so that a shuffle moves and compresses them in bulk."""

from __future__ import annotations

import numpy as np


def pack(values: np.ndarray, ascending: bool = False) -> bytes:
    """64-bit values byte by byte, so that equal high bytes stand together and compress."""
    values = values.astype(np.uint64)
    if ascending and len(values):
        values = np.concatenate([values[:1], np.diff(values)])
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T).tobytes()


def unpack(data: bytes, ascending: bool = False) -> np.ndarray:
    values = np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.uint64).reshape(-1)
    return np.cumsum(values, dtype=np.uint64) if ascending else values


def runs(keys: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """``(key, positions)`` of every distinct key, positions in their order."""
    if not len(keys):
        return []
    order = np.argsort(keys, kind="stable")
    found, at = np.unique(keys[order], return_index=True)
    return [(int(k), rows) for k, rows in zip(found, np.split(order, at[1:]), strict=True)]
