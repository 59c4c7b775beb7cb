"""A filter of bounded size that passes all hashes of a set and few others."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANGE_BITS = 18  # slots gathered by one task at a time
MOST_BITS = 30


class SlotFilter:
    """One bit for every slot, 128 MB at most; a hash's slot is given by its highest bits."""

    def __init__(self, bits: int, ranges: pa.Table) -> None:
        """``ranges`` holds the bits of each range of slots that has any."""
        self.shift = np.uint64(64 - bits)
        self.table = np.zeros(1 << (bits - 3), np.uint8)
        width = 1 << (RANGE_BITS - 3)
        for part, found in zip(ranges["part"].to_pylist(), ranges["bits"], strict=True):
            self.table[part * width : (part + 1) * width] = np.frombuffer(found.as_py(), np.uint8)

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        slots = hashes >> self.shift
        return (self.table[slots >> np.uint64(3)] >> (np.uint8(7) - (slots & np.uint64(7)).astype(np.uint8))) & np.uint8(1) > 0


def slot_bits(slots: int) -> int:
    """Bits of a slot number where about so many slots are wanted."""
    return min(max(int(slots).bit_length(), RANGE_BITS), MOST_BITS)


def _range_bits(bits: int):
    def run(table: pa.Table) -> pa.Table:
        seen = np.zeros(1 << RANGE_BITS, bool)
        slots = table["hash"].to_numpy().view(np.uint64) >> np.uint64(64 - bits)
        seen[slots & np.uint64((1 << RANGE_BITS) - 1)] = True
        return pa.table({"part": table["part"][:1], "bits": pa.array([np.packbits(seen).tobytes()], pa.binary())})

    return run


def slots_of(hashes: DataFrame, count: int) -> SlotFilter:
    """The filter of a ``long`` column ``hash`` with about ``count`` values, eight slots to each up to the bound."""
    bits = slot_bits(8 * count)
    part = F.shiftrightunsigned("hash", 64 - bits + RANGE_BITS) if bits > RANGE_BITS else F.lit(0).cast("long")
    ranged = hashes.select(part.cast("int").alias("part"), "hash")
    return SlotFilter(bits, ranged.groupBy("part").applyInArrow(_range_bits(bits), "part int, bits binary").toArrow())
