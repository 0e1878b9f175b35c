"""Which character n-grams texts contain, as rows of a 0/1 matrix."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

ORDERS = (1, 2, 3)
BUCKETS = 1 << 15
ROWS = 256
PAD = "  "


def presence(texts: list[str]) -> Iterator[np.ndarray]:
    """0/1 matrices of up to ``ROWS`` texts each: a column for each bucket of hashed 1- to 3-grams.

    Case doesn't count.  Text ends count as blanks, so that words at the ends
    are seen like others.
    """
    factors = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)
    shift = np.uint64(64 - BUCKETS.bit_length() + 1)
    for first in range(0, len(texts), ROWS):
        padded = [PAD + t.lower() for t in texts[first:first + ROWS]]
        codes = np.frombuffer(("".join(padded) + PAD).encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)
        rows = np.repeat(np.arange(len(padded)) * BUCKETS, [len(t) for t in padded])
        found = np.zeros(len(padded) * BUCKETS, dtype=np.uint8)
        mixed = np.zeros(len(rows), dtype=np.uint64)
        for order in ORDERS:
            mixed = mixed * factors[0] + (codes[order - 1:order - 1 + len(rows)] + np.uint64(order)) * factors[1]
            found[rows + ((mixed ^ mixed >> np.uint64(29)) * factors[2] >> shift).astype(np.int64)] = 1
        yield found.reshape(len(padded), BUCKETS)


def scaled(found: np.ndarray) -> np.ndarray:
    """Rows of a 0/1 matrix at length one, so that products of rows are kernel values."""
    found = found.astype(np.float32)
    return found / np.sqrt(np.maximum(found.sum(axis=1, keepdims=True), 1))
