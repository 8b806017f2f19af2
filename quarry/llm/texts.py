"""Arrow text columns as bytes: one row at a time, or whole pieces for NumPy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Rows are turned into Python objects this many at a time, which bounds a task's memory.
ROWS = 256


def rows_as_bytes(texts: pa.Array) -> Iterator[bytes]:
    """Every row's UTF-8 bytes; a null row is empty."""
    for at in range(0, len(texts), ROWS):
        for value in texts.slice(at, ROWS).cast(pa.large_binary()).to_pylist():
            yield value or b""


def rows_as_text(texts: pa.Array) -> Iterator[str]:
    """Every row's text; a null row is empty."""
    for at in range(0, len(texts), ROWS):
        for value in texts.slice(at, ROWS).to_pylist():
            yield value or ""


def pieces(texts: pa.Array, size: int = 1 << 18) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Consecutive rows as (bytes, offsets), about `size` bytes each and whole rows always.

    Row i of a piece is `bytes[offsets[i]:offsets[i + 1]]`. A null row is empty.
    """
    if len(texts) == 0:
        return
    filled = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offset_buffer, data = filled.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[filled.offset : filled.offset + len(filled) + 1]
    content = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(filled):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1)
        yield content[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


class Powers:
    """Powers of an odd number modulo 2^64, as many as asked for."""

    def __init__(self, base: int):
        self.base, self.known = np.uint64(base), np.ones(1, np.uint64)

    def upto(self, count: int) -> np.ndarray:
        if count > len(self.known):
            factors = np.full(2 * count, self.base)
            factors[0] = 1
            self.known = np.multiply.accumulate(factors)
        return self.known[:count]


_ODD = 0x9E3779B97F4A7C15
_UP, _DOWN = Powers(_ODD), Powers(pow(_ODD, -1, 2**64))


def letter_codes(separators: bytes) -> np.ndarray:
    """A random 64-bit code for each byte, with A-Z as a-z, and 0 for separators."""
    codes = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
    codes[65:91] = codes[97:123]
    codes[list(separators)] = 0
    return codes


def words(content: np.ndarray, offsets: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, hashes) of the words of a piece (see `pieces`); words never go on into the next row.

    A word's hash depends on its letters alone, not on where it stands.
    """
    inside = np.zeros(len(content) + 1, bool)
    values = codes[content]
    np.not_equal(values, 0, out=inside[:-1])
    starts = inside[:-1].copy()
    starts[1:] &= ~inside[:-2]
    first = offsets[:-1][offsets[:-1] < offsets[1:]]
    starts[first] = inside[first]
    starts = np.flatnonzero(starts)
    sums = np.zeros(len(content) + 1, np.uint64)
    np.cumsum(values * _UP.upto(len(content)), out=sums[1:])
    stops = inside[:-1] & ~inside[1:]
    last = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    stops[last] = inside[last]
    ends = np.flatnonzero(stops) + 1
    hashes = (sums[ends] - sums[starts]) * _DOWN.upto(len(content) + 1)[starts]
    return starts, ends, hashes ^ (hashes >> np.uint64(29))


_BYTES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)


def roll(content: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every string of `length` bytes in `content`."""
    sums = np.zeros(len(content) + 1, np.uint64)
    np.cumsum(_BYTES[content] * _UP.upto(len(content)), out=sums[1:])
    hashes = (sums[length:] - sums[:-length]) * _DOWN.upto(len(content))[: len(content) - length + 1]
    return (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
