"""Whole columns of text as byte arrays, and 64-bit names of their substrings.

A name is a polynomial hash of a substring: equal substrings have equal names, and any substring's
name comes from two prefix sums, so that naming every word or window of a text costs a few passes
over its bytes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15
_VALUES = np.random.default_rng(20240229).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)

#: ASCII white space, as ``bytes.split`` knows it.
SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
#: Letters, digits and every byte of a character beyond ASCII.
WORD = np.isin(np.arange(256), list(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")) | (np.arange(256) > 127)
#: A-Z to a-z, every other byte to itself.
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def flat_bytes(column: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts of a column one after the other, and the offsets between which each
    text stands (null counts as empty)."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.large_binary())
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def blocks(column: pa.Array | pa.ChunkedArray, most_bytes: int = 1_000_000):
    """Slices (start, stop) of a text column holding about ``most_bytes`` each, one text at least."""
    sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False) if len(column) else np.zeros(0, int)
    start, held = 0, 0
    for i, n in enumerate(sizes.tolist()):
        if held and held + n > most_bytes:
            yield start, i
            start, held = i, 0
        held += n
    if start < len(sizes):
        yield start, len(sizes)


def mixed(names: np.ndarray, salt: int = 0) -> np.ndarray:
    """Spreads the bits of 64-bit values; each salt gives another one-to-one mapping."""
    x = names ^ np.uint64((salt * 0xD6E8FEB86659FD93) & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _series(base: int, n: int) -> np.ndarray:
    """base to the powers 0 to n, modulo 2^64."""
    x = np.full(n + 1, base, np.uint64)
    x[0] = 1
    return np.multiply.accumulate(x)


class Names:
    """Names of the substrings of one byte array."""

    def __init__(self, data: np.ndarray) -> None:
        global _powers, _inverses
        if len(_powers) <= len(data):
            _powers = _series(_BASE, len(data) + 1)
            _inverses = _series(pow(_BASE, -1, 2**64), len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_VALUES[data] * _powers[: len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Names of the substrings data[start:end]."""
        return mixed((self.sums[end] - self.sums[start]) * _inverses[start])


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of true values; no run crosses one of ``offsets``."""
    if not len(inside):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    new = np.zeros(len(inside) + 1, bool)
    new[offsets] = True
    before = np.concatenate([[False], inside[:-1]])
    after = np.concatenate([inside[1:], [False]])
    return np.flatnonzero(inside & (~before | new[:-1])), np.flatnonzero(inside & (~after | new[1:])) + 1
