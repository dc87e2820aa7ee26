"""Word and window hashes of Arrow text batches, computed on whole byte arrays.

A word is a maximal run of word bytes; separators are ASCII, so working on
UTF-8 bytes gives the same words as working on characters. Letters A-Z are
lower-cased. Words and windows of words are named by 64-bit hashes: a
polynomial over random byte values, mixed at the end. Two different words
share a hash with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 20  # text handled at once; a longer text is a piece of its own

_RNG = np.random.default_rng(20240611)
_BYTE_VALUE = _RNG.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_POSITION = _RNG.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def byte_classes(separators: str) -> np.ndarray:
    """For each byte, its lower-cased value, or 0 when it is one of the ASCII ``separators``.

    A NUL that belongs to words becomes 255, a byte that UTF-8 never uses.
    """
    table = np.arange(256, dtype=np.uint8)
    table[0] = 255
    table[65:91] += 32
    table[np.frombuffer(separators.encode("ascii"), np.uint8)] = 0
    return table


#: Words are anything but blanks: space, tab, line feed, vertical tab, form feed, carriage return.
BLANK_SEPARATED = byte_classes(" \t\n\v\f\r")
#: Words are letters, digits and everything beyond ASCII.
ALPHANUMERIC = byte_classes("".join(chr(c) for c in range(128) if not chr(c).isalnum()))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power(kind: str, n: int) -> np.ndarray:
    if len(_powers[kind]) < n:
        base = np.full(max(n, PIECE_BYTES + 1), _BASE if kind == "up" else _BASE_INVERSE, np.uint64)
        base[0] = 1
        grown = np.cumprod(base, dtype=np.uint64)
        if n > PIECE_BYTES + 1:
            return grown[:n]  # one very long text: do not keep its table
        _powers[kind] = grown
    return _powers[kind][:n]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and its n + 1 offsets; a null counts as an empty text."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def pieces(batch: pa.RecordBatch, text: str = "text", limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with at most ``limit`` bytes of text, one row at least."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield batch.slice(start, stop - start)
        start = stop


class Words:
    """The words of consecutive texts: ``hashes``, byte ranges ``starts``/``ends``, and ``first[i]:first[i + 1]`` of text i."""

    def __init__(self, column: pa.Array, classes: np.ndarray = BLANK_SEPARATED):
        data, offsets = text_bytes(column)
        self.data = classes[data]
        n = len(data)
        inside = np.zeros(n + 1, bool)
        inside[:n] = self.data != 0
        edge = np.zeros(n + 1, bool)
        edge[offsets] = True
        before = np.zeros(n + 1, bool)
        before[1:] = inside[:-1]
        self.starts = np.flatnonzero(inside & (~before | edge))
        self.ends = np.flatnonzero(before & (~inside | edge))
        self.first = np.searchsorted(self.starts, offsets)
        if len(self.starts):
            total = np.zeros(n + 1, np.uint64)
            np.cumsum(_BYTE_VALUE[self.data] * _power("up", n), out=total[1:])
            self.hashes = mix((total[self.ends] - total[self.starts]) * _power("down", n)[self.starts])
        else:
            self.hashes = np.zeros(0, np.uint64)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``width`` words inside one text, and the position of each run's first word."""
        n = len(self.hashes) - width + 1
        if n <= 0:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        total = np.full(n, width, np.uint64)
        for k in range(width):
            total += self.hashes[k:k + n] * _POSITION[k]
        text = np.repeat(np.arange(len(self.first) - 1), self.counts)
        at = np.flatnonzero(text[:n] == text[width - 1:])
        return mix(total[at]), at

    def words(self, start: int, stop: int) -> bytes:
        """Words ``start`` to ``stop`` in lower case, separated by single NUL bytes."""
        return b"\0".join(self.data[a:b].tobytes() for a, b in zip(self.starts[start:stop], self.ends[start:stop]))
