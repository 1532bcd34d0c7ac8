"""Words of many texts at once, as numpy arrays of positions and 64-bit hashes.

Texts arrive as Arrow string columns. Their UTF-8 bytes are read in place, in
blocks of about a megabyte, so memory does not depend on the batch. A word is a
run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return. Hashes depend on the bytes alone: they agree between tasks,
runs and machines.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

BLOCK_BYTES = 1 << 20
SPACES = b" \t\n\x0b\x0c\r"

_FACTOR = 0x9E3779B97F4A7C15
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACES)] = True
_VALUES = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_VALUES[_IS_SPACE] = 0
_LOWER_VALUES = _VALUES.copy()
_LOWER_VALUES[65:91] = _VALUES[97:123]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Powers:
    """Powers of an odd factor modulo 2**64 and of its inverse, grown on demand."""

    def __init__(self, factor: int):
        self._factor, self._inverse = factor, pow(factor, -1, 1 << 64)
        self._up = self._down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self._up) < n:
            size = max(n, 2 * len(self._up), 1 << 16)
            self._up, self._down = (
                np.concatenate([np.ones(1, np.uint64), np.full(size - 1, base, np.uint64)]).cumprod(dtype=np.uint64)
                for base in (self._factor, self._inverse)
            )
        return self._up, self._down


_BYTE_POWERS = Powers(_FACTOR)
_WORD_POWERS = Powers(0xD1342543DE82EF95), Powers(0x2545F4914F6CDD1D)


@dataclass
class Words:
    """The words of the texts ``first .. first + len(bounds) - 2`` of a batch.

    Text ``i`` of the block has the words ``bounds[i]`` to ``bounds[i + 1]``.
    """

    first: int
    bounds: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its texts; null reads as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), at


def blocks(offsets: np.ndarray, size: int = BLOCK_BYTES, most: int = 1 << 13) -> Iterator[tuple[int, int]]:
    """Ranges of texts with about ``size`` bytes together; one long text is a range by itself."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        last = min(max(last, first + 1), first + most, n)
        yield first, last
        first = last


def hashed_words(texts: pa.Array, lower: bool = False, most: int = 1 << 13) -> Iterator[Words]:
    """Hash every word of every text; ``lower`` treats A-Z as a-z."""
    data, offsets = text_bytes(texts)
    values = _LOWER_VALUES if lower else _VALUES
    for first, last in blocks(offsets, most=most):
        part = data[offsets[first] : offsets[last]]
        edges = offsets[first : last + 1] - offsets[first]
        inside = ~_IS_SPACE[part]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        cuts = edges[edges < len(part)]
        begins[cuts] = inside[cuts]
        starts = np.flatnonzero(begins)
        if len(starts):
            up, down = _BYTE_POWERS.upto(len(part) + 1)
            hashes = mix(np.add.reduceat(values[part] * up[: len(part)], starts) * down[starts])
        else:
            hashes = np.zeros(0, np.uint64)
        yield Words(first, np.searchsorted(starts, edges), hashes)


class Runs:
    """Codes of any run of words within one block."""

    def __init__(self, hashes: np.ndarray):
        self._sums = []
        for powers in _WORD_POWERS:
            up, down = powers.upto(len(hashes) + 1)
            sums = np.zeros(len(hashes) + 1, np.uint64)
            np.cumsum(hashes * up[: len(hashes)], out=sums[1:])
            self._sums.append((sums, down))

    def codes(self, starts: np.ndarray, ends: np.ndarray, which: int = 0) -> np.ndarray:
        """A 64-bit code of the words from each start up to its end; ``which`` (0 or 1) picks one of two."""
        sums, down = self._sums[which]
        return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def signed(x: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's long."""
    return x.view(np.int64)


def schema_with(rows: DataFrame, **types: str) -> StructType:
    """The schema of ``rows`` with further columns."""
    schema = StructType(list(rows.schema.fields))
    for name, kind in types.items():
        schema = schema.add(name, kind)
    return schema
