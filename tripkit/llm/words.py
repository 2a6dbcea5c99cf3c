"""Words of text columns, found and hashed for a whole Arrow batch at once.

A word is a run of characters other than space and U+0009 to U+000D. Words and
runs of consecutive words get 64-bit polynomial hashes taken from prefix sums,
so the cost is a few vector operations per byte whatever the text looks like.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

# Text handled in one vectorised step; one longer document is a step of its own.
STEP_BYTES = 2_000_000

_BYTE_BASE, _WORD_BASE = 0x9E3779B97F4A7C15, 0xD1342543DE82EF95
_MIX_A, _MIX_B = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_VALUE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_LOWER_VALUE = _BYTE_VALUE.copy()
_LOWER_VALUE[65:91] = _BYTE_VALUE[97:123]
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_A
    x = (x ^ (x >> np.uint64(27))) * _MIX_B
    return x ^ (x >> np.uint64(31))


def _power(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        values = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        values[0] = 1
        known = np.cumprod(values, dtype=np.uint64)
        if n <= 2 * STEP_BYTES:
            _powers[base] = known
    return known[:n]


def _ranges(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Hash of values[start:end] for each pair, independent of where it lies."""
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _power(base, len(values)), dtype=np.uint64, out=total[1:])
    inverse = _power(pow(base, -1, 2**64), len(values) + 1)
    return mix((total[ends] - total[starts]) * inverse[starts])


def span_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of any runs of words, given by their first word and the one after the last."""
    return _ranges(hashes, starts, ends, _WORD_BASE)


class Words:
    """Words of consecutive documents.

    ``data`` holds the documents' UTF-8 bytes, ``starts`` and ``ends`` each
    word's bytes in it, ``hashes`` each word's hash, and ``bounds[i]`` to
    ``bounds[i + 1]`` the words of document i.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lower: bool):
        inside = ~_SPACE[data]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        last = inside.copy()
        last[:-1] &= ~inside[1:]
        edges = offsets[(offsets > 0) & (offsets < len(data))]
        first[edges] = inside[edges]
        last[edges - 1] = inside[edges - 1]
        self.data = data
        self.starts, self.ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        self.bounds = np.searchsorted(self.starts, offsets)
        table = _LOWER_VALUE if lower else _BYTE_VALUE
        self.hashes = _ranges(table[data], self.starts, self.ends, _BYTE_BASE)

    def runs(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``size`` words inside one document, and their bounds.

        Run j of document i starts at the document's word j.
        """
        counts = np.maximum(np.diff(self.bounds) - size + 1, 0)
        bounds = np.concatenate(([0], np.cumsum(counts)))
        starts = np.arange(bounds[-1]) + np.repeat(self.bounds[:-1] - bounds[:-1], counts)
        return _ranges(self.hashes, starts, starts + size, _WORD_BASE), bounds

    def whole(self, i: int) -> np.uint64:
        """Hash of all words of document i in order."""
        words = self.hashes[self.bounds[i]:self.bounds[i + 1]]
        return _ranges(words, np.array([0]), np.array([len(words)]), _WORD_BASE)[0]


def documents(batch: pa.RecordBatch, column: str = "text",
              lower: bool = False) -> Iterator[tuple[int, int, Words]]:
    """Split a batch into steps of bounded text; yields first row, end row and words.

    A NULL text has no words.
    """
    texts = batch.column(batch.schema.get_field_index(column)).cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8) if buffer else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + STEP_BYTES, "right")) - 1)
        yield row, end, Words(data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row], lower)
        row = end


def per_batch(function: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]]):
    """A ``mapInArrow`` function that applies ``function`` to each batch on its own."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from function(batch)
    return run


def signed(values: np.ndarray) -> np.ndarray:
    """Unsigned hashes as the signed 64-bit integers that Spark stores."""
    return values.astype(np.uint64, copy=False).view(np.int64)
