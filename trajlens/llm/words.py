"""Words of Arrow text columns as 64-bit hashes, computed for whole batches at once.

A word is a run of bytes other than the six ASCII blanks (space, tab, line
feed, vertical tab, form feed, carriage return).  All arithmetic wraps modulo
2**64, so prefix sums of byte times power give each word's polynomial hash by
one subtraction, without a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_CHUNK_BYTES = 1 << 21
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_powers = {b: np.ones(1, np.uint64) for b in (_BASE, _INVERSE)}


def _power_table(base: int, n: int) -> np.ndarray:
    table = _powers[base]
    while len(table) < n:
        step = np.uint64(pow(base, len(table), 1 << 64))
        table = np.concatenate([table, table * step])
    _powers[base] = table
    return table


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class Words:
    """Words of consecutive documents: hashes, and where each document's words begin."""

    first_row: int
    hashes: np.ndarray      # one per word
    offsets: np.ndarray     # document i holds words offsets[i]:offsets[i + 1]

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def rows(self) -> np.ndarray:
        """For each word, the position of its document in the batch."""
        return np.repeat(np.arange(self.first_row, self.first_row + len(self.offsets) - 1), self.counts)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and its row boundaries; a null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), bounds


def hash_words(column: pa.Array, fold_case: bool = False) -> Iterator[Words]:
    """Hash the words of a string column, a few megabytes of whole documents at a time."""
    if len(column) == 0:
        return
    data, bounds = text_bytes(column)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + _CHUNK_BYTES, "right")) - 1)
        part = data[bounds[row]:bounds[end]]
        blank = _BLANK[part]
        starts_doc = (bounds[row:end] - bounds[row])
        # A word begins at a non-blank byte after a blank or at the start of a document.
        before = np.ones(len(part) + 1, bool)
        before[1:] = blank
        before[starts_doc] = True
        begin = np.flatnonzero(before[:-1] & ~blank)
        after = np.ones(len(part) + 1, bool)
        after[:-1] = blank
        after[starts_doc] = True
        finish = np.flatnonzero(after[1:] & ~blank) + 1
        value = (_FOLD[part] if fold_case else part).astype(np.uint64) + np.uint64(1)
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(value * _power_table(_BASE, len(part))[:len(part)], out=total[1:])
        h = (total[finish] - total[begin]) * _power_table(_INVERSE, len(part) + 1)[begin]
        offsets = np.searchsorted(begin, np.append(starts_doc, len(part)))
        yield Words(row, mix(h), offsets)
        row = end


def window_hashes(hashes: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """Hash of every run of ``width`` consecutive words; entry i covers words i to i + width - 1."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    base = (_BASE + 2 * seed) & ((1 << 64) - 1)
    out, done = np.zeros(n, np.uint64), 0
    power, size = hashes, 1                     # hashes of runs of 1, 2, 4, ... words
    while True:
        if width & size:
            out = out * np.uint64(pow(base, size, 1 << 64)) + power[done:done + n]
            done += size
        if done == width:
            return mix(out)
        power = power[:-size] * np.uint64(pow(base, size, 1 << 64)) + power[size:]
        size *= 2


def inside(offsets: np.ndarray, width: int, n_windows: int) -> np.ndarray:
    """Which windows of ``width`` words lie within one document."""
    ok = np.ones(n_windows, bool)
    for cut in range(1, width):                  # windows that begin less than a width before a boundary
        at = offsets[1:] - cut
        ok[at[(at >= 0) & (at < n_windows)]] = False
    return ok
