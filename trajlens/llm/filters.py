"""Two Bloom filters over a whole corpus: hashes seen once, and hashes seen again.

The filters have a fixed size, so they are safe to broadcast however large the
corpus is.  A full filter only makes more rows look repeated; callers confirm
every suspect exactly, so results never depend on the size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trajlens.llm.words import mix

_SLICE_BITS = 20
_PROBES = 3


def _slots(h: np.ndarray) -> list[np.ndarray]:
    """Positions of each hash inside its slice of the filter."""
    bits = mix(h)
    mask = np.uint64((1 << _SLICE_BITS) - 1)
    return [((bits >> np.uint64(_SLICE_BITS * i)) & mask).astype(np.int64) for i in range(_PROBES)]


@dataclass(frozen=True)
class SeenFilters:
    """Packed bits of both filters; ``log2_bits`` is the size of each."""

    log2_bits: int
    once: np.ndarray
    twice: np.ndarray

    def _has(self, bits: np.ndarray, h: np.ndarray) -> np.ndarray:
        start = (h >> np.uint64(64 - self.log2_bits + _SLICE_BITS)).astype(np.int64) << _SLICE_BITS
        found = np.ones(len(h), bool)
        for slot in _slots(h):
            at = start + slot
            found &= (bits[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1 == 1
        return found

    def share(self, spark: SparkSession) -> Broadcast:
        """Send the filters to every task; rebuild them there with ``SeenFilters(*shared.value)``."""
        return spark.sparkContext.broadcast((self.log2_bits, self.once, self.twice))

    def seen(self, h: np.ndarray) -> np.ndarray:
        """Hashes that were added at least once (and a few others)."""
        return self._has(self.once, h)

    def repeated(self, h: np.ndarray) -> np.ndarray:
        """Hashes that were added at least twice (and a few others)."""
        return self._has(self.twice, h)


def build(hashes: DataFrame, log2_bits: int) -> SeenFilters:
    """Filters over the one ``long`` column of ``hashes``, equal hashes counting as repeats; nulls are skipped.

    Each slice of the filters is filled by one task from the hashes that fall
    into it; only the finished bits, 2 x 2**log2_bits in all, reach the driver.
    """
    if log2_bits <= _SLICE_BITS:
        raise ValueError(f"log2_bits must be over {_SLICE_BITS}")
    name = hashes.columns[0]
    slice_shift = 64 - log2_bits + _SLICE_BITS

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            h, n = np.unique(batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64), return_counts=True)
            part = (h >> np.uint64(slice_shift)).astype(np.int64)
            cuts = np.flatnonzero(np.diff(part, prepend=-1))
            for a, b in zip(cuts, np.append(cuts[1:], len(h))):
                once, twice = parts.setdefault(int(part[a]), (np.zeros(1 << _SLICE_BITS, bool),
                                                              np.zeros(1 << _SLICE_BITS, bool)))
                slots = _slots(h[a:b])
                again = (n[a:b] > 1) | np.logical_and.reduce([once[s] for s in slots])
                for s in slots:
                    twice[s[again]] = True
                    once[s] = True
        for part, (once, twice) in parts.items():
            yield pa.RecordBatch.from_pydict({"part": [part], "once": [np.packbits(once).tobytes()],
                                              "twice": [np.packbits(twice).tobytes()]})

    dealt = hashes.where(F.col(name).isNotNull()).repartition(F.shiftrightunsigned(name, slice_shift))
    once, twice = (np.zeros(1 << (log2_bits - 3), np.uint8) for _ in range(2))
    width = 1 << (_SLICE_BITS - 3)
    for row in dealt.mapInArrow(fill, "part long, once binary, twice binary").toLocalIterator():
        at = slice(row["part"] * width, (row["part"] + 1) * width)
        once[at] |= np.frombuffer(row["once"], np.uint8)
        twice[at] |= np.frombuffer(row["twice"], np.uint8)
    return SeenFilters(log2_bits, once, twice)
