"""Two Bloom filters that tell which hashes of a corpus may occur more than once.

Every task notes its hashes in a filter of those seen at least once and one of those seen
again. Merging tasks, what both have seen once has been seen twice. The result never misses a
repeated hash; a few others pass too, more of them when the corpus outgrows the filter. Its size
is fixed, so it can be sent to every task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from trainscope.llm.spans import slices

FILTER_BITS = 1 << 27
SEGMENTS = 64


class RepeatFilter:
    """Two bit arrays over hash positions: `once` and `twice`. Every hash has two bits."""

    def __init__(self, bits: int):
        self.bits = bits
        self.once = np.zeros(bits // 8, np.uint8)
        self.twice = np.zeros(bits // 8, np.uint8)

    def add(self, hashes: np.ndarray) -> None:
        """Note hashes, one for each occurrence; equal ones have been seen twice."""
        distinct, counts = np.unique(hashes, return_counts=True)
        again = distinct[(counts > 1) | passes(self.once, self.bits, distinct)]
        _set(self.twice, _places(again, self.bits))
        _set(self.once, _places(distinct, self.bits))


def _places(hashes: np.ndarray, bits: int) -> np.ndarray:
    mask = np.uint64(bits - 1)
    return np.concatenate([hashes & mask, (hashes >> np.uint64(32)) & mask])


def _set(array: np.ndarray, places: np.ndarray) -> None:
    np.bitwise_or.at(array, places >> np.uint64(3), np.uint8(1) << (places & np.uint64(7)).astype(np.uint8))


def passes(array: np.ndarray, bits: int, hashes: np.ndarray) -> np.ndarray:
    places = _places(hashes, bits)
    found = (array[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8)) & 1
    return found[: len(hashes)].astype(bool) & found[len(hashes) :].astype(bool)


def _set_bits(array: np.ndarray) -> np.ndarray:
    """Positions of the set bits, in order."""
    filled = np.flatnonzero(array)
    bits = np.unpackbits(array[filled][:, None], axis=1, bitorder="little")
    row, bit = np.nonzero(bits)
    return filled[row] * 8 + bit


def seen_twice(
    texts: DataFrame, occurrences: Callable[[pa.Array], np.ndarray], bits: int
) -> np.ndarray:
    """The merged `twice` filter over all rows of a table with one column, `text`.

    `occurrences` gives the hashes of a batch of texts, one for each occurrence that counts."""
    segment_bits = bits // SEGMENTS

    def note(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = RepeatFilter(bits)
        for batch in batches:
            for part in slices(batch, "text"):
                seen.add(occurrences(part.column(0)))
        edges = np.arange(SEGMENTS + 1) * segment_bits
        parts = []
        for places in (_set_bits(seen.once), _set_bits(seen.twice)):
            cuts = np.searchsorted(places, edges)
            parts.append(
                [
                    (places[a:b] - edge).astype(np.uint32).tobytes()
                    for a, b, edge in zip(cuts[:-1], cuts[1:], edges)
                ]
            )
        yield pa.record_batch(
            [pa.array(range(SEGMENTS), pa.int32()), *[pa.array(p, pa.binary()) for p in parts]],
            ["segment", "once", "twice"],
        )

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, RepeatFilter] = {}
        for batch in batches:
            for row in batch.to_pylist():
                into = merged.setdefault(row["segment"], RepeatFilter(segment_bits))
                other = RepeatFilter(segment_bits)
                _set(other.once, np.frombuffer(row["once"], np.uint32).astype(np.uint64))
                _set(other.twice, np.frombuffer(row["twice"], np.uint32).astype(np.uint64))
                into.twice |= other.twice | (into.once & other.once)
                into.once |= other.once
        for segment, part in merged.items():
            yield pa.record_batch(
                [pa.array([segment], pa.int32()), pa.array([part.twice.tobytes()], pa.binary())],
                ["segment", "twice"],
            )

    noted = texts.mapInArrow(note, "segment int, once binary, twice binary")
    merged = noted.repartition("segment").mapInArrow(merge, "segment int, twice binary")
    out = np.zeros(bits // 8, np.uint8)
    # As many rows as segments, and together exactly the size of the filter.
    for row in merged.collect():
        at = row["segment"] * segment_bits // 8
        out[at : at + segment_bits // 8] = np.frombuffer(row["twice"], np.uint8)
    return out
