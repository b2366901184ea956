"""Vectorised words, lines and rolling windows over Arrow text columns.

Tasks that compare long texts word by word work on 64-bit hashes: one per word, combined
into one per window of consecutive words. Everything here is NumPy over the raw UTF-8
bytes of an Arrow string column, so a task holds about one hash per word of the batch in
hand and never a Python object per word.

Hashes depend on the content only, so they agree between tasks, runs and machines. Two
different words or windows share a hash with a probability of about 2**-58.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Bytes that part words: the ASCII white space characters.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

# Bytes that part words of letters and digits: every other ASCII character. Bytes of
# characters beyond ASCII belong to words. Upper-case letters are lower-cased first.
NOT_ALPHANUMERIC = np.ones(256, bool)
NOT_ALPHANUMERIC[0x80:] = False
NOT_ALPHANUMERIC[[*b"0123456789abcdefghijklmnopqrstuvwxyz"]] = False

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_SEGMENT_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15


def _random_odd(seed: int, n: int) -> np.ndarray:
    return np.random.Generator(np.random.PCG64(seed)).integers(
        0, 2**64, n, dtype=np.uint64
    ) | np.uint64(1)


_BYTE_VALUES = _random_odd(1, 256)
_powers = {}


def _power_table(kind: str, n: int) -> np.ndarray:
    """Powers 0 to n-1 of the base, or of its inverse, modulo 2**64."""
    table = _powers.get(kind)
    if table is None or len(table) < n:
        base = _BASE if kind == "base" else pow(_BASE, -1, 2**64)
        factors = np.full(max(n, _SEGMENT_BYTES + 1), base, np.uint64)
        factors[0] = 1
        table = np.cumprod(factors, dtype=np.uint64)
        if n <= 4 * _SEGMENT_BYTES:
            _powers[kind] = table
    return table[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (a bijection)."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each span data[start:end]; spans are in order and do not overlap."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        low = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, low + _SEGMENT_BYTES, "right")))
        size = int(ends[j - 1] - low)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(
            _BYTE_VALUES[data[low : low + size]] * _power_table("base", size), out=sums[1:]
        )
        a, b = starts[i:j] - low, ends[i:j] - low
        out[i:j] = (sums[b] - sums[a]) * _power_table("inverse", size + 1)[a]
        i = j
    return mix(out)


@dataclass
class Spans:
    """Words or lines of a batch of texts: document d has those from first[d] up to
    first[d + 1]; starts and ends are byte positions in data."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def document(self) -> np.ndarray:
        """The document number of every span."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column without copying, and where each text begins
    (one more entry for the end). A null text has no bytes."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[bounds[0] : bounds[-1]], bounds.astype(np.int64) - bounds[0]


def words(column: pa.Array, separators: np.ndarray = WHITE_SPACE, lower: bool = False) -> Spans:
    """The words of every text, parted by the given bytes and by the ends of texts."""
    data, bounds = text_bytes(column)
    if lower:
        data = LOWER[data]
    inside = ~separators[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = bounds[:-1][np.diff(bounds) > 0]
    begins[edges] = inside[edges]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:]
    edges = bounds[1:][np.diff(bounds) > 0] - 1
    stops[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    return Spans(data, starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, bounds))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for every run of `size` consecutive hashes, whatever documents they lie in."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * _power_table("base", len(hashes)), out=sums[1:])
    return mix((sums[size:] - sums[:n]) * _power_table("inverse", n))


def slices(batch: pa.RecordBatch, text: str, most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Parts of the batch with at most so many bytes of text, or a single longer text."""
    _, bounds = text_bytes(batch.column(batch.schema.get_field_index(text)))
    i = 0
    while i < batch.num_rows:
        j = max(i + 1, int(np.searchsorted(bounds, bounds[i] + most_bytes, "right")) - 1)
        yield batch.slice(i, j - i)
        i = j


def lines(column: pa.Array) -> tuple[Spans, np.ndarray]:
    """The lines of every text, stripped of ASCII white space and lower-cased (A to Z
    only), and the number of code points left in each. A null or empty text has one empty
    line."""
    data, bounds = text_bytes(column)
    breaks = np.flatnonzero(data == 0x0A)
    line_starts = np.sort(np.concatenate([bounds[:-1], breaks + 1]))
    line_ends = np.sort(np.concatenate([breaks, bounds[1:]]))
    first = np.searchsorted(breaks, bounds) + np.arange(len(bounds))
    inner = words(column)
    begin = np.searchsorted(inner.starts, line_starts)
    end = np.searchsorted(inner.starts, line_ends)
    filled = end > begin
    starts, ends = line_starts.copy(), line_starts.copy()
    starts[filled] = inner.starts[begin[filled]]
    ends[filled] = inner.ends[end[filled] - 1]
    points = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=points[1:])
    return Spans(LOWER[data], starts, ends, first), points[ends] - points[starts]
