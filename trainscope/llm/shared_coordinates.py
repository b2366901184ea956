"""Which coordinates of its signature a set shares with any other, found where equal values meet.

Every task sends each value that it sees once, under its coordinate, however many of its sets have
it. The values of a coordinate are split into ranges, as many as the number of signatures calls for,
so that what a task holds at once stays the same while the corpus grows. A range tells the sets
whose value came from elsewhere too; what is repeated within a task is known there already.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Values that one range holds, about, and signatures that a task looks at together.
RANGE_VALUES = 2_000_000
HELD = 1 << 15
# Places that sets already known to share a coordinate are spread over.
SPREAD = 1 << 12


def unpacked(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The marks of 128 coordinates, a row for each set, from their two halves."""
    return np.unpackbits(np.stack([low, high], axis=1).view(np.uint8), axis=1, bitorder="little").astype(bool)


def _messages(ids: np.ndarray, signatures: np.ndarray, ranges: int) -> pa.RecordBatch:
    """What sets have to say about their values: to a range of a coordinate, one of the ids for each
    value. To a negative place, the coordinates that sets of this batch share among themselves."""
    shared = np.zeros(signatures.shape, bool)
    places, owners, values = [], [], []
    for c in range(signatures.shape[1]):
        column = signatures[:, c]
        _, one, inverse, count = np.unique(column, return_index=True, return_inverse=True, return_counts=True)
        shared[:, c] = count[inverse] > 1
        one.sort()  # ids in order compress well
        target = column[one] % np.uint32(ranges)
        order = np.argsort(target, kind="stable")
        one, target = one[order], target[order]
        for part in np.split(one, np.flatnonzero(np.diff(target)) + 1):
            places.append(c * ranges + int(column[part[0]] % np.uint32(ranges)))
            owners.append(ids[part].tobytes())
            values.append(column[part].tobytes())
    known = np.flatnonzero(shared.any(axis=1))
    if len(known):
        places.append(-1 - int(ids[known[0]]) % SPREAD)
        owners.append(ids[known].tobytes())
        values.append(np.packbits(shared[known], axis=1, bitorder="little").tobytes())
    return pa.record_batch(
        [pa.array(places, pa.int64()), pa.array(owners, pa.binary()), pa.array(values, pa.binary())],
        ["place", "ids", "values"],
    )


def _told(place: int, messages: list[tuple[int, bytes, bytes]], ranges: int) -> pa.RecordBatch:
    ids = np.frombuffer(b"".join(m[1] for m in messages), np.int64)
    said = b"".join(m[2] for m in messages)
    if place < 0:
        marks = np.frombuffer(said, np.int64).reshape(-1, 2)
    else:
        values = np.frombuffer(said, np.uint32)
        order = np.argsort(values)
        same = np.diff(values[order]) == 0
        ids = ids[order[np.append(same, False) | np.append(False, same)]]
        mark = np.packbits(np.arange(128) == place // ranges, bitorder="little").view(np.int64)
        marks = np.broadcast_to(mark, (len(ids), 2))
    return pa.record_batch([pa.array(ids), pa.array(marks[:, 0]), pa.array(marks[:, 1])], ["id", "low", "high"])


def shared_coordinates(sets: DataFrame, least: int, range_values: int = RANGE_VALUES) -> DataFrame:
    """(id, low, high) of every set that shares `least` of its coordinates or more, each with any
    other set: one bit for every coordinate, the first 64 in `low`.

    `sets` has a distinct long `id` and a `signature` of 128 values of 32 bits, and should be stored,
    since it is counted first."""
    ranges = max(1, -(-sets.count() // range_values))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            if batch.num_rows:
                raw = b"".join(batch.column(1).to_pylist())
                held.append((np.asarray(batch.column(0)), np.frombuffer(raw, np.uint32).reshape(-1, 128)))
            if sum(len(ids) for ids, _ in held) >= HELD:
                yield _messages(*map(np.concatenate, zip(*held)), ranges)
                held.clear()
        if held:
            yield _messages(*map(np.concatenate, zip(*held)), ranges)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for place, messages in groupby(rows, itemgetter(0)):
            yield _told(place, list(messages), ranges)

    return (
        sets.select("id", "signature")
        .mapInArrow(send, "place long, ids binary, values binary")
        .repartition("place")
        .sortWithinPartitions("place")
        .mapInArrow(meet, "id long, low long, high long")
        .groupBy("id")
        .agg(F.bit_or("low").alias("low"), F.bit_or("high").alias("high"))
        .where(F.bit_count("low") + F.bit_count("high") >= least)
    )
