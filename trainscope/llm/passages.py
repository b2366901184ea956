"""Remove passages that a corpus holds more than once, by seed and extend.

1. Seeds. Winnowing picks from every `length`-word window the run of `SEED` words with the
   smallest hash. Equal windows pick equal seeds, and a text has about one seed in twelve words.
   A fixed-size filter over all seeds tells which ones may be shared.
2. Extend. Around each shared seed, the windows that picked it are hashed whole and sent to
   where equal ones meet. A task sends each distinct window once, so a passage in millions of
   documents arrives as one entry per task. Windows that turn out to be alone are reported back
   to their documents; there are few, at the edges of passages.
3. Every other window around a shared seed is repeated. Overlapping ones join into maximal
   repeats, all longer than the threshold, and their words are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trainscope.llm.repeat_filter import FILTER_BITS, passes, seen_twice
from trainscope.llm.spans import Spans, slices, windows, words
from trainscope.llm.tables import beside, quoted

LENGTH = 35
SEED = 12
BUCKETS = 1 << 12
# Windows that a task gathers before it sends them on.
MOST_HELD = 4_000_000


def _seeds(found: Spans, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every window of the batch that lies within one document: its first word, the hash of
    its seed, and the word where the seed begins."""
    seed = min(SEED, length)
    values = windows(hashes, seed)
    places = np.arange(len(values))
    # The smallest of `span` values from each place on, the leftmost of equal ones.
    smallest, at, span, most = values, places, 1, length - seed + 1
    while span < most:
        step = min(span, most - span)
        later = smallest[step:] < smallest[:-step]
        at = np.where(later, at[step:], at[:-step])
        smallest = np.where(later, smallest[step:], smallest[:-step])
        span += step
    document = found.document()
    starts = np.flatnonzero(document[: len(smallest)] == document[length - 1 :]) if len(smallest) else places[:0]
    return starts, smallest[starts], at[starts]


def _shared(
    text: pa.Array, length: int, shared: np.ndarray, bits: int
) -> tuple[Spans, np.ndarray, np.ndarray]:
    """The words, and the first words and hashes of all windows around seeds in the filter."""
    found = words(text)
    hashes = found.hashes()
    starts, seeds, _ = _seeds(found, hashes, length)
    starts = starts[passes(shared, bits, seeds)]
    return found, starts, windows(hashes, length)[starts] if len(starts) else np.zeros(0, np.uint64)


def remove_repeated_passages(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    length: int = LENGTH,
    filter_bits: int = FILTER_BITS,
) -> DataFrame:
    """Every row with its text less all words that lie in a repeated run of `length` words.

    Words are parted by ASCII white space and compared exactly. A run is repeated when the same
    words also begin anywhere else, in the same document too; what is left is not judged again.
    Returns `document` (the other columns as a struct), `text` (the words that stay, joined by
    one space), `n_words` before removal, and `repeats`, the removed runs as word numbers `start`
    up to `end`.

    A null text has no words. Repeated rows repeat each other's passages, so all of their words
    in runs of `length` go. An empty table gives an empty result.
    """
    spark = documents.sparkSession
    rows = documents.select(
        F.xxhash64(quoted(id_column), quoted(text_column)).alias("key"),
        beside(documents, text_column),
        F.col(quoted(text_column)).alias("text"),
    )

    def seed_hashes(text: pa.Array) -> np.ndarray:
        found = words(text)
        _, seeds, at = _seeds(found, found.hashes(), length)
        return seeds[np.r_[True, at[1:] != at[:-1]][: len(at)]]

    shared = spark.sparkContext.broadcast(seen_twice(rows.select("text"), seed_hashes, filter_bits))

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def send() -> pa.RecordBatch:
            hashes, keys, starts = (np.concatenate(c) for c in zip(*held))
            held.clear()
            _, one, count = np.unique(hashes, return_index=True, return_counts=True)
            # In order of document, which compresses well.
            order = np.argsort(one)
            one, several = one[order], count[order] > 1
            return _in_buckets(
                hashes[one],
                {
                    "hashes": hashes[one],
                    "keys": keys[one],
                    "starts": starts[one].astype(np.uint32),
                    "several": several,
                },
            )

        for batch in batches:
            for part in slices(batch, "text"):
                found, starts, hashes = _shared(part.column(1), length, shared.value, filter_bits)
                document = found.document()[starts]
                keys = np.asarray(part.column(0))[document]
                held.append((hashes, keys, starts - found.first[document]))
                if sum(len(h) for h, _, _ in held) >= MOST_HELD:
                    yield send()
        if held:
            yield send()

    def alone(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = _joined(batches, {"hashes": np.uint64, "keys": np.int64, "starts": np.uint32, "several": bool})
        _, one, count = np.unique(columns["hashes"], return_index=True, return_counts=True)
        one = one[(count == 1) & ~columns["several"][one]]
        keys = columns["keys"][one]
        yield _in_buckets(keys.view(np.uint64), {"keys": keys, "starts": columns["starts"][one]})

    def by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = _joined(batches, {"keys": np.int64, "starts": np.uint32})
        order = np.argsort(columns["keys"], kind="stable")
        keys, starts = columns["keys"][order], columns["starts"][order]
        begins = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
        ends = np.append(begins[1:], len(keys))
        yield pa.record_batch(
            [
                pa.array(keys[begins]),
                pa.array([starts[a:b].tobytes() for a, b in zip(begins, ends)], pa.binary()),
            ],
            ["of", "alone"],
        )

    sent = rows.select("key", "text").mapInArrow(
        extend, "bucket int, hashes binary, keys binary, starts binary, several binary"
    )
    lonely = (
        sent.repartition("bucket")
        .mapInArrow(alone, "bucket int, keys binary, starts binary")
        .repartition("bucket")
        .mapInArrow(by_document, "of long, alone binary")
    )

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found, starts, _ = _shared(part.column(1), length, shared.value, filter_bits)
                repeated = np.zeros(len(found.starts) + 1, bool)
                repeated[starts] = True
                for d in np.flatnonzero(np.asarray(part.column(2).is_valid())).tolist():
                    at = np.frombuffer(part.column(2)[d].as_buffer(), np.uint32).astype(np.int64)
                    repeated[found.first[d] + at] = False
                yield _without(part.column(0), found, np.flatnonzero(repeated), length)

    joined = rows.join(lonely.hint("shuffle_hash"), F.col("key") == F.col("of"), "left")
    span = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
    schema = T.StructType(
        [
            rows.schema["document"],
            T.StructField("text", T.StringType()),
            T.StructField("n_words", T.LongType()),
            T.StructField("repeats", T.ArrayType(span)),
        ]
    )
    return joined.select("document", "text", "alone").mapInArrow(remove, schema)


def _in_buckets(values: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row for each bucket that the values fall in, with its part of every column as bytes."""
    buckets = values % np.uint64(BUCKETS)
    order = np.argsort(buckets, kind="stable")
    cuts = np.searchsorted(buckets[order], np.arange(BUCKETS + 1, dtype=np.uint64))
    filled = np.flatnonzero(np.diff(cuts))
    parts = [
        pa.array([c[cuts[b] : cuts[b + 1]].tobytes() for b in filled], pa.binary())
        for c in (column[order] for column in columns.values())
    ]
    return pa.record_batch([pa.array(filled, pa.int32()), *parts], ["bucket", *columns])


def _joined(batches: Iterator[pa.RecordBatch], kinds: dict[str, type]) -> dict[str, np.ndarray]:
    """The named columns of all rows, end to end."""
    parts: dict[str, list[np.ndarray]] = {name: [np.zeros(0, kind)] for name, kind in kinds.items()}
    for batch in batches:
        for name, kind in kinds.items():
            parts[name] += [np.frombuffer(v.as_buffer(), kind) for v in batch.column(name)]
    return {name: np.concatenate(part) for name, part in parts.items()}


def _without(documents: pa.Array, found: Spans, repeated: np.ndarray, length: int) -> pa.RecordBatch:
    """The texts less the words covered by windows that begin at the given words."""
    change = np.zeros(len(found.starts) + 1, np.int64)
    change[repeated] += 1
    change[repeated + length] -= 1
    covered = np.cumsum(change[:-1]) > 0
    kept = np.flatnonzero(~covered)
    # Bytes of the kept words, each with a space after it but for a document's last one.
    sizes = found.ends[kept] - found.starts[kept] + 1
    done = np.cumsum(sizes)
    source = np.repeat(found.starts[kept] - done + sizes, sizes) + np.arange(done[-1] if len(done) else 0)
    data = np.append(found.data, np.uint8(0x20))[source]
    data[done - 1] = 0x20
    first = np.searchsorted(kept, found.first)
    bounds = np.append(0, done)[first]
    raw = data.tobytes()
    texts = [raw[a : max(a, b - 1)].decode() for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]

    document = found.document()
    begins = covered.copy()
    begins[1:] &= ~covered[:-1] | (document[1:] != document[:-1])
    stops = covered.copy()
    stops[:-1] &= ~covered[1:] | (document[1:] != document[:-1])
    begin, stop = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    owner = document[begin]
    spans = pa.StructArray.from_arrays(
        [pa.array(begin - found.first[owner]), pa.array(stop - found.first[owner])], ["start", "end"]
    )
    offsets = pa.array(np.searchsorted(owner, np.arange(len(documents) + 1)), pa.int32())
    return pa.record_batch(
        [
            documents,
            pa.array(texts, pa.string()),
            pa.array(np.diff(found.first).astype(np.int64)),
            pa.ListArray.from_arrays(offsets, spans),
        ],
        ["document", "text", "n_words", "repeats"],
    )
