"""Drop lines that other documents already hold, keeping each line's first occurrence.

Lines are told apart by digests of 128 bits. The values that a digest can have are split into
ranges, as many as the number of lines calls for, so that no range outgrows its filters:

1. Every task sends the digests of its lines to their ranges, each one once however many of its
   documents hold the line. Lines that several of them hold are known to repeat already.
2. A range notes the digests in two Bloom filters, one for those seen at least once and one for
   those seen again. Only lines that pass the second filter go on.
3. Grouped by digest, the suspected lines show exactly which ones repeat, and which document
   holds each first.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trainscope.llm.repeat_filter import RepeatFilter, passes
from trainscope.llm.spans import Spans, lines, slices
from trainscope.llm.tables import beside, quoted
from trainscope.session import materialize

# Lines whose digests fall in one range, about.
RANGE_LINES = 1_000_000
# Bits of a range's filters.
RANGE_BITS = 1 << 24
# Places that lines already known to repeat are spread over.
SPREAD = 1 << 12


def _digests(found: Spans, at: Iterable[int]) -> list[bytes]:
    return [
        blake2b(found.data[found.starts[i] : found.ends[i]].tobytes(), digest_size=16).digest() for i in at
    ]


def _messages(ids: pa.Array, document: np.ndarray, digests: np.ndarray, ranges: int) -> pa.RecordBatch:
    """What a task has to say about its lines, given the document and the two halves of the digest of
    each: to a range, every digest once. To a negative place, all lines that occur several times here."""
    hashes = digests[:, 0]
    _, one, inverse, count = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
    known = np.flatnonzero(count[inverse] > 1)
    known = known[np.lexsort((digests[known, 1], hashes[known], document[known]))]
    same = (document[known][1:] == document[known][:-1]) & (digests[known][1:] == digests[known][:-1]).all(axis=1)
    known = known[~np.append(False, same)[: len(known)]]
    spread = -1 - int(np.bitwise_xor.reduce(hashes[known]) % np.uint64(SPREAD))
    target = (hashes[one] % np.uint64(ranges)).astype(np.int64)
    order = np.argsort(target, kind="stable")
    chosen = np.concatenate([known, one[order]])
    places = np.concatenate([np.full(len(known), spread), target[order]])
    cuts = np.flatnonzero(np.append(True, np.diff(places) != 0)[: len(places)])
    ends = np.append(cuts[1:], len(places))
    return pa.record_batch(
        [
            pa.array(places[cuts]),
            pa.ListArray.from_arrays(
                pa.array(np.append(cuts, len(places)), pa.int32()), ids.take(pa.array(document[chosen]))
            ),
            pa.array([digests[chosen[a:b]].tobytes() for a, b in zip(cuts, ends)], pa.binary()),
        ],
        ["place", "ids", "lines"],
    )


def _seen_again(messages: list[tuple[int, pa.ListScalar, bytes]]) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """The ids and digests in each message whose digest may be in another one too."""
    digests = [np.frombuffer(m[2], np.uint64).reshape(-1, 2) for m in messages]
    seen = RepeatFilter(RANGE_BITS)
    for some in digests:
        seen.add(some[:, 0])
    for (_, ids, _), some in zip(messages, digests):
        again = np.flatnonzero(passes(seen.twice, RANGE_BITS, some[:, 0]))
        if len(again):
            yield ids.values.take(pa.array(again)), some[again]


def drop_repeated_lines(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    least: int = 10,
    range_lines: int = RANGE_LINES,
) -> DataFrame:
    """Every row with its text less the lines that an earlier document holds.

    Lines are compared without white space at their ends and without regard to the case of
    A to Z; those of fewer than `least` code points always stay. Of the documents holding a
    line, the one with the smallest id keeps all its copies. Returns `document` (the other
    columns as a struct), `text`, `n_lines` (before dropping) and `n_dropped`.

    A null text is one empty line and comes back empty. Rows with equal ids are one
    document and keep what they share; rows without an id come after all others. An empty
    table gives an empty result.
    """
    rows = documents.select(
        F.col(quoted(id_column)).alias("id"),
        beside(documents, text_column),
        F.col(quoted(text_column)).alias("text"),
    )
    breaks = F.octet_length("text") - F.octet_length(F.replace("text", F.lit("\n"), F.lit("")))
    total = rows.agg(F.sum(F.coalesce(breaks, F.lit(0)) + 1)).first()[0] or 0
    ranges = max(1, -(-total // range_lines))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found, length = lines(part.column(1))
                counted = np.flatnonzero(length >= least)
                digests = np.frombuffer(b"".join(_digests(found, counted.tolist())), np.uint64).reshape(-1, 2)
                yield _messages(part.column(0), found.document()[counted], digests, ranges)

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        told = (
            row
            for batch in batches
            for row in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist())
        )
        for place, messages in groupby(told, itemgetter(0)):
            if place < 0:
                suspects = ((m[1].values, np.frombuffer(m[2], np.uint64).reshape(-1, 2)) for m in messages)
            else:
                suspects = _seen_again(list(messages))
            for ids, digests in suspects:
                yield pa.record_batch([ids, pa.array([d.tobytes() for d in digests], pa.binary())], ["id", "line"])

    id_type = rows.schema["id"].dataType
    message_type = T.StructType(
        [
            T.StructField("place", T.LongType()),
            T.StructField("ids", T.ArrayType(id_type)),
            T.StructField("lines", T.BinaryType()),
        ]
    )
    line_type = T.StructType([T.StructField("id", id_type), T.StructField("line", T.BinaryType())])
    suspected = materialize(
        rows.select("id", "text")
        .mapInArrow(send, message_type)
        .repartition("place")
        .sortWithinPartitions("place")
        .mapInArrow(test, line_type)
    )
    # Stored, so that a line which very many documents hold can be spread over tasks in the join below.
    repeated = materialize(
        suspected.groupBy("line")
        .agg(
            F.min("id").alias("first"),
            F.max("id").alias("last"),
            F.max(F.col("id").isNull()).alias("without_id"),
        )
        .where((F.col("first") < F.col("last")) | (F.col("without_id") & F.col("first").isNotNull()))
    )
    drops = (
        suspected.join(repeated, "line")
        .where(F.col("id").isNull() | (F.col("id") > F.col("first")))
        .groupBy(F.col("id").alias("of"))
        .agg(F.collect_set("line").alias("drop"))
    )

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts, drop = part.column(1), part.column(2)
                found, _ = lines(texts)
                n_lines = np.diff(found.first)
                n_dropped = np.zeros(len(n_lines), np.int64)
                kept = texts.fill_null("").to_pylist()
                for d in np.flatnonzero(np.asarray(drop.is_valid())).tolist():
                    gone = set(drop[d].as_py())
                    first = int(found.first[d])
                    digests = _digests(found, range(first, first + int(n_lines[d])))
                    stay = [line for line, digest in zip(kept[d].split("\n"), digests) if digest not in gone]
                    n_dropped[d] = n_lines[d] - len(stay)
                    kept[d] = "\n".join(stay)
                yield pa.record_batch(
                    [part.column(0), pa.array(kept, pa.string()), pa.array(n_lines), pa.array(n_dropped)],
                    ["document", "text", "n_lines", "n_dropped"],
                )

    joined = rows.join(drops.hint("shuffle_hash"), F.col("id").eqNullSafe(F.col("of")), "left")
    kept_type = T.StructType(
        [
            rows.schema["document"],
            T.StructField("text", T.StringType()),
            T.StructField("n_lines", T.LongType()),
            T.StructField("n_dropped", T.LongType()),
        ]
    )
    return joined.select("document", "text", "drop").mapInArrow(clean, kept_type)
