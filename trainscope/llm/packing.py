"""Pack tokenized documents into training sequences of fixed length with little padding.

Documents longer than a window fill whole sequences with their leading tokens; what is left
of every document is a piece shorter than a window. Pieces are sorted into length classes, and
the packing is planned on the histogram of classes alone:

1. Enumerate the shallow combinations: up to three classes that fill a window exactly.
2. Find how often to repeat each by non-negative least squares against the histogram, and
   round the counts without using more pieces than there are.
3. Pack what remains greedily: the leftover pieces, longest first, are laid end to end, and
   one that reaches over the end of a sequence is cut there.

The plan has a few hundred rows whatever the corpus. A piece finds its sequence from its class
and its number within the class, so packing moves no tokens between tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trainscope.llm.spans import slices
from trainscope.llm.tables import beside, quoted
from trainscope.llm.tokens import encoder, tokenizer_json, with_end
from trainscope.session import materialize

LENGTH = 2048
CLASSES = 256
# Bytes of text cut at a time. Encoding holds many times as much, so this bounds the memory of a task.
TEXT_BYTES = 1 << 19
# Task numberings are sent to every task up to this many (2 KB each), and joined beyond it.
MOST_BROADCAST_PARTS = 10_000


def combinations(classes: int) -> np.ndarray:
    """How many pieces of each class (rows) every combination (columns) of up to three
    classes uses that together fill a window, which is as long as the largest class."""
    found = [(classes,)]
    found += [(a, classes - a) for a in range(1, classes // 2 + 1)]
    found += [
        (a, b, classes - a - b)
        for a in range(1, classes // 3 + 1)
        for b in range(a, (classes - a) // 2 + 1)
    ]
    out = np.zeros((classes, len(found)))
    for column, parts in enumerate(found):
        for part in parts:
            out[part - 1, column] += 1
    return out


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """x >= 0 with the least |a x - b|, by the active-set method of Lawson and Hanson."""
    x = np.zeros(a.shape[1])
    active = np.zeros(a.shape[1], bool)
    tolerance = 1e-9 * max(1.0, np.abs(b).max(initial=0.0)) * a.shape[0]
    for _ in range(3 * a.shape[0]):
        gradient = a.T @ (b - a @ x)
        gradient[active] = -np.inf
        best = int(np.argmax(gradient))
        if gradient[best] <= tolerance:
            break
        active[best] = True
        while True:
            columns = np.flatnonzero(active)
            solved = np.linalg.lstsq(a[:, columns], b, rcond=None)[0]
            if (solved > 0).all():
                break
            low = solved <= 0
            old = x[columns]
            step = np.min(old[low] / np.maximum(old[low] - solved[low], 1e-300))
            x[columns] = old + step * (solved - old)
            active[columns[low & (x[columns] <= tolerance * 1e-3)]] = False
            x[~active] = 0
            if not active.any():
                break
        x[:] = 0
        x[active] = solved if active.any() else 0
    return x


def plan(histogram: np.ndarray) -> list[tuple[int, int, int, int, int]]:
    """Sequences for the pieces of each class, given their counts for classes 1, 2, ...

    Rows are (class, from piece, up to piece, sequence of the first, unit). With unit -1 every
    piece goes to the next sequence; otherwise the pieces lie end to end from that unit of the
    first sequence on."""
    classes = len(histogram)
    ways = combinations(classes)
    scale = max(1.0, histogram.max(initial=0))
    repeats = np.rint(nonnegative_least_squares(ways, histogram / scale) * scale)
    used = np.zeros(classes, np.int64)
    rows, sequence = [], 0
    for way in np.argsort(-repeats, kind="stable"):
        parts = np.flatnonzero(ways[:, way])
        need = ways[parts, way].astype(np.int64)
        times = int(min(repeats[way], *((histogram[parts] - used[parts]) // need)))
        if times <= 0:
            continue
        for part, count in zip(parts.tolist(), need.tolist()):
            for _ in range(count):
                first = int(used[part])
                rows.append((part + 1, first, first + times, sequence, -1))
                used[part] += times
        sequence += times
    unit = 0
    for part in range(classes, 0, -1):
        first, last = int(used[part - 1]), int(histogram[part - 1])
        if last > first:
            rows.append((part, first, last, sequence + unit // classes, unit % classes))
            unit += part * (last - first)
    return rows


def pack_documents(
    documents: DataFrame,
    end_id: int,
    text_column: str = "text",
    tokenizer: str | None = None,
    length: int = LENGTH,
) -> DataFrame:
    """Every piece of every document and its place in a packed sequence.

    A document is the ids of its text and `end_id`. Returns `document` (the other input columns
    as a struct), `start` (its ids before the piece), `ids` (little-endian 32-bit), `ids_crc32`,
    `length`, `doc_tokens`, `sequence_id` and `offset` (ids before the piece in its sequence).
    The pieces of a document cover it exactly; sequences hold `length` ids at most, without gaps.

    A null or empty text is a document of `end_id` alone. Repeated rows are packed each for
    itself. An empty table gives an empty result. `length` must be a multiple of 256.
    """
    if length % CLASSES:
        raise ValueError(f"length must be a multiple of {CLASSES}")
    unit = length // CLASSES
    spark = documents.sparkSession
    vocabulary = spark.sparkContext.broadcast(tokenizer_json(tokenizer))
    rows = documents.select(beside(documents, text_column), F.col(quoted(text_column)).alias("text"))
    piece_type = T.StructType(
        [rows.schema["document"]]
        + [T.StructField(c, T.LongType()) for c in ("row", "start", "doc_tokens", "part", "class", "number")]
        + [T.StructField("ids", T.BinaryType())]
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        seen = np.zeros(CLASSES + 1, np.int64)
        done = 0
        for batch in batches:
            for some in slices(batch, "text", TEXT_BYTES):
                ids, first = with_end(*encoder(vocabulary.value).encode(some.column(1)), end_id)
                sizes = np.diff(first)
                counts = -(-sizes // length)
                document = np.repeat(np.arange(len(sizes)), counts)
                start = (np.arange(len(document)) - np.repeat(np.cumsum(counts) - counts, counts)) * length
                begin = first[document] + start
                end = np.minimum(begin + length, first[document + 1])
                kind = -(-(end - begin) // unit)
                order = np.argsort(kind, kind="stable")
                totals = np.bincount(kind, minlength=CLASSES + 1)
                number = np.empty(len(kind), np.int64)
                number[order] = np.arange(len(kind)) - np.repeat(np.cumsum(totals) - totals, totals)
                number += seen[kind]
                seen += totals
                bounds = pa.py_buffer((4 * np.append(begin, len(ids))).astype(np.int32))
                yield pa.record_batch(
                    [
                        some.column(0).take(pa.array(document)),
                        *[
                            pa.array(np.broadcast_to(c, len(document)).astype(np.int64))
                            for c in (done + document, start, sizes[document], part, kind, number)
                        ],
                        pa.Array.from_buffers(
                            pa.binary(), len(document), [None, bounds, pa.py_buffer(ids.astype("<u4"))]
                        ),
                    ],
                    piece_type.names,
                )
                done += len(sizes)

    pieces = materialize(rows.mapInArrow(cut, piece_type))

    # Where each task's pieces of a class begin in the numbering of the whole class.
    counts = pieces.groupBy("part", "class").count()
    earlier = Window.partitionBy("class").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begins = materialize(
        counts.withColumn("before", F.coalesce(F.sum("count").over(earlier), F.lit(0)))
        .groupBy("part")
        .agg(F.map_from_entries(F.collect_list(F.struct("class", "before"))).alias("before"))
    )
    histogram = np.zeros(CLASSES, np.int64)
    for kind, count in pieces.groupBy("class").count().collect():
        histogram[kind - 1] = count
    placed = spark.createDataFrame(
        plan(histogram), "class long, first long, last long, sequence long, unit long"
    )
    if begins.count() <= MOST_BROADCAST_PARTS:
        begins = F.broadcast(begins)

    numbered = pieces.join(begins, "part").withColumn(
        "number", F.col("number") + F.element_at("before", F.col("class"))
    )
    # The plan has at most a few rows for each of the 256 classes and combinations.
    found = numbered.join(F.broadcast(placed), "class").where(
        (F.col("number") >= F.col("first")) & (F.col("number") < F.col("last"))
    )
    nth = F.col("number") - F.col("first")
    at = F.col("unit") + nth * F.col("class")
    room = (CLASSES - at % CLASSES) * unit
    whole = F.struct(
        F.lit(0).cast("long").alias("skip"),
        F.when(F.col("unit") < 0, F.lit(length)).otherwise(room).cast("long").alias("most"),
        F.when(F.col("unit") < 0, F.col("sequence") + nth)
        .otherwise(F.col("sequence") + F.floor(at / CLASSES))
        .alias("sequence_id"),
    )
    rest = F.struct(room.alias("skip"), F.lit(length).cast("long").alias("most"), (whole["sequence_id"] + 1).alias("sequence_id"))
    over = (F.col("unit") >= 0) & (F.octet_length("ids") > 4 * room)
    cuts = found.withColumn("cut", F.explode(F.when(over, F.array(whole, rest)).otherwise(F.array(whole))))
    ids = F.substring(F.col("ids"), (4 * F.col("cut.skip") + 1).cast("int"), (4 * F.col("cut.most")).cast("int"))
    final = cuts.select(
        "document",
        "part",
        "row",
        (F.col("start") + F.col("cut.skip")).alias("start"),
        ids.alias("ids"),
        "doc_tokens",
        "cut.sequence_id",
    ).withColumns(
        {"ids_crc32": F.crc32("ids"), "length": (F.octet_length("ids") / 4).cast("long")}
    )
    before = (
        Window.partitionBy("sequence_id")
        .orderBy("part", "row", "start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return final.select(
        "document",
        "start",
        "ids",
        "ids_crc32",
        "length",
        "doc_tokens",
        "sequence_id",
        F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"),
    )
