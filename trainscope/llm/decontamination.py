"""Find passages of test items in a training corpus with a positional inverted index.

The index is split by document: each of its rows covers a few hundred documents and lists,
for every term in them, the positions where it stands. A phrase is looked up by taking the
positions of its rarest term, shifting them to where the phrase would start, and
intersecting them with the shifted positions of its other terms, rarer ones first. A phrase
with a term that the row lacks costs nothing more.

The index is stored once and can be searched for any number of test sets. A search reads
each index row in one task and shuffles nothing; only the test items travel.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trainscope.llm.spans import NOT_ALPHANUMERIC, slices, windows, words
from trainscope.llm.tables import beside, quoted
from trainscope.session import materialize

WINDOW = 13
# Positions of neighbouring documents in one index row lie this far apart, so that neither
# phrases nor proximity matches reach over the border.
GAP = 1 << 10
INDEX_ROW_BYTES = 1 << 20
ITEM_WORDS_PER_PASS = 4_000_000


def build_index(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Index the words of all texts (letters, digits and characters beyond ASCII; A to Z
    lower-cased) and store the index. `documents` keeps the other columns of the rows."""
    rows = documents.select(beside(documents, text_column), F.col(quoted(text_column)).alias("text"))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", INDEX_ROW_BYTES):
                found = words(part.column(1), NOT_ALPHANUMERIC, lower=True)
                terms = found.hashes()
                positions = np.arange(len(terms)) + GAP * found.document()
                order = np.argsort(terms, kind="stable")
                terms = terms[order]
                begins = np.flatnonzero(np.r_[True, terms[1:] != terms[:-1]][: len(terms)])
                columns = [
                    terms[begins],
                    np.append(begins, len(terms)).astype(np.uint32),
                    positions[order].astype(np.uint32 if GAP * part.num_rows + len(terms) < 2**32 else np.uint64),
                ]
                yield pa.record_batch(
                    [
                        pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), part.column(0)),
                        pa.array([found.first.tolist()], pa.list_(pa.int64())),
                        *[pa.array([c.tobytes()], pa.binary()) for c in columns],
                        pa.array([columns[2].itemsize], pa.int32()),
                    ],
                    ["documents", "first_word", "terms", "lists", "positions", "width"],
                )

    schema = T.StructType(
        [
            T.StructField("documents", T.ArrayType(rows.schema["document"].dataType)),
            T.StructField("first_word", T.ArrayType(T.LongType())),
            T.StructField("terms", T.BinaryType()),
            T.StructField("lists", T.BinaryType()),
            T.StructField("positions", T.BinaryType()),
            T.StructField("width", T.IntegerType()),
        ]
    )
    return materialize(rows.mapInArrow(index, schema)).withColumn("part", F.monotonically_increasing_id())


class Phrases:
    """Distinct phrases of some test items, and the items each occurs in.

    Phrases overlap, so each is kept as its place in the items' words (term numbers, one item after the
    other): some 30 bytes a phrase, however long it is."""

    def __init__(self, items: list[tuple[str | None, str]], window: int):
        found = words(pa.array([text for _, text in items], pa.string()), NOT_ALPHANUMERIC, lower=True)
        hashes, counts = found.hashes(), np.diff(found.first)
        self.names = [name for name, _ in items]
        self.terms, numbers = np.unique(hashes, return_inverse=True)
        self.words = numbers.astype(np.int32)
        phrases = np.where(counts >= window, counts - window + 1, np.minimum(counts, 1))
        item = np.repeat(np.arange(len(items)), phrases)
        start = found.first[item] + np.arange(len(item)) - (np.cumsum(phrases) - phrases)[item]
        length = np.minimum(counts[item], window)
        value = np.zeros(len(item), np.uint64)
        whole = length == window
        value[whole] = windows(hashes, window)[start[whole]]
        for i in np.flatnonzero(~whole):
            value[i] = windows(hashes[start[i] : start[i] + length[i]], length[i])[0] ^ np.uint64(length[i])
        order = np.lexsort((item, value))
        value, item = value[order], item[order]
        begins = np.flatnonzero(np.append(True, value[1:] != value[:-1])[: len(value)])
        self.start, self.length = start[order][begins].astype(np.int32), length[order][begins].astype(np.int32)
        self.item, self.owners = item.astype(np.int32), np.append(begins, len(item))

    def among(self, present: np.ndarray) -> np.ndarray:
        """The phrases all of whose terms are present (one flag for each term)."""
        absent = np.zeros(len(self.words) + 1, np.int32)
        np.cumsum(~present[self.words], out=absent[1:])
        return np.flatnonzero(absent[self.start] == absent[self.start + self.length])

    def phrase(self, i: int) -> np.ndarray:
        return self.words[self.start[i] : self.start[i] + self.length[i]]

    def items_of(self, i: int) -> set[str]:
        """The ids of the items with the phrase, less missing ones."""
        names = {self.names[item] for item in self.item[self.owners[i] : self.owners[i + 1]].tolist()}
        return names - {None}


class IndexRow:
    """The position lists of one index row for the terms of some phrases."""

    def __init__(self, row: dict, wanted: np.ndarray):
        terms = np.frombuffer(row["terms"], np.uint64)
        self.lists = np.frombuffer(row["lists"], np.uint32)
        self.positions = np.frombuffer(row["positions"], f"u{row['width']}")
        at = np.searchsorted(terms, wanted)
        there = at < len(terms)
        there[there] = terms[at[there]] == wanted[there]
        self.at = np.where(there, at, -1)
        self.count = np.zeros(len(wanted), np.int64)
        self.count[there] = np.diff(self.lists.astype(np.int64))[at[there]]

    def of(self, term: int) -> np.ndarray:
        at = self.at[term]
        return self.positions[self.lists[at] : self.lists[at + 1]].astype(np.int64)

    def find(self, phrase: np.ndarray, slop: int = 0) -> np.ndarray:
        """Where the phrase starts. With `slop`, its terms may also stand up to that many
        words off their places, in any order."""
        offsets = np.argsort(self.count[phrase], kind="stable")
        starts = self.of(phrase[offsets[0]]) - offsets[0]
        for offset in offsets[1:]:
            if not len(starts):
                break
            here = self.of(phrase[offset]) - offset
            nearest = np.searchsorted(here, starts - slop)
            inside = nearest < len(here)
            starts, nearest = starts[inside], nearest[inside]
            starts = starts[here[nearest] <= starts + slop]
        return starts


def search(
    index: DataFrame,
    items: DataFrame,
    item_column: str = "item_id",
    text_column: str = "text",
    window: int = WINDOW,
    slop: int = 0,
) -> DataFrame:
    """The words of every indexed document that lie in a phrase of a test item.

    Phrases are all runs of `window` consecutive words of an item; a shorter item is one
    phrase, one without words none. With `slop`, phrases also match when each of their words
    stands at most that many words off its place. Returns for every document `document`,
    `n_words`, `hits` (disjoint ranges of word numbers, `start` up to `end`) and `items` (the
    distinct ids, as sorted strings, of items with phrases in it; an item without an id gives
    hits but no entry). Documents without matches, with null texts too, have empty arrays.

    The items are sent to all tasks in blocks of bounded size; each further block is one
    more pass over the index, so a test set may be of any size.
    """
    if slop + window >= GAP:
        raise ValueError(f"window and slop must add up to less than {GAP} words")
    spark = index.sparkSession
    span = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))
    schema = T.StructType(
        [
            T.StructField("part", T.LongType()),
            T.StructField("number", T.IntegerType()),
            T.StructField("document", index.schema["documents"].dataType.elementType),
            T.StructField("n_words", T.LongType()),
            T.StructField("hits", span),
            T.StructField("items", T.ArrayType(T.StringType())),
        ]
    )

    def one_pass(block: list[tuple[str | None, str]], alone: bool) -> DataFrame:
        sent = spark.sparkContext.broadcast(Phrases(block, window))

        def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(batch.num_rows):
                    yield _matches(batch.slice(i, 1), sent.value, slop)

        found = index.mapInArrow(match, schema)
        if alone:
            return found
        # Stored, so that the next block is only sent when nothing needs this one any more.
        stored = materialize(found)
        sent.destroy()
        return stored

    passes = [one_pass(block, alone) for block, alone in _blocks(items, item_column, text_column)]
    found = passes[0] if passes else one_pass([], True)
    if len(passes) > 1:
        for other in passes[1:]:
            found = found.unionAll(other)
        found = found.groupBy("part", "number").agg(
            F.first("document").alias("document"),
            F.first("n_words").alias("n_words"),
            F.flatten(F.collect_list("hits")).alias("hits"),
            F.flatten(F.collect_list("items")).alias("items"),
        )
    return found.select("document", "n_words", "hits", F.array_sort(F.array_distinct("items")).alias("items"))


def _blocks(
    items: DataFrame, item_column: str, text_column: str
) -> Iterator[tuple[list[tuple[str | None, str]], bool]]:
    """Items in blocks of about ITEM_WORDS_PER_PASS words, each with whether it is the only one."""
    rows = items.select(
        F.col(quoted(item_column)).cast("string"), F.coalesce(F.col(quoted(text_column)), F.lit(""))
    )
    block, size, alone = [], 0, True
    for name, text in rows.toLocalIterator():
        if size >= ITEM_WORDS_PER_PASS:
            alone = False
            yield block, alone
            block, size = [], 0
        block.append((name, text))
        size += len(text.split())
    if block:
        yield block, alone


def _matches(row: pa.RecordBatch, phrases: Phrases, slop: int) -> pa.RecordBatch:
    """The result rows for the documents of one index row."""
    values = {n: row.column(n)[0].as_py() for n in ("first_word", "terms", "lists", "positions", "width", "part")}
    first = np.array(values["first_word"])
    documents = row.column("documents").flatten()
    lookup = IndexRow(values, phrases.terms)
    starts, ends, owners = [], [], []
    for i in phrases.among(lookup.count > 0).tolist():
        at = lookup.find(phrases.phrase(i), slop)
        if len(at):
            starts.append(at - slop)
            ends.append(at + phrases.length[i] + slop)
            owners.append(np.full(len(at), i))
    hits: list[list[dict]] = [[] for _ in range(len(documents))]
    names: list[set[str]] = [set() for _ in range(len(documents))]
    if starts:
        start, end, owner = map(np.concatenate, (starts, ends, owners))
        # Word numbers of a document begin at its first word plus one gap for each before it.
        base = first[:-1] + GAP * np.arange(len(documents))
        document = np.searchsorted(base, start + slop, "right") - 1
        for d, phrase in set(zip(document.tolist(), owner.tolist())):
            names[d] |= phrases.items_of(phrase)
        order = np.argsort(start, kind="stable")
        start, end, document = start[order], np.maximum.accumulate(end[order]), document[order]
        opens = np.flatnonzero(np.r_[True, (start[1:] > end[:-1]) | (document[1:] != document[:-1])])
        closes = np.append(opens[1:], len(start)) - 1
        for a, b, d in zip(start[opens].tolist(), end[closes].tolist(), document[opens].tolist()):
            size = int(first[d + 1] - first[d])
            hits[d].append({"start": max(0, a - int(base[d])), "end": min(size, b - int(base[d]))})
    return pa.record_batch(
        [
            pa.array([values["part"]] * len(documents), pa.int64()),
            pa.array(range(len(documents)), pa.int32()),
            documents,
            pa.array(np.diff(first), pa.int64()),
            pa.array(hits, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
            pa.array([sorted(n) for n in names], pa.list_(pa.string())),
        ],
        ["part", "number", "document", "n_words", "hits", "items"],
    )


def covered_words(hits: str) -> Column:
    """How many words lie in any of the ranges, which may overlap after several passes."""
    zero = F.struct(F.lit(0).cast("long").alias("count"), F.lit(0).cast("long").alias("reach"))
    return F.aggregate(
        F.array_sort(hits),
        zero,
        lambda a, h: F.struct(
            (a["count"] + F.greatest(h["end"] - F.greatest(h["start"], a["reach"]), F.lit(0))).alias("count"),
            F.greatest(a["reach"], h["end"]).alias("reach"),
        ),
        lambda a: a["count"],
    )
