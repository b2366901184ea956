"""Rank documents for many queries at once, evaluating what queries have in common only once.

1. The corpus is indexed: every index row lists the distinct terms of some neighbouring documents
   and how often each stands there. The index is stored and serves any number of query sets.
2. Queries share terms. Terms that stand in the same queries form one set; sets next to each other in
   several queries are joined to larger ones, again and again. This gives a graph whose leaves are terms
   and whose inner nodes are shared term sets.
3. In every index row, each node of the graph gets one accumulator for each document: leaves from the
   index, inner nodes as the sum of two others. A query adds up the few nodes it consists of.
4. Every task keeps the best documents of each query, and these are ranked.

A document's score is BM25 in whole numbers, so results do not depend on the order of additions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from trainscope.llm.spans import NOT_ALPHANUMERIC, slices, words
from trainscope.llm.tables import quoted
from trainscope.session import materialize

TOP = 10
INDEX_ROW_BYTES = 1 << 20
# Terms of queries, each counted once for every query, that one pass over the index looks for.
QUERY_TERMS_PER_PASS = 1 << 18
# Accumulators, 8 bytes each, that a task holds at once.
ACCUMULATORS = 1 << 20
# Percent by which a document's length counts (b), and tenths of the term frequency at which a term
# reaches half its weight in a document of average length (k1).
LENGTH_PERCENT = 90
HALF_WEIGHT_TENTHS = 8
NO_ID = np.iinfo(np.int64).min


def distinct_terms(text: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct term hashes of every text, how often each occurs, the text it belongs to, and the
    number of all terms of every text."""
    found = words(text, NOT_ALPHANUMERIC, lower=True)
    terms, owner = found.hashes(), found.document()
    order = np.lexsort((terms, owner))
    terms, owner = terms[order], owner[order]
    new = np.ones(len(terms), bool)
    new[1:] = (terms[1:] != terms[:-1]) | (owner[1:] != owner[:-1])
    begins = np.flatnonzero(new)
    return terms[new], np.diff(np.append(begins, len(terms))), owner[new], np.diff(found.first)


def index_terms(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Store which terms the texts hold: runs of ASCII letters, digits and characters beyond ASCII, with
    A to Z lower-cased."""
    rows = documents.select(F.col(quoted(id_column)).cast("long").alias("id"), F.col(quoted(text_column)).alias("text"))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", INDEX_ROW_BYTES):
                terms, counts, owner, lengths = distinct_terms(part.column(1))
                ids = np.asarray(part.column(0).fill_null(NO_ID))
                packed = (ids, lengths.astype(np.int64), terms, counts.astype(np.uint32), owner.astype(np.uint32))
                yield pa.record_batch(
                    [
                        pa.array([int((lengths > 0).sum())]),
                        pa.array([int(lengths.sum())]),
                        *[pa.array([column.tobytes()], pa.binary()) for column in packed],
                    ],
                    ["n_documents", "n_terms", "ids", "lengths", "terms", "counts", "owner"],
                )

    return materialize(
        rows.mapInArrow(
            index,
            "n_documents long, n_terms long, ids binary, lengths binary, terms binary, counts binary, owner binary",
        )
    )


@dataclass
class SharedSets:
    """How queries are made up of shared term sets.

    `node` is the leaf of every term. Each entry of `joins` has the nodes whose sums are the next ones.
    Query q adds up nodes[first[q]:first[q + 1]]."""

    node: np.ndarray
    joins: list[np.ndarray]
    nodes: np.ndarray
    first: np.ndarray
    size: int


def mine_shared_sets(terms: np.ndarray, first: np.ndarray, n_terms: int) -> SharedSets:
    """Find term sets that several queries share. Query q has the distinct terms (numbers below
    `n_terms`) terms[first[q]:first[q + 1]]."""
    query = np.repeat(np.arange(len(first) - 1), np.diff(first))
    # Terms of the same queries have the same sum of random numbers, one for each query.
    random = np.random.Generator(np.random.PCG64(7)).integers(0, 2**64, len(first), dtype=np.uint64)
    held_by = np.zeros(n_terms, np.uint64)
    np.add.at(held_by, terms, random[query])
    _, node = np.unique(held_by, return_inverse=True)
    size = int(node.max(initial=-1)) + 1
    held = np.unique(np.stack([query, node[terms]]), axis=1)
    often = np.bincount(held[1], minlength=size)
    order = np.lexsort((held[1], -often[held[1]], held[0]))
    query, nodes = held[:, order]
    joins = []
    while True:
        pair = np.stack([nodes[:-1], nodes[1:]])
        _, number, counts = np.unique(pair, axis=1, return_inverse=True, return_counts=True)
        number = number.ravel()
        together = query[:-1] == query[1:]
        shared = np.where(together, counts[number], 0)
        # Of overlapping pairs, the one that more queries share is joined.
        taken = (shared > 1) & (shared >= np.append(shared[1:], 0)) & (shared > np.append(0, shared[:-1])[: len(shared)])
        taken &= np.bincount(number[taken], minlength=len(counts))[number] > 1
        if not taken.any():
            break
        chosen, new = np.unique(number[taken], return_inverse=True)
        at = np.flatnonzero(taken)
        example = np.zeros(len(chosen), np.int64)
        example[new] = at
        joins.append(pair[:, example])
        nodes = nodes.copy()
        nodes[at] = size + new
        size += len(chosen)
        query, nodes = np.delete(query, at + 1), np.delete(nodes, at + 1)
    return SharedSets(node, joins, nodes, np.searchsorted(query, np.arange(len(first))), size)


@dataclass
class Queries:
    """A block of queries: their distinct terms in order, the weight of each, and their shared sets."""

    terms: np.ndarray
    weights: np.ndarray
    sets: SharedSets


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """The rows of an index, of which only one at a time is copied out of its batch."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def _found(row: dict, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where an index row lists wanted terms, and their numbers among the wanted ones."""
    terms = np.frombuffer(row["terms"], np.uint64)
    number = np.searchsorted(wanted, terms)
    number[number == len(wanted)] = 0
    at = np.flatnonzero(wanted[number] == terms)
    return at, number[at]


def _frequencies(index: DataFrame, wanted: np.ndarray) -> np.ndarray:
    """How many documents hold each of the wanted terms."""
    sent = index.sparkSession.sparkContext.broadcast(wanted)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(sent.value), np.int64)
        for row in _rows(batches):
            total += np.bincount(_found(row, sent.value)[1], minlength=len(total))
        held = np.flatnonzero(total)
        yield pa.record_batch([pa.array(held), pa.array(total[held])], ["term", "held_by"])

    counted = index.select("terms").mapInArrow(count, "term long, held_by long").groupBy("term").agg(F.sum("held_by"))
    out = np.zeros(len(wanted), np.int64)
    for term, held_by in counted.collect():  # as many rows as a block of queries has terms
        out[term] = held_by
    return out


def scores(row: dict, queries: Queries, documents: int, terms: int) -> Iterator[tuple[int, np.ndarray]]:
    """Scores of a query in each row and a document in each column, for some documents of an index row at
    a time; with each, the number of its first document."""
    lengths = np.frombuffer(row["lengths"], np.int64)
    at, term = _found(row, queries.terms)
    count = np.frombuffer(row["counts"], np.uint32)[at].astype(np.int64)
    owner = np.frombuffer(row["owner"], np.uint32)[at].astype(np.int64)
    # Percent of the average length, drawn towards 100.
    length = 100 - LENGTH_PERCENT + LENGTH_PERCENT * lengths * documents // max(terms, 1)
    part = 10**9 * count // (1000 * count + HALF_WEIGHT_TENTHS * length[owner])
    values = queries.weights[term] * part
    sets = queries.sets
    step = max(1, ACCUMULATORS // max(sets.size, len(sets.nodes), 1))
    for start in range(0, len(lengths), step):
        here = slice(*np.searchsorted(owner, [start, start + step]))
        sums = np.zeros((sets.size, min(step, len(lengths) - start)), np.int64)
        np.add.at(sums, (sets.node[term[here]], owner[here] - start), values[here])
        done = sets.size - sum(j.shape[1] for j in sets.joins)
        for one, two in sets.joins:
            sums[done : done + len(one)] = sums[one] + sums[two]
            done += len(one)
        yield start, np.add.reduceat(sums[sets.nodes], sets.first[:-1], axis=0)


def _best(found: np.ndarray, top: int) -> np.ndarray:
    """The best rows (query, score, id) of each query: highest scores first, then lowest ids."""
    found = found[:, np.lexsort((found[2], -found[1], found[0]))]
    place = np.arange(found.shape[1]) - np.searchsorted(found[0], found[0])
    return found[:, place < top]


def candidates(found: np.ndarray, least: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """Where a document (column) can be among the best of a query (row): its score is no lower than `least`
    and not below the `top` best of these documents."""
    if found.shape[1] > top:
        least = np.maximum(least, np.partition(found, -top, axis=1)[:, -top])
    return np.nonzero(found >= least[:, None])


def _ranked(
    batches: Iterator[pa.RecordBatch], queries: Queries, documents: int, terms: int, top: int
) -> Iterator[pa.RecordBatch]:
    least = np.ones(len(queries.sets.first) - 1, np.int64)  # score that a document needs to count
    kept, gathered = np.zeros((3, 0), np.int64), []
    for row in _rows(batches):
        ids = np.frombuffer(row["ids"], np.int64)
        for start, found in scores(row, queries, documents, terms):
            query, document = candidates(found, least, top)
            gathered.append(np.stack([query, found[query, document], ids[start + document]]))
            if sum(g.shape[1] for g in gathered) > 8 * top * len(least):
                kept, gathered = _best(np.concatenate([kept, *gathered], axis=1), top), []
                last = np.flatnonzero(np.bincount(kept[0], minlength=len(least)) == top)
                least[last] = kept[1, np.searchsorted(kept[0], last, "right") - 1]
    kept = _best(np.concatenate([kept, *gathered], axis=1), top)
    ids = pa.array(kept[2], mask=kept[2] == NO_ID)
    yield pa.record_batch([pa.array(kept[0]), pa.array(kept[1]), ids], ["query", "score", "doc_id"])


def _query_terms(queries: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Every query with its distinct terms. Rows with the same id are one query; those without an id are
    one for each text."""

    @F.arrow_udf("array<long>")
    def terms(text: pa.Array) -> pa.Array:
        found, _, owner, lengths = distinct_terms(text)
        first = np.searchsorted(owner, np.arange(len(lengths) + 1))
        return pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(found.view(np.int64)))

    text = F.col(quoted(text_column))
    rows = queries.select(F.col(quoted(id_column)).alias("item"), text.alias("text"), terms(text).alias("terms"))
    merged = rows.groupBy("item", F.when(F.col("item").isNull(), F.col("text")).alias("unnamed")).agg(
        F.array_distinct(F.flatten(F.collect_set("terms"))).alias("terms")
    )
    return merged.where(F.size("terms") > 0).select("item", "terms")


def rank_documents(
    index: DataFrame,
    queries: DataFrame,
    id_column: str = "item_id",
    text_column: str = "text",
    top: int = TOP,
    terms_per_pass: int = QUERY_TERMS_PER_PASS,
) -> DataFrame:
    """The `top` documents of an index (see `index_terms`) for every query: `item` (the query's id), `rank`
    from 1, `doc_id` and `score`; equal scores by ascending id. Documents that share no term with a query
    are not ranked, so a query may have fewer rows or none.

    A term weighs more the fewer documents hold it, and counts once however often the query repeats it.
    Documents with null texts or without terms match nothing; those without an id are ranked with a null
    one, before others with the same score. Repeated rows are separate documents. Queries are evaluated in
    blocks of about `terms_per_pass` terms, each a further pass over the index.
    """
    spark = index.sparkSession
    asked = materialize(_query_terms(queries, id_column, text_column))
    documents, terms = (n or 0 for n in index.agg(F.sum("n_documents"), F.sum("n_terms")).first())
    blocks = -(-(asked.agg(F.sum(F.size("terms"))).first()[0] or 0) // terms_per_pass)
    numbered = asked.withColumn("block", F.pmod(F.xxhash64("terms"), F.lit(max(blocks, 1))))
    item_type = asked.schema["item"].dataType.simpleString()
    found = spark.createDataFrame([], f"item {item_type}, rank int, doc_id long, score long")
    for block in range(blocks):
        rows = numbered.where(F.col("block") == block).select("item", "terms").collect()
        if rows:
            ranked = _rank_block(index, rows, item_type, documents, terms, top)
            found = found.unionByName(materialize(ranked) if blocks > 1 else ranked)
    return found


def _rank_block(
    index: DataFrame, rows: list[Row], item_type: str, documents: int, terms: int, top: int
) -> DataFrame:
    spark = index.sparkSession
    held = [np.array(row["terms"], np.int64).view(np.uint64) for row in rows]
    distinct, numbers = np.unique(np.concatenate(held), return_inverse=True)
    held_by = _frequencies(index, distinct).tolist()
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in held_by])
    sets = mine_shared_sets(numbers, np.cumsum([0, *map(len, held)]), len(distinct))
    sent = spark.sparkContext.broadcast(Queries(distinct, weights, sets))
    best = index.drop("n_documents", "n_terms").mapInArrow(
        lambda batches: _ranked(batches, sent.value, documents, terms, top), "query long, score long, doc_id long"
    )
    names = [(number, row["item"]) for number, row in enumerate(rows)]
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc("doc_id"))
    return (
        best.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top)
        .join(F.broadcast(spark.createDataFrame(names, f"query long, item {item_type}")), "query")
        .select("item", "rank", "doc_id", "score")
    )
