"""Packing: every id in exactly one piece, full sequences, and an optimal plan."""

from collections import defaultdict

import numpy as np
import pytest
from made_up import corpus
from tokenizers import Tokenizer

from trainscope.llm.packing import CLASSES, combinations, nonnegative_least_squares, pack_documents, plan
from trainscope.llm.tokens import tokenizer_json


def test_combinations_fill_a_window():
    ways = combinations(30)
    assert (np.arange(1, 31) @ ways == 30).all()
    assert ways.sum(axis=0).max() == 3
    assert len({tuple(w) for w in ways.T}) == ways.shape[1]


def test_least_squares_meets_the_optimality_conditions():
    rng = np.random.default_rng(1)
    for _ in range(20):
        a, b = rng.random((12, 30)), rng.normal(size=12)
        x = nonnegative_least_squares(a, b)
        gradient = a.T @ (b - a @ x)
        assert (x >= 0).all()
        assert (gradient < 1e-6).all()
        assert np.abs(gradient[x > 0]).max(initial=0) < 1e-6


@pytest.mark.parametrize("mean", [20, 130, 240])
def test_plan_places_every_piece_once(mean):
    lengths = np.clip(np.random.default_rng(mean).normal(mean, 40, 5000), 1, CLASSES).astype(int)
    histogram = np.bincount(lengths, minlength=CLASSES + 1)[1:]
    placed = defaultdict(int)
    for kind, first, last, _, _ in plan(histogram):
        assert placed[kind] == first
        placed[kind] = last
    assert [placed[k + 1] for k in range(CLASSES)] == histogram.tolist()


def test_pieces_cover_documents_and_fill_sequences(spark):
    rows = corpus(6, n=400) + [(5000, "long text " * 4000), (5000, "long text " * 4000)]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    got = pack_documents(df, end_id=1, length=512).collect()
    tokenizer = Tokenizer.from_str(tokenizer_json())
    want = sorted(tuple(tokenizer.encode(t or "", add_special_tokens=False).ids + [1]) for _, t in rows)

    sequences, documents = defaultdict(list), defaultdict(list)
    for r in got:
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(ids) == r["length"] > 0
        sequences[r["sequence_id"]].append((r["offset"], len(ids)))
        documents[r["document"]["doc_id"]].append((r["start"], ids, r["doc_tokens"]))
    for pieces in sequences.values():
        at = 0
        for offset, size in sorted(pieces):
            assert offset == at
            at += size
        assert at <= 512
    twice = sorted(documents.pop(5000), key=lambda p: p[0])
    found = [tuple(i for _, ids, _ in twice[half::2] for i in ids) for half in (0, 1)]
    for pieces in documents.values():
        pieces.sort()
        joined = tuple(i for _, ids, _ in pieces for i in ids)
        assert [s for s, _, _ in pieces] == np.cumsum([0, *[len(p[1]) for p in pieces[:-1]]]).tolist()
        assert {n for _, _, n in pieces} == {len(joined)}
        found.append(joined)
    assert sorted(map(len, found)) == sorted(map(len, want))
    assert sorted(found)[:-2] == want[:-2]
    tokens = sum(map(len, want))
    assert tokens / (len(sequences) * 512) > 0.95


def test_empty_table_and_null_text(spark):
    df = spark.createDataFrame([(1, None)], "length long, text string")
    row = pack_documents(df, end_id=1).collect()[0]
    assert (row["document"]["length"], row["length"], row["doc_tokens"], row["offset"]) == (1, 1, 1, 0)
    assert pack_documents(df.limit(0), end_id=1).collect() == []
