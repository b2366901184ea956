"""Near-duplicate groups, against comparing every pair of shingle sets."""

import random
import re

import pytest
from made_up import corpus

from trainscope.llm import near_duplicates as n
from trainscope.llm.shared_coordinates import shared_coordinates

UPPER = {c: c + 32 for c in range(65, 91)}


def shingles(text):
    words = re.findall("[^\x20\x09-\x0d]+", (text or "").translate(UPPER))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows):
    sets = {doc: shingles(text) for doc, text in rows}
    parent = {doc: doc for doc in sets}

    def top(doc):
        while parent[doc] != doc:
            doc = parent[doc]
        return doc

    docs = sorted(sets)
    for i, a in enumerate(docs):
        for b in docs[i + 1 :]:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 75 * len(sets[a] | sets[b]):
                x, y = sorted((top(a), top(b)))
                parent[y] = x
    return {doc: (len(sets[doc]), top(doc), top(doc) == doc) for doc in sets}


def edited(rng, words, edits):
    out = list(words)
    for _ in range(edits):
        out[rng.randrange(len(out))] = f"w{rng.randrange(10**6)}"
    return " ".join(out)


def group_of_copies(seed, size):
    """Copies of one text with more and more edits, on both sides of the threshold."""
    rng = random.Random(seed)
    words = [f"w{rng.randrange(10**6)}" for _ in range(120)]
    return [edited(rng, words, rng.randint(0, 6)) for _ in range(size)]


@pytest.mark.parametrize(("block", "range_values"), [(n.BLOCK, n.RANGE_VALUES), (7, 20)])
def test_matches_all_pairs(spark, monkeypatch, block, range_values):
    monkeypatch.setattr(n, "BLOCK", block)
    texts = [t for _, t in corpus(11, n=150)] + group_of_copies(1, 80) + group_of_copies(2, 30)
    rows = list(enumerate(texts, -20))
    random.Random(0).shuffle(rows)
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = n.group_near_duplicates(df, range_values=range_values).collect()
    want = expected(rows)
    assert {r["id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in got} == want
    assert sum(not kept for _, _, kept in want.values()) > 50


def test_rows_without_id_stay_and_repeated_rows_agree(spark):
    rows = [(None, "same text"), (3, "same text"), (3, "same text"), (8, "Same  TEXT"), (9, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = [(r["id"], r["component_id"], r["kept"]) for r in n.group_near_duplicates(df).collect()]
    assert sorted(got, key=str) == [(3, 3, True), (3, 3, True), (8, 3, False), (9, 9, True), (None, None, True)]


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert n.group_near_duplicates(df).collect() == []


def test_strangers_meet_a_large_group_without_copying_it(spark, monkeypatch):
    monkeypatch.setattr(n, "BLOCK", 8)
    rows = {i: 1000 if i in (3, 77) else 1001 if i == 50 else 0 for i in range(200)}
    rows |= {i: 300 + i % 40 for i in range(300, 400)}
    posts = spark.createDataFrame(
        [(int(i >= 300), i, c) for i, c in rows.items()] + [(2, i, 0) for i in range(100)],
        "value long, id long, component long",
    )
    places = {}
    for r in n._open_meetings(posts).collect():
        places.setdefault((r["value"], r["id"]), set()).add(r["meeting"])
    for i, one in rows.items():
        for j, two in rows.items():
            if one != two and (i >= 300) == (j >= 300):
                assert places[int(i >= 300), i] & places[int(j >= 300), j], (i, j)
    group = [len(places[0, i]) for i, c in rows.items() if c == 0]
    assert group == [1] * 197  # once each, whatever the size of the group
    assert not any(value == 2 for value, _ in places)  # one component: nothing left to compare


def test_lists_are_posted_once_for_close_pairs(spark, monkeypatch):
    monkeypatch.setattr(n, "BLOCK", 8)
    posts = spark.range(500).selectExpr("id % 5 * id % 2 as value", "id")
    met = n._near_meetings(posts)
    assert met.count() == 500
    assert met.groupBy("meeting").count().agg({"count": "max"}).first()[0] < 40


@pytest.mark.parametrize("range_values", [3, 10**6])
def test_shared_coordinates_match_counting(spark, range_values):
    rng = random.Random(4)
    sets = {i * 7 - 50: [rng.randrange(60) * 2**26 for _ in range(128)] for i in range(40)}
    rows = [(i, b"".join(v.to_bytes(4, "little") for v in values)) for i, values in sets.items()]
    df = spark.createDataFrame(rows, "id long, signature binary").repartition(4)
    want = {}
    for i, values in sets.items():
        shared = [any(other[c] == values[c] for j, other in sets.items() if j != i) for c in range(128)]
        if sum(shared) >= 60:
            want[i] = sum(bit << c for c, bit in enumerate(shared))
    got = {r["id"]: r["low"] % 2**64 + (r["high"] % 2**64 << 64) for r in shared_coordinates(df, 60, range_values).collect()}
    assert got == want
    assert 0 < len(want) < len(sets)
