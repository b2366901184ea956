"""SimHash groups: fingerprints against Spark's own hash, links against comparing every pair."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from made_up import corpus

from trainscope.llm import fingerprints as f

UPPER = {c: c + 32 for c in range(65, 91)}


def shingles(text):
    words = re.findall("[^\x20\x09-\x0d]+", (text or "").translate(UPPER))
    return [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []


def test_fingerprints_match_the_hash_of_every_shingle(spark, monkeypatch):
    monkeypatch.setattr(f, "SHINGLES_AT_ONCE", 97)
    texts = [t for _, t in corpus(5)]
    rows = [(i, s) for i, text in enumerate(texts) for s in shingles(text)]
    hashed = spark.createDataFrame(rows, "text int, shingle string").selectExpr("text", "xxhash64(shingle)").collect()
    want = []
    for i in range(len(texts)):
        hashes = [h & (2**64 - 1) for text, h in hashed if text == i]
        want.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    assert f.fingerprints(pa.array(texts, pa.string())).tolist() == want


def groups(values):
    """The smallest position in the group of every fingerprint, from all pairs."""
    values, top = np.array(values, np.uint64), np.arange(len(values))
    for i, value in enumerate(values):
        near = np.flatnonzero(np.bitwise_count(values ^ value) <= 3)
        reached = np.isin(top, top[near])
        top[reached] = top[reached].min()
    return top.tolist()


def drifting(seed, n):
    """Fingerprints that drift apart by 1 to 5 bits, in one block of 16 bits or all over."""
    rng = random.Random(seed)
    values = [0, 2**64 - 1, rng.getrandbits(64)]
    while len(values) < n:
        places = range(16 * rng.randrange(4), 64) if rng.random() < 0.5 else range(64)
        value = rng.choice(values)
        for place in rng.sample(list(places)[:16] if rng.random() < 0.5 else places, rng.randint(1, 5)):
            value ^= 1 << place
        values.append(value)
    return values


@pytest.mark.parametrize("rows_at_once", [f.ROWS_AT_ONCE, 5])
def test_links_connect_what_all_pairs_connect(spark, monkeypatch, rows_at_once):
    monkeypatch.setattr(f, "ROWS_AT_ONCE", rows_at_once)
    values = list(dict.fromkeys(drifting(3, 700)))
    df = spark.createDataFrame([(v - 2**64 if v >= 2**63 else v,) for v in values], "fingerprint long")
    parent = {v: v for v in values}

    def top(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for a, b in f.close_fingerprints(df.repartition(3)).collect():
        a, b = a % 2**64, b % 2**64
        assert 0 < (a ^ b).bit_count() <= 3
        parent[top(a)] = top(b)
    want = groups(values)
    found = {}
    got = [found.setdefault(top(v), i) for i, v in enumerate(values)]
    assert got == want
    assert 10 < len(set(want)) < len(values) - 100


def test_documents_and_odd_rows(spark):
    texts = [t for _, t in corpus(8, n=80)]
    rows = [(i, t, "x") for i, t in enumerate(texts, -9)] + [(4, texts[13], "x"), (None, texts[0], "x"), (None, None, "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string").repartition(4)
    got = sorted((tuple(r) for r in f.group_by_fingerprint(df).collect()), key=str)
    values = f.fingerprints(pa.array([t for _, t, _ in rows], pa.string()))
    ids = [i for i, _, _ in rows]
    group = groups(values[:-2])
    smallest = {g: min(i for i, other in zip(ids, group) if other == g) for g in group}
    want = [(i, v, smallest[g]) for i, v, g in zip(ids, values.view(np.int64).tolist(), group)]
    want += [(None, v, None) for v in values[-2:].view(np.int64).tolist()]
    assert got == sorted(want, key=str)


def test_empty_table_and_even_distance(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert f.group_by_fingerprint(df).collect() == []
    with pytest.raises(ValueError, match="odd"):
        f.group_by_fingerprint(df, distance=2)
