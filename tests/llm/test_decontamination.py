"""Looking up test items, against a scan of all word windows."""

import random
import re

from made_up import corpus
from pyspark.sql import functions as F

from trainscope.llm import decontamination as d

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UPPER = {c: c + 32 for c in range(65, 91)}


def word_list(text):
    return WORD.findall((text or "").translate(UPPER))


def expected(rows, items, window=13):
    phrases = {}
    for item, text in items:
        found = word_list(text)
        for i in range(max(1, len(found) - window + 1) if found else 0):
            phrases.setdefault(tuple(found[i : i + window]), set()).add(str(item))
    out = {}
    for doc, text in rows:
        found, hit, names = word_list(text), set(), set()
        for size in {len(p) for p in phrases}:
            for i in range(len(found) - size + 1):
                if tuple(found[i : i + size]) in phrases:
                    hit.update(range(i, i + size))
                    names |= phrases[tuple(found[i : i + size])]
        out[doc] = (len(found), len(hit), sorted(names))
    return out


def benchmark(rows, seed):
    rng = random.Random(seed)
    long = [t for _, t in rows if t and len(word_list(t)) > 30]
    items = [(i, " ".join(word_list(rng.choice(long))[5 : rng.randint(12, 45)])) for i in range(12)]
    return [*items, (100, None), (101, "..."), (102, "One"), (3, "no such words anywhere")]


def found(index, items):
    got = d.search(index, items).withColumn("n_hit", d.covered_words("hits"))
    return {r["document"]["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in got.collect()}


def test_matches_a_scan_of_all_windows(spark, monkeypatch):
    rows = corpus(5)
    items = benchmark(rows, 1)
    monkeypatch.setattr(d, "INDEX_ROW_BYTES", 2000)
    index = d.build_index(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    tests = spark.createDataFrame(items, "item_id long, text string")
    want = expected(rows, items)
    assert found(index, tests) == want
    assert sum(hit > 0 for _, hit, _ in want.values()) > 10
    monkeypatch.setattr(d, "ITEM_WORDS_PER_PASS", 40)
    assert found(index, tests) == want


def test_proximity_finds_words_out_of_place(spark):
    text = "the quick brown fox jumps over a lazy dog near the old river bank"
    moved = text.replace("brown fox", "fox brown").replace("lazy dog", "very lazy dog")
    index = d.build_index(spark.createDataFrame([(1, moved), (2, text)], "doc_id long, text string"))
    items = spark.createDataFrame([(9, text)], "item_id long, text string")
    def hits(slop):
        matched = d.search(index, items, slop=slop).where(F.size("hits") > 0)
        return {r["doc_id"] for r in matched.select("document.doc_id").collect()}

    assert hits(0) == {2}
    assert hits(1) == {1, 2}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert found(d.build_index(docs), none) == {1: (0, 0, [])}
    assert found(d.build_index(docs.limit(0)), none) == {}
