"""Removing repeated passages, against a dictionary of all word windows."""

import re

import pytest
from made_up import corpus

from trainscope.llm.passages import remove_repeated_passages


def expected(rows, length):
    texts = [re.findall("[^\x20\x09-\x0d]+", text or "") for _, text in rows]
    places = {}
    for d, words in enumerate(texts):
        for i in range(len(words) - length + 1):
            places.setdefault(tuple(words[i : i + length]), []).append((d, i))
    gone = [set() for _ in rows]
    for at in places.values():
        if len(at) > 1:
            for d, i in at:
                gone[d].update(range(i, i + length))
    return sorted(
        (doc is None, doc or 0, len(words), len(out), " ".join(w for i, w in enumerate(words) if i not in out))
        for (doc, _), words, out in zip(rows, texts, gone)
    )


def result(df):
    rows = [(r["document"][0], r["n_words"], r["repeats"], r["text"]) for r in df.collect()]
    return sorted((d is None, d or 0, n, sum(b - a for a, b in spans), text) for d, n, spans, text in rows)


@pytest.mark.parametrize(("length", "filter_bits"), [(35, 1 << 20), (35, 1 << 10), (8, 1 << 20), (1, 1 << 20)])
def test_matches_brute_force(spark, length, filter_bits):
    phrase = " ".join(f"w{i}" for i in range(40))
    rows = corpus(9) + [(900, "a b c " * 30), (901, f"{phrase} x {phrase}"), (902, "z " * 36), (903, "z " * 34)]
    rows += [(None, f"{phrase} without id"), (5, "an id twice " + phrase), (904, "y " * 35)]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(6)
    want = expected(rows, length)
    assert result(remove_repeated_passages(df, length=length, filter_bits=filter_bits)) == want
    assert sum(gone > 0 for _, _, _, gone, _ in want) > 10


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_passages(df).collect() == []
