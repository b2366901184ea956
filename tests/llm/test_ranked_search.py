"""Ranked search against scoring every document for every query in plain Python."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from made_up import corpus

from trainscope.llm import ranked_search as s

UPPER = {c: c + 32 for c in range(65, 91)}


def terms(text):
    return [w.translate(UPPER) for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]


def expected(documents, queries, top):
    counted = [(doc, Counter(terms(text))) for doc, text in documents]
    lengths = [sum(c.values()) for _, c in counted]
    n, total = sum(size > 0 for size in lengths), sum(lengths)
    held_by = Counter(t for _, c in counted for t in c)
    out = []
    for query, wanted in queries.items():
        weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * held_by[t] + 1))) for t in wanted}
        scored = []
        for (doc, c), size in zip(counted, lengths):
            m = 10 + 90 * size * n // total if total else 0
            score = sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in wanted if t in c)
            if score > 0:
                scored.append((-score, doc is not None, doc or 0, doc))
        out += [(query, rank, doc, -score) for rank, (score, _, _, doc) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out, key=str)


def ranked(spark, documents, queries, **options):
    docs = spark.createDataFrame(documents, "doc_id long, text string").repartition(4)
    index = s.index_terms(docs)
    items = spark.createDataFrame(queries, "item_id string, text string")
    return sorted((tuple(r) for r in s.rank_documents(index, items, **options).collect()), key=str)


@pytest.mark.parametrize(("terms_per_pass", "accumulators", "top"), [(1 << 18, 1 << 22, 10), (60, 100, 3)])
def test_matches_scoring_every_document(spark, monkeypatch, terms_per_pass, accumulators, top):
    monkeypatch.setattr(s, "ACCUMULATORS", accumulators)
    monkeypatch.setattr(s, "INDEX_ROW_BYTES", 4000)
    documents = corpus(31, n=200, vocabulary=80)
    # Many equal documents, repeated rows, one without an id.
    documents += [(i, "tie tie breaker") for i in range(900, 960)] + [(905, "tie tie breaker"), (None, "tie tie breaker")]
    rng = random.Random(2)
    words = sorted({w for _, text in documents for w in terms(text)})
    common = rng.sample(words, 12)
    queries = [(f"q{i}", " ".join(common[: rng.randint(0, 12)] + rng.sample(words, rng.randint(1, 9)))) for i in range(25)]
    queries += [("ties", "TIE, tie"), ("none", "unheard-of"), ("empty", ""), ("null", None), queries[0]]
    wanted = {name: set(terms(text)) for name, text in queries}
    got = ranked(spark, documents, queries, terms_per_pass=terms_per_pass, top=top)
    assert got == expected(documents, wanted, top)


def test_shared_sets_add_up_to_the_queries():
    rng = np.random.Generator(np.random.PCG64(1))
    held = [np.unique(rng.zipf(1.3, 40) % 300) for _ in range(80)]
    used, numbers = np.unique(np.concatenate(held), return_inverse=True)
    first = np.cumsum([0, *map(len, held)])
    sets = s.mine_shared_sets(numbers, first, len(used))
    members = [Counter(np.flatnonzero(sets.node == leaf).tolist()) for leaf in range(sets.node.max() + 1)]
    for one, two in sets.joins:
        members += [members[a] + members[b] for a, b in zip(one.tolist(), two.tolist())]
    for q in range(len(held)):
        made_of = sum((members[n] for n in sets.nodes[sets.first[q] : sets.first[q + 1]].tolist()), Counter())
        assert made_of == Counter(numbers[first[q] : first[q + 1]].tolist())
    # Evaluating shared sets once takes fewer additions than every query on its own.
    assert len(sets.nodes) + sum(j.shape[1] for j in sets.joins) < 0.7 * len(numbers)


def test_empty_tables_and_queries_without_ids(spark):
    assert ranked(spark, [], [("q", "word")]) == []
    assert ranked(spark, [(1, "word")], []) == []
    got = ranked(spark, [(1, "word a"), (2, "other a"), (3, "a")], [(None, "word"), (None, "other")])
    assert [(q, rank, doc) for q, rank, doc, _ in got] == [(None, 1, 1), (None, 1, 2)]


def test_only_documents_that_can_be_among_the_best_are_gathered():
    found = np.array([[5, 9, 7, 7, 1, 7], [0, 0, 3, 0, 0, 0]])
    query, document = s.candidates(found, np.array([1, 1]), top=2)
    assert list(zip(query.tolist(), document.tolist())) == [(0, 1), (0, 2), (0, 3), (0, 5), (1, 2)]
