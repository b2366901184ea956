"""Fill-in-the-middle: exact round trips, and cuts against slicing the list of units."""

import re

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from made_up import corpus
from pyspark.sql import functions as F

from trainscope.llm import fill_middle as m


@given(st.lists(st.integers(1, 9), max_size=700), st.integers(0, 700))
def test_skip_list_finds_every_rank(widths, rank):
    rank = min(rank, len(widths))
    assert m.SkipList(np.array(widths, np.int64)).code_points_before(rank) == sum(widths[:rank])


def test_long_text():
    text = "ab é\U0001f600\n" * 300_000
    assert m.SkipList(m.unit_widths(text, None)).code_points_before(1_234_567) == 1_234_567
    words = m.SkipList(m.unit_widths(text, re.compile(r"\S+")))
    assert words.code_points_before(200_001) == [t.start() for t in re.finditer(r"\S+", text)][200_001]


def rearranged(spark, rows, **options):
    df = spark.createDataFrame(rows, "doc_id long, text string, form string").repartition(3)
    out = m.fill_in_middle(df, **options)
    return out.withColumn("restored", m.restored(F.col("text"), F.col("form"))).collect()


def test_round_trip(spark):
    marked = ["a <P> b", "<S>", "x<M", "<", "P>", "<<M>>", "<P" * 40, ">S><" * 40]
    texts = [t for _, t in corpus(21, n=150)] + marked
    rows = [(i, t, "kept") for i, t in enumerate(texts)] + [(None, "no id here", "kept"), (3, texts[3], "kept")]
    originals = {i: t or "" for i, t, _ in rows}
    got = rearranged(spark, rows)
    assert len(got) == len(rows)
    assert {r["form"] for r in got} == {"plain", "psm", "spm"}
    for r in got:
        text = originals[r["document"]["doc_id"]]
        assert (r["restored"], r["n_units"], r["document"]["form"]) == (text, len(text), "kept")
        if r["form"] == "plain":
            assert (r["text"], r["prefix_chars"], r["middle_chars"]) == (text, None, None)
            continue
        assert text and not re.search("<[PSM]>", text)
        a, b = r["prefix_chars"], r["prefix_chars"] + r["middle_chars"]
        prefix, middle, suffix = f"<P>{text[:a]}", f"<M>{text[a:b]}", f"<S>{text[b:]}"
        assert r["text"] == (prefix + suffix + middle if r["form"] == "psm" else suffix + prefix + middle)


def test_cuts_at_words(spark):
    rows = [(i, t, None) for i, t in corpus(22, n=60)]
    got = rearranged(spark, rows, unit=r"\S+", plain_percent=0, suffix_first_percent=100)
    texts = {i: t or "" for i, t, _ in rows}
    cuts = 0
    for r in got:
        text = texts[r["document"]["doc_id"]]
        starts = [w.start() for w in re.finditer(r"\S+", text)] or [0] * bool(text)
        assert (r["restored"], r["n_units"]) == (text, len(starts))
        if r["form"] != "plain":
            places = {0, *starts[1:], len(text)}
            assert {r["prefix_chars"], r["prefix_chars"] + r["middle_chars"]} <= places
            cuts += 0 < r["prefix_chars"] < len(text)
    assert cuts > 20


def test_empty_table(spark):
    assert rearranged(spark, []) == []
