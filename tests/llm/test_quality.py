"""Quality rules: exact counts, and verdicts on held-out documents made up for the test."""

import random
import re

from made_up import corpus

from trainscope.llm.quality import judge

SPACE = " \t\n\r\x0b\x0c"


def expected(text):
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    windows = {}
    for i in range(len(words) - 2):
        windows.setdefault(tuple(words[i : i + 3]), []).append(i)
    repeated = {i + k for at in windows.values() if len(at) > 1 for i in at for k in range(3)}
    lines = [line for line in text.split("\n") if line.strip(SPACE)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(c in "#*$%&|<>" for c in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    }


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int, toxic int")


def test_counts_match_brute_force(spark):
    rows = corpus(8) + [(900, "a b c a b c d a b c d"), (901, "x x x x"), (902, "#1 $2\n\n#1 $2\n |<>|")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["row"]["doc_id"]: r.asDict() for r in judge(df, labels(spark, [])).collect()}
    for doc, text in rows:
        want = expected(text)
        assert {k: got[doc][k] for k in want} == want, text
        assert got[doc]["kept"] == (not want["base_failed"])


def test_verdicts_on_unlabelled_documents(spark):
    rng = random.Random(1)
    common = ["".join(rng.choices("abcdefg", k=4)) for _ in range(50)]

    def text(bad):
        return " ".join(rng.choice(common) + ("%%" if bad else "") for _ in range(100))

    rows = [(i, text(bad=i % 5 == 0), "clash") for i in range(500)]
    known = [(i, int(i % 5 > 0), 0) for i in range(250)]
    df = spark.createDataFrame(rows, "doc_id long, text string, score string")
    judged = judge(df, labels(spark, known)).select("row.doc_id", "kept").collect()
    wrong = [r["doc_id"] for r in judged if r["kept"] != (r["doc_id"] % 5 > 0)]
    assert wrong == []


def test_a_few_insults_in_ordinary_prose(spark):
    """Words and insults are made up for the test; three words of a hundred make a document toxic."""
    rng = random.Random(2)
    common = ["".join(rng.choices("abcdefg", k=5)) for _ in range(300)]
    insults = [f"insult{i}" for i in range(10)]

    def text(toxic):
        chosen = rng.choices(common, k=97) + (rng.sample(insults, 3) if toxic else rng.choices(common, k=3))
        return " ".join(rng.sample(chosen, 100))

    df = spark.createDataFrame([(i, text(i % 5 == 0)) for i in range(500)], "doc_id long, text string")
    judged = judge(df, labels(spark, [(i, 1, int(i % 5 == 0)) for i in range(250)]))
    kept = {r["doc_id"] for r in judged.select("row.doc_id", "kept").collect() if r["kept"]}
    unlabelled = range(250, 500)
    assert sum(i not in kept for i in unlabelled if i % 5 == 0) >= 49
    assert sum(i in kept for i in unlabelled if i % 5) >= 196


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert judge(df, labels(spark, [])).collect() == []


def test_counts_and_scores_are_compiled(spark):
    docs = spark.createDataFrame([(1, "one two three " * 30)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    plan = judge(docs, labels)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"\*\(\d+\) Generate", plan)
