"""Dropping repeated lines, against a plain dictionary of lines."""

import pytest
from made_up import corpus

from trainscope.llm.line_dedup import drop_repeated_lines

SPACE = " \t\n\r\x0b\x0c"
UPPER = {c: c + 32 for c in range(65, 91)}


def expected(rows):
    def key(line):
        return line.strip(SPACE).translate(UPPER)

    holders = {}
    for doc, text in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(doc)
    out = {}
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or min(holders[key(x)]) == doc]
        out[doc] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


def result(df):
    return {r["document"][0]: (r["text"], r["n_lines"], r["n_dropped"]) for r in df.collect()}


@pytest.mark.parametrize("range_lines", [40, 1 << 20])
def test_matches_brute_force_whatever_the_number_of_ranges(spark, range_lines):
    rows = corpus(3)
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = result(drop_repeated_lines(df, range_lines=range_lines))
    assert got == expected(rows)
    assert sum(dropped for _, _, dropped in got.values()) > 10


def test_equal_ids_are_one_document_and_rows_without_an_id_come_last(spark):
    line = "a line of more than ten characters"
    rows = [(1, line), (1, line), (None, f"{line}\nown words of this row"), (2, line)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = drop_repeated_lines(df).select("document.doc_id", "text").collect()
    assert sorted((r[0] is None, r[0] or 0, r[1]) for r in got) == [
        (False, 1, line),
        (False, 1, line),
        (False, 2, ""),
        (True, 0, "own words of this row"),
    ]


def test_a_line_in_every_document_and_ids_of_text(spark):
    """More documents than one task looks at together, all with one line, some with it many times."""
    rows = [(f"{i:05}", "the line that all hold\n" * (1 + i % 3) + f"only in document {i}") for i in range(3000)]
    df = spark.createDataFrame(rows, "doc_id string, text string").repartition(7)
    assert result(drop_repeated_lines(df, range_lines=500)) == expected(rows)


def test_other_columns_pass_and_may_have_any_name(spark):
    df = spark.createDataFrame([(1, "text", 7, "x")], "doc_id long, text string, n_lines int, `id` string")
    row = drop_repeated_lines(df).collect()[0]
    assert row["document"].asDict() == {"doc_id": 1, "n_lines": 7, "id": "x"}
    assert row["n_lines"] == 1


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert drop_repeated_lines(df).collect() == []
