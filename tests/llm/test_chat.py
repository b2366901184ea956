"""Chat formatting: exact round trips, also of texts that look like marks. All turns are made up."""

from collections import defaultdict
from itertools import product

from pyspark.sql import functions as F

from trainscope.llm import chat

TEXTS = ["hi", "", None, "<|end|>", "<\\|end|>", "\\", "<", "|>", "a\\<|next|>b", "<|turn|>user<|text|>x<|end|>", "é\n"]


def formatted(spark, rows):
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, segments string")
    return (
        chat.format_conversations(df)
        .select("conv_id", "formatted", chat.read_turns(F.col("formatted")).alias("turns"), chat.trained_text(F.col("segments")).alias("trained"))
        .collect()
    )


def test_turns_and_mask_read_back(spark):
    roles = ["user", "assistant", "assistant", None, "<|text|>"]
    rows = [(c, t, roles[(c + t) % 5], TEXTS[(3 * c + t) % len(TEXTS)], "x") for c in range(12) for t in range(c + 1)]
    rows += [(None, 1, "user", "no id", "x"), (3, 1, "user", "same turn", "x"), (3, 1, "user", "same turn", "x")]
    want = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        want[conv].append((turn, role or "", text or ""))
    got = formatted(spark, list(reversed(rows)))
    assert len(got) == len(want)
    for r in got:
        turns = [(role, text) for _, role, text in sorted(want[r["conv_id"]])]
        assert [tuple(t) for t in r["turns"]] == turns
        assert r["trained"] == "".join(text for role, text in turns if role == "assistant")


def test_adjacent_turns_of_a_role_share_a_block(spark):
    rows = [(1, 2, "user", "b", ""), (1, 1, "user", "a", ""), (1, 3, "assistant", "c", "")]
    text = formatted(spark, rows)[0]["formatted"]
    assert text == "<|turn|>user<|text|>a<|next|>b<|end|><|turn|>assistant<|text|>c<|end|>"


def test_escaping_is_reversible_and_leaves_no_mark(spark):
    texts = ["".join(t) for n in range(5) for t in product("\\<|>", repeat=n)]
    df = spark.createDataFrame([(t,) for t in texts], "text string").select("text", chat.escape(F.col("text")).alias("escaped"))
    for text, escaped, back in df.select("text", "escaped", chat.unescape(F.col("escaped"))).collect():
        assert "<|" not in escaped and back == text


def test_empty_table(spark):
    assert formatted(spark, []) == []
