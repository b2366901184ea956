"""Sharding: exact balance, gapless slots, and limited movement when shards are added."""

import zlib
from collections import defaultdict

import pytest
from made_up import corpus

from trainscope.llm.sharding import assign_shards, plan


def by_shard(rows):
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    return slots


def test_shards_are_balanced_and_slots_have_no_gaps(spark):
    rows = corpus(7, n=500) + [(None, "no id"), (3, "again"), (3, "again")]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(6)
    got = assign_shards(df, 24).collect()
    slots = by_shard(got)
    assert len(slots) == 24
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    want = sorted((d is None, d or 0, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for d, t in rows)
    assert sorted((r["doc_id"] is None, r["doc_id"] or 0, r["size"], r["text_crc32"]) for r in got) == want


def shard_of(counts, shards, slack):
    return {
        (b, row): shard for b, first, end, shard, _ in plan(counts, shards, slack) for row in range(first, end)
    }


@pytest.mark.parametrize(("slack", "most_moved"), [(0.25, 0.15), (1.0, 0.08)])
def test_slack_limits_how_many_rows_a_new_shard_moves(slack, most_moved):
    counts = {b: 1 + b % 3 for b in range(0, 1 << 14, 3)}
    before, after = shard_of(counts, 24, slack), shard_of(counts, 25, slack)
    moved = sum(before[row] != after[row] for row in before) / len(before)
    assert before.keys() == after.keys()
    assert 1 / 50 < moved < most_moved


def test_one_bin_with_most_rows_overflows_clockwise():
    placed = plan({5: 1000, 9: 10}, 4)
    sizes = defaultdict(int)
    for _, first, end, shard, _ in placed:
        sizes[shard] += end - first
    assert sorted(sizes.values()) == [252, 252, 253, 253]


def test_empty_table(spark):
    assert assign_shards(spark.createDataFrame([], "doc_id long, text string"), 3).collect() == []
