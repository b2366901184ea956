"""Early stopping, against a walk over each run's scores."""

import random

import pytest

from trainscope.operators import history


def walk(scores, patience):
    best, last = None, None
    for number, score in enumerate(scores, 1):
        if score is not None and (best is None or score > best):
            best, last = score, number
        if last is not None and number == last + patience:
            return True, number, best
    return False, len(scores), best


@pytest.mark.parametrize("size", [7, 4096])
def test_matches_a_walk(spark, monkeypatch, size):
    monkeypatch.setattr(history, "RANGE", size)
    rng = random.Random(2)
    runs = {f: [rng.choice([None, float("nan"), *(x / 20 for x in range(20))]) for _ in range(rng.randint(1, 60))] for f in range(40)}
    runs = {f: [*scores, 0.5] for f, scores in runs.items()}
    rows = [(f * 1000 + i, f, 3 * i, score) for f, scores in runs.items() for i, score in enumerate(scores)]
    rows += rows[::9]
    rng.shuffle(rows)
    logs = spark.createDataFrame(rows, "log_row_id long, file_id long, row_idx long, map50_95 double")
    names = spark.createDataFrame([(f, f"run {f}") for f in runs], "file_id long, experiment string")
    got = {(r["file_id"], r["patience"]): r for r in history.early_stops(names, logs, [1, 5, 16]).collect()}
    assert len(got) == 3 * len(runs)
    for (f, patience), r in got.items():
        scores = [None if s != s else s for s in runs[f]]
        stopped, row, kept = walk(scores, patience)
        assert (r["stopped"], r["stop_row"], r["kept_map50_95"]) == (stopped, row, kept)
        assert r["rows_saved"] == len(scores) - row
        assert r["lost_map50_95"] == max(s for s in scores if s is not None) - kept
