"""Restarts of a log against walking over its rows one by one; the log is made up for the test."""

import random

import pytest

from trainscope.operators import history


@pytest.mark.parametrize("rows_in_a_range", [1, 7, history.RANGE])
def test_parts_of_logs_that_span_ranges(spark, monkeypatch, rows_in_a_range):
    monkeypatch.setattr(history, "RANGE", rows_in_a_range)
    rng, rows, want = random.Random(5), [], []
    for file in range(6):
        parts, epoch, row_idx = [], None, 0
        for _ in range(60):
            row_idx += rng.randint(1, 9)
            following = None if rng.random() < 0.1 else (epoch or 0) + rng.choice([1, 1, 1, 1, 3, 0, -2] if file else [1])
            score = rng.choice([None, float("nan"), rng.random()])
            rows.append((len(rows), file, row_idx, following, None, score))
            if following is None:
                continue
            if epoch is None or following <= epoch:
                parts.append([file, len(parts) + 1, row_idx, following, following, 0, None if epoch is None else epoch - following + 1])
            parts[-1][4:6] = following, parts[-1][5] + 1
            epoch = following
        want += [tuple(p) for p in parts if len(parts) > 1]
    schema = "log_row_id long, file_id long, row_idx long, epoch long, logged_at timestamp_ntz, map50_95 double"
    logs = spark.createDataFrame(rows + rows[:50], schema).repartition(3)
    runs = spark.createDataFrame([(f, f"run{f}") for f in range(6)], "file_id long, experiment string")
    columns = ["file_id", "part", "first_row_idx", "first_epoch", "last_epoch", "n_rows", "epochs_redone"]
    assert sorted(map(tuple, history.run_restarts(runs, logs).select(columns).collect())) == want
    assert len(want) > 20 and {w[0] for w in want} == {1, 2, 3, 4, 5}
