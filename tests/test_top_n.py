"""Top-N results against a brute force over the summary and history runs in pandas."""

import pytest

from trainscope.operators import history
from trainscope.plans.analysis import Analysis
from trainscope.sources.store import read_store


def _top_series(summary, n):
    peaks = summary.groupby("series", dropna=False)["map50_95"].max().reset_index()
    peaks = peaks.sort_values(["map50_95", "series"], ascending=[False, True], na_position="last")
    return list(peaks["series"].head(n))


@pytest.mark.parametrize("store", ["sf0.001", "odd"])
def test_sorted_labels_top_n(spark, data_dir, store):
    runs = Analysis(read_store(spark, f"{data_dir}/{store}")).history_runs
    frame = runs.toPandas()
    top = frame.sort_values(["peak", "experiment", "config_id"], ascending=[False, True, True], na_position="last").head(4)
    labels = top.groupby("label")["experiment"].nunique()
    want = [(label, i + 1, int(labels[label])) for i, label in enumerate(sorted(labels.index))]
    got = [
        (r["label"], r["position"], r["n_experiments"])
        for r in history.sorted_labels(runs, 4).orderBy("position").collect()
    ]
    assert got == want
