"""The report writer: five tables, replaced on a rerun, full schemas on empty input."""

import os

from pyspark.sql import functions as F


def _counts(df):
    return {r["table_name"]: r["row_count"] for r in df.collect()}


def test_sorted_labels_follow_the_top_runs(spark, data_dir):
    from trainscope.plans import jobs

    path = f"{data_dir}/odd"
    top = {r["config_id"] for r in jobs.top_experiments(spark, path, 3).collect()}
    history = jobs.training_history(spark, path).where(F.col("config_id").isin(*top))
    want = sorted({r["label"] for r in history.collect()})
    got = [r["label"] for r in jobs.sorted_labels(spark, path, 3).orderBy("position").collect()]
    assert got == want
