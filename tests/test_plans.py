"""Physical plans keep the properties the jobs rely on at scale: no pairs of rows,
and scans of the log rows read only the columns a result uses."""

import re

import pytest

from trainscope import session
from trainscope.plans import jobs

BATCH_JOBS = [
    name
    for name in dir(jobs)
    if not name.startswith("_") and callable(getattr(jobs, name)) and getattr(jobs, name).__module__ == jobs.__name__
]
# pareto_layers writes blocks as it goes; its pair-free sweep is tested in test_frontier.
BATCH_JOBS = [n for n in BATCH_JOBS if n not in ("analyze", "analyze_stored", "stored_summary", "pareto_layers")]

PAIRS = ("CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _log_columns(plan: str) -> set[str]:
    cols = set()
    for match in re.finditer(r"FileScan parquet [^\[]*\[([^\]]*)\][^\n]*epoch_logs", plan):
        cols |= {re.sub(r"#\d+L?$", "", c.strip()) for c in match.group(1).split(",")}
    return cols


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_job_forms_pairs_of_rows(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert not [p for p in PAIRS if p in plan]


def _epoch_points(spark, store):
    # What the epoch order numbers: three columns of the history.
    return jobs.analyze(spark, store).history.select("config_id", "row_idx", "epoch")


@pytest.mark.parametrize(
    "query, allowed",
    [
        (_epoch_points, {"log_row_id", "file_id", "row_idx", "epoch"}),
        (jobs.top_experiments, {"file_id", "map50_95"}),
        (jobs.repeated_log_rows, {"file_id", "log_row_id"}),
        (jobs.error_curves, {"log_row_id", "file_id", "row_idx", "epoch", "map50", "map50_95", "precision", "recall"}),
    ],
)
def test_log_scan_reads_only_used_columns(spark, data_dir, query, allowed):
    cols = _log_columns(_plan(query(spark, f"{data_dir}/sf0.001")))
    assert cols and cols <= allowed


def test_top_run_filter_reaches_rows_before_the_copy_shuffle(spark, data_dir):
    curves = jobs.training_curves(spark, f"{data_dir}/sf0.001", top_n=3)
    lines = curves._jdf.queryExecution().optimizedPlan().toString().splitlines()
    semi = next(i for i, line in enumerate(lines) if "LeftSemi" in line)
    dedup = next(i for i, line in enumerate(lines) if "Aggregate" in line)
    assert semi > dedup


@pytest.mark.parametrize(
    "name", ["frontier_any_cost", "series_frontier_share", "pareto_frontier_latency", "pareto_layers", "precision_recall"]
)
def test_results_that_use_the_summary_twice_do_not_read_the_logs_again(spark, data_dir, name):
    result = getattr(jobs, name)(spark, f"{data_dir}/sf0.001")
    assert "epoch_logs" not in _plan(result)


@pytest.mark.parametrize("name, key", [("chart_curves", "file_id"), ("error_curves", "log_row_id"), ("log_scale_curves", "log_row_id"), ("training_history", "log_row_id"), ("training_curves", "log_row_id")])
def test_tasks_group_a_bounded_number_of_rows(spark, data_dir, monkeypatch, name, key):
    monkeypatch.setattr(session, "ROWS_IN_A_TASK", 100)
    store = f"{data_dir}/sf0.001"
    parts = -(-jobs.analyze(spark, store).store.epoch_logs.count() // 100)
    plan = _plan(getattr(jobs, name)(spark, store))
    assert parts > 1 and re.search(rf"hashpartitioning\({key}#[^)]*, {parts}\)", plan)


@pytest.mark.parametrize("name", ["training_curves", "training_history", "log_scale_curves", "error_curves"])
def test_a_long_run_is_joined_in_parts(spark, data_dir, monkeypatch, name):
    monkeypatch.setattr(session, "ROWS_IN_A_TASK", 100)
    plan = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert re.search(r"hashpartitioning\(file_id#\w+, range#\w+, ", plan)
