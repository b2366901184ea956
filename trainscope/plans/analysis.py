"""The derived relations of one tracking store, built once and shared by all results.

Each property is a lazy DataFrame; nothing runs until a result is written or collected.
Results that share inputs (the report writer) read them from here so the plan for, say,
the summary is built once.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trainscope.operators import benchmarks, checkpoint, history, staging, summary
from trainscope.sources.store import TrackingStore


class Analysis:
    """Derived relations over a :class:`TrackingStore`."""

    def __init__(self, store: TrackingStore):
        self.store = store

    # Configs -------------------------------------------------------------------------

    @cached_property
    def valid_configs(self) -> DataFrame:
        """Raw valid configs (parsed, named), with ``experiment``."""
        return staging.valid_configs(self.store.run_configs)

    @cached_property
    def config_keys(self) -> DataFrame:
        """Valid configs with series, label and size rank."""
        return staging.config_keys(self.store.run_configs)

    @cached_property
    def rejected_configs(self) -> DataFrame:
        return staging.rejected_configs(self.store.run_configs)

    # Logs ----------------------------------------------------------------------------

    @cached_property
    def log_file_runs(self) -> DataFrame:
        """Every log file with its run name and header checks."""
        return staging.log_file_runs(self.store.log_files, self.store.collections)

    @cached_property
    def run_logs(self) -> DataFrame:
        return self.log_file_runs.where(F.col("is_run_log"))

    @cached_property
    def log_rows(self) -> DataFrame:
        """Log rows, NaN as NULL, copies kept (for maxima)."""
        return staging.log_rows(self.store.epoch_logs)

    @cached_property
    def distinct_log_rows(self) -> DataFrame:
        return staging.distinct_log_rows(self.store.epoch_logs)

    @cached_property
    def row_counts(self) -> DataFrame:
        """file_id, n_rows: distinct log rows per file."""
        return checkpoint.distinct_row_counts(self.store.epoch_logs)

    @cached_property
    def file_stats(self) -> DataFrame:
        """Per log file: its best row and its peak score, from one aggregate."""
        return checkpoint.file_stats(self.log_rows)

    @cached_property
    def best_rows(self) -> DataFrame:
        """The best row of every log file that has a score."""
        return checkpoint.best_from_stats(self.file_stats)

    @cached_property
    def pairs(self) -> DataFrame:
        """Valid configs (with their keys) matched to run logs."""
        return staging.config_log_pairs(self.config_keys, self.run_logs)

    # Benchmarks ----------------------------------------------------------------------

    @cached_property
    def benchmark_lines(self) -> DataFrame:
        return benchmarks.benchmark_lines(self.store.benchmark_rows)

    @cached_property
    def latest_benchmark(self) -> DataFrame:
        return benchmarks.latest_benchmark(self.store.benchmark_rows)

    # Results -------------------------------------------------------------------------

    @cached_property
    def best_checkpoint(self) -> DataFrame:
        return checkpoint.best_checkpoint(self.run_logs, self.best_rows)

    @cached_property
    def summary_runs(self) -> DataFrame:
        """Summary rows with the extra keys other results need: file_id, label,
        descriptor, early_stop_epochs and whether a benchmark line matched."""
        with_best = self.pairs.where(F.col("summary_ok")).join(self.best_rows, "file_id")
        return summary.attach_benchmark(with_best, self.latest_benchmark).withColumn(
            "latency_std", F.lit(0.0)
        )

    @cached_property
    def summary(self) -> DataFrame:
        """The experiment summary, one row per valid config with a summarisable log."""
        return self.summary_runs.select(*summary.SUMMARY_COLUMNS)

    @cached_property
    def history(self) -> DataFrame:
        """The training history, one row per distinct log row of history runs."""
        return history.training_history(self.pairs, self.log_rows)

    @cached_property
    def history_runs(self) -> DataFrame:
        """One row per history run with its label and peak, from per-file maxima of the
        log rows (no de-duplication of rows needed)."""
        return history.history_runs(self.pairs, self.file_stats.select("file_id", "peak"))

    @cached_property
    def run_peaks(self) -> DataFrame:
        """config_id, experiment, peak of every history run."""
        return self.history_runs.select("config_id", "experiment", "peak")
