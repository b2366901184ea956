"""Whole jobs: each reads a tracking store folder and returns one result DataFrame.

Every function takes the session and the folder holding ``<table>.parquet`` files, plus
the result's own parameters with their defaults, and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trainscope.functions.measures import ERRORS, LOG_VIEWS, METRICS, VIEWS
from trainscope.operators import (
    benchmarks,
    catalog,
    checkpoint,
    diagnostics,
    frontier,
    history,
    progress,
    ranking,
    settings,
    staging,
    tradeoffs,
)
from trainscope.plans.analysis import Analysis
from trainscope.session import materialize
from trainscope.sources import lines
from trainscope.sources.store import TrackingStore, read_store, read_table


def analyze(spark: SparkSession, store_dir: str) -> Analysis:
    return Analysis(read_store(spark, store_dir))


def stored_summary(spark: SparkSession, store_dir: str) -> DataFrame:
    """The summary, one row per run, stored once for results that use it several times. Left
    lazy, every use would aggregate the whole log table again."""
    return materialize(analyze(spark, store_dir).summary)


def analyze_stored(spark: SparkSession, store_dir: str) -> Analysis:
    """An analysis whose aggregate over the log table, one row per file, is stored once."""
    a = analyze(spark, store_dir)
    a.file_stats = materialize(a.file_stats)
    return a


# Best checkpoint and summary ------------------------------------------------------------


def best_checkpoint(spark: SparkSession, store_dir: str) -> DataFrame:
    """The best row (highest mAP50-95, earliest on ties) of every summarisable run log."""
    return analyze(spark, store_dir).best_checkpoint


def best_epoch_by_metric(spark: SparkSession, store_dir: str) -> DataFrame:
    """The best row of every summarisable run log under each of the four metrics."""
    a = analyze(spark, store_dir)
    return checkpoint.best_epoch_by_metric(a.run_logs, a.log_rows)


def experiment_summary(spark: SparkSession, store_dir: str) -> DataFrame:
    """Each run's metrics at its best checkpoint with series, size rank and benchmark."""
    return analyze(spark, store_dir).summary


def latest_benchmark(spark: SparkSession, store_dir: str) -> DataFrame:
    """The last benchmark line of every model in its collection's file."""
    return benchmarks.latest_benchmark(read_table(spark, store_dir, "benchmark_rows"))


def format_comparison(spark: SparkSession, store_dir: str) -> DataFrame:
    """Latest latency, throughput and size of each run per export format."""
    return benchmarks.format_comparison(read_table(spark, store_dir, "benchmark_rows"))


def benchmark_defaults(spark: SparkSession, store_dir: str) -> DataFrame:
    """Benchmark figures attached to each summarised run, 'N/A' format when unmatched."""
    return analyze(spark, store_dir).summary_runs.select(
        "config_id", "matched", "format", "latency_ms", "fps", "size_mb"
    )


def top_series_summary(spark: SparkSession, store_dir: str, top_n: int | None = 10) -> DataFrame:
    """Summary rows of the top_n series by best-run mAP50-95, with the series' rank."""
    return ranking.top_series_summary(analyze(spark, store_dir).summary, top_n)


def slice_series(
    spark: SparkSession, store_dir: str, series: str | None = None, experiment: str | None = None
) -> DataFrame:
    """Summary rows of one series or one run. Without either, the best series."""
    summary = analyze(spark, store_dir).summary
    if series is not None:
        kept = summary.where(F.col("series") == series)
    elif experiment is not None:
        kept = summary.where(F.col("experiment") == experiment)
    else:
        best = ranking.top_series(summary, 1).select("series")
        kept = summary.join(F.broadcast(best), "series", "left_semi")
    return kept.select("config_id", "experiment", "series", "model_size", "map50_95", "latency_ms")


# History and curves ------------------------------------------------------------------


def training_history(spark: SparkSession, store_dir: str) -> DataFrame:
    """Per-epoch metrics, losses and floored errors of every run with a full log."""
    return analyze(spark, store_dir).history


def training_curves(spark: SparkSession, store_dir: str, top_n: int | None = None) -> DataFrame:
    """Long-form metric, loss and error curves of the top_n runs."""
    a = analyze(spark, store_dir)
    return history.training_curves(a.history, a.run_peaks, top_n)


def error_curves(spark: SparkSession, store_dir: str) -> DataFrame:
    """The four floored error rates of every history row."""
    return analyze(spark, store_dir).history.select("config_id", "row_idx", "epoch", *ERRORS)


def log_scale_curves(spark: SparkSession, store_dir: str) -> DataFrame:
    """Loss and error curve values with their base-10 logarithm. Only the log views
    are generated, so no linear-view rows are made and dropped."""
    log_views = [(view, columns) for view, columns in VIEWS if view in LOG_VIEWS]
    curves = history.curves(analyze(spark, store_dir).history, log_views)
    return curves.select(
        "config_id", "row_idx", "metric", "value", "log10_value"
    )


def peak_by_experiment(spark: SparkSession, store_dir: str) -> DataFrame:
    """Highest mAP50-95 reached by each history run."""
    return analyze(spark, store_dir).run_peaks


def top_experiments(spark: SparkSession, store_dir: str, top_n: int | None = 10) -> DataFrame:
    """The top_n history runs by peak mAP50-95."""
    return history.top_experiments(analyze(spark, store_dir).run_peaks, top_n)


def top_experiment_epochs(spark: SparkSession, store_dir: str, top_n: int | None = 10) -> DataFrame:
    """Every history row of the top_n runs."""
    a = analyze(spark, store_dir)
    kept = history.keep_top_runs(a.history, a.run_peaks, top_n)
    return kept.select("config_id", "row_idx", "experiment", "label", "epoch", *METRICS)


def epoch_order(spark: SparkSession, store_dir: str) -> DataFrame:
    """Each run's history points numbered in epoch order."""
    return history.epoch_order(analyze(spark, store_dir).history)


def label_by_experiment(spark: SparkSession, store_dir: str) -> DataFrame:
    """The display label of each history run."""
    return history.label_by_experiment(analyze(spark, store_dir).history_runs)


def label_collisions(spark: SparkSession, store_dir: str) -> DataFrame:
    """Labels shared by several runs, which a chart legend would merge."""
    labels = history.label_by_experiment(analyze(spark, store_dir).history_runs)
    return catalog.label_collisions(labels)


def sorted_labels(spark: SparkSession, store_dir: str, top_n: int | None = None) -> DataFrame:
    """The legend: distinct labels of the curves' runs in code-point order."""
    return history.sorted_labels(analyze(spark, store_dir).history_runs, top_n)


# Rankings ---------------------------------------------------------------------------


def peak_by_series(spark: SparkSession, store_dir: str) -> DataFrame:
    """Each series scored by its best run's mAP50-95."""
    return ranking.series_peaks(analyze(spark, store_dir).summary)


def series_rank(spark: SparkSession, store_dir: str) -> DataFrame:
    """Every series' position, best first."""
    return ranking.series_rank(analyze(spark, store_dir).summary)


def top_series(spark: SparkSession, store_dir: str, top_n: int | None = 10) -> DataFrame:
    """The top_n series by best-run mAP50-95."""
    return ranking.top_series(analyze(spark, store_dir).summary, top_n)


def leaderboard(spark: SparkSession, store_dir: str) -> DataFrame:
    """All summarised runs numbered by mAP50-95, best first."""
    return ranking.leaderboard(analyze(spark, store_dir).summary)


def collection_leaderboard(spark: SparkSession, store_dir: str) -> DataFrame:
    """The best run of each collection and its speed."""
    return ranking.collection_leaderboard(analyze(spark, store_dir).summary)


def size_progression(spark: SparkSession, store_dir: str) -> DataFrame:
    """Runs of each series in model-size order."""
    return ranking.size_progression(analyze(spark, store_dir).summary).select(
        "series", "config_id", "experiment", "model_size", "size_order", "size_position"
    )


def series_size_scaling(spark: SparkSession, store_dir: str) -> DataFrame:
    """Change in accuracy and latency from each model size to the next in a series."""
    return ranking.series_size_scaling(analyze(spark, store_dir).summary)


def series_members(spark: SparkSession, store_dir: str) -> DataFrame:
    """The runs behind each series in model-size order."""
    return ranking.series_members(analyze(spark, store_dir).summary)


def distinct_series(spark: SparkSession, store_dir: str) -> DataFrame:
    """Distinct series and distinct runs of the summary."""
    return catalog.distinct_series(analyze(spark, store_dir).summary)


# Trade-offs and frontiers ---------------------------------------------------------------


def cost_tradeoff(
    spark: SparkSession, store_dir: str, top_n: int | None = None, metrics: tuple[str, ...] = METRICS
) -> DataFrame:
    """Accuracy of each run of the top series against latency and against FPS."""
    return tradeoffs.cost_tradeoff(analyze(spark, store_dir).summary, top_n, metrics)


def precision_recall(spark: SparkSession, store_dir: str, top_n: int | None = None) -> DataFrame:
    """Precision and recall at each best checkpoint of the top series."""
    return tradeoffs.precision_recall(stored_summary(spark, store_dir), top_n)


def pareto_frontier_latency(spark: SparkSession, store_dir: str, metric: str = "map50_95") -> DataFrame:
    """Runs no other run beats on both accuracy and latency."""
    return frontier.pareto_frontier(stored_summary(spark, store_dir), "latency_ms", metric)


def pareto_frontier_fps(spark: SparkSession, store_dir: str, metric: str = "map50_95") -> DataFrame:
    """Runs no other run beats on both accuracy and throughput."""
    return frontier.pareto_frontier(stored_summary(spark, store_dir), "fps", metric)


def frontier_any_cost(spark: SparkSession, store_dir: str) -> DataFrame:
    """Runs on the mAP50-95 frontier for latency, for FPS, or both."""
    return frontier.frontier_any_cost(stored_summary(spark, store_dir))


def series_frontier_share(spark: SparkSession, store_dir: str) -> DataFrame:
    """Per series, how many runs reach the accuracy-latency frontier."""
    summary = stored_summary(spark, store_dir)
    return frontier.series_frontier_share(summary, ranking.series_rank(summary))


def pareto_layers(
    spark: SparkSession, store_dir: str, cost: str = "latency_ms", metric: str = "map50_95"
) -> DataFrame:
    """Frontier depth of every benchmarked run."""
    return frontier.pareto_layers(stored_summary(spark, store_dir), cost, metric)


# Store contents ------------------------------------------------------------------------


def collection_counts(spark: SparkSession, store_dir: str) -> DataFrame:
    """Size of each collection: config files, valid configs, logs, runs, series, labels."""
    a = analyze_stored(spark, store_dir)
    return catalog.collection_counts(
        a.store.collections, a.store.run_configs, a.valid_configs, a.run_logs, a.summary, a.history_runs
    )


def approx_collection_counts(spark: SparkSession, store_dir: str) -> DataFrame:
    """Sketch-based distinct counts of runs, series and labels per collection."""
    a = analyze_stored(spark, store_dir)
    return catalog.approx_collection_counts(a.store.collections, a.summary, a.history_runs)


def run_catalog(spark: SparkSession, store_dir: str) -> DataFrame:
    """Every run name across collections with what it has: config, log, benchmark."""
    a = analyze(spark, store_dir)
    return catalog.run_catalog(a.valid_configs, a.run_logs, a.benchmark_lines)


def join_config_logs(spark: SparkSession, store_dir: str) -> DataFrame:
    """Pairs of valid config and run log, with the log's row count."""
    a = analyze(spark, store_dir)
    return catalog.join_config_logs(a.pairs, a.row_counts)


def repeated_log_rows(spark: SparkSession, store_dir: str) -> DataFrame:
    """Per log file, how many rows were loaded more than once."""
    return catalog.repeated_log_rows(read_table(spark, store_dir, "epoch_logs"))


def repeated_epochs(spark: SparkSession, store_dir: str) -> DataFrame:
    """Epoch numbers logged more than once in a file."""
    return catalog.repeated_epochs(analyze(spark, store_dir).distinct_log_rows)


def epochs_to_best(spark: SparkSession, store_dir: str) -> DataFrame:
    """How long each summarised run trained past its best checkpoint."""
    a = analyze(spark, store_dir)
    # One pass over the log rows finds each log's best row, last epoch and length.
    more = [F.max("epoch").alias("last_epoch"), F.count_distinct("log_row_id").alias("n_rows")]
    a.file_stats = materialize(checkpoint.file_stats(a.log_rows, more=more))
    return catalog.epochs_to_best(a.summary_runs, a.file_stats)


# Diagnostics -----------------------------------------------------------------------------


def ingest_diagnostics(spark: SparkSession, store_dir: str) -> DataFrame:
    """Skipped, duplicated or incomplete inputs and why, one row per finding."""
    a = analyze_stored(spark, store_dir)
    no_best = checkpoint.without_score(a.run_logs, a.best_rows).select("file_id")
    return diagnostics.ingest_diagnostics(
        a.store.collections, a.rejected_configs, a.valid_configs, a.pairs, no_best, a.summary_runs
    )


def missing_logs(spark: SparkSession, store_dir: str) -> DataFrame:
    """Configured runs without a log file."""
    a = analyze(spark, store_dir)
    return diagnostics.missing_logs(a.valid_configs, a.run_logs)


def missing_latency(spark: SparkSession, store_dir: str) -> DataFrame:
    """Summarised runs that no benchmark line measures."""
    runs = analyze(spark, store_dir).summary_runs
    return runs.where(~F.col("matched")).select("config_id", "collection_id", "experiment")


def orphan_logs(spark: SparkSession, store_dir: str) -> DataFrame:
    """Run logs without a valid config."""
    a = analyze(spark, store_dir)
    return diagnostics.orphan_logs(a.run_logs, a.valid_configs)


def duplicate_names(spark: SparkSession, store_dir: str) -> DataFrame:
    """Run names claimed by more than one valid config."""
    return diagnostics.duplicate_names(analyze(spark, store_dir).valid_configs)


def unknown_sizes(spark: SparkSession, store_dir: str) -> DataFrame:
    """Valid configs with an absent or unranked model size."""
    return diagnostics.unknown_sizes(analyze(spark, store_dir).valid_configs)


def no_descriptor_runs(spark: SparkSession, store_dir: str) -> DataFrame:
    """Summarised runs whose name gives no series descriptor."""
    runs = analyze(spark, store_dir).summary_runs
    return runs.where(F.col("descriptor").isNull()).select("config_id", "experiment", "series")


def missing_columns(spark: SparkSession, store_dir: str) -> DataFrame:
    """Run logs whose header lacks a needed column."""
    return diagnostics.missing_columns(analyze(spark, store_dir).run_logs)


def bad_logs(spark: SparkSession, store_dir: str) -> DataFrame:
    """Log files that could not be read."""
    return diagnostics.bad_logs(read_table(spark, store_dir, "log_files"))


def no_best_epoch(spark: SparkSession, store_dir: str) -> DataFrame:
    """Summarisable run logs without a usable mAP50-95 value."""
    a = analyze_stored(spark, store_dir)
    return checkpoint.no_best_epoch(a.run_logs, a.best_rows, a.store.epoch_logs)


def bad_configs(spark: SparkSession, store_dir: str) -> DataFrame:
    """Config files rejected at ingest, with the reason."""
    rejected = staging.rejected_configs(read_table(spark, store_dir, "run_configs"))
    return rejected.select("config_id", "config_path", "reason", "parse_error")


def benchmark_ghosts(spark: SparkSession, store_dir: str) -> DataFrame:
    """Benchmark models that match no valid config."""
    a = analyze(spark, store_dir)
    return benchmarks.benchmark_ghosts(a.store.benchmark_rows, a.valid_configs)


def near_miss_benchmark_names(spark: SparkSession, store_dir: str) -> DataFrame:
    """Benchmark models that miss a run only by case or surrounding white space."""
    a = analyze(spark, store_dir)
    return benchmarks.near_miss_names(a.store.benchmark_rows, a.valid_configs)


# Naming -------------------------------------------------------------------------------


def series_names(spark: SparkSession, store_dir: str) -> DataFrame:
    """The series key of every valid config and its parts."""
    keys = analyze(spark, store_dir).config_keys
    return keys.select("config_id", "experiment", "version", "variant", "descriptor", "series")


def experiment_labels(spark: SparkSession, store_dir: str) -> DataFrame:
    """Short display label of every valid config's run name."""
    return analyze(spark, store_dir).config_keys.select("config_id", "experiment", "label")


def size_order(spark: SparkSession, store_dir: str) -> DataFrame:
    """Rank of each valid config's model size."""
    return analyze(spark, store_dir).config_keys.select("config_id", "model_size", "size_order")


def config_defaults(spark: SparkSession, store_dir: str) -> DataFrame:
    """Defaults applied to absent config keys, and which keys were absent."""
    return diagnostics.config_defaults(analyze(spark, store_dir).valid_configs)


def experiment_from_path(spark: SparkSession, store_dir: str) -> DataFrame:
    """The run name of each log file from its path, and whether it is a run log."""
    return diagnostics.experiment_from_path(analyze(spark, store_dir).log_file_runs)


def canonical_headers(spark: SparkSession, store_dir: str) -> DataFrame:
    """Each log file's header names, trimmed and mapped to canonical names."""
    return diagnostics.canonical_headers(read_table(spark, store_dir, "log_files"))


# Progress and settings -----------------------------------------------------------------


def run_status(spark: SparkSession, store_dir: str) -> DataFrame:
    """Which configured runs finished, stopped early, broke off or never started."""
    a = analyze(spark, store_dir)
    best = a.best_checkpoint.select("file_id", "epoch")
    return progress.run_status(a.valid_configs, a.run_logs, a.store.epoch_logs, best)


def progress_since(spark: SparkSession, store_dir: str, since: str = "2026-01-01 00:00:00") -> DataFrame:
    """What log rows that arrived from ``since`` on changed in the leaderboard."""
    store = read_store(spark, store_dir)
    early = store.epoch_logs.where(F.col("ingested_at") < F.lit(since).cast("timestamp_ntz"))
    before = Analysis(TrackingStore(**store.tables() | {"epoch_logs": early}))
    return progress.progress(ranking.leaderboard(Analysis(store).summary), ranking.leaderboard(before.summary))


def chart_curves(
    spark: SparkSession,
    store_dir: str,
    measures: tuple[str, ...] = ("map50_95", "train_cls_loss", "lr_pg0"),
    n_bins: int = 200,
) -> DataFrame:
    """Curves of any log measures, condensed so that runs of any length can be drawn."""
    a = analyze(spark, store_dir)
    runs = a.run_logs.where(F.col("read_error").isNull())
    return history.condensed_curves(runs, a.store.epoch_logs, list(measures), n_bins)


def early_stop_replay(
    spark: SparkSession, store_dir: str, patience: tuple[int, ...] = (16, 50, 100)
) -> DataFrame:
    """What each run would have saved and lost with early stopping."""
    a = analyze(spark, store_dir)
    return history.early_stops(a.best_checkpoint.select("file_id", "experiment"), a.store.epoch_logs, patience)


def run_restarts(spark: SparkSession, store_dir: str) -> DataFrame:
    """Where logs start over after a broken run, and how many epochs were trained again."""
    a = analyze(spark, store_dir)
    return history.run_restarts(a.run_logs.where(F.col("read_error").isNull()), a.store.epoch_logs)


def deployment_choice(
    spark: SparkSession, store_dir: str, budgets_ms: tuple[float, ...] = (5, 10, 20, 40)
) -> DataFrame:
    """Which run to deploy, and in which export format, on each device within a latency budget."""
    a = analyze(spark, store_dir)
    return benchmarks.deployment_choice(a.summary, a.store.benchmark_rows, budgets_ms)


def name_conflicts(spark: SparkSession, store_dir: str) -> DataFrame:
    """Configs whose run name says something else than their fields."""
    return settings.name_conflicts(staging.valid_configs(read_table(spark, store_dir, "run_configs")))


def setting_scores(spark: SparkSession, store_dir: str) -> DataFrame:
    """How runs score under every value of every training setting."""
    a = analyze(spark, store_dir)
    return settings.setting_scores(a.summary, a.valid_configs)


def setting_effects(spark: SparkSession, store_dir: str) -> DataFrame:
    """What changing a single setting does, judged between runs alike in all others."""
    a = analyze(spark, store_dir)
    return settings.setting_effects(a.summary, a.valid_configs, a.config_keys)


# Raw text lines --------------------------------------------------------------------------


def _raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/raw_lines.parquet")


def bad_value_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Log cells whose text is no number, which results read as absent."""
    return lines.bad_value_cells(_raw_lines(spark, folder))


def unusable_benchmark_files(spark: SparkSession, folder: str) -> DataFrame:
    """Collections whose runs get no latency because their benchmark file can't be used."""
    return lines.unusable_benchmark_files(_raw_lines(spark, folder))
