"""What the store holds: counts per collection, the run catalog, repeated log rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sketch size of the approximate counts: 2^14 registers give a relative standard error
# near 0.8%, and small counts are kept exactly as a list of hashes.
HLL_LG_CONFIG_K = 14


def _count_by(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy("collection_id").agg(F.count(F.lit(1)).alias(name))


def _distinct_by(df: DataFrame, column: str, name: str) -> DataFrame:
    return (
        df.select("collection_id", column)
        .distinct()
        .groupBy("collection_id")
        .agg(F.count(column).alias(name))
    )


def _per_collection(collections: DataFrame, parts: list[DataFrame], names: list[str]) -> DataFrame:
    out = collections.select("collection_id")
    for part in parts:
        out = out.join(part, "collection_id", "left")
    return out.select(
        "collection_id", *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in names]
    )


def collection_counts(
    collections: DataFrame,
    run_configs: DataFrame,
    configs: DataFrame,
    runs: DataFrame,
    summary: DataFrame,
    history: DataFrame,
) -> DataFrame:
    """Per collection: config files, valid configs, run logs, summarised runs, distinct
    series and distinct history labels; zeros where a collection has none. ``history``
    may be the history rows or one row per history run: only its labels are counted."""
    names = [
        "n_config_files",
        "n_valid_configs",
        "n_log_files",
        "n_summary_runs",
        "n_series",
        "n_labels",
    ]
    parts = [
        _count_by(run_configs, "n_config_files"),
        _count_by(configs, "n_valid_configs"),
        _count_by(runs, "n_log_files"),
        _count_by(summary, "n_summary_runs"),
        _distinct_by(summary, "series", "n_series"),
        _distinct_by(history, "label", "n_labels"),
    ]
    return _per_collection(collections, parts, names)


def _approx(df: DataFrame, column: str, name: str) -> DataFrame:
    sketch = F.hll_sketch_agg(F.col(column), HLL_LG_CONFIG_K)
    return (
        df.where(F.col(column).isNotNull())
        .groupBy("collection_id")
        .agg(F.round(F.hll_sketch_estimate(sketch)).cast("long").alias(name))
    )


def approx_collection_counts(
    collections: DataFrame, summary: DataFrame, history: DataFrame
) -> DataFrame:
    """Approximate per-collection counts of summarised runs, series and history labels
    from mergeable HLL sketches: one pass, no distinct shuffle of the rows."""
    names = ["approx_runs", "approx_series", "approx_labels"]
    parts = [
        _approx(summary, "config_id", "approx_runs"),
        _approx(summary, "series", "approx_series"),
        _approx(history, "label", "approx_labels"),
    ]
    return _per_collection(collections, parts, names)


def run_catalog(configs: DataFrame, runs: DataFrame, lines: DataFrame) -> DataFrame:
    """Every (collection, name) that a valid config, a run log or a benchmark line uses,
    with how many configs and benchmark lines it has and whether a log exists."""
    cfg = configs.groupBy("collection_id", "experiment").agg(
        F.count(F.lit(1)).alias("n_configs"), F.lit(0).alias("n_logs"), F.lit(0).alias("n_bench")
    )
    logs = runs.groupBy("collection_id", "experiment").agg(
        F.lit(0).alias("n_configs"), F.count(F.lit(1)).alias("n_logs"), F.lit(0).alias("n_bench")
    )
    bench = (
        lines.withColumnRenamed("model", "experiment")
        .groupBy("collection_id", "experiment")
        .agg(F.lit(0).alias("n_configs"), F.lit(0).alias("n_logs"), F.count(F.lit(1)).alias("n_bench"))
    )
    return (
        cfg.unionByName(logs)
        .unionByName(bench)
        .groupBy("collection_id", "experiment")
        .agg(
            F.sum("n_configs").cast("long").alias("n_configs"),
            (F.sum("n_logs") > 0).alias("has_log"),
            F.sum("n_bench").cast("long").alias("n_benchmark_rows"),
        )
    )


def join_config_logs(pairs: DataFrame, counts: DataFrame) -> DataFrame:
    """Each (valid config, run log) match with the log's distinct row count."""
    return pairs.join(counts, "file_id", "left").select(
        "config_id",
        "file_id",
        "experiment",
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_log_rows"),
        F.col("read_error").isNull().alias("readable"),
    )


def repeated_log_rows(epoch_logs: DataFrame) -> DataFrame:
    """Per file: table rows, distinct log rows and how many were loaded more than once."""
    return (
        epoch_logs.groupBy("file_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("log_row_id").alias("n_distinct"),
        )
        .withColumn("n_repeated", F.col("n_rows") - F.col("n_distinct"))
    )


def repeated_epochs(rows: DataFrame) -> DataFrame:
    """Epoch numbers held by two or more distinct rows of a file (a resumed run).
    ``rows`` must be distinct log rows."""
    return (
        rows.where(F.col("epoch").isNotNull())
        .groupBy("file_id", "epoch")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.min("row_idx").alias("first_row_idx"),
            F.max("row_idx").alias("last_row_idx"),
        )
        .where(F.col("n_rows") >= 2)
    )


def epochs_to_best(summary_runs: DataFrame, stats: DataFrame) -> DataFrame:
    """How far each summarised run trained past its best checkpoint. ``summary_runs``
    carries file_id and early_stop_epochs next to the summary columns; ``stats`` has the last epoch and
    the number of distinct rows of every log file."""
    return summary_runs.join(stats.select("file_id", "last_epoch", "n_rows"), "file_id").select(
        "config_id",
        "experiment",
        F.col("epoch").alias("best_epoch"),
        "last_epoch",
        F.col("n_rows").alias("n_log_rows"),
        (F.col("last_epoch") - F.col("epoch")).alias("epochs_after_best"),
        "early_stop_epochs",
    )


def distinct_series(summary: DataFrame) -> DataFrame:
    """Distinct series (kind 'series') and distinct (collection, run name) (kind
    'experiment') of the summary."""
    series = summary.select(
        F.lit("series").alias("kind"), F.lit(None).cast("long").alias("collection_id"), F.col("series").alias("value")
    ).distinct()
    runs = summary.select(
        F.lit("experiment").alias("kind"), "collection_id", F.col("experiment").alias("value")
    ).distinct()
    return series.unionByName(runs)


def label_collisions(labels: DataFrame) -> DataFrame:
    """Labels that two or more distinct run names share (a legend would merge them).

    Distinct names are counted per label first; names are listed only for the labels
    that collide, not for every label."""
    names = labels.select("label", "experiment").distinct()
    shared = names.groupBy("label").agg(F.count("experiment").alias("n")).where(F.col("n") >= 2)
    return (
        names.join(shared.select("label"), "label", "left_semi")
        .groupBy("label")
        .agg(F.sort_array(F.collect_list("experiment")).alias("experiments"))
        .withColumn("n_experiments", F.size("experiments").cast("long"))
    )
