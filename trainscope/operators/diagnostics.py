"""Findings about skipped, duplicated or incomplete inputs, and why.

Each listing below is one relational step (a filter, an anti join or a grouped count);
``ingest_diagnostics`` unions them into one report, one row per finding.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trainscope.functions.naming import MODEL_SIZES
from trainscope.functions.paths import (
    CANONICAL_HEADERS,
    HISTORY_HEADERS,
    SUMMARY_HEADERS,
    missing_names,
    trim_space,
)

DIAGNOSTIC_COLUMNS = ("reason", "collection_id", "config_id", "experiment", "path")


def missing_logs(configs: DataFrame, runs: DataFrame) -> DataFrame:
    """Valid configs without a log at their run path (an unreadable or header-only log
    still counts as present)."""
    return configs.join(
        runs.select("collection_id", "experiment"), ["collection_id", "experiment"], "left_anti"
    ).select("config_id", "collection_id", "experiment", "config_path")


def orphan_logs(runs: DataFrame, configs: DataFrame) -> DataFrame:
    """Run logs whose name no valid config of the collection holds."""
    return runs.join(
        configs.select("collection_id", "experiment"), ["collection_id", "experiment"], "left_anti"
    ).select("file_id", "collection_id", "experiment", "path")


def duplicate_names(configs: DataFrame) -> DataFrame:
    """Names held by two or more valid configs of one collection, with their config ids.

    Names are counted first, a hash aggregate that reduces before its shuffle; ids are
    listed only for the names held twice or more, not for every name."""
    keys = ["collection_id", "experiment"]
    held = configs.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_configs")).where(F.col("n_configs") >= 2)
    return (
        configs.join(held.select(*keys), keys, "left_semi")
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list("config_id")).alias("config_ids"))
        .withColumn("n_configs", F.size("config_ids").cast("long"))
    )


def _ranked_size(c: Column) -> Column:
    return c.isin(*MODEL_SIZES)


def unknown_sizes(configs: DataFrame) -> DataFrame:
    """Valid configs whose size is absent or not exactly n, s, m, l or x. ``warned``
    marks an absent size or the literal 'Unknown'."""
    size = F.col("model_size")
    return configs.where(size.isNull() | ~_ranked_size(size)).select(
        "config_id",
        "experiment",
        "model_size",
        (size.isNull() | (size == "Unknown")).alias("warned"),
    )


def missing_columns(runs: DataFrame) -> DataFrame:
    """Readable run logs whose trimmed header lacks a summary or history column."""
    missing = missing_names(F.col("trimmed_header"), HISTORY_HEADERS)
    summary_missing = missing_names(F.col("trimmed_header"), SUMMARY_HEADERS)
    return (
        runs.where(F.col("read_error").isNull())
        .select("file_id", "path", missing.alias("missing"), (F.size(summary_missing) == 0).alias("in_summary"))
        .where(F.size("missing") > 0)
    )


def bad_logs(log_files: DataFrame) -> DataFrame:
    """Log files that could not be read (a row had more cells than the header)."""
    return log_files.where(F.col("read_error").isNotNull()).select(
        "file_id", "collection_id", "path", "read_error"
    )


def canonical_headers(log_files: DataFrame) -> DataFrame:
    """Each header name of each log file: as written, trimmed, and its canonical column
    name (only at the first position of a repeated name)."""
    mapping = F.create_map(*[x for raw, ours in CANONICAL_HEADERS for x in (F.lit(raw), F.lit(ours))])
    exploded = log_files.select(
        "file_id",
        F.transform("header", trim_space).alias("trimmed_all"),
        F.posexplode("header").alias("pos", "raw"),
    )
    trimmed = trim_space(F.col("raw"))
    first = F.array_position("trimmed_all", trimmed) == F.col("pos") + 1
    return exploded.select(
        "file_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        "raw",
        trimmed.alias("trimmed"),
        F.when(first, F.try_element_at(mapping, trimmed)).alias("canonical"),
    )


def experiment_from_path(log_file_runs: DataFrame) -> DataFrame:
    """The run name read from each log file's path, and whether it is a run log."""
    return log_file_runs.select("file_id", "collection_id", "experiment", "is_run_log")


def config_defaults(run_configs_valid: DataFrame) -> DataFrame:
    """Accepted configs' five defaulted fields and which of them were absent."""
    freeze = F.col("freeze_layers")
    defaulted = F.filter(
        F.array(
            *[
                F.when(F.col(c).isNull(), F.lit(c))
                for c in ("model_version", "model_size", "pretrained", "freeze_layers", "rect_mode")
            ]
        ),
        lambda x: x.isNotNull(),
    )
    return run_configs_valid.select(
        "config_id",
        F.coalesce("model_version", F.lit("Unknown")).alias("model_version"),
        F.coalesce("model_size", F.lit("Unknown")).alias("model_size"),
        F.coalesce("pretrained", F.lit(False)).alias("pretrained"),
        F.when(freeze != "", freeze).alias("freeze_layers"),
        F.coalesce("rect_mode", F.lit(False)).alias("rect_mode"),
        defaulted.alias("defaulted"),
    )


def _finding(df: DataFrame, reason: str, config: bool, path: Column | None) -> DataFrame:
    return df.select(
        F.lit(reason).alias("reason"),
        F.col("collection_id").cast("long").alias("collection_id"),
        (F.col("config_id") if config else F.lit(None)).cast("long").alias("config_id"),
        (F.col("experiment") if config else F.lit(None)).cast("string").alias("experiment"),
        (path if path is not None else F.lit(None)).cast("string").alias("path"),
    )


def ingest_diagnostics(
    collections: DataFrame,
    rejected: DataFrame,
    configs: DataFrame,
    pairs_with_paths: DataFrame,
    no_best: DataFrame,
    summary_runs: DataFrame,
) -> DataFrame:
    """One row per finding: reason, collection, config (if one applies), run name and
    path (the config's for config findings, the log's for log findings).

    ``pairs_with_paths``: valid configs matched to run logs with the log ``path``,
    ``trimmed_header``, ``read_error`` and ``summary_ok``; ``no_best``: file_ids of
    summarisable logs without a usable score; ``summary_runs``: summary rows with
    ``descriptor`` and ``matched``.
    """
    config_path = F.col("config_path")
    log_path = F.col("path")
    rejected_rows = rejected
    dup_keys = duplicate_names(configs).select("collection_id", "experiment")
    readable = pairs_with_paths.where(F.col("read_error").isNull())
    parts = [
        _finding(rejected_rows.where(F.col("reason") == "bad_config"), "bad_config", True, config_path),
        _finding(rejected_rows.where(F.col("reason") == "missing_name"), "missing_name", True, config_path),
        _finding(configs.join(dup_keys, ["collection_id", "experiment"], "left_semi"), "duplicate_name", True, config_path),
        _finding(
            configs.where(F.col("model_size").isNull() | (F.col("model_size") == "Unknown")),
            "unknown_size",
            True,
            config_path,
        ),
        _finding(
            configs.join(pairs_with_paths.select("config_id"), "config_id", "left_anti"),
            "missing_log",
            True,
            config_path,
        ),
        _finding(pairs_with_paths.where(F.col("read_error").isNotNull()), "bad_log", True, log_path),
        _finding(readable.where(~F.col("summary_ok")), "missing_columns", True, log_path),
        _finding(readable.join(no_best, "file_id", "left_semi"), "no_best_epoch", True, log_path),
        _finding(summary_runs.where(F.col("descriptor").isNull()), "no_descriptor", True, None),
        _finding(summary_runs.where(~F.col("matched")), "missing_latency", True, None),
        _finding(collections.where(F.col("benchmark_csv").isNull()), "bad_benchmark_file", False, None),
    ]
    return reduce(DataFrame.unionByName, parts)
